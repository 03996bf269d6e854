"""SpotSigs document fingerprints, using only Spark's built-in functions.

Function words are frequent in prose and rare in menus and advertisements. A signature is one such anchor
word plus the chain of content words that follows it, and a fingerprint is the set of a text's signatures
(Theobald, Siddharth and Paepcke, "SpotSigs", 2008).
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_prepend,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    flatten,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    lower,
    max_by,
    md5,
    min_by,
    pmod,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from ticklake.functions.reuse import bind, evaluate_once
from ticklake.operators.balancing import lookup
from ticklake.operators.components import connected_components
from ticklake.session import eager_shuffle_cleanup
from ticklake.sources.scratch import materialize, temporary_folder

# Articles, auxiliary verbs and the most common connectives in English, German, French and Spanish.
ANCHOR_WORDS = """
    a an the am is are was were be been has have had do does did can will of to in on at by for from with and
    or as that this it
    der die das den dem des ein eine ist sind war hat und oder mit von zu auf für im sich nicht als
    le la les un une du de est sont et ou que qui dans pour par sur pas au
    el los las una del al es son y o en con por para se no
""".split()
WORD = r"[\p{L}\p{N}]+"
CHAIN_LENGTH, LONGEST_GAP = 2, 24
# Leaders chosen per bucket: the most representative class, with the rest sampled by hash.
LEADER_SAMPLES = 3
PAIR_COLUMNS = "class_id", "other_class_id"
# Join keys with more rows than this are salted across several tasks.
ROWS_PER_SALT = 200


def compute_fingerprint(
    text: Column, chain_length: int = CHAIN_LENGTH, max_gap: int = LONGEST_GAP
) -> Column:
    """Return the sorted, distinct 64-bit signatures of a whole text, ignoring case and punctuation.

    Runs of up to ``max_gap`` words without an anchor, such as menus, add no signatures. In longer runs, such as
    lists or tables, and in texts without anchors, every word starts a chain. A text without words is hashed
    into a single signature, so a fingerprint is never empty. Null is treated as the empty string.
    """
    text = coalesce(text, lit(""))

    def hash_chain(first_word: Column, words: Column, start: Column) -> Column:
        return xxhash64(
            first_word, *(get(words, start + step) for step in range(chain_length))
        )

    def build_signatures(words: Column, anchors: Column) -> Column:
        def get_long_gap_positions(
            previous_anchor: Column, next_anchor: Column
        ) -> Column:
            gap_limit = when(size(anchors) > 0, max_gap).otherwise(0)
            return when(
                next_anchor - previous_anchor - 1 > gap_limit,
                sequence(previous_anchor + 1, next_anchor - 1),
            )

        # Anchor n is preceded by n anchors, so pos - n is the index of the next word in content_words.
        anchored = bind(
            F.filter(words, lambda word: ~word.isin(ANCHOR_WORDS)),
            lambda content_words: transform(
                anchors, lambda pos, n: hash_chain(words[pos], content_words, pos - n)
            ),
        )
        gaps = zip_with(
            array_prepend(anchors, -1),
            array_append(anchors, size(words)),
            get_long_gap_positions,
        )
        unanchored = transform(
            flatten(array_compact(gaps)),
            lambda pos: hash_chain(words[pos], words, pos + 1),
        )
        signatures = when(size(words) > 0, concat(anchored, unanchored))
        return sort_array(array_distinct(signatures.otherwise(array(xxhash64(text)))))

    def fingerprint_words(words: Column) -> Column:
        anchors = array_compact(
            transform(words, lambda word, pos: when(word.isin(ANCHOR_WORDS), pos))
        )
        return bind(anchors, lambda positions: build_signatures(words, positions))

    return bind(regexp_extract_all(lower(text), lit(WORD), 0), fingerprint_words)


def format_fingerprint(signatures: Column) -> Column:
    """Format a fingerprint as comma-separated hexadecimal numbers."""
    return array_join(transform(signatures, lambda signature: F.hex(signature)), ",")


def likeness(one: Column, other: Column, threshold: float = 0.0) -> Column:
    """Return the Jaccard similarity of two fingerprints, short-circuiting to 0 if sizes rule out ``threshold``."""
    min_size = least(size(one), size(other))
    max_size = greatest(size(one), size(other))
    jaccard = bind(
        size(array_intersect(one, other)),
        lambda overlap: overlap / (min_size + max_size - overlap),
    )
    return when(min_size / max_size >= threshold, jaccard).otherwise(0.0)


def assign_fingerprint_classes(
    documents: DataFrame, path: str | None = None
) -> DataFrame:
    """Return ``doc_id``, ``signatures`` and ``class_id``, the minimum id with the same fingerprint.

    All rows are kept, including duplicates; a class with only null ids has a null ``class_id``. The result is
    materialized at ``path``, which must not exist yet, or by default as a scratch table of this application.
    """
    fingerprints = documents.select(
        "doc_id", evaluate_once(compute_fingerprint(col("text"))).alias("signatures")
    )
    with temporary_folder(documents.sparkSession, "fingerprints") as folder:
        fingerprints = materialize(
            fingerprints.withColumn(
                "digest", md5(format_fingerprint(col("signatures")))
            ),
            f"{folder}/rows",
        )
        classes = fingerprints.groupBy("digest").agg(F.min("doc_id").alias("class_id"))
        return materialize(
            _skew_join(fingerprints, classes, "digest", spread_by="doc_id").drop(
                "digest"
            ),
            path,
        )


def find_similar_classes(classes: DataFrame, threshold: float = 0.75) -> DataFrame:
    """Return the pairs with ``class_id < other_class_id`` whose ``likeness`` is at least ``threshold``.

    Fingerprints are partitioned into size bands wide enough that matches lie in the same or adjacent bands.
    Prefix and positional filtering then compare two only if they share one of their rarest signatures early
    enough to still reach the threshold. Exact duplicates share a class, so they produce no pairs. If
    different texts have the same id, the minimum fingerprint is used.
    """
    sets, prefixes = _select_prefix_signatures(
        materialize(_get_class_signatures(classes)), threshold
    )
    return _links(
        _generate_candidate_pairs(
            prefixes.withColumn("group_id", col("class_id")), threshold
        ),
        sets,
        threshold,
    )


def find_near_duplicate_groups(
    documents: DataFrame, threshold: float = 0.75
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` and ``group_id``, the minimum id connected by ``find_similar_classes`` pairs.

    Each class is first compared with the leaders of its rarest signatures, which clusters near-duplicates in
    a few comparisons each. Only classes still in different groups are then compared pairwise, so no edge
    between groups is missed. All rows are kept; a class with only null ids has no group.
    """
    spark = documents.sparkSession
    with eager_shuffle_cleanup(spark):
        # Both tables hold every fingerprint, so delete each as soon as the next step has consumed it.
        with temporary_folder(spark, "sets") as set_folder:
            with temporary_folder(spark, "classes") as class_folder:
                classes = assign_fingerprint_classes(documents, f"{class_folder}/rows")
                members = materialize(classes.select("doc_id", "class_id"))
                all_sets = materialize(
                    _get_class_signatures(classes), f"{set_folder}/rows"
                )
            sets, prefixes = _select_prefix_signatures(all_sets, threshold)
        grouped = _skew_join(
            members,
            _cluster_classes(sets, prefixes, threshold),
            "class_id",
            spread_by="doc_id",
            how="left",
        )
        return materialize(
            grouped.withColumn("group_id", coalesce("group_id", "class_id"))
        )


def _get_class_signatures(classes: DataFrame) -> DataFrame:
    representatives = classes.filter(col("doc_id") == col("class_id"))
    return representatives.groupBy("class_id").agg(
        F.min("signatures").alias("signatures")
    )


def _cluster_classes(
    sets: DataFrame, prefixes: DataFrame, threshold: float
) -> DataFrame:
    """Assign each ``class_id`` in ``sets`` a ``group_id``, using edges to leaders and then edges between groups."""
    # Edited copies are more similar to their original than to each other, and the original is the most representative.
    representative_leader = max_by("class_id", struct("mean_holders", "class_id"))
    sampled_leader = min_by(
        "class_id", xxhash64("class_id", pmod("signature", lit(LEADER_SAMPLES - 1)))
    )
    band_leaders = prefixes.groupBy("signature", "band").agg(
        array_distinct(array(representative_leader, sampled_leader)).alias("leaders")
    )
    bucket_leaders = band_leaders.select(_explode_adjacent_buckets(), "leaders")
    leaders = bucket_leaders.select(
        "bucket", explode("leaders").alias("other_class_id")
    )
    leader_pairs = _skew_join(prefixes, leaders, "bucket", spread_by="class_id")
    leader_edges = materialize(
        _links(leader_pairs, sets, threshold).select(*PAIR_COLUMNS)
    )
    class_ids = sets.select("class_id")

    initial_groups = connected_components(class_ids, leader_edges)
    grouped = materialize(
        _skew_join(prefixes, initial_groups, "class_id", spread_by="signature")
    )
    cross_group_edges = _links(
        _generate_candidate_pairs(grouped, threshold), sets, threshold
    ).select(*PAIR_COLUMNS)
    return connected_components(class_ids, initial_groups.union(cross_group_edges))


def _select_prefix_signatures(
    sets: DataFrame, threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Return the matchable sets and their prefixes: a row per signature that could be the first shared with a match.

    ``left`` counts the remaining signatures, including this one, and ``bucket`` hashes it with the size band.
    ``mean_holders`` measures how widely the set's signatures are shared.
    """
    if not 0 < threshold < 1:
        raise ValueError("The threshold must lie between 0 and 1")
    sets, shared_counts = _filter_matchable_sets(sets, threshold)
    postings = sets.select(
        "class_id",
        size("signatures").alias("size"),
        explode("signatures").alias("signature"),
    )
    frequency_window = Window.partitionBy("class_id").orderBy(
        desc("holders"), desc("signature")
    )
    full_set_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = _skew_join(
        postings, shared_counts, "signature", spread_by="class_id"
    ).withColumns(
        {
            "left": row_number().over(frequency_window),
            "mean_holders": F.sum("holders").over(full_set_window) / col("size"),
        }
    )
    prefixes = ranked.filter(col("left") / col("size") >= threshold).drop("holders")
    banded = prefixes.withColumn(
        "band", floor(log("size") / (1e-9 - math.log(threshold)))
    )
    return sets, materialize(banded.withColumn("bucket", xxhash64("signature", "band")))


def _filter_matchable_sets(
    sets: DataFrame, threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Return the sets with enough shared signatures, and the frequency (``holders``) of each shared ``signature``.

    Most texts have too many unique signatures to match any other, so this is the only step that
    shuffles all signatures.
    """
    postings = sets.select("class_id", explode("signatures").alias("signature"))
    signature_counts = postings.groupBy("signature").agg(
        count(lit(1)).alias("holders"), F.min("class_id").alias("holder")
    )
    is_unique = col("holders") == 1
    # Compute both counts in one pass: unique signatures are summed per class, and shared ones pass through.
    keys = when(is_unique, col("holder")).alias("class_id"), when(
        ~is_unique, col("signature")
    ).alias("signature")
    counts = materialize(
        signature_counts.groupBy(*keys).agg(F.sum("holders").alias("holders"))
    )
    unique_counts = counts.filter(col("class_id").isNotNull()).select(
        "class_id", col("holders").alias("own")
    )
    shared_fraction = (size("signatures") - coalesce("own", lit(0))) / size(
        "signatures"
    )
    matchable = (
        sets.join(unique_counts.hint("shuffle_hash"), "class_id", "left")
        .filter(shared_fraction >= threshold)
        .drop("own")
    )
    return materialize(matchable), counts.filter(col("signature").isNotNull()).drop(
        "class_id"
    )


def _generate_candidate_pairs(prefixes: DataFrame, threshold: float) -> DataFrame:
    """Return pairs of classes with different ``group_id`` that share a prefix signature and could still match.

    A cell is one group's rows within a bucket. Cells are paired before their classes, and the smaller cell is
    replicated to the larger, so a large group is neither replicated nor compared with itself.

    The smaller of two matching sets shares at least ``2t / (1 + t)`` of its signatures, so one cell of a pair must
    have a member with that fraction remaining. This prunes the many pairs whose shared boilerplate falls just short.
    """
    members = prefixes.withColumn("cell", xxhash64("bucket", "group_id"))
    in_index_prefix = (
        col("left") / col("size") >= 2 * threshold / (1 + threshold) - 1e-9
    )
    by_cell = members.groupBy("signature", "band", "bucket", "group_id", "cell")
    cells = materialize(
        by_cell.agg(
            count(lit(1)).alias("count"), bool_or(in_index_prefix).alias("is_early")
        )
    )
    other_cells = cells.filter("is_early").select(
        _explode_adjacent_buckets(), *_alias_as_other("group_id", "cell", "count")
    )
    is_larger = array("count", "cell") > array("other_count", "other_cell")
    cell_pairs = _skew_join(cells, other_cells, "bucket", spread_by="cell")
    cell_pairs = cell_pairs.filter(
        (is_larger | ~col("is_early")) & (col("group_id") != col("other_group_id"))
    ).select(
        when(is_larger, col("cell")).otherwise(col("other_cell")).alias("cell"),
        when(is_larger, col("other_cell")).otherwise(col("cell")).alias("other_cell"),
    )

    other_members = members.select(*_alias_as_other("cell", "class_id", "size", "left"))
    replicated_members = _skew_join(
        other_members, materialize(cell_pairs), "other_cell", spread_by="other_class_id"
    )
    pairs = _skew_join(
        members, materialize(replicated_members), "cell", spread_by="class_id"
    )
    max_overlap = least("left", "other_left")
    return pairs.filter(
        max_overlap / (col("size") + col("other_size") - max_overlap) >= threshold
    )


def _links(candidates: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Return the distinct pairs in ``candidates`` that reach ``threshold``, with their similarity as ``likeness``."""
    left_key, right_key = PAIR_COLUMNS
    pairs = candidates.filter(col(left_key) != col(right_key))
    pairs = materialize(
        pairs.select(
            least(*PAIR_COLUMNS).alias(left_key),
            greatest(*PAIR_COLUMNS).alias(right_key),
        ).distinct()
    )
    joined = _skew_join(pairs, sets, left_key, spread_by=right_key)
    joined = _skew_join(
        joined,
        sets.select(*_alias_as_other(*sets.columns)),
        right_key,
        spread_by=left_key,
    )
    similarity = evaluate_once(
        likeness(col("signatures"), col("other_signatures"), threshold)
    )
    return joined.select(*PAIR_COLUMNS, similarity.alias("likeness")).filter(
        col("likeness") >= threshold
    )


def _skew_join(
    rows: DataFrame, table: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Join two tables that both grow with the corpus, salting skewed keys according to their row counts."""
    return lookup(
        rows,
        table.hint("merge"),
        key,
        how,
        [spread_by],
        broadcast_limit=0,
        rows_per_salt=ROWS_PER_SALT,
    )


def _explode_adjacent_buckets() -> Column:
    """Explode a signature into one ``bucket`` row for its own size band and one for each adjacent band."""
    return explode(
        array(*(xxhash64("signature", col("band") + step) for step in (-1, 0, 1)))
    ).alias("bucket")


def _alias_as_other(*names: str) -> list[Column]:
    return [col(name).alias(f"other_{name}") for name in names]
