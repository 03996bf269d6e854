"""Test SpotSigs against a reference implementation and a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations, groupby

import pytest
import regex
from pyspark.sql.functions import col

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from ticklake.llm import spot_signatures
from ticklake.llm.spot_signatures import ANCHOR_WORDS


def reference_signatures(text: str | None) -> frozenset:
    words = regex.findall(r"[\p{L}\p{N}]+", (text or "").lower())
    signatures = set()
    for i, word in enumerate(words):
        if word in ANCHOR_WORDS:
            signatures.add(
                (
                    word,
                    *[
                        next_word
                        for next_word in words[i : i + 60]
                        if next_word not in ANCHOR_WORDS
                    ][:2],
                )
            )
    max_ignored_gap = spot_signatures.LONGEST_GAP if signatures else 0
    for is_anchor, run in groupby(
        range(len(words)), lambda i: words[i] in ANCHOR_WORDS
    ):
        if not is_anchor and len(positions := list(run)) > max_ignored_gap:
            signatures |= {tuple(words[i : i + 3]) for i in positions}
    return frozenset(signatures or {text or ""})


def jaccard(left: frozenset, right: frozenset) -> float:
    return len(left & right) / len(left | right)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(0)
    words = generate_text(1, 400).split()
    prefixes = [words[: rng.randrange(250, 400)] for _ in range(40)]
    variants = [
        " ".join(word for word in prefix if rng.random() > 0.02) for prefix in prefixes
    ]
    return [
        *EDGE_CASE_TEXTS,
        *variants,
        *[generate_text(2, 50)] * 30,
        generate_text(2, 50).upper(),
        "no anchors",
        "menu | home | news",
        "?!",
    ]


def test_fingerprint_ignores_navigation_boilerplate(spark):
    article = "The council of Bergen said the harbour is closed today."
    rows = [
        (0, article),
        (1, f"Home | News | Sport\n{article.upper()}\nContact | Imprint"),
        (2, generate_text(3, 30_000)),
    ]
    plain_row, boilerplate_row, long_row = (
        documents(spark, rows)
        .select(spot_signatures.compute_fingerprint(col("text")))
        .collect()
    )
    assert (
        plain_row == boilerplate_row
        and len(plain_row[0]) == 4
        and len(long_row[0]) == len(reference_signatures(rows[2][1]))
    )


@pytest.mark.parametrize("items, distinct", [(24, 1), (25, 2)])
def test_long_lists_that_share_only_one_sentence_have_different_fingerprints(
    spark, items, distinct
):
    item_lists = [
        " | ".join(f"{kind}{i}" for i in range(items)) for kind in ("fruit", "tool")
    ]
    df = documents(
        spark,
        list(enumerate(f"{item_list} The list ends here." for item_list in item_lists)),
    )
    assert (
        df.select(spot_signatures.compute_fingerprint(col("text"))).distinct().count()
        == distinct
    )


def test_groups_match_brute_force_connected_components(spark, texts):
    words = generate_text(4, 900).split()
    texts = [
        *texts,
        *(" ".join(words[start : start + 300]) for start in range(0, 600, 35)),
    ]
    sets, group_ids = [reference_signatures(text) for text in texts], list(
        range(len(texts))
    )
    for i, j in combinations(range(len(texts)), 2):
        if jaccard(sets[i], sets[j]) >= 0.75:
            ids_to_merge = group_ids[i], group_ids[j]
            group_ids = [
                min(ids_to_merge) if group_id in ids_to_merge else group_id
                for group_id in group_ids
            ]
    df = documents(
        spark,
        [*enumerate(texts), (4, texts[4]), (None, "a text without an id")],
        "group_id",
        "cell",
    )
    actual = [
        (row.doc_id, row.group_id)
        for row in spot_signatures.find_near_duplicate_groups(df).collect()
    ]
    assert Counter(actual) == Counter(
        [*enumerate(group_ids), (4, group_ids[4]), (None, None)]
    )


def test_groups_near_duplicates_with_bounded_comparisons_per_document(
    spark, monkeypatch
):
    comparison_counts = []
    original_links = spot_signatures._links
    text = generate_text(5, 300)

    def links_spy(candidates_df, *args):
        comparison_counts.append(
            candidates_df.select(*spot_signatures.PAIR_COLUMNS).distinct().count()
        )
        return original_links(candidates_df, *args)

    monkeypatch.setattr(spot_signatures, "_links", links_spy)
    df = documents(
        spark, [(doc_id, f"{text} the copy {doc_id}") for doc_id in range(400)]
    )
    assert spot_signatures.find_near_duplicate_groups(df).groupBy(
        "group_id"
    ).count().collect() == [(0, 400)]
    assert sum(comparison_counts) <= spot_signatures.LEADER_SAMPLES * 400


@pytest.mark.parametrize("threshold", [0.5, 0.75])
def test_classes_and_similar_pairs_match_brute_force(spark, texts, threshold):
    sets = [reference_signatures(text) for text in texts]
    df = documents(
        spark,
        [*enumerate(texts), (4, texts[4]), (None, texts[4])],
        "signatures",
        "size",
    )
    classes_df = spot_signatures.assign_fingerprint_classes(df)
    rows = classes_df.collect()
    assert len(rows) == len(texts) + 2
    for row in rows:
        expected_signatures = sets[4 if row.doc_id is None else row.doc_id]
        assert (len(row.signatures), row.class_id) == (
            len(expected_signatures),
            sets.index(expected_signatures),
        )
    similarities = {
        (a, b): jaccard(sets[a], sets[b])
        for a, b in combinations(sorted({*map(sets.index, sets)}), 2)
    }
    actual = {
        (a, b): similarity
        for a, b, similarity in spot_signatures.find_similar_classes(
            classes_df, threshold
        ).collect()
    }
    assert actual and actual == pytest.approx(
        {
            pair: similarity
            for pair, similarity in similarities.items()
            if similarity >= threshold
        }
    )


def test_empty_input_returns_no_classes_or_groups(spark):
    assert spot_signatures.find_similar_classes(
        spot_signatures.assign_fingerprint_classes(documents(spark, []))
    ).isEmpty()
    assert spot_signatures.find_near_duplicate_groups(documents(spark, [])).isEmpty()


def test_matches_set_at_threshold_and_prunes_sets_with_too_few_shared_signatures(spark):
    sets = {0: [1, 2, 3], 1: [1, 2, 3, 4], 2: [1, 2, 3, 5, 6], 3: [7]}
    rows = [(doc_id, doc_id, signatures) for doc_id, signatures in sets.items()]
    classes_df = spark.createDataFrame(
        rows, "doc_id long, class_id long, signatures array<long>"
    )
    assert spot_signatures.find_similar_classes(classes_df).collect() == [(0, 1, 0.75)]
    matchable_df, shared_signatures_df = spot_signatures._filter_matchable_sets(
        classes_df.drop("doc_id"), 0.75
    )
    assert sorted(row.class_id for row in matchable_df.collect()) == [0, 1]
    assert sorted(shared_signatures_df.collect()) == [(1, 3), (2, 3), (3, 3)]
