"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory. Every stage but the
last returns rows of the documents table, so a stage can be skipped, repeated or run on its own.

Filtering is keyed on ``doc_id``: rows with the same id are kept or dropped together, and a row with a null id
is never dropped. The first stage drops null or empty texts, provided it has a labelled language to train on.
Other nulls and extra columns of any name and type are passed through, and empty input gives empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, lit, size, struct, when

from ticklake.functions.names import named
from ticklake.llm import jaccard_join, language, packing, quality, queries, secret_scan
from ticklake.llm.tasks import limit_arrow_batch_bytes, resolve_tokenizer_path
from ticklake.operators.balancing import lookup
from ticklake.operators.dedupe import first_per
from ticklake.sources.scratch import materialize, new_scratch_path, temporary_folder

# Text in a trained language matches a far higher fraction of its n-grams in that language's filter.
MIN_LANGUAGE_SCORE = 0.25


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the corpus's labelled languages.

    If no document containing letters has a ``lang``, there is no training data and all documents are kept.
    """
    with limit_arrow_batch_bytes(spark):
        filters = queries.language_filters(docs)
    if not filters.languages:
        return docs
    predictions = language.identify_languages(docs, filters)
    is_unknown = (col("lang_pred") == language.UNDETERMINED) | (
        col("score") < MIN_LANGUAGE_SCORE
    )
    return _exclude_rejected(docs, predictions.filter(is_unknown))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score below the quality threshold. Nothing is dropped if there are no usable labels."""
    scored = quality.score_quality(docs, queries.quality_model(spark, docs, sf_dir))
    return _exclude_rejected(
        docs, scored.filter(col("score") < queries.MIN_QUALITY_SCORE)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate group, and the first row in sort order for a repeated id."""
    groups = jaccard_join.find_near_duplicate_groups(docs).filter(
        col("doc_id").isNotNull()
    )
    id_stats = groups.groupBy("doc_id").agg(
        F.min("component_id").alias("kept"), count(lit(1)).alias("rows")
    )
    is_canonical = col("doc_id") == col("kept")
    is_repeated = col("rows") > 1
    unique_docs = _exclude_rejected(docs, id_stats.filter(~is_canonical | is_repeated))
    repeated_ids = materialize(
        id_stats.filter(is_canonical & is_repeated).select("doc_id")
    )
    if repeated_ids.isEmpty():
        return unique_docs
    return unique_docs.unionByName(
        first_per(
            lookup(docs, repeated_ids, "doc_id", "semi", spread_by=["text"]),
            ["doc_id"],
            [],
        )
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and update ``n_chars``. No rows are dropped."""
    nested = docs.select(struct(*map(named, docs.columns)).alias("row"), "text")
    scanned = secret_scan.find_secrets(nested, secret_scan.learn_thresholds(docs))
    redacted = scanned.select(
        "row",
        "secrets",
        secret_scan.redacted(col("text"), col("secrets")).alias("text"),
    )
    n_chars = when(size("secrets") > 0, length("text")).otherwise(col("row.n_chars"))
    updated_columns = {"text": col("text"), "n_chars": n_chars}
    return redacted.select(
        *(
            updated_columns.get(name, col("row")[name]).alias(name)
            for name in docs.columns
        )
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a 2,048-token sequence."""
    with limit_arrow_batch_bytes(spark):
        return packing.pack_best_fit(
            packing.chunk_documents(
                docs, resolve_tokenizer_path(queries.WORD_BPE), end_id=0
            )
        )


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_classifier", keep_good_quality),
    ("jaccard_join", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = queries.read(spark, sf_dir, "documents")
    with temporary_folder(spark, "corpus") as temp_dir:
        for name, stage in STAGES[:-1]:
            docs = materialize(stage(spark, docs, sf_dir), f"{temp_dir}/{name}")
        name, stage = STAGES[-1]
        return materialize(stage(spark, docs, sf_dir), new_scratch_path(spark, name))


def _exclude_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against the rejected documents on ``doc_id``."""
    with limit_arrow_batch_bytes(docs.sparkSession):
        rejected_ids = materialize(rejected.select("doc_id").distinct())
    return lookup(docs, rejected_ids, "doc_id", "anti", spread_by=["text"])
