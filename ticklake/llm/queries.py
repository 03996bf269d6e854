"""Named queries that run each operator with its production settings on a full table in a data directory."""

import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    transform,
    when,
)

from ticklake.llm import (
    alignment,
    byte_bpe,
    jaccard_join,
    language,
    lexical_search,
    neighbours,
    packing,
    quality,
    secret_scan,
    sharding,
    token_counts,
    token_files,
)
from ticklake.llm.tasks import (
    limit_arrow_batch_bytes,
    select_texts,
    resolve_tokenizer_path,
)
from ticklake.sources.scratch import materialize, new_scratch_path

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_multi_50k.tiktoken"
BYTE_LEVEL_BPE = "byte_bpe_50k.json"
PIECE_BPE = "piece_bpe_32k.model"
MIN_QUALITY_SCORE = 0.3
QUERY_ID_INTERVAL = 20
# Number of shards, and the per-row storage overhead in bytes on top of the text.
SHARDS, ROW_OVERHEAD = 40, 16


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 2,048-token sequences and return each chunk's position and token id checksum."""
    chunks = packing.chunk_documents(
        read(spark, data_dir, "documents"), resolve_tokenizer_path(WORD_BPE), end_id=0
    )
    return packing.pack_best_fit(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level token count and SHA-256 digests of its token ids and decoded text."""
    ranks_path = resolve_tokenizer_path(BYTE_BPE)
    encoded = byte_bpe.encode_documents(read(spark, data_dir, "documents"), ranks_path)
    return byte_bpe.decode_documents(encoded, ranks_path).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip documents through ORC token files and return each one's offset, token count and checksum."""

    @arrow_udf("long")
    def checksum(ids: pa.Array) -> pa.Array:
        return pa.array(
            [zlib.crc32(row.values.to_numpy().astype("<u4")) for row in ids], pa.int64()
        )

    path = new_scratch_path(spark, "tokens")
    token_files.write_token_files(
        read(spark, data_dir, "documents"),
        path,
        resolve_tokenizer_path(WORD_BPE),
        end_id=2,
    )
    stored = token_files.read_token_files(spark, path)
    return stored.select(
        "doc_id", "start", "n_tokens", checksum("ids").alias("ids_crc32")
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the training sequence length."""
    prefix_tables = token_counts.build_prefix_tables(
        read(spark, data_dir, "documents"), resolve_tokenizer_path(WORD_BPE)
    )
    over_limit = col("n_tokens") > packing.SEQUENCE_LENGTH
    return prefix_tables.select(
        "doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by kind, a digest of its regex-matched spans, and all its spans."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_secrets(kind: str) -> Column:
        return (
            size(F.filter("secrets", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    documents = read(spark, data_dir, "documents")
    scanned = secret_scan.find_secrets(
        documents, secret_scan.learn_thresholds(documents), whole_assignments=True
    )
    return scanned.select(
        "doc_id",
        count_secrets("assign"),
        count_secrets("access"),
        count_secrets("hex"),
        sha2(
            format_spans(F.filter("secrets", lambda span: span.kind != "random")), 256
        ).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        count_secrets("random"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained with one of five folds held out."""
    documents = read(spark, data_dir, "documents")
    scored = quality.score_quality(documents, quality_model(spark, documents, data_dir))
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int")
    return scored.select(
        "doc_id",
        _in_fold(0, 5).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def quality_model(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> quality.AttentionModel:
    """Train the quality model on ``documents``, holding out the labels of one of five folds."""
    return quality.train_quality_model(
        documents, read(spark, data_dir, "labels").filter(~_in_fold(0, 5))
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using filters trained with one of four folds held out."""
    documents = read(spark, data_dir, "documents")
    predictions = language.identify_languages(documents, language_filters(documents))
    return predictions.select(
        "doc_id", _in_fold(2, 4).alias("held_out"), "lang_pred", "score"
    )


def language_filters(documents: DataFrame) -> language.LanguageFilters:
    """Train the language filters on ``documents``, holding out one of four folds."""
    return language.train_language_filters(documents.filter(~_in_fold(2, 4)))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours by inner product for every twentieth embedding id."""
    embeddings = read(spark, data_dir, "embeddings")
    queries = embeddings.filter(col("vec_id") % QUERY_ID_INTERVAL == 0)
    return neighbours.search_index(neighbours.build_index(embeddings), queries, k=20)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a Jaccard similarity of at least 0.75."""
    return jaccard_join.find_near_duplicate_groups(read(spark, data_dir, "documents"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot with 40 shards, and its shard after scaling out to 41."""
    doc_stats = select_texts(read(spark, data_dir, "documents")).select(
        "doc_id",
        (octet_length("text").cast("long") + ROW_OVERHEAD).alias("size"),
        crc32(col("text").cast("binary")).alias("text_crc32"),
        lit("key").alias("law"),
    )
    sharded = sharding.assign_shards(doc_stats, sharding.Topology.uniform(SHARDS))
    scaled_out_shard = sharding.shard_for_key(
        "doc_id", sharding.Topology.uniform(SHARDS + 1)
    )
    return sharded.select(
        *doc_stats.columns,
        "shard",
        "slot",
        scaled_out_shard.alias("grown_shard"),
        "region",
        "rack",
    )


def token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's tokens across two tokenizers and score the links by corpus frequency."""
    documents = read(spark, data_dir, "documents")
    aligned = alignment.align_documents(
        documents,
        resolve_tokenizer_path(BYTE_LEVEL_BPE),
        resolve_tokenizer_path(PIECE_BPE),
    )
    digest = when(col("n_groups") > 0, sha2("groups", 256)).otherwise("")
    with limit_arrow_batch_bytes(spark):
        materialized = materialize(
            aligned.withColumn("groups_sha256", digest).drop("groups", "ends")
        )
        scored = alignment.score_links(
            materialized, alignment.count_links(materialized)
        )
    return scored.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 documents by BM25 score for each benchmark item."""
    index = lexical_search.build_index(read(spark, data_dir, "documents"))
    return lexical_search.search(index, read(spark, data_dir, "benchmark"), k=50)


def _in_fold(fold: int, num_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold`` out of ``num_folds`` deterministic folds; false for a null id."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )
