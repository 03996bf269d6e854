"""End-to-end pipeline tests on a corpus seeded with a case for each stage. All texts and credentials are synthetic."""

from functools import partial

import numpy as np
import pytest
from pyspark.sql.functions import create_map, lit
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import generate_text
from ticklake.llm import queries
from ticklake.llm.tasks import resolve_tokenizer_path
from ticklake.operators.balancing import lookup
from ticklake.sources.scratch import materialize

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, secrets string, row string"
CLEAN_DOCS = {doc_id: generate_text(doc_id, 60 + doc_id) for doc_id in range(120)}
LOW_QUALITY_DOCS = {
    doc_id: generate_text(doc_id, 80).upper().replace(" ", "!! ")
    for doc_id in range(200, 240)
}
NO_LANGUAGE_DOCS = {300: None, 301: "", 302: "12 34 56"}
DUPLICATE_DOCS = {400: CLEAN_DOCS[7], 401: CLEAN_DOCS[100] + " indeed"}
SECRET_SCAN_DOCS = {
    500: generate_text(500, 100)
    + ' token = "made-up-value-123" '
    + generate_text(501, 20),
    501: generate_text(502, 3000),
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = (
        CLEAN_DOCS
        | LOW_QUALITY_DOCS
        | NO_LANGUAGE_DOCS
        | DUPLICATE_DOCS
        | SECRET_SCAN_DOCS
    )
    rows = [
        (doc_id, text, "en" if doc_id % 9 else None, None, len(text or ""), "x", "y")
        for doc_id, text in texts.items()
    ]
    spark.createDataFrame([*rows, rows[3]], SCHEMA).write.parquet(
        str(corpus_dir / "documents.parquet")
    )
    labels = [(doc_id, 1) for doc_id in CLEAN_DOCS | SECRET_SCAN_DOCS] + [
        (doc_id, 0) for doc_id in LOW_QUALITY_DOCS
    ]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        str(corpus_dir / "labels.parquet")
    )
    return str(corpus_dir)


def test_each_stage_removes_only_its_seeded_cases(spark, data_dir, tmp_path):
    docs = queries.read(spark, data_dir, "documents")
    expected_dtypes = docs.dtypes
    expected_doc_ids = set(
        CLEAN_DOCS
        | LOW_QUALITY_DOCS
        | NO_LANGUAGE_DOCS
        | DUPLICATE_DOCS
        | SECRET_SCAN_DOCS
    )
    for (name, stage), dropped_docs in zip(
        corpus_pipeline.STAGES, [NO_LANGUAGE_DOCS, LOW_QUALITY_DOCS, DUPLICATE_DOCS, {}]
    ):
        stage(spark, docs, data_dir).write.parquet(str(tmp_path / name))
        docs, expected_doc_ids = spark.read.parquet(
            str(tmp_path / name)
        ), expected_doc_ids - set(dropped_docs)
        assert (
            docs.dtypes == expected_dtypes
            and {row.doc_id for row in docs.collect()} == expected_doc_ids
        )
    rows = docs.collect()
    assert len(rows) == len(expected_doc_ids) and all(
        row.n_chars == len(row.text) and row.secrets == "x" for row in rows
    )
    redacted = {
        doc_id: text.replace("made-up-value-123", "[SECRET]")
        for doc_id, text in SECRET_SCAN_DOCS.items()
    }
    assert {row.doc_id: row.text for row in rows} == CLEAN_DOCS | redacted

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.WORD_BPE))
    token_ids_by_doc = {}
    for row in (
        corpus_pipeline.pack_sequences(spark, docs, data_dir).orderBy("piece").collect()
    ):
        token_ids_by_doc.setdefault(row.doc_id, []).extend(
            np.frombuffer(row.ids, "<u4")
        )
    assert token_ids_by_doc == {
        row.doc_id: [*tokenizer.encode(row.text, add_special_tokens=False).ids, 0]
        for row in rows
    }


def test_filter_stages_preserve_arbitrary_columns_with_broadcast_disabled(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "lookup", partial(lookup, broadcast_limit=-1))
    extra_columns = {
        "_salt": lit(1),
        "_salts": lit(2),
        "meta.url": lit("u"),
        "tags": create_map(lit("k"), "doc_id"),
    }
    docs = queries.read(spark, data_dir, "documents").withColumns(extra_columns)
    expected_dtypes = docs.dtypes
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir))
    assert docs.dtypes == expected_dtypes
    actual = sorted(
        (row.doc_id, *(row[name] for name in extra_columns)) for row in docs.collect()
    )
    assert actual == [
        (doc_id, 1, 2, "u", {"k": doc_id}) for doc_id in CLEAN_DOCS | SECRET_SCAN_DOCS
    ]


def test_language_filter_keeps_all_documents_without_language_labels(spark, data_dir):
    docs = queries.read(spark, data_dir, "documents").withColumn(
        "lang", lit(None).cast("string")
    )
    assert (
        corpus_pipeline.keep_known_languages(spark, docs, data_dir).count()
        == docs.count()
    )


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
