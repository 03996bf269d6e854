"""Tests for token encoding, counting, packing and storage, using the tokenizer libraries as the reference."""

import base64
import hashlib
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from pyspark.sql.functions import col, lit, md5
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from ticklake.llm import byte_bpe, packing, queries, token_counts, token_files
from ticklake.llm.tasks import (
    BATCH_BYTES,
    rebatch_by_size,
    flatten_bytes,
    resolve_tokenizer_path,
)
from ticklake.llm.token_ids import BatchEncoder
from ticklake.llm.words import WordCache
from ticklake.sources.files import Location

WORD_BPE = resolve_tokenizer_path(queries.WORD_BPE)
BYTE_BPE = resolve_tokenizer_path(queries.BYTE_BPE)
TEXTS = [
    *EDGE_CASE_TEXTS,
    generate_text(1, 3000),
    *(generate_text(seed, 5 * seed) for seed in range(2, 40)),
]
ROWS = [*enumerate(TEXTS), (3, TEXTS[3]), (None, "no id")]
FRAGMENTS = [
    *[
        "'",
        "re",
        "s",
        "ll",
        " ",
        "\n",
        "  ",
        "the",
        "ing",
        "A",
        "7",
        "!",
        ".",
        "<|endoftext|>",
        "<|",
    ],
    *["é", "\u0301", "İ", "J\u030c", "汉", "\u00a0"],
]
tricky_texts = st.lists(
    st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8"), max_size=20
)


@pytest.fixture(scope="module")
def word_ids():
    tokenizer = Tokenizer.from_file(WORD_BPE)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def byte_ids():
    lines = map(bytes.split, Path(BYTE_BPE).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.fixture(scope="module")
def counter():
    return token_counts.PrefixTokenCounter(Path(WORD_BPE).read_text())


@pytest.fixture(scope="module")
def codec():
    return byte_bpe.Codec(Path(BYTE_BPE).read_bytes())


def pack_ids(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


def test_rebatch_splits_by_text_size_and_preserves_rows():
    texts = ["a" * (BATCH_BYTES // 2)] * 5 + ["", "b" * 2 * BATCH_BYTES, "c"]
    batches = list(rebatch_by_size([pa.record_batch({"text": texts})]))
    assert [batch.num_rows for batch in batches] == [2, 2, 3, 1]
    assert [text for batch in batches for text in batch["text"].to_pylist()] == texts


@pytest.mark.parametrize("kind", [pa.string(), pa.large_string(), pa.binary()])
def test_flatten_bytes_handles_sliced_arrays(kind):
    offsets, data = flatten_bytes(pa.array([str(i) for i in range(100)], kind)[43:45])
    assert (offsets.tolist(), data.tobytes()) == ([0, 2, 4], b"4344")


def test_word_cache_eviction_does_not_change_results():
    cache = WordCache(
        lambda words: pa.array([word.upper().encode() for word in words]),
        capacity_bytes=200,
    )
    for seed in range(5):
        text = generate_text(seed, 100)
        assert (
            cache.joined(pa.array([text]))[1].tobytes()
            == text.upper().replace(" ", "").encode()
        )


@pytest.mark.parametrize("name", [queries.WORD_BPE, "byte_bpe_50k.json"])
def test_batch_encoder_matches_reference_tokenizer(name):
    texts = [text or "" for text in TEXTS]
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    offsets, ids = BatchEncoder(Path(resolve_tokenizer_path(name)).read_text()).encode(
        pa.array(texts), 2
    )
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in texts
    ]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


@settings(max_examples=400, deadline=None)
@given(tricky_texts.map("".join))
def test_prefix_counts_match_reference_tokenizer(counter, word_ids, text):
    _, deltas = counter.steps(pa.array([text]))
    assert np.cumsum(deltas).tolist() == [
        len(word_ids(text[:end])) for end in range(1, len(text) + 1)
    ]


def test_prefix_counts_handle_edge_cases_and_long_words(counter, word_ids):
    for text in [
        *EDGE_CASE_TEXTS[1:],
        generate_text(3, 150),
        generate_text(4, 150).replace(" ", ""),
    ]:
        _, deltas = counter.steps(pa.array([text]))
        assert np.cumsum(deltas).tolist() == [
            len(word_ids(text[:end])) for end in range(1, len(text) + 1)
        ]
    for long_word in [
        generate_text(5, 30_000).replace(" ", ""),
        generate_text(6, 10_000).replace(" ", "e\u0301"),
    ]:
        counts = np.cumsum(counter.steps(pa.array([long_word]))[1])
        for end in [*range(5000, 5020), len(long_word)]:
            assert counts[end - 1] == len(word_ids(long_word[:end]))


def test_prefix_tables_support_token_budget_and_truncation_queries(spark, word_ids):
    texts = dict(enumerate(TEXTS[:7]))
    prefix_df = token_counts.build_prefix_tables(
        documents(spark, list(texts.items()), "steps", "n_tokens"), WORD_BPE
    )
    rows = prefix_df.select(
        "*",
        token_counts.count_prefix_tokens(col("steps"), lit(9)).alias("first_nine"),
        token_counts.max_prefix_length(col("steps"), lit(4)).alias("fits"),
    ).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert (row.n_bytes, row.n_tokens) == (len(text.encode()), len(word_ids(text)))
        assert row.first_nine == len(word_ids(text[:9]))
        assert row.fits == max(
            end for end in range(len(text) + 1) if len(word_ids(text[:end])) <= 4
        )


def test_prefix_tables_reject_unsupported_tokenizers(spark):
    with pytest.raises(ValueError, match="word-level"):
        token_counts.build_prefix_tables(
            documents(spark, []), resolve_tokenizer_path("byte_bpe_50k.json")
        )


@settings(max_examples=300, deadline=None)
@given(tricky_texts.map("".join))
def test_splitting_at_every_safe_boundary_preserves_token_ids(codec, byte_ids, text):
    assert codec.encode(text, part_size=1).tolist() == byte_ids(text)


def test_long_whitespace_runs_match_reference_tokenizer(codec, byte_ids):
    for text in [
        "a" + " " * 70_000 + "b",
        "\n" * 70_000,
        "x" + " \n" * 40_000 + "'s" + " " * 70_000,
    ]:
        assert codec.encode(text).tolist() == byte_ids(text)


def test_byte_bpe_matches_reference_tokenizer_and_round_trips(spark, byte_ids):
    encoded_df = byte_bpe.encode_documents(
        documents(spark, ROWS, "ids", "decoded"), BYTE_BPE
    )
    actual = Counter(
        map(tuple, byte_bpe.decode_documents(encoded_df, BYTE_BPE).collect())
    )
    expected = [(doc_id, byte_ids(text), text or "") for doc_id, text in ROWS]
    assert actual == Counter(
        (doc_id, len(ids), pack_ids(ids), text.encode())
        for doc_id, ids, text in expected
    )


def test_decode_preserves_partial_utf8_sequences(codec, byte_ids):
    first_token = byte_ids("𒀀")[:1]
    partial, decoded_null = codec.decode(
        pa.array([pack_ids(first_token), None])
    ).to_pylist()
    assert (
        "𒀀".encode().startswith(partial)
        and 0 < len(partial) < 4
        and decoded_null is None
    )


def reference_best_fit(lengths: list[int], capacity: int) -> list[int]:
    free_slots = []
    for length in sorted(lengths, reverse=True):
        best_fit = min((free for free in free_slots if free >= length), default=None)
        if best_fit is not None:
            free_slots.remove(best_fit)
        free_slots.append((capacity if best_fit is None else best_fit) - length)
    return sorted(free_slots)


@given(st.lists(st.integers(1, 24), max_size=120))
def test_packing_plan_matches_reference_best_fit(lengths):
    layouts = packing.plan_layouts(Counter(lengths), 24)
    contents = [layout.contents for layout in layouts for _ in range(layout.count)]
    sequences = [
        [length for length, copies in content for _ in range(copies)]
        for content in contents
    ]
    assert sorted(length for sequence in sequences for length in sequence) == sorted(
        lengths
    )
    assert sorted(24 - sum(sequence) for sequence in sequences) == reference_best_fit(
        lengths, 24
    )


def test_packing_plan_size_is_bounded_for_trillions_of_chunks():
    rng = random.Random(0)
    assert (
        len(
            packing.plan_layouts(
                {length: rng.randrange(10**10) for length in range(1, 2049)}, 2048
            )
        )
        <= 3 * 2048
    )


def test_packed_sequences_are_contiguous_and_preserve_all_tokens(spark, word_ids):
    chunks_df = packing.chunk_documents(
        documents(spark, ROWS, "length", "offset"), WORD_BPE, capacity=64
    )
    packed_df = packing.pack_best_fit(
        chunks_df.withColumns({"rank": lit(1), "offset": lit(-1)}), 64
    )
    rows, expected = packed_df.collect(), Counter()
    for doc_id, text in ROWS:
        ids = [*word_ids(text), 0]
        expected.update(
            (doc_id, pos // 64, pos, pack_ids(ids[pos : pos + 64]))
            for pos in range(0, len(ids), 64)
        )
    assert (
        Counter((row.doc_id, row.piece, row.start, row.ids) for row in rows) == expected
    )
    sequences = defaultdict(bytes)
    for row in sorted(rows, key=lambda row: row.offset):
        assert (
            4 * row.offset == len(sequences[row.sequence_id])
            and row.offset + row.length <= 64
        )
        sequences[row.sequence_id] += row.ids
    assert len(sequences) == len(reference_best_fit([row.length for row in rows], 64))
    assert {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(packed_df).collect()
    } == sequences


def test_packing_rejects_oversized_chunks(spark):
    with pytest.raises(ValueError, match="length from 1 to 8"):
        packing.pack_best_fit(
            spark.createDataFrame([(1, 0, 9)], "doc_id long, piece int, length long"), 8
        )


def test_token_files_return_every_document_in_order(spark, word_ids, tmp_path):
    path = str(tmp_path / "corpus")
    token_files.write_token_files(
        documents(spark, ROWS[::-1], "shard", "ids"), path, WORD_BPE, end_id=2, shards=4
    )
    expected, start = [], 0
    for doc_id, text in sorted(ROWS, key=lambda row: -1 if row[0] is None else row[0]):
        ids = [*word_ids(text), 2]
        expected.append((doc_id, start, len(ids), ids))
        start += len(ids)
    assert [
        tuple(row)
        for row in token_files.read_token_files(spark, path).orderBy("start").collect()
    ] == expected

    files = [orc.ORCFile(file) for file in sorted(Path(path, "shards").glob("*.orc"))]
    assert [
        doc_id for file in files for doc_id in file.read()["doc_id"].to_pylist()
    ] == [row[0] for row in expected]
    assert {(file.row_index_stride, file.file_version) for file in files} == {
        (1000, "0.12")
    }
    assert token_files.read_manifest(spark, path).count() == len(files) == 4


def test_shard_count_scales_with_corpus_size(spark, tmp_path, monkeypatch):
    assert [
        token_files.compute_shard_count(size, cores=8)
        for size in (0, 3 << 20, 1 << 30, 1 << 40)
    ] == [1, 3, 8, 8192]
    monkeypatch.setattr(token_files, "SHARD_TEXT_BYTES", 100)
    docs_df = documents(spark, [(doc_id, "ten bytes.") for doc_id in range(120)])
    token_files.write_token_files(docs_df, str(tmp_path / "corpus"), WORD_BPE, end_id=2)
    assert token_files.read_manifest(spark, str(tmp_path / "corpus")).count() == 12


def test_token_file_lookup_uses_predicate_pushdown(spark, tmp_path, capsys):
    path = str(tmp_path / "corpus")
    docs_df = spark.range(0, 40_000, 2).select(
        col("id").alias("doc_id"), lit("some text").alias("text")
    )
    token_files.write_token_files(docs_df, path, WORD_BPE, end_id=2, shards=2)
    result_df = token_files.read_token_files(spark, path, [10, 11])
    assert [(row.doc_id, row.start) for row in result_df.collect()] == [(10, 15)]
    result_df.explain("formatted")
    assert "In(doc_id, [10,11])" in capsys.readouterr().out


def test_empty_input_returns_empty_results(spark, tmp_path):
    empty_df = documents(spark, [])
    token_files.write_token_files(empty_df, str(tmp_path / "none"), WORD_BPE, end_id=2)
    assert token_files.read_token_files(spark, str(tmp_path / "none")).isEmpty()
    assert packing.pack_best_fit(packing.chunk_documents(empty_df, WORD_BPE)).isEmpty()
    assert token_counts.build_prefix_tables(empty_df, WORD_BPE).isEmpty()
    assert byte_bpe.decode_documents(
        byte_bpe.encode_documents(empty_df, BYTE_BPE), BYTE_BPE
    ).isEmpty()


def test_named_queries_return_token_id_checksums(spark, word_ids, byte_ids, tmp_path):
    texts = dict(enumerate(text or "" for text in TEXTS))
    documents(spark, list(enumerate(TEXTS))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    for row in queries.packed_pieces(spark, str(tmp_path)).collect():
        assert row.ids_crc32 == zlib.crc32(
            pack_ids([*word_ids(texts[row.doc_id]), 0][row.start :][:2048])
        )
    for row in queries.stored_token_ids(spark, str(tmp_path)).collect():
        assert row.ids_crc32 == zlib.crc32(pack_ids([*word_ids(texts[row.doc_id]), 2]))
    for row in queries.byte_bpe_round_trip(spark, str(tmp_path)).collect():
        assert (
            row.ids_sha256
            == hashlib.sha256(pack_ids(byte_ids(texts[row.doc_id]))).hexdigest()
        )
        assert (
            row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()
        )
    for row in queries.document_token_counts(spark, str(tmp_path)).collect():
        assert row.over_limit == (len(word_ids(texts[row.doc_id])) > 2048)


def test_shards_have_multiple_stripes_with_row_indexes_bloom_filters_and_rle(
    spark, tmp_path
):
    docs_df = spark.range(30_000).select(
        col("id").alias("doc_id"), md5(col("id").cast("string")).alias("text")
    )
    token_files.write_token_files(
        docs_df,
        str(tmp_path / "corpus"),
        WORD_BPE,
        end_id=2,
        shards=1,
        stripe_bytes=65_536,
    )
    [shard] = (tmp_path / "corpus/shards").glob("*.orc")
    orc_file = spark._jvm.org.apache.orc.OrcFile
    options = orc_file.readerOptions(spark._jsc.hadoopConfiguration())
    reader = orc_file.createReader(Location(spark, str(shard)).resolve()[1], options)
    footer = reader.rows().readStripeFooter(reader.getStripes()[0])
    streams = {
        (stream.getColumn(), stream.getKind().name())
        for stream in footer.getStreamsList()
    }
    assert (
        len(reader.getStripes()) > 1
        and {(1, "ROW_INDEX"), (1, "BLOOM_FILTER_UTF8")} <= streams
    )
    assert (
        footer.getColumns(footer.getColumnsCount() - 1).getKind().name() == "DIRECT_V2"
    )
