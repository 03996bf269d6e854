"""Test token alignment against a pure-Python reference that runs both tokenizer libraries on full texts."""

import hashlib
import json
from collections import Counter
from dataclasses import replace
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from ticklake.llm import alignment, queries
from ticklake.llm.tasks import resolve_tokenizer_path
from ticklake.llm.token_pairs import TokenizerFiles, TokenizerPair

TOKENIZER_FILES = resolve_tokenizer_path(
    queries.BYTE_LEVEL_BPE
), resolve_tokenizer_path(queries.PIECE_BPE)
A = Tokenizer.from_file(TOKENIZER_FILES[0])
B = SentencePieceProcessor(model_file=TOKENIZER_FILES[1])
A.encode_special_tokens = True
TEXTS = [
    *EDGE_CASE_TEXTS,
    " ",
    "  two before, two  between, one after ",
    "a \u00a0b \u3000 c\u2003 d \u0085 e \n f\n\n g \r\n",
    "<s>plain</s> <unk> <0x41>",
    "a piece's own ▁ space is not spelled back",
    "Привет, мир! Это проверка.",
    generate_text(1, 3000),
    generate_text(2, 40),
    generate_text(2, 40),
]
TEXT_FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "\u00a0",
    "▁",
    "a",
    "the",
    "'s",
    "7",
    "!",
    "é",
    "я",
    "漢",
    "😀",
    "<s>",
    "\x1c",
]


def plain_groups(text: str | None) -> list[tuple[int, list[int], list[int]]]:
    """Return each alignment group's end byte offset and its token ids from both tokenizers."""
    prefixed_text = " " + (text or "")
    a_encoding = A.encode(prefixed_text, add_special_tokens=False)
    b_encoding = B.encode(text or "")
    pieces = [B.id_to_piece(token_id) for token_id in b_encoding]
    piece_bytes = [
        (
            bytes([int(piece[1:-1], 16)])
            if B.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in zip(b_encoding, pieces)
    ]
    if b"".join(piece_bytes) != prefixed_text.encode():
        return []
    a_id_by_end = dict(zip(accumulate(map(len, a_encoding.tokens)), a_encoding.ids))
    b_id_by_end = dict(zip(accumulate(map(len, piece_bytes)), b_encoding))
    groups, a_ids, b_ids = [], [], []
    for end in sorted({*a_id_by_end, *b_id_by_end}):
        a_ids += [a_id_by_end[end]] if end in a_id_by_end else []
        b_ids += [b_id_by_end[end]] if end in b_id_by_end else []
        if end in a_id_by_end and end in b_id_by_end:
            groups.append((end - 1, a_ids, b_ids))
            a_ids, b_ids = [], []
    return groups


def reference_alignment_rows(rows: list[tuple[int | None, str | None]]) -> list[tuple]:
    aligned = [(doc_id, plain_groups(text)) for doc_id, text in rows]
    link_counts = Counter((a[-1], b[-1]) for _, groups in aligned for _, a, b in groups)
    max_counts = Counter()
    for (_, b_id), count in link_counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)

    def summarize_groups(groups: list) -> tuple:
        serialized = ";".join(
            f"{','.join(map(str, a))}|{','.join(map(str, b))}" for _, a, b in groups
        )
        return (
            sum(len(a) for _, a, _ in groups),
            sum(len(b) for _, _, b in groups),
            len(groups),
            len(groups),
            sum(link_counts[a[-1], b[-1]] == max_counts[b[-1]] for _, a, b in groups),
            sum(link_counts[a[-1], b[-1]] for _, a, b in groups),
            hashlib.sha256(serialized.encode()).hexdigest() if groups else "",
        )

    return [(doc_id, *summarize_groups(groups)) for doc_id, groups in aligned]


@pytest.fixture(scope="module")
def pair() -> TokenizerPair:
    return TokenizerPair(TokenizerFiles.read(*TOKENIZER_FILES))


def assert_encoding_matches_libraries(
    tokenizers: TokenizerPair, texts: list[str]
) -> None:
    for side, tokens in enumerate(tokenizers.encode(pa.array(texts, pa.string())), 1):
        actual = [
            tokens.ids[start:stop].tolist()
            for start, stop in zip(tokens.offsets, tokens.offsets[1:])
        ]
        assert actual == [
            [token_id for group in plain_groups(text) for token_id in group[side]]
            for text in texts
        ]


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=8,
    )
)
def test_per_word_encoding_matches_full_text_encoding(pair, texts):
    assert_encoding_matches_libraries(pair, texts)


def test_falls_back_to_full_text_encoding_when_tokenizer_may_merge_words():
    files = TokenizerFiles.read(*TOKENIZER_FILES)
    config = json.loads(files.byte_level) | {
        "normalizer": {"type": "Sequence", "normalizers": []}
    }
    full_text_pair = TokenizerPair(replace(files, byte_level=json.dumps(config)))
    assert_encoding_matches_libraries(full_text_pair, [text or "" for text in TEXTS])


def test_label_groups_handles_very_long_groups():
    # Two-byte tokens offset by one byte share no boundary until the last byte.
    a_groups, b_groups = alignment.label_groups(
        np.array([2] * 100_000 + [1, 2]), np.array([1] + [2] * 99_999 + [1, 3])
    )
    assert a_groups.tolist() == [0] * 100_000 + [1, 1] and b_groups.tolist() == [
        0
    ] * 100_001 + [1]


def test_explode_groups_returns_token_ids_and_spans(spark):
    aligned = alignment.align_documents(
        documents(spark, list(enumerate(TEXTS)), "groups", "links"), *TOKENIZER_FILES
    )
    expected = [
        (
            doc_id,
            group_index,
            groups[group_index - 1][0] if group_index else -1,
            *groups[group_index],
        )
        for doc_id, groups in enumerate(map(plain_groups, TEXTS))
        for group_index in range(len(groups))
    ]
    assert sorted(map(tuple, alignment.explode_groups(aligned).collect())) == expected


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [*enumerate(TEXTS), (3, "word"), (None, "z" * 30_000)]]
)
def test_token_alignments_query_matches_reference(spark, tmp_path, rows):
    documents(spark, rows, "n_best", "meta.url").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert Counter(
        map(tuple, queries.token_alignments(spark, str(tmp_path)).collect())
    ) == Counter(reference_alignment_rows(rows))


def test_score_links_uses_external_counts_and_treats_ties_as_best(spark):
    (_, [a_id], [b_id]), _ = plain_groups("the cat")
    link_counts = spark.createDataFrame(
        [(a_id, b_id, 7), (a_id + 1, b_id, 7)], "a_id int, b_id int, links long"
    )
    aligned = alignment.align_documents(
        documents(spark, [(1, "the cat")]), *TOKENIZER_FILES
    )
    assert alignment.score_links(aligned, link_counts).select(
        "n_links", "n_best", "count_sum"
    ).collect() == [(2, 1, 7)]
