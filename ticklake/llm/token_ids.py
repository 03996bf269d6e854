"""Encode text to token ids with the tokenizers library, for sequence packing and token files."""

import json
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from ticklake.llm.tasks import to_binary_array, lengths_to_offsets, get_worker_resource
from ticklake.llm.words import WordCache

TOKEN_ID_DTYPE = np.dtype("<u4")
# Pre-tokenizer pattern for word-level BPE: contractions, letters, single digits and other symbols.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
WORDS_PER_CALL = 512


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer file's contents to the executors. The size scales with the vocabulary."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


def supports_per_word_encoding(tokenizer_json: str) -> bool:
    """Check whether the tokenizer drops whitespace, so words can be encoded independently and concatenated."""
    config = json.loads(tokenizer_json)
    steps = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    return (
        (config["normalizer"] or {}).get("normalizers") == WORD_NORMALIZERS
        and [step["type"] for step in steps] == ["Split", "ByteLevel"]
        and steps[0]
        == {
            "type": "Split",
            "pattern": {"Regex": WORD_PATTERN},
            "behavior": "Removed",
            "invert": True,
        }
        and not (steps[1]["add_prefix_space"] or steps[1]["use_regex"])
        and not any(
            character.isspace()
            for token in config["added_tokens"]
            for character in token["content"]
        )
    )


def load_tokenizer(tokenizer_json: str) -> Tokenizer:
    """Load a tokenizer from JSON with truncation and padding disabled."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class BatchEncoder:
    """Encodes batches of texts, matching the tokenizers library with ``add_special_tokens=False``.

    If the tokenizer supports it, each distinct word is encoded once and cached, which is several times faster.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = load_tokenizer(tokenizer_json)
        self._memo = None
        if supports_per_word_encoding(tokenizer_json):
            # Words never contain a newline, so a newline special token can delimit each word's ids.
            self._tokenizer.add_special_tokens(["\n"])
            self._memo = WordCache(self._encode_words)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return per-text offsets and a flat array of token ids, with ``end_id`` appended to each text."""
        if self._memo:
            offsets, data = self._memo.joined(texts)
            offsets = offsets // TOKEN_ID_DTYPE.itemsize
            ids = data.view(TOKEN_ID_DTYPE)
        else:
            offsets, ids = self._encode_whole(texts.to_pylist())
        return offsets + np.arange(len(offsets)), np.insert(ids, offsets[1:], end_id)

    def _encode_whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        id_lists = [
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        ]
        return lengths_to_offsets([len(ids) for ids in id_lists]), np.fromiter(
            chain.from_iterable(id_lists), TOKEN_ID_DTYPE
        )

    def _encode_words(self, words: list[str]) -> pa.Array:
        chunks = [
            "\n".join([*words[i : i + WORDS_PER_CALL], ""])
            for i in range(0, len(words), WORDS_PER_CALL)
        ]
        _, ids = self._encode_whole(chunks)
        is_delimiter = ids == self._tokenizer.token_to_id("\n")
        return to_binary_array(
            np.concatenate([[0], np.flatnonzero(is_delimiter) - np.arange(len(words))]),
            ids[~is_delimiter],
        )


def get_encoder(tokenizer_json: str) -> BatchEncoder:
    """Return the worker process's shared encoder, so its cache is reused across tasks."""
    return get_worker_resource(BatchEncoder, tokenizer_json)
