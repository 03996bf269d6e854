"""Byte-level BPE tokenization using tiktoken and a local rank file.

Long texts are encoded in chunks that end on boundaries of the split pattern, so the ids are the same as for
the whole text. Decoding concatenates the tokens' raw bytes, since a token may hold only part of a character.
"""

import base64
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from ticklake.llm.tasks import (
    to_binary_array,
    flatten_bytes,
    map_text_batches,
    lengths_to_offsets,
    ship_library,
    select_texts,
)

# The pre-tokenization pattern that the rank files were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# A SPLIT_PATTERN match never crosses from non-whitespace into whitespace, or from a letter or digit into
# punctuation. This relies only on characters whose class is the same in every Unicode version.
SAFE_BOUNDARY_PATTERN = re.compile(
    r"(?<=\S)(?=[ \t\r\n])|(?<=[0-9A-Za-zぁ-ゖ一-龥])(?=[!-/:-@、。，])"
)
CHUNK_CHARACTERS = 16_384
# tiktoken's regex engine overflows its stack on about a million consecutive whitespace characters.
LONG_WHITESPACE_PATTERN = regex.compile(r"(?<!\s)\s{65536,}")
TOKEN_ID_DTYPE = np.dtype("<u4")


def split_at_safe_boundaries(
    text: str, chunk_size: int = CHUNK_CHARACTERS
) -> Iterator[str]:
    """Yield chunks of ``text``, splitting at the first safe boundary after every ``chunk_size`` characters."""
    start = 0
    while boundary := SAFE_BOUNDARY_PATTERN.search(text, start + chunk_size):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


class Codec:
    """BPE encoder and decoder for one rank file, without special tokens."""

    def __init__(self, rank_file: bytes) -> None:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, rank_file.splitlines())
        }
        self._by_pattern = tiktoken.Encoding(
            "text", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._ranks = ranks
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
            pa.large_binary(),
        )

    def encode(self, text: str, part_size: int = CHUNK_CHARACTERS) -> np.ndarray:
        """Return the token ids of the full text."""
        return np.concatenate(
            [
                ids
                for chunk in split_at_safe_boundaries(text, part_size)
                for ids in self._encode_part(chunk)
            ]
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each row of packed ids to bytes, preserving nulls. Unknown ids raise an error."""
        offsets, packed = flatten_bytes(ids.fill_null(b""))
        tokens = self._tokens.take(packed.view(TOKEN_ID_DTYPE))
        if tokens.null_count:
            raise ValueError("The rank file lacks one of these ids")
        token_offsets, data = flatten_bytes(tokens)
        decoded = to_binary_array(
            token_offsets[offsets // TOKEN_ID_DTYPE.itemsize], data
        )
        return decoded.take(
            pa.array(
                np.arange(len(ids)), mask=ids.is_null().to_numpy(zero_copy_only=False)
            )
        )

    def _encode_part(self, chunk: str) -> Iterator[np.ndarray]:
        start = 0
        for whitespace in (
            LONG_WHITESPACE_PATTERN.finditer(chunk) if len(chunk) > 65536 else ()
        ):
            # As in SPLIT_PATTERN, leave the last whitespace character for the text that follows.
            end = whitespace.end() - (whitespace.end() < len(chunk))
            unsplit_encoding = tiktoken.Encoding(
                "piece",
                pat_str=r"(?s).+",
                mergeable_ranks=self._ranks,
                special_tokens={},
            )
            yield self._by_pattern.encode_to_numpy(
                chunk[start : whitespace.start()], disallowed_special=()
            )
            yield unsplit_encoding.encode_to_numpy(
                chunk[whitespace.start() : end], disallowed_special=()
            )
            start = end
        yield self._by_pattern.encode_to_numpy(chunk[start:], disallowed_special=())


@lru_cache(maxsize=1)
def codec_for(rank_file: bytes) -> Codec:
    """Return the codec for ``rank_file``, caching one instance per worker process."""
    return Codec(rank_file)


def encode_documents(documents: DataFrame, rank_file: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``n_tokens`` and ``ids`` (packed little-endian uint32).

    Empty or null text produces no ids. Strings such as ``<|endoftext|>`` are treated as ordinary text. Rows are
    processed independently, so duplicate rows and null ids are preserved.
    """
    ranks_broadcast = documents.sparkSession.sparkContext.broadcast(
        Path(rank_file).read_bytes()
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_for(ranks_broadcast.value)
        for batch in batches:
            encoded = [codec.encode(text) for text in batch["text"].to_pylist()]
            offsets = lengths_to_offsets([len(ids) for ids in encoded])
            ids = to_binary_array(
                offsets, np.concatenate(encoded).astype(TOKEN_ID_DTYPE, copy=False)
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_tokens": np.diff(offsets), "ids": ids}
            )

    return map_text_batches(
        select_texts(documents),
        encode_batches,
        "doc_id long, n_tokens long, ids binary",
    )


def decode_documents(encoded: DataFrame, rank_file: str) -> DataFrame:
    """Add a ``decoded`` column with the raw bytes of ``ids``, which may not be valid UTF-8. Nulls are preserved."""
    return encoded.withColumn(
        "decoded", decode_token_ids(encoded.sparkSession, col("ids"), rank_file)
    )


def decode_token_ids(spark: SparkSession, ids: Column, rank_file: str) -> Column:
    """Decode a column of packed token ids to raw bytes."""
    ship_library(spark)
    ranks_broadcast = spark.sparkContext.broadcast(Path(rank_file).read_bytes())

    @arrow_udf("binary")
    def decode(packed: pa.Array) -> pa.Array:
        codec = codec_for(ranks_broadcast.value)
        return pa.concat_arrays(
            [
                codec.decode(packed[start : start + 256])
                for start in range(0, len(packed) or 1, 256)
            ]
        )

    return decode(ids)
