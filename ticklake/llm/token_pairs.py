"""Encode the same text with two tokenizers: a byte-level BPE ("A") and a SentencePiece BPE ("B").

SentencePiece prepends a space, so A's input gets one too and both encodings decode to the same bytes.
Neither tokenizer merges across word boundaries, so each distinct word is encoded once.
"""

import json
import re
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from ticklake.llm.tasks import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    sum_runs,
)
from ticklake.llm.token_ids import load_tokenizer
from ticklake.llm.words import WordCache

SPACE, PIECE_SPACE = ord(" "), "▁"
# UTF-8 lead bytes of all non-ASCII whitespace characters.
UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
# Cached for any word that fails to round-trip through either tokenizer.
MISMATCH_SENTINEL = np.iinfo(np.int32).max
WORDS_PER_CALL = 4096


@dataclass(frozen=True)
class TokenizerFiles:
    """The contents of both tokenizer files, as sent to the executors."""

    byte_level: str
    sentencepiece: bytes

    @classmethod
    def read(cls, byte_level_file: str, sentencepiece_file: str) -> "TokenizerFiles":
        return cls(
            Path(byte_level_file).read_text(encoding="utf-8"),
            Path(sentencepiece_file).read_bytes(),
        )


@dataclass(frozen=True)
class TokenBatch:
    """One tokenizer's output for a batch. Text ``i`` has ``ids[offsets[i]:offsets[i + 1]]``; ``sizes`` are in bytes."""

    offsets: np.ndarray
    ids: np.ndarray
    sizes: np.ndarray


class TokenizerPair:
    """Encodes batches of texts with both tokenizers, treating special token strings as plain text."""

    def __init__(self, files: TokenizerFiles) -> None:
        self._a = load_tokenizer(files.byte_level)
        self._b = SentencePieceProcessor(model_proto=files.sentencepiece)
        self._a.encode_special_tokens = True
        pieces = [
            self._b.id_to_piece(token_id)
            for token_id in range(self._b.get_piece_size())
        ]
        self.a_bytes, self.b_bytes = (
            self._byte_level_spellings(),
            self._piece_spellings(pieces),
        )
        self._sizes = np.diff(
            flatten_bytes(pa.concat_arrays([self.a_bytes, self.b_bytes]))[0]
        ).astype(np.int32)
        self._by_word = _splits_on_word_boundaries(json.loads(files.byte_level), pieces)
        self._memo = WordCache(self._encode_words)

    def encode(self, texts: pa.Array) -> tuple[TokenBatch, TokenBatch]:
        """Return the A and B tokens. Texts that are empty or fail to round-trip through either tokenizer get none."""
        text_offsets, words = self._words(texts)
        dictionary_array = pc.dictionary_encode(words)
        encoded = (
            self._memo.lookup(dictionary_array.dictionary)
            .cast(pa.large_binary())
            .take(dictionary_array.indices)
        )
        word_offsets, data = flatten_bytes(encoded)
        offsets = word_offsets[text_offsets] // 4
        codes = data.view(np.int32)
        if (is_mismatch := codes == MISMATCH_SENTINEL).any():
            is_lossless = sum_runs(is_mismatch, offsets) == 0
            codes = codes[np.repeat(is_lossless, np.diff(offsets))]
            offsets = lengths_to_offsets(np.diff(offsets) * is_lossless)
        in_a = codes < len(self.a_bytes)
        a_offsets = lengths_to_offsets(sum_runs(in_a, offsets))
        a_codes = codes[in_a]
        b_codes = codes[~in_a]
        return (
            TokenBatch(a_offsets, a_codes, self._sizes[a_codes]),
            TokenBatch(
                offsets - a_offsets, b_codes - len(self.a_bytes), self._sizes[b_codes]
            ),
        )

    def _words(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return per-text offsets and words, prepending a space and splitting before each single word-initial space."""
        offsets, data = flatten_bytes(texts)
        is_nonempty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][is_nonempty], SPACE)
        offsets = offsets + lengths_to_offsets(is_nonempty)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_word and len(data):
            can_start_word = np.arange(256) > SPACE
            can_start_word[list(UNICODE_SPACE_LEAD_BYTES)] = False
            is_boundary[1:-2] = (
                (data[1:-1] == SPACE) & (data[:-2] != SPACE) & can_start_word[data[2:]]
            )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return np.searchsorted(boundaries, offsets), to_binary_array(
            boundaries, data
        ).view(pa.string())

    def _encode_words(self, words: list[str]) -> pa.Array:
        starts = range(0, len(words), WORDS_PER_CALL)
        return pa.concat_arrays(
            [
                self._encode_some(words[start : start + WORDS_PER_CALL])
                for start in starts
            ]
        )

    def _encode_some(self, words: list[str]) -> pa.Array:
        """Encode each word as packed int32 values: its A ids, then its B ids offset by A's vocabulary size."""
        tokenizer_outputs = [
            (
                [
                    encoding.ids
                    for encoding in self._a.encode_batch_fast(
                        words, add_special_tokens=False
                    )
                ],
                self.a_bytes,
            ),
            (self._b.encode([word[1:] for word in words], num_threads=1), self.b_bytes),
        ]
        expected = pa.array(words, pa.binary())
        is_lossless = pa.scalar(True)
        packed = []
        for (id_lists, token_bytes), id_offset in zip(
            tokenizer_outputs, (0, len(self.a_bytes))
        ):
            offsets = lengths_to_offsets(list(map(len, id_lists)))
            ids = np.fromiter(chain.from_iterable(id_lists), np.int32)
            byte_offsets, decoded = flatten_bytes(token_bytes.take(ids))
            is_lossless = pc.and_(
                is_lossless,
                pc.equal(to_binary_array(byte_offsets[offsets], decoded), expected),
            )
            packed.append(to_binary_array(offsets, ids + np.int32(id_offset)))
        return pc.if_else(
            is_lossless,
            pc.binary_join_element_wise(*packed, b""),
            np.int32(MISMATCH_SENTINEL).tobytes(),
        )

    def _byte_level_spellings(self) -> pa.Array:
        """Decode each A id to bytes. The vocabulary maps printable bytes to themselves and others to U+0100 onwards."""
        escaped_bytes = [
            byte for byte in range(256) if byte == SPACE or not chr(byte).isprintable()
        ]
        byte_decoder = {256 + i: byte for i, byte in enumerate(escaped_bytes)}
        added_tokens = self._a.get_added_tokens_decoder()

        def decode_token(token_id: int) -> bytes:
            token = self._a.id_to_token(token_id) or ""
            return (
                token.encode()
                if token_id in added_tokens
                else token.translate(byte_decoder).encode("latin-1")
            )

        return pa.array(
            map(decode_token, range(max(self._a.get_vocab().values()) + 1)), pa.binary()
        )

    def _piece_spellings(self, pieces: list[str]) -> pa.Array:
        """Decode each B id to bytes. A byte-fallback piece ``<0xHH>`` decodes to that single byte."""
        token_bytes = [
            (
                bytes.fromhex(piece[3:5])
                if self._b.is_byte(token_id)
                else piece.replace(PIECE_SPACE, " ").encode()
            )
            for token_id, piece in enumerate(pieces)
        ]
        return pa.array(token_bytes, pa.binary())


def _splits_on_word_boundaries(byte_level_config: dict, pieces: list[str]) -> bool:
    """Check that both tokenizers always start a token at a word's leading space. If not, texts are encoded whole."""
    pre_tokenizer = byte_level_config["pre_tokenizer"] or {}
    return (
        byte_level_config["normalizer"] is None
        and (pre_tokenizer.get("type"), pre_tokenizer.get("use_regex"))
        == ("ByteLevel", True)
        and all(token["special"] for token in byte_level_config["added_tokens"])
        and not any(
            re.search(f"[^{PIECE_SPACE}]{PIECE_SPACE}", piece) for piece in pieces
        )
    )
