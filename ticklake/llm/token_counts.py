"""Compute the exact token count of every prefix of a text using dynamic programming.

Tokenizing a prefix does not always give a prefix of the full text's tokens: truncating a word changes its
merges, and a longer prefix can have fewer tokens. The prefix table is therefore built at two levels.

- A prefix's count is the sum over its complete words plus the count of the trailing partial word.
- Within a word, each prefix reuses the previous prefix's tokens and re-merges only a suffix. A token list
  is a valid BPE encoding if and only if every adjacent pair is (Berglund and van der Merwe, "Formalizing
  BPE Tokenization", 2023), so backtracking can stop at a token that the new merges leave unchanged.

The table is delta-encoded: one signed byte per character holds the change in token count.
"""

import json
import re
import sys
import unicodedata
from array import array
from bisect import bisect_right
from collections.abc import Callable, Iterator, Sequence
from itertools import combinations
from operator import sub

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.normalizers import NFC

from ticklake.llm.tasks import (
    to_binary_array,
    flatten_bytes,
    map_text_batches,
    sum_runs,
    select_texts,
    get_worker_resource,
)
from ticklake.llm.token_ids import (
    supports_per_word_encoding,
    load_tokenizer,
    broadcast_tokenizer,
)
from ticklake.llm.words import WordCache

# Mirrors the pre-tokenizer's split on character classes: letter (L), digit (N), whitespace (S) or other (O).
CHAR_CLASS_RUN_PATTERN = re.compile(r"L+|N|S|O+")
CONTRACTION_PATTERN = re.compile(r"'(?:s|t|re|ve|m|ll|d)", re.IGNORECASE | re.ASCII)
MAX_CONTRACTION_LENGTH = 3
MAX_CACHED_SUFFIXES = 200_000
# Characters compose with fewer than LEADING_MARKS marks. Grapheme clusters are pruned after growing by THINNING_STEP.
LEADING_MARKS, THINNING_STEP = 4, 8
# Combining marks with the lowest and highest combining class.
INNERMOST_MARK = "\u0334"
OUTERMOST_MARK = "\u0345"


class PrefixTokenCounter:
    """Builds prefix token count tables for a word-level BPE tokenizer."""

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        self._tokenizer = load_tokenizer(tokenizer_json)
        special_patterns = [
            re.escape(token["content"]) for token in config["added_tokens"]
        ]
        self._special = re.compile(
            f"({'|'.join(sorted(special_patterns, key=len, reverse=True)) or '(?!)'})"
        )
        # Mid-word tokens have no end-of-word suffix (_open); the tokenizer's model (_closed) adds it to the last token.
        merges = [
            tuple(pair.split(" ") if isinstance(pair, str) else pair)
            for pair in config["model"]["merges"]
        ]
        self._open, self._closed = (
            BPE(config["model"]["vocab"], merges),
            self._tokenizer.model,
        )
        # Tokenizer for text that is already normalized and contains no special tokens.
        self._bare = Tokenizer(self._closed)
        self._bare.pre_tokenizer = self._tokenizer.pre_tokenizer
        self._tails: dict[
            tuple[str, str, str], tuple[tuple[str, ...], int] | tuple[()]
        ] = {}
        self._kinds, self._spellings = _LazyTranslationTable(
            self._kind
        ), _LazyTranslationTable(self._spelling)
        self._compose, self._mark_classes = NFC().normalize_str, _LazyTranslationTable(
            self._mark_class
        )
        self._joined_bytes = {left[-1] + right[0] for left, right in merges}
        self._memo = WordCache(
            lambda words: pa.array(map(self._word_steps, words), pa.binary())
        )

    def steps(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return per-text offsets and a flat array of per-character token count deltas."""
        offsets, data = self._memo.joined(texts)
        return offsets - np.arange(len(offsets)), np.delete(
            data.view(np.int8), offsets[1:] - 1
        )

    def _word_steps(self, word: str) -> bytes:
        """Return the deltas for a word and its trailing separator, which ``steps`` drops at the end of a text."""
        segments = [*self._special.split(word), ""]
        counts = [0]
        for plain_text, special_token in zip(segments[::2], segments[1::2]):
            # An incomplete special token is tokenized as plain text.
            base_count, segment_counts = counts[-1], self._plain_counts(
                plain_text + special_token[:-1]
            )
            counts += [base_count + count for count in segment_counts[1:]]
            if special_token:
                counts.append(base_count + segment_counts[len(plain_text)] + 1)
        return array("b", [*map(sub, counts[1:], counts), 0]).tobytes()

    def _plain_counts(self, word: str) -> list[int]:
        """Count the tokens in each prefix of a word with no special tokens, starting with the empty prefix."""
        if (
            word.isascii()
            or unicodedata.is_normalized("NFC", word)
            and len(word.lower()) == len(word)
        ):
            return self._normal_counts(word)
        # Combining marks compose with the preceding character, so only prefixes ending on a grapheme cluster
        # boundary are prefixes of the normalized word. All others need their trailing tokens re-merged.
        normalize = self._tokenizer.normalizer.normalize_str
        clusters = regex.findall(r"\X", word)
        normalized_clusters = [normalize(cluster) for cluster in clusters]
        normalized = "".join(normalized_clusters)
        normalized_counts = self._normal_counts(normalized)
        count_with_suffix = self._other_endings(normalized)
        counts, pos = [0], 0
        for cluster, normalized_cluster in zip(clusters, normalized_clusters):
            counts += [
                count_with_suffix(pos, normalize(pruned)) + n_removed
                for pruned, n_removed in self._stand_ins(cluster)
            ]
            pos += len(normalized_cluster)
            counts.append(normalized_counts[pos])
        return counts

    def _stand_ins(self, cluster: str) -> Iterator[tuple[str, int]]:
        """Yield each proper prefix of a grapheme cluster in pruned form, with the number of tokens removed."""
        pruned = ""
        total_removed = 0
        max_length = THINNING_STEP
        for character in cluster[:-1]:
            pruned += character
            if len(pruned) > max_length:
                pruned, n_removed = self._thinned(self._compose(pruned))
                total_removed = total_removed + n_removed
                max_length = len(pruned) + THINNING_STEP
            yield pruned, total_removed

    def _thinned(self, nfc_cluster: str) -> tuple[str, int]:
        """Prune marks that later marks cannot affect; return the pruned cluster and the number of tokens removed.

        Normalization inserts a new mark after the last one of the same combining class. A mark in the interior
        of such a run therefore keeps its neighbors and, unless it merges with them, its tokens.
        """
        retained, n_removed = [], 0
        for mark, next_mark in zip(nfc_cluster, nfc_cluster[1:]):
            context = "".join([*retained[-LEADING_MARKS:], mark, next_mark])
            is_interior = (
                len(retained) >= LEADING_MARKS
                and len(set(context.translate(self._mark_classes))) == 1
            )
            if is_interior and all(
                self._stay_apart(*pair) for pair in combinations(context[-3:], 2)
            ):
                n_removed += len(self._open.tokenize(self._spellings[ord(mark)]))
            else:
                retained.append(mark)
        return "".join([*retained, nfc_cluster[-1]]), n_removed

    def _stay_apart(self, left: str, right: str) -> bool:
        """Check that two adjacent symbols are neither composed by NFC nor merged by BPE."""
        if (pair := left + right).translate(self._kinds) != "OO" or self._compose(
            pair
        ) != pair:
            return False
        return (
            self._spellings[ord(left)][-1] + self._spellings[ord(right)][0]
            not in self._joined_bytes
        )

    def _mark_class(self, character: str) -> str:
        """Return the combining class as a character, using 0 for marks newer than the tokenizer's Unicode version."""
        pairs = character + INNERMOST_MARK, OUTERMOST_MARK + character
        return chr(
            unicodedata.combining(character)
            if any(self._compose(pair) != pair for pair in pairs)
            else 0
        )

    def _other_endings(self, normalized: str) -> Callable[[int, str], int]:
        """Build a token counter for ``normalized[:length] + suffix`` that backtracks only to an unchanged token."""
        encoding = self._bare.encode(normalized)
        ids, spans = encoding.ids, encoding.offsets
        starts = [start for start, _ in spans]

        def count_with_suffix(length: int, suffix: str) -> int:
            for token_index in range(
                bisect_right(starts, length - MAX_CONTRACTION_LENGTH) - 1, 0, -1
            ):
                if starts[token_index] >= spans[token_index - 1][1]:
                    suffix_ids = self._bare.encode(
                        normalized[starts[token_index] : length] + suffix
                    ).ids
                    if suffix_ids[0] == ids[token_index]:
                        return token_index + len(suffix_ids)
            return len(self._bare.encode(normalized[:length] + suffix))

        return count_with_suffix

    def _normal_counts(self, word: str) -> list[int]:
        """Count the tokens in each prefix of a word whose characters normalize independently."""
        char_classes, counts, pos = word.translate(self._kinds), [0], 0
        while pos < len(word):
            base_count = counts[-1]
            if word[pos] == "'" and (
                contraction := CONTRACTION_PATTERN.match(word, pos)
            ):
                prefixes = [
                    word[pos:end].lower()
                    for end in range(pos + 1, contraction.end() + 1)
                ]
                counts += [
                    base_count + len(self._bare.encode(prefix)) for prefix in prefixes
                ]
            elif char_classes[pos] == "S":
                counts.append(base_count)
            else:
                self._extend_by_run(
                    counts,
                    word[pos : CHAR_CLASS_RUN_PATTERN.match(char_classes, pos).end()],
                )
            pos = len(counts) - 1
        return counts

    def _extend_by_run(self, counts: list[int], run: str) -> None:
        """Append the token count after each character of a run that BPE treats as one pre-token."""
        base_count = counts[-1] - 2
        suffix_cache = self._tails
        tokens = ["", ""]
        for character in run:
            key = tokens[-2], tokens[-1], character
            merged = suffix_cache.get(key)
            if merged is None:
                if len(suffix_cache) >= MAX_CACHED_SUFFIXES:
                    suffix_cache.clear()
                merged = suffix_cache[key] = self._merge_tail(key[:2], character)
            lookback = 2
            while not merged:
                lookback += 1
                merged = self._merge_tail(tokens[-lookback:], character)
            counts.append(base_count + len(tokens) - lookback + merged[1])
            tokens[-lookback:] = merged[0]

    def _merge_tail(
        self, suffix_tokens: Sequence[str], character: str
    ) -> tuple[tuple[str, ...], int] | tuple[()]:
        """Re-merge a suffix with one more character; return its tokens and the token count if the run ends there.

        Returns an empty tuple if the merges change the first token, meaning a longer suffix is needed. The two
        empty strings that pad the start of a run are never merged.
        """
        padding = ("",) * suffix_tokens.count("")
        text = "".join(suffix_tokens) + self._spellings[ord(character)]
        mid_word_tokens = [
            sys.intern(token.value) for token in self._open.tokenize(text)
        ]
        word_end_tokens = self._closed.tokenize(text)
        if (
            not padding
            and not mid_word_tokens[0] == word_end_tokens[0].value == suffix_tokens[0]
        ):
            return ()
        return (*padding, *mid_word_tokens), len(padding) + len(word_end_tokens)

    def _kind(self, character: str) -> str:
        """Classify a character using the tokenizer itself to avoid Unicode version mismatches."""
        normalized = self._tokenizer.normalizer.normalize_str(character)
        split = self._tokenizer.pre_tokenizer.pre_tokenize_str
        if not split(normalized):
            return "S"
        return (
            "N"
            if len(split(normalized * 2)) == 2
            else "L" if len(split("a" + normalized)) == 1 else "O"
        )

    def _spelling(self, character: str) -> str:
        normalized = self._tokenizer.normalizer.normalize_str(character)
        return "".join(
            piece
            for piece, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        )


class _LazyTranslationTable(dict):
    """A ``str.translate`` table that computes and caches each code point's entry on first access."""

    def __init__(self, translate_char: Callable[[str], str]) -> None:
        self._describe = translate_char

    def __missing__(self, code_point: int) -> str:
        self[code_point] = self._describe(chr(code_point))
        return self[code_point]


def get_prefix_counter(tokenizer_json: str) -> PrefixTokenCounter:
    """Return the worker process's shared counter, so its caches are reused across tasks."""
    return get_worker_resource(PrefixTokenCounter, tokenizer_json)


def build_prefix_tables(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and the prefix table ``steps`` for each row.

    Counts match the tokenizers library with ``add_special_tokens=False``; a special token in the text counts
    as one token. Empty or null text gives zero tokens and an empty table. Rows are processed independently, so
    duplicates and null ids are preserved. The tokenizer must be a word-level BPE. Runtime is linear in text
    length, except within runs of combining marks that the vocabulary merges with each other.
    """
    tokenizer_broadcast = broadcast_tokenizer(documents.sparkSession, tokenizer_file)
    if not supports_per_word_encoding(tokenizer_broadcast.value):
        raise ValueError(f"{tokenizer_file} is not a word-level BPE tokenizer")

    def build_table_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counter = get_prefix_counter(tokenizer_broadcast.value)
        for batch in batches:
            offsets, steps = counter.steps(batch["text"])
            columns = {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(flatten_bytes(batch["text"])[0]),
                "n_tokens": sum_runs(steps, offsets),
                "steps": to_binary_array(offsets, steps),
            }
            yield pa.record_batch(columns)

    return map_text_batches(
        select_texts(documents),
        build_table_batches,
        "doc_id long, n_bytes long, n_tokens long, steps binary",
    )


def count_prefix_tokens(steps: Column, prefix_length: Column) -> Column:
    """Count the tokens in the first ``prefix_length`` code points using a prefix table."""

    def count_tokens(table: np.ndarray, length: int) -> int:
        return int(table[: max(length, 0)].sum())

    return _query_prefix_table(count_tokens, steps, prefix_length)


def max_prefix_length(steps: Column, token_budget: Column) -> Column:
    """Return the length, in code points, of the longest prefix with at most ``token_budget`` tokens."""

    def find_max_length(table: np.ndarray, max_tokens: int) -> int:
        valid_positions = np.flatnonzero(np.cumsum(table) <= max_tokens)
        return int(valid_positions[-1]) + 1 if len(valid_positions) else 0

    return _query_prefix_table(find_max_length, steps, token_budget)


def _query_prefix_table(
    query_fn: Callable[[np.ndarray, int], int], steps: Column, argument: Column
) -> Column:
    """Apply ``query_fn`` to each row's prefix table and argument, returning null if either is null."""

    @arrow_udf("long")
    def query_udf(tables: pa.Array, arguments: pa.Array) -> pa.Array:
        rows = zip(tables.to_pylist(), arguments.to_pylist())
        results = [
            None if None in row else query_fn(np.frombuffer(row[0], np.int8), row[1])
            for row in rows
        ]
        return pa.array(results, pa.int64())

    return query_udf(steps, argument.cast("long"))
