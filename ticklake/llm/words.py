"""Split texts into dictionary-encoded words, so expensive work runs once per distinct word."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from ticklake.llm.tasks import flatten_bytes, lengths_to_offsets, sum_runs

# Byte translation tables that map tab, line feed, vertical tab, form feed and carriage return to spaces.
WHITESPACE_TRANSLATION = bytes.maketrans(b"\t\n\v\f\r", b"     ")
WHITESPACE_LOWERCASE_TRANSLATION = WHITESPACE_TRANSLATION.lower()


@dataclass(frozen=True)
class WordBatch:
    """Dictionary-encoded words. Text ``i`` consists of ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    offsets: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary entry."""
        entries = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, entries), np.uint64, len(entries)
        )


def split_words(
    texts: pa.Array,
    translation: bytes = WHITESPACE_TRANSLATION,
    keep_empty: bool = False,
) -> WordBatch:
    """Split on ASCII whitespace. ``keep_empty`` keeps empty words, so each separator is exactly one character."""
    offsets, data = flatten_bytes(texts)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(data.tobytes().translate(translation)),
    ]
    word_lists = pc.split_pattern(
        pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers), " "
    )
    encoded = pc.dictionary_encode(word_lists.values)
    offsets = word_lists.offsets.to_numpy().astype(np.int64)
    codes = encoded.indices.to_numpy()
    if not keep_empty:
        is_nonempty = codes != pc.index(encoded.dictionary, "").as_py()
        offsets = lengths_to_offsets(sum_runs(is_nonempty, offsets))
        codes = codes[is_nonempty]
    return WordBatch(offsets, codes, encoded.dictionary.cast(pa.string()))


class WordCache:
    """A memory-bounded cache that maps words to computed bytes.

    When full, it evicts the newer half of its entries, since frequent words tend to be inserted first.
    """

    def __init__(
        self,
        compute: Callable[[list[str]], pa.Array],
        capacity_bytes: int = 48 * 1024 * 1024,
    ) -> None:
        self._compute = compute
        self._capacity_bytes = capacity_bytes
        self._words = pa.array([], pa.string())
        self._values = pa.array([], pa.binary())

    def joined(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return per-text offsets and the concatenated values of all words in order, including empty words."""
        words = split_words(texts, keep_empty=True)
        word_offsets, data = flatten_bytes(
            self.lookup(words.vocabulary).cast(pa.large_binary()).take(words.codes)
        )
        return word_offsets[words.offsets], data

    def lookup(self, vocabulary: pa.Array) -> pa.Array:
        """Return the value for each of the given distinct words, computing any cache misses."""
        # Build the hash table from the batch's words, since there are far fewer of them than cached words.
        batch_indices = pc.index_in(self._words, vocabulary).fill_null(-1).to_numpy()
        hits = np.flatnonzero(batch_indices >= 0)
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[batch_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            new_words = vocabulary.take(misses)
            self._words = pa.concat_arrays([self._words, new_words])
            self._values = pa.concat_arrays(
                [
                    self._values,
                    self._compute(new_words.to_numpy(zero_copy_only=False).tolist()),
                ]
            )
        values = self._values.take(cache_indices)
        while self._words.nbytes + self._values.nbytes > self._capacity_bytes:
            half = len(self._words) // 2
            # Copy the data, since a slice would keep the full buffers in memory.
            self._words, self._values = pa.concat_arrays(
                [self._words[:half]]
            ), pa.concat_arrays([self._values[:half]])
        return values
