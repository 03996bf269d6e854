"""Passage-level feature extraction based on character classes, word shapes and repetition."""

import numpy as np
import pyarrow as pa

from ticklake.llm.tasks import (
    flatten_bytes,
    splitmix64,
    lengths_to_offsets,
    offsets_to_run_indices,
    sum_runs,
)
from ticklake.llm.words import WordBatch, split_words

PASSAGE_WORDS = 64
WORD_HASH_BUCKETS = 16
LOWER, UPPER, DIGIT, STOP, PAUSE, BEYOND_ASCII, SYMBOL = range(7)
NUM_WORD_SHAPES = 6
NUM_FEATURES = (SYMBOL + 1) + NUM_WORD_SHAPES + 3 + WORD_HASH_BUCKETS + 4


def _build_byte_classes() -> np.ndarray:
    classes = np.full(256, SYMBOL, np.uint8)
    classes[ord("a") : ord("z") + 1], classes[ord("A") : ord("Z") + 1] = LOWER, UPPER
    classes[ord("0") : ord("9") + 1], classes[128:] = DIGIT, BEYOND_ASCII
    classes[list(b".?!")], classes[list(b",;:")] = STOP, PAUSE
    return classes


BYTE_CLASSES = _build_byte_classes()


def encode_passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return per-text row offsets and a feature matrix with one row of ``NUM_FEATURES`` values per passage.

    Each text is split evenly into passages of at most ``PASSAGE_WORDS`` words, without truncation.
    A text with no words yields one empty passage.
    """
    words = split_words(texts)
    text_lengths = np.diff(words.offsets)
    passage_offsets = lengths_to_offsets(
        np.maximum(-(-text_lengths // PASSAGE_WORDS), 1)
    )
    passage_to_text = offsets_to_run_indices(passage_offsets)
    passage_indices = np.arange(len(passage_to_text)) - passage_offsets[passage_to_text]
    passage_counts = np.diff(passage_offsets)[passage_to_text]
    word_bounds = np.append(
        words.offsets[passage_to_text]
        + passage_indices * text_lengths[passage_to_text] // passage_counts,
        len(words.codes),
    )
    word_to_passage = offsets_to_run_indices(word_bounds)
    passage_lengths = np.diff(word_bounds)

    word_class_counts, shape_flags = _compute_word_features(words.vocabulary)
    passage_class_counts = np.column_stack(
        [sum_runs(column[words.codes], word_bounds) for column in word_class_counts]
    )
    num_bytes = passage_class_counts.sum(axis=1)
    buckets = (words.hashes() % np.uint64(WORD_HASH_BUCKETS)).astype(np.int64)[
        words.codes
    ]
    word_feature_counts = np.column_stack(
        [
            *(sum_runs(flags[words.codes], word_bounds) for flags in shape_flags),
            *(
                sum_runs(flags, word_bounds)
                for flags in _compute_repetition_flags(
                    words, word_to_passage, passage_to_text[word_to_passage]
                )
            ),
            np.bincount(
                word_to_passage * WORD_HASH_BUCKETS + buckets,
                minlength=len(passage_lengths) * WORD_HASH_BUCKETS,
            ).reshape(-1, WORD_HASH_BUCKETS),
        ]
    )
    features = [
        np.sqrt(passage_class_counts / np.maximum(num_bytes, 1)[:, None]),
        word_feature_counts / np.maximum(passage_lengths, 1)[:, None],
        np.log1p(num_bytes / np.maximum(passage_lengths, 1)),
        np.log1p(passage_lengths),
        np.log1p(text_lengths[passage_to_text]),
        1 / np.sqrt(1 + text_lengths[passage_to_text]),
    ]
    return passage_offsets, np.column_stack(features).astype(np.float32)


def _compute_word_features(
    vocabulary: pa.Array,
) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Return the byte count per class and ``NUM_WORD_SHAPES`` shape flags for each distinct word."""
    offsets, data = flatten_bytes(vocabulary)
    classes = BYTE_CLASSES[data]
    word_lengths = np.diff(offsets)
    class_counts = [
        sum_runs(classes == byte_class, offsets, np.int32)
        for byte_class in range(SYMBOL + 1)
    ]
    last_byte_class = np.append(classes, SYMBOL)[offsets[1:] - 1]
    shape_flags = [
        class_counts[LOWER] + class_counts[UPPER] + class_counts[BEYOND_ASCII] == 0,
        (class_counts[UPPER] > 1) & (class_counts[LOWER] == 0),
        (class_counts[UPPER] == 1) & (class_counts[LOWER] > 0),
        last_byte_class == STOP,
        word_lengths <= 3,
        word_lengths >= 20,
    ]
    return class_counts, shape_flags


def _compute_repetition_flags(
    words: WordBatch, word_to_passage: np.ndarray, word_to_text: np.ndarray
) -> list[np.ndarray]:
    """Return three repetition flags per word.

    They mark whether the word equals the previous word, occurred earlier in its passage, and ends a trigram
    that occurred earlier in its text.
    """
    codes = words.codes.astype(np.uint64)

    def lag_codes(lag: int) -> np.ndarray:
        shifted = np.zeros(len(codes), np.uint64)
        shifted[lag:] = np.where(
            word_to_text[lag:] == word_to_text[:-lag], codes[:-lag] + np.uint64(1), 0
        )
        return shifted

    def flag_duplicates(keys: np.ndarray) -> np.ndarray:
        order = np.argsort(keys)
        sorted_keys = keys[order]
        is_duplicate = np.ones(len(keys), bool)
        if len(keys):
            is_duplicate[
                np.minimum.reduceat(
                    order,
                    np.flatnonzero(
                        np.append(True, sorted_keys[1:] != sorted_keys[:-1])
                    ),
                )
            ] = False
        return is_duplicate

    def pack_key(high: np.ndarray, low: np.ndarray) -> np.ndarray:
        return high.astype(np.uint64) << np.uint64(32) | low

    previous_codes = lag_codes(1)
    trigram_keys = splitmix64(pack_key(word_to_text, codes)) + pack_key(
        lag_codes(2), previous_codes
    )
    return [
        previous_codes == codes + np.uint64(1),
        flag_duplicates(pack_key(word_to_passage, codes)),
        flag_duplicates(trigram_keys),
    ]
