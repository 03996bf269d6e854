"""Language identification with a bit-sliced Bloom filter of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share their hash functions and
are stored side by side, one bit per language in each slot, so the bitwise AND of an n-gram's slots gives
all the languages that contain it. A text is assigned the language with the highest hit rate, after
correcting for each filter's false positive rate.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    desc,
    explode,
    lit,
    pmod,
    shiftright,
)

from ticklake.llm.tasks import map_text_batches, splitmix64, sum_runs, select_texts
from ticklake.llm.words import WHITESPACE_LOWERCASE_TRANSLATION, split_words
from ticklake.sources.scratch import materialize, temporary_folder

UNDETERMINED = "und"
NGRAM_ORDERS = (2, 3, 4)
# An n-gram's slot indices are three disjoint bit fields of its 64-bit hash.
SLOT_BITS, PROBES = 21, 3
MAX_LANGUAGES = 256


@dataclass(frozen=True)
class LanguageFilters:
    """Bloom filters stored as bit ``i % 8`` of ``slices[i // 8]`` for ``languages[i]``, at 2 MB per eight languages."""

    languages: tuple[str, ...]
    slices: np.ndarray
    false_positive_rates: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Return each text's predicted language and its n-gram hit rate, corrected for false positives."""
        words = split_words(texts, WHITESPACE_LOWERCASE_TRANSLATION)
        word_ids, ngrams = _hash_ngrams(words.vocabulary)

        def count_per_text(ngram_word_ids: np.ndarray) -> np.ndarray:
            return sum_runs(
                np.bincount(ngram_word_ids, minlength=len(words.vocabulary))[
                    words.codes
                ],
                words.offsets,
            )

        totals = count_per_text(word_ids)
        slots = [
            (ngrams >> np.uint64(SLOT_BITS * probe)).astype(np.int32) % 2**SLOT_BITS
            for probe in range(PROBES)
        ]
        best_index = np.full(len(totals), -1)
        best_score = np.full(len(totals), -np.inf)
        for lang_index, fp_rate in enumerate(self.false_positive_rates):
            if lang_index % 8 == 0:
                masks = np.bitwise_and.reduce(
                    [self.slices[lang_index // 8][probe_slots] for probe_slots in slots]
                )
            hits = count_per_text(word_ids[(masks >> lang_index % 8 & 1).view(bool)])
            score = (hits / np.maximum(totals, 1) - fp_rate) / (1 - fp_rate)
            is_better = (score > best_score) & (totals > 0)
            best_index[is_better], best_score[is_better] = lang_index, score[is_better]
        labels = [*self.languages, UNDETERMINED]
        return [labels[lang_index] for lang_index in best_index], np.clip(
            best_score, 0, 1
        )


def train_language_filters(
    documents: DataFrame, min_frequency: float = 2e-6, min_ratio: float = 0.2
) -> LanguageFilters:
    """Train Bloom filters from the n-gram counts of all rows with a non-null ``lang``.

    An n-gram is added to a language's filter if its relative frequency is at least ``min_frequency``, which bounds
    the filter's load, and at least ``min_ratio`` times its highest frequency in any language, which excludes
    quotations and mislabelled text. If the labelled rows contain no letters, no language is learned.
    """
    labelled = select_texts(documents, col("lang").cast("string").alias("lang")).filter(
        col("lang").isNotNull()
    )
    partial_counts = map_text_batches(
        labelled.drop("doc_id"), _count_ngrams, "lang string, gram long, n long"
    )
    with temporary_folder(documents.sparkSession, "languages") as temp_dir:
        counts = materialize(
            partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")),
            f"{temp_dir}/counts",
        )
        totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
        lang_totals = (
            totals.orderBy(desc("total"), "lang").limit(MAX_LANGUAGES + 1).collect()
        )
        if len(lang_totals) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
        lang_rows = [
            (lang, lang_index, total)
            for lang_index, (lang, total) in enumerate(lang_totals)
        ]
        languages = documents.sparkSession.createDataFrame(
            lang_rows, "lang string, number int, total long"
        )
        frequency = col("frequency")
        selected_ngrams = (
            counts.join(broadcast(languages), "lang")
            .select("number", "gram", (col("n") / col("total")).alias("frequency"))
            .filter(frequency >= min_frequency)
            .withColumn("highest", F.max(frequency).over(Window.partitionBy("gram")))
            .filter(frequency >= min_ratio * col("highest"))
        )
        hash_fields = [
            pmod(shiftright("gram", SLOT_BITS * probe), 2**SLOT_BITS)
            for probe in range(PROBES)
        ]
        slots = selected_ngrams.select(
            "number", explode(array(*hash_fields)).alias("slot")
        )
        bit_mask = call_function(
            "shiftleft", lit(1).cast("long"), (col("slot") % 64).cast("int")
        )
        set_bits = slots.groupBy("number", shiftright("slot", 6).alias("word")).agg(
            bit_or(bit_mask).alias("bits")
        )
        return _build_bit_sliced_filters(
            tuple(lang for lang, _ in lang_totals), set_bits.toArrow()
        )


def identify_languages(documents: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` (0 to 1) for each row, based only on its full text.

    A text that is null or has no letters gets ``und`` with score 0, as does every text if no language was
    learned. Ties go to the language with the most training text. Duplicate rows are preserved.
    """
    filters_broadcast = documents.sparkSession.sparkContext.broadcast(filters)

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages, scores = filters_broadcast.value.predict(batch["text"])
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "lang_pred": languages, "score": scores}
            )

    return map_text_batches(
        select_texts(documents),
        predict_batches,
        "doc_id long, lang_pred string, score double",
    )


def _hash_ngrams(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the vocabulary index and hash of each n-gram in the lowercased, padded runs of letters."""
    joined = " ".join(
        ["", *vocabulary.to_numpy(zero_copy_only=False), *[""] * max(NGRAM_ORDERS)]
    )
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    lowercase_table = np.zeros(code_points.max() + 1, np.uint64)
    for code_point in np.flatnonzero(np.bincount(code_points)):
        lowercase_table[code_point] = (
            ord(chr(code_point).lower()[0]) if chr(code_point).isalpha() else 0
        )
    letters = lowercase_table[code_points]
    num_positions = len(code_points) - max(NGRAM_ORDERS) + 1
    is_letter = letters > 0
    word_ids = np.cumsum(code_points[:num_positions] == ord(" "), dtype=np.int32) - 1

    ngrams_by_order = []
    hashes = letters[:num_positions] + np.uint64(1)
    interior_is_letters = np.ones(num_positions, bool)
    for order in range(2, max(NGRAM_ORDERS) + 1):
        last_chars = slice(order - 1, order - 1 + num_positions)
        hashes = hashes * np.uint64(0x110001) + letters[last_chars]
        if order in NGRAM_ORDERS:
            is_valid = (
                interior_is_letters
                if order > 2
                else is_letter[:num_positions] | is_letter[last_chars]
            )
            ngrams_by_order.append((word_ids[is_valid], splitmix64(hashes[is_valid])))
        interior_is_letters = interior_is_letters & is_letter[last_chars]
    return tuple(map(np.concatenate, zip(*ngrams_by_order)))


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in pc.unique(batch["lang"]):
            words = split_words(
                batch["text"].filter(pc.equal(batch["lang"], lang)),
                WHITESPACE_LOWERCASE_TRANSLATION,
            )
            word_ids, ngrams = _hash_ngrams(words.vocabulary)
            encoded = pc.dictionary_encode(ngrams.view(np.int64))
            weights = np.bincount(words.codes, minlength=len(words.vocabulary))[
                word_ids
            ]
            counts = np.bincount(encoded.indices.to_numpy(), weights).astype(np.int64)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(counts)),
                    "gram": encoded.dictionary,
                    "n": counts,
                }
            )


def _build_bit_sliced_filters(
    languages: tuple[str, ...], set_bits: pa.Table
) -> LanguageFilters:
    """Build bit-sliced filters from the non-zero 64-bit words of each language's bit array."""
    lang_indices, word_indices, bits = (
        set_bits[name].to_numpy() for name in ("number", "word", "bits")
    )
    slices = np.zeros((-(-len(languages) // 8), 2**SLOT_BITS), np.uint8)
    fill_ratios = np.zeros(len(languages))
    for lang_index in range(len(languages)):
        words = np.zeros(2**SLOT_BITS // 64, "<i8")
        words[word_indices[lang_indices == lang_index]] = bits[
            lang_indices == lang_index
        ]
        filter_bits = np.unpackbits(words.view(np.uint8), bitorder="little")
        slices[lang_index // 8] |= filter_bits << lang_index % 8
        fill_ratios[lang_index] = filter_bits.mean()
    return LanguageFilters(languages, slices, fill_ratios**PROBES)
