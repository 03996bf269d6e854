"""Search index segments: posting lists for a few thousand documents, searched by MaxScore with pairwise bounds.

MaxScore (Turtle and Flood, 1995) marks a query's lowest-impact terms as non-essential, as long as their combined
score cannot put a document in the top k. Only documents containing an essential term are candidates, and a
candidate is pruned as soon as the remaining terms cannot bring it up to the threshold. The sum of the terms'
maximum impacts is a loose upper bound, because no single document maximizes all of them. So for every pair of
common terms, a segment stores the joint maximum over the intersection of their posting lists. A query combines
these over a matching of its terms, which gives a tighter bound that is still rank-safe.
"""

from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ticklake.llm.tasks import lengths_to_offsets, offsets_to_run_indices, concat_ranges
from ticklake.llm.words import WordBatch

SEGMENT_SCHEMA = (
    "terms string, unit long, arrays array<struct<type: string, data: binary>>"
)
PACKED_ARRAY_TYPE = pa.struct([("type", pa.string()), ("data", pa.binary())])
# Impacts are quantized (rounding up) to at most this many units, so a joint maximum of two fits in 16 bits.
QUANTIZATION_LEVELS = 2**14 - 1
NOT_FOUND = -1


@dataclass(frozen=True)
class BM25Scorer:
    """BM25 in integer arithmetic, so scores do not depend on summation order.

    In terms of the standard parameters, ``saturation`` is ``10 * k1`` and ``length_percent`` is ``100 * b``.
    """

    documents: int
    total_terms: int
    saturation: int
    length_percent: int

    def dampers(self, doc_lengths: np.ndarray) -> np.ndarray:
        """Return each document's length normalization term, which is added to ``1000 * tf`` in the denominator."""
        scaled_lengths = [
            self.length_percent * length * self.documents // self.total_terms
            for length in doc_lengths.tolist()
        ]
        return self.saturation * (
            100 - self.length_percent + np.array(scaled_lengths, np.int64)
        )


@dataclass(frozen=True)
class Hits:
    """Search results sorted by descending score, with ties broken by ascending document id."""

    scores: np.ndarray
    ids: np.ndarray

    @classmethod
    def best(cls, scores: np.ndarray, ids: np.ndarray, k: int) -> "Hits":
        order = np.lexsort((ids, -scores))[:k]
        return cls(scores[order], ids[order])

    def merged(self, other: "Hits", k: int) -> "Hits":
        return Hits.best(
            np.append(self.scores, other.scores), np.append(self.ids, other.ids), k
        )


NO_HITS = Hits(np.zeros(0, np.int64), np.zeros(0, np.int64))


@dataclass(frozen=True)
class Segment:
    """An inverted index over a batch of documents.

    Term ``t`` has ``sizes[t]`` postings, and posting ``p`` has term frequency ``counts[p]`` in document ``members[p]``.
    ``peaks`` holds each posting list's maximum unweighted impact. ``paired`` lists the terms that have joint maxima.
    For its entries ``i > j``, the joint maximum is ``joint[i * (i - 1) / 2 + j] * unit``, or 0 if they never co-occur.
    """

    terms: pa.Array
    unit: int
    doc_ids: np.ndarray
    dampers: np.ndarray
    sizes: np.ndarray
    members: np.ndarray
    counts: np.ndarray
    peaks: np.ndarray
    paired: np.ndarray
    joint: np.ndarray

    @classmethod
    def build(
        cls,
        doc_ids: np.ndarray,
        words: WordBatch,
        scorer: BM25Scorer,
        common_terms: pa.Table,
    ) -> "Segment":
        """Build a segment from a batch with at least one word. ``common_terms`` has columns ``term`` and ``weight``."""
        terms, sizes, doc_indices, term_freqs = build_postings(words)
        length_norms = scorer.dampers(np.diff(words.offsets))
        starts = lengths_to_offsets(sizes)[:-1]
        impacts = _compute_impacts(term_freqs, length_norms[doc_indices])
        max_impacts = np.maximum.reduceat(impacts, starts)

        term_indices = (
            pc.index_in(common_terms["term"], terms).fill_null(NOT_FOUND).to_numpy()
        )
        paired = term_indices[term_indices != NOT_FOUND]
        weights = common_terms["weight"].to_numpy()[term_indices != NOT_FOUND]
        unit = (
            int((weights * max_impacts[paired]).max(initial=0)) // QUANTIZATION_LEVELS
            + 1
        )
        posting_indices = concat_ranges(starts[paired], sizes[paired])
        offsets = lengths_to_offsets(sizes[paired])
        quantized_scores = (
            -(-impacts[posting_indices] * np.repeat(weights, sizes[paired]) // unit)
        ).astype(np.int16)
        joint_maxima = _pairwise_max_scores(
            len(doc_ids), offsets, doc_indices[posting_indices], quantized_scores
        )
        return cls(
            terms,
            unit,
            doc_ids,
            length_norms,
            *map(
                _downcast,
                (sizes, doc_indices, term_freqs, max_impacts, paired, joint_maxima),
            ),
        )

    def to_row(self) -> pa.RecordBatch:
        arrays = [getattr(self, field.name) for field in fields(self)[2:]]
        columns = {
            "terms": [" ".join(self.terms.to_numpy(zero_copy_only=False))],
            "unit": [self.unit],
            "arrays": pa.array(
                [[(array.dtype.str, array.tobytes()) for array in arrays]],
                pa.list_(PACKED_ARRAY_TYPE),
            ),
        }
        return pa.record_batch(columns)

    @classmethod
    def from_row(cls, row: dict) -> "Segment":
        terms = pc.split_pattern(pa.array([row["terms"]]), " ").values
        return cls(
            terms,
            row["unit"],
            *(np.frombuffer(array["data"], array["type"]) for array in row["arrays"]),
        )


class SegmentSearcher:
    """Runs queries against one segment. Query terms are given as indices into ``vocabulary``.

    ``postings_read`` counts the postings scored or looked up, which is the work that pruning reduces.
    """

    def __init__(
        self, segment: Segment, vocabulary: pa.Array, weights: np.ndarray
    ) -> None:
        self._segment = segment
        self._weights = weights
        self.postings_read = 0
        term_indices = (
            pc.index_in(vocabulary, segment.terms).fill_null(NOT_FOUND).to_numpy()
        )
        pair_indices = np.full(len(segment.terms), NOT_FOUND)
        pair_indices[segment.paired] = np.arange(len(segment.paired))
        self._starts = lengths_to_offsets(segment.sizes)[term_indices]
        self._sizes = segment.sizes[term_indices].astype(np.int64)
        self._maxima = np.where(
            term_indices == NOT_FOUND,
            0,
            weights * segment.peaks[term_indices].astype(np.int64),
        )
        self._pair_numbers = pair_indices[term_indices]

    def search(self, terms: np.ndarray, k: int, min_score: int) -> Hits:
        """Return the top ``k`` documents with a positive score of at least ``min_score``."""
        terms = terms[self._maxima[terms] > 0]
        terms = terms[np.argsort(self._maxima[terms], kind="stable")]
        if self._maxima[terms].sum() < max(min_score, 1):
            return NO_HITS
        min_score = min_score or self._first_threshold(terms, k)
        upper_bounds = self.prefix_bounds(terms)
        num_non_essential = int(np.flatnonzero(upper_bounds < min_score)[-1])
        candidates, scores = self._score_lists(terms[num_non_essential:])
        for num_remaining in range(num_non_essential, 0, -1):
            is_competitive = scores + upper_bounds[num_remaining] >= min_score
            if not is_competitive.any():
                return NO_HITS
            candidates = candidates[is_competitive]
            scores = scores[is_competitive] + self._look_up(
                terms[num_remaining - 1], candidates
            )
        return Hits.best(
            scores[scores >= min_score],
            self._segment.doc_ids[candidates[scores >= min_score]],
            k,
        )

    def prefix_bounds(self, terms: np.ndarray) -> np.ndarray:
        """Return an upper bound on the score contribution of the first ``n`` terms, for each ``n`` from 0.

        Each term is greedily matched with the earlier term that tightens the bound most, provided the
        saving exceeds that of the pair it replaces.
        """
        max_scores = self._maxima[terms]
        paired_positions = np.flatnonzero(self._pair_numbers[terms] != NOT_FOUND)
        savings = self._pair_savings(terms[paired_positions])
        partners = np.arange(len(paired_positions))
        current_savings = np.zeros(len(paired_positions), np.int64)
        for term in range(1, len(paired_positions)):
            best_match = np.argmax(savings[term, :term] - current_savings[:term])
            if (gain := savings[term, best_match] - current_savings[best_match]) > 0:
                old_partner = partners[best_match]
                partners[old_partner], current_savings[old_partner] = old_partner, 0
                partners[term], partners[best_match] = best_match, term
                current_savings[term] = current_savings[best_match] = savings[
                    term, best_match
                ]
                max_scores[paired_positions[term]] -= gain
        return lengths_to_offsets(max_scores)

    def _pair_savings(self, terms: np.ndarray) -> np.ndarray:
        """Return how much lower each term pair's upper bound is than the sum of the two maximum scores.

        A document with only one of the terms is bounded by that term's maximum, and one with both by the joint maximum.
        """
        pair_indices = self._pair_numbers[terms]
        max_scores = self._maxima[terms]
        rows = np.maximum.outer(pair_indices, pair_indices)
        cols = np.minimum.outer(pair_indices, pair_indices)
        joint_maxima = np.zeros(rows.shape, np.int64)
        joint_maxima[rows > cols] = self._segment.joint[
            (rows * (rows - 1) // 2 + cols)[rows > cols]
        ]
        return np.add.outer(max_scores, max_scores) - np.maximum(
            joint_maxima * self._segment.unit, np.maximum.outer(max_scores, max_scores)
        )

    def _first_threshold(self, terms: np.ndarray, k: int) -> int:
        """Return an initial threshold: the lowest full score among the top ``k`` from the highest-impact terms."""
        num_top_terms = np.searchsorted(np.cumsum(self._sizes[terms[::-1]]), 4 * k) + 1
        candidates, scores = self._score_lists(terms[-num_top_terms:])
        if len(candidates) < k:
            return 1
        top_k = np.sort(np.argpartition(-scores, k - 1)[:k])
        return int(
            (
                scores[top_k]
                + sum(
                    self._look_up(term, candidates[top_k])
                    for term in terms[:-num_top_terms]
                )
            ).min()
        )

    def _score_lists(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scan the posting lists of ``terms`` and return the documents that score above 0 and their partial scores."""
        segment = self._segment
        posting_indices = concat_ranges(self._starts[terms], self._sizes[terms])
        doc_indices = segment.members[posting_indices]
        scores = np.zeros(len(segment.doc_ids), np.int64)
        weights = np.repeat(self._weights[terms], self._sizes[terms])
        np.add.at(
            scores,
            doc_indices,
            weights
            * _compute_impacts(
                segment.counts[posting_indices], segment.dampers[doc_indices]
            ),
        )
        candidates = np.flatnonzero(scores).astype(doc_indices.dtype)
        self.postings_read += len(posting_indices)
        return candidates, scores[candidates]

    def _look_up(self, term: int, candidates: np.ndarray) -> np.ndarray:
        """Return a term's score for each candidate, using binary search instead of scanning its posting list."""
        segment = self._segment
        start = self._starts[term]
        size = self._sizes[term]
        posting_indices = start + np.searchsorted(
            segment.members[start : start + size - 1], candidates
        )
        term_freqs = segment.counts[posting_indices] * (
            segment.members[posting_indices] == candidates
        )
        self.postings_read += min(len(candidates), size)
        return self._weights[term] * _compute_impacts(
            term_freqs, segment.dampers[candidates]
        )


def build_postings(
    words: WordBatch,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return a batch's terms, posting list sizes, and the document indices and term frequencies grouped by term."""
    num_docs = len(words.offsets) - 1
    term_doc_keys, term_freqs = np.unique(
        words.codes.astype(np.int64) * num_docs + offsets_to_run_indices(words.offsets),
        return_counts=True,
    )
    codes, doc_indices = np.divmod(term_doc_keys, num_docs)
    sizes = np.bincount(codes, minlength=len(words.vocabulary))
    return words.vocabulary.filter(sizes > 0), sizes[sizes > 0], doc_indices, term_freqs


def _compute_impacts(term_freqs: np.ndarray, length_norms: np.ndarray) -> np.ndarray:
    term_freqs = term_freqs.astype(np.int64)
    return 1_000_000_000 * term_freqs // np.maximum(1000 * term_freqs + length_norms, 1)


def _pairwise_max_scores(
    num_docs: int,
    offsets: np.ndarray,
    doc_indices: np.ndarray,
    quantized_scores: np.ndarray,
) -> np.ndarray:
    """Return the maximum combined score over the intersection of each posting list with every earlier one."""
    score_matrix = np.full((num_docs, len(offsets) - 1), -QUANTIZATION_LEVELS, np.int16)
    score_matrix[doc_indices, offsets_to_run_indices(offsets)] = quantized_scores
    rows = [
        (
            score_matrix[doc_indices[start:stop], :term_index]
            + quantized_scores[start:stop, None]
        ).max(axis=0, initial=0)
        for term_index, (start, stop) in enumerate(zip(offsets, offsets[1:]))
    ]
    return np.concatenate([np.zeros(0, np.int16), *rows])


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max(initial=0)))
