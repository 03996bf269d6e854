"""Test BM25 search against exhaustive scoring, and the score upper bounds used for pruning."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from ticklake.llm import lexical_search, queries
from ticklake.llm.segments import BM25Scorer, SegmentSearcher, Segment
from ticklake.llm.words import split_words

TERM_PATTERN = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
CORPUS = [
    *((i * 7 - 300, generate_text(i, 5 + i % 90)) for i in range(300)),
    *((5000 - i, "Copied, copied text") for i in range(150)),
    *enumerate(EDGE_CASE_TEXTS, 9000),
    (9100, "again " * 70_000),
    (9101, "twice over"),
    (9101, "twice over"),
    (None, "word without an id"),
]
ITEMS = [
    *((i, generate_text(1000 + i, 4 + 3 * i)) for i in range(12)),
    (20, "COPIED-text"),
    (21, "again twice"),
    (21, "école İstanbul word 12"),
    (22, "unheardof"),
    (23, None),
    (24, " ".join(text for _, text in CORPUS[:300])),
    (None, "the"),
]


def count_terms(text: str | None) -> Counter:
    return Counter(TERM_PATTERN.findall((text or "").encode().lower()))


def reference_idf_weights(term_counts: list[Counter]) -> dict[bytes, int]:
    doc_freqs = Counter(term for counts in term_counts for term in counts)
    return {
        term: math.floor(
            1000 * math.log((2 * len(term_counts) + 2) / (2 * doc_freq + 1))
        )
        for term, doc_freq in doc_freqs.items()
    }


def reference_impacts(rows: list[tuple]) -> list[tuple[int, dict[bytes, int]]]:
    docs = [
        (doc_id, count_terms(text))
        for doc_id, text in rows
        if doc_id is not None and count_terms(text)
    ]
    weights = reference_idf_weights([counts for _, counts in docs])
    total_length = sum(counts.total() for _, counts in docs)

    def compute_impacts(counts: Counter) -> dict[bytes, int]:
        length_norm = 50 + 50 * counts.total() * len(docs) // total_length
        return {
            term: weights[term] * (10**9 * tf // (1000 * tf + 20 * length_norm))
            for term, tf in counts.items()
        }

    return [(doc_id, compute_impacts(counts)) for doc_id, counts in docs]


def reference_ranking(rows: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    doc_impacts, ranking = reference_impacts(rows), []
    for item_id in sorted({row_id for row_id, _ in items if row_id is not None}):
        query_terms = {
            term
            for row_id, text in items
            if row_id == item_id
            for term in count_terms(text)
        }
        scores = sorted(
            (-sum(impacts[term] for term in query_terms & impacts.keys()), doc_id)
            for doc_id, impacts in doc_impacts
        )
        ranking += [
            (item_id, rank, doc_id, -score)
            for rank, (score, doc_id) in enumerate(scores[:k], 1)
            if score
        ]
    return ranking


def make_items_df(spark, rows):
    return documents(spark, rows, "term", "score").withColumnRenamed(
        "doc_id", "item_id"
    )


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("search") / "index")
    lexical_search.build_index(
        documents(spark, CORPUS, "term", "wave"),
        path,
        paired_terms=64,
        segment_bytes=4000,
    )
    return lexical_search.SearchIndex(spark, path)


@pytest.mark.parametrize("k, block_size", [(1, 10**6), (10, 3000), (1000, 10**6)])
def test_persisted_multi_segment_index_matches_exhaustive_scoring(
    spark, index, k, block_size
):
    assert (
        index.segments().count() > 20
        and index.segments().select("wave").distinct().count() > 1
    )
    result_df = lexical_search.search(index, make_items_df(spark, ITEMS), k, block_size)
    assert sorted(result_df.collect()) == reference_ranking(CORPUS, ITEMS, k)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "?!")]])
def test_corpus_without_terms_returns_no_results(spark, rows):
    empty_index = lexical_search.build_index(documents(spark, rows))
    assert lexical_search.search(empty_index, make_items_df(spark, ITEMS)).isEmpty()


def test_empty_items_return_no_results(spark, index):
    assert lexical_search.search(index, make_items_df(spark, [])).collect() == []


def test_term_pair_bounds_are_valid_tighter_and_read_fewer_postings():
    rng = random.Random(3)
    words = [f"w{i}" for i in range(200)]
    rows = [
        (doc_id, " ".join(rng.choices(words, k=rng.randint(5, 40))))
        for doc_id in range(2000)
    ]
    term_counts = [count_terms(text) for _, text in rows]
    doc_impacts = [impacts for _, impacts in reference_impacts(rows)]
    weights = np.array(
        [reference_idf_weights(term_counts)[word.encode()] for word in words[:40]]
    )
    common_terms = pa.table({"term": words[:40], "weight": weights})
    tokenized = split_words(
        pa.array([text for _, text in rows]), lexical_search.TERM_TRANSLATION_TABLE
    )
    scorer = BM25Scorer(
        len(rows), sum(counts.total() for counts in term_counts), 20, 50
    )
    pair_searcher, baseline_searcher = (
        SegmentSearcher(
            Segment.build(np.arange(len(rows)), tokenized, scorer, paired_terms),
            pa.array(words[:40]),
            weights,
        )
        for paired_terms in (common_terms, common_terms[:0])
    )
    for _ in range(20):
        terms = np.array(rng.sample(range(40), 6))
        prefix_scores = np.cumsum(
            [
                [impacts.get(words[term].encode(), 0) for term in terms]
                for impacts in doc_impacts
            ],
            axis=1,
        )
        tight_bounds = pair_searcher.prefix_bounds(terms)
        loose_bounds = baseline_searcher.prefix_bounds(terms)
        assert (
            (prefix_scores.max(axis=0) <= tight_bounds[1:]).all()
            and (tight_bounds <= loose_bounds).all()
            and tight_bounds[-1] < loose_bounds[-1]
        )
        min_score = int(np.sort(prefix_scores[:, -1])[-3])
        assert (
            pair_searcher.search(terms, 3, min_score).ids.tolist()
            == baseline_searcher.search(terms, 3, min_score).ids.tolist()
        )
    assert pair_searcher.postings_read < baseline_searcher.postings_read


def test_benchmark_matches_query_equals_exhaustive_scoring(spark, sample_dir):
    rows = (
        queries.read(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    items = (
        queries.read(spark, sample_dir, "benchmark").select("item_id", "text").collect()
    )
    result_df = queries.benchmark_matches(spark, sample_dir)
    assert result_df.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert sorted(result_df.collect()) == reference_ranking(rows, items, 50)
