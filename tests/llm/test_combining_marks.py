"""Test prefix token counts on long runs of combining marks against the tokenizer library. All texts are synthetic."""

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ticklake.llm import queries
from ticklake.llm.tasks import resolve_tokenizer_path
from ticklake.llm.token_counts import PrefixTokenCounter

TOKENIZER_FILE = resolve_tokenizer_path(queries.WORD_BPE)
TOKENIZER = Tokenizer.from_file(TOKENIZER_FILE)
COUNTER = PrefixTokenCounter(Path(TOKENIZER_FILE).read_text(encoding="utf-8"))
DIACRITICS = "".join(map(chr, range(0x300, 0x345)))
# Marks that compose, decompose, merge with each other, have combining class 0,
# or are newer than the tokenizer's Unicode version.
EDGE_CASE_MARKS = "\u0301\u0302\u0308\u0313\u0323\u0334\u0344\u0345\u034f\u0bc6\u0bbe\u0e38\u0e48\u0f73\u1df8\u200d\ufe0f"


def assert_prefix_token_counts(text: str, prefix_lengths: range) -> None:
    counts = np.cumsum(COUNTER.steps(pa.array([text]))[1])
    assert [counts[length - 1] for length in prefix_lengths] == [
        len(TOKENIZER.encode(text[:length], add_special_tokens=False))
        for length in prefix_lengths
    ]


def test_prefix_counts_match_tokenizer_for_combining_mark_runs():
    rng = random.Random(0)
    for _ in range(300):
        marks = rng.sample(EDGE_CASE_MARKS, rng.randint(1, 4))
        text = (
            rng.choice(["re", "E", "α", "J", "!", "", "İ"])
            + "".join(rng.choices(marks, k=60))
            + "x"
        )
        assert_prefix_token_counts(text, range(1, len(text) + 1))


@pytest.mark.parametrize(
    "marks, count",
    [("\u0301", 100_000), ("\u0301\u0323", 20_000), (DIACRITICS, 10_000)],
    ids=["one", "two", "all"],
)
def test_long_mark_runs_are_counted_exactly_from_short_proxy_strings(marks, count):
    text = "e" + "".join(random.Random(1).choices(marks, k=count))
    assert max(len(proxy) for proxy, _ in COUNTER._stand_ins(text)) < 400
    assert_prefix_token_counts(text, range(7, len(text), count // 9))
