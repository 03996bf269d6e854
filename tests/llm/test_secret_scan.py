"""Test secret scanning against a Python regex reference and synthetic tokens. All credentials are fake."""

import hashlib
import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pyspark
import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from ticklake.llm import queries, secret_scan

ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
FRAGMENTS = [
    *[
        "token",
        "PassWord",
        "api_key",
        "ſecret",
        "=",
        ": ",
        '"',
        "'",
        " ",
        "\n",
        "😀",
        "é",
        "-",
        "AKIA",
        "short",
    ],
    *["ABCDEFGH2345", "0123456789ab", "cdef", "token = ", "secret:", "AKIAXY"],
]
STRUCTURED_STRINGS = [
    "getElementsByClassNameFromDocument",
    "AbstractSingletonProxyFactoryBean2",
    "src/main/resources/config2024",
    "release-candidate-number-17-final",
    "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa1111",
    "abcdefghijklmnopqrstuvwxyz0123456789",
]


def find_secrets_by_regex(text: str) -> list[tuple[str, int, int]]:
    spans = [
        (match.start(), 0, match.end())
        for match in ASSIGNMENT_PATTERN.finditer(text)
        if len(match[2]) >= 12
    ]
    for kind, pattern, min_length in ((1, "AKIA[A-Z0-9]+", 18), (2, "[0-9a-f]+", 16)):
        spans += [
            (match.start(), kind, match.end())
            for match in re.finditer(pattern, text)
            if len(match[0]) >= min_length
        ]
    return [
        (secret_scan.SECRET_KINDS[kind], start, end)
        for start, kind, end in sorted(spans)
    ]


def random_string(rng: random.Random, alphabet: str, length: int) -> str:
    return "".join(rng.choices(alphabet, k=length))


def test_pattern_spans_digests_and_redaction_match_reference(spark, tmp_path):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "token=password: abcdefghijklmn",
        "é 0123456789abcdef" * 700,
    ]
    texts.append(generate_text(1, 20_000) + " " + "f" * 16)
    texts += ["".join(rng.choices(FRAGMENTS, k=40)) for _ in range(300)]
    df = documents(spark, [*enumerate(texts), (3, texts[3])], "secrets", "spans")
    df.write.parquet(str(tmp_path / "documents.parquet"))
    rows = queries.secret_spans(spark, str(tmp_path)).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        spans = find_secrets_by_regex(texts[row.doc_id] or "")
        expected_spans = [":".join(map(str, span)) for span in spans]
        kind_counts = Counter(kind for kind, _, _ in spans)
        assert (row.n_assign, row.n_access, row.n_hex) == (
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("random")
        ] == expected_spans

    secrets_df = secret_scan.find_secrets(df, {})
    for row in secrets_df.withColumn(
        "clean", secret_scan.redacted(col("text"), col("secrets"), "§")
    ).collect():
        redacted_offsets = {
            i for span in row.secrets for i in range(span.start, span.end)
        }
        remaining_text = row.text and "".join(
            char for i, char in enumerate(row.text) if i not in redacted_offsets
        )
        assert (row.clean and row.clean.replace("§", "")) == remaining_text and (
            "§" in (row.clean or "")
        ) == bool(redacted_offsets)


def test_assignment_span_starts_at_keyword_but_only_value_is_redacted(spark, tmp_path):
    # A fake credential, then an assignment that spans at least 12 characters but whose value is too short.
    df = documents(spark, [(0, '😀 Token = "0123456789abcdef" password: short')])
    df.write.parquet(str(tmp_path / "documents.parquet"))
    row = queries.secret_spans(spark, str(tmp_path)).first()
    assert (row.n_assign, row.n_access, row.n_hex, row.spans) == (
        1,
        0,
        1,
        "assign:2:27,hex:11:27",
    )
    assert row.base_sha256 == hashlib.sha256(b"assign:2:27,hex:11:27").hexdigest()
    redacted_df = secret_scan.find_secrets(df, {}).select(
        secret_scan.redacted(col("text"), col("secrets"))
    )
    assert redacted_df.first()[0] == '😀 Token = "[SECRET]" password: short'


def test_p_values_of_uniform_random_tokens_are_rarely_small_across_alphabets(spark):
    rng = random.Random(1)
    rows = [
        (random_string(rng, alphabet, n),)
        for alphabet in secret_scan.ALPHABETS
        for n in (24, 100)
        for _ in range(150)
    ]
    p_values_df = spark.createDataFrame(rows, "token string").select(
        secret_scan.randomness_p_value(col("token"))
    )
    p_values = np.array([row[0] for row in p_values_df.collect()])
    assert (
        (p_values < 0.05).mean() < 0.06
        and (p_values < 0.005).mean() < 0.01
        and (p_values < 0.5).mean() > 0.25
    )


def test_detects_random_tokens_and_ignores_structured_strings(spark):
    rng = random.Random(2)
    keys = [
        random_string(rng, secret_scan.ALPHABETS[5 + i % 3], 28 + i % 20)
        for i in range(60)
    ]
    rows = list(
        enumerate(
            f"😀 see {token} here"
            for token in [*keys, *STRUCTURED_STRINGS, "averylongwordoflowercaseletters"]
        )
    )
    df = documents(spark, rows + rows[:1] * 200)
    results = secret_scan.find_secrets(df, secret_scan.learn_thresholds(df)).collect()
    detected = {
        row.text[span.start : span.end]
        for row in results
        for span in row.secrets
        if span.kind == "random"
    }
    assert detected <= set(keys) and len(detected) >= 58


def test_detects_keys_in_paths_among_real_identifiers_within_false_discovery_rate(
    spark,
):
    rng = random.Random(3)
    source = " ".join(
        file.read_text(errors="replace")
        for file in Path(pyspark.__file__).parent.rglob("*.py")
    )
    identifiers = sorted(set(re.findall(r"\b[A-Za-z][A-Za-z0-9_]{19,}(?=\()", source)))
    keys = [
        random_string(rng, secret_scan.ALPHABETS[rng.choice([3, 5, 7])], 24 + i % 20)
        for i in range(100)
    ]
    df = documents(
        spark,
        list(
            enumerate([*identifiers, *(f"GET /api/my-app/{key}/items" for key in keys)])
        ),
    )
    results = secret_scan.find_secrets(
        df, secret_scan.learn_thresholds(df, 0.01)
    ).collect()
    detected = [
        row.text[span.start : span.end]
        for row in results
        for span in row.secrets
        if span.kind == "random"
    ]
    assert len(identifiers) > 500 and len(set(detected) & set(keys)) >= 95
    assert len([token for token in detected if token not in keys]) <= 0.01 * len(
        detected
    )


@pytest.mark.parametrize("structured", [0, 5, 400])
def test_benjamini_hochberg_threshold_matches_sort_based_reference(structured):
    rng = np.random.default_rng(structured)
    buckets = np.floor(
        -20 * np.log10([*rng.random(500), *rng.random(structured) ** 12 + 1e-19])
    ).astype(int)
    p_values = np.sort(10 ** (-buckets / 20))
    significant_indices = np.flatnonzero(
        p_values <= 0.02 * np.arange(1, len(p_values) + 1) / len(p_values)
    )
    threshold = secret_scan.benjamini_hochberg(Counter(buckets.tolist()), 0.02)
    assert (
        p_values <= (threshold or 0) * (1 + 1e-12)
    ).sum() == significant_indices.max(initial=-1) + 1


def test_empty_input_returns_no_secrets_and_plan_has_no_python_udfs(spark, capsys):
    empty_df = documents(spark, [])
    assert secret_scan.learn_thresholds(empty_df) == {}
    secrets_df = secret_scan.find_secrets(empty_df, {9: 0.01})
    secrets_df.explain()
    assert secrets_df.isEmpty() and not re.search(
        "Python|Arrow|Pandas", capsys.readouterr().out
    )
