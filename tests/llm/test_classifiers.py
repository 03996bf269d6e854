"""Test language identification and the quality classifier, measuring accuracy on held-out documents."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from ticklake.llm import language, quality, queries
from ticklake.llm.passages import NUM_FEATURES, PASSAGE_WORDS, encode_passages

# Ten synthetic languages, so that the filter needs more than one byte per slot.
CONSONANTS = ["bc", "df", "gh", "jk", "lm", "np", "qr", "st", "vw", "жщ"]
SYLLABLES = {
    f"l{i}": " ".join(a + b for a in consonants for b in "aeö")
    for i, consonants in enumerate(CONSONANTS)
}


def generate_language_text(lang: str, seed: int, num_words: int = 60) -> str:
    return generate_text(seed, num_words, SYLLABLES[lang])


@pytest.fixture(scope="module")
def filters(spark):
    rows = [
        (seed, generate_language_text(lang, seed), lang)
        for lang in SYLLABLES
        for seed in range(30)
    ]
    rows += [
        (None, None, "l0"),
        (1, generate_language_text("l1", 1), None),
        (2, generate_language_text("l2", 2), "l3"),
        (3, "123", "digits"),
    ]
    return language.train_language_filters(
        spark.createDataFrame(rows, "doc_id long, text string, lang string")
    )


def test_identifies_held_out_languages_despite_label_noise(spark, filters):
    expected = dict(enumerate(lang for lang in SYLLABLES for _ in range(5)))
    rows = [
        (doc_id, generate_language_text(lang, 1000 + doc_id, 15).upper())
        for doc_id, lang in expected.items()
    ]
    predictions = language.identify_languages(
        documents(spark, rows, "lang", "score"), filters
    ).collect()
    assert {row.doc_id: row.lang_pred for row in predictions} == expected
    assert min(row.score for row in predictions) > 0.6


def test_language_prediction_uses_full_text_not_prefix(filters):
    assert filters.predict(
        pa.array(
            [
                generate_language_text("l0", 1, 500)
                + " "
                + generate_language_text("l9", 2, 5000)
            ]
        )
    )[0] == ["l9"]


def test_texts_without_letters_are_undetermined_and_unseen_languages_score_low(
    spark, filters
):
    rows = [
        (0, None),
        (1, ""),
        (2, "12 + 3 = 15 ½"),
        (2, "12 + 3 = 15 ½"),
        (None, "ωμέγα ψυχή ξένος"),
    ]
    *no_letter_rows, unseen_lang_row = language.identify_languages(
        documents(spark, rows), filters
    ).collect()
    assert [(row.lang_pred, row.score) for row in no_letter_rows] == [("und", 0.0)] * 4
    assert unseen_lang_row.lang_pred in SYLLABLES and unseen_lang_row.score < 0.1


def test_prediction_corrects_for_false_positive_rate_of_saturated_filter(filters):
    slices = filters.slices.copy()
    noise = np.random.default_rng(0).random(slices.shape[1]) < 0.9
    slices[0] |= noise.astype(np.uint8)
    fp_rates = np.append(
        (slices[0] & 1).mean() ** language.PROBES, filters.false_positive_rates[1:]
    )
    true_lang = filters.languages[5]
    text = pa.array(
        [
            generate_language_text(true_lang, 7, 300)
            + " "
            + generate_text(8, 300, "ω ψ ξ φ χ θ λ π σ")
        ]
    )
    assert language.LanguageFilters(filters.languages, slices, 0 * fp_rates).predict(
        text
    )[0] == [filters.languages[0]]
    assert language.LanguageFilters(filters.languages, slices, fp_rates).predict(text)[
        0
    ] == [true_lang]


def test_language_filters_match_exact_ngram_sets(spark):
    def extract_ngrams(text: str) -> list[str]:
        words = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
        return [
            word[i : i + n]
            for word in words
            for n in language.NGRAM_ORDERS
            for i in range(len(word) - n + 1)
        ]

    corpus = {lang: generate_language_text(lang, 1, 400) for lang in SYLLABLES}
    counts = {lang: Counter(extract_ngrams(text)) for lang, text in corpus.items()}
    frequencies = {
        lang: {gram: n / counter.total() for gram, n in counter.items()}
        for lang, counter in counts.items()
    }
    profiles = {
        lang: {
            gram
            for gram in lang_freqs
            if lang_freqs[gram]
            >= 0.2 * max(freqs.get(gram, 0) for freqs in frequencies.values())
        }
        for lang, lang_freqs in frequencies.items()
    }
    rows = [(0, text, lang) for lang, text in corpus.items()]
    trained_filters = language.train_language_filters(
        spark.createDataFrame(rows, "doc_id long, text string, lang string")
    )
    texts = [
        f"{generate_language_text(lang, 9, 40)}, {generate_language_text('l4', 8, 15)}"
        for lang in SYLLABLES
    ]
    for text, predicted_lang, score in zip(
        texts, *trained_filters.predict(pa.array(texts))
    ):
        exact_scores = {
            lang: np.mean([gram in grams for gram in extract_ngrams(text)])
            for lang, grams in profiles.items()
        }
        assert predicted_lang == max(
            exact_scores, key=exact_scores.get
        ) and score == pytest.approx(exact_scores[predicted_lang], abs=1e-6)


def test_language_is_undetermined_without_training_data(spark):
    empty_filters = language.train_language_filters(documents(spark, [], "lang"))
    assert empty_filters.predict(pa.array(["some words"]))[0] == ["und"]
    assert language.identify_languages(documents(spark, []), empty_filters).isEmpty()


def test_passages_cover_all_words_and_are_independent_of_batching():
    texts = [
        text or ""
        for text in [*EDGE_CASE_TEXTS, generate_text(1, 1000), "again " * 200]
    ]
    offsets, passages = encode_passages(pa.array(texts))
    assert passages.shape == (offsets[-1], NUM_FEATURES) and np.isfinite(passages).all()
    assert np.diff(offsets)[-2:].tolist() == [
        -(-1000 // PASSAGE_WORDS),
        -(-200 // PASSAGE_WORDS),
    ]
    assert np.array_equal(
        passages, np.vstack([encode_passages(pa.array([text]))[1] for text in texts])
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    weights = {
        name: rng.normal(0, 0.3, value.shape)
        for name, value in quality.init_weights(rng, 5).items()
    }
    inputs = rng.normal(size=(9, 5))
    offsets = np.array([0, 1, 5, 9])
    targets = np.array([1.0, 0.0, 1.0])

    def compute_loss(weight_overrides) -> float:
        probability = quality.forward(weights | weight_overrides, inputs, offsets)[
            "probability"
        ]
        return -np.mean(
            targets * np.log(probability) + (1 - targets) * np.log(1 - probability)
        )

    for name, gradient in quality.compute_gradients(
        weights, inputs, offsets, targets
    ).items():
        step = 1e-6 * rng.normal(size=gradient.shape)
        loss_delta = compute_loss({name: weights[name] + step}) - compute_loss(
            {name: weights[name] - step}
        )
        assert loss_delta / 2 == pytest.approx((gradient * step).sum(), rel=1e-4)


def test_attention_locates_corrupted_passage_in_held_out_documents(spark):
    rng = random.Random(0)
    rows = []
    corrupted_index_by_doc = {}
    for doc_id in range(400):
        passages = [generate_text(10 * doc_id + i, PASSAGE_WORDS) for i in range(8)]
        if doc_id % 2:
            corrupted_index_by_doc[doc_id] = rng.randrange(8)
            passages[corrupted_index_by_doc[doc_id]] = (
                passages[corrupted_index_by_doc[doc_id]].upper().replace(" ", "$$ ")
            )
        rows.append((doc_id, " ".join(passages)))
    docs = documents(
        spark,
        [*rows, rows[0], *((None, text) for text in EDGE_CASE_TEXTS)],
        "target",
        "score",
    )
    labels = [(doc_id, 1 - doc_id % 2) for doc_id in [0, *range(300)]] + [
        (5, None),
        (None, 1),
        (9999, 0),
    ]
    model = quality.train_quality_model(
        docs, spark.createDataFrame(labels, "doc_id long, quality int")
    )
    scored = quality.score_quality(docs, model).collect()
    assert len(scored) == len(rows) + 1 + len(EDGE_CASE_TEXTS) and all(
        0 <= row.score <= 1 for row in scored
    )
    held_out = [row for row in scored if (row.doc_id or 0) >= 300]
    assert [row.score >= 0.5 for row in held_out] == [
        row.doc_id not in corrupted_index_by_doc for row in held_out
    ]
    assert all(
        row.key_passage == corrupted_index_by_doc[row.doc_id]
        for row in held_out
        if row.doc_id in corrupted_index_by_doc
    )


def test_distributed_training_detects_one_corrupted_passage_in_200(spark):
    rng = random.Random(1)
    clean_passages = [generate_text(seed, PASSAGE_WORDS) for seed in range(400)]
    rows = []
    for doc_id in range(48):
        passages = rng.sample(clean_passages, 200)
        if doc_id % 2:
            passages[4 * doc_id + 1] = (
                passages[4 * doc_id + 1].upper().replace(" ", "$$ ")
            )
        rows.append((doc_id, " ".join(passages)))
    labels = spark.createDataFrame(
        [(doc_id, 1 - doc_id % 2) for doc_id in range(36)], "doc_id long, quality int"
    )
    model = quality.train_quality_model(
        documents(spark, rows), labels, group_bytes=600_000
    )
    held_out = quality.score_quality(documents(spark, rows[36:]), model).collect()
    assert [row.score < 0.5 for row in held_out] == [
        row.doc_id % 2 == 1 for row in held_out
    ]
    assert all(
        row.key_passage == 4 * row.doc_id + 1 for row in held_out if row.doc_id % 2
    )


def test_quality_scores_match_reference_implementation(spark):
    rng = np.random.default_rng(2)
    weights = {
        name: rng.normal(0, 0.4, value.shape)
        for name, value in quality.init_weights(rng, NUM_FEATURES).items()
    }

    def reference_score(text: str | None) -> float:
        normalizer, pooled = 0.0, 0.0
        for passage in encode_passages(pa.array([text or ""]))[1]:
            hidden = np.tanh(
                np.clip((passage - 0.25) / 2, -6, 6) @ weights["encoder"]
                + weights["encoder_bias"]
            )
            gated = np.tanh(hidden @ weights["content"]) / (
                1 + np.exp(-hidden @ weights["gate"])
            )
            exp_logit = np.exp(gated @ weights["attention"])
            normalizer = normalizer + exp_logit
            pooled = pooled + exp_logit * hidden
        return 1 / (
            1
            + np.exp(
                -(pooled / normalizer) @ weights["output"] - weights["output_bias"][0]
            )
        )

    texts = [*EDGE_CASE_TEXTS, generate_text(1, 5000), generate_text(2, 65)]
    model = quality.AttentionModel(
        weights, np.full(NUM_FEATURES, 0.25), np.full(NUM_FEATURES, 2.0)
    )
    scored = (
        quality.score_quality(documents(spark, list(enumerate(texts))), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.score for row in scored] == pytest.approx(
        list(map(reference_score, texts)), rel=1e-5
    )


def test_quality_score_defaults_to_one_half_without_labels(spark):
    docs = documents(spark, [(1, "text"), (2, None)])
    model = quality.train_quality_model(
        docs, spark.createDataFrame([], "doc_id long, quality int")
    )
    assert [row.score for row in quality.score_quality(docs, model).collect()] == [
        0.5,
        0.5,
    ]
    assert quality.score_quality(documents(spark, []), model).isEmpty()


def test_classifier_queries_are_accurate_on_held_out_documents(spark, sample_dir):
    labels = queries.read(spark, sample_dir, "labels")
    ground_truth = queries.read(spark, sample_dir, "documents").join(
        labels, "doc_id", "left"
    )
    for predictions, is_correct in [
        (
            queries.predicted_languages(spark, sample_dir),
            col("lang_pred") == col("lang"),
        ),
        (queries.quality_scores(spark, sample_dir), col("predicted") == col("quality")),
    ]:
        assert (
            predictions.filter("held_out")
            .join(ground_truth, "doc_id")
            .agg(avg(is_correct.cast("int")))
            .first()[0]
            > 0.95
        )
