"""Tests for language identification and toxicity scoring on held-out rows, with synthetic languages and insults."""

from __future__ import annotations

import random
import re
import zlib
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from corpuslake.functions.arrays import SparseRows
from corpuslake.llm import jobs, language_id
from corpuslake.llm.language_id import LanguageModel
from corpuslake.llm.positive_unlabeled import (
    fit_positive_unlabeled,
    estimate_risks,
    sigmoid,
    summed_losses,
)
from corpuslake.llm.samples import sample_texts
from corpuslake.llm.texts import word_hashes
from corpuslake.llm.toxicity import PASSAGE_WORDS, ToxicityModel
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    extra_columns_preserved,
    random_words,
    random_text,
)
from tests.support import reference_auc, read_pandas, collect_sorted

LANGUAGES = {
    "aa": "ka lo mi ne su".split(),
    "bb": "ka lo mi sch ür".split(),
    "cc": "жа ло ми не".split(),
}
INSULTS = ["grumblewort", "snarfle", "blatherkin", "fopwick"]


def rude(seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.sample(random_words(60, seed) + rng.choices(INSULTS, k=3), 63))


@pytest.fixture(scope="module")
def labeled(spark):
    rows = [
        (random_text(40, seed, syllables), lang)
        for lang, syllables in LANGUAGES.items()
        for seed in range(150)
    ]
    edge_cases = [*rows[:9], (None, "aa"), ("123", "dd"), ("words", None)]
    return spark.createDataFrame(rows + edge_cases, "text string, lang string")


@pytest.fixture(scope="module")
def language_model(labeled):
    return LanguageModel.fit(labeled)


def test_sample_is_bounded_balanced_and_deterministic(labeled):
    examples_df = labeled.withColumnRenamed("lang", "label")
    sample_df = sample_texts(examples_df, 40)
    assert dict(sample_df.groupBy("label").count().collect()) == {
        "aa": 10,
        "bb": 10,
        "cc": 10,
        "dd": 1,
    }
    assert collect_sorted(sample_df) == collect_sorted(
        sample_texts(examples_df.union(examples_df).repartition(5), 40)
    )


def test_predicts_language_of_unseen_texts(language_model):
    for lang, syllables in LANGUAGES.items():
        predictions = language_model.predict(
            pa.array([random_text(25, seed, syllables) for seed in range(1000, 1100)])
        ).to_pylist()
        assert all(
            row["lang_pred"] == lang and not row["rejected"] for row in predictions
        )


def test_scores_of_short_texts_are_calibrated(language_model):
    texts = [
        (lang, random_text(2, seed, LANGUAGES[lang]))
        for lang in ("aa", "bb")
        for seed in range(1000, 1500)
    ]
    predictions = pd.DataFrame(
        language_model.predict(pa.array([text for _, text in texts])).to_pylist()
    )
    is_correct = predictions.lang_pred == [lang for lang, _ in texts]
    assert predictions.score.mean() == pytest.approx(is_correct.mean(), abs=0.08)
    assert (
        is_correct[predictions.score > 0.95].mean()
        > 0.95
        > is_correct[predictions.score < 0.8].mean()
    )


def test_language_identification_handles_edge_cases(spark, language_model, store):
    language_model.save(store, "model")
    mixed_text = f"{random_text(2000, 1, LANGUAGES['aa'])} {random_text(60_000, 2, LANGUAGES['cc'])}"
    texts = [*EDGE_CASE_TEXTS, "ένα άγνωστο αλφάβητο εδώ", "\u0301", mixed_text]
    documents_df = make_documents_df(
        spark, [*enumerate(texts), (None, mixed_text), (None, mixed_text)]
    ).selectExpr("*", "'x' AS score")
    rows = LanguageModel.load(store, "model").identify(documents_df).collect()
    assert len(rows) == len(texts) + 2 and extra_columns_preserved(rows)
    for row in rows:
        expected = language_model.predict(pa.array([row.text or ""])).to_pylist()[0]
        assert (row.lang_pred, row.score, row.rejected) == tuple(expected.values())
        assert (
            (row.lang_pred == "und")
            == (not any(map(str.isalpha, row.text or "")))
            == (row.score == 0)
        )
    by_text = {row.text: row for row in rows}
    assert (
        by_text[mixed_text].lang_pred == "cc"
        and by_text[None].rejected
        and by_text[texts[-3]].rejected
    )


def test_language_model_fit_is_deterministic_and_handles_zero_or_one_language(
    labeled, language_model
):
    assert np.array_equal(
        LanguageModel.fit(labeled.repartition(7)).embeddings, language_model.embeddings
    )
    text = pa.array([random_text(20, 1, LANGUAGES["aa"])])
    models = (
        LanguageModel.fit(labeled.where(predicate))
        for predicate in ("lang IS NULL", "lang = 'aa'")
    )
    no_language_pred, one_language_pred = (
        model.predict(text)[0].as_py() for model in models
    )
    assert (tuple(no_language_pred.values()), tuple(one_language_pred.values())) == (
        ("und", 0.0, True),
        ("aa", 1.0, False),
    )


def test_fit_converges_on_100_languages_and_raises_with_too_few_epochs(spark):
    rng = random.Random(0)
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiouäé"
    ]
    languages = {f"l{i}": rng.sample(syllables, 12) for i in range(100)}
    rows = [
        (random_text(60, rng.random(), lang_syllables), lang)
        for _ in range(50)
        for lang, lang_syllables in languages.items()
    ]
    labeled = spark.createDataFrame(rows[:4000], "text string, lang string")
    texts, expected = zip(*rows[4000:])
    predictions = pd.DataFrame(
        LanguageModel.fit(labeled).predict(pa.array(texts)).to_pylist()
    )
    assert (
        predictions.lang_pred == list(expected)
    ).mean() > 0.97 and predictions.rejected.mean() < 0.02
    with pytest.raises(RuntimeError, match="not settled in 3 epochs"):
        LanguageModel.fit(labeled, max_epochs=3)


def reference_buckets(text):
    words = "".join(
        char if char.isalpha() or char == "\u0301" else " " for char in text
    ).split()
    padded = " ".join(["", *words, ""]).encode()
    subwords = (
        padded[start : start + size]
        for size in (2, 3, 4, 5)
        for start in range(len(padded) - size + 1)
    )
    return [
        1 + (int.from_bytes(subword, "little") * 0x9E3779B97F4A7C15 % 2**64 >> 46)
        for subword in subwords
    ]


def test_chunked_language_scores_match_per_text_reference(language_model, monkeypatch):
    monkeypatch.setattr(language_id, "_PIECE_BYTES", 50)
    texts = [
        "a",
        "ka, lo!",
        "e\u0301 漢字 42",
        *(random_text(size, size, ["ka", "lo", "mi", "жа"]) for size in range(1, 40)),
    ]
    model = language_model
    for text, prediction in zip(texts, model.predict(pa.array(texts)).to_pylist()):
        buckets = reference_buckets(text)
        logit_scale = model.scale * len(buckets) / (len(buckets) + model.half_trust)
        exp_logits = np.exp(
            model.embeddings[:, buckets].astype(float).mean(axis=1)
            @ model.weights
            * logit_scale
        )
        assert prediction["lang_pred"] == model.languages[exp_logits.argmax()]
        assert prediction["score"] == pytest.approx(
            exp_logits.max() / exp_logits.sum(), abs=1e-5
        )


def test_subword_sampling_covers_entire_text():
    text = random_text(400, 1)
    sampled_subwords = language_id._build_examples(
        pa.array([text] * 800), pa.array(np.arange(800) << 20)
    ).field("subwords")
    assert (
        set(sampled_subwords.flatten().to_pylist()) == set(reference_buckets(text))
        and len(set(reference_buckets(text))) > 1024
    )


def test_language_job_is_accurate_on_held_out_documents(spark, data_dir):
    predictions = (
        jobs.document_languages(spark, data_dir)
        .toPandas()
        .merge(read_pandas(data_dir, "documents"))
    )
    assert predictions.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in predictions.doc_id
    ]
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() > 0.97 and predictions.rejected.mean() < 0.02


def test_class_prior_corrects_for_unlabeled_positives():
    # The class prior is 30%. The feature occurs in 90% of positives and 10% of negatives.
    has_feature = np.concatenate([np.arange(1000) < 900, np.arange(1000) < 270 + 70])
    row_indices = np.flatnonzero(has_feature)
    is_positive = np.arange(2000) < 1000
    rows = SparseRows(2000, row_indices, 0 * row_indices, np.ones(len(row_indices)))
    weights, intercept = fit_positive_unlabeled(
        partial(summed_losses, rows, is_positive, 1), 0.3, np.zeros(1)
    )
    assert sigmoid(intercept + np.append(0, weights)) == pytest.approx(
        [30 / 660, 270 / 340], abs=0.01
    )


def test_risk_stays_non_negative_when_overfitting_positives():
    positive_indices = np.arange(20)
    is_positive = np.arange(200) < 20
    loss_fn = partial(
        summed_losses,
        SparseRows(200, positive_indices, positive_indices, np.ones(20)),
        is_positive,
        1,
    )
    parameters = np.append(*fit_positive_unlabeled(loss_fn, 0.3, np.zeros(20)))
    assert estimate_risks(loss_fn(parameters), 0.3)[1, -1] == pytest.approx(0, abs=0.01)


def test_risks_and_gradients_match_reference():
    def reference_risks(parameters):
        p = sigmoid(features @ parameters[:-1] + parameters[-1]).repeat(sample_weights)
        is_labeled = is_positive.repeat(sample_weights)
        negative_loss = -np.log(1 - 0.99 * p)
        return np.array(
            [
                -0.3 * np.log(p[is_labeled]).mean(),
                negative_loss[~is_labeled].mean()
                - 0.3 * negative_loss[is_labeled].mean(),
            ]
        )

    rng = np.random.default_rng(0)
    features = rng.poisson(0.7, (50, 4))
    is_positive = np.arange(50) < 10
    sample_weights = rng.integers(1, 5, 50)
    rows = SparseRows(50, *features.nonzero(), features[features > 0])
    eval_point = np.array([0.5, 3, 0, 1, -2])
    gradients = [
        (reference_risks(eval_point + step) - reference_risks(eval_point - step)) / 2e-5
        for step in 1e-5 * np.eye(5)
    ]
    actual = estimate_risks(
        summed_losses(rows, is_positive, sample_weights, eval_point), 0.3
    )
    assert actual == pytest.approx(
        np.column_stack([*gradients, reference_risks(eval_point)]), abs=1e-5
    )


def test_toxicity_score_is_max_over_passages():
    rng = random.Random(0)
    weights = dict(zip(INSULTS, (0.25, 0.5, 0.0, 1.125)))
    term_hashes = word_hashes(pa.array(INSULTS)).values.view(np.int64)
    model = ToxicityModel(
        np.sort(term_hashes),
        np.array(list(weights.values()))[np.argsort(term_hashes)],
        -4.0,
    )
    texts = [
        " ".join(rng.choices([*INSULTS, "fine"], [1, 1, 1, 1, 150], k=size))
        for size in range(0, 900, 30)
    ]
    texts += [
        f"fopwick, {'so ' * gap}FOPWICK"
        for gap in (PASSAGE_WORDS - 2, PASSAGE_WORDS - 1)
    ]
    for text, score in zip(texts, model.predict(pa.array(texts)).to_pylist()):
        token_weights = [
            weights.get(word, 0) for word in re.findall(r"\w+", text.lower())
        ]
        max_passage_weight = max(
            sum(token_weights[start : start + PASSAGE_WORDS])
            for start in range(len(token_weights) + 1)
        )
        assert score == pytest.approx(1 / (1 + np.exp(4 - max_passage_weight)))


def test_fit_uses_all_unlabeled_texts_regardless_of_sample_size(spark):
    # A single insult is not toxic, but the few texts that show this are unlikely to be in the small sample.
    benign_texts = [
        f"{random_text(60, seed)} {INSULTS[seed % 4]}" for seed in range(2000, 2060)
    ]
    unlabeled = [
        *(
            rude(seed) if seed % 5 == 0 else random_text(60, seed)
            for seed in range(1000)
        ),
        *benign_texts,
    ]
    training_dfs = make_documents_df(
        spark, enumerate(map(rude, range(0, 1000, 10)))
    ), make_documents_df(spark, enumerate(unlabeled))
    full_model, sampled_model = (
        ToxicityModel.fit(*training_dfs, 200 / 1060, max_examples=limit)
        for limit in (10_000, 8)
    )
    scores = [
        np.array(model.predict(pa.array(unlabeled)))
        for model in (full_model, sampled_model)
    ]
    assert (
        scores[1] == pytest.approx(scores[0], abs=0.1) and scores[1][-60:].max() < 0.3
    )


def test_toxicity_is_learned_without_negative_labels(spark, store):
    unlabeled = [
        rude(seed) if seed % 5 == 0 else random_text(60, seed)
        for seed in range(100, 500)
    ]
    positive_df = make_documents_df(
        spark, [*enumerate(map(rude, range(60))), (None, None)]
    )
    ToxicityModel.fit(
        positive_df,
        make_documents_df(spark, enumerate([*unlabeled, *EDGE_CASE_TEXTS])),
        0.2,
    ).save(store, "model")
    toxic = [
        *map(rude, range(1000, 1050)),
        " ".join([random_text(5000, 1), *map(rude, range(2000, 3000))]),
    ]
    toxic += [
        f"{random_text(size, 2)} {rude(size)} {random_text(5000, 3)}"
        for size in (0, 170, 5000, 100_000)
    ]
    clean = [
        *EDGE_CASE_TEXTS,
        *(random_text(60, seed) for seed in range(1100, 1150)),
        random_text(100_000, 4),
    ]
    documents_df = make_documents_df(
        spark, [*enumerate([*toxic, *clean]), (None, toxic[0]), (None, toxic[0])]
    )
    rows = (
        ToxicityModel.load(store, "model")
        .score(documents_df.selectExpr("*", "'x' AS score"))
        .collect()
    )
    assert len(rows) == documents_df.count() and extra_columns_preserved(rows)
    assert (
        0.7
        <= min(row.score for row in rows if row.text in toxic)
        <= max(row.score for row in rows)
        <= 1
    )
    assert (
        0
        <= min(row.score for row in rows)
        <= max(row.score for row in rows if row.text not in toxic)
        < 0.3
    )


def test_feature_selection_uses_all_distinct_texts_regardless_of_sample_size(spark):
    # 50 groups of 100 synthetic insults. Each has four digits and yields two terms: a word and a prefix.
    insults = [
        " ".join(f"{i:04}" for i in range(group, 5000, 50)) for group in range(50)
    ]
    toxic = [f"{insults[i % 50]} {'.' * i}" for i in range(200)]
    unlabeled_df = make_documents_df(
        spark, enumerate([*toxic, *(random_text(300, seed) for seed in range(800))])
    )
    positive_df = make_documents_df(
        spark, enumerate([*toxic, *["one text delivered again and again"] * 9])
    )
    full_model, sampled_model = (
        ToxicityModel.fit(positive_df, unlabeled_df, 0.2, max_examples=limit)
        for limit in (1000, 20)
    )
    assert len(full_model.cues) == 10_000 and np.array_equal(
        sampled_model.cues, full_model.cues
    )
    assert min(full_model.predict(pa.array(insults)).to_pylist()) >= 0.7


@pytest.mark.parametrize("prior", [0.0, 0.25, 1.0])
def test_scores_fall_back_to_prior_without_positive_examples(spark, prior):
    documents_df = make_documents_df(spark, enumerate(EDGE_CASE_TEXTS))
    scores_df = (
        ToxicityModel.fit(documents_df.limit(0), documents_df, prior)
        .score(documents_df)
        .select("score")
        .distinct()
    )
    assert [row.score for row in scores_df.collect()] == [pytest.approx(prior)]


def test_toxicity_job_is_accurate_on_held_out_documents_without_label_leakage(
    spark, data_dir, tmp_path
):
    scores_df = jobs.toxicity_scores(spark, data_dir)
    predictions = scores_df.toPandas().merge(read_pandas(data_dir, "labels"))
    assert predictions.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in predictions.doc_id
    ]
    assert (predictions.predicted == (predictions.score >= 0.7)).all()
    holdout = predictions[predictions.held_out]
    assert (
        reference_auc(holdout.toxic, holdout.score) > 0.85
        and (holdout.predicted == holdout.toxic).mean() > 0.93
    )

    flipped_label = when(
        col("doc_id").isin(holdout.doc_id.tolist()), 1 - col("toxic")
    ).otherwise(col("toxic"))
    jobs.read_table(spark, data_dir, "labels").withColumn(
        "toxic", flipped_label
    ).write.parquet(f"{tmp_path}/labels.parquet")
    texts_df = jobs.read_table(spark, data_dir, "documents").select("doc_id", "text")
    texts_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_sorted(jobs.toxicity_scores(spark, str(tmp_path))) == collect_sorted(
        scores_df
    )
