"""Test jobs on small synthetic inputs against results calculated by hand from each job's specification."""

from __future__ import annotations

from itertools import zip_longest
from math import asin, exp, log, pi, sqrt

import pytest

from corpuslake.plans import documents, messages, reviews, speeches, validation
from tests.support import collect_sorted, write_tables

LEXICON = [
    ("good", "polarity", "positive", None),
    ("fine", "polarity", "positive", None),
    ("fine", "polarity", "negative", None),
    ("good", "emotion", "joy", None),
    ("bad", "emotion", "negative", None),
    ("good", "valence", None, 3),
    ("bad", "valence", None, -3),
    ("plain", "valence", None, 0),
]
# The first case is duplicated, and the logit model has no case with both a valid label and a valid score.
CASES = [
    dict(zip(("case_id", "actual", "p_svm", "p_boost", "p_bayes", "p_logit"), row))
    for row in (
        *[(1, "yes", 0.9, 1.0, 0.6, None)] * 2,
        (2, "yes", 0.5, 0.8, 1.0, 1.5),
        (3, "no", 0.7, float("nan"), 0.0, -1.0),
        (4, "no", 0.2, None, 0.0, None),
        (5, "YES", 0.9, 0.9, 0.9, 0.9),
    )
]


def make_message_rows(*texts, targets=()):
    numbered = enumerate(zip_longest(texts, targets), 1)
    return [
        {"message_id": i, "message": text, "target": target}
        for i, (text, target) in numbered
    ]


@pytest.fixture
def result(spark, tmp_path):
    def run_job(job, *texts, review_texts=(), **table_overrides):
        default_tables = {
            "speeches": [
                {"speech_id": i, "text": text} for i, text in enumerate(texts, 1)
            ],
            "reviews": [
                {"review_id": i, "review_text": text}
                for i, text in enumerate(review_texts)
            ]
            * 2,
            "sentiment_lexicon": [
                dict(zip(("word", "lexicon", "sentiment", "score"), row))
                for row in LEXICON
            ],
            "stop_words": [{"word": "the", "list_name": "basic"}],
        }
        input_dir = write_tables(tmp_path, **default_tables | table_overrides)
        return [
            pytest.approx(row) if float in map(type, row) else row
            for row in collect_sorted(job(spark, input_dir))
        ]

    return run_job


def test_first_sentiment_block_has_29_words(result):
    assert result(
        speeches.speech_sentiment_report,
        "the " * 28 + "good fine bad " + "the " * 27 + "good good",
    ) == [
        ("emotion", 1, 2, 0, 1, -1),
        ("polarity", 1, 1, 1, 0, 1),
        ("polarity", 1, 2, 2, 1, 1),
        ("polarity", 1, 3, 1, 0, 1),
    ]


def test_sentence_progress_rounds_half_to_even(result):
    text = "Good. GOOD. Two! Bad, bad? Four. Good but bad. Six. Seven. Plain"
    assert result(speeches.sentence_progress_sentiment, text) == [
        (1, 12, 3),
        (1, 38, -6),
        (1, 62, 0),
        (1, 100, 0),
    ]


def test_tf_idf_keeps_ties_and_excludes_empty_speeches(result):
    assert result(
        speeches.speech_tf_idf_report, "a b c d e f g h i j k the", "The the", None, "?"
    ) == [
        *((1, word, 1, 1 / 12, log(2), log(2) / 12) for word in "abcdefghijk"),
        (2, "the", 2, 1.0, 0.0, 0.0),
    ]


def test_collocation_g2_ignores_empty_contingency_cells(result):
    texts = [
        *["red wool"] * 10,
        *["soft silk"] * 30,
        *["red the silk"] * 10,
        *["rare pair"] * 9,
    ]
    g2 = 2 * (10 * log(4) + 30 * log(4 / 3))
    assert result(reviews.review_collocations, review_texts=texts) == [
        ("red", "wool", 10, 10, 10, g2, True),
        ("soft", "silk", 30, 30, 30, g2, True),
    ]


def test_zipf_curve_stops_at_rank_499_but_normalizes_by_total_word_count(result):
    words = [f"w{i:03d}" for i in range(600)]
    assert result(speeches.zipf_curve, " ".join([*reversed(words), "zoo", "Zoo"])) == [
        (1, 1, "zoo", 2, 2 / 602),
        *((1, rank, word, 1, 1 / 602) for rank, word in enumerate(words[:498], 2)),
    ]


def test_histogram_bins_are_log_spaced(result):
    text = "one uno the " + "ten " * 10 + "hundred " * 100
    assert result(
        reviews.frequency_histograms, "the same", review_texts=[text, "NA"]
    ) == [
        ("review_counts", 1, 2, 1, 1),
        ("review_counts", 16, 1, 10, 10),
        ("review_counts", 30, 1, 100, 100),
        ("speech_shares", 1, 2, 0.5, 0.5),
    ]


def test_length_density_matches_gaussian_kde(result):
    rows = [
        ("yes", "x" * 10),
        ("yes", "é" * 20),
        ("yes", "x" * 300),
        ("Yes", "x"),
        ("no", "same"),
        ("no", "size"),
    ]
    train_rows = [
        {"message_id": i, "target": target, "message": text}
        for i, (target, text) in enumerate(rows)
    ]
    actual = result(messages.sms_length_density, sms_train=train_rows)
    bandwidth = 0.9 * 5 / 1.34 * 2**-0.2
    assert len(actual) == 300 and actual[299] == ("yes", 299, 0)
    assert actual[15] == (
        "yes",
        15,
        exp(-0.5 * (5 / bandwidth) ** 2) / bandwidth / sqrt(2 * pi),
    )


def test_negation_spans_punctuation_but_not_speeches(result):
    assert result(
        speeches.negation_contribution,
        "Not good. Not, good! Never bad, no plain, no idea, not",
        "good",
    ) == [
        ("never", "bad", -3, 1, -3),
        ("no", "plain", 0, 1, 0),
        ("not", "good", 3, 2, 6),
    ]


def test_frequency_correlation_requires_three_words_and_nonzero_variance(result):
    # In the first speech, x = [1, 2, 3] / 6 and y = [6, 3, 2] / 6. With one degree of freedom, t is Cauchy-distributed.
    r = -4 / sqrt(2 * 26 / 3)
    assert result(speeches.speech_frequency_report, "a b c the", "b c c", "the") == [
        (1, 3, r, 1 - 2 * asin(-r) / pi),
        (2, 2, None, None),
    ]


def test_top_words_keeps_ties_beyond_top_ten(result):
    assert result(
        speeches.top_words_by_speech,
        "A a a the " + "b c d e f g h i j k l " * 2 + "m",
        None,
    ) == [
        (1, "a", 3, 1),
        *((1, word, 2, 2) for word in "bcdefghijkl"),
    ]


def test_bigrams_span_punctuation_but_not_stop_words(result):
    assert result(
        speeches.bigram_tf_idf, "red, sail the red sail now", "red sail", "red the sail"
    ) == [
        (1, "red sail", 2, 2 / 3, 0.0, 0.0),
        (1, "sail now", 1, 1 / 3, log(2), log(2) / 3),
        (2, "red sail", 1, 1.0, 0.0, 0.0),
    ]


def test_bigram_edges_require_count_above_20_and_self_loops_count_in_both_degrees(
    result,
):
    texts = "ho " * 22, "ho hum the " * 21, "so ho the " * 20
    assert result(speeches.bigram_graph, *texts) == [
        ("ho", "ho", 21, 2, 1),
        ("ho", "hum", 21, 2, 1),
    ]


def test_word_is_counted_once_per_sentiment_and_once_per_lexicon(result):
    text = "Good, good fine bad the"
    assert result(speeches.emotion_totals, text) == [("joy", 2), ("negative", 1)]
    assert result(speeches.top_sentiment_words, text) == [
        ("fine", "negative", 1),
        ("fine", "positive", 1),
        ("good", "positive", 2),
    ]
    assert result(speeches.lexicon_coverage, text) == [
        ("emotion", 2, 2, 2, 3, 0.6),
        ("polarity", 3, 2, 2, 3, 0.6),
        ("valence", 3, 3, 2, 3, 0.6),
    ]


def test_word_cloud_weights_are_normalized_by_max_count_per_ngram_size(result):
    duplicate_docs = [{"doc_id": i, "text": "Sea, sea the sea sky"} for i in range(2)]
    assert result(documents.word_cloud_counts, documents=duplicate_docs) == [
        ("sea", 1, 6, 1.0),
        ("sea sea", 2, 2, 1.0),
        ("sea sky", 2, 2, 1.0),
        ("sky", 1, 2, 1 / 3),
    ]


def test_clothing_keywords_aggregates_reviews_by_item(result):
    texts = [
        (1, "warm wool"),
        (1, "Wool x sooo"),
        (2, "warm"),
        (3, "NA"),
        (None, "wool"),
    ]
    rows = [
        {"review_id": i, "clothing_id": item, "review_text": text}
        for i, (item, text) in enumerate(texts)
    ]
    assert result(reviews.clothing_keywords, reviews=rows * 2) == [
        (1, "warm", 1, 0.0),
        (1, "wool", 2, 2 / 3 * log(2)),
        (2, "warm", 1, 0.0),
    ]


def test_bag_of_words_keeps_informative_words_with_at_least_ten_occurrences(result):
    texts = ["wool " * 9 + "silk " * 10, "Wool " + "lace " * 9, "the sooo x " * 10]
    assert result(reviews.review_bag_of_words, review_texts=texts) == [
        (0, None, None, None, ["silk", "wool"], [10, 9]),
        (1, None, None, None, ["wool"], [1]),
    ]


def test_deduplication_keeps_first_message_even_with_null_target(result):
    train_rows = make_message_rows(
        "Hi", "hi", "b", "c", targets=[None, "yes", "Yes", "yes"]
    )
    assert result(messages.sms_class_balance, sms_train=train_rows) == [
        ("kept", "Yes", 1, 0.5),
        ("kept", "yes", 1, 0.5),
        ("raw", "Yes", 1, 1 / 3),
        ("raw", "yes", 2, 2 / 3),
    ]


def test_z_scores_use_training_statistics_and_are_null_for_constant_features(result):
    actual = result(
        messages.sms_center_scale,
        sms_train=make_message_rows("a", "aa", "aaa", "A"),
        sms_score=make_message_rows("A b c!"),
    )
    expected = [
        ("score", 1, 4.0),
        ("train", 1, -1.0),
        ("train", 2, 0.0),
        ("train", 3, 1.0),
    ]
    assert actual == [(*row, None, None, None, None) for row in expected]


def test_log_counts_are_normalized_across_train_and_score_tables(result):
    assert result(
        messages.sms_normalized_features,
        sms_train=make_message_rows("É!"),
        sms_score=make_message_rows("Abc"),
    ) == [
        (origin, 1, f"n_{name}", raw, origin_sign * sign / sqrt(2))
        for origin, origin_sign, counts in (
            ("score", 1, (1, 3, 0, 0, 1)),
            ("train", -1, (0, 2, 1, 1, 1)),
        )
        for name, raw, sign in zip(
            ("caps", "chars", "nonascii", "puncts", "words"), counts, (1, 1, -1, -1, 0)
        )
    ]


def test_message_sentiment_ignores_negation(result):
    tables = {
        "sms_train": make_message_rows("not good, GOOD, fine"),
        "sms_score": make_message_rows("bad", None),
    }
    assert result(messages.sms_sentiment_features, **tables) == [
        ("score", 1, -3, 0),
        ("score", 2, 0, 0),
        ("train", 1, 6, 2),
    ]


def test_feature_correlation_uses_pairwise_complete_rows(result):
    actual = result(
        messages.sms_feature_correlation,
        sms_train=make_message_rows("", "a!", "a b!", "x", targets=["yes"] * 3),
    )
    expected = [
        ("n_chars", "n_words", 3, 1.0),
        ("n_puncts", "n_chars", 3, sqrt(3) / 2),
        ("rpc", "n_chars", 2, -1.0),
    ]
    assert len(actual) == 64 and all(
        row in actual for row in [*expected, ("n_caps", "n_caps", 3, None)]
    )


def test_score_at_threshold_predicts_negative(result):
    assert result(validation.confusion_metrics, scored_cases=CASES) == [
        ("bayes", 2, 0, 0, 2, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0),
        ("boost", 2, 0, 0, 0, 1.0, 1.0, None, 1.0, None, None),
        ("logit", 0, 0, 0, 0, *[None] * 6),
        ("svm", 1, 1, 1, 1, 0.5, 0.5, 0.5, 0.5, 0.0, 0.5),
    ]


def test_majority_vote_tie_predicts_negative(result):
    assert result(validation.majority_vote, scored_cases=CASES) == [
        (1, 3, "yes", True),
        (2, 2, "no", False),
        (3, 1, "no", True),
        (4, 0, "no", True),
        (5, 4, "yes", None),
    ]


def test_residual_deciles_are_linearly_interpolated(result):
    bounds = {"bayes": (0.0, 0.4), "boost": (0.0, 0.2), "svm": (0.1, 0.5)}
    assert result(validation.residual_quantiles, scored_cases=CASES[:3]) == [
        (model, pct, low + (high - low) * pct / 100)
        for model, (low, high) in bounds.items()
        for pct in range(0, 101, 10)
    ]
