"""Jobs for a corpus of speech transcripts."""

from corpuslake.plans.speeches.bigrams import (
    bigram_graph,
    bigram_graph_components,
    bigram_tf_idf,
    speech_bigram_report,
    top_bigrams_by_speech,
)
from corpuslake.plans.speeches.frequency import (
    speech_frequency_report,
    speech_lengths,
    speech_tf_idf_report,
    speech_tokens,
    top_content_words,
    top_words_by_speech,
    word_share_by_speech,
    zipf_curve,
)
from corpuslake.plans.speeches.matrices import (
    sparse_matrix_round_trip,
    speech_stem_completion,
    speech_term_matrix,
)
from corpuslake.plans.speeches.sentiment import (
    emotion_totals,
    lexicon_coverage,
    negation_contribution,
    sentence_progress_sentiment,
    speech_sentences,
    speech_sentiment_report,
    top_sentiment_words,
)
from corpuslake.plans.speeches.topics import speech_topic_model
from corpuslake.plans.speeches.word_pairs import word_pair_counts, word_phi_graph

__all__ = [
    "bigram_graph",
    "bigram_graph_components",
    "bigram_tf_idf",
    "emotion_totals",
    "lexicon_coverage",
    "negation_contribution",
    "sentence_progress_sentiment",
    "sparse_matrix_round_trip",
    "speech_bigram_report",
    "speech_frequency_report",
    "speech_lengths",
    "speech_sentences",
    "speech_sentiment_report",
    "speech_stem_completion",
    "speech_term_matrix",
    "speech_tf_idf_report",
    "speech_tokens",
    "speech_topic_model",
    "top_bigrams_by_speech",
    "top_content_words",
    "top_sentiment_words",
    "top_words_by_speech",
    "word_pair_counts",
    "word_phi_graph",
    "word_share_by_speech",
    "zipf_curve",
]
