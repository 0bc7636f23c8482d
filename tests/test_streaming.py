"""Tests that incremental tables give the same result for any batching and after a failure between write and commit."""

from __future__ import annotations

import math
from datetime import UTC, date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from corpuslake.ml.word_bayes import WordNaiveBayes
from corpuslake.operators.word_lists import WordList
from corpuslake.plans.reviews import review_vocabulary_refresh
from corpuslake.sources.store import Store
from corpuslake.streaming import jobs
from corpuslake.streaming.monthly_vocabulary import MonthlyVocabulary
from corpuslake.streaming.tables import StreamTable, read_inbox
from tests.support import collect_sorted, write_table, write_tables


def day(day_of_month: int, month: int = 1) -> datetime:
    return datetime(2024, month, day_of_month, 23, 30, tzinfo=UTC)


@pytest.fixture
def run_with_a_crash(spark, tmp_path, monkeypatch):
    """Stream one file per micro-batch. The second batch fails after its write, forcing a replay."""
    write = Store.write

    def write_then_fail(*args, **kwargs):
        write(*args, **kwargs)
        raise OSError("lost before the commit")

    def run(table, batches, update):
        for batch_id, rows in enumerate(batches):
            write_table(tmp_path / "inbox" / f"{batch_id}.parquet", table, rows)
            stream = read_inbox(
                spark, str(tmp_path / "inbox"), table, files_per_batch=1
            )
            if batch_id == 1:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException
                ):
                    patch.setattr(Store, "write", write_then_fail)
                    update(stream)
            else:
                update(stream)
        return collect_sorted(update(stream))

    return run


def test_word_counts(spark, store, either_size, run_with_a_crash):
    stop_words = WordList(spark.createDataFrame([("the",)], "word string"))
    batches = [
        [
            {"speech_id": 1, "text": "The ship, the sail, the SHIP"},
            {"speech_id": 2, "text": None},
        ],
        [{"speech_id": 3, "text": "ship"}],
        [{"speech_id": 4, "text": "ship"}],
    ]
    result = run_with_a_crash(
        "speeches",
        batches,
        lambda stream: jobs.update_word_counts(stream, stop_words, store),
    )
    assert result == [("sail", 1, 1), ("ship", 4, 3)]


def test_deduplication_keeps_earliest_message_when_it_arrives_late(
    store, run_with_a_crash
):
    # The messages are synthetic test data.
    batches = [
        [
            {"message_id": 1, "message": "hello", "sent_at": None},
            {"message_id": 2, "message": "Hello", "sent_at": day(9)},
        ],
        [
            {"message_id": 5, "message": "HELLO", "target": "no", "sent_at": day(1)},
            {"message_id": 6, "message": ""},
        ],
        [
            {"message_id": 7, "message": "hello", "sent_at": day(1)},
            {"message_id": 3, "message": None},
        ],
    ]
    result = run_with_a_crash(
        "sms_train", batches, lambda stream: jobs.update_first_messages(stream, store)
    )
    assert result == [(3, None, None, 2), (5, "no", "HELLO", 4)]


def test_each_message_is_scored_once(spark, store, run_with_a_crash):
    # The messages are synthetic test data.
    train_df = spark.createDataFrame(
        [(True, "win win"), (False, "see you"), (False, None)],
        "actual boolean, text string",
    )
    WordNaiveBayes.fit(train_df, "text").save(store)
    model = WordNaiveBayes.load(store)
    batches = [
        [{"message_id": 1, "message": "Win, win!"}],
        [{"message_id": 2, "message": None}],
        [{"message_id": 3, "message": "see it"}],
    ]
    assert run_with_a_crash(
        "sms_score",
        batches,
        lambda stream: jobs.update_predictions(stream, model, store),
    ) == [
        (1, pytest.approx(math.log(9 / 2)), "yes"),
        (2, pytest.approx(math.log(1 / 2)), "no"),
        (3, pytest.approx(math.log(1 / 4)), "no"),
    ]


def test_late_and_redelivered_reviews_count_once(spark, store, run_with_a_crash):
    lexicon_df = spark.createDataFrame(
        [("fine", "positive"), ("fine", "negative"), ("bad", "negative")],
        "word string, sentiment string",
    )
    duplicate = {
        "review_id": 1,
        "clothing_id": None,
        "review_text": "Fine, not bad",
        "posted_at": day(2),
    }
    batches = [
        [
            duplicate,
            duplicate,
            {
                "review_id": 2,
                "clothing_id": 7,
                "review_text": "NA",
                "posted_at": day(2, month=6),
            },
        ],
        [
            duplicate,
            {
                "review_id": 3,
                "clothing_id": None,
                "review_text": "bad",
                "posted_at": day(2),
            },
        ],
        [{"review_id": 4, "clothing_id": 7, "review_text": "bad", "posted_at": None}],
    ]
    assert run_with_a_crash(
        "reviews",
        batches,
        lambda stream: jobs.update_daily_sentiment(stream, lexicon_df, store),
    ) == [
        (None, date(2024, 1, 2), 2, 1, 3, -2),
        (7, date(2024, 6, 2), 1, 0, 0, 0),
    ]


def test_compaction_preserves_rows(spark, tmp_path, store):
    table = StreamTable(store, "sizes", "target string, count bigint", keys=["target"])
    assert table.read().isEmpty()
    for i, target in enumerate(["yes", "no", "yes", "yes"]):
        write_table(
            tmp_path / "inbox" / f"{i}.parquet",
            "sms_train",
            [{"message_id": i, "target": target}],
        )
        table.catch_up(
            read_inbox(spark, str(tmp_path / "inbox"), "sms_train")
            .groupBy("target")
            .count()
        )
        if i == 2:
            table.compact()
    assert collect_sorted(table.read()) == [("no", 1), ("yes", 3)]
    assert {path.split("/")[-3] for path in table.read().inputFiles()} == {
        "000000000002",
        "000000000003",
    }
    assert "RocksDB" in (tmp_path / "out/sizes/progress/offsets/0").read_text()


def test_append_table_is_compacted_automatically(spark, tmp_path, store, monkeypatch):
    monkeypatch.setattr("corpuslake.streaming.tables._BATCHES_BEFORE_COMPACTION", 2)
    table = StreamTable(store, "ids", "message_id bigint")
    for i in range(7):
        write_table(
            tmp_path / "inbox" / f"{i}.parquet", "sms_score", [{"message_id": i}]
        )
        table.catch_up(
            read_inbox(spark, str(tmp_path / "inbox"), "sms_score").select("message_id")
        )
        assert collect_sorted(table.read()) == list(zip(range(i + 1)))
        assert len({path.split("/")[-3] for path in table.read().inputFiles()}) <= 2


def test_vocabulary_resumes_without_counting_a_month_twice(
    spark, tmp_path, store, monkeypatch
):
    def refresh(*texts, through=None):
        rows = [
            {"review_id": month, "review_text": text, "received_at": day(28, month)}
            for month, text in enumerate(texts, 10)
        ]
        folder = write_tables(tmp_path / f"tables{len(texts)}", reviews=rows)
        return collect_sorted(
            review_vocabulary_refresh(
                spark, folder, store.root, min_count=3, through=through
            )
        )

    def fail(*_):
        raise OSError("lost before the month was recorded")

    assert refresh("wool wool silk", "wool silk silk", through="2024-10") == []
    with monkeypatch.context() as patch, pytest.raises(OSError, match="lost before"):
        patch.setattr(Store, "write_json", fail)
        refresh("wool wool silk", "wool")
    # The first month's text has changed, but months already loaded are not reprocessed.
    for _ in range(2):
        assert refresh("lace lace lace", "wool", "silk silk wool") == [
            ("silk", 3, 2, "2024-12"),
            ("wool", 4, 3, "2024-11"),
        ]
    assert MonthlyVocabulary(store, 3).loaded_months() == ["2024-10", "2024-11"]
    assert store.read_json("provisional")["month"] == "2024-12"


def test_resuming_after_mid_month_refresh_matches_full_refresh(spark, tmp_path, store):
    timestamps = [day(20, 5), day(10, 6), day(25, 6), day(3, 12)]
    rows = [
        {"review_id": i, "review_text": "wool " * 4, "received_at": ts}
        for i, ts in enumerate(timestamps)
    ]
    partial_dir, full_dir = (
        write_tables(tmp_path / str(count), reviews=rows[:count]) for count in (2, 4)
    )
    assert review_vocabulary_refresh(spark, partial_dir, store.root).isEmpty()
    resumed = collect_sorted(review_vocabulary_refresh(spark, full_dir, store.root))
    assert (
        resumed
        == collect_sorted(review_vocabulary_refresh(spark, full_dir))
        == [("wool", 16, 4, "2024-06")]
    )
