"""From raw documents to token ids: language filter, two kinds of deduplication, decontamination and BPE.

Each stage reads the previous stage's output from Parquet in shared storage, so an executor failure
requires recomputing at most one stage. Every stage except the last preserves its input columns.
Empty input produces empty output at every stage.

    spark-submit corpus_pipeline.py DATA_DIR OUT_DIR [--start-at STAGE]
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from corpuslake.llm import jobs
from corpuslake.llm.bpe import BpeTokenizer
from corpuslake.llm.decontamination import flag_contamination
from corpuslake.llm.language_id import UNDETERMINED, LanguageModel
from corpuslake.llm.near_duplicates import drop_near_duplicates
from corpuslake.llm.repeats import remove_repeats
from corpuslake.runtime import build_session
from corpuslake.sources.store import Store


def _to_positional_columns(docs: DataFrame) -> DataFrame:
    """Rename pass-through columns by position so that columns added by an operator cannot overwrite them."""
    operator_cols = ("doc_id", "text", "n_chars")
    return docs.toDF(
        *(
            name if name in operator_cols else f"passing_{i}"
            for i, name in enumerate(docs.columns)
        )
    )


def _restore_column_names(df: DataFrame, docs: DataFrame) -> DataFrame:
    return df.select(_to_positional_columns(docs).columns).toDF(*docs.columns)


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identification model on the ``lang`` labels and drop the documents it rejects.

    Texts that are null or contain no letters are dropped. Unlabeled documents are classified like any other.
    Raises ``ValueError`` if some texts contain letters but none of those is labeled, since every document would
    be dropped. Duplicate rows are either all kept or all dropped.
    """
    model = LanguageModel.fit(docs)
    if (
        list(model.languages) == [UNDETERMINED]
        and not docs.filter(col("text").rlike(r"\p{L}")).isEmpty()
    ):
        raise ValueError(
            "no document has both a lang and a letter, so there is no language to learn"
        )
    return _restore_column_names(
        model.identify(_to_positional_columns(docs)).filter("NOT rejected"), docs
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster, using 80% similarity on five-word shingles.

    Duplicate rows are reduced to one. Rows with null or blank text, or a null id, never match and are kept.
    """
    return drop_near_duplicates(docs, similarity=0.8, shingle_words=5)


def cut_repeated_strings(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove later occurrences of repeated 100-byte substrings, on character boundaries, and update ``n_chars``.

    Documents whose entire text is removed are dropped. Documents with nothing to remove pass through unchanged,
    as do rows with a null text or id. Duplicate rows have the same spans removed.
    """
    df = remove_repeats(_to_positional_columns(docs), window=100, whole_characters=True)
    is_modified = size("removed") > 0
    text = col("kept").cast("string")
    df = df.withColumn("text", when(is_modified, text).otherwise(col("text"))).filter(
        ~is_modified | (text != "")
    )
    if "n_chars" in docs.columns:
        df = df.withColumn(
            "n_chars", when(is_modified, length("text")).otherwise(col("n_chars"))
        )
    return _restore_column_names(df, docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a copy of an item from the ``benchmark`` table.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    flagged = flag_contamination(
        _to_positional_columns(docs), jobs.read_table(spark, sf_dir, "benchmark")
    )
    return _restore_column_names(flagged.filter("NOT contaminated"), docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``token_ids``, token count, and digests of the token ids and the decoded text.

    A null text produces no token ids. Duplicate rows are preserved.
    """
    tokenizer = BpeTokenizer.compile(docs, jobs.tokenizer_path(jobs.BPE_FILE))
    return tokenizer.round_trip(docs).select(
        "doc_id", *jobs.token_digests(), "token_ids"
    )


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language_id", keep_identified_languages),
    ("minhash_near_dedup", keep_one_of_near_copies),
    ("suffix_array_dedup", cut_repeated_strings),
    ("benchmark_decontamination", drop_contaminated),
    ("bpe_encoding", tokenize),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    *,
    out_dir: str | None = None,
    start_at: str | None = None,
) -> DataFrame:
    """Run the pipeline on the ``documents`` table in ``sf_dir``.

    Writes each stage's output under the stage name, plus a ``report`` table of input and output row counts for
    each stage in this run. To resume an interrupted run, or rerun the later stages against a new benchmark,
    set ``start_at`` to a stage name; that stage reads the previous stage's latest output from ``out_dir``.
    """
    stage_names = [name for name, _ in STAGES]
    if start_at not in (None, *stage_names):
        raise ValueError(
            f"there is no stage {start_at}; the stages are {', '.join(stage_names)}"
        )
    store = Store.for_job(spark, out_dir, "corpus_pipeline")
    start_idx = stage_names.index(start_at or stage_names[0])
    docs = (
        store.read(stage_names[start_idx - 1])
        if start_idx
        else jobs.read_table(spark, sf_dir, "documents")
    )
    row_counts = [docs.count()]
    for name, stage in STAGES[start_idx:]:
        docs = store.write(name, stage(spark, docs, sf_dir))
        row_counts.append(docs.count())
    report = list(zip(stage_names[start_idx:], row_counts, row_counts[1:]))
    store.write_rows("report", report, "stage string, rows_in bigint, rows_out bigint")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder of the tables documents and benchmark"
    )
    parser.add_argument("out_dir", help="the folder for the result of each stage")
    parser.add_argument(
        "--start-at",
        choices=dict(STAGES),
        help="keep what the stages before this one have written",
    )
    given = parser.parse_args()
    run(build_session(), given.data_dir, out_dir=given.out_dir, start_at=given.start_at)
