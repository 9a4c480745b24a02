"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the data directory. All stages except the last
preserve their input columns, regardless of name. No stage truncates long texts, and empty input yields empty
output. Run with ``spark-submit corpus_pipeline.py DATA_DIR WORK_DIR``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolens import filesystem
from metrolens.llm.jaccard import SimilarityConfig, drop_near_duplicates
from metrolens.llm.language import fit_language_model, filter_by_language
from metrolens.llm.packing import bucket_sequences
from metrolens.llm.queries import build_document_pieces, read_table
from metrolens.llm.secret_scan import DEFAULT_RULES, redact, scan_secrets
from metrolens.llm.substrings import remove_repeated_passages
from metrolens.llm.support.frames import columns_except
from metrolens.runtime import new_scratch_folder
from metrolens.session import build_session

NEAR_DUPLICATES = SimilarityConfig(shingle_words=5, threshold=0.8)
PASSAGE_WORDS = 50


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the corpus's labelled languages, including null and empty texts.

    Rows with duplicate ids are classified independently, and rows with a null id are dropped. The ``source`` column
    is used as an extra signal when present. If no document has a ``lang`` label, the input is returned unchanged.
    """
    model = fit_language_model(docs) if "lang" in docs.columns else None
    if not model or not model.languages:
        return docs
    source_col = "source" if "source" in docs.columns else None
    return filter_by_language(docs, model, address_col=source_col).filter(
        "doc_id IS NOT NULL"
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, including duplicate rows, keeping the smallest id in each group.

    Null and empty texts are never treated as duplicates and are retained.
    """
    return drop_near_duplicates(docs, NEAR_DUPLICATES)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeat occurrences of passages of 50 or more words, and drop documents left empty as a result.

    A secret is never split or separated from the key that the next stage uses to detect it. Null, empty and shorter
    texts pass through unchanged, while longer duplicate texts are reduced to a single copy.
    """
    deduped_df = remove_repeated_passages(
        _nest_extra_columns(docs),
        PASSAGE_WORDS,
        unbroken=[rule.pattern for rule in DEFAULT_RULES],
    )
    filtered_df = deduped_df.filter("n_removed = 0 OR n_removed < n_words")
    return _restore_columns(
        filtered_df.withColumn("changed", F.col("n_removed") > 0), docs.columns
    )


def mask_secrets(
    spark: SparkSession, docs: DataFrame, sf_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Redact all detected secrets. Every row is preserved, including duplicates, and null text stays null."""
    scanned_df = scan_secrets(
        _nest_extra_columns(docs), ledger_dir or new_scratch_folder(spark)
    )
    updates = {
        "text": redact(F.col("text"), F.col("secrets")),
        "changed": F.size("secrets") > 0,
    }
    return _restore_columns(scanned_df.withColumns(updates), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per training sequence, with its ``tokens``, its batch and the document span it covers.

    Null or empty text yields only the end-of-sequence token. Duplicate rows are each packed.
    """
    return bucket_sequences(build_document_pieces(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    work_dir: str | None = None,
    ledger_dir: str | None = None,
) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the training sequences.

    Each stage is checkpointed as Parquet under ``work_dir`` (by default, a new shared scratch directory) and read
    back by the next. Rerunning with the same ``work_dir`` resumes after the last completed stage, or raises
    ``FileExistsError`` if the input files or settings have changed. Runs that share a ``ledger_dir`` reuse earlier
    secret scan results instead of rescanning the same text.
    """
    work_dir, docs = work_dir or new_scratch_folder(spark), read_table(
        spark, sf_dir, "documents"
    )
    _validate_work_dir(spark, work_dir, f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        attempts = [
            f"{work_dir}/{name}/{attempt}"
            for attempt in filesystem.child_names(spark, f"{work_dir}/{name}")
        ]
        if not attempts or not filesystem.exists(spark, f"{attempts[-1]}/_SUCCESS"):
            attempts.append(f"{work_dir}/{name}/attempt-{len(attempts) + 1:04d}")
            stage_kwargs = {"ledger_dir": ledger_dir} if stage is mask_secrets else {}
            stage(spark, docs, sf_dir, **stage_kwargs).write.parquet(attempts[-1])
        docs = spark.read.parquet(attempts[-1])
    return docs


def _validate_work_dir(spark: SparkSession, work_dir: str, documents: str) -> None:
    """Record a fingerprint of the input files and settings in ``work_dir``, or raise if a different one exists."""
    files_df = spark.read.format("binaryFile").load(documents)
    file_stats = files_df.selectExpr(
        "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()
    fingerprint = repr(
        (
            *file_stats,
            NEAR_DUPLICATES,
            PASSAGE_WORDS,
            [rule.version for rule in DEFAULT_RULES],
        )
    )
    if not filesystem.exists(spark, fingerprint_path := f"{work_dir}/_origin"):
        filesystem.create_whole(spark, fingerprint_path, fingerprint)
    if filesystem.read_text(spark, fingerprint_path) != fingerprint:
        raise FileExistsError(
            f"{work_dir} holds the stages of other documents or settings; name a new folder."
        )


def _nest_extra_columns(docs: DataFrame) -> DataFrame:
    """Select the id and text, nesting all non-text columns in a struct to avoid collisions with operator output."""
    return docs.select(
        "doc_id", "text", F.struct(*columns_except(docs, "text")).alias("original")
    )


def _restore_columns(rows: DataFrame, names: list[str]) -> DataFrame:
    """Restore the original columns with the updated text, recomputing any ``n_chars`` where ``changed`` is true."""
    exprs = {name: F.col("original")[name] for name in names} | {"text": F.col("text")}
    if "n_chars" in exprs:
        exprs["n_chars"] = F.when(F.col("changed"), F.length("text")).otherwise(
            exprs["n_chars"]
        )
    return rows.select(*[expr.alias(name) for name, expr in exprs.items()])


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a folder's documents into packed training sequences."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("work_dir", help="where each stage's result is written")
    parser.add_argument(
        "--ledger-dir", help="where the secret scan keeps its ledger from run to run"
    )
    arguments = parser.parse_args()
    print(
        run(
            build_session(),
            arguments.data_dir,
            arguments.work_dir,
            arguments.ledger_dir,
        ).count(),
        "sequences",
    )
