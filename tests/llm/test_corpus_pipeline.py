"""End-to-end pipeline tests on a corpus with one case per stage. All texts and credentials are synthetic."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from tests.comparing import assert_rows
from tests.llm.corpora import create_df

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_words string, secrets string"


def write_documents(spark, data_dir, rows):
    rows = [
        (doc_id, text, lang, None, len(text or ""), "mine", None)
        for doc_id, text, lang in rows
    ]
    create_df(spark, rows, SCHEMA).write.parquet(str(data_dir / "documents.parquet"))
    return str(data_dir)


def test_applies_every_stage_and_resumes_after_interruption(
    spark, tmp_path, output_dir, monkeypatch
):
    rng = random.Random(13)
    clean, original, passage, prefix, suffix = (
        " ".join(
            "".join(rng.choices(["ta", "ren", "mo", "sil", "ku"], k=4))
            for _ in range(length)
        )
        for length in (80, 200, 60, 70, 90)
    )
    valid_texts = {
        1: clean,
        2: original,
        5: f"{passage}\n{suffix}",
        6: f"{prefix}\n{passage}",
        7: passage,
    }
    valid_texts[8] = f"{prefix[:200]} password = madeUp123 {suffix[:200]}"
    rejected_texts = {
        3: original,
        4: f"{original} taren",
        9: "#### 1234 %%%% 5678",
        10: "",
        11: None,
        None: suffix,
    }
    rows = [
        (doc_id, text, None if doc_id == 6 else "en")
        for doc_id, text in [*(valid_texts | rejected_texts).items(), (1, clean)]
    ]
    data_dir = write_documents(
        spark, tmp_path, [*rows, (2, "~~~~ 1234 ~~~~ 5678", "en")]
    )

    def interrupt(*_):
        raise InterruptedError

    stages = corpus_pipeline.STAGES
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [*stages[:2], (stages[2][0], interrupt)]
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, data_dir, output_dir)
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [*[(name, interrupt) for name, _ in stages[:2]], *stages[2:]],
    )
    sequences = corpus_pipeline.run(spark, data_dir, output_dir)

    stage_outputs = [
        spark.read.parquet(f"{output_dir}/{name}/attempt-0001")
        for name, _ in stages[:-1]
    ]
    ids_by_stage = [sorted(row.doc_id for row in df.collect()) for df in stage_outputs]
    assert ids_by_stage == [
        [1, 1, 2, 3, 4, 5, 6, 7, 8],
        [1, 2, 5, 6, 7, 8],
        [1, 2, 5, 6, 8],
        [1, 2, 5, 6, 8],
    ]
    assert all(df.dtypes == create_df(spark, [], SCHEMA).dtypes for df in stage_outputs)
    expected_texts = valid_texts | {
        6: f"{prefix}\n",
        8: valid_texts[8].replace("madeUp123", "[REDACTED]"),
    }
    assert_rows(
        stage_outputs[-1].drop("lang"),
        [
            (
                doc_id,
                expected_texts[doc_id],
                None,
                len(expected_texts[doc_id]),
                "mine",
                None,
            )
            for doc_id in ids_by_stage[-1]
        ],
    )
    complete_docs = (
        sequences.groupBy("doc_id", "doc_tokens")
        .sum("length")
        .filter("doc_tokens = `sum(length)`")
    )
    assert sorted(row.doc_id for row in complete_docs.collect()) == ids_by_stage[-1]
    with pytest.raises(FileExistsError, match="other documents"):
        corpus_pipeline.run(
            spark,
            write_documents(spark, tmp_path / "other", [(77, clean, "en")]),
            output_dir,
        )


def test_masks_secret_whose_key_ends_a_repeated_passage(spark, output_dir):
    template = " ".join(f"setting{i}" for i in range(60))
    texts = [f"{template} password = madeUp{doc_id} done" for doc_id in range(2)]
    deduplicated = corpus_pipeline.cut_repeated_passages(
        spark, create_df(spark, enumerate(texts)), "unused"
    )
    masked = corpus_pipeline.mask_secrets(
        spark, create_df(spark, deduplicated.collect()), "unused", ledger_dir=output_dir
    )
    assert_rows(
        masked,
        [
            (0, f"{template} password = [REDACTED] done"),
            (1, "password = [REDACTED] done"),
        ],
    )


@pytest.mark.parametrize(("place", "rows"), list(enumerate([3, 1, 1, 3, 3])))
def test_each_stage_handles_duplicate_rows_without_source_column(spark, place, rows):
    docs = create_df(
        spark,
        [(1, " ".join(["the"] * 49 + ["end"] * 14), "en")] * 3,
        "doc_id long, text string, lang string",
    )
    assert corpus_pipeline.STAGES[place][1](spark, docs, "unused").count() == rows


def test_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_documents(spark, tmp_path, [])).count() == 0


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_each_stage_handles_null_empty_and_very_long_texts_without_labels(spark, stage):
    texts = [None, "", " ".join(f"word{i}" for i in range(60_000))]
    docs = create_df(
        spark,
        [(doc_id, text, *[None] * 5) for doc_id, text in enumerate(texts)],
        SCHEMA,
    )
    assert {row.doc_id for row in stage(spark, docs, "unused").collect()} == {0, 1, 2}
