"""Test that each pipeline stage removes exactly the synthetic documents designed to trigger it."""

import json
import random

import pytest
from pyspark.sql.functions import col, lit

import corpus_pipeline
from tests.compare import assert_same_rows
from tests.llm.corpus import with_conflicting_columns

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def random_text(seed: int, length: int, alphabet: str = "katmiro") -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(alphabet, k=6)) for _ in range(length))


@pytest.fixture
def data_dir(spark, tmp_path):
    benchmark_df = spark.range(1).select(
        col("id").alias("item_id"), lit(random_text(99, 20)).alias("text")
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_applies_every_stage_and_resumes_on_rerun(spark, data_dir, tmp_path):
    latin_text = random_text(1, 60)
    cyrillic_text = random_text(2, 60, "поствни")
    rows = [
        (1, latin_text, "aa", "web", 0),
        (1, latin_text, "aa", "web", 0),
        (2, cyrillic_text, "bb", None, None),
        (3, random_text(3, 30_000), "aa", "web", 0),
        (None, random_text(4, 60, "поствни"), "bb", "web", 0),
        (5, f"{random_text(5, 60)}\n{latin_text} more", None, "web", 0),
        *(
            (doc_id, text, "aa", "web", 0)
            for doc_id, text in [(10, None), (11, ""), (12, "12 + 3")]
        ),
        (20, cyrillic_text, "bb", "web", 0),
        (30, latin_text[:209] + "\n" + latin_text[210:], "aa", "web", 0),
        (40, f"{random_text(6, 60)} {random_text(99, 20)}", "aa", "web", 0),
    ]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), "score", "kept", "contaminated"
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    output_dir = tmp_path / "output"
    result_df = corpus_pipeline.run(spark, data_dir, str(output_dir))

    def read_stage_output(stage):
        return spark.read.parquet(
            str(
                output_dir
                / json.loads((output_dir / f"{stage}.json").read_text())["table"]
            )
        )

    clean_ids = [1, 2, 3, None, 5]
    extra_ids_by_stage = {
        "language_id": [1, 20, 30, 40],
        "line_dedup": [1, 30, 40],
        "near_dedup": [40],
        "decontamination": [],
    }
    for stage, ids_removed_later in extra_ids_by_stage.items():
        assert read_stage_output(stage).dtypes == docs_df.dtypes[:5]
        assert_same_rows(
            read_stage_output(stage).select("doc_id"),
            zip(clean_ids + ids_removed_later),
        )
    shortened_df = (
        read_stage_output("decontamination")
        .filter("doc_id = 5")
        .select("text", "n_chars")
    )
    assert_same_rows(shortened_df, [(random_text(5, 60), 419)])
    assert_same_rows(
        result_df.filter("octet_length(packed_ids) = 4 * n_tokens").select("doc_id"),
        zip(clean_ids),
    )

    first_run_files = sorted(output_dir.rglob("*"))
    assert_same_rows(corpus_pipeline.run(spark, data_dir, str(output_dir)), result_df)
    assert sorted(output_dir.rglob("*")) == first_run_files


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_standalone_stage_handles_edge_case_rows_and_empty_input(
    spark, data_dir, name, stage
):
    rows = [
        (1, "some words", None, None, None),
        (2, None, None, None, None),
        (None, "", None, None, None),
    ]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA),
        "score",
        "n_lines",
        "contaminated",
        "n_tokens",
    )
    expected = [1] if name == "language_id" else [1, 2, None]
    assert_same_rows(stage(spark, docs_df, data_dir).select("doc_id"), zip(expected))
    assert stage(spark, docs_df.limit(0), data_dir).collect() == []
