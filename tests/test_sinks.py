"""Tests that CSV, table and database sinks preserve values exactly and write atomically."""

import csv
import traceback
import uuid
from datetime import date, datetime

import pytest
from pyspark.sql.functions import coalesce, col, raise_error

from roadledger import workspace
from roadledger.schemas import COMPLAINT_COUNTS, DATE, LONG, TEXT, struct
from roadledger.sinks.csv import write_csv
from roadledger.sinks.journal import Journal, TableSet
from roadledger.sinks.parquet import read_or_empty, replace_slices
from roadledger.sources.files import read_csv
from tests.builders import FEB, JAN, MAR, make_df
from tests.compare import assert_same_rows, read_csv_rows, read_csv_text

EDGE_CASE_TEXTS = [
    "a,b",
    'say "no"',
    '"',
    "back\\",
    '\\"',
    "a\nb",
    "a\rb",
    "a\r\nb",
    " padded\t",
    "#first",
    "é😠",
    "\n",
]


def counts(spark, *components: str | None, extraction_date: date = JAN):
    rows = [
        ("Acme (US, LLC)", "ACME", "ROVER", "0999", component, 2, extraction_date)
        for component in components
    ]
    return make_df(spark, COMPLAINT_COUNTS.schema.toDDL(), rows)


def with_failing_column(df, name: str):
    return df.repartition(2).withColumn(name, coalesce(raise_error("disk full"), name))


def test_counts_are_written_sorted_with_minimal_quoting(spark, tmp_path):
    write_csv(counts(spark, "OLD"), str(tmp_path))
    write_csv(
        counts(spark, "air", "AIR BAGS", "", "AIR").repartition(3),
        str(tmp_path),
        COMPLAINT_COUNTS.keys,
    )
    header = "manufacturer,productMake,productModel,productYear,components,numComplaints,dateExtraction\n"
    lines = (
        f'"Acme (US, LLC)",ACME,ROVER,0999,{name},2,2023-01-03\n'
        for name in ("", "AIR", "AIR BAGS", "air")
    )
    assert read_csv_text(tmp_path) == header + "".join(lines)


def test_write_csv_refuses_to_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for target in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError, match="notes.txt"):
            write_csv(counts(spark, "A"), str(target))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_sort_order_is_preserved_across_part_files(spark, tmp_path, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    write_csv(
        spark.range(500).select((col("id") * 7 % 500).alias("n")), str(tmp_path), ["n"]
    )
    assert len(list(tmp_path.glob("*.csv"))) > 1
    assert [int(row["n"]) for row in read_csv_rows(tmp_path)] == list(range(500))


def test_special_characters_round_trip_through_spark_and_python_readers(
    spark, tmp_path
):
    df = make_df(
        spark,
        "first string, n int, last string",
        [(text, n, text) for n, text in enumerate(EDGE_CASE_TEXTS)],
    )
    write_csv(df, str(tmp_path), ["n"])
    assert_same_rows(read_csv(spark, str(tmp_path), df.schema), df)
    assert [(row["first"], row["last"]) for row in read_csv_rows(tmp_path)] == list(
        zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS)
    )


def test_writes_arrays_as_json_and_timestamps_with_seconds(spark, tmp_path):
    write_csv(
        make_df(
            spark,
            "kinds array<string>, at timestamp_ntz",
            [(["A", None], datetime(1900, 1, 1, 0, 0, 5))],
        ),
        str(tmp_path),
    )
    assert read_csv_rows(tmp_path) == [
        {"kinds": '["A",null]', "at": "1900-01-01 00:00:05"}
    ]


@pytest.mark.parametrize(
    "lines",
    [
        [("day", "name"), ("2023-01-03", "2023-01-03")],
        [("name", "day"), ("a", "2023-01-03", "surplus")],
        [("name", "day"), ("a",)],
        [("name", "day"), ("a", "someday")],
    ],
    ids=["header", "long row", "short row", "wrong type"],
)
def test_csv_schema_mismatch_fails_even_for_unused_column(spark, tmp_path, lines):
    with open(tmp_path / "part.csv", "w", newline="") as file:
        csv.writer(file, lineterminator="\n").writerows(lines)
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED"):
        read_csv(spark, str(tmp_path), struct(name=TEXT, day=DATE)).groupBy(
            "name"
        ).count().collect()


def test_replace_slices_clears_partitions_without_new_rows_and_preserves_unlisted_ones(
    spark, tmp_path
):
    df = make_df(spark, "day date, n int", [(JAN, 1), (FEB, 2), (MAR, 3)])
    replace_slices(df, str(tmp_path), "day", [JAN, FEB, MAR])
    replace_slices(
        make_df(spark, "day date, n int", [(JAN, 9)]), str(tmp_path), "day", [JAN, FEB]
    )
    assert_same_rows(
        read_or_empty(spark, str(tmp_path), df.schema), [(JAN, 9), (MAR, 3)]
    )


def test_journal_updates_are_visible_to_existing_and_new_readers(spark, tmp_path):
    reader = Journal(spark, str(tmp_path))
    writer = Journal(spark, str(tmp_path))
    assert reader.read() == {}
    writer.update(a=1, b=["é"])
    writer.update(a=2)
    assert reader.read() == Journal(spark, str(tmp_path)).read() == {"a": 2, "b": ["é"]}


def test_multi_table_commit_is_atomic(spark, tmp_path):
    tables = TableSet(
        spark, str(tmp_path), {"whole": struct(id=LONG), "growing": struct(id=LONG)}
    )
    for step in (1, 2):
        tables.commit(
            {"whole": spark.range(step)}, {"growing": spark.range(step)}, step=step
        )
    with pytest.raises(Exception, match="disk full"):
        tables.commit(
            {"whole": spark.range(9)},
            {"growing": with_failing_column(spark.range(9), "id")},
            step=3,
        )
    assert (
        tables.read("whole").count(),
        tables.read("growing").count(),
        tables.note("step"),
    ) == (2, 3, 2)


def test_intermediate_tables_are_written_under_shared_root(spark):
    files = workspace.materialize(spark.range(3)).inputFiles()
    assert files and all(
        workspace.get_shared_root(spark).removeprefix("file:") in file for file in files
    )


def test_scratch_scope_removes_only_its_own_intermediate_tables(spark):
    def exists(df):
        return workspace.Folder(spark, df.inputFiles()[0]).exists()

    unscoped_df = workspace.materialize(spark.range(3))
    with workspace.scratch_scope():
        (scoped_df,) = workspace.run_concurrently(
            spark, lambda: workspace.materialize(unscoped_df)
        )
        assert exists(scoped_df)
    assert exists(unscoped_df) and not exists(scoped_df)


def test_shared_root_does_not_fall_back_to_temp_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_root(spark)
