"""Tests that approximate aggregations stay within their documented error bounds."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, when

from roadledger.jobs.queries import approx_distinct_complaints
from roadledger.plans.complaints.sketches import (
    estimate_distinct_complaints,
    pull_summaries,
)
from roadledger.plans.stations.quality import estimate_port_quantiles
from roadledger.plans.stations.queries import approx_port_quantiles
from roadledger.sources.tables import read_table
from tests.builders import FEB, JAN, make_complaint, write_input_tables
from tests.compare import assert_same_rows

parametrize_data_dirs = pytest.mark.parametrize(
    "folder", ["sample_dir", "awkward_dir", "empty_dir"]
)


def assert_within_one_percent_of_rank(estimates_df, records_df) -> None:
    groups = defaultdict(list)
    with_state_df = records_df.select(
        "pulled_on", "state", "ev_level2_evse_num"
    ).dropna(subset="state")
    for pull_date, state, ports in with_state_df.collect():
        groups[pull_date, state].append(
            int(ports) if ports is not None and math.isfinite(ports) else 0
        )
    rows = estimates_df.collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, percentile) for key in groups for percentile in (50, 75, 90, 99)
    )
    for pull_date, state, percentile, count, ports in rows:
        values = groups[pull_date, state]
        assert count == len(values) and ports in values
        assert (
            sum(value < ports for value in values) <= (percentile + 1) / 100 * count + 1
        )
        assert (
            sum(value <= ports for value in values)
            >= (percentile - 1) / 100 * count - 1
        )


@parametrize_data_dirs
def test_port_quantiles(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_within_one_percent_of_rank(
        approx_port_quantiles(spark, data_dir),
        read_table(spark, data_dir, "station_records"),
    )


def test_port_quantiles_with_high_cardinality(spark):
    ports_col = (col("id") * 7919 % 100_003).cast("double").alias("ev_level2_evse_num")
    records_df = spark.range(100_000).select(
        lit(JAN).alias("pulled_on"), lit("OR").alias("state"), ports_col
    )
    assert_within_one_percent_of_rank(estimate_port_quantiles(records_df), records_df)


@parametrize_data_dirs
def test_distinct_complaints(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    complaints_df = read_table(spark, data_dir, "complaint_records")
    records = (
        complaints_df.select("req_make", "pulled_on", "odiNumber").dropna().collect()
    )
    rows = approx_distinct_complaints(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted({record[:2] for record in records})
    for make, pull_date, count, pull_distinct, cumulative_distinct in rows:
        pull_ids = [
            record.odiNumber for record in records if record[:2] == (make, pull_date)
        ]
        cumulative_ids = {
            record.odiNumber
            for record in records
            if record.req_make == make and record.pulled_on <= pull_date
        }
        assert count == len(pull_ids)
        assert (pull_distinct, cumulative_distinct) == pytest.approx(
            (len(set(pull_ids)), len(cumulative_ids)), rel=0.05, abs=2
        )


def test_high_cardinality_sketches_are_compact_accurate_and_ignore_duplicates(spark):
    pull_date_col = (
        when(col("id") < 600_000, lit(JAN)).otherwise(lit(FEB)).alias("pulled_on")
    )
    records_df = spark.range(0, 1_000_000, 1, 1).select(
        lit("ACME").alias("req_make"),
        pull_date_col,
        (col("id") % 800_000).alias("odiNumber"),
    )
    summaries_df = pull_summaries(records_df)
    estimates_df = (
        estimate_distinct_complaints(summaries_df)
        .orderBy("pulled_on")
        .select("in_pull", "so_far")
    )

    assert summaries_df.agg(F.max(length("sketch"))).first()[0] < 40_000
    assert [value for row in estimates_df.collect() for value in row] == pytest.approx(
        [6e5, 6e5, 4e5, 8e5], rel=0.03
    )
    with_duplicates_df = records_df.union(
        records_df.filter("odiNumber < 1000")
    ).repartition(5)
    assert_same_rows(
        estimate_distinct_complaints(pull_summaries(with_duplicates_df)).select(
            "in_pull", "so_far"
        ),
        estimates_df,
    )


def test_incremental_run_needs_only_stored_sketches_of_previous_pulls(spark, tmp_path):
    for pull_date, odi_numbers in ((JAN, [1, 2]), (FEB, [2, 3, 3])):
        data_dir = write_input_tables(
            tmp_path / str(pull_date),
            complaint_records=[
                make_complaint(pulled_on=pull_date, odiNumber=n) for n in odi_numbers
            ],
        )
        estimates_df = approx_distinct_complaints(
            spark, data_dir, str(tmp_path / "output")
        )
    assert_same_rows(estimates_df, [("ACME", JAN, 2, 2, 2), ("ACME", FEB, 3, 2, 3)])
