"""Tests for physical plan properties that determine performance at scale."""

import re
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import udf

from roadledger.jobs.complaints import filter_by_vehicle
from roadledger.jobs.stations import (
    account_for_rejects,
    backfill_connector_counts,
    export_archived_detail,
)
from roadledger.plans.complaints import queries as complaints
from roadledger.plans.complaints.cleaning import landed_complaint_counts
from roadledger.plans.complaints.steps import archived_complaint_counts
from roadledger.plans.stations import cleaning
from roadledger.plans.stations import queries as stations
from roadledger.plans.stations.cleaning import dedup_records
from roadledger.sources.tables import read_table
from tests.builders import RUN_DATE


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def fields_read(plan: str) -> set[str]:
    return {
        name
        for schema in re.findall(r"ReadSchema: (.*)", plan)
        for name in re.findall(r"(\w+):", schema)
    }


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_complaint_counts_shuffle_once_and_read_only_grouping_keys(
    spark, tiny_dir, plan_of
):
    plan = plan_of(archived_complaint_counts(spark, tiny_dir))
    assert count_shuffles(plan) == 1
    product_fields = {"products", "productMake", "productModel", "productYear"}
    assert fields_read(plan) == {
        "pulled_on",
        "req_make",
        "req_model",
        "manufacturer",
        "components",
        *product_fields,
    }


def test_vehicle_filter_is_pushed_down_and_no_filter_parses_json(
    spark, tiny_dir, plan_of
):
    responses_df = filter_by_vehicle(
        read_table(spark, tiny_dir, "complaint_responses"), "ACME", "ROVER", 2021
    )
    plan = plan_of(landed_complaint_counts(responses_df, RUN_DATE))
    assert re.search(r"PushedFilters: .*EqualTo\(req_model,ROVER\)", plan)
    assert "from_json" in plan and not re.search(r"Condition : .*from_json", plan)
    assert "summary" not in plan


def test_deprecated_and_always_sparse_columns_are_pruned_from_scan(
    spark, sample_dir, plan_of
):
    plan = plan_of(dedup_records(read_table(spark, sample_dir, "station_records")))
    assert count_shuffles(plan) == 1 and "partial_min" in plan
    assert "zip" in fields_read(plan) and not {
        "ng_psi",
        "intersection_directions",
    } & fields_read(plan)


def test_reject_detection_does_not_shuffle_unused_columns(
    spark, tiny_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        cleaning, "repair_country", repair_spy := Mock(wraps=cleaning.repair_country)
    )
    account_for_rejects(read_table(spark, tiny_dir, "station_records"), str(tmp_path))
    (deduplicated_df,) = repair_spy.call_args.args
    node = deduplicated_df._jdf.queryExecution().executedPlan().initialPlan()
    while node.nodeName() != "Exchange":
        node = node.children().head()
    shuffled_columns = set(re.findall(r"(\w+):", node.schema().catalogString()))
    assert (
        "city" in shuffled_columns
        and not {"id", "street_address", "station_phone", "latitude"} & shuffled_columns
    )


def test_archived_detail_reads_materialized_stations_without_reformatting(
    spark, tiny_dir, tmp_path, plan_of
):
    detail_df = export_archived_detail(
        read_table(spark, tiny_dir, "station_records"), str(tmp_path)
    )
    assert not re.search("RLIKE|regexp|Filter ", plan_of(detail_df))
    arrow_tables = [pq.read_table(path) for path in detail_df.inputFiles()]
    assert (
        sum(map(len, arrow_tables)) == detail_df.select("record_no").distinct().count()
    )
    for arrow_table in arrow_tables:
        sort_keys = list(
            zip(
                arrow_table["_malformed"].to_pylist(),
                arrow_table["monthYearHistory"].to_pylist(),
            )
        )
        assert sort_keys == sorted(sort_keys)
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_station_backfill_reads_each_record_three_times(
    spark, sample_dir, tmp_path, without_broadcasts
):
    records_df = read_table(spark, sample_dir, "station_records")
    read_count = spark.sparkContext.accumulator(0)

    @udf("long")
    def track_read(record_no):
        read_count.add(1)
        return record_no

    backfill_connector_counts(
        records_df.withColumn("record_no", track_read("record_no")), str(tmp_path)
    )
    assert read_count.value == 3 * records_df.count()


def test_top_n_limit_is_applied_before_shuffle(spark, tiny_dir, plan_of):
    assert re.search(
        r"row_number\(\), 10, Partial",
        plan_of(stations.top_growing_cities(spark, tiny_dir)),
    )


@pytest.mark.parametrize(
    "query",
    [
        complaints.component_reporting_ratio,
        complaints.component_cooccurrence,
        complaints.defect_trend_test,
        stations.station_cohort_retention,
        stations.city_spelling_variants,
    ],
)
def test_totals_and_pairs_avoid_cross_joins_and_python_udfs(
    spark, tiny_dir, plan_of, query
):
    assert not re.search(
        "CartesianProduct|NestedLoop|EvalPython", plan_of(query(spark, tiny_dir))
    )
