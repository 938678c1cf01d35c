"""Model tests using held-out data, injected patterns and recomputed metrics. All complaint summaries are synthetic."""

import itertools
import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from statistics import mean

import pytest
from pyspark.sql.functions import col, when

from roadledger.models import queries
from roadledger.models.forecast import forecast_connectors
from roadledger.models.segments import segment_models
from roadledger.models.text import (
    classify_components,
    rate_harm,
    score_harm,
    suggest_components,
)
from roadledger.models.themes import theme_trends
from roadledger.plans.complaints.queries_sql import WITH_COMPLAINTS
from roadledger.plans.stations.cleaning_sql import CONNECTOR_HISTORY
from roadledger.schemas import CONNECTOR_COUNTS
from roadledger.sinks.journal import Journal
from roadledger.sources.tables import read_table
from tests.builders import JAN, make_complaint, make_df, make_product, table
from tests.compare import assert_same_rows, connect_duckdb


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.execute(sql).fetchall()


def test_classifier_is_accurate_on_held_out_complaints(spark, sample_dir, tmp_path):
    scored = classify_components(
        read_table(spark, sample_dir, "complaint_records"), str(tmp_path)
    )
    rows = scored.rows.collect()

    rows_with_summary = fetch_sql_rows(
        sample_dir,
        f"{WITH_COMPLAINTS} SELECT odiNumber, components FROM complaints WHERE summary <> ''",
    )
    first_component_by_id = {
        odi_number: (components or "").split(",")[0].strip()
        for odi_number, components in rows_with_summary
    }
    labels = [
        (n, None if name in ("", "NOT STATED") else name, n % 5 == 0)
        for n, name in first_component_by_id.items()
    ]
    assert_same_rows([row[:3] for row in rows], labels)
    assert {row.predicted for row in rows} <= {
        row.label for row in rows if row.label and not row.held_out
    }
    accuracy = mean(
        row.predicted == row.label for row in rows if row.label and row.held_out
    )
    assert accuracy > 0.75
    assert (
        scored.quality
        == Journal(spark, str(tmp_path)).read()["held_out_accuracy"]
        == pytest.approx(accuracy)
    )

    summaries_df = make_df(
        spark,
        "summary string",
        [
            ("Late at night, a door swung open.",),
            ("LATE AT NIGHT, A DOOR SWUNG OPEN.",),
        ],
    )
    assert_same_rows(
        suggest_components(summaries_df, f"{tmp_path}/model").select("predicted"),
        [("DOOR LOCKS",)] * 2,
    )


def test_classifier_learns_every_label(spark, tmp_path):
    words = ["".join(letters) for letters in itertools.product("abcdefghij", repeat=3)][
        :600
    ]
    records = [
        make_complaint(
            odiNumber=5 * index + 1,
            components=word.upper(),
            summary=f"{word} {word}x {word}y",
        )
        for index, word in enumerate(words)
    ]
    scored = classify_components(
        table(spark, "complaint_records", records), str(tmp_path)
    )
    assert scored.rows.filter("predicted = label").count() == 600


def test_harm_model_has_high_auc_on_held_out_complaints(spark, sample_dir, tmp_path):
    scored = rate_harm(
        read_table(spark, sample_dir, "complaint_records"), str(tmp_path)
    )
    rows = scored.rows.collect()

    select_list = "odiNumber, crash, fire, numberOfInjuries > 0, numberOfDeaths > 0"
    harm_flag_rows = fetch_sql_rows(
        sample_dir, f"{WITH_COMPLAINTS} SELECT {select_list} FROM complaints"
    )
    labels = [
        (n, None if flags == [None] * 4 else any(flags), n % 5 == 0)
        for n, *flags in harm_flag_rows
    ]
    assert_same_rows([row[:3] for row in rows], labels)
    assert all(0 <= row.risk <= 1 for row in rows)
    positive_scores, negative_scores = (
        [row.risk for row in rows if row.held_out and row.harmful is label]
        for label in (True, False)
    )
    auc = mean(
        (pos > neg) + (pos == neg) / 2
        for pos in positive_scores
        for neg in negative_scores
    )
    assert auc > 0.85 and scored.quality == pytest.approx(auc)

    blank_df = make_df(
        spark, "summary string, components string", [(None, None), ("", "")]
    )
    assert (
        score_harm(blank_df, f"{tmp_path}/model").select("risk").distinct().count() == 1
    )


def test_held_out_labels_do_not_leak_into_training(spark, tiny_dir, tmp_path):
    records_df = read_table(spark, tiny_dir, "complaint_records")
    is_held_out = col("odiNumber") % 5 == 0
    cases = [
        (classify_components, "components", "LEAK", "predicted"),
        (rate_harm, "fire", True, "risk"),
    ]
    for fit_and_score, label_col, value, score_col in cases:
        relabelled_df = records_df.withColumn(
            label_col, when(is_held_out, value).otherwise(col(label_col))
        )
        before_df, after_df = (
            fit_and_score(df, f"{tmp_path}/{label_col}{n}").rows
            for n, df in enumerate((records_df, relabelled_df))
        )
        assert_same_rows(
            after_df.select("odiNumber", score_col),
            before_df.select("odiNumber", score_col),
        )


def test_text_models_handle_unlabelled_and_single_class_data(spark, tmp_path):
    unlabelled = make_complaint(
        odiNumber=1, summary="It stalled.", components="NOT STATED"
    )
    labelled = make_complaint(odiNumber=2, summary="42", components="SEATS", crash=True)
    for records, expected_label, expected_risk in (
        ([unlabelled], None, 0.0),
        ([unlabelled, labelled], "SEATS", 1.0),
    ):
        records_df = table(spark, "complaint_records", records)
        component_result = classify_components(records_df, str(tmp_path))
        harm_result = rate_harm(records_df, str(tmp_path))
        assert_same_rows(
            component_result.rows.select("predicted"),
            [(expected_label,)] * len(records),
        )
        assert_same_rows(
            harm_result.rows.select("risk"), [(expected_risk,)] * len(records)
        )
        assert component_result.quality is None and harm_result.quality is None


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_segments_have_exact_centroid_distances_and_reduce_variance(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    mentions = fetch_sql_rows(
        data_dir,
        f"{WITH_COMPLAINTS} SELECT productMake, productModel, odiNumber, component FROM mentions",
    )
    complaint_counts = Counter(
        mention[:2] for mention in {mention[:3] for mention in mentions}
    )
    mention_counts = Counter((mention[:2], mention[3]) for mention in mentions)
    components = sorted({mention[3] for mention in mentions})
    profiles = {
        model: [mention_counts[model, name] / total for name in components]
        for model, total in complaint_counts.items()
        if total >= 10
    }

    def compute_centroid(models):
        return [mean(shares) for shares in zip(*(profiles[model] for model in models))]

    rows = queries.model_defect_segments(spark, data_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (*model, complaint_counts[model]) for model in profiles
    )
    for row in rows:
        segment_members = [other[:2] for other in rows if other.segment == row.segment]
        assert 0 <= row.segment < 8
        assert row.distance == pytest.approx(
            math.dist(profiles[row[:2]], compute_centroid(segment_members)), abs=1e-7
        )
    total_sum_of_squares = sum(
        math.dist(profile, compute_centroid(profiles)) ** 2
        for profile in profiles.values()
    )
    assert sum(row.distance**2 for row in rows) < 0.7 * total_sum_of_squares


def test_segments_group_identical_profiles_and_separate_different_components(spark):
    locks, wiring = "DOOR LOCKS", "wiring harness"
    models = (
        [("A", locks)] * 10
        + [("B", locks)] * 20
        + [("C", wiring)] * 10
        + [("TOO FEW", wiring)] * 9
    )
    records = [
        make_complaint(
            odiNumber=n,
            components=component,
            products=[make_product(productModel=model)],
        )
        for n, (model, component) in enumerate(models)
    ]
    segments = dict(
        segment_models(table(spark, "complaint_records", records))
        .select("productModel", "segment")
        .collect()
    )
    assert (
        set(segments) == set("ABC") and segments["A"] == segments["B"] != segments["C"]
    )


def test_forecast_mse_is_within_tolerance_of_naive_baseline(
    spark, sample_dir, tmp_path
):
    series = defaultdict(Counter)
    for pull_date, _, country, state, _, connector_type, count in fetch_sql_rows(
        sample_dir, CONNECTOR_HISTORY
    ):
        series[country, state, connector_type][pull_date] += count
    pull_dates = [
        row[0]
        for row in fetch_sql_rows(
            sample_dir, "SELECT DISTINCT pulled_on FROM station_records ORDER BY 1"
        )
    ]
    backtest_series = {
        key: counts for key, counts in series.items() if min(counts) <= pull_dates[-4]
    }

    rows = queries.connector_forecast(spark, sample_dir, str(tmp_path)).collect()
    expected = [
        (pull_date, *key, counts[pull_date], counts[pull_dates[-4]])
        for key, counts in backtest_series.items()
        for pull_date in pull_dates[-3:]
    ]
    assert_same_rows([row[:6] for row in rows], expected)
    metrics = {
        f"{name}_mse": mean((row[name] - row.actual) ** 2 for row in rows)
        for name in ("forecast", "last_known")
    }
    assert metrics["forecast_mse"] <= 1.2 * metrics["last_known_mse"]
    assert Journal(spark, f"{tmp_path}/connector_forecast").read() == pytest.approx(
        metrics
    )
    assert spark.read.parquet(
        f"{tmp_path}/connector_forecast/next_months"
    ).count() == 3 * len(series)


def test_forecast_extrapolates_linear_trend_without_holdout_leakage(spark, tmp_path):
    pull_dates = [JAN + timedelta(days=days) for days in (0, 10, 20, 40, 50, 60, 80)]
    counts = {"UP": [10, 20, 30, 50, 7, 7, 7], "DOWN": [55, 45, 35, 15, 99, 99, 99]}
    rows = [
        (pull_date, "ELEC", "US", state, "Salem", "AC", n)
        for state in counts
        for pull_date, n in zip(pull_dates, counts[state])
    ]
    history_df = make_df(spark, CONNECTOR_COUNTS.schema.toDDL(), rows)

    backtest_df = forecast_connectors(history_df, pull_dates, str(tmp_path)).select(
        "state", "forecast"
    )
    assert_same_rows(
        backtest_df,
        [
            ("UP", 60.0),
            ("UP", 70.0),
            ("UP", 90.0),
            ("DOWN", 5.0),
            ("DOWN", 0.0),
            ("DOWN", 0.0),
        ],
    )
    months_df = (
        spark.read.parquet(f"{tmp_path}/next_months")
        .select("monthYearHistory")
        .distinct()
    )
    assert_same_rows(months_df, [(date(2023, month, 24),) for month in (4, 5, 6)])
    assert forecast_connectors(history_df, pull_dates[:5], str(tmp_path)).isEmpty()


def test_forecast_uses_full_training_history(spark, tmp_path):
    pull_dates = [JAN + timedelta(days=30 * index) for index in range(23)]

    def get_first_forecast(counts):
        rows = [
            (pull_date, "ELEC", "US", "OR", "Salem", "AC", count)
            for pull_date, count in zip(pull_dates, counts)
        ]
        backtest_df = forecast_connectors(
            make_df(spark, CONNECTOR_COUNTS.schema.toDDL(), rows),
            pull_dates,
            str(tmp_path),
        )
        return backtest_df.orderBy("monthYearHistory").first().forecast

    linear_counts = [10 * index for index in range(23)]
    assert get_first_forecast(linear_counts) == pytest.approx(200)
    assert (
        190 <= get_first_forecast([*linear_counts[:3], 300, *linear_counts[4:]]) < 195
    )


def test_themes_detect_injected_defects_and_ignore_boilerplate(spark):
    rng, records = random.Random(1), []
    components = ["ENGINE", "SEATS", "BRAKES", "LAMPS", "DOORS", "NOT STATED"]
    for index in range(600):
        boilerplate = rng.choice(["It had to be towed.", "The dealer was no help."])
        component = components[index % 6]
        defect_text = (
            rng.choice(["The motor knocked badly.", "Again THE  MOTOR KNOCKED!"])
            if component == "ENGINE"
            else ""
        )
        records.append(
            (f"M{rng.randrange(9)}", 2020, component, f"{defect_text} {boilerplate}")
        )
    for year, count in ((2021, 6), (2022, 18)):
        records += [
            ("M0", year, components[n % 6], "The floor got hot, it had to be towed.")
            for n in range(count)
        ]
    complaints = [
        make_complaint(
            odiNumber=n,
            products=[make_product(productModel=model)],
            dateComplaintFiled=f"1/1/{year}",
            components=component,
            summary=summary,
        )
        for n, (model, year, component, summary) in enumerate(records)
    ]
    rows = theme_trends(table(spark, "complaint_records", complaints)).collect()

    assert {row.theme for row in rows} == {"the motor knocked", "floor got hot"}
    motor_knock_rows = [row for row in rows if row.theme == "the motor knocked"]
    assert (
        sum(row.complaints for row in motor_knock_rows)
        == motor_knock_rows[0].theme_complaints
        == 100
    )
    assert (
        motor_knock_rows[0].main_component,
        motor_knock_rows[0].component_share,
    ) == ("ENGINE", 1.0)
    hot_floor_rows = [row for row in rows if row.theme == "floor got hot"]
    yearly_trend = [
        (row.productModel, row.filed_year, row.complaints, row.growth)
        for row in hot_floor_rows
    ]
    assert_same_rows(yearly_trend, [("M0", 2021, 6, None), ("M0", 2022, 18, 2.0)])
    assert (
        hot_floor_rows[0].wording == "the floor got hot"
        and hot_floor_rows[0].component_share < 0.2
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.component_classifier,
        queries.harm_risk_model,
        queries.model_defect_segments,
        queries.defect_themes,
        queries.connector_forecast,
    ],
)
def test_models_handle_edge_case_and_empty_tables(
    spark, awkward_dir, empty_dir, query, without_broadcasts
):
    edge_case_df = query(spark, awkward_dir)
    empty_df = query(spark, empty_dir)
    assert len(set(edge_case_df.collect())) == edge_case_df.count()
    assert empty_df.isEmpty() and empty_df.dtypes == edge_case_df.dtypes
