"""Complaint trends over time.

Complaints are aggregated before any window function is applied, so a window partition holds one row
per year, month or pull, regardless of the model's complaint volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_max,
    array_min,
    array_remove,
    col,
    collect_list,
    count_if,
    datediff,
    explode_outer,
    lag,
    lit,
    lpad,
    signum,
    sort_array,
    sqrt,
    stack,
    struct,
    transform,
    try_divide,
    when,
)

from roadledger.functions.dates import month_index, month_start, parse_us_date
from roadledger.functions.numbers import clamp_non_negative, growth
from roadledger.functions.series import trailing_sum
from roadledger.functions.text import distinct_pieces
from roadledger.operators.counting import count_by
from roadledger.operators.quantiles import histogram, histogram_quantile
from roadledger.plans.complaints.current import (
    MODEL,
    PRODUCT,
    get_latest_complaints,
    get_model_mentions,
    explode_products,
    distinct_products,
)
from roadledger.schemas import COMPLAINT_COUNTS

_SERIES_KEY = (*MODEL, "component")
# The feed's sentinel value for an unknown model year.
_UNKNOWN_YEAR = "9999"


def _filing_date() -> Column:
    return parse_us_date("dateComplaintFiled")


def _monthly_counts(records: DataFrame) -> DataFrame:
    mentions = get_model_mentions(records, _filing_date().alias("filed")).withColumn(
        "month", month_index("filed")
    )
    return count_by(mentions, [*_SERIES_KEY, "month"], "complaints")


def yearly_trend(records: DataFrame) -> DataFrame:
    """Count complaints per model, component and filing year, with year-over-year growth and a running total."""
    mentions = get_model_mentions(records, F.year(_filing_date()).alias("filed_year"))
    window = Window.partitionBy(*_SERIES_KEY).orderBy("filed_year")
    return (
        count_by(mentions, [*_SERIES_KEY, "filed_year"], "complaints")
        .withColumn("previous", trailing_sum("complaints", window))
        .withColumns(
            {
                "growth": growth("complaints", "previous"),
                "so_far": F.sum("complaints").over(window),
            }
        )
    )


def snapshot_growth(history: DataFrame) -> DataFrame:
    """Compare each row of the complaint count table with the previous snapshot of its group."""
    date_col = COMPLAINT_COUNTS.date_column
    count_col = COMPLAINT_COUNTS.count_column
    window = Window.partitionBy(
        *(key for key in COMPLAINT_COUNTS.keys if key != date_col)
    ).orderBy(date_col)
    deltas = history.withColumns(
        {
            "previous_extraction": lag(date_col).over(window),
            "change": col(count_col) - lag(count_col).over(window),
        }
    )
    return deltas.withColumn(
        "change_per_day",
        try_divide("change", datediff(date_col, "previous_extraction")),
    )


def spike_alerts(
    records: DataFrame, min_complaints: int = 3, factor: int = 3, lookback: int = 12
) -> DataFrame:
    """Find months whose count reaches `min_complaints` and exceeds `factor` times the prior `lookback`-month mean."""
    window = Window.partitionBy(*_SERIES_KEY).orderBy("month")
    complaints = col("complaints")
    trailing_total = col("recent")
    return (
        _monthly_counts(records)
        .withColumn("recent", trailing_sum("complaints", window, lookback))
        .filter(
            (complaints >= min_complaints)
            & (complaints * lookback > trailing_total * factor)
        )
        .select(
            *_SERIES_KEY,
            month_start("month").alias("filed_month"),
            complaints,
            (trailing_total / lookback).alias("baseline"),
        )
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0).cast("long"), lambda total, value: total + value)


def _variance_term(size: Column) -> Column:
    size = size.cast("long")
    return size * (size - 1) * (2 * size + 5)


def _mann_kendall(
    offsets: Column, counts: Column, num_months: Column
) -> tuple[Column, Column]:
    """Return the Mann-Kendall S statistic and its variance for a sparse monthly series.

    The series spans `num_months` and is zero except for `counts` at `offsets`.

    This avoids generating month pairs. Among the months with at least a given count, one with exactly
    that count scores +1 per later month and -1 per earlier month, and ties cancel out. Each distinct
    count (level) therefore contributes a sum over positions, and the score of the zero months is
    derived from the offsets of the non-zero ones.
    """

    def level_score(level: Column) -> Column:
        at_or_above = F.filter(counts, lambda count: count >= level)
        positions = array_compact(
            transform(at_or_above, lambda count, index: when(count == level, index))
        )
        return F.size(positions).cast("long") * (
            F.size(at_or_above) - 1
        ) - 2 * _array_sum(positions)

    def tie_term(level: Column) -> Column:
        return _variance_term(F.size(counts) - F.size(array_remove(counts, level)))

    levels = array_distinct(counts)
    zero_score = 2 * _array_sum(offsets) - F.size(offsets).cast("long") * (
        num_months - 1
    )
    tie_correction = _variance_term(num_months - F.size(counts)) + _array_sum(
        transform(levels, tie_term)
    )
    return (
        zero_score + _array_sum(transform(levels, level_score)),
        (_variance_term(num_months) - tie_correction) / 18,
    )


def trend_tests(
    records: DataFrame, min_complaints: int = 5, critical_z: float = 1.96
) -> DataFrame:
    """Run the Mann-Kendall test on monthly filings per model and component, over the model's full date range."""
    complaints = get_latest_complaints(
        records, distinct_products(MODEL), "components", _filing_date().alias("filed")
    )
    # Keep complaints without components (as a null component), since they also extend the model's date range.
    mentions = explode_products(complaints.filter("filed IS NOT NULL")).select(
        *MODEL,
        explode_outer(distinct_pieces("components")).alias("component"),
        month_index("filed").alias("month"),
    )
    model_window = Window.partitionBy(*MODEL)
    series = (
        mentions.groupBy(*_SERIES_KEY, "month")
        .count()
        .groupBy(*_SERIES_KEY)
        .agg(
            F.sum("count").alias("complaints"),
            sort_array(collect_list(struct("month", "count"))).alias("filings"),
        )
        .withColumns(
            {
                "first": F.min(array_min("filings.month")).over(model_window),
                "last": F.max(array_max("filings.month")).over(model_window),
            }
        )
        .filter(col("component").isNotNull() & (col("complaints") >= min_complaints))
        .withColumn("months", col("last") - col("first") + 1)
    )
    offsets = transform("filings.month", lambda month: month - col("first"))
    statistic, variance = _mann_kendall(offsets, col("filings.count"), col("months"))
    s, z = col("s"), col("z")
    return (
        series.withColumn("s", statistic)
        .withColumn("z", when(s == 0, 0.0).otherwise((s - signum(s)) / sqrt(variance)))
        .withColumn(
            "trend",
            when(z > critical_z, "rising")
            .when(z < -critical_z, "falling")
            .otherwise("none"),
        )
        .select(*_SERIES_KEY, "complaints", "months", "s", "z", "trend")
    )


def filing_delays(records: DataFrame) -> DataFrame:
    """Compute exact quantiles of the days from incident to filing, per manufacturer and filing year."""
    group_cols = ["manufacturer", "filed_year"]
    complaints = get_latest_complaints(
        records,
        "manufacturer",
        _filing_date().alias("filed"),
        parse_us_date("dateOfIncident").alias("incident"),
    )
    delays = complaints.withColumns(
        {"filed_year": F.year("filed"), "days": datediff("filed", "incident")}
    )
    return (
        histogram(
            delays.filter("manufacturer IS NOT NULL AND days >= 0"), "days", group_cols
        )
        .groupBy(*group_cols)
        .agg(
            F.sum("frequency").alias("complaints"),
            histogram_quantile(0.5).alias("median_days"),
            histogram_quantile(0.75).alias("p75_days"),
            histogram_quantile(0.95).alias("p95_days"),
            F.max("value").alias("max_days"),
        )
    )


def count_by_vehicle_age(records: DataFrame) -> DataFrame:
    """Count complaints per vehicle and age at incident, compared with the previous model year at the same age."""
    incident_year = F.year(parse_us_date("dateOfIncident")).alias("incident_year")
    complaints = get_latest_complaints(
        records, distinct_products((*PRODUCT, "type")), incident_year
    )
    year = col("productYear")
    vehicles = explode_products(complaints.filter("incident_year IS NOT NULL")).filter(
        (col("type") == "Vehicle") & year.rlike(r"\A\d{4}\z") & (year != _UNKNOWN_YEAR)
    )
    model_year = year.try_cast("int")
    # Emit each complaint twice: once for its own model year and once as the baseline for the next.
    stacked_years = stack(
        lit(2), model_year, lit(True), model_year + 1, lit(False)
    ).alias("model_year", "own")
    age_window = Window.partitionBy(*MODEL, "model_year").orderBy("age")
    return (
        vehicles.select(
            *MODEL,
            clamp_non_negative(col("incident_year") - model_year).alias("age"),
            stacked_years,
        )
        .groupBy(*MODEL, "model_year", "age")
        .agg(
            count_if("own").alias("complaints"),
            count_if(~col("own")).alias("predecessor"),
        )
        .select(
            *MODEL,
            lpad(col("model_year").cast("string"), 4, "0").alias("productYear"),
            "age",
            "complaints",
            F.sum("complaints").over(age_window).alias("so_far"),
            F.sum("predecessor").over(age_window).alias("previous_so_far"),
        )
        .filter(col("complaints") > 0)
    )
