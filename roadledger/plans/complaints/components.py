"""Component-level complaint reports by model, fuel type, co-occurrence and reported harm."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    broadcast,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    inline_outer,
    posexplode,
    size,
    sort_array,
    struct,
    try_divide,
)

from roadledger.functions.numbers import clamp_non_negative
from roadledger.functions.text import (
    distinct_pieces,
    fill_missing_text,
    strip_whitespace,
    upper_case,
)
from roadledger.operators.counting import count_by, top_per_group
from roadledger.operators.lookup import join_lookup
from roadledger.plans.complaints.current import (
    MODEL,
    PRODUCT,
    get_latest_complaints,
    is_harmful,
    get_model_mentions,
    explode_components,
    explode_products,
    distinct_products,
)
from roadledger.workspace import materialize


def _count_components_by_group(mentions: DataFrame, *group_cols: str) -> DataFrame:
    """Count `complaints` per group and component; `group_complaints` counts those with any component."""
    counts = mentions.groupBy(*group_cols, "component").agg(
        count("*").alias("complaints"), count_if("is_first").alias("firsts")
    )
    return counts.withColumn(
        "group_complaints", F.sum("firsts").over(Window.partitionBy(*group_cols))
    )


def model_profiles(records: DataFrame) -> DataFrame:
    """Count `complaints` per model and component, with their `share` of the `model_complaints` total."""
    counts = _count_components_by_group(get_model_mentions(records), *MODEL)
    share = col("complaints") / col("model_complaints")
    return counts.withColumnRenamed("group_complaints", "model_complaints").withColumn(
        "share", share
    )


def top_components(records: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the `top_n` components by complaint count for each model."""
    ranked = top_per_group(
        model_profiles(records), MODEL, [desc("complaints"), "component"], top_n
    )
    return ranked.select(*MODEL, "place", "component", "complaints", "share")


def reporting_ratios(records: DataFrame, min_reports: int = 3) -> DataFrame:
    """Compute the proportional reporting ratio: a component's share for one model over its share for all others."""
    profiles = materialize(model_profiles(records))
    component_totals = profiles.groupBy("component").agg(
        F.sum("complaints").alias("all_reports")
    )
    eligible_profiles = profiles.filter(col("complaints") >= min_reports)
    other_reports = col("all_reports") - col("complaints")
    other_total = profiles.agg(F.sum("firsts")).scalar() - col("model_complaints")
    return join_lookup(
        eligible_profiles, component_totals, ["component"], struct(*MODEL)
    ).select(
        *MODEL,
        "component",
        col("complaints").alias("reports"),
        col("model_complaints").alias("model_reports"),
        other_reports.alias("other_reports"),
        other_total.alias("other_total"),
        try_divide("share", try_divide(other_reports, other_total)).alias("ratio"),
    )


def cooccurrence(records: DataFrame) -> DataFrame:
    """Compute co-occurrence counts and lift for pairs of components listed in the same complaint.

    Complaints are pre-aggregated by component set, so pairs are generated once per distinct set.
    """
    component_set = sort_array(distinct_pieces("components")).alias("named")
    set_counts = (
        get_latest_complaints(records, "components")
        .groupBy(component_set)
        .agg(count("*").alias("complaints"))
    )
    set_counts = materialize(set_counts).filter(array_size("named") > 0)
    exploded = set_counts.select(
        "named", "complaints", posexplode("named").alias("index", "component_a")
    )
    remaining_components = F.slice("named", col("index") + 2, size("named"))
    pairs = (
        exploded.withColumn("component_b", explode(remaining_components))
        .groupBy("component_a", "component_b")
        .agg(F.sum("complaints").alias("together"))
    )
    component_counts = exploded.groupBy("component_a").agg(F.sum("complaints"))
    joined = pairs
    for side, other_side in ("ab", "ba"):
        lookup = component_counts.toDF(f"component_{side}", f"count_{side}")
        joined = join_lookup(
            joined,
            lookup,
            [f"component_{side}"],
            f"component_{other_side}",
            sized_by=pairs,
        )
    pair_count = col("together")
    count_a = col("count_a")
    count_b = col("count_b")
    total_complaints = set_counts.agg(F.sum("complaints")).scalar()
    return joined.withColumns(
        {
            "lift": pair_count.cast("double")
            * total_complaints
            / (count_a.cast("double") * count_b),
            "inseparable": (pair_count == count_a) & (pair_count == count_b),
        }
    )


def harm_summary(records: DataFrame) -> DataFrame:
    """Total crashes, fires, injuries and deaths per model and component; a complaint counts fully in each group."""
    mentions = get_model_mentions(
        records, "crash", "fire", "numberOfInjuries", "numberOfDeaths"
    )
    return mentions.groupBy(*MODEL, "component").agg(
        count("*").alias("complaints"),
        count_if("crash").alias("crashes"),
        count_if("fire").alias("fires"),
        F.sum(clamp_non_negative("numberOfInjuries")).alias("injuries"),
        F.sum(clamp_non_negative("numberOfDeaths")).alias("deaths"),
        (count_if(is_harmful()) / count("*")).alias("harm_share"),
    )


def find_heavy_hitter_pairs(records: DataFrame, k: int = 500) -> DataFrame:
    """Return the model and component pairs that account for at least 1/`k` of a pull's raw mentions.

    Counts are exact: with partial aggregation before the shuffle, they cost no more than a sketch.
    """
    mentions = explode_products(
        explode_components(
            records.select("pulled_on", distinct_products(MODEL), "components")
        )
    )
    counts = count_by(mentions, ["pulled_on", *MODEL, "component"], "mentions")
    pull_totals = broadcast(
        counts.groupBy("pulled_on").agg(F.sum("mentions").alias("total"))
    )
    return counts.join(pull_totals, "pulled_on").filter(
        col("mentions") * k >= col("total")
    )


def _vehicle_key(*col_names: str) -> Column:
    return array(*(upper_case(strip_whitespace(name)) for name in col_names)).alias(
        "vehicle"
    )


def components_by_fuel(records: DataFrame, documents: DataFrame) -> DataFrame:
    """Count complaints per component and fuel type, looked up in the fuel-economy `documents`.

    The join on make, model and year ignores case and surrounding whitespace. A complaint counts once
    per matched fuel type, or under `N/D` if it has no match.
    """
    complete_documents = documents.dropna(subset=["make", "model", "year", "fuelType"])
    fuel_lookup = complete_documents.select(
        _vehicle_key("make", "model", "year"), "fuelType"
    ).distinct()
    complaints = get_latest_complaints(
        records, distinct_products(PRODUCT), "components"
    )
    products = complaints.select("odiNumber", "components", inline_outer("products"))
    products = materialize(
        products.select("odiNumber", "components", _vehicle_key(*PRODUCT))
    )
    with_fuel_type = (
        join_lookup(products, fuel_lookup, ["vehicle"], "odiNumber")
        .groupBy("odiNumber", "components")
        .agg(collect_set("fuelType").alias("fuels"))
        .select("components", explode_outer("fuels").alias("fuelType"))
        .withColumn("fuelType", fill_missing_text("fuelType"))
    )
    share = col("complaints") / col("group_complaints")
    counts = _count_components_by_group(explode_components(with_fuel_type), "fuelType")
    return counts.select("fuelType", "component", "complaints", share.alias("share"))
