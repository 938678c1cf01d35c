"""Extract recurring failure themes from complaint summaries without a predefined keyword list.

Summaries are split into clauses, and clauses into three-word phrases (trigrams). Generic phrases ("had to
be") are evenly distributed across components and product models, whereas a phrase describing a failure is
overrepresented for some component or model. Each clause takes its highest-scoring phrase as its theme, so
different wordings that share that phrase are grouped together. A phrase associated only with a model, or
with several components at once, indicates a defect that no single component label captures.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat,
    explode,
    lit,
    log,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    rtrim,
    struct,
    transform,
    when,
    xxhash64,
    year,
)

from roadledger.functions.dates import parse_us_date
from roadledger.functions.numbers import growth
from roadledger.functions.series import trailing_sum
from roadledger.functions.text import extract_all_matches, distinct_pieces, lower_case
from roadledger.operators.counting import count_by
from roadledger.operators.lookup import join_lookup
from roadledger.plans.complaints.current import (
    MODEL,
    NOT_STATED,
    get_latest_complaints,
    explode_products,
    distinct_products,
)
from roadledger.workspace import materialize

# Clauses are delimited by digits and punctuation other than apostrophes. Phrases are overlapping word trigrams.
_CLAUSE = r"\p{L}[\p{L}'’ ]*+"
_PHRASE = r"(?<!\S)(?=(\S++ \S++ \S++))"


def _explode_clauses(complaints: DataFrame, *columns: str) -> DataFrame:
    return complaints.select(*columns, explode("clauses").alias("clause"))


def _explode_phrases() -> Column:
    return explode(array_distinct(extract_all_matches("clause", _PHRASE, group=1)))


def _hash_facet(component_or_model: Column) -> Column:
    return xxhash64(component_or_model)


def _find_distinctive_phrases(
    complaints: DataFrame, min_mentions: int, min_lift: float, min_evidence: float
) -> DataFrame:
    """Return phrases overrepresented in a facet (component or model), with their highest `evidence` score."""
    # Also count every mention under a null facet to get the overall totals.
    facets = concat(
        array(lit(None)),
        *(transform(name, _hash_facet) for name in ("named", "products"))
    )
    by_facet = complaints.select("clauses", explode(facets).alias("facet"))
    clause_counts = (
        _explode_clauses(by_facet, "facet").groupBy("clause", "facet").count()
    )
    phrase_counts = materialize(
        clause_counts.withColumn("phrase", _explode_phrases())
        .groupBy("phrase", "facet")
        .agg(F.sum("count").alias("mentions"))
    )
    overall_counts = phrase_counts.filter("facet IS NULL")
    phrase_totals = overall_counts.select("phrase", col("mentions").alias("of_phrase"))
    facet_totals = phrase_counts.groupBy("facet").agg(
        F.sum("mentions").alias("of_facet")
    )
    frequent_phrases = phrase_counts.filter(
        col("facet").isNotNull() & (col("mentions") >= min_mentions)
    )
    phrase_stats = join_lookup(frequent_phrases, phrase_totals, ["phrase"], "facet")
    phrase_stats = join_lookup(
        phrase_stats, facet_totals, ["facet"], "phrase", sized_by=frequent_phrases
    )

    observed = col("mentions")
    expected = col("expected")
    expected_count = col("of_phrase") * (
        col("of_facet") / overall_counts.agg(F.sum("mentions")).scalar()
    )
    log_likelihood_ratio = observed * log(observed / expected) - (observed - expected)
    return (
        phrase_stats.withColumn("expected", expected_count)
        .filter(observed >= min_lift * expected)
        .groupBy("phrase")
        .agg(F.max(log_likelihood_ratio).alias("evidence"))
        .filter(col("evidence") >= min_evidence)
    )


def _assign_clause_themes(complaints: DataFrame, phrases: DataFrame) -> DataFrame:
    """Return clauses containing a distinctive phrase, with the top-scoring one as `theme` and a `mentions` count."""
    clauses = count_by(_explode_clauses(complaints), ["clause"], "mentions")
    # Use a surrogate key to avoid copying the clause text for each of its phrases.
    clauses = materialize(clauses.withColumn("number", monotonically_increasing_id()))
    matches = join_lookup(
        clauses.select("number", _explode_phrases().alias("phrase")),
        phrases,
        ["phrase"],
        "number",
        "inner",
    )
    top_phrase = min_by("phrase", struct(-col("evidence"), "phrase")).alias("theme")
    return clauses.join(matches.groupBy("number").agg(top_phrase), "number").drop(
        "number"
    )


def _describe_themes(
    complaint_themes: DataFrame, clause_themes: DataFrame
) -> DataFrame:
    """Return each theme's most frequent clause, complaint count and most frequently listed component."""
    top_clauses = clause_themes.groupBy("theme").agg(
        rtrim(min_by("clause", struct(-col("mentions"), "clause"))).alias("wording")
    )
    component = col("component")
    count = col("count")
    theme_components = complaint_themes.select(
        "theme", explode(array_append("named", None)).alias("component")
    )
    component_count = when(component.isNotNull(), count)
    component_stats = (
        theme_components.groupBy("theme", "component")
        .count()
        .groupBy("theme")
        .agg(
            F.max(count).alias("theme_complaints"),
            min_by(
                component, when(component.isNotNull(), struct(-count, component))
            ).alias("main_component"),
            (coalesce(F.max(component_count), lit(0)) / F.max(count)).alias(
                "component_share"
            ),
        )
    )
    return top_clauses.join(component_stats, "theme")


def theme_trends(
    records: DataFrame,
    min_mentions: int = 5,
    min_lift: float = 3.0,
    min_evidence: float = 12.0,
) -> DataFrame:
    """Count complaints per theme, product model and filing year, with year-over-year growth.

    `wording` is the theme's most frequent clause. `component_share` is the share of all its complaints that
    list its `main_component`; a low share means per-component counts obscure the defect. To qualify as a
    theme, a phrase needs at least `min_mentions` for one component or model, `min_lift` times the count
    expected under independence, and a log-likelihood ratio of `min_evidence`.
    """
    summary = regexp_replace(lower_case("summary"), r"\h{2,}", " ")
    complaints = materialize(
        get_latest_complaints(
            records,
            "summary",
            "components",
            "dateComplaintFiled",
            distinct_products(MODEL),
        ).select(
            "odiNumber",
            year(parse_us_date("dateComplaintFiled")).alias("filed_year"),
            coalesce("products", array()).alias("products"),
            array_remove(
                distinct_pieces(coalesce("components", lit(""))), NOT_STATED
            ).alias("named"),
            array_distinct(extract_all_matches(summary, _CLAUSE)).alias("clauses"),
        )
    )
    phrases = materialize(
        _find_distinctive_phrases(complaints, min_mentions, min_lift, min_evidence)
    )
    clause_themes = materialize(_assign_clause_themes(complaints, phrases))
    mentions = _explode_clauses(
        complaints, "odiNumber", "filed_year", "products", "named"
    )
    complaint_themes = join_lookup(
        mentions, clause_themes.drop("mentions"), ["clause"], "odiNumber", "inner"
    )
    complaint_themes = materialize(complaint_themes.drop("clause").distinct())

    year_window = Window.partitionBy("theme", *MODEL).orderBy("filed_year")
    trend = (
        count_by(
            explode_products(complaint_themes),
            ["theme", *MODEL, "filed_year"],
            "complaints",
        )
        .withColumn("previous", trailing_sum("complaints", year_window))
        .withColumn("growth", growth("complaints", "previous"))
    )
    themes = _describe_themes(complaint_themes, clause_themes)
    enriched_df = join_lookup(
        trend, themes, ["theme"], struct(*MODEL), sized_by=complaint_themes
    )
    return enriched_df.select(*themes.columns, *trend.columns[1:])
