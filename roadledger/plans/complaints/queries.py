"""Entry points that run the complaint reports against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from roadledger.plans.complaints import cases, changes, cleaning, components, trends
from roadledger.plans.vehicles.economy import vehicle_documents
from roadledger.sources.tables import read_table


def _read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "complaint_records")


def complaint_products_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all complaint products, including the tires, seats and other models that the job filters out."""
    return cleaning.explode_all_products(_read_records(spark, data_dir))


def component_trend_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly complaint trend for each model and component."""
    return trends.yearly_trend(_read_records(spark, data_dir))


def complaint_snapshot_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each complaint count with its previous snapshot to show which component counts grow fastest."""
    return trends.snapshot_growth(
        cleaning.complaint_history(_read_records(spark, data_dir))
    )


def defect_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find months in which complaints for a model and component spike above their trailing average."""
    return trends.spike_alerts(_read_records(spark, data_dir))


def defect_trend_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether complaints for each model and component are rising, falling or neither."""
    return trends.trend_tests(_read_records(spark, data_dir))


def filing_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute filing delay quantiles, which indicate how incomplete the recent months of a trend are."""
    return trends.filing_delays(_read_records(spark, data_dir))


def complaints_by_vehicle_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare model years at the same vehicle age to avoid bias against older vehicles."""
    return trends.count_by_vehicle_age(_read_records(spark, data_dir))


def top_components_per_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five components by complaint count for each model."""
    return components.top_components(_read_records(spark, data_dir))


def component_reporting_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reporting ratios to show components overrepresented in one model's complaints versus all others."""
    return components.reporting_ratios(_read_records(spark, data_dir))


def component_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find co-occurring components, which reveal related faults and names split on an embedded comma."""
    return components.cooccurrence(_read_records(spark, data_dir))


def component_harm_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize reported crashes, fires, injuries and deaths per model and component."""
    return components.harm_summary(_read_records(spark, data_dir))


def frequent_model_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heavy-hitter model and component pairs in each pull."""
    return components.find_heavy_hitter_pairs(_read_records(spark, data_dir))


def complaints_by_fuel_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count complaints per component and fuel type to compare electric, hybrid and combustion vehicles."""
    responses = read_table(spark, data_dir, "vehicle_responses")
    documents = vehicle_documents(responses, "make", "model", "year", "fuelType")
    return components.components_by_fuel(_read_records(spark, data_dir), documents)


def duplicate_complaint_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster complaints about the same incident into cases, so that duplicate filings do not inflate a trend."""
    return cases.assign_case_ids(_read_records(spark, data_dir))


def complaint_amendments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the complaint fields amended in each pull, to explain retroactive changes in the counts."""
    return changes.find_amendments(_read_records(spark, data_dir))


def withdrawn_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find complaints removed from the feed, excluding those absent only because a pull missed their request."""
    return changes.find_withdrawals(_read_records(spark, data_dir))
