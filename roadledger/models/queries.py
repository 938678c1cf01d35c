"""Entry points that train each model on a data directory and apply it to that data.

Models and reports are saved to `output_dir`, or by default to a new directory under the session's shared folder.
"""

from pyspark.sql import DataFrame, SparkSession

from roadledger.models.forecast import forecast_connectors
from roadledger.models.segments import segment_models
from roadledger.models.text import classify_components, rate_harm
from roadledger.models.themes import theme_trends
from roadledger.plans.stations.history import load_history
from roadledger.sources.tables import read_table
from roadledger.workspace import resolve_output_folder


def component_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a classifier on complaint summaries and predict the faulty component, including for unlabeled ones."""
    records = read_table(spark, data_dir, "complaint_records")
    return classify_components(
        records, f"{resolve_output_folder(spark, output_dir)}/component_classifier"
    ).rows


def harm_risk_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score complaints for triage by the probability that they involve a crash, fire or casualty."""
    records = read_table(spark, data_dir, "complaint_records")
    return rate_harm(
        records, f"{resolve_output_folder(spark, output_dir)}/harm_risk"
    ).rows


def model_defect_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster product models by their share of complaints per component."""
    return segment_models(read_table(spark, data_dir, "complaint_records"))


def defect_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract recurring failure themes from complaint summaries and track their growth per product model."""
    return theme_trends(read_table(spark, data_dir, "complaint_records"))


def connector_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    history_dir: str | None = None,
) -> DataFrame:
    """Forecast connector counts per state and type three months ahead; return the backtest on the latest snapshots."""
    folder = f"{resolve_output_folder(spark, output_dir)}/connector_forecast"
    return forecast_connectors(*load_history(spark, data_dir, history_dir), folder)
