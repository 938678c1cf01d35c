"""Round-trip a landed pull's counts through a sink to check what downstream consumers read."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from roadledger.operators.pulls import resolve_run_date
from roadledger.plans.complaints.cleaning import landed_complaint_counts
from roadledger.plans.stations.cleaning import landed_connector_counts
from roadledger.schemas import COMPLAINT_COUNTS, CONNECTOR_COUNTS, CountTable
from roadledger.sinks.csv import write_csv
from roadledger.sources.files import read_csv
from roadledger.sources.tables import read_table
from roadledger.workspace import resolve_output_folder


def complaint_counts_via_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Export the landed complaint counts to CSV and read them back. Empty components become null."""
    folder = f"{resolve_output_folder(spark, output_dir)}/counts.csv"
    counts_df = landed_complaint_counts(
        read_table(spark, data_dir, "complaint_responses"), resolve_run_date(run_date)
    )
    write_csv(counts_df, folder, sort_by=COMPLAINT_COUNTS.keys)
    return read_csv(spark, folder, COMPLAINT_COUNTS.schema)
