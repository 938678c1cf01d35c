"""Run the complaint job for one or all requested vehicles, and export its detail rows."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from roadledger.jobs.counts import ExportResult, export_counts
from roadledger.jobs.quarantine import quarantine_responses, quarantine_rows
from roadledger.operators.filters import filter_equals
from roadledger.operators.rules import find_violations
from roadledger.plans.complaints.cleaning import (
    DATE_FIELDS,
    clean_complaints,
    complaint_counts,
)
from roadledger.plans.complaints.quality import date_rules
from roadledger.schemas import (
    COMPLAINT,
    COMPLAINT_COUNTS,
    COMPLAINTS,
    DATE,
    RECORD_NO,
    TEXT,
    struct,
)
from roadledger.sinks.csv import write_csv
from roadledger.sinks.warehouse import Warehouse
from roadledger.sources.files import read_csv
from roadledger.sources.responses import to_archived_pull, stage_pull
from roadledger.workspace import scratch_scope, run_concurrently

# Columns present in every complaint detail CSV.
DETAIL_SCHEMA = struct(
    record_no=RECORD_NO,
    pulled_on=DATE,
    **{
        f.name: DATE if f.name in DATE_FIELDS else f.dataType
        for f in COMPLAINT
        if f.name != "products"
    },
    **dict.fromkeys(("type", "productYear", "productMake", "productModel"), TEXT),
)


def _quarantine_malformed_dates(
    records: DataFrame, folder: str, strict: bool
) -> DataFrame:
    malformed_df = find_violations(
        records, date_rules(), ["record_no", "pulled_on", "odiNumber"]
    )
    return quarantine_rows(
        malformed_df, f"{folder}/malformed_dates", "malformed complaint dates", strict
    )


def filter_by_vehicle(
    responses: DataFrame, make: str, model: str, model_year: int | str
) -> DataFrame:
    """Filter responses by exact match on the requested vehicle. Other response bodies are never parsed."""
    return filter_equals(
        responses, {"req_make": make, "req_model": model, "req_year": str(model_year)}
    )


@scratch_scope()
def export_complaints(
    responses: DataFrame,
    run_date: date,
    folder: str,
    strict: bool = False,
    schema: StructType = COMPLAINT,
) -> ExportResult:
    """Clean a landed pull and overwrite `detail.csv` and `counts.csv` in `folder`.

    Unusable responses and malformed dates are quarantined in the same folder. With `strict`, either fails the
    run before any CSV is written. Extra fields in `schema` pass through to the detail rows.
    """
    spark = responses.sparkSession
    pull = stage_pull(responses, COMPLAINTS, schema)
    records_df = to_archived_pull(pull.records, run_date)
    quarantined_df, totals, malformed_df = run_concurrently(
        spark,
        lambda: quarantine_responses(
            pull.unusable, COMPLAINTS, folder, run_date, strict
        ),
        lambda: pull.totals.first().asDict(),
        lambda: _quarantine_malformed_dates(records_df, folder, strict),
    )
    detail_df = clean_complaints(records_df)
    counts, _ = run_concurrently(
        spark,
        lambda: export_counts(complaint_counts(detail_df), COMPLAINT_COUNTS, folder),
        lambda: write_csv(detail_df, f"{folder}/detail.csv"),
    )
    return ExportResult(counts, totals, quarantined_df, malformed_df).reported_in(
        folder, run_date, detail_df.columns
    )


def run_complaints_job(
    responses: DataFrame,
    run_date: date,
    folder: str,
    warehouse: Warehouse,
    strict: bool = False,
    schema: StructType = COMPLAINT,
) -> ExportResult:
    """Run `export_complaints`, then append the counts to the warehouse's `complaints` table."""
    result = export_complaints(responses, run_date, folder, strict, schema)
    warehouse.append(COMPLAINT_COUNTS, result.counts)
    return result


def export_archived_detail(
    records: DataFrame, folder: str, strict: bool = False
) -> DataFrame:
    """Overwrite `<folder>/detail.csv` with the detail rows of all archived pulls, and return those rows."""
    _quarantine_malformed_dates(records, folder, strict)
    detail_df = clean_complaints(records)
    write_csv(detail_df, f"{folder}/detail.csv")
    return detail_df


def recount_exported_detail(
    spark: SparkSession, folder: str, schema: StructType = DETAIL_SCHEMA
) -> DataFrame:
    """Recompute the complaint counts using only `<folder>/detail.csv`.

    CSV cannot distinguish empty strings from null, so rows with an empty key are also dropped.
    """
    return complaint_counts(read_csv(spark, f"{folder}/detail.csv", schema))
