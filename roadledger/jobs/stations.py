"""The station job, and exports of each cleaning stage."""

import logging
from collections import defaultdict
from collections.abc import Iterable
from datetime import date
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, stack, struct, when
from pyspark.sql.types import StructType

from roadledger.jobs.counts import PULLS_PER_STEP, ExportResult, backfill, export_counts
from roadledger.jobs.quarantine import quarantine_responses, quarantine_rows
from roadledger.operators.missing import SparseColumns
from roadledger.operators.pulls import filter_by_pulls
from roadledger.operators.rules import find_violations
from roadledger.plans.stations.cleaning import (
    DATE_PARSERS,
    DEFAULT_RULES,
    CleaningRules,
    connector_counts,
    connector_history,
    extra_fields,
    format_stations,
    get_valid_stations,
    profile_pulls,
    prune_other_fields,
    screen_records,
    find_sparse_fields,
    build_station_detail,
)
from roadledger.plans.stations.quality import date_rules, profile_fields
from roadledger.schemas import (
    CONNECTOR_COUNTS,
    STATION_CORE,
    STATION_CURRENT,
    STATION_DEPRECATED,
    STATIONS,
)
from roadledger.sinks.csv import csv_writer, one_open_file_per_slice, write_csv
from roadledger.sinks.parquet import Writer, parquet_writer, replace_slices, write_table
from roadledger.sinks.warehouse import Warehouse
from roadledger.sources.responses import to_archived_pull, stage_pull
from roadledger.workspace import materialize, scratch_scope, run_concurrently

log = logging.getLogger(__name__)

_CORE_FIELDS = frozenset(STATION_CORE.names)


def _profile_fields(records: DataFrame, rules: CleaningRules) -> SparseColumns:
    """Return each pull's sparse fields. Log a warning for sparse core fields, as they cannot be dropped."""
    sparse = find_sparse_fields(
        records, [*STATION_CORE.names, *extra_fields(records)], rules
    )
    _warn_sparse_core_fields(sparse)
    return sparse


def _warn_sparse_core_fields(sparse: SparseColumns) -> None:
    for pull, fields in sorted(sparse.items()):
        if fields & _CORE_FIELDS:
            log.warning(
                "Pull %s has mostly empty core fields: %s",
                pull,
                ", ".join(sorted(fields & _CORE_FIELDS)),
            )


def _write_pruned_pulls(
    df: DataFrame, sparse: SparseColumns, path: str, writer: Writer
) -> None:
    """Write one partition per pull without its sparse extra fields. Pulls that drop the same fields are written together."""
    pulls_by_dropped_fields = defaultdict(list)
    for pull, fields in sparse.items():
        pulls_by_dropped_fields[fields - _CORE_FIELDS].append(pull)
    writes = (
        partial(
            replace_slices,
            filter_by_pulls(df, pulls).drop(*dropped_fields),
            path,
            "pulled_on",
            pulls,
            writer,
        )
        for dropped_fields, pulls in pulls_by_dropped_fields.items()
    )
    run_concurrently(df.sparkSession, *writes)


def _quarantine_malformed_dates(
    stations: DataFrame, folder: str, strict: bool
) -> DataFrame:
    malformed_dates = find_violations(
        stations, date_rules(), ["record_no", "monthYearHistory", "id"]
    )
    return quarantine_rows(
        malformed_dates, f"{folder}/malformed_dates", "malformed station dates", strict
    )


@scratch_scope()
def export_stations(
    responses: DataFrame,
    run_date: date,
    folder: str,
    strict: bool = False,
    rules: CleaningRules = DEFAULT_RULES,
    schema: StructType = STATION_CURRENT,
) -> ExportResult:
    """Clean a landed pull and overwrite `detail.csv` and `counts.csv` in `folder`.

    Unusable responses and malformed dates are quarantined there too. In `strict` mode, either fails the run
    before any CSV is modified. Additional fields of `schema`, and each key in its `OTHER_FIELDS`, are extra
    fields: unless they are sparse, they are part of the deduplication key and pass through to the detail.
    """
    spark = responses.sparkSession
    pull = stage_pull(responses, STATIONS, schema)
    records = prune_other_fields(to_archived_pull(pull.records, run_date), rules)
    quarantined, totals, sparse = run_concurrently(
        spark,
        lambda: quarantine_responses(pull.unusable, STATIONS, folder, run_date, strict),
        lambda: pull.totals.first().asDict(),
        lambda: _profile_fields(records, rules),
    )
    valid_stations = get_valid_stations(records, rules, sparse)
    sparse_fields = sparse.get(run_date, frozenset())
    malformed_dates = _quarantine_malformed_dates(valid_stations, folder, strict)
    detail = build_station_detail(valid_stations).drop(*sparse_fields - _CORE_FIELDS)
    counts, _ = run_concurrently(
        spark,
        lambda: export_counts(connector_counts(detail), CONNECTOR_COUNTS, folder),
        lambda: write_csv(detail, f"{folder}/detail.csv"),
    )
    sparse_core = tuple(sorted(sparse_fields & _CORE_FIELDS))
    return ExportResult(
        counts, totals, quarantined, malformed_dates, sparse_core
    ).reported_in(folder, run_date, detail.columns)


def run_stations_job(
    responses: DataFrame,
    run_date: date,
    folder: str,
    warehouse: Warehouse,
    strict: bool = False,
    rules: CleaningRules = DEFAULT_RULES,
    schema: StructType = STATION_CURRENT,
) -> ExportResult:
    """Run `export_stations`, then append the counts to the warehouse table `alternativeFuel`."""
    result = export_stations(responses, run_date, folder, strict, rules, schema)
    warehouse.append(CONNECTOR_COUNTS, result.counts)
    return result


def backfill_connector_counts(
    records: DataFrame,
    path: str,
    redo: Iterable[date] = (),
    pulls_per_step: int = PULLS_PER_STEP,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Backfill the connector history. A single pass finds both the pulls to count and their sparse fields."""
    sparse, fingerprints = profile_pulls(records, extra_fields(records), rules)
    compute_counts = partial(connector_history, rules=rules, sparse=sparse)
    return backfill(
        records,
        compute_counts,
        CONNECTOR_COUNTS,
        path,
        redo,
        pulls_per_step,
        fingerprints,
    )


def _materialise_formatted_stations(
    valid_stations: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Format and materialize the valid stations once. Return them and the raw dates of rows with a malformed date.

    Each file is sorted by pull date, with malformed-date rows last, so that a filter on either
    can skip the Parquet pages of the other rows.
    """
    has_malformed_date = reduce(or_, (rule.broken for rule in date_rules()))
    raw_dates = when(col("_malformed"), struct(*DATE_PARSERS))
    flagged = valid_stations.withColumn("_malformed", has_malformed_date).withColumn(
        "_raw_dates", raw_dates
    )
    materialized = materialize(
        format_stations(flagged).sortWithinPartitions("_malformed", "monthYearHistory")
    )
    malformed_dates = materialized.filter("_malformed").select(
        "record_no", "monthYearHistory", "id", "_raw_dates.*"
    )
    return materialized.drop("_malformed", "_raw_dates"), malformed_dates


def export_archived_detail(
    records: DataFrame,
    folder: str,
    strict: bool = False,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Overwrite `<folder>/detail.csv/pulled_on=<date>` for every archived pull, and return all detail rows.

    Each pull's files omit the extra fields that are sparse in that pull.
    """
    sparse = _profile_fields(records, rules)
    formatted_stations, malformed_dates = _materialise_formatted_stations(
        get_valid_stations(records, rules, sparse)
    )
    _quarantine_malformed_dates(malformed_dates, folder, strict)
    detail = build_station_detail(formatted_stations, formatted=True)
    detail_with_pull_date = detail.withColumn("pulled_on", col("monthYearHistory"))
    with one_open_file_per_slice(records.sparkSession):
        _write_pruned_pulls(
            detail_with_pull_date, sparse, f"{folder}/detail.csv", csv_writer
        )
    return detail


def prune_archive(
    records: DataFrame, folder: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Write each pull without its deprecated and sparse extra fields to `<folder>/pruned`.

    Return the missing-value profile used to identify the sparse fields, which is stored in `<folder>/profile`.
    """
    profile = write_table(
        profile_fields(records, rules.max_missing), f"{folder}/profile"
    )
    sparse_per_pull = profile.groupBy("pulled_on").agg(
        collect_set(when(col("sparse"), col("field")))
    )
    sparse = {pull: frozenset(fields) for pull, fields in sparse_per_pull.collect()}
    _warn_sparse_core_fields(sparse)
    _write_pruned_pulls(
        records.drop(*STATION_DEPRECATED.names),
        sparse,
        f"{folder}/pruned",
        parquet_writer,
    )
    return profile


@scratch_scope()
def account_for_rejects(
    records: DataFrame, folder: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Write the raw records dropped during cleaning, with their `reason`, to `<folder>/rejects`, and return them.

    `<folder>/reject_counts` holds the record counts per pull and reason. Including the reason `kept`, they sum to
    the input row count.
    """
    screened = screen_records(records, ["record_no", "copies"], rules).fillna(
        {"reason": "kept"}
    )
    with_reason = records.join(
        screened.select("record_no", "reason"), "record_no", "left"
    )
    rejects = with_reason.fillna({"reason": "duplicate"}).filter(
        col("reason") != "kept"
    )

    record_and_duplicate_counts = stack(
        lit(2), "reason", lit(1).cast("long"), lit("duplicate"), col("copies") - 1
    )
    counts = (
        screened.select(
            "pulled_on", record_and_duplicate_counts.alias("reason", "records")
        )
        .filter(col("records") > 0)
        .groupBy("pulled_on", "reason")
        .agg(F.sum("records").alias("records"))
    )
    stored, _ = run_concurrently(
        records.sparkSession,
        lambda: write_table(rejects, f"{folder}/rejects"),
        lambda: write_table(counts, f"{folder}/reject_counts"),
    )
    return stored
