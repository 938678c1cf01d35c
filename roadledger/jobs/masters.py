"""Persisted tables that are updated incrementally, one pull at a time.

Every update is one atomic commit, so an interrupted update leaves the previous table readable. It reads
only the pulls that are new or have gained records since they were applied, and writes nothing if there are none.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from roadledger.errors import BadInputError
from roadledger.jobs.quarantine import quarantine_responses
from roadledger.operators.counting import net_counts
from roadledger.operators.pulls import (
    PullFingerprints,
    serialize_fingerprints,
    find_changed_pulls,
    filter_by_pulls,
    collect_pull_fingerprints,
)
from roadledger.plans.complaints.changes import (
    COMPONENT_COUNTS,
    COUNTED_VERSION_SCHEMA,
    compute_count_deltas,
    build_initial_master,
    upsert_landed_pull,
    get_old_and_new_versions,
)
from roadledger.plans.stations.changes import (
    MASTER_SCHEMA,
    VERSION_SCHEMA,
    extend_versions,
    merge_into_master,
)
from roadledger.schemas import COMPLAINT, COMPLAINTS, INPUT_TABLES, TEXT, struct
from roadledger.sinks.journal import TableSet
from roadledger.sinks.parquet import write_table
from roadledger.sources.responses import stage_pull
from roadledger.workspace import materialize, scratch_scope, run_concurrently


class _CheckpointedTables:
    """Tables in one folder, stored with a checkpoint of the pulls applied to them."""

    schemas: dict[str, StructType]

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._tables = TableSet(spark, folder, self.schemas)

    @property
    def pulls(self) -> list[date]:
        """The dates of the pulls applied so far, in ascending order."""
        return sorted(map(date.fromisoformat, self._noted))

    @property
    def _noted(self) -> dict[str, str]:
        return self._tables.note("marks", {})

    def _commit(
        self, fingerprints: PullFingerprints, **changes: dict[str, DataFrame]
    ) -> None:
        self._tables.commit(
            **changes,
            marks=self._noted | serialize_fingerprints(fingerprints, fingerprints),
        )


class _MasterTable(_CheckpointedTables):
    """A table with one row per `key`, plus a quarantine table for archived records with a null key."""

    key: str

    def _new_keyless(self, records: DataFrame) -> dict[str, DataFrame]:
        null_key_records = records.filter(col(self.key).isNull())
        return {
            "records_without_key": null_key_records.join(
                self.records_without_key(), "record_no", "left_anti"
            )
        }

    def records_without_key(self) -> DataFrame:
        """Return the records quarantined for having a null key, each exactly once."""
        return self._tables.read("records_without_key")


class StationMaster(_MasterTable):
    """The latest record for each station. Stations removed from the feed are retained with `active` set to false."""

    key = "id"
    schemas = {
        "stations": MASTER_SCHEMA,
        "records_without_key": INPUT_TABLES["station_records"],
    }

    def merge(self, records: DataFrame) -> None:
        """Upsert full or partial pulls, idempotently and in any order. Records with a null key are quarantined."""
        fingerprints = collect_pull_fingerprints(records)
        if changed_pulls := find_changed_pulls(fingerprints, self._noted):
            incoming = filter_by_pulls(records, changed_pulls)
            merged = merge_into_master(self._tables.read("stations"), incoming)
            self._commit(
                fingerprints,
                replace={"stations": merged},
                append=self._new_keyless(incoming),
            )

    def read(self) -> DataFrame:
        latest_pull = lit(max(self.pulls, default=None))
        return self._tables.read("stations").withColumn(
            "active", col("last_seen") == latest_pull
        )


class StationVersions(_CheckpointedTables):
    """The SCD Type 2 history of each station. Closed versions are rewritten only for late-arriving records."""

    schemas = {"open": VERSION_SCHEMA, "closed": VERSION_SCHEMA}

    @scratch_scope()
    def extend(self, records: DataFrame) -> None:
        """Close and open versions for the pulls not yet applied.

        If records arrive late for an earlier date, the versions from that date on are rebuilt, so
        `records` must then contain all pulls since that date.
        """
        fingerprints = collect_pull_fingerprints(records)
        if not (changed_pulls := find_changed_pulls(fingerprints, self._noted)):
            return
        start_date = changed_pulls[0]
        pulls = sorted(pull for pull in fingerprints if pull >= changed_pulls[0])
        pulls_to_replay = {pull for pull in self.pulls if pull >= start_date}
        if missing_pulls := pulls_to_replay - fingerprints.keys():
            raise BadInputError(
                f"Pull {start_date} is older than {min(missing_pulls)}, whose records are needed again"
            )

        closed_before_start = (col("valid_to") < start_date).eqNullSafe(True)
        open_versions = (
            self.read().filter((col("valid_from") < start_date) & ~closed_before_start)
            if pulls_to_replay
            else self._tables.read("open")
        )
        versions = materialize(
            extend_versions(open_versions, filter_by_pulls(records, pulls), pulls)
        )
        current = {"open": versions.filter("valid_to IS NULL")}
        closed = versions.filter("valid_to IS NOT NULL")
        if pulls_to_replay:
            self._commit(
                fingerprints,
                replace=current
                | {
                    "closed": self._tables.read("closed")
                    .filter(closed_before_start)
                    .union(closed)
                },
            )
        else:
            self._commit(fingerprints, replace=current, append={"closed": closed})

    def read(self) -> DataFrame:
        return self._tables.read("closed").union(self._tables.read("open"))

    def as_of(self, day: date) -> DataFrame:
        """Return the version valid on `day` for every station listed on that date."""
        return self.read().filter(
            (col("valid_from") <= day) & ~(col("valid_to") <= day).eqNullSafe(True)
        )


class ComplaintMaster(_MasterTable):
    """The latest published version of each complaint, with all its source fields."""

    key = "odiNumber"
    schemas = {
        "complaints": struct(COMPLAINT, outcome=TEXT),
        "records_without_key": INPUT_TABLES["complaint_records"],
    }

    def start_from(self, records: DataFrame) -> None:
        """Build the table from archived pulls, unless it exists. Records without `odiNumber` are quarantined."""
        if not self.pulls:
            initial_tables = {"complaints": build_initial_master(records)}
            self._commit(
                collect_pull_fingerprints(records),
                replace=initial_tables,
                append=self._new_keyless(records),
            )

    @scratch_scope()
    def merge(self, responses: DataFrame, run_date: date) -> None:
        """Upsert a landed pull, inserting new complaints and replacing amended ones.

        Unusable responses and records without `odiNumber` are quarantined.
        """
        landed, unusable, _ = stage_pull(responses, COMPLAINTS, COMPLAINT)
        null_key_records = landed.filter("odiNumber IS NULL")
        run_concurrently(
            self._spark,
            lambda: quarantine_responses(unusable, COMPLAINTS, self._folder, run_date),
            lambda: write_table(
                null_key_records,
                f"{self._folder}/landed_without_key/pulled_on={run_date}",
            ),
            lambda: self._commit(
                {run_date: "landed"},
                replace={"complaints": upsert_landed_pull(self.read(), landed)},
            ),
        )

    def read(self) -> DataFrame:
        return self.read_with_outcomes().drop("outcome")

    def read_with_outcomes(self) -> DataFrame:
        """Return the complaints, each with its `outcome` from the latest update."""
        return self._tables.read("complaints")


class ComponentCounts(_CheckpointedTables):
    """Distinct complaint counts per product and component.

    Each complaint's grouping keys are stored too, so that its old counts can be retracted when it is amended.
    """

    schemas = {"counts": COMPONENT_COUNTS, "counted": COUNTED_VERSION_SCHEMA}

    @scratch_scope()
    def refresh(self, records: DataFrame) -> None:
        """Apply new pulls and late-arriving records. Only new and amended complaints affect the counts."""
        fingerprints = collect_pull_fingerprints(records)
        if not (changed_pulls := find_changed_pulls(fingerprints, self._noted)):
            return
        versions = materialize(
            get_old_and_new_versions(
                self._tables.read("counted"), filter_by_pulls(records, changed_pulls)
            )
        )
        counts = net_counts(
            self.read().union(compute_count_deltas(versions)), "complaints"
        )
        self._commit(
            fingerprints,
            replace={
                "counts": counts,
                "counted": versions.select("odiNumber", "new.*"),
            },
        )

    def read(self) -> DataFrame:
        return self._tables.read("counts")
