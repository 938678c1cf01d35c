"""Streaming jobs for station data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import TimestampNTZType

from roadledger.functions.dates import DEFAULT_DATE, parse_wall_clock
from roadledger.jobs.counts import replace_snapshots
from roadledger.operators.dedup import last_per_key
from roadledger.plans.stations.cleaning import (
    DEFAULT_RULES,
    CleaningRules,
    connector_history,
)
from roadledger.schemas import (
    CONNECTOR_COUNTS,
    INT,
    LONG,
    STATION_DEPRECATED,
    STATIONS,
    struct,
)
from roadledger.sinks.parquet import read_or_empty
from roadledger.sources.responses import (
    filter_unusable_responses,
    parse_responses,
    explode_records,
)
from roadledger.streaming.job import MergeSpec, IncrementalMergeJob, StreamJob
from roadledger.workspace import Folder


class ConnectorHistory(StreamJob):
    """Maintain the connector count history from a stream of station records.

    A single late record can affect its entire pull: which fields are sparse, a city's state, the port count
    cutoff. Records are therefore archived on arrival, and each affected pull is recomputed from the archive.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rules: CleaningRules = DEFAULT_RULES
    ):
        super().__init__(spark, folder)
        self._rules = rules

    def _prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.drop(*STATION_DEPRECATED.names)

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        archive_path = f"{self._folder}/records"
        writer = batch_df.withColumn("batch", lit(batch_id)).write.partitionBy(
            "pulled_on", "batch"
        )
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            archive_path
        )
        folder = Folder(self._spark, archive_path)
        partitions = [
            name
            for name in folder.names()
            if "=" in name and folder.exists(f"{name}/batch={batch_id}")
        ]
        if not partitions:
            return
        affected_dates = [
            date.fromisoformat(name.removeprefix("pulled_on=")) for name in partitions
        ]
        reader = self._spark.read.schema(batch_df.schema).option(
            "basePath", archive_path
        )
        records_df = reader.parquet(
            *(f"{archive_path}/{name}" for name in partitions)
        ).drop("batch")
        replace_snapshots(
            connector_history(records_df, self._rules),
            CONNECTOR_COUNTS,
            f"{self._folder}/history",
            affected_dates,
        )

    def read(self) -> DataFrame:
        return read_or_empty(
            self._spark, f"{self._folder}/history", CONNECTOR_COUNTS.schema
        )


def _get_latest_per_station(rows: DataFrame) -> DataFrame:
    return last_per_key(
        rows, ["id"], F.struct("updated_at", "response_id", -col("position"))
    )


class LatestStations(IncrementalMergeJob):
    """Maintain each station's most recently updated record from a stream of responses, ignoring stale versions."""

    _SHOWN = STATIONS.fields(
        "fuel_type_code",
        "state",
        "city",
        "status_code",
        "ev_network",
        "ev_level2_evse_num",
    )
    _PARSED = struct(STATIONS.fields("id", "updated_at"), _SHOWN)
    _STORED = struct(
        struct(id=LONG, updated_at=TimestampNTZType(), response_id=LONG),
        _SHOWN,
        position=INT,
    )
    folds = {"stations": MergeSpec(_STORED, _get_latest_per_station)}

    def _prepare(self, stream_df: DataFrame) -> DataFrame:
        return parse_responses(stream_df, STATIONS, self._PARSED)

    def _contribution(self, batch_df: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        self._quarantine(filter_unusable_responses(batch_df, STATIONS), batch_id)
        updated_at = coalesce(
            parse_wall_clock("updated_at"), lit(DEFAULT_DATE).cast("timestamp_ntz")
        )
        records_df = explode_records(batch_df, STATIONS, self._PARSED).filter(
            col("id").isNotNull()
        )
        return {"stations": records_df.withColumn("updated_at", updated_at)}

    def read(self) -> DataFrame:
        return self._table("stations").drop("position")
