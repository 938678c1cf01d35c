"""Health metrics for a running pull."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, window

from roadledger.schemas import LONG, TEXT, TIMESTAMP, struct
from roadledger.streaming.job import MergeSpec, IncrementalMergeJob
from roadledger.workspace import materialize

_METRIC_COLUMNS = ("responses", "http_failures", "bad_bodies", "records")


def _sum_per_window(rows: DataFrame) -> DataFrame:
    return rows.groupBy("feed", "window_start").agg(
        *(F.sum(name).alias(name) for name in _METRIC_COLUMNS)
    )


class FetchHealth(IncrementalMergeJob):
    """Count responses, failures and records per feed and 15-minute window from a streaming `delivery_log`.

    Each response is counted once, even with duplicate or late deliveries. A watermark cannot safely evict
    deduplication state, so that state is kept in a table rather than in the executors' state stores.
    """

    _COUNTED = struct(feed=TEXT, response_id=LONG)
    _STORED = struct(
        feed=TEXT, window_start=TIMESTAMP, **dict.fromkeys(_METRIC_COLUMNS, LONG)
    )
    folds = {
        "counted": MergeSpec(_COUNTED, lambda rows: rows),
        "health": MergeSpec(_STORED, _sum_per_window),
    }

    def _contribution(self, batch_df: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        dedup_keys = self._COUNTED.names
        new_df = materialize(
            batch_df.dropDuplicates(dedup_keys).join(
                self._tables.read("counted"), dedup_keys, "left_anti"
            )
        )
        is_http_ok = col("http_status").eqNullSafe(200)
        metrics_df = new_df.select(
            "feed",
            window("fetched_at", "15 minutes").start.alias("window_start"),
            lit(1).alias("responses"),
            (~is_http_ok).cast("long").alias("http_failures"),
            (is_http_ok & col("problem").isNotNull()).cast("long").alias("bad_bodies"),
            coalesce("record_count", lit(0)).alias("records"),
        )
        return {"counted": new_df, "health": metrics_df}

    def read(self) -> DataFrame:
        return self._table("health")
