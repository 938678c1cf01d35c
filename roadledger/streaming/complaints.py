"""Streaming jobs for complaint data."""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    collect_set,
    date_add,
    date_sub,
    datediff,
    explode,
    flatten,
    lit,
    next_day,
    size,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from roadledger.functions.dates import parse_us_date
from roadledger.functions.names import prevent_filter_pushdown
from roadledger.operators.counting import net_counts
from roadledger.operators.dedup import first_per_key, last_per_key
from roadledger.plans.complaints.cleaning import complaint_history
from roadledger.plans.complaints.current import PRODUCT, explode_components
from roadledger.schemas import COMPLAINT_COUNTS, COMPLAINTS, DATE, LONG, TEXT, struct
from roadledger.sources.responses import (
    to_archived_pull,
    filter_unusable_responses,
    parse_responses,
    explode_records,
)
from roadledger.streaming.job import MergeSpec, IncrementalMergeJob
from roadledger.workspace import materialize


def _get_latest_responses(rows: DataFrame) -> DataFrame:
    return last_per_key(rows, ["request_id"], "response_id")


class RunningComplaintCounts(IncrementalMergeJob):
    """Maintain complaint counts for a single pull from a stream of its responses.

    The latest response to each request is stored with only the fields needed for counting. When a newer
    response arrives, the stored response's counts are retracted and the new counts are added.
    """

    _PARSED = struct(
        manufacturer=TEXT,
        components=TEXT,
        products=ArrayType(struct(**dict.fromkeys(PRODUCT, TEXT))),
    )
    _ANSWERS = struct(
        COMPLAINTS.request_fields,
        request_id=LONG,
        response_id=LONG,
        records=ArrayType(_PARSED),
    )
    folds = {
        "answers": MergeSpec(_ANSWERS, _get_latest_responses),
        "counts": MergeSpec(
            COMPLAINT_COUNTS.schema,
            partial(net_counts, name=COMPLAINT_COUNTS.count_column),
        ),
    }

    def __init__(
        self, spark: SparkSession, folder: str, run_date: date, max_parts: int = 32
    ):
        super().__init__(spark, folder, max_parts)
        self._run_date = run_date

    def _prepare(self, stream_df: DataFrame) -> DataFrame:
        return parse_responses(stream_df, COMPLAINTS, self._PARSED)

    def _counts(self, responses_df: DataFrame, sign: int) -> DataFrame:
        counts_df = complaint_history(
            to_archived_pull(
                explode_records(responses_df, COMPLAINTS, self._PARSED), self._run_date
            )
        )
        return counts_df.withColumn(
            COMPLAINT_COUNTS.count_column, col(COMPLAINT_COUNTS.count_column) * sign
        )

    def _contribution(self, batch_df: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        self._quarantine(filter_unusable_responses(batch_df, COMPLAINTS), batch_id)
        valid_df = batch_df.filter(col("records").isNotNull()).select(
            *self._ANSWERS.names
        )
        matched_df = self._tables.read("answers").join(
            valid_df.select("request_id").distinct(), "request_id", "left_semi"
        )
        incoming_df = _get_latest_responses(valid_df).alias("arrived")
        stored_df = _get_latest_responses(matched_df).alias("stored")
        same_request = col("arrived.request_id") == col("stored.request_id")
        is_newer = col("arrived.response_id") > col("stored.response_id")
        upserts_df = incoming_df.join(stored_df, same_request & ~is_newer, "left_anti")
        superseded_df = stored_df.join(
            incoming_df, same_request & is_newer, "left_semi"
        )
        return {
            "answers": upserts_df,
            "counts": self._counts(upserts_df, 1).union(
                self._counts(superseded_df, -1)
            ),
        }

    def read(self) -> DataFrame:
        return self._table("counts")


def _get_earliest_per_complaint(rows: DataFrame) -> DataFrame:
    return first_per_key(rows, ["odiNumber"], F.struct("first_pull", "record_no"))


class ComplaintRegister(IncrementalMergeJob):
    """Deduplicate a stream of complaints, keeping the earliest published record even if it arrives late."""

    _STORED = struct(
        odiNumber=LONG,
        first_pull=DATE,
        record_no=LONG,
        manufacturer=TEXT,
        components=TEXT,
        filed_on=DATE,
    )
    folds = {"register": MergeSpec(_STORED, _get_earliest_per_complaint)}

    def _prepare(self, stream_df: DataFrame) -> DataFrame:
        derived_columns = {
            "first_pull": col("pulled_on"),
            "filed_on": parse_us_date("dateComplaintFiled"),
        }
        null_key_record = when(col("odiNumber").isNull(), F.struct(*stream_df.columns))
        return stream_df.withColumns(derived_columns).select(
            *self._STORED.names, null_key_record.alias("unnumbered")
        )

    def _contribution(self, batch_df: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        self._quarantine(
            batch_df.filter(col("odiNumber").isNull()).select("unnumbered.*"), batch_id
        )
        return {"register": batch_df.filter(col("odiNumber").isNotNull())}

    def read(self) -> DataFrame:
        return self._table("register").withColumn(
            "days_unseen", datediff("first_pull", "filed_on")
        )


class DefectWindows(IncrementalMergeJob):
    """Count distinct complaints per manufacturer and component in four-week sliding windows starting each Monday.

    Every pull repeats complaints filed years ago, so a watermark cannot safely evict deduplication state.
    That state is therefore kept in a table rather than in the executors' state stores.
    """

    _WEEKS = 4
    _MENTION = ("odiNumber", "manufacturer", "component")
    _COUNTED = struct(
        odiNumber=LONG, manufacturer=TEXT, component=TEXT, next_monday=DATE
    )
    _WINDOWS = struct(
        window_start=DATE,
        manufacturer=TEXT,
        component=TEXT,
        window_end=DATE,
        complaints=LONG,
    )
    folds = {
        "counted": MergeSpec(_COUNTED, lambda rows: rows.distinct()),
        "windows": MergeSpec(_WINDOWS, partial(net_counts, name="complaints")),
    }

    def _prepare(self, stream_df: DataFrame) -> DataFrame:
        next_monday = prevent_filter_pushdown(
            next_day(parse_us_date("dateComplaintFiled"), "Mon")
        ).alias("next_monday")
        return stream_df.select(
            "odiNumber", "manufacturer", "components", next_monday
        ).dropna()

    def _window_starts(self, next_mondays: Column) -> Column:
        def get_window_starts_for_week(next_monday: Column) -> Column:
            return array(
                *(
                    date_sub(next_monday, 7 * weeks)
                    for weeks in range(1, self._WEEKS + 1)
                )
            )

        return flatten(transform(next_mondays, get_window_starts_for_week))

    def _contribution(self, batch_df: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        incoming_df = explode_components(batch_df.distinct()).select(
            *self._COUNTED.names, lit(True).alias("arrived")
        )
        counted_df = self._tables.read("counted").join(
            batch_df.select("odiNumber").distinct(), "odiNumber", "left_semi"
        )
        # An amended filing date moves a complaint to another week, whose windows may overlap those already counted.
        weeks_df = materialize(
            incoming_df.union(counted_df.withColumn("arrived", lit(False)))
            .groupBy(*self._MENTION)
            .agg(
                collect_set("next_monday").alias("all"),
                collect_set(when(~col("arrived"), col("next_monday"))).alias("old"),
            )
            .filter(size("all") > size("old"))
        )
        new_windows = array_except(
            self._window_starts(col("all")), self._window_starts(col("old"))
        )
        derived_columns = {
            "window_end": date_add("window_start", 7 * self._WEEKS),
            "complaints": lit(1),
        }
        return {
            "counted": weeks_df.withColumn(
                "next_monday", explode(array_except("all", "old"))
            ),
            "windows": weeks_df.withColumn(
                "window_start", explode(new_windows)
            ).withColumns(derived_columns),
        }

    def read(self) -> DataFrame:
        return self._table("windows")
