"""Request outcomes for a pull."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    length,
    lit,
    max_by,
    struct,
)

from roadledger.schemas import Feed
from roadledger.sources.responses import with_response_outcomes


def get_last_attempts(attempts: DataFrame) -> DataFrame:
    """Return each fetched request's number of `attempts` and its last status, body length and `error`."""
    outcome = struct("http_status", length("body").alias("body_length"), "error")
    return (
        attempts.groupBy("request_id", "feed", "url")
        .agg(count("*").alias("attempts"), max_by(outcome, "response_id").alias("last"))
        .select("request_id", "feed", "url", "attempts", "last.*")
    )


def delivery_log(responses: Mapping[Feed, DataFrame]) -> DataFrame:
    """Return the outcome of each delivery across all feeds, without the body. Supports streaming DataFrames."""
    output_columns = [
        "request_id",
        "response_id",
        "fetched_at",
        "http_status",
        "problem",
        "record_count",
    ]
    feed_logs = (
        with_response_outcomes(df, feed).select(
            lit(feed.name).alias("feed"), *output_columns
        )
        for feed, df in responses.items()
    )
    return reduce(DataFrame.union, feed_logs)


def find_unanswered_requests(
    planned_requests: DataFrame, responses: Mapping[Feed, DataFrame]
) -> DataFrame:
    """Return planned requests that have no usable response, with their `attempts`, `last_status` and `reason`."""
    attempt_stats = (
        delivery_log(responses)
        .select("feed", "request_id", "response_id", "http_status", "problem")
        .distinct()
        .groupBy("feed", "request_id")
        .agg(
            count("*").alias("attempts"),
            bool_or(col("problem").isNull()).alias("answered"),
            max_by(struct("http_status", "problem"), "response_id").alias("last"),
        )
    )
    return (
        planned_requests.join(attempt_stats, ["feed", "request_id"], "left")
        .filter(~col("answered").eqNullSafe(True))
        .select(
            *planned_requests.columns,
            coalesce("attempts", lit(0)).alias("attempts"),
            col("last.http_status").alias("last_status"),
            coalesce("last.problem", lit("never_answered")).alias("reason"),
        )
    )
