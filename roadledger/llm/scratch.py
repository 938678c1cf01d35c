"""Intermediate tables written to shared storage so that they survive executor loss."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from roadledger.workspace import Folder, materialize, get_shared_root

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply Spark session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes each action's shuffle files as soon as the action completes."""
    return configured(spark, {_SHUFFLE_CLEANUP_CONF: "true"})


def materialise_and_free_shuffles(df: DataFrame) -> DataFrame:
    """Write `df` to shared storage and delete its upstream shuffle files, which are no longer needed."""
    with eager_shuffle_cleanup(df.sparkSession):
        return materialize(df)


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder with the same lifetime as an intermediate table."""
    return Folder(spark, f"{get_shared_root(spark)}/roadledger").create_scratch()


def skew_join(
    df: DataFrame, lookup: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join so that adaptive query execution (AQE) can split a skewed key across several tasks.

    AQE cannot do this if an aggregation on the join key feeds the join, so the lookup is materialised first. This
    also gives Spark its actual size, so it is broadcast only if it is within the session's broadcast threshold.
    """
    return df.join(materialise_and_free_shuffles(lookup), on, how)
