"""Skew-resistant lookup joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    when,
    xxhash64,
)

from roadledger.functions.names import ColumnOrName, column
from roadledger.workspace import materialize

# Keys with more rows than this are salted into buckets of about this size.
ROWS_PER_SALT_BUCKET = 2_000
MAX_SALT_BUCKETS = 4_096
# Maximum number of keys to salt. Any key beyond this limit holds less than 1/10,000 of the rows.
MAX_HOT_KEYS = 10_000


def _will_broadcast(lookup_df: DataFrame) -> bool:
    """Whether the estimated size lies within the session's `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        lookup_df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(lookup_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def _key_hash(keys: Sequence[str]) -> Column:
    """Hash the key columns. As the leading join or grouping key, this lets sorts compare numbers, not strings."""
    return xxhash64(*map(column, keys))


def _salt_hot_keys(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: ColumnOrName,
    key_counts_df: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Assign each row of a hot key a `_salt` bucket and replicate its lookup rows across all of its buckets."""
    key_hash = _key_hash(keys)
    hot_keys_df = (
        key_counts_df.groupBy(key_hash.alias("_hot_key"))
        .agg(F.sum("_rows").alias("count"))
        .filter(col("count") > ROWS_PER_SALT_BUCKET)
        .orderBy(desc("count"), "_hot_key")
        .limit(MAX_HOT_KEYS)
        .select(
            "_hot_key",
            least(
                ceil(col("count") / ROWS_PER_SALT_BUCKET), lit(MAX_SALT_BUCKETS)
            ).alias("_parts"),
        )
    )
    num_buckets = coalesce("_parts", lit(1))
    salts = (
        pmod(xxhash64(column(salt_by)), num_buckets),
        explode(sequence(lit(0), num_buckets - 1)),
    )
    return tuple(
        side_df.join(broadcast(hot_keys_df), key_hash == col("_hot_key"), "left")
        .withColumn("_salt", salt)
        .withColumn("_salt", key_hash.bitwiseXOR(col("_salt")))
        .drop("_hot_key", "_parts")
        for side_df, salt in zip((df, lookup_df), salts)
    )


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: ColumnOrName,
    how: str = "left",
    sized_by: DataFrame | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Join `df` to `lookup_df`, which has one or a few rows per key, using null-safe equality.

    A lookup within the broadcast threshold needs no shuffle. Otherwise, hot keys are salted across
    several tasks by the hash of `salt_by`, which should vary within a key. Unlike a random salt,
    a hash sends a row to the same partition when a task is retried.

    Detecting hot keys takes an extra scan of the key columns. If `df` is expensive to compute, pass a cheap
    DataFrame with a similar key distribution as `sized_by`. If that is pre-aggregated, pass its row count
    column as `weight`. Neither affects the result.
    """
    if not _will_broadcast(lookup_df):
        key_counts_df = (df if sized_by is None else sized_by).withColumn(
            "_rows", column(weight or lit(1))
        )
        df, lookup_df = _salt_hot_keys(df, lookup_df, keys, salt_by, key_counts_df)
        keys = ["_salt", *keys]
    key_aliases = {key: f"_key_{index}" for index, key in enumerate(keys)}
    join_condition = [
        column(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        "_salt", *key_aliases.values()
    )


def get_first_values(
    df: DataFrame, keys: Sequence[str], name: str, order_by: ColumnOrName
) -> DataFrame:
    """Return each key's `first_value` (even if null), first non-null value (`first_known`) and count (`key_rows`)."""
    value, order_by = column(name), column(order_by)
    first_values_df = df.groupBy(
        _key_hash(keys).alias("_hash"), *map(column, keys)
    ).agg(
        min_by(value, order_by).alias("first_value"),
        min_by(value, when(value.isNotNull(), order_by)).alias("first_known"),
        count("*").alias("key_rows"),
    )
    return first_values_df.drop("_hash")


def fill_from_first_value(
    df: DataFrame,
    keys: Sequence[str],
    name: str,
    order_by: ColumnOrName,
    overwrite: bool = True,
    source: DataFrame | None = None,
) -> DataFrame:
    """Fill a column from other rows with the same key and move it to the end. No rows are added or dropped.

    With `overwrite`, every row gets the value of its key's first row, even if null. Otherwise, only
    nulls are filled, using the key's first non-null value. Values are looked up in `source`, which
    defaults to `df`.
    """
    lookup_df = get_first_values(df if source is None else source, keys, name, order_by)
    if not _will_broadcast(lookup_df):
        # Materialize the lookup to get its actual size and the hot keys without rescanning the source.
        lookup_df = materialize(lookup_df)
    filled_value = (
        col("first_value") if overwrite else coalesce(column(name), "first_known")
    )
    other_cols = [column(col_name) for col_name in df.columns if col_name != name]
    joined_df = join_lookup(
        df, lookup_df, keys, order_by, sized_by=lookup_df, weight="key_rows"
    )
    return joined_df.select(*other_cols, filled_value.alias(name))
