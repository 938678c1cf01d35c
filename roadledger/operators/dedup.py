"""Row deduplication.

These operators use aggregations rather than window functions. Partial aggregation runs before the
shuffle, so even a heavily skewed key shuffles only one row per task.
"""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    count,
    lit,
    max_by,
    min_by,
    octet_length,
    sha2,
    struct,
    to_json,
    unhex,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from roadledger.functions.names import ColumnOrName, column

# Types whose distinct values always cast to distinct strings.
_LOSSLESS_STRING_CAST_TYPES = (StringType(), LongType(), DoubleType(), BooleanType())


def _is_groupable_type(data_type: DataType) -> bool:
    if isinstance(data_type, ArrayType):
        return _is_groupable_type(data_type.elementType)
    if isinstance(data_type, StructType):
        return all(_is_groupable_type(field.dataType) for field in data_type)
    return not isinstance(data_type, (MapType, VariantType))


def _hash_fields(fields: Sequence[StructField]) -> Column:
    """Hash the fields as strings with SHA-256, including their lengths to distinguish nulls and field boundaries."""
    # Adding zero normalizes -0.0 to 0.0, so these equal values get the same hash.
    values = [
        (
            column(field.name) + 0.0
            if field.dataType == DoubleType()
            else column(field.name)
        )
        for field in fields
    ]
    texts = [value.cast("string") for value in values]
    lengths = [coalesce(octet_length(text), lit(-1)) for text in texts]
    return unhex(sha2(concat_ws(",", *lengths, *texts), 256))


def dedup_rows(
    df: DataFrame, order_col: str, compare_only: Collection[str] = ()
) -> DataFrame:
    """Deduplicate on all columns except `order_col`, keeping the first row and adding the row count as `copies`.

    Comparison is null-safe and sensitive to array order. Maps and variants are compared as JSON strings.

    Columns in `compare_only` are part of the deduplication key but are dropped from the result, so their
    string, long, double and boolean values are shuffled as a single SHA-256 digest.
    """
    key_fields = [field for field in df.schema if field.name != order_col]
    json_cols = [
        field.name for field in key_fields if not _is_groupable_type(field.dataType)
    ]
    hashed_fields = [
        field
        for field in key_fields
        if field.name in compare_only and field.dataType in _LOSSLESS_STRING_CAST_TYPES
    ]
    plain_cols = [
        column(field.name)
        for field in key_fields
        if field.name not in json_cols and field not in hashed_fields
    ]
    # Grouping by one struct is faster than grouping by many columns.
    keys = [
        struct(*plain_cols).alias("_plain"),
        *(to_json(column(name)) for name in json_cols),
    ]
    if hashed_fields:
        keys.append(_hash_fields(hashed_fields).alias("_digest"))
    return (
        df.groupBy(*keys)
        .agg(
            F.min(column(order_col)).alias(order_col),
            count("*").alias("copies"),
            *(
                min_by(column(name), column(order_col)).alias(name)
                for name in json_cols
            ),
        )
        .select("*", "_plain.*")
        .select(
            *(column(name) for name in df.columns if name not in compare_only), "copies"
        )
    )


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_col: ColumnOrName,
    agg_func: Callable[..., Column],
) -> DataFrame:
    values = struct(*(column(name) for name in df.columns if name not in keys))
    selected_df = df.groupBy(*map(column, keys)).agg(
        agg_func(values, column(order_col)).alias("_chosen")
    )
    return selected_df.select(*map(column, keys), "_chosen.*").select(
        *map(column, df.columns)
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_col: ColumnOrName
) -> DataFrame:
    """Return the row with the smallest `order_col` per key, preserving nulls. Null keys form their own group.

    All columns are shuffled, so select the required ones first.
    """
    return _select_row_per_key(df, keys, order_col, min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_col: ColumnOrName
) -> DataFrame:
    """Return the row with the largest `order_col` per key. See `first_per_key` for details."""
    return _select_row_per_key(df, keys, order_col, max_by)
