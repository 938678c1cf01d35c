"""Profile undocumented feed fields in the detail exports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    from_json,
    inline_outer,
    lit,
    map_entries,
    struct,
    transform,
)

from roadledger.functions.names import column
from roadledger.schemas import OTHER_FIELDS

(_OTHER,) = OTHER_FIELDS


def _parse_map_entries(name: str) -> Column:
    prefix = lit(name.removesuffix(_OTHER.name))
    return transform(
        map_entries(from_json(coalesce(column(name), lit("{}")), _OTHER.dataType)),
        lambda entry: struct(
            concat(prefix, entry["key"]).alias("field"), entry["value"].alias("value")
        ),
    )


def count_undocumented_values(detail: DataFrame, id_column: str) -> DataFrame:
    """Count the `detail_rows` per `source_id`, `field` and `value`, excluding empty values.

    `detail` is an export read as strings. Its `other_fields` and `products.other_fields` columns hold JSON
    objects. Keys from the latter are prefixed with `products.`.
    """
    json_columns = [
        name
        for name in detail.columns
        if name in (_OTHER.name, f"products.{_OTHER.name}")
    ]
    entries = array_distinct(concat(*map(_parse_map_entries, json_columns)))
    return (
        detail.select(
            column(id_column).cast("long").alias("source_id"), inline_outer(entries)
        )
        .filter(col("value") != "")
        .groupBy("source_id", "field", "value")
        .agg(count("*").alias("detail_rows"))
    )
