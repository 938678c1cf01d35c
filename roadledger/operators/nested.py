"""Operators for exploding arrays and flattening structs."""

from collections.abc import Collection, Iterable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrays_zip, explode_outer
from pyspark.sql.types import StructType

from roadledger.errors import SchemaError
from roadledger.functions.names import column


def explode_list(df: DataFrame, name: str) -> DataFrame:
    """Explode an array column into one row per element. A null or empty array yields one row with a null."""
    return df.withColumn(name, explode_outer(column(name)))


def select_nested_fields(name: str, fields: Iterable[str]) -> Column:
    """Select `fields` from an array of structs, so that the other fields are pruned from the Parquet scan."""
    return arrays_zip(*(column(name)[field].alias(field) for field in fields))


def _iter_leaf_fields(
    struct_col: Column, schema: StructType, prefix: str = ""
) -> Iterator[tuple[str, Column]]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from _iter_leaf_fields(
                struct_col[field.name], field.dataType, f"{prefix}{field.name}."
            )
        else:
            yield prefix + field.name, struct_col[field.name]


def flatten_struct(df: DataFrame, name: str, drop: Collection[str] = ()) -> DataFrame:
    """Replace a struct column with its leaf fields, appended after the other columns.

    Nested fields get dotted names, and fields in `drop` are omitted. Raises `SchemaError` if a
    remaining field name collides with an existing column.
    """
    other_cols = [col_name for col_name in df.columns if col_name != name]
    leaves = _iter_leaf_fields(column(name), df.schema[name].dataType)
    fields = {leaf: value for leaf, value in leaves if leaf not in drop}
    collisions = sorted(set(other_cols) & set(fields))
    if collisions:
        raise SchemaError(
            f"Fields of {name} clash with columns: {', '.join(collisions)}"
        )
    return df.select(
        *map(column, other_cols), *(value.alias(leaf) for leaf, value in fields.items())
    )
