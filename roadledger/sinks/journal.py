"""A durable journal of job state, and tables that are committed atomically with it."""

import uuid
from collections.abc import Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from roadledger.sinks.parquet import empty_table
from roadledger.workspace import Folder, run_concurrently


class Journal:
    """Job state stored as versioned JSON files in `<path>/_journal`. The latest version is the current state.

    Supports a single writer and any number of concurrent readers.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, f"{path}/_journal")
        entries = [name.removesuffix(".json") for name in self._folder.names()]
        self._last = max(
            (int(entry) for entry in entries if entry.isdigit()), default=0
        )

    @staticmethod
    def _entry(version: int) -> str:
        return f"{version:010d}.json"

    def exists(self) -> bool:
        """Return whether the journal has any entry, even an empty one."""
        return self._folder.exists(self._entry(max(self._last, 1)))

    def read(self) -> dict[str, Any]:
        """Return the current state, or an empty dict before the first update."""
        while self._folder.exists(self._entry(self._last + 1)):
            self._last += 1
        return self._folder.read_json(self._entry(self._last)) if self._last else {}

    def update(self, **updates: Any) -> None:
        """Atomically merge `updates` into the current state, preserving other keys."""
        merged = {**self.read(), **updates}
        self._folder.create_json(self._entry(self._last + 1), merged)


class TableSet:
    """Parquet tables in one folder that are updated through atomic commits.

    Data is always written to new subfolders and becomes visible once the journal lists them, so an interrupted
    job leaves the previous state readable. Replaced subfolders are retained for readers still using them.
    """

    def __init__(
        self, spark: SparkSession, path: str, schemas: Mapping[str, StructType]
    ):
        self._spark = spark
        self._path = path
        self._schemas = schemas
        self._journal = Journal(spark, path)

    def note(self, name: str, default: Any = None) -> Any:
        """Return the commit metadata value stored under `name`, or `default`."""
        return self._journal.read().get(name, default)

    def folders(self, table: str) -> list[str]:
        """Return the data folders in the table's current version."""
        return [
            f"{self._path}/{subfolder}"
            for subfolder in self.note("tables", {}).get(table, [])
        ]

    def read(self, table: str) -> DataFrame:
        schema = self._schemas[table]
        folders = self.folders(table)
        if not folders:
            return empty_table(self._spark, schema)
        return self._spark.read.schema(schema).parquet(*folders)

    def _write(self, table: str, df: DataFrame) -> str:
        subfolder = f"{table}/{uuid.uuid4().hex}"
        df.select(*self._schemas[table].names).write.parquet(
            f"{self._path}/{subfolder}"
        )
        return subfolder

    def commit(
        self,
        replace: Mapping[str, DataFrame] | None = None,
        append: Mapping[str, DataFrame] | None = None,
        **metadata: Any,
    ) -> None:
        """Atomically overwrite the `replace` tables, append to the `append` tables and store `metadata`."""
        replace, append = replace or {}, append or {}
        changes = {**replace, **append}
        subfolders = run_concurrently(
            self._spark, *(partial(self._write, *change) for change in changes.items())
        )
        tables = self.note("tables", {})
        for table, subfolder in zip(changes, subfolders):
            tables[table] = (
                [*tables.get(table, []), subfolder] if table in append else [subfolder]
            )
        self._journal.update(tables=tables, **metadata)
