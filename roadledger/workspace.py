"""Shared storage for intermediate tables, plus file system, batching and concurrency helpers."""

import json
import re
import tempfile
import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_MAX_CONCURRENT_ACTIONS = 8

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


class Folder:
    """A folder on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._as_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._as_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _child(self, name: str):
        return self._as_path(f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._as_path(self.path)).toString()

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._child(name))

    def names(self, subfolder: str = "") -> list[str]:
        """Return the sorted entry names in this folder or its `subfolder`, or an empty list if it does not exist."""
        if not self.exists(subfolder):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._child(subfolder))
        )

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._files.mkdirs(self._as_path(self.path))

    def read_json(self, name: str) -> Any:
        stream = self._files.open(self._child(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, name: str, value: Any) -> None:
        """Atomically create a small JSON file. An existing file is never overwritten."""
        if self.exists(name):
            raise FileExistsError(f"{self.path}/{name}")
        temp_path = self._child(f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(value, indent=1).encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._child(name)):
            raise OSError(f"Could not create {self.path}/{name}")

    def create_scratch(self) -> str:
        """Create a subfolder and return its path. It is deleted when its `scratch_scope` or the application exits."""
        name = f"scratch-{uuid.uuid4().hex}"
        scratch_path = self._child(name)
        self._files.mkdirs(scratch_path)
        if scope := _scope.get():
            scope.callback(self._files.delete, scratch_path, True)
        else:
            self._files.deleteOnExit(scratch_path)
        return f"{self.path}/{name}"


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may fall back on a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="roadledger-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return `output_dir` if set, otherwise a unique path in the shared folder."""
    return (
        output_dir or f"{get_shared_root(spark)}/roadledger/output-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a Parquet table in the shared folder and read it back, so it is computed only once.

    The table survives executor loss, truncates the plan's lineage, and allows column pruning for
    each reader.
    """
    spark = rows.sparkSession
    path = Folder(spark, f"{get_shared_root(spark)}/roadledger").create_scratch()
    rows.write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete tables materialized within the block on exit, so they do not accumulate in long-running jobs."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_scope.reset, _scope.set(cleanup_stack))
        yield


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` within the block for reuse across actions; lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _batch_size(items: Sequence, max_size: int) -> int:
    return max(min(max_size, (len(items) + 1) // 2), 1)


def split_into_batches(items: Sequence, max_size: int) -> list[Sequence]:
    """Split `items` into batches capped at `max_size` and half the total, so an interruption loses only some work."""
    batch_size = _batch_size(items, max_size)
    return [
        items[start : start + batch_size] for start in range(0, len(items), batch_size)
    ]


def iter_adaptive_batches(
    items: Sequence,
    initial_size: int,
    target_seconds: float,
    clock: Callable[[], float] = time.monotonic,
) -> Iterator[Sequence]:
    """Yield batches sized to take the caller about `target_seconds`, based on the previous batch's duration.

    The first batch matches that of `split_into_batches(items, initial_size)`, and only the last can be smaller.
    Throughput may drop at any time, so the size at most doubles per batch and does not grow beyond 10% of the items.
    """
    batch_size = min_size = _batch_size(items, initial_size)
    start = 0
    while start < len(items):
        start_time = clock()
        yield items[start : start + batch_size]
        start += batch_size
        growth_factor = target_seconds / max(clock() - start_time, target_seconds / 2)
        batch_size = max(
            min(int(batch_size * growth_factor), len(items) // 10), min_size
        )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently to make use of idle cores.

    Returns their results in order. If any fail, the first failure is raised after all have finished.
    """
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_job_group(action))
            for action in actions
        ]
    return [future.result() for future in futures]
