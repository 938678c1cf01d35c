"""Corpus-wide aggregation of keys that occur about once per word, such as n-grams and windows.

Emitting one row per word would shuffle many times the corpus size. Instead, documents are written once, in
blocks of a few megabytes. Each block pre-aggregates its keys and sends each distinct key once, in one array
per shard of the key space. Each shard aggregates the requests from all blocks and responds in request order,
so responses need neither keys nor positions. Even a hot key reaches its shard only once per block. The stored
table is bucketed by block, so texts are never shuffled.
"""

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    octet_length,
    shiftleft,
    spark_partition_id,
    struct,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructType

from roadledger.llm.batches import (
    BATCH_BYTES,
    Columns,
    lengths_to_offsets,
    run_start_mask,
)
from roadledger.llm.documents import unique_column_name, expand_struct
from roadledger.llm.scratch import (
    eager_shuffle_cleanup,
    create_scratch_folder,
    materialise_and_free_shuffles,
)

# Added to each document's text size so that empty documents also count towards the block size.
_ROW_OVERHEAD_BYTES = 64
_BLOCKS_PER_SHARD = 2
_MAX_BUCKETS_CONF = "spark.sql.sources.bucketing.maxBuckets"
_REQUEST_SCHEMA = "block long, shard long, keys binary, values binary"
_ANSWERS = "block long, shard long, changes binary, shard_keys long, shard_sum long"


def column_to_array(table: pa.Table, name: str) -> pa.Array:
    return table[name].combine_chunks()


def stable_order(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort of unsigned keys, much faster than `np.argsort` for widely spaced keys like hashes.

    NumPy's sort is several times faster than its argsort, so the low bits of each key are replaced with its index.
    Sorting these packed values orders nearly all keys, which leaves little work for the final merge sort.
    """
    index_range = 2 ** len(keys).bit_length()
    packed = keys // index_range * index_range
    packed += np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    packed &= index_range - 1
    approx_order = packed.view(np.int64)
    return approx_order[np.argsort(keys[approx_order], kind="stable")]


def _assign_block_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    total_bytes = 0
    for sizes in batches:
        offsets = total_bytes + lengths_to_offsets(
            sizes.fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES
        )
        total_bytes = offsets[-1]
        yield pa.array(offsets[:-1] // BATCH_BYTES)


def _compress_parts(values: np.ndarray, split_indices: np.ndarray) -> list[bytes]:
    """Split `values` and compress each part. Parts are byte-shuffled first because high-order bytes rarely vary."""
    compress = zstandard.ZstdCompressor(level=1).compress
    return [
        compress(part.view(np.uint8).reshape(-1, 8).T.tobytes())
        for part in np.split(values, split_indices)
    ]


def _decompress_parts(parts: pa.ChunkedArray) -> np.ndarray:
    decompress = zstandard.ZstdDecompressor().decompress
    byte_planes = [
        np.frombuffer(decompress(part), np.uint8).reshape(8, -1)
        for part in parts.to_pylist()
    ]
    return (
        np.hstack([np.zeros((8, 0), np.uint8), *byte_planes]).T.ravel().view(np.int64)
    )


def _build_shard_requests(
    block: int, keys: np.ndarray, values: np.ndarray, shards: int
) -> pa.Table:
    shard_ids = ((keys >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).view(
        np.int64
    )
    starts = np.flatnonzero(run_start_mask(shard_ids))
    # Splitting at index 0 produces an empty first part, which is dropped below.
    parts = {
        "keys": [part.tobytes() for part in np.split(keys, starts)],
        "values": _compress_parts(values, starts),
    }
    arrays = {name: pa.array(values[1:], pa.binary()) for name, values in parts.items()}
    return pa.table(
        {"block": np.full(len(starts), block), "shard": shard_ids[starts], **arrays}
    )


def _build_shard_responses(requests: pa.Table, reducer: np.ufunc) -> pa.Table:
    parts = [np.frombuffer(part, np.uint64) for part in requests["keys"].to_pylist()]
    keys = np.concatenate(parts)
    values = _decompress_parts(requests["values"])
    order = stable_order(keys)
    starts = np.flatnonzero(run_start_mask(keys[order]))
    totals = reducer.reduceat(values[order], starts)
    global_values = np.empty_like(values)
    global_values[order] = np.repeat(totals, np.diff(starts, append=len(keys)))
    return pa.table(
        {
            "block": requests["block"],
            "shard": requests["shard"],
            "changes": _compress_parts(
                global_values - values, lengths_to_offsets(list(map(len, parts)))[1:-1]
            ),
            "shard_keys": np.full(len(parts), np.count_nonzero(totals)),
            "shard_sum": np.full(len(parts), totals.sum()),
        }
    )


def decode_deltas(answers: pa.Table) -> np.ndarray:
    """Return the corpus-wide value minus the block-local value for each key that a block sent."""
    return _decompress_parts(answers.sort_by("shard")["changes"])


@dataclass(frozen=True)
class Blocks:
    """Documents bucketed by block. Each block is an Arrow table with columns `block`, `text`, `tag` and `others`."""

    table: DataFrame
    shards: int
    columns: list[str]

    @classmethod
    def of(cls, docs: DataFrame, tag: Column) -> "Blocks":
        """Write the documents and their `tag` values to a scratch table bucketed by block."""
        spark = docs.sparkSession
        name = f"roadledger_blocks_{uuid.uuid4().hex}"
        local_id = arrow_udf(_assign_block_ids, LongType()).asNondeterministic()(
            octet_length("text")
        )
        block_id = shiftleft(spark_partition_id().cast("long"), 32) + local_id
        other_cols = struct(docs.colRegex("`(?!text$).*`"))
        df = docs.select(
            block_id.alias("block"),
            "text",
            tag.alias("tag"),
            other_cols.alias("others"),
        )
        with eager_shuffle_cleanup(spark):
            size = docs.agg(
                zeroifnull(F.sum(octet_length("text")))
                + count("*") * _ROW_OVERHEAD_BYTES
            ).first()[0]
            # About one block per task balances the tasks and limits the input buffered while Python writes its output.
            n_blocks = size // BATCH_BYTES + 1
            writer = df.write.bucketBy(
                min(n_blocks, int(spark.conf.get(_MAX_BUCKETS_CONF))), "block"
            )
            writer.saveAsTable(
                name, "parquet", path=create_scratch_folder(spark), compression="zstd"
            )
        # The DataFrame retains the file locations and bucket spec, so the catalog entry can be dropped.
        table = spark.table(name)
        spark.sql(f"DROP TABLE {name}")
        return cls(table, n_blocks // _BLOCKS_PER_SHARD + 1, docs.columns)

    def exchange(
        self,
        mapper: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]],
        reducer: np.ufunc,
    ) -> DataFrame:
        """Aggregate values by key across all blocks and return the shard responses for each block.

        `mapper` must return a block's distinct unsigned 64-bit keys in ascending order, and an integer for each.
        Every response also includes its shard's number of keys with a non-zero total and the sum of those totals.
        """
        shards = self.shards

        def build_requests(block):
            return _build_shard_requests(
                block["block"][0].as_py(), *mapper(block), shards
            )

        def build_responses(requests):
            return _build_shard_responses(requests, reducer)

        requests = (
            self.table.drop("others")
            .groupBy("block")
            .applyInArrow(build_requests, _REQUEST_SCHEMA)
        )
        return materialise_and_free_shuffles(
            requests.groupBy("shard").applyInArrow(build_responses, _ANSWERS)
        )

    def summarise(
        self,
        answers: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup each block with its shard responses and return the rows that `func` produces."""
        blocks = self.table.drop("others").groupBy("block")
        return blocks.cogroup(answers.groupBy("block")).applyInArrow(func, schema)

    def annotate(
        self,
        answers: DataFrame,
        func: Callable[[pa.Table, pa.Table], Columns],
        schema: str,
    ) -> DataFrame:
        """Add the `schema` columns to the documents by applying `func` to each block and its shard responses."""
        added_schema = StructType.fromDDL(schema)
        input_schema = self.table.select(
            col("others").alias("_others"), col("text").alias("_text")
        ).schema
        output_schema = StructType(input_schema.fields + added_schema.fields)
        arrow_schema = to_arrow_schema(output_schema)

        def annotate_block(block, responses):
            columns = {
                "_others": block["others"],
                "_text": block["text"],
                **func(block, responses),
            }
            return pa.table(columns).select(arrow_schema.names).cast(arrow_schema)

        df = (
            self.table.groupBy("block")
            .cogroup(answers.groupBy("block"))
            .applyInArrow(annotate_block, output_schema)
        )
        inputs = [
            (col("_text") if name == "text" else col("_others")[name]).alias(name)
            for name in self.columns
        ]
        tmp = unique_column_name(df.select(*inputs), "_new")
        return expand_struct(
            df.select(*inputs, struct(*added_schema.names).alias(tmp)), col(tmp)
        ).drop(tmp)
