"""Write WARC files as single gzip streams, normalise them, and read records by offset.

A file compressed as a single stream is neither splittable nor seekable. Normalisation decompresses it once,
rewrites each record as a separate gzip member and stores its offset in a sidecar index. Any number of tasks
can then read arbitrary records.

Tasks open files through `pyarrow.fs`, so folders must be on a filesystem it supports. Files get their final name
only once complete, and retried tasks use the same name, so executor loss leaves no partial or duplicate output.
"""

import gzip
import hashlib
import io
import json
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, floor, lit, nullif, regexp_extract

from roadledger.llm.batches import BATCH_BYTES
from roadledger.llm.scratch import materialise_and_free_shuffles
from roadledger.workspace import Folder

INDEX_SUFFIX = ".index.jsonl"
COMPRESSION_LEVEL = 3

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_CHUNK_BYTES = 1 << 20
_INDEXED_FIELDS = {
    "type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "uri": "WARC-Target-URI",
}
_INDEX_SCHEMA = "filename string, offset long, length long, type string, record_id string, uri string"
_REPORT_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "path": pa.string(),
        "records": pa.int64(),
        "problem": pa.string(),
    }
)


def _field_pattern(name: str) -> str:
    return rf"(?i)\n{name}:[ \t]*([^\r\n]*)"


def header_field(header: Column, name: str) -> Column:
    """Extract a field from a WARC or HTTP header, returning null if it is missing or empty."""
    return nullif(regexp_extract(header, _field_pattern(name), 1), lit(""))


def _parse_header_field(header: bytes, name: str) -> str | None:
    match = re.search(_field_pattern(name), header.decode(errors="replace"))
    return match and match[1].strip()


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", uri), safe=":/@"))


@contextmanager
def _open_atomic_write(uri: str) -> Iterator[BinaryIO]:
    fs, path = _resolve_filesystem(uri)
    temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_CHUNK_BYTES
    ) as stream:
        yield stream
    fs.move(temp_path, path)


def _require_empty_folder(spark: SparkSession, path: str) -> str:
    folder = Folder(spark, path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty")
    folder.create()
    return folder.uri


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def _write_stream(
    folder: str, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    records = (
        record.as_buffer()
        for batch in batches
        for record in batch["record"].drop_null()
    )
    if (first := next(records, None)) is None:
        return
    path = f"{folder}/archive-{TaskContext.get().partitionId():05d}.warc.gz"
    compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
    with _open_atomic_write(path) as archive:
        for record in chain([first], records):
            archive.write(compressor.compress(record))
        archive.write(compressor.flush())
    yield pa.record_batch({"path": [path]})


def write_archives(
    records: DataFrame, folder: str, level: int = COMPRESSION_LEVEL
) -> DataFrame:
    """Write the non-null `record`s of each partition to an empty folder as one gzip stream. Returns each `path`."""
    write_partition = partial(
        _write_stream, _require_empty_folder(records.sparkSession, folder), level
    )
    return materialise_and_free_shuffles(
        records.select("record").mapInArrow(write_partition, "path string")
    )


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the `path` of each WARC file in a folder."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    return reader.load(folder).select("path")


def _read_header(stream: BinaryIO) -> bytes | None:
    """Read the next record's header, including the terminating blank line. Return None at end of file."""
    while (line := stream.readline(_CHUNK_BYTES)).isspace():
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError("a record does not start with its version")
    header = bytearray(line)
    while line.strip(b"\r\n"):
        if not (line := stream.readline(_CHUNK_BYTES)):
            raise ValueError("a head is cut off")
        header += line
    return bytes(header)


def _iter_gzip_members(stream: BinaryIO, level: int) -> Iterator[tuple[bytes, bytes]]:
    """Yield each record's header and gzip member. Blocks are read by Content-Length, so they may contain any bytes."""
    while header := _read_header(stream):
        length = _parse_header_field(header, "Content-Length") or ""
        if not length.isdigit():
            raise ValueError("a record has no length")
        compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
        remaining_bytes = int(length)
        parts = [compressor.compress(header)]
        while remaining_bytes:
            if not (chunk := stream.read(min(remaining_bytes, _CHUNK_BYTES))):
                raise ValueError("a block is cut off")
            parts.append(compressor.compress(chunk))
            remaining_bytes -= len(chunk)
        yield header, b"".join(
            [*parts, compressor.compress(b"\r\n\r\n"), compressor.flush()]
        )


@contextmanager
def _open_decompressed(uri: str) -> Iterator[BinaryIO]:
    fs, path = _resolve_filesystem(uri)
    with io.BufferedReader(
        fs.open_input_stream(path, compression=None), _CHUNK_BYTES
    ) as raw:
        yield (
            gzip.GzipFile(fileobj=raw, mode="rb")
            if raw.peek(2).startswith(b"\x1f\x8b")
            else raw
        )


def _normalise_archive(source: str, folder: str, level: int, strict: bool) -> dict:
    stem = re.sub(r"^[._]+|(\.warc)?(\.gz)?$", "", source.rpartition("/")[2])
    name = f"{stem}-{hashlib.sha256(source.encode()).hexdigest()[:16]}.warc.gz"
    path = f"{folder}/{name}"
    offset = 0
    n_records = 0
    error_message = None
    with _open_decompressed(source) as stream, _open_atomic_write(
        path + INDEX_SUFFIX
    ) as index, _open_atomic_write(path) as archive:
        try:
            for header, member in _iter_gzip_members(stream, level):
                entry = {"filename": name, "offset": offset, "length": len(member)}
                entry |= {
                    key: _parse_header_field(header, field)
                    for key, field in _INDEXED_FIELDS.items()
                }
                archive.write(member)
                index.write(f"{json.dumps(entry)}\n".encode())
                offset, n_records = offset + len(member), n_records + 1
        except (ValueError, EOFError, zlib.error, gzip.BadGzipFile) as error:
            if strict:
                raise ValueError(
                    f"{source} is damaged after {n_records} records: {error}"
                ) from error
            error_message = str(error)
    return {
        "source": source,
        "path": path,
        "records": n_records,
        "problem": error_message,
    }


def normalise_archives(
    files: DataFrame, folder: str, level: int = COMPRESSION_LEVEL, strict: bool = True
) -> DataFrame:
    """Rewrite the file at each distinct, non-null `path` into an empty folder, with a sidecar index.

    Files may be single-member gzip, multi-member gzip or uncompressed. Each is streamed by one task, which buffers
    one compressed record at a time. Returns each `source` with its new `path`, its number of `records` and any
    error (`problem`). A corrupt file raises if `strict`; otherwise the records before the corruption are kept.
    """
    spark = files.sparkSession
    target = _require_empty_folder(spark, folder)

    def normalise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in _iter_rows(batches):
            yield pa.RecordBatch.from_pylist(
                [_normalise_archive(row["path"], target, level, strict)], _REPORT_SCHEMA
            )

    sources = files.select("path").dropna().distinct()
    partitioned_sources = sources.repartition(max(sources.count(), 1))
    return materialise_and_free_shuffles(
        partitioned_sources.mapInArrow(
            normalise_partition,
            "source string, path string, records long, problem string",
        )
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read a normalised folder's index: each record's `path`, `offset`, `length`, `type`, `record_id` and `uri`."""
    entries = spark.read.schema(_INDEX_SCHEMA).json(
        folder, pathGlobFilter=f"*{INDEX_SUFFIX}", mode="FAILFAST"
    )
    return entries.withColumn(
        "path", concat(lit(f"{Folder(spark, folder).uri}/"), "filename")
    ).drop("filename")


def _fetch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    records, buffered_bytes = [], 0
    for uri, entries in groupby(_iter_rows(batches), itemgetter("path")):
        fs, path = _resolve_filesystem(uri)
        with fs.open_input_file(path) as archive:
            for entry in entries:
                record = zlib.decompress(
                    archive.read_at(entry["length"], entry["offset"]), _GZIP_WBITS
                )
                header = _read_header(io.BytesIO(record))
                records.append(
                    {
                        **entry,
                        "head": header.decode(errors="replace"),
                        "block": record[len(header) : -4],
                    }
                )
                if (buffered_bytes := buffered_bytes + len(record)) >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(records)
                    records, buffered_bytes = [], 0
    if records:
        yield pa.RecordBatch.from_pylist(records)


def read_records(index: DataFrame) -> DataFrame:
    """Return the `head` and `block` of each record listed in `index`, reading only those byte ranges."""
    n_partitions = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    offset_bucket = floor(col("offset") / _CHUNK_BYTES)
    partitioned_index = index.select("path", "offset", "length").repartition(
        n_partitions, "path", offset_bucket
    )
    schema = "path string, offset long, length long, head string, block binary"
    return partitioned_index.sortWithinPartitions("path", "offset").mapInArrow(
        _fetch_records, schema
    )
