"""WARC round-trip tests: archives are read back using only `gzip` and the index, then compared with the input."""

import base64
import gzip
import hashlib
import json
import random
import re
import zlib
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException

from roadledger.llm.warc import (
    INDEX_SUFFIX,
    list_archives,
    normalise_archives,
    read_index,
    read_records,
    write_archives,
)
from roadledger.llm.warc_pages import pages_to_records, records_to_pages
from tests.compare import assert_same_rows
from tests.llm.corpus import with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"


def record(block: bytes, warc_type: str = "resource") -> bytes:
    return (
        f"WARC/1.0\r\nWARC-Type: {warc_type}\r\ncontent-length:  {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def split_gzip_members(data: bytes) -> list[bytes]:
    members = []
    while data:
        decompressor = zlib.decompressobj(31)
        members.append(decompressor.decompress(data))
        data = decompressor.unused_data
    return members


def test_round_trip_preserves_pages(spark, tmp_path, without_broadcasts):
    warc_like_html = "<p>é𝔘\x00</p>\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
    large_html = "".join(random.Random(9).choices("ab<>é \n", k=1_500_000))
    # Each case pairs a page with the page ID of the response its revisit record should refer to, if any.
    cases = [
        ((1, "http://a.example/1", "<p>same</p>"), 10),
        ((10, "http://a.example/10", "<p>same</p>"), None),
        ((10, "http://a.example/10", "<p>same</p>"), None),
        ((9, "http://a.example/ x\r\nWARC-Type: forged", "<p>same</p>"), 10),
        ((None, None, "<p>same</p>"), 10),
        ((2, None, None), 3),
        ((3, "", ""), None),
        ((-4, "http://ü.example/", warc_like_html), None),
        ((5, "http://a.example/5", large_html), 6),
        ((6, "http://a.example/6", large_html), None),
        ((None, "http://a.example/none", "alone"), None),
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame([page for page, _ in cases], PAGE_SCHEMA),
        "record",
        "original",
    )
    raw_dir = tmp_path / "one stream"
    normalised_dir = tmp_path / "100% members"
    files_df = write_archives(
        pages_to_records(pages_df, datetime(2024, 5, 6, tzinfo=UTC)).repartition(2),
        str(raw_dir),
    )
    normalise_archives(files_df, str(normalised_dir))

    expected = []
    for (page_id, _, html), original_id in cases:
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        stored_payload, warc_type = (
            (None, "revisit") if original_id else (payload, "response")
        )
        expected.append(
            (page_id, stored_payload, len(payload), digest, warc_type, original_id)
        )
    assert_same_rows(
        records_to_pages(read_records(read_index(spark, str(normalised_dir)))).drop(
            "url"
        ),
        expected,
    )

    assert [
        len(split_gzip_members(file.read_bytes())) for file in raw_dir.iterdir()
    ] == [1, 1]
    records = [
        member
        for file in normalised_dir.glob("*.gz")
        for member in split_gzip_members(file.read_bytes())
    ]
    headers = [member.partition(b"\r\n\r\n")[0].decode() for member in records]
    response_headers = "".join(
        header for header in headers if "\nWARC-Type: response" in header
    )
    target_ids = re.findall(
        r"WARC-Refers-To: (<urn:uuid:[0-9a-f-]{36}>)", "".join(headers)
    )
    assert len(headers) == len(cases) and all(
        "WARC-Date: 2024-05-06T00:00:00Z" in header for header in headers
    )
    assert len(target_ids) == 5 and all(
        f"WARC-Record-ID: {target_id}" in response_headers for target_id in target_ids
    )


def test_normalising_external_archives_preserves_bytes_and_allows_random_access(
    spark, tmp_path
):
    records = [
        record(b"software: test", "warcinfo"),
        record(b""),
        record(record(b"nested") + bytes(range(256))),
    ]
    warc_bytes = b"".join(records)
    contents = {
        "a/crawl.warc.gz": gzip.compress(warc_bytes),
        "b/crawl.warc.gz": gzip.compress(warc_bytes[:70])
        + gzip.compress(warc_bytes[70:]),
        "b/plain.warc": warc_bytes,
    }
    for name, content in contents.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_bytes(content)
    files_df = list_archives(spark, str(tmp_path / "in"))
    output_dir = tmp_path / "out"
    report_df = normalise_archives(files_df.union(files_df), str(output_dir))

    assert_same_rows(report_df.select("records", "problem"), [(3, None)] * 3)
    for archive in output_dir.glob("*.gz"):
        data = archive.read_bytes()
        entries = map(
            json.loads,
            (output_dir / (archive.name + INDEX_SUFFIX)).read_text().splitlines(),
        )
        assert [
            gzip.decompress(data[entry["offset"] :][: entry["length"]])
            for entry in entries
        ] == records
    warcinfo_df = read_records(
        read_index(spark, str(output_dir)).filter("type = 'warcinfo'")
    )
    assert_same_rows(warcinfo_df.select("block"), [(b"software: test",)] * 3)


def test_corrupt_archives_raise_in_strict_mode_and_are_reported_otherwise(
    spark, tmp_path
):
    # These files are intentionally corrupt.
    valid_record = record(b"fine")
    corrupt_archives = [
        valid_record + suffix
        for suffix in (
            record(b"long enough")[:-8],
            b"garbage",
            b"WARC/1.0\r\n\r\n",
            b"WARC/1.0\r\n",
        )
    ]
    (tmp_path / "in").mkdir()
    for i, content in enumerate(
        [*map(gzip.compress, corrupt_archives), gzip.compress(valid_record)[:-4]]
    ):
        (tmp_path / "in" / f"{i}.warc.gz").write_bytes(content)
    files_df = list_archives(spark, str(tmp_path / "in"))
    report = normalise_archives(
        files_df, str(tmp_path / "lenient"), strict=False
    ).collect()
    assert [row.records for row in report] == [1] * 5 and len(
        {row.problem for row in report} - {None}
    ) == 5
    with pytest.raises(PythonException, match="damaged after 1 records"):
        normalise_archives(files_df, str(tmp_path / "strict"))


def test_write_archives_rejects_non_empty_directory(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        write_archives(spark.createDataFrame([], "record binary"), str(tmp_path))


def test_empty_input_produces_no_records(spark, tmp_path):
    files_df = write_archives(
        pages_to_records(spark.createDataFrame([], PAGE_SCHEMA)),
        str(tmp_path / "streams"),
    )
    normalise_archives(files_df, str(tmp_path / "members"))
    assert (
        records_to_pages(
            read_records(read_index(spark, str(tmp_path / "members")))
        ).collect()
        == []
    )
