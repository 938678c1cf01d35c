"""Convert web pages to and from WARC 1.1 records, storing duplicate payloads as revisit records."""

import string
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    decode,
    length,
    lit,
    lpad,
    octet_length,
    regexp_replace,
    replace,
    sha2,
    struct,
    substr,
    substring,
    substring_index,
    to_json,
    translate,
    when,
)

from roadledger.llm.scratch import skew_join
from roadledger.llm.warc import header_field

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DEFAULT_TARGET_URI = "about:blank"
_HEADER_TERMINATOR = "\r\n\r\n"


def _hex_to_base32(sha1: Column) -> Column:
    """Convert a 40-digit hex digest to RFC 4648 Base32."""
    groups = [
        lpad(conv(substring(sha1, start, 10), 16, 32), 8, "0")
        for start in (1, 11, 21, 31)
    ]
    letters = string.ascii_uppercase
    return translate(concat(*groups), string.digits + letters[:22], letters + "234567")


def _escape_target_uri(url: Column) -> Column:
    """Percent-encode whitespace in the URL that would break its header line."""
    for character in " \t\r\n":
        url = replace(url, lit(character), lit(f"%{ord(character):02X}"))
    return coalesce(url, lit(_DEFAULT_TARGET_URI))


def _record_id(page: Column, content_hash: Column, date: str) -> Column:
    """Build a name-based UUID, so a revisit record can derive the ID of the response it refers to."""
    digest = sha2(concat_ws("\n", lit(date), content_hash, to_json(page)), 256)
    return regexp_replace(
        digest, "^(.{8})(.{4})(.{3})(.{3})(.{12}).*", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )


def _build_header(first_line: str, fields: dict[str, Column | str]) -> Column:
    """Serialize a header to bytes, omitting null fields."""
    lines = [
        concat(lit(f"{name}: "), lit(value).cast("string"))
        for name, value in fields.items()
    ]
    return concat(
        concat_ws("\r\n", lit(first_line), *lines), lit(_HEADER_TERMINATOR)
    ).cast("binary")


def pages_to_records(
    pages: DataFrame, captured_at: datetime | None = None, min_revisit_bytes: int = 0
) -> DataFrame:
    """Build one WARC `record` per row of `page_id`, `url` and `html`, dated `captured_at` (default: now).

    Payloads of at least `min_revisit_bytes` are deduplicated by SHA-256: the page with the largest ID becomes
    a response record, and the others become revisit records without a payload.

    Null HTML becomes an empty payload, and a null URL becomes `about:blank`. Rows that tie for the largest ID
    are all responses, and null IDs sort lowest. Other columns are ignored. Empty input produces no records.
    """
    date = (
        (captured_at or datetime.now()).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    page, payload, content_hash, original = map(
        col, ("page", "payload", "content", "original")
    )
    df = pages.select(
        struct(
            col("page_id").alias("id"), _escape_target_uri(col("url")).alias("uri")
        ).alias("page"),
        coalesce("html", lit("")).cast("binary").alias("payload"),
    ).withColumn("content", sha2(payload, 256))
    by_content = df.filter(octet_length(payload) >= min_revisit_bytes).groupBy(
        "content"
    )
    originals = by_content.agg(
        F.max(page).alias("original"), count("*").alias("pages")
    ).filter("pages > 1")
    df = skew_join(df, originals.drop("pages"), "content", "left")

    is_revisit = original.isNotNull() & ~original["id"].eqNullSafe(page["id"])
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": octet_length(payload),
    }
    block = concat(
        _build_header("HTTP/1.1 200 OK", http_fields),
        when(is_revisit, lit(b"")).otherwise(payload),
    )
    warc_fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(page, content_hash, date),
        "WARC-Date": date,
        "WARC-Target-URI": page["uri"],
        "WARC-Page-ID": page["id"],
        "WARC-Payload-Digest": concat(lit("sha1:"), _hex_to_base32(col("sha1"))),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id(original, content_hash, date)),
        "WARC-Refers-To-Target-URI": when(is_revisit, original["uri"]),
        "WARC-Refers-To-Date": when(is_revisit, date),
        "WARC-Refers-To-Page-ID": when(is_revisit, original["id"]),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": octet_length("block"),
    }
    record = concat(
        _build_header("WARC/1.1", warc_fields),
        "block",
        lit(_HEADER_TERMINATOR.encode()),
    )
    return df.withColumns({"block": block, "sha1": F.sha1(payload)}).select(
        record.alias("record")
    )


def records_to_pages(records: DataFrame) -> DataFrame:
    """Parse pages from the response and revisit records in a DataFrame of `head` and `block`.

    Returns `page_id`, `url`, `payload`, `payload_bytes`, `payload_digest` (Base32 SHA-1), `record_type`
    and `refers_to`. For responses, size and digest are computed from the payload. Revisits have a null
    payload, so both come from the headers. IDs are null for archives that do not include them.
    """
    warc_header = col("head")
    payload = col("payload")
    is_response = col("record_type") == "response"
    # ISO-8859-1 is a single-byte encoding, so character offsets equal byte offsets.
    http_header = substring_index(decode("block", "ISO-8859-1"), _HEADER_TERMINATOR, 1)
    df = records.select(
        warc_header,
        "block",
        http_header.alias("http"),
        header_field(warc_header, "WARC-Type").alias("record_type"),
    )
    body = substr("block", length("http") + len(_HEADER_TERMINATOR) + 1)
    df = df.filter("record_type IN ('response', 'revisit')").withColumn(
        "payload", when(is_response, body)
    )

    declared_bytes = header_field(col("http"), "Content-Length").try_cast("long")
    declared_digest = substring_index(
        header_field(warc_header, "WARC-Payload-Digest"), ":", -1
    )
    return df.withColumn("sha1", F.sha1(payload)).select(
        header_field(warc_header, "WARC-Page-ID").try_cast("long").alias("page_id"),
        header_field(warc_header, "WARC-Target-URI").alias("url"),
        payload,
        coalesce(octet_length(payload).cast("long"), declared_bytes).alias(
            "payload_bytes"
        ),
        coalesce(_hex_to_base32(col("sha1")), declared_digest).alias("payload_digest"),
        "record_type",
        header_field(warc_header, "WARC-Refers-To-Page-ID")
        .try_cast("long")
        .alias("refers_to"),
    )
