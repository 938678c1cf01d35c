"""Fuzzy matching of strings within edit distance 1, using blocking to avoid an all-pairs comparison."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat,
    greatest,
    lag,
    least,
    levenshtein,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    stack,
    struct,
    when,
    xxhash64,
)

from roadledger.functions.names import prevent_filter_pushdown
from roadledger.functions.text import extract_all_matches
from roadledger.workspace import materialize

_CHAR_OR_END_PATTERN = r"(?s).|\z"


def _build_blocking_keys(
    indexed_df: DataFrame, name: str, within: Sequence[str]
) -> DataFrame:
    """Build a blocking key (`frame`) for each character and insertion point of a string.

    `inside` is the character (empty for an insertion point) and `before` is the preceding one. The key hashes
    the prefix, indexed from the start, and the suffix, indexed from the end. Both are running XORs of
    character hashes, so the cost is linear in the string length.
    """
    row = col("row")
    position = col("start")
    char = col("symbol")
    # An explicit partition count stops Spark from coalescing partitions based on the small pre-explode size.
    num_partitions = int(
        indexed_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    strings_df = indexed_df.repartition(num_partitions, "number").select(
        "number",
        xxhash64(lit(0), *(row[key] for key in within)).alias("area"),
        extract_all_matches(row[name], _CHAR_OR_END_PATTERN).alias("symbols"),
    )
    chars_df = strings_df.withColumn("end", size("symbols")).select(
        "*", posexplode("symbols").alias("start", "symbol")
    )

    window = Window.partitionBy("number").orderBy("start")
    prefix_term = xxhash64(position, char)
    suffix_term = xxhash64(position - col("end"), char)
    prefix_hash = bit_xor(prefix_term).over(window).bitwiseXOR(prefix_term)
    full_suffix_hash = bit_xor(suffix_term).over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    suffix_hash = full_suffix_hash.bitwiseXOR(bit_xor(suffix_term).over(window))
    hashed_df = chars_df.withColumns(
        {"head": prefix_hash, "tail": suffix_hash, "before": lag(char).over(window)}
    )

    insertion_key = xxhash64("area", "head", col("tail").bitwiseXOR(suffix_term))
    char_key = when(char != "", xxhash64("area", "head", "tail"))
    blocking_keys = stack(lit(2), insertion_key, lit(""), char_key, char).alias(
        "frame", "inside"
    )
    return hashed_df.select("number", "before", blocking_keys).filter(
        col("frame").isNotNull()
    )


def one_edit_pairs(df: DataFrame, name: str, within: Sequence[str] = ()) -> DataFrame:
    """Find row pairs whose strings are equal or differ by one inserted, deleted or substituted code point.

    Each pair is returned once, as the structs `a` and `b` with `a <= b`, with its edit distance in `edits`.
    Only rows that match on the `within` columns are paired.

    Two strings are one edit apart if and only if they share the prefix and suffix around that edit. Each
    string therefore gets a blocking key per edit position, and rows are self-joined on that key. Every
    candidate is a true match, so the cost is proportional to the input and output size.
    """
    indexed_df = materialize(
        df.select(
            monotonically_increasing_id().alias("number"), struct("*").alias("row")
        )
    )
    keys_df = _build_blocking_keys(indexed_df, name, within).select(
        "frame", struct("number", "before", "inside")
    )

    a, b = col("a"), col("b")
    # Deduplicate pairs: equal strings share every key, so keep the first. A character inserted into a run of
    # the same character matches several keys, so keep the start of the run. `before` is equal on both sides;
    # referencing it on each keeps their projections identical, so that Spark reuses one shuffle.
    is_first_key = a["before"].isNull() & (a["inside"] == "")
    is_run_start = ~b["before"].eqNullSafe(concat(a["inside"], b["inside"]))
    is_canonical_match = when(a["inside"] == b["inside"], is_first_key).otherwise(
        is_run_start
    )
    # Force a sort-merge join: Spark's size estimate ignores the row explosion and could trigger a broadcast.
    candidates_df = (
        keys_df.toDF("frame", "a")
        .hint("merge")
        .join(keys_df.toDF("frame", "b"), "frame")
    )
    pairs_df = (
        candidates_df.filter(is_canonical_match & (a["number"] < b["number"]))
        .select(a["number"].alias("one"), b["number"].alias("other"))
        .join(indexed_df.toDF("one", "one_row"), "one")
        .join(indexed_df.toDF("other", "other_row"), "other")
        .select(
            least("one_row", "other_row").alias("a"),
            greatest("one_row", "other_row").alias("b"),
        )
    )

    # Verify each pair against the actual values to rule out hash collisions.
    verified_df = pairs_df.withColumn(
        "edits", prevent_filter_pushdown(levenshtein(a[name], b[name], 1))
    ).filter("edits >= 0")
    for key in within:
        verified_df = verified_df.filter(a[key].eqNullSafe(b[key]))
    return verified_df
