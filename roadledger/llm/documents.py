"""Helpers for keying documents and joining results to them while preserving their other columns."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    crc32,
    lit,
    make_valid_utf8,
    pmod,
    shiftright,
    sort_array,
    transform,
    xxhash64,
)

from roadledger.functions.names import column
from roadledger.llm.scratch import materialise_and_free_shuffles

MAX_DOC_ID = 2**63 - 1
_MAX_BLOOM_FILTER_WORDS = 1 << 22


def document_key() -> Column:
    """Return a hash that, together with `doc_id`, identifies a document even if ids are duplicated or null."""
    return xxhash64("doc_id", "text")


def doc_id_sort_key() -> Column:
    """Return `doc_id` as a numeric sort key, with nulls last."""
    return coalesce(col("doc_id").cast("long"), lit(MAX_DOC_ID))


def held_out(n_folds: int) -> Column:
    """Return whether a document is in the holdout fold, one of `n_folds`. Null ids are never held out."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % n_folds == 0, lit(False)
    )


def valid_text() -> Column:
    """Replace invalid UTF-8 in `text` with U+FFFD. Spark can store such bytes, but Python cannot decode them."""
    return make_valid_utf8("text").alias("text")


def bit_mask(bit_index: Column) -> Column:
    """Return a 64-bit mask with one bit set, selected by the lowest six bits of the `int` column `bit_index`."""
    return call_function("shiftleft", lit(1).cast("long"), bit_index)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even if `func` uses it for every element of an array."""
    return transform(array(value), lambda bound: func(bound))[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {col_name.lower() for col_name in df.columns}
    while name in existing_names:
        name += "_"
    return name


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add a column for each field of `struct`."""
    tmp_col = unique_column_name(df, "_fields")
    df = df.select("*", struct.alias(tmp_col))
    fields = df.schema[tmp_col].dataType.names
    return df.withColumns({field: column(tmp_col)[field] for field in fields}).drop(
        tmp_col
    )


def _build_bloom_filter(keys_df: DataFrame, key: Column) -> Column:
    """Return a Bloom filter predicate on `key` that matches every `doc_key` in `keys_df`, with few false positives.

    Each task holds a bitmap of 16 bits per key, capped at 32 MB. Beyond the cap, the false positive rate rises.
    """
    n_words = min(keys_df.count() // 4 + 1, _MAX_BLOOM_FILTER_WORDS)

    def word_index(key_hash: Column) -> Column:
        return pmod(shiftright(key_hash, 6), n_words)

    def key_mask(key_hash: Column) -> Column:
        return bit_mask(key_hash.bitwiseAND(63).cast("int"))

    zero_words = keys_df.sparkSession.range(n_words).withColumn("bits", lit(0))
    masks = zero_words.union(
        keys_df.select(word_index(col("doc_key")), key_mask(col("doc_key")))
    )
    words = masks.groupBy("id").agg(bit_or("bits").alias("bits"))
    bitmap = words.agg(
        sort_array(collect_list(F.struct("id", "bits")))["bits"].alias("words")
    )
    return (
        materialise_and_free_shuffles(bitmap)
        .scalar()[word_index(key)]
        .bitwiseAND(key_mask(key))
        != 0
    )


def lookup_texts(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return each row of `keys_df` once, with its document's `text`. Rows must be unique on (`doc_key`, `doc_id`).

    A Bloom filter drops most unmatched texts before the join to avoid shuffling them.
    """
    join_keys = ["doc_key", "seniority"]
    keys_df = materialise_and_free_shuffles(
        keys_df.withColumn("seniority", doc_id_sort_key())
    )
    texts = docs.select(
        document_key().alias("doc_key"), doc_id_sort_key().alias("seniority"), "text"
    )
    return (
        texts.filter(_build_bloom_filter(keys_df, col("doc_key")))
        .join(keys_df, join_keys)
        .dropDuplicates(join_keys)
    )


def join_results(
    docs: DataFrame,
    results: DataFrame,
    build_fields: Callable[[Column], Column],
    sparse: bool = False,
) -> DataFrame:
    """Left join the materialised `results` to the documents and add the columns that `build_fields` derives.

    `results` must have at most one row per `doc_key` and `doc_id`. `build_fields` receives that row as a struct
    (null if unmatched) and returns a struct of the new columns. If `sparse` is set, the documents are scanned
    twice so that most unmatched ones can skip the shuffle.
    """
    key_col = unique_column_name(docs, "_key")
    result_col = unique_column_name(docs, "_found")
    result = column(result_col)
    keyed_docs = docs.withColumn(key_col, document_key())
    join_condition = (column(key_col) == result["doc_key"]) & col("doc_id").eqNullSafe(
        result["doc_id"]
    )
    might_match = _build_bloom_filter(results, column(key_col)) if sparse else lit(True)
    joined = keyed_docs.filter(might_match).join(
        results.select(F.struct("*").alias(result_col)), join_condition, "left"
    )
    joined = joined.unionByName(
        keyed_docs.filter(~might_match), allowMissingColumns=True
    )
    return expand_struct(joined, build_fields(result)).drop(key_col, result_col)
