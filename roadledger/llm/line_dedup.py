"""Near-duplicate line removal using an exact set-similarity join in pure Spark SQL.

Each line is represented as a set of words sorted by ascending frequency. Candidate pairs must pass prefix,
length and positional filters: they must share a prefix token, have similar sizes, and have enough tokens left
to reach the required overlap (Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate
detection", 2008). Candidates are then verified against their full word sets.

Exact duplicates are collapsed before the join. One earlier match is enough to remove a line, so lines in a large
family of similar lines are first compared with a few early representatives. Only unmatched lines probe the index.
"""

from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_except,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    contains,
    explode,
    explode_outer,
    floor,
    greatest,
    inline_outer,
    least,
    lit,
    log2,
    max_by,
    monotonically_increasing_id,
    pmod,
    posexplode_outer,
    sequence,
    shiftleft,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from roadledger.llm.documents import (
    document_key,
    join_results,
    bind_once,
    doc_id_sort_key,
    bit_mask,
    lookup_texts,
)
from roadledger.llm.jaccard import (
    overlap_upper_bound,
    meets_jaccard_threshold,
    verified,
)
from roadledger.llm.scratch import configured, skew_join, materialise_and_free_shuffles

_PARITY_COLUMNS = ("low_parity", "high_parity")
# Blocking keys per line, and the minimum lines sharing a key to form a family (also its maximum representatives).
_FAMILY_KEYS, _FAMILY_SIZE = 3, 8
# Split the join by token into this many passes to reduce peak disk usage.
_NUM_PASSES = 2
# Each task builds and shuffles a counter table regardless of input size, so amortise it over this many partitions.
_PARTITIONS_PER_TASK = 4
# Settings for the stages that aggregate and write hashes, which have high cardinality and compress poorly.
_HASH_STAGE_CONF = {
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": "20",
    "spark.sql.parquet.compression.codec": "uncompressed",
    "parquet.enable.dictionary": "false",
}


def _explode_lines(docs: DataFrame) -> DataFrame:
    exploded = posexplode_outer(split("text", "\n")).alias("line_no", "line")
    return docs.select("doc_id", document_key().alias("doc_key"), "text").select(
        "doc_id", "doc_key", exploded
    )


def _split_line(line: Column) -> Column:
    """Split a line on whitespace, keeping empty strings between adjacent separators. Most lines need no regex."""
    # Spark searches binary values several times faster than strings.
    has_other_whitespace = reduce(
        or_, (contains(line.cast("binary"), lit(char.encode())) for char in "\t\v\f\r")
    )
    return when(has_other_whitespace, split(line, r"[ \t-\r]")).otherwise(
        split(line, " ")
    )


def _word_set(line: Column) -> Column:
    return array_except(_split_line(line), lit([""]))


def _has_word(line: Column) -> Column:
    """Check whether a line contains a word. Most start with one, so the comparison avoids decoding for the regex."""
    return (line >= "!") | line.rlike(r"[^ \t-\r]")


def _build_frequency_sketch(lines: DataFrame, counters: int) -> Column:
    """Count the word `hashes` into `counters` buckets and return the log-scaled counts as an array."""
    words = lines.select(explode_outer("hashes").alias("word"))
    counter_ids = words.select(col("word").bitwiseAND(counters - 1).alias("id")).union(
        lines.sparkSession.range(counters)
    )
    packed_counts = sort_array(collect_list(col("id") * 128 + floor(2 * log2("count"))))
    return (
        counter_ids.groupBy("id")
        .count()
        .agg(transform(packed_counts, lambda entry: (entry % 128).cast("byte")))
        .scalar()
    )


def _prefix_length(size: Column, numerator: int, denominator: int) -> Column:
    """Return the prefix length needed to find matches that share at least the given fraction of a line's words."""
    return (size - ceil(size.cast("long") * numerator / denominator) + 1).cast("int")


def _parity_bitmap(hashes: Column) -> Column:
    return aggregate(
        hashes,
        lit(0).cast("long"),
        lambda acc, word_hash: acc.bitwiseXOR(bit_mask(word_hash)),
    )


def _hash_lines(docs: DataFrame) -> DataFrame:
    """Deduplicate lines, returning each one's first occurrence (`place`) and the `hashes` of its distinct words."""
    line = col("line")
    location = struct(
        doc_id_sort_key().alias("seniority"), "doc_key", "line_no", "doc_id"
    )
    hashes = transform(_word_set(line), lambda word: F.hash(word))
    lines = _explode_lines(docs).filter(_has_word(line))
    hashed = lines.select(
        location.alias("place"),
        xxhash64(line).alias("line_hash"),
        hashes.alias("hashes"),
    )
    dedup_keys = "line_hash", xxhash64("hashes").alias("words_hash")
    duplicate_groups = hashed.select(
        *dedup_keys, struct("place", "hashes").alias("line")
    ).groupBy("line_hash", "words_hash")
    return duplicate_groups.agg(F.min("line").alias("line")).select("line.*")


def _coalesce_partitions(df: DataFrame) -> DataFrame:
    spark = df.sparkSession
    num_tasks = (
        int(spark.conf.get("spark.sql.shuffle.partitions")) // _PARTITIONS_PER_TASK
    )
    return df.coalesce(max(num_tasks, spark.sparkContext.defaultParallelism))


def _build_line_signatures(docs: DataFrame, percent: int, counters: int) -> DataFrame:
    """Return each distinct line's `node` id, set `size`, parity bitmaps, first occurrence (`place`) and `prefix`.

    Words with colliding hashes remain separate tokens, so the filters never underestimate an overlap.
    """

    def encode_token(word_hash: Column) -> Column:
        log_frequency = col("levels")[word_hash.bitwiseAND(counters - 1)].cast("long")
        # Spark sorts an array much faster when its elements are non-nullable.
        return coalesce(shiftleft(log_frequency, 32) + word_hash, lit(0))

    # Within one action, counting and sorting reuse the same shuffle, so texts are tokenised only once.
    lines = _coalesce_partitions(_hash_lines(docs))
    size = F.size("hashes")
    signatures = lines.withColumn(
        "levels", _build_frequency_sketch(lines, counters)
    ).select(
        "place",
        size.alias("size"),
        _parity_bitmap(col("hashes")).alias("whole"),
        _parity_bitmap(F.filter("hashes", lambda word_hash: word_hash < 0)).alias(
            "low"
        ),
        F.slice(
            sort_array(transform("hashes", encode_token)),
            1,
            _prefix_length(size, percent, 100),
        ).alias("prefix"),
    )
    parities = (
        F.expr(expr).alias(name)
        for expr, name in zip(("low", "low ^ whole"), _PARITY_COLUMNS)
    )
    return materialise_and_free_shuffles(
        signatures.select(
            monotonically_increasing_id().alias("node"),
            "size",
            *parities,
            "place",
            "prefix",
        )
    )


def _line_overlap_upper_bound(left: str, right: str) -> Column:
    """Return an upper bound on the number of words two lines share, from their sizes and parity bitmaps."""
    sizes = col(f"{left}.size"), col(f"{right}.size")
    return least(
        *sizes,
        overlap_upper_bound(
            *sizes,
            [
                (col(f"{left}.{name}"), col(f"{right}.{name}"))
                for name in _PARITY_COLUMNS
            ],
        ),
    )


def _family_pairs(signatures: DataFrame, percent: int) -> DataFrame:
    """Pair each family member with the earlier representative whose similarity bound is highest, if any can match."""
    member = struct("place", "node", "size", *_PARITY_COLUMNS).alias("member")
    # Block on adjacent tokens at the prefix's end: edits add rare words, which sort first, and unrelated lines seldom share such a pair.
    tail_tokens = [
        try_element_at("prefix", lit(-offset)) for offset in range(1, _FAMILY_KEYS + 2)
    ]
    blocking_keys = [
        xxhash64(*tail_tokens[:2]),
        *(when(b.isNotNull(), xxhash64(a, b)) for a, b in pairwise(tail_tokens[1:])),
    ]
    keyed = signatures.select(
        explode(array(*blocking_keys)).alias("family"), member
    ).filter("family IS NOT NULL")
    large_families = (
        keyed.groupBy("family")
        .count()
        .filter(col("count") >= _FAMILY_SIZE)
        .select("family")
    )
    members = materialise_and_free_shuffles(skew_join(keyed, large_families, "family"))

    subgroups = members.groupBy("family", pmod(xxhash64("member.place"), _FAMILY_SIZE))
    pairs = skew_join(
        members,
        subgroups.agg(F.min("member").alias("elder")).select("family", "elder"),
        "family",
    )
    max_overlap = _line_overlap_upper_bound("member", "elder")
    sizes = (col("member.size"), col("elder.size"))
    candidates = pairs.filter(
        meets_jaccard_threshold(max_overlap, *sizes, percent)
    ).filter("elder.place < member.place")
    return candidates.groupBy(col("member.node").alias("a")).agg(
        max_by("elder.node", max_overlap / sum(sizes)).alias("b")
    )


def _candidate_pairs(signatures: DataFrame, percent: int, pass_index: int) -> DataFrame:
    """Generate filtered candidate pairs for this pass's tokens, skipping those whose later line is known to be `matched`."""

    def explode_tokens(df: DataFrame, tokens: Column, sort_key: Column) -> DataFrame:
        exploded = posexplode_outer(tokens).alias("position", "token")
        return df.select("node", "size", sort_key, *_PARITY_COLUMNS, exploded).filter(
            pmod("token", _NUM_PASSES) == pass_index
        )

    # The shorter line shares a larger fraction of its words, so it can index a shorter prefix when the longer one probes.
    full_prefix = col("prefix")
    short_prefix = F.slice(
        "prefix", 1, _prefix_length(col("size"), 2 * percent, 100 + percent)
    )
    matched = col("matched")
    sort_key = col("seniority")
    probes = explode_tokens(
        signatures.filter(matched.isNull()), full_prefix, sort_key
    ).alias("x")
    index = explode_tokens(
        signatures,
        when(matched, full_prefix).otherwise(short_prefix),
        when(matched, sort_key).alias("matched_at"),
    ).alias("y")

    x_size, y_size = col("x.size"), col("y.size")
    remaining = least(x_size - col("x.position"), y_size - col("y.position"))
    return (
        probes.join(index, "token")
        .filter(meets_jaccard_threshold(least(x_size, y_size), x_size, y_size, percent))
        .filter(
            "coalesce(y.matched_at <= x.seniority, y.size < x.size OR y.size = x.size AND y.node < x.node)"
        )
        .filter(meets_jaccard_threshold(remaining, x_size, y_size, percent))
        .filter(
            meets_jaccard_threshold(
                _line_overlap_upper_bound("x", "y"), x_size, y_size, percent
            )
        )
        .selectExpr("x.node AS a", "y.node AS b")
        .distinct()
    )


def _verify_candidate_pairs(
    docs: DataFrame, signatures: DataFrame, pairs: DataFrame, percent: int
) -> DataFrame:
    """Return the `node` and `place` of the later line in each pair whose word sets meet the Jaccard threshold."""
    candidate_nodes = pairs.select(explode(array("a", "b")).alias("node")).distinct()
    by_document = signatures.join(candidate_nodes, "node").groupBy(
        "place.doc_id", "place.doc_key"
    )
    line_refs = by_document.agg(collect_list(struct("node", "place")).alias("wanted"))

    def attach_line_text(lines: Column) -> Column:
        return transform(
            "wanted", lambda ref: ref.withField("line", lines[ref["place"]["line_no"]])
        )

    lines = materialise_and_free_shuffles(
        lookup_texts(docs, line_refs).select(
            inline_outer(bind_once(split("text", "\n"), attach_line_text))
        )
    )
    matches = verified(
        pairs,
        lines.select("node", "place", _word_set(col("line")).alias("elements")),
        percent,
    )
    later_line = greatest(
        *(struct(f"of_{side}.place", col(side).alias("node")) for side in "ab")
    )
    return materialise_and_free_shuffles(
        matches.select(later_line.alias("later"))
        .select("later.node", "later.place")
        .distinct()
    )


def _retained_line_numbers(signatures: DataFrame, matched: DataFrame) -> DataFrame:
    """Return, per document, the line numbers of first occurrences that are not in `matched`."""
    lines = signatures.selectExpr("place.*", "false AS matched").union(
        matched.selectExpr("place.*", "true")
    )
    line_numbers = (
        collect_list(when(col("matched") == flag, col("line_no")))
        for flag in (False, True)
    )
    # A document's lines are spread across all files, so partial aggregation before the shuffle would only add a sort.
    return (
        lines.repartition("doc_key")
        .groupBy("doc_key", "doc_id")
        .agg(array_except(*line_numbers).alias("kept"))
    )


def _rebuild_text(found: Column) -> Column:
    def build_fields(lines: Column) -> Column:
        line_numbers = sequence(lit(0), F.size(lines) - 1)
        non_blank = array_compact(
            transform(lines, lambda line, line_no: when(_has_word(line), line_no))
        )
        retained = coalesce(found["kept"], array().cast("array<int>"))

        def drop_lines(removed: Column) -> Column:
            text = array_join(
                transform(
                    array_except(line_numbers, removed), lambda line_no: lines[line_no]
                ),
                "\n",
            )
            return struct(
                (F.size(retained) + F.size(removed)).cast("long").alias("n_lines"),
                F.size(removed).cast("long").alias("n_removed"),
                removed.alias("removed_lines"),
                when(F.size(removed) > 0, text)
                .otherwise(col("text"))
                .alias("kept_text"),
            )

        return bind_once(array_except(non_blank, retained), drop_lines)

    return bind_once(split(coalesce("text", lit("")), "\n"), build_fields)


def remove_similar_lines(
    docs: DataFrame, percent: int = 80, counters: int = 1 << 20
) -> DataFrame:
    """Remove each line whose word set has a Jaccard similarity of at least `percent` with an earlier line.

    Lines are split on line feeds and ordered by `doc_id`, then by position. Comparisons use the original input,
    so the earlier line may itself be removed. Words are not normalised. Adds `n_lines` (non-blank lines),
    `n_removed`, `removed_lines` (zero-based) and `kept_text`.

    Word frequencies are estimated from the word sets of all distinct lines, using a sketch of `counters` bytes
    (a power of two) that every task holds in memory. Collisions overestimate frequencies, which affects
    performance but not the result.

    Blank lines are always retained, so empty and null texts are unchanged. Rows with the same `doc_id` and text
    count as one document and get the same result; other ties are broken by a hash of the text, and null ids
    sort last. Other columns pass through, and empty input produces empty output.
    """
    if not 0 < percent <= 100:
        raise ValueError("The threshold must lie between 1 and 100 percent")
    with configured(docs.sparkSession, _HASH_STAGE_CONF):
        signatures = _build_line_signatures(docs, percent, counters)
        family_pairs = _family_pairs(signatures, percent)
    matched = _verify_candidate_pairs(
        docs, signatures, materialise_and_free_shuffles(family_pairs), percent
    )

    flagged = signatures.select("*", "place.seniority").join(
        matched.selectExpr("node", "true AS matched"), "node", "left"
    )
    pairs = reduce(
        DataFrame.union,
        (
            materialise_and_free_shuffles(
                _candidate_pairs(flagged, percent, pass_index)
            )
            for pass_index in range(_NUM_PASSES)
        ),
    )
    matched = matched.union(
        _verify_candidate_pairs(docs, signatures, pairs.distinct(), percent)
    )
    return join_results(
        docs,
        materialise_and_free_shuffles(_retained_line_numbers(signatures, matched)),
        _rebuild_text,
    )
