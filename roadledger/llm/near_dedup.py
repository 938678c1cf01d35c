"""Near-duplicate document detection using MinHash LSH with tensored banding.

Each document gets two small collections of half keys, and each pair in their Cartesian product is the key for
one hash table (Christiani, "Fast locality-sensitive hashing frameworks", 2019). This yields m * m tables from the
minhashes of only m ordinary bands. Documents that share a key are candidates, verified on their full shingle sets.

Buckets are neither capped nor expanded into all pairs. Identical sets are deduplicated into one node. Bucket
members are first compared with the bucket's leader (its most representative member), which merges large clusters.
The remaining cross-group pairs are pruned with exact bounds before verification.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    size,
    struct,
    to_json,
    when,
    xxhash64,
)

from roadledger.llm.batches import (
    Columns,
    to_list_array,
    make_batch_udf,
    lengths_to_offsets,
    run_start_mask,
)
from roadledger.llm.documents import (
    document_key,
    join_results,
    doc_id_sort_key,
    lookup_texts,
)
from roadledger.llm.jaccard import (
    overlap_upper_bound,
    meets_jaccard_threshold,
    verified,
)
from roadledger.llm.scratch import (
    skew_join,
    eager_shuffle_cleanup,
    materialise_and_free_shuffles,
)
from roadledger.llm.words import rolling_hashes, mix_hashes, split_words
from roadledger.operators.graph import connected_components

_PARITY_WORDS = 16


@dataclass(frozen=True)
class TensoredMinHash:
    """MinHash over shingles of `shingle_words` words, with two collections of `half_keys` keys of `minhashes_per_half` each.

    The defaults give 256 tables from 96 minhashes, with a false negative rate of 1 in 48,000 at similarity 0.8.
    """

    shingle_words: int = 5
    half_keys: int = 16
    minhashes_per_half: int = 3

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with the given Jaccard similarity share an LSH bucket."""
        return (1 - (1 - similarity**self.minhashes_per_half) ** self.half_keys) ** 2

    def _shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes as a flat array with per-text offsets."""
        words = split_words(pc.ascii_lower(texts))
        doc_indices = words.owners
        widths = np.minimum(words.lengths, self.shingle_words)[doc_indices]
        starts = words.window_starts(widths)
        hashes = mix_hashes(rolling_hashes(words.hashes(), starts, widths[starts]))
        offsets = np.searchsorted(starts, words.offsets)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_run_start = run_start_mask(hashes, doc_indices[starts])
        return hashes[is_run_start], lengths_to_offsets(is_run_start)[offsets]

    def sketch(self, texts: pa.Array) -> Columns:
        """Compute each shingle set's size, fingerprint and half keys (the first collection, then the second)."""
        shingles, offsets = self._shingles(texts)
        sizes = np.diff(offsets)
        set_starts = offsets[:-1][sizes > 0]
        seeds = np.arange(
            1, 2 * self.half_keys * self.minhashes_per_half + 1, dtype=np.uint64
        )
        half_keys = np.zeros((2 * self.half_keys, len(set_starts)), np.uint64)
        permuted = np.empty_like(shingles)
        for half_key, multipliers in zip(
            half_keys, (mix_hashes(seeds) | np.uint64(1)).reshape(len(half_keys), -1)
        ):
            for multiplier in multipliers:
                half_key[:] = mix_hashes(half_key) + np.minimum.reduceat(
                    np.multiply(shingles, multiplier, out=permuted), set_starts
                )
        return {
            "n_shingles": sizes,
            "fingerprint": [
                xxhash.xxh3_128_digest(shingles[start:end])
                for start, end in pairwise(offsets.tolist())
            ],
            "halves": to_list_array(
                half_keys.T.ravel().view(np.int64),
                lengths_to_offsets((sizes > 0) * len(half_keys)),
            ),
        }

    def full_sets(self, texts: pa.Array) -> Columns:
        """Compute each text's full shingle set and the parity bitmaps used by `overlap_upper_bound`."""
        shingles, offsets = self._shingles(texts)
        shingles = shingles.view(np.int64)
        doc_indices = np.repeat(np.arange(len(texts)), np.diff(offsets))
        parities = np.zeros(len(texts) * _PARITY_WORDS, np.int64)
        np.bitwise_xor.at(
            parities,
            doc_indices * _PARITY_WORDS + (shingles >> 6) % _PARITY_WORDS,
            1 << (shingles & 63),
        )
        doc_parities = to_list_array(
            parities, np.arange(len(texts) + 1) * _PARITY_WORDS
        )
        return {"elements": to_list_array(shingles, offsets), "parities": doc_parities}


def _build_lsh_buckets(nodes: DataFrame, num_half_keys: int) -> DataFrame:
    """Return the `node`s of each non-singleton `bucket`, with its most representative node (`leader`) and that node's `rank`."""
    half_keys = nodes.select("node", posexplode("halves").alias("place", "half"))
    # A half key unique to one node cannot produce a shared bucket, so most nodes are dropped before building bucket keys.
    shared_keys = skew_join(
        half_keys, half_keys.groupBy("half").count().filter("count > 1"), "half"
    )
    in_first_collection = col("place") < num_half_keys
    key_collections = shared_keys.groupBy("node").agg(
        collect_list(when(in_first_collection, col("half"))).alias("firsts"),
        collect_list(when(~in_first_collection, col("half"))).alias("seconds"),
        (F.sum("count") + pmod(xxhash64("node"), 2**20) / 2**20).alias("rank"),
    )
    key_pairs = (
        materialise_and_free_shuffles(key_collections)
        .withColumn("first", explode("firsts"))
        .withColumn("second", explode("seconds"))
    )
    members = key_pairs.select(
        xxhash64("first", "second").alias("bucket"), "node", "rank"
    )
    leaders = members.groupBy("bucket").agg(
        max_by("node", "rank").alias("leader"),
        F.max("rank").alias("rank"),
        count("*").alias("members"),
    )
    return materialise_and_free_shuffles(
        skew_join(
            members.drop("rank"),
            leaders.filter("members > 1").drop("members"),
            "bucket",
        )
    )


def _merge_groups(groups: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the groups connected by `edges` (`a`, `b`) and return each `node` with its updated `group`."""
    for endpoint in "ab":
        edges = (
            edges.join(groups.toDF(endpoint, "group"), endpoint)
            .drop(endpoint)
            .withColumnRenamed("group", endpoint)
        )
    edges = materialise_and_free_shuffles(
        edges.filter("a != b").select("a", "b").distinct()
    )
    if edges.isEmpty():
        return groups
    vertices = edges.select(
        explode(array("a", "b")).alias("node"), lit(1).alias("weight")
    ).distinct()
    with eager_shuffle_cleanup(groups.sparkSession):
        components = connected_components(vertices, edges).select(
            col("node").alias("group"), "component"
        )
    merged = skew_join(groups, components, "group", "left")
    return materialise_and_free_shuffles(
        merged.select("node", coalesce("component", "group").alias("group"))
    )


def _leader_groups(
    buckets: DataFrame, shingle_sets: DataFrame, percent: int
) -> DataFrame:
    """Build the initial groups from verified matches between bucket members and their leaders."""
    leader_pairs = (
        buckets.filter("node != leader")
        .selectExpr("node AS a", "leader AS b", "rank")
        .distinct()
    )
    edges = materialise_and_free_shuffles(
        verified(leader_pairs, shingle_sets, percent).select(*leader_pairs.columns)
    )
    best_leaders = edges.groupBy(col("a").alias("node")).agg(
        max_by("b", "rank").alias("leader")
    )
    groups = shingle_sets.join(best_leaders, "node", "left").select(
        "node", coalesce("leader", "node").alias("group")
    )
    return _merge_groups(materialise_and_free_shuffles(groups), edges)


def _cross_group_candidate_pairs(
    buckets: DataFrame, shingle_sets: DataFrame, groups: DataFrame, percent: int
) -> DataFrame:
    """Return all pairs (`a`, `b`) that share a bucket, belong to different groups and could meet the threshold."""
    members = buckets.select("bucket", "node").join(groups, "node")
    group_counts = members.groupBy("bucket", "group").count().groupBy("bucket")
    multi_group_buckets = group_counts.agg(
        max_by("group", "count").alias("largest"), count("*").alias("groups")
    ).filter("groups > 1")
    members = materialise_and_free_shuffles(
        skew_join(members, multi_group_buckets.drop("groups"), "bucket")
    )

    # Only shingles in multiple groups count towards cross-group overlap. This prunes texts that just quote the same passage.
    candidate_sets = shingle_sets.join(
        members.select("node", "group").distinct(), "node"
    )
    shingles = candidate_sets.select(
        "node", "group", explode("elements").alias("shingle")
    )
    shared_shingles = (
        shingles.groupBy("shingle")
        .agg((F.min("group") != F.max("group")).alias("foreign"))
        .filter("foreign")
    )
    shared_counts = (
        skew_join(shingles, shared_shingles, "shingle")
        .groupBy("node")
        .agg(count("*").alias("foreign"))
    )
    node_stats = shingle_sets.select(
        "node", size("elements").cast("long").alias("size"), "parities"
    ).join(shared_counts, "node")
    members = skew_join(
        members,
        node_stats.filter(100 * col("foreign") >= percent * col("size")),
        "node",
    )

    def build_join_side(df: DataFrame, alias: str) -> DataFrame:
        return df.select(
            "bucket",
            struct("node", "group", "largest", "size", "foreign", "parities").alias(
                alias
            ),
        )

    a, b = col("a"), col("b")
    parities = [(a["parities"][i], b["parities"][i]) for i in range(_PARITY_WORDS)]
    return (
        build_join_side(members.filter("group != largest"), "a")
        .join(build_join_side(members, "b"), "bucket")
        .filter((b["group"] == b["largest"]) | (a["group"] < b["group"]))
        .filter(
            meets_jaccard_threshold(
                least(a["foreign"], b["foreign"]), a["size"], b["size"], percent
            )
        )
        .filter(
            meets_jaccard_threshold(
                overlap_upper_bound(a["size"], b["size"], parities),
                a["size"],
                b["size"],
                percent,
            )
        )
        .select(a["node"].alias("a"), b["node"].alias("b"))
        .distinct()
    )


def _find_canonical_documents(
    docs: DataFrame, scheme: TensoredMinHash, percent: int
) -> DataFrame:
    """Return each distinct document with its `n_shingles` and the id and key of its group's canonical document (`least`)."""
    sketch_udf = make_batch_udf(
        scheme.sketch, "n_shingles long, fingerprint binary, halves array<long>"
    )
    keyed = docs.select(
        "doc_id", document_key().alias("doc_key"), sketch_udf("text").alias("sketch")
    )
    sketches = materialise_and_free_shuffles(
        keyed.select("doc_id", "doc_key", "sketch.*")
    )
    first_doc = F.min(
        struct(doc_id_sort_key().alias("seniority"), "doc_id", "doc_key", "halves")
    ).alias("first")
    nodes = sketches.filter("n_shingles > 0").groupBy("fingerprint").agg(first_doc)
    nodes = materialise_and_free_shuffles(
        nodes.select(
            monotonically_increasing_id().alias("node"), "fingerprint", "first.*"
        )
    )

    buckets = _build_lsh_buckets(nodes, scheme.half_keys)
    candidates = nodes.select("node", "doc_id", "doc_key").join(
        buckets.select("node").distinct(), "node"
    )
    shingle_set_udf = make_batch_udf(
        scheme.full_sets, "elements array<long>, parities array<long>"
    )
    shingle_sets = materialise_and_free_shuffles(
        lookup_texts(docs, candidates)
        .select("node", shingle_set_udf("text").alias("set"))
        .select("node", "set.*")
    )

    groups = _leader_groups(buckets, shingle_sets, percent)
    groups = _merge_groups(
        groups,
        verified(
            materialise_and_free_shuffles(
                _cross_group_candidate_pairs(buckets, shingle_sets, groups, percent)
            ),
            shingle_sets,
            percent,
        ),
    )

    grouped = nodes.join(groups, "node", "left").withColumn(
        "group", coalesce("group", "node")
    )
    sort_key = struct(doc_id_sort_key().alias("seniority"), "doc_id", "doc_key")
    components = skew_join(
        grouped, grouped.groupBy("group").agg(F.min(sort_key).alias("least")), "group"
    )
    results = skew_join(
        sketches, components.select("fingerprint", "least"), "fingerprint", "left"
    )
    canonical_doc = coalesce("least", sort_key)
    return materialise_and_free_shuffles(
        results.select(
            "doc_id", "doc_key", "n_shingles", canonical_doc.alias("least")
        ).distinct()
    )


def find_near_duplicates(
    docs: DataFrame, scheme: TensoredMinHash = TensoredMinHash(), percent: int = 80
) -> DataFrame:
    """Group documents into connected components, linking pairs with a Jaccard similarity of at least `percent`.

    Documents are compared on their distinct ASCII-lowercased shingles; a text shorter than the shingle size forms
    a single shingle. Adds `n_shingles`, `component_id` (the group's minimum `doc_id`) and `kept` (whether
    `doc_id` equals `component_id`).

    A null or empty text has no shingles and matches nothing. All rows that share the minimum id are kept,
    and null ids sort last. Other columns pass through, and empty input produces empty output.
    """

    def build_fields(result: Column) -> Column:
        component_id = result["least"]["doc_id"]
        is_canonical = component_id.eqNullSafe(col("doc_id"))
        return struct(
            result["n_shingles"].alias("n_shingles"),
            component_id.alias("component_id"),
            is_canonical.alias("kept"),
        )

    return join_results(
        docs, _find_canonical_documents(docs, scheme, percent), build_fields
    )


def drop_near_duplicates(
    docs: DataFrame, scheme: TensoredMinHash = TensoredMinHash(), percent: int = 80
) -> DataFrame:
    """Deduplicate documents, keeping exactly one unmodified row per `find_near_duplicates` group.

    The row with the minimum `doc_id` is kept. Ties are broken by a hash of the text, then by the values of the
    remaining columns.
    """
    canonical_docs = _find_canonical_documents(docs, scheme, percent).filter(
        "doc_key = least.doc_key AND doc_id <=> least.doc_id"
    )
    join_keys = {"doc_key": document_key(), "seniority": doc_id_sort_key()}
    keyed_rows = docs.select(
        struct("*").alias("row"),
        *(expr.alias(name) for name, expr in join_keys.items())
    )
    canonical_rows = keyed_rows.join(
        canonical_docs.select("doc_key", "least.seniority"), list(join_keys)
    )
    tie_breaker = to_json(col("row").dropFields("text"))
    return (
        canonical_rows.groupBy(*join_keys)
        .agg(min_by("row", tie_breaker).alias("row"))
        .select("row.*")
    )
