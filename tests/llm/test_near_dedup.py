"""Test tensored MinHash against brute-force pairwise Jaccard similarity of shingle sets."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import explode, lit

from roadledger.llm import near_dedup
from roadledger.llm.near_dedup import (
    TensoredMinHash,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    check_and_collect,
    apply_random_edits,
    make_documents_df,
    lower_ascii,
    make_edge_case_documents,
    random_words,
    with_conflicting_columns,
    split_words,
)


def brute_force_near_dedup(documents, width):
    def get_shingles(text):
        words = split_words(lower_ascii(text))
        return {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, 1))
        } - {()}

    shingle_sets = [get_shingles(text) for _, text in documents]
    components = [{i} for i in range(len(documents))]
    for a, b in combinations(range(len(shingle_sets)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= 80 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            for i in (merged := components[a] | components[b]):
                components[i] = merged
    for (doc_id, text), shingles, component in zip(documents, shingle_sets, components):
        min_doc_id = min({documents[i][0] for i in component} - {None}, default=None)
        yield doc_id, text, len(shingles), min_doc_id, doc_id == min_doc_id


def test_components_match_brute_force(spark, without_broadcasts, small_batches):
    rng = random.Random(10)
    texts = [random_words(rng, length) for length in (2, 4, 12, 30, 60, 100, 150, 400)]
    for _ in range(400):
        source = rng.choice(texts)
        texts.append(
            apply_random_edits(rng, source, rng.randrange(2 + len(source) // 20))
        )
    rng.shuffle(texts)
    documents = [*enumerate(map(" ".join, texts)), *make_edge_case_documents(1_000)]
    documents += [
        (500, "a b c d e f g"),
        (501, "A b c d e f g h"),
        (502, "a b c d e f"),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, documents), "kept", "n_shingles", "least"
    )
    result_df = find_near_duplicates(docs_df, TensoredMinHash(shingle_words=4))
    rows = check_and_collect(
        result_df, "doc_id", "text", "n_shingles", "component_id", "kept"
    )
    assert_same_rows(rows, brute_force_near_dedup(documents, 4))


def test_duplicate_clusters_and_shared_passages_avoid_pair_explosion(
    spark, monkeypatch
):
    pair_counts = []
    original_verified = near_dedup.verified

    def verified_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verified(pairs_df, *args)

    monkeypatch.setattr(near_dedup, "verified", verified_spy)
    rng = random.Random(11)
    original = random_words(rng, 200)
    passage = random_words(rng, 60)
    near_duplicates = [original + [f"copy{i}"] for i in range(600)]
    partial_overlaps = [
        passage + [f"own{i}-{position}" for position in range(30)] for i in range(600)
    ]
    result_df = find_near_duplicates(
        make_documents_df(
            spark, enumerate(map(" ".join, near_duplicates + partial_overlaps))
        )
    )
    assert sorted(row.doc_id for row in result_df.filter("kept").collect()) == [
        0,
        *range(600, 1_200),
    ]
    assert sum(pair_counts) < 10 * 1_200


def test_keeps_exactly_one_row_per_component(spark):
    docs_df = make_documents_df(
        spark,
        [
            (3, "a b"),
            (2, "A B"),
            (2, "a  b"),
            (None, "a b"),
            (5, ""),
            (6, ""),
            (7, None),
        ],
    )
    duplicated_df = docs_df.withColumn("source", explode(lit(["second", "first"])))
    result_df = drop_near_duplicates(duplicated_df)
    assert result_df.columns == duplicated_df.columns
    assert_same_rows(
        result_df.drop("text"), [(doc_id, "first") for doc_id in (2, 5, 6, 7)]
    )


@pytest.mark.parametrize("common, own", [(80, 10), (30, 35)])
def test_candidate_rate_matches_theoretical_recall(common, own):
    minhash = TensoredMinHash(shingle_words=1)
    num_pairs = 2_000
    texts = [
        " ".join(
            [
                *(f"{pair}-{word}" for word in range(common)),
                *(f"{pair}{side}{word}" for word in range(own)),
            ]
        )
        for pair in range(num_pairs)
        for side in "ab"
    ]
    half_keys = np.array(minhash.sketch(pa.array(texts))["halves"].to_pylist()).reshape(
        num_pairs, 2, 2, minhash.half_keys
    )
    is_candidate = (half_keys[:, 0] == half_keys[:, 1]).any(axis=2).all(axis=1)
    recall = minhash.recall(common / 100)
    assert is_candidate.mean() == pytest.approx(
        recall, abs=0.001 + 4 * (recall * (1 - recall) / num_pairs) ** 0.5
    )


def test_empty_input_returns_empty_result(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).collect() == []
