"""Test substring deduplication against a brute-force search over unhashed word sequences."""

import math
import random
from itertools import groupby

import numpy as np
import pytest

from roadledger.llm.substring_dedup import remove_repeated_passages
from roadledger.llm.words import HASH_BASE, rolling_hashes
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    check_and_collect,
    apply_random_edits,
    make_documents_df,
    make_edge_case_documents,
    random_words,
    with_conflicting_columns,
    split_words,
)

COLUMNS = ("doc_id", "text", "n_words", "n_removed", "removed", "kept_text")


def brute_force_substring_dedup(documents, width):
    def enumerate_windows(words):
        return enumerate(
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        )

    def get_sort_key(doc_id):
        return math.inf if doc_id is None else doc_id

    min_id_by_window = {}
    for doc_id, text in documents:
        for _, window in enumerate_windows(split_words(text)):
            min_id_by_window[window] = min(
                min_id_by_window.get(window, math.inf), get_sort_key(doc_id)
            )
    for doc_id, text in documents:
        words = split_words(text)
        starts = [
            start
            for start, window in enumerate_windows(words)
            if min_id_by_window[window] < get_sort_key(doc_id)
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(width)
        }
        runs = [
            list(run)
            for is_removed, run in groupby(
                range(len(words)), removed_positions.__contains__
            )
            if is_removed
        ]
        kept_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        yield doc_id, text, len(words), len(removed_positions), [
            (run[0], run[-1] + 1) for run in runs
        ], kept_text


@pytest.mark.parametrize("width", [3, 50])
def test_removal_matches_brute_force(spark, small_batches, width):
    rng = random.Random(width)
    passages = [random_words(rng, length) for length in (49, 50, 51, 130)]
    documents = make_edge_case_documents(1_000)
    for doc_id in rng.sample(range(-40, 40), 80):
        parts = [
            random_words(rng, rng.randrange(9))
            + apply_random_edits(rng, rng.choice(passages), rng.randrange(2))
            for _ in range(2)
        ]
        documents.append(
            (doc_id, rng.choice([" ", "\n", " \t"]).join(parts[0] + parts[1]))
        )
    result_df = remove_repeated_passages(
        with_conflicting_columns(
            make_documents_df(spark, documents), "n_words", "removed"
        ),
        width,
    )
    assert_same_rows(
        check_and_collect(result_df, *COLUMNS),
        brute_force_substring_dedup(documents, width),
    )


def test_removes_nothing_when_documents_are_shorter_than_window(spark):
    result_df = remove_repeated_passages(
        make_documents_df(spark, [(1, "a  b"), (2, "a b"), (3, None)])
    )
    assert_same_rows(
        result_df.select("doc_id", "n_removed", "kept_text"),
        [(1, 0, "a b"), (2, 0, "a b"), (3, 0, "")],
    )


def test_columns_of_any_type_pass_through(spark, configure):
    configure("spark.sql.session.timeZone", "Asia/Kathmandu")
    literals = [
        "timestamp'2024-05-06 07:08:09'",
        "map('k', array(1, null))",
        "named_struct('day', date'2024-05-06')",
    ]
    literals += ["1.50", "x'00ff'", "null"]
    docs_df = make_documents_df(spark, [(1, "a"), (2, "a")]).selectExpr(
        "*", *(f"{literal} AS c{n}" for n, literal in enumerate(literals))
    )
    assert_same_rows(
        remove_repeated_passages(docs_df, 1).select(*docs_df.columns), docs_df
    )


def test_empty_input_returns_empty_result(spark):
    assert (
        remove_repeated_passages(make_documents_df(spark, []))
        .select(*COLUMNS)
        .collect()
        == []
    )


def test_texts_are_not_shuffled(spark):
    plan = (
        remove_repeated_passages(make_documents_df(spark, [(1, "a b")]), 1)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("Exchange") == 1 and "Bucketed: true" in plan


def test_rolling_hashes_match_polynomial_hash_of_each_window():
    hashes = np.random.default_rng(1).integers(0, 2**64, 40, dtype=np.uint64)
    expected = [
        sum(int(hashes[start + i]) * HASH_BASE**i for i in range(7)) % 2**64
        for start in range(34)
    ]
    assert rolling_hashes(hashes, np.arange(34), 7).tolist() == expected
