"""Test automaton-based contamination detection against a brute-force sliding-window search."""

import random
import re
from collections import defaultdict
from itertools import groupby

import pytest

from roadledger.llm.decontamination import MAX_WINDOW_BYTES, find_contamination
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    check_and_collect,
    apply_random_edits,
    make_documents_df,
    lower_ascii,
    make_edge_case_documents,
    random_words,
    with_conflicting_columns,
)

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
COLUMNS = ("doc_id", "n_words", "n_hit", "spans", "item_ids", "contaminated")


def make_items_df(spark, items):
    return with_conflicting_columns(
        spark.createDataFrame(items, "item_id long, text string"), "window", "item_ids"
    )


def brute_force_decontamination(documents, items):
    item_ids_by_window = defaultdict(set)
    for item_id, text in items:
        if words := WORD.findall(lower_ascii(text)):
            for start in range(max(len(words) - 12, 1)):
                item_ids_by_window[tuple(words[start : start + 13])].add(item_id)
    for doc_id, text in documents:
        word_matches = list(WORD.finditer(lower_ascii(text)))
        words, hits, matched_ids = [match[0] for match in word_matches], set(), set()
        for width in set(map(len, item_ids_by_window)):
            for start in range(len(words) - width + 1):
                if item_ids := item_ids_by_window.get(
                    tuple(words[start : start + width])
                ):
                    hits.update(range(start, start + width))
                    matched_ids |= item_ids
        runs = [
            list(run)
            for is_hit, run in groupby(range(len(words)), hits.__contains__)
            if is_hit
        ]
        spans = [
            (
                word_matches[run[0]].start(),
                word_matches[run[-1]].end(),
                run[0],
                len(run),
            )
            for run in runs
        ]
        yield doc_id, len(words), len(hits), spans, sorted(
            map(str, matched_ids - {None})
        ), 0 < len(words) <= 20 * len(hits)


@pytest.mark.parametrize("max_window_bytes", [MAX_WINDOW_BYTES, 2_500])
def test_hits_match_brute_force_with_single_or_multiple_automata(
    spark, small_batches, max_window_bytes
):
    rng = random.Random(8)
    passages = [random_words(rng, length) for length in (4, 12, 13, 14, 40, 60)]
    items = [(item_id, " ".join(words)) for item_id, words in enumerate(passages, 7)]
    items += [
        (100, " ".join(passages[4][5:25])),
        (100, "Ünï code, tab"),
        (None, "no ID"),
        (2, None),
        (3, "?!"),
    ]
    items.append((4, "echo echo"))
    documents = make_edge_case_documents(1_000)
    for doc_id in range(80):
        words = (
            random_words(rng, rng.randrange(300))
            + apply_random_edits(rng, rng.choice(passages), rng.randrange(3))
            + ["é𝔘"]
        )
        documents.append(
            (
                doc_id,
                "ñ " + rng.choice([" ", ", ", "_\n"]).join(words).replace("w1", "W1"),
            )
        )
    docs_df = with_conflicting_columns(
        make_documents_df(spark, documents), "spans", "n_hit", "n_words"
    )
    result_df = find_contamination(
        docs_df, make_items_df(spark, items), max_window_bytes=max_window_bytes
    )
    assert_same_rows(
        check_and_collect(result_df, *COLUMNS),
        brute_force_decontamination(documents, items),
    )


def test_matches_whole_words_only_and_flags_five_percent_overlap(spark):
    docs_df = make_documents_df(
        spark,
        [(1, "concatenate cats"), (2, "x " * 19 + "Cat!"), (3, "x " * 20 + "cat")],
    )
    result_df = find_contamination(docs_df, make_items_df(spark, [(1, "cat")]))
    assert_same_rows(
        result_df.select("doc_id", "n_hit", "contaminated"),
        [(1, 0, False), (2, 1, True), (3, 1, False)],
    )


def test_handles_empty_benchmark_or_corpus(spark):
    no_items_result_df = find_contamination(
        make_documents_df(spark, [(1, "a b")]), make_items_df(spark, [])
    )
    assert_same_rows(no_items_result_df.select(*COLUMNS), [(1, 2, 0, [], [], False)])
    assert (
        find_contamination(
            make_documents_df(spark, []), make_items_df(spark, [(1, "cat")])
        ).collect()
        == []
    )
