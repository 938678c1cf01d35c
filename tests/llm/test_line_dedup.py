"""Test the filtered similarity join against a brute-force comparison of each line with all earlier lines."""

import math
import random

import pytest

from roadledger.llm import scratch
from roadledger.llm.line_dedup import _build_line_signatures, remove_similar_lines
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

COLUMNS = ("doc_id", "text", "n_lines", "n_removed", "removed_lines", "kept_text")


def brute_force_line_dedup(documents, threshold_percent):
    seen_word_sets, results = [], {}
    for doc_id, text in sorted(
        set(documents), key=lambda row: math.inf if row[0] is None else row[0]
    ):
        lines, removed, nonblank_count = (text or "").split("\n"), [], 0
        for line_index, line in enumerate(lines):
            if words := set(split_words(line)):
                if any(
                    100 * len(words & other) >= threshold_percent * len(words | other)
                    for other in seen_word_sets
                ):
                    removed.append(line_index)
                seen_word_sets.append(words)
                nonblank_count += 1
        kept_text = "\n".join(
            line for line_index, line in enumerate(lines) if line_index not in removed
        )
        results[doc_id, text] = (
            nonblank_count,
            len(removed),
            removed,
            None if text is None else kept_text,
        )
    return [(*document, *results[document]) for document in documents]


@pytest.mark.parametrize("percent, counters", [(80, 4_096), (55, 8)])
def test_removal_matches_brute_force(spark, without_broadcasts, percent, counters):
    rng = random.Random(percent)
    lines = [
        random_words(rng, length, 400)
        for length in (1, 2, 4, 5, 6, 9, 10, 15, 20, 40, 90, 250)
    ]
    for _ in range(900):
        source = rng.choice(lines)
        lines.append(
            apply_random_edits(rng, source, rng.randrange(2 + len(source) // 3))
        )
    rng.shuffle(lines)
    documents = [
        (doc_id, "\n".join(map(" ".join, lines[doc_id::150]))) for doc_id in range(150)
    ]
    documents += make_edge_case_documents(1_000)
    docs_df = with_conflicting_columns(
        make_documents_df(spark, documents), "kept_text", "n_lines"
    )
    result_df = remove_similar_lines(docs_df, percent, counters)
    assert_same_rows(
        check_and_collect(result_df, *COLUMNS),
        brute_force_line_dedup(documents, percent),
    )


def test_threshold_is_inclusive_and_removed_lines_still_match_later_lines(spark):
    docs_df = make_documents_df(
        spark, [(2, "a b c d e\n\nb c d e\nA B C D"), (1, "d c b a a\n \na b c")]
    )
    assert_same_rows(
        remove_similar_lines(docs_df, counters=64).select("doc_id", "kept_text"),
        [(1, "d c b a a\n \na b c"), (2, "\nA B C D")],
    )


def test_large_duplicate_cluster_avoids_pair_explosion_and_python_udfs(
    spark, monkeypatch
):
    steps = []
    original_materialize = scratch.materialize

    def materialize_spy(df):
        steps.append(
            (
                df._jdf.queryExecution().executedPlan().toString(),
                original_materialize(df),
            )
        )
        return steps[-1][1]

    monkeypatch.setattr(scratch, "materialize", materialize_spy)
    template = " ".join(f"t{i}" for i in range(30))
    result_df = remove_similar_lines(
        make_documents_df(spark, [(n, f"{template} visitor{n}") for n in range(2_000)]),
        counters=4_096,
    )
    assert [row.doc_id for row in result_df.filter("n_removed = 0").collect()] == [0]
    assert max(step_df.count() for _, step_df in steps) <= 3 * 2_000
    assert not any(
        operator in plan
        for plan, _ in steps
        for operator in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )
    # The frequency table must be read in place; projecting it as a column would copy it into every row.
    assert not any(" AS levels#" in plan for plan, _ in steps[1:])


def test_prefixes_contain_rarest_words(spark):
    common_text = " ".join(f"t{i}" for i in range(16))
    docs_df = make_documents_df(
        spark, [(n, f"{common_text} a{n} b{n} c{n} d{n} e{n}") for n in range(40)]
    )
    tokens = [
        token
        for line in _build_line_signatures(docs_df, 80, 1 << 16).collect()
        for token in line.prefix
    ]
    assert len(tokens) == len(set(tokens)) == 5 * 40


def test_words_are_counted_and_sorted_in_single_scan(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def read_document(doc_id):
        rows_read.add(1)
        return doc_id, f"one shared line\nline number {doc_id}"

    docs_df = (
        spark.sparkContext.range(40, numSlices=2)
        .map(read_document)
        .toDF("doc_id long, text string")
    )
    assert _build_line_signatures(docs_df, 80, 64).count() == 41
    assert rows_read.value == 40


def test_frequency_table_is_not_copied_into_each_row(spark, monkeypatch):
    monkeypatch.setattr(scratch, "materialize", lambda df: df)
    plan = (
        _build_line_signatures(make_documents_df(spark, [(1, "a b")]), 80, 64)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "Subquery" in plan and " AS levels#" not in plan


def test_detects_nonblank_lines_regardless_of_leading_character(spark):
    # The control characters are synthetic test data.
    text = "\n".join(
        [" indented", "\ttabbed", "\x01", "\x1f", "!", "é", " \t\v\f\r", ""]
    )
    result_df = remove_similar_lines(
        make_documents_df(spark, [(1, text), (2, text)]), counters=64
    )
    assert_same_rows(
        result_df.select("doc_id", "n_lines", "kept_text"),
        [(1, 6, text), (2, 6, " \t\v\f\r\n")],
    )


def test_splits_words_on_ascii_whitespace(spark):
    docs_df = make_documents_df(
        spark, [(n, f"é{space}b") for n, space in enumerate(" \t\v\f\r\xa0")]
    )
    removed_df = remove_similar_lines(docs_df, counters=64).filter("n_removed = 1")
    assert_same_rows(removed_df.select("doc_id"), [(1,), (2,), (3,), (4,)])


def test_preserves_session_config(spark, configure):
    configure("spark.sql.parquet.compression.codec", "gzip")
    original_conf = spark.conf.getAll
    remove_similar_lines(make_documents_df(spark, [(1, "a b")]), counters=8)
    assert spark.conf.getAll == original_conf


def test_empty_input_returns_empty_result(spark):
    assert (
        remove_similar_lines(make_documents_df(spark, []), counters=8)
        .select(*COLUMNS)
        .collect()
        == []
    )
