"""Test quality signals against a pure Python reference, and the label model against votes of known accuracy."""

import random
from collections import Counter

import pytest

from roadledger.llm.quality import (
    RULES,
    LabellingRule,
    fit_label_model,
    score_quality,
    measure_signals,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    check_and_collect,
    make_documents_df,
    make_edge_case_documents,
    random_words,
    with_conflicting_columns,
    split_words,
)

SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)


def brute_force_quality_signals(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    signals = (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    return doc_id, *signals, len(words) < 50 or 2 * len(repeated_positions) > len(words)


def test_signals_and_base_filter_match_brute_force(spark, small_batches):
    rng = random.Random(4)
    lines = [" ".join(random_words(rng, rng.randrange(30), 40)) for _ in range(12)] + [
        "",
        " ",
        "#a* <b> |",
        "x\r",
        "x",
    ]
    documents = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randrange(12))))
        for doc_id in range(150)
    ]
    documents += make_edge_case_documents(1_000)
    signals_df = measure_signals(
        with_conflicting_columns(
            make_documents_df(spark, documents), "n_words", "kept", "quality"
        )
    )
    actual = check_and_collect(
        score_quality(signals_df, fit_label_model(signals_df)),
        "doc_id",
        *SIGNALS,
        "base_failed",
        "kept",
    )
    assert_same_rows(
        [row[:-1] for row in actual],
        [brute_force_quality_signals(*document) for document in documents],
    )
    assert not any(failed and kept for *_, failed, kept in actual)


def test_label_model_recovers_accuracies_without_labels_and_beats_all_must_pass_baseline(
    spark,
):
    rng = random.Random(6)
    accuracies = {"r0": 0.95, "r1": 0.9, "r2": 0.85, "r3": 0.7, "r4": 0.55}
    rows = []
    for _ in range(6_000):
        label = rng.choices([-1, 1], [3, 7])[0]
        votes = [
            rng.choices([label, -label, 0], [accuracy, 1 - accuracy, 0.25])[0]
            for accuracy in accuracies.values()
        ]
        rows.append((label == 1, 100, 0, *votes))
    signals_df = spark.createDataFrame(
        rows, ["truth", "n_words", "n_repeat_words", *accuracies]
    )
    model = fit_label_model(
        signals_df,
        [
            LabellingRule(name, bad=f"{name} < 0", good=f"{name} > 0")
            for name in accuracies
        ],
    )
    assert model.accuracies == pytest.approx(accuracies, abs=0.03)

    correct_count = score_quality(signals_df, model).filter("kept = truth").count()
    baseline_correct_count = sum((min(row[3:]) >= 0) == row[0] for row in rows)
    assert correct_count > 0.93 * len(rows) > 1.3 * baseline_correct_count


def test_empty_input_returns_prior_and_empty_result(spark):
    signals_df = measure_signals(make_documents_df(spark, []))
    model = fit_label_model(signals_df)
    assert model.accuracies == pytest.approx({rule.name: 0.8 for rule in RULES})
    assert score_quality(signals_df, model).collect() == []
