"""Test deleted interpolation against a dictionary-based reference that processes each token individually."""

import math
import random
from collections import Counter, defaultdict
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from roadledger.llm import blocks, lm_scoring
from roadledger.llm.lm_scoring import score_documents
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    check_and_collect,
    make_documents_df,
    lower_ascii,
    make_edge_case_documents,
    with_conflicting_columns,
    split_words,
)

START, END = object(), object()


def generate_markov_words(rng: random.Random, length: int) -> list[str]:
    """Generate words from a mostly deterministic second-order Markov chain."""
    states = [0, 0]
    for _ in range(length):
        states.append(
            (states[-1] * 3 + states[-2] + 1) % 17
            if rng.random() < 0.8
            else rng.randrange(17)
        )
    return [f"S{state}" for state in states[2:]]


def ngrams_per_token(text, order):
    """Return the n-grams ending at each token, for n from 1 to `order`."""
    tokens = [START] * order + split_words(lower_ascii(text)) + [END]
    return [
        [tuple(tokens[end - n : end]) for n in range(1, order + 1)]
        for end in range(order + 1, len(tokens) + 1)
    ]


def count_ngrams(texts, order):
    ngrams = [
        ngram
        for text in texts
        for token_ngrams in ngrams_per_token(text, order)
        for ngram in token_ngrams
    ]
    return Counter(ngrams), Counter(ngram[:-1] for ngram in ngrams)


def brute_force_lm_scores(documents, training_texts, order):
    counts, context_counts = count_ngrams(training_texts, order)
    total_tokens = context_counts[()]
    vocab_size = sum(len(ngram) == 1 for ngram in counts)

    def estimate_probs(ngrams, excluded_counts, excluded_context_counts):
        bucket, probs = (0, 0), [1 / (vocab_size + 1)]
        for ngram in ngrams:
            if (
                context_count := context_counts[ngram[:-1]]
                - excluded_context_counts[ngram[:-1]]
            ):
                bucket = (len(ngram), context_count.bit_length())
                probs.append((counts[ngram] - excluded_counts[ngram]) / context_count)
        return bucket, probs

    leave_one_out_probs = defaultdict(list)
    for text in training_texts:
        doc_counts = count_ngrams([text], order)
        for bucket, probs in (
            estimate_probs(ngrams, *doc_counts)
            for ngrams in ngrams_per_token(text, order)
        ):
            leave_one_out_probs[bucket].append(probs)
    weights = {}
    for bucket, probs in leave_one_out_probs.items():
        probs, weights[bucket] = np.array(probs), np.full(
            bucket[0] + 1, 1 / (bucket[0] + 1)
        )
        for _ in range(500):
            joint = probs * weights[bucket]
            expected_counts = (joint / joint.sum(axis=1, keepdims=True)).sum(axis=0) + 1
            weights[bucket] = expected_counts / expected_counts.sum()

    for doc_id, text in documents:
        unigram_counts = [counts[ngrams[0]] for ngrams in ngrams_per_token(text, order)]
        base_score = sum(
            math.log10((count + 0.1) / (total_tokens + 0.1 * (vocab_size + 1)))
            for count in unigram_counts
        )
        mixtures = (
            estimate_probs(ngrams, Counter(), Counter())
            for ngrams in ngrams_per_token(text, order)
        )
        score = sum(
            math.log10(np.average(probs, weights=weights.get(bucket)))
            for bucket, probs in mixtures
        )
        yield doc_id, text, len(unigram_counts), sum(
            map(bool, unigram_counts)
        ), total_tokens, base_score, score


@pytest.mark.parametrize("order", [1, 3])
def test_scores_match_brute_force(spark, small_batches, order):
    rng = random.Random(order)
    documents = [
        (doc_id, " ".join(generate_markov_words(rng, rng.randrange(80))))
        for doc_id in range(120)
    ]
    documents += [
        (121, "</s> <s> </s>"),
        *make_edge_case_documents(1_000, long_words=8_000),
    ]
    training_texts = [
        text for doc_id, text in documents if doc_id is not None and doc_id % 4
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, documents), "score", "n_tokens"
    )
    scored_df = score_documents(docs_df, col("doc_id") % 4 != 0, order)

    actual = check_and_collect(
        scored_df,
        "doc_id",
        "text",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )
    expected = list(brute_force_lm_scores(documents, training_texts, order))
    assert_same_rows([row[:-1] for row in actual], [row[:-1] for row in expected])
    # Scores are approximate because the job fits its weights on tokens grouped by similar probability estimates.
    assert {row[:2]: row[-1] for row in actual} == pytest.approx(
        {row[:2]: row[-1] for row in expected}, rel=0.03
    )


@pytest.mark.parametrize("order", [1, 2, 3])
def test_leave_one_out_counts_are_exact_and_use_single_sort(monkeypatch, order):
    texts = [text for _, text in make_edge_case_documents(1, long_words=300)]
    training_mask = [i % 4 != 3 for i in range(len(texts))]
    counts, _ = count_ngrams(
        [text for text, is_training in zip(texts, training_mask) if is_training], order
    )
    expected = []
    for text, is_training in zip(texts, training_mask):
        doc_counts, _ = count_ngrams([text] * is_training, order)
        expected += [
            counts[token_ngrams[-1]] - doc_counts[token_ngrams[-1]]
            for token_ngrams in ngrams_per_token(text, order)
        ]

    tokens = lm_scoring._Tokens.of(pa.table({"text": texts, "tag": training_mask}))
    ngrams = tokens.ngrams(order)
    responses = blocks._build_shard_responses(
        blocks._build_shard_requests(0, ngrams.distinct, ngrams.counts, shards=1),
        np.add,
    )
    monkeypatch.setattr(
        lm_scoring, "stable_order", sort_spy := Mock(wraps=blocks.stable_order)
    )
    assert (
        list(
            tokens.counts(
                order, responses.append_column("order", [[order]]), deleted=True
            )
        )
        == expected
    )
    assert sort_spy.call_count == 1


def test_held_out_text_scores_above_shuffled_text_and_unigram_baseline(spark):
    rng = random.Random(5)
    texts = [generate_markov_words(rng, 100) for _ in range(200)]
    texts.append(rng.sample(texts[-1], 100))
    scored_df = score_documents(
        make_documents_df(spark, enumerate(map(" ".join, texts))), col("doc_id") < 199
    )
    original, shuffled = scored_df.filter("doc_id >= 199").orderBy("doc_id").collect()
    assert original.base_score == pytest.approx(shuffled.base_score)
    assert shuffled.score < original.base_score < 2 * original.score
    assert original.perplexity == pytest.approx(10 ** (-original.score / 101))


def test_scores_are_zero_without_training_documents(spark):
    scored_df = score_documents(
        make_documents_df(spark, [(1, "a b"), (2, None)]),
        lit(None).cast("boolean"),
        order=2,
    )
    assert_same_rows(
        scored_df.drop("text"),
        [(1, 3, 0, 0, 0.0, 0.0, 1.0), (2, 1, 0, 0, 0.0, 0.0, 1.0)],
    )


def test_empty_input_returns_empty_result(spark):
    assert score_documents(make_documents_df(spark, []), lit(True)).collect() == []
