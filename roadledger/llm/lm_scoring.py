"""Document scoring with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a weighted sum of the uniform distribution and the maximum-likelihood estimates of
each order. Weights are bucketed by the length of the longest context seen in training and the log2 of that
context's count. They are fitted by expectation-maximisation on leave-one-out counts: each training document
is held out in turn and predicted from all the others.

All training n-grams are counted by their 64-bit hashes, without pruning.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from roadledger.llm.batches import Columns, run_start_mask, sum_runs
from roadledger.llm.blocks import Blocks, column_to_array, decode_deltas, stable_order
from roadledger.llm.scratch import eager_shuffle_cleanup
from roadledger.llm.words import mix_hashes, split_words

# A word is never empty or a space, so these sentinel tokens are distinct from all words.
_END = xxhash.xxh3_64_intdigest(b"")
_START = xxhash.xxh3_64_intdigest(b" ")
_BUCKETS_PER_ORDER = 64
_BASE_PSEUDO_COUNT = 0.1
_MAX_ITERATIONS, _TOLERANCE = 500, 1e-7
_RESULT_SCHEMA = "n_tokens long, n_known long, train_tokens long, base_score double, score double, perplexity double"


@dataclass(frozen=True)
class _Ngrams:
    """A block's `distinct` n-gram hashes in ascending order, with their block-local training `counts`.

    `places` holds token positions, stably sorted by the n-gram ending there; `numbers` maps each to its index in `distinct`.
    """

    distinct: np.ndarray
    counts: np.ndarray
    places: np.ndarray
    numbers: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, training: np.ndarray) -> "_Ngrams":
        sort_indices = stable_order(keys)
        keys = keys[sort_indices]
        is_run_start = run_start_mask(keys)
        ngram_ids = np.cumsum(is_run_start) - 1
        counts = np.bincount(
            ngram_ids[training[sort_indices]], minlength=ngram_ids[-1] + 1
        )
        return cls(keys[is_run_start], counts, sort_indices, ngram_ids)


@dataclass(frozen=True)
class _Tokens:
    """A block's token hashes, document offsets and per-token training mask."""

    hashes: np.ndarray
    offsets: np.ndarray
    training: np.ndarray

    @classmethod
    def of(cls, block: pa.Table) -> "_Tokens":
        words = split_words(pc.ascii_lower(column_to_array(block, "text")))
        hashes = np.insert(words.hashes(), words.offsets[1:], np.uint64(_END))
        offsets = words.offsets + np.arange(len(words.offsets))
        return cls(
            hashes, offsets, np.repeat(block["tag"].to_numpy(), np.diff(offsets))
        )

    def keys(self, order: int) -> np.ndarray:
        """Return the hash of the n-gram ending at each token."""
        keys = self.hashes
        for _ in range(order - 1):
            context_hashes = np.roll(keys, 1)
            context_hashes[self.offsets[:-1]] = _START
            keys = mix_hashes(context_hashes) + self.hashes
        return keys

    def ngrams(self, order: int) -> _Ngrams:
        return _Ngrams.of(self.keys(order), self.training)

    def counts(self, order: int, answers: pa.Table, deleted: bool) -> np.ndarray:
        """Return the corpus count of the n-gram ending at each token, excluding its own document if `deleted`."""
        ngrams = self.ngrams(order)
        corpus_counts = (
            ngrams.counts
            + decode_deltas(answers.filter(answers["order"].to_numpy() == order))
        )[ngrams.numbers]
        if deleted:
            corpus_counts -= self._own_counts(ngrams)
        counts = np.empty_like(corpus_counts)
        counts[ngrams.places] = corpus_counts
        return counts

    def _own_counts(self, ngrams: _Ngrams) -> np.ndarray:
        """Return within-document training counts in `places` order, where a document's repeated n-grams are adjacent."""
        doc_indices = np.repeat(
            np.arange(len(self.offsets) - 1, dtype=np.int32), np.diff(self.offsets)
        )
        run_ids = np.cumsum(run_start_mask(ngrams.numbers, doc_indices[ngrams.places]))
        return np.bincount(run_ids)[run_ids] * self.training[ngrams.places]

    def estimates(
        self, counts: Sequence[np.ndarray], total_tokens: np.ndarray | int
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return each token's bucket and its maximum-likelihood estimates from order 1 upwards."""
        buckets = np.zeros(len(self.hashes), np.int64)
        estimates = []
        context_counts = np.broadcast_to(total_tokens, buckets.shape)
        for order, count in enumerate(counts, 1):
            estimates.append(count / np.maximum(context_counts, 1))
            buckets = np.where(
                context_counts > 0,
                order * _BUCKETS_PER_ORDER + np.frexp(context_counts)[1],
                buckets,
            )
            # Each n-gram is the next token's context. The start context has the same count as the end token.
            context_counts = np.roll(count, 1)
            context_counts[self.offsets[:-1]] = counts[0][self.offsets[1:] - 1]
        return buckets, estimates


def _held_out_cells(
    block: pa.Table, answers: pa.Table, order: int, total_tokens: int
) -> pa.Table:
    """Aggregate the block's training tokens by bucket and by the binary exponents of their held-out estimates."""
    tokens = _Tokens.of(block)
    doc_lengths = np.diff(tokens.offsets)
    counts = [tokens.counts(n, answers, deleted=True) for n in range(1, order + 1)]
    buckets, estimates = tokens.estimates(
        counts, total_tokens - np.repeat(doc_lengths, doc_lengths)
    )
    cell_keys = np.zeros(len(buckets), np.uint64)
    for estimate in estimates:
        cell_keys = mix_hashes(cell_keys) + (estimate.view(np.uint64) >> np.uint64(52))
    prob_columns = {f"p{n}": estimate for n, estimate in enumerate(estimates, 1)}
    training_tokens = pa.table(
        {"bucket": buckets, "cell": cell_keys.view(np.int64), **prob_columns}
    ).filter(tokens.training)
    aggregations = [([], "count_all"), *((name, "sum") for name in prob_columns)]
    grouped = training_tokens.group_by(["bucket", "cell"], use_threads=False).aggregate(
        aggregations
    )
    return grouped.rename_columns(["bucket", "cell", "n", *prob_columns])


def _uniform_weights(order: int) -> np.ndarray:
    """Return equal weights per bucket for the uniform distribution and each order with an observed context."""
    max_orders = np.arange((order + 1) * _BUCKETS_PER_ORDER) // _BUCKETS_PER_ORDER
    return (np.arange(order + 1) <= max_orders[:, None]) / (max_orders[:, None] + 1)


def _fit_bucket_weights(cells: pa.Table, order: int, uniform_prob: float) -> pa.Table:
    """Fit one bucket's weights by EM. Each active component gets one pseudo-count to avoid zero probabilities."""
    bucket = cells["bucket"][0].as_py()
    n = cells["n"].to_numpy()
    means = [cells[f"p{k}"].to_numpy() / n for k in range(1, order + 1)]
    estimates = np.column_stack([np.full(len(n), uniform_prob), *means])
    weights = _uniform_weights(order)[bucket]
    is_active = weights > 0
    for _ in range(_MAX_ITERATIONS):
        expected_counts = weights * (n / (estimates @ weights) @ estimates) + is_active
        weights, prev_weights = expected_counts / expected_counts.sum(), weights
        if np.abs(weights - prev_weights).max() < _TOLERANCE:
            break
    return pa.table({"bucket": [bucket], "weights": [weights]})


@dataclass(frozen=True)
class _MixtureModel:
    """A fitted model: training token count (`total`), vocabulary size (`distinct`) and per-bucket `weights`."""

    total: int
    distinct: int
    weights: np.ndarray

    def score(self, block: pa.Table, answers: pa.Table) -> Columns:
        tokens = _Tokens.of(block)
        counts = [
            tokens.counts(order, answers, deleted=False)
            for order in range(1, self.weights.shape[1])
        ]
        buckets, estimates = tokens.estimates(counts, self.total)
        mixture_probs = sum(
            self.weights[buckets, k] * p
            for k, p in enumerate([1 / (self.distinct + 1), *estimates])
        )
        baseline_probs = (counts[0] + _BASE_PSEUDO_COUNT) / (
            self.total + _BASE_PSEUDO_COUNT * (self.distinct + 1)
        )
        score = np.add.reduceat(np.log10(mixture_probs), tokens.offsets[:-1])
        n_tokens = np.diff(tokens.offsets)
        return {
            "n_tokens": n_tokens,
            "n_known": sum_runs(counts[0] > 0, tokens.offsets),
            "train_tokens": np.full(len(n_tokens), self.total),
            "base_score": np.add.reduceat(
                np.log10(baseline_probs), tokens.offsets[:-1]
            ),
            "score": score,
            "perplexity": 10 ** (-score / n_tokens),
        }


def _count_ngrams(blocks: Blocks, order: int) -> DataFrame:
    def count_block_ngrams(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        ngrams = _Tokens.of(block).ngrams(order)
        return ngrams.distinct, ngrams.counts

    return blocks.exchange(count_block_ngrams, np.add).withColumn("order", lit(order))


def _fit_mixture(blocks: Blocks, answers: DataFrame, order: int) -> _MixtureModel:
    shard_stats = (
        answers.filter("order = 1")
        .select("shard", "shard_sum", "shard_keys")
        .distinct()
    )
    total_tokens, vocab_size = (
        value or 0
        for value in shard_stats.agg(F.sum("shard_sum"), F.sum("shard_keys")).first()
    )

    prob_columns = [f"p{n}" for n in range(1, order + 1)]
    schema = "bucket long, cell long, n long, " + ", ".join(
        f"{name} double" for name in prob_columns
    )
    cells = blocks.summarise(
        answers,
        lambda block, block_counts: _held_out_cells(
            block, block_counts, order, total_tokens
        ),
        schema,
    )
    fitted = (
        cells.groupBy("bucket", "cell")
        .agg(*(F.sum(name).alias(name) for name in ["n", *prob_columns]))
        .groupBy("bucket")
        .applyInArrow(
            lambda bucket_cells: _fit_bucket_weights(
                bucket_cells, order, 1 / (vocab_size + 1)
            ),
            "bucket long, weights array<double>",
        )
    )
    weights = _uniform_weights(order)
    with eager_shuffle_cleanup(answers.sparkSession):
        for bucket, bucket_weights in fitted.collect():
            weights[bucket] = bucket_weights
    return _MixtureModel(total_tokens, vocab_size, weights)


def score_documents(docs: DataFrame, training: Column, order: int = 3) -> DataFrame:
    """Train an n-gram model on the documents where `training` is true, then score all documents.

    Tokens are the ASCII-lowercased words plus one end token. Adds `n_tokens`, `n_known` (in-vocabulary
    tokens), `train_tokens` (total tokens in the training set), `score` (the text's log10 probability),
    `perplexity` and `base_score` (a unigram baseline with add-0.1 smoothing).

    A null or empty text has only the end token, and a null `training` is treated as false. Duplicate rows are
    counted separately. With no training documents, every token maps to the unknown token and scores are 0.
    Other columns pass through, and empty input produces empty output.
    """
    if order < 1:
        raise ValueError("The order must be at least 1")
    blocks = Blocks.of(docs, coalesce(training, lit(False)))
    ngram_counts = reduce(
        DataFrame.union, (_count_ngrams(blocks, n) for n in range(1, order + 1))
    )
    return blocks.annotate(
        ngram_counts, _fit_mixture(blocks, ngram_counts, order).score, _RESULT_SCHEMA
    )
