"""Quality filtering by weak supervision.

Labelling rules vote good, vote bad or abstain based on a document's signals. No ground-truth labels are needed:
expectation-maximisation uses agreement between votes to estimate how each rule behaves on good and bad
documents (Dawid and Skene, 1979). Each document is then scored by its posterior probability of being good, so
a single unreliable rule cannot reject it.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, expr, lit, when

from roadledger.llm.batches import Columns, make_batch_udf, run_start_mask
from roadledger.llm.documents import valid_text, expand_struct
from roadledger.llm.words import TokenizedTexts, rolling_hashes, mix_hashes, split_words

BAD, ABSTAIN, GOOD = range(3)

# Each of these signals counts the words that match its pattern.
_WORD_PATTERNS = {
    "n_lettered_words": r"\pL",
    "n_plain_words": r"^[\p{Ps}\p{Pi}\"'¿¡]?[\pL\pM]+(?:['’-][\pL\pM]+)*[\p{Pe}\p{Pf}\"']?[.,;:!?]?$",
    "n_capital_words": r"^\P{Ll}*\p{Lu}{2}\P{Ll}*$",
    "n_short_words": r"^\p{Ll}{1,3}$",
    "n_sentences": r"[\pL\pN\p{Pe}\p{Pf}\"'][.!?。][\p{Pf}\"']?$",
}
_COUNT_SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)
SIGNALS = (*_COUNT_SIGNALS, *_WORD_PATTERNS)
_SYMBOLS = "#*$%&|<>"

# Prior pseudocounts for each rule's votes on bad (first row) and good (second row) documents.
_PRIOR_VOTES = np.array([[4.0, 5.0, 1.0], [1.0, 5.0, 4.0]])
_MAX_ITERATIONS, _TOLERANCE = 500, 1e-9


@dataclass(frozen=True)
class LabellingRule:
    """Votes bad if the SQL condition `bad` holds, else good if `good` holds. Otherwise it abstains."""

    name: str
    bad: str = "false"
    good: str = "false"

    def vote(self) -> Column:
        return when(expr(self.bad), BAD).when(expr(self.good), GOOD).otherwise(ABSTAIN)


RULES = (
    LabellingRule("length", bad="n_words < 50 OR n_words > 100000"),
    LabellingRule(
        "word_length", bad="word_chars < 3 * n_words OR word_chars > 10 * n_words"
    ),
    LabellingRule("symbols", bad="n_symbols > 0.1 * n_words"),
    LabellingRule("letters", bad="n_lettered_words < 0.8 * n_words"),
    LabellingRule("capitals", bad="n_capital_words > 0.3 * n_words"),
    LabellingRule("repeated_lines", bad="n_dup_lines > 0.3 * n_lines"),
    LabellingRule("repeated_phrases", bad="n_repeat_words > 0.3 * n_words"),
    LabellingRule(
        "plain_words",
        bad="n_plain_words < 0.6 * n_words",
        good="n_plain_words > 0.85 * n_words",
    ),
    LabellingRule(
        "function_words",
        bad="n_short_words < 0.05 * n_words",
        good="n_short_words > 0.12 * n_words",
    ),
    LabellingRule(
        "sentences",
        bad="n_sentences < 0.01 * n_words",
        good="n_sentences > 0.03 * n_words",
    ),
)


def _count_repeated_words(words: TokenizedTexts, ngram_size: int = 3) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram repeated within that text."""
    text_indices = words.owners
    starts = words.window_starts(ngram_size)
    hashes = mix_hashes(words.codes.astype(np.uint64) + np.uint64(1))
    keys = mix_hashes(rolling_hashes(hashes, starts, ngram_size)) + text_indices[
        starts
    ].astype(np.uint64)
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    is_repeated = np.zeros(len(text_indices), bool)
    is_repeated[starts[counts[inverse] > 1, None] + np.arange(ngram_size)] = True
    return np.bincount(text_indices[is_repeated], minlength=len(words.lengths))


def _count_lines(texts: pa.Array) -> Columns:
    """Count the non-blank lines in each text and how many of them duplicate an earlier line."""
    lines = pc.split_pattern(texts.fill_null(""), "\n")
    is_non_blank = pc.match_substring_regex(lines.flatten(), r"[^ \t-\r]")
    text_indices = pc.list_parent_indices(lines).filter(is_non_blank).to_numpy()
    codes = lines.flatten().filter(is_non_blank).dictionary_encode().indices.to_numpy()
    is_duplicate = ~run_start_mask(np.sort(text_indices << 32 | codes))
    n_lines, n_dup_lines = (
        np.bincount(indices, minlength=len(texts))
        for indices in (text_indices, text_indices[is_duplicate])
    )
    return {"n_lines": n_lines, "n_dup_lines": n_dup_lines}


def _compute_signals(texts: pa.Array) -> Columns:
    words = split_words(texts)
    return {
        "n_words": words.lengths,
        "word_chars": words.totals(pc.utf8_length(words.vocabulary)),
        "n_symbols": words.totals(
            pc.count_substring_regex(words.vocabulary, f"[{_SYMBOLS}]")
        ),
        "n_repeat_words": _count_repeated_words(words),
        **_count_lines(texts),
        **{
            name: words.totals(pc.match_substring_regex(words.vocabulary, pattern))
            for name, pattern in _WORD_PATTERNS.items()
        },
    }


def measure_signals(docs: DataFrame) -> DataFrame:
    """Add the count columns in `SIGNALS`, computed over the whole text. All are zero for null or empty text.

    `word_chars` counts characters within words, `n_dup_lines` counts non-blank lines that duplicate an earlier
    line, and `n_repeat_words` counts words in trigrams that occur more than once.
    """
    schema = ", ".join(f"{name} long" for name in SIGNALS)
    return expand_struct(docs, make_batch_udf(_compute_signals, schema)(valid_text()))


@dataclass(frozen=True)
class LabelModel:
    """Class priors (`shares`) for bad and good documents, and `likelihoods` of the three votes per rule and class."""

    rules: Sequence[LabellingRule]
    shares: np.ndarray
    likelihoods: np.ndarray

    @property
    def accuracies(self) -> dict[str, float]:
        """The probability that each rule is correct when it does not abstain."""
        joint = self.likelihoods * self.shares[:, None]
        correct = joint[:, 0, BAD] + joint[:, 1, GOOD]
        incorrect = joint[:, 0, GOOD] + joint[:, 1, BAD]
        return dict(
            zip(
                (rule.name for rule in self.rules),
                (correct / (correct + incorrect)).tolist(),
            )
        )

    @property
    def log_odds(self) -> tuple[float, np.ndarray]:
        """The prior log odds that a document is good, and the log-likelihood ratio for each rule and vote."""
        return float(np.log(self.shares[1] / self.shares[0])), np.log(
            self.likelihoods[:, 1] / self.likelihoods[:, 0]
        )

    def posterior(self) -> Column:
        prior, log_ratios = self.log_odds
        logit = sum(
            (
                lit(weights.tolist())[rule.vote()]
                for rule, weights in zip(self.rules, log_ratios)
            ),
            lit(prior),
        )
        return 1 / (1 + exp(-logit))


def fit_label_model(
    signals: DataFrame, rules: Sequence[LabellingRule] = RULES
) -> LabelModel:
    """Estimate each rule's reliability from all rows using expectation-maximisation (EM).

    Spark counts the rows for each vote combination (at most 3**k for k rules), and EM iterates over those
    counts. For empty input, every rule has the prior accuracy of 80%.
    """
    combination_counts = sorted(
        signals.groupBy(array(*(rule.vote() for rule in rules))).count().collect()
    )
    votes = np.array(
        [combination for combination, _ in combination_counts], int
    ).reshape(len(combination_counts), len(rules))
    counts = np.array([count for _, count in combination_counts], float)
    one_hot_votes = np.eye(3)[votes]
    # Initialise from the majority vote to fix which of the two latent classes means "good".
    p_good = 0.5 + 0.5 * np.sign((votes - ABSTAIN).sum(axis=1))
    for _ in range(_MAX_ITERATIONS):
        class_counts = np.stack([1 - p_good, p_good]) * counts
        vote_counts = (
            np.einsum("cp,prv->rcv", class_counts, one_hot_votes) + _PRIOR_VOTES
        )
        class_priors = (class_counts.sum(axis=1) + 1) / (counts.sum() + 2)
        model = LabelModel(
            rules, class_priors, vote_counts / vote_counts.sum(axis=2, keepdims=True)
        )
        prior, log_ratios = model.log_odds
        p_good, prev_p_good = (
            1
            / (1 + np.exp(-prior - np.einsum("prv,rv->p", one_hot_votes, log_ratios))),
            p_good,
        )
        if np.abs(p_good - prev_p_good).max(initial=0) < _TOLERANCE:
            break
    return model


def score_quality(
    signals: DataFrame, model: LabelModel, min_quality: float = 0.5
) -> DataFrame:
    """Add `quality` (the posterior probability that a document is good), `base_failed` and `kept`.

    A document fails the base filter if it has under 50 words, as null and empty texts do, or if over half its
    words are repeats. It is kept if it passes and its quality is at least `min_quality`. Duplicate rows get
    identical results, other columns pass through, and empty input gives an empty result.
    """
    base_failed = (col("n_words") < 50) | (2 * col("n_repeat_words") > col("n_words"))
    scored = signals.withColumns(
        {"quality": model.posterior(), "base_failed": base_failed}
    )
    return scored.withColumn(
        "kept", ~col("base_failed") & (col("quality") >= min_quality)
    )
