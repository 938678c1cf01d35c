"""Language identification with unigram models that sum over all segmentations of a text.

Each language assigns a probability to every piece in a fixed, byte-level vocabulary. The forward algorithm
computes a text's probability by summing over all of its segmentations, and training runs
expectation-maximisation over the same lattice (Kudo, "Subword regularization", 2018). Pieces never cross
a word boundary, so words are independent and each distinct word in a batch is scored once.
"""

import base64
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_position,
    col,
    lit,
    octet_length,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from roadledger.llm.batches import Columns, make_batch_udf, lengths_to_offsets
from roadledger.llm.documents import valid_text, expand_struct
from roadledger.llm.scratch import materialise_and_free_shuffles
from roadledger.llm.words import TokenizedTexts, split_words

UNDETERMINED = "und"

_PSEUDO_COUNT = 0.01
# Number of (word, language) pairs processed per lattice batch.
_LATTICE_WIDTH = 1 << 16


def read_pieces(path: str) -> list[bytes]:
    """Read the pieces from a rank file with one base64-encoded piece and its rank per line."""
    return [
        base64.b64decode(line.split()[0])
        for line in Path(path).read_bytes().splitlines()
    ]


def _split_lowercase_words(texts: pa.Array) -> TokenizedTexts:
    return split_words(pc.utf8_lower(texts))


class Lattice:
    """Segmentation lattice for splitting space-prefixed words into vocabulary pieces.

    Probability matrices have one row per piece plus a final row of zeros, and one column per language.
    """

    def __init__(self, pieces: Sequence[bytes]):
        prefixes = sorted(
            {piece[:end] for piece in pieces for end in range(len(piece))}
        )
        nodes = {
            text: node
            for node, text in enumerate(
                [None, *prefixes, *sorted(set(pieces) - set(prefixes))]
            )
        }
        self._root = nodes[b""]
        # Node 0 is the trie's dead state. Leaf nodes are numbered last and share its transition row.
        self._children = np.zeros((len(prefixes) + 1, 256), np.int32)
        for text, node in nodes.items():
            if text:
                self._children[nodes[text[:-1]], text[-1]] = node
        self._piece_at = np.full(len(nodes), len(pieces), np.int32)
        self._piece_at[[nodes[piece] for piece in pieces]] = np.arange(len(pieces))

    def _pieces_ending(self, words: pa.Array) -> Iterator[np.ndarray]:
        """Yield the pieces ending at each position, indexed by length and word. Words must be sorted longest first."""
        lengths = pc.binary_length(words).to_numpy()
        data = np.frombuffer(
            b" ".join([b"", *words.to_numpy(zero_copy_only=False)]), np.uint8
        )
        starts = lengths_to_offsets(lengths + 1)
        nodes = np.zeros((0, len(words)), np.int32)
        for pos, n_active in enumerate(np.cumsum(np.bincount(lengths)[::-1])[::-1]):
            parents = np.concatenate(
                [np.full((1, n_active), self._root, np.int32), nodes[:, :n_active]]
            )
            parents[parents >= len(self._children)] = 0
            nodes = self._children[parents, data[starts[:n_active] + pos]]
            nodes = nodes[: np.flatnonzero(nodes.any(axis=1))[-1] + 1]
            yield self._piece_at[nodes]

    def _forward(
        self, words: pa.Array, probabilities: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the pieces ending at each position, their contributions to the forward sum, and the sum itself.

        Each sum is scaled by the previous position's sum to prevent underflow on long words.
        """
        prev_alpha = np.zeros((0, len(words), probabilities.shape[1]))
        for pieces in self._pieces_ending(words):
            depth, n_active = pieces.shape
            alpha = np.concatenate(
                [
                    np.ones((1, n_active, prev_alpha.shape[2])),
                    prev_alpha[: depth - 1, :n_active],
                ]
            )
            terms = alpha * probabilities.take(pieces, axis=0)
            total = terms.sum(axis=0)
            prev_alpha = alpha / total
            yield pieces, terms, total

    @staticmethod
    def _longest_first(
        words: pa.Array, batch_size: int
    ) -> Iterator[tuple[np.ndarray, pa.Array]]:
        order = np.argsort(-pc.binary_length(words).to_numpy())
        for start in range(0, len(order), batch_size):
            indices = order[start : start + batch_size]
            yield indices, words.take(indices).cast(pa.large_binary())

    def log_probabilities(
        self, words: pa.Array, probabilities: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each word in each language."""
        result = np.zeros((len(words), probabilities.shape[1]))
        for indices, batch in self._longest_first(
            words, _LATTICE_WIDTH // probabilities.shape[1] + 1
        ):
            log_probs = np.zeros((len(indices), probabilities.shape[1]))
            for _, _, total in self._forward(batch, probabilities):
                log_probs[: len(total)] += np.log(total)
            result[indices] = log_probs
        return result

    def expected_counts(
        self, words: pa.Array, counts: np.ndarray, probabilities: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece, given word `counts` and one language's piece probabilities."""
        expected = np.zeros(len(probabilities))
        for indices, batch in self._longest_first(words, _LATTICE_WIDTH):
            forward = self._forward(batch, probabilities[:, None])
            steps = [
                (pieces, (terms / total)[..., 0]) for pieces, terms, total in forward
            ]
            # Backward pass: row d holds the expected count of pieces ending d positions before the current one.
            end_counts = np.zeros(
                (max(len(pieces) for pieces, _ in steps) + 1, len(indices))
            )
            n_started = 0
            for pieces, weights in reversed(steps):
                depth, n_active = pieces.shape
                end_counts[0, n_started:n_active], n_started = (
                    counts[indices[n_started:n_active]],
                    n_active,
                )
                piece_counts = weights * end_counts[0, :n_active]
                np.add.at(expected, pieces.ravel(), piece_counts.ravel())
                end_counts[:-1, :n_active] = end_counts[1:, :n_active]
                end_counts[:depth, :n_active] += piece_counts
        return expected[:-1]


@dataclass(frozen=True)
class PieceModel:
    """Per-language unigram model, stored as the expected `counts` of each piece (rows) in each language (columns)."""

    pieces: list[bytes]
    languages: list[str]
    counts: np.ndarray

    @cached_property
    def probabilities(self) -> np.ndarray:
        """Piece probabilities, smoothed to penalise unseen pieces equally in all languages, whatever their size."""
        totals = self.counts.sum(axis=0)
        floor = _PSEUDO_COUNT / (
            totals.max(initial=0) + _PSEUDO_COUNT * len(self.pieces)
        )
        smoothed = self.counts / np.maximum(totals, 1) + floor
        return np.vstack(
            [smoothed / smoothed.sum(axis=0), np.zeros(len(self.languages))]
        )

    @cached_property
    def lattice(self) -> Lattice:
        return Lattice(self.pieces)

    def expect(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Run the E-step over rows of (language index, word, count)."""
        expected = np.zeros_like(self.counts)
        for batch in batches:
            for language in pc.unique(batch["language"]).to_pylist():
                group = batch.filter(pc.equal(batch["language"], language))
                probs = self.probabilities[:, language]
                expected[:, language] += self.lattice.expected_counts(
                    group["word"], group["n"].to_numpy(), probs
                )
        pieces, languages = np.nonzero(expected)
        yield pa.record_batch(
            {"piece": pieces, "language": languages, "n": expected[pieces, languages]}
        )

    def identify(self, texts: pa.Array) -> Columns:
        words = _split_lowercase_words(texts)
        log_probs = self.lattice.log_probabilities(words.vocabulary, self.probabilities)
        text_indices = words.owners
        totals = np.column_stack(
            [
                np.bincount(text_indices, scores[words.codes], len(texts))
                for scores in log_probs.T
            ]
        )
        posterior = 1 / np.exp(totals - totals.max(axis=1, keepdims=True)).sum(axis=1)
        has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        best = pa.array(self.languages).take(totals.argmax(axis=1))
        return {
            "lang_pred": pc.if_else(has_letter, best, UNDETERMINED),
            "score": pc.if_else(has_letter, posterior, 0.0),
        }


def _sample_per_language(
    labelled: DataFrame, text_counts: dict[str, int], limit: int
) -> DataFrame:
    """Sample up to `limit` distinct texts per language by hash, and return them with their language index."""
    language_index = array_position(lit(list(text_counts)), col("lang")) - 1
    df = labelled.select(language_index.cast("int").alias("language"), valid_text())
    sample_key = shiftrightunsigned(xxhash64("text"), 11) / 2**53
    # Pre-sample about twice the limit so that the window partition stays small even for common languages.
    candidates = df.filter(
        sample_key * lit(list(text_counts.values()))[col("language")] < 2 * limit
    ).distinct()
    rank = row_number().over(Window.partitionBy("language").orderBy(sample_key, "text"))
    return candidates.withColumn("rank", rank).filter(col("rank") <= limit).drop("rank")


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in pc.unique(batch["language"]):
            words = _split_lowercase_words(
                batch["text"].filter(pc.equal(batch["language"], language))
            )
            counts = np.bincount(words.codes)
            yield pa.record_batch(
                {
                    "language": pa.repeat(language, len(counts)),
                    "word": words.vocabulary,
                    "n": counts,
                }
            )


def fit_piece_model(
    labelled: DataFrame,
    pieces: Sequence[bytes],
    max_texts_per_language: int = 2_000,
    max_word_bytes: int = 4_096,
    iterations: int = 4,
) -> PieceModel:
    """Fit piece probabilities on up to `max_texts_per_language` distinct texts per `lang`.

    The backward pass keeps a word's entire lattice in memory, so words longer than `max_word_bytes` are excluded
    from training. Scoring has no such limit.

    Rows with a null `lang` or no letters in their text are ignored; if no rows remain, the model has no
    languages. All single bytes are added to the vocabulary so that any text can be segmented. The model size is
    the number of languages times the number of pieces, regardless of corpus size.
    """
    labelled = labelled.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    text_counts = dict(
        sorted(labelled.groupBy("lang").agg(approx_count_distinct("text")).collect())
    )
    pieces = sorted({*pieces, *(bytes([byte]) for byte in range(256))} - {b""})
    model = PieceModel(
        pieces, list(text_counts), np.zeros((len(pieces), len(text_counts)))
    )
    if not text_counts:
        return model
    sample = _sample_per_language(labelled, text_counts, max_texts_per_language)
    partial_counts = sample.mapInArrow(
        _count_words, "language int, word string, n long"
    )
    partial_counts = partial_counts.filter(octet_length("word") <= max_word_bytes)
    word_counts = materialise_and_free_shuffles(
        partial_counts.groupBy("language", "word").agg(F.sum("n").alias("n"))
    )
    for _ in range(iterations):
        expected = word_counts.mapInArrow(
            model.expect, "piece long, language long, n double"
        )
        totals = (
            expected.groupBy("piece", "language").agg(F.sum("n").alias("n")).toArrow()
        )
        counts = np.zeros_like(model.counts)
        counts[totals["piece"].to_numpy(), totals["language"].to_numpy()] = totals[
            "n"
        ].to_numpy()
        model = PieceModel(pieces, model.languages, counts)
    return model


def identify_language(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add `lang_pred`, the most likely language for the whole text, and its `score`.

    The score is that language's posterior probability under a uniform prior. Ties are broken alphabetically.
    Texts that are null or contain no letters get `und` and a score of 0, as do all texts if the model has no
    languages. Only the text is read, so duplicate rows get identical results and other columns pass through.
    Empty input gives empty output.
    """
    if not model.languages:
        return docs.withColumns({"lang_pred": lit(UNDETERMINED), "score": lit(0.0)})
    return expand_struct(
        docs,
        make_batch_udf(model.identify, "lang_pred string, score double")(valid_text()),
    )
