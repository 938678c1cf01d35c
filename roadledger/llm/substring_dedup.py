"""Substring deduplication: remove passages that already appear in an earlier document.

Each fixed-size sliding window of words gets a Rabin-Karp hash, Spark finds the earliest document for each
hash, and each document's duplicate windows are merged into maximal intervals. Windows are compared by 64-bit
hash: among N distinct windows, a given one is a false positive with probability N / 2**64.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from roadledger.llm.batches import (
    Columns,
    to_list_array,
    lengths_to_offsets,
    run_start_mask,
    sum_runs,
)
from roadledger.llm.blocks import Blocks, column_to_array, decode_deltas
from roadledger.llm.documents import doc_id_sort_key
from roadledger.llm.words import TokenizedTexts, rolling_hashes, split_words

_RESULT_SCHEMA = "n_words long, n_removed long, removed array<struct<start: long, end: long>>, kept_text string"


@dataclass(frozen=True)
class _Windows:
    """A block's word windows sorted by hash, with the start index of each run of equal hashes in `firsts`."""

    words: TokenizedTexts
    starts: np.ndarray
    hashes: np.ndarray
    doc_ids: np.ndarray
    firsts: np.ndarray

    @classmethod
    def of(cls, block: pa.Table, window_size: int) -> "_Windows":
        words = split_words(column_to_array(block, "text"))
        starts = words.window_starts(window_size)
        hashes = rolling_hashes(words.hashes(), starts, window_size)
        order = np.argsort(hashes)
        starts, hashes = starts[order], hashes[order]
        doc_ids = np.repeat(block["tag"].to_numpy(), words.lengths)[starts]
        return cls(
            words, starts, hashes, doc_ids, np.flatnonzero(run_start_mask(hashes))
        )

    def earliest(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct hashes and the minimum document id for each within this block."""
        return self.hashes[self.firsts], np.minimum.reduceat(self.doc_ids, self.firsts)

    def repeated(self, deltas: np.ndarray) -> np.ndarray:
        """Return the start offsets of windows that also appear in an earlier document in the corpus."""
        min_doc_ids = np.repeat(
            self.earliest()[1] + deltas, np.diff(self.firsts, append=len(self.starts))
        )
        return self.starts[min_doc_ids < self.doc_ids]


def _remove_windows(
    words: TokenizedTexts, starts: np.ndarray, window_size: int
) -> Columns:
    coverage_deltas = np.zeros(len(words.codes) + 1, np.int64)
    coverage_deltas[starts] += 1
    coverage_deltas[starts + window_size] -= 1
    is_removed = np.cumsum(coverage_deltas[:-1]) > 0
    text_indices = words.owners

    bounds = np.append(
        np.flatnonzero(run_start_mask(is_removed, text_indices)), len(is_removed)
    )
    span_starts, span_ends = (
        edges[is_removed[bounds[:-1]]] for edges in (bounds[:-1], bounds[1:])
    )
    text_offsets = words.offsets[text_indices[span_starts]]
    intervals = pa.StructArray.from_arrays(
        [span_starts - text_offsets, span_ends - text_offsets], ["start", "end"]
    )

    n_removed = sum_runs(is_removed, words.offsets)
    remaining_words = to_list_array(
        words.vocabulary.take(words.codes[~is_removed]),
        lengths_to_offsets(words.lengths - n_removed),
    )
    return {
        "n_words": words.lengths,
        "n_removed": n_removed,
        "removed": to_list_array(
            intervals, np.searchsorted(span_starts, words.offsets)
        ),
        "kept_text": pc.binary_join(
            remaining_words, pa.scalar(" ", words.vocabulary.type)
        ),
    }


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every sequence of `window` consecutive words that also appears in a document with a smaller `doc_id`.

    Windows are matched against the original input, without normalising words. Adds `n_words`, `n_removed`, the
    maximal `removed` intervals (zero-based word offsets, end exclusive) and `kept_text`, the remaining words
    joined by single spaces.

    Duplicates within a document, or between rows with the same `doc_id`, are kept. Null ids sort after all
    others. Null and empty texts give 0 words and an empty `kept_text`; texts shorter than the window keep
    all their words. Other columns pass through, and empty input gives an empty result.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")

    def deduplicate_block(block: pa.Table, encoded_deltas: pa.Table) -> Columns:
        windows = _Windows.of(block, window)
        return _remove_windows(
            windows.words, windows.repeated(decode_deltas(encoded_deltas)), window
        )

    blocks = Blocks.of(docs, doc_id_sort_key())
    encoded_deltas = blocks.exchange(
        lambda block: _Windows.of(block, window).earliest(), np.minimum
    )
    return blocks.annotate(encoded_deltas, deduplicate_block, _RESULT_SCHEMA)
