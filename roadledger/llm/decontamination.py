"""Detect benchmark questions and answers in documents using an Aho-Corasick automaton.

Documents and benchmark items are normalised the same way: A-Z is lowercased, and words are runs of digits,
letters a-z and non-ASCII characters. The automaton contains every window of every benchmark item and scans each
normalised text once. Matches are mapped back to word indices, then to character offsets in the original text.
"""

import re
import string
from collections.abc import Iterable, Iterator
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    col,
    collect_set,
    concat_ws,
    explode,
    greatest,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    transform,
    translate,
    xxhash64,
)

from roadledger.llm.batches import Columns, make_batch_udf
from roadledger.llm.documents import bind_once, expand_struct
from roadledger.llm.scratch import materialise_and_free_shuffles

# An automaton uses about 50 bytes of memory per byte of window text.
MAX_WINDOW_BYTES = 4 << 20

_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Lowercases word bytes and maps all other bytes to a space.
_NORMALISATION_TABLE = bytes(
    byte if re.match(_WORD, chr(byte)) else ord(" ") for byte in range(256)
).lower()
_SPANS_TYPE = "array<struct<start: long, end: long, first_word: long, n_words: long>>"
_RESULT_SCHEMA = f"n_words long, spans {_SPANS_TYPE}, item_ids array<string>"


def build_benchmark_windows(benchmark: DataFrame, width: int) -> DataFrame:
    """Return each distinct normalised `window` in the benchmark with the `item_ids` that contain it."""

    def sliding_windows(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - width + 1, lit(1)))
        return transform(
            starts, lambda start: array_join(F.slice(words, start, width), " ")
        )

    lowercased = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    window_col = explode(
        bind_once(regexp_extract_all(lowercased, lit(_WORD), 0), sliding_windows)
    )
    windows = benchmark.select(
        window_col.alias("window"), col("item_id").cast("string")
    ).filter("window != ''")
    return windows.groupBy("window").agg(collect_set("item_id").alias("item_ids"))


def _to_delimited_text(words: bytes) -> str:
    """Decode to one character per byte and pad both ends with a space so that only whole words match."""
    return f" {words.decode('latin-1')} "


def _build_automaton(windows: DataFrame) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for window, item_ids in windows.select(
        col("window").cast("binary"), "item_ids"
    ).collect():
        automaton.add_word(
            _to_delimited_text(window), (window.count(b" ") + 1, frozenset(item_ids))
        )
    automaton.make_automaton()
    return automaton


def _merge_intervals(intervals: Iterable[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    (start, end), *remaining = sorted(intervals)
    for next_start, next_end in remaining:
        if next_start > end:
            yield start, end
            start = next_start
        end = max(end, next_end)
    yield start, end


def _merge_spans(
    text: bytes, words: list[bytes], matches: list, existing_spans: list[dict]
) -> list[dict]:
    """Merge new matches with the existing spans. Each match ends at a space in the normalised text."""
    space_offsets = np.cumsum([len(word) + 1 for word in words])
    ends = (
        np.searchsorted(space_offsets, [offset for offset, _ in matches]) + 1
    ).tolist()
    intervals = [(end - width, end) for end, (_, (width, _)) in zip(ends, matches)]
    intervals += [
        (span["first_word"], span["first_word"] + span["n_words"])
        for span in existing_spans
    ]
    char_spans = [
        word.span()
        for word in re.finditer(_WORD, text.decode(errors="surrogateescape"))
    ]
    return [
        {
            "start": char_spans[start][0],
            "end": char_spans[end - 1][1],
            "first_word": start,
            "n_words": end - start,
        }
        for start, end in _merge_intervals(intervals)
    ]


def _scan_texts(
    automaton: Broadcast, texts: pa.Array, spans: pa.Array, item_ids: pa.Array
) -> Columns:
    n_words = []
    spans = spans.to_pylist()
    item_ids = item_ids.to_pylist()
    for row, text in enumerate(texts.fill_null("").cast(pa.large_binary()).to_pylist()):
        words = text.translate(_NORMALISATION_TABLE).split()
        n_words.append(len(words))
        if len(automaton.value) and (
            matches := list(automaton.value.iter(_to_delimited_text(b" ".join(words))))
        ):
            spans[row] = _merge_spans(text, words, matches, spans[row])
            item_ids[row] = sorted(
                set(item_ids[row]).union(
                    *{matched_ids for _, (_, matched_ids) in matches}
                )
            )
    return {"n_words": n_words, "spans": spans, "item_ids": item_ids}


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = 13,
    min_percent: int = 5,
    max_window_bytes: int = MAX_WINDOW_BYTES,
) -> DataFrame:
    """Find spans where documents match `window_size` consecutive words of a `benchmark` item (`item_id`, `text`).

    A shorter item counts as a single window. Adds `n_words`, `n_hit` (words covered by any match), the merged
    `spans` of matched words (zero-based character offsets, end exclusive), the matched `item_ids` as sorted
    strings, and `contaminated`, which is true if there are hits and they cover at least `min_percent` of the words.

    The automaton is broadcast, so the total size of the windows is checked first. Above `max_window_bytes`, they
    are hash-partitioned across several automata, each needing a separate pass. This does not change the result.

    Null and empty texts have no words, in either input. An item with a null id produces hits but is not listed,
    and duplicate ids are listed once. Each document row is evaluated independently and keeps its other columns.
    An empty benchmark produces no hits, and empty input gives empty output.
    """
    windows = materialise_and_free_shuffles(
        build_benchmark_windows(benchmark, window_size)
    )
    total_bytes = (
        windows.agg(F.sum(octet_length(concat_ws(" ", "window", "item_ids")))).first()[
            0
        ]
        or 0
    )
    n_partitions = total_bytes // max_window_bytes + 1

    df = docs.withColumns(
        {"spans": array().cast(_SPANS_TYPE), "item_ids": array().cast("array<string>")}
    )
    for partition in range(n_partitions):
        automaton = _build_automaton(
            windows.filter(pmod(xxhash64("window"), n_partitions) == partition)
        )
        scan = make_batch_udf(
            partial(_scan_texts, docs.sparkSession.sparkContext.broadcast(automaton)),
            _RESULT_SCHEMA,
        )
        df = expand_struct(
            materialise_and_free_shuffles(df) if partition else df,
            scan("text", "spans", "item_ids"),
        )

    n_hit = aggregate(
        "spans.n_words", lit(0).cast("long"), lambda acc, n_words: acc + n_words
    )
    contaminated = (n_hit > 0) & (100 * n_hit >= min_percent * col("n_words"))
    return df.withColumns({"n_hit": n_hit, "contaminated": contaminated})
