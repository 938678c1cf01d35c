"""Byte-pair encoding by traversing a trie of the distinct words.

A prefix of an encoding is the encoding of that prefix, so a word's encoding can be reconstructed from the last
token of each of its prefixes. Each trie node's state is this last token. A depth-first traversal computes it
from the states of the node's ancestors, once for all words that share the prefix.
"""

import json
import re
import sys
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import DataFrame

from roadledger.llm.batches import (
    Columns,
    to_list_array,
    make_batch_udf,
    lengths_to_offsets,
)
from roadledger.llm.documents import valid_text, expand_struct
from roadledger.llm.words import split_words

# A task clears its encoding cache once the cache exceeds this size.
_MAX_REMEMBERED_BYTES = 32 << 20
# Longer chunks, such as sentences in scripts without spaces, rarely repeat and would evict frequent words.
_MAX_CACHED_LENGTH = 32
# A text's words, ids and token strings need about twice the memory of other batch operations.
_BATCH_WEIGHT = 2

# Byte-level vocabularies map these bytes to their own code points, and all other bytes to U+0100 onwards.
_PRINTABLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_FALLBACK_CODE_POINTS = count(0x100)
_BYTE_SYMBOLS = [
    chr(byte if byte in _PRINTABLE_BYTES else next(_FALLBACK_CODE_POINTS))
    for byte in range(256)
]


class MergeTable:
    """BPE merge rules for a vocabulary whose token ids follow the merge order."""

    def __init__(
        self,
        vocabulary: dict[str, int],
        merges: Iterable[tuple[str, str]],
        end_of_word_suffix: str,
    ):
        self._inner = {symbol: vocabulary[symbol] for symbol in _BYTE_SYMBOLS}
        self._final = {
            symbol: vocabulary[symbol + end_of_word_suffix] for symbol in _BYTE_SYMBOLS
        }
        id_limit = max(vocabulary.values()) + 1
        self._lengths = [1] * id_limit
        # Maps right token -> left token -> merged token.
        self._merges_with: dict[int, dict[int, int]] = {}
        # Each token's successive rightmost subtokens, paired with the merge that replaced them (`id_limit` if none).
        self._right_ends = [((token, id_limit),) for token in range(id_limit)]
        last_merged = -1
        for first, second in merges:
            left = vocabulary[first]
            right = vocabulary[second]
            merged = vocabulary[first + second]
            if merged <= max(left, right, last_merged):
                raise ValueError(
                    f"Token {first + second!r} is not numbered in the order of merging"
                )
            last_merged = merged
            self._lengths[merged] = self._lengths[left] + self._lengths[right]
            self._merges_with.setdefault(right, {})[left] = merged
            self._right_ends[merged] = (
                *self._right_ends[right][:-1],
                (right, merged),
                (merged, id_limit),
            )

    def _last_token(self, path: list[int], token: int) -> int:
        """Compute a node's state from its ancestors' states in `path` and the `token` for its own symbol.

        The token merges with its left neighbour if that merge ranks before the neighbour's own leftward merge.
        """
        while (left_idx := len(path) - self._lengths[token]) >= 0 and (
            candidates := self._merges_with.get(token)
        ):
            for neighbour, next_merge in self._right_ends[path[left_idx]]:
                if (merged := candidates.get(neighbour, next_merge)) < next_merge:
                    token = merged
                    break
            else:
                break
        return token

    def encode(self, words: Iterable[str]) -> Iterator[tuple[str, list[int]]]:
        """Yield each word with its token ids. Sorted order visits the trie depth-first, so only one path is stored."""
        path, prev_prefix = [], ""
        for word in sorted(words):
            prefix, common_len = word[:-1], 0
            for char, prev_char in zip(prefix, prev_prefix):
                if char != prev_char:
                    break
                common_len += 1
            del path[common_len:]
            for symbol in prefix[common_len:]:
                path.append(self._last_token(path, self._inner[symbol]))
            prev_prefix = prefix
            tokens = [self._last_token(path, self._final[word[-1]])]
            pos = len(path)
            while (pos := pos - self._lengths[tokens[-1]]) >= 0:
                tokens.append(path[pos])
            yield word, tokens[::-1]


class _EncodingCache(dict[str, bytes]):
    """Per-task cache of packed token ids for short whitespace-delimited chunks."""

    _bytes = 0

    def add(self, chunk: str, ids: bytes) -> None:
        if len(chunk) > _MAX_CACHED_LENGTH:
            return
        if self._bytes > _MAX_REMEMBERED_BYTES:
            self.clear()
            self._bytes = 0
        self[chunk] = ids
        self._bytes += sys.getsizeof(chunk) + sys.getsizeof(ids)


@dataclass(frozen=True)
class WordBpe:
    """A BPE tokenizer, defined in the `tokenizers` JSON format, that drops whitespace and marks word ends.

    The `tokenizers` library is only used to normalise and pre-tokenize the distinct whitespace-delimited chunks.
    """

    definition: str

    @classmethod
    def from_file(cls, path: str) -> "WordBpe":
        definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(definition)
        if not config["model"].get("end_of_word_suffix") or config["decoder"]:
            raise ValueError(
                f"{path} does not define a byte-level BPE with word ends and without a decoder"
            )
        return cls(definition)

    @cached_property
    def _parts(
        self,
    ) -> tuple[tokenizers.Tokenizer, MergeTable, dict[str, int], pa.Array]:
        config = json.loads(self.definition)
        model = config["model"]
        special = {token["content"]: token["id"] for token in config["added_tokens"]}
        splitter = tokenizers.Tokenizer.from_str(
            json.dumps({**config, "model": {**model, "vocab": {}, "merges": []}})
        )
        id_to_token = {
            token_id: token for token, token_id in (model["vocab"] | special).items()
        }
        merges = MergeTable(
            model["vocab"], model["merges"], model["end_of_word_suffix"]
        )
        return (
            splitter,
            merges,
            special,
            pa.array([id_to_token.get(i) for i in range(max(id_to_token) + 1)]),
        )

    @cached_property
    def _remembered(self) -> _EncodingCache:
        return _EncodingCache()

    def _encode_runs(self, chunks: list[str]) -> list[bytes]:
        """Encode each whitespace-delimited chunk as token ids packed into native integers."""
        splitter, merges, special, _ = self._parts
        normalise = splitter.normalizer.normalize_str
        split = splitter.pre_tokenizer.pre_tokenize_str
        special_regex = re.compile(
            f"({'|'.join(map(re.escape, sorted(special, key=len, reverse=True))) or '(?!)'})"
        )

        def pre_tokenize(chunk: str) -> Iterator[str | int]:
            for part in special_regex.split(chunk):
                yield from (
                    [special[part]]
                    if part in special
                    else (word for word, _ in split(normalise(part)))
                )

        cache = self._remembered
        uncached = {
            chunk: tuple(pre_tokenize(chunk)) for chunk in chunks if chunk not in cache
        }
        packed = {
            token_id: array("i", [token_id]).tobytes() for token_id in special.values()
        }
        words = {word for parts in uncached.values() for word in parts} - packed.keys()
        packed.update(
            (word, array("i", tokens).tobytes())
            for word, tokens in merges.encode(words)
        )
        new_entries = {
            chunk: b"".join([packed[word] for word in parts])
            for chunk, parts in uncached.items()
        }
        encoded = [
            new_entries[chunk] if chunk in new_entries else cache[chunk]
            for chunk in chunks
        ]
        for chunk, ids in new_entries.items():
            cache.add(chunk, ids)
        return encoded

    def encode(self, texts: pa.Array) -> pa.ListArray:
        chunks = split_words(texts)
        packed = self._encode_runs(
            chunks.vocabulary.to_numpy(zero_copy_only=False).tolist()
        )
        lengths = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        ids = to_list_array(
            np.frombuffer(b"".join(packed), np.int32), lengths_to_offsets(lengths)
        ).take(chunks.codes)
        return to_list_array(
            ids.flatten(), lengths_to_offsets(lengths[chunks.codes])[chunks.offsets]
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        id_to_token = self._parts[-1]
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(id_to_token))
        )
        tokens = id_to_token.take(pc.if_else(in_range, flat_ids, None))
        input_offsets = lengths_to_offsets(
            pc.list_value_length(ids).fill_null(0).to_numpy()
        )
        offsets = lengths_to_offsets(tokens.is_valid().to_numpy(zero_copy_only=False))[
            input_offsets
        ]
        return pc.binary_join(to_list_array(tokens.drop_null(), offsets), " ")

    def round_trip(self, texts: pa.Array) -> Columns:
        ids = self.encode(texts)
        offsets = ids.offsets.to_numpy()
        packed = [
            part.tobytes()
            for part in np.split(ids.flatten().to_numpy().astype("<u4"), offsets[1:-1])
        ]
        return {
            "n_tokens": np.diff(offsets),
            "packed_ids": packed,
            "decoded": self.decode(ids),
        }


def encode(docs: DataFrame, tokenizer: WordBpe) -> DataFrame:
    """Add the `token_ids` of each text, without truncating, padding or inserting special tokens.

    Null and empty texts have no tokens. A special token written in a text is encoded as that token. Only the text
    is read, so duplicate rows get identical results and other columns pass through. Empty input gives empty output.
    """
    to_ids = make_batch_udf(
        lambda texts: {"token_ids": tokenizer.encode(texts)},
        "token_ids array<int>",
        _BATCH_WEIGHT,
    )
    return expand_struct(docs, to_ids(valid_text()))


def decode(df: DataFrame, tokenizer: WordBpe) -> DataFrame:
    """Add `decoded`, the token strings for `token_ids` joined by spaces. Null and unknown ids are skipped."""
    to_text = make_batch_udf(
        lambda ids: {"decoded": tokenizer.decode(ids)}, "decoded string", _BATCH_WEIGHT
    )
    return expand_struct(df, to_text("token_ids"))


def encode_and_decode(docs: DataFrame, tokenizer: WordBpe) -> DataFrame:
    """Encode and decode each text in a single pass, adding `n_tokens`, `packed_ids` and `decoded`.

    Ids are packed in the training shard format: little-endian unsigned 32-bit integers.
    """
    round_trip = make_batch_udf(
        tokenizer.round_trip,
        "n_tokens long, packed_ids binary, decoded string",
        _BATCH_WEIGHT,
    )
    return expand_struct(docs, round_trip(valid_text()))
