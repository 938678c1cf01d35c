"""Tokenize batches of texts into flat arrays and compute rolling hashes over token windows."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from roadledger.llm.batches import lengths_to_offsets, sum_runs

# Base of the rolling hash. It is odd, so it is invertible modulo 2**64.
HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(HASH_BASE, -1, 2**64)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded tokens: `codes` index into `vocabulary`, and `offsets` mark where each text starts."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each token."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token."""
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[self.codes]

    def totals(self, vocab_values: pa.Array) -> np.ndarray:
        """Sum token values per text, given one numeric or boolean value per vocabulary entry."""
        return sum_runs(
            vocab_values.to_numpy(zero_copy_only=False)[self.codes], self.offsets
        )

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of `width` tokens that fits within a single text."""
        ends = np.repeat(self.offsets[1:], self.lengths)
        return np.flatnonzero(np.arange(len(ends)) + width <= ends)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace (space, and tab through carriage return)."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    tokens = token_lists.flatten()
    is_word = pc.greater(pc.binary_length(tokens), 0)
    encoded = tokens.filter(is_word).dictionary_encode()
    offsets = lengths_to_offsets(is_word.to_numpy(zero_copy_only=False))[
        token_lists.offsets.to_numpy()
    ]
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit permutation in which every input bit affects all output bits."""
    hashes = (hashes ^ (hashes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> np.uint64(31))


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors, out=factors)


def rolling_hashes(
    hashes: np.ndarray, starts: np.ndarray, widths: np.ndarray | int
) -> np.ndarray:
    """Compute the Rabin-Karp hash of each window: the sum of its i-th token hash times `HASH_BASE**i`.

    Each hash is derived from the difference of two prefix sums, so the cost is independent of window width.
    """
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * _powers(HASH_BASE, len(hashes)), out=prefix_sums[1:])
    return (prefix_sums[starts + widths] - prefix_sums[starts]) * _powers(
        _HASH_BASE_INVERSE, len(hashes)
    )[starts]
