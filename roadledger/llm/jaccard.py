"""Jaccard threshold checks in integer arithmetic, so rounding never drops a pair exactly on the threshold."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_intersect,
    bit_count,
    col,
    shiftright,
    size,
    struct,
)


def meets_jaccard_threshold(
    overlap: Column, size_a: Column, size_b: Column, percent: int
) -> Column:
    """Return whether two sets with `overlap` common elements have a Jaccard similarity of at least `percent`."""
    return (100 + percent) * overlap.cast("long") >= percent * (
        size_a.cast("long") + size_b
    )


def overlap_upper_bound(
    size_a: Column, size_b: Column, bitmap_pairs: Iterable[tuple[Column, Column]]
) -> Column:
    """Return an upper bound on the intersection size of two sets, given paired words of their parity bitmaps.

    Each element flips one bit of its set's bitmap, so every differing bit implies an element that is in only
    one of the sets (Sandes, Teodoro and Melo, "Bitmap filter", 2020).
    """
    return shiftright(
        size_a + size_b - sum(bit_count(a.bitwiseXOR(b)) for a, b in bitmap_pairs), 1
    )


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Filter node `pairs` (`a`, `b`) to those whose `sets` (`node`, distinct `elements`) meet the Jaccard threshold.

    The matching rows of `sets` are added as `of_a` and `of_b`. Put heavily skewed nodes in `b`: rows have reached
    their full size by that join, so adaptive query execution can detect and split the skewed partitions.
    """
    for side in "ab":
        pairs = pairs.join(
            sets.select(col("node").alias(side), struct("*").alias(f"of_{side}")), side
        )
    overlap = size(array_intersect("of_a.elements", "of_b.elements"))
    return pairs.filter(
        meets_jaccard_threshold(
            overlap, size("of_a.elements"), size("of_b.elements"), percent
        )
    )
