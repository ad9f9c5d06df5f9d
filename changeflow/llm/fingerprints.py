"""Bottom-k sketches of word shingles (Broder, 1997), with SQL functions alone.

A sketch is the ``k`` least 64-bit hashes of a text's distinct shingles, in ascending order. That is
a uniform sample, and the same sample for every text, so two sketches estimate how their texts
overlap. With fewer than ``k`` shingles a sketch is the whole set, and all estimates are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    explode_outer,
    get,
    greatest,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

_MAX_HASH = 2**63 - 1


@dataclass(frozen=True)
class BottomK:
    """Builds and compares sketches. A null sketch counts as an empty one throughout."""

    k: int = 128
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if self.k < 2 or self.shingle_words < 1:
            raise ValueError("k must be at least 2, and shingle_words positive")

    def sketch(self, text: Column) -> Column:
        """The sketch of a whole text, whose words are its lower-cased runs without white space.

        A text shorter than a shingle is one shingle. A null or blank text has an empty sketch.
        """

        def shingles(words: Column) -> Column:
            def starting_at(place: Column) -> Column:
                return xxhash64(
                    *[get(words, place + n) for n in range(self.shingle_words)]
                )

            last = greatest(size(words) - self.shingle_words, lit(0))
            return when(size(words) > 0, transform(sequence(lit(0), last), starting_at))

        words = regexp_extract_all(lower(text), lit(r"\S+"), 0)
        hashed = transform(words, lambda word: xxhash64(word))
        return self._least(array_distinct(_or_empty(_evaluate_once(hashed, shingles))))

    def merge(self, first: Column, second: Column) -> Column:
        """The sketch of the union of two shingle sets, exactly as if made from that union."""
        return self._least(array_union(_or_empty(first), _or_empty(second)))

    def merge_parts(self, parts: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Merge the column ``sketch`` over all rows with the same ``keys``, null being a key too.

        Parts that overlap by ``shingle_words - 1`` words give the sketch of the whole text. Each
        task forwards at most ``k`` hashes per key, so a key may have any number of parts.
        """
        hashes = parts.select(
            struct(*keys).alias("key"), explode_outer("sketch").alias("hash")
        )
        place = row_number().over(
            Window.partitionBy("key").orderBy(asc_nulls_last("hash"))
        )
        least = (
            hashes.distinct().withColumn("place", place).filter(col("place") <= self.k)
        )
        merged = least.groupBy("key").agg(
            sort_array(collect_list("hash")).alias("sketch")
        )
        return merged.select("key.*", "sketch")

    def resemblance(self, first: Column, second: Column) -> Column:
        """The estimated Jaccard similarity. Two empty sketches are alike."""
        sample = self.merge(first, second)
        common = array_intersect(
            array_intersect(sample, _or_empty(first)), _or_empty(second)
        )
        return coalesce(try_divide(size(common), size(sample)), lit(1.0))

    def containment(self, part: Column, whole: Column) -> Column:
        """The estimated share of ``part``'s shingles that ``whole`` has too; 1 for an empty part.

        It is null if ``whole`` is so much larger that its sketch covers no hash of ``part``.
        """
        part, whole = _or_empty(part), _or_empty(whole)
        reach = coalesce(get(whole, self.k - 1), lit(_MAX_HASH))
        sample = _evaluate_once(
            reach, lambda limit: F.filter(part, lambda value: value <= limit)
        )
        share = try_divide(size(array_intersect(part, whole)), size(sample))
        return when(size(part) == 0, 1.0).otherwise(share)

    def distinct_count(self, sketch: Column) -> Column:
        """The estimated number of distinct shingles, with a relative error of about k ** -0.5."""
        covered = (get(sketch, self.k - 1).cast("double") + 2.0**63) / 2.0**64
        return coalesce(try_divide(lit(self.k - 1), covered), size(_or_empty(sketch)))

    def _least(self, distinct: Column) -> Column:
        return F.slice(sort_array(distinct), 1, self.k)


def sketch_to_hex(sketch: Column) -> Column:
    """A sketch as a string of 16 hexadecimal digits per hash."""
    return array_join(transform(sketch, lambda value: lpad(F.hex(value), 16, "0")), "")


def _or_empty(sketch: Column) -> Column:
    return coalesce(sketch, array())


def _evaluate_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once even if a lambda refers to it."""
    return transform(array(value), use)[0]
