"""MinHash signatures and exact Jaccard similarity over character shingles of lines, using only DataFrame functions."""

import random
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    encode,
    explode_outer,
    expr,
    first,
    lit,
    size,
    struct,
    xxhash64,
)

from lapframe.llm.corpus import force_eval_before_explode, unchecked_arithmetic
from lapframe.llm.similarity import SimilarityMeasure

# Aggregate shingles in batches to amortize the cost of looking up and updating a line's signature.
SHINGLES_PER_ROW = 16

# Each batch starts from the minima of the line's prefix. It rarely lowers them, which helps CPU branch prediction.
PREFIX_SHINGLES = 32


@dataclass(frozen=True)
class LineHashing:
    """Similarity threshold and LSH banding. The defaults give 99.1% recall at the threshold and 99.99% at 0.9."""

    shingle_chars: int = 8
    threshold: float = 0.8
    bands: int = 9
    rows: int = 4
    seed: int = 42

    def sketches(self, lines: DataFrame) -> DataFrame:
        """Return ``copies`` and ``bands`` for each ``digest``. Lines are deduplicated before shingling."""
        distinct_lines = lines.groupBy("digest.high", "digest.low").agg(
            F.count("*").alias("copies"), first("text").alias("text")
        )
        prefix_shingles = self._shingles("1", PREFIX_SHINGLES)
        prefix_minima = {
            f"ceiling{i}": expr(
                f"least({_hash_products_sql(prefix_shingles, multiplier)})"
            )
            for i, multiplier in enumerate(self._factors())
        }
        batch_starts = expr(
            f"sequence(least({1 + 2 * PREFIX_SHINGLES}, last), last, {2 * SHINGLES_PER_ROW})"
        )
        shingle_cols = {
            f"shingle{i}": expr(sql)
            for i, sql in enumerate(self._shingles("first", SHINGLES_PER_ROW))
        }
        # Spark evaluates each hash once as a common subexpression, without having to pass it to every aggregate.
        min_aggs = [
            expr(
                f"min(least(ceiling{i}, {_hash_products_sql(shingle_cols, multiplier)})) AS min{i}"
            )
            for i, multiplier in enumerate(self._factors())
        ]
        # Integer overflow in the hash products is intentional.
        with unchecked_arithmetic(lines):
            signatures = (
                distinct_lines.select(
                    "high", "low", "copies", encode("text", "UTF-16LE").alias("units")
                )
                .selectExpr(
                    "*",
                    f"greatest(length(units) - {2 * self.shingle_chars - 1}, 1) AS last",
                )
                # Referencing each prefix minimum twice in one projection makes codegen give it its own method.
                # A single method holding all of them would be too large to compile.
                .withColumns(
                    {
                        **prefix_minima,
                        "firsts": force_eval_before_explode(
                            list(prefix_minima.values()), batch_starts
                        ),
                    }
                )
                # A plain explode would add a filter for empty arrays, which recomputes all prefix minima.
                .withColumn("first", explode_outer("firsts"))
                .withColumns(shingle_cols)
                .groupBy("high", "low", "copies")
                .agg(*min_aggs)
            )
        band_keys = (
            xxhash64(
                lit(band), *(f"min{band * self.rows + row}" for row in range(self.rows))
            )
            for band in range(self.bands)
        )
        return signatures.select(
            struct("high", "low").alias("digest"),
            "copies",
            array(*band_keys).alias("bands"),
        )

    def measure(self) -> SimilarityMeasure:
        """Return the exact Jaccard similarity measure for pairs of lines."""
        return SimilarityMeasure(self.threshold, self._compare, self._shingle_shares)

    def _factors(self) -> list[int]:
        """Return one odd multiplier per signature value. Each defines a permutation of the 32-bit hashes."""
        rng = random.Random(self.seed)
        return [rng.getrandbits(31) | 1 for _ in range(self.bands * self.rows)]

    def _shingles(self, start_sql: str, count: int) -> list[str]:
        """Build SQL for ``count`` shingles of ``units`` from byte ``start_sql``, padding with the last shingle."""
        # String slicing is linear in the offset, so slice fixed-width code units instead.
        return [
            f"substr(units, least({start_sql} + {2 * i}, last), {2 * self.shingle_chars})"
            for i in range(count)
        ]

    def _shingle_hashes(self, text_col: str) -> Column:
        """Return the shingle hashes of a text column, including duplicates.

        The encoded text is bound to a lambda variable to avoid copying its bytes for every shingle.
        """
        shingle_bytes = 4 * self.shingle_chars
        starts_sql = (
            f"sequence(1, greatest(length(points) - {shingle_bytes - 1}, 1), 4)"
        )
        hashes_sql = f"transform({starts_sql}, start -> xxhash64(substr(points, start, {shingle_bytes})))"
        return expr(
            f"transform(array(encode({text_col}, 'UTF-32')), points -> {hashes_sql})[0]"
        )

    def _compare(self, pairs: DataFrame) -> DataFrame:
        hashed_pairs = pairs.withColumns(
            {name: self._shingle_hashes(name) for name in ("left_text", "right_text")}
        )
        # array_union preserves first-occurrence order, so a sentinel between the sides also gives the left set's size.
        set_stats = hashed_pairs.selectExpr(
            "left",
            "right",
            "array_union(concat(left_text, array(0L)), right_text) AS marked",
            "size(array_except(left_text, right_text)) AS left_only",
        )
        intersection_size = "array_position(marked, 0L) - 1 - left_only"
        return set_stats.selectExpr(
            "left", "right", f"({intersection_size}) / (size(marked) - 1) AS similarity"
        )

    def _shingle_shares(self, texts: DataFrame) -> DataFrame:
        # Repartition by node first so the exploded shingles can be grouped by node without a shuffle.
        shingle_sets = texts.repartition("node").withColumn(
            "text", array_distinct(self._shingle_hashes("text"))
        )
        shingle_sets = shingle_sets.withColumn("share", 1 / size("text"))
        return shingle_sets.select(
            "node", "component", explode_outer("text").alias("shingle"), "share"
        )


def _hash_products_sql(shingles: Iterable[str], multiplier: int) -> str:
    return ", ".join(f"hash({shingle}) * {multiplier}" for shingle in shingles)
