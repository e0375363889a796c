"""Character shingling, MinHash LSH banding and exact Jaccard similarity for lines, in Spark SQL."""

import math
import random
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabloop.llm.thresholds import threshold_to_ratio
from tabloop.session import get_shuffle_partitions

# Spark interprets higher-order array functions but generates code for plain columns, so shingles are hashed
# as this many columns of exploded rows. Many more would make the generated method too large for the JVM to compile.
SHINGLES_PER_ROW = 32
# Extracting a shingle takes constant time with fixed-width code units, unlike in UTF-8.
UNIT_ENCODING, UNIT_BYTES = "UTF-16LE", 2
SCREENING_MISS_RATE = 0.001
# A 1,024-bit bitmap distinguishes lines of up to about 2,000 characters. Longer lines fall through to the exact check.
BITMAP_WORDS = 16

_HASH_COLS = [f"h{n}" for n in range(SHINGLES_PER_ROW)]


@dataclass(frozen=True)
class LineSimilarity:
    """Two lines match if the Jaccard similarity of their shingle sets is at least ``threshold``.

    A shingle is ``shingle_chars`` lower-cased UTF-16 code units, and a shorter line is a single shingle.
    A pair with similarity s shares a band with probability ``1 - (1 - s ** band_rows) ** n_bands``,
    which is 0.997 at the threshold with the default settings.
    """

    threshold: float = 0.8
    shingle_chars: int = 8
    n_bands: int = 8
    band_rows: int = 3

    def __post_init__(self):
        threshold_to_ratio(self.threshold)
        if (
            min(self.shingle_chars, self.n_bands, self.band_rows) < 1
            or self.band_rows > 16
        ):
            raise ValueError(
                "shingle size and bands must be positive, and a band has 1 to 16 rows"
            )

    @property
    def _field_bits(self) -> int:
        """Bit width of one MinHash value in a packed band. The top bit of each field is always zero."""
        return min(63 // self.band_rows, 32)

    def _hashed(self, lines_df: DataFrame, hash_type: str) -> DataFrame:
        """Explode each ``line`` into rows of ``_HASH_COLS`` covering all its shingles. The first has ``first`` = 1."""
        shingle_bytes = UNIT_BYTES * self.shingle_chars
        df = lines_df.withColumn(
            "line", F.coalesce(F.encode(F.lower("line"), UNIT_ENCODING), F.lit(b""))
        )
        df = df.selectExpr(
            "*", f"greatest(length(line) - {shingle_bytes - 1}, 1) as last"
        )
        df = df.selectExpr(
            "*", f"explode(sequence(1, last, {UNIT_BYTES * SHINGLES_PER_ROW})) as first"
        )
        # The row stride is a power of two, so bitwise OR adds the offset without the overflow check of an addition.
        start_exprs = (
            f"least(first | {UNIT_BYTES * n}, last)" for n in range(SHINGLES_PER_ROW)
        )
        hash_exprs = (
            f"xxhash64(substring(line, {start}, {shingle_bytes}))"
            for start in start_exprs
        )
        if hash_type == "int":
            hash_exprs = (f"int(shiftright({sql}, 32))" for sql in hash_exprs)
        return df.selectExpr(
            "*", *(f"{sql} as {name}" for sql, name in zip(hash_exprs, _HASH_COLS))
        )

    def signatures(self, lines_df: DataFrame) -> DataFrame:
        """Return the row count (``copies``), length (``weight``) and LSH ``bands`` for each ``node``.

        Each ``node`` identifies a ``line``. A band packs the low bits of its MinHash values, so the bands
        retain the full signature.
        """
        # Each permutation of the hash space is an XOR with a mask. Drawing the masks from disjoint ranges
        # keeps two permutations from favouring the same shingle.
        n_minhashes = self.n_bands * self.band_rows
        field_bits = self._field_bits
        rng = random.Random(0)
        range_size = 2**32 // n_minhashes
        masks = [
            k * range_size + rng.randrange(1, range_size // 4) - 2**31
            for k in range(n_minhashes)
        ]
        minhashes = [
            f"min(least({', '.join(f'{name} ^ {mask}' for name in _HASH_COLS)}))"
            for mask in masks
        ]
        value_mask = 2 ** (field_bits - 1) - 1
        fields = [
            f"shiftleft({sql} & {value_mask}L, {k // self.n_bands * field_bits})"
            for k, sql in enumerate(minhashes)
        ]
        bands = ", ".join(
            " | ".join(fields[band :: self.n_bands]) for band in range(self.n_bands)
        )
        by_node = self._hashed(lines_df.select("node", "line"), "int").groupBy("node")
        agg_exprs = (
            "count_if(first = 1) copies",
            f"max(last) div {UNIT_BYTES} + 1 weight",
            f"array({bands}) bands",
        )
        return by_node.agg(*map(F.expr, agg_exprs))

    def may_be_alike(self, left: str, right: str) -> str:
        """Return a SQL prefilter on two full signatures, with a false negative rate below ``SCREENING_MISS_RATE``."""
        n = self.n_bands * self.band_rows
        p = self.threshold
        field_bits = self._field_bits
        binomial_cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n)
        )
        # Adding all ones to a field carries into its top bit unless the field is zero. One term per MinHash
        # value instead of one per band would make the join's generated method too large for the JVM to compile.
        lsb_mask = sum(1 << row * field_bits for row in range(self.band_rows))
        msb_mask = lsb_mask << field_bits - 1
        mismatch_exprs = (
            f"bit_count((({left}[{band}] ^ {right}[{band}]) + {msb_mask - lsb_mask}L) & {msb_mask}L)"
            for band in range(self.n_bands)
        )
        return f"{' + '.join(mismatch_exprs)} <= {n - sum(prob <= SCREENING_MISS_RATE for prob in binomial_cdf)}"

    def shingle_sets(self, lines_df: DataFrame) -> DataFrame:
        """Replace each row's ``line`` with its distinct ``shingles``. The other columns must form a unique key."""
        # Build each block inside a generator so it runs in generated code. The aggregate would box every hash.
        blocks_df = self._hashed(lines_df, "long").withColumn(
            "block", F.explode(F.array(F.array(*_HASH_COLS)))
        )
        shingles = F.array_distinct(F.flatten(F.collect_list("block"))).alias(
            "shingles"
        )
        return blocks_df.groupBy(*lines_df.drop("line").columns).agg(shingles)

    def shingle_rows(self, lines_df: DataFrame) -> DataFrame:
        """Return one row per ``node`` and distinct ``shingle`` of its ``line``, with the set's ``size``."""
        sets_df = self.shingle_sets(
            lines_df.repartition(get_shuffle_partitions(lines_df.sparkSession), "node")
        )
        return sets_df.withColumn("size", F.size("shingles")).selectExpr(
            "node", "size", "explode(shingles) as shingle"
        )

    def outlines(self, lines_df: DataFrame) -> DataFrame:
        """Return each ``node``'s ``outline``: its set ``size`` and a bitmap in which every shingle toggles one bit."""
        bits_df = self.shingle_rows(lines_df).selectExpr(
            "node",
            f"pmod(shiftright(shingle, 6), {BITMAP_WORDS}) as word",
            "shiftleft(1L, int(shingle & 63)) as bit",
        )
        word_exprs = ", ".join(
            f"bit_xor(if(word = {n}, bit, 0)) as w{n}" for n in range(BITMAP_WORDS)
        )
        return bits_df.groupBy("node").agg(
            F.expr(f"struct(count(*) as size, {word_exprs}) as outline")
        )

    def can_be_alike(self, left: str, right: str) -> str:
        """Return a SQL prefilter on two ``outline`` bitmaps.

        It has no false negatives, because every differing bit implies a differing shingle.
        """
        numerator, denominator = threshold_to_ratio(self.threshold)
        hamming_distance = " + ".join(
            f"bit_count({left}.w{n} ^ {right}.w{n})" for n in range(BITMAP_WORDS)
        )
        return f"{denominator + numerator}L * ({hamming_distance}) <= {denominator - numerator}L * ({left}.size + {right}.size)"

    def are_alike(self, left: str, right: str) -> str:
        """Return a SQL predicate for the exact Jaccard check on two shingle sets, using integer arithmetic."""
        numerator, denominator = threshold_to_ratio(self.threshold)
        left_size = f"size({left})"
        right_size = f"size({right})"
        overlap = f"({left_size} - size(array_except({left}, {right})))"
        size_filter = f"{denominator}L * least({left_size}, {right_size}) >= {numerator}L * greatest({left_size}, {right_size})"
        return f"if({size_filter}, {numerator + denominator}L * {overlap} >= {numerator}L * ({left_size} + {right_size}), false)"
