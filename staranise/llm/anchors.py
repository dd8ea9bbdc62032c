"""Find all pairs of 64-bit fingerprints within a Hamming distance using the anchor points algorithm.

Based on Afrati et al., "Fuzzy joins using MapReduce" (ICDE 2012). The anchors are the codewords of a Hamming code,
whose covering radius is 1: every bit string has exactly one *home* anchor within one bit. A string within ``d`` bits
of another is therefore within ``1 + d`` bits of the other's home anchor, which serves as the join key.
"""

import math
import operator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_count, col, explode, shiftrightunsigned

from staranise.operators.frames import constant_array
from staranise.operators.lookup import probe_index
from staranise.storage.scratch import materialize

COVERING_RADIUS = 1

# Estimated cost of shuffling one replica, measured in fingerprint comparisons.
_REPLICA_COST = 50


@dataclass(frozen=True)
class HammingCode:
    """A covering code of length ``2 ** parity_bits - 1``. Each set bit ``i`` XORs ``i + 1`` into the syndrome.

    Attributes:
        parity_bits: 5 gives 2^26 anchors, 156 of them within a fingerprint's search radius at distance 2. 6 gives
            2^57 anchors and 652 within the radius, which is cheaper above about ten billion distinct fingerprints.
    """

    parity_bits: int = 5

    def __post_init__(self) -> None:
        if not 2 <= self.parity_bits <= 6:
            raise ValueError("parity_bits must be between 2 and 6")

    @classmethod
    def fitting(cls, num_fingerprints: int, max_distance: int) -> "HammingCode":
        """Choose the cheaper code for the input size. The longer code needs more replicas but fewer comparisons."""
        return min(
            (cls(5), cls(6)), key=lambda code: code.cost(num_fingerprints, max_distance)
        )

    @property
    def length(self) -> int:
        """The codeword length in bits."""
        return (1 << self.parity_bits) - 1

    def cost(self, num_fingerprints: int, max_distance: int) -> float:
        """Estimate the cost per fingerprint, in comparisons, assuming uniformly distributed fingerprints."""
        hamming_ball_size = sum(
            math.comb(self.length, bits)
            for bits in range(COVERING_RADIUS + max_distance + 1)
        )
        num_replicas = hamming_ball_size / 2**self.parity_bits
        num_anchors = 2 ** (self.length - self.parity_bits)
        return num_replicas / 2 * (_REPLICA_COST + num_fingerprints / num_anchors)

    def fold(self, fingerprint: Column) -> Column:
        """XOR-fold the fingerprint to the codeword length.

        Folding never increases a distance. Unlike truncation, it avoids skew from near-duplicates colliding.
        """
        parts = [
            shiftrightunsigned(fingerprint, shift)
            for shift in range(0, 64, self.length)
        ]
        return reduce(lambda a, b: a.bitwiseXOR(b), parts).bitwiseAND(
            (1 << self.length) - 1
        )

    def syndrome(self, bit_string: Column) -> Column:
        """Return 0 for an anchor, otherwise the 1-based position of the bit that differs from the home anchor."""
        parity_masks = [
            sum(1 << bit for bit in range(self.length) if (bit + 1) >> i & 1)
            for i in range(self.parity_bits)
        ]
        return sum(
            bit_count(bit_string.bitwiseAND(mask)) % 2 * (1 << i)
            for i, mask in enumerate(parity_masks)
        )

    def steps_to_anchors(self, syndrome: Column, radius: int) -> Column:
        """Return the XOR masks with at most ``radius`` set bits that map a string with this syndrome to an anchor."""
        masks_by_syndrome = [{"steps": []} for _ in range(self.length + 1)]
        for weight in range(radius + 1):
            for bits in combinations(range(1, self.length + 1), weight):
                masks_by_syndrome[reduce(operator.xor, bits, 0)]["steps"].append(
                    sum(1 << (bit - 1) for bit in bits)
                )
        return constant_array(masks_by_syndrome, "steps: array<bigint>")[syndrome][
            "steps"
        ]


def find_close_pairs(
    fingerprints: DataFrame, max_distance: int, code: HammingCode | None = None
) -> DataFrame:
    """Return each pair of fingerprints that differ in at most ``max_distance`` bits, exactly once.

    Args:
        fingerprints: Distinct 64-bit integers in the column ``fingerprint``. Because they are distinct, each has a
            bounded number of matches: 2,080 at distance 2.
        max_distance: The Hamming distance threshold. Each extra bit multiplies the anchors to probe by about seven.
        code: The code that defines the anchors, chosen by input size by default. All codes find the same pairs.

    Returns:
        The two fingerprints of each pair, as ``resident`` (index side) and ``visitor`` (probe side).
    """
    code = code or HammingCode.fitting(fingerprints.count(), max_distance)
    folded = fingerprints.select(
        "fingerprint", code.fold(col("fingerprint")).alias("string")
    )
    decoded = folded.withColumn("syndrome", code.syndrome(col("string")))
    home_anchor = col("string").bitwiseXOR(
        code.steps_to_anchors(col("syndrome"), COVERING_RADIUS)[0]
    )
    decoded = materialize(decoded.withColumn("home", home_anchor), "homes")

    anchor_index = decoded.select(
        col("home").alias("anchor"), col("fingerprint").alias("resident")
    )
    anchor_masks = code.steps_to_anchors(
        col("syndrome"), COVERING_RADIUS + max_distance
    )
    num_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    replicas = decoded.repartition(num_partitions, "fingerprint").withColumn(
        "step", explode(anchor_masks)
    )
    probes = replicas.select(
        col("string").bitwiseXOR(col("step")).alias("anchor"),
        "home",
        col("fingerprint").alias("visitor"),
    )
    # A pair matches at both home anchors. Compare only at the higher one to avoid shuffling replicas to lower anchors.
    probes = probes.filter("anchor >= home").selectExpr(
        "anchor", "visitor", "anchor = home AS at_home"
    )
    is_close = bit_count(col("resident").bitwiseXOR(col("visitor"))) <= max_distance
    is_canonical_pair = ~col("at_home") | (col("resident") < col("visitor"))
    return probe_index(
        anchor_index, probes, "anchor", is_close & is_canonical_pair
    ).select("resident", "visitor")
