"""Exact k-nearest-neighbour search over 64-bit codes, using incremental multi-index hashing.

See Norouzi, Punjani and Fleet, "Fast search in Hamming space with multi-index hashing" (CVPR 2012). Codes are split
into ``m`` segments and indexed by each. Step ``s`` of a search probes segment ``s mod m`` at radius ``s div m``.
Any code not found in steps 0 to ``s`` has a Hamming distance greater than ``s``, so a search is complete once
``s`` reaches its k-th smallest distance.
"""

import math
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    call_function,
    coalesce,
    col,
    collect_set,
    dense_rank,
    expr,
    get,
    inline,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from staranise.llm.rows import is_finite_vector
from staranise.operators.frames import constant_array, union_all
from staranise.operators.lookup import join_dimension, probe_index
from staranise.storage.scratch import materialize

CODE_BITS = 64


@dataclass(frozen=True)
class _Segments:
    """Splits a code into ``count`` segments of nearly equal width."""

    count: int

    @classmethod
    def fitting(cls, num_codes: int) -> "_Segments":
        """Choose segments of about log2(num_codes) bits, so that each bucket holds about one code."""
        return cls(max(2, math.ceil(CODE_BITS / math.log2(max(num_codes, 16)))))

    def explode(self, df: DataFrame, code_column: str) -> DataFrame:
        """Explode to one row per ``segment``, adding its ``width`` and a ``bucket`` key built from its code bits."""
        bounds = [CODE_BITS * i // self.count for i in range(self.count + 1)]
        segments = [
            {"segment": i, "shift": bounds[i], "width": bounds[i + 1] - bounds[i]}
            for i in range(self.count)
        ]
        df = df.select(
            "*",
            inline(constant_array(segments, "segment: int, shift: int, width: int")),
        )
        bits_expr = (
            f"shiftrightunsigned({code_column}, shift) & (shiftleft(1L, width) - 1)"
        )
        return df.withColumn(
            "bucket", expr(f"shiftleft(bigint(segment), 32) | ({bits_expr})")
        ).drop("shift")


def sign_code(vector: Column | str) -> Column:
    """Return a 64-bit code with bit ``i`` set if components ``i``, ``i + 64``, ... have a positive sum.

    Returns null if the vector is null or empty, or has a null or non-finite component.
    """
    vector = col(vector) if isinstance(vector, str) else vector

    def set_bit(code: Column, bit: Column) -> Column:
        indices = sequence(bit, size(vector) - 1, lit(CODE_BITS))
        total = aggregate(indices, lit(0.0), lambda acc, i: acc + vector[i])
        return code.bitwiseOR(
            call_function("shiftleft", (total > 0).cast("bigint"), bit)
        )

    bits = sequence(lit(0), least(size(vector), lit(CODE_BITS)) - 1)
    return when(
        is_finite_vector(vector), aggregate(bits, lit(0).cast("bigint"), set_bit)
    )


def nearest_codes(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 10,
    id_column: str = "id",
    code_column: str = "code",
) -> DataFrame:
    """Return each query's exact ``k`` nearest neighbours in ``corpus`` by Hamming distance.

    All queries expand their search radius together, with one index join per radius. A query finishes once its k-th
    distance is covered. Identical codes are queried and indexed once, and skewed buckets are split across tasks.

    Ties are broken by lowest id. A query in the corpus matches itself. With fewer than ``k`` rows, all are returned.
    In both inputs, rows with a null id or code are dropped and duplicates count once. Other columns are not read.

    Returns:
        A DataFrame with ``query_id``, ``rank`` (1-based), ``neighbour_id`` and ``distance``.
    """
    if k < 1:
        raise ValueError("k must be positive")

    def select_codes(df: DataFrame, *aliases: str) -> DataFrame:
        return materialize(
            df.select(id_column, col(code_column).cast("bigint")).toDF(*aliases),
            "codes",
        ).dropna()

    query_codes = select_codes(queries, "query_id", "query").distinct()
    postings = materialize(
        _smallest_k_per_group(select_codes(corpus, "id", "code"), "code", "id", k),
        "postings",
    )
    segments = _Segments.fitting(postings.count())
    index = materialize(
        segments.explode(postings, "code").select("bucket", "code", "lowest"), "index"
    )

    distance = bit_count(col("query").bitwiseXOR(col("code")))
    hit = struct(distance.alias("distance"), "id", "code").alias("hit")
    active = query_codes.select("query").distinct().withColumn("bound", lit(CODE_BITS))
    completed, previous_hits = [], []
    for radius in count():
        probes = _probe_buckets(active.select("query", "bound"), segments, radius)
        candidates = probe_index(index, probes, "bucket", distance <= col("bound"))
        hits = candidates.withColumn("id", F.explode("lowest")).select("query", hit)
        top_k = _smallest_k_per_group(
            union_all([hits, *previous_hits]), "query", "hit", k
        )

        bound = coalesce(get("lowest", k - 1)["distance"], lit(CODE_BITS))
        state = materialize(
            active.select("query")
            .join(top_k, "query", "left")
            .withColumn("bound", bound),
            "search",
        )
        is_complete = col("bound") < (radius + 1) * segments.count
        completed.append(state.filter(is_complete))
        active = state.filter(~is_complete)
        previous_hits = [active.select("query", F.explode("lowest").alias("hit"))]
        if active.isEmpty():
            break

    results = join_dimension(query_codes, union_all(completed), "query")
    ranked = results.select("query_id", posexplode("lowest").alias("place", "hit"))
    return ranked.selectExpr(
        "query_id", "place + 1 AS rank", "hit.id AS neighbour_id", "hit.distance"
    )


def _probe_buckets(queries: DataFrame, segments: _Segments, radius: int) -> DataFrame:
    """Enumerate each ``bucket`` exactly ``radius`` bits from a query's own, for the segments it must still probe."""
    steps = segments.explode(queries, "query").filter(
        radius * segments.count + col("segment") <= col("bound")
    )
    num_partitions = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    probes = steps.repartition(num_partitions, "query").withColumn("bit", lit(-1))
    for remaining_flips in reversed(range(radius)):
        higher_bits = sequence(
            col("bit") + 1, col("width") - 1 - remaining_flips, lit(1)
        )
        probes = probes.withColumn(
            "bit", F.explode(when(col("width") >= radius, higher_bits))
        )
        probes = probes.withColumn("bucket", expr("bucket ^ shiftleft(1L, bit)"))
    return probes.select("query", "bound", "bucket")


def _smallest_k_per_group(
    df: DataFrame, group_column: str, value_column: str, k: int
) -> DataFrame:
    """Collect each group's ``k`` smallest distinct values, sorted, as ``lowest``. Spark prunes before the shuffle."""
    ranked = df.withColumn(
        "place",
        dense_rank().over(Window.partitionBy(group_column).orderBy(value_column)),
    )
    return (
        ranked.filter(col("place") <= k)
        .groupBy(group_column)
        .agg(sort_array(collect_set(value_column)).alias("lowest"))
    )
