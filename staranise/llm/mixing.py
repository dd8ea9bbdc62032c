"""Mix sources to target weights with Pareto order sampling, using only DataFrame operations.

The method follows Rosén, "On sampling with probability proportional to size" (1997).
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    create_map,
    explode,
    floor,
    get,
    greatest,
    inline_outer,
    least,
    lit,
    log1p,
    monotonically_increasing_id,
    regexp_count,
    sequence,
    shiftrightunsigned,
    struct,
    to_json,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from staranise.functions.logic import is_true
from staranise.llm.rows import pack_rows, unpack_rows
from staranise.operators.frames import evaluate_once
from staranise.operators.lookup import join_dimension
from staranise.operators.running import with_running_totals
from staranise.storage.scratch import materialize

# Adds a ``weight`` column to a DataFrame that has one row per source, with ``source`` and ``source_size``.
Weighting = Callable[[DataFrame], DataFrame]


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(r"\S+")), lit(0)).cast("bigint")


def named_weights(
    weights: Mapping[str, float], default_weight: float = 0.0
) -> Weighting:
    """Build a weighting that looks up sources by name. Unlisted and null sources get ``default_weight``."""

    def add_weights(sources: DataFrame) -> DataFrame:
        weight_map = create_map(
            *[
                lit(item)
                for name, weight in weights.items()
                for item in (name, float(weight))
            ]
        )
        return sources.withColumn(
            "weight",
            coalesce(try_element_at(weight_map, "source"), lit(default_weight)),
        )

    return add_weights


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Build a weighting that assigns ``weights`` round-robin to sources in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        ranked = with_running_totals(
            sources, [], [col("source").asc_nulls_last()], {"sources": lit(1)}
        )
        index = ((col("running_sources") - 1) % len(weights)).cast("int")
        return ranked.select(
            *sources.columns,
            get(lit([float(weight) for weight in weights]), index).alias("weight"),
        )

    return add_weights


def source_targets(sources: DataFrame, share: float, max_copies: int) -> DataFrame:
    """Add each source's ``target`` by allocating ``share`` times the total ``source_size`` by ``weight``.

    Targets are capped at ``max_copies`` times the source size, and the excess is redistributed by weight.
    Sources reach their caps in order of size / weight. Assuming the first n are capped gives a candidate
    allocation per unit of weight for the rest; the correct allocation is the maximum over all n.
    """
    max_target = (col("source_size") * max_copies).cast("double")
    order = [col("source_size") / col("weight"), col("source")]
    measures = {"size": col("source_size"), "weight": col("weight")}
    cumulative = with_running_totals(sources.filter("weight > 0"), [], order, measures)

    budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    remaining_budget = budget - (col("running_size") - col("source_size")) * max_copies
    remaining_weight = col("total_weight") - col("running_weight") + col("weight")
    size_per_weight = (
        cumulative.agg(F.max(try_divide(remaining_budget, remaining_weight))).first()[0]
        or 0.0
    )
    return sources.withColumn(
        "target", least(max_target, greatest("weight", lit(0.0)) * size_per_weight)
    )


def mix_sources(
    docs: DataFrame,
    weighting: Weighting,
    size: Column,
    share: float = 1.0,
    max_copies: int = 3,
    preference: Callable[[Column], Column] = log1p,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Compute the number of copies of each document needed for every source to meet its target size.

    If a source's target is 2.4 times its size, every document gets two guaranteed copies. The remaining 0.4 is
    sampled: each document has an inclusion probability proportional to its preference, capped at 1, and is ranked
    by its random odds divided by its inclusion odds. The sample has a fixed quota in units of ``size``, and the
    lowest ranks are selected until it is met, so a source misses its target by at most half a document.

    Random draws are hash-based, so results are deterministic regardless of partitioning. Rows with the same id
    (including null), source and size share a draw; if they tie at the cutoff, only as many as fit are selected. Null
    is a regular source. A null size counts as 0, and documents with zero size or preference are never sampled.

    Args:
        docs: Input documents. They are scanned twice, and shuffled only if there are too many sources to broadcast.
            Rows tied at a sample's cutoff are scanned once more and sorted.
        weighting: Function that assigns a weight to each source.
        size: Document size expression, such as ``word_count("text")``. Use ``lit(1)`` to mix by document count.
        share: Size of the mix relative to the total input size.
        max_copies: Maximum number of copies per document.
        preference: Computes a document's relative sampling weight from its size or any other column. The default
            slightly favours whole articles over fragments.
        seed: Random seed for sampling.
        id_column: Document id column, used in the sampling hash.
        source_column: Column containing the source name.

    Returns:
        All input rows, with these columns added or replaced: ``size``, ``source_size``, ``target`` (per source),
        ``inclusion`` (probability of one copy beyond the guaranteed ones), ``copies`` and ``taken`` (copies * size).
    """
    size = coalesce(size.cast("bigint"), lit(0))
    # Wrap the source in a struct to make the join key null-safe.
    stratum = struct(col(source_column).alias("source"))
    sampling_fields = transform(
        array(size),
        lambda doc_size: struct(
            stratum.alias("stratum"),
            doc_size.alias("size"),
            greatest(preference(doc_size).cast("double"), lit(0.0)).alias("preference"),
            _hash_to_uniform(
                xxhash64(lit(seed), id_column, source_column, doc_size)
            ).alias("draw"),
        ),
    )
    sampling_units = materialize(
        docs.select(inline_outer(sampling_fields)), "mix_units"
    )

    preference_sizes = materialize(
        sampling_units.groupBy("stratum", "preference").agg(
            F.sum("size").alias("size")
        ),
        "mix_grades",
    )
    plan = _build_sampling_plan(preference_sizes, weighting, share, max_copies)
    plan = materialize(
        plan.join(_inclusion_rates(preference_sizes, plan), "stratum", "left"),
        "mix_rates",
    )
    plan = materialize(
        plan.join(_rank_cutoffs(sampling_units, plan), "stratum", "left"), "mix_cutoffs"
    )

    rows = pack_rows(docs, described=sampling_fields).select(
        "row", inline_outer("described")
    )
    rows = evaluate_once(
        _draw_sample(rows, plan), {"copies": col("certain") + col("drawn").cast("int")}
    )
    return unpack_rows(
        rows,
        **{name: col(name) for name in ("size", "source_size", "target")},
        inclusion=_inclusion_probability(),
        copies=col("copies"),
        taken=col("copies") * col("size"),
    )


def repeat_copies(mixed: DataFrame) -> DataFrame:
    """Explode the output of ``mix_sources`` into one row per copy, with a zero-based ``copy`` index."""
    copy_indices = F.slice(sequence(lit(0), "copies"), 1, col("copies"))
    return mixed.withColumn("copy", explode(copy_indices))


def _build_sampling_plan(
    preference_sizes: DataFrame, weighting: Weighting, share: float, max_copies: int
) -> DataFrame:
    """Compute each source's target, guaranteed copies per document (``certain``) and remaining sample ``quota``."""
    sources = preference_sizes.groupBy("stratum").agg(
        F.sum("size").alias("source_size")
    )
    sources = materialize(
        sources.withColumn("source", col("stratum.source")), "mix_sources"
    )
    targets = source_targets(
        materialize(weighting(sources), "mix_weights"), share, max_copies
    )
    guaranteed_copies = coalesce(
        floor(try_divide("target", "source_size")), lit(0)
    ).cast("int")
    quota = col("target") - guaranteed_copies * col("source_size")
    return targets.select(
        "stratum",
        "source_size",
        "target",
        guaranteed_copies.alias("certain"),
        quota.alias("quota"),
    )


def _inclusion_rates(preference_sizes: DataFrame, plan: DataFrame) -> DataFrame:
    """Compute each source's probability per unit of preference so that the expected sample size equals its quota.

    The highest-preference documents reach probability 1 first, and the excess is redistributed. Capping all documents
    above a given preference yields a candidate rate for the rest; the correct ``rate`` is the maximum of these.
    """
    # Sum as decimal so the result does not depend on row order.
    measures = {
        "size": col("size"),
        "mass": (col("size") * col("preference")).cast("decimal(38, 12)"),
    }
    cumulative = with_running_totals(
        preference_sizes.filter("preference > 0"),
        ["stratum"],
        [col("preference")],
        measures,
    )
    remaining_quota = col("quota") - (col("total_size") - col("running_size"))
    rate = try_divide(remaining_quota, col("running_mass").cast("double"))
    return (
        join_dimension(cumulative, plan, "stratum")
        .groupBy("stratum")
        .agg(F.max(rate).alias("rate"))
    )


def _rank_cutoffs(sampling_units: DataFrame, plan: DataFrame) -> DataFrame:
    """Find the cutoff (``last_rank``) that brings each source's sample closest to its quota.

    If only some of the rows tied at the cutoff fit, ``places`` is the number to select.
    """
    eligible = join_dimension(sampling_units, plan, "stratum").filter(_is_eligible())
    by_rank = eligible.groupBy("stratum", "quota", _sampling_rank().alias("rank"))
    ranked = by_rank.agg(F.sum("size").alias("size"), count("*").alias("tied"))
    cumulative = with_running_totals(
        ranked, ["stratum"], [col("rank")], {"size": col("size")}
    )
    remaining_quota = col("quota") - (col("running_size") - col("size"))
    n_slots = floor(remaining_quota / col("size") * col("tied") + 0.5)
    selected = cumulative.filter(n_slots > 0).withColumn(
        "places", when(n_slots < col("tied"), n_slots)
    )
    return selected.groupBy("stratum").agg(
        F.max("rank").alias("last_rank"), F.max("places").alias("places")
    )


def _draw_sample(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Join each row to its source's sampling plan and flag the sampled rows in ``drawn``."""
    joined = join_dimension(rows, plan, "stratum")
    flagged = joined.withColumn(
        "drawn", is_true(_is_eligible() & (_sampling_rank() <= col("last_rank")))
    )
    if plan.dropna(subset="places").isEmpty():
        return flagged

    is_tied = is_true(
        col("places").isNotNull() & (_sampling_rank() == col("last_rank"))
    )
    # Break ties by content hash. The generated id only distinguishes identical rows so they can be split into slices.
    tie_breakers = {
        "content": xxhash64(to_json("row")),
        "number": monotonically_increasing_id(),
    }
    ties = materialize(joined.filter(is_tied).withColumns(tie_breakers), "mix_ties")
    ranked_ties = with_running_totals(
        ties, ["stratum"], [col(name) for name in tie_breakers], {"rows": lit(1)}
    )
    resolved_ties = ranked_ties.withColumn(
        "drawn", col("running_rows") <= col("places")
    )
    return flagged.filter(~is_tied).unionByName(resolved_ties.select(flagged.columns))


def _hash_to_uniform(hash_value: Column) -> Column:
    """Map a 64-bit hash to a uniform value in the open interval (0, 1)."""
    return (shiftrightunsigned(hash_value, 12) + 0.5) / float(1 << 52)


def _inclusion_probability() -> Column:
    return least(zeroifnull(col("rate") * col("preference")), lit(1.0))


def _is_eligible() -> Column:
    return (col("size") > 0) & (_inclusion_probability() > 0)


def _sampling_rank() -> Column:
    """Return the Pareto rank: random odds divided by inclusion odds, which is 0 at inclusion probability 1."""
    draw = col("draw")
    inclusion = _inclusion_probability()
    return try_divide(draw * (1 - inclusion), (1 - draw) * inclusion)
