"""Point-in-time filtering of web captures against blocklists and allowlists, using only DataFrame operations.

A list entry's *pattern* is a domain, which also matches its subdomains, optionally followed by whole path segments:
``example.org`` or ``example.org/forum/offers``. Schemes, user names, ports, queries and fragments are ignored.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_remove,
    btrim,
    coalesce,
    col,
    concat_ws,
    element_at,
    explode,
    expr,
    lag,
    lead,
    least,
    lit,
    lower,
    min_by,
    nullif,
    regexp_count,
    regexp_extract,
    replace,
    sequence,
    size,
    split,
    struct,
    substring_index,
    try_url_decode,
    when,
    zeroifnull,
)

from staranise.llm.rows import pack_rows, unpack_rows
from staranise.operators.frames import evaluate_once
from staranise.operators.lookup import join_dimension
from staranise.storage.scratch import materialize

BLOCK, ALLOW, REMOVE = "block", "allow", "remove"

# Matches the scheme, user info, host (group 1), port, path (group 2), and any query or fragment.
_URL = (
    r"(?s)^\s*+(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?+(?:[^/\\?#]*@)?+"
    r"(\[[0-9A-Fa-f:.]++\]|[^/\\?#:@\[\]\s]++)(?::[0-9]*+)?+([/\\][^?#]*?)?(?:[?#].*+|\s*+)$"
)
_IP_ADDRESS = r"^([0-9.]+|\[.*\])$"


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert dated list entries into validity intervals.

    An entry is valid from its date until the next entry for the same list and pattern. Within a day, ``block`` takes
    precedence over ``allow``, and ``allow`` over ``remove``. Repeating the current action is a no-op. An undated
    entry has an unbounded start. Entries with an unparseable pattern or unknown action are ignored. A null list
    name is treated as its own list.

    Args:
        entries: ``list_name``, ``pattern``, ``action`` (block, allow or remove) and ``listed_on``, a date.

    Returns:
        ``list_name``, the normalised ``pattern``, ``action``, ``valid_from``, and the exclusive ``valid_to``. An
        unbounded start or end is null.
    """
    precedence = [REMOVE, ALLOW, BLOCK]
    parsed = _with_url_parts(
        entries.select("list_name", "pattern", "action", "listed_on"), col("pattern")
    )
    normalised = parsed.select(
        "list_name",
        _pattern(col("labels"), col("segments")).alias("pattern"),
        col("listed_on").cast("date").alias("valid_from"),
        array_position(lit(precedence), lower("action")).cast("int").alias("strength"),
    )
    # Deduplicate to one row per day to bound the window partition size, however often a pattern is listed.
    daily = normalised.filter("pattern IS NOT NULL AND strength > 0").groupBy(
        "list_name", "pattern", "valid_from"
    )
    daily = daily.agg(element_at(lit(precedence), F.max("strength")).alias("action"))

    window = Window.partitionBy("list_name", "pattern").orderBy(
        col("valid_from").asc_nulls_first()
    )
    changes = daily.withColumn(
        "before", lag("action", default=REMOVE).over(window)
    ).filter("action != before")
    intervals = changes.withColumn("valid_to", lead("valid_from").over(window))
    return intervals.filter(col("action") != REMOVE).select(
        "list_name", "pattern", "action", "valid_from", "valid_to"
    )


def filter_captures(
    captures: DataFrame,
    entries: DataFrame,
    url_column: str = "url",
    time_column: str = "fetched_at",
) -> DataFrame:
    """Classify each capture using the most specific list entry in effect on its fetch date.

    Specificity is ranked by domain length, then path length. Ties go to block entries, then to the first list by
    name. The lookup runs once per distinct URL and date, and the lists may be of any size.

    A capture with a null timestamp is matched against the open-ended entries. A capture whose URL is null or has no
    host is marked ``malformed`` and not kept. Duplicate rows get the same result.

    Args:
        captures: The web captures. Dates are derived in the session time zone.
        entries: The list entries, as described in ``validity_intervals``.
        url_column: Name of the URL column. The scheme is optional.
        time_column: Name of a timestamp or date column.

    Returns:
        All input rows, with these columns added or replaced: ``verdict`` (block, allow, unlisted or malformed),
        ``kept``, and the matched entry's ``list_name``, ``pattern`` and ``valid_from``.
    """
    intervals = materialize(validity_intervals(entries), "intervals")
    max_labels, max_segments = intervals.select(
        zeroifnull(F.max(size(split(substring_index("pattern", "/", 1), r"\.")))),
        zeroifnull(F.max(regexp_count("pattern", lit("/")))),
    ).first()

    # No pattern exceeds these lengths, so truncating a URL to them cannot change its verdict.
    n_labels = least(size("labels"), lit(max(max_labels, 1)))
    lookup_key = struct(
        F.slice("labels", -n_labels, n_labels).alias("labels"),
        F.slice("segments", 1, max_segments).alias("segments"),
        coalesce("day", expr("DATE '9999-12-31'")).alias("day"),
    )
    packed = _with_url_parts(
        pack_rows(captures, day=col(time_column).cast("date")), col("row")[url_column]
    )
    packed = packed.select(
        "row", when(col("labels").isNotNull(), lookup_key).alias("request")
    )

    decisions = materialize(
        _join_effective_entries(
            packed.select("request").dropna().distinct(), intervals
        ),
        "decisions",
    )
    verdict = when(col("request").isNull(), "malformed").otherwise(
        coalesce("entry.action", lit("unlisted"))
    )
    return unpack_rows(
        join_dimension(packed, decisions, "request"),
        verdict=verdict,
        kept=verdict.isin(ALLOW, "unlisted"),
        **{name: col("entry")[name] for name in ("list_name", "pattern", "valid_from")},
    )


def _join_effective_entries(requests: DataFrame, intervals: DataFrame) -> DataFrame:
    """As-of join each request's candidate patterns to the validity intervals and keep the most specific match."""
    candidates = requests.withColumn(
        "n_labels", explode(sequence(lit(1), size("request.labels")))
    )
    candidates = candidates.withColumn(
        "n_segments", explode(sequence(lit(0), size("request.segments")))
    )
    labels = F.slice("request.labels", -col("n_labels"), col("n_labels"))
    candidates = candidates.withColumn(
        "pattern", _pattern(labels, F.slice("request.segments", 1, col("n_segments")))
    )

    is_effective = expr(
        "coalesce(valid_from <= request.day, true) AND coalesce(request.day < valid_to, true)"
    )
    matches = join_dimension(
        materialize(candidates, "candidates"),
        intervals,
        "pattern",
        "inner",
        is_effective,
    )
    sort_key = struct(
        -col("n_labels"), -col("n_segments"), col("action") != BLOCK, "list_name"
    )
    entry = struct("action", "list_name", "pattern", "valid_from")
    return matches.groupBy("request").agg(min_by(entry, sort_key).alias("entry"))


def _with_url_parts(df: DataFrame, url: Column) -> DataFrame:
    """Add host ``labels`` (null if there is no host) and path ``segments``. An IP address is a single label."""
    host = btrim(lower(regexp_extract(url, _URL, 1)), lit("."))
    df = evaluate_once(
        df, {"host": nullif(host, lit("")), "path": regexp_extract(url, _URL, 2)}
    )
    # Decode percent-encoding so it cannot bypass a listed path. A plus sign in a path is literal, not a space.
    path = coalesce(try_url_decode(replace("path", lit("+"), lit("%2B"))), "path")
    labels = when(col("host").rlike(_IP_ADDRESS), array("host")).otherwise(
        split("host", r"\.")
    )
    return df.withColumns(
        {"labels": labels, "segments": array_remove(split(path, r"[/\\]"), "")}
    )


def _pattern(labels: Column, segments: Column) -> Column:
    return when(labels.isNotNull(), concat_ws("/", array_join(labels, "."), segments))
