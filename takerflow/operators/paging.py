"""Batch evaluation of paginated time range requests.

A range join would pair every request for a busy market with that market's entire history. Instead,
days are split into *slots*, per-slot row counts identify the slots that may contain a page, and
only the rows in those slots are numbered. Each request resolves its range bounds to row positions,
then joins only to the small chunks of positions that cover its page. Sorting cost therefore scales
with the candidate slots, regardless of history length or range width, and the results themselves
are never shuffled.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from takerflow.functions import ColumnOrName
from takerflow.functions.numbers import floor_div
from takerflow.operators.joins import lookup_join, salted_join
from takerflow.operators.numbering import (
    row_index_in_partition,
    compute_partition_offset,
    sort_evenly,
)
from takerflow.operators.sizing import is_skewed, estimate_num_tasks
from takerflow.workspace import materialize, repartition_for_expansion

CHUNK_BITS = 5
# Sentinel greater than any row's timestamp.
OPEN_END = 2**62
# A day's slots must fit in a single 64-bit mask.
MOST_SLOTS_PER_DAY = 60


def fetch_pages(
    df: DataFrame,
    requests: DataFrame,
    keys: Sequence[str],
    tie_order: Sequence[ColumnOrName],
    day_length: int,
    merge_copies: Callable[[DataFrame], DataFrame] | None = None,
    slots_per_day: int = 1,
) -> DataFrame:
    """Return each request's page of matching rows, with the request's columns and ``row_no``.

    Args:
        df: The key columns, an integer timestamp ``at``, and any value columns.
        requests: ``request_id``, the key columns, the time bounds ``first`` and ``last``
            (inclusive, null if unbounded), the offset ``skip``, the limit ``take``, and
            ``newest_first``.
        keys: Join keys between rows and requests.
        tie_order: Tiebreakers for rows with the same timestamp, oldest first.
        day_length: Length of a day in the unit of ``at``. Does not affect the result.
        merge_copies: Optional function that deduplicates identical rows. It receives only the
            candidate rows, with a numeric group id in place of their keys, and may be reapplied to
            its own output.
        slots_per_day: A divisor of ``day_length``, at most ``MOST_SLOTS_PER_DAY``. Does not affect
            the result, but more slots leave fewer rows to sort.
    """
    value_cols = [name for name in df.columns if name not in keys]
    slot_length = day_length // slots_per_day
    bucketed = df.withColumns(
        {
            "day": floor_div(F.col("at"), day_length),
            "slot": floor_div(F.col("at"), slot_length),
        }
    )
    candidate_days = materialize(
        _find_candidate_days(bucketed, requests, keys, slot_length, slots_per_day)
    )
    mask = _bit_mask(F.col("slot"), slots_per_day)
    candidate_rows = (
        lookup_join(bucketed, candidate_days, [*keys, "day"])
        .filter(mask.bitwiseAND(F.col("slots")) != 0)
        .select(
            "group",
            *value_cols,
            (mask.bitwiseAND(F.col("crowded_slots")) != 0).alias("crowded"),
        )
    )
    markers = _build_range_markers(requests, keys).withColumn("day", F.lit(OPEN_END))
    markers = lookup_join(markers, candidate_days, [*keys, "day"]).select(
        "group", "at", "request"
    )
    order = ["group", "at", F.asc_nulls_first("request"), *tie_order]
    if merge_copies:
        entries = _merge_and_range_partition(
            candidate_rows, markers, candidate_days, order, merge_copies
        )
    else:
        entries = candidate_rows.unionByName(markers, allowMissingColumns=True)
    timeline = sort_evenly(entries, order, keep=["request", *value_cols])
    sorted_df = timeline.filter(F.col("request").isNull()).drop("request")
    partition_offset = compute_partition_offset(sorted_df)
    indexed = sorted_df.withColumn(
        "position", partition_offset + row_index_in_partition()
    )

    position = F.col("position")
    low = F.col("low")
    high = F.col("high")
    pages = materialize(
        repartition_for_expansion(
            _compute_page_bounds(timeline, partition_offset), "request_id"
        )
    )
    joined = salted_join(
        pages.withColumn(
            "chunk", F.explode(F.sequence(_chunk_id(low), _chunk_id(high)))
        ),
        indexed.withColumn("chunk", _chunk_id(position)),
        ["chunk"],
        fan_out=2**CHUNK_BITS,
    )
    row_no = (
        F.when(F.col("newest_first"), high - position).otherwise(position - low) + 1
    )
    return joined.filter(position.between(low, high)).select(
        *requests.columns, row_no.cast("int").alias("row_no"), *value_cols
    )


def _find_candidate_days(
    df: DataFrame,
    requests: DataFrame,
    keys: Sequence[str],
    slot_length: int,
    slots_per_day: int,
) -> DataFrame:
    """Return each key and ``day`` that a page may cover, plus an ``OPEN_END`` day for the markers.

    ``slots`` is a bitmask of the reachable slots, and ``crowded_slots`` flags the skewed ones.
    ``size`` counts their rows, or the markers. ``group`` is a surrogate key, so that rows sort by a
    number instead of by strings.
    """
    # Rows that set different bits are distinct, so ``sure`` is a lower bound on the distinct count.
    min_distinct = F.bit_count(F.bit_or(_bit_mask(F.xxhash64(*df.columns), 64))).alias(
        "sure"
    )
    slot_counts = df.groupBy(*keys, "slot").agg(
        F.count("*").alias("size"), min_distinct
    )

    # A page is filled by scanning from the slot at one end of its range, with ``step`` 1 or -1.
    # ``end`` is the slot at the other end multiplied by the step, so larger always means further.
    first_slot = floor_div(F.coalesce("first", F.lit(-OPEN_END)), slot_length)
    last_slot = floor_div(F.coalesce("last", F.lit(OPEN_END)), slot_length)
    descending = F.col("newest_first")
    scans = requests.groupBy(
        *keys,
        F.when(descending, last_slot).otherwise(first_slot).alias("slot"),
        F.when(descending, -1).otherwise(1).alias("step"),
    ).agg(
        (2 * F.count("*")).alias("size"),
        F.max(F.when(descending, -first_slot).otherwise(last_slot)).alias("end"),
        F.max(F.col("skip").cast("bigint") + F.col("take")).alias("missing"),
    )
    slots = slot_counts.unionByName(scans, allowMissingColumns=True)
    is_scan = F.col("step").isNotNull()
    mask = _bit_mask(F.col("slot"), slots_per_day)
    day = F.when(is_scan, OPEN_END).otherwise(floor_div(F.col("slot"), slots_per_day))
    return (
        _mark_reachable_slots(slots, keys)
        .filter(is_scan | F.col("in_reach"))
        .groupBy(*keys, day.alias("day"))
        .agg(
            F.bit_or(mask).alias("slots"),
            F.bit_or(F.when(is_skewed(F.col("size")), mask).otherwise(0)).alias(
                "crowded_slots"
            ),
            F.sum("size").alias("size"),
        )
        .groupBy(*keys)
        .agg(
            F.collect_list(F.struct("day", "slots", "crowded_slots", "size")).alias(
                "days"
            )
        )
        .filter(F.size("days") > 1)
        .withColumn("group", F.monotonically_increasing_id())
        .select(*keys, "group", F.inline("days"))
    )


def _mark_reachable_slots(slots: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``in_reach``: whether a scan may reach the slot before its page is guaranteed to be full.

    A scan's starting slot does not count towards its page, as the range may exclude most of it.
    """
    slots = slots.withColumn("in_reach", F.lit(False))
    running_count = F.col("passed")
    for step, order in ((-1, F.desc("slot")), (1, F.asc("slot"))):
        window = Window.partitionBy(*keys).orderBy(order)
        same_direction = F.col("step") == step
        target_count = F.max(
            F.when(same_direction, running_count + F.col("missing"))
        ).over(window)
        end = F.max(F.when(same_direction, F.col("end"))).over(window)
        is_reachable = (running_count - F.col("sure") < target_count) & (
            step * F.col("slot") <= end
        )
        slots = slots.withColumn(
            "passed", F.coalesce(F.sum("sure").over(window), F.lit(0))
        )
        slots = slots.withColumn("in_reach", F.col("in_reach") | is_reachable)
    return slots


def _merge_and_range_partition(
    candidate_rows: DataFrame,
    markers: DataFrame,
    candidate_days: DataFrame,
    order: Sequence[ColumnOrName],
    merge_copies: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Range partition rows and markers by ``order`` and deduplicate, so sorting needs no shuffle.

    Duplicates end up in the same task. Only those in skewed (``crowded``) slots could overload it,
    so these are also deduplicated before repartitioning.
    """
    row_count, has_skew = candidate_days.agg(
        F.sum("size"),
        F.bool_or((F.col("day") != OPEN_END) & (F.col("crowded_slots") != 0)),
    ).first()
    df = candidate_rows.filter("NOT crowded").drop("crowded")
    if has_skew:
        df = df.unionByName(
            merge_copies(candidate_rows.filter("crowded").drop("crowded"))
        )
    # A task buffers its rows three times: in the partial and final aggregations, and in the sort.
    num_tasks = estimate_num_tasks(df.sparkSession, 3 * (row_count or 0))
    entries = df.unionByName(markers, allowMissingColumns=True)
    return merge_copies(entries.repartitionByRange(num_tasks, *order))


def _bit_mask(value: Column, width: int) -> Column:
    """Return a mask with only the bit at index ``value`` modulo ``width`` set."""
    bit_index = F.pmod(value, F.lit(width)).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)


def _chunk_id(position: Column) -> Column:
    return F.shiftright(position, CHUNK_BITS)


def _build_range_markers(requests: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build two marker rows per request that sort just before and after the rows in its range."""
    lower_bound = F.coalesce(F.col("first") - 1, F.lit(-OPEN_END))
    upper_bound = F.coalesce("last", F.lit(OPEN_END))
    bounds = F.explode(F.array(lower_bound, upper_bound)).alias("at")
    return requests.filter(lower_bound < upper_bound).select(
        *keys, F.struct("*").alias("request"), bounds
    )


def _compute_page_bounds(timeline: DataFrame, earlier: Column) -> DataFrame:
    """Return the requests whose page is non-empty, with its ``low`` and ``high`` row positions."""
    # A marker's index among all rows minus its index among markers counts the data rows before it.
    markers = (
        timeline.select("request", row_index_in_partition().alias("place"))
        .filter(F.col("request").isNotNull())
        .select(
            "request",
            (earlier + F.col("place") - row_index_in_partition()).alias("rows_before"),
        )
    )
    ranges = markers.groupBy("request").agg(
        F.min("rows_before").alias("oldest"), (F.max("rows_before") - 1).alias("newest")
    )
    oldest, newest, skip, take = map(
        F.col, ("oldest", "newest", "request.skip", "request.take")
    )
    start = F.when(F.col("request.newest_first"), newest - skip - take + 1).otherwise(
        oldest + skip
    )
    low = F.greatest(start, oldest)
    high = F.least(start + take - 1, newest)
    return ranges.filter(low <= high).select(
        "request.*", low.alias("low"), high.alias("high")
    )
