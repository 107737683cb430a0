"""Running aggregates, range windows, top-k and quantiles for groups of any size.

A window partitioned by market would sort the busiest market's entire history in one task. Instead,
each ordered group is split into consecutive *blocks* of bounded size. Windows run within each
block, and the contribution of preceding blocks comes from one summary row per block.

Add the block column with ``with_day_blocks`` or ``with_quantile_blocks`` before calling a running
aggregate. Group keys must not be null.
"""

import math
from collections import Counter
from collections.abc import Callable, Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from takerflow.functions import ColumnOrName, as_column
from takerflow.functions.clock import MINUTES_PER_DAY, day_of, minute_number
from takerflow.functions.numbers import floor_div
from takerflow.operators.joins import lookup_join
from takerflow.workspace import materialize, get_shuffle_partitions

BLOCK = "block"
BLOCKS_PER_TASK = 4
MAX_BLOCKS = 10_000
ID_BLOCK_BITS = 16
NUMBERS_PER_BLOCK = MINUTES_PER_DAY


def id_block(unique_id: ColumnOrName) -> Column:
    """Return an id's block number, with 65,536 consecutive ids per block."""
    return F.shiftright(unique_id, ID_BLOCK_BITS)


def block_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window over one block of a group. The last, highest-cardinality key sorts first."""
    return Window.partitionBy(*reversed(keys), BLOCK)


def with_day_blocks(df: DataFrame) -> DataFrame:
    """Add daily blocks (at most 1,440 rows each) for groups with one row per ``minute_kst``."""
    # A join on the block would infer this filter on only one side, preventing the two sides from
    # reusing the same scan and shuffle.
    return df.withColumn(BLOCK, day_of("minute_kst")).filter(F.col(BLOCK).isNotNull())


def with_quantile_blocks(
    df: DataFrame,
    value: ColumnOrName,
    tie: Column | None = None,
    spread_like: DataFrame | None = None,
) -> DataFrame:
    """Add blocks for groups ordered by a numeric value, split at its quantiles to limit block size.

    The boundaries affect only work distribution, never the result. They are computed from
    ``spread_like`` if given, which avoids evaluating ``df`` twice when a raw table has a similar
    distribution. A value that spans several quantiles is split further by ``tie``, which must be
    consistent with the sort order within that value.
    """
    value = as_column(value)
    num_blocks = min(
        BLOCKS_PER_TASK * get_shuffle_partitions(df.sparkSession), MAX_BLOCKS
    )
    values = (df if spread_like is None else spread_like).select(value.alias("value"))
    probs = [i / num_blocks for i in range(1, num_blocks)]
    boundary_counts = Counter(
        filter(math.isfinite, values.approxQuantile("value", probs, 0.25 / num_blocks))
    )

    splits = [-math.inf, *(sorted(boundary_counts) or [0.0]), math.inf]
    bucketizer = Bucketizer(
        splits=splits, inputCol="point", outputCol="slice", handleInvalid="keep"
    )
    bucketed = bucketizer.transform(df.withColumn("point", value.cast("double")))
    block = F.col("slice").cast("int")
    skewed_values = [
        boundary for boundary, count in boundary_counts.items() if count > 1
    ]
    if skewed_values and tie is not None:
        is_skewed = F.col("point").isin(skewed_values)
        sub_block = F.when(is_skewed, F.struct(value.alias("value"), tie.alias("tie")))
        block = F.struct(
            block.alias("slice"),
            (~is_skewed).alias("past_cut"),
            sub_block.alias("part"),
        )
    return bucketed.select(*df.columns, block.alias(BLOCK))


def _with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    exprs: Mapping[str, Column],
    agg_fn: Callable[[ColumnOrName], Column],
    combine_fn: Callable[[str, str], Column],
    inclusive: bool,
) -> DataFrame:
    start = Window.unboundedPreceding
    end = Window.currentRow if inclusive else -1
    block_keys = [*reversed(keys), BLOCK]
    group_window = Window.partitionBy(*keys)
    preceding_blocks = group_window.orderBy(BLOCK).rowsBetween(start, -1)
    running_window = block_window(keys).orderBy(*order).rowsBetween(start, end)

    block_totals = df.groupBy(*block_keys).agg(
        *(agg_fn(e).alias(n) for n, e in exprs.items())
    )
    carryover = block_totals.select(
        *block_keys,
        *(
            agg_fn(name).over(preceding_blocks).alias(f"carried_{name}")
            for name in exprs
        ),
        *(agg_fn(name).over(group_window).alias(f"{name}_total") for name in exprs),
    )
    # The window output already has the partitioning and sort order that the join requires.
    partial = df.withColumns(
        {n: agg_fn(e).over(running_window) for n, e in exprs.items()}
    )
    return partial.join(carryover.hint("merge"), block_keys).select(
        *df.columns,
        *(combine_fn(f"carried_{name}", name).alias(name) for name in exprs),
        *(f"{name}_total" for name in exprs),
    )


def with_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    exprs: Mapping[str, Column],
    inclusive: bool = True,
) -> DataFrame:
    """Add each expression's running sum per group, including the current row if ``inclusive``.

    Also adds the sum over the whole group as ``<name>_total``.
    """

    def add(carryover_col: str, partial_col: str) -> Column:
        return F.coalesce(carryover_col, F.lit(0)) + F.coalesce(partial_col, F.lit(0))

    return _with_running_aggregates(df, keys, order, exprs, F.sum, add, inclusive)


def with_running_maxima(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    exprs: Mapping[str, Column],
    inclusive: bool = True,
) -> DataFrame:
    """Add each expression's running maximum per group, including the current row if ``inclusive``.

    For an expression that increases with the sort order, this acts as a ``lag`` or an as-of lookup.
    """
    return _with_running_aggregates(
        df, keys, order, exprs, F.max, F.greatest, inclusive
    )


def with_minute_window(
    bars: DataFrame,
    keys: Sequence[str],
    columns_fn: Callable[[WindowSpec], Mapping[str, Column]],
    before: int,
    after: int = 0,
) -> DataFrame:
    """Add window columns that look at most ``before`` minutes back and ``after`` minutes ahead.

    ``columns_fn`` receives a window ordered by minute number, for use with ``rangeBetween``. The
    window covers one day, plus the overlapping minutes replicated from adjacent days.
    """
    return with_range_window(
        bars, keys, minute_number("minute_kst"), columns_fn, before, after
    )


def with_range_window(
    df: DataFrame,
    keys: Sequence[str],
    order_col: Column,
    columns_fn: Callable[[WindowSpec], Mapping[str, Column]],
    before: int,
    after: int,
    tasks: int = 1,
) -> DataFrame:
    """Like ``with_minute_window``, for any numeric ``order_col`` that is unique within a group.

    ``tasks`` sets the number of partitions if greater than 1; otherwise Spark chooses.
    """
    pos = F.col("place_no")
    target_blocks = F.sequence(
        floor_div(pos - after, NUMBERS_PER_BLOCK),
        floor_div(pos + before, NUMBERS_PER_BLOCK),
    )
    replicated = df.withColumn("place_no", order_col).withColumn(
        BLOCK, F.explode(target_blocks)
    )
    if tasks > 1:
        replicated = replicated.repartition(tasks, *keys, BLOCK)
    windowed = replicated.withColumns(dict(columns_fn(block_window(keys).orderBy(pos))))
    is_original_block = F.col(BLOCK) == floor_div(pos, NUMBERS_PER_BLOCK)
    return windowed.filter(is_original_block).drop(BLOCK, "place_no")


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    count: int,
    place: str = "row_no",
) -> DataFrame:
    """Return the first ``count`` rows per group, numbered from 1 in the column named by ``place``.

    Spark applies a constant limit of up to 1,000 in every task before the shuffle, so no single
    task receives all of a large group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(place, row_number).filter(F.col(place) <= count)


def filter_top_k_values(
    df: DataFrame, value: Column, count: int, descending: bool
) -> DataFrame:
    """Keep rows with one of the top ``count`` distinct values. ``value`` should be coarse-grained.

    The result contains the top ``count`` distinct rows, so a deduplicating top-k only needs to
    shuffle this subset.
    """
    distinct_values = df.select(value.alias("value")).distinct()
    top_values = distinct_values.orderBy("value", ascending=not descending).limit(count)
    if descending:
        return df.filter(value >= top_values.select(F.min("value")).scalar())
    return df.filter(value <= top_values.select(F.max("value")).scalar())


def exact_quantiles(
    counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    ranks_fn: Callable[[Column], Sequence[Column]],
) -> DataFrame:
    """Compute exact quantiles as the value at each requested 1-based ``rank`` in each group.

    Each row of ``counts`` represents ``count`` equal values. ``ranks_fn`` maps a group's size to
    the requested ranks. Only blocks that contain one of these ranks are sorted.
    """
    block_keys = [*keys, BLOCK]
    bucketed = with_quantile_blocks(materialize(counts), value_col)
    group_window = Window.partitionBy(*keys)
    size = F.sum("count")
    sizes = bucketed.groupBy(*block_keys).agg(
        size.alias("size"),
        (F.sum(size).over(group_window.orderBy(BLOCK)) - size).alias("before"),
        F.sum(size).over(group_window).alias("total"),
    )
    targets = sizes.withColumn(
        "rank", F.explode(F.array_distinct(F.array(*ranks_fn(F.col("total")))))
    )
    value_window = Window.partitionBy(*keys, "rank").orderBy(value_col)
    return (
        lookup_join(
            bucketed, targets.filter("rank - before BETWEEN 1 AND size"), block_keys
        )
        .groupBy(*keys, "rank", "before", value_col)
        .agg(F.sum(size).over(value_window).alias("through"))
        .filter("before + through >= rank")
        .groupBy(*keys, "rank")
        .agg(F.min(value_col).alias(value_col))
    )
