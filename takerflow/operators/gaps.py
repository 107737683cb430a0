"""Gap detection for integer sequences, such as trade ids or minute numbers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from takerflow.operators.joins import join_summary
from takerflow.operators.ordering import with_running_maxima, with_quantile_blocks
from takerflow.workspace import materialize


def find_gaps(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ranges of missing ``number`` values in each group.

    Rows may repeat a number, provided their other columns are identical. Each gap has its ``first``
    and ``last`` missing number, and the rows ``before`` and ``after`` it as structs.

    The numbers are first packed into 64-bit bitmaps. A number with both neighbours in its bitmap
    cannot be a gap boundary, so only the few remaining candidates are sorted.
    """
    bitmap_keys = ["word", *keys]
    packed = df.withColumns(
        {"word": F.shiftright("number", 6), "bit": F.expr("1L << int(number & 63)")}
    )
    bitmaps = packed.groupBy(*bitmap_keys).agg(
        F.bit_or("bit").alias("held"), F.count("*").alias("row_count")
    )
    boundary_candidates = materialize(
        join_summary(packed, bitmaps, bitmap_keys)
        .filter("(bit & (held << 1) & (held >>> 1)) = 0")
        .select(*df.columns, F.expr("(bit & (held << 1)) = 0").alias("may_end_gap"))
        .distinct()
    )
    row = F.struct(
        "number", *(name for name in df.columns if name not in (*keys, "number"))
    )
    bucketed = with_quantile_blocks(boundary_candidates, "number")
    lagged = with_running_maxima(
        bucketed, keys, ["number"], {"before": row}, inclusive=False
    )
    gap_start = F.col("before.number") + 1
    gap_end = F.col("number") - 1
    return lagged.filter(F.col("may_end_gap") & (gap_start < F.col("number"))).select(
        *keys,
        gap_start.alias("first"),
        gap_end.alias("last"),
        "before",
        row.alias("after")
    )
