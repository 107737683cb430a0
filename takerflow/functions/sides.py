"""Column expressions for a trade's taker side: the side that filled a resting order."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from takerflow.functions import ColumnOrName, as_column

BUY = "Buy"
SELL = "Sell"


def side_from_flag(buyer_is_maker: ColumnOrName) -> Column:
    """Return ``Sell`` if the buyer was the maker, ``Buy`` if not, and null for a null flag."""
    flag = as_column(buyer_is_maker)
    return F.when(flag, SELL).when(~flag, BUY)


def side_from_label(label: ColumnOrName) -> Column:
    """Return the label if it is exactly ``Buy`` or ``Sell``, otherwise null."""
    label = as_column(label)
    return F.when(label.isin(BUY, SELL), label)


def is_buy() -> Column:
    """Check whether the row's ``side`` is a taker buy."""
    return F.col("side") == BUY


def is_sell() -> Column:
    """Check whether the row's ``side`` is a taker sell."""
    return F.col("side") == SELL


def has_side() -> Column:
    """Check whether the row's ``side`` is ``Buy`` or ``Sell``."""
    return F.col("side").isin(BUY, SELL)


def imbalance(buy: ColumnOrName, sell: ColumnOrName) -> Column:
    """Compute net buy volume over total volume, from -1 to 1; null unless the total is positive."""
    buy, sell = as_column(buy), as_column(sell)
    return F.when(buy + sell > 0, F.try_divide(buy - sell, buy + sell))
