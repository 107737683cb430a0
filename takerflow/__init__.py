"""Per-minute taker buy and sell volume of crypto exchanges, on Spark."""

__version__ = "0.1.0"
