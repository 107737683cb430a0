"""Hand-computed boundary tests for the default time range of ``newest_bars_from_trades``."""

from datetime import datetime
from itertools import product

from takerflow.plans.serving import newest_bars_from_trades
from takerflow.schemas import TABLE_SCHEMAS
from takerflow.sources.tables import table_path

IN_RANGE_TIMES = ["2024-03-01T00:05", "2024-02-26T00:00"]
OUT_OF_RANGE_TIMES = ["2024-03-01T00:06", "2024-02-25T23:59"]


def test_default_range_includes_bounds_and_excludes_minutes_outside(spark, tmp_path):
    trades = [
        {
            "trade_id": trade_id,
            "exchange_name": "bybit",
            "symbol": minute,
            "time_utc": datetime.fromisoformat(f"{minute}+09:00"),
            "side": side,
            "price": 1.0,
            "qty": 1.0,
        }
        for trade_id, (minute, side) in enumerate(
            product(IN_RANGE_TIMES + OUT_OF_RANGE_TIMES, ["Buy", "Sell"])
        )
    ]
    spark.createDataFrame(trades, TABLE_SCHEMAS["trades"]).write.parquet(
        table_path(tmp_path, "trades")
    )
    bars = newest_bars_from_trades(spark, str(tmp_path)).collect()
    assert sorted(bar.minute_kst for bar in bars) == sorted(
        map(datetime.fromisoformat, IN_RANGE_TIMES)
    )
