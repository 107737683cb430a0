"""Entry points that run the streaming jobs on the input tables.

Each job processes its table in micro-batches and returns the result. If ``every`` is set to a
trigger interval such as ``"2 seconds"``, the job instead keeps running and ingests new files as
they land in the table's directory.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from takerflow.serving.newest import answer_from_compact
from takerflow.serving.responses import encode_responses, write_responses
from takerflow.sources.bar_store import read_streamed_bars
from takerflow.sources.tables import read_table, stream_stored_bars, stream_table
from takerflow.streaming import flow, ingest, sessions, stored
from takerflow.streaming.runner import StreamJob
from takerflow.workspace import materialize, new_run_name, resolve_output_folder


def stream_ingest_taker_volume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Decode incoming responses, drop duplicates, and maintain a table of per-minute volumes."""
    return _run_streaming_job(
        ingest.ingest_responses, "payloads", spark, data_dir, output_dir, every
    )


def stream_ingest_and_serve(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream all available exchange responses into bars, then serve every request.

    Write the JSON responses to a new directory under ``responses`` and return the result rows.
    """
    output_path = resolve_output_folder(spark, output_dir)
    stream_ingest_taker_volume(spark, data_dir, output_path)
    requests = read_table(spark, data_dir, "api_requests")
    results = materialize(
        answer_from_compact(requests, read_streamed_bars(spark, output_path))
    )
    write_responses(
        encode_responses(requests, results), f"{output_path}/responses/{new_run_name()}"
    )
    return results.drop("created_at")


def stream_decode_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Decode every page as it arrives, including duplicates."""
    return _run_streaming_job(
        ingest.decode_pages, "payloads", spark, data_dir, output_dir, every
    )


def stream_decode_trades(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Decode incoming responses and append their trades exactly once per poll."""
    return _run_streaming_job(
        ingest.decode_responses, "payloads", spark, data_dir, output_dir, every
    )


def stream_polling_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track each market's continuous polling sessions to distinguish downtime from zero volume."""
    return _run_streaming_job(
        sessions.track_sessions, "payloads", spark, data_dir, output_dir, every
    )


def stream_dedup_trades(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Deduplicate trades in a stream of overlapping polls."""
    return _run_streaming_job(
        ingest.dedup_polls, "polled_trades", spark, data_dir, output_dir, every
    )


def stream_bars_with_late_cutoff(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Sum per-minute volumes for trades polled within ten minutes, and quarantine late rows."""
    return _run_streaming_job(
        ingest.sum_punctual_trades, "polled_trades", spark, data_dir, output_dir, every
    )


def stream_dedup_archive(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Deduplicate the archive stream so that each trade is emitted once."""
    return _run_streaming_job(
        flow.dedup_archive, "trades", spark, data_dir, output_dir, every
    )


def stream_minute_volume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the volume and trade count per traded minute and side."""
    return _run_streaming_job(
        flow.sum_minutes, "trades", spark, data_dir, output_dir, every
    )


def stream_zero_filled_bars(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain complete, zero-filled minute bars whose final state matches the batch backfill."""
    return _run_streaming_job(
        flow.fill_bars, "trades", spark, data_dir, output_dir, every
    )


def stream_imbalance_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Alert when one side has four times the other's volume in a five-minute sliding window."""
    return _run_streaming_job(
        flow.alert_on_imbalance, "trades", spark, data_dir, output_dir, every
    )


def stream_exchange_divergence(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Report the minutes in which takers buy on one exchange while they sell on another."""
    return _run_streaming_job(
        flow.find_divergences, "trades", spark, data_dir, output_dir, every
    )


def stream_upsert_bars(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream the append-only bar tables and upsert each bar's latest version into one table."""
    output_path = resolve_output_folder(spark, output_dir)
    bars = stream_stored_bars(spark, data_dir, output_path, live=bool(every))
    return stored.follow_latest(bars, f"{output_path}/follow_latest", every).wait()


def stream_newest_bars(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream the bar tables and maintain a small serving table of each market's newest bars."""
    output_path = resolve_output_folder(spark, output_dir)
    bars = stream_stored_bars(spark, data_dir, output_path, live=bool(every))
    return stored.follow_newest(bars, f"{output_path}/follow_newest", every).wait()


def _run_streaming_job(
    start: Callable[..., StreamJob],
    table: str,
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    every: str | None,
) -> DataFrame:
    """Run a job in a subdirectory named after it, so that jobs can share an output directory."""
    output_path = resolve_output_folder(spark, output_dir)
    stream = stream_table(spark, data_dir, table, output_path, live=bool(every))
    return start(stream, f"{output_path}/{start.__name__}", every).wait()
