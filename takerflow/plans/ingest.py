"""Jobs that ingest raw payloads and polled trades into clean trades and stored bars."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from takerflow.exchanges import ALL_EXCHANGES
from takerflow.jobs import ingest
from takerflow.jobs.refresh import DailyRefresh
from takerflow.operators.decode import (
    decode_records,
    get_rejected_records,
    with_original_text,
)
from takerflow.sources.bar_store import open_store, open_working_copy
from takerflow.sources.committed import overwrite_table
from takerflow.sources.payloads import (
    ARCHIVE_FOLDER,
    PayloadSource,
    archive_polls,
    read_payloads,
    scan_archive,
)
from takerflow.sources.tables import read_table
from takerflow.workspace import materialize, resolve_output_folder


def ingest_taker_volume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source: PayloadSource = "table",
    exchange: str = ALL_EXCHANGES,
    dedup: ingest.DedupStrategy = "id",
    align: ingest.AlignStrategy = "time",
    strict: bool = False,
    created_at: datetime | None = None,
) -> DataFrame:
    """Build and append zero-filled minute bars for runs that are new or have new payloads."""
    folder = resolve_output_folder(spark, output_dir)
    bars = ingest.ingest_payloads(
        read_payloads(spark, data_dir, source),
        open_store(spark, folder),
        f"{folder}/rejected_payloads",
        exchange=exchange,
        dedup=dedup,
        align=align,
        strict=strict,
        created_at=created_at,
    )
    return bars.drop("created_at")


def ingest_taker_volume_as_written(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest with row deduplication and positional alignment to reproduce legacy loads."""
    return ingest_taker_volume(
        spark, data_dir, output_dir, dedup="row", align="position"
    )


def ingest_and_keep_latest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each polled run's bars into the store, keeping the latest version of each minute."""
    folder = resolve_output_folder(spark, output_dir)
    store = open_working_copy(spark, data_dir, folder)
    polled = read_table(spark, data_dir, "polled_trades")
    ingest.ingest_polled_trades(polled, store, f"{folder}/rejected_polled_trades")
    return store.read()


def refresh_bars_incrementally(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    through: date | None = None,
) -> DataFrame:
    """Incrementally refresh minute volumes from poll dates that are new or have new rows."""
    refresh = DailyRefresh(
        spark, f"{resolve_output_folder(spark, output_dir)}/daily_refresh"
    )
    refresh.apply_pending(read_table(spark, data_dir, "polled_trades"), through)
    return refresh.read()


def archive_payloads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive raw payloads for replay and return each archived payload's size and checksum."""
    path = f"{resolve_output_folder(spark, output_dir)}/{ARCHIVE_FOLDER}"
    archive_polls(read_table(spark, data_dir, "payloads"), path)
    metadata_columns = {
        "byte_count": F.octet_length("payload").cast("bigint"),
        "body_sha256": F.sha2("payload", 256),
    }
    return scan_archive(spark, path).withColumns(metadata_columns).drop("payload")


def decode_payload_trades(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode payloads from all exchanges into one typed table of trade deliveries."""
    path = f"{resolve_output_folder(spark, output_dir)}/decoded_trades"
    return ingest.write_decoded_trades(read_payloads(spark, data_dir), path)


def quarantine_bad_payloads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return rejected payloads and trades, and quarantine them along with their raw text."""
    payloads = read_payloads(spark, data_dir)
    rejects = with_original_text(
        materialize(get_rejected_records(decode_records(payloads))), payloads
    )
    path = f"{resolve_output_folder(spark, output_dir)}/payload_quarantine"
    return overwrite_table(rejects, path).drop("raw_text")


def dedup_polled_trades(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate overlapping polls and runs into a clean table with one row per trade."""
    folder = resolve_output_folder(spark, output_dir)
    return ingest.write_clean_trades(
        read_table(spark, data_dir, "polled_trades"),
        read_table(spark, data_dir, "dim_exch"),
        f"{folder}/clean_trades",
        f"{folder}/unclean_trades",
    )
