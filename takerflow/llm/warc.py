"""Archive web pages as WARC files whose records share a Zstandard dictionary.

Records are compressed individually to allow random access. On its own, this cannot exploit
redundancy across records, such as headers and markup; a dictionary trained on the records recovers
those savings.

Each task attempt writes its own uniquely named files. Only files listed in the index are part of
the archive, and Spark commits the index, so a lost executor cannot leave partial output in the
archive.
"""

import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from takerflow.llm import warc_format
from takerflow.llm.batches import SLICE_BYTES, iter_text_slices
from takerflow.llm.expressions import or_empty
from takerflow.llm.frames import stored, ship_library_to_workers
from takerflow.sources.files import FileStore
from takerflow.workspace import repartition_for_expansion

SAMPLE_PAYLOAD_BYTES = 16 << 10
MIN_SAMPLES = 8
SAMPLE_BYTES_PER_DICTIONARY_BYTE = 8
RECORDS_PER_BATCH = 1000

INDEX_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archive(
    pages: DataFrame,
    folder: str,
    *,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 1000,
    sample_records: int = 2000,
    dictionary_bytes: int = 112 << 10,
    file_bytes: int = 1 << 30,
    level: int = 3,
) -> DataFrame:
    """Write one WARC record per page and return the archive index.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    ID gets a response record and the rest get revisit records. Rows tied for that ID are all
    responses, as are all rows of a group with only null IDs. Null HTML becomes an empty payload and
    a null URL becomes ``about:blank``. Payloads are never truncated, extra columns are ignored, and
    empty input produces no WARC files.

    Args:
        pages: Pages with ``page_id``, ``url`` and ``html`` columns.
        folder: A new directory on a shared file system accessible to both Spark and Arrow.
        captured_at: Capture time of the records. Defaults to now.
        min_revisit_bytes: Minimum payload size for deduplication.
        sample_records: Maximum number of records sampled by hash to train the dictionary, with up
            to 16 KiB of payload each. No dictionary is used if there are fewer than eight samples.
        dictionary_bytes: Maximum dictionary size.
        file_bytes: Size at which the writer rolls over to a new file.
        level: Zstandard compression level.

    Returns:
        The ``page_id`` of each record, and the ``file``, ``offset`` and ``length`` of its frame.
    """
    spark = pages.sparkSession
    ship_library_to_workers(spark)
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    payload = or_empty("html").cast("binary")
    pages = pages.select(
        "page_id",
        "url",
        payload.alias("payload"),
        F.sha1(payload).alias("payload_digest"),
    )
    dictionary = _train_dictionary(pages, date, sample_records, dictionary_bytes)
    write_partition = partial(
        _write_files, _resolve_uri(spark, folder), date, dictionary, level, file_bytes
    )
    index = _with_originals(pages, min_revisit_bytes).mapInArrow(
        write_partition, from_arrow_schema(INDEX_SCHEMA)
    )
    index.write.parquet(f"{folder}/index")
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archive index, which lists each record's file, offset and length."""
    return spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(f"{folder}/index")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read an archive as ``RECORD_SCHEMA`` rows. A corrupt or truncated file raises an error.

    A revisit record has a null ``payload`` but keeps the original payload's size and SHA-1 digest,
    with the original page's ID in ``refers_to``.
    """
    ship_library_to_workers(spark)
    files = read_index(spark, folder).groupBy("file").count()
    read_partition = partial(_read_files, _resolve_uri(spark, folder))
    return repartition_for_expansion(files, "file").mapInArrow(
        read_partition, from_arrow_schema(RECORD_SCHEMA)
    )


def _resolve_uri(spark: SparkSession, folder: str) -> str:
    """Return the folder's URI as resolved by Spark, percent-encoded for Arrow."""
    return quote(FileStore(spark, folder).uri, safe="/:@")


def _with_originals(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Add an ``original`` column with the page that each duplicate refers to, otherwise null."""
    originals = stored(
        pages.where(F.length("payload") >= min_bytes)
        .groupBy("payload_digest")
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("copies"),
        )
        .where("copies > 1")
        .drop("copies")
    )
    is_revisit = ~F.col("original.page_id").eqNullSafe(F.col("page_id"))
    joined = pages.join(originals, "payload_digest", "left")
    return joined.withColumn("original", F.when(is_revisit, F.col("original")))


def _train_dictionary(
    pages: DataFrame, date: str, sample_records: int, max_bytes: int
) -> bytes:
    sample_hash = F.xxhash64("page_id", "url")
    sample_modulus = max(pages.count() // sample_records, 1)
    sample = (
        pages.where(F.pmod(sample_hash, F.lit(sample_modulus)) == 0)
        .withColumn("payload", F.substring("payload", 1, SAMPLE_PAYLOAD_BYTES))
        .distinct()
        .orderBy(sample_hash, "payload_digest")
        .take(sample_records)
    )
    if len(sample) < MIN_SAMPLES:
        return b""
    records = [
        warc_format.encode_record(page.asDict() | {"original": None}, date)
        for page in sample
    ]
    size = min(max_bytes, sum(map(len, records)) // SAMPLE_BYTES_PER_DICTIONARY_BYTE)
    return zstandard.train_dictionary(size, records, k=256, d=8).as_bytes()


def _write_files(
    folder: str,
    date: str,
    dictionary: bytes,
    level: int,
    file_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    fs, root = FileSystem.from_uri(folder)
    compressor = zstandard.ZstdCompressor(
        level, warc_format.load_dictionary(dictionary), write_checksum=True
    )
    pages = (
        page
        for batch in iter_text_slices(batches, "payload")
        for page in batch.to_pylist()
    )

    def write_records() -> Iterator[dict]:
        for first_page in pages:
            name = f"{uuid.uuid4().hex}.warc.zst"
            with fs.open_output_stream(
                f"{root}/{name}", None, buffer_size=1 << 20
            ) as file:
                offset = file.write(warc_format.encode_dictionary_frame(dictionary))
                for page in chain([first_page], pages):
                    length = file.write(
                        compressor.compress(warc_format.encode_record(page, date))
                    )
                    yield dict(
                        zip(INDEX_SCHEMA.names, (page["page_id"], name, offset, length))
                    )
                    offset += length
                    if offset >= file_bytes:
                        break

    return _to_record_batches(write_records(), INDEX_SCHEMA)


def _read_files(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = FileSystem.from_uri(folder)
    for file_entry in (row for batch in batches for row in batch.to_pylist()):
        remaining = file_entry["count"]
        with fs.open_input_file(f"{root}/{file_entry['file']}") as file:
            for records in _to_record_batches(
                warc_format.read_records(file), RECORD_SCHEMA
            ):
                remaining -= len(records)
                yield records
        if remaining:
            raise ValueError(
                f"{file_entry['file']} does not hold the records that the index lists"
            )


def _to_record_batches(
    rows: Iterator[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group rows into Arrow batches bounded by row count and total ``payload`` size."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row.get("payload") or b"")
        if len(buffer) == RECORDS_PER_BATCH or buffered_bytes >= SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)
