"""Small synthetic corpora for the tests."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = "ka lo mi ren tu sa ön vi é ba dor ish ul ne po ñu".split()
# Names that collide with the operators' internal columns, or that need special handling.
CONFLICTING_COLUMNS = (
    "row doc digest id host line line_no content words count first rank start length kept "
    "fingerprint secrets N_WORDS n_email new payload original task a.b"
).split()

Doc = tuple[int | None, str | None]


def generate_text(seed: object, n_words: int) -> str:
    """Generate deterministic text from the seed. Different seeds rarely give the same text."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def make_edge_case_docs(long_words: int = 30_000) -> list[Doc]:
    """Build documents with nulls, empty and long texts, duplicate rows and ids, and unusual characters."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c "),
        (None, generate_text("no id", 90)),
        (None, None),
        (903, generate_text("twice", 90)),
        (903, generate_text("twice", 90)),
        (904, generate_text("one id", 90)),
        (904, generate_text("two texts", 90)),
        (
            -(2**63),
            "İSTANBUL ΟΔΟΣ é 😀😀 a b \x00 \x1c\x85 漢字 <|endoftext|> It's $1\\",
        ),
        (905, generate_text("long", long_words)),
    ]


def create_documents_df(
    spark: SparkSession, docs: Iterable[Sequence], num_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` rows."""
    rows = [
        {"doc_id": doc_id, "text": text, "source": source[0] if source else "site"}
        for doc_id, text, *source in docs
    ]
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    df = spark.createDataFrame(pa.Table.from_pylist(rows, schema)).repartition(
        num_partitions
    )
    n_chars = F.length("text").cast("bigint").alias("n_chars")
    lang = F.lit(None).cast("string").alias("lang")
    return df.select("doc_id", "text", lang, "source", n_chars)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add ``CONFLICTING_COLUMNS`` as map columns, a type that Spark cannot compare."""
    return df.select(
        "*",
        *(F.create_map(F.lit(1), F.lit(2)).alias(name) for name in CONFLICTING_COLUMNS),
    )


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
