"""Column expressions for text and arrays, using only built-in Spark functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def or_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null text gives an empty array."""
    return F.regexp_extract_all(or_empty(text), F.lit(WORD_PATTERN), 0)


def lines(text: Column | str) -> Column:
    """Split text on line feeds."""
    return F.split(or_empty(text), "\n")


def remove_lines(text: Column, line_nos: Column) -> Column:
    """Remove lines by zero-based line number. A null ``line_nos`` leaves the text unchanged."""

    def join_remaining(parts: Column) -> Column:
        remaining = F.array_except(indices(F.size(parts)), line_nos)
        return F.array_join(
            F.transform(remaining, lambda line_no: parts[line_no]), "\n"
        )

    return F.when(line_nos.isNull(), text).otherwise(let(lines(text), join_remaining))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark would otherwise re-evaluate it for every reference, and for every element inside a lambda.
    """
    return F.transform(F.array(value), body)[0]


def expand_struct(struct: Column) -> Column:
    """Expand a struct into columns, evaluating it once regardless of later selects or filters."""
    return F.inline(F.array(struct))


def indices(count: Column) -> Column:
    """Return an array of the integers from 0 (inclusive) to ``count`` (exclusive)."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array under an associative operation.

    The stride doubles on each pass (Hillis and Steele, 1986). Appending to an array in a fold
    instead would copy it at each step, which takes quadratic time.
    """

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), level)
        return F.transform(
            acc,
            lambda x, i: F.when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(array: Column) -> Column:
        n_levels = F.ceil(F.log2(F.size(array) + 1)).cast("int")
        return F.aggregate(indices(n_levels), array, scan_step)

    return let(values, scan)
