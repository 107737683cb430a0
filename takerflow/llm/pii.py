"""Format-preserving pseudonymisation of personally identifiable information (PII).

Each value that passes validation is mapped to its rank among all values of its format, and the rank
is permuted by a keyed Feistel network. A card number therefore maps to another valid card number,
and a date to another date. Pseudonyms depend only on the value and the key, so they are consistent
across documents, tasks and runs without a shuffle or lookup table, and distinct values never
collide.
"""

import math
import re
import string
from collections import Counter
from collections.abc import Callable, Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from takerflow.llm.feistel import FeistelPermutation
from takerflow.llm.frames import pack_rows, ship_library_to_workers, unpack_rows

# Maps (tweak identifying the format, domain size, rank of the value) to the permuted rank.
Permute = Callable[[str, int, int], int]

DAYS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())
AREA_CODES = range(200, 1000)
OCTETS_BY_WIDTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
# Valid area, group and serial numbers for social security numbers.
SSN_PARTS = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)


def pseudonymise(docs: DataFrame, key: bytes, *, reverse: bool = False) -> DataFrame:
    """Replace PII in ``text`` with pseudonyms and add an ``n_<kind>`` count for each kind of PII.

    ``FORMATS`` defines the supported kinds. Matches that fail validation and all other text are
    left unchanged, and length is always preserved. Rows are processed independently and without
    truncation, so duplicate rows get the same result. A null text stays null, with counts of 0.
    Empty input returns no rows.

    Args:
        docs: Input documents with a ``text`` column.
        key: Secret key. Anyone who has it can reverse the pseudonymisation.
        reverse: Restore the original values from pseudonyms generated with this key.
    """
    if not key:
        raise ValueError("the key must not be empty")
    ship_library_to_workers(docs.sparkSession)
    count_columns = {f"n_{kind}": kind for kind in FORMATS}
    result_type = pa.struct(
        {"text": pa.string()} | dict.fromkeys(count_columns, pa.int64())
    )

    def permute(tweak: str, domain_size: int, value: int) -> int:
        return FeistelPermutation(key, tweak, domain_size).shift(
            value, -1 if reverse else 1
        )

    def pseudonymise_text(text: str | None) -> tuple:
        counts: Counter[str] = Counter()

        def replace_match(match: re.Match[str]) -> str:
            pseudonym = FORMATS[match.lastgroup][1](match[0], permute)
            counts[match.lastgroup] += pseudonym is not None
            return pseudonym or match[0]

        if text and _PREFILTER_RE.search(text):
            text = _CANDIDATE_RE.sub(replace_match, text)
        return text, *(counts[kind] for kind in count_columns.values())

    @F.arrow_udf(
        "text string, " + ", ".join(f"{name} bigint" for name in count_columns)
    )
    def pseudonymise_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            (pseudonymise_text(text.as_py()) for text in texts),
            result_type,
            size=len(texts),
        )

    packed_docs = pack_rows(docs, new=pseudonymise_batch("text"))
    return unpack_rows(
        packed_docs, **{name: F.col("new")[name] for name in result_type.names}
    )


def _pseudonymise_email(value: str, permute: Permute) -> str | None:
    """Pseudonymise the local part, preserving its case and punctuation. The domain is unchanged."""
    local_part, domain = value.split("@")
    pseudonym = _permute_characters(f"email {domain.lower()}", local_part, permute)
    return f"{pseudonym}@{domain}" if pseudonym != local_part else None


def _pseudonymise_card(value: str, permute: Permute) -> str | None:
    """Pseudonymise a card number, keeping the first (network) digit and a valid Luhn checksum."""
    digits = re.sub("[ -]", "", value)
    if _luhn_check_digit(digits[:-1]) != digits[-1]:
        return None
    payload = digits[0] + _permute_characters(
        f"card {digits[0]}", digits[1:-1], permute
    )
    return _apply_template(value, payload + _luhn_check_digit(payload))


def _pseudonymise_iban(value: str, permute: Permute) -> str | None:
    """Pseudonymise an IBAN, preserving the country code and recomputing the check digits."""
    compact = value.replace(" ", "")
    country = compact[:2]
    check_digits = compact[2:4]
    account = compact[4:]
    if _iban_check_digits(country, account) != check_digits:
        return None
    account = _permute_characters(f"iban {country}", account, permute)
    return _apply_template(
        value, country + _iban_check_digits(country, account) + account
    )


def _pseudonymise_ssn(value: str, permute: Permute) -> str | None:
    parts = _permute_parts(
        "ssn", [int(part) for part in value.split("-")], SSN_PARTS, permute
    )
    return parts and "{:03}-{:02}-{:04}".format(*parts)


def _pseudonymise_date(value: str, permute: Permute) -> str | None:
    """Pseudonymise a date consistently across the formats 2024-02-29, 29.02.2024 and 02/29/2024."""
    separator = re.search("[-./]", value)[0]
    field_order = {"-": "Ymd", ".": "dmY", "/": "mdY"}[separator]
    parts = dict(zip(field_order, map(int, value.split(separator))))
    try:
        ordinal = date(parts["Y"], parts["m"], parts["d"]).toordinal()
    except ValueError:
        return None
    permuted = _permute_parts("date", [ordinal], [DAYS], permute)
    return permuted and date.fromordinal(*permuted).strftime(
        separator.join(f"%{part}" for part in field_order)
    )


def _pseudonymise_ipv4(value: str, permute: Permute) -> str | None:
    """Pseudonymise an IPv4 address, preserving the number of digits in each octet."""
    octets = value.split(".")
    domains = [OCTETS_BY_WIDTH[len(octet)] for octet in octets]
    parts = _permute_parts("ipv4", [int(octet) for octet in octets], domains, permute)
    return parts and ".".join(map(str, parts))


def _pseudonymise_phone(value: str, permute: Permute) -> str | None:
    """Pseudonymise a phone number.

    North American numbers get the same pseudonym with or without the +1 prefix. Other numbers keep
    their first two digits.
    """
    digits = re.sub("[^0-9]", "", value)
    if value.startswith("+") and not value.startswith("+1"):
        suffix = _permute_characters(f"phone {digits[:2]}", digits[2:], permute)
        return _apply_template(value, digits[:2] + suffix)
    area_code = int(digits[-10:-7])
    local_number = int(digits[-7:])
    # A leading "+" or "(" indicates a phone number even if the area code is invalid. Such area
    # codes map to other invalid area codes.
    is_mistyped = area_code not in AREA_CODES and value[0] in "+("
    area_domain = range(AREA_CODES.start) if is_mistyped else AREA_CODES
    parts = _permute_parts(
        "phone", [area_code, local_number], [area_domain, range(10**7)], permute
    )
    return parts and _apply_template(value, digits[:-10] + "{:03}{:07}".format(*parts))


# Maps each kind of PII to its candidate regex and the function that validates and pseudonymises it.
FORMATS: dict[str, tuple[str, Callable[[str, Permute], str | None]]] = {
    "email": (r"[\w.%+-]{1,64}+@[\w-]{1,63}+(?:\.[\w-]{1,63}+)+", _pseudonymise_email),
    "iban": (
        r"[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9]{1,3})?)",
        _pseudonymise_iban,
    ),
    "card": (
        r"[2-6][0-9]{3}(?:[0-9]{9,15}|(?:[ -][0-9]{4}){3}|[ -][0-9]{6}[ -][0-9]{4,5})",
        _pseudonymise_card,
    ),
    "ssn": (r"[0-9]{3}-[0-9]{2}-[0-9]{4}", _pseudonymise_ssn),
    "date": (
        r"[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}\.[0-9]{2}\.[0-9]{4}|[0-9]{2}/[0-9]{2}/[0-9]{4}",
        _pseudonymise_date,
    ),
    "ipv4": (
        r"(?<![0-9]\.)[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?!\.[0-9])",
        _pseudonymise_ipv4,
    ),
    "phone": (
        r"(?:\+1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
        r"|\+1[0-9]{10}|\+[2-9](?:[ ()-]{0,2}[0-9]){7,14}",
        _pseudonymise_phone,
    ),
}
_ANY_FORMAT_PATTERN = "|".join(
    f"(?P<{kind}>{pattern})" for kind, (pattern, _) in FORMATS.items()
)
# A match must not be adjacent to a letter or digit, except for the time suffix of an ISO timestamp.
_CANDIDATE_RE = re.compile(
    rf"(?<![^\W_])(?:{_ANY_FORMAT_PATTERN})(?:(?![^\W_])|(?=T[0-9]{{2}}:))"
)
_PREFILTER_RE = re.compile("[0-9@]")


def _permute_parts(
    tweak: str, parts: Sequence, domains: Sequence[Sequence], permute: Permute
) -> list | None:
    """Permute the parts as one mixed-radix number. Return None if a part is outside its domain."""
    rank = 0
    for part, domain in zip(parts, domains):
        if part not in domain:
            return None
        rank = rank * len(domain) + domain.index(part)
    rank = permute(tweak, math.prod(map(len, domains)), rank)
    permuted = []
    for domain in reversed(domains):
        rank, digit = divmod(rank, len(domain))
        permuted.append(domain[digit])
    return permuted[::-1]


def _permute_characters(tweak: str, value: str, permute: Permute) -> str:
    """Map ASCII digits to digits and ASCII letters to letters of the same case."""
    chars = [char.lower() for char in re.findall("[0-9A-Za-z]", value)]
    domains = [
        string.digits if char.isdigit() else string.ascii_lowercase for char in chars
    ]
    return _apply_template(
        value, "".join(_permute_parts(tweak, chars, domains, permute))
    )


def _apply_template(template: str, chars: str) -> str:
    """Replace the ASCII letters and digits in ``template`` with ``chars``, preserving its case."""
    replacements = iter(chars)
    return re.sub(
        "[0-9A-Za-z]",
        lambda match: (
            next(replacements).upper() if match[0].isupper() else next(replacements)
        ),
        template,
    )


def _luhn_check_digit(digits: str) -> str:
    weighted = (int(digit) * (2 - i % 2) for i, digit in enumerate(reversed(digits)))
    return str(-sum(sum(divmod(product, 10)) for product in weighted) % 10)


def _iban_check_digits(country: str, account: str) -> str:
    number = int("".join(str(int(char, 36)) for char in f"{account}{country}00"))
    return f"{98 - number % 97:02}"
