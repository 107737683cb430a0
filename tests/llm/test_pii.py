"""Tests that pseudonyms are valid, consistent and reversible. All PII and keys are synthetic."""

import ipaddress
import re
from datetime import date, datetime

import pytest

from takerflow.llm.feistel import FeistelPermutation
from takerflow.llm.pii import FORMATS, pseudonymise
from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    make_edge_case_docs,
    generate_text,
    with_conflicting_columns,
)

PSEUDONYM_KEY = b"a key for the tests"
PII_SAMPLES = {
    "email": ["Ada.Byte+7@mail.example.com", ".4@example.org", "zoë_x@example.org"],
    "iban": ["DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432"],
    "card": ["4111111111111111", "5555-5555-5555-4444", "3782 822463 10005"],
    "ssn": ["078-05-1120"],
    "date": ["2024-02-29", "31.12.1999", "07/04/1976"],
    "ipv4": ["192.0.2.17", "10.255.100.0"],
    "phone": [
        "+1 (826) 555-0181",
        "212-555-0147",
        "(139) 555-0166",
        "+44 20 7946 0958",
    ],
}


def pseudonymize_texts(
    spark, texts: list[str], key: bytes = PSEUDONYM_KEY
) -> list[str]:
    result_df = pseudonymise(create_documents_df(spark, enumerate(texts)), key).orderBy(
        "doc_id"
    )
    return [row.text for row in result_df.collect()]


def shape(value: str) -> str:
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub("[0-9]", "9", value)))


@pytest.mark.parametrize("size", [2, 3, 10, 97, 1000])
def test_shift_is_invertible_permutation_without_fixed_points(size):
    permutation = FeistelPermutation(PSEUDONYM_KEY, "tweak", size)
    shifted = [permutation.shift(value, 1) for value in range(size)]
    assert sorted(shifted) == list(range(size))
    assert all(new != old for old, new in enumerate(shifted))
    assert [permutation.shift(value, -1) for value in shifted] == list(range(size))


def test_counts_each_pii_type_and_preserves_format(spark):
    cases = [
        (pii_type, value)
        for pii_type, values in PII_SAMPLES.items()
        for value in values
    ]
    docs_df = create_documents_df(
        spark, ((i, f"Write to {value}.") for i, (_, value) in enumerate(cases))
    )
    for (pii_type, value), row in zip(
        cases, pseudonymise(docs_df, PSEUDONYM_KEY).orderBy("doc_id").collect()
    ):
        assert {name: row[f"n_{name}"] for name in FORMATS if row[f"n_{name}"]} == {
            pii_type: 1
        }
        assert value not in row.text and row.text.startswith("Write to ")
        assert shape(row.text) == shape(f"Write to {value}.")


def test_pseudonyms_pass_format_validation(spark):
    pii_types = ("card", "iban", "ipv4", "date")
    card, iban, ipv4, iso_date = pseudonymize_texts(
        spark, [PII_SAMPLES[pii_type][0] for pii_type in pii_types]
    )
    luhn_terms = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(card)))
    assert card[0] == "4" and sum(n // 10 + n % 10 for n in luhn_terms) % 10 == 0
    assert int((iban[4:] + "1314" + iban[2:4]).replace(" ", "")) % 97 == 1
    assert ipaddress.ip_address(ipv4) and date.fromisoformat(iso_date)


def test_pseudonyms_are_consistent_across_formatting_variants(spark):
    texts = [
        "4111111111111111",
        "4111 1111 1111 1111",
        "+1 (826) 555-0181",
        "826.555.0181",
    ]
    texts += ["ada@example.com", "ADA@Example.com", "1999-12-31T23:59", "31.12.1999"]
    pseudonyms = pseudonymize_texts(spark, texts)
    digits = [re.sub(r"\D", "", text) for text in pseudonyms]
    assert digits[0] == digits[1] and digits[2] == "1" + digits[3]
    assert pseudonyms[4] == pseudonyms[5].lower()
    assert (
        date.fromisoformat(pseudonyms[6][:10])
        == datetime.strptime(pseudonyms[7], "%d.%m.%Y").date()
    )
    assert not set(pseudonyms) & set(pseudonymize_texts(spark, texts, b"another key"))


def test_invalid_values_are_unchanged(spark):
    texts = [
        "4111111111111112",
        "2023-02-29",
        "256.1.1.1",
        "1.2.3.4.5",
        "01.2.3.4",
        "666-12-3456",
    ]
    texts += [
        "DE88370400440532013000",
        "x4111111111111111",
        "CC BY-NC 4.0",
        "a@b",
        "٢٠٢٤-٠٢-٢٩",
    ]
    texts += ["100 250 1000"]
    assert pseudonymize_texts(spark, texts) == texts


def test_round_trip_restores_edge_case_docs_and_all_pii_types(tiny_batches):
    pii_text = ", ".join(value for values in PII_SAMPLES.values() for value in values)
    docs = [
        *make_edge_case_docs(),
        (1, f"{generate_text(1, 50_000)} {'7' * 100_000} {pii_text}"),
    ]
    pseudonymised_df = pseudonymise(
        with_conflicting_columns(create_documents_df(tiny_batches, docs)), PSEUDONYM_KEY
    )
    rows = pseudonymised_df.select("doc_id", "text", "n_email").collect()
    assert [
        (row.doc_id, row.n_email) for row in rows if tuple(row[:2]) not in docs
    ] == [(1, 3)]
    restored_df = pseudonymise(pseudonymised_df, PSEUDONYM_KEY, reverse=True).select(
        "doc_id", "text"
    )
    assert sort_rows(restored_df.collect()) == sort_rows(docs)


def test_empty_input_returns_no_rows(spark):
    assert pseudonymise(create_documents_df(spark, []), PSEUDONYM_KEY).collect() == []
