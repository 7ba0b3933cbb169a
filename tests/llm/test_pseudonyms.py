"""Pseudonyms. All personal data here is made up for the test or is a published example."""

import ipaddress
import re
from datetime import date, datetime, timedelta
from itertools import product

import pytest
from pyspark.sql import functions as F

from orderflow.llm.pseudonyms import derive_corpus_secret, feistel, pseudonymize
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, make_documents_df

SECRET = "only for tests"


def passes_luhn(value):
    digits = [int(digit) for digit in re.findall(r"\d", value)][::-1]
    return (
        sum(digits[::2] + [sum(divmod(2 * digit, 10)) for digit in digits[1::2]]) % 10
        == 0
    )


def passes_mod_97(value):
    return (
        int("".join(str(int(c, 36)) for c in value[4:] + value[:4] if c != " ")) % 97
        == 1
    )


VALUES = {
    "Jo.Sample_7@mail.example.com": (
        "email",
        lambda value: value.endswith("@mail.example.com"),
    ),
    "4111111111111111": ("card", passes_luhn),
    "4111-1111-1111-1111": ("card", passes_luhn),
    "3782 822463 10005": ("card", passes_luhn),
    "GB82 WEST 1234 5698 7654 32": ("iban", passes_mod_97),
    "DE89370400440532013000": ("iban", passes_mod_97),
    "+1 (202) 555-0143": ("phone", lambda value: re.match(r"\+1 \([2-9]", value)),
    "202.555.0143": ("phone", lambda value: value[0] >= "2"),
    "+44 20 7946 0958": ("international_phone", lambda value: value.startswith("+44")),
    "123-45-6789": (
        "ssn",
        lambda value: "001" <= value < "900" and not value.startswith("666"),
    ),
    "192.0.2.44": ("ip", ipaddress.ip_address),
    "2000-02-29": ("iso_date", date.fromisoformat),
    "02/29/2000": ("us_date", lambda value: datetime.strptime(value, "%m/%d/%Y")),
    "29.02.2000": ("dotted_date", lambda value: datetime.strptime(value, "%d.%m.%Y")),
}


def shape(value):
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "0", value)))


def replaced(spark, texts, secret=SECRET, **options):
    return collect_by_id(
        pseudonymize(make_documents_df(spark, list(texts)), secret, **options), "text"
    )


@pytest.fixture(scope="module")
def pseudonyms(spark):
    return dict(zip(VALUES, replaced(spark, VALUES)))


@pytest.mark.parametrize("value", VALUES)
def test_pseudonym_is_different_valid_value_with_same_format(pseudonyms, value):
    assert pseudonyms[value] != value
    assert shape(pseudonyms[value]) == shape(value)
    assert VALUES[value][1](pseudonyms[value])


def test_pseudonyms_are_consistent_across_documents_and_formats(spark, pseudonyms):
    for separator in (" ", ",\né "):
        (row,) = pseudonymize(
            make_documents_df(spark, [f"({separator.join(VALUES)})."]), SECRET
        ).collect()
        assert row.text == f"({separator.join(pseudonyms.values())})."
        assert row.replaced == [kind for kind, _ in VALUES.values()]
    digits = {
        value: re.sub(r"\D", "", pseudonym) for value, pseudonym in pseudonyms.items()
    }
    assert digits["4111111111111111"] == digits["4111-1111-1111-1111"]
    assert digits["+1 (202) 555-0143"] == "1" + digits["202.555.0143"]
    assert (
        pseudonyms["29.02.2000"].split(".") == pseudonyms["2000-02-29"].split("-")[::-1]
    )


def test_pseudonymization_is_reversible_only_with_same_secret(spark, pseudonyms):
    assert replaced(spark, pseudonyms.values(), inverse=True) == [*VALUES]
    assert not set(replaced(spark, pseudonyms.values(), "another", inverse=True)) & set(
        VALUES
    )


def test_invalid_numbers_and_texts_without_pii_are_unchanged(spark):
    texts = [
        "4111111111111112",
        "GB83WEST12345698765432",
        "666-45-6789",
        "256.1.1.1",
        "2023-02-29",
    ]
    texts += [
        "1.2.3.4.5",
        "0.4111111111111111",
        "ab4111111111111111",
        "v2.0 @ 9",
        *EDGE_CASE_TEXTS,
    ]
    assert replaced(spark, texts) == texts


def test_distinct_dates_get_distinct_pseudonyms(spark):
    dates = [
        str(date(1900, 1, 1) + timedelta(n)) for n in [*range(0, 73_049, 29), 73_048]
    ]
    pseudonymized = replaced(spark, [" ".join(dates)])[0].split()
    assert len(set(pseudonymized)) == len(dates)
    assert all(
        1900 <= date.fromisoformat(value).year <= 2099 for value in pseudonymized
    )


def test_feistel_network_permutes_entire_domain(spark):
    domain = [*map(list, product(range(3), range(10), range(7)))]
    numbers_df = spark.createDataFrame(
        [(digits,) for digits in domain], "numbers array<long>"
    )
    radixes = F.lit([3, 10, 7]).cast("array<long>")
    pairs = numbers_df.select(
        "numbers", feistel(F.col("numbers"), radixes, F.lit(SECRET))
    ).collect()
    assert sorted(permuted for _, permuted in pairs) == domain
    assert sum(original == permuted for original, permuted in pairs) < 8


def test_pseudonymize_rejects_empty_secret(spark):
    with pytest.raises(ValueError, match="secret"):
        pseudonymize(make_documents_df(spark, ["a"]), "")


def test_corpus_secret_depends_on_content_but_not_order(spark):
    original, reordered, changed = (
        derive_corpus_secret(make_documents_df(spark, [*t]))
        for t in ("aab", "baa", "ccb")
    )
    assert original == reordered != changed
