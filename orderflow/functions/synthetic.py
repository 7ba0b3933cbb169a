"""Synthetic data generators for people, addresses and order codes."""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderflow.functions.draws import Draws

# Area codes for replacement phone numbers and for new customers, respectively.
AREA_CODES = ("415", "650", "510", "408", "925", "707", "831", "209")
NEW_CUSTOMER_AREA_CODES = ("415",)


class Town(NamedTuple):
    """A valid combination of city, state or province, and postal code."""

    city: str
    state_province: str
    postal_code: str


# Fictional names and places.
FIRST_NAMES = (
    "Adrel Belisa Corvin Dessa Elric Fenna Galen Halla Ivar Jorah "
    "Kesia Lorcan Mirel Nerys Orrin Pella Quillon Rhea Soren"
).split()
LAST_NAMES = (
    "Ashgrove Brindle Coldwater Dunmere Everholt Farrowby Glenwick Harrowgate "
    "Ironside Juniper Kestrel Larkmoor Marlowick Northam Oakhollow"
).split()
STREETS = (
    "Anvil Court",
    "Bellows Way",
    "Cinder Row",
    "Dovecote Terrace",
    "Ember Crescent",
    "Foxglove Walk",
    "Granary Place",
    "Heron Parade",
)
TOWNS = (
    Town("Alderwick", "Maine", "04981"),
    Town("Bramblefield", "Ohio", "44697"),
    Town("Cresthollow", "Oregon", "97493"),
    Town("Dunlow Springs", "Nevada", "89427"),
    Town("Eastmarrow", "Vermont", "05863"),
    Town("Fernhaven", "Georgia", "31798"),
    Town("Gullport", "Michigan", "49784"),
    Town("Highbarrow", "Montana", "59479"),
    Town("Ivorton", "Kansas", "67583"),
)


@dataclass(frozen=True)
class Vocabulary:
    """Values to sample from when generating synthetic people and addresses."""

    first_names: Sequence[str] = tuple(FIRST_NAMES)
    last_names: Sequence[str] = tuple(LAST_NAMES)
    titles: Sequence[str | None] = ("Mr.", "Ms.", None)
    title_weights: Sequence[float] | None = None
    email_domain: str = "example.com"
    streets: Sequence[str] = STREETS
    towns: Sequence[Town] = TOWNS
    country: str = "United States"


VOCABULARY = Vocabulary()


def _zero_pad(number: Column, width: int) -> Column:
    return F.lpad(number.cast("string"), width, "0")


def phone_number(bits: Column, area_codes: Sequence[str] = AREA_CODES) -> Column:
    """Generate a phone number in `AAA-NNN-NNNN` format.

    Numbers are uniformly distributed if `bits` is uniform over a sufficiently large integer range.
    """
    index = F.pmod(bits, F.lit(len(area_codes) * 10**7))
    area_code = F.get(F.lit(list(area_codes)), (index / 10**7).cast("int"))
    exchange = (index / 10**4).cast("long") % 1000
    return F.concat(
        area_code,
        F.lit("-"),
        _zero_pad(exchange, 3),
        F.lit("-"),
        _zero_pad(index % 10**4, 4),
    )


def hmac_bits(text: Column, secret: str) -> Column:
    """Return the first 60 bits of HMAC-SHA-256: deterministic, unpredictable without `secret`."""
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    inner_pad, outer_pad = (
        F.lit(bytes(byte ^ pad for byte in key)) for pad in (0x36, 0x5C)
    )
    inner_hash = F.unhex(F.sha2(F.concat(inner_pad, text.cast("binary")), 256))
    return F.conv(
        F.substring(F.sha2(F.concat(outer_pad, inner_hash), 256), 1, 15), 16, 10
    ).cast("long")


def generate_person(
    rng: Draws, vocabulary: Vocabulary = VOCABULARY
) -> dict[str, Column]:
    """Generate a name with a matching email address and, for about half of rows, a company."""
    first_name = rng.choice("first_name", vocabulary.first_names)
    last_name = rng.choice("last_name", vocabulary.last_names)
    suffix = rng.below("email_address", 10_000).cast("string")
    email = F.concat(
        first_name, F.lit("."), last_name, suffix, F.lit(f"@{vocabulary.email_domain}")
    )
    return {
        "name_style": F.lit(False),
        "title": rng.choice("title", vocabulary.titles, vocabulary.title_weights),
        "first_name": first_name,
        "middle_name": F.lit(None).cast("string"),
        "last_name": last_name,
        "company_name": F.when(
            rng.chance("company_name", 50), F.concat(last_name, F.lit(" Inc."))
        ),
        "email_address": F.lower(email),
    }


def generate_credentials(rng: Draws) -> dict[str, Column]:
    """Generate a placeholder password hash and salt from random hex digits, not a real password."""
    salt = F.lpad(F.hex(rng.below("password_salt", 16**9)), 9, "0")
    hash_parts = [
        F.lpad(F.hex(rng.bits(f"password_hash_{n}")), 16, "0") for n in range(4)
    ]
    return {
        "password_hash": F.concat(*hash_parts),
        "password_salt": F.overlay(salt, F.lit("-"), 9, 0),
    }


def address(rng: Draws, vocabulary: Vocabulary = VOCABULARY) -> dict[str, Column]:
    """Generate a street address with a consistent city, state and postal code."""
    house_number = rng.between("house_number", 100, 9999).cast("string")
    cities, states, postal_codes = zip(*vocabulary.towns)
    return {
        "address_line1": F.concat_ws(
            " ", house_number, rng.choice("street", vocabulary.streets)
        ),
        "city": rng.choice("town", cities),
        "state_province": rng.choice("town", states),
        "country_region": F.lit(vocabulary.country),
        "postal_code": rng.choice("town", postal_codes),
    }


def generate_order_codes(rng: Draws) -> dict[str, Column]:
    """Generate a PO number, account number and card approval code. Uniqueness is not guaranteed."""
    purchase_order = rng.below("purchase_order", 100_000).cast("string")
    account = _zero_pad(rng.below("account", 1_000_000), 6)
    return {
        "purchase_order_number": F.concat(F.lit("PO"), purchase_order),
        "account_number": F.concat(F.lit("10-4030-"), account),
        "credit_card_approval_code": rng.below("approval", 1_000_000).cast("string"),
    }
