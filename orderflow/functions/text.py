"""Text normalization for comparing and matching values."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def collation_key(text: Column | str) -> Column:
    """Return a comparison key that matches the source database's collation.

    The key ignores case and trailing spaces but is accent-sensitive.
    """
    return F.lower(F.rtrim(text))


def null_if_empty(text: Column) -> Column:
    """Convert empty strings to null."""
    return F.nullif(text, F.lit(""))


def normalize_email(email: Column | str) -> Column:
    """Trim and lowercase an email address, returning null if the result is empty."""
    return null_if_empty(F.lower(F.trim(email)))


def extract_digits(text: Column | str) -> Column:
    """Strip all characters except 0-9, for example to compare phone numbers."""
    return F.regexp_replace(text, "[^0-9]+", "")
