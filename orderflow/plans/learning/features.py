"""Model features available at the time an order is placed."""

from collections.abc import Iterable

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame

# Number of hash buckets. Feature hashing handles nulls and unseen categories without a vocabulary.
HASHED_FEATURES = 512

HEADER_FEATURES = {
    "method": "lower(rtrim(ship_method))",
    "is_online": "online_order_flag",
    "is_approved": "credit_card_approval_code IS NOT NULL",
    "has_purchase_order": "purchase_order_number IS NOT NULL",
    "has_address": "ship_to_address_id IS NOT NULL",
    "is_billed_elsewhere": "ship_to_address_id IS DISTINCT FROM bill_to_address_id",
    "log_quote": "log1p(greatest(sub_total, 0))",
}


def build_feature_hasher(columns: Iterable[str]) -> FeatureHasher:
    """Build the pipeline stage that hashes `columns` into the `features` vector."""
    return FeatureHasher(
        inputCols=list(columns), outputCol="features", numFeatures=HASHED_FEATURES
    )


def with_header_features(headers: DataFrame) -> DataFrame:
    """Add the `HEADER_FEATURES` columns.

    To avoid target leakage, no feature uses the status, revision number or any later timestamp.
    """
    return headers.selectExpr(
        "*", *[f"{sql} AS {name}" for name, sql in HEADER_FEATURES.items()]
    )
