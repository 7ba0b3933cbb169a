"""Hot key detection and salted joins for skewed data.

Adaptive query execution splits a skewed join only when both sides read directly from a shuffle.
Here one side is often an aggregate, so hot keys are salted explicitly. This module only affects how
rows are distributed across tasks; it never changes a result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.session import materialize_with_metrics

HOT_KEY_ROWS_SETTING = "spark.orderflow.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000

# Hot keys are inlined in the query plan up to the first limit. Larger sets are materialized, and
# broadcast up to the second limit.
MAX_LITERAL_HOT_KEYS = 1000
MAX_BROADCAST_HOT_KEYS = 10_000_000
MAX_SKEW_SPLITS = 4096

_BYTES_PER_ROW = 100
_SAMPLES_PER_HOT_KEY = 100


def skew_split_count(spark: SparkSession) -> int:
    """Return the number of splits for a hot key: a capped multiple of the shuffle partitions."""
    return min(4 * int(spark.conf.get("spark.sql.shuffle.partitions")), MAX_SKEW_SPLITS)


def _get_hot_key_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def is_small_input(df: DataFrame) -> bool:
    """Return whether every leaf in the query plan of `df` is too small to contain a hot key."""
    max_bytes = _get_hot_key_threshold(df.sparkSession) * _BYTES_PER_ROW
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return all(
        leaves.apply(i).stats().sizeInBytes() <= max_bytes for i in range(leaves.size())
    )


def _will_broadcast(df: DataFrame) -> bool:
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def build_hot_key_predicate(df: DataFrame, key: Sequence[str]) -> Column | None:
    """Build a predicate matching the hot values of `key`, or return None if there are none.

    Group sizes are estimated from a small sample. Detection is skipped for small inputs.
    """
    if is_small_input(df):
        return None
    threshold = _get_hot_key_threshold(df.sparkSession)
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / threshold)
    hot_keys = (
        df.select(*key)
        .sample(fraction, seed=0)
        .groupBy(F.xxhash64(*key).alias("fingerprint"))
        .count()
        .filter(F.col("count") > threshold * fraction)
        .select("fingerprint")
    )
    collected = hot_keys.orderBy("fingerprint").take(MAX_LITERAL_HOT_KEYS + 1)
    if len(collected) <= MAX_LITERAL_HOT_KEYS:
        return (
            F.xxhash64(*key).isin([row.fingerprint for row in collected])
            if collected
            else None
        )
    hot_keys, metrics = materialize_with_metrics(hot_keys, keys=F.count("*"))
    can_broadcast = metrics["keys"] <= MAX_BROADCAST_HOT_KEYS
    return F.xxhash64(*key).isin(F.broadcast(hot_keys) if can_broadcast else hot_keys)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    spread_by: str | Sequence[str],
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting the keys that are skewed in `left`.

    Left rows with a hot key are salted by hashing the `spread_by` columns, which should distinguish
    rows within that key. The matching right rows are replicated for every salt value. If `left` is
    expensive to compute, pass a cheaper DataFrame with the same key distribution as `keys_like`.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"a {how} join cannot be salted")
    on, spread_by = (
        [cols] if isinstance(cols, str) else list(cols) for cols in (on, spread_by)
    )
    stats_df = left if keys_like is None else keys_like
    skip_salting = (
        set(spread_by) <= set(on) or is_small_input(stats_df) or _will_broadcast(right)
    )
    is_hot = None if skip_salting else build_hot_key_predicate(stats_df, on)
    if is_hot is None:
        return left.join(right, on, how)
    if left.select(on).dtypes != right.select(on).dtypes:
        raise TypeError(f"both sides must hold {on} with the same types")

    num_salts = skew_split_count(left.sparkSession)
    salt = F.when(
        is_hot, F.pmod(F.xxhash64(*spread_by), F.lit(num_salts)).cast("int")
    ).otherwise(0)
    salted_right = right.withColumn("_salt", F.when(is_hot, num_salts - 1).otherwise(0))
    salted_right = salted_right.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), "_salt"))
    )
    return (
        left.withColumn("_salt", salt)
        .join(salted_right, [*on, "_salt"], how)
        .drop("_salt")
    )
