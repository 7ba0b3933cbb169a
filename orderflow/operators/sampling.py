"""Deterministic sampling by percentage or exact row count."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.functions.draws import Draws

# Top-k sends k rows from every partition to a single task, so use it only for the last few rows.
TOP_K_ROWS = 200

# Each histogram pass collects at most 2**_BITS_PER_PASS counts to the driver.
_BITS_PER_PASS = 12


def sample_percent(
    df: DataFrame, draws: Draws, percent: float, where: Column | None = None
) -> DataFrame:
    """Take a Bernoulli sample of the rows matching `where`, with probability `percent` / 100."""
    eligible = df if where is None else df.filter(where)
    return eligible.filter(draws.chance("sample", percent))


def in_exact_sample(
    df: DataFrame, draws: Draws, sample_size: int, top_k_rows: int = TOP_K_ROWS
) -> Column:
    """Build a predicate matching exactly `sample_size` uniformly sampled rows, or all if fewer.

    The sample consists of the rows with the lowest random keys. Radix selection on their leading
    bits narrows down the cutoff, so no rows are shuffled or globally sorted at any sample size.
    """
    if sample_size < 0:
        raise ValueError(f"cannot choose {sample_size} rows")
    random_key = F.shiftrightunsigned(draws.bits("exact_sample"), 1)
    candidates, remaining, shift = df, sample_size, 63
    while remaining > top_k_rows and shift > 0:
        shift = max(shift - _BITS_PER_PASS, 0)
        prefix = F.shiftright(random_key, shift)
        for prefix_value, count in sorted(candidates.groupBy(prefix).count().collect()):
            if count >= remaining:
                candidates = df.filter(prefix == prefix_value)
                break
            remaining -= count
        else:
            return F.lit(True)

    sort_cols = ["ticket", *draws.key]
    top_k = (
        candidates.select(random_key.alias("ticket"), *draws.key)
        .orderBy(sort_cols)
        .limit(remaining)
    )
    cutoff_row = top_k.agg(F.max(F.struct(sort_cols))).first()[0]
    if cutoff_row is None:
        return F.lit(False)
    cutoff_cols = [
        F.lit(cutoff_row[name]).cast(dtype).alias(name) for name, dtype in top_k.dtypes
    ]
    return F.struct(random_key.alias("ticket"), *draws.key) <= F.struct(cutoff_cols)


def sample_n(df: DataFrame, draws: Draws, sample_size: int) -> DataFrame:
    """Sample exactly `sample_size` rows uniformly without replacement, or all rows if fewer."""
    return df.filter(in_exact_sample(df, draws, sample_size))
