"""Random sampling with replacement from another table.

Candidates are indexed once; each row then draws a random index and joins on it. This costs
O(rows + candidates), and neither side has to fit in memory.
"""

from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow.functions.draws import Draws
from orderflow.operators.generate import repeat_rows
from orderflow.operators.running import sum_before, with_position, with_running
from orderflow.operators.skew import skew_split_count, salted_join
from orderflow.session import materialize, materialize_with_metrics

# Broadcast pools up to this many rows. Larger pools have enough positions to shuffle without skew.
BROADCAST_POOL_ROWS = 200_000

# Maximum number of rows whose draws are inlined as literals in the query plan.
SMALL_DRAW_THRESHOLD = 1000


@dataclass(frozen=True)
class CandidatePool:
    """Candidates with a 0-based `_position`. `starts[n]` is the offset of hash `_range` n."""

    rows: DataFrame
    starts: Sequence[int]

    @property
    def size(self) -> int:
        """The number of candidates."""
        return self.starts[-1]

    def position(self, draws: Draws, tag: str) -> Column:
        """Return a random candidate position for each row."""
        return draws.below(tag, max(self.size, 1))


@dataclass(frozen=True)
class GroupedPool:
    """Candidates with a 0-based `_position` within each `on` group, plus the group sizes."""

    on: str
    rows: DataFrame
    sizes: DataFrame


@dataclass(frozen=True)
class Lookup:
    """A narrow, materialized lookup table and its row count."""

    rows: DataFrame
    size: int

    @classmethod
    def of(cls, rows: DataFrame) -> "Lookup":
        """Materialize and count `rows` in one pass."""
        materialized, metrics = materialize_with_metrics(rows, size=F.count("*"))
        return cls(materialized, metrics["size"])

    def joined_to(
        self, rows: DataFrame, on: Sequence[str], spread_by: Sequence[str]
    ) -> DataFrame:
        """Left join `rows` to this lookup, computing `rows` once even with hot key detection."""
        if self.size <= BROADCAST_POOL_ROWS:
            return rows.join(F.broadcast(self.rows), list(on), "left")
        rows = rows if set(spread_by) <= set(on) else materialize(rows)
        return salted_join(rows, self.rows, on, spread_by=spread_by)


@dataclass(frozen=True)
class WeightedPool:
    """Candidates with a cumulative weight interval [`_start`, `_end`) within their group.

    Intervals are bucketed into cells as wide as the group's mean weight. This turns a range lookup
    into an equi-join against at most twice as many rows as there are candidates.
    """

    given: Sequence[str]
    cells: Lookup
    totals: Lookup


def pool_of(candidates: DataFrame, key: str) -> CandidatePool:
    """Index `candidates`, which must be unique on `key`, in key hash order.

    Hash ranges are balanced for any key distribution, and positions do not depend on the number of
    ranges. Only one count per range is collected to the driver.
    """
    range_bits = (skew_split_count(candidates.sparkSession) - 1).bit_length()
    hashed = candidates.withColumn(
        "_range", F.shiftrightunsigned(F.xxhash64(key), 64 - range_bits)
    )
    counts = dict(hashed.groupBy("_range").count().collect())
    offsets = list(
        accumulate((counts.get(n, 0) for n in range(1 << range_bits)), initial=0)
    )
    range_offset = F.expr(f"array({', '.join(f'{n}L' for n in offsets)})[int(_range)]")
    rank = F.row_number().over(
        Window.partitionBy("_range").orderBy(F.xxhash64(key), key)
    )
    return CandidatePool(
        hashed.withColumn("_position", range_offset + rank - 1), offsets
    )


def drawn_part(
    pool: CandidatePool, rows: DataFrame, draws: Draws, tag: str
) -> CandidatePool:
    """Prune the pool to the candidates that `rows` draw under `tag`, and materialize them.

    `rows` may have at most `SMALL_DRAW_THRESHOLD` rows. Candidates keep their positions, and only
    the hash ranges containing them are shuffled and ranked.
    """
    positions = [
        row[0]
        for row in rows.select(pool.position(draws, tag)).take(SMALL_DRAW_THRESHOLD + 1)
    ]
    if len(positions) > SMALL_DRAW_THRESHOLD:
        raise ValueError(
            f"more than {SMALL_DRAW_THRESHOLD} rows must draw from the whole pool"
        )
    range_ids = {bisect_right(pool.starts, position) - 1 for position in positions}
    sampled = pool.rows.filter(
        F.col("_range").isin(range_ids) & F.col("_position").isin(positions)
    )
    return replace(pool, rows=materialize(sampled))


def build_grouped_pool(bridge: DataFrame, on: str, key: str) -> GroupedPool:
    """Index the rows within each `on` group, ordered by the integer column `key`."""
    indexed = with_position(bridge, [on], [key], "_position")
    return GroupedPool(on, indexed, bridge.groupBy(on).agg(F.count("*").alias("_size")))


def assign_random_fk(
    rows: DataFrame, draws: Draws, tag: str, pool: CandidatePool
) -> DataFrame:
    """Join each row to one uniformly sampled candidate, or to nulls if the pool is empty."""
    candidates = pool.rows.drop("_range")
    candidates = (
        F.broadcast(candidates) if pool.size <= BROADCAST_POOL_ROWS else candidates
    )
    with_positions = rows.withColumn("_position", pool.position(draws, tag))
    return with_positions.join(candidates, "_position", "left").drop("_position")


def pick_from_group(
    rows: DataFrame, draws: Draws, tag: str, pool: GroupedPool
) -> DataFrame:
    """Join each row to a uniformly sampled candidate from its group, or to nulls if it has none."""
    with_sizes = salted_join(rows, pool.sizes, pool.on, spread_by=draws.key)
    with_positions = with_sizes.withColumn(
        "_position", draws.below(tag, F.col("_size"))
    )
    joined = salted_join(
        with_positions, pool.rows, [pool.on, "_position"], spread_by=draws.key
    )
    return joined.drop("_size", "_position")


def fallback_tag(column: str) -> str:
    """Return the tag that `pick_with_fallback` uses to sample `column` from the fallback pool."""
    return f"any_{column}"


def pick_with_fallback(
    rows: DataFrame, draws: Draws, column: str, own: GroupedPool, anyone: CandidatePool
) -> DataFrame:
    """Sample `column` from the row's group in `own`, falling back to `anyone` if it is empty.

    `picked_from` records the source: 'own', 'any', or 'none' if both are empty.
    """
    with_group_pick = pick_from_group(
        rows, draws, f"own_{column}", own
    ).withColumnRenamed(column, "_own")
    with_fallback = assign_random_fk(
        with_group_pick, draws, fallback_tag(column), anyone
    )
    source = (
        F.when(F.isnotnull("_own"), "own")
        .when(F.isnotnull(column), "any")
        .otherwise("none")
    )
    output_cols = {"picked_from": source, column: F.coalesce("_own", column)}
    return with_fallback.withColumns(output_cols).drop("_own")


def _with_totals(
    rows: DataFrame, totals: Lookup, given: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    if given:
        return totals.joined_to(rows, given, spread_by)
    global_totals = totals.rows.first().asDict()
    return rows.withColumns(
        {name: F.lit(value).cast("long") for name, value in global_totals.items()}
    )


def weighted_pool_of(frequencies: DataFrame, given: Sequence[str] = ()) -> WeightedPool:
    """Index and materialize distinct candidates with an integer `weight`, grouped by `given`."""
    value_cols = [
        column for column in frequencies.columns if column not in (*given, "weight")
    ]
    candidates = frequencies.filter("weight > 0").withColumn(
        "_shuffled", F.xxhash64(*value_cols)
    )
    totals = Lookup.of(
        candidates.groupBy(*given).agg(
            F.sum("weight").alias("_total"), F.ceil(F.avg("weight")).alias("_stride")
        )
    )
    intervals = with_running(
        _with_totals(candidates, totals, given, value_cols),
        given,
        ["_shuffled", *value_cols],
        keys_like=candidates,
        _start=sum_before("weight"),
    ).fillna({"_start": 0})
    cell_count = F.expr("(_start + weight - 1) div _stride - _start div _stride + 1")
    cells = repeat_rows(intervals, cell_count, "_n").selectExpr(
        *given,
        "_start div _stride + _n - 1 AS _cell",
        "_start",
        "_start + weight AS _end",
        *value_cols,
    )
    return WeightedPool(given, Lookup.of(cells), totals)


def pick_weighted(
    rows: DataFrame, draws: Draws, tag: str, pool: WeightedPool
) -> DataFrame:
    """Join each row to a candidate sampled by weight from its group, or to nulls if it has none."""
    points = (
        _with_totals(rows, pool.totals, pool.given, draws.key)
        .withColumn("_point", draws.below(tag, F.col("_total")))
        .withColumn("_cell", F.expr("_point div _stride"))
    )
    # Points are uniform across a group's cells, so a cell is only a hot key if its group is skewed.
    join_keys = [*pool.given, "_cell"]
    return (
        pool.cells.joined_to(
            points, join_keys, spread_by=draws.key if pool.given else join_keys
        )
        .filter("_point IS NULL OR (_start <= _point AND _point < _end)")
        .drop("_total", "_stride", "_point", "_cell", "_start", "_end")
    )
