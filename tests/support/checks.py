"""Assertions shared by the tests."""

from collections import Counter
from contextlib import contextmanager
from math import sqrt

import pytest

from orderflow.sources.publish import StagedVersion
from tests.support.tables import connect_duckdb


def _to_multiset(table):
    columns = [
        [
            float(f"{value:.9g}") if isinstance(value, float) else value
            for value in col.to_pylist()
        ]
        for col in table.columns
    ]
    return Counter(zip(*columns))


def assert_matches_sql(df, sql, data_dir):
    """Assert that `df` has the same columns, types and rows as DuckDB's result for `sql`."""
    actual = df.toArrow()
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    actual = _to_multiset(actual)
    expected = _to_multiset(expected)
    assert (list(actual - expected)[:3], list(expected - actual)[:3]) == ([], [])


def assert_same_rows(left, right):
    """Assert that two DataFrames have the same rows, counting duplicates and ignoring order."""
    left, right = _to_multiset(left.toArrow()), _to_multiset(
        right.select(left.columns).toArrow()
    )
    assert (list(left - right)[:3], list(right - left)[:3]) == ([], [])


def assert_no_rows(connection, sql):
    """Assert that the query returns no rows."""
    assert connection.execute(sql).fetchall()[:3] == []


def column(connection, sql):
    """Return the first column of the query result as a list."""
    return [row[0] for row in connection.execute(sql).fetchall()]


def assert_binomial(successes, trials, probability):
    """Assert that `successes` is within five standard deviations of the binomial mean."""
    assert (
        abs(successes - trials * probability)
        <= 5 * sqrt(trials * probability * (1 - probability)) + 1
    )


def assert_proportions(values, proportions):
    """Assert that `values` contains only keys of `proportions`, at roughly those frequencies."""
    counts = Counter(values)
    assert set(counts) <= set(proportions)
    for value, proportion in proportions.items():
        assert_binomial(counts[value], counts.total(), proportion)


def assert_uniform(values, population):
    """Assert that `values` are approximately uniformly distributed over `population`."""
    population = list(population)
    assert_proportions(values, dict.fromkeys(population, 1 / len(population)))


@contextmanager
def stops_before_publishing(version):
    """Inject a failure between writing and publishing `version`, and expect the block to raise."""
    original_publish = StagedVersion.publish

    def publish_or_fail(staged):
        if staged.version == version:
            raise InterruptedError("stopped by the test")
        return original_publish(staged)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the"
    ):
        patch.setattr(StagedVersion, "publish", publish_or_fail)
        yield
