"""Tests that sketch estimates match the exact results within their error bounds."""

from collections import Counter, defaultdict

from pyspark.sql.functions import exp, floor, pmod, xxhash64

from langcensus.operators.sketches import approx_distinct, frequent_rows
from langcensus.plans import estimates, estimates_sql
from tests.support import rows, run_sql


def assert_close_counts(estimated_rows, exact_rows):
    assert [row[:2] for row in estimated_rows] == [row[:2] for row in exact_rows]
    for estimated_row, exact_row in zip(estimated_rows, exact_rows):
        assert all(
            abs(estimate - exact) <= max(0.05 * exact, 2)
            for estimate, exact in zip(estimated_row[2:], exact_row[2:])
        )


def assert_frequent_items(result_df, exact_counts, min_support):
    estimated_counts = {row[:-1]: row[-1] for row in rows(result_df)}
    total = exact_counts.total()
    assert {
        item for item, count in exact_counts.items() if count >= min_support * total
    } <= set(estimated_counts)
    for item, estimate in estimated_counts.items():
        assert (
            exact_counts[item]
            >= min_support * total / 2
            >= abs(estimate - exact_counts[item])
        )


def test_richness(spark, data_dir):
    exact_rows = rows(run_sql(data_dir, estimates_sql.EXACT_RICHNESS))
    assert_close_counts(
        rows(estimates.approx_richness_by_country(spark, data_dir)), exact_rows
    )


def test_graph_profile(spark, data_dir):
    exact_rows = rows(run_sql(data_dir, estimates_sql.EXACT_GRAPH_PROFILE))
    assert_close_counts(
        rows(estimates.approx_graph_profile(spark, data_dir)), exact_rows
    )


def test_population_quantiles(spark, data_dir):
    populations = defaultdict(list)
    for code, population in rows(run_sql(data_dir, estimates_sql.VALID_POPULATIONS)):
        populations[code].append(population)
    estimated_rows = rows(estimates.approx_population_quantiles(spark, data_dir))
    assert [row[:2] for row in estimated_rows] == sorted(
        (code, len(values)) for code, values in populations.items()
    )
    for code, count, *quantiles in estimated_rows:
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            assert estimate in populations[code]
            assert (
                sum(value < estimate for value in populations[code])
                <= (probability + 0.01) * count
            )
            assert (
                sum(value <= estimate for value in populations[code])
                >= (probability - 0.01) * count
            )


def test_frequent_graph_values(spark, data_dir):
    exact_counts = Counter(
        {
            (p, o): count
            for p, o, count in rows(run_sql(data_dir, estimates_sql.GRAPH_VALUE_COUNTS))
        }
    )
    assert_frequent_items(
        estimates.frequent_graph_values(spark, data_dir), exact_counts, 0.001
    )


def test_frequent_rows_when_cardinality_exceeds_sketch_capacity(spark):
    long_tail = floor(exp(pmod(xxhash64("id"), 10**6) / 10**6 * 20))
    values_df = spark.range(400_000, numPartitions=20).select(long_tail.alias("value"))
    exact_counts = Counter(
        {(value,): count for value, count in rows(values_df.groupBy("value").count())}
    )
    assert len(exact_counts) > 100_000
    assert_frequent_items(frequent_rows(values_df, 0.001, "count"), exact_counts, 0.001)


def test_approx_distinct_on_one_million_pairs(spark):
    pairs_df = spark.range(2_000_000).selectExpr(
        "string(id % 1000) AS a", "string(id % 1000000 div 1000) AS b"
    )
    assert abs(pairs_df.agg(approx_distinct("a", "b")).first()[0] - 1_000_000) < 30_000
