"""Test the generic operators against brute-force results, covering both small- and large-input plans."""

import itertools
import random
from collections import Counter, defaultdict
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when

from langcensus.operators.components import connected_components
from langcensus.operators.concurrency import run_concurrently
from langcensus.operators.fuzzy import one_edit_join
from langcensus.operators.graph import (
    reverse_edges,
    strongly_connected_components,
    walk,
)
from langcensus.operators.joins import fan_out_join, find_hot_keys, lookup_join
from langcensus.operators.lineage import (
    checkpoint,
    checkpoint_and_measure,
    get_checkpoint_dir,
)
from langcensus.operators.timelines import Timelines
from langcensus.sources.tables import create_local_dataframe
from tests.support import assert_rows_equal, get_physical_plan, settings


def make_skewed_dataframe(spark, row_count=3000):
    """Build a DataFrame where a third of the rows have key 0, a sixth have a null key, and the rest have unique keys."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 6 != 1, col("id"))
    return spark.range(row_count).withColumn("key", key)


def max_partition_fraction(spark, df):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        partition_sizes = [
            row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
        ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_matches_native_join(spark, at_any_size, how):
    facts_df = make_skewed_dataframe(spark)
    lookup_df = spark.range(0, 3000, 2).selectExpr("id AS key", "id * 7 AS value")
    assert_rows_equal(
        lookup_join(facts_df, lookup_df, "key", how),
        facts_df.join(lookup_df, "key", how),
    )


def test_lookup_join_broadcasts_when_small_and_salts_when_large(spark, request):
    facts_df = make_skewed_dataframe(spark)
    lookup_df = spark.range(3000).selectExpr("id AS key", "id AS value")
    assert "BroadcastHashJoin" in get_physical_plan(
        lookup_join(facts_df, lookup_df, "key")
    )
    request.getfixturevalue("as_if_huge")
    salted_df = lookup_join(facts_df, lookup_df, "key", "left")
    assert "Broadcast" not in get_physical_plan(salted_df)
    unsalted_df = facts_df.join(lookup_df, "key", "left")
    assert (
        max_partition_fraction(spark, salted_df)
        < 0.3
        < max_partition_fraction(spark, unsalted_df)
    )


def test_fan_out_join_spreads_hot_keys_across_partitions(spark, as_if_huge):
    keys_df = spark.range(-5, 3000).toDF("key")
    values_df = make_skewed_dataframe(spark).dropna()
    joined_df = fan_out_join(keys_df, values_df, "key", [0, 2])
    assert_rows_equal(joined_df, keys_df.join(values_df, "key", "left"))
    assert max_partition_fraction(spark, joined_df) < 0.3


def test_hot_keys_include_null(spark, as_if_huge):
    assert find_hot_keys(make_skewed_dataframe(spark), "key") == [0, None]


def test_sliced_timelines_match_native_window_functions(spark, at_any_size):
    events_df = make_skewed_dataframe(spark).dropna()
    timelines = Timelines.of(events_df, "key", "id", find_hot_keys(events_df, "key"))
    filtered = timelines.where((col("id") < 400) | (col("id") > 2000))
    result = (
        filtered.with_previous("before", col("id"))
        .with_next("after", col("id"))
        .with_row_number("number")
    )
    window_exprs = (
        f"{call} OVER (PARTITION BY key ORDER BY id)"
        for call in ("lag(id)", "lead(id)", "row_number()")
    )
    assert_rows_equal(
        result.rows.select("id", "before", "after", "number"),
        filtered.rows.selectExpr("id", *window_exprs),
    )


def test_hot_key_timeline_is_split_into_balanced_slices(spark):
    slice_sizes_df = (
        Timelines.of(make_skewed_dataframe(spark).dropna(), "key", "id", [0])
        .rows.groupBy("key", "slice")
        .count()
    )
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 1000 / 5


def distances_from(origin, edges):
    adjacency = defaultdict(list)
    for src, dst in edges:
        adjacency[src].append(dst)
    distances, queue = {origin: 0}, [origin]
    for node in queue:
        for neighbour in adjacency[node]:
            if neighbour not in distances:
                distances[neighbour] = distances[node] + 1
                queue.append(neighbour)
    return distances


def make_test_graph():
    rng = random.Random(3)
    cycle_edges = [(f"ring{i}", f"ring{(i + 1) % 24}") for i in range(24)]
    dag_edges = [
        (f"{a}{level}", f"{b}{level + 1}")
        for level in range(6)
        for a in "xyz"
        for b in "xyz"
    ]
    random_edges = [
        (f"n{rng.randrange(70)}", f"n{rng.randrange(70)}") for _ in range(95)
    ]
    chained_two_cycles = [
        (f"{a}{i}", f"{b}{i + (a == b)}")
        for i in range(8)
        for a, b in ("pq", "qp", "pp")
    ]
    special_cases = [
        ("self", "self"),
        ("ring3", "x0"),
        ("𝔸", "Ａ"),
        ("Ａ", "𝔸"),
        ("", "Ａ"),
    ]
    return (
        cycle_edges
        + dag_edges
        + random_edges
        + chained_two_cycles
        + random_edges[:9]
        + special_cases
    )


def test_walk_finds_shortest_path_lengths(spark, at_any_size):
    edges = make_test_graph()
    origins = ["ring0", "x0", "n1", "n2", "self", "nowhere", ""]
    origins_df = create_local_dataframe(spark, list(zip(origins)), "origin string")
    distances_df = walk(
        origins_df, create_local_dataframe(spark, edges, "src string, dst string")
    )
    assert_rows_equal(
        distances_df,
        [
            (origin, *node_distance)
            for origin in origins
            for node_distance in distances_from(origin, edges).items()
        ],
    )


def test_strongly_connected_components_group_mutually_reachable_nodes(spark):
    edges = make_test_graph()
    reachable = {node: distances_from(node, edges) for edge in edges for node in edge}
    cycle_nodes = {src for src, dst in edges if src in reachable[dst]}
    expected = [
        (node, min(other for other in reachable[node] if node in reachable[other]))
        for node in cycle_nodes
    ]
    assert_rows_equal(
        strongly_connected_components(
            create_local_dataframe(spark, edges, "src string, dst string")
        ),
        expected,
    )


def test_strongly_connected_components_handle_long_cycle_and_bidirectional_chain(
    spark, as_if_huge
):
    cycle_df = spark.range(3000).selectExpr(
        "string(id) AS src", "string((id + 1) % 3000) AS dst"
    )
    chain_df = spark.range(5000, 8000).selectExpr(
        "string(id) AS src", "string(id + 1) AS dst"
    )
    expected = [(str(node), "0") for node in range(3000)] + [
        (str(node), "5000") for node in range(5000, 8001)
    ]
    assert_rows_equal(
        strongly_connected_components(
            cycle_df.union(chain_df).union(reverse_edges(chain_df))
        ),
        expected,
    )


def test_connected_components_handle_mixed_graph_star_and_long_chain(spark):
    edges = (
        make_test_graph()
        + [("star", f"ray{n}") for n in range(300)]
        + [(f"c{n}", f"c{n + 1}") for n in range(300)]
    )
    undirected_edges, component_by_node = edges + [edge[::-1] for edge in edges], {}
    for node in sorted({node for edge in edges for node in edge}):
        if node not in component_by_node:
            component_by_node |= dict.fromkeys(
                distances_from(node, undirected_edges), node
            )
    components_df = connected_components(
        create_local_dataframe(spark, edges, "src string, dst string")
    )
    assert_rows_equal(
        components_df,
        [
            (node, component)
            for node, component in component_by_node.items()
            if node != component
        ],
    )


def test_one_edit_join_does_not_truncate_long_strings(spark):
    random_text = "".join(random.Random(0).choices("abc𝔸", k=100_000))
    repeated_text = "a" * 100_000
    expected = [
        (random_text, random_text[:-1] + "x"),
        (random_text, random_text[:500] + random_text[501:]),
        (repeated_text, repeated_text + "a"),
    ]
    left_df = create_local_dataframe(
        spark, [(random_text,), (repeated_text,)], "one string"
    )
    right_df = create_local_dataframe(
        spark,
        [*(pair[1:] for pair in expected), (f"x{random_text[1:-1]}x",)],
        "other string",
    )
    assert_rows_equal(one_edit_join(left_df, right_df), expected)


def test_one_edit_join_finds_exactly_the_pairs_at_edit_distance_one(spark):
    def generate_single_edits(text):
        splits = [(text[:i], text[i:]) for i in range(len(text) + 1)]
        variants = {
            prefix + letter + suffix[skip:]
            for prefix, suffix in splits
            for letter in ("", *"ab𝔸")
            for skip in (0, 1)
        }
        return variants - {text}

    texts = [
        "".join(letters)
        for length in range(5)
        for letters in itertools.product("ab𝔸", repeat=length)
    ]
    texts += ["ab" * 400, "ab" * 399 + "b", "ab" * 200 + "𝔸" + "ab" * 200]
    left_df, right_df = (
        create_local_dataframe(spark, list(zip(texts)), f"{column} string")
        for column in ("one", "other")
    )
    assert_rows_equal(
        one_edit_join(left_df, right_df),
        [
            (text, other)
            for text in texts
            for other in generate_single_edits(text) & set(texts)
        ],
    )


def test_checkpoint_and_measure_reports_row_count_and_size_in_bytes(spark):
    measured = checkpoint_and_measure(
        spark.range(10).select(lit("é" * 500).alias("text"))
    )
    assert measured.row_count == 10 and 10_000 <= measured.size_bytes < 11_000
    assert checkpoint_and_measure(spark.range(0))[1:] == (0, 0)


def test_checkpoint_writes_to_shared_checkpoint_dir(spark):
    checkpoint_path = (
        checkpoint(spark.range(3))
        ._jdf.queryExecution()
        .analyzed()
        .rdd()
        .getCheckpointFile()
        .get()
    )
    assert get_checkpoint_dir(spark).removeprefix("file:") in checkpoint_path


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    finished = Counter()
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: finished.update(rows=spark.range(5).count())
        )
    assert finished == {"rows": 5}
