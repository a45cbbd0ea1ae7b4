"""Mix overlapping sources to target weights using a minimum-cost flow.

1. Document sizes are aggregated by *pattern*: the set of sources a document belongs to.
2. Words flow from each pattern to its sources, up to each source's target. The cost per word rises with every pass
   over its pattern, so repetition is avoided where overlap allows and spread evenly otherwise.
3. A pattern's documents are ordered by a seeded hash, repeating for each pass. Each flow samples a contiguous range.

Only the range boundaries are computed. Each document's copy count then follows from its own hash,
so no text is shuffled and no source is sorted in a single task.
"""

import math
from collections import Counter
from collections.abc import Callable, Mapping
from fractions import Fraction
from itertools import accumulate, cycle, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_repeat,
    array_sort,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from langcensus.llm.flow import FlowNetwork
from langcensus.llm.words import count_words
from langcensus.operators.lineage import checkpoint_with_metrics
from langcensus.sources.tables import create_local_dataframe

# The flow is solved on the driver and its result is broadcast, so inputs with more patterns are rejected.
MAX_PATTERNS = 200_000

# Number of times the cost per word increases during each pass over a pattern.
COST_STEPS = 8

_PATTERN = "_llm_pattern"
_STRETCHES = "_llm_stretches"

Source = str | None
Pattern = tuple[Source, ...]
Weights = Mapping[Source, float]


class MixResult(NamedTuple):
    """``documents`` holds the input rows with their total ``copies`` and ``credits``, the copy count per source.

    ``sources`` has one row per ``source`` with its ``source_size``, its ``target`` and the words ``routed`` to it.
    """

    documents: DataFrame
    sources: DataFrame

    def repeated(self) -> DataFrame:
        """Return each input row repeated ``copies`` times."""
        exploded = self.documents.withColumn(
            "copies", explode(array_repeat(lit(0), col("copies")))
        )
        return exploded.drop("copies", "credits")


def cyclic_weights(*weights: float) -> Callable[[list[Source]], Weights]:
    """Return a function that assigns the weights round-robin to the sources, in code point order with null last."""
    return lambda sources: dict(zip(sources, cycle(weights)))


def mix_sources(
    docs: DataFrame,
    weights: Weights | Callable[[list[Source]], Weights],
    share: float = 1.0,
    max_passes: int = 3,
    seed: int = 0,
    sources: Column | None = None,
    size: Column | None = None,
    identity: Column | None = None,
) -> MixResult:
    """Sample ``share`` of the corpus size, split across sources by weight, with at most ``max_passes`` over each.

    ``sources`` is an array of each document's sources, by default just its ``source``. ``size`` defaults to the word
    count of ``text``, and ``identity``, which is hashed with the seed, to ``doc_id`` and ``text``. Documents are
    never split, so each range boundary is off by at most half a document. The result is deterministic regardless
    of partitioning. Overlapping sources whose targets cannot all be met get fewer words ``routed``.

    Null is treated as a regular source, and sources without a weight are not sampled. A null text or size counts as
    zero. Rows with the same identity get the same copy count. Other columns pass through, except that existing
    ``copies`` and ``credits`` columns are overwritten. Empty input produces empty output.
    """
    spark = docs.sparkSession
    sources = array("source") if sources is None else coalesce(sources, array())
    pattern = array_sort(array_distinct(sources.cast("array<string>")))
    size = count_words("text") if size is None else greatest(size.cast("long"), lit(0))
    identity = xxhash64("doc_id", "text") if identity is None else identity
    draw = shiftrightunsigned(xxhash64(lit(seed), identity), 2)

    doc_draws = docs.select(
        pattern.alias("pattern"), draw.alias("draw"), size.alias("size")
    )
    doc_draws, metrics = checkpoint_with_metrics(doc_draws, rows=count("*"))
    pattern_sizes = _pattern_sizes(doc_draws)
    source_sizes = Counter()
    for pattern_sources, num_words in pattern_sizes.items():
        source_sizes.update(dict.fromkeys(pattern_sources, num_words))
    source_names = sorted(source_sizes, key=_source_sort_key)
    weights = weights(source_names) if callable(weights) else weights
    targets = source_targets(
        source_sizes, weights, Fraction(share) * sum(pattern_sizes.values()), max_passes
    )
    flows = allocate_words(
        pattern_sizes, {name: round(targets[name]) for name in source_names}, max_passes
    )

    def count_source_copies(sampling_range: Column) -> Column:
        copies = (
            sampling_range["passes"]
            + (draw < sampling_range["end"]).cast("int")
            - (draw < sampling_range["start"]).cast("int")
        )
        return struct(sampling_range["source"].alias("source"), copies.alias("copies"))

    sampling_ranges = _compute_sampling_ranges(
        doc_draws, pattern_sizes, flows, buckets=math.isqrt(metrics["rows"]) + 1
    )
    mixed = (
        docs.drop(_STRETCHES)
        .withColumn(_PATTERN, pattern)
        .join(broadcast(sampling_ranges), _PATTERN)
    )
    mixed = mixed.withColumn(
        "credits", transform(_STRETCHES, count_source_copies)
    ).drop(_PATTERN, _STRETCHES)
    mixed = mixed.withColumn(
        "copies", aggregate("credits", lit(0), lambda acc, x: acc + x["copies"])
    )
    routed_words = Counter()
    for flow in flows.values():
        routed_words.update(flow)
    source_stats = [
        (name, source_sizes[name], float(targets[name]), routed_words[name])
        for name in source_names
    ]
    return MixResult(
        mixed,
        create_local_dataframe(
            spark,
            source_stats,
            "source string, source_size long, target double, routed long",
        ),
    )


def source_targets(
    sizes: Mapping[Source, int], weights: Weights, total: Fraction, max_passes: int
) -> dict[Source, Fraction]:
    """Split ``total`` by weight, capping targets at ``max_passes`` times source size and redistributing the excess."""
    targets = dict.fromkeys(sizes, Fraction(0))
    positive_weights = {
        source: Fraction(weights[source])
        for source in sizes
        if weights.get(source, 0) > 0
    }
    remaining_weight = sum(positive_weights.values())
    for source in sorted(
        positive_weights, key=lambda source: sizes[source] / positive_weights[source]
    ):
        targets[source] = min(
            total * positive_weights[source] / remaining_weight,
            Fraction(max_passes * sizes[source]),
        )
        total = total - targets[source]
        remaining_weight = remaining_weight - positive_weights[source]
    return targets


def allocate_words(
    pattern_sizes: Mapping[Pattern, int], quotas: Mapping[Source, int], max_passes: int
) -> dict[Pattern, dict[Source, int]]:
    """Allocate words from each pattern to its sources using a maximum flow with minimum repetition cost.

    Only the patterns' supply arcs have a cost, so the cheapest augmenting path always uses the cheapest supply
    step that still has one. Successive shortest paths therefore reduces to adding capacity one step at a time.
    """
    supply, demand = 0, 1
    network = FlowNetwork(2 + len(quotas) + len(pattern_sizes))
    node_by_source = {source: node for node, source in enumerate(quotas, 2)}
    for source, quota in quotas.items():
        network.connect(node_by_source[source], demand, quota)
    supply_arcs, allocation_arcs = {}, {}
    for node, (pattern, size) in enumerate(pattern_sizes.items(), 2 + len(quotas)):
        supply_arcs[pattern] = network.connect(supply, node, 0)
        allocation_arcs[pattern] = {
            source: network.connect(node, node_by_source[source], max_passes * size)
            for source in pattern
        }
    for step in range(max_passes * COST_STEPS):
        for pattern, size in pattern_sizes.items():
            network.widen(
                supply_arcs[pattern],
                size * (step + 1) // COST_STEPS - size * step // COST_STEPS,
            )
        network.saturate(supply, demand)
    return {
        pattern: {
            source: network.flow(arc)
            for source, arc in arcs.items()
            if network.flow(arc)
        }
        for pattern, arcs in allocation_arcs.items()
    }


def _source_sort_key(source: Source) -> tuple[bool, str]:
    return source is None, source or ""


def _pattern_sizes(doc_draws: DataFrame) -> dict[Pattern, int]:
    rows = doc_draws.groupBy("pattern").agg(F.sum("size")).take(MAX_PATTERNS + 1)
    if len(rows) > MAX_PATTERNS:
        raise ValueError(
            f"the documents have over {MAX_PATTERNS} combinations of sources; weigh coarser sources"
        )
    rows.sort(key=lambda row: list(map(_source_sort_key, row["pattern"])))
    return {tuple(pattern): size for pattern, size in rows}


def _compute_sampling_ranges(
    doc_draws: DataFrame,
    pattern_sizes: Mapping[Pattern, int],
    flows: Mapping[Pattern, Mapping[Source, int]],
    buckets: int,
) -> DataFrame:
    """Return the sampling range for each pattern and source: its start and end draws and the passes between them."""
    range_ends = {
        pattern: [
            divmod(cumulative_words, pattern_sizes[pattern])
            for cumulative_words in accumulate(flow.values())
        ]
        for pattern, flow in flows.items()
    }
    target_offsets = {
        (pattern, offset)
        for pattern, ends in range_ends.items()
        for _, offset in ends
        if offset
    }
    thresholds = _find_draw_thresholds(doc_draws, target_offsets, buckets)
    rows = []
    for pattern, flow in flows.items():
        boundaries = [
            (0, 0),
            *(
                (passes, thresholds[pattern, offset] if offset else 0)
                for passes, offset in range_ends[pattern]
            ),
        ]
        ranges = [
            (source, end[0] - start[0], start[1], end[1])
            for source, (start, end) in zip(flow, pairwise(boundaries))
        ]
        rows.append((pattern, ranges))
    range_schema = "struct<source: string, passes: int, start: long, end: long>"
    return create_local_dataframe(
        doc_draws.sparkSession,
        rows,
        f"{_PATTERN} array<string>, {_STRETCHES} array<{range_schema}>",
    )


def _find_draw_thresholds(
    doc_draws: DataFrame, target_offsets: set[tuple[Pattern, int]], buckets: int
) -> dict[tuple[Pattern, int], int]:
    """For each pattern and offset, find the draw below which the cumulative word count is closest to the offset.

    The bucket of draws containing the offset is located first, so only that bucket needs to be sorted.
    """

    def compute_prefix_sums(
        df: DataFrame, partition_columns: list[str], order_column: str
    ) -> DataFrame:
        sums = df.groupBy(*partition_columns, order_column).agg(
            F.sum("size").alias("size")
        )
        return sums.withColumn(
            "before",
            F.sum("size").over(
                Window.partitionBy(*partition_columns).orderBy(order_column)
            )
            - col("size"),
        )

    bucketed = doc_draws.withColumn("bucket", expr(f"draw DIV {2**62 // buckets}"))
    offsets = create_local_dataframe(
        doc_draws.sparkSession,
        list(target_offsets),
        "pattern array<string>, words long",
    )
    target_buckets = compute_prefix_sums(bucketed, ["pattern"], "bucket").join(
        broadcast(offsets), "pattern"
    )
    target_buckets = target_buckets.withColumn("rest", expr("words - before")).where(
        "0 <= rest AND rest < size"
    )
    candidates = bucketed.join(
        broadcast(target_buckets.drop("size", "before")), ["pattern", "bucket"]
    )
    boundary_draws = compute_prefix_sums(
        candidates, ["pattern", "words", "rest"], "draw"
    ).where("before <= rest AND rest < before + size")
    thresholds = boundary_draws.selectExpr(
        "pattern", "words", "draw + int(2 * (rest - before) > size)"
    ).collect()
    return {(tuple(pattern), offset): draw for pattern, offset, draw in thresholds}
