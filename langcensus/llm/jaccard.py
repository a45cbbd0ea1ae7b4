"""Exact Jaccard self-join on word shingles, computed as a blocked sparse matrix multiplication.

The incidence matrix has a row for each distinct shingle set and a column for each shingle, so multiplying
it by its transpose gives the overlap (intersection size) of every pair of documents.

1. Prune columns with a single entry, since they contribute to no overlap.
2. Prune rows with too few remaining entries: a row of ``n`` shingles needs an overlap of ``threshold * n``.
3. Partition the remaining rows into blocks of bounded size, co-locating similar rows.
4. Apply prefix filtering: assign a row to a tile (a pair of blocks) only if the other block has a row of
   compatible size in one of its rarest columns. This has no false negatives (Bayardo, Ma and Srikant, 2007).
5. Compute the overlaps within each tile and keep the pairs that meet the similarity threshold.

Shingles are compared by their 64-bit hashes.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    ceil,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    xxhash64,
)

from langcensus.llm import arrays
from langcensus.llm.frames import (
    KEY,
    derive_columns,
    map_batches,
    shard_count,
    with_key,
    exclude_keys,
)
from langcensus.llm.links import (
    LINK_SUMMARY_SCHEMA,
    assign_components,
    duplicate_group_aggregates,
    summarise_links,
)
from langcensus.llm.packets import PacketCodec
from langcensus.llm.words import hash_words
from langcensus.operators.joins import lookup_join
from langcensus.operators.lineage import (
    checkpoint,
    checkpoint_and_measure,
    scratch_tables,
)
from langcensus.session import pickle_module_by_value

pickle_module_by_value(__name__)

SHARD_ENTRIES = 2_000_000
BLOCK_ROWS = 1024

# Hot columns (more entries than a block) are counted on a sample sized to hit the smallest about this many times.
_HOT_COLUMN_SAMPLE_HITS = 50
_MAX_HOT_COLUMNS = 1_000_000
_PAIR_BATCH_SIZE = 1 << 20
_DENSE_COLUMN_BATCH_SIZE = 2048

_ENTRY_CODEC = PacketCodec(key=np.int64, column=np.int64)
_SHARED_ENTRY_CODEC = PacketCodec(key=np.int64, column=np.int64, commonness=np.uint8)
_ROW_HEADER_CODEC = PacketCodec(key=np.int64, size=np.int64, copies=np.int64)
_ROW_SCHEMA = "node long, size long, copies long, probes int, columns array<long>"

Store = Callable[[DataFrame], DataFrame]


def near_duplicate_classes(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    block_entries: int = 250_000,
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` per row.

    Each document is represented by the distinct ``width``-word shingles of its ``text``, with ASCII letters
    lowercased; a shorter text is one shingle. Two documents are linked if their Jaccard similarity is at least
    ``threshold``. ``component_id`` is the smallest ``doc_id`` in the connected component, and ``n_links`` counts
    the other rows linked to this one. ``block_entries`` sets the matrix block size and does not affect results.

    Texts that are null or have no words are never linked, and long texts are not truncated. Duplicate rows
    link to each other. Rows with a null or duplicate id are processed normally; ``component_id`` is null only
    if every id in the component is null. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    clusters = _cluster_documents(
        with_key(docs.select("doc_id", "text")), width, threshold, block_entries
    )
    return clusters.select("doc_id", "n_shingles", "component_id", "n_links")


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    block_entries: int = 250_000,
) -> DataFrame:
    """Keep the row with the smallest id in each ``near_duplicate_classes`` component, preserving all columns.

    Rows with no words are always kept. Ties between rows with the same id and text are broken arbitrarily.
    """
    keyed = with_key(docs)
    linked = _cluster_documents(
        keyed.select(KEY, "doc_id", "text"), width, threshold, block_entries
    ).where("n_links > 0")
    is_leader = col(KEY) == col("leader")
    duplicate_keys = checkpoint_and_measure(
        linked.where(is_leader).groupBy(KEY).count().where("count > 1").select(KEY)
    )
    unique_docs = exclude_keys(
        keyed, linked.where(~is_leader).select(KEY).union(duplicate_keys.rows)
    )
    return unique_docs.union(
        lookup_join(keyed, duplicate_keys, KEY, "semi").dropDuplicates([KEY]).drop(KEY)
    )


def _cluster_documents(
    keyed: DataFrame, width: int, threshold: float, block_entries: int
) -> DataFrame:
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError("width must be positive, and threshold above 0 and at most 1")
    bound = Fraction(threshold).limit_denominator(1_000_000)
    with scratch_tables(keyed.sparkSession, "jaccard") as store:
        fingerprint_batch = partial(_fingerprint_sets, width=width)
        members = store(
            derive_columns(
                keyed,
                fingerprint_batch,
                "n_shingles long, fingerprint binary",
                drop=["text"],
            )
        )
        groups = members.where("n_shingles > 0").groupBy("fingerprint", "n_shingles")
        groups = store(groups.agg(*duplicate_group_aggregates("doc_id")))
        n_entries = members.agg(F.sum("n_shingles")).first()[0]
        rows = store(
            _build_candidate_rows(
                keyed.select(KEY, "text"),
                groups,
                n_entries,
                width,
                bound,
                block_entries,
            )
        )
        tiles = _assign_tiles(rows, bound, block_entries, store).groupBy(
            "left_block", "right_block"
        )
        summaries = store(
            tiles.applyInArrow(
                lambda tile: _link_tile(tile, bound), LINK_SUMMARY_SCHEMA
            )
        )
        return checkpoint(assign_components(members, groups, summaries, "doc_id"))


def _build_incidence_matrix(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and column (shingle hash) of each nonzero entry, ordered by row."""
    word_hashes, word_counts = hash_words(texts)
    offsets = arrays.lengths_to_offsets(word_counts + width)
    padded = np.zeros(offsets[-1] + width, np.int64)
    padded[arrays.concat_ranges(offsets[:-1], word_counts)] = word_hashes
    hashes = np.zeros(offsets[-1], np.int64)
    for shift in range(width):
        hashes = hashes * arrays.MULTIPLIER + padded[shift : shift + offsets[-1]]
    n_shingles = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    row = arrays.parent_indices(n_shingles)
    column = arrays.mix64(hashes[arrays.concat_ranges(offsets[:-1], n_shingles)])
    is_first = arrays.is_first_occurrence(column + row)
    return row[is_first], column[is_first]


def _fingerprint_sets(batch: pa.RecordBatch, width: int) -> list[pa.Array]:
    """Return the size and 128-bit fingerprint of each shingle set. Empty sets get a null fingerprint."""
    row, column = _build_incidence_matrix(batch["text"], width)
    sizes = np.bincount(row, minlength=len(batch))
    offsets = arrays.lengths_to_offsets(sizes)
    sums = np.column_stack(
        [
            np.diff(arrays.lengths_to_offsets(hashes)[offsets])
            for hashes in (column, arrays.mix64(column))
        ]
    )
    fingerprints = [pair.tobytes() if size else None for pair, size in zip(sums, sizes)]
    return [pa.array(sizes), pa.array(fingerprints, pa.binary())]


def _build_candidate_rows(
    texts: DataFrame,
    groups: DataFrame,
    n_entries: int | None,
    width: int,
    bound: Fraction,
    block_entries: int,
) -> DataFrame:
    """Return candidate rows with their shared ``columns`` (rarest first) and prefix length (``probes``)."""
    spark = texts.sparkSession
    shards = shard_count(spark, n_entries, SHARD_ENTRIES)
    hot = spark.sparkContext.broadcast(
        _estimate_hot_columns(texts, width, block_entries)
    )

    def shard_by_column(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        row, column = _build_incidence_matrix(batch["text"], width)
        key = batch[KEY].to_numpy()[row]
        salt = np.where(hot.value.index.get_indexer(column) < 0, 0, key)
        yield _ENTRY_CODEC.pack(
            arrays.assign_shards(column + salt, shards), key=key, column=column
        )

    def shard_by_row(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        key, size, copies = (column.to_numpy() for column in batch.columns)
        yield _ROW_HEADER_CODEC.pack(
            arrays.assign_shards(key, shards), key=key, size=size, copies=copies
        )

    entries = map_batches(texts, shard_by_column, _ENTRY_CODEC.schema).groupBy("shard")
    shared = entries.applyInArrow(
        lambda packets: _route_shared_entries(packets, hot, shards),
        _SHARED_ENTRY_CODEC.schema,
    )
    headers = map_batches(
        groups.select("node", "n_shingles", "copies"),
        shard_by_row,
        _ROW_HEADER_CODEC.schema,
    )
    cogrouped = headers.groupBy("shard").cogroup(shared.groupBy("shard"))
    return cogrouped.applyInArrow(
        lambda left, right: _assemble_rows(left, right, bound), _ROW_SCHEMA
    )


def _estimate_hot_columns(texts: DataFrame, width: int, min_entries: int) -> pd.Series:
    """Estimate entry counts for the most frequent columns, which need salting to avoid shard skew.

    The estimates only affect column partitioning and ordering; the join is exact under any ordering.
    """

    def count_entries(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        columns, counts, _ = arrays.totals(
            _build_incidence_matrix(batch["text"], width)[1]
        )
        yield pa.record_batch({"column": columns, "seen": counts})

    rate = min(1.0, _HOT_COLUMN_SAMPLE_HITS / min_entries)
    hits = map_batches(
        texts.sample(rate, seed=0), count_entries, "column long, seen long"
    )
    sizes = (
        hits.groupBy("column")
        .agg((F.sum("seen") / rate).alias("entries"))
        .where(col("entries") > min_entries)
    )
    hot_columns = sizes.orderBy(desc("entries")).limit(_MAX_HOT_COLUMNS).toArrow()
    return pd.Series(
        hot_columns["entries"].to_numpy(), hot_columns["column"].to_numpy()
    )


def _route_shared_entries(packets: pa.Table, hot: Broadcast, shards: int) -> pa.Table:
    """Count entries per column, then reshard the entries of shared or hot columns by row key."""
    entries = _ENTRY_CODEC.unpack(packets)
    sorted_columns = np.sort(entries.column)
    columns, repeats = np.unique(
        sorted_columns[1:][sorted_columns[1:] == sorted_columns[:-1]],
        return_counts=True,
    )
    sizes = pd.concat([hot.value, pd.Series(repeats + 1.0, columns)])
    sizes = sizes[~sizes.index.duplicated()]
    size_idx = sizes.index.get_indexer(entries.column)
    key = entries.key[size_idx >= 0]
    column = entries.column[size_idx >= 0]
    log_freq = np.ceil(4 * np.log2(sizes.to_numpy()))[size_idx[size_idx >= 0]]
    return pa.table(
        _SHARED_ENTRY_CODEC.pack(
            arrays.assign_shards(key, shards),
            key=key,
            column=column,
            commonness=log_freq,
        )
    )


def _assemble_rows(
    head_packets: pa.Table, entry_packets: pa.Table, bound: Fraction
) -> pa.Table:
    headers = _ROW_HEADER_CODEC.unpack(head_packets)
    entries = _SHARED_ENTRY_CODEC.unpack(entry_packets)
    min_overlap = -(-headers.size * bound.numerator // bound.denominator)
    row = pd.Index(headers.key).get_indexer(entries.key)

    def prune_short_rows(entry_idx: np.ndarray) -> np.ndarray:
        return entry_idx[
            (np.bincount(row[entry_idx], minlength=len(min_overlap)) >= min_overlap)[
                row[entry_idx]
            ]
        ]

    entry_idx = prune_short_rows(np.flatnonzero(row >= 0))
    entry_idx = entry_idx[
        np.lexsort(
            (entries.column[entry_idx], entries.commonness[entry_idx], row[entry_idx])
        )
    ]
    entry_idx = prune_short_rows(
        entry_idx[arrays.find_runs(row[entry_idx], entries.column[entry_idx])[0]]
    )
    starts, lengths = arrays.find_runs(row[entry_idx])
    candidate_rows = row[entry_idx[starts]]
    return pa.table(
        {
            "node": headers.key[candidate_rows],
            "size": headers.size[candidate_rows],
            "copies": headers.copies[candidate_rows],
            "probes": (lengths - min_overlap[candidate_rows] + 1).astype(np.int32),
            "columns": arrays.as_lists(entries.column[entry_idx], lengths),
        }
    )


def _assign_tiles(
    rows: DataFrame, bound: Fraction, block_entries: int, store: Store
) -> DataFrame:
    """Replicate each row to every tile where it may have a match. The blocking key is its minimum column hash."""
    weight = greatest(F.size("columns") / block_entries, lit(1 / BLOCK_ROWS))
    prefix = F.slice("columns", 1, col("probes"))
    prefixes = rows.withColumns(
        {"probed": prefix, "cluster": array_min("columns"), "weight": weight}
    ).drop("columns")
    clusters = prefixes.groupBy("cluster").agg(ceil(F.sum("weight")).alias("blocks"))
    block = xxhash64("cluster", pmod(xxhash64("node"), col("blocks")))
    row_blocks = store(
        prefixes.join(clusters, "cluster").select(
            "node", "size", "probed", block.alias("block")
        )
    )

    probes = row_blocks.select(
        "node", "size", "block", explode("probed").alias("column")
    )
    prefix_index = probes.groupBy("column", col("block").alias("other_block"))
    prefix_index = prefix_index.agg(
        F.min("size").alias("least"), F.max("size").alias("most")
    )
    numerator, denominator = bound.as_integer_ratio()
    size_filter = f"{denominator} * most >= {numerator} * size AND {denominator} * size >= {numerator} * least"
    row_tiles = (
        probes.join(prefix_index, "column")
        .where(size_filter)
        .select("node", "block", "other_block")
        .distinct()
    )
    return (
        rows.drop("probes")
        .join(row_tiles, "node")
        .withColumns(
            {
                "left_block": least("block", "other_block"),
                "right_block": greatest("block", "other_block"),
            }
        )
    )


def _link_tile(tile: pa.Table, bound: Fraction) -> pa.Table:
    block = tile["block"].to_numpy()
    size = tile["size"].to_numpy()
    left, right = (
        np.flatnonzero(block == tile[side][0].as_py())
        for side in ("left_block", "right_block")
    )
    overlaps = _count_overlaps(tile["columns"].take(left), tile["columns"].take(right))
    numerator, denominator = bound.as_integer_ratio()
    is_linked = overlaps * (numerator + denominator) >= numerator * np.add.outer(
        size[left], size[right]
    )
    i, j = np.nonzero(
        np.triu(is_linked, 1) if np.array_equal(left, right) else is_linked
    )
    return pa.table(
        summarise_links(
            left[i], right[j], tile["node"].to_numpy(), tile["copies"].to_numpy()
        )
    )


def _count_overlaps(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    """Compute pairwise overlaps between left and right rows by summing the outer products of their columns.

    Columns covering at most 0.1% of the tile are accumulated pair by pair; the rest use dense multiplication.
    """
    (left_columns, left_lengths), (right_columns, right_lengths) = arrays.from_lists(
        left
    ), arrays.from_lists(right)
    codes, columns = pd.factorize(np.concatenate([left_columns, right_columns]))
    blocks = [
        _CscBlock(codes[: len(left_columns)], left_lengths, len(columns)),
        _CscBlock(codes[len(left_columns) :], right_lengths, len(columns)),
    ]
    overlaps = np.zeros((len(left), len(right)), np.int64)
    pair_counts = blocks[0].counts * blocks[1].counts
    is_dense = pair_counts * 1000 > overlaps.size

    dense = np.flatnonzero(is_dense)
    for start in range(0, len(dense), _DENSE_COLUMN_BATCH_SIZE):
        left_panel, right_panel = (
            block.panel(dense[start : start + _DENSE_COLUMN_BATCH_SIZE])
            for block in blocks
        )
        overlaps += (left_panel @ right_panel.T).astype(np.int64)

    sparse = np.flatnonzero(~is_dense & (pair_counts > 0))
    for column_batch in np.split(
        sparse,
        arrays.find_runs(np.cumsum(pair_counts[sparse]) // _PAIR_BATCH_SIZE)[0][1:],
    ):
        left_entry_columns = np.repeat(column_batch, blocks[0].counts[column_batch])
        left_rows = np.repeat(
            blocks[0].rows(column_batch), blocks[1].counts[left_entry_columns]
        )
        flat_idx = left_rows * len(right) + blocks[1].rows(left_entry_columns)
        overlaps += np.bincount(flat_idx, minlength=overlaps.size).reshape(
            overlaps.shape
        )
    return overlaps


class _CscBlock:
    """A matrix block in compressed sparse column (CSC) format."""

    def __init__(self, columns: np.ndarray, row_lengths: np.ndarray, column_count: int):
        self.height = len(row_lengths)
        self.counts = np.bincount(columns, minlength=column_count)
        self._offsets = arrays.lengths_to_offsets(self.counts)
        self._rows = arrays.parent_indices(row_lengths)[np.argsort(columns)]

    def rows(self, columns: np.ndarray) -> np.ndarray:
        """Return the row indices of the nonzero entries in the given columns, grouped by column."""
        return self._rows[
            arrays.concat_ranges(self._offsets[columns], self.counts[columns])
        ]

    def panel(self, columns: np.ndarray) -> np.ndarray:
        dense = np.zeros((self.height, len(columns)), np.float32)
        dense[self.rows(columns), arrays.parent_indices(self.counts[columns])] = 1
        return dense
