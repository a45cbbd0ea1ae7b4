"""Exact substring deduplication using a suffix array partitioned by content.

A *window* is a substring of ``min_bytes`` bytes within one document. Its *anchor* is its minimizer, the
short substring with the smallest hash, so identical windows have identical anchors. A *piece* is a span
of text whose windows all have the same anchor.

1. Count anchors across the corpus. A piece whose anchor occurs only once cannot contain a duplicate.
2. Shuffle the remaining pieces by anchor, which co-locates suffixes that start with the same window.
3. In each shard, sort the suffixes with the difference-cover algorithm, compare the prefixes of adjacent
   suffixes, and emit the earliest occurrence of each distinct window.
4. Remove all other windows of those pieces from their documents as duplicates.

Hashes are used only for partitioning. Windows are compared byte for byte.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    lit,
    octet_length,
    size,
    struct,
    when,
)

from langcensus.llm import arrays
from langcensus.llm.difference_cover import starts_new_prefix, suffix_array
from langcensus.llm.frames import (
    KEY,
    derive_columns,
    map_batches,
    shard_count,
    with_key,
)
from langcensus.llm.packets import PacketCodec
from langcensus.llm.words import hash_spans
from langcensus.operators.joins import lookup_join
from langcensus.operators.lineage import checkpoint_with_metrics, scratch_tables
from langcensus.session import pickle_module_by_value

pickle_module_by_value(__name__)

ANCHOR_SHARD_BYTES = 48 << 20
SUFFIX_SHARD_BYTES = 256 << 10

_MAX_PIECE_WINDOWS = 255
_CACHED_POSITIONS = 1 << 15
_CHUNK_BYTES = 2 << 20

_SHARED = "_llm_shared"
_EARLIEST = "_llm_earliest"
_ANCHOR_OCCURRENCE_CODEC = PacketCodec(
    key=np.int64, start=np.int32, windows=np.uint8, anchor=np.int64, weight=np.uint32
)
_PIECE_SCHEMA = "shard int, doc_id long, key long, start int, bytes binary"


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 100,
    whole_characters: bool = False,
    hot_anchor_count: int = 10_000,
) -> DataFrame:
    """Remove from each ``text`` every byte covered by a substring of ``min_bytes`` that has an earlier occurrence.

    Occurrences are ordered by ``doc_id``, then by start offset. Texts are compared as UTF-8 bytes, and
    matches never span documents. Each input row produces one output row, with ``text`` replaced by
    ``kept`` (the remaining bytes) and ``removed`` (the maximal removed ``(start, end)`` byte spans).
    With ``whole_characters``, spans are extended to character boundaries so that ``kept`` is valid UTF-8.

    Windows whose anchor occurs more than ``hot_anchor_count`` times are spread across all shards.
    This bounds shard size under skew and does not affect the result.

    Null text is treated as empty, and long texts are never truncated. Rows with the same id and text are
    treated as one document and get the same result. Different texts with the same id are ordered by hash,
    and null ids sort last. Other columns are preserved unless they share a name with an output column.
    Empty input produces empty output.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    keyed_df = with_key(docs.drop(_SHARED, _EARLIEST))
    shared_df, shared_bytes = _find_shared_pieces(
        keyed_df.select(KEY, "text"), min_bytes, hot_anchor_count
    )
    shards = shard_count(docs.sparkSession, shared_bytes, SUFFIX_SHARD_BYTES)

    def find_earliest_in_shard(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from _earliest_windows(
            _deduplicate_batches(batches), min_bytes
        ).to_batches()

    # Both consumers read the same columns, so the texts are shuffled only once.
    annotated_df = keyed_df.join(shared_df.hint("merge"), KEY, "left")
    pieces_df = map_batches(
        annotated_df,
        partial(_extract_pieces, width=min_bytes, shards=shards),
        _PIECE_SCHEMA,
    )
    earliest_df = pieces_df.groupBy("shard").applyInArrow(
        find_earliest_in_shard, f"{KEY} long, start int, windows int"
    )
    earliest_df = earliest_df.groupBy(KEY).agg(
        collect_list(struct("start", "windows")).alias(_EARLIEST)
    )
    return derive_columns(
        annotated_df.join(earliest_df.hint("merge"), KEY, "left"),
        partial(
            _remove_repeated_spans, width=min_bytes, whole_characters=whole_characters
        ),
        "kept binary, removed array<struct<start: long, end: long>>",
        drop=["text", KEY, _SHARED, _EARLIEST],
    )


def _find_shared_pieces(
    texts: DataFrame, width: int, hot_anchor_count: int
) -> tuple[DataFrame, int]:
    """Return each document's pieces whose anchor occurs more than once, and their estimated total size in bytes."""
    spark = texts.sparkSession
    shards = shard_count(
        spark, texts.agg(F.sum(octet_length("text"))).first()[0], ANCHOR_SHARD_BYTES
    )
    with scratch_tables(spark, "anchors") as materialize:
        # Materialize because a retried task might batch its rows differently and route them to different shards.
        occurrences_df = materialize(
            map_batches(
                texts,
                partial(_emit_anchor_occurrences, width=width, shards=shards),
                _ANCHOR_OCCURRENCE_CODEC.schema,
            )
        )
        schema = f"{KEY} long, start int, windows int, anchor long, total long"
        shared_df = materialize(
            occurrences_df.groupBy("shard").applyInArrow(
                _filter_repeated_anchors, schema
            )
        )
        hot_anchors_df = (
            shared_df.where(col("total") > hot_anchor_count)
            .select("anchor", lit(True).alias("hot"))
            .distinct()
        )
        piece = struct(
            "start", "windows", when(col("hot").isNull(), col("anchor")).alias("anchor")
        )
        doc_pieces_df = (
            lookup_join(shared_df, hot_anchors_df, "anchor", "left")
            .groupBy(KEY)
            .agg(collect_set(piece).alias(_SHARED))
        )
        doc_pieces_df, metrics = checkpoint_with_metrics(
            doc_pieces_df, pieces=F.sum(size(_SHARED))
        )
    return doc_pieces_df, (metrics["pieces"] or 0) * width


def _anchor_bytes(width: int) -> int:
    """Return the anchor length: the largest power of two that fits in half a window, and at least 1.

    This is long enough to make anchors rare and short enough to produce long pieces.
    """
    return 1 << max(width.bit_length() - 2, 0)


def _anchor_positions(data: np.ndarray, width: int) -> np.ndarray:
    """Return the start offset of each window's anchor, breaking ties by the leftmost position."""
    hashes, hashed_bytes = data.astype(np.int64), 1
    while hashed_bytes < _anchor_bytes(width):
        hashes = (
            hashes[:-hashed_bytes] * pow(arrays.MULTIPLIER, hashed_bytes, 2**63)
            + hashes[hashed_bytes:]
        )
        hashed_bytes *= 2
    rolling_min = (hashes + 1) * arrays.MULTIPLIER & -(1 << 32) | np.arange(len(hashes))
    num_candidates = width - hashed_bytes + 1
    num_compared = 1
    while num_compared < num_candidates:
        step = min(num_compared, num_candidates - num_compared)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        num_compared += step
    return rolling_min & (1 << 32) - 1


def _find_pieces(
    data: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Split concatenated texts into pieces.

    Return each piece's text index, start offset, window count and anchor hash, and whether the anchor repeats in it.
    """
    anchor_pos = np.zeros(len(data), np.int32)
    for start_idx in range(0, len(data) - width + 1, _CACHED_POSITIONS):
        chunk_positions = _anchor_positions(
            data[start_idx : start_idx + _CACHED_POSITIONS + width - 1], width
        )
        anchor_pos[start_idx : start_idx + len(chunk_positions)] = (
            start_idx + chunk_positions
        )
    tail_lengths = np.minimum(np.diff(offsets), width - 1)
    anchor_pos[arrays.concat_ranges(offsets[1:] - tail_lengths, tail_lengths)] = -1
    starts, windows = arrays.find_runs(anchor_pos)
    starts, windows = starts[anchor_pos[starts] >= 0], windows[anchor_pos[starts] >= 0]
    text_idx = np.searchsorted(offsets, starts, "right") - 1
    anchor = hash_spans(
        data, anchor_pos[starts], np.full(len(starts), _anchor_bytes(width))
    )

    # In periodic text the same anchor repeats consecutively. Merge each such run and split it by length only.
    run_starts, occurrences = arrays.find_runs(text_idx, anchor)
    windows = np.add.reduceat(windows, run_starts)
    piece_counts = -(-windows // _MAX_PIECE_WINDOWS)
    run_idx = arrays.parent_indices(piece_counts)
    offset_in_run = arrays.concat_ranges(0, piece_counts) * _MAX_PIECE_WINDOWS
    start_idx = run_starts[run_idx]
    piece_windows = np.minimum(windows[run_idx] - offset_in_run, _MAX_PIECE_WINDOWS)
    return (
        text_idx[start_idx],
        starts[start_idx] + offset_in_run,
        piece_windows,
        anchor[start_idx],
        occurrences[run_idx] > 1,
    )


def _emit_anchor_occurrences(
    batch: pa.RecordBatch, width: int, shards: int
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate anchor counts, routing one piece per anchor to the anchor's shard with the batch's total weight.

    The other pieces are already known to be shared. They get weight zero and are routed by document key and offset.
    """
    data, offsets = arrays.from_binary(batch["text"])
    text_idx, start, windows, anchor, is_repeated = _find_pieces(data, offsets, width)
    key = batch[KEY].to_numpy()[text_idx]
    is_first = arrays.is_first_occurrence(anchor)
    _, weights, codes = arrays.totals(anchor, 1 + is_repeated)
    shard = arrays.assign_shards(np.where(is_first, anchor, key + start), shards)
    yield _ANCHOR_OCCURRENCE_CODEC.pack(
        shard,
        key=key,
        start=start - offsets[text_idx],
        windows=windows,
        anchor=anchor,
        weight=weights[codes] * is_first,
    )


def _filter_repeated_anchors(packets: pa.Table) -> pa.Table:
    pieces = _ANCHOR_OCCURRENCE_CODEC.unpack(packets)
    _, weights, codes = arrays.totals(pieces.anchor, pieces.weight)
    columns = {
        KEY: pieces.key,
        "start": pieces.start,
        "windows": pieces.windows.astype(np.int32),
    }
    return pa.table(
        columns | {"anchor": pieces.anchor, "total": weights[codes]}
    ).filter(weights[codes] != 1)


def _window_runs(
    run_lists: pa.Array, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten per-text window runs into text indices, start offsets in the concatenated texts, and run lengths."""
    runs, counts = arrays.from_lists(run_lists)
    text_idx = arrays.parent_indices(counts)
    return (
        text_idx,
        offsets[text_idx] + runs.field("start").to_numpy(),
        runs.field("windows").to_numpy().astype(np.int64),
    )


def _extract_pieces(
    batch: pa.RecordBatch, width: int, shards: int
) -> Iterator[pa.RecordBatch]:
    """Yield the distinct shared pieces, each assigned to its anchor's shard.

    Pieces with a hot anchor (null here) are split into single windows, each routed by its own hash. Pieces
    are deduplicated first, so a text that is simply duplicated many times does not inflate the row count.
    """

    def route_to_shards(
        pieces: pa.Table, shard_keys: np.ndarray
    ) -> list[pa.RecordBatch]:
        return (
            pieces.drop_columns("anchor")
            .add_column(0, "shard", [arrays.assign_shards(shard_keys, shards)])
            .to_batches()
        )

    data, offsets = arrays.from_binary(batch["text"])
    text_idx, start, windows = _window_runs(batch[_SHARED], offsets)
    metadata = pa.table(
        {"doc_id": batch["doc_id"].cast(pa.int64()), "key": batch[KEY]}
    ).take(text_idx)
    metadata = metadata.append_column(
        "anchor", batch[_SHARED].flatten().field("anchor")
    )
    for pieces in _distinct_spans(
        metadata, start - offsets[text_idx], data, start, windows + width - 1
    ):
        regular_pieces = pieces.filter(pieces["anchor"].is_valid())
        hot_pieces = pieces.filter(pieces["anchor"].is_null())
        yield from route_to_shards(regular_pieces, regular_pieces["anchor"].to_numpy())

        hot_data, hot_offsets = arrays.from_binary(hot_pieces["bytes"])
        counts = np.diff(hot_offsets) - width + 1
        window_metadata = hot_pieces.select(metadata.column_names).take(
            arrays.parent_indices(counts)
        )
        starts_in_text = arrays.concat_ranges(hot_pieces["start"].to_numpy(), counts)
        starts_in_data = arrays.concat_ranges(hot_offsets[:-1], counts)
        for hot_windows in _distinct_spans(
            window_metadata,
            starts_in_text,
            hot_data,
            starts_in_data,
            np.full(len(starts_in_data), width),
        ):
            window_data, window_offsets = arrays.from_binary(hot_windows["bytes"])
            yield from route_to_shards(
                hot_windows,
                hash_spans(window_data, window_offsets[:-1], np.diff(window_offsets)),
            )


def _distinct_spans(
    metadata: pa.Table,
    starts_in_text: np.ndarray,
    data: np.ndarray,
    starts_in_data: np.ndarray,
    lengths: np.ndarray,
) -> Iterator[pa.Table]:
    """Yield spans with their ``start`` in the text and their ``bytes``, deduplicated within chunks of bounded size."""
    for chunk_start, count in zip(
        *arrays.find_runs(np.cumsum(lengths) // _CHUNK_BYTES)
    ):
        chunk = slice(chunk_start, chunk_start + count)
        span_bytes = arrays.as_binary(
            data[arrays.concat_ranges(starts_in_data[chunk], lengths[chunk])],
            lengths[chunk],
        )
        spans = metadata[chunk].append_column(
            "start", [starts_in_text[chunk].astype(np.int32)]
        )
        yield _sort_and_deduplicate(spans.append_column("bytes", span_bytes))


def _sort_and_deduplicate(pieces: pa.Table) -> pa.Table:
    """Sort pieces in corpus order and drop later duplicates, which cannot contain a window's earliest occurrence."""
    pieces = pieces.sort_by(
        [("doc_id", "ascending"), ("key", "ascending"), ("start", "ascending")]
    )
    codes = pieces["bytes"].combine_chunks().dictionary_encode().indices.to_numpy()
    return pieces.filter(arrays.is_first_occurrence(codes))


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> pa.Table:
    """Merge a shard's batches in corpus order, deduplicating incrementally as every batch may hold the same piece."""
    deduplicated = []
    for batch in batches:
        deduplicated = [
            _sort_and_deduplicate(pa.concat_tables([*deduplicated, pa.table(batch)]))
        ]
    return deduplicated[0]


def _earliest_windows(pieces: pa.Table, width: int) -> pa.Table:
    """Return the runs of windows that have no earlier occurrence. ``pieces`` must be in corpus order."""
    data, offsets = arrays.from_binary(pieces["bytes"])
    is_window_start = np.zeros(len(data), bool)
    is_window_start[
        arrays.concat_ranges(offsets[:-1], np.diff(offsets) - width + 1)
    ] = True

    suffixes = suffix_array(data)
    suffixes = suffixes[is_window_start[suffixes]]
    earliest = np.sort(
        np.minimum.reduceat(
            suffixes, np.flatnonzero(starts_new_prefix(data, suffixes, width))
        )
    )

    piece_idx = np.searchsorted(offsets, earliest, "right") - 1
    run_starts, windows = arrays.find_runs(
        piece_idx, earliest - np.arange(len(earliest))
    )
    piece_idx = piece_idx[run_starts]
    start = (
        pieces["start"].to_numpy()[piece_idx]
        + earliest[run_starts]
        - offsets[piece_idx]
    )
    return pa.table(
        {
            KEY: pieces["key"].take(piece_idx),
            "start": start.astype(np.int32),
            "windows": windows.astype(np.int32),
        }
    )


def _remove_repeated_spans(
    batch: pa.RecordBatch, width: int, whole_characters: bool
) -> list[pa.Array]:
    data, offsets = arrays.from_binary(batch["text"])
    _, shared_starts, shared_windows = _window_runs(batch[_SHARED], offsets)
    _, earliest_starts, earliest_windows = _window_runs(batch[_EARLIEST], offsets)

    # The earliest runs are contained in the shared runs, so the duplicates are the interval difference of the two.
    starts = np.sort(
        np.concatenate([shared_starts, earliest_starts + earliest_windows])
    )
    ends = np.sort(np.concatenate([shared_starts + shared_windows, earliest_starts]))
    starts, ends = starts[starts < ends], ends[starts < ends] + width - 1
    text_idx = np.searchsorted(offsets, starts, "right") - 1
    if whole_characters:
        is_continuation_byte = np.append(data & 0xC0 == 0x80, False)
        is_continuation_byte[offsets] = False
        while is_continuation_byte[starts].any() or is_continuation_byte[ends].any():
            starts = starts - is_continuation_byte[starts]
            ends = ends + is_continuation_byte[ends]

    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = (starts[1:] > ends[:-1]) | (text_idx[1:] != text_idx[:-1])
    text_idx = text_idx[is_new_span]
    starts = starts[is_new_span]
    ends = ends[np.roll(is_new_span, -1)]

    segment_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    kept_bytes = data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    kept_lengths = np.diff(offsets) - np.bincount(
        text_idx, ends - starts, len(batch)
    ).astype(np.int64)
    spans = pa.StructArray.from_arrays(
        [starts - offsets[text_idx], ends - offsets[text_idx]], ["start", "end"]
    )
    return [
        arrays.as_binary(kept_bytes, kept_lengths),
        arrays.as_lists(spans, np.bincount(text_idx, minlength=len(batch))),
    ]
