"""Executor-side operations on the sharded part of a suffix tree, which grows with the corpus.

A *branch* is a subtree: a context outside the tree's trunk whose parent, the *anchor*, is in the trunk, plus all
longer contexts that have it as a suffix. Each branch is stored entirely in one shard. It is trained on and scores
*windows*: a token and its preceding tokens, most recent first.

A state multiplies its parent's probabilities by the backoff weight ``distinct / total``. Tokens that followed it
more than once get an additional *boost* factor. A branch's contribution to a log probability can therefore be
computed without the trunk.
"""

from collections import defaultdict
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow as pa

from langcensus.llm import arrays
from langcensus.llm.bundles import bundle, unbundle
from langcensus.session import pickle_module_by_value

pickle_module_by_value(__name__)

# Sentinel hash values: end of text, all tokens that followed a state exactly once, and the empty context.
END, SEEN_ONCE, ROOT = 1, 2, 3

SCHEMA = "shard int, bundle binary"


def pack_windows(
    tokens: np.ndarray,
    depth: int,
    vocab: pd.Index,
    positions: np.ndarray,
    shard: np.ndarray,
    **fields: np.ndarray
) -> pa.RecordBatch:
    """Serialize the windows ending at ``positions``, with their ``fields``, into one row per ``shard``.

    Common tokens, listed in ``vocab``, are stored as ranks to save space. All others are stored as hashes.
    """
    ranks = (vocab.get_indexer(tokens) + 1).astype(np.uint32)
    order = np.argsort(
        shard.astype(np.min_scalar_type(shard.max(initial=0))), kind="stable"
    )
    starts, sizes = arrays.find_runs(shard[order])
    bundles = []
    for start, size in zip(starts, sizes):
        rows = order[start : start + size]
        token_positions = positions[rows] - np.arange(depth + 1)[:, None]
        rank = ranks.take(token_positions, mode="wrap")
        rare_tokens = tokens.take(
            token_positions.take(np.flatnonzero(rank == 0)), mode="wrap"
        )
        bundles.append(
            bundle(
                rank=rank,
                rare=rare_tokens,
                **{name: values[rows] for name, values in fields.items()},
            )
        )
    return pa.record_batch(
        {"shard": shard[order[starts]], "bundle": pa.array(bundles, pa.binary())}
    )


def unpack_windows(value: pa.Scalar, vocab: pd.Index) -> SimpleNamespace:
    """Deserialize one row into its fields and a ``tokens`` matrix with one column per window."""
    fields = vars(unbundle(value))
    rank = fields.pop("rank")
    tokens = vocab.to_numpy().take(rank.view(np.int32) - 1)
    tokens.put(np.flatnonzero(rank == 0), fields.pop("rare"))
    return SimpleNamespace(tokens=tokens, **fields)


def count(packed_windows: pa.Table, vocab: pd.Index, min_divergence: float) -> pa.Table:
    """Aggregate counts for one shard's candidate states and for each token that followed them more than once.

    Discounting and leave-one-out estimation together subtract two from each count. If no token followed a state
    at least three times, neither that state nor its descendants can have positive divergence.
    """
    min_count = 3 if min_divergence > 0 else 1
    parts = [unpack_windows(value, vocab) for value in packed_windows["bundle"]]
    windows, anchor_depth = (
        np.hstack([vars(part)[name] for part in parts])
        for name in ("tokens", "anchor_depth")
    )
    del parts
    codes, tokens = pd.factorize(windows[0])
    columns = defaultdict(list)
    rows = np.arange(len(codes))
    hashes = np.full(len(codes), ROOT)
    for depth in range(1, len(windows)):
        parent_hashes = hashes
        hashes = arrays.mix64(hashes + windows[depth][rows])
        in_branch = np.flatnonzero(anchor_depth[rows] < depth)
        contexts, total, state = arrays.totals(hashes[in_branch])
        pairs, pair_counts = np.unique(
            state * len(tokens) + codes[rows[in_branch]], return_counts=True
        )
        pair_state, pair_code = np.divmod(pairs, len(tokens))
        parent = np.empty_like(contexts)
        may_diverge = np.zeros(len(contexts), bool)
        parent[state], may_diverge[pair_state[pair_counts >= min_count]] = (
            parent_hashes[in_branch],
            True,
        )
        pair_mask = may_diverge[pair_state] & (pair_counts > 1)
        state_ids = sum(map(len, columns["context"])) + np.cumsum(may_diverge) - 1
        level = {
            "context": contexts[may_diverge],
            "parent": parent[may_diverge],
            "depth": np.full(may_diverge.sum(), depth),
            "total": total[may_diverge],
            "distinct": np.bincount(pair_state)[may_diverge],
            "state": state_ids[pair_state[pair_mask]],
            "token": tokens[pair_code[pair_mask]],
            "count": pair_counts[pair_mask],
        }
        for name, values in level.items():
            columns[name].append(values)
        active = windows[depth][rows] != END
        active[in_branch] &= may_diverge[state]
        rows, hashes = rows[active], hashes[active]
    packed_counts = bundle(
        **{name: np.concatenate(levels) for name, levels in columns.items()}
    )
    return pa.table({"shard": packed_windows["shard"][:1], "bundle": [packed_counts]})


def pair_hashes(contexts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return arrays.mix64(contexts) + tokens


def prune_states(
    counts: pa.Table,
    anchor_probs: SimpleNamespace,
    min_divergence: float,
    filter_bytes: int,
) -> pa.Table:
    """Prune one shard and return its retained states with their boosts.

    The result also includes the number of ``states``, their ``anchors``, and a Bloom filter of branches (``sieve``).
    ``anchor_probs`` holds the ``probability`` of each anchor-token ``pair`` and its leave-one-out value, ``left_out``.
    """
    stats = unbundle(counts["bundle"][0])
    pairs = pair_hashes(stats.context[stats.state], stats.token)
    source = pd.Index(np.append(pairs, anchor_probs.pair)).get_indexer(
        pair_hashes(stats.parent[stats.state], stats.token)
    )
    backoff = stats.distinct / stats.total
    depths = np.unique(stats.depth)

    def compute_boosts(base_probs: np.ndarray, discount: int) -> np.ndarray:
        probability = np.append(np.zeros(len(pairs)), base_probs)
        boost = np.ones(len(pairs))
        for depth in depths:
            pair_idx = np.flatnonzero(stats.depth[stats.state] == depth)
            state = stats.state[pair_idx]
            parent_prob = probability[source[pair_idx]]
            boost[pair_idx] += np.maximum(stats.count[pair_idx] - discount, 0) / (
                stats.distinct[state] * parent_prob
            )
            probability[pair_idx] = parent_prob * backoff[state] * boost[pair_idx]
        return boost

    gains = np.bincount(
        stats.state,
        stats.count * np.log2(compute_boosts(anchor_probs.left_out, 2)),
        len(backoff),
    )
    retained = np.log2(backoff) + gains / stats.total >= min_divergence
    parent = pd.Index(stats.context).get_indexer(stats.parent)
    for _ in depths:
        retained[parent[retained & (parent >= 0)]] = True
    packed_states = bundle(
        **{
            name: vars(stats)[name][retained]
            for name in ("context", "total", "distinct")
        },
        pair=pairs[retained[stats.state]],
        boost=compute_boosts(anchor_probs.probability, 1)[retained[stats.state]],
    )
    is_branch_root = retained & (parent < 0)
    anchors = np.unique(stats.parent[is_branch_root])
    bits = np.zeros(8 * filter_bytes, bool)
    bits[stats.context[is_branch_root] % len(bits)] = True
    meta = {
        "states": [retained.sum()],
        "anchors": arrays.as_lists(anchors, np.array([len(anchors)])),
    }
    return pa.table(
        {
            "shard": counts["shard"],
            "bundle": [packed_states],
            **meta,
            "sieve": [np.packbits(bits).tobytes()],
        }
    )


def might_contain_branch(
    bloom_filters: np.ndarray, shard: np.ndarray, branch: np.ndarray
) -> np.ndarray:
    """Check each branch against its shard's Bloom filter of retained branches. Collisions cause false positives."""
    bit = branch % (8 * bloom_filters.shape[1])
    return bloom_filters[shard, bit >> 3] & (128 >> (bit & 7)) > 0


class Branches:
    """The retained states of one shard."""

    def __init__(self, packed_states: pa.Scalar):
        states = unbundle(packed_states)
        self._contexts = pd.Index(states.context)
        self._backoff = np.log10(states.distinct / states.total)
        self._pairs = pd.Index(states.pair)
        self._boost = np.append(np.log10(states.boost), 0)

    def gains(self, windows: np.ndarray, anchor_depth: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each window's token minus its log10 probability under the anchor."""
        gains = np.zeros(len(anchor_depth))
        rows = np.arange(len(gains))
        hashes = np.full(len(gains), ROOT)
        for depth in range(1, len(windows)):
            hashes = arrays.mix64(hashes + windows[depth][rows])
            in_branch = np.flatnonzero(anchor_depth[rows] < depth)
            state = self._contexts.get_indexer(hashes[in_branch])
            matched = in_branch[state >= 0]
            pair_idx = self._pairs.get_indexer(
                pair_hashes(hashes[matched], windows[0][rows[matched]])
            )
            gains[rows[matched]] += (
                self._backoff[state[state >= 0]] + self._boost[pair_idx]
            )
            active = windows[depth][rows] != END
            active[in_branch] &= state >= 0
            rows, hashes = rows[active], hashes[active]
        return gains
