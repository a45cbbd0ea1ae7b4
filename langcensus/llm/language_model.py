"""Score texts with a word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996).

A text is tokenised into its words, with A to Z lower-cased, plus an end token. A *state* of the tree is a context:
a sequence of tokens that precedes a token. Its parent is the same context without its oldest token, and the root is
the empty context. A context is retained if its predictions diverge from its parent's, regardless of its frequency.
Each token is predicted from the longest retained suffix of the preceding tokens, using absolute discounting:

    P(token | state) = (max(count - 1, 0) + distinct * P(token | parent)) / total
    P(token | root)  = (count + 0.1) / (total + 0.1 * (distinct + 1))

The *trunk* holds the contexts frequent enough to cause shard skew. Only its structure is broadcast, at most
``2 * depth / trunk_share`` contexts. Its next-token counts are stored in a table sharded by token, so a single
shard can back off from any of a token's states to the root. All other states are in ``branches``: they grow
with the corpus and are stored in a table sharded by context hash. Words are compared by their 64-bit hashes.
"""

from collections.abc import Callable, Iterator
from functools import partial
from types import SimpleNamespace
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    spark_partition_id,
)

from langcensus.llm import arrays, branches
from langcensus.llm.branches import END, ROOT, SEEN_ONCE
from langcensus.llm.bundles import unbundle
from langcensus.llm.frames import KEY, map_batches, shard_count, with_key
from langcensus.llm.packets import PacketCodec
from langcensus.llm.words import hash_words
from langcensus.operators.lineage import (
    checkpoint,
    checkpoint_with_metrics,
    checkpoint_and_measure,
)
from langcensus.session import pickle_module_by_value

pickle_module_by_value(__name__)

ROOT_PSEUDOCOUNT = 0.1
SHARD_TOKENS = 5_000_000
SHARD_WINDOWS = 1_500_000
SHARD_PARTIAL_SCORES = 1_000_000

# An upper estimate of the distinct tokens in an average document. Only used to size shards.
_TYPICAL_VOCABULARY_SIZE = 2000

# Number of most frequent tokens that get a compact encoding. Only affects shuffle size.
_MAX_COMMON_TOKENS = 1 << 20

# Total Bloom filter size across shards. False positives shuffle extra windows but never change a score.
_BLOOM_FILTER_BYTES = 8 << 20

_ANCHOR_REQUEST_CODEC = PacketCodec(asker=np.int32, token=np.int64, state=np.uint32)
_ANCHOR_RESPONSE_CODEC = PacketCodec(
    pair=np.int64, probability=np.float64, left_out=np.float64
)
_PARTIAL_GAIN_CODEC = PacketCodec(key=np.int64, gain=np.float64)
_PARTIAL_SCORE_CODEC = PacketCodec(
    key=np.int64,
    copies=np.uint32,
    n_tokens=np.uint32,
    n_known=np.uint32,
    base_score=np.float64,
    score=np.float64,
)
_SCORE_SCHEMA = (
    f"{KEY} long, n_tokens long, n_known long, base_score double, score double"
)


class BranchRouting(NamedTuple):
    """Settings for routing windows to branches: the tree ``depth``, number of ``shards`` and ``common`` tokens.

    After pruning, the Bloom filters in ``sieves`` drop windows that definitely have no branch in their shard.
    """

    depth: int
    shards: int
    common: Broadcast
    sieves: Broadcast | None = None

    @property
    def sieve_bytes(self) -> int:
        return _BLOOM_FILTER_BYTES // self.shards + 1


class SuffixTree(NamedTuple):
    """A trained suffix tree model.

    ``states`` has one row per trunk context, root first: its ``context`` hash, its ``depth``, the row index of
    its ``parent``, the ``total`` and ``distinct`` next-token counts, its ``divergence`` from the parent in
    bits, and whether it is ``retained``. ``successors`` holds the next-token counts, one row per shard.
    ``branches`` holds all other retained states, one row per shard, and ``routes`` holds their routing settings.
    """

    states: pd.DataFrame
    successors: DataFrame
    shards: int
    branches: DataFrame
    routes: BranchRouting

    @property
    def train_tokens(self) -> int:
        return int(self.states["total"][0])

    def count_retained(self) -> int:
        """Count the retained states across the trunk and all branches."""
        return int(self.states["retained"].sum()) + (
            self.branches.agg(F.sum("states")).first()[0] or 0
        )


def train_suffix_tree(
    docs: DataFrame,
    depth: int = 4,
    trunk_share: float = 2e-5,
    min_divergence: float = 0.01,
) -> SuffixTree:
    """Train on the full ``text`` of every row. Null text is treated as empty, and rows are not deduplicated.

    A context of up to ``depth`` tokens is retained if the Kullback-Leibler divergence of its predictions from its
    parent's is at least ``min_divergence`` bits. The suffixes of a retained context are retained too. Contexts
    that precede at least ``trunk_share`` of all tokens go in the trunk; this only affects where they are stored,
    never the results. A model trained on empty input assigns probability one to every token.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast
    texts = docs.select("text")
    states, num_tokens = _frequent_contexts(texts, depth, trunk_share)
    shards = shard_count(docs.sparkSession, num_tokens, SHARD_TOKENS)

    tree = broadcast(states)
    count_codec = _make_count_codec(states)
    partial_counts = map_batches(
        texts, partial(_count_successors, tree=tree, shards=shards), count_codec.schema
    )
    merged_counts = partial_counts.groupBy("shard").applyInArrow(
        lambda packets: _merge_successors(packets, tree.value),
        f"{count_codec.schema}, tokens long",
    )
    successors = _checkpoint_and_clean_shuffles(merged_counts)
    states = states.join(
        _sum_per_state(successors, states, _size_terms, ["total", "distinct"])
    )
    gains = _sum_per_state(successors, states, _gain_terms, ["gain"])
    states["divergence"] = gains["gain"] / states["total"].clip(lower=1)

    common_tokens = broadcast(_common_tokens(successors, tree, shards))
    routes = BranchRouting(
        depth, shard_count(docs.sparkSession, num_tokens, SHARD_WINDOWS), common_tokens
    )
    trained_branches = _train_branches(
        texts, broadcast(states), successors, shards, routes, min_divergence
    )
    anchors = (
        trained_branches.select(explode("anchors")).distinct().toArrow()[0].to_numpy()
    )
    bloom_filters = np.zeros((routes.shards, routes.sieve_bytes), np.uint8)
    for shard, bloom_filter in trained_branches.select("shard", "sieve").collect():
        bloom_filters[shard] = np.frombuffer(bloom_filter, np.uint8)
    routes = routes._replace(sieves=broadcast(bloom_filters))

    retained = np.array(
        (states["divergence"] >= min_divergence) | states["context"].isin(anchors)
    )
    retained[0] = True
    for _ in range(depth):
        retained[states["parent"][retained]] = True
    return SuffixTree(
        states.assign(retained=retained), successors, shards, trained_branches, routes
    )


def score_texts(docs: DataFrame, model: SuffixTree) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` (seen in training), ``base_score`` and ``score`` for each row.

    ``score`` is the log10 probability of the full ``text``; ``base_score`` uses only the root (unigram) state.
    Null or empty text consists of just the end token. Rows with a null or duplicate id are each scored on their
    own text. Other columns are ignored. Empty input produces empty output.
    """
    keyed_docs = with_key(docs.select("doc_id", "text"))
    tree = docs.sparkSession.sparkContext.broadcast(model.states)
    shards = model.shards
    requests = map_batches(
        keyed_docs,
        partial(_route_tokens, tree=tree, shards=shards),
        _make_token_codec(model.states).schema,
    )

    # Salt shards skewed by very frequent tokens, replicating their counts for each salt value ("lane").
    skew_factor = F.round(col("tokens") * (shards / max(model.train_tokens, 1))).cast(
        "int"
    )
    salt_counts = checkpoint_and_measure(
        model.successors.select("shard", skew_factor.alias("lanes")).where("lanes > 1")
    )
    requests = requests.withColumn("sender", spark_partition_id()).join(
        salt_counts.for_join(), "shard", "left"
    )
    requests = requests.withColumn("lane", expr("sender % coalesce(lanes, 1)")).drop(
        "sender", "lanes"
    )
    replicated_counts = model.successors.withColumn(
        "lane", explode(sequence(lit(0), greatest(skew_factor, lit(1)) - 1))
    )
    combined = replicated_counts.unionByName(
        requests, allowMissingColumns=True
    ).repartition("shard", "lane")
    combined = combined.sortWithinPartitions("shard", "lane", col("tokens").isNull())

    # A document gets a partial score from every shard that holds one of its distinct tokens or contexts.
    num_docs = docs.count()
    document_shards, gain_shards = (
        shard_count(
            docs.sparkSession,
            num_docs * min(num_shards, _TYPICAL_VOCABULARY_SIZE),
            SHARD_PARTIAL_SCORES,
        )
        for num_shards in (shards, model.routes.shards)
    )
    gains = _branch_gains(keyed_docs, tree, model, gain_shards, document_shards)
    partial_scores = combined.mapInArrow(
        partial(_score_tokens, tree=tree, document_shards=document_shards),
        _PARTIAL_SCORE_CODEC.schema,
    )
    scores = (
        partial_scores.unionByName(gains)
        .groupBy("shard")
        .applyInArrow(_sum_partial_scores, _SCORE_SCHEMA)
    )
    return keyed_docs.select(KEY, "doc_id").join(scores.hint("merge"), KEY).drop(KEY)


def _checkpoint_and_clean_shuffles(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and free its upstream shuffle files without waiting for garbage collection."""
    checkpointed = checkpoint(df)
    df._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)
    return checkpointed


def _make_count_codec(states: pd.DataFrame) -> PacketCodec:
    return PacketCodec(
        token=np.int64, state=np.min_scalar_type(len(states)), count=np.int64
    )


def _make_token_codec(states: pd.DataFrame) -> PacketCodec:
    return PacketCodec(
        key=np.int64, token=np.int64, state=np.min_scalar_type(len(states))
    )


def _tokenise(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    word_hashes, word_counts = hash_words(texts)
    return np.insert(word_hashes, np.cumsum(word_counts), END), word_counts + 1


class _Contexts:
    """Context hashes for an array of tokens, extended backwards one token at a time.

    The previous text's end token acts as the start-of-text marker, and no context extends past it.
    """

    def __init__(self, tokens: np.ndarray, counts: np.ndarray):
        self._tokens = tokens
        self._place = arrays.concat_ranges(0, counts)
        self.depth = 0
        self.positions = np.arange(len(tokens))
        self.hashes = self.parents = np.full(len(tokens), ROOT)

    def lengthen(self) -> None:
        self.keep(self._place[self.positions] >= self.depth)
        self.depth += 1
        self.parents = self.hashes
        self.hashes = arrays.mix64(
            self.hashes + self._tokens[self.positions - self.depth]
        )

    def keep(self, mask: np.ndarray) -> None:
        self.positions, self.hashes = self.positions[mask], self.hashes[mask]


def _frequent_contexts(
    texts: DataFrame, depth: int, trunk_share: float
) -> tuple[pd.DataFrame, int]:
    """Return all contexts whose frequency reaches ``trunk_share``, some that reach half of it, and the token count.

    Each batch emits only contexts that reach half the threshold locally. A context's omitted counts sum to less
    than half the corpus-wide threshold, so no frequent context can be missed.
    """

    def count_candidates(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        tokens, counts = _tokenise(batch["text"])
        contexts = _Contexts(tokens, counts)
        for _ in range(depth + 1):
            unique_hashes, frequencies, codes = arrays.totals(contexts.hashes)
            parents = np.empty_like(unique_hashes)
            is_frequent = frequencies >= trunk_share / 2 * len(tokens)
            parents[codes] = contexts.parents
            columns = {
                "depth": np.full(len(frequencies), contexts.depth),
                "context": unique_hashes,
                "parent": parents,
                "seen": frequencies,
            }
            yield pa.record_batch(columns).filter(is_frequent)
            contexts.keep(is_frequent[codes])
            contexts.lengthen()

    candidates = map_batches(
        texts, count_candidates, "depth long, context long, parent long, seen long"
    )
    context_counts = candidates.groupBy("depth", "context", "parent").agg(
        F.sum("seen").alias("seen")
    )
    context_counts, metrics = checkpoint_with_metrics(
        context_counts, tokens=F.max("seen")
    )
    num_tokens = metrics["tokens"] or 0
    frequent = context_counts.where(
        (col("depth") > 0) & (col("seen") >= trunk_share / 2 * num_tokens)
    ).drop("seen")
    root = pd.DataFrame({"depth": [0], "context": [ROOT], "parent": [ROOT]})
    states = pd.concat([root, frequent.toArrow().to_pandas()]).sort_values(
        ["depth", "context"], ignore_index=True
    )
    return (
        states.assign(
            parent=pd.Index(states["context"]).get_indexer(states["parent"]),
            retained=True,
        ),
        num_tokens,
    )


def _longest_states(
    tokens: np.ndarray, counts: np.ndarray, states: pd.DataFrame
) -> np.ndarray:
    """Return the state of the longest retained suffix of each token's context."""
    retained = states[states["retained"]]
    context_index = pd.Index(retained["context"])
    state_ids = retained.index.to_numpy()
    longest = np.zeros(len(tokens), np.int64)
    contexts = _Contexts(tokens, counts)
    for _ in range(retained["depth"].max()):
        contexts.lengthen()
        matches = context_index.get_indexer(contexts.hashes)
        contexts.keep(matches >= 0)
        longest[contexts.positions] = state_ids[matches[matches >= 0]]
    return longest


def _count_successors(
    batch: pa.RecordBatch, tree: Broadcast, shards: int
) -> Iterator[pa.RecordBatch]:
    """Count each token under its longest state only; the merge step rolls counts up to shorter states."""
    states = tree.value
    tokens, counts = _tokenise(batch["text"])
    codes, unique_tokens = pd.factorize(tokens)
    pairs, pair_counts = np.unique(
        codes * len(states) + _longest_states(tokens, counts, states),
        return_counts=True,
    )
    code, state = np.divmod(pairs, len(states))
    shard = arrays.assign_shards(unique_tokens, shards)[code]
    yield _make_count_codec(states).pack(
        shard, token=unique_tokens[code], state=state, count=pair_counts
    )


def _merge_successors(packets: pa.Table, states: pd.DataFrame) -> pa.Table:
    """Aggregate one shard's counts and roll them up from each state to its parent.

    Discounting reduces a count of one to zero, so singleton tokens are only counted in total, under ``SEEN_ONCE``.
    """
    codec = _make_count_codec(states)
    num_states = len(states)
    entries = codec.unpack(packets)
    parent = states["parent"].to_numpy()
    codes, tokens = pd.factorize(entries.token)
    depth = states["depth"].to_numpy(np.int16)[entries.state]
    chunks = []
    pairs = np.zeros(0, np.int64)
    pair_counts = np.zeros(0, np.int64)
    for level in range(depth.max(), -1, -1):
        at_level = depth == level
        pairs = np.concatenate(
            [pairs, codes[at_level] * num_states + entries.state[at_level]]
        )
        pairs, pair_counts, _ = arrays.totals(
            pairs, np.concatenate([pair_counts, entries.count[at_level]])
        )
        code, state = np.divmod(pairs, num_states)
        keep_token = (pair_counts > 1) | (level == 0)
        singleton_states, singleton_counts, _ = arrays.totals(state[~keep_token])
        chunks.append(
            (tokens[code[keep_token]], state[keep_token], pair_counts[keep_token])
        )
        chunks.append(
            (
                np.full(len(singleton_states), SEEN_ONCE),
                singleton_states,
                singleton_counts,
            )
        )
        pairs = code * num_states + parent[state]
    token, state, count = map(np.concatenate, zip(*chunks))
    order = np.argsort(token)
    shard = np.full(len(token), packets["shard"][0].as_py())
    merged = codec.pack(
        shard, token=token[order], state=state[order], count=count[order]
    )
    return pa.table(merged).append_column("tokens", pa.array([pair_counts.sum()]))


def _sum_per_state(
    successors: DataFrame,
    states: pd.DataFrame,
    compute_terms: Callable[[SimpleNamespace, pd.DataFrame], list[np.ndarray]],
    columns: list[str],
) -> pd.DataFrame:
    """Apply ``compute_terms`` to the entries of every shard and sum the results by state."""
    tree = successors.sparkSession.sparkContext.broadcast(states)

    def aggregate_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for shard in range(len(batch)):
            entries = _make_count_codec(tree.value).unpack(batch.slice(shard, 1))
            codes, state_ids = pd.factorize(entries.state.astype(np.int64))
            sums = [
                np.bincount(codes, values)
                for values in compute_terms(entries, tree.value)
            ]
            yield pa.record_batch([state_ids, *sums], ["state", *columns])

    partial_sums = map_batches(
        successors,
        aggregate_batch,
        ", ".join(["state long", *(f"{name} double" for name in columns)]),
    )
    sums = partial_sums.groupBy("state").agg(
        *(F.sum(name).alias(name) for name in columns)
    )
    return (
        sums.toArrow()
        .to_pandas()
        .set_index("state")
        .reindex(states.index, fill_value=0.0)
    )


def _size_terms(entries: SimpleNamespace, _: pd.DataFrame) -> list[np.ndarray]:
    return [entries.count, np.where(entries.token == SEEN_ONCE, entries.count, 1)]


def _gain_terms(entries: SimpleNamespace, states: pd.DataFrame) -> list[np.ndarray]:
    """Return the log-likelihood gain, in bits, of each entry's state over its parent.

    Uses leave-one-out counts; otherwise every sparse context would appear to diverge.
    """
    predictor = _Predictor(entries, states)
    state_probs = predictor.predict(
        entries.token, entries.state, left_out=1
    ).probability
    parent_probs = predictor.predict(
        entries.token, predictor.parent[entries.state], left_out=1
    ).probability
    return [entries.count * np.log2(state_probs / parent_probs)]


class _Prediction(NamedTuple):
    probability: np.ndarray
    root_probability: np.ndarray
    is_known: np.ndarray


class _Predictor:
    """Smoothed next-token probabilities for all states, restricted to the tokens of one shard."""

    def __init__(self, entries: SimpleNamespace, states: pd.DataFrame):
        self.parent, self._total, self._distinct = (
            states[name].to_numpy() for name in ("parent", "total", "distinct")
        )
        codes, tokens = pd.factorize(entries.token)
        self._tokens = pd.Index(tokens)
        self._pairs = pd.Index(codes * len(states) + entries.state)
        self._counts = np.append(
            np.where(entries.token == SEEN_ONCE, 0, entries.count), 0
        )

    def predict(
        self, tokens: np.ndarray, states: np.ndarray, left_out: int = 0
    ) -> _Prediction:
        root_pairs = self._tokens.get_indexer(tokens) * len(self.parent)
        probability = np.zeros(len(tokens))
        backoff_weight = np.ones(len(tokens))
        rows = np.flatnonzero(states)
        states = states[rows]
        while len(rows):
            scale = backoff_weight[rows] / self._total[states]
            probability[rows] += scale * self._count(
                root_pairs[rows] + states, 1 + left_out
            )
            backoff_weight[rows] = scale * self._distinct[states]
            states = self.parent[states]
            rows = rows[states > 0]
            states = states[states > 0]
        root_counts = self._count(root_pairs, left_out)
        root_probs = (root_counts + ROOT_PSEUDOCOUNT) / (
            self._total[0] + ROOT_PSEUDOCOUNT * (self._distinct[0] + 1)
        )
        return _Prediction(
            probability + backoff_weight * root_probs, root_probs, root_counts > 0
        )

    def _count(self, pairs: np.ndarray, discount: int) -> np.ndarray:
        return np.maximum(self._counts[self._pairs.get_indexer(pairs)] - discount, 0)


def _route_tokens(
    batch: pa.RecordBatch, tree: Broadcast, shards: int
) -> Iterator[pa.RecordBatch]:
    tokens, counts = _tokenise(batch["text"])
    key = np.repeat(batch[KEY].to_numpy(), counts)
    state = _longest_states(tokens, counts, tree.value)
    yield _make_token_codec(tree.value).pack(
        arrays.assign_shards(tokens, shards), key=key, token=tokens, state=state
    )


def _score_tokens(
    batches: Iterator[pa.RecordBatch], tree: Broadcast, document_shards: int
) -> Iterator[pa.RecordBatch]:
    """Score each shard's tokens and sum the scores by document. A shard's counts must precede its tokens."""
    states = tree.value
    current_shard = None
    predictor = None
    for batch in batches:
        shard = batch["shard"].to_numpy()
        has_counts = batch["tokens"].is_valid().to_numpy(zero_copy_only=False)
        for offset, length in zip(*arrays.find_runs(shard, has_counts)):
            if current_shard != shard[offset]:
                counts = batch.slice(offset, int(has_counts[offset]))
                current_shard = shard[offset]
                predictor = _Predictor(_make_count_codec(states).unpack(counts), states)
            if not has_counts[offset]:
                requests = _make_token_codec(states).unpack(batch.slice(offset, length))
                prediction = predictor.predict(requests.token, requests.state)
                starts, n_tokens = arrays.find_runs(requests.key)
                yield _PARTIAL_SCORE_CODEC.pack(
                    arrays.assign_shards(requests.key[starts], document_shards),
                    key=requests.key[starts],
                    copies=np.add.reduceat(
                        requests.token == END, starts, dtype=np.int64
                    ),
                    n_tokens=n_tokens,
                    n_known=np.add.reduceat(
                        prediction.is_known, starts, dtype=np.int64
                    ),
                    base_score=np.add.reduceat(
                        np.log10(prediction.root_probability), starts
                    ),
                    score=np.add.reduceat(np.log10(prediction.probability), starts),
                )


def _sum_partial_scores(packets: pa.Table) -> pa.Table:
    """Sum partial scores by key. Duplicate rows share a key, so each sum is divided by the key's end-token count."""
    partials = _PARTIAL_SCORE_CODEC.unpack(packets)
    keys, copies, codes = arrays.totals(partials.key, partials.copies)
    n_tokens, n_known, base_score, score = (
        np.bincount(codes, values) / copies
        for values in (
            partials.n_tokens,
            partials.n_known,
            partials.base_score,
            partials.score,
        )
    )
    counts = {
        "n_tokens": n_tokens.astype(np.int64),
        "n_known": n_known.astype(np.int64),
    }
    return pa.table({KEY: keys, **counts, "base_score": base_score, "score": score})


def _common_tokens(successors: DataFrame, tree: Broadcast, shards: int) -> pd.Index:
    """Return the most frequent tokens of each shard, sorted by descending count."""

    def select_top_tokens(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for shard in range(len(batch)):
            entries = _make_count_codec(tree.value).unpack(batch.slice(shard, 1))
            root_indices = np.flatnonzero(entries.state == 0)
            top_indices = root_indices[
                np.argsort(-entries.count[root_indices])[
                    : _MAX_COMMON_TOKENS // shards + 1
                ]
            ]
            yield pa.record_batch(
                {
                    "token": entries.token[top_indices],
                    "seen": entries.count[top_indices],
                }
            )

    top_tokens = map_batches(
        successors, select_top_tokens, "token long, seen long"
    ).toArrow()
    return pd.Index(top_tokens.sort_by([("seen", "descending")])["token"].to_numpy())


def _route_windows(
    batch: pa.RecordBatch, tree: Broadcast, routes: BranchRouting
) -> Iterator[pa.RecordBatch]:
    """Route each token whose context leaves the trunk at a retained state to the shard of that branch."""
    states = tree.value
    tokens, counts = _tokenise(batch["text"])
    anchor = _longest_states(tokens, counts, states.assign(retained=True))
    depth = states["depth"].to_numpy(np.min_scalar_type(routes.depth))[anchor]
    can_extend = (depth < routes.depth) & (depth <= arrays.concat_ranges(0, counts))
    positions = np.flatnonzero(can_extend & states["retained"].to_numpy()[anchor])
    branch = arrays.mix64(
        states["context"].to_numpy()[anchor[positions]]
        + tokens[positions - depth[positions] - 1]
    )
    shard = arrays.assign_shards(branch, routes.shards)
    if routes.sieves is not None:
        candidates = np.flatnonzero(
            branches.might_contain_branch(routes.sieves.value, shard, branch)
        )
        positions = positions[candidates]
        shard = shard[candidates]
    fields = {"anchor_depth": depth[positions]}
    if KEY in batch.schema.names:
        fields["key"] = np.repeat(batch[KEY].to_numpy(), counts)[positions]
    yield branches.pack_windows(
        tokens, routes.depth, routes.common.value, positions, shard, **fields
    )


def _train_branches(
    texts: DataFrame,
    tree: Broadcast,
    successors: DataFrame,
    shards: int,
    routes: BranchRouting,
    min_divergence: float,
) -> DataFrame:
    """Compute branch counts, look up anchor probabilities in the trunk, and prune states that do not diverge."""
    windows = map_batches(
        texts, partial(_route_windows, tree=tree, routes=routes), branches.SCHEMA
    )
    branch_counts = windows.groupBy("shard").applyInArrow(
        lambda packets: branches.count(packets, routes.common.value, min_divergence),
        branches.SCHEMA,
    )
    branch_counts = _checkpoint_and_clean_shuffles(branch_counts)
    requests = map_batches(
        branch_counts,
        partial(_request_anchor_probabilities, tree=tree, shards=shards),
        _ANCHOR_REQUEST_CODEC.schema,
    )
    cogrouped_requests = successors.groupBy("shard").cogroup(requests.groupBy("shard"))
    responses = cogrouped_requests.applyInArrow(
        lambda counts, packets: _lookup_anchor_probabilities(
            counts, packets, tree.value
        ),
        _ANCHOR_RESPONSE_CODEC.schema,
    )
    cogrouped_responses = branch_counts.groupBy("shard").cogroup(
        responses.groupBy("shard")
    )
    pruned = cogrouped_responses.applyInArrow(
        lambda counts, packets: branches.prune_states(
            counts,
            _ANCHOR_RESPONSE_CODEC.unpack(packets),
            min_divergence,
            routes.sieve_bytes,
        ),
        f"{branches.SCHEMA}, states long, anchors array<long>, sieve binary",
    )
    return _checkpoint_and_clean_shuffles(pruned)


def _request_anchor_probabilities(
    batch: pa.RecordBatch, tree: Broadcast, shards: int
) -> Iterator[pa.RecordBatch]:
    trunk_index = pd.Index(tree.value["context"])
    for shard, branch_counts in zip(
        batch["shard"].to_numpy(), map(unbundle, batch["bundle"])
    ):
        anchor = trunk_index.get_indexer(branch_counts.parent)[branch_counts.state]
        pairs = branches.pair_hashes(
            branch_counts.parent[branch_counts.state], branch_counts.token
        )
        needs_lookup = (anchor >= 0) & arrays.is_first_occurrence(pairs)
        token = branch_counts.token[needs_lookup]
        requester = np.full(needs_lookup.sum(), shard)
        yield _ANCHOR_REQUEST_CODEC.pack(
            arrays.assign_shards(token, shards),
            asker=requester,
            token=token,
            state=anchor[needs_lookup],
        )


def _lookup_anchor_probabilities(
    counts: pa.Table, questions: pa.Table, states: pd.DataFrame
) -> pa.Table:
    predictor = _Predictor(_make_count_codec(states).unpack(counts), states)
    requests = _ANCHOR_REQUEST_CODEC.unpack(questions)
    responses = _ANCHOR_RESPONSE_CODEC.pack(
        requests.asker,
        pair=branches.pair_hashes(
            states["context"].to_numpy()[requests.state], requests.token
        ),
        probability=predictor.predict(requests.token, requests.state).probability,
        left_out=predictor.predict(
            requests.token, requests.state, left_out=1
        ).probability,
    )
    return pa.table(responses)


def _branch_gains(
    keyed_docs: DataFrame,
    tree: Broadcast,
    model: SuffixTree,
    gain_shards: int,
    document_shards: int,
) -> DataFrame:
    """Return each document's total gain from all branches as an additional partial score."""
    windows = map_batches(
        keyed_docs,
        partial(_route_windows, tree=tree, routes=model.routes),
        branches.SCHEMA,
    )
    combined = model.branches.drop("anchors", "sieve").unionByName(
        windows, allowMissingColumns=True
    )
    combined = combined.repartition("shard").sortWithinPartitions(
        "shard", col("states").isNull()
    )
    partial_gains = combined.mapInArrow(
        partial(_score_windows, routes=model.routes, shards=gain_shards),
        _PARTIAL_GAIN_CODEC.schema,
    )
    total_gains = partial_gains.groupBy("shard").applyInArrow(
        lambda packets: _sum_partial_gains(packets, document_shards),
        _PARTIAL_SCORE_CODEC.schema,
    )
    return _checkpoint_and_clean_shuffles(total_gains)


def _score_windows(
    batches: Iterator[pa.RecordBatch], routes: BranchRouting, shards: int
) -> Iterator[pa.RecordBatch]:
    """Score each shard's windows and sum the gains by document. A shard's branches must precede its windows."""
    current_shard, shard_branches = None, None
    for batch in batches:
        keys, gains = [], []
        for shard, num_states, bundle in zip(
            batch["shard"].to_numpy(), batch["states"], batch["bundle"]
        ):
            if num_states.is_valid:
                current_shard = shard
                shard_branches = branches.Branches(bundle)
            elif shard == current_shard:
                windows = branches.unpack_windows(bundle, routes.common.value)
                starts, _ = arrays.find_runs(windows.key)
                keys.append(windows.key[starts])
                gains.append(
                    np.add.reduceat(
                        shard_branches.gains(windows.tokens, windows.anchor_depth),
                        starts,
                    )
                )
        if keys:
            key = np.concatenate(keys)
            gain = np.concatenate(gains)
            key, gain = key[gain != 0], gain[gain != 0]
            yield _PARTIAL_GAIN_CODEC.pack(
                arrays.assign_shards(key, shards), key=key, gain=gain
            )


def _sum_partial_gains(packets: pa.Table, document_shards: int) -> pa.Table:
    partials = _PARTIAL_GAIN_CODEC.unpack(packets)
    codes, keys = pd.factorize(partials.key)
    fields = dict.fromkeys(_PARTIAL_SCORE_CODEC.others, np.zeros(len(keys))) | {
        "score": np.bincount(codes, partials.gain)
    }
    return pa.table(
        _PARTIAL_SCORE_CODEC.pack(
            arrays.assign_shards(keys, document_shards), key=keys, **fields
        )
    )
