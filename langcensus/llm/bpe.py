"""Byte-level BPE by dynamic programming over prefixes.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the encoding of its
own bytes (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). Each prefix of a text therefore
has exactly one valid last token: the one that ends there and is compatible with the last token of the
preceding prefix. The table of these last tokens holds the encodings of all prefixes. Appending bytes only
adds entries, and an edit leaves all earlier entries unchanged.
"""

import base64
import os
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from langcensus.llm import arrays
from langcensus.llm.frames import derive_columns
from langcensus.session import pickle_module_by_value

pickle_module_by_value(__name__)

# Pre-tokenization pattern of the 50k byte-level vocabularies. Each matched piece is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANKS = "byte_bpe_50k.tiktoken"

_CACHE_SIZE = 1 << 18
_SHORT_PIECE_BYTES = 64


class Tokenizer:
    """BPE tokenizer over ``tokens`` in rank order. Each must be a single byte or a merge of two earlier tokens."""

    def __init__(
        self,
        tokens: Sequence[bytes],
        pattern: str,
        merges: dict[int, tuple[int, int]] | None = None,
    ):
        self.tokens, self.pattern = tokens, pattern
        self._split = regex.compile(pattern).findall
        self._rank = {token: rank for rank, token in enumerate(tokens)}
        self._lengths = np.array(list(map(len, tokens)))
        self._longest = int(self._lengths.max(initial=0))
        self._beginnings = {
            token[:end] for token in tokens for end in range(len(token) + 1)
        }
        self._halves = merges or {}
        self._merged = {pair: token for token, pair in self._halves.items()}
        if merges is None:
            self._recover_merges()
        self._may_follow = lru_cache(_CACHE_SIZE)(self._stay_apart)
        self._advance = lru_cache(_CACHE_SIZE)(self._tokens_ending)

    def __reduce__(self) -> tuple:
        return Tokenizer, (self.tokens, self.pattern, self._halves)

    def encode_all(self, texts: Sequence[str]) -> pa.ListArray:
        """Return the token ids of each text. Distinct pieces are encoded once, short ones in a vectorized pass."""
        pieces, counts = arrays.from_lists(
            pa.array(list(map(self._split, texts)), pa.list_(pa.binary()))
        )
        dict_encoded = pieces.dictionary_encode()
        data, offsets = arrays.from_binary(dict_encoded.dictionary)
        starts, ends = offsets[:-1], offsets[1:]
        tables = np.zeros(len(data), np.int32)
        is_token_end = np.zeros(len(data), bool)
        is_short = ends - starts <= _SHORT_PIECE_BYTES
        for start, end in zip(starts[~is_short], ends[~is_short]):
            tables[start:end] = table = self.extend(data[start:end].tobytes(), [])
            is_token_end[start + np.cumsum(self._lengths[self.ids(table)]) - 1] = True

        starts = starts[is_short]
        cursors = ends[is_short] - 1
        self._fill_in_step(tables, data, starts, cursors)
        while len(cursors):
            is_token_end[cursors] = True
            cursors = cursors - self._lengths[tables[cursors]]
            starts, cursors = starts[cursors >= starts], cursors[cursors >= starts]
        piece_tokens = arrays.as_lists(
            tables[is_token_end],
            np.diff(arrays.lengths_to_offsets(is_token_end)[offsets]),
        )
        ids, lengths = arrays.from_lists(piece_tokens.take(dict_encoded.indices))
        return arrays.as_lists(
            ids,
            np.diff(
                arrays.lengths_to_offsets(lengths)[arrays.lengths_to_offsets(counts)]
            ),
        )

    def decode_all(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of ids to bytes, or to null if it contains a null or unknown id."""
        ids, counts = arrays.from_lists(id_lists)
        ids = ids.fill_null(-1).to_numpy()
        is_unknown = (ids < 0) | (ids >= len(self.tokens))
        data, offsets = arrays.from_binary(
            pa.array(self.tokens, pa.binary()).take(pa.array(ids, mask=is_unknown))
        )
        list_offsets = arrays.lengths_to_offsets(counts)
        is_valid = (
            np.diff(np.searchsorted(np.flatnonzero(is_unknown), list_offsets)) == 0
        )
        return pc.if_else(
            is_valid, arrays.as_binary(data, np.diff(offsets[list_offsets])), None
        )

    def table(
        self, text: str, old_text: str = "", old_table: Sequence[int] = ()
    ) -> list[int]:
        """Return the last token of every byte prefix of each piece, reusing ``old_table`` entries where possible."""
        old_pieces = dict(self._pieces(old_text))
        pieces = list(self._pieces(text))
        length_delta = sum(len(piece) for _, piece in pieces) - len(old_table)
        table = []
        for start, piece in pieces:
            prefix_length, old_start = max(
                (
                    len(os.path.commonprefix([piece, old_pieces.get(old_start, b"")])),
                    old_start,
                )
                for old_start in (start, start - length_delta)
            )
            table += self.extend(
                piece, list(old_table[old_start : old_start + prefix_length])
            )
        return table

    def extend(self, piece: bytes, table: list[int]) -> list[int]:
        """Complete a piece's last-token table in place. The table may already cover a prefix of the piece."""
        advance = self._advance
        is_compatible = self._may_follow
        suffix = piece[max(0, len(table) - self._longest) : len(table)]
        for position in range(len(table), len(piece)):
            suffix, candidates = advance(suffix + piece[position : position + 1])
            for token, length in candidates:
                if length > position or is_compatible(table[position - length], token):
                    table.append(token)
                    break
        return table

    def ids(self, table: Sequence[int]) -> list[int]:
        """Recover the token ids by backtracking from the end of a last-token table."""
        ids, end = [], len(table)
        while end:
            ids.append(table[end - 1])
            end -= len(self.tokens[ids[-1]])
        return ids[::-1]

    def _fill_in_step(
        self,
        tables: np.ndarray,
        data: np.ndarray,
        cursors: np.ndarray,
        last_pos: np.ndarray,
    ) -> None:
        """Vectorized ``extend`` over many pieces. Transition and compatibility lookups are deduplicated per step."""
        states, state_idx, step = [b""], np.zeros(len(cursors), np.int64), 0
        while len(cursors):
            key_idx, keys = pd.factorize(state_idx << 8 | data[cursors])
            states, matches = zip(
                *(
                    self._advance(states[key >> 8] + (key & 255).to_bytes())
                    for key in keys.tolist()
                )
            )
            tokens = np.array(
                [token for candidates in matches for token, _ in candidates]
            )
            pending = cursors
            choice = arrays.lengths_to_offsets(list(map(len, matches)))[key_idx]
            while len(pending):
                tables[pending] = tokens[choice]
                has_previous = self._lengths[tokens[choice]] <= step
                pending = pending[has_previous]
                choice = choice[has_previous]
                pair_idx, pairs = pd.factorize(
                    tokens[choice] << 32
                    | tables[pending - self._lengths[tokens[choice]]]
                )
                is_valid = np.fromiter(
                    map(
                        self._may_follow,
                        (pairs % 2**32).tolist(),
                        (pairs >> 32).tolist(),
                    ),
                    bool,
                )
                pending = pending[~is_valid[pair_idx]]
                choice = choice[~is_valid[pair_idx]] + 1
            codes, states = pd.factorize(np.array(states, object))
            active = cursors < last_pos
            state_idx = codes[key_idx[active]]
            cursors = cursors[active] + 1
            last_pos = last_pos[active]
            step = step + 1

    def _pieces(self, text: str) -> Iterator[tuple[int, bytes]]:
        pieces = [piece.encode() for piece in self._split(text)]
        return zip(accumulate(map(len, pieces), initial=0), pieces)

    def _tokens_ending(self, data: bytes) -> tuple[bytes, tuple[tuple[int, int], ...]]:
        """Return the longest suffix that prefixes a token, and each suffix token's (id, length), longest first."""
        suffixes = [
            data[start:]
            for start in range(len(data))
            if data[start:] in self._beginnings
        ]
        return suffixes[0], tuple(
            (self._rank[suffix], len(suffix))
            for suffix in suffixes
            if suffix in self._rank
        )

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check that no merge across two tokens takes priority, by undoing their boundary merges in reverse order."""
        rank_limit = len(self.tokens)
        while self._merged.get((left, right), rank_limit) >= rank_limit:
            if left in self._halves and (left > right or right not in self._halves):
                rank_limit, left = left, self._halves[left][1]
            elif right in self._halves:
                # Merges of equal rank are applied left to right.
                rank_limit = right + 1
                right = self._halves[right][0]
            else:
                return True
        return False

    def _recover_merges(self) -> None:
        resolved = {
            token: rank for token, rank in self._rank.items() if len(token) == 1
        }
        if len(resolved) < 256:
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        for rank, token in enumerate(self.tokens):
            if len(token) > 1:
                splits = (
                    (resolved.get(token[:i]), resolved.get(token[i:]))
                    for i in range(1, len(token))
                )
                pair = next(
                    (
                        pair
                        for pair in splits
                        if None not in pair and self._stay_apart(*pair)
                    ),
                    None,
                )
                if pair is None:
                    raise ValueError(f"token {rank} is no merge of two earlier tokens")
                resolved[token], self._halves[rank], self._merged[pair] = (
                    rank,
                    pair,
                    rank,
                )


def read_tokenizer(path: str | None = None, pattern: str = SPLIT_PATTERN) -> Tokenizer:
    """Load a tokenizer from a file with one base64 token and its rank per line, by default in ``TOKENIZER_DIR``.

    Only the submitting process needs the file, because the vocabulary is serialized with the tasks.

    The letter and number classes in ``pattern`` come from the installed ``regex`` package. A tokenizer built on
    another Unicode version may split text differently at characters defined in only one of the two versions.
    """
    with open(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS), "rb"
    ) as file:
        by_rank = {
            int(rank): base64.b64decode(token)
            for token, rank in filter(None, map(bytes.split, file))
        }
    return Tokenizer(
        [by_rank.get(rank, b"") for rank in range(max(by_rank) + 1)], pattern
    )


def encode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Replace the ``text`` column with ``token_ids``. No special tokens are used.

    Null text is treated as empty and yields no tokens; long texts are never truncated. Rows are encoded
    independently, so duplicate rows and null ids need no special handling. Other columns pass through, except
    that an existing ``token_ids`` is overwritten. Empty input returns an empty DataFrame.
    """

    def encode_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        return [tokenizer.encode_all(arrays.to_python_strings(batch["text"]))]

    return derive_columns(docs, encode_batch, "token_ids array<int>", drop=["text"])


def decode(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add ``decoded``, the bytes of ``token_ids``: empty for a null list, null if any id is null or unknown."""
    return derive_columns(
        encoded,
        lambda batch: [tokenizer.decode_all(batch["token_ids"])],
        "decoded binary",
    )


def encode_incremental(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add ``token_ids`` and the ``last_tokens`` table for each ``text``, recomputing only what a revision changed.

    The input must include ``old_text`` and ``old_last_tokens``, which are null for new documents and are dropped
    from the output. Token ids and edge-case handling are identical to ``encode``.
    """

    def encode_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        texts = arrays.to_python_strings(batch["text"])
        old_texts = arrays.to_python_strings(batch["old_text"])
        tables = [
            (
                tokenizer.table(text, old_text, old_table.as_py())
                if old_table.is_valid
                else tokenizer.table(text)
            )
            for text, old_text, old_table in zip(
                texts, old_texts, batch["old_last_tokens"]
            )
        ]
        return [
            pa.array(id_lists, pa.list_(pa.int32()))
            for id_lists in (list(map(tokenizer.ids, tables)), tables)
        ]

    schema = "token_ids array<int>, last_tokens array<int>"
    return derive_columns(
        docs, encode_batch, schema, drop=["old_text", "old_last_tokens"]
    )
