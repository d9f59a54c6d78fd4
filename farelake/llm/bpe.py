"""Linear-time byte-level BPE that backtracks from longest matches instead of replaying merges.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible, meaning that it
re-encodes to the same two tokens. The encoder therefore takes the longest token compatible with the previous one and
backtracks from dead ends. Each position is abandoned at most once, so the cost is linear even for one huge word.

Texts are encoded in batches of a few megabytes. Each distinct piece (pre-token) is encoded once, and short pieces
are processed together with vectorized array operations.
"""

import base64
from collections.abc import Iterator, Sequence
from functools import cached_property, lru_cache
from itertools import chain
from typing import NamedTuple

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    exists,
    get,
    isnull,
    transform,
    when,
)

from farelake.llm.arrays import bind_once
from farelake.llm.pieces import SPLIT_PATTERN, PreTokenizer
from farelake.llm.texts import text_or_empty, expand_struct
from farelake.operators.lookups import unique_column_name
from farelake.sources import files
from farelake.sources.tables import create_literal_df

_BYTES_AT_A_TIME = 2**22
_REMEMBERED_BYTES = 2**21
_REMEMBERED_PAIRS = 2**16
_MAX_SHORT_PIECE_LENGTH = 128
_NO_LIMIT, _NO_TOKEN = 2**31, -1


class Vocabulary(NamedTuple):
    """A token-to-id mapping, keyed by token bytes decoded as Latin-1, and the pre-tokenization pattern."""

    ranks: dict[str, int]
    pattern: str = SPLIT_PATTERN


def load_vocabulary(
    spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN
) -> Vocabulary:
    """Read a ``.tiktoken`` rank file from any file system that Spark supports."""
    entries = (
        line.split() for line in files.read_text(spark, path).splitlines() if line
    )
    return Vocabulary(
        {
            base64.b64decode(token).decode("latin-1"): int(rank)
            for token, rank in entries
        },
        pattern,
    )


class Merges:
    """Maps each token to the pair it is merged from, and back. Tokens unreachable by merging have no entry."""

    def __init__(self, pair_by_token: dict[int, tuple[int, int]]):
        self.halves = pair_by_token
        self.merged = {pair: token for token, pair in pair_by_token.items()}

    @classmethod
    def of(cls, ranks: dict[str, int]) -> "Merges":
        """Recover the merges from the ranks by splitting each token into a compatible pair of earlier tokens."""
        merges = cls({})
        reachable = {token: rank for token, rank in ranks.items() if len(token) == 1}
        if len(reachable) != 256:
            raise ValueError(
                "A byte-level vocabulary has a token for each of the 256 bytes"
            )
        for token, rank in sorted(ranks.items(), key=lambda entry: entry[1]):
            for i in range(1, len(token)):
                pair = reachable.get(token[:i]), reachable.get(token[i:])
                if None not in pair and merges.stay_apart(*pair):
                    merges.halves[rank], merges.merged[pair], reachable[token] = (
                        pair,
                        rank,
                        rank,
                    )
                    break
        return merges

    def stay_apart(self, left: int, right: int) -> bool:
        """Return whether two tokens are compatible: their concatenated bytes encode to the same two tokens.

        Their merges are undone in reverse rank order. At each step, the two tokens at the boundary must not have a
        merge that takes priority over the one just undone. Among merges of equal rank, the leftmost has priority.
        """
        pair_by_token = self.halves
        token_by_pair = self.merged
        rank_limit = _NO_LIMIT
        while token_by_pair.get((left, right), _NO_LIMIT) >= rank_limit:
            if left in pair_by_token and (left > right or right not in pair_by_token):
                rank_limit, left = left, pair_by_token[left][1]
            elif right in pair_by_token:
                rank_limit = right + 1
                right = pair_by_token[right][0]
            else:
                return True
        return False


class TokenMatcher:
    """Finds longest token matches, using Aho-Corasick for one piece or a vectorized trie traversal for many."""

    def __init__(self, ranks: dict[str, int]):
        self.automaton = ahocorasick.Automaton()
        node_ids = {"": 0}
        for token, rank in ranks.items():
            self.automaton.add_word(token, rank)
            for i in range(len(token)):
                node_ids.setdefault(token[: i + 1], len(node_ids))
        self.automaton.make_automaton()
        self.edges = pd.Index(
            [
                node_ids[prefix[:-1]] << 8 | ord(prefix[-1]) if prefix else -1
                for prefix in node_ids
            ]
        )
        self.token_at = np.array([ranks.get(prefix, _NO_TOKEN) for prefix in node_ids])

    def longest_at(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the longest token at each start offset in ``data`` that fits before the corresponding end."""
        longest = np.full(len(starts), _NO_TOKEN)
        active = np.flatnonzero(starts < ends)
        node = np.zeros(len(active), int)
        pos = starts[active]
        while len(active):
            node = self.edges.get_indexer(node << 8 | data[pos])
            is_token = (node >= 0) & (self.token_at[node] != _NO_TOKEN)
            longest[active[is_token]] = self.token_at[node[is_token]]
            remaining = np.flatnonzero((node >= 0) & (pos + 1 < ends[active]))
            active = active[remaining]
            node = node[remaining]
            pos = pos[remaining] + 1
        return longest


class Tables(NamedTuple):
    """Lookup tables for an ``Encoder``. The NumPy arrays are indexed by token id; the last slot is ``_NO_TOKEN``."""

    splitter: PreTokenizer
    matcher: TokenMatcher
    tokens: pa.Array
    ids: pa.Array
    lengths: np.ndarray
    shorter: np.ndarray
    halves: np.ndarray

    @classmethod
    def of(cls, vocabulary: Vocabulary) -> "Tables":
        """Precompute each token's length, longest proper prefix token and merge pair."""
        ranks = vocabulary.ranks
        merges = Merges.of(vocabulary.ranks).halves
        reachable = {
            token: rank
            for token, rank in ranks.items()
            if len(token) == 1 or rank in merges
        }
        size = max(ranks.values()) + 2
        lengths = np.zeros(size, int)
        longest_prefix = np.full(size, _NO_TOKEN)
        merge_pairs = np.full((2, size), _NO_TOKEN)
        for token, rank in reachable.items():
            prefixes = (token[:i] for i in range(len(token) - 1, 0, -1))
            longest_prefix[rank] = next(
                (reachable[prefix] for prefix in prefixes if prefix in reachable),
                _NO_TOKEN,
            )
            lengths[rank], merge_pairs[:, rank] = len(token), merges.get(
                rank, _NO_TOKEN
            )
        tokens = pa.array([token.encode("latin-1") for token in ranks], pa.binary())
        ids = pa.array([[rank] for rank in ranks.values()], pa.list_(pa.int32()))
        return cls(
            PreTokenizer(vocabulary.pattern),
            TokenMatcher(reachable),
            tokens,
            ids,
            lengths,
            longest_prefix,
            merge_pairs,
        )


def _sizes_to_offsets(sizes: Sequence[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int32)], dtype=np.int32)


class Encoder:
    """Encodes texts as token ids. A bounded cache holds the ids of vocabulary tokens and the first pieces seen."""

    def __init__(self, tables: Tables):
        self.tables = tables
        self.known_pieces = tables.tokens
        self.known_ids = tables.ids
        merged_ids = np.flatnonzero(tables.halves[0] != _NO_TOKEN)
        self.pairs = pd.Index(
            tables.halves[0, merged_ids] << 32 | tables.halves[1, merged_ids]
        )
        self.merged = np.append(merged_ids, _NO_LIMIT)

    @classmethod
    def of(cls, vocabulary: Vocabulary) -> "Encoder":
        """Create an encoder for use outside Spark tasks."""
        return cls(Tables.of(vocabulary))

    def encode(self, text: str) -> list[int]:
        """Return the token ids of a text, without special tokens."""
        return self.encode_all([text])[0].as_py()

    def encode_all(self, texts: Sequence[str]) -> pa.ListArray:
        """Return the token ids of each text."""
        pieces, text_offsets = self.tables.splitter.split(texts)
        num_cached = len(self.known_pieces)
        # Dictionary encoding assigns indices in order of first appearance, so cached pieces keep their indices.
        dict_encoded = pa.concat_arrays([self.known_pieces, pieces]).dictionary_encode()
        distinct_pieces = dict_encoded.dictionary
        ids = pa.concat_arrays(
            [self.known_ids, self._encode_pieces(distinct_pieces[num_cached:])]
        )
        capacity = np.searchsorted(
            np.cumsum(pc.binary_length(distinct_pieces)), _REMEMBERED_BYTES
        )
        self.known_pieces, self.known_ids = (
            distinct_pieces[: max(capacity, num_cached)],
            ids[: max(capacity, num_cached)],
        )
        ids_by_piece = ids.take(dict_encoded.indices[num_cached:])
        return pa.ListArray.from_arrays(
            ids_by_piece.offsets.take(text_offsets), ids_by_piece.values
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        sizes = pc.binary_length(pieces).to_numpy()
        offsets = _sizes_to_offsets(sizes)
        is_long = sizes > _MAX_SHORT_PIECE_LENGTH
        starts = offsets[:-1]
        ends = offsets[1:]
        is_short = ~is_long & (sizes > 0)
        data = pc.binary_join(pa.ListArray.from_arrays([0, len(pieces)], pieces), b"")[
            0
        ].as_py()
        token_ids = self._backtrack_together(
            np.frombuffer(data, np.uint8), starts[is_short], ends[is_short]
        )
        for start, end in zip(starts[is_long], ends[is_long], strict=True):
            piece_ids = self._backtrack(data[start:end].decode("latin-1"))
            token_ids[start + np.cumsum(self.tables.lengths[piece_ids]) - 1] = piece_ids
        is_token = token_ids != _NO_TOKEN
        return pa.ListArray.from_arrays(
            _sizes_to_offsets(is_token)[offsets], token_ids[is_token].astype(np.int32)
        )

    def _backtrack(self, piece: str) -> list[int]:
        size, (is_compatible, lengths, longest_prefix) = (
            len(piece),
            self._for_single_steps,
        )
        longest_match = [_NO_TOKEN] * (size + 1)
        for last_pos, token in self.tables.matcher.automaton.iter(piece):
            longest_match[last_pos + 1 - lengths[token]] = token
        dead_ends, token_ids = bytearray(size + 1), []
        pos, token = 0, longest_match[0]
        while pos < size:
            if token == _NO_TOKEN:
                dead_ends[pos], token = True, token_ids.pop()
                pos = pos - lengths[token]
                token = longest_prefix[token]
            elif (
                dead_ends[pos + lengths[token]]
                or token_ids
                and not is_compatible(token_ids[-1], token)
            ):
                token = longest_prefix[token]
            else:
                token_ids.append(token)
                pos += lengths[token]
                token = longest_match[pos]
        return token_ids

    @cached_property
    def _for_single_steps(self) -> tuple:
        merged_ids = self.merged[:-1]
        merges = Merges(
            dict(
                zip(
                    merged_ids.tolist(),
                    zip(*self.tables.halves[:, merged_ids].tolist()),
                    strict=True,
                )
            )
        )
        is_compatible = lru_cache(_REMEMBERED_PAIRS)(merges.stay_apart)
        return is_compatible, self.tables.lengths.tolist(), self.tables.shorter.tolist()

    def _backtrack_together(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Vectorized ``_backtrack`` over many pieces. Each token id is stored at the offset of its last byte."""
        lengths = self.tables.lengths
        longest_prefix = self.tables.shorter
        longest_at = self.tables.matcher.longest_at
        token_ids = np.full(len(data), _NO_TOKEN)
        dead_ends = np.zeros(len(data), bool)
        pos = starts
        token = longest_at(data, starts, ends)
        while len(pos):
            prev_token = np.where(pos > starts, token_ids[pos - 1], _NO_TOKEN)
            must_backtrack = token == _NO_TOKEN
            last_pos = pos + lengths[token] - 1
            is_valid = ~must_backtrack & ~dead_ends[last_pos]
            to_check = np.flatnonzero(is_valid & (prev_token != _NO_TOKEN))
            is_valid[to_check] = self._stay_apart(prev_token[to_check], token[to_check])
            token_ids[last_pos[is_valid]] = token[is_valid]
            token_ids[last_pos[must_backtrack]], dead_ends[last_pos[must_backtrack]] = (
                _NO_TOKEN,
                True,
            )
            pos = np.where(
                is_valid, last_pos + 1, pos - must_backtrack * lengths[prev_token]
            )
            token = longest_prefix[np.where(must_backtrack, prev_token, token)]
            token[is_valid] = longest_at(data, pos[is_valid], ends[is_valid])
            remaining = np.flatnonzero(pos < ends)
            pos = pos[remaining]
            token = token[remaining]
            starts = starts[remaining]
            ends = ends[remaining]
        return token_ids

    def _stay_apart(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Vectorized ``Merges.stay_apart`` over many token pairs."""
        (left_child, right_child), (pair_indices, pairs) = (
            self.tables.halves,
            pd.factorize(left_ids << 32 | right_ids),
        )
        is_compatible = np.ones(len(pairs), bool)
        active = np.arange(len(pairs))
        left = pairs >> 32
        right = pairs & 0xFFFFFFFF
        rank_limit = _NO_LIMIT
        while len(active):
            is_compatible[active] = still_compatible = (
                self.merged[self.pairs.get_indexer(left << 32 | right)] >= rank_limit
            )
            inner_left = right_child[left]
            inner_right = left_child[right]
            split_left = (inner_left != _NO_TOKEN) & (
                (left > right) | (inner_right == _NO_TOKEN)
            )
            remaining = np.flatnonzero(
                still_compatible & (split_left | (inner_right != _NO_TOKEN))
            )
            rank_limit = np.where(split_left, left, right + 1)[remaining]
            active = active[remaining]
            left = np.where(split_left, inner_left, left)[remaining]
            right = np.where(split_left, right, inner_right)[remaining]
        return is_compatible[pair_indices]


def _batch_texts(texts: pa.Array) -> Iterator[list[str]]:
    batch, batch_bytes = [], 0
    for text in texts:
        data = text.as_py()
        batch.append(data.decode(errors="replace"))
        batch_bytes += len(data)
        if batch_bytes >= _BYTES_AT_A_TIME:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def encode(
    docs: DataFrame, vocabulary: Vocabulary, text_column: str = "text"
) -> DataFrame:
    """Add ``token_ids`` by pre-tokenizing the text with the vocabulary's pattern and encoding each piece separately.

    Null or empty text yields an empty array, and special token strings are treated as ordinary text. Rows are
    encoded without a shuffle or deduplication; only the vocabulary is broadcast.
    """
    broadcast_tables = docs.sparkSession.sparkContext.broadcast(Tables.of(vocabulary))

    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(broadcast_tables.value)
        for texts in chain.from_iterable(map(_batch_texts, batches)):
            yield pa.StructArray.from_arrays([encoder.encode_all(texts)], ["token_ids"])
        # The Python worker is reused across tasks, so release its buffers to free memory for later stages.
        del encoder
        pa.default_memory_pool().release_unused()

    encode_udf = arrow_udf(encode_texts, "token_ids array<int>")
    return expand_struct(docs, encode_udf(text_or_empty(text_column).cast("binary")))


def decode(
    docs: DataFrame, vocabulary: Vocabulary, ids_column: str = "token_ids"
) -> DataFrame:
    """Add ``decoded``, the concatenated token bytes. It is null if the array is null or has a null or unknown id.

    Decoding runs in the JVM, so a task that both encodes and decodes needs only one Python worker.
    """
    tokens_by_rank = {
        rank: token.encode("latin-1") for token, rank in vocabulary.ranks.items()
    }
    token_list = [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)]
    vocabulary_df = create_literal_df(
        docs.sparkSession, [(token_list,)], "tokens array<binary>"
    )
    # Casts between binary and string preserve every byte, even for tokens that hold a partial UTF-8 character.
    temp_column = unique_column_name(docs, "tokens")
    tokens = vocabulary_df.select(col("tokens").cast("array<string>")).scalar()
    token_strings = bind_once(
        col(temp_column),
        lambda by_id: transform(ids_column, lambda token_id: get(by_id, token_id)),
    )
    joined = bind_once(
        token_strings, lambda parts: when(~exists(parts, isnull), array_join(parts, ""))
    )
    return (
        docs.withColumn(temp_column, tokens)
        .withColumn("decoded", joined.cast("binary"))
        .drop(temp_column)
    )
