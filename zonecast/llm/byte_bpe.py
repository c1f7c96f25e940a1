"""Linear-time byte-level BPE using longest-match backtracking.

A token sequence is the BPE encoding of its bytes if and only if that holds for every adjacent pair
(van Antwerpen and Neubeck, 2024). Each piece is therefore encoded left to right: take the longest
token compatible with the previous one, and backtrack if there is none. Failed positions are never
retried. Bytes are stored as Latin-1 characters because the Aho-Corasick automaton reads strings.
"""

import base64
import functools
import math
from collections.abc import Mapping
from pathlib import Path

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from zonecast.llm.batches import (
    lengths_to_offsets,
    pack_binary,
    make_text_udf,
    text_or_empty,
    unpack_binary,
)
from zonecast.llm.word_cache import IDS_ARROW_TYPE, WordCache

# Pre-tokenisation pattern for byte-level vocabularies. Tokens never cross piece boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_PAIR_CACHE_SIZE = 1 << 18

Ranks = Mapping[bytes, int]


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file. Each line holds a base64 token and its rank, which is also its ID."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} lacks a token for some byte")
    return ranks


class BacktrackingEncoder:
    """Encodes one text at a time, with the same result as rank-based BPE merging."""

    def __init__(self, ranks: Ranks):
        self._ranks = {
            token.decode("latin-1"): rank for token, rank in ranks.items() if token
        }
        self._automaton = ahocorasick.Automaton()
        self._next_shorter = {}
        for token in self._ranks:
            self._automaton.add_word(token, token)
            prefixes = (token[:length] for length in range(len(token) - 1, 0, -1))
            self._next_shorter[token] = next(
                filter(self._ranks.__contains__, prefixes), None
            )
        self._automaton.make_automaton()
        self._pieces = regex.compile(SPLIT_PATTERN).findall
        self._compatible = functools.lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)

    def _stay_apart(self, left: str, right: str) -> bool:
        """Check whether BPE encodes the concatenation of two tokens as the same two tokens."""
        parts = list(left + right)
        get_rank = self._ranks.get
        while len(parts) > 1:
            ranks = [
                get_rank(first + second, math.inf)
                for first, second in zip(parts, parts[1:])
            ]
            if (min_rank := min(ranks)) == math.inf:
                break
            idx = ranks.index(min_rank)
            parts[idx : idx + 2] = [parts[idx] + parts[idx + 1]]
        return parts == [left, right]

    def _tokens(self, piece: str) -> list[str]:
        # Matches are ordered by end position, so the last one for each start is the longest.
        longest_matches = {
            end + 1 - len(token): token for end, token in self._automaton.iter(piece)
        }
        is_compatible = self._compatible
        next_shorter = self._next_shorter
        tokens, failed_positions, start, token = [], set(), 0, longest_matches[0]
        while True:
            end = start + len(token)
            if end not in failed_positions and (
                not tokens or is_compatible(tokens[-1], token)
            ):
                tokens.append(token)
                if end == len(piece):
                    return tokens
                start, token = end, longest_matches[end]
            elif not (token := next_shorter[token]):
                failed_positions.add(start)
                token = tokens.pop()
                start -= len(token)

    def encode(self, text: str) -> list[int]:
        """Encode a text as token IDs."""
        return [
            self._ranks[token]
            for piece in self._pieces(text)
            for token in self._tokens(piece.encode().decode("latin-1"))
        ]


def _make_batch_encoder(ranks: Ranks):
    encoder = BacktrackingEncoder(ranks)
    return WordCache(
        lambda words: pa.array(
            map(encoder.encode, words.to_numpy(False)), IDS_ARROW_TYPE
        )
    ).encode


def _build_token_lookup(ranks: Ranks) -> pa.Array:
    tokens = {rank: token for token, rank in ranks.items()}
    return pa.array(map(tokens.get, range(max(tokens) + 1)), pa.binary())


def _decode_ids(ids: pa.ListArray, tokens_by_id: pa.Array) -> pa.Array:
    tokens = tokens_by_id.take(ids.flatten()).fill_null(b"")
    data, token_offsets = unpack_binary(tokens)
    lengths = pc.list_value_length(ids).fill_null(0).to_numpy()
    return pack_binary(data, token_offsets[lengths_to_offsets(lengths)])


def encode(docs: DataFrame, ranks: Ranks) -> DataFrame:
    """Encode each full text into `ids`, without special tokens. Null or empty text gives no IDs."""
    encode_udf = make_text_udf(lambda: _make_batch_encoder(ranks), "array<int>")
    return docs.withColumn("ids", encode_udf(text_or_empty()))


def decode(df: DataFrame, ranks: Ranks) -> DataFrame:
    """Decode `ids` into a binary `decoded` column.

    The bytes may be invalid UTF-8 if the IDs were truncated. Nulls decode to empty bytes, and an
    ID outside the vocabulary range raises an error.
    """
    tokens_by_id = _build_token_lookup(ranks)

    @arrow_udf("binary")
    def decode_udf(ids: pa.Array) -> pa.Array:
        return _decode_ids(ids, tokens_by_id)

    return df.withColumn("decoded", decode_udf("ids"))


def round_trip(docs: DataFrame, ranks: Ranks) -> DataFrame:
    """Encode and decode each document in a single UDF, returning `doc_id`, `ids` and `decoded`."""

    def make_transform():
        encode_batch = _make_batch_encoder(ranks)
        tokens_by_id = _build_token_lookup(ranks)

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = encode_batch(texts)
            fields = [ids, _decode_ids(ids, tokens_by_id)]
            return pa.StructArray.from_arrays(fields, ["ids", "decoded"])

        return encode_and_decode

    result = make_text_udf(make_transform, "ids array<int>, decoded binary")(
        text_or_empty()
    )
    return docs.select("doc_id", result.alias("coded")).select("doc_id", "coded.*")
