"""Byte-level BPE: exact encoding by backtracking, and decoding from an offset table.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the BPE
encoding of its own bytes, so the encoder never replays the merges. It takes the longest token at
each position, found by an Aho-Corasick automaton, and falls back to shorter tokens or backtracks
while that token is incompatible with the previous one. Dead-end positions are never retried,
which makes the running time linear in the length of the text.
"""

from __future__ import annotations

import json
import struct
from collections.abc import Callable, Hashable
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from catchment.kernels.arrays import expand_ranges, list_array
from catchment.llm.pieces import PreTokenizer, library_splitter
from catchment.llm.rows import SAFE_TEXT, batch_udf, pack_row, unpack_row
from catchment.llm.words import to_binary_array, lengths_to_offsets

_BYTES = 256
_MAX_CACHE_ENTRIES = 400_000
_MAX_CACHED_PIECE_LENGTH = 64


@dataclass(frozen=True)
class Tokenizer:
    """A BPE vocabulary, with token bytes stored as Latin-1 strings, and its ordered merges."""

    ids: dict[str, int]
    merges: list[tuple[str, str]]
    special_ids: dict[str, int]

    @classmethod
    def from_file(cls, path: str | Path) -> Tokenizer:
        """Load a plain byte-level BPE tokenizer from JSON. Raise ValueError for any other kind."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        if (
            (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
            or config["normalizer"]
            or pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer.get("use_regex", True)
            or any(map(model.get, unsupported_options))
            or any(
                token[flag]
                for token in added_tokens
                for flag in ("single_word", "lstrip", "rstrip")
            )
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
        # The file represents non-printable bytes as code points starting at 256.
        non_printable = (
            byte for byte in range(_BYTES) if byte == 32 or not chr(byte).isprintable()
        )
        byte_decoder = dict(enumerate(non_printable, _BYTES))
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        return cls(
            {
                token.translate(byte_decoder): token_id
                for token, token_id in model["vocab"].items()
            },
            [
                (left.translate(byte_decoder), right.translate(byte_decoder))
                for left, right in pairs
            ],
            {token["content"]: token["id"] for token in added_tokens},
        )


def encode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize ``text`` into a ``token_ids`` column, replacing it if it already exists.

    No special tokens are inserted, but any that appear in the text are mapped to their ids. Null
    and empty texts have no ids. Every row is preserved, so empty input gives empty output. There
    is no shuffle, and no other column is read. Texts are never truncated; a task needs about
    thirty times a text's size in memory.
    """
    encoder = _TextEncoder(tokenizer, library_splitter())
    encode_udf = batch_udf(docs.sparkSession, encoder.encode_all, "array<int>")
    return docs.withColumn("token_ids", encode_udf(expr(SAFE_TEXT)))


def decode(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode ``token_ids`` into a ``text`` column, replacing it if it already exists.

    Special tokens are included in the output. Null lists, null ids and unknown ids decode to the
    empty string, and invalid UTF-8 bytes become U+FFFD.
    """
    decode_udf = batch_udf(
        encoded.sparkSession, _OffsetTable(tokenizer).decode_all, "string"
    )
    return encoded.withColumn("text", decode_udf("token_ids"))


def round_trip(
    docs: DataFrame, tokenizer: Tokenizer, packed: bool = False
) -> DataFrame:
    """Like ``encode``, but also add a ``decoded_text`` column for verifying the ids.

    If ``packed``, the ids are a single binary value of little-endian 32-bit integers, the format
    of training files. Uses one Python worker per task, whereas ``encode`` plus ``decode`` uses two.
    """
    encoder = _TextEncoder(tokenizer, library_splitter())
    decoder = _OffsetTable(tokenizer)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = encoder.encode_all(texts)
        decoded = decoder.decode_all(ids)
        if packed:
            ids = to_binary_array(ids.values.to_numpy(), ids.offsets.to_numpy())
        return pa.StructArray.from_arrays([ids, decoded], ["ids", "text"])

    ids_type = "binary" if packed else "array<int>"
    round_trip_udf = batch_udf(
        docs.sparkSession, encode_and_decode, f"struct<ids: {ids_type}, text: string>"
    )
    result_df = pack_row(docs, round_trip_udf(expr(SAFE_TEXT)).alias("trip"))
    return unpack_row(result_df, token_ids="trip.ids", decoded_text="trip.text")


class _BoundedCache(dict):
    """A memoization cache that computes missing entries on lookup and is cleared when full."""

    def __init__(self, function: Callable):
        self._function = function

    def __missing__(self, key: Hashable):
        result = self._function(key)
        if len(self) == _MAX_CACHE_ENTRIES:
            self.clear()
        if not isinstance(key, str) or len(key) <= _MAX_CACHED_PIECE_LENGTH:
            self[key] = result
        return result


class PieceEncoder:
    """Encodes one pre-tokenized piece. Tokens are indexed by rank: bytes first, then merges."""

    def __init__(self, tokenizer: Tokenizer):
        ranks = {chr(byte): byte for byte in range(_BYTES)}
        self._halves: list[tuple[int, int]] = [(byte, byte) for byte in range(_BYTES)]
        self._merged: dict[int, int] = {}
        seen_tokens = set(ranks)
        for left, right in tokenizer.merges:
            if left not in seen_tokens or right not in seen_tokens:
                raise ValueError(
                    f"The merge of {left!r} and {right!r} comes before its parts."
                )
            seen_tokens.add(left + right)
            # Skip merges that earlier merges always preempt, since their tokens are unreachable.
            parts_reachable = left in ranks and right in ranks
            if parts_reachable and self._fits(pair := ranks[left] << 32 | ranks[right]):
                self._merged[pair] = ranks[left + right] = len(self._halves)
                self._halves.append((ranks[left], ranks[right]))

        self._automaton = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self._automaton.add_word(token, (rank, len(token) - 1))
        self._automaton.make_automaton()
        self._ids = [tokenizer.ids[token] for token in ranks]
        self._lengths = [len(token) for token in ranks]
        self._shorter = [_longest_prefix(token, ranks) for token in ranks]
        self._compatible = _BoundedCache(self._fits)

    def _fits(self, pair: int) -> bool:
        """Return whether BPE encodes the pair's bytes as exactly these two tokens.

        Undoes their merges in descending rank order. At every step, the two tokens at the boundary
        must not have a merge that takes priority over the next merge actually applied.
        """
        left, right = divmod(pair, 2**32)
        merge_ranks = self._merged
        merge_parts = self._halves
        next_rank = len(merge_parts)
        while merge_ranks.get(left << 32 | right, next_rank) >= next_rank:
            if left < _BYTES and right < _BYTES:
                return True
            if left > right:
                next_rank, left = left, merge_parts[left][1]
            else:
                # Equal-rank merges apply left to right, so here the boundary merge wins a tie.
                next_rank = right + 1
                right = merge_parts[right][0]
        return False

    def encode(self, piece: str) -> bytes:
        """Return the token ids of a piece, packed as little-endian 32-bit integers."""
        data = piece.encode().decode("latin-1")
        lengths = self._lengths
        longest_prefix = self._shorter
        compatible = self._compatible
        size = len(data)
        longest_match = [0] * size
        is_dead_end = bytearray(size + 1)
        for last_pos, (token, offset) in self._automaton.iter(data):
            longest_match[last_pos - offset] = token

        tokens, pos, token = [], 0, longest_match[0]
        while True:
            end = pos + lengths[token]
            if not is_dead_end[end] and (
                not pos or compatible[tokens[-1] << 32 | token]
            ):
                tokens.append(token)
                if end == size:
                    return struct.pack(
                        f"<{len(tokens)}I", *map(self._ids.__getitem__, tokens)
                    )
                pos, token = end, longest_match[end]
                continue
            while token < _BYTES:
                is_dead_end[pos], token = True, tokens.pop()
                pos -= lengths[token]
            token = longest_prefix[token]


def _longest_prefix(token: str, ranks: dict[str, int]) -> int | None:
    prefixes = (token[:length] for length in range(len(token) - 1, 0, -1))
    return next((ranks[prefix] for prefix in prefixes if prefix in ranks), None)


class _TextEncoder:
    def __init__(self, tokenizer: Tokenizer, pre_tokenizer: PreTokenizer):
        self._tokenizer = tokenizer
        self._splitter = pre_tokenizer
        special_tokens = sorted(tokenizer.special_ids, key=len, reverse=True)
        self._specials = regex.compile(
            f"({'|'.join(map(regex.escape, special_tokens)) or '(?!)'})"
        )

    @cached_property
    def _piece_ids(self) -> _BoundedCache:
        """Cache of encoded pieces, built on the executor as that is cheaper than serializing it."""
        return _BoundedCache(PieceEncoder(self._tokenizer).encode)

    def encode_all(self, texts: pa.Array) -> pa.Array:
        encoded = [self._encode(text) for text in texts.to_pylist()]
        ids = np.frombuffer(b"".join(encoded), "<i4")
        return list_array(
            [len(packed_ids) // 4 for packed_ids in encoded], pa.array(ids)
        )

    def _encode(self, text: str) -> bytes:
        ids = []
        for i, segment in enumerate(self._specials.split(text)):
            if i % 2:
                ids.append(struct.pack("<I", self._tokenizer.special_ids[segment]))
            else:
                ids += map(self._piece_ids.__getitem__, self._splitter.split(segment))
        return b"".join(ids)


class _OffsetTable:
    """Concatenated token bytes with a start offset for each id. The last entry is empty."""

    def __init__(self, tokenizer: Tokenizer):
        bytes_by_id = {
            token_id: token.encode("latin-1")
            for token, token_id in tokenizer.ids.items()
        }
        bytes_by_id |= {
            token_id: token.encode()
            for token, token_id in tokenizer.special_ids.items()
        }
        self._nothing = max(bytes_by_id) + 1
        tokens = [
            bytes_by_id.get(token_id, b"") for token_id in range(self._nothing + 1)
        ]
        self._bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self._offsets = lengths_to_offsets([len(token) for token in tokens])

    def decode_all(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids < 0) | (ids > self._nothing), self._nothing, ids)
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        return pa.array(
            [self._decode(ids[a:b]) for a, b in zip(offsets, offsets[1:])], pa.string()
        )

    def _decode(self, ids: np.ndarray) -> str:
        _, byte_indices = expand_ranges(self._offsets[ids], self._offsets[ids + 1])
        return self._bytes[byte_indices].tobytes().decode(errors="replace")
