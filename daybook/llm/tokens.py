"""Byte-level BPE over whole documents: encoding by a tree of joins, and decoding.

A text is cut in halves down to short leaves. Leaves are encoded on their own and
neighbours are joined on the way up. White space after a character that is not
white space always starts a new match of the split pattern, whatever stands
around it, so tokens beyond the nearest such place on either side of a join
cannot change. The join looks for these two places in windows that double until
they are found, and encodes only what lies between them again.

Token ids travel as packed little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from daybook.llm.workers import in_pieces, once_per_worker

# The split pattern published with the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The characters that \s matches in the split pattern.
WHITE = "\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"
_CHUNKS = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")
_FIRST_CUT = re.compile(f"[^{WHITE}](?=[{WHITE}])")
_LAST_CUT = re.compile(f"(?s:.*)[^{WHITE}](?=[{WHITE}])")

LEAF_CHARS = 4096
CACHED_CHUNKS = 100_000
# The pattern's look-ahead overflows its matcher's stack on runs of millions of blanks.
LONG_BLANK_RUN = 1000


class RecentlyUsed(dict):
    """A memory of results by short key that forgets keys not used for a while, so its size stays bounded."""

    longest = 64

    def __init__(self, size: int, make=None):
        self.size, self.make, self.older = size, make, {}

    def __missing__(self, key: str) -> bytes:
        found = self.older.get(key)
        return self.keep(key, self.make(key) if found is None else found)

    def keep(self, key: str, value: bytes) -> bytes:
        if len(key) <= self.longest:
            if len(self) >= self.size:
                self.older = dict(self)
                self.clear()
            self[key] = value
        return value


class ByteBpe:
    """Encoder and decoder for one rank file (lines of base64 token and rank)."""

    def __init__(self, rank_file: bytes, pattern: str = PATTERN):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        self._text = tiktoken.Encoding("text", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self._piece = tiktoken.Encoding("piece", pat_str="(?s:.+)", mergeable_ranks=ranks, special_tokens={})
        self._widths = np.zeros(max(ranks.values()) + 1, np.int64)
        self._widths[list(ranks.values())] = [len(token) for token in ranks]
        self._chunks = RecentlyUsed(CACHED_CHUNKS, self._encode_chunk)

    def _encode_chunk(self, chunk: str) -> bytes:
        blanks = len(chunk) - len(chunk.lstrip(WHITE))
        if blanks <= LONG_BLANK_RUN:
            ids = self._text.encode_ordinary(chunk)
        else:  # all blanks are one match, but the last one goes with the characters after it
            alone = blanks if blanks == len(chunk) else blanks - 1
            ids = self._piece.encode_ordinary(chunk[:alone]) + self._text.encode_ordinary(chunk[alone:])
        return array("I", ids).tobytes()

    def _encode_span(self, text: str) -> bytes:
        return b"".join(map(self._chunks.__getitem__, _CHUNKS.findall(text)))

    def encode(self, text: str) -> bytes:
        if len(text) <= LEAF_CHARS:
            return self._encode_span(text)
        left, right = text[: len(text) // 2], text[len(text) // 2 :]
        return self._join(left, self.encode(left), right, self.encode(right))

    def _join(self, left: str, left_ids: bytes, right: str, right_ids: bytes) -> bytes:
        if left[-1] not in WHITE and right[0] in WHITE:
            return left_ids + right_ids
        start, window = 0, 64
        while start == 0 and window < 2 * len(left):
            tail = left[-window:]
            if found := _LAST_CUT.match(tail):
                start = len(left) - len(tail) + found.end()
            window *= 2
        end, window = 0, 64
        while end == 0 and window < 2 * len(right):
            if found := _FIRST_CUT.search(right, 0, window):
                end = found.end()
            window *= 2
        end = end or len(right)
        left_stays = len(left_ids) - 4 * self._last_tokens(left_ids, len(left[start:].encode()))
        right_goes = 4 * self._first_tokens(right_ids, len(right[:end].encode()))
        return left_ids[:left_stays] + self._encode_span(left[start:] + right[:end]) + right_ids[right_goes:]

    def _last_tokens(self, ids: bytes, n_bytes: int) -> int:
        """How many of the last tokens make up the last n_bytes (a token has a byte at least)."""
        tail = np.frombuffer(ids[-4 * n_bytes :], "<u4")[::-1]
        return int(np.searchsorted(np.cumsum(self._widths[tail]), n_bytes)) + 1

    def _first_tokens(self, ids: bytes, n_bytes: int) -> int:
        head = np.frombuffer(ids[: 4 * n_bytes], "<u4")
        return int(np.searchsorted(np.cumsum(self._widths[head]), n_bytes)) + 1

    def decode(self, ids: bytes) -> bytes:
        if len(ids) <= 4 * LEAF_CHARS:
            return self._text.decode_bytes(np.frombuffer(ids, "<u4").tolist())
        middle = len(ids) // 8 * 4
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


def _bpe_columns(table: DataFrame, rank_path: str, steps: dict[str, tuple[str, Callable]], kept: list[str]) -> DataFrame:
    """The kept columns of the table and of the binary columns that steps make, each from one before it."""
    with open(rank_path, "rb") as file:
        rank_file = file.read()
    encoder = once_per_worker(table.sparkSession, lambda: ByteBpe(rank_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder()
        for part in in_pieces(batches):
            columns = dict(zip(part.schema.names, part.columns))
            for output, (source, apply) in steps.items():
                columns[output] = pa.array((apply(bpe, value.as_py()) for value in columns[source]), pa.binary())
            yield pa.RecordBatch.from_arrays([columns[name] for name in kept], kept)

    kinds = dict(table.dtypes) | dict.fromkeys(steps, "binary")
    return table.mapInArrow(run, ", ".join(f"`{name}` {kinds[name]}" for name in kept))


_ENCODE = ("text", lambda bpe, text: bpe.encode(text or ""))
_DECODE = ("ids", lambda bpe, ids: bpe.decode(ids or b""))


def _texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return docs.selectExpr(f"`{id_column}` AS doc_id", f"`{text_column}` AS text")


def encode_texts(docs: DataFrame, rank_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, ids): the token ids of every whole text, without special tokens.

    A null or empty text has no ids. Rows are taken one by one: repeated rows,
    null ids and further columns change nothing.
    """
    return _bpe_columns(_texts(docs, id_column, text_column), rank_path, {"ids": _ENCODE}, ["doc_id", "ids"])


def decode_ids(encoded: DataFrame, rank_path: str) -> DataFrame:
    """(doc_id, ids, decoded): the bytes that each row's packed ids stand for; null ids count as none."""
    return _bpe_columns(encoded.select("doc_id", "ids"), rank_path, {"decoded": _DECODE}, ["doc_id", "ids", "decoded"])


def round_trip(docs: DataFrame, rank_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, ids, decoded): encode_texts and then decode_ids, in one pass by the same workers."""
    return _bpe_columns(_texts(docs, id_column, text_column), rank_path, {"ids": _ENCODE, "decoded": _DECODE}, ["doc_id", "ids", "decoded"])
