"""Token ids of a corpus as Arrow files of equal-length sequences.

Documents are sorted by id, encoded, and laid end to end; the stream of ids is cut
into sequences of one length. Each Spark partition writes one file of Arrow record
batches. A file's rows hold

- ``tokens``: a fixed-size list of ids;
- ``mask``: a fixed-size list of booleans, false only for the padding that fills the
  last sequence of a file;
- ``ends``: the documents that end in the sequence, each with the position after
  its last id.

Fixed-size lists lie in one buffer without offsets, so any sequence of a
memory-mapped file is a view at a computed place. A file appears under its
final name only when it is whole, so a repeated task replaces its own file.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from daybook.llm.tokens import RecentlyUsed
from daybook.llm.workers import once_per_worker

SEQUENCE_LENGTH = 2048
BATCH_SEQUENCES = 256
CACHED_WORDS = 400_000
END_ID = 1
# Letters that have one lower-case form and nothing to compose with, then stops.
_PLAIN = re.compile(r"([A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+)([.,]?)")


def file_schema(length: int) -> pa.Schema:
    return pa.schema([
        ("tokens", pa.list_(pa.uint16(), length)),
        ("mask", pa.list_(pa.bool_(), length)),
        ("ends", pa.list_(pa.struct([("doc_id", pa.int64()), ("position", pa.int32())]))),
    ])


def _byte_letters() -> dict[int, int]:
    """For each byte, the character that stands for it in the vocabulary: itself if it can be seen, else one from 256 on."""
    seen = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = (byte for byte in range(256) if byte not in seen)
    return {byte: 256 + k for k, byte in enumerate(hidden)}


class WordTokens:
    """Encodes texts by their distinct words.

    The tokenizer drops white space and never joins characters across it, so a text's ids are those of its words in a row.
    Each distinct word of a batch is encoded once. Most are plain letters, with or without stops after them: their ids
    come from the vocabulary's merges alone, and are remembered. All others go through the whole tokenizer.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        if self._tokenizer.get_vocab_size() > 1 << 16:
            raise ValueError("token files hold 16-bit ids; this vocabulary is larger")
        self._merges = self._tokenizer.model
        self._hidden = _byte_letters()
        self._letters = RecentlyUsed(CACHED_WORDS, self._encode_letters)
        self._stops = {"": b""}

    def _encode(self, text: str) -> bytes:
        return array("H", self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids).tobytes()

    def _encode_letters(self, word: str) -> bytes:
        as_bytes = word if word.isascii() else word.encode().decode("latin-1").translate(self._hidden)
        return array("H", [token.id for token in self._merges.tokenize(as_bytes)]).tobytes()

    def _word(self, word: str) -> bytes:
        plain = _PLAIN.fullmatch(word)
        if plain is None:
            return self._encode(word)
        letters, stops = plain.groups()
        if stops not in self._stops:
            self._stops[stops] = self._encode(stops)
        return self._letters[letters.lower()] + self._stops[stops]

    def encode(self, texts: pa.StringArray) -> Iterator[bytes]:
        """Packed 16-bit ids of each text; a null text has none."""
        words = pc.split_pattern(pc.replace_substring(texts.fill_null(""), "\n", " "), " ")
        distinct = words.flatten().dictionary_encode()
        ids = [self._word(word) for word in distinct.dictionary.to_pylist()]
        packed = pa.array(np.frombuffer(b"".join(ids), "<u2"))
        ends = np.cumsum([0, *map(len, ids)], dtype=np.int64) // 2
        found = pa.LargeListArray.from_arrays(pa.array(ends), packed).take(distinct.indices)
        text_ends = found.offsets.to_numpy()[words.offsets.to_numpy() - words.offsets[0].as_py()].tolist()
        values = found.flatten().to_numpy()
        for start, end in zip(text_ends, text_ends[1:]):
            yield values[start:end].tobytes()


class _SequenceWriter:
    """Cuts documents into sequences and writes them in batches of bounded size."""

    def __init__(self, sink, length: int):
        self.length, self.schema = length, file_schema(length)
        self.file = pa.ipc.new_file(sink, self.schema)
        self.held: list[bytes] = []
        self.held_ids = 0
        self.ends: list[tuple[int | None, int]] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.held.append(ids)
        self.held_ids += len(ids) // 2
        self.ends.append((doc_id, self.held_ids))
        if self.held_ids >= self.length * BATCH_SEQUENCES:
            self._write(self.held_ids // self.length)

    def _write(self, sequences: int) -> None:
        length, taken = self.length, sequences * self.length
        ids = np.frombuffer(b"".join(self.held), "<u2")
        tokens = np.zeros(taken, np.uint16)
        tokens[: min(taken, len(ids))] = ids[:taken]
        mask = np.arange(taken) < len(ids)
        ends: list[list[dict]] = [[] for _ in range(sequences)]
        kept = []
        for doc_id, end in self.ends:
            if end <= taken:
                ends[(end - 1) // length].append({"doc_id": doc_id, "position": (end - 1) % length + 1})
            else:
                kept.append((doc_id, end - taken))
        self.file.write_batch(pa.RecordBatch.from_arrays([
            pa.FixedSizeListArray.from_arrays(pa.array(tokens), length),
            pa.FixedSizeListArray.from_arrays(pa.array(mask), length),
            pa.array(ends, self.schema.field("ends").type),
        ], schema=self.schema))
        self.held, self.ends, self.held_ids = [ids[taken:].tobytes()], kept, max(0, len(ids) - taken)

    def close(self) -> None:
        if self.held_ids:
            self._write(-(-self.held_ids // self.length))
        self.file.close()


def write_token_files(docs: DataFrame, tokenizer_path: str, out_dir: str, id_column: str = "doc_id",
                      text_column: str = "text", length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Write the corpus under out_dir; return (file, part, n_tokens) of each file, a lazy plan that writes when run.

    Every document ends with the end id, so a null or empty text is one id long.
    Files hold ascending ranges of document ids (null ids first); of repeated ids, all rows are written.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    encoder = once_per_worker(docs.sparkSession, lambda: WordTokens(tokenizer_json))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, writer, n_tokens = encoder(), None, 0
        part, attempt = TaskContext.get().partitionId(), TaskContext.get().taskAttemptId()
        store, folder = fs.FileSystem.from_uri(out_dir)
        name = f"part-{part:06d}.arrow"
        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), words.encode(batch.column(1)), strict=True):
                if writer is None:
                    store.create_dir(folder)
                    sink = store.open_output_stream(f"{folder}/_{name}.{attempt}")
                    writer = _SequenceWriter(sink, length)
                ids += END_ID.to_bytes(2, "little")
                n_tokens += len(ids) // 2
                writer.add(doc_id, ids)
        if writer is not None:
            writer.close()
            sink.close()
            store.move(f"{folder}/_{name}.{attempt}", f"{folder}/{name}")
            yield pa.RecordBatch.from_pydict({"file": [name], "part": [part], "n_tokens": [n_tokens]},
                                             pa.schema([("file", pa.string()), ("part", pa.int64()), ("n_tokens", pa.int64())]))

    texts = docs.selectExpr(f"CAST(`{id_column}` AS BIGINT) AS doc_id", f"`{text_column}` AS text")
    return (texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
            .mapInArrow(run, "file string, part bigint, n_tokens bigint"))


def open_token_file(folder: str, name: str) -> pa.ipc.RecordBatchFileReader:
    """A reader of one file; on a local disk its arrays are views of the mapped file."""
    store, path = fs.FileSystem.from_uri(folder)
    if isinstance(store, fs.LocalFileSystem):
        return pa.ipc.open_file(pa.memory_map(f"{path}/{name}"))
    return pa.ipc.open_file(store.open_input_file(f"{path}/{name}"))


def sequence(reader: pa.ipc.RecordBatchFileReader, index: int, batch_rows: int) -> tuple[np.ndarray, pa.Array]:
    """Ids (a view, not a copy) and mask of one sequence; batch_rows is the number of rows of the file's first batch."""
    batch = reader.get_batch(index // batch_rows)
    return (batch.column("tokens")[index % batch_rows].values.to_numpy(zero_copy_only=True),
            batch.column("mask")[index % batch_rows].values)


def _documents(reader: pa.ipc.RecordBatchFileReader) -> Iterator[tuple[int | None, int, int]]:
    """(doc_id, n_tokens, crc32 of the ids as 32-bit integers) of each document of a file, in order."""
    count = crc = 0
    for k in range(reader.num_record_batches):
        batch = reader.get_batch(k)
        tokens = batch.column("tokens").flatten().to_numpy(zero_copy_only=True)
        length = batch.schema.field("tokens").type.list_size
        at = 0
        for row, ends in enumerate(batch.column("ends").to_pylist()):
            for end in ends:
                to = row * length + end["position"]
                yield end["doc_id"], count + to - at, zlib.crc32(tokens[at:to].astype("<u4").tobytes(), crc)
                at, count, crc = to, 0, 0
        rest = tokens[at:]
        count, crc = count + len(rest), zlib.crc32(rest.astype("<u4").tobytes(), crc)


def read_documents(files: DataFrame, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document, read back from the files that `files` lists.

    start counts the ids of all documents before it in the whole corpus.
    """
    starts = files.withColumn("start", F.coalesce(F.sum("n_tokens").over(
        Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                rows = list(_documents(open_token_file(folder, name)))
                counts = np.array([row[1] for row in rows], np.int64)
                yield pa.RecordBatch.from_arrays([
                    pa.array([row[0] for row in rows], pa.int64()),
                    pa.array(start + np.cumsum(counts) - counts), pa.array(counts),
                    pa.array([row[2] for row in rows], pa.int64()),
                ], ["doc_id", "start", "n_tokens", "ids_crc32"])

    # One file to a task.
    return (starts.select("file", "start").repartition(max(1, files.count()))
            .mapInArrow(run, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"))
