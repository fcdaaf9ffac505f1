"""Documents as they lie in a file store: one table row per file, ready for the parsers.

Files lie at ``<root>/<source>/<owner_id>/<name>``, where source is ledger, note, topic or config,
and name is the document's path, percent-encoded with a leading dot or underscore too, so a path
may hold any character, slashes included.
"""

from __future__ import annotations

import fnmatch
import re
from collections.abc import Iterator
from urllib.parse import unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SOURCES = ("ledger", "note", "topic", "config")
READ_AT_ONCE = 16 << 20  # bytes


def _name_pattern(glob: str) -> re.Pattern:
    """Names that a part of a path pattern stands for, with *, ?, [a-z], [^a-z] and {one,other}."""
    pattern = fnmatch.translate(glob.replace("[^", "[!"))
    return re.compile(re.sub(r"\\{(.*?)\\}", lambda names: f"(?:{names[1].replace(',', '|')})", pattern))


def _listed(folders: DataFrame, root: str, glob: str, kind: fs.FileType) -> DataFrame:
    """(path, at) of what lies in the folders, with the time of modification in milliseconds; tasks list a folder each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, name = fs.FileSystem.from_uri(root)[0], _name_pattern(glob)
        for batch in batches:
            for folder in batch.column("path").to_pylist():
                found = [file for file in store.get_file_info(fs.FileSelector(folder)) if file.type == kind and name.match(file.base_name)]
                yield pa.RecordBatch.from_arrays([pa.array([file.path for file in found], pa.string()),
                                                  pa.array([(file.mtime_ns or 0) // 1_000_000 for file in found], pa.int64())], ["path", "at"])

    return folders.mapInArrow(run, "path string, at bigint").repartition("path")


def _with_content(files: DataFrame, root: str) -> DataFrame:
    """The files with their decoded names and whole contents, of which a task holds few at once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = fs.FileSystem.from_uri(root)[0]
        for batch in batches:
            start, size, contents = 0, 0, []
            for k, path in enumerate(batch.column("path").to_pylist()):
                with store.open_input_stream(path) as file:
                    contents.append(file.read())
                size += len(contents[-1])
                if size >= READ_AT_ONCE or k + 1 == len(batch):
                    part = batch.slice(start, len(contents))
                    names = [unquote(path.rsplit("/", 1)[1]) for path in part.column("path").to_pylist()]
                    yield pa.RecordBatch.from_arrays([part.column("source"), part.column("owner_id"), pa.array(names, pa.string()),
                                                      pa.array(contents, pa.binary()), part.column("at")], ["source", "owner_id", "path", "content", "at"])
                    start, size, contents = k + 1, 0, []

    return files.mapInArrow(run, "source string, owner_id bigint, path string, content binary, at bigint")


def read_documents(spark: SparkSession, root: str, pattern: str = "*/*/*") -> DataFrame:
    """(source, owner_id, path, text, modified_at) of the files under root that match the pattern.

    Text is the whole content as UTF-8, unchanged, and empty for an empty file. Folders of other names than the
    sources are left out, and so are files whose names begin with a dot or an underscore. Folders are listed level by
    level inside tasks, so no list of files passes through the driver. Root is a path or URI that Arrow can open.
    """
    *folders, last = pattern.split("/")
    found = spark.createDataFrame([(fs.FileSystem.from_uri(root.rstrip("/"))[1],)], "path string")
    for glob in folders:
        found = _listed(found, root, glob, fs.FileType.Directory)
    parts = F.split("path", "/")
    wanted = _listed(found, root, last, fs.FileType.File).select(
        F.element_at(parts, -3).alias("source"), F.element_at(parts, -2).try_cast("bigint").alias("owner_id"), "path", "at",
    ).where(F.col("source").isin(*SOURCES) & F.col("owner_id").isNotNull() & ~F.regexp_like("path", F.lit("/[._][^/]*$")))
    return _with_content(wanted, root).select(
        "source", "owner_id", "path", F.col("content").cast("string").alias("text"), F.timestamp_millis("at").alias("modified_at"))


def ledger_docs(files: DataFrame) -> DataFrame:
    """Imported ledgers as the ledger parser takes them; owner and path are the document's id."""
    return files.where("source = 'ledger'").select(
        F.concat_ws("/", "owner_id", "path").alias("doc_id"), "owner_id", "path", "text", F.col("modified_at").alias("uploaded_at"))


def day_notes(files: DataFrame) -> DataFrame:
    """Imported notes as the notes parser takes them."""
    return files.where("source = 'note'").select(
        F.concat_ws("/", "owner_id", "path").alias("doc_id"), "owner_id", F.col("path").alias("file_name"), "text", "modified_at")
