"""Python steps over whole texts work on few rows at a time, whatever the size of Spark's batches."""

import os

import pyarrow as pa
import pytest

from daybook.llm import near_duplicates, repetition, tokens

ROWS = 1203


@pytest.mark.parametrize("step", [
    repetition.repetition,
    near_duplicates.sketches,
    near_duplicates.full_sets,
    lambda docs: tokens.encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")),
])
def test_a_large_batch_is_worked_on_in_pieces(spark, monkeypatch, step):
    taken = []
    monkeypatch.setattr(type(spark.range(1)), "mapInArrow", lambda self, run, schema: taken.append(run))
    step(spark.createDataFrame([(1, "a")], "doc_id bigint, text string"))
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(ROWS)), "text": [f"words of text {k}" for k in range(ROWS)]})
    pieces = list(taken[0](iter([batch, batch.slice(0, 0), batch.slice(0, 1)])))
    assert max(map(len, pieces)) <= 500
    assert [doc_id for piece in pieces for doc_id in piece.column(0).to_pylist()] == [*range(ROWS), 0]


def test_linking_starts_no_workers_for_an_empty_table(spark, monkeypatch, tmp_path):
    docs = spark.createDataFrame([(k, "one two three four five six") for k in (3, 1)], "doc_id bigint, text string")

    def refuse(*args, **kwargs):
        raise AssertionError("a table made from local rows runs in Python workers of its own")

    monkeypatch.setattr(type(spark), "createDataFrame", refuse)
    found = near_duplicates.near_duplicates(docs, str(tmp_path / "work"))
    assert sorted((row.doc_id, row.component_id, row.kept) for row in found.collect()) == [(1, 1, True), (3, 1, False)]
