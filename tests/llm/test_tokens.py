"""Token ids equal those of the tokenizer libraries, and both directions round trip."""

import base64
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from daybook.llm import token_files, tokens

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
# Made-up pieces that meet at every kind of boundary of the split pattern.
PIECES = ["the", " ", "  ", "\n", "'re", "'", "s", "42", "!", ",", ". ", "\x1c", "\0", "é", "日本", " ", "\t", "ing", "A", "\u0301", "🙂"]


def made_up_texts(n, seed=0):
    pick = random.Random(seed)
    return ["".join(pick.choices(PIECES, k=pick.randint(0, 60))) for _ in range(n)]


@pytest.fixture(scope="module")
def library():
    with open(RANKS, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("test", pat_str=tokens.PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_joined_halves_equal_the_library(library, monkeypatch):
    monkeypatch.setattr(tokens, "LEAF_CHARS", 5)
    with open(RANKS, "rb") as file:
        bpe = tokens.ByteBpe(file.read())
    for text in made_up_texts(3000):
        ids = bpe.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text), text
        assert bpe.decode(ids) == text.encode()


def test_very_long_runs(library):
    with open(RANKS, "rb") as file:
        bpe = tokens.ByteBpe(file.read())
    text = " " * 20_000 + "x" + "ab" * 20_000
    assert np.frombuffer(bpe.encode(text), "<u4").tolist() == library.encode_ordinary(text)
    blanks = " " * 2_000_000 + "x"  # more than the library's own matcher takes
    assert bpe.decode(bpe.encode(blanks)) == blanks.encode()


def test_encode_and_decode_tables(spark, library):
    texts = [None, "", *made_up_texts(40), "same", "same"]
    rows = [(None if i == 3 else i // 2, text, b"x") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, ids binary")
    found = tokens.decode_ids(tokens.encode_texts(docs, RANKS), RANKS).collect()
    expected = sorted((str(i), np.array(library.encode_ordinary(text or ""), "<u4").tobytes(), (text or "").encode()) for i, text, _ in rows)
    assert sorted((str(row.doc_id), bytes(row.ids), bytes(row.decoded)) for row in found) == expected
    assert tokens.round_trip(docs, RANKS).collect() == found
    assert tokens.encode_texts(docs.limit(0), RANKS).count() == 0


@pytest.mark.parametrize("length", [8, 2048])
def test_token_files_read_back(spark, tmp_path, length):
    library = Tokenizer.from_file(WORDS)
    library.encode_special_tokens = True
    texts = [None, "", "The the, THE. the.", *made_up_texts(200, 1), "word " * 3000]
    docs = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "doc_id bigint, text string")
    folder = f"{tmp_path}/tokens"
    token_files.write_token_files(docs, WORDS, folder, length=length).write.parquet(f"{tmp_path}/files")
    files = spark.read.parquet(f"{tmp_path}/files")
    found = sorted(token_files.read_documents(files, folder).collect())
    start = 0
    for row, text in zip(found, texts, strict=True):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, token_files.END_ID], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes())), text
        start += len(ids)
    first = files.orderBy("part").first()
    reader = token_files.open_token_file(folder, first.file)
    ids, mask = token_files.sequence(reader, 0, reader.get_batch(0).num_rows)
    assert len(ids) == len(mask) == length and ids[0] == token_files.END_ID


def test_words_with_marks_and_odd_letters_equal_the_library():
    """Letters that compose, change their length in lower case, or stand beside stops and blanks of all kinds."""
    library = Tokenizer.from_file(WORDS)
    library.encode_special_tokens = True
    pick = random.Random(12)
    pieces = [*"JHTjhtAaÉéßÿÑσΣİı", "\u030c", "\u0331", "\u0308", "\u0301", ".", ",", ".,", "'s", "'", "7", " ", " ", " ", "\n", "\t", "\xa0", "\xad", "\0", "<|endoftext|>", "漢字", "word"]
    texts = ["J\u030c", "H\u0331", "T\u0308 x", None, ""] + ["".join(pick.choices(pieces, k=pick.randrange(40))) for _ in range(3000)]
    with open(WORDS, encoding="utf-8") as file:
        encoder = token_files.WordTokens(file.read())
    for text, ids in zip(texts, encoder.encode(pa.array(texts)), strict=True):
        assert np.frombuffer(ids, "<u2").tolist() == library.encode(text or "", add_special_tokens=False).ids, text
    assert len(list(encoder.encode(pa.array(texts)[7:20]))) == 13


def test_no_documents_give_no_files(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    token_files.write_token_files(docs, WORDS, f"{tmp_path}/tokens").write.parquet(f"{tmp_path}/files")
    assert token_files.read_documents(spark.read.parquet(f"{tmp_path}/files"), f"{tmp_path}/tokens").count() == 0
