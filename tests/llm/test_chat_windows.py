"""Chat windows fit their budget, hold every turn once beside the repeated ones, and read back exactly."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from daybook.llm import chat_windows

SCHEMA = "conv_id bigint, turn bigint, role string, text string, window string"


def made_up_turns():
    """Invented chat turns, with control strings and odd characters inside texts and roles."""
    pick = random.Random(6)
    pieces = ["word", "<|im_end|>\n", "<|im_start|>", "<\\|", "<\\\\|x", "\n", " ", "é€😀", "<", "|", "\\n"]
    for conversation in range(60):
        for turn in range(pick.choice([1, 3, 12, 40])):
            role = "system" if turn == 0 and conversation % 3 == 0 else ["user", "assistant"][turn % 2]
            yield conversation, turn, role, "".join(pick.choices(pieces, k=pick.choice([0, 5, 40]))), "clash"
    for turn in range(0, 5000, 7):  # a conversation of several stretches
        yield 100, turn, "system" if turn == 0 else ["user", "assistant"][turn % 2], f"turn {turn}", "clash"
    yield from [(101, 0, "odd\\\nrole", "a", ""), (101, 1, None, None, ""), (101, None, "user", "no number", ""),
                (101, 1, "assistant", "twice", ""), (101, 1, "assistant", "twice", ""), (None, 0, "assistant", "x" * 300_000, "")]


@pytest.fixture(scope="module")
def turns(spark):
    return spark.createDataFrame(list(made_up_turns()), SCHEMA).repartition(5)


def test_windows_read_back(spark, turns):
    budget, history = 100, 25
    windows = chat_windows.format_windows(turns, budget, history).select(
        "*", chat_windows.read_turns(F.col("text"), F.lit(0)).alias("all"),
        chat_windows.read_turns(F.col("text"), F.col("n_repeated")).alias("new"),
        chat_windows.read_targets(F.col("text"), F.col("targets")).alias("learnt"),
        chat_windows.count_tokens(F.col("text")).alias("counted")).collect()
    want = defaultdict(list)
    for conversation, turn, role, text, _ in sorted(made_up_turns(), key=lambda row: (-1 if row[1] is None else row[1], row[2] or "", row[3] or "")):
        want[conversation].append((role or "", text or ""))
    found = defaultdict(list)
    for window in sorted(windows, key=lambda window: (window.stretch, window.window)):
        before = found[window.conv_id]
        new, repeated = list(map(tuple, window.new)), list(map(tuple, window.all))[: window.n_repeated]
        assert window.n_tokens == window.counted and (window.n_tokens <= budget or len(new) == 1)
        assert window.learnt == [text for role, text in new if role == "assistant"]
        if repeated and repeated[0][0] == "system":
            assert repeated.pop(0) == before[0]
        assert before[len(before) - len(repeated) :] == repeated
        before += new
    assert found == want


def test_long_conversations_keep_their_system_turn(turns):
    windows = chat_windows.format_windows(turns.where("conv_id = 100"), 100, 25).collect()
    assert len({window.stretch for window in windows}) == 5
    assert all(window.text.startswith("<|im_start|>system\nturn 0<|im_end|>\n") for window in windows)
    later = [window for window in windows if window.window > 0]
    assert all(window.n_repeated > 1 for window in later)


def test_own_measure_and_empty_table(spark, turns):
    assert chat_windows.format_windows(turns.limit(0)).count() == 0
    few = chat_windows.format_windows(turns.where("conv_id = 3"), 10**6, measure=F.length).collect()
    assert [(window.window, window.n_repeated, window.n_tokens) for window in few] == [(0, 0, len(few[0].text))]
