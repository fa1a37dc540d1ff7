"""Periodic runs against a search that tries every period. All texts are made up for the tests."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from tabletext.llm.periodic_runs import find_periodic_runs, periodic_runs


def runs_by_trying(words, min_words=24, min_repeats=3):
    found = []
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            run = words[start:end + period]
            if len(run) >= max(min_words, min_repeats * period) and all(run[k:] != run[:-k] for k in range(1, period)):
                found.append((start, len(run), period))
            start = max(end, start + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def some_words(rng):
    words, letters = [], rng.choice([1, 2, 3, 6, 30])
    for _ in range(rng.randint(0, 8)):
        passage = [f"w{rng.randint(0, letters)}" for _ in range(rng.randint(1, 12))]
        words += (passage * rng.randint(1, 9))[:rng.randint(5, 90)]
    return words


def test_runs_equal_those_found_by_trying_every_period():
    rng = random.Random(11)
    texts = [some_words(rng) for _ in range(400)]
    found = periodic_runs(pa.array([" ".join(words) for words in texts])).to_pylist()
    assert sum(len(x["runs"]) for x in found) > 100
    for words, got in zip(texts, found):
        runs = runs_by_trying(words)
        assert [tuple(run.values()) for run in got["runs"]] == runs
        repeats = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert got["collapsed"] == " ".join(word for k, word in enumerate(words) if k not in repeats)


@pytest.mark.parametrize("words, runs", [
    (["a"] * 23, []),
    (["a"] * 24, [(0, 24, 1)]),
    (["a"] * 400_000, [(0, 400_000, 1)]),
    ([f"w{k % 100_000}" for k in range(300_000)], [(0, 300_000, 100_000)]),
    ([f"w{k % 100_000}" for k in range(299_999)], []),
])
def test_lengths_at_the_limits_and_very_long_runs(words, runs):
    assert [tuple(run.values()) for run in periodic_runs(pa.array([" ".join(words)])).to_pylist()[0]["runs"]] == runs


def test_odd_rows(spark, make_docs, odd_texts):
    repeated = "say it again " * 9
    docs = make_docs(list(enumerate(odd_texts)) + [(1, repeated), (1, repeated), (None, repeated.upper())])
    rows = find_periodic_runs(docs.withColumnRenamed("digest", "repetition")).collect()
    assert len(rows) == len(odd_texts) + 3 and rows[0].node == "mine"
    got = {row.text: row.repetition for row in rows}
    assert got[None] == got[""] == got[" \t\n "] == ([], "")
    assert got["one  two three four five six\tseven eight"].collapsed == "one two three four five six seven eight"
    assert got[repeated] == ([(0, 27, 3)], "say it again") and got[repeated.upper()].collapsed == "SAY IT AGAIN"
    assert find_periodic_runs(make_docs([])).collect() == []
    with pytest.raises(ValueError):
        find_periodic_runs(docs, min_repeats=2)
