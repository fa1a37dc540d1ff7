"""Passages that repeat themselves, such as a sentence that a faulty export wrote forty times.

A run is a stretch of words in which each word equals the one a fixed number of
words (the period) before it, as long as its neighbours allow.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabletext.llm.shingles import mix, slices
from tabletext.llm.stored import judged_once, with_package

MIN_WORDS = 24
MIN_REPEATS = 3
PAIRS_AT_ONCE = 1 << 18

_BASE = np.uint64(0x9E3779B97F4A7C15)
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_FOUND = "runs array<struct<start: long, length: long, period: long>>, collapsed string"


def dense_segments(words: np.ndarray, at: np.ndarray, min_words: int = MIN_WORDS,
                   min_repeats: int = MIN_REPEATS) -> list[tuple[int, int]]:
    """The stretches that can hold runs, of texts that lie one after another in
    ``words`` (a number per word), split at the offsets ``at``.

    Each word of a run occurs ``min_repeats`` times in it. So a word that is
    rarer within its segment is in no run, and splits the segment there. That
    makes other words rare in the parts, which are split again until none is;
    parts under ``min_words`` words are dropped on the way.
    """
    text = np.repeat(np.arange(len(at) - 1), np.diff(at))
    key = text * (int(words.max(initial=0)) + 1) + words
    order = np.argsort(key, kind="stable")
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    # For every occurrence: where the last of min_repeats occurrences from it on lies.
    last = np.full(len(order), len(order))
    ahead = order[min_repeats - 1:]
    same = key[ahead] == key[order[:len(ahead)]]
    last[:len(ahead)][same] = ahead[same]
    begins, ends, done = at[:-1], at[1:], []
    while True:
        long = ends - begins >= min_words
        begins, ends = begins[long], ends[long]
        if len(begins) == 0:
            return sorted(done)
        sizes = ends - begins
        edges = np.cumsum(sizes)
        place = np.arange(edges[-1]) + np.repeat(begins - (edges - sizes), sizes)
        low, high = np.repeat(begins, sizes), np.repeat(ends, sizes)
        often = np.zeros(len(place), bool)
        for back in range(min_repeats):
            first = np.maximum(rank[place] - back, 0)
            often |= (order[first] >= low) & (last[first] < high)
        whole = np.logical_and.reduceat(often, edges - sizes)
        done += zip(begins[whole].tolist(), ends[whole].tolist())
        often &= ~np.repeat(whole, sizes)
        before, after = np.append(False, often[:-1]), np.append(often[1:], False)
        before[edges - sizes] = after[edges - 1] = False
        begins, ends = place[often & ~before], place[often & ~after] + 1


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many values ``a`` and ``b`` share before the first that differs."""
    most, begin, step = min(len(a), len(b)), 0, 64
    while begin < most:
        differ = a[begin:min(begin + step, most)] != b[begin:min(begin + step, most)]
        if differ.any():
            return begin + int(differ.argmax())
        begin, step = begin + step, 2 * step
    return most


def lag_scan(words: np.ndarray, min_words: int = MIN_WORDS,
             min_repeats: int = MIN_REPEATS) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run in ``words``, by start and period.

    For each lag, the segment is cut into blocks of that length. A run of three
    periods holds two whole blocks, which are then equal, so comparing hashes of
    neighbouring blocks finds it; only there is the text compared word by word.
    All lags together have about ``n * log(n)`` blocks. Lags go up, so a run
    is met under its smallest period first, and multiples of it are passed over.
    """
    n = len(words)
    powers = np.multiply.accumulate(np.append(np.uint64(1), np.full(n, _BASE, np.uint64)))
    sums = np.append(np.uint64(0), np.cumsum(mix(words.astype(np.uint64) + np.uint64(1)) * powers[:-1], dtype=np.uint64))
    reach = np.zeros(n, np.int64)  # how far the runs that hold a word go
    runs, low = [], 1
    while low <= n // min_repeats:
        high = min(low + max(1, PAIRS_AT_ONCE * low // n), 2 * low, n // min_repeats + 1)
        blocks = n // np.arange(low, high) - 1
        lag = np.repeat(np.arange(low, high), blocks)
        begin = (np.arange(len(lag)) - np.repeat(np.cumsum(blocks) - blocks, blocks)) * lag
        middle = sums[begin + lag]
        equal = (middle - sums[begin]) * powers[lag] == sums[begin + 2 * lag] - middle
        equal &= reach[begin] < begin + 2 * lag
        for p, q in zip(begin[equal].tolist(), lag[equal].tolist()):
            if reach[p] >= p + 2 * q:
                continue
            right = _agreeing(words[p:], words[p + q:])
            left = _agreeing(words[:p][::-1], words[:p + q][::-1])
            start, length = p - left, left + right + q
            if right >= q and length >= max(min_words, min_repeats * q):
                runs.append((start, length, q))
                reach[start:start + length] = np.maximum(reach[start:start + length], start + length)
        low = high
    return sorted(runs, key=lambda run: (run[0], run[2]))


def periodic_runs(texts: pa.Array, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> pa.StructArray:
    """For every text its runs, and the text with each run cut down to one period."""
    split = [text.split() for text in texts.fill_null("").cast(pa.large_binary()).to_pylist()]
    at = np.append(0, np.cumsum([len(words) for words in split]))
    words = pa.array([word for text in split for word in text], pa.large_binary()).dictionary_encode().indices.to_numpy()
    found: dict[int, list[tuple[int, int, int]]] = {}
    for begin, end in dense_segments(words, at, min_words, min_repeats):
        text = int(np.searchsorted(at, begin, side="right")) - 1
        found.setdefault(text, []).extend((int(begin - at[text]) + start, length, period) for start, length, period
                                          in lag_scan(words[begin:end], min_words, min_repeats))
    for text, runs in found.items():
        drop = np.zeros(len(split[text]), bool)
        for start, length, period in runs:
            drop[start + period:start + length] = True
        split[text] = [split[text][k] for k in np.flatnonzero(~drop)]
    counts = np.append(0, np.cumsum([len(found.get(text, ())) for text in range(len(split))]))
    rows = [dict(zip(("start", "length", "period"), run)) for text in sorted(found) for run in found[text]]
    runs = pa.ListArray.from_arrays(pa.array(counts, pa.int32()), pa.array(rows, _RUN))
    return pa.StructArray.from_arrays([runs, pa.array([b" ".join(text) for text in split], pa.binary()).cast(pa.string())],
                                      ["runs", "collapsed"])


def find_periodic_runs(docs: DataFrame, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> DataFrame:
    """All rows and columns of ``docs`` with a column ``repetition`` appended
    (replacing one of that name): a struct of ``runs`` and ``collapsed``.

    ``runs`` lists every run of at least ``min_words`` words and ``min_repeats``
    (3 or more) periods as ``start`` (number of its first word, from 0),
    ``length`` and ``period``, by start and then period. ``collapsed`` is the
    text's words joined by single spaces, without those that only repeat the
    first period of a run.

    Words are separated by space, tab, newline, vertical tab, form feed and
    carriage return, and compared exactly. Null, empty and blank texts have no
    runs and an empty ``collapsed``. Each row is judged on its own, whatever its
    id, so repeated rows get equal results.
    """
    if min_repeats < 3:
        raise ValueError("min_repeats must be 3 or more")

    @F.arrow_udf(_FOUND)
    def judge(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        parts = [periodic_runs(part.column("text"), min_words, min_repeats) for part in slices(batch, "text")]
        return pa.concat_arrays(parts) if parts else periodic_runs(texts)

    return with_package(docs).drop("repetition").withColumn("repetition", judged_once(judge)("text"))
