"""Word and shingle hashes of whole Arrow batches, without a Python loop per word.

A word is a run of bytes other than space, tab, newline, vertical tab, form
feed and carriage return; ``A-Z`` are lower-cased first. Hashes are 64-bit and
depend on nothing but the words, so they agree between tasks and runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACES = b"\x09\x0a\x0b\x0c\x0d\x20"
SHINGLE_WORDS = 5

_BASE = np.uint64(0x9E3779B97F4A7C15)
_SHORT = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit scrambler (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_codes(separators: bytes) -> np.ndarray:
    """A hash code per byte, 0 for ``separators``; ``A-Z`` share those of ``a-z``."""
    codes = mix(np.arange(1, 257, dtype=np.uint64) * _BASE) | np.uint64(1)
    codes[65:91] = codes[97:123]
    codes[list(separators)] = 0
    return codes


_CODES = byte_codes(SPACES)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and where each text starts and ends
    (``n + 1`` offsets). Nulls count as empty texts."""
    texts = texts.fill_null("").cast(pa.large_string())
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data else np.zeros(0, np.uint8)
    return raw, at - at[0]


def word_starts(raw: np.ndarray, at: np.ndarray, codes: np.ndarray = _CODES) -> tuple[np.ndarray, np.ndarray]:
    """Byte position of each word's start, and the words' offsets per text."""
    inside = codes[raw] != 0
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = at[:-1][at[:-1] < len(raw)]
    first[edges] = inside[edges]
    starts = np.flatnonzero(first)
    return starts, np.searchsorted(starts, at)


def word_ends(raw: np.ndarray, at: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Where the words that begin at ``starts`` end: at white space or with their text."""
    gaps = np.append(np.flatnonzero(_CODES[raw] == 0), len(raw))
    return np.minimum(gaps[np.searchsorted(gaps, starts)], at[np.searchsorted(at, starts, side="right")])


def word_hashes(texts: pa.Array, codes: np.ndarray = _CODES,
                first_bytes: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word in order (of its ``first_bytes`` only, if given), and
    the words' offsets per text."""
    raw, at = text_bytes(texts)
    starts, words_at = word_starts(raw, at, codes)
    if len(starts) == 0:
        return np.zeros(0, np.uint64), words_at
    spans = np.diff(np.append(starts, len(raw)))
    place = np.arange(starts[0], len(raw)) - np.repeat(starts, spans)
    powers = np.multiply.accumulate(np.full(int(spans.max()) + 1, _BASE, np.uint64))
    values = codes[raw[starts[0]:]] * powers[place]
    if first_bytes:
        values[place >= first_bytes] = 0
    sums = np.add.reduceat(values, starts - starts[0])
    return mix(sums), words_at


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` words from each position on, in order
    (``len(words) - width + 1`` of them)."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total = total * _BASE + words[k:k + n]
    return mix(total)


def shingle_hashes(texts: pa.Array, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words, and their offsets per text.

    A text with fewer words gives one shingle, its whole sequence; a text
    without words gives none. Repeats are kept.
    """
    words, words_at = word_hashes(texts)
    sizes = np.diff(words_at)
    counts = np.where(sizes >= width, sizes - width + 1, np.minimum(sizes, 1))
    at = np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)
    out = np.zeros(at[-1], np.uint64)
    windows = window_hashes(words, width)
    long = sizes >= width
    take = np.ones(len(windows), bool)
    # Windows that begin in the last words of a text would run into the next one.
    for k in range(1, width):
        ends = words_at[1:] - k
        ends = ends[(ends >= words_at[:-1]) & (ends < len(windows))]
        take[ends] = False
    where = np.repeat(long, counts)
    out[where] = windows[take]
    for i in np.flatnonzero((sizes > 0) & ~long):
        value = np.full(1, sizes[i], np.uint64) * _SHORT
        for word in words[words_at[i]:words_at[i + 1]]:
            value = mix(value + word)
        out[at[i]] = value[0]
    return out, at


def slices(batch: pa.RecordBatch, column: str, most_bytes: int = 256 << 10) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of rows whose texts hold about ``most_bytes`` together
    (one row at least), which bounds the size of the arrays made from them."""
    _, at = text_bytes(batch.column(column))
    begin = 0
    while begin < batch.num_rows:
        end = int(np.searchsorted(at, at[begin] + most_bytes, side="right")) - 1
        end = min(max(end, begin + 1), batch.num_rows)
        yield batch.slice(begin, end - begin)
        begin = end
