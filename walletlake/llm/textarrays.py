"""Vectorised word splitting and hashing over Arrow string columns.

Tasks that must look at every word of every text work on the UTF-8 bytes of a whole Arrow
batch at once instead of looping over Python strings.  Separators are ASCII bytes, which
never occur inside a multi-byte UTF-8 character, so splitting bytes splits characters
correctly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Space and the control characters tab, line feed, vertical tab, form feed, carriage return.
WHITESPACE = b" \t\n\x0b\x0c\r"

# Text bytes handled at once; the working arrays take about 60 times as much memory.
CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15      # odd multiplier of the rolling hash
_MIX_A = np.uint64(0xBF58476D1CE4E5B9)
_MIX_B = np.uint64(0x94D049BB133111EB)


def _inverse(odd: int) -> int:
    return pow(odd, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class _PowerTable:
    """Powers of the rolling-hash base and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self.up = _powers(_BASE, 1)
        self.down = _powers(_inverse(_BASE), 1)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            self.up = _powers(_BASE, n)
            self.down = _powers(_inverse(_BASE), n)
        return self.up[:n], self.down


_POWERS = _PowerTable()


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_A
    x = (x ^ (x >> np.uint64(27))) * _MIX_B
    return x ^ (x >> np.uint64(31))


def text_chunks(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows of about CHUNK_BYTES.

    Yields (first row, end row, bytes, offsets of the rows in those bytes).  Null counts as
    empty text.
    """
    column = column.cast(pa.large_string()).fill_null("")
    if len(column) == 0:
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        end = int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, side="right")) - 1
        end = min(max(end, first + 1), len(column))
        lo, hi = offsets[first], offsets[end]
        yield first, end, data[lo:hi], offsets[first:end + 1] - lo
        first = end


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Lower-case A-Z and leave every other byte."""
    return np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)


def word_bounds(data: np.ndarray, offsets: np.ndarray,
                separators: bytes = WHITESPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the number of words before each row's end.

    The third array has one entry more than there are rows: row r owns the words from
    entry r to entry r + 1.
    """
    is_word = np.ones(256, dtype=bool)
    is_word[list(separators)] = False
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = is_word[data]
    start = inside[1:-1] & ~inside[:-2]
    stop = inside[1:-1] & ~inside[2:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    start[cuts] = inside[1:-1][cuts]           # a row's first byte starts a new word
    stop[cuts - 1] = inside[1:-1][cuts - 1]
    starts = np.flatnonzero(start)
    return starts, np.flatnonzero(stop) + 1, np.searchsorted(starts, offsets)


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range, from one running sum over the whole chunk.

    Ranges ascend and don't overlap.  Long data is summed block by block, with the same result.
    """
    step = max(CHUNK_BYTES, 1)
    up, down = _POWERS.upto(min(len(data), step) + 1)
    at_start, at_end = np.zeros(len(starts), dtype=np.uint64), np.zeros(len(ends), dtype=np.uint64)
    lowered = np.empty(len(starts), dtype=np.uint64)        # inverse power of the base at each start
    total, scale, unscale = np.zeros(1, dtype=np.uint64), up[:1], down[:1]
    for lo in range(0, len(data), step):
        block = data[lo:lo + step]
        sums = np.zeros(len(block) + 1, dtype=np.uint64)
        np.cumsum((block.astype(np.uint64) + np.uint64(1)) * up[:len(block)], out=sums[1:])
        if lo:
            sums = total + sums * scale
        a, b = np.searchsorted(starts, [lo, lo + len(block)])
        at_start[a:b], lowered[a:b] = sums[starts[a:b] - lo], down[starts[a:b] - lo] * unscale
        a, b = np.searchsorted(ends, [lo, lo + len(block)], side="right")
        at_end[a:b] = sums[ends[a:b] - lo]
        last = slice(len(block), len(block) + 1)
        total, scale, unscale = sums[-1:], scale * up[last], unscale * down[last]
    return mix64((at_end - at_start) * lowered)


def _next_separator(data: np.ndarray, place: int) -> int:
    """The first white space at or after ``place``, or the end of the data."""
    separators = np.frombuffer(WHITESPACE, dtype=np.uint8)
    for lo in range(place, len(data), 1 << 16):
        found = np.flatnonzero(np.isin(data[lo:lo + (1 << 16)], separators))
        if len(found):
            return lo + int(found[0])
    return len(data)


def text_pieces(data: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """Cut a long text into pieces of about CHUNK_BYTES, so that every run of ``width`` words lies in one.

    Neighbouring pieces share ``width`` - 1 words.  Only a text with fewer words than ``width`` has
    a piece with fewer.
    """
    start, size = 0, CHUNK_BYTES
    while True:
        end = _next_separator(data, start + size)
        piece = data[start:end]
        words = word_bounds(piece, np.array([0, len(piece)]))[0]
        if end < len(data) and len(words) < width:
            size *= 2                       # very long words
            continue
        if start == 0 or len(words) >= width:
            yield piece
        if end == len(data):
            return
        start, size = start + int(words[1 - width]) if width > 1 else end, CHUNK_BYTES


def shingle_sets(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``width``-word shingles of every row, as ascending hashes.

    Words are maximal runs without white space, with A-Z lower-cased.  A text with fewer
    words than ``width`` has its whole word sequence as its one shingle; a text without words
    has none.  Returns (all hashes, offsets of the rows in them).
    """
    parts, counts = [], []
    for _, _, data, offsets in text_chunks(column):
        if len(data) > 2 * CHUNK_BYTES:             # one long text
            found = np.unique(np.concatenate([_shingles(piece, np.array([0, len(piece)]), width)[0]
                                              for piece in text_pieces(data, width)]))
            parts.append(found)
            counts.append([len(found)])
        else:
            found, sizes = _shingles(data, offsets, width)
            parts.append(found)
            counts.append(sizes)
    if not parts:
        return np.empty(0, np.uint64), np.zeros(1, np.int64)
    return np.concatenate(parts), np.concatenate([[0], np.cumsum(np.concatenate(counts))])


def _shingles(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of the rows of one chunk, ascending in each row, and their numbers."""
    data = lower_ascii(data)
    starts, ends, bounds = word_bounds(data, offsets)
    words = hash_ranges(data, starts, ends)
    n_words = np.diff(bounds)
    rows = np.repeat(np.arange(len(n_words)), n_words)
    left = bounds[1:][rows] - np.arange(len(words))     # words from here to the row's end
    full = np.zeros(len(words), dtype=np.uint64)
    padded = np.append(words, np.zeros(width, dtype=np.uint64))
    for k in range(width):
        following = padded[k:k + len(words)]
        full = np.where(left > k, mix64(full + following + np.uint64(k + 1)), full)
    short = n_words < width
    keep = (left >= width) | (short[rows] & (left == n_words[rows]))
    rows, full = rows[keep], full[keep]
    order = np.lexsort((full, rows))
    rows, full = rows[order], full[order]
    fresh = np.ones(len(full), dtype=bool)
    fresh[1:] = (full[1:] != full[:-1]) | (rows[1:] != rows[:-1])
    return full[fresh], np.bincount(rows[fresh], minlength=len(n_words))


def long_lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """An Arrow list<long> column over 64-bit values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()),
                                    pa.array(values.view(np.int64), pa.int64()))
