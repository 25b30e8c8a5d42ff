"""Words of many texts at once: vectorised splitting, hashing and n-gram hashing of Arrow text columns.

A word is a run of characters other than the ASCII white space characters (space, tab, line feed, vertical tab,
form feed, carriage return).  Hashes depend only on the bytes of the words, so they agree between executors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are hashed in pieces of about this many bytes, which bounds the memory of the working arrays.
PIECE_BYTES = 1 << 19

WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True

MARK = np.zeros(256, bool)
MARK[[ord(","), ord(".")]] = True
SMALL = np.zeros(256, bool)
SMALL[ord("a"):ord("z") + 1] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of unsigned 64-bit integers."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text starts and the last ends; nulls count as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def _pieces(data: np.ndarray, bounds: np.ndarray, space: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of about PIECE_BYTES that cut no word: each ends at white space or at the end of a text."""
    start = 0
    while start < len(data):
        end = min(start + PIECE_BYTES, len(data))
        while end < len(data):
            stop = bounds[np.searchsorted(bounds, end)]
            white = np.flatnonzero(space[data[end:min(stop, end + PIECE_BYTES)]])
            if len(white):
                end += int(white[0])
                break
            end = min(int(stop), end + PIECE_BYTES)
            if end == stop:
                break
        yield start, end
        start = end


def word_hashes(texts: pa.Array, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and for each text (and the end) the number of words before it.

    fold_case lowers the letters A to Z first.
    """
    data, bounds = text_bytes(texts)
    hashes, starts = split_words(data, bounds, fold_case)
    return hashes, np.searchsorted(starts, bounds)


def split_words(data: np.ndarray, bounds: np.ndarray, fold_case: bool = False, cut_marks: bool = False,
                space: np.ndarray = WHITE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in the bytes of texts, and where each word starts.  `space` tells which bytes part words.

    cut_marks makes a full stop or comma a word of its own where it ends a word and follows one of the letters a to z.
    """
    hashes, starts = [], []
    weights = np.zeros(0, np.uint64)
    for low, high in _pieces(data, bounds, space):
        piece = data[low:high]
        solid = ~space[piece]
        first = solid.copy()
        first[1:] &= ~solid[:-1]
        inner = bounds[np.searchsorted(bounds, low):np.searchsorted(bounds, high)] - low
        first[inner] = solid[inner]
        if cut_marks:
            mark = MARK[piece] & np.append(first[1:] | ~solid[1:], True)
            mark[1:] &= SMALL[piece[:-1]] & ~first[1:]
            mark[0] = False
            first |= mark
        begin = np.flatnonzero(first)
        if not len(begin):
            continue
        # The bytes of white space weigh nothing, so a word may be summed up to the next one.
        length = np.diff(np.append(begin, len(piece)))
        place = np.arange(begin[0], len(piece)) - np.repeat(begin, length)
        if length.max() > len(weights):
            weights = mix(np.arange(1, int(length.max()) + 1, dtype=np.uint64)) | np.uint64(1)
        values = (LOWER[piece[begin[0]:]] if fold_case else piece[begin[0]:]).astype(np.uint64) + np.uint64(1)
        values *= weights[place]
        values *= solid[begin[0]:]
        hashes.append(mix(np.add.reduceat(values, begin - begin[0])))
        starts.append(begin + low)
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate(hashes), np.concatenate(starts)


def ngram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of `size` words, by joining the hashes of shorter runs; one for each place where a run
    starts, over text ends too (callers leave those out)."""
    if len(words) < size:
        return np.zeros(0, np.uint64)
    power, width, total, length = words, 1, None, 0
    while width <= size:
        if size & width:
            total = power if total is None else _joined(power, total, width)
            length += width
        if 2 * width <= size:
            power = _joined(power, power, width)
        width *= 2
    return total[:len(words) - size + 1]


def _joined(left: np.ndarray, right: np.ndarray, width: int) -> np.ndarray:
    """Hashes of runs made of a left run of `width` words and the right run that follows it."""
    n = min(len(left), len(right) - width)
    return mix(left[:n] * np.uint64(0x9E3779B97F4A7C15) + right[width:width + n])


def inside(bounds: np.ndarray, size: int) -> np.ndarray:
    """Places where a run of `size` words lies within one text, given the number of words before each text."""
    n = int(bounds[-1])
    if n < size:
        return np.zeros(0, np.int64)
    last = np.repeat(bounds[1:], np.diff(bounds))
    place = np.arange(n - size + 1)
    return place[place + size <= last[:len(place)]]
