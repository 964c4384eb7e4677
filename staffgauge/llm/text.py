"""Vectorised splitting and hashing of whole batches of texts.

Texts are handled as one byte buffer with row offsets, the layout Arrow already
gives them, so that no Python object is made for a word.  Words are known by a
64-bit hash: a sum of random byte values weighted by powers of an odd number,
then mixed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WHITESPACE = bytes([0x20, *range(0x09, 0x0E)])
PRIME = 0x9E3779B97F4A7C15 | 1


def byte_table(chars: bytes) -> np.ndarray:
    """A table over all bytes that is true for ``chars``."""
    table = np.zeros(256, bool)
    table[np.frombuffer(chars, np.uint8)] = True
    return table


LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Words separated by ASCII white space.
SPACED = ~byte_table(WHITESPACE)
#: Words of ASCII letters, digits and any character outside ASCII.
ALPHANUMERIC = byte_table(
    b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ" + bytes(range(128, 256))
)

_VALUES = np.random.Generator(np.random.PCG64(20)).integers(0, 2**64, 256, np.uint64)
_LOWER_VALUES = _VALUES[LOWER]
_powers = {PRIME: np.ones(1, np.uint64), pow(PRIME, -1, 2**64): np.ones(1, np.uint64)}


def _power(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        steps = np.full(max(n, 1 << 20), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def mix(keys: np.ndarray) -> np.ndarray:
    """Spread 64-bit keys so that every bit depends on all of theirs."""
    keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))


def text_slices(
    column: pa.Array, max_bytes: int = 1 << 20
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Whole texts in slices of about ``max_bytes``: first row, bytes, row offsets.

    A text longer than that is a slice of its own; null counts as empty.
    """
    if not len(column):
        return
    if column.null_count:
        column = column.fill_null("")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, kind)[column.offset : column.offset + len(column) + 1]
    offsets = offsets.astype(np.int64)
    text = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        end = np.searchsorted(offsets, offsets[row] + max_bytes, "right") - 1
        end = int(min(max(end, row + 1), len(column)))
        yield row, text[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_spans(
    text: np.ndarray, offsets: np.ndarray, inside: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of ``inside`` bytes; and each row's first word."""
    word = inside[text]
    first, last = word.copy(), word.copy()
    first[1:] &= ~word[:-1]
    last[:-1] &= ~word[1:]
    full = offsets[:-1] < offsets[1:]
    edge = offsets[:-1][full]
    first[edge] = word[edge]
    edge = offsets[1:][full] - 1
    last[edge] = word[edge]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def span_hashes(
    text: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = True
) -> np.ndarray:
    """A 64-bit hash of each span, with ASCII letters lower-cased if asked."""
    sums = np.zeros(len(text) + 1, np.uint64)
    values = (_LOWER_VALUES if lower else _VALUES)[text]
    values *= _power(PRIME, len(text))
    np.cumsum(values, out=sums[1:])
    back = _power(pow(PRIME, -1, 2**64), len(text) + 1)
    return mix((sums[ends] - sums[starts]) * back[starts])


def spans_as_text(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[str]:
    raw = text.tobytes()
    return [raw[a:b].decode() for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]


def gather(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Positions ``starts[i] .. starts[i] + counts[i]`` of all i in one array."""
    ends = np.cumsum(counts)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - counts), counts) + np.arange(total)


class KeyTable:
    """Numbers 64-bit keys in the order in which they were added."""

    def __init__(self) -> None:
        self.runs: list[tuple[np.ndarray, np.ndarray]] = []
        self.size = 0

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, -1 if it is new.  Sorted keys are found fastest."""
        found = np.full(len(keys), -1, np.int64)
        for known, numbers in self.runs:
            at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
            found = np.where(known[at] == keys, numbers[at], found)
        return found

    def add(self, keys: np.ndarray) -> None:
        """Add new keys, each once, in ascending order."""
        if not len(keys):
            return
        run = keys, np.arange(self.size, self.size + len(keys), dtype=np.int32)
        self.size += len(keys)
        while self.runs and len(self.runs[-1][0]) < 2 * len(run[0]):
            run = tuple(np.concatenate(x) for x in zip(self.runs.pop(), run, strict=True))
            order = np.argsort(run[0], kind="stable")
            run = run[0][order], run[1][order]
        self.runs.append(run)
