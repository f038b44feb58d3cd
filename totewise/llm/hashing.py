"""Hashes of all words or lines of a batch of texts at once.

A polynomial hash of every span comes from one running sum over the bytes, so that no Python code runs per word.
Equal spans have equal 64-bit hashes wherever they stand.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK = 1 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)
BYTES_AT_ONCE = 4 << 20


def table_of(characters: bytes) -> np.ndarray:
    """For each byte, whether it is one of ``characters``."""
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


SPACE = table_of(b" \t\n\v\f\r")
NEWLINE = table_of(b"\n")
UPPER = table_of(bytes(range(65, 91)))
AS_WRITTEN = np.random.default_rng(5).integers(1, 1 << 63, 256, np.uint64)
LOWER_CASED = np.where(UPPER, np.roll(AS_WRITTEN, -32), AS_WRITTEN)


def powers(base: np.uint64, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


POWER = powers(BASE, BLOCK + 1)
INVERSE_POWER = powers(np.uint64(pow(int(BASE), -1, 1 << 64)), BLOCK + 1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread all bits of 64-bit numbers over each other."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


@dataclass
class Texts:
    """UTF-8 bytes of some texts end to end; text i lies between ``bounds[i]`` and ``bounds[i + 1]``."""

    data: np.ndarray
    bounds: np.ndarray

    def per_text(self, marked: np.ndarray) -> np.ndarray:
        """How many bytes of each text are marked."""
        return np.diff(np.concatenate(([0], np.cumsum(marked)))[self.bounds])


@dataclass
class Spans:
    """Maximal runs of bytes between breaks: start, end and hash of each; text i has ``bounds[i]`` to ``bounds[i + 1]``."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    bounds: np.ndarray


def in_parts(batch: pa.RecordBatch, text: str = "text") -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Split a batch into runs of rows with a few MB of text each; null texts are empty."""
    column = batch[text].fill_null("").cast(pa.large_string())
    lengths = np.diff(np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]) \
        if len(column) else np.zeros(0, np.int64)
    part = np.cumsum(lengths) // BYTES_AT_ONCE
    starts = np.flatnonzero(np.diff(part, prepend=-1))
    for a, b in zip(starts, [*starts[1:], len(column)]):
        own = column[a:b]
        bounds = np.frombuffer(own.buffers()[1], np.int64)[own.offset:own.offset + len(own) + 1]
        data = np.frombuffer(own.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]]
        yield batch.slice(a, b - a), Texts(data, bounds - bounds[0])


def spans(texts: Texts, breaks: np.ndarray = SPACE, code: np.ndarray = AS_WRITTEN) -> Spans:
    """All words (or lines, with ``breaks=NEWLINE``) of the texts; empty ones are left out."""
    data, bounds = texts.data, texts.bounds
    inside = np.concatenate(([False], ~breaks[data], [False]))
    cut = np.zeros(len(inside), bool)
    cut[bounds + 1] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | cut[1:]))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | cut[1:]))
    return Spans(start, end, span_hashes(data, start, end, code), np.searchsorted(start, bounds))


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, code: np.ndarray = AS_WRITTEN) -> np.ndarray:
    """A hash for each stretch of bytes; the stretches are in order and do not overlap."""
    hashes = np.empty(len(start), np.uint64)
    at = 0
    while at < len(start):
        low = start[at]
        upto = max(at + 1, int(np.searchsorted(end, low + BLOCK, "right")))
        if end[upto - 1] - low <= BLOCK:
            total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(
                code[data[low:end[upto - 1]]] * POWER[:end[upto - 1] - low], dtype=np.uint64)))
            hashes[at:upto] = (total[end[at:upto] - low] - total[start[at:upto] - low]) * INVERSE_POWER[
                start[at:upto] - low]
        else:
            hashes[at] = long_hash(code[data[low:end[at]]])
        at = upto
    return mixed(hashes + (end - start).astype(np.uint64))


def long_hash(codes: np.ndarray) -> np.uint64:
    """The polynomial hash of a span longer than a block."""
    total, factor = np.uint64(0), np.ones(1, np.uint64)
    for at in range(0, len(codes), BLOCK):
        part = codes[at:at + BLOCK]
        total = (total + np.sum(part * POWER[:len(part)], dtype=np.uint64) * factor)[0]
        factor = factor * POWER[BLOCK]
    return total


def pairs(words: np.ndarray) -> np.ndarray:
    """A hash for each two neighbouring words."""
    return mixed(words[:-1] * np.uint64(3) + words[1:])
