"""Vectorised word hashing shared by the text operators.

A word is a maximal run of bytes other than space and the controls 0x09 to 0x0D of the
UTF-8 text. Words are hashed without building Python strings: a polynomial over the bytes
of a slice is accumulated once, and each word's hash is a difference of two prefix sums.
Runs of words are hashed the same way over the word hashes. All arithmetic wraps at 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20240229)).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASES = (0xD1342543DE82EF95, 0xAF251AF3B0F025B5)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.empty(0, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.up):
            size = max(2 * n, SLICE_BYTES + 1)
            self.up, self.down = _powers(self.base, size), _powers(self.inverse, size)
        return self.up[:n], self.down[:n]


_BYTES, _WORDS = _Powers(_BYTE_BASE), tuple(map(_Powers, _WORD_BASES))


def _slice_words(part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start offsets and hashes of the words of one slice that cuts no word."""
    solid = np.empty(len(part) + 2, dtype=np.int8)
    solid[0] = solid[-1] = 0
    solid[1:-1] = ~_SPACE[part]
    step = np.diff(solid)
    starts, ends = np.flatnonzero(step == 1), np.flatnonzero(step == -1)
    up, down = _BYTES.upto(len(part) + 1)
    sums = np.zeros(len(part) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[part] * up[:-1], out=sums[1:])
    return starts, mix((sums[ends] - sums[starts]) * down[starts])


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets and 64-bit hashes of all words of a buffer, in order."""
    buf = np.frombuffer(data, dtype=np.uint8)
    starts, hashes, at = [np.empty(0, np.int64)], [np.empty(0, np.uint64)], 0
    while at < len(buf):
        end = min(at + SLICE_BYTES, len(buf))
        while end < len(buf) and not _SPACE[buf[end]]:
            gaps = np.flatnonzero(_SPACE[buf[end:end + 4096]])
            end = end + int(gaps[0]) if len(gaps) else min(end + 4096, len(buf))
        s, h = _slice_words(buf[at:end])
        starts.append(s + at)
        hashes.append(h)
        at = end
    return np.concatenate(starts), np.concatenate(hashes)


def batch_words(texts: list[str | None], lower: bool) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of several texts, and each text's first word index (n + 1 of them).

    ``lower`` folds A-Z only. Null and empty texts have no words.
    """
    raw = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    data = b"\n".join(raw)
    if lower:
        data = data.lower()
    begins = np.cumsum([0] + [len(r) + 1 for r in raw])
    starts, hashes = word_hashes(data)
    return hashes, np.searchsorted(starts, begins)


def run_hashes(words: np.ndarray, length: int, which: int = 0) -> np.ndarray:
    """Hash of every run of ``length`` consecutive words; element i starts at word i.

    ``which`` picks one of two independent hash functions.
    """
    n = len(words)
    if n < length:
        return np.empty(0, dtype=np.uint64)
    step = 1 << 16
    up, down = _WORDS[which].upto(min(step, n) + length)
    out = np.empty(n - length + 1, dtype=np.uint64)
    salted = mix(words + np.uint64(which * 0x632BE59BD9B4E019))
    for at in range(0, len(out), step):
        end = min(at + step, len(out))
        part = salted[at:end + length - 1]
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(part * up[:len(part)], out=sums[1:])
        out[at:end] = (sums[length:] - sums[:end - at]) * down[:end - at]
    return mix(out)


def text_groups(batch: pa.RecordBatch, column: str, max_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a record batch into runs of rows whose texts hold about ``max_bytes`` or are one row."""
    lengths = batch.column(column).fill_null("").cast(pa.large_binary())
    sizes = np.diff(np.frombuffer(lengths.buffers()[1], dtype=np.int64)[lengths.offset:lengths.offset + len(lengths) + 1])
    at = size = 0
    for i, n in enumerate(sizes):
        if size and size + n > max_bytes:
            yield batch.slice(at, i - at)
            at, size = i, 0
        size += int(n)
    if at < batch.num_rows:
        yield batch.slice(at)
