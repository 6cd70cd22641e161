"""Words and word shingles of whole texts as 64-bit hashes, a batch of texts at a time.

Words are the maximal runs of characters other than space and ``\\t \\n \\v \\f \\r``;
A-Z count as a-z. A word's hash is a polynomial over its bytes, read off one
running sum over all texts of a slice, so no text is split in Python.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SLICE_BYTES = 1 << 20

_RNG = np.random.default_rng(20240131)
_BYTE = _RNG.integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]
SPACES = np.zeros(256, dtype=bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
#: Everything in ASCII but letters and digits.
PUNCTUATION = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_cache: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_cache.get("up", ())) < n:
        size = max(n, 2 * SLICE_BYTES)
        _cache["up"], _cache["down"] = _powers(_BASE, size), _powers(_INVERSE, size)
    return _cache["up"], _cache["down"]


def _slice_hashes(data: list[bytes], between: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, and the position after each text's last word."""
    sizes = np.fromiter((len(d) + 1 for d in data), dtype=np.int64, count=len(data))
    raw = np.frombuffer(b" ".join(data) + b" ", dtype=np.uint8)
    up, down = _power_tables(len(raw) + 1)
    space = between[raw]
    edge = np.flatnonzero(np.diff(space, prepend=True))
    starts, ends = edge[::2], edge[1::2]
    total = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(_BYTE[raw] * up[: len(raw)], out=total[1:])
    words = mixed((total[ends] - total[starts]) * down[starts])
    return words, np.searchsorted(starts, np.cumsum(sizes))


def words_of(texts: Iterable[str | None], between: np.ndarray = SPACES) -> Iterator[np.ndarray]:
    """Each text's word hashes in order; a null text has none.

    ``between`` says of every byte whether it separates words; it must include the spaces.
    """
    part: list[bytes] = []
    size = 0
    for text in texts:
        part.append(b"" if text is None else text.encode("utf-8", "surrogatepass"))
        size += len(part[-1])
        if size >= SLICE_BYTES:
            yield from _split(part, between)
            part, size = [], 0
    if part:
        yield from _split(part, between)


def _split(part: list[bytes], between: np.ndarray) -> Iterator[np.ndarray]:
    words, ends = _slice_hashes(part, between)
    start = 0
    for end in ends.tolist():
        yield words[start:end]
        start = end


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """The sorted distinct hashes of all runs of ``width`` words.

    A shorter text counts as one shingle; a text without words has none.
    """
    n = len(words)
    if not n:
        return words
    span = min(n, width)
    out = np.full(n - span + 1, span, dtype=np.uint64)
    for k in range(span):
        out = out * np.uint64(_BASE) + words[k: n - span + 1 + k]
    return np.unique(mixed(out))


def _counted(texts: pa.Array) -> pa.Array:
    texts = texts.fill_null("").cast(pa.large_string())
    edges = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset: texts.offset + len(texts) + 1]
    if not len(texts) or edges[0] == edges[-1]:
        return pa.array(np.zeros(len(texts), dtype=np.int64))
    edges, raw = edges - edges[0], np.frombuffer(texts.buffers()[2], dtype=np.uint8)[edges[0]: edges[-1]]
    space = SPACES[raw]
    starts = ~space
    starts[1:] &= space[:-1]
    first = edges[:-1][edges[:-1] < edges[1:]]
    starts[first] = ~space[first]
    return pa.array(np.diff(np.searchsorted(np.flatnonzero(starts), edges)))


def word_count(text: str) -> Column:
    """The number of words in the column ``text``, read off its bytes; 0 for null."""
    return F.arrow_udf(_counted, "bigint")(text)
