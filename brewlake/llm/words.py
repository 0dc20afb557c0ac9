"""Words of many texts at once, as numpy arrays over Arrow buffers.

The functions here run inside Spark tasks. They work on whole record batches:
one array holds the bytes of all texts, and words are ranges of it, so the
cost per word is a few vector operations and no Python object.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once inside a task; a longer single text is handled alone.
CHUNK_BYTES = 2 << 20
#: Odd multiplier of the rolling hashes; arithmetic is modulo 2**64.
BASE = 0x9E3779B97F4A7C15
WHITE_SPACE = (0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20)


def text_chunks(batch: pa.RecordBatch, column: str = "text", limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slice a batch so that each slice holds about ``limit`` bytes of text, whole rows only."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    total = np.cumsum(lengths, dtype=np.int64)
    start = 0
    while start < len(total):
        before = total[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(total, before + limit, side="right")))
        yield batch.slice(start, end - start)
        start = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and where each text starts (one more entry than texts)."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def white_space_table() -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(WHITE_SPACE)] = True
    return table


@lru_cache(maxsize=1)
def word_character_table() -> np.ndarray:
    """True for bytes that separate words of letters and digits: every ASCII byte that is neither."""
    table = np.ones(256, bool)
    for span in (range(48, 58), range(65, 91), range(97, 123), range(128, 256)):
        table[list(span)] = False
    return table


@lru_cache(maxsize=1)
def lower_table() -> np.ndarray:
    """ASCII capitals to small letters, other bytes unchanged."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


def word_ranges(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the index of the first word of each text (one more entry than texts)."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    inside = ~separators[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.empty(len(data), bool)
    before[0] = False
    before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    after = np.empty(len(data), bool)
    after[-1] = False
    after[:-1] = inside[1:]
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to ``length`` of ``BASE`` and of its inverse, modulo 2**64."""
    size = max(1 << 16, 1 << int(length).bit_length())
    if size not in _POWERS:
        _POWERS.clear()
        inverse = pow(BASE, -1, 1 << 64)
        tables = []
        for base in (BASE, inverse):
            steps = np.full(size + 1, base, np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        _POWERS[size] = (tables[0], tables[1])
    return _POWERS[size]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class RangeHasher:
    """Hashes of arbitrary ranges of an array, equal for equal contents wherever they stand."""

    def __init__(self, values: np.ndarray):
        self.up, self.down = powers(len(values))
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum((values.astype(np.uint64) + np.uint64(1)) * self.down[:len(values)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.up[starts])
