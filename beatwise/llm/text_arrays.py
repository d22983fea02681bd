"""Byte-level text arithmetic on Arrow string columns, vectorised with numpy.

Everything works on the concatenated UTF-8 bytes of a slice of rows, so no
Python code runs per word. Hashes are polynomials modulo 2**64 followed by a
mixing step; they depend on the bytes alone and agree on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
#: Bytes of text handled at once; temporary arrays take about forty times as much.
SLICE_BYTES = 1 << 20

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_table(kind: str, n: int) -> np.ndarray:
    table = _powers[kind]
    if len(table) < n:
        base = BASE if kind == "up" else BASE_INVERSE
        steps = np.full(max(n, 2 * len(table)), base, np.uint64)
        steps[0] = 1
        table = _powers[kind] = np.multiply.accumulate(steps)
    return table[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a one-to-one mapping)."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def text_slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, offsets) for runs of rows of about SLICE_BYTES; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        last = int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, side="right")) - 1
        last = min(max(last, row + 1), len(column))
        yield row, data[offsets[row]:offsets[last]], offsets[row:last + 1] - offsets[row]
        row = last


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A-Z to a-z, all other bytes as they are."""
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)


def prefix_hash(data: np.ndarray) -> np.ndarray:
    """Running polynomial sums, one more than there are bytes; see span_hash."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power_table("up", len(data)), out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the bytes from start to end, the same wherever they stand."""
    return mix((sums[end] - sums[start]) * _power_table("down", len(sums))[start])


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word (run of bytes other than space and \\t to \\r), and the first word of each row.

    The last array has one entry more than there are rows, like Arrow offsets.
    """
    solid = np.zeros(len(data) + 2, bool)
    solid[1:-1] = ~((data == 32) | ((data >= 9) & (data <= 13)))
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    start = np.flatnonzero(solid[1:] & (~solid[:-1] | edge))
    end = np.flatnonzero(solid[:-1] & (~solid[1:] | edge))
    return start, end, np.searchsorted(start, offsets)


def shingles(word_hash: np.ndarray, rows: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of `size` words, and the first one of each row.

    A row with fewer words, but at least one, has its whole sequence as its
    only shingle. Hashes may repeat within a row.
    """
    n = np.diff(rows)
    count = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    first = np.concatenate([[0], np.cumsum(count)])
    at = np.arange(first[-1]) - np.repeat(first[:-1], count) + np.repeat(rows[:-1], count)
    stop = np.repeat(rows[1:], count)
    padded = np.concatenate([word_hash, np.zeros(size, np.uint64)])
    total = np.zeros(len(at), np.uint64)
    for i in range(size):
        word = np.where(at + i < stop, padded[at + i], np.uint64(0))
        total = total * np.uint64(BASE) + word
    return mix(total), first


def sorted_set(values: np.ndarray) -> np.ndarray:
    """The distinct values in order."""
    values = np.sort(values)
    fresh = np.ones(len(values), bool)
    fresh[1:] = values[1:] != values[:-1]
    return values[fresh]


def row_shingle_sets(column: pa.Array, size: int = 5) -> Iterator[np.ndarray]:
    """For each row, the sorted distinct shingle hashes of its lower-cased words."""
    for _, data, offsets in text_slices(column):
        data = lower_ascii(data)
        start, end, rows = words(data, offsets)
        hashes, first = shingles(span_hash(prefix_hash(data), start, end), rows, size)
        for i in range(len(first) - 1):
            yield sorted_set(hashes[first[i]:first[i + 1]])


def permutations(n: int) -> np.ndarray:
    """Odd multipliers that each reorder 64-bit hashes in another way."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(BASE)) | np.uint64(1)


def min_hashes(values: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """MinHash signature of a non-empty set: the least value under each permutation, as 32-bit numbers."""
    least = np.full(len(multipliers), np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(values), 4096):
        part = values[i:i + 4096]
        least = np.minimum(least, (part[None, :] * multipliers[:, None]).min(axis=1))
    return (least >> np.uint64(32)).astype(np.uint32)


def packed(data: bytes) -> bytes:
    """Bytes compressed, after their number."""
    return len(data).to_bytes(8, "little") + pa.compress(data, codec="zstd", asbytes=True)


def unpacked(stored: bytes | None) -> bytes:
    """The bytes that `packed` was given; null stands for none."""
    if stored is None:
        return b""
    return pa.decompress(stored[8:], decompressed_size=int.from_bytes(stored[:8], "little"), codec="zstd", asbytes=True)


def small_batches(batches: Iterator[pa.RecordBatch], size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about `size` bytes of `text` (a longer text stands alone), so that few are held at once."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        first = 0
        while first < len(batch):
            limit = size + (ends[first - 1] if first else 0)
            last = max(first + 1, int(np.searchsorted(ends, limit, side="right")))
            yield batch.slice(first, last - first)
            first = last


def packed_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches with `text` as compressed bytes, since texts make up most of what is shuffled. Null stays null."""
    for batch in small_batches(batches):
        texts = pa.array([packed(text.as_py().encode()) if text.is_valid else None for text in batch.column("text")], pa.binary())
        yield batch.set_column(batch.schema.get_field_index("text"), "text", texts)


def grouped_min_hashes(values: np.ndarray, first: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """MinHash signatures, one row for each group of values that begins at `first`; no group may be empty."""
    high = (values >> np.uint64(32)).astype(np.uint32)
    return np.stack([np.minimum.reduceat(high * m, first) for m in (multipliers >> np.uint64(32)).astype(np.uint32) | np.uint32(1)], axis=1)
