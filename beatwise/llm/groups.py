"""Compare the members of groups with each other, however large one group is.

A group of more than `block` members is dealt out as pairs of blocks, so no
task ever holds more than two blocks, and every two members still meet in one
of them. Only a spanning forest of the links found is passed on, never all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

BLOCK = 1024


def block_pairs(rows: DataFrame, key: str, member: str, block: int = BLOCK) -> DataFrame:
    """Repeat the rows of large groups so that any two members share a (key, first, second) group.

    Groups of one member are left out: they have nobody to be compared with.
    """
    sizes = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_members")).filter("_members > 1")
    blocks = F.ceil(F.col("_members") / block).cast("int")
    return (
        rows.join(sizes, key)
        .withColumn("_blocks", blocks)
        .withColumn("_own", F.pmod(F.xxhash64(member), F.col("_blocks")).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
        .withColumn("_first", F.least("_own", "_other"))
        .withColumn("_second", F.greatest("_own", "_other"))
        .drop("_members", "_blocks", "_own", "_other")
    )


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """One table per group from batches in which equal keys stand together."""
    held: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        change = np.zeros(table.num_rows, bool)
        for k in keys:
            values = table[k].to_numpy()
            change[1:] |= values[1:] != values[:-1]
        if held and any(held[-1][k][-1] != table[k][0] for k in keys):
            yield pa.concat_tables(held)
            held = []
        starts = [0, *np.flatnonzero(change).tolist(), table.num_rows]
        for a, b in zip(starts[:-2], starts[1:-1]):
            yield pa.concat_tables([*held, table.slice(a, b - a)]) if held else table.slice(a, b - a)
            held = []
        held.append(table.slice(starts[-2]))
    if held:
        yield pa.concat_tables(held)


def stars(ids: list[int], left: np.ndarray, right: np.ndarray) -> list[tuple[int, int]]:
    """Pairs that connect the same members as the links do, each of them directly to the smallest id that it reaches."""
    parent = list(range(len(ids)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    joined = []
    # Groups of copies have millions of links; as Python numbers they would take many times as much memory.
    for i in range(0, len(left), 1 << 14):
        for a, b in zip(left[i:i + (1 << 14)].tolist(), right[i:i + (1 << 14)].tolist()):
            a, b = root(a), root(b)
            if a != b:
                a, b = (a, b) if ids[a] <= ids[b] else (b, a)
                parent[b] = a
                joined.append(b)
    return [(ids[root(i)], ids[i]) for i in joined]


def links_within(rows: DataFrame, key: str, member: str, similar: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]],
                 block: int = BLOCK, details: DataFrame | None = None) -> DataFrame:
    """Links (src, dst) that connect the members of a group which `similar` finds alike, directly or over others.

    `key` and `member` are long columns. `similar` gets the rows of at most two
    blocks and returns the indices of linked pairs. Wide columns that it needs
    are best given as `details`, by `member`: they join the rows when these are
    dealt out already, and so are shuffled less often.
    """
    keys = [key, "_first", "_second"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple[int, int]] = []
        for table in whole_groups(batches, keys):
            found += stars(table[member].to_pylist(), *similar(table))
            if len(found) > 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], ["src", "dst"])
                found = []
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], ["src", "dst"])

    dealt = block_pairs(rows, key, member, block)
    if details is not None:
        dealt = dealt.join(details, member)
    return dealt.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, "src long, dst long")


def jaccard_links(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs i < j of sets with 100 * intersection >= percent * union, exactly."""
    n = len(sets)
    sizes = np.array([len(s) for s in sets], np.int64)
    if n == 2:
        both = len(np.intersect1d(sets[0], sets[1], assume_unique=True))
        hit = both > 0 and 100 * both >= percent * (sizes.sum() - both)
        return (np.array([0]), np.array([1])) if hit else (np.zeros(0, int), np.zeros(0, int))
    owner = np.repeat(np.arange(n), sizes)
    values, column = np.unique(np.concatenate(sets), return_inverse=True)
    shared = np.bincount(column, minlength=len(values)) > 1
    column, owner = (np.cumsum(shared) - 1)[column[shared[column]]], owner[shared[column]]
    common = np.zeros((n, n), np.float32)
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    width = 4096
    for low in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(column, [low, low + width])
        block = np.zeros((n, width), np.float32)
        block[owner[a:b], column[a:b] - low] = 1
        common += block @ block.T
    hit = np.zeros((n, n), bool)
    for i in range(0, n, 128):
        both = common[i:i + 128].astype(np.int64)
        hit[i:i + 128] = (both > 0) & (100 * both >= percent * (sizes[i:i + 128, None] + sizes[None, :] - both))
    return np.nonzero(np.triu(hit, 1))
