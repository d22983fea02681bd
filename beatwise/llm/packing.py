"""Pack tokenized documents into fixed-length training sequences with little padding.

Which piece lengths go together is a cutting-stock problem. Its size depends on
the number of distinct lengths alone, never on the number of documents: a
linear program over patterns of lengths is solved on the histogram, with a
knapsack pricing new patterns as long as one saves sequences. The rounded
patterns then hand out places to the pieces, which are only ranked within
their length; no piece is ever compared with another.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from beatwise.session import checkpoint_dir

SEQUENCE = 2048
END_OF_DOCUMENT = 1
#: Lengths are rounded up to multiples of this for planning; it bounds the padding and the size of the program.
GRAIN = 16
#: Patterns are priced until the plan is proven to be within this part of the best one.
GAP = 0.002
#: Pieces ranked in one task on average.
RANKED = 500
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, ids array<int>"


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def fast_encoding(path: str):
    """The byte-level BPE of a `tokenizers` file as a tiktoken encoding, which gives the same ids in a fifth of the time."""
    import tiktoken

    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    # In the file, each byte of a token is written as one printable character.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t["content"]: t["id"] for t in stored["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in stored["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def token_pieces(docs: DataFrame, tokenizer: str | None = None, with_ids: bool = True) -> DataFrame:
    """Pieces of at most SEQUENCE ids of each document: doc_id, start, length, ids_crc32, doc_tokens, ids.

    Each text (null: empty) is followed by END_OF_DOCUMENT, so even an empty
    document has one piece. Every id lies in exactly one piece. `ids` is null
    without `with_ids`, which saves moving them where only their places matter.
    """
    path = tokenizer or default_tokenizer()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = fast_encoding(path)
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                ids = np.append(encoding.encode_to_numpy(text.as_py() or "", allowed_special="all"), END_OF_DOCUMENT).astype("<u4")
                for start in range(0, len(ids), SEQUENCE):
                    piece = ids[start:start + SEQUENCE]
                    rows.append((doc_id.as_py(), start, len(piece), zlib.crc32(piece.tobytes()), len(ids),
                                 piece.view("<i4") if with_ids else None))
            columns = list(zip(*rows)) if rows else [()] * 6
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(c, pa.int64()) for c in columns[:5]), pa.array(columns[5], pa.list_(pa.int32()))],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids"])

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


def _best_pattern(values: np.ndarray, sizes: np.ndarray, room: int) -> np.ndarray:
    """The most valuable multiset of sizes that fits into the room (unbounded knapsack)."""
    best, taken = np.zeros(room + 1), np.full(room + 1, -1)
    for space in range(1, room + 1):
        fits = int(np.searchsorted(sizes, space, side="right"))
        best[space] = best[space - 1]
        if fits:
            worth = best[space - sizes[:fits]] + values[:fits]
            i = int(np.argmax(worth))
            if worth[i] > best[space] + 1e-12:
                best[space], taken[space] = worth[i], i
    pattern, space = np.zeros(len(sizes)), room
    while space > 0:
        if taken[space] < 0:
            space -= 1
        else:
            pattern[taken[space]] += 1
            space -= sizes[taken[space]]
    return pattern


def cutting_patterns(demand: dict[int, int], room: int) -> list[tuple[dict[int, int], int]]:
    """Patterns {size: pieces in one sequence} and how many sequences follow each, covering the demand exactly."""
    sizes = np.array(sorted(s for s, n in demand.items() if n), int)
    if not len(sizes):
        return []
    wanted = np.array([demand[s] for s in sizes], float)
    basis = np.diag((room // sizes).astype(float))
    used = wanted / np.diag(basis)
    for _ in range(20 * len(sizes) + 100):
        prices = np.linalg.solve(basis.T, np.ones(len(sizes)))
        pattern = _best_pattern(prices, sizes, room)
        if prices @ pattern <= 1 + GAP:
            break
        change = np.linalg.solve(basis, pattern)
        ratio = np.where(change > 1e-9, used / np.where(change > 1e-9, change, 1), np.inf)
        leaves = int(np.argmin(ratio))
        basis[:, leaves] = pattern
        used = np.maximum(np.linalg.solve(basis, wanted), 0)
    left, plan = wanted.astype(int), []
    for i in np.argsort(-used):
        pattern = basis[:, i].astype(int)
        held = pattern > 0
        times = min(int(used[i] + 1e-6), int((left[held] // pattern[held]).min()))
        if times > 0:
            plan.append((dict(zip(sizes[held].tolist(), pattern[held].tolist())), times))
            left -= times * pattern
    while left.any():  # what rounding left over: a few pieces for each length, the largest first
        pattern, space = {}, room
        for i in range(len(sizes) - 1, -1, -1):
            n = min(int(left[i]), int(space // sizes[i]))
            if n:
                pattern[int(sizes[i])] = n
                space -= n * sizes[i]
        times = min(int(left[np.searchsorted(sizes, s)]) // n for s, n in pattern.items())
        for s, n in pattern.items():
            left[np.searchsorted(sizes, s)] -= times * n
        plan.append((pattern, times))
    return plan


def place_pieces(pieces: DataFrame, sequence: int = SEQUENCE, grain: int = GRAIN) -> DataFrame:
    """`pieces` (doc_id, start, length, ...) with sequence_id and offset added; no sequence is overfull or has a gap.

    At most `sequence / grain` distinct sizes reach the driver, with their counts.
    `pieces` is read more than once: store it first if it is costly to make.
    """
    spark = pieces.sparkSession
    sized = pieces.withColumn("_size", F.ceil(F.col("length") / grain).cast("int"))
    spread = F.xxhash64("doc_id", "start", "length")
    counts = {r["_size"]: r["n"] for r in sized.groupBy("_size").agg(F.count(F.lit(1)).alias("n")).collect()}
    shares, first = [], 0
    reached = dict.fromkeys(counts, 0)
    for pattern, times in cutting_patterns(counts, sequence // grain):
        for size, n in pattern.items():
            shares.append((size, reached[size], reached[size] + n * times, n, first))
            reached[size] += n * times
        first += times
    # A few rows for each size, so at most some thousand in all.
    shares = F.broadcast(spark.createDataFrame(shares, "_size int, _from long, _to long, _each long, _first long"))
    parts = F.broadcast(spark.createDataFrame([(s, n // RANKED + 1) for s, n in counts.items()], "_size int, _parts long"))
    dealt = sized.join(parts, "_size").withColumn("_part", F.pmod(spread, F.col("_parts")))
    filled = dealt.groupBy("_size", "_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("_size").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    filled = filled.select("_size", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    order = ["doc_id", "start", *[c for c in ("ids_crc32", "doc_tokens") if c in pieces.columns]]
    within = F.row_number().over(Window.partitionBy("_size", "_part").orderBy(*order)) - 1
    ranked = dealt.withColumn("_within", within).join(filled, ["_size", "_part"]).withColumn("_rank", F.col("_before") + F.col("_within"))
    placed = ranked.join(shares.withColumnRenamed("_size", "_for"),
                         (F.col("_size") == F.col("_for")) & (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to")))
    placed = placed.withColumn("sequence_id", F.col("_first") + F.floor((F.col("_rank") - F.col("_from")) / F.col("_each")))
    earlier = Window.partitionBy("sequence_id").orderBy(F.desc("_size"), "_rank").rowsBetween(Window.unboundedPreceding, -1)
    return placed.select(*pieces.columns, "sequence_id", F.coalesce(F.sum("length").over(earlier), F.lit(0)).alias("offset"))


def token_sequences(placed: DataFrame, padding: int = 0) -> DataFrame:
    """(sequence_id, ids): the ids of placed pieces in order, padded to SEQUENCE except at a power of two."""
    joined = placed.groupBy("sequence_id").agg(F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("pieces"))
    ids = F.flatten(F.transform("pieces", lambda p: p["ids"]))
    short = F.when(F.bit_count(F.size(ids)) == 1, 0).otherwise(SEQUENCE - F.size(ids))
    return joined.select("sequence_id", F.concat(ids, F.array_repeat(F.lit(padding), short.cast("int"))).alias("ids"))


def pack_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Place of every piece of every document: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset.

    Repeated rows and rows without doc_id are packed like any other; an empty
    table gives no pieces, further columns are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    return place_pieces(token_pieces(docs, tokenizer, with_ids=False).drop("ids").checkpoint())


def packed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
