"""Positional fingerprints of documents from closed syncmers.

A closed syncmer is a k-mer whose smallest inner s-mer stands at one of its two
ends. Whether a k-mer is one depends on its own bytes alone, so an edit moves
or removes only the anchors that it touches, and all others can still be
matched one by one. A fingerprint keeps the anchors with the smallest hashes,
each with its place in the text.
"""

from __future__ import annotations

import bisect
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from beatwise.llm.text_arrays import SLICE_BYTES, mix, prefix_hash, span_hash

K, S = 24, 8
#: Anchors kept. The likeness of two half alike texts is off by about 0.06 on average.
ANCHORS = 64
ANCHOR = np.dtype([("hash", ">u4"), ("place", ">u4")])


def closed_syncmers(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the closed syncmers of a text's bytes.

    A text shorter than K is its own anchor. A slightly longer one may have no
    closed syncmer; then its k-mer with the smallest hash is the anchor.
    """
    if len(data) < K:
        whole = np.array([len(data)])
        return np.zeros(min(len(data), 1), int), span_hash(prefix_hash(data), whole * 0, whole)[:len(data)]
    places, hashes = [], []
    for low in range(0, len(data) - K + 1, SLICE_BYTES):
        part = data[low:low + SLICE_BYTES + K - 1]
        sums = prefix_hash(part)
        at = np.arange(len(part) - S + 1)
        inner = span_hash(sums, at, at + S)
        n, width = len(part) - K + 1, K - S + 1
        least, step = inner, 1
        while 2 * step <= width:
            least = np.minimum(least[:-step], least[step:])
            step *= 2
        least = np.minimum(least[:n], least[width - step:width - step + n])
        chosen = np.flatnonzero((inner[:n] == least) | (inner[width - 1:width - 1 + n] == least))
        if len(data) == len(part) and not len(chosen):
            chosen = np.argmin(span_hash(sums, at[:n], at[:n] + K), keepdims=True)
        places.append(chosen + low)
        hashes.append(span_hash(sums, chosen, chosen + K))
    return np.concatenate(places), np.concatenate(hashes)


def fingerprint(text: str) -> str:
    """The ANCHORS smallest distinct anchor hashes with the place where each first occurs, as hexadecimal text."""
    places, hashes = closed_syncmers(np.frombuffer(text.encode(), np.uint8))
    short = (mix(hashes) >> np.uint64(32)).astype(np.uint32)
    values, first = np.unique(short, return_index=True)
    anchors = np.empty(min(len(values), ANCHORS), ANCHOR)
    anchors["hash"], anchors["place"] = values[:ANCHORS], places[first[:ANCHORS]]
    return anchors.tobytes().hex()


def _longest_chain(places: np.ndarray) -> list[int]:
    """Indices of the longest rising series among the places."""
    ends: list[int] = []
    tails: list[int] = []
    before = []
    for i, place in enumerate(places.tolist()):
        n = bisect.bisect_left(ends, place)
        before.append(tails[n - 1] if n else -1)
        ends[n:n + 1] = [place]
        tails[n:n + 1] = [i]
    chain, i = [], tails[-1] if tails else -1
    while i >= 0:
        chain.append(i)
        i = before[i]
    return chain


def likeness(a: str, b: str) -> float:
    """Estimated share of their anchors that two texts have in common in the same order, from 0 to 1.

    A text and a copy with a quarter of it replaced score about 0.75. The
    smallest hashes of both texts together are a fair sample of all anchors. Text
    inserted or left out anywhere moves the anchors behind it, not their order.
    Two empty texts are alike, an empty and another one are not.
    """
    if a == b:
        return 1.0
    left, right = (np.frombuffer(bytes.fromhex(x), ANCHOR) for x in (a, b))
    sample = np.union1d(left["hash"], right["hash"])[:ANCHORS]
    both, i, j = np.intersect1d(left["hash"], right["hash"], return_indices=True)
    if not len(both):
        return 0.0
    order = np.argsort(left["place"][i])
    chain = order[_longest_chain(right["place"][j][order])]
    shared = np.isin(both[chain], sample).sum() / len(sample)
    return float(2 * shared / (1 + shared))


#: Documents that one sorted range holds on average, at most; ranges per shuffle partition, at least.
RANGE_ROWS, RANGES = 20_000, 8
NO_ID = -(1 << 63)
RESULT = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double")


def _range_starts(ids: DataFrame) -> np.ndarray:
    """The first id of each of many ranges with about equally many rows."""
    rows = ids.count()
    wanted = max(rows // RANGE_ROWS + 1, RANGES * int(ids.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    steps = [i / wanted for i in range(1, wanted)]
    cuts = np.unique(np.array(ids.approxQuantile("id", steps, 0.2 / wanted) if rows else [], float))
    # Doubles cannot tell all ids apart, so the ids that really open a range are looked up.
    cut_ids = np.clip(cuts, -(2.0 ** 63), 2.0 ** 63 - 1024).astype(np.int64)
    bucket = F.pandas_udf(lambda s: pd.Series(np.searchsorted(cut_ids, s.to_numpy(), side="right")), "long")
    first = ids.groupBy(bucket("id").alias("bucket")).agg(F.min("id").alias("id"))
    return np.sort(np.array([r["id"] for r in first.select("id").collect()], np.int64))


def in_order(docs: DataFrame) -> DataFrame:
    """Deal (id, doc_id, text) out in sorted ranges, each followed by the rows that open the next range.

    Those have `lead` set; the very first document also closes the last range.
    Only the ids that open ranges pass through the driver, one for thousands of rows.
    """
    rows = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    starts = _range_starts(rows.select("id"))

    def places(ids: pd.Series) -> pd.Series:
        own = np.searchsorted(starts, ids.to_numpy(), side="right") - 1
        opens = starts[own] == ids.to_numpy()
        return pd.Series([[o, (o - 1) % len(starts)] if first else [o] for o, first in zip(own.tolist(), opens.tolist())])

    dealt = rows.select("*", F.posexplode(F.pandas_udf(places, "array<long>")("id")).alias("lead", "range"))
    order = ["range", "lead", "id", F.xxhash64("text")]
    return dealt.repartition("range").sortWithinPartitions(*order)


def fingerprint_stability(docs: DataFrame) -> DataFrame:
    """Per document: its fingerprint, that of an edited text, and their likeness.

    The edited text has its last quarter (rounded down) of code points replaced
    by as many from the start of the next document by ascending doc_id; the
    first document follows the last. near_next compares with that next document.

    A null text counts as empty. Rows without doc_id come first; rows with
    equal ids follow each other in the order of their texts' hashes. An empty
    table gives an empty result, further columns are ignored.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, lead_of = None, None
        for batch in batches:
            out = []
            for part, lead, doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("range", "lead", "doc_id", "text"))):
                if lead and lead_of == part:
                    continue  # only the first row of the next range is needed
                mark = fingerprint(text)
                if before is not None:
                    own_id, own, own_mark = before
                    cut = len(own) // 4
                    edited = own[:len(own) - cut] + text[:cut]
                    edited_mark = fingerprint(edited) if cut else own_mark
                    out.append((own_id, len(own), hashlib.sha256(edited.encode()).hexdigest(), own_mark, edited_mark,
                                likeness(own_mark, edited_mark), likeness(own_mark, mark)))
                before, lead_of = (None, part) if lead else ((doc_id, text, mark), None)
            frame = pd.DataFrame(out, columns=[c.split()[0] for c in RESULT.split(", ")])
            yield pa.RecordBatch.from_pandas(frame, schema=SCHEMA, preserve_index=False)

    return in_order(docs).mapInArrow(compare, RESULT)


SCHEMA = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
                    ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64())])


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document, and how well it withstands an edit."""
    return fingerprint_stability(spark.read.parquet(f"{data_dir}/documents.parquet"))
