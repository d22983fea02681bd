"""Remove long passages that stand more than once in a corpus, to the byte.

The texts are cut by prefix-free parsing. A rolling hash marks triggers; here
the trigger of a LENGTH-byte string is its place with the smallest hash, so
equal strings have theirs at the same place and every string has one. All
strings with the same trigger overlap and make up one phrase of the parse. The
dictionary holds each distinct phrase once, with the number of its occurrences:

* a phrase that occurs twice repeats every string in it, and is settled;
* a trigger that occurs once settles that no string around it repeats;
* what is left are phrases that share their trigger but differ further out, as
  at the ends of a repeated passage. Only there are single strings compared: the
  suffixes of those dictionary phrases are put in order, which brings equal ones
  together.

The suffix order is that of 64-bit hashes of the first LENGTH bytes, not the
alphabet: only equality at that length matters. Phrases of a common trigger are
not gathered at all: each of their strings is sent on once, as its hash, and
equal hashes are counted, so any number of phrases is spread over many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from beatwise.llm.groups import whole_groups
from beatwise.llm.text_arrays import packed_texts, prefix_hash, span_hash, text_slices, unpacked
from beatwise.session import checkpoint_dir

LENGTH = 400
#: Bytes that a trigger's hash covers. Longer ones leave fewer phrases to compare, but make more phrases.
TRIGGER = 64
#: Phrases around one trigger that are compared in one task, at most.
COMPARED = 5000
NO_ID = -(1 << 63)
PARSE = "phrases array<struct<trigger: bigint, phrase: bigint, place: bigint>>"


def _least_places(values: np.ndarray, width: int) -> np.ndarray:
    """For each window of `width` values, where its smallest one stands (the first of equal ones)."""
    n = len(values) - width + 1
    # The low bits of a hash give way to the place, so that one minimum finds both.
    bits = np.uint64(max(int(len(values)).bit_length(), 1))
    marked = (values >> bits << bits) | np.arange(len(values), dtype=np.uint64)
    step = 1
    while 2 * step <= width:
        marked = np.minimum(marked[:-step], marked[step:])
        step *= 2
    marked = np.minimum(marked[:n], marked[width - step:width - step + n])
    return (marked & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)


def parse(data: np.ndarray, offsets: np.ndarray, length: int, trigger: int) -> tuple[np.ndarray, ...]:
    """Phrases of several texts: first string, number of strings, hash of the trigger, hash of the whole phrase."""
    if len(data) < length:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.uint64, np.uint64))
    sums = prefix_hash(data)
    at = np.arange(len(data) - trigger + 1)
    hashes = span_hash(sums, at, at + trigger)
    places = _least_places(hashes, length - trigger + 1)
    inside = np.arange(len(places)) + length <= np.repeat(offsets[1:], np.diff(offsets))[:len(places)]
    changes = places[1:] != places[:-1]
    first = np.flatnonzero(inside & np.concatenate([[True], changes | ~inside[:-1]]))
    last = np.flatnonzero(inside & np.concatenate([changes | ~inside[1:], [True]]))
    return first, last - first + 1, hashes[places[first]], span_hash(sums, first, last + length)


def _parse_texts(length: int, trigger: int):
    kind = pa.struct([("trigger", pa.int64()), ("phrase", pa.int64()), ("place", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column("text")):
                first, count, triggers, phrases = parse(data, offsets, length, trigger)
                owner = np.searchsorted(offsets, first, side="right") - 1
                place = (first - offsets[owner]) * 2 * length + count
                values = pa.StructArray.from_arrays([pa.array(triggers.view(np.int64)), pa.array(phrases.view(np.int64)), pa.array(place)], fields=list(kind))
                rows = np.searchsorted(owner, np.arange(len(offsets))).astype(np.int32)
                part = batch.slice(row, len(offsets) - 1)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("tie"), pa.ListArray.from_arrays(pa.array(rows), values)], ["id", "tie", "phrases"])

    return run


def _repeated_suffixes(length: int):
    """Spans of phrases in which strings equal those of other phrases of the same trigger."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["trigger"]):
            hashes, owners, at = [], [], []
            for first_row, data, offsets in text_slices(table["text"]):
                sums = prefix_hash(data)
                count = np.diff(offsets) - length + 1
                owner = np.repeat(np.arange(len(count)), count)
                inner = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                start = offsets[owner] + inner
                hashes.append(span_hash(sums, start, start + length))
                owners.append(owner + first_row)
                at.append(inner)
            values, owner, inner = np.concatenate(hashes), np.concatenate(owners), np.concatenate(at)
            order = np.argsort(values, kind="stable")
            same = values[order][1:] == values[order][:-1]
            repeated = np.zeros(len(values), bool)
            repeated[order[1:][same]] = True
            repeated[order[:-1][same]] = True
            owner, inner = owner[repeated], inner[repeated]
            new = np.ones(len(owner), bool)
            new[1:] = (owner[1:] != owner[:-1]) | (inner[1:] != inner[:-1] + 1)
            first = np.flatnonzero(new)
            last = np.append(first[1:], len(owner)) - 1
            if len(first):
                begin = table["at"].to_numpy()[owner[first]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(table["row"].to_numpy()[owner[first]]), pa.array(begin + inner[first]), pa.array(begin + inner[last] + length)],
                    ["row", "from", "to"])

    return run


def _wanted_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the phrases that are still to be compared out of their texts."""
    for batch in batches:
        rows = []
        for text, wanted in zip(batch.column("text"), batch.column("wanted")):
            data = unpacked(text.as_py())
            for w in wanted.as_py():
                piece = data[w["at"]:w["at"] + w["size"]]
                rows.append((w["row"], w["trigger"], w["at"], piece))
        columns = list(zip(*rows)) if rows else [()] * 4
        yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.binary())],
                                         ["row", "trigger", "at", "text"])


def _hashed_strings(length: int):
    """Each string of the phrases of common triggers once, as its hash."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pieces in _wanted_pieces(batches):
            for first_row, data, offsets in text_slices(pieces.column("text")):
                sums = prefix_hash(data)
                count = np.diff(offsets) - length + 1
                owner = np.repeat(np.arange(len(count)), count)
                inner = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                start = offsets[owner] + inner
                yield pa.RecordBatch.from_arrays(
                    [pa.array(pieces.column("row").to_numpy()[owner + first_row]), pa.array(pieces.column("at").to_numpy()[owner + first_row] + inner),
                     pa.array(span_hash(sums, start, start + length).view(np.int64))], ["row", "from", "string"])

    return run


def _merged(spans: np.ndarray) -> np.ndarray:
    """Overlapping and touching spans joined, in order."""
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    new = np.concatenate([[True], spans[1:, 0] > reach[:-1]])
    first = np.flatnonzero(new)
    return np.stack([spans[first, 0], reach[np.append(first[1:], len(spans)) - 1]], axis=1)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, removed, spans, rest = [], [], [], []
        for text, found in zip(batch.column("text"), batch.column("spans")):
            data = unpacked(text.as_py())
            merged = np.zeros((0, 2), np.int64)
            if len(found):
                merged = _merged(np.stack([v.to_numpy() for v in found.values.flatten()], axis=1))
            kept, at = [], 0
            for a, b in merged.tolist():
                kept.append(data[at:a])
                at = b
            kept.append(data[at:])
            rest.append(b"".join(kept))
            sizes.append(len(data))
            removed.append(len(data) - len(rest[-1]))
            spans.append(merged.tolist())
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, pa.list_(pa.list_(pa.int64()))),
             pa.array(rest, pa.binary())], ["id", "n_bytes", "n_removed", "spans", "rest"])


def cut_repeated_passages(docs: DataFrame, length: int = LENGTH, trigger: int = TRIGGER) -> DataFrame:
    """Per document: doc_id, n_bytes, n_removed, spans, rest.

    A byte of the UTF-8 text goes if any string of `length` bytes that covers
    it also starts anywhere else, in the same document or another one; strings
    never cross documents, and are judged on the input. `spans` lists the
    removed runs as [from, to), `rest` is what remains, as bytes, since a span
    may begin or end inside a character.

    A null text counts as empty, and texts shorter than `length` stay whole.
    Repeated rows and rows without doc_id count as documents of their own. An
    empty table gives an empty result, further columns are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    # Rows with equal ids are told apart by their texts; equal texts have equal spans.
    keyed = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), F.xxhash64("text").alias("tie"), "text")
    texts = keyed.mapInArrow(packed_texts, "id long, tie long, text binary")
    parsed = keyed.mapInArrow(_parse_texts(length, trigger), f"id long, tie long, {PARSE}").checkpoint()
    parsed = parsed.withColumn("row", F.monotonically_increasing_id())
    occurrences = parsed.select("row", F.explode("phrases").alias("p")).select("row", "p.*")
    dictionary = occurrences.groupBy("trigger", "phrase").agg(
        F.count(F.lit(1)).alias("times"), F.first("row").alias("row"), F.first("place").alias("place"))
    triggers = dictionary.groupBy("trigger").agg(
        F.sum("times").alias("seen"), F.min("times").alias("least"), F.count(F.lit(1)).alias("phrases")).filter("seen > 1")
    shared = dictionary.join(triggers, "trigger").checkpoint()

    at, count = F.floor(F.col("place") / (2 * length)), F.col("place") % (2 * length)
    settled = occurrences.join(shared.filter("times > 1").select("phrase", "trigger"), ["trigger", "phrase"])
    settled = settled.select("row", at.alias("from"), (at + count + length - 1).alias("to"))

    differing = shared.filter("least = 1").select(
        "row", "trigger", at.alias("at"), (count + length - 1).alias("size"), (F.col("phrases") > COMPARED).alias("common"))
    fields = ("trigger", "at", "size")

    def with_texts(phrases: DataFrame) -> DataFrame:
        wanted = phrases.groupBy("row").agg(F.collect_list(F.struct(*fields)).alias("wanted"))
        wanted = wanted.join(parsed.select("row", "id", "tie"), "row").groupBy("id", "tie").agg(
            F.flatten(F.collect_list(F.transform("wanted", lambda w: F.struct(F.col("row").alias("row"), *[w[c].alias(c) for c in fields])))).alias("wanted"))
        return texts.join(wanted, ["id", "tie"])

    pieces = with_texts(differing.filter("not common")).mapInArrow(_wanted_pieces, "row long, trigger long, at long, text binary")
    compared = pieces.repartition("trigger").sortWithinPartitions("trigger").mapInArrow(
        _repeated_suffixes(length), "row long, from long, to long")
    strings = with_texts(differing.filter("common")).mapInArrow(_hashed_strings(length), "row long, from long, string long")
    repeated = strings.groupBy("string").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("string")
    common = strings.join(repeated, "string").select("row", "from", (F.col("from") + length).alias("to"))

    spans = settled.unionAll(compared).unionAll(common).groupBy("row").agg(F.collect_list(F.struct("from", "to")).alias("spans"))
    # Every document has an entry here, so this join can share the shuffled texts of those above.
    spans = parsed.select("row", "id", "tie").join(spans, "row", "left").groupBy("id", "tie").agg(F.flatten(F.collect_list("spans")).alias("spans"))
    cut = texts.join(spans, ["id", "tie"]).select("id", "text", "spans").mapInArrow(
        _cut, "id long, n_bytes long, n_removed long, spans array<array<bigint>>, rest binary")
    return cut.select(F.nullif("id", F.lit(NO_ID)).alias("doc_id"), "n_bytes", "n_removed", "spans", "rest")


def passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 400 bytes that the corpus repeats."""
    cut = cut_repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return cut.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), F.sha2("rest", 256).alias("kept_sha256"))
