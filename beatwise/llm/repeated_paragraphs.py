"""Remove paragraphs and passages that a corpus repeats.

Equal paragraphs are grouped by their words. One of each is banded by MinHash.
Paragraphs that collide in a band and have similar signatures make up a
cluster, in which they are compared on their exact shingles, and connected
components over the confirmed links say which paragraphs are one and the same.
The first of each stays where it is; all later ones are cut out.

Passages may also repeat inside the paragraphs that stay. Every run of
LEAST_WORDS words is named by its smallest shingle, as equal runs have the same
one. Runs around one shingle make up a phrase: equal phrases repeat as a whole,
and only phrases that share their shingle but differ further out are compared
run by run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from beatwise.llm.groups import jaccard_links, links_within
from beatwise.llm.repeated_passages import parse
from beatwise.llm.text_arrays import (
    BASE, grouped_min_hashes, lower_ascii, mix, packed_texts, permutations, prefix_hash, row_shingle_sets, shingles, small_batches,
    span_hash, text_slices, unpacked, words,
)
from beatwise.operators.components import connected_components
from beatwise.session import checkpoint_dir
from beatwise.sources.tables import stored

#: Shorter paragraphs and passages, such as headings and licence lines, may repeat.
LEAST_WORDS = 25
#: Words of the shingle that names a run.
NAMING = 5
PERCENT = 80
#: Two paragraphs at 80% similarity meet in one of 8 bands of 2 with a probability of 0.9997.
BANDS, ROWS = 8, 2
#: Coordinates of the signatures that two paragraphs at 80% share, with a probability of 0.9997.
MATCHES = 7
PARAGRAPHS = "doc_id long, line int, n_lines int, key binary, signature array<int>"
PHRASES = "doc_id long, line int, trigger long, phrase long, at int, runs int"


def _paragraphs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Word hashes of several texts, the first word of each paragraph, and its text, first line and number of lines.

    A line of LEAST_WORDS words or more is a paragraph; shorter neighbouring lines make up one together.
    """
    # Lines take the part of rows: each begins after a line break or where a text begins.
    starts = np.union1d(offsets[:-1], np.flatnonzero(data == 10) + 1)
    starts = starts[starts < len(data)]
    owner = np.searchsorted(offsets, starts, side="right") - 1
    line = np.arange(len(starts)) - np.searchsorted(starts, offsets[owner])
    lowered = lower_ascii(data)
    begin, end, rows = words(lowered, np.append(starts, len(data)))
    short = np.diff(rows) < LEAST_WORDS
    opens = np.ones(len(starts), bool)
    opens[1:] = ~(short[1:] & short[:-1] & (owner[1:] == owner[:-1]))
    first = np.flatnonzero(opens)
    return (span_hash(prefix_hash(lowered), begin, end), np.append(rows[first], rows[-1]),
            owner[first], line[first], np.diff(np.append(first, len(starts))))


def _paragraph_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    multipliers = permutations(BANDS * ROWS)
    for batch in batches:
        doc_ids = batch.column("doc_id").to_numpy()
        for first_row, data, offsets in text_slices(batch.column("text")):
            if not len(data):
                continue
            word_hash, rows, owner, line, n_lines = _paragraphs(data, offsets)
            hashes, first = shingles(word_hash, rows)
            long = np.flatnonzero(np.diff(rows) >= LEAST_WORDS)
            if not len(long):
                continue
            # Only the shingles of long enough paragraphs count; each of those has some.
            inside = np.repeat(np.diff(rows) >= LEAST_WORDS, np.diff(first))
            counts = np.diff(first)[long]
            signatures = grouped_min_hashes(hashes[inside], np.cumsum(counts) - counts, multipliers)
            # 128 bits name a sequence of words.
            order = np.arange(len(word_hash), dtype=np.uint64) - np.repeat(rows[:-1], np.diff(rows)).astype(np.uint64)
            sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(word_hash + order * np.uint64(m)))]) for m in (BASE, 0xD6E8FEB86659FD93)]
            keys = np.stack([s[rows[long + 1]] - s[rows[long]] for s in sums], axis=1)
            n = len(long)
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_ids[first_row + owner[long]]), pa.array(line[long].astype(np.int32)), pa.array(n_lines[long].astype(np.int32)),
                 pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(np.arange(0, 16 * n + 1, 16, dtype=np.int32)), pa.py_buffer(keys.tobytes())]),
                 pa.ListArray.from_arrays(np.arange(0, BANDS * ROWS * n + 1, BANDS * ROWS, dtype=np.int32), pa.array(signatures.ravel().view(np.int32)))],
                ["doc_id", "line", "n_lines", "key", "signature"])


def _similar_signatures(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    signatures = table["signature"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    agree = np.zeros((len(table), len(table)), np.uint8)
    for coordinate in signatures.T:
        agree += coordinate[:, None] == coordinate[None, :]
    return np.nonzero(np.triu(agree >= MATCHES, 1))


def _paragraph_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingle sets of the wanted paragraphs of each text."""
    for batch in small_batches(batches):
        ids, lines = [], []
        for text, wanted in zip(batch.column("text"), batch.column("lines")):
            rows = unpacked(text.as_py()).split(b"\n")
            for w in wanted.as_py():
                ids.append(w["id"])
                lines.append(b"\n".join(rows[w["line"]:w["line"] + w["n_lines"]]))
        sets = [s.view(np.int64) for s in row_shingle_sets(pa.array(lines, pa.binary()))]
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(sets, pa.list_(pa.int64()))], ["id", "shingles"])


def _phrase_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Phrases of each text: first word, counted from the start of the text, and number of runs."""
    for batch in batches:
        doc_ids = batch.column("doc_id").to_numpy()
        for first_row, data, offsets in text_slices(batch.column("text")):
            if not len(data):
                continue
            word_hash, rows, owner, line, _ = _paragraphs(data, offsets)
            first, runs, triggers, phrases = parse(word_hash, rows, LEAST_WORDS, NAMING)
            paragraph = np.searchsorted(rows, first, side="right") - 1
            opening = rows[np.searchsorted(owner, owner[paragraph])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_ids[first_row + owner[paragraph]]), pa.array(line[paragraph].astype(np.int32)), pa.array(triggers.view(np.int64)),
                 pa.array(phrases.view(np.int64)), pa.array((first - opening).astype(np.int32)), pa.array(runs.astype(np.int32))],
                ["doc_id", "line", "trigger", "phrase", "at", "runs"])


def _run_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each run of the wanted phrases with its hash."""
    for batch in small_batches(batches):
        found = [[np.zeros(0, t)] for t in (np.int64, np.int32, np.int32, np.int64)]
        for doc_id, text, wanted in zip(batch.column("doc_id").to_pylist(), batch.column("text"), batch.column("phrases")):
            data = lower_ascii(np.frombuffer(unpacked(text.as_py()), np.uint8))
            begin, end, _ = words(data, np.array([0, len(data)]))
            sums = prefix_hash(span_hash(prefix_hash(data), begin, end))
            line, first, runs = (wanted.values.field(c).to_numpy() for c in ("line", "at", "runs"))
            at = np.repeat(first - np.cumsum(runs) + runs, runs) + np.arange(runs.sum())
            # Another text with the same doc_id may be shorter.
            line, at = (x[at + LEAST_WORDS <= len(begin)] for x in (np.repeat(line, runs), at))
            hashes = span_hash(sums, at, at + LEAST_WORDS).view(np.int64)
            for column, values in zip(found, (np.full(len(at), doc_id), line, at.astype(np.int32), hashes)):
                column.append(values)
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in found], ["doc_id", "line", "at", "run"])


def _without_words(data: bytes, passages: list[dict], gone: set[int]) -> bytes:
    """The lines of a text that are not `gone`, without the words of the passages. Lines left blank go too."""
    array = np.frombuffer(data, np.uint8)
    begin, _, _ = words(array, np.array([0, len(array)]))
    begin = np.append(begin, len(array))
    cut = np.zeros(len(array), bool)
    for p in passages:
        cut[begin[min(p["from"], len(begin) - 1)]:begin[min(p["to"], len(begin) - 1)]] = True
    rest, at = [], 0
    for i, line in enumerate(data.split(b"\n")):
        mask = cut[at:at + len(line)]
        if i not in gone:
            left = array[at:at + len(line)][~mask].tobytes().rstrip() if mask.any() else line
            if left or not mask.any():
                rest.append(left)
        at += len(line) + 1
    return b"\n".join(rest)


def _without_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        texts = []
        for text, removed, passages in zip(batch.column("text"), batch.column("removed_lines"), batch.column("_passages")):
            rest = unpacked(text.as_py()) if text.is_valid else None
            if rest and removed.is_valid:
                gone = set(removed.as_py())
                if len(passages):
                    rest = _without_words(rest, passages.as_py(), gone)
                else:
                    rest = b"\n".join(x for i, x in enumerate(rest.split(b"\n")) if i not in gone)
            texts.append(rest)
        batch = batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, pa.binary()).cast(pa.string()))
        yield batch.drop_columns(["_passages"])


def _first_places(found: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """(key, first): where the first paragraph of its kind stands, for each key that stands for more than one paragraph."""
    distinct = found.groupBy("key").agg(
        F.min(F.struct("doc_id", "line", "n_lines")).alias("place"), F.first("signature").alias("signature"), F.count(F.lit(1)).alias("times"))
    distinct = distinct.withColumn("id", F.xxhash64("key"))
    bands = F.array(*[F.xxhash64(F.lit(i), *[F.col("signature")[i + j * BANDS] for j in range(ROWS)]) for i in range(BANDS)])
    banded = distinct.select("id", F.explode(bands).alias("band"))
    shared = banded.groupBy("band").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("band")
    meeting = banded.join(shared, "band").join(distinct.select("id", "signature"), "id")
    clusters = connected_components(links_within(meeting, "band", "id", _similar_signatures))
    clustered = stored(distinct.join(clusters, "id").select("id", "key", "place", "component"), "clustered-paragraphs")

    wanted = stored(clustered.groupBy(F.col("place.doc_id").alias("doc_id")).agg(
        F.collect_list(F.struct("place.line", "place.n_lines", "id")).alias("lines")), "wanted-paragraphs")
    texts = docs.select("doc_id", "text").mapInArrow(packed_texts, "doc_id long, text binary").join(wanted, "doc_id")
    # Rows that share a doc_id may name a paragraph twice; either will do.
    sets = texts.mapInArrow(_paragraph_sets, "id long, shingles array<long>").dropDuplicates(["id"])

    def similar(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        column = table["shingles"].combine_chunks()
        at = column.offsets.to_numpy()
        values = column.values.to_numpy()
        return jaccard_links([values[a:b] for a, b in zip(at[:-1], at[1:])], percent)

    near = connected_components(links_within(clustered.select("id", "component").join(sets, "id"), "component", "id", similar))
    kinds = clustered.select("id", "key", "place").join(near, "id")
    firsts = kinds.groupBy("component").agg(F.min("place").alias("first"))
    near_places = kinds.join(firsts, "component").select("key", "first")
    exact_places = distinct.filter("times > 1").select("key", F.col("place").alias("first"))
    return exact_places.unionAll(near_places).groupBy("key").agg(F.min("first").alias("first"))


def repeated_paragraphs(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """(doc_id, line, n_lines): the first line, from 0, and the number of lines of paragraphs that repeat an earlier one.

    Earlier means a smaller doc_id, or a smaller line number in the same document.
    """
    found = stored(docs.select("doc_id", "text").mapInArrow(_paragraph_rows, PARAGRAPHS), "paragraphs")
    later = found.select("doc_id", "line", "n_lines", "key").join(_first_places(found, docs, percent), "key")
    return later.filter(F.struct("doc_id", "line") != F.struct("first.doc_id", "first.line")).select("doc_id", "line", "n_lines").distinct()


def repeated_runs(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """(doc_id, from, to): words, counted from 0, of runs of LEAST_WORDS or more that an earlier paragraph has.

    Paragraphs that are `gone` (doc_id, line) take no part, so what only they have in common with others stays there.
    Most triggers stand in one place only; their phrases are dropped before any other work.
    """
    place = F.struct("doc_id", "line")
    phrases = docs.select("doc_id", "text").mapInArrow(_phrase_rows, PHRASES).join(gone.select("doc_id", "line"), ["doc_id", "line"], "left_anti")
    phrases = stored(phrases, "phrases")
    repeated = stored(phrases.groupBy("trigger").agg(F.count(F.lit(1)).alias("seen")).filter("seen > 1").select("trigger"), "repeated-triggers")
    phrases = phrases.join(repeated, "trigger", "left_semi")
    dictionary = phrases.groupBy("trigger", "phrase").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("times"))
    variants = dictionary.groupBy("trigger").agg(F.count(F.lit(1)).alias("variants"))
    shared = dictionary.join(variants, "trigger")
    met = phrases.join(shared, ["trigger", "phrase"]).select("doc_id", "line", "at", "runs", "variants", (place != F.col("first")).alias("later"))
    met = stored(met, "repeated-phrases")
    whole = met.filter("later").select("doc_id", F.col("at").alias("from"), (F.col("at") + F.col("runs") + (LEAST_WORDS - 1)).alias("to"))

    differing = met.filter("not later and variants > 1").groupBy("doc_id").agg(F.collect_set(F.struct("line", "at", "runs")).alias("phrases"))
    texts = docs.select("doc_id", "text").mapInArrow(packed_texts, "doc_id long, text binary")
    runs = stored(texts.join(differing, "doc_id").mapInArrow(_run_rows, "doc_id long, line int, at int, run long"), "runs")
    firsts = runs.groupBy("run").agg(F.min(place).alias("first"), F.max(place).alias("last")).filter("first != last").select("run", "first")
    single = runs.join(firsts, "run").filter(place != F.col("first"))
    return whole.unionAll(single.select("doc_id", F.col("at").alias("from"), (F.col("at") + LEAST_WORDS).alias("to")))


def cut_repeated_paragraphs(docs: DataFrame, percent: int = PERCENT, lines_column: str | None = "removed_lines") -> DataFrame:
    """`docs` with repeated paragraphs and passages cut out of `text`, and a column with the line numbers of the paragraphs.

    A paragraph is a line of at least LEAST_WORDS words, or shorter neighbouring
    lines that have as many together. Two are the same where their sets of
    5-word shingles, with A-Z lower-cased, have a Jaccard similarity of
    `percent` or more, directly or over others; the one with the smallest doc_id
    and line number stays.

    From the paragraphs that stay, every run of at least LEAST_WORDS words goes
    that also stands in an earlier one of them, word for word with A-Z
    lower-cased; so one copy of each is left. A run that only repeats within its
    own paragraph stays. All else is left as it is.

    Null and empty texts stay so. Rows without doc_id take no part; rows that
    share a doc_id count as one place. An empty table gives an empty result.
    A column `n_chars` is brought up to date, and all other columns are kept,
    whatever their names. `lines_column` None leaves the line numbers out.
    """
    checkpoint_dir(docs.sparkSession)
    named = docs.filter("doc_id is not null").select("doc_id", "text")
    gone = stored(repeated_paragraphs(named, percent), "repeated-paragraphs")
    lines = gone.select("doc_id", F.explode(F.sequence("line", F.col("line") + F.col("n_lines") - 1)).alias("line"),
                        F.lit(None).cast("struct<from: int, to: int>").alias("run"))
    runs = repeated_runs(named, gone).select("doc_id", F.lit(None).cast("int").alias("line"), F.struct("from", "to").alias("run"))
    repeated = lines.unionAll(runs).groupBy(F.col("doc_id").alias("_id")).agg(
        F.collect_set("line").alias("removed_lines"), F.collect_list("run").alias("_passages"))
    # The other columns travel in one, so that their names can't clash with those used here.
    rows = docs.select("doc_id", "text", F.struct(F.lit(0).alias(""), *[F.col(c) for c in docs.columns if c not in ("doc_id", "text")]).alias("_others"))
    packed, cut = (T.StructType([rows.schema["doc_id"], T.StructField("text", kind), rows.schema["_others"], *more]) for kind, more in (
        (T.BinaryType(), []), (T.StringType(), [T.StructField("_lines", T.ArrayType(T.IntegerType()))])))
    joined = rows.mapInArrow(packed_texts, packed).join(repeated, F.col("doc_id") == F.col("_id"), "left").drop("_id")
    left = joined.mapInArrow(_without_repeats, cut)
    renewed = {"doc_id": F.col("doc_id"), "text": F.col("text"), "n_chars": F.length("text").cast("long").alias("n_chars")}
    columns = [renewed.get(c, F.col("_others").getField(c).alias(c)) for c in docs.columns]
    return left.select(*columns, *([F.col("_lines").alias(lines_column)] if lines_column else []))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the paragraphs and passages that an earlier one has: doc_id, n_removed, removed_lines, text."""
    cut = cut_repeated_paragraphs(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    lines = F.coalesce(F.array_sort("removed_lines"), F.array().cast("array<int>"))
    return cut.select("doc_id", F.size(lines).cast("long").alias("n_removed"), lines.alias("removed_lines"), "text")
