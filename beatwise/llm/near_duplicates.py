"""Near-duplicate documents by an inverted join over MinHash signature coordinates.

Documents are posted under (coordinate, value) pairs of their signatures. A
pair worth confirming agrees in a least number of the COORDINATES coordinates, so

* a document that shares fewer coordinates than that with the whole corpus has
  no partner and is dropped before any comparison (counted by one aggregation);
* the others need to meet under a short prefix of the coordinates only: two
  documents at the similarity looked for differ in all of it with a
  probability below one in a million;
* within a posting, documents already connected are skipped: only a spanning
  forest of the candidate links goes on, never all pairs.

Candidate clusters then get their full shingle sets, and every link that counts
is confirmed on those. Postings and clusters of any size are dealt out in
blocks, so a group of copies never has to fit one task.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from beatwise.llm.groups import jaccard_links, links_within
from beatwise.llm.text_arrays import min_hashes, packed_texts, permutations, row_shingle_sets, unpacked
from beatwise.operators.components import connected_components
from beatwise.session import checkpoint_dir

COORDINATES = 64
#: Pairs that agree in fewer coordinates than usual by so many standard deviations are not confirmed.
DEVIATIONS = 5.04
#: Probability at which two documents at the similarity looked for may miss each other in the prefix.
MISSED = 4e-8
PERCENT = 85
#: Bits that mark which documents have a candidate. They are sent to every executor, 4 MB at most.
MARKS = 1 << 25


def least_matches(percent: int) -> int:
    """Coordinates in which two documents of this similarity agree at least."""
    share = percent / 100
    return max(1, math.floor(COORDINATES * share - DEVIATIONS * math.sqrt(COORDINATES * share * (1 - share))))


def prefix_length(percent: int) -> int:
    """Coordinates under which two documents of this similarity meet."""
    return min(COORDINATES, math.ceil(math.log(MISSED) / math.log(max(1 - percent / 100, MISSED))))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    multipliers = permutations(COORDINATES)
    for batch in batches:
        counts, keys, signatures = [], [], []
        for values in row_shingle_sets(batch.column("text")):
            counts.append(len(values))
            keys.append(hashlib.blake2b(values.tobytes(), digest_size=16).digest() if len(values) else None)
            signatures.append(min_hashes(values, multipliers).view(np.int32) if len(values) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(keys, pa.binary()),
             pa.array(signatures, pa.list_(pa.int32()))], ["doc_id", "n_shingles", "set_key", "signature"])


def _similar_signatures(table: pa.Table, matches: int) -> tuple[np.ndarray, np.ndarray]:
    column = table["signature"].combine_chunks()
    signatures = column.flatten().to_numpy().reshape(len(column), COORDINATES)
    if len(column) == 2:
        hit = (signatures[0] == signatures[1]).sum() >= matches
        return (np.array([0]), np.array([1])) if hit else (np.zeros(0, int), np.zeros(0, int))
    agree = np.zeros((len(column), len(column)), np.uint8)
    for i in range(COORDINATES):
        agree += signatures[:, i][:, None] == signatures[:, i][None, :]
    return np.nonzero(np.triu(agree >= matches, 1))


def candidate_clusters(sets: DataFrame, percent: int) -> DataFrame:
    """(id, component) of the sets (id, signature) that may have a partner."""
    matches = least_matches(percent)
    posted = sets.select("id", F.posexplode("signature").alias("coordinate", "value"))
    shared = posted.groupBy("coordinate", "value").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    partnered = (
        posted.join(shared, ["coordinate", "value"])
        .groupBy("id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= matches).select("id")
    )
    prefix = (
        sets.join(partnered, "id")
        .select("id", "signature", F.posexplode(F.slice("signature", 1, prefix_length(percent))).alias("coordinate", "value"))
        .select("id", "signature", (F.col("coordinate") * F.lit(1 << 32) + F.col("value")).alias("posting"))
    )
    return connected_components(links_within(prefix, "posting", "id", partial(_similar_signatures, matches=matches)))


def marked(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows whose `id` is among `ids`, and a few others: enough to leave most texts where they are before a join."""
    spot = F.pmod(F.xxhash64("id"), F.lit(MARKS)) + 1
    marks = ids.select(spot.alias("spot")).groupBy(F.bitmap_bucket_number("spot").alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("spot")).alias("_marks"))
    position = F.bitmap_bit_position(spot)
    byte = F.conv(F.hex(F.substring("_marks", F.floor(position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (
        rows.join(F.broadcast(marks), F.bitmap_bucket_number(spot) == F.col("_bucket"))
        .filter(F.getbit(byte, (position % 8).cast("int")) == 1).select(*rows.columns)
    )


def near_duplicate_classes(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Per row of `docs`: doc_id, n_shingles, component_id, kept.

    Words are runs of characters other than space and tab to carriage return,
    with A-Z lower-cased. A document's set holds its distinct 5-word shingles;
    with one to four words, the whole sequence as one. Documents are linked
    where 100 * intersection >= percent * union of the full sets, and
    component_id is the smallest doc_id reachable over links.

    An empty or null text has an empty set and no links. Copies and repeated
    rows share a class. A row without doc_id has no name to be linked by: its
    component_id is null and it is kept. An empty table gives an empty result,
    and further columns are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    rows = docs.select("doc_id", "text").mapInArrow(
        _signatures, "doc_id long, n_shingles long, set_key binary, signature array<int>").checkpoint()
    sets = (
        rows.filter("doc_id is not null and set_key is not null")
        .groupBy("set_key").agg(F.min("doc_id").alias("id"), F.min_by("signature", "doc_id").alias("signature"))
        .groupBy("id").agg(F.min("set_key").alias("set_key"), F.min("signature").alias("signature"))
    )
    clusters = candidate_clusters(sets.select("id", "signature"), percent).checkpoint()

    def similar(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        texts = pa.array([unpacked(text) for text in table["text"].to_pylist()], pa.binary())
        return jaccard_links(list(row_shingle_sets(texts)), percent)

    texts = marked(docs.select(F.col("doc_id").alias("id"), "text"), clusters).mapInArrow(packed_texts, "id long, text binary")
    links = links_within(clusters, "component", "id", similar, details=texts)
    smallest = connected_components(links)
    # Documents with equal sets share their smallest doc_id; from there the links lead on.
    own = rows.filter("doc_id is not null and set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("id"))
    classes = own.join(smallest, "id", "left").select("set_key", F.coalesce("component", "id").alias("reached"))
    return (
        rows.select("doc_id", "n_shingles", "set_key").join(classes, "set_key", "left")
        .select("doc_id", "n_shingles",
                F.when(F.col("doc_id").isNotNull(), F.coalesce("reached", "doc_id")).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def drop_near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The documents with one of each near-duplicate class, all columns kept.

    Of several rows with the same doc_id one stays; rows without doc_id all stay.
    """
    classes = near_duplicate_classes(docs, percent).filter("kept and doc_id is not null")
    kept = classes.groupBy(F.col("doc_id").alias("_kept")).agg(F.count(F.lit(1)).alias("_rows"))
    # A row travels as one column, so that names of its own can't clash with those used here.
    rows = docs.select(F.col("doc_id").alias("_id"), F.struct("*").alias("_row"))
    matched = rows.join(kept, F.col("_id") == F.col("_kept"))
    first = Window.partitionBy("_kept").orderBy(F.xxhash64("_row"))
    repeated = matched.filter("_rows > 1").withColumn("_nth", F.row_number().over(first)).filter("_nth = 1")
    return (
        matched.filter("_rows = 1").select("_row").unionAll(repeated.select("_row"))
        .unionAll(rows.filter("_id is null").select("_row")).select("_row.*")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class of every document: which one of each class to keep."""
    return near_duplicate_classes(spark.read.parquet(f"{data_dir}/documents.parquet"))
