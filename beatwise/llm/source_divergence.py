"""How differently the sources of a language use its words, by factorising texts into terms.

A document is counted in one task only. So each task can add up, for the terms
of the documents it reads, both the occurrences and the documents they stand in;
what travels between tasks are those sums, never the words of single documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from beatwise.sources.tables import stored

#: Documents of a language in which a term must occur.
LEAST_DOCUMENTS = 30
#: Terms reported for each source, at most.
TOP_TERMS = 50
#: Added to every count, so that no term has probability 0.
SMOOTHING = 5
#: Probabilities are whole numbers of this fraction.
PARTS = 1_000_000_000
#: Bytes of text whose terms are counted together.
SLICE_BYTES = 16 << 20

#: What each byte of a text becomes: letters A to Z and the bytes of characters beyond ASCII make up terms, the rest parts them.
TERM_BYTES = np.array([ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(128)] + list(range(128, 256)), np.uint8)

COUNTS = "lang string, source string, term string, n long, docs long"


def _terms(text: pa.StringArray) -> pa.ListArray:
    """The terms of each text, A to Z in lower case, with empty strings between some of them."""
    offsets = np.frombuffer(text.buffers()[1], np.int32)[text.offset:text.offset + len(text) + 1]
    data = np.frombuffer(text.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return pc.ascii_split_whitespace(pa.StringArray.from_buffers(len(text), pa.py_buffer(offsets - offsets[0]), pa.py_buffer(TERM_BYTES[data])))


def _counted(rows: pa.RecordBatch) -> pa.RecordBatch:
    """How often the terms of some documents occur by language and source (`n`), and in how many of the documents (`docs`)."""
    lang, source = (rows.column(c).dictionary_encode().indices.to_numpy().astype(np.int64) for c in ("lang", "source"))
    _, sample, group = np.unique(lang * len(rows) + source, return_index=True, return_inverse=True)
    terms = _terms(rows.column("text"))
    row = np.repeat(np.arange(len(rows)), pc.list_value_length(terms).to_numpy(zero_copy_only=False))
    words = terms.flatten()
    solid = pc.greater(pc.binary_length(words), 0)
    coded, row = words.filter(solid).dictionary_encode(), row[solid.to_numpy(zero_copy_only=False)]
    # One entry for each term of each document, then those of one term, language and source together.
    entry, n = np.unique(coded.indices.to_numpy().astype(np.int64) * len(rows) + row, return_counts=True)
    term, row = np.divmod(entry, len(rows))
    key = term * len(sample) + group[row]
    order = np.argsort(key, kind="stable")
    key, n = key[order], n[order]
    first = np.flatnonzero(np.diff(key, prepend=-1))
    term, group = np.divmod(key[first], len(sample))
    return pa.RecordBatch.from_arrays(
        [*(rows.column(c).take(pa.array(sample[group])) for c in ("lang", "source")), coded.dictionary.take(pa.array(term)),
         pa.array(np.add.reduceat(n, first) if len(first) else n, pa.int64()), pa.array(np.diff(first, append=len(key)), pa.int64())],
        ["lang", "source", "term", "n", "docs"])


def _slice_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False).astype(np.int64))
        first = 0
        while first < len(batch):
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + SLICE_BYTES - size, side="right")))
            held.append(batch.slice(first, last - first))
            size += int(ends[min(last, len(batch)) - 1] - before)
            first = last
            if size >= SLICE_BYTES or first < len(batch):
                yield _counted(pa.Table.from_batches(held).combine_chunks().to_batches()[0])
                held, size = [], 0
    if held and sum(map(len, held)):
        yield _counted(pa.Table.from_batches(held).combine_chunks().to_batches()[0])


def term_counts(docs: DataFrame, least: int = LEAST_DOCUMENTS) -> DataFrame:
    """(lang, source, term, n): occurrences of every term that stands in at least `least` documents of its language."""
    # All sums of a term meet once, for its sources and for its language. Most terms are rare, so adding up before would save little.
    sums = docs.select("lang", "source", "text").mapInArrow(_slice_counts, COUNTS).repartition("lang", "term")
    by_source = sums.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    # A document has one source, so the documents of a language are the sum of those of its sources.
    in_lang = F.sum("docs").over(Window.partitionBy("lang", "term"))
    return by_source.withColumn("docs", in_lang).filter(F.col("docs") >= least).drop("docs")


def _share(n: str, total: str, terms: str) -> Column:
    """Smoothed probability of a term as a whole number of PARTS, without rounding errors."""
    return F.expr(f"1 + (CAST({n} + {SMOOTHING} AS DECIMAL(20, 0)) * {PARTS}) div ({total} + {SMOOTHING} * {terms})")


def _distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums over terms of the differences between each two sources, as many numbers as the language has pairs."""
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = batch.column("lang")
        for lang in langs.unique():
            shares = batch.column("shares").filter(pc.equal(langs, lang))
            shares = shares.flatten().to_numpy().reshape(len(shares), -1)
            total = sums.setdefault(lang.as_py(), np.zeros((shares.shape[1],) * 2, np.int64))
            for i in range(len(total)):
                total[i] += np.abs(shares - shares[:, i:i + 1]).sum(axis=0)
    for lang, total in sums.items():
        n = len(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * n * n), pa.array(np.repeat(np.arange(n), n)), pa.array(np.tile(np.arange(n), n)), pa.array(total.ravel())],
            ["lang", "one", "other", "value"])


def source_divergence(docs: DataFrame, least: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank): which sources of a language differ most, and by which terms.

    A term is a run of letters or characters beyond ASCII, with A to Z in lower
    case; only those in at least `least` documents of the language count. In
    each source and in the language as a whole, a term has the probability
    (n + 5) / (N + 5 V), as a whole number of billionths, rounded down, plus 1.

    Part `pair` has, for every other source of the language, the sum of the
    differences over all terms, or 0 without terms. Part `term` has the `top`
    terms that the source uses and that are likelier there than in the
    language, with the difference. Rank 1 is the largest value; equal ones
    are ranked by item.

    Null text, language and source count as empty. Every row is a document, so
    repeated rows count repeatedly. Further columns are ignored, and an empty
    table gives an empty result.

    Intermediate tables stay in the session's checkpoint folder.
    """
    docs = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = stored(term_counts(docs, least), "term-counts")
    by_source = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    by_lang = counts.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count_distinct("term").alias("terms"))
    sources = docs.select("lang", "source").distinct().join(by_source, ["lang", "source"], "left").select(
        "lang", "source", F.coalesce("total", F.lit(0)).alias("total"))
    # One row per language, as wide as it has sources.
    languages = sources.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("source", "total"))).alias("sources"))
    languages = stored(languages.join(by_lang, "lang", "left"), "languages")

    in_lang = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.map_from_entries(F.collect_list(F.struct("source", "n"))).alias("uses"))
    shares = F.expr(
        f"transform(sources, s -> 1 + (CAST(coalesce(try_element_at(uses, s.source), 0) + {SMOOTHING} AS DECIMAL(20, 0)) * {PARTS})"
        f" div (s.total + {SMOOTHING} * terms))")
    distances = (
        in_lang.join(languages, "lang").select("lang", shares.alias("shares"))
        .mapInArrow(_distances, "lang string, one long, other long, value long")
        .groupBy("lang", "one", "other").agg(F.sum("value").alias("value"))
    )
    pairs = (
        languages.select("lang", "sources", F.posexplode("sources.source").alias("one", "source"))
        .select("lang", "one", "source", F.posexplode("sources.source").alias("other", "item")).filter("one <> other")
        .join(distances, ["lang", "one", "other"], "left")
        .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
    )
    likelier = (
        counts.join(by_source, ["lang", "source"]).join(in_lang.select("lang", "term", "lang_n"), ["lang", "term"])
        .join(languages.select("lang", "lang_total", "terms"), "lang")
        .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                (_share("n", "total", "terms") - _share("lang_n", "lang_total", "terms")).alias("value"))
        .filter("value > 0")
    )
    ranking = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    best = likelier.withColumn("rank", F.row_number().over(ranking)).filter(F.col("rank") <= top)
    return pairs.withColumn("rank", F.row_number().over(ranking)).unionAll(best)


def document_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Differences between the sources of all documents, by language."""
    return source_divergence(spark.read.parquet(f"{data_dir}/documents.parquet"))


#: The same report in DuckDB SQL, cutting every text into terms directly.
SOURCE_DIVERGENCE_SQL = r"""
WITH d AS (
  SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
  FROM documents
),
t AS (SELECT doc, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM d),
kept AS (SELECT lang, term FROM t GROUP BY ALL HAVING count(DISTINCT doc) >= 30),
v AS (SELECT lang, count(*) AS terms FROM kept GROUP BY ALL),
n AS (SELECT lang, source, term, count(*) AS n FROM t JOIN kept USING (lang, term) GROUP BY ALL),
grid AS (
  SELECT g.lang, g.source, k.term, coalesce(n.n, 0) AS n
  FROM (SELECT DISTINCT lang, source FROM d) g JOIN kept k USING (lang) LEFT JOIN n USING (lang, source, term)
),
p AS (
  SELECT lang, source, term, n,
         1 + (1000000000 * (n + 5)::HUGEINT) // (sum(n) OVER (PARTITION BY lang, source) + 5 * terms) AS p,
         1 + (1000000000 * (sum(n) OVER (PARTITION BY lang, term) + 5)::HUGEINT) // (sum(n) OVER (PARTITION BY lang) + 5 * terms) AS q
  FROM grid JOIN v USING (lang)
),
result AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item,
         coalesce((SELECT sum(abs(x.p - y.p)) FROM p x JOIN p y USING (lang, term)
                   WHERE x.lang = a.lang AND x.source = a.source AND y.source = b.source), 0) AS value
  FROM (SELECT DISTINCT lang, source FROM d) a JOIN (SELECT DISTINCT lang, source FROM d) b ON a.lang = b.lang AND a.source <> b.source
  UNION ALL
  SELECT lang, source, 'term', term, p - q FROM p WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, CAST(value AS BIGINT) AS value,
       CAST(row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS INTEGER) AS rank
FROM result QUALIFY part = 'pair' OR rank <= 50"""
