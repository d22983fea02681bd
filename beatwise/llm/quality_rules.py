"""Quality rules for documents: fixed limits, then outliers within each language and source.

What is usual differs between sources, so the second step measures each
document against its own group. Plain means and covariances would be bent by
the very documents to be found; the minimum covariance determinant fits them
to the most consistent part of each group instead, by repeating "fit, keep the
nearest part, fit again". Groups are aggregated, never gathered, and a fit is a
row of sums, so a group may hold any share of the documents. Where a group is
too small to show what is usual, its language does, or else the whole corpus.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from beatwise.session import checkpoint_dir

SPACE_CHARACTERS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
#: Columns compared within a group, each with the least spread it is given: a difference below it is no oddity.
MEASURES = {"size": 0.75, "word_length": 0.2, "symbols": 0.04, "repetition": 0.15}
#: Part of each group that the fit relies on, and what scales the spread of that part up to a normal group's.
CORE_PART, CORE_TO_ALL = 0.75, 1.486
ROUNDS = 3
#: Squared distance beyond which a document is rejected: less than one in ten million of normally spread ones.
CUTOFF = 40.0
#: A group with fewer documents has no reliable usual; the next wider one stands in. The whole corpus is never too small.
LEAST_GROUP = 50


def text_statistics(docs: DataFrame) -> DataFrame:
    """`docs` with n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words of its text (null: none)."""
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, SPACE_CHARACTERS, "") != "")
    measured = docs.select(
        "*", F.transform(words, lambda w: F.xxhash64(w)).alias("_words"), lines.alias("_lines"),
        F.length(F.translate(text, SPACE_CHARACTERS, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
    )
    windows = measured.select(
        "*", F.size("_words").cast("long").alias("n_words"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.expr("""if(size(_words) > 8,
                     transform(sequence(1, size(_words) - 7), i -> xxhash64(slice(_words, i, 8))),
                     array())""").alias("_windows"),
    ).drop("_words", "_lines")
    # Few texts repeat a window; only those are sorted to find which ones.
    placed = windows.withColumn("_windows", F.expr("""
        if(size(array_distinct(_windows)) < size(_windows),
           array_sort(transform(_windows, (h, i) -> struct(h as h, i as i))), null)"""))
    repeated = placed.withColumn("_windows", F.expr("""
        array_sort(transform(
            filter(_windows, (w, k) -> coalesce(get(_windows, k - 1).h = w.h, false)
                                    or coalesce(get(_windows, k + 1).h = w.h, false)), w -> w.i))"""))
    covered = F.expr("""
        coalesce(aggregate(transform(_windows, (at, k) -> least(8, coalesce(get(_windows, k + 1) - at, 8))),
                           0L, (total, n) -> total + n), 0L)""")
    return repeated.withColumn("n_repeat_words", covered).drop("_windows")


def _squared_distance() -> Column:
    """Squared Mahalanobis distance to the fit whose Cholesky factor stands in the same row."""
    scaled: list[Column] = []
    for i, name in enumerate(MEASURES):
        rest = reduce(lambda a, j: a - F.col(f"_l{i}{j}") * scaled[j], range(i), F.col(name) - F.col(f"_m{i}"))
        scaled.append(rest / F.col(f"_l{i}{i}"))
    return reduce(add, [z * z for z in scaled])


def _cholesky(fits: DataFrame) -> DataFrame:
    """Add the lower triangular factor _l of the covariances _c."""
    for i in range(len(MEASURES)):
        for j in range(i + 1):
            rest = reduce(lambda a, k: a - F.col(f"_l{i}{k}") * F.col(f"_l{j}{k}"), range(j), F.col(f"_c{i}{j}"))
            fits = fits.withColumn(f"_l{i}{j}", F.sqrt(rest) if i == j else rest / F.col(f"_l{j}{j}"))
    return fits


def _levels() -> Column:
    """The groups that a row belongs to, from the narrowest (0) to the whole corpus (2)."""
    none = F.lit(None).cast("string")
    levels = [(F.col("lang"), F.col("source")), (F.col("lang"), none), (none, none)]
    return F.explode(F.array(*[F.struct(F.lit(i).alias("level"), a.alias("in_lang"), b.alias("in_source")) for i, (a, b) in enumerate(levels)])).alias("_in")


def usual_fits(measures: DataFrame) -> DataFrame:
    """For each lang and source, the fit of the narrowest group that is large enough."""
    level = ["level", "in_lang", "in_source"]
    fits = group_fits(measures.select(*MEASURES, _levels()).select(*MEASURES, "_in.*"), level)
    parts = [c for c in fits.columns if c not in level]
    own = measures.select("lang", "source").distinct().select("lang", "source", _levels()).select("lang", "source", "_in.*")
    found = _with_fit(own, fits, level).groupBy("lang", "source").agg(F.min_by(F.struct(*parts), "level").alias("fit"))
    return found.select("lang", "source", "fit.*")


def group_fits(measures: DataFrame, groups: list[str]) -> DataFrame:
    """Location and spread of the consistent part of each group: those of LEAST_GROUP rows or more, and the whole corpus."""
    names = list(MEASURES)
    quartiles = measures.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("_n"), *[F.percentile_approx(n, [0.25, 0.5, 0.75], 1000).alias(f"_q{i}") for i, n in enumerate(names)])
    fits = quartiles.filter((F.col("_n") >= LEAST_GROUP) | (F.col("level") == 2)).select(
        *groups, *[F.col(f"_q{i}")[1].alias(f"_m{i}") for i in range(len(names))],
        *[(((F.col(f"_q{i}")[2] - F.col(f"_q{i}")[0]) / 1.349) + floor if i == j else F.lit(0.0)).alias(f"_l{i}{j}")
          for i, floor in enumerate(MEASURES.values()) for j in range(i + 1)]).checkpoint()
    for _ in range(ROUNDS):
        near = _with_fit(measures, fits, groups).select(*groups, *names, _squared_distance().alias("_d"))
        limits = near.groupBy(*groups).agg(F.percentile_approx("_d", CORE_PART, 1000).alias("_limit"))
        core = _with_fit(near, limits, groups).filter(F.col("_d") <= F.col("_limit"))
        spread = [(F.covar_pop(names[i], names[j]) * CORE_TO_ALL + (MEASURES[names[i]] ** 2 if i == j else 0.0)).alias(f"_c{i}{j}")
                  for i in range(len(names)) for j in range(i + 1)]
        fits = _cholesky(core.groupBy(*groups).agg(*[F.avg(n).alias(f"_m{i}") for i, n in enumerate(names)], *spread))
        fits = fits.select(*groups, *[c for c in fits.columns if c[:2] in ("_m", "_l")]).checkpoint()
    return fits


def _with_fit(rows: DataFrame, fits: DataFrame, groups: list[str], how: str = "inner") -> DataFrame:
    fits = fits.withColumnsRenamed({g: f"_fit_{g}" for g in groups})
    same = reduce(lambda a, b: a & b, [F.col(g).eqNullSafe(F.col(f"_fit_{g}")) for g in groups])
    return rows.join(fits, same, how).drop(*[f"_fit_{g}" for g in groups])


def judge_quality(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept.

    A document fails the fixed limits with fewer than 20 words, or with over
    30% of its words in 8-word windows that its text repeats. The others are
    rejected where their size, word length, symbols and repetition together lie
    far from what is usual in their language and source; null is a group like
    any other. Where these have fewer than LEAST_GROUP documents that pass the
    limits, what is usual in the language counts, or else in the whole corpus.

    A null or empty text has no words and fails. Repeated rows stay repeated,
    an empty table gives an empty result, further columns are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    groups = ["lang", "source"]
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    judged = text_statistics(docs.select("doc_id", *groups, "text")).select("doc_id", *groups, *counts, failed.alias("base_failed"))
    share = lambda part, whole: F.sqrt(F.col(part) / F.greatest(F.col(whole), F.lit(1)))
    judged = judged.withColumns({
        "size": F.log1p("n_words"),
        "word_length": F.log1p(F.col("word_chars") / F.greatest("n_words", F.lit(1))),
        "symbols": share("n_symbols", "word_chars"),
        "repetition": share("n_repeat_words", "n_words"),
    }).checkpoint()
    fits = usual_fits(judged.filter("not base_failed"))
    usual = F.coalesce(_squared_distance() <= CUTOFF, F.lit(True))
    return _with_fit(judged, fits, groups, "left").select("doc_id", *counts, "base_failed", (~F.col("base_failed") & usual).alias("kept"))


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, all columns kept. Rows without doc_id are judged by the fixed limits alone."""
    judged = judge_quality(docs).filter("doc_id is not null").groupBy(F.col("doc_id").alias("_id")).agg(F.min("kept").alias("_kept"))
    # A row travels as one column, so that names of its own can't clash with those used here.
    rows = docs.select(F.col("doc_id").alias("_own"), "text", F.struct("*").alias("_row"))
    good = rows.join(judged.filter("_kept"), F.col("_own") == F.col("_id"), "left_semi")
    unnamed = text_statistics(rows.filter("_own is null")).filter("n_words >= 20 and 100 * n_repeat_words <= 30 * n_words")
    return good.select("_row").unionAll(unnamed.select("_row")).select("_row.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality statistics and verdict of every document."""
    return judge_quality(spark.read.parquet(f"{data_dir}/documents.parquet"))
