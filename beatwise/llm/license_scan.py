"""Find licence notices inside documents.

Overlapping windows of each text are compared with known notices: MinHash bands
retrieve the notices that a window may hold, then the exact share of a notice's
word shingles found in the window decides.

Shingles that no notice has can neither hold up nor raise that share, so they
are dropped at once, against a small table. What is left of a corpus fits the
few windows that matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

#: Customary short notices. Callers may pass their own list, of up to some thousand.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
    ("all-rights-reserved", "All rights reserved"),
]
SHINGLE = 5
#: One minimum each. A window that shares half its shingles with a notice is found with a probability of 1 - 0.5**16.
BANDS = 16
LEAST_SHARE = 0.8


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def _shingles(words: str, size: int) -> Column:
    return F.expr(f"if(size({words}) >= {size}, transform(sequence(1, size({words}) - {size - 1}), i -> xxhash64(slice({words}, i, {size}))), array())")


def _minima(shingle: str) -> list[Column]:
    return [F.min(F.xxhash64(shingle, F.lit(b))).alias(f"_band{b}") for b in range(BANDS)]


def _bands() -> Column:
    return F.explode(F.array(*[F.xxhash64(F.lit(b), f"_band{b}") for b in range(BANDS)])).alias("band")


def find_notices(docs: DataFrame, notices: list[tuple[str, str]] | None = None) -> DataFrame:
    """(doc_id, license, share, at_word): each licence of which a document holds a notice.

    `share` is the greatest part of a notice's distinct shingles found within
    one window, LEAST_SHARE or more; `at_word` is where the first such window
    has its first shingle of a notice, counted in words from 0. Upper case and
    punctuation make no difference. A notice with fewer than SHINGLE words is
    one shingle. The scan covers whole texts in every window that a notice
    could lie in.

    Null and empty texts hold no notice. Repeated rows, and rows without
    doc_id, are reported together as one document. An empty table gives an
    empty result, further columns are ignored.
    """
    spark = docs.sparkSession
    given = spark.createDataFrame([(i, *n) for i, n in enumerate(notices or NOTICES)], "notice long, license string, text string")
    known = given.select("notice", "license", _words(F.col("text")).alias("w"))
    lengths = sorted({min(r["n"], SHINGLE) for r in known.select(F.size("w").alias("n")).distinct().collect()} - {0})
    size = F.least(F.size("w"), F.lit(SHINGLE))
    # Half a window is at least as long as the notice, so some window holds all of it.
    known = known.filter(F.size("w") > 0).select(
        "notice", "license", F.pow(2, F.ceil(F.log2(F.size("w")))).cast("int").alias("half"),
        F.coalesce(*[F.when(size == n, F.array_distinct(_shingles("w", n))) for n in lengths]).alias("expected"))
    parts = known.select("notice", "license", "half", F.explode("expected").alias("shingle"))
    # These three grow with the list of notices alone.
    vocabulary = F.broadcast(parts.select("shingle", "half").distinct())
    retrieval = F.broadcast(
        parts.groupBy("notice", "license", "half").agg(F.collect_set("shingle").alias("expected"), *_minima("shingle"))
        .select("license", F.col("half").alias("_half"), "expected", _bands()))

    # A shingle is only hashed where a word stands that opens one of a notice's shingles.
    opening = F.broadcast(given.select(_words(F.col("text")).alias("w")).filter("size(w) > 0").select(
        F.explode(F.slice("w", 1, F.greatest(F.size("w") - (SHINGLE - 1), F.lit(1)))).alias("word"), F.least(F.size("w"), F.lit(SHINGLE)).alias("n")).distinct())
    placed = docs.select("doc_id", _words(F.col("text")).alias("w")).select("doc_id", "w", F.posexplode("w").alias("at", "word"))
    hits = (
        placed.join(opening, "word").filter("at + n <= size(w)")
        .select("doc_id", "at", F.xxhash64(F.slice("w", F.col("at") + 1, F.col("n"))).alias("shingle")).join(vocabulary, "shingle")
    )
    step = F.floor(F.col("at") / F.col("half"))
    windows = (
        hits.select("doc_id", "half", "at", "shingle", F.explode(F.array(step - 1, step)).alias("window"))
        .groupBy("doc_id", "half", "window").agg(F.collect_set("shingle").alias("found"), F.min("at").alias("at"), *_minima("shingle"))
    )
    candidates = windows.select("doc_id", "half", "found", "at", _bands()).join(retrieval, "band").filter("half = _half")
    share = F.size(F.array_intersect("found", "expected")) / F.size("expected")
    return (
        candidates.withColumn("share", share).filter(F.col("share") >= LEAST_SHARE)
        .groupBy("doc_id", "license").agg(F.max("share").alias("share"), F.min("at").cast("long").alias("at_word"))
    )


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return find_notices(spark.read.parquet(f"{data_dir}/documents.parquet"))
