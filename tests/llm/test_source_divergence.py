"""Divergence of sources against a statement that cuts every text into terms."""

import os
import random
from urllib.parse import urlparse

from beatwise.llm import source_divergence as divergence
from beatwise.session import checkpoint_dir
from tests.llm.compare import duck_table_rows

FIELDS = "lang string, source string, text string, doc_id long, term string, n long, chunk string, total long"


def expected_rows(path):
    return duck_table_rows(path, "documents", divergence.SOURCE_DIVERGENCE_SQL)


def test_equals_sql(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        found = sorted(map(tuple, divergence.document_source_divergence(spark, folder).collect()))
        assert found == expected_rows(os.path.join(folder, "documents.parquet"))


def test_terms_spread_over_chunks_and_odd_rows(spark, sf001, scratch, monkeypatch):
    rng = random.Random(4)
    # "rare" only reaches 30 documents over several of its chunks; "twice" has 29 documents but more chunks.
    rows = [("xx", f"s{i % 4}", f"{rng.choice(['rare', 'Rare,', '(rare)', 'RARE-rare'])} {'twice twice, ' if i < 29 else ''}word{i}", i) for i in range(30)]
    rows += [("xx", f"s{rng.randint(0, 3)}", " ".join(rng.choice(["the", "The.", "über", "Über", "a　b", "x1y", "--"]) for _ in range(50)), i) for i in range(200)]
    rows += [(None, None, None, None), ("", "", "", 1), ("yy", "one", "alone", 1), ("yy", None, "  \n", 1), ("yy", "long", "a-" * 200_000 + " end", 2)]
    rows += [("xx", "s1", "copy of the row", 7)] * 40
    docs = spark.createDataFrame([(*r, "t", 1, "c", 2) for r in rows], FIELDS).repartition(5)
    path = os.path.join(scratch, "documents.parquet")
    docs.coalesce(1).write.parquet(path)
    monkeypatch.setattr(divergence, "SLICE_BYTES", 2000)
    found = sorted(map(tuple, divergence.source_divergence(docs).collect()))
    assert found == expected_rows(os.path.join(path, "*.parquet"))
    terms = {r[3] for r in found if r[2] == "term"}
    assert "rare" in terms and "twice" not in terms


def stored_bytes(spark):
    folder = urlparse(checkpoint_dir(spark)).path
    return sum(os.path.getsize(os.path.join(base, name)) for base, _, names in os.walk(folder) for name in names)


def test_rare_terms_are_not_stored(spark):
    rng = random.Random(5)
    texts = [" ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=12)) for _ in range(400)) + " common" for _ in range(200)]
    docs = spark.createDataFrame([("xx", f"s{i % 2}", text) for i, text in enumerate(texts)], "lang string, source string, text string")
    before = stored_bytes(spark)
    assert divergence.source_divergence(docs).filter("part = 'pair'").count() == 2
    assert stored_bytes(spark) - before < 0.1 * sum(map(len, texts))


def test_no_documents(spark):
    assert divergence.source_divergence(spark.createDataFrame([], FIELDS)).collect() == []
