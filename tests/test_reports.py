"""The summaries and the fourteen reports against DuckDB statements of the same rules."""

import pytest

from beatwise.plans import ingest


def test_ingest_laws_on_odd_rows(spark, odd_dir):
    from tests.compare import duck_rows
    kept = ingest.ingest_incidents(spark, odd_dir)
    _, _, expected = duck_rows(odd_dir, "SELECT count(*) FROM (" + ingest.INGEST_INCIDENTS_SQL + ")")
    assert kept.count() == expected[0][0]
    assert ingest.duplicate_keys(kept).count() == 0
    # Running the ingest again on its own output changes nothing.
    from pyspark.sql import functions as F
    as_raw = kept.select(*[F.col(c).cast("string") if c in ("latitude", "longitude") else F.col(c)
                           for c in kept.columns])
    again = ingest.kept_from_raw(as_raw)
    assert again.count() == kept.count()
    assert again.exceptAll(kept).count() == 0
