"""Landing the incident table to storage: what is written equals what the ingest keeps."""

import glob
import json
import os

import pyarrow.parquet as pq
import pytest

from beatwise.plans.ingest import kept_from_raw, quarantined_rows, run_ingest
from beatwise.sources import schemas
from beatwise.sources.tables import read_incidents


def test_stored_table_holds_exactly_the_kept_rows(spark, odd_dir, scratch):
    raw = read_incidents(spark, odd_dir)
    paths = run_ingest(spark, odd_dir, scratch)
    stored = spark.read.schema(schemas.INCIDENTS).parquet(paths["table"]).select(*schemas.INCIDENT_COLUMNS)
    kept = kept_from_raw(raw)
    assert stored.count() == kept.count()
    assert stored.exceptAll(kept).count() == 0 and kept.exceptAll(stored).count() == 0
    rejected = spark.read.parquet(paths["quarantine"])
    expected = quarantined_rows(raw)
    assert rejected.exceptAll(expected).count() == 0 and expected.exceptAll(rejected).count() == 0


def test_stored_files_are_clustered_by_city_and_crime(spark, odd_dir, scratch):
    paths = run_ingest(spark, odd_dir, scratch)
    files = glob.glob(os.path.join(paths["table"], "month=*", "*.parquet"))
    assert files
    for path in files:
        rows = pq.read_table(path, columns=["city", "crime_id"]).to_pylist()
        keys = [(r["city"], r["crime_id"] is not None, r["crime_id"] or "") for r in rows]
        assert keys == sorted(keys), path


def test_rules_from_a_file_can_stop_a_load(spark, odd_dir, scratch):
    def rules(name, stops):
        path = os.path.join(scratch, name)
        with open(path, "w") as file:
            for rule, condition in (("street_known", "street_name IS NULL"), ("category_text", "length(category) = 0")):
                file.write(json.dumps({"rule": rule, "violated_when": condition, "stops_load": rule == stops}) + "\n")
        return path

    with pytest.raises(ValueError, match="street_known"):
        run_ingest(spark, odd_dir, os.path.join(scratch, "stopped"), rules("strict.json", "street_known"))
    assert not os.path.exists(os.path.join(scratch, "stopped"))
    assert run_ingest(spark, odd_dir, os.path.join(scratch, "landed"), rules("loose.json", "category_text"))["table"]
