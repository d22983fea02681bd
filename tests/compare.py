"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

TABLE_NAMES = ["incidents", "outcome_updates", "officers", "forces"]

_SPARK_TO_DUCK = {
    "string": "VARCHAR", "bigint": "BIGINT", "double": "DOUBLE", "date": "DATE",
    "timestamp_ntz": "TIMESTAMP", "boolean": "BOOLEAN", "int": "INTEGER",
}


def duck_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(data_dir, name + '.parquet')}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    types = [str(d[1]) for d in rel.description]
    return cols, types, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalise(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_matches(df, data_dir: str, sql: str, check_types: bool = True):
    cols, types, expected = duck_rows(data_dir, sql)
    assert df.columns == cols, (df.columns, cols)
    if check_types:
        for field, duck_type in zip(df.schema.fields, types):
            spark_type = field.dataType.simpleString()
            want = _SPARK_TO_DUCK.get(spark_type, spark_type.upper())
            assert want == duck_type.upper().replace(" ", ""), (field.name, spark_type, duck_type)
    got = normalise(df.collect())
    exp = normalise(expected)
    assert len(got) == len(exp), (len(got), len(exp))
    for g, e in zip(got, exp):
        assert g == e, (g, e)
