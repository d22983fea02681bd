"""Rows of a DuckDB statement over one table."""

import duckdb


def duck_table_rows(path: str, table: str, sql: str):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return sorted(con.execute(sql).fetchall())
