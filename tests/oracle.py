"""Compare a Spark result with reference SQL run in DuckDB over the same Parquet tables.

The Spark rows are written to Parquet and compared inside DuckDB as bags
(EXCEPT ALL both ways), with doubles rounded to 6 places on both sides.
"""

from __future__ import annotations

import glob
import os
import tempfile

import duckdb


def data_root(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _select_list(con, relation: str) -> str:
    cols = con.sql(f"DESCRIBE {relation}").fetchall()
    out = []
    for name, typ, *_ in cols:
        q = f'"{name}"'
        if typ in ("DOUBLE", "FLOAT") or typ.startswith("DECIMAL"):
            out.append(f"round(CAST({q} AS DOUBLE), 6) AS {q}")
        elif typ in ("DOUBLE[]", "FLOAT[]"):
            out.append(f"list_transform({q}, lambda x: round(CAST(x AS DOUBLE), 6)) AS {q}")
        elif typ in ("TIMESTAMP WITH TIME ZONE", "TIMESTAMP"):
            out.append(f"CAST({q} AS TIMESTAMPTZ) AS {q}")
        else:
            out.append(q)
    return ", ".join(out)


def assert_same_rows(df, con, sql: str, ordered: bool = False) -> None:
    out = tempfile.mkdtemp(prefix="visitlens-cmp-")
    df.write.mode("overwrite").parquet(out)
    con.execute(f"CREATE OR REPLACE TEMP VIEW _spark AS SELECT * FROM read_parquet('{out}/*.parquet')")
    con.execute(f"CREATE OR REPLACE TEMP VIEW _ref AS {sql}")
    scols = [r[0] for r in con.sql("DESCRIBE _spark").fetchall()]
    rcols = [r[0] for r in con.sql("DESCRIBE _ref").fetchall()]
    assert scols == list(df.columns)
    assert scols == rcols, f"columns differ: {scols} vs {rcols}"
    a = f"SELECT {_select_list(con, '_spark')} FROM _spark"
    b = f"SELECT {_select_list(con, '_ref')} FROM _ref"
    n_spark = con.sql("SELECT count(*) FROM _spark").fetchall()[0][0]
    n_ref = con.sql("SELECT count(*) FROM _ref").fetchall()[0][0]
    only_spark = con.sql(f"({a}) EXCEPT ALL ({b}) LIMIT 5").fetchall()
    only_ref = con.sql(f"({b}) EXCEPT ALL ({a}) LIMIT 5").fetchall()
    assert n_spark == n_ref and not only_spark and not only_ref, (
        f"spark {n_spark} rows, sql {n_ref} rows\n only spark: {only_spark}\n only sql: {only_ref}"
    )
    if ordered:
        got = [r for r in df.collect()]
        ref = con.sql(sql).fetchall()
        assert [tuple(r)[0] for r in got] == [r[0] for r in ref], "row order differs"
