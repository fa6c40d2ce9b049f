import math
import os
from collections import Counter
from datetime import datetime, timezone

import duckdb

TABLES = ["bucket_events", "stat_snapshot", "source_splits", "split_reads", "split_checkpoints",
          "ticks", "printed_lines", "events"]


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows(df):
    return Counter(tuple(norm(v) for v in r) for r in df.collect())


def sql_rows(data_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    res = con.execute(sql)
    return [d[0] for d in res.description], Counter(tuple(norm(v) for v in r)
                                                    for r in res.fetchall())


def assert_matches_sql(df, data_dir, sql):
    cols, expected = sql_rows(data_dir, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    got = rows(df)
    assert got == expected, (list((got - expected).items())[:3],
                             list((expected - got).items())[:3])
