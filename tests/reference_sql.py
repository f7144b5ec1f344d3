"""Run a job and its reference SQL (DuckDB over the same parquet tables) and
compare the two results as multisets of rows."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["segment_lines", "text_lines", "archive_members", "recordings", "asr_hypotheses",
          "mt_outputs", "train_log", "token_scores", "subword_vocab"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def canon(rows, digits=6):
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def compare(spark_df, con, sql, digits=6):
    got = canon([tuple(r) for r in spark_df.collect()], digits)
    rel = con.sql(sql)
    want = canon(rel.fetchall(), digits)
    assert list(spark_df.columns) == list(rel.columns), (spark_df.columns, rel.columns)
    assert len(got) == len(want), (len(got), len(want))
    diffs = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diffs, diffs[:5]
