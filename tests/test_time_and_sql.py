"""Calendar-style durations and the read-only SELECT checks."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from tokenscope.plans.activity import time_span
from tokenscope.plans.readonly_sql import RefusedStatement, check_select, run_select

DT = datetime.datetime

SPANS = [
    (DT(2024, 1, 1, 23), DT(2024, 1, 2, 1), "1d 2h"),
    (DT(2023, 1, 31), DT(2023, 3, 1), "1mo"),
    (DT(2022, 11, 15, 8), DT(2024, 1, 10, 9, 30, 5), "1y 1mo 26d 1h 30m 5s"),
    (DT(2024, 5, 5, 5, 5, 5), DT(2024, 5, 5, 5, 5, 5), "0s"),
    (DT(2024, 1, 1, 0, 0, 0, 900000), DT(2024, 1, 1, 0, 0, 2, 100000), "1s"),
]


def test_duration_labels(spark):
    rows = [(i, s, e) for i, (s, e, _) in enumerate(SPANS)]
    df = spark.createDataFrame(rows, "k int, a timestamp_ntz, b timestamp_ntz")
    for i, (start, end, label) in enumerate(SPANS):
        one = df.where(F.col("k") == i).select(F.col("a").alias("ts")).union(
            df.where(F.col("k") == i).select(F.col("b").alias("ts"))
        )
        got = time_span(one).first()
        assert got["duration"] == label
        assert got["elapsed_seconds"] == int((end - start).total_seconds())


def test_time_span_without_times(spark):
    df = spark.createDataFrame([(None,)], "ts timestamp_ntz")
    got = time_span(df).first()
    assert got["start_ts"] is None and got["duration"] == "N/A" and got["elapsed_seconds"] is None


@pytest.mark.parametrize("sql", ["SELECT 1;", "SELECT 'drop'", "/* c */ select 1", "select created_at from t", "-- note\nSELECT 2",
                                 "select replace(s, 'a', '; delete') from t", "SELECT 'a -- b', 'a /* b */ c'"])
def test_accepted_statements(sql):
    check_select(sql)


@pytest.mark.parametrize("sql", [
    "", "   ", "DROP TABLE t", "WITH x AS (SELECT 1) SELECT * FROM x", "SELECT 1; SELECT 2;",
    "SELECT reflect('java.lang.System', 'exit', 0)", "select java_method('a', 'b')",
    "SELECT `java_method`('a', 'b')", "SELECT (SELECT max(`Reflect` /* x */ ('a', 'b')))", "SELECT IDENTIFIER('reflect')('a', 'b')",
    "SELECT TRANSFORM(a) USING 'cat' AS (b) FROM t", "SELECT * FROM (SELECT TRANSFORM(a) USING r\"cat\" FROM t)", "SELECT * FROM (FROM t MAP a USING 'cat')",
    "insert into t select 1",
])
def test_refused_statements(sql):
    with pytest.raises(RefusedStatement):
        check_select(sql)


def test_run_select_binds_parameters_and_blocks_file_queries(spark, scratch):
    df = spark.createDataFrame([(1, "a"), (5, "b")], "n int, s string")
    out = run_select(spark, {"t": df}, "SELECT s FROM t WHERE n >= :low", {"low": 2})
    assert [r["s"] for r in out.collect()] == ["b"]
    df.write.parquet(f"{scratch}/p")
    with pytest.raises(Exception):
        run_select(spark, {"t": df}, f"SELECT * FROM parquet.`{scratch}/p`").collect()
