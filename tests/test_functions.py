import datetime as dt

from pyspark.sql import functions as F
from deskpulse.functions.status import breach_flag, decode_sla_label
from deskpulse.functions.text import MISSING_MARKERS, full_name, null_if_marker
from deskpulse.functions.timeutil import hours_minutes_label, seconds_between


def test_seconds_between_counts_boundaries(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1, 0, 0, 0, 900000), dt.datetime(2024, 1, 1, 0, 0, 1, 100000)),
         (dt.datetime(2024, 1, 1, 0, 0, 1, 100000), dt.datetime(2024, 1, 1, 0, 0, 0, 900000)),
         (dt.datetime(2024, 1, 1), None)],
        "a timestamp_ntz, b timestamp_ntz")
    got = [r[0] for r in df.select(seconds_between("a", "b")).collect()]
    assert got == [1, -1, None]


def test_labels_flags_and_names(spark):
    df = spark.createDataFrame(
        [(124020.5, "ONE_DAY", 86401, "Ada", None, "Stone"),
         (-3720.0, "one_day", 86400, None, "", None),
         (None, None, None, None, None, None)],
        "s double, label string, d long, f string, l string, u string")
    rows = df.select(
        hours_minutes_label("s").alias("h"), decode_sla_label("label").alias("sec"),
        breach_flag("d", decode_sla_label("label")).alias("b"), full_name("f", "l", "u").alias("n"),
    ).collect()
    assert [tuple(r) for r in rows] == [
        ("34 hrs, 27 mins", 86400, 1, "Ada Stone"),
        ("-1 hrs, 2 mins", None, 0, ""),
        (None, None, 0, ""),
    ]


def test_missing_markers_exact(spark):
    values = list(MISSING_MARKERS) + ["Null", "NONE", " NA", "x"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(null_if_marker("v")).collect()]
    assert got == [None] * len(MISSING_MARKERS) + ["Null", "NONE", " NA", "x"]


def test_seconds_between_is_codegen_friendly(spark):
    plan = spark.range(3).select(
        seconds_between(F.lit(dt.datetime(2024, 1, 1)), F.lit(dt.datetime(2024, 1, 2)))
    )._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
