"""Validity of single deliveries.  All rows are made up for the test."""

import json

from pyspark.sql import functions as F

from chirpcorpus.functions.times import instant, wall_clock
from chirpcorpus.operators.decode import decode
from chirpcorpus.operators.graph import component_labels

TIME = "Fri Mar 01 10:02:03 +0000 2019"


def message(**changes) -> str:
    user = {"id_str": "7", "screen_name": "someone"}
    return json.dumps({"id_str": "1", "text": "t", "created_at": TIME, "user": user, **changes})


def test_reasons(spark):
    original = {"text": "o", "created_at": TIME}
    cases = [
        (message(), None),
        (message() + " \r\n", None),
        (message() + "] junk", "bad_json"),
        (message() + "} junk", "bad_json"),
        (message() + message(), "bad_json"),
        (message().replace('"', "'"), "bad_json"),
        (message(created_at=TIME + "\n"), "bad_time"),
        (message(retweeted_status=original), "missing_field"),
        (message(retweeted_status={**original, "id_str": "2"}), None),
    ]
    rows = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(cases)], "seq long, value string")
    got = {r["seq"]: r["reason"] for r in decode(rows).select("seq", "reason").collect()}
    assert [got[i] for i in range(len(cases))] == [reason for _, reason in cases]


def test_the_shape_of_a_time_is_matched_once(spark):
    times = [TIME, "Sat Feb 30 10:02:03 +0000 2019", "Fri Mra 01 10:02:03 +0000 2019", "Fri Mar 1 10:02:03 +0000 2019", "", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(times)], "i int, t string")
    for read in (wall_clock, instant):
        got = df.select("i", read(F.col("t")).alias("at"))
        assert got._jdf.queryExecution().analyzed().toString().count("RLIKE") == 1
        assert [r["i"] for r in got.where("at is not null").collect()] == [0]


def test_offsets_beyond_a_time_zone(spark):
    df = spark.createDataFrame([("Fri Mar 01 10:00:00 +1900 2019",), ("Fri Mar 01 10:00:00 -0330 2019",)], "t string")
    got = [r[0] for r in df.select(F.date_format(instant(F.col("t")), "yyyy-MM-dd HH:mm")).collect()]
    assert got == ["2019-02-28 15:00", "2019-03-01 13:30"]


def test_long_chain_is_one_component(spark):
    links = spark.range(3000).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert component_labels(links).groupBy("component").count().collect() == [(0, 3001)]
