"""Column expressions on small hand-built inputs."""

import datetime as dt

from pyspark.sql import functions as F

from parcelstar.functions.calendar import day_part
from parcelstar.functions.text import keyword_category
from parcelstar.functions.timeparse import (combine_date_time, is_valid_time, is_whole_minute,
                                            minute_of_day_key)
from parcelstar.plans import warehouse as wh


def test_calendar(spark):
    d = wh.dim_date(spark)
    rows = d.orderBy("date_key").collect()
    assert len(rows) == 1096
    assert sum(r["is_weekend"] for r in rows) == 313
    first = rows[0]
    assert (first["full_date"], first["day_name"], first["day_of_week"]) == (
        dt.date(2023, 1, 1), "Domingo", 7)
    assert rows[31]["month_name"] == "Febrero" and rows[-1]["full_date"] == dt.date(2025, 12, 31)


def test_day_part_boundaries(spark):
    df = spark.createDataFrame([(h,) for h in [0, 5, 6, 11, 12, 17, 18, 23]], "h int")
    got = [r[0] for r in df.select(day_part(F.col("h"))).collect()]
    assert got == ["Madrugada", "Madrugada", "Mañana", "Mañana", "Tarde", "Tarde", "Noche",
                   "Noche"]


def test_keyword_category(spark):
    labels = ["No urgente", "Normal vital", "CLÍNICO", "2-3 h", "Otro", None, " Normal ",
              "urgencia vital", "Trámite administrativo", "Entrega comercial"]
    df = spark.createDataFrame([(x,) for x in labels], "t string")
    got = [r[0] for r in df.select(keyword_category(F.col("t"))).collect()]
    assert got == ["Alta", "Alta", "Media", "Media", "Baja", "Baja", "Media", "Alta", "Baja",
                   "Media"]


def test_time_validation_and_keys(spark):
    times = ["10:00:00", "10:00:00.123456", "25:00:00", "", None, "24:00:00", "25:61:00", "7:5",
             "12.30.00", "null", " 10:15:00", "10:15", "23:59:59.9", "10:15:00\n",
             "10:15:00.0000000", "00:00:00.000000"]
    df = spark.createDataFrame([(t,) for t in times], "t string")
    rows = df.select(is_valid_time(F.col("t")).alias("ok"),
                     minute_of_day_key(F.col("t")).alias("k"),
                     minute_of_day_key(F.col("t"), whole_minute_only=True).alias("x"),
                     is_whole_minute(F.col("t")).alias("w")).collect()
    ok = [r["ok"] for r in rows]
    assert ok == [True, True, False, False, False, False, False, False, False, False, False,
                  False, True, False, False, True]
    assert rows[0]["k"] == 601 and rows[1]["k"] == 601 and rows[1]["x"] is None
    assert rows[12]["k"] == 23 * 60 + 59 + 1 and rows[15]["x"] == 1


def test_combine_date_time_keeps_fraction(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 31), "22:00:00.5"), (None, "10:00:00"),
                                (dt.date(2024, 1, 31), "")], "d date, t string")
    got = [r[0] for r in df.select(combine_date_time(F.col("d"), F.col("t"))).collect()]
    assert got == [dt.datetime(2024, 1, 31, 22, 0, 0, 500000), None, None]
