"""Exact distinct services at every level of the calendar and of geography, without the old facts.

Distinct counts of months can't be added up to years, as a service may be active in several months. So the services of each
month and city are stored, one row each. A new month is stored beside the others and only the facts of that month are
read; all levels are then counted from what is stored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .reports import Warehouse


def store_active_services(w: Warehouse, path: str, months: list[tuple[int, int]] | None = None) -> DataFrame:
    """Store the services of each month and destination city under ``path``, or only those of the given ``months``
    (year, month), whose earlier rows are replaced; returns all that is stored."""
    days = w["dim_date"].select("date_key", "year", "month")
    fact = w["fact_state_change"].select("date_key", "service_id", F.col("destination_geography_key").alias("geography_key"))
    if months is not None:
        days = days.where(F.struct("year", "month").isin([F.struct(F.lit(y), F.lit(m)) for y, m in months]))
        first, last = days.agg(F.min("date_key"), F.max("date_key")).first()
        fact = fact.where(F.col("date_key").between(first, last))  # the scan can skip other times
    active = fact.where("geography_key is not null").join(F.broadcast(days), "date_key").select(
        "year", "month", "geography_key", "service_id").distinct()
    active.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("year", "month").parquet(path)
    return w["dim_date"].sparkSession.read.parquet(path)


def services_by_period_and_region(active: DataFrame, geography: DataFrame) -> DataFrame:
    """Distinct services for each pair of a month, quarter or year and a city, department or country.

    A service's months in a year and region become the bits of one number, from which its quarters and its year follow,
    so that services are told apart once per region level and not once per pair of levels."""
    empty = F.lit(None).cast("string")

    def region(level, department, city_id, city):
        return F.struct(F.lit(level).alias("region_level"), F.col("country"), department.alias("department"),
                        city_id.cast("long").alias("city_id"), city.alias("city"))

    regions = F.array(region("city", F.col("department"), F.col("city_id"), F.col("city")),
                      region("department", F.col("department"), empty, empty), region("country", empty, empty, empty))
    places = geography.select("geography_key", F.explode(regions).alias("region"))
    months = active.join(F.broadcast(places), "geography_key").groupBy("region", "year", "service_id").agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1), F.col("month").cast("int"))).alias("bits"))

    def period(level, quarter, month):
        return F.struct(F.lit(level).alias("period_level"), F.lit(quarter).cast("int").alias("quarter"),
                        F.lit(month).cast("int").alias("month"))

    # Which periods of a year are meant by which bits.
    periods = [(period("month", (m + 2) // 3, m), 1 << m) for m in range(1, 13)]
    periods += [(period("quarter", q, None), 0b111 << 3 * q - 2) for q in range(1, 5)] + [(period("year", None, None), -1)]
    seen = F.array_compact(F.array(*(F.when(F.col("bits").bitwiseAND(F.lit(mask)) != 0, p) for p, mask in periods)))
    # Few combinations of months occur, so they are counted before periods come in.
    combined = months.groupBy("region", "year", "bits").agg(F.count("*").alias("n"))
    counts = combined.select("region", "year", "n", F.explode(seen).alias("period")).groupBy(
        "region", "year", "period").agg(F.sum("n").alias("total_services"))
    return counts.select("period.period_level", F.col("year").cast("int"), "period.quarter", "period.month", "region.region_level",
                         "region.country", "region.department", "region.city_id", "region.city", "total_services")
