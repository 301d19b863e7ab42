"""Expected requests, for planning couriers ahead."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .reports import INITIAL_STATE, Warehouse, fact_states
from .segments import segment_of

#: A segment's own growth weighs as much as that of all segments together when it had this many requests in a year.
USUAL_GROWTH_WEIGHT = 1000


def monthly_requests(w: Warehouse) -> DataFrame:
    """Distinct services requested per client segment, year and month; segments without any have one row without a month."""
    asked = fact_states(w, ["service_id", "client_key", "date_key"]).where(F.col("state_name") == INITIAL_STATE)
    months = w["dim_date"].select("date_key", "year", "month")
    asked = asked.join(F.broadcast(months), "date_key").select("client_key", "service_id", "year", "month").distinct()
    clients = w["dim_client"].select("client_key", segment_of(F.col("industry")).alias("segment"))
    return clients.join(asked, "client_key", "left").groupBy("segment", "year", "month").agg(
        F.count_distinct("service_id").alias("requests")).where("year is not null or requests = 0")


def expected_requests(monthly: DataFrame, year: int) -> DataFrame:
    """Requests expected per segment and month of ``year``, from the years before it only.

    A segment's last year is carried on by its growth over the year before, which is drawn towards the growth of all segments,
    the more so the fewer requests it had. Months get their usual share of a year over all segments, as single
    segments are too small to show the season."""
    past = monthly.where(F.col("year") < year)
    in_year = F.sum("requests").over(Window.partitionBy("year"))
    season = past.groupBy("year", "month").agg(F.sum("requests").alias("requests")).withColumn(
        "share", F.col("requests") / in_year).groupBy("month").agg(F.avg("share").alias("share"))

    def total(of: int):
        return F.coalesce(F.sum(F.when(F.col("year") == of, F.col("requests"))), F.lit(0))

    growth = F.coalesce(past.agg(F.try_divide(total(year - 1), total(year - 2))).scalar(), F.lit(1.0))
    sizes = past.groupBy("segment").agg(total(year - 1).alias("last"), total(year - 2).alias("before"))
    own = (F.col("last") + USUAL_GROWTH_WEIGHT * growth) / (F.col("before") + USUAL_GROWTH_WEIGHT)
    return sizes.select("segment", (F.col("last") * own).alias("in_year")).join(F.broadcast(season), F.lit(True)).select(
        "segment", F.lit(year).alias("year"), "month", (F.col("in_year") * F.col("share")).alias("forecast"))


def demand_forecast(monthly: DataFrame, known: int = 2025) -> DataFrame:
    """Per segment and month of the year ``known`` and the next: requests (null in the next), those of a year earlier, and the
    forecast, which for each year comes from earlier years only, so that ``known`` shows how good it is."""
    years = [known, known + 1]
    months = F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month")
    grid = monthly.select("segment").distinct().select("segment", F.explode(F.lit(years)).alias("year"), months)
    now = monthly.select("segment", "year", "month", "requests")
    earlier = monthly.select("segment", (F.col("year") + 1).alias("year"), "month", F.col("requests").alias("last_year"))
    forecast = reduce(DataFrame.unionByName, [expected_requests(monthly, year) for year in years])
    at = ["segment", "year", "month"]
    return grid.join(now, at, "left").join(earlier, at, "left").join(forecast, at, "left").select(
        "segment", F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"),
        F.when(F.col("year") == known, F.coalesce("requests", F.lit(0))).alias("requests"),
        F.coalesce("last_year", F.lit(0)).alias("last_year"), F.coalesce("forecast", F.lit(0.0)).alias("forecast"))
