"""How services move through the process: the backlog day by day, and the paths taken."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timeparse import MICROS_PER_HOUR, micros_between
from .reports import TERMINAL_STATE, Warehouse, fact_states

STUCK_DAYS = 2


def dated_changes(w: Warehouse) -> DataFrame:
    """State changes with a time and a known state, with ``_at``, by which a service's changes are ordered."""
    rows = fact_states(w, ["state_change_key", "service_id", "state_ts"]).where(F.col("state_ts").isNotNull())
    return rows.withColumn("_at", F.struct("state_ts", "state_order", "state_change_key"))


def service_backlog_by_day(w: Warehouse) -> DataFrame:
    """Per calendar day and unfinished state: the services in that state at the end of the day, and those of
    them without a change for more than 48 hours.

    Only a service's last change of a day decides where it stands at night, which leaves few rows even of a
    service with very many changes. It stays there until the next day with a change. Each stay adds one to the day it begins and
    takes one from the day it ends, and sums along the calendar give the backlog, so that no row per service and
    day ever arises."""
    day = F.to_date("state_ts")
    nights = dated_changes(w).groupBy("service_id", day.alias("day")).agg(
        F.max(F.struct("state_ts", "state_order", "state_change_key", "state_key")).alias("_last"))
    stays = nights.select("day", "_last.state_key", F.lead("day").over(
        Window.partitionBy("service_id").orderBy("day")).alias("until"))

    def step(at, services, stuck):
        return F.struct(at.alias("day"), F.lit(services).alias("services"), F.lit(stuck).alias("stuck"))

    stuck_from = F.date_add("day", STUCK_DAYS)
    stuck_until = F.greatest(F.col("until"), stuck_from)
    steps = F.array(step(F.col("day"), 1, 0), step(F.col("until"), -1, 0), step(stuck_from, 0, 1),
                    step(F.when(F.col("until").isNotNull(), stuck_until), 0, -1))
    # What happened before the calendar counts on its first day.
    days = w["dim_date"].select("full_date")
    first = days.agg(F.min("full_date")).scalar()
    changes = stays.select("state_key", F.explode(steps).alias("s")).where("s.day is not null").groupBy(
        "state_key", "s.day").agg(F.sum("s.services").alias("services"), F.sum("s.stuck").alias("stuck_services"))
    changes = changes.withColumn("full_date", F.greatest("day", first)).groupBy("state_key", "full_date").agg(
        F.sum("services").alias("services"), F.sum("stuck_services").alias("stuck_services"))
    open_states = w["dim_state"].where(F.col("state_name") != TERMINAL_STATE).select("state_key", "state_name")
    grid = days.join(F.broadcast(open_states), F.lit(True)).join(changes, ["full_date", "state_key"], "left")
    so_far = Window.partitionBy("state_key").orderBy("full_date").rowsBetween(Window.unboundedPreceding, 0)
    return grid.select("full_date", "state_key", "state_name", *(
        F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast("long").alias(c) for c in ("services", "stuck_services")))


def service_paths(w: Warehouse) -> DataFrame:
    """Each path that services take up to their first completion: how many take it, their share and their mean hours.

    The changes of one service and day are put in order first, and these pieces are then joined, so that a
    service with very many changes is dealt out by day. Pieces hold state keys; names only come in for distinct paths."""
    codes = F.array_sort(F.collect_list(F.struct("_at", "state_key", (F.col("state_name") == TERMINAL_STATE).alias("done"))))
    pieces = dated_changes(w).groupBy("service_id", F.to_date("state_ts").alias("day")).agg(codes.alias("rows"))

    def up_to_done(items):
        at = F.array_position(F.transform(items, lambda x: x["done"]), True)
        return F.when(at > 0, F.slice(items, F.lit(1), at.cast("int"))).otherwise(items)

    pieces = pieces.withColumn("rows", up_to_done(F.col("rows"))).select(
        "service_id", F.struct(
            "day", F.array_join(F.transform("rows", lambda x: x["state_key"].cast("string")), ",").alias("keys"),
            F.element_at("rows", -1)["done"].alias("done"), F.col("rows")[0]["_at"]["state_ts"].alias("start"),
            F.element_at("rows", -1)["_at"]["state_ts"].alias("end")).alias("piece"))
    # Days after that of the first completion drop out before pieces are gathered.
    done = pieces.where("piece.done").groupBy("service_id").agg(F.min("piece.day").alias("_done_day"))
    pieces = pieces.join(done, "service_id", "left").where("_done_day is null or piece.day <= _done_day")
    whole = pieces.groupBy("service_id").agg(F.array_sort(F.collect_list("piece")).alias("pieces"))
    taken = whole.select(
        F.array_join(F.col("pieces.keys"), ",").alias("keys"),
        micros_between(F.col("pieces")[0]["start"], F.element_at("pieces", -1)["end"]).cast("decimal(38,0)").alias("micros"))
    paths = taken.groupBy("keys").agg(F.count("*").alias("services"), F.sum("micros").alias("micros"))
    names = w["dim_state"].agg(F.map_from_entries(F.collect_list(
        F.struct(F.col("state_key").cast("string"), "state_name")))).scalar()
    path = F.array_join(F.transform(F.split("keys", ","), lambda key: F.element_at("_names", key)), " -> ")
    # Different states may share a name.
    named = paths.withColumn("_names", names).withColumn("path", path).groupBy("path").agg(
        F.sum("services").alias("services"), F.sum("micros").alias("micros"))
    total = named.agg(F.sum("services")).scalar()
    return named.select("path", "services", (100.0 * F.col("services") / total).alias("pct"),
                        ((F.col("micros") / F.col("services")).cast("double") / float(MICROS_PER_HOUR)).alias("avg_hours"))
