"""How far services stray from the expected process."""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .process import dated_changes
from .reports import Warehouse

NEVER = -(1 << 28)


def reading_gains(states: int) -> np.ndarray:
    """What reading each state adds, from every place in the path (row) to every place (column).

    Places 0 to ``states`` say how much of the path is done; the others say that a state was read ahead of its
    neighbour, which has to come next. A step in its place saves two corrections, as it is neither missing nor
    extra, and a swap saves three of four. Corrections count ``states + 1`` each, and swaps one more, so that of equal
    savings the one with most swaps is greatest."""
    unit = states + 1
    gains = np.full((states + 1, 2 * states, 2 * states), NEVER)
    for state in range(1, states + 1):
        done = range(states + 1)
        gains[state, done, done] = 0                                       # an extra row
        gains[state, :state, state] = 2 * unit
        if state > 1:
            gains[state, :state - 1, states + state - 1] = 0               # ahead of the state before it
        if state < states:
            gains[state, states + state, state + 1] = 3 * unit + 1
    return gains


def path_readers(states: int) -> tuple[Callable, Callable]:
    """Two functions for columns: one turns a long list of states into a table of gains between places, the other gives the
    greatest gain over a service's pieces, each a list of states or such a table."""
    gains, places = reading_gains(states), 2 * states

    def after(start, table):
        return np.maximum((start[..., :, None] + table).max(axis=-2), NEVER)

    @F.pandas_udf("array<int>")
    def as_table(pieces: pd.Series) -> pd.Series:
        def table(piece):
            if piece is None:
                return None
            found = np.where(np.eye(places, dtype=bool), 0, NEVER)
            for state in piece:
                found = after(found, gains[state])
            return found.ravel()

        return pieces.map(table, na_action=None)

    @F.pandas_udf("long")
    def greatest_gain(services: pd.Series) -> pd.Series:
        @lru_cache(10_000)
        def gain(pieces):
            best = np.full(places, NEVER)
            best[0] = 0
            for piece in pieces:
                tables = [np.reshape(piece, (places, places))] if len(piece) == places ** 2 else gains[list(piece)]
                for table in tables:
                    best = after(best, table)
            return int(best[:states + 1].max())

        return services.map(lambda pieces: gain(tuple(tuple(piece) for piece in pieces)))

    return as_table, greatest_gain


def process_conformance(w: Warehouse) -> DataFrame:
    """Per service: the fewest corrections that turn the expected path, which has every state once up to the highest that the
    service reached, into its state changes: steps left out, steps added, and neighbours exchanged. Of equally few, those with
    most exchanges count.

    The changes of one service and hour are put in order first. Where they are many, a table of fixed size takes their place: it
    says what they save from any point of the path to any other. So what is gathered for a service grows with the
    calendar only, however many changes it has."""
    keys = [r["state_key"] for r in w["dim_state"].orderBy("state_order", "state_key").select("state_key").collect()]
    states = max(len(keys), 1)
    as_table, greatest_gain = path_readers(states)
    place = F.array_position(F.lit(keys or [-1]), F.col("state_key")).cast("int")
    hours = dated_changes(w).groupBy("service_id", F.to_date("state_ts").alias("day"), F.hour("state_ts").alias("hour")).agg(
        F.array_sort(F.collect_list(F.struct("_at", place.alias("state"))))["state"].alias("piece"))
    size = F.size("piece")
    # A list of exactly the table's size becomes a table too, so that the length tells them apart.
    short = F.when(size < (2 * states) ** 2, F.col("piece"))
    long = F.when(size >= (2 * states) ** 2, F.col("piece"))
    hours = hours.select("service_id", size.alias("rows"), F.array_max("piece").alias("highest"),
                         F.struct("day", "hour", F.coalesce(short, as_table(long)).alias("piece")).alias("piece"))
    services = hours.groupBy("service_id").agg(F.sum("rows").alias("rows"), F.max("highest").alias("highest"),
                                               F.array_sort(F.collect_list("piece"))["piece"].alias("pieces"))
    gain = services.select("service_id", "rows", "highest", greatest_gain("pieces").alias("gain"))
    swaps = F.col("gain") % (states + 1)
    saved = F.floor(F.col("gain") / (states + 1))
    in_place = ((saved - 3 * swaps) / 2).cast("long") + 2 * swaps
    return gain.select("service_id", (F.col("highest") - in_place).alias("missing_steps"), (F.col("rows") - in_place).alias("extra_steps"),
                       swaps.alias("swapped_steps"), (F.col("highest") + F.col("rows") - saved).alias("corrections"))
