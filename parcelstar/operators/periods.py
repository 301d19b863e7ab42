"""Looking up values that are valid for a period of time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quarter_of(at: Column) -> Column:
    return F.year(at) * 4 + F.quarter(at)


def valid_at_each(rows: DataFrame, versions: DataFrame, entity: str, at: str, values: dict[str, str],
                  of: str | None = None) -> DataFrame:
    """``rows`` with the ``values`` (column of ``versions``: new name) of the version of ``entity`` that is valid
    at each row's time ``at``; null where there is none. Rows without a time get the present version. The
    entity's id is in the column ``of`` of ``rows`` if it has another name there.

    ``versions`` has ``entity``, ``valid_from`` (included) and ``valid_to`` (excluded), null where open, and
    periods of an entity never overlap, so that the number of rows stays the same. Both sides may be large: a
    version stands in every quarter that its period touches, and rows meet it by entity and quarter, so that a
    busy entity is spread over as many tasks as there are quarters. Quarters outside those in which anything
    changed count as the first or last of these, so that open periods end somewhere."""
    first, last = versions.agg(F.min(quarter_of(F.least("valid_from", "valid_to"))),
                               F.max(quarter_of(F.greatest("valid_from", "valid_to")))).first()
    first, last = F.lit(first or 0), F.lit(last or 0)

    def clamped(moment: Column) -> Column:
        return F.greatest(first, F.least(last, quarter_of(moment)))

    start = F.when(F.col("valid_from").isNull(), first).otherwise(clamped(F.col("valid_from")))
    end = F.when(F.col("valid_to").isNull(), last).otherwise(clamped(F.col("valid_to")))
    present = F.when(F.col("valid_to").isNull(), F.array(F.lit(-1))).otherwise(F.array().cast("array<int>"))
    spread = versions.where(F.col(entity).isNotNull()).select(
        F.col(entity).alias("_entity"), F.col("valid_from").alias("_from"), F.col("valid_to").alias("_to"),
        *(F.col(c).alias(new) for c, new in values.items()),
        F.explode(F.concat(F.sequence(start, end), present)).alias("_quarter"))
    moment = F.col(at)
    quarter = F.when(moment.isNull(), F.lit(-1)).otherwise(clamped(moment))
    inside = moment.isNull() | ((F.col("_from").isNull() | (F.col("_from") <= moment))
                                & (F.col("_to").isNull() | (F.col("_to") > moment)))
    # Spread versions are many times what their compressed files suggest, so they are never broadcast.
    met = rows.join(spread.hint("merge"), (F.col(of or entity) == F.col("_entity")) & (quarter == F.col("_quarter")) & inside, "left")
    return met.select(*rows.columns, *values.values())
