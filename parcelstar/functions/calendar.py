"""Calendar and time-of-day attributes as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spanish month names, January to December.
MONTH_NAMES = ["Enero", "Febrero", "Marzo", "Abril", "Mayo", "Junio", "Julio", "Agosto",
               "Septiembre", "Octubre", "Noviembre", "Diciembre"]

# Spanish weekday names, Monday to Sunday.
DAY_NAMES = ["Lunes", "Martes", "Miércoles", "Jueves", "Viernes", "Sábado", "Domingo"]

# Parts of the day by hour: 0-5 Madrugada, 6-11 Mañana, 12-17 Tarde, 18-23 Noche.
DAY_PARTS = [(0, 5, "Madrugada"), (6, 11, "Mañana"), (12, 17, "Tarde")]
LAST_DAY_PART = "Noche"


def _pick(names: list[str], position: Column) -> Column:
    """The 1-based ``position``-th entry of a literal list (NULL outside it)."""
    return F.element_at(F.array(*[F.lit(n) for n in names]), position)


def month_name(month: Column) -> Column:
    return _pick(MONTH_NAMES, month)


def iso_weekday(date: Column) -> Column:
    """Weekday with Monday 1 to Sunday 7 (``dayofweek`` would start on Sunday)."""
    return F.weekday(date) + 1


def day_name(day_of_week: Column) -> Column:
    return _pick(DAY_NAMES, day_of_week)


def day_part(hour: Column) -> Column:
    expr = F
    for lo, hi, name in DAY_PARTS:
        expr = expr.when(hour.between(lo, hi), F.lit(name))
    return expr.otherwise(F.lit(LAST_DAY_PART))


def month_label(month_name_col: Column, year: Column) -> Column:
    """``Enero 2024``; NULL when a part is NULL."""
    return F.concat(month_name_col, F.lit(" "), year.cast("string"))


def date_attributes(date: Column) -> list[Column]:
    """The calendar attributes of a date, as named columns."""
    dow = iso_weekday(date)
    return [
        F.year(date).alias("year"),
        F.quarter(date).alias("quarter"),
        F.month(date).alias("month"),
        month_name(F.month(date)).alias("month_name"),
        F.dayofmonth(date).alias("day_of_month"),
        dow.alias("day_of_week"),
        day_name(dow).alias("day_name"),
        (dow >= 6).alias("is_weekend"),
    ]
