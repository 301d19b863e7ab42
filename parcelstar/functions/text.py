"""Keyword classification and label building."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Urgency rules, tried in order on the lower-cased label as substrings; the first match wins.
# Accents are not folded, so both spellings of "clínico" are listed.
URGENCY_RULES = [
    ("Alta", ["urgente", "urgencia", "vital"]),
    ("Media", ["normal", "2-3", "comercial", "clínico", "clinico"]),
]
URGENCY_DEFAULT = "Baja"


def keyword_category(text: Column, rules=URGENCY_RULES, default: str = URGENCY_DEFAULT) -> Column:
    """Category of the first rule with a keyword contained in ``lower(text)``; NULL text gives the
    default."""
    lowered = F.lower(text)
    expr = F
    for category, words in rules:
        hit = None
        for word in words:
            cond = F.coalesce(lowered.contains(word), F.lit(False))
            hit = cond if hit is None else (hit | cond)
        expr = expr.when(hit, F.lit(category))
    return expr.otherwise(F.lit(default))


def concat_label(*parts: Column | str) -> Column:
    """Concatenate parts; any NULL part gives NULL (unlike ``concat_ws``)."""
    return F.concat(*[F.lit(p) if isinstance(p, str) else p for p in parts])
