"""Personal data in texts: patterns propose spans, checksums confirm them, context adjusts scores.

Kinds that a pattern and a validator settle on their own are always reported: e-mail addresses, IPv4
addresses (parts up to 255), payment cards (12 to 19 digits, Luhn) and international phone numbers
(9 to 15 digits). Weaker kinds start from a score of their own, gain from a passed checksum and from
words such as "account" or "call" nearby, and are reported from ``MIN_SCORE``: bank account numbers
(IBAN, mod 97) and national phone numbers. A national phone number never overlaps a sure kind; an account
number may, as its digits can look like a card's.

Only SQL functions are used. Odd input: a null text has no spans; empty and very long texts are
searched whole; extra columns pass through untouched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import spans as sp

EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
IBAN = r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}(?![A-Za-z0-9])"
IBAN_START = r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?=(?:\x20?[A-Z0-9]){11})"
#: Characters in an account number, by country.
IBAN_SIZES = (
    "AD24 AE23 AL28 AT20 AZ28 BA20 BE16 BG22 BH22 BI27 BR29 BY28 CH21 CR22 CY28 CZ24 DE22 DJ27 DK18 DO28 EE20 EG29 "
    "ES24 FI18 FK18 FO18 FR27 GB22 GE22 GI23 GL18 GR27 GT28 HN28 HR21 HU28 IE22 IL23 IQ23 IS26 IT27 JO30 KW30 KZ20 "
    "LB28 LC32 LI21 LT20 LU20 LV21 LY25 MC27 MD24 ME22 MK19 MN20 MR27 MT31 MU30 NI28 NL18 NO15 OM23 PK24 PL28 PS29 "
    "PT25 QA29 RO24 RS22 RU33 SA24 SC31 SD18 SE24 SI19 SK24 SM27 SO23 ST25 SV28 TL23 TN24 TR26 UA29 VA22 VG24 XK20 YE30")
LOCAL_PHONE = r"(?<![0-9+().-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![0-9])"

SMALL_PARTS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$"

KINDS = ["email", "ip", "card", "phone", "iban", "local_phone"]
#: Words that make a weak candidate likelier when they stand near it.
CONTEXT = {"iban": r"(?i)\b(?:iban|account|konto|compte|cuenta|bank)",
           "local_phone": r"(?i)\b(?:phone|tel|call|mobile|fax|telefon|tel[eé]fono|t[eé]l[eé]phone)"}
CONTEXT_CHARS = 60
START_SCORE = {"iban": 0.2, "local_phone": 0.4}
CHECKSUM_GAIN, CONTEXT_GAIN, MIN_SCORE = 0.5, 0.3, 0.6


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def mod97_valid(value: Column) -> Column:
    """Whether an account number passes the ISO 7064 check: its first four characters moved to the
    end and letters read as 10 to 35, the remainder by 97 is 1."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    turned = F.concat(plain.substr(F.lit(5), F.length(plain)), plain.substr(1, 4))

    def step(rest, char):
        code = F.ascii(char)
        return F.when(code < 65, (rest * 10 + code - 48) % 97).otherwise((rest * 100 + code - 55) % 97)

    return F.aggregate(F.regexp_extract_all(turned, F.lit("."), F.lit(0)), F.lit(0), step) == 1


def account_numbers(text: Column) -> Column:
    """Account numbers that pass the check, without the words or numbers after them.

    Every possible beginning is read on its own, up to the end of a word: where the country's size says,
    or for countries without a known size, at the last end that passes."""
    def valid(value):
        country, size = value.substr(1, 2), F.length(F.replace(value, F.lit(" "), F.lit("")))
        sizes = F.lit(IBAN_SIZES)
        fits = F.contains(sizes, F.concat(country, size.cast("string"))) | ~F.contains(sizes, country)
        return (size >= 15) & fits & mod97_valid(value)

    def read(s, parts):
        # At most 34 characters, a blank before each but the first, and the one that follows.
        words = F.split(F.regexp_extract(sp.cut(parts, s["start"], F.lit(68)), f"^{IBAN}", 0), " ")
        ends = F.transform(F.sequence(F.size(words), F.lit(1), F.lit(-1)), lambda n: F.array_join(F.slice(words, 1, n), " "))
        value = F.get(F.filter(ends, valid), F.lit(0))
        return F.struct(s["start"].alias("start"), (s["start"] + F.length(value)).alias("end"), value.alias("value"))

    starts = sp.find(text, IBAN_START, text.rlike(IBAN))
    found = F.when(text.rlike(IBAN), sp.let(sp.parts_of(text), lambda parts: F.transform(starts, lambda s: read(s, parts))))
    return F.filter(F.coalesce(found, F.array().cast(sp.SPAN)), lambda s: s["value"].isNotNull())


def scored(text: Column, found: Column, kind: str, checksum=None) -> Column:
    """The weak candidates that reach ``MIN_SCORE``."""
    def enough(s, parts):
        first = F.greatest(s["start"] - CONTEXT_CHARS, F.lit(0))
        near = sp.cut(parts, first, s["end"] + CONTEXT_CHARS - first).rlike(CONTEXT[kind])
        score = F.lit(START_SCORE[kind]) + F.when(near, CONTEXT_GAIN).otherwise(0.0)
        if checksum:
            score += F.when(checksum(s["value"]), CHECKSUM_GAIN).otherwise(-1.0)
        return score >= MIN_SCORE

    return F.when(F.size(found) == 0, found).otherwise(
        sp.let(sp.parts_of(text), lambda parts: F.filter(found, lambda s: enough(s, parts))))


def with_spans(docs: DataFrame, text_col: str = "text", out: str = "pii") -> DataFrame:
    """``docs`` with a column ``out`` of spans (start, rank, end, kind, value), in text order."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    digit = text.rlike("[0-9]")
    n_digits = lambda s: F.length(digits(s["value"]))
    email = sp.find(text, EMAIL, F.contains(text, F.lit("@")))
    ip = F.filter(sp.find(text, IP, digit & F.contains(text, F.lit("."))), lambda s: s["value"].rlike(SMALL_PARTS))
    card = F.filter(sp.find(text, CARD, text.rlike(r"[0-9](?:[\x20-]?[0-9]){11}")),
                    lambda s: n_digits(s).between(12, 19) & F.call_function("luhn_check", digits(s["value"])))
    phone = F.filter(sp.find(text, PHONE, digit & F.contains(text, F.lit("+"))), lambda s: n_digits(s).between(9, 15))
    iban = scored(text, account_numbers(text), "iban", mod97_valid)
    local = scored(text, sp.find(text, LOCAL_PHONE, text.rlike(LOCAL_PHONE)), "local_phone")
    found = docs.withColumns({f"_sure_{out}": F.concat(*(
        sp.labelled(x, KINDS[i], i) for i, x in enumerate([email, ip, card, phone])))})
    sure = F.col(f"_sure_{out}")
    local = F.filter(sp.labelled(local, "local_phone", 5), lambda s: ~F.exists(
        sure, lambda o: (o["start"] < s["end"]) & (s["start"] < o["end"])))
    return found.withColumn(out, F.array_sort(F.concat(sure, sp.labelled(iban, "iban", 4), local))).drop(f"_sure_{out}")


def redacted(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data in the text replaced by the kind, e.g. ``<EMAIL>``."""
    found = with_spans(docs, text_col, "_found_spans")
    return found.withColumn(text_col, sp.masked(F.col(text_col), F.col("_found_spans"))).select(*docs.columns)
