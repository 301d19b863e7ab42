"""Counts and digests of the plain kinds of personal data and secrets against direct searches."""

import os
import re
from hashlib import sha256

import pytest

from parcelstar.llm import queries


def luhn(text):
    digits = [int(c) for c in reversed(text) if c.isdigit()]
    return sum(d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(digits)) % 10 == 0


def n_digits(text):
    return sum(c.isdigit() for c in text)


PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(?:\.[0-9]+){3}", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
    "card": (r"[0-9](?:[ -]?[0-9])+", lambda m: 12 <= n_digits(m[0]) <= 19 and luhn(m[0])),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= n_digits(m[0]) <= 15)}
SECRETS = {
    "assign": (r"(?i:password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?([A-Za-z0-9+/_.=-]+)", lambda m: len(m[1]) >= 6),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20), "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 24)}


def plain(text, kinds):
    found = {kind: [m for m in re.finditer(pattern, text or "") if valid(m)] for kind, (pattern, valid) in kinds.items()}
    spans = sorted((m.start(), i, f"{kind}:{m.start()}:{m.end()}") for i, (kind, ms) in enumerate(found.items()) for m in ms)
    return (*map(len, found.values()), sha256(",".join(s for *_, s in spans).encode()).hexdigest())


@pytest.mark.parametrize("table_set", ["odd", "sf0.01"])
@pytest.mark.parametrize("report,kinds", [(queries.personal_data_spans, PERSONAL), (queries.secret_spans, SECRETS)])
def test_report_matches_a_direct_search(spark, data_root, table_set, report, kinds):
    folder = os.path.join(data_root, table_set)
    texts = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    expected = sorted((r["doc_id"], *plain(r["text"], kinds)) for r in texts)
    assert sorted(tuple(r)[:-1] for r in report(spark, folder).collect()) == expected


def test_very_many_matches_in_one_text(spark, tmp_path):
    """Made-up addresses, cards and tokens, more than a block of positions holds."""
    rows = [(1, "é 1.2.3.4 a@b.cd 4111 1111 1111 1111 token=abcdef " * 6000), (2, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    for report, kinds in ((queries.personal_data_spans, PERSONAL), (queries.secret_spans, SECRETS)):
        assert sorted(tuple(r)[:-1] for r in report(spark, str(tmp_path)).collect()) == [(i, *plain(t, kinds)) for i, t in rows]
