"""Independent SQL statements of what the queries return, for checking them with DuckDB.

Each ``sql/<name>.sql`` file is the body of one query written against the named subqueries of
``sql/warehouse.sql`` (the star schema in SQL); :func:`statement` joins the two into one statement
that runs over the source tables registered as views under their own names.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text("utf-8")


def available() -> list[str]:
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir()
                  if p.name.endswith(".sql") and p.name != "warehouse.sql")


def statement(name: str) -> str:
    body = "\n".join(line for line in _read(name).splitlines() if not line.startswith("--"))
    prefix = "\n".join(line for line in _read("warehouse").splitlines()
                       if not line.startswith("--"))
    body = body.strip().rstrip(";")
    if body[:4].upper() == "WITH":
        # The body's own named subqueries continue the list.
        return f"WITH {prefix},\n{body[4:]}"
    return f"WITH {prefix}\n{body}"
