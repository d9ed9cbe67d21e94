"""Reference SQL for queries whose result SQL can state exactly.

Each ``sql/<query>.sql`` file is DuckDB SQL over the input tables, registered
as views under their own names, computing what the query of the same name in
:mod:`martwright.plans.queries` returns.  Tests run both and compare.
``{cleaned_landing}`` and ``{cleaned_relanding}`` in a file stand for the query
of ``cleaned_landing.sql`` over the first and the second delivery.
"""

from __future__ import annotations

from importlib import resources


def oracle_sql_texts() -> dict[str, str]:
    """Query name -> DuckDB SQL, for every query with a reference SQL file."""
    plans = resources.files("martwright.plans")
    cleaned = (plans / "cleaned_landing.sql").read_text(encoding="utf-8")
    again = cleaned.replace("FROM sales_landing", "FROM sales_relanding")
    out = {}
    for item in sorted((plans / "sql").iterdir(), key=lambda p: p.name):
        if item.name.endswith(".sql"):
            text = item.read_text(encoding="utf-8")
            out[item.name[: -len(".sql")]] = text.replace("{cleaned_landing}", cleaned).replace("{cleaned_relanding}", again)
    return out
