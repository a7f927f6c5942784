"""Reference SQL for the queries, as an independent check of their results.

The SQL files beside this module restate what each query returns in plain
SQL over the same tables (registered as views under their table names).
They tokenize lines with regular expressions instead of a CSV parser and
parse dates with ``strptime``, so they check the Spark code paths rather
than repeat them.  The SQL is written for DuckDB.

Every file may use three shared relations, added in front as common table
expressions: ``records`` (eight tokens per non-blank line), ``dated_records``
(records plus ``visitor_time``, ``url`` and ``rejected``), ``hits`` and
``complete_hits``.
"""

from __future__ import annotations

from importlib import resources

_BASE = ("records", "dated_records", "hits", "complete_hits")

# Queries whose result is one of the shared relations.
_SHARED = {"log_scan": "records", "hits": "hits", "complete_hits": "complete_hits"}


def _read(name: str) -> str:
    return resources.files("hitrank.plans").joinpath("sql", f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    files = resources.files("hitrank.plans").joinpath("sql").iterdir()
    names = {f.name[:-4] for f in files if f.name.endswith(".sql")} - set(_BASE)
    return sorted(names | set(_SHARED))


def reference_sql(name: str) -> str:
    """Full SQL text for query ``name``, with the shared relations in front."""
    body = f"SELECT * FROM {_SHARED[name]}" if name in _SHARED else _read(name)
    return with_shared(body)


def with_shared(body: str) -> str:
    """Put the shared relations in front of any SQL that uses them."""
    ctes = ",\n".join(f"{base} AS (\n{_read(base)}\n)" for base in _BASE)
    code = "\n".join(line for line in body.splitlines() if not line.lstrip().startswith("--"))
    if code.lstrip().upper().startswith("WITH"):
        # The query's own common table expressions follow the shared ones.
        return f"WITH {ctes},\n{code.lstrip()[4:]}"
    return f"WITH {ctes}\n{body}"
