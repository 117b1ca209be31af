"""Reference SQL, for DuckDB, that states independently what some queries return.

Each `<name>.sql` beside the plan modules computes one query's result from the raw
tables, registered as views under their table names. Report SQL reads the relations
`silver_viagem` (and friends) and is wrapped with their definitions here.
"""

from __future__ import annotations

from importlib.resources import files

# Relations a report's SQL may read, each defined by its own .sql file.
SHARED_RELATIONS = ("silver_viagem", "silver_pagamento", "silver_passagem", "silver_trecho_rows", "silver_trecho")


def sql_text(name: str) -> str:
    return (files("trilha.plans") / f"{name}.sql").read_text(encoding="utf-8")


def reference_sql(name: str) -> str:
    """The full statement for one query: the shared relations it may read, then the query."""
    body = sql_text(name).strip().rstrip(";")
    deps = SHARED_RELATIONS[: SHARED_RELATIONS.index(name)] if name in SHARED_RELATIONS else SHARED_RELATIONS
    if not deps:
        return body
    ctes = ",\n".join(f"{r} AS (\n{sql_text(r).strip().rstrip(';')}\n)" for r in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"
