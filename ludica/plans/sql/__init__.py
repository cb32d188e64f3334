"""Reference SQL (DuckDB dialect) stating what each query returns.

``base.sql`` defines the game tables over the three dumps (registered as
views ``game_catalog``, ``user_reviews`` and ``user_libraries``) as named
subqueries; each ``<query>.sql`` is a SELECT over them.  The tests compare
the Spark jobs with these statements; the jobs never run them.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql") and p.name != "base.sql")


def over_game_tables(statement: str) -> str:
    """``statement`` with the game tables defined before it."""
    base = "\n".join(line for line in _read("base").splitlines() if not line.startswith("--"))
    body = statement.strip()
    if body.upper().startswith("WITH "):
        return f"WITH {base},\n{body[5:]}"
    return f"WITH {base}\n{body}"


def reference_sql(name: str) -> str:
    """The complete DuckDB statement for query ``name``."""
    return over_game_tables(_read(name))
