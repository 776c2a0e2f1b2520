"""DuckDB reference SQL for the published queries, used to test the Spark jobs.

Each query's SQL sits in a ``.sql`` file beside the code that computes it. A first line
``-- uses: a, b`` names other queries it reads; they are put in front as common table
expressions, so every returned statement reads only the landed tables.
"""

from __future__ import annotations

import re
from pathlib import Path

_ROOT = Path(__file__).resolve().parent.parent
_DIRS = [_ROOT / "operators", _ROOT / "sources", _ROOT / "streaming", _ROOT / "ml"]


def _files() -> dict[str, Path]:
    return {p.stem: p for d in _DIRS for p in sorted(d.glob("*.sql"))}


def _body(name: str, files: dict[str, Path]) -> str:
    # The same-game-inclusive variants differ from the published chain only in the running
    # frame of the means, and in reading the inclusive stage before them.
    if name == "team_form_inclusive":
        return _body("team_form", files).replace("AND 1 PRECEDING)", "AND CURRENT ROW)")
    if name == "feature_matrix_inclusive":
        return _body("feature_matrix", files).replace("team_form ", "team_form_inclusive ")
    if name == "model_table_inclusive":
        return _body("model_table", files).replace("FROM feature_matrix", "FROM feature_matrix_inclusive")
    return files[name].read_text()


INCLUSIVE_USES = {
    "team_form_inclusive": ["team_context"],
    "feature_matrix_inclusive": ["team_form_inclusive", "odds_games"],
    "model_table_inclusive": ["feature_matrix_inclusive"],
}


def _uses(name: str, files: dict[str, Path]) -> list[str]:
    if name in INCLUSIVE_USES:
        return INCLUSIVE_USES[name]
    m = re.match(r"--\s*uses:\s*(.*)", _body(name, files))
    return [u.strip() for u in m.group(1).split(",")] if m else []


def sql(name: str) -> str:
    """The self-contained DuckDB statement for query ``name``."""
    files = _files()
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in _uses(n, files):
            if dep not in order:
                visit(dep)
                order.append(dep)

    visit(name)
    body = _body(name, files)
    if not order:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_body(d, files)}\n)" for d in order)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"


# Statements that only serve other statements, not published queries.
HELPERS: set[str] = set()


def all_sql() -> dict[str, str]:
    return {name: sql(name) for name in _files() if name not in HELPERS}
