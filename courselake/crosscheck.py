"""Independent DuckDB statements of what the queries return.

Each package keeps them in its ``sql`` folder, one query per file. A file may read another by its
name, as it would a table; the raw tables must be registered under their own names.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in _PACKAGE_DIR.glob("*/sql/*.sql")
    }


def get_crosscheck_sql(name: str) -> str:
    """The statement of that name, complete with everything that it builds on."""
    return build_standalone_sql(_load_statements()[name])


def build_standalone_sql(statement: str, **replaced: str) -> str:
    """Prefix a statement with the named statements that it reads, directly or not.

    A complete statement in ``replaced`` takes the place of the statement or table of that name.
    """
    known = {**_load_statements(), **replaced}
    reads: dict[str, list[str]] = {}
    pending = _find_referenced_names(statement, known)
    while pending:
        name = pending.pop()
        if name not in reads:
            reads[name] = (
                [] if name in replaced else _find_referenced_names(known[name], known)
            )
            pending.extend(reads[name])
    if not reads:
        return statement
    ordered = TopologicalSorter(reads).static_order()
    steps = ",\n".join(f"{name} AS MATERIALIZED (\n{known[name]})" for name in ordered)
    return f"WITH {steps}\nSELECT * FROM (\n{statement})"


def _find_referenced_names(statement: str, known: dict[str, str]) -> list[str]:
    return sorted(set(re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", statement)) & set(known))
