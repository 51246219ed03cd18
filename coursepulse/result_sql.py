"""DuckDB SQL stating the result of the jobs whose result SQL can state.

Each ``<name>.sql`` file sits beside the code of the query it checks.  A file
starting with ``-- uses shared`` continues the common CTEs of ``_shared.sql``
(selection, dimensions and the five fact tables).  Tables
are referenced by their names (registered as views); the pseudonymisation
salt appears as ``{salt}`` and is filled in with the salt the jobs use.
"""

from __future__ import annotations

from pathlib import Path

PACKAGE = Path(__file__).resolve().parent
SHARED = "_shared.sql"


def result_queries(salt: str) -> dict[str, str]:
    """Query name -> DuckDB SQL."""
    shared = (PACKAGE / SHARED).read_text()
    out = {}
    for path in sorted(PACKAGE.rglob("*.sql")):
        if path.name == SHARED:
            continue
        text = path.read_text()
        if text.lstrip().startswith("-- uses shared"):
            text = shared + text
        out[path.stem] = text.replace("{salt}", salt.replace("'", "''"))
    return out
