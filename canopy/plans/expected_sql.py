"""DuckDB SQL stating the expected rows of a query: one ``sql/<query>.sql``
file per query whose result plain SQL can state, over views named after
the tables."""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")


def load_sql() -> dict[str, str]:
    """Read every ``sql/<query>.sql`` file into a name-to-text mapping."""
    out = {}
    for name in sorted(os.listdir(SQL_DIR)):
        if name.endswith(".sql"):
            with open(os.path.join(SQL_DIR, name)) as fh:
                out[name[:-4]] = fh.read()
    return out


SQL = load_sql()
