"""Plain SQL statements of some queries, for DuckDB over the same input tables.

Each ``sql/<query>.sql`` file states what the query of that name returns,
with the input tables available as views under their own names.  They are
independent statements of the rules, used to check the Spark jobs.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")

#: Queries whose result must equal another query's, stated by that query's SQL.
#: Incremental ingest in two runs equals one batch ingest of the whole table.
SAME_RESULT_AS = {"ingest_incremental": "ingest_corpus"}


def statements() -> dict:
    """Query name -> SQL text, for every statement in the ``sql`` folder."""
    out = {}
    for name in sorted(os.listdir(SQL_DIR)):
        if name.endswith(".sql"):
            with open(os.path.join(SQL_DIR, name), encoding="utf-8") as f:
                out[name[: -len(".sql")]] = f.read()
    for name, same in SAME_RESULT_AS.items():
        out[name] = out[same]
    return out
