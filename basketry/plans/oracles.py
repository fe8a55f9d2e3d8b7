"""DuckDB SQL stating the results of the jobs that SQL can express, read
from the ``sql`` folder beside this module.  Tables are views under their
own names.  Tests compare each job with its statement."""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")

ORACLE_SQL = {p.stem: p.read_text() for p in sorted(_SQL_DIR.glob("*.sql"))}
