"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``.sql`` file in ``sql/`` is named for what it computes and reads the
input tables as views under their own names. Tests run it in DuckDB and
compare the result with the Spark job.
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    return (_DIR / f"{name}.sql").read_text()
