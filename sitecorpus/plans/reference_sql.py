"""DuckDB SQL that states what some queries return, one ``sql/<query>.sql`` file each.

The SQL runs over the same Parquet tables registered as views under their
names; tests compare each query's rows with it.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(SQL_DIR.glob("*.sql"))}
