"""Reference SQL for DuckDB that states what some queries return.

Each ``<name>.sql`` file is one complete query over the tables registered as
views under their table names.  A line ``-- include: <part>`` is replaced by
the shared common table expressions in ``_<part>.sql``.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    lines = []
    for line in (HERE / f"{name}.sql").read_text().splitlines():
        if line.startswith("-- include: "):
            lines.append(reference_sql("_" + line.split(": ", 1)[1].strip()))
        else:
            lines.append(line)
    return "\n".join(lines)


def available() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql") if not p.stem.startswith("_"))
