"""Reference SQL for the jobs whose result is fully determined by their input.

Each ``sql/<job>.sql`` file states, in DuckDB's dialect over the source tables registered
as views under their names, what the job of that name returns. The tests run both and
compare; jobs with random draws (the forest) or clock-named outputs have no file.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def load() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}


QUERIES = load()
