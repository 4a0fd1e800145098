"""Reference SQL (DuckDB dialect) stating what the exactly-specified jobs return.

Each ``sql/<job>.sql`` file computes the job's result from the input tables,
registered as views under their table names; files starting with ``_`` are
shared common table expressions spliced in by name.  The test suite compares
the Spark jobs with these statements.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
FRAGMENTS = {"clean_panel": "_clean_panel", "woe": "_woe", "binning": "_binning",
             "model_table": "_model_table",
             "latest_entry": "_latest_entry", "items": "_items", "drift": "_drift",
             "rupees": "_rupees"}


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def load(name: str) -> str:
    """The SQL of job ``name`` with its shared fragments spliced in."""
    text = _strip_comments((SQL_DIR / f"{name}.sql").read_text())
    for key, fragment in FRAGMENTS.items():
        token = "{" + key + "}"
        if token in text:
            text = text.replace(token, _strip_comments((SQL_DIR / f"{fragment}.sql").read_text()))
    return text


def oracle_queries() -> dict[str, str]:
    """``{job name: SQL}`` for every job with reference SQL."""
    return {p.stem: load(p.stem) for p in sorted(SQL_DIR.glob("*.sql"))
            if not p.stem.startswith("_")}
