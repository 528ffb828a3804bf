"""DuckDB SQL that states what several datasets return, used to check them.

Each statement runs over views named after the tables (``feed_records``,
``incident_store``, ``zones``). The statements live in ``plans/sql``, one file
per dataset named after it. A file whose first line is ``-- uses stages`` is
a SELECT over the shared stages in ``_stages.sql`` (typed, clean, joined,
faceted, recent, delayed, ...), which are prepended as one WITH clause.
"""

from __future__ import annotations

from importlib import resources

USES_STAGES = "-- uses stages"


def _sql_folder():
    return resources.files("incidentlens.plans").joinpath("sql")


def oracle_queries() -> dict[str, str]:
    """Dataset name to a complete DuckDB statement."""
    folder = _sql_folder()
    stages = folder.joinpath("_stages.sql").read_text(encoding="utf-8")
    stage_lines = "\n".join(line for line in stages.splitlines() if not line.startswith("--"))
    out = {}
    for entry in sorted(folder.iterdir(), key=lambda e: e.name):
        if not entry.name.endswith(".sql") or entry.name.startswith("_"):
            continue
        text = entry.read_text(encoding="utf-8")
        if text.startswith(USES_STAGES):
            text = f"WITH\n{stage_lines}\n{text[len(USES_STAGES):].strip()}"
        out[entry.name[: -len(".sql")]] = text
    return out
