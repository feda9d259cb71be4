"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``sql/<job>.sql`` file is a query over the stored tables registered as
views under their table names. ``{accepted_frames}`` and ``{signal_classes}``
inside a file stand for the subqueries of ``sql/accepted_frames.sql`` (the
accepted feed frames) and ``sql/signal_classes.sql`` (catalog signals with
their class). The tests compare each job with its SQL.
"""

from __future__ import annotations

from importlib import resources

_PARTS = ("accepted_frames", "signal_classes", "rejected_frames", "csv_lines_checked", "csv_cells", "fault_episodes", "range_check")
_INNER = _PARTS[:5]


def _read(name: str) -> str | None:
    f = resources.files("heliotel.plans").joinpath("sql", f"{name}.sql")
    return f.read_text() if f.is_file() else None


def reference_sql(name: str) -> str | None:
    """The SQL for job ``name``, or None when the job has none."""
    text = _read(name)
    if text is None or name in _INNER:
        return None
    for _ in range(3):
        for part in _PARTS:
            if "{" + part + "}" in text:
                text = text.replace("{" + part + "}", "(" + _read(part).strip().rstrip(";") + ")")
    return text
