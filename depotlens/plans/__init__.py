"""The reports. Each public function takes ``(spark, source, ...)`` where
``source`` is a folder of Parquet tables or a :class:`~depotlens.sources.Tables`,
and returns a lazy DataFrame covering every store at once.

``sql_statements()`` returns, for some reports, an independent statement of
the same result in plain SQL (DuckDB dialect, tables as views under their own
names, default parameters). The test-suite runs both and compares them.
"""

from __future__ import annotations

from importlib import resources


def sql_statements() -> dict[str, str]:
    """Report name -> SQL text of the ``.sql`` files shipped beside the reports."""
    folder = resources.files(__name__).joinpath("sql")
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in sorted(folder.iterdir(), key=lambda e: e.name)
        if entry.name.endswith(".sql")
    }
