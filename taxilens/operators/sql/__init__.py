"""Reference SQL (DuckDB dialect) stating what each report returns.

Each ``<report>.sql`` file is an independent statement of a report over the
raw tables ``yellow_trips``, ``green_trips``, ``taxi_zones`` and
``weather_daily``, or the receipt log ``meter_receipts``. It may use the shared views of ``views.sql``:

* ``trips`` -- both services in canonical columns,
* ``timed`` -- ``trips`` plus ``duration_s``, whole seconds pickup to dropoff,
* ``zone_rows`` -- ``zone_id`` (null as 0) and ``zone_name``, repeats kept,
* ``weather_days`` -- strictly parsed weather dates with measures zero-filled,
* ``services`` -- the two service names.

:func:`reference_sql` returns the complete, self-contained statement. The
test suite runs it in DuckDB and compares it with the Spark report.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of all reports that have reference SQL."""
    return sorted(
        p.name[:-4]
        for p in resources.files(__name__).iterdir()
        if p.name.endswith(".sql") and p.name != "views.sql"
    )


def reference_sql(name: str) -> str:
    """The self-contained reference statement of report ``name``."""
    body = _read(name).strip().rstrip(";")
    return f"WITH {_read('views').strip()}\nSELECT * FROM (\n{body}\n) AS report"
