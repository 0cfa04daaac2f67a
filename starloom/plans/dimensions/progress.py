"""Track a dimension's load progress in table properties stored alongside its data.

A load may run before its extract arrives. The date is then marked as checked, which unblocks the
fact load, but not as loaded, so the next catch-up load processes it. If only a lookup source was
missing, the date is marked as loaded and that source is recorded as pending.

Legacy tables that predate per-date tracking record only their latest date, as ``loaded_through``.
It remains a lower bound on the last loaded date, and a backfill replays earlier dates once.
"""

from collections.abc import Mapping
from datetime import date
from typing import Any

from starloom.sources.table import Table


def get_loaded_dates(table: Table) -> set[date]:
    """Return the dates for which a load has processed source rows."""
    return set(map(date.fromisoformat, table.properties.get("loaded_dates", ())))


def get_last_loaded_date(table: Table) -> date | None:
    """Return the latest date for which source rows have been loaded."""
    dates = [*get_loaded_dates(table), _get_date_property(table, "loaded_through")]
    return max(filter(None, dates), default=None)


def get_last_checked_date(table: Table) -> date | None:
    """Return the latest date for which a load has run, with or without source rows."""
    return _get_date_property(table, "checked_through") or _get_date_property(
        table, "loaded_through"
    )


def get_pending_sources(table: Table) -> dict[date, list[str]]:
    """Map each date that was loaded with missing lookup extracts to the pending source names."""
    pending_sources = table.properties.get("awaited", {})
    return {date.fromisoformat(day): names for day, names in pending_sources.items()}


def progress(
    table: Table, new_loads: Mapping[date, list[str]], checked_through: date
) -> dict[str, Any]:
    """Build table properties that add ``new_loads`` and drop dates after ``checked_through``.

    ``new_loads`` maps each newly loaded date to its pending sources.
    """
    loaded = {*get_loaded_dates(table), *new_loads}
    legacy_watermark = _get_date_property(table, "loaded_through")
    pending = {
        day: names
        for day, names in {**get_pending_sources(table), **new_loads}.items()
        if names
    }
    return {
        "loaded_dates": sorted(
            day.isoformat() for day in loaded if day <= checked_through
        ),
        "loaded_through": (
            min(legacy_watermark, checked_through).isoformat()
            if legacy_watermark
            else None
        ),
        "checked_through": checked_through.isoformat(),
        "awaited": {
            day.isoformat(): sorted(pending[day])
            for day in pending
            if day <= checked_through
        },
    }


def _get_date_property(table: Table, name: str) -> date | None:
    value = table.properties.get(name)
    return date.fromisoformat(value) if value else None
