"""Plain SQL statements of what some queries return, used to check them in another engine.

Each ``<query>.sql`` file beside this module (or beside the streaming jobs) states one query's result over views named after
the input tables (``product_ratings``, ``pickups``, ...). The statements are written for DuckDB
and spell each computation out directly (pairwise distances, explicit token positions), so they
check the Spark plans independently rather than repeating them.
"""

from __future__ import annotations

from pathlib import Path

_FOLDERS = (Path(__file__).parent, Path(__file__).parent.parent / "streaming")


def check_sql(name: str) -> str:
    """The SQL statement for query ``name``."""
    for folder in _FOLDERS:
        path = folder / f"{name}.sql"
        if path.exists():
            return path.read_text()
    raise KeyError(name)
