"""DuckDB statements of what a query returns, stored as ``<query>.sql`` beside the
query code. They read the landed tables registered as views under their own
names, and serve as independent checks of the Spark jobs."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def load(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()
