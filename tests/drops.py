"""Helper for writing small transaction exports to a landing zone."""

from __future__ import annotations

from pathlib import Path

from zoneflow.trades.bronze import DROP_FOLDER
from zoneflow.trades.export import HEADER
from zoneflow.zones import Zones


def drop(
    zones: Zones,
    day: str,
    *instruments: str,
    name: str = "export 1.csv",
    year: int = 2023,
) -> Path:
    """Write a CSV with one purchase of 10.50 per instrument to the landing partition for ``day`` (an ISO date)."""
    path = Path(
        zones.landing,
        DROP_FOLDER,
        "year={}/month={}/day={}".format(*day.split("-")),
        name,
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    lines = [
        HEADER,
        *(
            f"Gennemført;{instrument};01-06-{year};Køb;1;-10,50"
            for instrument in instruments
        ),
    ]
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    return path
