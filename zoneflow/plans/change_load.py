"""Incrementally load row changes from a bronze table into silver."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from zoneflow.functions.times import as_utc
from zoneflow.operators.chain import Step, apply_steps
from zoneflow.tables.cursors import Cursor, CursorPosition
from zoneflow.tables.feed import ChangeFeed
from zoneflow.tables.loads import LoadTable, load_id_after

log = logging.getLogger(__name__)

ChangeReader = Callable[[datetime, datetime], DataFrame]
LoadWriter = Callable[[DataFrame, str], None]


def load_changes(
    read: ChangeReader,
    steps: Sequence[Step],
    write: LoadWriter,
    cursor: Cursor,
    as_of: datetime,
    full_load: bool = False,
    load_starts: Callable[[], Iterable[datetime]] = tuple,
) -> bool:
    """Transform and write the changes between the cursor and ``as_of``, and return whether there were any.

    ``read`` returns the changes in an interval, like :meth:`~zoneflow.tables.feed.ChangeFeed.between`.
    ``write`` receives the rows and a load id, and must overwrite any earlier write with that id: a run that
    fails before committing its cursor reuses the id on retry. A run without changes does not advance the
    cursor. A full load starts from the cursor's default and always writes.

    The stored cursor is the source of truth, even after a rewind, and never advances past ``as_of``. If
    ``write`` appends, pass the table's :meth:`~zoneflow.tables.loads.LoadTable.load_starts` so that, after a
    rewind, existing loads are rewritten to drop any rows beyond the cursor.
    """
    position = (
        CursorPosition(as_utc(cursor.default)) if full_load else cursor.position()
    )
    start = position.state

    def load_interval(after: datetime, through: datetime) -> None:
        write(apply_steps(read(after, through), steps), load_id_after(after))

    has_changes = full_load or not read(start, as_of).isEmpty()
    if has_changes:
        load_interval(start, as_of)
    if position.rewound:
        existing_starts = set(load_starts())
        rewrite_from = max(
            (load_start for load_start in existing_starts if load_start < start),
            default=start,
        )
        for load_start in sorted(
            existing_starts - {start} if has_changes else existing_starts
        ):
            if load_start >= rewrite_from:
                load_interval(load_start, max(load_start, start))
    if has_changes:
        cursor.set(as_of)
        log.info(
            "loaded the changes for %s from %s to %s",
            cursor.key.to_dataset_name,
            start,
            as_of,
        )
    else:
        log.info("no changes for %s since %s", cursor.key.to_dataset_name, start)
    return has_changes


def append_changes(
    feed: ChangeFeed, steps: Sequence[Step], table: LoadTable, cursor: Cursor
) -> bool:
    """Append a feed's changes, up to its ``settled_until`` timestamp, to a table using :func:`load_changes`."""
    as_of = feed.settled_until(datetime.now(UTC))
    if not table.exists():
        table.create_if_absent(apply_steps(feed.between(as_of, as_of), steps).schema)
    return load_changes(
        feed.between,
        steps,
        table.write_load,
        cursor,
        as_of,
        load_starts=table.load_starts,
    )
