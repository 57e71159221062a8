from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import assert_rows_equal, to_sorted_rows
from tests.stops import stopped_at
from zoneflow import storage
from zoneflow.datasets import SCHEMAS
from zoneflow.functions.times import as_utc
from zoneflow.tables import cursors
from zoneflow.tables.cursors import Cursor, CursorKey

EARLY = as_utc("2023-12-01")
LATE = as_utc("2024-01-01T00:00:00.000001")
BRONZE = CursorKey("from", "to", "bronze")
SILVER = CursorKey("from", "to", "silver")
CURSOR_KEY_SCHEMA = "from_dataset_name string, to_dataset_name string, to_layer string"


@pytest.fixture
def store(spark, zones):
    return zones.cursors(spark)


def test_default_is_persisted_on_first_use(store):
    assert Cursor(store, BRONZE, EARLY).get() == EARLY
    assert Cursor(store, BRONZE, LATE).get() == EARLY
    assert Cursor(store, SILVER, LATE).get() == LATE


def test_last_write_wins_despite_clock_skew(store, frame):
    store.import_log(
        frame([(*BRONZE, LATE, as_utc("2999-01-01"))], SCHEMAS["cursor_log"])
    )
    cursor = Cursor(store, BRONZE, LATE)
    cursor.set(EARLY)
    assert cursor.get() == EARLY


def test_rewound_flag_survives_consolidation_and_clears_on_next_write(store):
    cursor = Cursor(store, BRONZE, LATE)
    assert not cursor.position().rewound
    store.rewind("bronze", EARLY)
    store.consolidate()
    assert cursor.position()[:2] == (EARLY, True)
    cursor.set(EARLY.replace(day=2))
    assert not cursor.position().rewound


def test_get_or_init_is_idempotent(store, frame):
    defaults_df = frame(
        [(*BRONZE, EARLY), (*BRONZE, EARLY)],
        f"{CURSOR_KEY_SCHEMA}, default_state timestamp",
    )
    first_df = store.get_or_init(defaults_df)
    second_df = store.get_or_init(defaults_df)
    assert_rows_equal(first_df, [(*BRONZE, EARLY, True)])
    assert_rows_equal(second_df, [(*BRONZE, EARLY, False)])
    assert store.log().count() == 1


def test_advance_never_moves_cursor_backward(store, frame):
    Cursor(store, BRONZE, LATE).get()
    store.advance(
        frame(
            [(*BRONZE, EARLY), (*SILVER, EARLY)],
            f"{CURSOR_KEY_SCHEMA}, delta_state timestamp",
        )
    )
    assert_rows_equal(store.current(), [(*BRONZE, LATE), (*SILVER, EARLY)])


def test_concurrent_writes_are_preserved_and_consolidated(spark, zones, store):
    keys = [CursorKey("from", f"to {i}", "bronze") for i in range(4)]
    with ThreadPoolExecutor(len(keys)) as pool:
        list(
            pool.map(
                lambda key: Cursor(zones.cursors(spark), key, EARLY).set(LATE), keys
            )
        )
    log_before = to_sorted_rows(store.log())
    store.consolidate()
    assert len(store.recent().inputFiles()) == 1
    assert to_sorted_rows(store.log()) == log_before
    assert_rows_equal(store.current(), [(*key, LATE) for key in keys])


def test_input_file_count_stays_bounded_as_history_grows(store, monkeypatch):
    monkeypatch.setattr(cursors, "WRITES_PER_VOLUME", 3)
    cursor = Cursor(store, BRONZE, EARLY)
    for day in range(1, 14):
        cursor.set(EARLY.replace(day=day))
    assert len(store.recent().inputFiles()) <= 3
    assert cursor.get().day == store.log().count() == 13


def test_failed_or_concurrent_consolidation_preserves_cursors(store, monkeypatch):
    Cursor(store, BRONZE, EARLY).set(EARLY)
    with stopped_at(storage, "create_file"):
        store.consolidate()
    original_write = cursors._write

    def consolidate_then_write(*args):
        monkeypatch.setattr(cursors, "_write", original_write)
        store.consolidate()
        store.consolidate()
        original_write(*args)

    monkeypatch.setattr(cursors, "_write", consolidate_then_write)
    Cursor(store, SILVER, EARLY).set(LATE)
    assert_rows_equal(store.current(), [(*BRONZE, EARLY), (*SILVER, LATE)])
    assert store.log().count() == 2
