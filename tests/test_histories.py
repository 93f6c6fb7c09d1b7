"""Profile histories under late registrations, erasure run twice, and maps that hold a key twice."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq

from regstream.operators.events import load_user_events
from regstream.plans.erasure import erase_personal_data
from regstream.plans.history import merge_registrations, profile_history, profile_versions
from regstream.schemas import RAW_EVENTS, STORED_USERS
from regstream.session import run_folder


def registration(offset: int, email: str | None, gender: str, day: int, written: int) -> tuple:
    # Made-up people.
    at = dt.datetime(2024, 7, written)
    return ("Ada", "Moreau", gender, None, None, email, "ada", f"2024-06-{day:02d}T00:00:00Z", None, None,
            at, "2024", "07", f"{written:02d}", "t", 0, offset)


def test_late_registrations_change_history_where_they_belong(spark):
    steps = [[registration(1, "ada@x.fr", "f", 1, 1), registration(2, "Ada@x.fr ", "f", 10, 1), registration(3, "b@x.fr", "m", 1, 1)],
             [registration(4, "ada@x.fr", "x", 5, 2), registration(3, "c@x.fr", "m", 1, 2), registration(5, None, "m", 1, 2)]]
    folder = run_folder(spark, "history")
    frames = [spark.createDataFrame(rows, STORED_USERS) for rows in steps]
    assert merge_registrations(spark, folder, frames[0]).count() == 2
    for new in [frames[1], frames[1], frames[0]]:  # the last two bring nothing new
        history = merge_registrations(spark, folder, new)
        found = sorted((r["email"], r["version"], r["gender"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day, r["changed"])
                       for r in history.collect())
        assert found == [("ada@x.fr", 1, "f", 1, 5, []), ("ada@x.fr", 2, "x", 5, 10, ["gender"]),
                         ("ada@x.fr", 3, "f", 10, None, ["gender"]), ("c@x.fr", 1, "m", 1, None, [])]
    assert profile_versions(frames[0].limit(0)).count() == 0


def test_history_run_again_stays_the_same(spark, sf0001):
    out = run_folder(spark, "history")
    first = sorted(map(str, profile_history(spark, sf0001, out).collect()))
    assert sorted(map(str, profile_history(spark, sf0001, out).collect())) == first


def test_erasing_again_erases_nothing(spark, sf0001):
    out = run_folder(spark, "erased")
    first = {r["table_name"]: (r["rows"], r["erased"]) for r in erase_personal_data(spark, sf0001, out_dir=out).collect()}
    again = {r["table_name"]: (r["rows"], r["erased"]) for r in erase_personal_data(spark, out).collect()}
    assert first["user_accounts"][1] > 0
    assert again == {name: (rows - erased, 0) for name, (rows, erased) in first.items()}


def test_payload_with_a_repeated_key_keeps_one_entry(spark, tmp_path):
    kinds = [pa.string(), pa.int64(), pa.string(), pa.map_(pa.string(), pa.string()), pa.int64(), pa.timestamp("us", "UTC")]
    row = ["a", 1, "click", [("page", "/a"), ("page", "/b"), ("x", None)], 0, dt.datetime(2024, 6, 1)]
    table = pa.table([pa.array([v], t) for v, t in zip(row, kinds)], names=RAW_EVENTS.fieldNames())
    pq.write_table(table, tmp_path / "events.parquet")
    events = load_user_events(spark.read.schema(RAW_EVENTS).parquet(str(tmp_path / "events.parquet")))
    assert events.first()["event_data"] == {"page": "/b", "x": None}
