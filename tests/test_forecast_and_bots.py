"""Volume forecasts and automated accounts on small series with known answers."""

from __future__ import annotations

import datetime as dt

import pytest

from regstream.plans.activity import detect_bot_accounts, forecast_event_volume
from regstream.schemas import RAW_EVENTS, TABLE_SCHEMAS


def event(n: int, user: int | None, kind: str, at: dt.datetime) -> tuple:
    at = at.replace(tzinfo=dt.timezone.utc)
    return f"{kind}-{user}-{n}", user, kind, None, int(at.timestamp() * 1000), at.replace(tzinfo=None)


def test_forecast_continues_trend_and_weekday(spark, tmp_path):
    start = dt.datetime(2024, 6, 3, 12)  # a Monday
    rows = [event(n, None, "click", start + dt.timedelta(days=day)) for day in range(14) for n in range(day * 100, day * 100 + 10 + day)]
    rows += [event(0, 1, "login", start)]  # seen once: later days count as zero
    spark.createDataFrame(rows, RAW_EVENTS).write.parquet(f"{tmp_path}/user_events.parquet")
    got = {r["event_type"]: r for r in forecast_event_volume(spark, str(tmp_path)).collect()}
    click, login = got["click"], got["login"]
    assert click["forecast_day"] == dt.date(2024, 6, 17) and click["last_day_events"] == 23
    assert click["slope"] == pytest.approx(1) and click["trend_forecast"] == pytest.approx(24)
    assert click["weekday_forecast"] == pytest.approx((10 + 17) / 2)
    assert click["forecast"] == pytest.approx((24 + 13.5) / 2)
    assert login["mean_daily"] == pytest.approx(1 / 14) and login["weekday_forecast"] == pytest.approx(0.5)
    assert login["trend_forecast"] == 0 and login["forecast"] >= 0


def test_only_the_automated_account_is_flagged(spark, tmp_path):
    start = dt.datetime(2024, 6, 3, 9)
    rows = [event(n, user, ["click", "page_view", "search"][n % 3], start + dt.timedelta(minutes=20 * n + user % 7))
            for user in range(1, 201) for n in range(6)]
    rows += [event(n, 900, "click", start + dt.timedelta(seconds=n)) for n in range(600)]
    spark.createDataFrame(rows, RAW_EVENTS).write.parquet(f"{tmp_path}/user_events.parquet")
    spark.createDataFrame([(1, *[None] * 6)], TABLE_SCHEMAS["user_accounts"]).write.parquet(f"{tmp_path}/user_accounts.parquet")
    got = {r["user_id"]: r for r in detect_bot_accounts(spark, str(tmp_path)).collect()}
    assert len(got) == 201 and [u for u, r in got.items() if r["is_bot"]] == [900]
    assert got[900]["events"] == 600 and got[900]["peak_per_minute"] == 60 and got[900]["active_minutes"] == 10
    assert got[900]["event_share"] == pytest.approx(600 / 1800) and got[900]["top_type_share"] == 1
    assert [u for u, r in got.items() if r["known_account"]] == [1]
