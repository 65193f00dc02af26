"""Alerts for overdue addresses, batch by batch. All rows are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from cohortmap.sources.schemas import ADDRESSES, GEOCODE_SOURCES, GEOCODES
from cohortmap.streaming import alerts

T = dt.datetime


def address(number, day, code="7001", active=1):
    return number, number + 100, "1 Road", None, None, None, code, active, T(2020, 1, day) if day else None


def geocode(number, when, usable=True):
    return number, 1, "7001" if usable else None, None, None, None, None, when


def test_alerts_come_and_go(spark, tmp_path, monkeypatch):
    folders = {name: str(tmp_path / name) for name in ("addresses", "geocodes", "geocode_sources")}
    target = str(tmp_path / "tables")

    def arrive(addresses=(), geocodes=(), links=()):
        for rows, schema, folder in zip((addresses, geocodes, links), (ADDRESSES, GEOCODES, GEOCODE_SOURCES), folders.values()):
            spark.createDataFrame(list(rows), schema).coalesce(1).write.mode("append").parquet(folder)

    def after():
        query = alerts.overdue_geocode_alerts(spark, folders, target, str(tmp_path / "checkpoint"))
        query.awaitTermination()
        # Waiting rows are in the tables, not in the memory of a stateful stream, which many rows would fill.
        assert all(not progress["stateOperators"] for progress in query.recentProgress)
        found = alerts.read_alerts(spark, target).collect()
        assert all(r["due_at"] == r["added_at"] + dt.timedelta(30) and r["person_id"] == r["address_id"] + 100 for r in found)
        return sorted(r["address_id"] for r in found)

    arrive([address(1, 1), address(1, 1), address(2, 5), address(3, None), address(4, 1, None), address(5, 1, active=0)])
    assert after() == []  # nothing is due yet
    # A later row moves the clock past the first due time, on which it is due at once.
    arrive(geocodes=[geocode(50, T(2020, 1, 31))], links=[(50, None), (51, 2)])
    assert after() == [1]
    arrive(geocodes=[geocode(52, T(2020, 3, 1), usable=False)], links=[(52, 1)])
    assert after() == [1, 2]
    # The geocode of a link that came before arrives late and was in time; another one was not.
    arrive(geocodes=[geocode(51, T(2020, 1, 9)), geocode(53, T(2020, 2, 1))], links=[(53, 1)])
    assert after() == [1]
    arrive([address(6, 2)])  # a late address is overdue when it comes
    with monkeypatch.context() as m:  # the batch stops before its last step and is repeated
        m.setattr(alerts, "refresh_table", lambda *_: 1 / 0)
        with pytest.raises(Exception):
            after()
    assert after() == [1, 6] == after()
    arrive(geocodes=[geocode(54, None)], links=[(54, 6), (54, 1)])  # without a load time: before all others
    assert after() == []
