"""Repeated predictions are told apart on every column, by rows that stay small."""

import datetime as dt

import pytest

from busdensity.plans import feed

from .landed import UTC, arrival, poll, write_table

AT = dt.datetime(2025, 7, 12, 11, 57, tzinfo=UTC)


@pytest.fixture()
def planned_once(spark):
    """Plans stay as they are first made, so that their figures can be read after a run."""
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", before)


def shuffled_bytes(node) -> list[int]:
    """The bytes that each exchange below ``node`` dealt out, before compression."""
    own = [node.metrics().apply("dataSize").value()] if node.nodeName() == "Exchange" else []
    below = node.children()
    return own + [n for i in range(below.size()) for n in shuffled_bytes(below.apply(i))]


def test_long_texts_are_not_kept(spark, scratch, planned_once):
    # made-up predictions with very long station names
    rows = [arrival(1, f"V{i}", "A1", i, stationName="Arch Station " * 80) for i in range(2000)]
    write_table(scratch, "arrivals", rows + rows[:500])
    write_table(scratch, "polls", [poll(1, AT)])
    found = feed.repeated_predictions(spark, scratch)
    assert [tuple(r) for r in found.collect()] == [(1, 200, 2500, 2000, 500)]
    dealt = shuffled_bytes(found._jdf.queryExecution().executedPlan())
    assert dealt and max(dealt) < 100 * len(rows)


def test_rows_that_look_alike_differ(spark, scratch):
    # made-up predictions that differ only in a missing value or in where one text ends
    row = arrival(1, "V1", "A1", 60)
    alike = [{**row, "platformName": p, "direction": d} for p, d in [
        (None, None), ("", None), (None, ""), ("-", None), ("null", None), ("ab", "c"), ("a", "bc"), ("1:a", None), ("a", None)]]
    write_table(scratch, "arrivals", [*alike, alike[0], alike[0], alike[5], {**row, "poll_id": None}, {**row, "poll_id": None}])
    write_table(scratch, "polls", [poll(1, AT)])
    found = {tuple(r) for r in feed.repeated_predictions(spark, scratch).collect()}
    assert found == {(1, 200, 12, 9, 3), (None, None, 2, 1, 1)}
