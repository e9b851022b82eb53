"""Corrections of landing files on small made-up events."""

import datetime as dt

from riverbed.operators import landing
from riverbed.sources.tables import SCHEMAS

START = dt.datetime(2026, 3, 1)


def test_corrections_compare_the_body_read_with_the_current_one(spark):
    events = [("a", "put", 0, "x\ny\ny\n"), ("a", "put", 2, "y\r\nx\r\n\r\n"), ("a", "put", 1, "never read"),
              ("gone", "put", 0, "one\n"), ("gone", "put", 1, "two"), ("gone", "delete", 1, None),
              ("moved lines", "put", 0, "1\n2"), ("moved lines", "put", 1, "2\n1\n"),
              ("tie", "put", 0, "b"), ("tie", "put", 0, None), ("back", "put", 0, "z"), ("back", "delete", 1, None), ("back", "put", 2, "z"),
              ("_tmp/a", "put", 0, "x"), ("_tmp/a", "put", 1, "y"), ("only deleted", "delete", 0, None)]
    rows = [{"path": path, "event": event, "modified_at": START + dt.timedelta(hours=hour), "body": body} for path, event, hour, body in events]
    frame = spark.createDataFrame(rows, SCHEMAS["landing_files"])
    assert {tuple(r) for r in landing.landing_corrections(frame).collect()} == {
        ("a", "y", 2, 1), ("a", "", 0, 1), ("gone", "one", 1, 0)}
