"""Gateway CSV ingest: one line per rule, and the valid/quarantined/skipped partition law."""

import tempfile

from pyspark.sql import functions as F

from fleetlens.sources import feed
from fleetlens.sources.tables import FEED_LINES_SCHEMA, read_feed_lines

HEADER = feed.FEED_HEADER

# Lines made up for the test, one per rule, with carriage returns on some.
LINES = [
    (1, HEADER + "\r", None),
    (2, "", None),
    (3, "\r", None),
    (4, "2025-06-01 10:00:00,VH1,10,90,50,40.1,-3.2\r", "valid"),
    (5, '2025-06-01 10:00:00,"VH1", 10 ,90, 50 ,40.1,-3.2', "valid"),
    (6, "2025-06-01 10:00:00,VH1,,90,50,,-3.2", "valid"),
    (7, "2025-06-01 10:00:00,VH1,+10,-5,007,.5,3.", "valid"),
    (8, "2025-06-01 10:00:00,VH1,10,90,50,40.1", "field_count"),
    (9, "2025-06-01 10:00:00,VH1,10,90,50,40.1,-3.2,9", "field_count"),
    (10, "2025-02-30 10:00:00,VH1,10,90,50,40.1,-3.2", "bad_timestamp"),
    (18, "2025-06-01 10:00:60,VH1,10,90,50,40.1,-3.2", "bad_timestamp"),
    (11, "2025/06/01 10:00:00,VH1,10,90,50,40.1,-3.2", "bad_timestamp"),
    (12, "2025-06-01 10:00:00,,10,90,50,40.1,-3.2", "missing_vehicle"),
    (13, "2025-06-01 10:00:00,VH1,NA,90,50,40.1,-3.2", "bad_number"),
    (14, "2025-06-01 10:00:00,VH1,12.5,90,50,40.1,-3.2", "bad_number"),
    (15, "2025-06-01 10:00:00,VH1,99999999999,90,50,40.1,-3.2", "bad_number"),
    (16, "2025-06-01 10:00:00,VH1,10,90,50,1e5,-3.2", "bad_number"),
    (17, HEADER, None),
]


def lines_df(spark):
    rows = [(i, "gw/f.csv", i, text) for i, text, _ in LINES]
    return spark.createDataFrame(rows, FEED_LINES_SCHEMA)


def test_each_rule(spark):
    parsed = {r["line_id"]: r for r in feed.parse_feed_lines(lines_df(spark)).collect()}
    for i, _, expect in LINES:
        row = parsed[i]
        if expect is None:
            assert row["outcome"] == "skipped", i
        elif expect == "valid":
            assert row["outcome"] == "valid", (i, row["reason"])
        else:
            assert (row["outcome"], row["reason"]) == ("quarantined", expect), i
    assert parsed[5]["vehicle_id"] == "VH1" and parsed[5]["speed"] == 10 and parsed[5]["fuel_level"] == 50
    assert parsed[6]["speed"] is None and parsed[6]["lat"] is None
    assert (parsed[7]["speed"], parsed[7]["engine_temp"], parsed[7]["fuel_level"]) == (10, -5, 7)


def test_ingest_writes_both_sides(spark):
    folder = tempfile.mkdtemp(prefix="fleetlens-feed-")
    feed.ingest(lines_df(spark), folder)
    valid = feed.read_ingested(spark, folder, "valid")
    bad = feed.read_ingested(spark, folder, "quarantined")
    assert valid.count() == 4 and bad.count() == 10
    assert bad.where(F.col("line_id") == 8).first()["line"] == LINES[7][1]


def test_partition_law_on_real_lines(spark, odd_dir):
    lines = read_feed_lines(spark, odd_dir)
    counts = {r["outcome"]: r["count"] for r in feed.parse_feed_lines(lines).groupBy("outcome").count().collect()}
    assert sum(counts.values()) == lines.count()
    assert counts.get("quarantined", 0) > 0 and counts.get("skipped", 0) > 0
