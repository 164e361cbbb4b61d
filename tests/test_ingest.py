"""Reading a CRM CSV export: quoting, line breaks, empty and NA cells."""

from __future__ import annotations

import datetime as dt

from remarklens.plans.remarks import ingest_activities
from remarklens.sources.tables import read_activities_csv

HEADER = (
    "activity_id,AccountName,ActivityName,ActivityDescription,ActivityOutcome,EventLocation,"
    "ActivityPurpose,User,ActivityDirectionName,activity_at,logged_at"
)

# Made-up export lines: a quoted line break with a CRLF, doubled quotes, an unquoted empty cell
# (NULL), a quoted empty cell, NA, 'na' and a cell of spaces.
LINES = [
    '1,"Acme","Call","Payment ""delay""\r\nagain","Open","North","Sales","rep_a","Out",'
    "2024-01-01T10:00:00.123456,2024-01-01T11:00:00.000001",
    '2,"Acme","Call",,"","NA","Sales","   ","na",2024-01-02T10:00:00.000000,2024-01-02T10:30:00.000000',
]


def test_csv_export_is_read_byte_for_byte(spark, scratch):
    path = f"{scratch}/export.csv"
    with open(path, "w", newline="") as fh:
        fh.write(HEADER + "\n" + "\n".join(LINES) + "\n")
    rows = {r["activity_id"]: r for r in read_activities_csv(spark, path).collect()}
    assert len(rows) == 2
    first, second = rows[1], rows[2]
    assert first["ActivityDescription"] == 'Payment "delay"\r\nagain'
    assert first["activity_at"] == dt.datetime(2024, 1, 1, 10, 0, 0, 123456)
    assert second["ActivityDescription"] is None
    assert second["ActivityOutcome"] is None
    assert second["EventLocation"] is None
    assert second["User"] == "   "
    assert second["ActivityDirectionName"] == "na"


def test_ingest_stores_typed_table(spark, scratch):
    path = f"{scratch}/export.csv"
    with open(path, "w", newline="") as fh:
        fh.write(HEADER + "\n" + "\n".join(LINES) + "\n")
    stored = ingest_activities(spark, path, f"{scratch}/activities.parquet")
    assert stored.count() == 2
    assert dict(stored.dtypes)["activity_id"] == "bigint"
    assert dict(stored.dtypes)["logged_at"] == "timestamp"
