"""Shared fixtures: one local Spark session and the folder of test tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from remarklens.session import local_session

TABLES = ("activities", "report_words", "stop_lexicon", "pos_lexicon", "valence_lexicon", "emotion_lexicon")


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="remarklens-tests-")
    session = local_session(
        app_name="remarklens-tests",
        shuffle_partitions=8,
        driver_memory="8g",
        extra={"spark.checkpoint.dir": checkpoints},
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="remarklens-scratch-")


# A hand-sized activity table. Every row is made up for the tests.
F1_ROWS = [
    ("acct1", "Call", "Good demo, good price.", "Open", "North", "Sales", "rep_a", "Out"),
    ("acct2", "Call", "Payment follow-up on 12/03", "Open", "North", "Collection", "rep_a", "Out"),
    ("acct3", "Visit", "The payment delay is bad and the client wants a refund", "Open", "South", "Collection", "rep_b", "In"),
    ("acct4", "Mail", 'Payment "delay"\nagain', "Open", "South", "Collection", "rep_b", "In"),
    ("acct5", "Call", "Good price for café payment", "Won", "East", "Sales", "rep_ab", "Out"),
    ("acct6", "Call", "12345", "Open", "East", "Sales", "rep_a", "Out"),
    ("acct7", "Call", "12 34", "Open", "East", "Sales", "rep_a", "Out"),
    ("acct8", "Call", "NA", "Open", "East", "Sales", "rep_b", "Out"),
    ("acct9", "Call", "Good lead", None, "East", "Sales", "rep_b", "Out"),
    ("acct10", "Call", "Good lead", "", "East", "Sales", "rep_b", "Out"),
]

F1_SCHEMA = (
    "activity_id long, AccountName string, ActivityName string, ActivityDescription string, "
    "ActivityOutcome string, EventLocation string, ActivityPurpose string, User string, "
    "ActivityDirectionName string, activity_at timestamp, logged_at timestamp"
)


def activity_frame(spark, rows):
    base = dt.datetime(2024, 1, 1)
    data = [
        (i + 1, *r, base + dt.timedelta(hours=i), base + dt.timedelta(hours=i, minutes=5))
        for i, r in enumerate(rows)
    ]
    return spark.createDataFrame(data, F1_SCHEMA)


@pytest.fixture
def f1(spark):
    return activity_frame(spark, F1_ROWS)


@pytest.fixture
def f1_stop(spark):
    return spark.createDataFrame([(w, "fixture") for w in ["the", "is", "and", "a", "on", "for"]], "word string, lexicon string")


@pytest.fixture
def f1_valence(spark):
    return spark.createDataFrame([("good", 2), ("bad", -3), ("delay", -1), ("refund", -1)], "word string, score int")


@pytest.fixture
def f1_emotion(spark):
    rows = [("good", "joy"), ("good", "trust"), ("payment", "trust"), ("bad", "anger"), ("bad", "disgust"), ("delay", "anger")]
    return spark.createDataFrame(rows, "word string, sentiment string")


@pytest.fixture
def f1_pos(spark):
    rows = [
        ("good", "Adjective"),
        ("good", "Noun"),
        ("bad", "Adjective"),
        ("delay", "Verb (transitive)"),
        ("delay", "Verb (intransitive)"),
        ("refund", "Verb (transitive)"),
    ]
    return spark.createDataFrame(rows, "word string, pos string")
