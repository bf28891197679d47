"""Notification bodies: parsing, rejects, created CSV keys and key decoding."""

import datetime as dt
import json
import os

from barflow.operators import notifications as ops

# Made-up notification bodies in the bucket's event shape.


def _record(key, event="ObjectCreated:Put", with_name=True):
    rec = {
        "eventVersion": "2.1",
        "eventTime": "2021-01-04T10:00:00.123Z",
        "s3": {"bucket": {"name": "landing"}, "object": {"key": key, "size": 10}},
    }
    if with_name:
        rec["eventName"] = event
    return rec


def _events(spark, bodies):
    rows = [(f"m{i}", dt.datetime(2021, 1, 4, 10, i), 1, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "message_id string, sent_at timestamp, receive_count int, body string")


BODIES = [
    json.dumps({"Records": [_record("daily/date%3D2021-01-04/my+file%2B1.csv")]}),
    json.dumps({"Records": [_record("top+100%/X+2021.csv"), _record("pics/a.JPG")]}),
    json.dumps({"Records": [_record("daily/date%3D2021-01-04/my+file%2B1.csv", "ObjectCreated:Copy")]}),
    json.dumps({"Records": [_record("gone.csv", "ObjectRemoved:Delete")]}),
    json.dumps({"Records": [_record("x.CSV", "objectcreated:put")]}),
    json.dumps({"Records": [_record("y.csv.gz")]}),
    json.dumps({"Records": []}),
    json.dumps({"Service": "test", "Event": "TestEvent"}),
    json.dumps({"Records": [_record("n.csv", with_name=False)]}),
    json.dumps({"Records": [{"eventName": "ObjectCreated:Put", "s3": {"object": {}}}]}),
    '{"Records": [{"eventName": "ObjectCreated:Put", "s3": {"obj',
    "not json",
]


def test_parse_status(spark):
    out = [r["status"] for r in ops.notification_parse(_events(spark, BODIES)).orderBy("sent_at").collect()]
    assert out == ["ok"] * 6 + ["empty_records", "no_records", "ok", "ok", "bad_json", "bad_json"]


def test_rejects_one_reason_each(spark):
    out = {r["message_id"]: r["reason"] for r in ops.notification_rejects(_events(spark, BODIES)).collect()}
    assert out == {"m6": "empty_records", "m7": "no_records", "m8": "no_event_name", "m9": "no_key",
                   "m10": "bad_json", "m11": "bad_json"}


def test_records_and_first_records(spark):
    ev = _events(spark, BODIES)
    recs = ops.notification_records(ev).where("message_id = 'm1'").orderBy("record_pos").collect()
    assert [r["record_pos"] for r in recs] == [0, 1]
    assert recs[0]["event_time"] == dt.datetime(2021, 1, 4, 10, 0, 0, 123000)
    assert recs[0]["size"] == 10 and recs[0]["bucket"] == "landing"
    first = ops.notification_records(ev, first_only=True).where("message_id = 'm1'").collect()
    assert len(first) == 1 and first[0]["raw_key"] == "top+100%/X+2021.csv"


def test_created_csv_keys_decoded_once(spark):
    ev = _events(spark, BODIES)
    keys = sorted(r["key"] for r in ops.new_csv_keys(ops.csv_keys_from_events(ev)).collect())
    assert keys == ["daily/date=2021-01-04/my file+1.csv", "top 100%/X 2021.csv"]
    loaded = spark.createDataFrame([("top 100%/X 2021.csv",)], "file_key string")
    left = [r["key"] for r in ops.new_csv_keys(ops.csv_keys_from_events(ev), loaded).collect()]
    assert left == ["daily/date=2021-01-04/my file+1.csv"]


def test_every_message_is_rejected_or_yields_objects(spark):
    ev = _events(spark, BODIES)
    rejected = {r["message_id"] for r in ops.notification_rejects(ev).collect()}
    objects = {r["message_id"] for r in ops.notification_objects(ev).collect()}
    assert rejected.isdisjoint(objects)
    assert rejected | objects == {f"m{i}" for i in range(len(BODIES))}
