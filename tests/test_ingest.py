import pytest
from tarpit.plans import ingest as Q
from tests.oracle import assert_same, duck

CASES = [
    (Q.ingest_events, Q.INGEST_EVENTS_SQL),
    (Q.export_events_csv, Q.EXPORT_EVENTS_CSV_SQL),
    (Q.validate_feed, Q.VALIDATE_FEED_SQL),
    (Q.validation_summary, Q.VALIDATION_SUMMARY_SQL),
    (Q.field_presence, Q.FIELD_PRESENCE_SQL),
    (Q.ingested_type_counts, Q.INGESTED_TYPE_COUNTS_SQL),
    (Q.reconcile_feed, Q.RECONCILE_FEED_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, query, sql):
    path = f"{data_root}/{folder}"
    assert_same(query(spark, path), duck(path), sql)


def test_parse_feed_types_and_extras(spark, tmp_path):
    import json

    import pandas as pd

    # Made-up feed lines: valid objects with numbers, text, nested extras, and broken lines.
    lines = [
        '{"_id": {"$oid": "1"}, "eventid": "cowrie.session.connect", "src_port": 22.0, "dst_port": "23", '
        '"duration": 1e3, "timestamp": "2026-03-01T00:00:01.5Z", "kexAlgs": ["a", "b"], "sensor": "s1"}',
        '{"eventid": "cowrie.login.failed", "src_port": 22.5, "username": "", "password": null, '
        '"timestamp": "2026-03-01T00:00:02+00:00"}',
        '{"eventid": "x"',
        "",
        "[]",
        "null",
        "{}",
        "﻿{\"eventid\": \"y\"}",
        "plain words",
    ]
    df = pd.DataFrame({"line_id": range(1, len(lines) + 1), "page_no": 1, "payload": lines})
    df["received_at"] = pd.Timestamp("2026-03-01", tz="UTC")
    df.to_parquet(tmp_path / "event_feed.parquet")
    out = {r.line_id: r for r in Q.parse_feed(spark, str(tmp_path)).collect()}
    assert sorted(out) == [1, 2, 7]
    a, b = out[1], out[2]
    assert (a.src_port, a.dst_port, a.duration) == (22, None, 1000.0)
    assert json.loads(a.extras) == {"kexAlgs": ["a", "b"], "sensor": "s1"}
    assert b.src_port is None and b.username == "" and b.password is None and b.extras is None
    assert str(a.event_time) == "2026-03-01 00:00:01.500000"
    status = {r.line_id: r.status for r in Q.validate_feed(spark, str(tmp_path)).collect()}
    assert status == {1: "WARNING", 2: "WARNING", 3: "ERROR", 4: "ERROR", 5: "ERROR", 6: "ERROR", 7: "WARNING",
                      8: "ERROR", 9: "ERROR"}


def test_ingest_quarantine_keeps_raw_event(spark, data_root, tmp_path):
    import json

    import pandas as pd

    out = tmp_path / "ing"
    typed = Q.ingest_events(spark, f"{data_root}/odd", str(out))
    q = pd.read_parquet(out / "quarantine")
    assert len(q) == typed.where("cast_error is not null").count() > 0
    event = json.loads(q["event"].iloc[0])
    assert event["seq"] == q["seq"].iloc[0] and "duration" in event


def test_no_csv_file_holds_more_than_some_rows(spark, tmp_path, monkeypatch):
    """A file whose values hold newlines is read by one task, whatever its size."""
    from tarpit.sources import csv_io

    monkeypatch.setattr(csv_io, "ROWS_PER_FILE", 10)
    rows = spark.range(95).selectExpr("id", "concat('line\n', id) AS text").coalesce(1)
    csv_io.write_csv(rows, str(tmp_path / "rows"))
    assert len(list((tmp_path / "rows").glob("*.csv"))) == 10
    back = csv_io.read_csv(spark, str(tmp_path / "rows"), rows.schema)
    assert sorted(back.collect()) == sorted(rows.collect())
