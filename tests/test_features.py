import pytest
from pyspark.sql import functions as F

from tarpit.operators import features as FT
from tarpit.schema import RAW_EVENT_SCHEMA


def _nine_events(spark):
    # (seq, session, src_ip, eventid, username, password): a small made-up log
    # whose running and whole-log counters differ.
    rows = [
        (1, "a", "X", "other.connect", None, None),
        (2, "a", "X", "cowrie.login.failed", "root", "123"),
        (3, "a", "X", "cowrie.login.failed", "root", ""),
        (4, "b", "X", "other.connect", None, None),
        (5, "a", "X", "cowrie.login.success", "admin", "123"),
        (6, "a", "X", "cowrie.command.input", None, None),
        (7, "a", "Y", "cowrie.session.file_download", None, None),
        (8, None, "X", "other.info", None, None),
        (9, "b", "X", "other.closed", None, None),
    ]
    full = [
        {"seq": s, "session": se, "src_ip": ip, "eventid": e, "username": u, "password": p}
        for s, se, ip, e, u, p in rows
    ]
    data = [tuple(r.get(f.name) for f in RAW_EVENT_SCHEMA.fields) for r in full]
    return spark.createDataFrame(data, RAW_EVENT_SCHEMA)


RUNNING_SESSION = {
    1: (1, 0, 0, 0, 0, 0), 2: (2, 1, 0, 0, 1, 1), 3: (3, 2, 0, 0, 2, 1), 4: (1, 0, 0, 0, 0, 0),
    5: (4, 2, 1, 0, 3, 2), 6: (5, 2, 1, 1, 3, 2), 7: (6, 2, 1, 1, 3, 2), 8: (1, 0, 0, 0, 0, 0),
    9: (2, 0, 0, 0, 0, 0),
}
RUNNING_IP = {
    1: (1, 1, 0, 0, 0), 2: (2, 1, 1, 0, 0), 3: (3, 1, 2, 0, 0), 4: (4, 2, 2, 0, 0), 5: (5, 2, 2, 1, 0),
    6: (6, 2, 2, 1, 0), 7: (1, 0, 0, 0, 1), 8: (7, 3, 2, 1, 0), 9: (8, 3, 2, 1, 0),
}


@pytest.mark.parametrize("bucket_rows", [1, 2, 4, 1 << 20])
def test_running_modes_on_nine_events(spark, bucket_rows):
    ev = _nine_events(spark)
    out = FT.running_features(ev, bucket_rows=bucket_rows).collect()
    assert len(out) == 9
    for r in out:
        session = (r.session_event_count, r.login_attempt_count, r.login_success_count, r.cmd_count,
                   r.unique_username_count, r.unique_password_count)
        ip = (r.ip_total_events, r.ip_total_sessions, r.ip_total_login_fail, r.ip_total_login_ok,
              r.ip_total_downloads)
        assert session == RUNNING_SESSION[r.seq], r.seq
        assert ip == RUNNING_IP[r.seq], r.seq


def test_totals_on_nine_events(spark):
    ev = _nine_events(spark)
    s = {r.session: tuple(r[1:]) for r in FT.session_totals(ev).collect()}
    # login_fail, login_ok, cmd, events, distinct users, distinct passwords
    assert s == {"a": (2, 1, 1, 6, 2, 1), "b": (0, 0, 0, 2, 0, 0)}
    ip = {r.src_ip: tuple(r[1:]) for r in FT.ip_totals(ev).collect()}
    assert ip == {"X": (8, 2, 2, 1, 0), "Y": (1, 1, 0, 0, 1)}
    joined = {r.seq: r for r in FT.with_totals(ev).collect()}
    assert joined[8].session_event_count == 0 and joined[8].ip_total_events == 8


def test_dense_ordinal_small_buckets(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7 + 3).alias("seq"))
    out = FT.dense_ordinal(df, bucket_rows=16).orderBy("seq").collect()
    assert [r.ordinal for r in out] == list(range(1, 1001))


@pytest.mark.parametrize("skip,limit", [(0, 10), (95, 40), (990, 50), (1001, 5), (3, 0)])
def test_page_reads_its_part_of_the_log(spark, skip, limit):
    """Positions count across gaps, and one stray value far away is the last row."""
    df = spark.range(0, 1000).select((F.col("id") * 7 + 3).alias("seq")).union(spark.sql("select 1L << 60"))
    want = [i * 7 + 3 for i in range(1000)] + [1 << 60]
    got = FT.page(df, skip, limit, bucket_rows=64).orderBy("ordinal").collect()
    assert [(r.ordinal, r.seq) for r in got] == list(enumerate(want, 1))[skip : skip + limit]


def test_stray_order_values_do_not_widen_buckets(spark):
    df = spark.range(0, 1000).select(F.col("id").alias("seq")).union(spark.sql("select 1L << 60"))
    assert FT.seq_bucket_rows(df, bucket_rows=16) == 16
    assert FT.seq_bucket_rows(df.where("seq < 0")) == FT.DEFAULT_BUCKET_ROWS


def test_running_counts_small_buckets_match_window(spark, sf_small):
    from tarpit.sources.tables import read_raw_events

    ev = read_raw_events(spark, sf_small)
    a = FT.running_features(ev, bucket_rows=37).select("seq", "session_event_count", "ip_total_sessions")
    b = FT.running_features(ev, bucket_rows=1 << 30).select("seq", "session_event_count", "ip_total_sessions")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_scattered_order_values_make_few_ranges(spark):
    """Made up for the test: order values spread over the whole range of a long, some very close."""
    values = sorted({(i * 7919 % 1000) ** 5 * (-1) ** i for i in range(1000)} | {2**62 + i for i in range(300)})
    df = spark.createDataFrame([(v,) for v in values], "seq long").repartition(5)
    found = FT.dense_ordinal(df, bucket_rows=50).orderBy("seq").collect()
    assert [r.ordinal for r in found] == list(range(1, len(values) + 1))
    ranges = [r["count"] for r in FT._in_ranges(df, "seq", 50).groupBy("__b").count().collect()]
    assert 10 < len(ranges) <= 26
    assert FT.dense_ordinal(df.where("seq is null")).count() == 0
