import pytest

from tarpit.plans import profile as Q
from tests.oracle import assert_same, duck

CASES = [
    (Q.label_events, Q.LABEL_EVENTS_SQL),
    (Q.event_types_by_label, Q.EVENT_TYPES_BY_LABEL_SQL),
    (Q.event_type_counts, Q.EVENT_TYPE_COUNTS_SQL),
    (Q.source_ip_counts, Q.SOURCE_IP_COUNTS_SQL),
    (Q.login_outcomes, Q.LOGIN_OUTCOMES_SQL),
    (Q.dst_port_counts, Q.DST_PORT_COUNTS_SQL),
    (Q.hourly_activity, Q.HOURLY_ACTIVITY_SQL),
    (Q.daily_trend, Q.DAILY_TREND_SQL),
    (Q.calendar_parts, Q.CALENDAR_PARTS_SQL),
    (Q.top_event_types, Q.TOP_EVENT_TYPES_SQL),
    (Q.top_attackers, Q.TOP_ATTACKERS_SQL),
    (Q.top_usernames, Q.TOP_USERNAMES_SQL),
    (Q.top_passwords, Q.TOP_PASSWORDS_SQL),
    (Q.top_source_ports, Q.TOP_SOURCE_PORTS_SQL),
    (Q.attacker_profile, Q.ATTACKER_PROFILE_SQL),
    (Q.missing_values, Q.MISSING_VALUES_SQL),
    (Q.describe_numeric, Q.DESCRIBE_NUMERIC_SQL),
    (Q.duration_stats, Q.DURATION_STATS_SQL),
    (Q.preview_events, Q.PREVIEW_EVENTS_SQL),
    (Q.sample_events, Q.SAMPLE_EVENTS_SQL),
    (Q.source_count, Q.SOURCE_COUNT_SQL),
    (Q.profile_events, Q.PROFILE_EVENTS_SQL),
    (Q.credential_pairs, Q.CREDENTIAL_PAIRS_SQL),
    (Q.top_commands, Q.TOP_COMMANDS_SQL),
    (Q.top_downloads, Q.TOP_DOWNLOADS_SQL),
    (Q.session_summary, Q.SESSION_SUMMARY_SQL),
    (Q.ip_activity_windows, Q.IP_ACTIVITY_WINDOWS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_medium, query, sql):
    assert_same(query(spark, sf_medium), duck(sf_medium), sql)


def test_column_profile(spark, sf_small):
    rows = Q.column_profile(spark, sf_small).collect()
    assert [r["column_name"] for r in rows][:3] == ["seq", "eventid", "timestamp"]
    types = {r["column_name"]: r["data_type"] for r in rows}
    assert types["seq"] == "bigint" and types["timestamp"] == "timestamp" and types["src_port"] == "string"
    seq = next(r for r in rows if r["column_name"] == "seq")
    assert seq["non_null"] == seq["rows"] > 0


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows_match_sql(spark, data_root, query, sql):
    path = f"{data_root}/odd"
    assert_same(query(spark, path), duck(path), sql)


REPORTS = [
    "missing_values",
    "event_type_counts",
    "top_event_types",
    "top_attackers",
    "top_usernames",
    "top_passwords",
    "top_source_ports",
    "hourly_activity",
    "daily_trend",
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_profile_reports_match_their_queries(spark, data_root, tmp_path, tables):
    """The reports profile_events writes from its one-scan counts equal each report's own query."""
    path = f"{data_root}/{tables}"
    out = str(tmp_path / "profile")
    Q.profile_events(spark, path, out).collect()
    con = duck(path)
    for name in REPORTS:
        written = spark.read.parquet(f"{out}/{name}")
        assert_same(written, con, getattr(Q, f"{name.upper()}_SQL"))
