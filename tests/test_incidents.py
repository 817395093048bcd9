import datetime as dt

import pytest

from tarpit.plans import incidents as Q
from tests.oracle import assert_same, duck

CASES = [
    (Q.alert_incidents, Q.ALERT_INCIDENTS_SQL),
    (Q.break_ins, Q.BREAK_INS_SQL),
    (Q.command_playbooks, Q.COMMAND_PLAYBOOKS_SQL),
    (Q.attack_campaigns, Q.ATTACK_CAMPAIGNS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, query, sql):
    path = f"{data_root}/{folder}"
    assert_same(query(spark, path), duck(path), sql)


def _at(minute: float) -> dt.datetime:
    return dt.datetime(2026, 3, 1) + dt.timedelta(minutes=minute)


def test_late_alert_joins_two_bursts(spark, tmp_path):
    """Pauses of exactly the gap join, and insert order does not matter."""
    schema = "id long, src_ip string, session_id string, event_time timestamp, label_knn string, label_lr string"
    rows = [
        (1, "a", "s", _at(0), "anomali", "normal"), (2, "a", None, _at(60), "anomali", "anomali"),
        (3, "a", "t", _at(30), "normal", "anomali"), (4, "a", "s", _at(90.01), "anomali", "normal"),
        (5, "a", "s", _at(75), "normal", "normal"), (6, None, "s", _at(5), "anomali", None),
    ]
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "scored_results.parquet"))
    got = {(r.src_ip, r.started_at): tuple(r[2:]) for r in Q.alert_incidents(spark, str(tmp_path)).collect()}
    assert got == {
        ("a", _at(0)): (_at(60), 3, 1, 2), ("a", _at(90.01)): (_at(90.01), 1, 0, 1), (None, _at(5)): (_at(5), 1, 0, 1),
    }


def test_chain_of_shared_files_is_one_campaign(spark, tmp_path):
    """Made-up deliveries: a-b share x, b-c share y, d stands alone."""
    rows = [(i, ip, sha) for i, (ip, sha) in enumerate([("b", "x"), ("a", "x"), ("b", "y"), ("c", "y"), ("d", "z"), ("d", "z"), ("e", "")])]
    spark.createDataFrame(rows, "seq long, src_ip string, shasum string").write.parquet(str(tmp_path / "honeypot_events.parquet"))
    got = {tuple(r) for r in Q.attack_campaigns(spark, str(tmp_path)).collect()}
    assert got == {(ip, "a", 3, 2, None, None) for ip in "abc"} | {("d", "d", 1, 1, None, None)}
