"""Indicators, networks and word lists; all addresses, commands and passwords are made up for the tests."""

import random
import re

import pytest

from tarpit.plans import threats as Q
from tarpit.schema import LOGIN_FAILED, RAW_EVENT_SCHEMA
from tests.oracle import assert_same, duck


def _log(spark, path, rows: list[dict]) -> str:
    names = RAW_EVENT_SCHEMA.fieldNames()
    table = [[{"seq": i, "eventid": LOGIN_FAILED, **row}.get(name) for name in names] for i, row in enumerate(rows)]
    spark.createDataFrame(table, RAW_EVENT_SCHEMA).write.parquet(str(path / "honeypot_events.parquet"))
    return str(path)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["attack_networks", "shared_wordlists"])
def test_matches_sql(spark, data_root, folder, name):
    path = f"{data_root}/{folder}"
    assert_same(getattr(Q, name)(spark, path), duck(path), getattr(Q, f"{name.upper()}_SQL"))


def test_range_is_listed_for_what_its_parts_do_not_explain(spark, tmp_path):
    ips = ["1.2.3.4"] * 40 + ["::FFFF:1.2.3.5"] * 5 + [f"1.2.3.{i}" for i in range(100, 106)] + [f"1.2.{i}.9" for i in range(10, 19)]
    ips += [f"1.{i}.0.1" for i in range(100, 110)] + [f"{i}.0.0.1" for i in range(20, 50)] + ["1.2.3.04", "1.2.3", "256.1.1.1", "::1", "", None]
    found = Q.attack_networks(spark, _log(spark, tmp_path, [{"src_ip": ip} for ip in ips]), share=0.1)
    assert {tuple(r) for r in found.collect()} == {("1.2.3.4/32", 40, 40, 1), ("1.2.3.0/24", 51, 11, 8), ("1.0.0.0/8", 70, 19, 27)}


def test_similar_lists_are_found_at_the_limit(spark, tmp_path):
    rng = random.Random(1)
    lists = {f"ip{i:02}": rng.sample(range(14), rng.randint(4, 10)) for i in range(40)} | {"x": range(50, 60), "y": range(55, 60), "z": range(55, 60)}
    rows = [{"src_ip": ip, "password": f"{p or ''}"} for ip, words in lists.items() for p in [*words, words[0]]]
    found = {(r.ip_a, r.ip_b): (r.passwords_a, r.passwords_b, r.shared, r.similarity) for r in Q.shared_wordlists(spark, _log(spark, tmp_path, rows)).collect()}
    sets = {ip: set(words) for ip, words in lists.items() if len(words) >= 5}
    true = {
        (a, b): (len(sets[a]), len(sets[b]), len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a in sets for b in sets if a < b and 2 * len(sets[a] & sets[b]) >= len(sets[a] | sets[b])
    }
    assert found == true and found["x", "y"][3] == 0.5 and found["y", "z"][3] == 1


def test_lists_that_differ_by_much_are_ruled_out_early(spark, tmp_path):
    """Many lists of common passwords meet; hardly more than the similar ones are compared password by password."""
    rng = random.Random(2)
    words = {f"ip{i:03}": set(rng.sample(range(60), rng.choice((12, 15, 40)))) for i in range(150)}
    output = spark.conf.get("spark.tarpit.outputDir")
    spark.conf.set("spark.tarpit.outputDir", str(tmp_path / "out"))
    try:
        log = _log(spark, tmp_path, [{"src_ip": ip, "password": f"p{p}"} for ip, list_ in words.items() for p in list_])
        found = {(r.ip_a, r.ip_b): r.shared for r in Q.shared_wordlists(spark, log).collect()}
    finally:
        spark.conf.set("spark.tarpit.outputDir", output)
    both = {(a, b): (len(words[a] & words[b]), len(words[a] | words[b])) for a in words for b in words if a < b}
    assert found == {pair: shared for pair, (shared, either) in both.items() if 2 * shared >= either}
    compared = spark.read.parquet(str(tmp_path / "out" / "wordlists-*" / "met")).count()
    assert 0 < len(found) <= compared < 1.5 * len(found) < len(both) / 2
