"""Page, chat and vector operators on small made-up rows, odd ones included."""

import gzip
import math
import random
from collections import Counter
from glob import glob
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import pytest

from tarpit.llm import near_vectors as near_vectors_module
from tarpit.llm.chat import longest_conversations
from tarpit.llm.near_vectors import near_vectors
from tarpit.llm.url_rules import CERTAINTY, HOST_RULES, judge, mine_rules
from tarpit.llm.warc import derivatives, plain_text, write_warc


def test_vectors_match_brute_force(spark):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((30, 24))
    vectors = [(centres[i % 30] + 0.15 * rng.standard_normal(24)).tolist() for i in range(300)]
    odd = [None, [], [0.0] * 24, [math.nan] * 24, [None] * 24, [1.0, 2.0], [2.0, 4.0], vectors[0], [2 * x for x in vectors[0]]]
    rows = [(i, v, 1) for i, v in enumerate(vectors + odd)]
    found = {r.id: r for r in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, node int")).collect()}
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in rows if v and None not in v and np.isfinite(v).all() and any(v)}
    true = {i: sum(j != i and len(a) == len(b) and a @ b >= 0.95 for j, b in unit.items()) for i, a in unit.items()}
    assert all(found[i].n_links <= n for i, n in true.items())
    assert sum(r.n_links for r in found.values()) >= 0.99 * sum(true.values()) > 0
    assert all((found[i].n_links, found[i].component) == (0, i) for i in range(300, 305))
    assert found[306].component == 305 and found[307].component == found[0].component
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


@pytest.mark.parametrize("size", [1, 3, 24, 64, 65, 300])
def test_estimates_lose_no_link_and_spare_most_products(size):
    """Clusters with many cosines near 0.95, and unrelated vectors."""
    rng = np.random.default_rng(size)
    vectors = rng.standard_normal((15, size))[np.arange(450) % 15] + 0.22 * rng.standard_normal((450, size))
    rows = [pa.RecordBatch.from_arrays([pa.array(range(450)), pa.array(list(vectors))], names=["id", "vector"])]
    coded = pa.Table.from_batches(list(near_vectors_module._encode(iter(rows), 13, 4)))
    matches = near_vectors_module._cosine(coded, 0.95)
    found = np.stack([matches(i, np.arange(450)) for i in range(450)])
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    true = units @ units.T >= 0.95
    assert not (found & ~true).any() and (found & true).sum() >= 0.999 * true.sum()


def test_snapshots_collapse(spark):
    """The turns are made up for the test."""
    talk = [("user", "hello"), ("assistant", "hi"), ("user", "more"), ("assistant", None), (None, "end")]
    rows = [(1, i, *t) for i, t in enumerate(talk)]
    rows += [(2, i + 7, *t) for i, t in enumerate(talk[:3])]
    rows += [(3, i, *t) for i, t in enumerate(talk)] + [(3, 0, *talk[0])]
    rows += [(4, 0, "user", "hello"), (4, 1, "assistant", "other<|end|>")]
    rows += [(None, None, "user", "")] + [(5, i, "user", str(i)) for i in range(1200)] + [(6, i, "user", str(i)) for i in range(700)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = longest_conversations(turns).collect()
    assert {(r.conversation, r.n_turns, r.snapshots) for r in found} == {(1, 5, 2), (4, 2, 1), (None, 1, 1), (5, 1200, 1)}
    text = next(r.text for r in found if r.conversation == 4)
    assert text == "<|user|>\nhello\n<|end|>\n<|assistant|>\nother< |end|>\n<|end|>\n"
    whole = "".join(f"<|user|>\n{i}\n<|end|>\n" for i in range(1200))
    assert [(r.part, r.text) for r in found if r.conversation == 5] == [(0, whole)]
    parts = longest_conversations(turns, part_turns=500).where("conversation = 5").orderBy("part").collect()
    assert [r.part for r in parts] == [0, 1, 2] and "".join(r.text for r in parts) == whole
    assert longest_conversations(turns.limit(0)).count() == 0


def test_records_survive_a_round_trip(spark, tmp_path):
    page = "<html lang='en'><title>A &amp; B</title><script>var x='</p>'</script><p>One<br>two é</p><!-- no --><style>p{}</style>"
    rows = [("urn:uuid:1", "http://a.example/x y", page, "HTTP/1.1 200 OK\r\nServer: s"), ("7", None, None, None), (None, "http://b", "<" * 100_000, None)]
    pages = spark.createDataFrame(rows, "record_id string, target_uri string, payload string, http string")
    records = derivatives(pages, header_col="http")
    got = {(r.source_id, r.warc_type): r for r in records.collect()}
    assert len(got) == 6
    assert got["urn:uuid:1", "conversion"].block == "A & B\nOne\ntwo é"
    about = got["urn:uuid:1", "metadata"]
    assert "http-header: Server: s\r\n" in about.block and about.refers_to == "urn:uuid:1"
    assert got["urn:uuid:1", "conversion"].record_id in about.block
    assert got["7", "conversion"].block == ""
    write_warc(records, str(tmp_path / "warc"))
    blocks = []
    for name in glob(f"{tmp_path}/warc/*.gz"):
        data = gzip.open(name).read()
        while data:
            head, _, data = data.partition(b"\r\n\r\n")
            lines = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
            size = int(lines["Content-Length"])
            blocks.append((lines["WARC-Record-ID"][1:-1], data[:size].decode()))
            assert data[size : size + 4] == b"\r\n\r\n"
            data = data[size + 4 :]
    assert sorted(blocks) == sorted((r.record_id, r.block) for r in got.values())
    assert derivatives(pages.limit(0)).count() == 0
    assert plain_text("a  b\n c") == "a b c"


def test_host_rules_and_mined_rules(spark):
    pages = [
        (1, "http://a.com/x"), (2, "http://A.example.com/en/1"), (3, "https://www.example.com/en/1?x=/es/"), (4, "http://x.net/es/1"),
        (5, "http://x.net/de/1"), (6, "http://x.com"), (7, None), (8, "no address"), (9, "http://bad.org/sale/1"), (10, "http://good.org/sale/2"), (10, "http://notnet/es/"),
    ]
    labelled = [(f"http://bad.org/sale/{i}", True) for i in range(30)] + [(f"http://good.org/sale/{i}", False) for i in range(60)] + [("http://bad.org/x", None)]
    rules = mine_rules(spark.createDataFrame(labelled, "url string, unwanted boolean"))
    assert [r.tokens for r in rules.collect()] == [["host:bad"]]
    found = judge(spark.createDataFrame(pages, "page_id long, url string"), rules, HOST_RULES).collect()
    got = sorted((r.row.page_id, r.host, r.path, r.rule or "", r.verdict) for r in found)
    assert got == [
        (1, "a.com", "/x", "com/", "allow"),
        (2, "a.example.com", "/en/1", "example.com/en/", "block"),
        (3, "www.example.com", "/en/1", "www.example.com/en/", "allow"),
        (4, "x.net", "/es/1", "net/es/", "block"),
        (5, "x.net", "/de/1", "", "allow"),
        (6, "x.com", "", "", "allow"),
        (7, "", "", "", "allow"),
        (8, "", "", "", "allow"),
        (9, "bad.org", "/sale/1", "", "block"),
        (10, "good.org", "/sale/2", "", "allow"),
        (10, "notnet", "/es/", "", "allow"),
    ]
    assert mine_rules(spark.createDataFrame([], "url string, unwanted boolean")).count() == 0


def test_rules_match_brute_force(spark):
    """Made-up addresses: one path and one pair of host and path are mostly unwanted; "rare"
    always is, but too seldom to tell."""
    rng = random.Random(3)
    labelled = []
    for i in range(3000):
        host, path = rng.choice("abcdef"), rng.choice("uvwxyz")
        chance = 0.9 if path == "u" else 0.8 if host + path == "av" else 0.2
        labelled.append((f"http://{host}.org/{path}/{i}?{rng.choice('pq')}=1", rng.random() < chance))
    labelled += [(f"http://rare.org/z/{i}", True) for i in range(9)]
    held = [{f"host:{u[7:].split('.')[0]}", "host:org", f"path:{u.split('/')[3]}", *(f"query:{q[0]}" for q in u.split("?")[1:])} for u, _ in labelled]
    base = sum(bad for _, bad in labelled) / len(labelled)
    n, bad = Counter(), Counter()
    for have, (_, unwanted) in zip(held, labelled):
        for rule in chain.from_iterable(combinations(sorted(have), k) for k in range(1, 5)):
            n[rule] += 1
            bad[rule] += unwanted

    def holds(rule):
        share = bad[rule] / n[rule]
        # The lower end of the interval is where a true share is CERTAINTY deviations below the one seen.
        sure = share > base and (share - base) ** 2 > CERTAINTY**2 * base * (1 - base) / n[rule]
        return bad[rule] >= 10 and share >= 0.6 and sure

    good = {frozenset(rule) for rule in n if holds(rule)}
    expected = {rule for rule in good if not any(other < rule for other in good)}
    rules = mine_rules(spark.createDataFrame(labelled, "url string, unwanted boolean"))
    found = [r.tokens for r in rules.collect()]
    assert {frozenset(r) for r in found} == expected and len(found) == len(expected)
    assert {"path:u"} in expected and {"host:a", "path:v"} in expected and not any("host:rare" in r for r in expected)
    assert all(n[(a,)] <= n[(b,)] for rule in found for a, b in zip(rule, rule[1:]))
    verdicts = judge(spark.createDataFrame([(u, i) for i, (u, _) in enumerate(labelled)], "url string, id long"), rules).collect()
    assert {r.row.id for r in verdicts if r.verdict == "block"} == {i for i, have in enumerate(held) if any(rule <= have for rule in expected)}


def test_labels_by_chance_give_no_rules(spark):
    rng = random.Random(8)
    labelled = [(f"http://h{rng.randrange(60)}.org/p{rng.randrange(40)}/{i}", rng.random() < 0.25) for i in range(2500)]
    assert mine_rules(spark.createDataFrame(labelled, "url string, unwanted boolean")).count() == 0


@pytest.mark.parametrize("name", ["pages", "conversations", "embeddings"])
def test_queries_take_the_small_tables(spark, sf_small, name):
    from tarpit.llm import chat, near_vectors as vectors, warc

    query = {"pages": warc.page_derivatives, "conversations": chat.chat_transcripts, "embeddings": vectors.vector_groups}[name]
    assert query(spark, sf_small).count() > 0
