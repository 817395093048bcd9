"""Corpus operators against brute force on small made-up documents, odd rows included."""

import hashlib
import math
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tarpit.llm import language, line_runs
from tarpit.llm.decontaminate import judged, without_contaminated
from tarpit.llm.language import UNKNOWN, fit, predict
from tarpit.llm.line_runs import drop_repeated_lines, new_lines_only
from tarpit.llm.mixture import mix
from tarpit.llm.near_text import near_duplicates, one_of_each_group, prefix_length
from tarpit.llm.substrings import drop_repeated_passages
from tarpit.llm.text import words_of

SCHEMA = "doc_id long, text string, source string, key string, row int"


def prose(rng, n, letters="abcdefghij"):
    return ["".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(n)]


@pytest.fixture(scope="module")
def documents():
    """Made up for the test: copies, near copies, shared passages, nulls, repeated rows,
    a very long text and columns named like the operators' own."""
    rng = random.Random(5)
    base = prose(rng, 200)
    near = base.copy()
    near[100] = "changed"
    shared = prose(rng, 40)
    long = prose(rng, 60_000)
    lines = [" ".join(prose(rng, 6)) for _ in range(12)]
    texts = [
        " ".join(base),
        "\n".join(base),
        " ".join(near),
        " ".join(prose(rng, 30) + shared + prose(rng, 30)),
        " ".join(shared + prose(rng, 90)),
        " ".join(long),
        "\n".join(lines),
        "\n".join(["fresh line", *lines[2:7], "", "another", lines[9], lines[10]]),
        "\n".join(lines[3:6]),
        "aa aa aa " * 40,
        "one two",
        "one two",
        "",
        " \t\n ",
        None,
        None,
    ]
    rows = [(i, text, f"s{i % 3}" if i % 5 else None, "x", i) for i, text in enumerate(texts)]
    return [*rows, rows[0], rows[14], (None, "no id at all here", None, None, None), (3, "same id, other text", "s0", None, 1)]


@pytest.fixture(scope="module")
def docs(spark, documents):
    return spark.createDataFrame(documents, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_passages_match_brute_force(docs, documents, nothing):
    width = 35
    seen = Counter(tuple(w[i : i + width]) for w in (split(d[1]) for d in documents) for i in range(len(w) - width + 1))
    want = []
    for doc_id, text, *_ in documents:
        words = split(text)
        gone = set()
        for i in range(len(words) - width + 1):
            if seen[tuple(words[i : i + width])] > 1:
                gone |= set(range(i, i + width))
        want.append((doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    got = drop_repeated_passages(docs).select("row.doc_id", "n_words", "n_removed", "kept").collect()
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert drop_repeated_passages(nothing).count() == 0


def shingles(text):
    words = split(text)
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} - {()}


def test_many_texts_are_hashed_in_little_memory():
    text = "characters everywhere, " * 400
    texts = pa.array([text, None, ""] * 1700)
    alone = words_of(pa.array([text])).hashes
    tracemalloc.start()
    try:
        words = words_of(texts)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert most < 8 * texts.nbytes
    assert (words.hashes == np.tile(alone, 1700)).all()
    assert np.diff(words.first).tolist() == [800, 0, 0] * 1700


def test_near_duplicates_match_brute_force(docs, documents, nothing):
    sets = [shingles(d[1]) for d in documents]
    want = Counter(
        (d[0], sum(i != j and len(a & b) >= 0.8 * len(a | b) for j, b in enumerate(sets) if a and b))
        for i, (d, a) in enumerate(zip(documents, sets))
    )
    found = near_duplicates(docs).cache()
    assert Counter((r.key.id, r.n_links) for r in found.collect()) == want
    groups = {r.key.id: r.group.id for r in found.where("key.id in (0, 1, 2, 10, 11, 12)").collect()}
    assert groups == {0: 0, 1: 0, 2: 0, 10: 10, 11: 10, 12: 12}
    kept = one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter([0, 3, 3, 4, 5, 6, 7, 8, 9, 10, 12, 13, 14, 15, None])
    assert near_duplicates(nothing).count() == 0


def test_prefix_shortens_until_recall_is_met():
    assert prefix_length(0.8, 0.9, trees=20, depth=6) == 6
    assert prefix_length(0.8, 0.999, trees=20, depth=6) == 5
    with pytest.raises(ValueError):
        prefix_length(0.1, 0.999, trees=2, depth=2)


def test_later_line_runs_go(docs, nothing):
    found = {(r.doc_id, r.n_lines): r for r in drop_repeated_lines(docs).select("row.doc_id", "n_lines", "n_removed", "kept").collect()}
    assert found[6, 12].n_removed == 0
    assert found[7, 9].n_removed == 5
    assert found[7, 9].kept.startswith("fresh line\nanother\n")
    assert (found[8, 3].n_removed, found[8, 3].kept) == (3, "")
    assert found[14, 0].kept is None
    assert found[1, 200].n_removed == 0
    assert 8 not in {r.doc_id for r in new_lines_only(docs).collect()}
    assert new_lines_only(docs).columns == docs.columns
    assert drop_repeated_lines(nothing).count() == 0


def test_line_runs_match_brute_force(spark, monkeypatch):
    """Also with a bitmap so small that many texts which lose nothing hit it."""
    rng = random.Random(9)
    pool = [" ".join(prose(rng, rng.choice([3, 5, 40]))) for _ in range(60)]
    texts = ["\n".join(rng.choices([*pool, *(f"own {i} {j}" for j in range(120))], k=rng.randint(1, 9))) for i in range(150)]
    seen, want = set(), {}
    for i, text in enumerate(texts):
        lines, gone = text.split("\n"), set()
        for n in (1, 2, 3):
            for at in range(len(lines) - n + 1):
                window = tuple(lines[at : at + n])
                if n == 3 or len(" ".join(window).split()) >= 35:
                    gone |= set(range(at, at + n)) if window in seen else set()
                    seen.add(window)
        want[i] = (len(gone), "\n".join(line for j, line in enumerate(lines) if j not in gone))
    assert 20 < sum(n > 0 for n, _ in want.values()) < 140
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for words in (1 << 17, 1):
        monkeypatch.setattr(line_runs, "BITMAP_WORDS", words)
        found = drop_repeated_lines(docs).select("row.doc_id", "n_removed", "kept").collect()
        assert {r.doc_id: (r.n_removed, r.kept) for r in found} == want


def test_long_lines_go_from_texts_of_any_length(spark):
    rng = random.Random(7)
    long, half, other = (" ".join(prose(rng, n)) for n in (40, 20, 20))
    texts = [f"{long}\nnew", f"{half}\n{other}\nshort", long, f"own\n{long}\nshort", f"{half}\n{other}", f"{other}\nshort", f"{long}\nnew\n{long}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.n_removed, r.kept) for r in drop_repeated_lines(docs).select("row.doc_id", "n_removed", "kept").collect()}
    assert found == {
        0: (0, texts[0]),
        1: (0, texts[1]),
        2: (1, ""),
        3: (1, "own\nshort"),
        4: (2, ""),
        5: (0, texts[5]),
        6: (3, ""),
    }


def test_contamination_is_exact(spark, docs, documents, nothing):
    words = documents[3][1].split()
    items = spark.createDataFrame(
        [(1, " ".join(words[35:60]).upper()), (2, "ONE, two!"), (2, "ONE, two!"), (3, None), (4, "..."), (None, "no id at all"), (5, "É words")],
        "item_id long, text string",
    )
    found = {(r.key.id, r.n_words): r for r in judged(docs, items).collect()}
    assert (found[3, 100].n_hit, found[3, 100]["items"], found[3, 100].contaminated) == (25, ["1"], True)
    assert (found[10, 2].n_hit, found[10, 2]["items"]) == (2, ["2"])
    assert (found[None, 5].n_hit, found[None, 5]["items"]) == (4, [""])
    assert (found[14, 0].n_hit, found[14, 0].contaminated) == (0, False)
    assert (found[5, 60_000].n_hit, found[5, 60_000]["items"]) == (0, [])
    left = without_contaminated(docs, items)
    assert left.columns == docs.columns
    assert Counter(r.doc_id for r in left.where("doc_id in (3, 10, 5, 14)").collect()) == Counter([3, 5, 14, 14])
    assert judged(docs, items.limit(0)).where("n_hit > 0").count() == 0
    assert judged(nothing, items).count() == 0


def test_only_ascii_letters_are_lowered(spark):
    docs = spark.createDataFrame([(1, "É words"), (2, "é WORDS")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "é words")], "item_id long, text string")
    assert [r.key.id for r in judged(docs, items).where("contaminated").collect()] == [2]


def test_mixture_reaches_weights(spark, docs, nothing):
    many = spark.range(30_000).select(
        F.col("id").alias("doc_id"), F.lit("text").alias("text"), F.when(F.col("id") % 10 == 0, "small").when(F.col("id") % 10 < 9, "large").alias("source")
    )
    got = {r.source: r["count"] for r in mix(many, {"small": 2, "large": 1, None: 1}).groupBy("source").count().collect()}
    assert got["small"] == pytest.approx(15_000, rel=0.05)
    assert got["large"] == pytest.approx(7_500, rel=0.05)
    assert got[None] == pytest.approx(7_500, rel=0.05)
    high = mix(many.limit(200), {"small": 1}, epochs=100).count()
    assert high == pytest.approx(20_000, rel=0.15)
    assert mix(docs, copy_col="row").columns == ["doc_id", "text", "source", "key", "row"]
    assert mix(nothing).count() == 0
    copies = mix(many, seed=3).groupBy("doc_id").agg(F.count("*").alias("n"), F.max("copy").alias("m")).where("n <> m")
    assert copies.count() == 0


def test_languages_on_held_out_texts(spark, nothing):
    rng = random.Random(2)
    alike = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "абвгдежз"}
    rows = [(i, " ".join(prose(rng, 40, alike[lang])), lang) for i, lang in enumerate(sorted(alike) * 150)]
    labelled = spark.createDataFrame([*rows, (-1, None, "aa"), (-2, "text", None)], "doc_id long, text string, lang string")
    models = fit(labelled.where("doc_id % 5 <> 0"))
    assert models.languages == ["aa", "bb", "cc"]
    found = predict(labelled.where("doc_id % 5 = 0"), models).collect()
    assert sum(r.lang == r.row.lang for r in found) >= 0.97 * len(found)
    odd = spark.createDataFrame([(None,), ("",), ("123 !?",), ("qrstuvwxyz zyxwvutsrq " * 9,), ("abc " * 200_000,)], "text string")
    got = [(r.lang == UNKNOWN, r.rejected) for r in predict(odd, models).collect()]
    assert got[:3] == [(True, True)] * 3
    assert got[3] == (False, True)
    assert 0 <= min(r.score for r in found) and max(r.score for r in found) <= 1
    empty = fit(nothing.withColumn("lang", F.lit("aa")))
    assert predict(odd, empty).where("lang <> 'und'").count() == 0


def _kneser_ney(texts, order):
    """Interpolated Kneser-Ney by its definition; returns the probability of a string's last character."""
    padded = ["^" * (order - 1) + text for text in texts]
    counts = {order: Counter(p[i - order : i] for p in padded for i in range(order, len(p) + 1))}
    for k in range(order - 1, 0, -1):
        counts[k] = Counter(string[1:] for string in counts[k + 1])

    def probability(string):
        k = len(string)
        if not k:
            return 1 / 4096
        seen = {s: n for s, n in counts[k].items() if s[:-1] == string[:-1]}
        if not seen:
            return probability(string[1:])
        once, twice = (sum(n == times for n in counts[k].values()) for times in (1, 2))
        discount = once / (once + 2 * twice) if once and twice else 0.5
        kept = max(seen.get(string, 0) - discount, 0) / sum(seen.values())
        return kept + discount * len(seen) / sum(seen.values()) * probability(string[1:])

    return probability


def test_models_match_the_definition(spark):
    rng = random.Random(6)
    rows = [(" ".join(prose(rng, 6, letters)), lang) for lang, letters in [("aa", "abcd"), ("bb", "bcde")] * 25]
    texts = spark.createDataFrame(rows, "text string, lang string")
    models = fit(texts)
    counted = texts.where("pmod(xxhash64(text), 10) <> 0").collect()
    text = "abc bcd dcb eda x abba"
    strings = "^^^" + text
    for i, lang in enumerate(models.languages):
        probability = _kneser_ney([r.text for r in counted if r.lang == lang], 4)
        expected = [math.log(probability(strings[k : k + 4])) for k in range(len(text))]
        assert models.log_probabilities(language._strings(pa.array([text]))[0])[:, i].tolist() == pytest.approx(expected, abs=1e-4)


def test_models_grow_and_rare_strings_leave_their_weight(spark, monkeypatch):
    """With rare strings left out, the probabilities after any context still add up to one."""
    rng = random.Random(7)
    texts = spark.createDataFrame([(" ".join(prose(rng, 50, "aaaabbbcdefghij")), "aa") for _ in range(400)], "text string, lang string")
    monkeypatch.setattr(language, "RAREST", 0.05)
    small, large = fit(texts.limit(40)), fit(texts)
    assert len(small.keys[3]) < len(large.keys[3]) < len({r.text[i : i + 4] for r in texts.collect() for i in range(len(r.text))})
    for start in ("aba", "ab ", "jij", "zzz"):
        context = int(language._strings(pa.array([start + "a"]))[0][-1]) >> 12
        after = large.log_probabilities((context << 12) + np.arange(4096))
        assert np.exp(after.astype(float)).sum() == pytest.approx(1, abs=1e-3)


def test_language_that_was_left_out_is_rejected(spark):
    """Made up for the test: "cc" was never learned, but most of its words could be "aa"."""
    rng = random.Random(4)
    syllables = [a + b for a in "bdfgklmn" for b in "aeiou"]
    foreign = {"aa": 0, "bb": 1, "cc": 0.1}

    def word(lang):
        spoken = syllables[20:] if rng.random() < foreign[lang] else syllables[:20]
        return "".join(rng.choices(spoken, k=rng.randint(1, 3)))

    rows = [(" ".join(word(lang) for _ in range(rng.choice([8, 200, 400]))), lang) for lang in sorted(foreign) * 500]
    texts = spark.createDataFrame(rows, "text string, lang string")
    models = fit(texts.where("lang <> 'cc' and crc32(text) % 5 <> 0"))
    found = predict(texts.where("lang = 'cc' or crc32(text) % 5 = 0"), models).collect()
    known = [r.rejected for r in found if r.row.lang != "cc"]
    assert sum(known) <= 0.03 * len(known)
    unknown = [r for r in found if r.row.lang == "cc" and len(r.row.text) > 200]
    assert sum(r.excess < 0 for r in unknown) >= 0.9 * len(unknown)
    assert sum(r.rejected for r in unknown) >= 0.97 * len(unknown)


def test_digest_of_kept_words(spark, sf_small):
    from tarpit.llm.substrings import corpus_without_repeats

    row = corpus_without_repeats(spark, sf_small).where("n_removed = 0").first()
    text = spark.read.parquet(f"{sf_small}/documents.parquet").where(F.col("doc_id") == row.doc_id).first().text
    assert row.kept_sha256 == hashlib.sha256(" ".join(split(text)).encode()).hexdigest()
