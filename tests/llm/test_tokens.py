"""Rearranged, packed and aligned texts against plain versions of the same rules."""

import hashlib
import os
import random
import re
import zlib
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tarpit.llm import fill_middle, packing

SCHEMA = "doc_id long, text string, row int, id string"

#: Made up for the test: white space of all kinds, marks, tokens' own strings, other scripts.
TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    " one  two\tthree ",
    "one two\n\nthree\x1ffour \x85 five",
    "has <P> a mark in it",
    "text <|endoftext|> <s> </s> <unk> <0x41> end",
    "underlined ▁ as in pieces ▁▁",
    "été à Noël, l'été dernier; it's 's 'T 12 345",
    "漢字 かな　漢字 🙂 🙂🙂 text",
    "word " * 3000,
    "nospace" * 3000,
]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdeéß漢 \n", k=rng.randint(1, 9))) for _ in range(300)]
    passage = " ".join(rng.choices(words, k=200))
    made = [" ".join(rng.choices(words, k=rng.randint(1, 400))) + passage for _ in range(60)]
    rows = [(i, text, i, "x") for i, text in enumerate(TEXTS + made)]
    return [*rows, rows[6], rows[20], (None, "no id", None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def vocabulary():
    from tarpit.llm.tokens import vocabulary_file

    return vocabulary_file("byte_bpe_50k.json")


def rearranged(doc_id, text):
    """The rule in plain Python."""
    text = text or ""
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_middle_moves_to_the_end(docs, rows, nothing):
    made = fill_middle.fill_middle(docs)
    back = fill_middle.restored(F.col("form"), F.col("output"))
    got = made.select("row.doc_id", "row.text", "n", "form", "prefix_chars", "middle_chars", "output", back.alias("back")).collect()
    assert len(got) == len(rows)
    assert {r.form for r in got} == {"plain", "spm", "psm"}
    for r in got:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == rearranged(r.doc_id, r.text)
        assert r.back == (r.text or "")
    assert made.select("row.*").columns == docs.columns
    assert fill_middle.fill_middle(nothing).count() == 0


def test_known_chunks_are_forgotten_in_order():
    known = fill_middle.Chunks(room=10)
    assert known[b"ab cd"].ends.tolist() == [2]
    assert known[b" x y "] is known[b" x y "]
    assert known[b"longer than the room"].chars == 20
    assert known[b"ab cd"].chars == 5


def test_cuts_do_not_depend_on_blocks(monkeypatch):
    text = " ".join(random.Random(3).choices(["aé", "b\n", "漢", "dddd"], k=9000)).encode()
    want = fill_middle.chunk_starts(text)
    monkeypatch.setattr(fill_middle, "SLICE_BYTES", 1000)
    assert fill_middle.chunk_starts(text) == want
    assert len(want) > 50


def test_sequences_hold_every_id_once(docs, rows, nothing, vocabulary, tmp_path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(vocabulary.decode())
    made = packing.sequences(docs, vocabulary)
    got = made.withColumn("crc", F.crc32("ids")).collect()
    want = {}
    for doc_id, text, *_ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        want.setdefault((doc_id, len(ids)), []).append(ids)
    pieces = {}
    for r in got:
        pieces.setdefault((r.id, r.doc_tokens), []).append(r)
        assert len(r.ids) == 4 * r.length and r.length & (r.length - 1) == 0 and r.length <= 1024
        assert r.crc == zlib.crc32(r.ids)
        assert r.sequence_id // packing.BUCKET_IDS == r.length.bit_length() - 1
    assert pieces.keys() == want.keys()
    for key, copies in want.items():
        found = sorted(pieces[key], key=lambda r: (r.start, r.sequence_id))[:: len(copies)]
        assert b"".join(r.ids for r in found) == b"".join(i.to_bytes(4, "little") for i in copies[0])
        assert len(pieces[key]) == len(found) * len(copies)
        assert sorted({r.length for r in found if r.length < 1024}, reverse=True) == [r.length for r in found if r.length < 1024]
    assert len({r.sequence_id for r in got}) == len(got)
    assert packing.sequences(nothing, vocabulary).count() == 0
    packing.write_buckets(made, str(tmp_path / "buckets"))
    lengths = {r.length for r in got}
    assert {name for name in os.listdir(tmp_path / "buckets") if "=" in name} == {f"length={n}" for n in lengths}
    with pytest.raises(ValueError):
        packing.sequences(docs, vocabulary, longest=1000)


def overlaps(ids, spelled):
    """Start and end byte of each token."""
    at, spans = 0, []
    for i in ids:
        spans.append((i, at, at + len(spelled[i])))
        at += len(spelled[i])
    return spans


def test_alignment_matches_plain_version(docs, rows, nothing, vocabulary):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    from tarpit.llm.token_pairs import align_tokens
    from tarpit.llm.tokens import byte_vocabulary, piece_vocabulary, vocabulary_file

    pieces = vocabulary_file("piece_bpe_32k.model")
    tokenizer, processor = Tokenizer.from_str(vocabulary.decode()), SentencePieceProcessor(model_proto=pieces)
    tokenizer.encode_special_tokens = True
    plain, counts = [], Counter()
    for doc_id, text, *_ in rows:
        a = overlaps(tokenizer.encode(f" {text}", add_special_tokens=False).ids if text else [], byte_vocabulary(vocabulary).token_bytes)
        b = overlaps(processor.encode(text) if text else [], piece_vocabulary(pieces).token_bytes)
        if text and "▁" in text:
            a = b = []
        starts, stops = [[s for _, s, _ in side] for side in (a, b)], [[e for *_, e in side] for side in (a, b)]
        ends = sorted(set(stops[0]) & set(stops[1]))
        groups = [
            "|".join(",".join(str(i) for i, *_ in side[bisect_right(stop, start) : bisect_right(stop, end)]) for side, stop in zip((a, b), stops))
            for start, end in zip([0, *ends], ends)
        ]
        links = [(i, x) for i, start, end in a for x, *_ in b[bisect_right(stops[1], start) : bisect_left(starts[1], end)]]
        plain.append((doc_id, len(a), len(b), len(groups), links, ";".join(groups)))
        counts.update(set(links))
    highest = Counter()
    for (i, _), n in counts.items():
        highest[i] = max(highest[i], n)
    want = sorted(
        (
            (doc_id, a, b, n, len(links), groups, sum(counts[p] == highest[p[0]] for p in links), sum(counts[p] for p in links))
            for doc_id, a, b, n, links, groups in plain
        ),
        key=str,
    )
    for lookup_pairs in (1 << 20, 50):
        made = align_tokens(docs, vocabulary, pieces, lookup_pairs=lookup_pairs)
        got = made.select("row.doc_id", *made.columns[1:]).collect()
        assert sorted(map(tuple, got), key=str) == want
    assert align_tokens(nothing, vocabulary, pieces).count() == 0


def test_parts_of_a_batch_align_like_copies_of_them(vocabulary):
    import pyarrow as pa

    from tarpit.llm.token_pairs import aligned
    from tarpit.llm.tokens import vocabulary_file

    pieces = vocabulary_file("piece_bpe_32k.model")
    texts = [f"été à Noël, 漢字 {i}" * (i % 5) for i in range(40)]
    part, copy = (aligned(t, vocabulary, pieces) for t in (pa.array(texts).slice(7), pa.array(texts[7:])))
    assert part.groups()[0].to_pylist() == copy.groups()[0].to_pylist()
    assert [not text for text in part.groups()[0].to_pylist()] == [not text for text in texts[7:]]


def test_perfect_hash_numbers_every_key():
    import numpy as np

    from tarpit.llm.perfect_hash import PerfectHash

    for n in (0, 1, 2, 5000):
        keys = np.random.default_rng(n).choice(1 << 40, n, replace=False)
        hashed = PerfectHash.of(keys)
        again = PerfectHash(hashed.sizes, hashed.places)
        assert sorted(again.numbers(keys).tolist()) == list(range(n))
    assert len(hashed.places) < 0.5 * n
