"""Token files, the prefix trie and hard negatives against plain versions, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import struct
import subprocess
import sys
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roadgaze.llm import hard_negatives as hn
from roadgaze.llm import token_files as tf
from roadgaze.llm.prefix_trie import prefix_trie
from roadgaze.session import new_run_dir


# -- token files -------------------------------------------------------------------------

def test_perfect_hash_gives_each_key_its_own_slot():
    hashes = np.random.default_rng(3).integers(0, 1 << 63, (2, 5000)).astype(np.uint64)
    hashes[0, :50] = hashes[0, 0]  # keys that share their first hash
    levels, slots = tf.build_hash(hashes)
    assert sorted(slots) == list(range(5000))
    assert (tf.find_slots(hashes, levels) == slots).all()
    assert tf.build_hash(hashes[:, :0])[0] == []


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tf.default_tokenizer())


# Invented texts with odd signs.
TEXTS = ["Plain words, and more words.", None, "", "it's don't x'start 'quoted' café. éx", "a\tb\r\nc d\x1ce", "<|endoftext|> <|ENDOFTEXT|>, a<|endoftext|>.",
         "…. …, (ß) 12,5% A1b2 ²", "word " * 3000, "日本語の \U0001f600!", "same", "same"]


@pytest.mark.parametrize("shard_text_bytes", [40, 1 << 20])
def test_documents_read_back_from_token_files(spark, tokenizer, shard_text_bytes):
    rows = [(i * 7 - 20, t, "other") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame([*rows, (1, "again", "x"), (1, "again", "x"), (None, "no key", "x")], "doc_id long, text string, offset string").repartition(4)
    path = new_run_dir(spark, "tokens")
    tf.write_token_files(docs, tokenizer.to_str(), path, words_apart=True, shard_text_bytes=shard_text_bytes)
    keys = spark.createDataFrame([(r[0],) for r in rows] + [(1,), (None,), (999,), (-999,)], "doc_id long")
    found = {r.doc_id: (r.start, r.token_ids) for r in tf.read_documents(spark, path, keys).collect()}

    expected, start = {}, 0
    for key, texts in [(None, ["no key"]), *sorted([(i, [t or ""]) for i, t, _ in rows if i != 1] + [(1, ["again", "again"] + [t for i, t, _ in rows if i == 1])])]:
        ids = [i for t in texts for i in [*tokenizer.encode(t, add_special_tokens=False).ids, tf.END_ID]]
        expected[key] = (start, struct.pack(f"<{len(ids)}I", *ids))
        start += len(ids)
    assert found == {k: (s, bytearray(i)) for k, (s, i) in expected.items()}

    files = spark.read.format("binaryFile").load(f"{path}/files/part=ids/part-*").orderBy("path").collect()
    payload = b"".join(bytes(f.content) for f in files)
    assert np.frombuffer(payload, "<u2").astype("<u4").tobytes() == b"".join(i for _, i in expected.values())


def test_whole_texts_give_the_same_tokens_as_words(spark, tokenizer):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id int, text string")
    apart, whole = (tf.encode_in_order(docs, tokenizer.to_str(), words_apart=w)[0].collect() for w in (True, False))
    assert apart == whole


def test_no_documents_give_no_tokens(spark, tokenizer):
    docs = spark.createDataFrame([], "doc_id string, text string")
    path = new_run_dir(spark, "tokens")
    tf.write_token_files(docs, tokenizer.to_str(), path)
    assert tf.read_documents(spark, path, spark.createDataFrame([("a",)], "doc_id string")).collect() == []


# -- prefix trie -------------------------------------------------------------------------

def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, children = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    leaves, saved, rows = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        ids = members[node]
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        saved[node] = sum(saved[c] for c in children[node]) + (len(ids) - 1) * words
        if node:
            children[node[:-1]].append(node)
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(node))
        rows.append((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children[node]), leaves[node], saved[node],
                     hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=repr)


@pytest.mark.parametrize("subtree_turns", [3, 40, 10_000])
def test_trie_equals_a_plain_one(spark, subtree_turns):
    rnd = random.Random(subtree_turns)
    # Invented talk: few different turns, so that beginnings are shared; one beginning is in a third of all conversations.
    talk = [("user", "hi"), ("user", "hi  there you"), ("assistant", "hi"), ("", ""), ("user", "")]
    conversations = {i - 20: [rnd.choice(talk) for _ in range(rnd.randint(0, 6))] for i in range(120)}
    conversations |= {i: [talk[0]] * 5 + [rnd.choice(talk)] * (i % 9) for i in range(200, 260)}
    conversations[300] = [talk[2]] * 60
    rows = [(c, n or None, r or None, t or None, "x") for c, turns in conversations.items() for n, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 0, "user", "nobody's", "x")], "conv_id long, turn int, role string, text string, path string")
    silent = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = prefix_trie(turns.repartition(5), silent, subtree_turns)
    assert sorted(map(tuple, found.collect()), key=repr) == plain_trie(conversations)


def test_no_conversations_have_no_trie(spark):
    assert prefix_trie(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).collect() == []


# -- hard negatives ----------------------------------------------------------------------

@pytest.mark.parametrize("size", [1, 200, 1 << 20, 1 << 27])
def test_scores_are_exact(size):
    rnd = random.Random(size)
    left, right = ([[rnd.randint(-size, size) for _ in range(n)] for _ in range(9)] for n in (130, 150))
    left[0], right[0] = [size] * 130, [-size] * 150
    found = hn.exact_scores(np.array(left, float), np.array(right, float))
    assert found.tolist() == [[sum(a * b for a, b in zip(x, y)) for y in right] for x in left]


def plain_negatives(rows, positives=5, negatives=10):
    kept = {(i, tuple(v), lab) for i, v, lab in rows if i is not None and lab is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    kept = [(i, lab, [math.floor(256 * x) for x in v]) for i, v, lab in kept]
    out = []
    for anchor, label, vector in kept:
        if anchor % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, lab) for i, lab, v in kept if i != anchor)
        for s, positive, _ in [x for x in scored if x[2] == label][:positives]:
            inside = [(-n, i) for n, i, lab in scored if lab != label and 30 * -s <= 100 * -n <= 90 * -s][:negatives]
            out += [(anchor, positive, rank, i, -s, n) for rank, (n, i) in enumerate(inside, 1)]
    return sorted(out)


def test_negatives_equal_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(hn, "ROWS_PER_CELL", 50)
    monkeypatch.setattr(hn, "ANCHORS_PER_CELL", 7)
    rnd = random.Random(8)
    base = [rnd.gauss(0, 0.3) for _ in range(5)]
    rows = [(i, [b + rnd.gauss(0, 0.2) for b in base], rnd.randint(0, 3)) for i in range(180)]
    rows += [(i, base, 1) for i in range(180, 270)]  # a third of the rows are equal but for their ids
    rows += [(None, base, 1), (400, None, 1), (410, base, None), (420, [None, 1.0], 1), (430, [math.nan], 1), (431, [math.inf], 2), (440, [], 1), (441, base[:2], 2)]
    rows += [rows[3]] * 20 + [rows[10]] * 3
    frame = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, score string").repartition(6)
    found = hn.hard_negatives(frame, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == plain_negatives(rows)
    assert hn.hard_negatives(frame.limit(0), F.col("vec_id") % 10 == 0).collect() == []


def test_too_long_vectors_take_no_part(spark):
    rows = [(0, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, [0.5, 0.0], 2), (3, [1e30, 0.0], 2), (10, [1e30, 0.0], 1)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    assert [tuple(r) for r in hn.hard_negatives(frame, F.col("vec_id") % 10 == 0).collect()] == [(0, 1, 1, 2, 65536, 32768)]


def test_best_rows_of_many_batches():
    """Full lists take only rows that can still get in; ties and repeated pairs count as in a full sort."""
    rng = np.random.default_rng(4)
    scores, ids, allowed = rng.integers(-20, 90, (3, 600)), rng.permutation(600), rng.random((3, 600)) < 0.8
    best = hn.Best(np.array([hn.NONE, 10, 85]), 10)
    for start in [*range(0, 600, 60), 540]:
        part = slice(start, start + 60)
        best.add(scores[:, part], ids[part], np.arange(3), allowed[:, part])
    expected = []
    for i, least in enumerate([hn.NONE, 10, 85]):
        inside = allowed[i] & (scores[i] >= least)
        expected += [(i, -s, n) for s, n in sorted(zip((-scores[i][inside]).tolist(), ids[inside].tolist()))[:10]]
    assert list(zip(*(x.tolist() for x in best.rows()))) == expected
    assert best.least.tolist() == [min(s for i, s, _ in expected if i == n) for n in range(3)]


def test_search_loads_no_pandas():
    """Every Python worker of an executor would load it for a second and hold it in memory."""
    kinds = [("cell", pa.int64()), ("is_row", pa.int64()), ("id", pa.int64()), ("label", pa.int64()), ("vector", pa.list_(pa.float32())),
             ("positives", pa.list_(pa.struct([("score", pa.int64()), ("id", pa.int64())])))]
    rows = [(0, 0, 1, 5, [1.0, 0.5], None), (0, 1, 1, 5, [1.0, 0.5], None), (0, 1, 2, 5, [0.5], None), (0, 1, 3, 6, [1.0], None)]
    batch = pa.RecordBatch.from_pylist([dict(zip([k for k, _ in kinds], r)) for r in rows], pa.schema(kinds))
    sent = pa.BufferOutputStream()
    with pa.ipc.new_stream(sent, batch.schema) as stream:
        stream.write_batch(batch)
    code = """
import sys
from types import SimpleNamespace
import pyarrow as pa
from roadgaze.llm import hard_negatives as hn
search = hn._search(SimpleNamespace(mapInArrow=lambda found, schema: found), 256, 5, None)
found = [b.to_pylist() for b in search(iter(pa.ipc.open_stream(sys.stdin.buffer)))]
assert found == [[{"anchor_id": 1, "positive_score": None, "positive_id": None, "id": 2, "score": 32768}]], found
assert "pandas" not in sys.modules
"""
    subprocess.run([sys.executable, "-c", code], input=sent.getvalue().to_pybytes(), check=True, timeout=120)


def test_vectors_of_decimals_count_like_others(spark):
    rows = [(i, [Decimal(i % 7) / 4, Decimal(3) / 4], i % 2) for i in range(30)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<decimal(10,4)>, label int")
    assert sorted(map(tuple, hn.hard_negatives(frame, F.col("vec_id") % 10 == 0).collect())) == plain_negatives([(i, list(map(float, v)), lab) for i, v, lab in rows])


def test_ids_found_twice_with_a_score_count_once(spark, monkeypatch):
    """Also if their vectors differ and were compared in different cells."""
    monkeypatch.setattr(hn, "ROWS_PER_CELL", 1)
    rows = [(0, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), *((2, [0.5, i / 8], 2) for i in range(8)), (3, [0.5, 0.0], 2), (4, [0.75, 0.0], 3)]
    found = hn.hard_negatives(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), F.col("vec_id") % 10 == 0)
    assert sorted((r.rank, r.negative_id, r.negative_score) for r in found.collect()) == [(1, 4, 49152), (2, 2, 32768), (3, 3, 32768)]
