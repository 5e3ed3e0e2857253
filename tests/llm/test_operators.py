"""The text operators against brute force, exact round trips and held-out accuracy, on made-up rows with odd cases."""

from __future__ import annotations

import random
import re
import time
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from roadgaze.llm import (
    boilerplate,
    bpe,
    chat_format,
    decontamination,
    fingerprints,
    near_duplicates,
    pseudonyms,
    quality,
    toxicity,
    url_filter,
)
from roadgaze.llm.words import words_of

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, source string, n_chars long, score double, row long"


def words(text):
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def invented(rnd, n):
    return " ".join("".join(rnd.choices(["ka", "lo", "mi", "re", "tu", "é"], k=3)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Invented texts: copies, edited copies, empty, null, wordless, short and long ones."""
    rnd = random.Random(5)
    base = invented(rnd, 120)
    edited = base.split()
    edited[60] = "changed"
    return [base, base, re.sub("[a-z]+", lambda m: m[0].upper(), base), " ".join(edited), None, "", "", " .. ", "one two", "one two", "three", invented(rnd, 30_000),
            *(invented(rnd, rnd.randint(1, 200)) for _ in range(30))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "s" if i % 2 else None, None if t is None else len(t), 1.0, 2) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, texts[0], "s", 3, 0.0, 1), (None, None, None, None, None, None), rows[12], rows[12]], DOCS).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def test_words_match_the_pattern(texts):
    at = 0
    for chunk in words_of(pa.array(texts, pa.string())):
        for count in chunk.counts:
            assert count == len(words(texts[at]))
            at += 1
    assert at == len(texts)


def test_dart_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(1)
    elements = rng.integers(0, 2**63, 120).astype(np.uint64)
    a, b = rng.uniform(0.2, 3, 120), rng.uniform(0.2, 3, 120)
    found = near_duplicates.dart_signatures(np.tile(elements, 2), np.repeat([0, 1], 120), np.concatenate([a, b]), 2, 4000)
    assert abs((found[0] == found[1]).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.04


def test_near_duplicate_classes(docs, none):
    found = defaultdict(set)
    for row in near_duplicates.near_duplicate_classes(docs).where("doc_id is not null").collect():
        found[row.class_id].add(row.doc_id)
    assert {frozenset(g) for g in found.values() if len(g) > 1} == {frozenset({0, 1, 2, 3}), frozenset({4, 5, 6}), frozenset({8, 9})}
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert kept.where("doc_id = 12").count() == 1
    assert near_duplicates.drop_near_duplicates(none).count() == 0


def test_contamination_against_brute_force(spark, docs, none, texts):
    item = " ".join(texts[11].split()[500:520])
    items = [(1, item), (1, item), (None, texts[0]), (3, "one two"), (4, None), (5, "..")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = defaultdict(set)
    for number, text in items:
        own = words(text)
        size = min(13, len(own))
        for i in range(len(own) - size + 1 if own else 0):
            windows[tuple(own[i : i + size])].add("" if number is None else str(number))
    for row in decontamination.contamination(docs, benchmark).where("doc_id is not null").collect():
        own, hit, named = words(texts[row.doc_id]), set(), set()
        for window, numbers in windows.items():
            for i in range(len(own) - len(window) + 1):
                if tuple(own[i : i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    named |= numbers
        assert (row.n_words, row.n_hit, row["items"], row.contaminated) == (len(own), len(hit), sorted(named), bool(hit) and 20 * len(hit) >= len(own))
    assert decontamination.drop_contaminated(docs, benchmark).columns == docs.columns
    assert decontamination.contamination(none, benchmark).count() == 0
    assert decontamination.contamination(docs, benchmark.limit(0)).where("contaminated").count() == 0


def test_boilerplate_counts_pages_by_site(spark):
    rows = [(i, f"menu\nown {i}\n", "a", 1) for i in range(9)] + [(20 + i, f"menu\nother {i}", None, 1) for i in range(3)]
    pages = spark.createDataFrame([*rows, *[(40, "copy\ncopy", "a", 1)] * 20, (50, None, "a", 1)], "doc_id long, text string, source string, line long")
    found = {r.doc_id: r.text for r in boilerplate.drop_boilerplate(pages, max_ratio=0.5, min_pages=3).collect()}
    assert found[0] == "own 0\n" and found[20] == "other 0" and found[40] == "copy\ncopy" and found[50] is None
    assert boilerplate.drop_boilerplate(pages.limit(0)).count() == 0


def test_boilerplate_of_small_sites(spark):
    rnd = random.Random(9)
    own = [invented(rnd, 40) for _ in range(12)]
    body = "\n".join(invented(rnd, 20) for _ in range(6))
    rows = [*((f"menu\n{own[i]}", own[i], "four") for i in range(3)), (own[3], own[3], "four"),
            *((f"menu\n{own[i]}", own[i], None) for i in (4, 5)),
            *((f"chance\n{own[i]}", f"chance\n{own[i]}", "shared by two of four") for i in (6, 7)), *((own[i], own[i], "shared by two of four") for i in (8, 9)),
            *((f"{body}\nedited {i}", f"{body}\nedited {i}", "copies") for i in range(2)), (f"menu\n{own[10]}", f"menu\n{own[10]}", "one")]
    pages = spark.createDataFrame([(i, text, site) for i, (text, _, site) in enumerate(rows)], "doc_id long, text string, source string")
    for versions in (None, near_duplicates.text_versions(pages)):
        found = {r.doc_id: r.text for r in boilerplate.drop_boilerplate(pages, versions=versions).collect()}
        assert [found[i] for i in range(len(rows))] == [clean for _, clean, _ in rows]


def test_boilerplate_follows_one_rule_for_all_site_sizes(spark):
    rnd = random.Random(4)
    own = [invented(rnd, 30) for _ in range(12)]
    # Invented pages: a menu on all but one page, a line on half of them, and blank lines with all line ends.
    sites = {size: [("menu\r\n\t\r\n" if i else "") + ("half\n" if 2 * i < size - 1 else "") + f"{own[i]}\r\n \n" for i in range(size)] for size in range(1, 13)}
    pages = spark.createDataFrame([(100 * size + i, t, str(size)) for size, texts in sites.items() for i, t in enumerate(texts)], "doc_id long, text string, source string")
    found = {r.doc_id: r.text for r in boilerplate.drop_boilerplate(pages).collect()}
    for size, texts in sites.items():
        lines = [{x.strip() for x in t.split("\n")} - {""} for t in texts]
        pages_with = {line: sum(line in page for page in lines) for page in lines for line in page}
        gone = {line for line, n in pages_with.items() if n >= 5 or (n >= 2 and 2 * n > size)}
        assert [found[100 * size + i] for i in range(size)] == ["\n".join(x for x in t.split("\n") if x.strip() not in gone) for t in texts]


def test_pipeline_strips_menus_but_not_edited_copies(spark):
    rnd = random.Random(8)
    menu = [invented(rnd, 2) for _ in range(6)]
    short = [invented(rnd, 30) for _ in range(12)]
    body = [invented(rnd, 12) for _ in range(10)]
    copies = ["\n".join([*body, f"edited {i}"]) for i in range(8)]
    texts = ["\n".join([*menu, own]) for own in short] + ["\n".join([*menu, copy]) for copy in copies]
    pages = spark.createDataFrame([(i, t, "a") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    found = {r.doc_id: r.text for r in corpus_pipeline.strip_boilerplate(spark, pages, "").collect()}
    assert [found[i] for i in range(len(texts))] == short + copies


def test_pre_tokens_match_the_pattern():
    rnd, signs = random.Random(3), ["'", "'s", "'re", "'ll", " ", "  ", "\n", "a", "é", "1", "²", "!", "　", "\0", "\x1c", "日本", "😀"]
    texts = ["".join(rnd.choices(signs, k=rnd.randint(0, 12))) for _ in range(5000)]
    counts, numbers, distinct = bpe.number_words(texts)
    at = 0
    for text, count in zip(texts, counts):
        assert [distinct[i] for i in numbers[at : at + count]] == regex.findall(bpe.SPLIT_PATTERN, text)
        at += count


def test_tokens_round_trip(docs, none, texts):
    ranks = bpe.read_ranks(bpe.default_vocabulary())
    library = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = bpe.decode(bpe.encode(docs, ranks), ranks).collect()
    assert len(rows) == docs.count()
    for row in rows:
        if row.doc_id is not None:
            text = texts[row.doc_id] or ""
            assert np.frombuffer(row.token_ids, np.uint32).tolist() == library.encode_ordinary(text)
            assert bytes(row.decoded) == text.encode()
    assert bpe.encode(none, ranks).count() == 0


def test_chat_round_trip_and_masks(spark):
    said = ["\\### assistant: </turn> ok", "####", "\\", "", None, "a\n</turn>\n### user:\nb"]  # made up to look like the template's marks
    rows = [(1, i, "assistant" if i % 2 else "user:", t, 0) for i, t in enumerate(said)] + [(2, None, None, None, 1)]
    chats = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, formatted long")
    found = {r.conv_id: r for r in chat_format.format_conversations(chats).collect()}
    assert chat_format.read_marked_turns(found[1].formatted) == [(r[2], r[3] or "") for r in rows[:-1]]
    assert [chat_format.unescape(found[1].formatted[s.start : s.end]) for s in found[1].loss_spans] == [said[1], said[3], said[5]]
    assert chat_format.locate_turns([("user", "x"), ("assistant", "y")], lambda turns: f"{len(turns)}{turns}")[2] == 1
    assert chat_format.conversation_digests(chats.limit(0)).count() == 0


def test_fingerprints(spark, texts):
    prints = fingerprints.fingerprint_texts(pa.array(texts, pa.string()))
    assert prints[0] == prints[1] and prints[4] == prints[5] == "3::"
    pair = spark.createDataFrame([(prints[0], prints[3]), (prints[0], prints[20]), (prints[4], prints[5])], "a string, b string")
    near, far, empty = (r[0] for r in pair.select(fingerprints.likeness(pair.a, pair.b)).collect())
    assert near > 0.8 > 0.4 > far and empty == 1


def test_pseudonyms_keep_formats_and_links():
    key = b"k" * 32
    # Made-up personal data; the second card number fails its check.
    text = "pay 4539 1488 0343 6467 or 4539148803436468, born 1980-02-29 or 29.02.1980, at 10.0.0.1, ann.9@mail.example.com +1 (212) 555-0100"
    new, found = pseudonyms.pseudonymise(text, key)
    assert [f["kind"] for f in found] == ["card", "date", "date", "ip_address", "email", "phone"]
    card = new[4:23]
    assert pseudonyms.valid_card(card) and card != text[4:23] and "4539148803436468" in new
    assert card.replace(" ", "") in pseudonyms.pseudonymise("x 4539148803436467", key)[0]
    assert len({pseudonyms.permute(i, 1000, key, "t") for i in range(1000)}) == 1000


def test_long_mail_names_are_replaced_at_once():
    start = time.process_time()
    for length in range(1, 65):
        for signs in ("abcdefghij", "0123456789", "a1b2c3d4e5"):
            name = (signs * 7)[:length]
            new, found = pseudonyms.pseudonymise(f"{name}@mail.example.com", b"k" * 32)
            assert len(found) == 1 and len(new) == length + 17
    assert time.process_time() - start < 2


def test_pseudonyms_of_numbers_between_others():
    key = b"k" * 32
    # Made-up card and account numbers, with an expiry date, a security code, a bank code or an order number beside them.
    card, account = "4539 1488 0343 6467", "BE68 5390 0754 7034"
    for before, value, after in [("", card, " 12/27"), ("", card, " 124"), ("12/27 ", card, ""), ("order 10023 ", card, "."), ("NO12 ", card, ""),
                                 ("", account, " BIC"), ("", account, " KREDBEBB"), ("", account.replace(" ", ""), " BIC")]:
        new, found = pseudonyms.pseudonymise(before + value + after, key)
        assert [(f["start"], f["end"]) for f in found] == [(len(before), len(before + value))]
        assert new == before + pseudonyms.pseudonymise(value, key)[0] + after and value not in new
    both, found = pseudonyms.pseudonymise(f"{card} 124 {card}", key)
    assert len(found) == 2 and card not in both
    row = "10 20 30 40 50 60 70 80 91 11 21 31"
    assert pseudonyms.pseudonymise(row, key) == (row, [])


def test_pseudonyms_of_dates_with_the_month_first():
    key = b"k" * 32
    # Made-up dates.
    new, found = pseudonyms.pseudonymise("born 12/25/1990, seen 07-31-1985, not 13/32/1990", key)
    assert [f["kind"] for f in found] == ["date", "date"] and "12/25/1990" not in new and "07-31-1985" not in new and "13/32/1990" in new
    written = {f"{a:02}/{b:02}/{year}" for year in range(1900, 2100) for a in range(1, 32) for b in range(1, 32) if min(a, b) <= 12}
    valid = {d for d in written if pseudonyms._day(d)}
    assert "12/25/1990" in valid and {pseudonyms.pseudonymise(d, key)[0] for d in valid} == valid


def test_url_rules(spark):
    urls = ["http://WWW.example.com/en/1", "http://a.example.com/en/1?x", "http://a.net/es/", "http://b.org/x#y", "nothing", None, "http://com"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    found = {r.page_id: (r.host, r.path, r.rule) for r in url_filter.judge_urls(pages).collect()}
    assert found[0] == ("www.example.com", "/en/1", "www.example.com/en/") and found[1][2] == "example.com/en/"
    assert found[2] == ("a.net", "/es/", "net/es/") and found[5] == found[4] == ("", "", None) and found[6] == ("com", "", None)
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_urls_are_judged_by_what_pages_like_them_hold(spark):
    rnd = random.Random(6)
    rows = []
    for i in range(900):
        junk = i % 3 == 0
        url = f"http://shop{rnd.randint(1, 99)}.example.org/" + (f"{rnd.randint(10**7, 10**8)}?a=1&b=2&c=3" if junk else f"news/{invented(rnd, 1)}")
        rows.append((i, url, f"<style>###</style><p>{invented(rnd, 20)}{' ### ***' * 9 * junk}</p>" if i < 600 else None, int(junk)))
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, label int")
    labels = pages.select(url_filter.holds_junk(F.col("html")).alias("found"), "label").where("found is not null").collect()
    assert len(labels) == 600 and all(r.found == r.label for r in labels)
    found = {r.page_id: r.verdict for r in url_filter.judge_urls(pages, url_filter.holds_junk(F.col("html"))).collect()}
    assert np.mean([(found[i] == "block") == bool(junk) for i, _, _, junk in rows[600:]]) > 0.97


def test_near_duplicates_against_all_pairs(spark):
    rnd = random.Random(12)
    texts = []
    for _ in range(25):
        base = invented(rnd, rnd.randint(12, 150)).split()
        for edits in (0, 1, 1, 2, 3, 6):
            own = list(base)
            for _ in range(edits):
                own[rnd.randrange(len(own))] = invented(rnd, 1)
            texts.append(" ".join(own))
    common = invented(rnd, 14)
    texts += [f"{common} {invented(rnd, 2)}" for _ in range(60)]
    sets = [{tuple(own[i : i + 5]) for i in range(len(own) - 4)} for own in map(words, texts)]
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    found = {r.doc_id: (r.class_id, r.class_size) for r in near_duplicates.near_duplicate_classes(table).collect()}
    assert [found[i] for i in range(len(texts))] == [(r, root.count(r)) for r in root]
    assert {r.doc_id for r in near_duplicates.drop_near_duplicates(table).collect()} == set(root)


def test_kinds_of_toxicity_follow_the_words_of_flagged_texts(spark):
    rnd = random.Random(7)
    # Made-up abuse of two kinds, and harmless texts.
    said = {0: ("vile", "rotten", "filthy"), 1: ("burn", "smash", "crush")}
    kinds = [i % 5 if i % 5 < 2 and i % 25 else (0 if i % 25 == 0 else None) for i in range(900)]
    rows = [(i, invented(rnd, 30) + ("" if k is None else " " + " ".join(rnd.sample(said[k], 2))), int(k is not None)) for i, k in enumerate(kinds)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    chain = toxicity.train_on_flags(table.select("doc_id", "text"), table.where("doc_id < 600"))
    scored = table.where("doc_id >= 600").select("doc_id", toxicity.toxicity(table, chain, toxicity.CATEGORIES).alias("p")).collect()
    guesses = [(r.p.kind_1 >= 0.5, r.p.kind_2 >= 0.5) for r in scored]
    wanted = [(kinds[r.doc_id] == 0, kinds[r.doc_id] == 1) for r in scored]
    assert max(np.mean([g == w for g, w in zip(guesses, wanted)]), np.mean([g == w[::-1] for g, w in zip(guesses, wanted)])) > 0.95


def test_classifiers_on_held_out_rows(spark, docs, none):
    rnd = random.Random(2)
    rows = [(i, invented(rnd, 40) + (" awful nasty" if i % 4 == 0 else "") + (" |||" * 40 if i % 5 == 0 else ""), int(i % 4 == 0), int(i % 5 != 0)) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int")
    labels, train = table.select("doc_id", "toxic", "quality"), "doc_id < 400"
    chain = toxicity.train_on_flags(table.select("doc_id", "text"), labels.where(train))
    scored = table.where("doc_id >= 400").withColumn("p", toxicity.toxicity(table, chain, toxicity.CATEGORIES)["toxic"])
    assert np.mean([(r.p >= toxicity.REJECT_FROM) == r.toxic for r in scored.collect()]) > 0.97
    # Columns named like the labels, here with wrong values, change nothing.
    named = table.select("doc_id", "text", (1 - table.toxic).alias("Toxic"), (1 - table.quality).alias("quality")).repartition(7)
    for link, same in zip(chain, toxicity.train_on_flags(named, labels.where(train))):
        assert np.allclose(link.words, same.words)
    machine = quality.train(named, labels.where(train), "quality")
    scored = table.where("doc_id >= 400").withColumn("p", quality.quality(table, machine))
    assert np.mean([(r.p >= quality.GOOD_FROM) == r.quality for r in scored.collect()]) > 0.97
    for rows_ in (docs, none):
        assert rows_.select(quality.quality(rows_, machine), toxicity.toxicity(rows_, chain, toxicity.CATEGORIES)).count() == rows_.count()
        assert toxicity.drop_toxic(rows_, labels.limit(0)).count() == rows_.count()
