"""Benchmark passages, filter orders, conversation repair and repeated rows against brute force. All texts, turns and
crawl records are made up for the tests."""

import hashlib
import heapq
import itertools
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import tiktoken
from pyspark.sql import functions as F

from fraudflow.llm import benchmarks, bpe, conversations, interactions, jaccard, licenses, revisits

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def test_benchmark_passages(spark):
    rnd = random.Random(5)
    pool = ["Tide", "é", "of", "THE", "moss", "42", "中文", "ÀB"]
    phrase = lambda n: " ".join(rnd.choice(pool) + rnd.choice(["", ",", "\n", "--"]) for _ in range(n))
    items = [(k, phrase(n)) for k, n in enumerate([25, 14, 10, 3, 9])] + [(5, None), (6, " -- "), (None, phrase(12))]
    items.append((7, items[0][1]))
    texts = [f"({phrase(5)} {items[k % 5][1]} {phrase(k)}" for k in range(30)] + [None, "", "?!", phrase(40), items[2][1] * 2]
    docs = [(i, text, "own") for i, text in enumerate(texts)] + [(3, texts[3], "own"), (3, "lone text", "own"), (None, texts[1], "own")]
    grams = defaultdict(set)
    for item, text in items:
        own = words(text)
        for k in range(max(len(own) - 9, 1) if own else 0):
            grams[tuple(own[k:k + 10])].add(item)

    def expected(row):
        own, hit, found = words(row[1]), set(), set()
        for size in {len(gram) for gram in grams}:
            for k in range(len(own) - size + 1):
                if tuple(own[k:k + size]) in grams:
                    hit.update(range(k, k + size))
                    found |= {str(item) for item in grams[tuple(own[k:k + size])] if item is not None}
        return row[0], len(own), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)

    docs_df = spark.createDataFrame(docs, "doc_id long, text string, items string")
    items_df = spark.createDataFrame(items, "item_id long, text string")
    assert Counter(map(tuple, benchmarks.contamination_report(docs_df, items_df).collect())) == Counter(map(expected, docs))
    cleaned = benchmarks.without_benchmarks(docs_df, items_df)
    assert cleaned.columns == docs_df.columns and cleaned.count() == len(docs)
    left = {row.doc_id: row.text for row in cleaned.where("doc_id is not null and doc_id <> 3").collect()}
    for row in docs:
        if row[0] not in (3, None):
            own, hits = words(row[1]), expected(row)[2]
            assert len(words(left[row[0]])) == len(own) - hits and (hits or left[row[0]] == row[1])
    clean = Counter(row for row in docs if not expected(row)[-1])
    assert Counter(map(tuple, benchmarks.without_benchmarks(docs_df, items_df, whole=True).collect())) == clean
    assert benchmarks.contamination_report(docs_df, items_df.limit(0)).where("n_hit > 0 or contaminated").count() == 0
    assert benchmarks.contamination_report(docs_df.limit(0), items_df).count() == 0


def test_benchmarks_larger_than_one_broadcast(spark, monkeypatch):
    docs = spark.createDataFrame([(1, " ".join(map(str, range(90)))), (2, "none")], "doc_id long, text string")
    items = spark.createDataFrame([(k, " ".join(map(str, range(k, k + 11)))) for k in range(0, 70, 7)], "item_id long, text string")
    whole = sorted(map(tuple, benchmarks.contamination_report(docs, items).collect()))
    monkeypatch.setattr(benchmarks, "BROADCAST_WINDOWS", 3)
    assert sorted(map(tuple, benchmarks.contamination_report(docs, items).collect())) == whole


def test_filter_orders(spark):
    rnd = random.Random(2)
    pool = ["Oak", "ELM", "ash", "é", "fir", "larch", "yew", "#", "中"]
    texts = [" ".join(rnd.choice(pool) + rnd.choice(["", str(rnd.randint(0, 99))]) for _ in range(rnd.randint(0, 90))) for _ in range(60)]
    texts += texts[:20] + [texts[0]] * 5 + [None, "", " \n"]
    docs = [(i, text, [None, "a", "b"][i % 3]) for i, text in enumerate(texts)] + [(None, texts[0], "a"), (0, texts[0], "b")]
    labels = [(i, i % 2, i % 5 == 0) for i in range(0, 80, 3)] + [(3, None, None), (None, 1, 1)]
    first = {}
    for i, text, _ in docs:
        first[text or ""] = min(first.get(text or "", 999), 999 if i is None else i)
    good, toxic = {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t}
    judged = []
    for i, text, source in docs:
        text, own = text or "", re.findall(r"[^\x20\x09-\x0D]+", text or "")
        fails = [len(own) < 50, 100 * len(set(own)) < 65 * len(own), 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
                 re.search("[#$%&*|]", text), i is not None and first[text] < i]
        judged.append((source or "", "".join(c for c, f in zip("ABCDE", fails) if f),
                       i is not None and i in good, i is not None and i in toxic))
    expected, shapley = defaultdict(Counter), Counter()
    for part, fails, is_good, is_toxic in judged:
        for order in map("".join, itertools.permutations("ABCDE")):
            gone = False
            for step, letter in enumerate(order, 1):
                own = expected[part, order, step]
                if letter in fails:
                    own["redundant" if gone else "removed"] += 1
                    own["good_lost"] += is_good and not gone
                    own["toxic_lost"] += is_toxic and not gone
                    own["unique_fails"] += fails == letter
                    shapley[part, letter] += not gone
                    gone = True
                own["kept"] += not gone
    docs = spark.createDataFrame(docs, "doc_id long, text string, source string").withColumn("mark", F.lit(1))
    labels = spark.createDataFrame([(i, q, None if t is None else int(t)) for i, q, t in labels], "doc_id long, quality int, toxic int")
    rows = interactions.interaction_audit(docs, labels).collect()
    assert {(r.part, r.filter_order, r.step) for r in rows} == expected.keys() and len(rows) == len(expected)
    for r in rows:
        own = expected[r.part, r.filter_order, r.step]
        names = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")
        assert {name: r[name] for name in names} == {name: own[name] for name in names}
        assert r.shapley == shapley[r.part, r.filter_order[r.step - 1]]
    assert interactions.interaction_audit(docs.limit(0), labels).count() == 0


def cheapest(rows):
    """Faults of a conversation and its cheapest edits, the alphabetically first, by search over all edits."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, faults = set(), []
    for _, role, text in rows:
        rest = text.strip(" \t\n\x0b\f\r")
        faults.append("b" if not rest else "d" if (role, text) in seen else "" if rest[-1] in ".!?" else "t")
        seen.add((role, text))
    first = [role[:1] for _, role, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(first, first[1:]))
    turns = [turn for turn, _, _ in rows if turn is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    heap, done, names = [(0, "", 0, "", ())], set(), {"u": "user", "a": "assistant"}
    while True:
        cost, audit, i, last, out = heapq.heappop(heap)
        if i == len(rows) and last in ("", "a"):
            lines = "\n".join(out).encode()
            return gaps, *map(faults.count, "bdt"), illegal, cost, audit, hashlib.sha256(lines).hexdigest()
        if (i, last) in done:
            continue
        done.add((i, last))
        new = "a" if last == "u" else "u"
        heapq.heappush(heap, (cost + 3, audit + "I", i, new, (*out, names[new] + ":")))
        if i < len(rows):
            _, role, text = rows[i]
            heapq.heappush(heap, (cost + 4, audit + "D", i + 1, last, out))
            if faults[i] not in ("b", "d"):
                left = 3 * (faults[i] == "t")
                if first[i] == new or (first[i], last) == ("s", ""):
                    heapq.heappush(heap, (cost + left, audit + "K", i + 1, first[i], (*out, f"{role}:{text}")))
                heapq.heappush(heap, (cost + left + 3, audit + "R", i + 1, new, (*out, f"{names[new]}:{text}")))


def test_conversation_repair(spark, monkeypatch):
    rnd = random.Random(8)
    roles, texts = ["system", "user", "assistant", "user", "assistant", "tool", "", None], ["Yes.", "No!", "why", " \n", "", None, "Go? ", "é"]
    made = [(conv, rnd.choice([None, *range(12)]), rnd.choice(roles), rnd.choice(texts) if rnd.random() < 0.5 else f"Line {k}.")
            for conv in [*range(40), None] for k in range(rnd.randint(1, 9))]
    made += [(99, k, roles[1 + k % 2], f"{k}{'.' * (k % 7 > 0)}") for k in range(300) if k % 11]
    expected = defaultdict(list)
    for conv, turn, role, text in made:
        expected[conv].append((turn, " " if role is None else role, " " if text is None else text))
    turns = spark.createDataFrame(made, "conv_id long, turn long, role string, text string").withColumn("edit", F.lit("x"))
    monkeypatch.setattr(conversations, "BLOCK_TURNS", 4)  # conversations span many blocks
    got = {row[0]: tuple(row)[1:] for row in conversations.repair_report(turns).collect()}
    assert got == {conv: cheapest(rows) for conv, rows in expected.items()}
    assert conversations.repair_report(turns.limit(0)).count() == 0


def test_near_copies_go_by_id_and_text(spark):
    text = " ".join(f"w{k}" for k in range(80))
    rows = [(1, text), (7, text + " more"), (7, "another text altogether with seven words"), (9, "twice the same row"),
            (9, "twice the same row"), (None, text), (None, None), (None, None), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = Counter(map(tuple, jaccard.first_of_each_group(docs).collect()))
    assert kept == Counter([rows[0], rows[2], rows[3], (None, None), (None, None), (4, "")])


def test_a_response_stored_twice_resolves_each_revisit_once(spark):
    schema = "record_id long, url string, captured_at timestamp, status int, headers array<struct<name:string,value:string>>, body string"
    at = lambda minute: F.to_timestamp(F.lit(f"2026-01-05 10:{minute}:00"))
    page = spark.createDataFrame([(1, "http://a.example/", None, 200, [], "body")], schema).withColumn("captured_at", at(10))
    again = spark.createDataFrame([(2, "http://a.example", None, 304, [], None)], schema).withColumn("captured_at", at(20))
    resolved = revisits.resolve_revisits(page.unionAll(page).unionAll(again)).collect()
    assert [(row.record_id, row.outcome, row.body) for row in resolved] == [(2, "resolved", "body")]
    assert revisits.resolve_revisits(page.limit(0)).count() == 0


def test_long_words_are_encoded_whole(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    plain = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=bpe.read_ranks(path), special_tokens={})
    rnd = random.Random(4)
    texts = ["".join(rnd.choice("acgt") for _ in range(5000)), "a" * 3000, "ab" * 1500]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in bpe.encode_texts(docs, ["doc_id"], path).collect():
        assert np.frombuffer(row.token_ids, "<u4").tolist() == plain.encode_ordinary(texts[row.doc_id])


def test_longer_licence_notices_win(spark):
    notices = {"Creative Commons Attribution-NonCommercial 4.0": "cc-by-nc", "creative commons attributon 4.0": "cc-by",
               "a Creative Commons Attribution Share-Alike text": "cc-by-sa", "Creative Commons Attribution, non commercal": "cc-by-nc",
               "creative commons attribution and creative commons attribution-noderivatives": "cc-by,cc-by-nd"}
    docs = spark.createDataFrame(list(enumerate(notices)), "doc_id long, text string")
    assert [row.labels for row in licenses.notice_digest(docs).orderBy("doc_id").collect()] == list(notices.values())
