"""Operators on documents against plain Python versions, on small made-up rows."""

from __future__ import annotations

import collections
import hashlib
import random
import re

import pytest

from mallmetrics.llm import decontamination, license_scan, near_duplicates, repeated_text, secret_scan
from tests.llm.corpus import ODD, documents, prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def near_copies():
    base = prose(1, 300).split()
    copies = [(100 + i, " ".join(base[:i * 9] + ["changed"] + base[i * 9 + 1:])) for i in range(1, 30)]
    half = (150, " ".join(base[:150]) + " " + prose(2, 150))
    return ODD + [(90, " ".join(base)), (91, " ".join(base))] + copies + [half] + [(200 + i, prose(10 + i, 40)) for i in range(20)]


def test_near_duplicate_groups_equal_all_pairs(spark):
    rows = near_copies()
    sets = collections.defaultdict(set)
    for doc, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        sets[doc] |= {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {d: d for d in sets if d is not None}
    for _ in group:
        for a in group:
            for b in group:
                if 100 * len(sets[a] & sets[b]) >= 85 * max(1, len(sets[a] | sets[b])):
                    group[a] = group[b] = min(group[a], group[b])
    got = near_duplicates.near_duplicate_groups(documents(spark, rows)).collect()
    assert len(got) == len(rows)
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got} == {(d, len(s), group.get(d)) for d, s in sets.items()}
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_large_families_of_near_copies_stay_together(spark):
    rng = random.Random(8)
    base, rows = prose(1, 300).split(), []
    for doc in range(1200):
        words = list(base)
        for place in rng.sample(range(300), 3):
            words[place] = f"new{rng.random()}"
        rows.append((doc, " ".join(words)))
    sets = [{tuple(words[i:i + 5]) for i in range(296)} for words in (text.split() for _, text in rows)]
    group, left = {}, set(range(len(rows)))
    while left:
        first = min(left)
        left.remove(first)
        reached = [first]
        for a in reached:
            group[a] = first
            near = {b for b in left if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])}
            left -= near
            reached += near
    got = near_duplicates.near_duplicate_groups(documents(spark, rows)).collect()
    assert {r.doc_id: r.component_id for r in got} == group


def test_one_document_of_each_group_stays(spark):
    docs = documents(spark, near_copies())
    left = near_duplicates.without_near_duplicates(docs)
    assert left.schema == docs.schema
    ids = sorted((r.doc_id or 0) for r in left.collect())
    assert ids == [0, 1, 2, 3, 4, 5, 6, 90, 150] + list(range(200, 220))


def rows_without_repeats(rows):
    seen, want = {}, []
    for doc, text in rows:
        data = (text or "").encode()
        for i in range(len(data) - 49):
            if doc is not None:
                seen[data[i:i + 50]] = min(doc, seen.get(data[i:i + 50], doc))
    for doc, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 49):
            if doc is not None and seen[data[i:i + 50]] < doc:
                gone[i:i + 50] = b"\1" * 50
        kept = bytes(b for b, g in zip(data, gone) if not g)
        want.append((doc, len(data), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest()))
    return want


def test_repeated_bytes_equal_a_scan_of_all_windows(spark):
    shared = prose(3, 30)
    rows = ODD + [(10, prose(4, 20) + shared), (11, shared[5:] + prose(5, 9) + shared[:70]), (12, "é" + shared), (13, "ab" * 60), (14, "b" + "ab" * 40)]
    want = rows_without_repeats(rows)
    got = repeated_text.without_repeats(documents(spark, rows)).collect()
    assert collections.Counter(map(tuple, got)) == collections.Counter(want)
    assert sum(w[2] for w in want) > 0


def test_a_line_of_many_documents_does_not_fill_one_sort_group(spark, monkeypatch):
    line = "This line stands in all of the documents. "
    rows = [(i, prose(i, 5) + line + prose(i % 900, 12)) for i in range(1500)]
    limit, sort = 20_000, repeated_text._repeats

    def bounded(table):
        assert sum(len(p) for p in table.column("passage").to_pylist()) <= 2 * limit
        return sort(table)

    monkeypatch.setattr(repeated_text, "GROUP_BYTES", limit, raising=False)
    monkeypatch.setattr(repeated_text, "_repeats", bounded)
    got = repeated_text.without_repeats(documents(spark, rows)).collect()
    assert collections.Counter(map(tuple, got)) == collections.Counter(rows_without_repeats(rows))


def test_secrets_equal_python_patterns_and_can_be_masked(spark):
    # All credentials here are made up for the test.
    rows = ODD + [(10, 'a "Token" : "abc" api_key=  nothing secret=ÀÉ token=😀'), (11, "😀 PassWord = hunter2hunter2 AKIA" + "Z9" * 9 + " AKIA12"),
                  (12, "0123456789abcdef" * 2 + " then api-key=1 APIKEY='xy/z.=+-' " + "f" * 23), (13, "ghp_" + "a1" * 20)]
    want = {}
    for doc, text in rows:
        spans = []
        for order, rule in enumerate(secret_scan.RULES):
            spans += [(m.start(), order, rule.kind, m.end()) for m in re.finditer(rule.pattern, text or "") if len(m[rule.value]) >= rule.least]
        want[doc] = sorted(spans)
    docs = documents(spark, rows)
    got = secret_scan.scanned_documents(docs).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: [tuple(s) for s in r.spans or []] for r in got} == want
    assert sum(map(len, want.values())) >= 6
    masked = secret_scan.with_masked_secrets(docs)
    assert masked.schema == docs.schema and masked.count() == len(rows)
    assert {r.doc_id: r.text for r in masked.collect()}[11] == "😀 [assign] [access] AKIA12"


def test_trigram_queries_hold_for_matches_and_are_absent_without_literals():
    assert secret_scan.trigram_query("[0-9a-f]{24,}") == []
    assert secret_scan.trigram_query("AKIA[A-Z0-9]+") == [[{"aki", "kia"}]]
    (clause,) = secret_scan.trigram_query("(?:cat|dogs?)[0-9]")
    assert all(any(t <= {w[i:i + 3] for i in range(len(w) - 2)} for t in clause) for w in ("cat", "dog", "dogs"))


def test_benchmark_hits_equal_a_scan_of_all_windows(spark):
    items = [("b", prose(20, 25)), ("a", prose(21, 4)), ("c", None), ("d", "the the the the the the the the the the the")]
    long, short = items[0][1], items[1][1]
    rows = ODD + [(10, prose(22, 9) + " " + long.upper().replace("É", "é") + " " + prose(23, 5)), (11, f"{short}, {short}"), (12, "the " * 15),
                  (13, " ".join(long.split()[3:12])), (14, " ".join(long.split()[3:13]))]
    windows = collections.defaultdict(set)
    for item, text in items:
        words = WORD.findall(lower(text))
        for i in range(max(1, len(words) - 9)):
            if words:
                windows[tuple(words[i:i + 10])].add(item)
    want = []
    for doc, text in rows:
        words, hit, found = WORD.findall(lower(text)), set(), set()
        for window, names in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i:i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    found |= names
        want.append((doc, len(words), len(hit), tuple(sorted(found))))
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    docs = documents(spark, rows)
    got = decontamination.benchmark_hits(docs, benchmark).collect()
    assert collections.Counter((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in got) == collections.Counter(want)
    clean = decontamination.without_benchmark_text(docs, benchmark)
    assert clean.schema == docs.schema and clean.count() == sum(not w[2] for w in want)


def test_nearby_passages_equal_a_scan_of_all_places(spark):
    rng = random.Random(5)
    item = [f"w{i % 17}" for i in range(24)]
    rows = [(0, " ".join(f"w{i}" for i in range(16)))]  # w16 stands in the benchmark and nowhere else
    for doc in range(1, 40):
        words = ["before"] * 3 + item + ["after"] * 3
        for place in [19, *rng.sample(range(30), doc % 8)]:
            words[place] = rng.choice(("other", "w3"))
        rows.append((doc, " ".join(words)))
    want = {}
    for doc, text in rows:
        words, near = text.split(), 0
        for start in range(len(words)):
            in_place = [sum(a == b for a, b in zip(item[i:i + 10], words[start:])) for i in range(15)]
            near += 7 <= max(in_place) < 10
        want[doc] = near
    benchmark = spark.createDataFrame([("a", " ".join(item))], "item_id string, text string")
    assert {r.doc_id: r.n_nearby for r in decontamination.benchmark_hits(documents(spark, rows), benchmark).collect()} == want


def test_license_phrases_and_notices(spark):
    notice = license_scan.NOTICES[0].text.split()
    rows = ODD + [(10, "Under the MIT License! under the mit, license"), (11, "CC BY-NC; cc by"), (12, " ".join(notice[:9] + ["new"] + notice[9:])),
                  (13, "Apache License, Version 2.0")]
    got = license_scan.scan_licenses(documents(spark, rows)).collect()
    assert len(got) == len(rows)
    told = {r.doc_id: (r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in got}
    assert told[10] == (2, 0, 4, "mit", "mit") and told[11] == (1, 0, 0, "cc-by-nc", "cc-by-nc")
    assert told[12] == (0, None, None, "", "mit") and told[13] == (1, 0, 0, "apache-2", "apache-2")
    assert told[1] == told[6] == (0, None, None, "", "") and all(0 <= r.score <= 1 for r in got)


def test_notices_of_similar_licenses_are_told_apart(spark):
    creative = "This work is licensed under a Creative Commons Attribution%s 4.0 International License."
    gnu = "This program is free software; you can redistribute it and/or modify it under the terms of the GNU %sGeneral Public License"
    rows = [(1, creative % "", ""), (2, creative % "-ShareAlike", ""), (3, creative % "-NonCommercial", "cc-by-nc"), (4, creative % "-Non-Commercial", "cc-by-nc"),
            (5, creative % "-NonCommercial-ShareAlike", "cc-by-nc"), (6, gnu % "", "gpl"), (7, gnu % "Lesser ", ""), (8, gnu % "Affero ", ""),
            (9, "Licensed under the GNU Lesser General Public License", ""), (10, "Licensed under the GNU General Public License", "gpl"),
            (11, license_scan.NOTICES[1].text.replace("apache", "educational community"), "")]
    got = license_scan.scan_licenses(documents(spark, [row[:2] for row in rows])).collect()
    assert {r.doc_id: r.labels for r in got} == {doc: labels for doc, _, labels in rows}


@pytest.mark.parametrize("run", [
    near_duplicates.near_duplicate_groups, repeated_text.without_repeats, secret_scan.scanned_documents, license_scan.scan_licenses,
    lambda docs: decontamination.benchmark_hits(docs, docs.selectExpr("doc_id as item_id", "text"))])
def test_empty_tables_give_empty_results(spark, run):
    assert run(documents(spark, [])).count() == 0
