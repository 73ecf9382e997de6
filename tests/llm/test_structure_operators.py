"""Conversation repair, source mixing and periodic runs against plain Python versions."""

from __future__ import annotations

import collections
import functools
import hashlib
import random
import re

import numpy as np
import pytest

from mallmetrics.llm import conversation_repair, periodic_runs, source_mix
from tests.llm.corpus import ODD, documents, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")
FOLLOWS = {"": "u", "s": "u", "u": "a", "a": "u"}


def cheapest_edits(rows: list[tuple[str, str]]) -> str:
    """The letters of the cheapest edits of rows (initial, fault), from all ways to edit them."""
    @functools.cache
    def rest(i, last, inserted):
        ways = [(0, "")] if i == len(rows) and last in ("", "a") else []
        add = lambda cost, letter, after: ways.append((after[0] + cost, letter + after[1]))
        if inserted < 3:
            add(2, "I", rest(i, FOLLOWS[last], inserted + 1))
        if i < len(rows):
            initial, fault = rows[i]
            add(3, "D", rest(i + 1, last, 0))
            if fault not in ("blank", "duplicate"):
                cut = int(fault == "truncated")
                add(2 + cut, "R", rest(i + 1, FOLLOWS[last], 0))
                if initial == FOLLOWS[last] or (initial == "s" and not last):
                    add(cut, "K", rest(i + 1, initial, 0))
        return min(ways, default=(1000, ""))
    return rest(0, "", 0)[1]


def test_cheapest_edits_equal_a_search_of_all_ways():
    rng = random.Random(3)
    for _ in range(3000):
        rows = [(rng.choice("suaaux "), rng.choice(["", "", "", "blank", "duplicate", "truncated"])) for _ in range(rng.randrange(9))]
        repair = conversation_repair.Repair()
        for row in rows:
            repair.read(*row)
        repair.close()
        assert repair.settled.decode() == cheapest_edits(rows), rows


def test_edits_of_a_long_conversation_are_settled_on_the_way():
    repair, rng = conversation_repair.Repair(), random.Random(4)
    for i in range(20_000):
        repair.read("ua"[i % 2] if rng.random() < 0.9 else "x", rng.choice(["", "", "truncated", "blank"]))
        assert i + 1 - sum(map(repair.settled.count, (b"K", b"R", b"D"))) < 200


def test_conversations_are_repaired_in_order(spark, monkeypatch):
    monkeypatch.setattr(conversation_repair, "RECORD_EDITS", 2)
    # Made-up turns, some of them damaged on purpose.
    turns = [(1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 1, "user", "Why?"), (1, 3, "assistant", "Because"), (2, None, None, "Who?"),
             (2, 5, "assistant", "Me."), (3, 1, "assistant", " \n"), (None, 0, "user", None), (None, 1, "user", "Hm."), (None, 9, "user", "Hm!")]
    turns += [(4, i, ("user", "assistant")[i % 2], f"Line {i}.") for i in range(300)]
    table = spark.createDataFrame([(*t, "x", 1) for t in turns], "conv_id long, turn long, role string, text string, fault string, place int")
    got = collections.defaultdict(list)
    for r in sorted(conversation_repair.repaired_turns(table).collect(), key=lambda r: r.place):
        got[r.conv_id].append((r.edit, r.role, r.text))
    assert got[1] == [("K", "system", "Be brief."), ("K", "user", "Why?"), ("D", "user", "Why?"), ("K", "assistant", "Because")]
    assert got[2] == [("R", "user", "Who?"), ("K", "assistant", "Me.")]
    assert got[3] == [("D", "assistant", " \n")]
    assert [e for e, _, _ in got[None]] == ["D", "K", "R"]
    assert [t for _, _, t in got[4]] == [f"Line {i}." for i in range(300)]
    ids = spark.createDataFrame([(1,), (3,), (5,), (1,)], "conv_id long")
    digests = {r.conv_id: r for r in conversation_repair.repair_digests(table, ids).collect()}
    told = "system:Be brief.\nuser:Why?\nassistant:Because"
    assert tuple(digests[1])[1:] == (1, 0, 1, 1, 1, 4, "KKDK", hashlib.sha256(told.encode()).hexdigest())
    assert tuple(digests[3])[1:] == (0, 1, 0, 0, 0, 3, "D", hashlib.sha256(b"").hexdigest())
    assert tuple(digests[5])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert conversation_repair.repaired_turns(table.limit(0)).count() == 0


def mixed_rows():
    rng = random.Random(6)
    rows = [(i, prose(i, rng.randrange(30)), rng.choice(["a", "a", "a", "b", None, "é"])) for i in range(300)]
    return rows + [(d, t, "odd") for d, t in ODD] + [(900, None, "empty")]


@pytest.mark.parametrize("range_docs", [7, 1000])
def test_sources_meet_their_targets(spark, monkeypatch, range_docs):
    monkeypatch.setattr(source_mix, "RANGE_DOCS", range_docs)
    rows = mixed_rows()
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, source string, size string")
    weights = source_mix.repeated_weights(docs, (3, 1, 2))
    size = collections.Counter()
    for _, text, source in rows:
        size[source] += len(WORD.findall(text or ""))
    names = sorted(size, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    target, rest, free = {}, 1.5 * sum(size.values()), set(names)
    while full := [s for s in free if weight[s] * rest / sum(weight[f] for f in free) > 2 * size[s]]:
        target |= {s: 2 * size[s] for s in full}
        free -= set(full)
        rest -= sum(target[s] for s in full)
    target |= {s: weight[s] * rest / sum(weight[f] for f in free) for s in free}
    got = source_mix.mix_shares(docs, weights, 1.5, 2).collect()
    assert len(got) == len(rows)
    taken = collections.Counter()
    for r in got:
        assert r.target == pytest.approx(target[r.source]) and r.source_size == size[r.source] and 0 <= r.taken <= 2 * r.size
        taken[r.source] += r.taken
    assert all(abs(taken[s] - target[s]) <= 0.5001 for s in names)
    texts = source_mix.mixed_texts(docs, weights, 1.5, 2).collect()
    told = collections.Counter()
    for r in texts:
        told[r.source] += len(WORD.findall(r.text))
    assert told == +taken
    again = source_mix.mix_shares(docs.repartition(3), weights, 1.5, 2).collect()
    assert collections.Counter(map(tuple, again)) == collections.Counter(map(tuple, got))
    assert source_mix.mix_shares(docs.limit(0), weights).count() == 0


def runs_by_comparison(words: list) -> list[tuple[int, int, int]]:
    runs = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(6, 4 * period):
                runs.setdefault((start, end + period), period)
            start = end + 1
    return sorted((start, period, end) for (start, end), period in runs.items())


def repetitive_words(rng: random.Random) -> list[int]:
    kinds = rng.choice([1, 2, 2, 3, 5])
    words = [rng.randrange(kinds) for _ in range(rng.randrange(60))]
    for _ in range(rng.randrange(3)):
        part = [rng.randrange(kinds + 2) for _ in range(rng.randrange(1, 14))]
        words += (part * rng.randrange(2, 7))[:rng.randrange(1, 80)]
    return words


def test_runs_equal_a_comparison_of_all_periods():
    rng = random.Random(1)
    for _ in range(1000):
        words = repetitive_words(rng)
        hashes = np.array(words, np.uint64) * np.uint64(periodic_runs.MODULUS)
        assert periodic_runs.runs_of_words(hashes, len(words)) == runs_by_comparison(words), words


def test_one_period_of_each_run_stays(spark):
    rng = random.Random(2)
    rows = ODD + [(10 + i, " ".join(f"é{w}" for w in repetitive_words(rng)) + "\n") for i in range(60)] + [(99, "so so  so\tso so so. " * 5000)]
    want = []
    for doc, text in rows:
        words = WORD.findall(text or "")
        runs = [(0, 30_000, 6)] if doc == 99 else [(s, e - s, p) for s, p, e in runs_by_comparison(words)]
        gone = {i for s, n, p in runs for i in range(s + p, s + n)}
        want.append((doc, tuple(runs), " ".join(w for i, w in enumerate(words) if i not in gone)))
    docs = documents(spark, rows)
    got = periodic_runs.without_periodic_runs(docs).collect()
    assert collections.Counter((r.doc_id, tuple(map(tuple, r.runs)), r.text) for r in got) == collections.Counter(want)
    digests = {r.doc_id: r for r in periodic_runs.periodic_run_digests(docs).collect()}
    assert tuple(digests[99])[1:6] == (1, 0, 30_000, 6, 5_000_000)
    assert tuple(digests[1])[1:6] == (0, None, None, None, None)
    assert digests[99].runs_sha256 == hashlib.sha256(b"0,30000,6\n").hexdigest()
