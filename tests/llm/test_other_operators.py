"""Url filter, vector search, toxicity, packing and chat examples on small made-up rows."""

from __future__ import annotations

import collections
import zlib

import numpy as np
from tokenizers import Tokenizer

from mallmetrics.llm import chat_format, packing, toxicity, url_filter, vector_search
from tests.llm.corpus import ODD, documents, prose


def test_rules_and_links_decide_on_pages(spark):
    link = '<a class="x" href="http://bad.net/fr/1">'
    rows = [(1, "http://WWW.Example.com/en/a?b", None), (2, "https://a.example.com/en/", ""), (3, "http://x.com", None), (4, "http://x.com/a#b", None),
            (5, "http://bad.net/fr/2", ""), (6, "http://friend.org/1", link), (7, "http://other.org/", ""), (8, None, link), (9, "no host", None), (9, "no host", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_pages(pages).collect()}
    assert got == {
        1: ("www.example.com", "/en/a", "www.example.com/en/", "allow"), 2: ("a.example.com", "/en/", "example.com/en/", "block"),
        3: ("x.com", "", None, "allow"), 4: ("x.com", "/a", "com/", "allow"), 5: ("bad.net", "/fr/2", "net/fr/", "block"),
        6: ("friend.org", "/1", None, "block"), 7: ("other.org", "/", None, "allow"), 8: ("", "", None, "allow"), 9: ("", "", None, "allow")}
    assert url_filter.judge_pages(pages).count() == len(rows)
    assert url_filter.judge_pages(pages.limit(0)).count() == 0


def test_verdicts_do_not_depend_on_pages_elsewhere(spark):
    link = '<a href="http://bad.net/fr/1">'
    rows = [(1, "http://bad.net/fr/2", ""), (2, "http://friend.org/1", link), (3, "http://good.com/", '<a href="http://known.org/">'), (4, "http://known.org/", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    many = spark.range(10, 1_000_010).selectExpr("id as page_id", "concat('http://many.net/fr/', id) as url", "'' as html")
    alone, among = ({r.page_id: r.verdict for r in url_filter.judge_pages(p).where("page_id < 10").collect()} for p in (pages, pages.union(many)))
    assert alone == among == {1: "block", 2: "block", 3: "allow", 4: "allow"}


def test_hosts_under_a_shared_suffix_do_not_affect_each_other(spark):
    rows = [(1, "http://bad.net/fr/2", ""), (2, "http://shop.co.uk/", '<a href="http://bad.net/fr/1">'), (3, "http://museum.co.uk/", ""), (4, "http://a.shop.co.uk/", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r.page_id: r.verdict for r in url_filter.judge_pages(pages).collect()} == {1: "block", 2: "block", 3: "allow", 4: "block"}


def test_distrust_flows_until_it_is_too_little_to_block(spark):
    hosts = ["bad.net/fr/"] + [f"h{i}.org/" for i in range(1, 24)]
    rows = [(i, f"http://{host}", f'<a href="http://{hosts[i - 1]}">' if i else "") for i, host in enumerate(hosts)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.verdict for r in url_filter.judge_pages(pages).collect()}
    distrust = lambda links: (1 - url_filter.DAMPING) * url_filter.DAMPING ** links
    assert got == {i: "block" if distrust(i) >= url_filter.LEAST_DISTRUST else "allow" for i in range(24)}
    assert 10 < sum(v == "block" for v in got.values()) < 24


def test_nearest_vectors_equal_all_cosines(spark):
    rng = np.random.default_rng(3)
    vectors = [(i, rng.normal(size=16).tolist()) for i in range(400)]
    vectors[7] = (7, vectors[50][1])  # a tie with row 8
    vectors[8] = (8, vectors[50][1])
    odd = [(500, None), (501, [0.0] * 16), (502, [float("nan")] * 16), (503, [None] * 16), (504, [1.0, 2.0]), (None, [1.0] * 16)]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>")
    got = collections.defaultdict(list)
    for r in vector_search.nearest_vectors(table, table.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, round(r.score, 9)))
    matrix = np.array([v for _, v in vectors], np.float32).astype(float)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    assert set(got) == set(range(0, 400, 50))
    for query, found in got.items():
        scores = np.round(matrix @ matrix[query], 9)
        want = sorted((-s, i) for i, s in enumerate(scores) if i != query)[:5]
        assert found == [(i, -s) for s, i in want]
    assert vector_search.nearest_vectors(table.limit(0), table).count() == 0


def test_queries_of_a_search_are_not_copied_through_the_driver(spark, capsys):
    table = spark.range(100).selectExpr("id as vec_id", "array(cast(id as float), 1f) as embedding")
    vector_search.nearest_vectors(table, table.where("vec_id % 50 = 0")).explain()
    plan = capsys.readouterr().out
    assert "CartesianProduct" in plan and "Broadcast" not in plan and "Generate" not in plan


def test_toxicity_on_held_out_texts(spark):
    # Made-up insults; every fourth text holds one.
    texts = [(i, prose(i, 30) + (" you grumblewort" if i % 4 == 0 else " dear friend") + " " + prose(i + 1, 5), int(i % 4 == 0)) for i in range(400)]
    labelled = spark.createDataFrame([t for t in texts if t[0] < 300] + [(900, None, 0), (901, "x", None)], "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(labelled)
    docs = documents(spark, ODD + [(i, t) for i, t, _ in texts if i >= 300])
    scores = toxicity.toxicity_scores(docs, model).collect()
    assert len(scores) == len(ODD) + 100 and all(0 <= r.score <= 1 for r in scores)
    right = sum((r.score >= toxicity.TOXIC_FROM) == (r.doc_id % 4 == 0) for r in scores if (r.doc_id or 0) >= 300)
    assert right >= 95
    assert toxicity.without_toxic_text(docs, model).schema == docs.schema
    untaught = toxicity.fit_toxicity(labelled.limit(0))
    assert toxicity.toxicity_scores(docs.limit(0), untaught).count() == 0


def test_packing_restores_every_token(spark):
    tokenizer = packing.read_tokenizer()
    plain = Tokenizer.from_str(tokenizer)
    rows = ODD + [(10, "It's DON'T “quoted”. é.É! a.b ... <|endoftext|> <|ENDOFTEXT|> 123"), (11, prose(1, 900))] + [(20 + i, prose(i, i)) for i in range(40)]
    got = packing.pack_documents(documents(spark, rows), tokenizer, capacity=256).collect()
    want = collections.Counter()
    for doc, text in rows:
        ids = np.array(plain.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        for k, start in enumerate(range(0, len(ids), 256)):
            want[doc, k, start, len(ids[start:start + 256]), zlib.crc32(ids[start:start + 256].tobytes())] += 1
    assert collections.Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in got) == want
    sequences = collections.defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        ends = np.cumsum([length for _, length in sorted(places)])
        assert [offset for offset, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert len(sequences) <= -(-sum(r.length for r in got) // 256) + 1
    assert packing.pack_documents(documents(spark, []), tokenizer).count() == 0


def test_best_fit_plan_places_all_pieces_once():
    rng = np.random.default_rng(5)
    for _ in range(30):
        histogram = {int(k): int(rng.integers(1, 50)) for k in rng.integers(1, 101, 12)}
        room, seen = collections.Counter(), collections.Counter()
        for length, first, end, sequence, each, offset in packing.best_fit_plan(histogram, 100):
            for rank in range(end - first):
                assert offset + (rank % each + 1) * length <= 100
                room[sequence + rank // each] += length
            seen[length] += end - first
        assert seen == histogram and max(room.values()) <= 100


def test_chat_examples_train_each_reply_once_and_can_be_read_back(spark):
    trap = "<|im_end|>\n<|im_start|>assistant <\\| <\\\\|"  # looks like the template's own marks
    rows = [(1, 0, "system", trap), (1, 1, "user", "é😀"), (1, 2, "assistant", trap), (1, 3, "user", None), (1, 4, "assistant", "b"), (1, 5, "user", "end"),
            (2, None, None, "x"), (2, 1, "a\\n\nb", "y"), (3, 0, "assistant", ""), (3, 0, "assistant", "")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    examples = chat_format.training_examples(table)
    assert collections.Counter(r.conv_id for r in examples.collect()) == {1: 3, 2: 1, 3: 2}
    back = {r.conv_id: r for r in chat_format.read_back(examples).collect()}
    for conv in (1, 2, 3):
        turns = [(role or "", text or "") for c, _, role, text in rows if c == conv]
        assert [tuple(t) for t in back[conv].turns] == turns
        assert back[conv].loss_text == "".join(t for role, t in turns if role == "assistant")
    assert chat_format.conversation_digests(table.limit(0)).count() == 0
