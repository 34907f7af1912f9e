"""Url verdicts, archives, mixing, near duplicates and search against plain versions on small inputs."""

from __future__ import annotations

import random
import tracemalloc
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridlake.llm import archives, exact_search, jaccard_join, mixing, url_filter
from gridlake.llm.components import connected_components


def test_components(spark):
    edges = [(1, 2), (3, 2), (3, 4), (9, 8), (7, 7), (None, 1), (8, 9)] + [(100, n) for n in range(101, 150)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"))
    want = {1: 1, 2: 1, 3: 1, 4: 1, 8: 8, 9: 8} | {n: 100 for n in range(100, 150)}
    assert {r.node: r.component for r in found.collect()} == want


def test_blocks_follow_links_and_allow_comes_first(spark):
    pages = spark.createDataFrame([
        (1, "http://bad.test/x", None), (2, "https://www.copy.test/a/?utm_source=f", '<link rel="canonical" href="http://bad.test/x">'),
        (3, "http://fine.test/", "<meta http-equiv=refresh content='0; url=http://good.test/'>"),
        (4, "http://good.test/", '<link href="http://bad.test/x" rel=canonical>'), (5, None, None), (6, "no address", ""),
        (7, "http://Other.TEST?q#f", "x")], "page_id long, url string, html string")
    rules = spark.createDataFrame([("bad.test/", "block"), ("bad.test/x/deep", "allow")], "rule string, action string")
    found = {r.page_id: r.verdict for r in url_filter.judge_urls(pages, rules).collect()}
    assert found == {1: "block", 2: "block", 3: "block", 4: "block", 5: "allow", 6: "allow", 7: "allow"}
    allowed = rules.union(spark.createDataFrame([("good.test/", "allow")], rules.schema))
    rows = {r.page_id: r for r in url_filter.judge_urls(pages, allowed).collect()}
    assert [rows[i].verdict for i in range(1, 8)] == ["block"] + ["allow"] * 6
    assert (rows[7].host, rows[7].path, rows[5].host, rows[5].path) == ("other.test", "", "", "")


def test_archive_conversion(spark):
    def archive(version: int, records: list[tuple[str, bytes]]) -> bytes:
        extra = b" 200 - - 0 a.arc" if version == 2 else b""
        about = b"%d 0 test\nfields\n" % version
        parts = [b"filedesc://a.arc 0.0.0.0 20010203 text/plain%s %d\n%s" % (extra, len(about), about)]
        parts += [b"%s 192.0.2.1 20010203040506 text/html%s %d\n%s" % (url.encode(), extra, len(block), block)
                  for url, block in records]
        return b"\n".join(parts) + b"\n"

    body = b"same\r\n\r\nWARC/1.0\n\xff\x00"
    head = b"HTTP/1.0 200 OK\r\nServer: x\r\n\r\n"
    one = archive(1, [("http://a.test/with space", head + body), ("dns:a.test", b"192.0.2.1")])
    two = archive(2, [("http://b.test/", head + body), ("http://c.test/", head)])
    files = spark.createDataFrame([("one.arc", bytearray(one)), ("two.arc", bytearray(two))], "path string, content binary")
    folder = archives.convert_arc(files, F.col("url"))
    rows = {r.url: r for r in archives.read_warc(
        spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder)).collect()}
    kept, copy = rows["http://b.test/"], rows["http://a.test/with space"]
    assert (kept.type, bytes(kept.payload), kept.date) == ("response", body, "2001-02-03T04:05:06Z")
    assert (copy.type, copy.refers_to, copy.payload_digest, copy.payload_bytes) == (
        "revisit", kept.record_id, archives.digest(body), len(body))
    assert rows["dns:a.test"].type == "resource" and rows["http://c.test/"].payload_bytes == 0
    with pytest.raises(ValueError):
        list(archives.arc_records(one[:-20]))


@pytest.mark.parametrize("weights", [
    {"a": 5, "b": 3, "c": 1.5, "d": 0.01}, {"a": 10} | {f"s{i}": 1 + i / 97 for i in range(19)},
    {f"s{i}": 1 / (i + 1) for i in range(150)}])
def test_every_source_stays_within_a_block_of_its_share(weights):
    weights = {s: Fraction(w) for s, w in weights.items()}
    total, placed = sum(weights.values()), Counter()
    rows = mixing.schedule(weights, {s: int(5000 * w / total) + 2 for s, w in weights.items()})
    for place, (mix, block, slot, release, deadline) in enumerate(rows):
        assert block == placed[mix] and release <= slot < deadline
        placed[mix] += 1
        if place < 5000:
            assert slot == place and all(abs(placed[s] * total - (slot + 1) * w) < total for s, w in weights.items())
    assert placed == {s: int(5000 * w / total) + 2 for s, w in weights.items()}


def test_every_source_has_a_weight_of_its_own(spark):
    docs = spark.range(300).selectExpr("id as doc_id", "'text' as text", "concat('s', id % 150) as source")
    placed = mixing.place_documents(docs, mixing.volume_weights(docs), block_chars=5).collect()
    assert len(placed) == 300 == len({r.slot for r in placed}) and all(r.mix == r.source for r in placed)


def test_mixing_keeps_every_row(spark):
    rows = [(i % 50, f"text {i % 50}", ["a", "b", None][i % 3]) for i in range(300)] + [(None, None, None), (1, "", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for block in (1, 1000):
        mixed = mixing.mix_sources(docs, block_chars=block)
        assert Counter(map(tuple, mixed.collect())) == Counter(rows)
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def _components(ids: list[int], linked) -> dict[int, int]:
    low = {i: i for i in ids}
    for _ in ids:
        for a in ids:
            for b in ids:
                if linked(a, b):
                    low[a] = low[b] = min(low[a], low[b])
    return low


@pytest.mark.parametrize("words, percent", [(4, 85), (2, 60), (1, 80)])
def test_jaccard_components_match_all_pairs(spark, words, percent):
    draw = random.Random(words)
    texts = {0: None, 1: "", 2: " \t\n", 3: "one", 4: "ONE ", 5: "one two", 6: "É a b c d", 7: "é a b c d"}
    for start in (10, 30, 50):
        base = [f"w{draw.randrange(400)}" for _ in range(start * 3 - 20)]
        for i in range(start, start + 14):
            changed = list(base)
            for _ in range(draw.randrange(6)):
                changed[draw.randrange(len(changed))] = f"n{draw.randrange(900)}"
            texts[i] = " ".join(changed)
    sets = {}
    for i, text in texts.items():
        tokens = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        size = min(words, len(tokens))
        sets[i] = {tuple(tokens[j:j + size]) for j in range(len(tokens) - size + 1)} if size else set()
    want = _components(list(texts), lambda a, b: 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) > 0)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = jaccard_join.jaccard_components(docs, words, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(sets[i]), want[i]) for i in texts}


def test_sketches_never_hide_a_link():
    draw = np.random.default_rng(4)
    for size in (1, 40, 3000):
        one = np.unique(draw.integers(0, 2 ** 63, size, dtype=np.uint64))
        other = np.unique(np.concatenate([one[size // 9:], draw.integers(0, 2 ** 63, size // 5, dtype=np.uint64)]))
        drawn = [jaccard_join.sketch(grams) for grams in (one, other)]
        for length in {jaccard_join.SKETCH // 64, min(map(len, drawn))}:
            bits = np.bitwise_count(np.bitwise_xor(*[jaccard_join.fold(d, length) for d in drawn])).sum(dtype=int)
            assert bits <= len(np.setxor1d(one, other))


def test_texts_of_a_split_entry_are_linked_in_groups(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK", 3)
    draw = random.Random(5)
    texts = []
    for kind in range(3):  # 12 texts alike, 12 others alike, 12 that share half of their words
        base = [f"w{draw.randrange(10 ** 6)}" for _ in range(200)]
        texts += [" ".join(base[:190 if kind < 2 else 100] + [f"n{draw.randrange(10 ** 6)}" for _ in range(10 if kind < 2 else 100)])
                  for _ in range(12)]
    frame = spark.createDataFrame(list(enumerate(texts)), "node long, text string")
    entries = spark.createDataFrame([(e, n, n) for n in range(36) for e in (7, 8)], "signature long, node long, component long")
    sketches = jaccard_join._sketched(frame, 1)
    groups = jaccard_join.thin_groups(jaccard_join.near_groups(entries, sketches, 85), sketches, 85).persist()
    assert {r.node for r in groups.collect()} == set(range(24))
    def linked(groups):
        links = jaccard_join.links_in_groups(frame, groups, 1, 85)
        assert links.count() < groups.count()
        return {r.node: r.component for r in jaccard_join.connected_components(links).collect()}
    assert linked(jaccard_join.merge_groups(groups)) == linked(groups) == {n: n // 12 * 12 for n in range(24)}
    monkeypatch.setattr(jaccard_join, "BLOCK", 24)
    merged = jaccard_join.merge_groups(groups)
    assert merged.count() == 24 and linked(merged) == linked(groups)


def test_whole_sketches_tell_long_texts_apart(spark):
    draw = random.Random(6)
    base = [f"w{n}" for n in range(4000)]
    texts = [" ".join(base), " ".join(base[:3900] + ["new"]), *[" ".join(f"x{draw.randrange(10 ** 9)}" for _ in base) for _ in range(3)]]
    sketches = jaccard_join._sketched(spark.createDataFrame(list(enumerate(texts)), "node long, text string"), 1)
    entries = spark.createDataFrame([(7, n, n) for n in range(5)], "signature long, node long, component long")
    near = jaccard_join.near_groups(entries, sketches, 85)
    assert near.count() == 5
    assert {r.node for r in jaccard_join.thin_groups(near, sketches, 85).collect()} == {0, 1}


def test_keep_one_of_rows_with_repeated_ids(spark):
    text = " ".join(f"w{n}" for n in range(60))
    rows = [(1, text, "a"), (1, "quite another text", "b"), (2, text + " end", "c"), (2, "a third text", "d"),
            (3, "a third text", "e"), (4, "alone", "f"), (4, "alone", "f"), (5, None, "g"), (5, " ", "h"), (None, text, "i")]
    kept = jaccard_join.keep_one(spark.createDataFrame(rows, "doc_id long, text string, component string")).collect()
    assert sorted(r.component for r in kept) == ["a", "b", "d", "f", "g", "h", "i"]


def test_sets_crowded_into_few_segments_still_share_an_entry():
    draw = np.random.default_rng(1)
    low = np.sort(draw.integers(0, 2 ** 50, 40, dtype=np.uint64))  # all in the first segment
    for size in range(7, 40):
        one, other = low[:size], np.delete(low[:size], size // 2)
        if 100 * len(other) >= 85 * size:
            entries = [np.concatenate([s for s, _, _ in jaccard_join.segments(x, 85)]) for x in (one, other)]
            assert len(np.intersect1d(*entries))


VECTORS = [(i, [float(x) for x in np.random.default_rng(i % 37).normal(size=8)]) for i in range(120)]
BAD = [(200, None), (300, [None] * 8), (400, [float("nan")] * 8), (500, [float("inf")] * 8)]


def test_exact_top_k_with_ties(spark):
    whole = {i: np.floor(np.array(v) * 1000).astype(int) for i, v in VECTORS}
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in whole.items()], "id long, vector array<long>")
    for k in (5, 200):
        found = exact_search.exact_top_k(frame, frame.where("id % 10 = 0"), k)
        want = {(q, rank + 1, i, -score) for q in range(0, 120, 10) for rank, (score, i) in enumerate(
            sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:k])}
        assert {tuple(r) for r in found.collect()} == want
    assert exact_search.exact_top_k(frame.limit(0), frame.limit(0)).count() == 0


def test_exact_top_k_sends_no_vectors_through_the_driver(spark):
    rows = spark.createDataFrame([(i, [i, 1]) for i in range(20)], "id long, vector array<long>")
    found = exact_search.exact_top_k(rows, rows.where("id = 0"), 2)
    assert found.count() == 2
    assert "BroadcastHashJoin" not in found._jdf.queryExecution().executedPlan().toString()
