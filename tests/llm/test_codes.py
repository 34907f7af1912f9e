"""Piece encoding, periodic runs and vector codes against plain versions and a public library."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridlake.llm import periodic_runs, pieces, vector_codes

ODD_ROWS = [(1, None, "x"), (2, "", "x"), (3, " \t\n ", None), (4, "one two", "x"), (4, "one two", "x"), (None, "Wörter 𐌰 ▁", "y")]
SCHEMA = "doc_id long, text string, ids string"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def odd_texts() -> list[str]:
    """Texts made up for the test: vocabulary pieces, spaces, rare characters and long words at random."""
    rng = random.Random(7)
    model = pieces.load_encoder(pieces.default_model()).model
    vocabulary = [model.id_to_piece(i).replace("▁", " ") for i in range(259, model.get_piece_size())]
    texts = ["", " ", "\0", "</s> <0x0A>", "a" * 5000, " " * 300, "é ｆｕｌｌ ²."]
    for _ in range(1500):
        texts += ["".join(rng.choices(vocabulary, k=8)), "".join(rng.choices(" \n\tab▁.", k=40)),
                  "".join(rng.choices("etaoin shr", k=60)),
                  "".join(chr(rng.choice([32, rng.randint(1, 0xD7FF), rng.randint(0xE000, 0x10FFFF)])) for _ in range(12))]
    return texts


def test_pieces_equal_those_of_the_public_library():
    encoder = pieces.load_encoder(pieces.default_model())
    for text in odd_texts():
        assert encoder.encode(text).tolist() == encoder.model.encode(text, add_eos=True), text


def test_pieces_without_cuts_between_words():
    encoder = pieces.PieceEncoder(pieces.default_model())
    encoder._words = pieces.re.compile(pieces.WORDS[-1])
    for text in ("Wo  es\n\nregnet, (dort) ist's 12.5 nass.   ", "  a" * 50):
        assert encoder.encode(text).tolist() == encoder.model.encode(text, add_eos=True)


def test_encoded_rows_decode_to_the_text(spark):
    docs = spark.createDataFrame(ODD_ROWS, SCHEMA)
    rows = pieces.encode_pieces(docs).withColumn("back", pieces.decode_pieces(F.col("ids"))).collect()
    assert [r.doc_id for r in rows] == [1, 2, 3, 4, 4, None] and [r.ids for r in rows[:2]] == [[2], [2]]
    # A written mark for a space becomes a space.
    assert [r.back for r in rows] == [r.decoded for r in rows] == [r[1] or "" for r in ODD_ROWS[:5]] + ["Wörter 𐌰  "]
    assert pieces.encode_pieces(docs.limit(0)).count() == 0


def test_encoded_documents_have_the_library_digests(spark, tmp_dir):
    texts = [None, *odd_texts()[:60]]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_dir}/documents.parquet")
    model = pieces.load_encoder(pieces.default_model()).model
    for row in pieces.encoded_documents(spark, tmp_dir).collect():
        ids = model.encode(texts[row.doc_id] or "", add_eos=True)
        assert tuple(row)[1:] == (len(ids), digest(" ".join(map(str, ids))), digest(model.decode(ids)))


def plain_runs(words: list[str], shortest: int) -> list[tuple[int, int, int]]:
    """Try every period at every word."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for at in range(len(words) - period + 1):
            if at + period == len(words) or words[at] != words[at + period]:
                if at - start + period >= max(shortest, 2 * period):
                    found.setdefault((start, at - start + period), period)
                start = at + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_match_a_plain_search():
    rng = random.Random(3)
    for _ in range(3000):
        words = rng.choices("abc"[:rng.randint(1, 3)], k=rng.randint(0, 40))
        if rng.random() < 0.5:
            words = words[:15] + words[15:20] * rng.randint(1, 6) + words[20:]
        shortest = rng.choice([2, 3, 5, 12])
        assert periodic_runs.find_runs(words, shortest) == plain_runs(words, shortest), words


@pytest.mark.parametrize("period", [1, 7, 5000])
def test_very_long_runs(period):
    words = [str(i % period) for i in range(40_000)]
    assert periodic_runs.find_runs(words) == [(0, 40_000, period)]
    assert len(periodic_runs.collapse(words, [(0, 40_000, period)])) == period


def test_run_report(spark):
    repeated = "x " + "a b c " * 5 + "a y " + "z " * 12
    rows = periodic_runs.run_report(spark.createDataFrame([*ODD_ROWS, (9, repeated, "x")], SCHEMA)).collect()
    assert [r.n_runs for r in rows] == [0] * 6 + [2]
    assert {r.runs_sha256 for r in rows[:6]} == {digest("")} and rows[0].start is None
    assert [r.collapsed_sha256 for r in rows[:4]] == [digest("")] * 3 + [digest("one two")]
    assert tuple(rows[6])[1:] == (2, 1, 16, 3, 5333, digest("1,16,3\n18,12,1\n"), digest("x a b c y z"))
    assert periodic_runs.run_report(spark.createDataFrame([], SCHEMA)).count() == 0


def test_nearest_entries_match_all_distances():
    rng = np.random.default_rng(0)
    for trial in range(300):
        points = rng.integers(-(size := int(rng.choice([3, 50, 10 ** 8]))), size, (rng.integers(1, 900), 3))
        entries = points[rng.integers(0, len(points), 40)] if trial % 3 else rng.integers(-size, size, (rng.integers(1, 60), 3))
        points = points[vector_codes.tree_order(points)]
        nearest, sums, counts = vector_codes.nearest_entries(points, entries)
        plain = ((points[:, None] - entries) ** 2).sum(axis=2).argmin(axis=1)
        assert (nearest == plain).all() and (counts == np.bincount(plain, minlength=len(entries))).all()
        assert all((sums[e] == points[plain == e].sum(axis=0)).all() for e in range(len(entries)))


def test_embedding_codes_match_plain_rounds(spark, tmp_dir):
    rng = np.random.default_rng(1)
    vectors = np.round(rng.normal(size=(700, 8)), 1)
    vectors[300:400] = vectors[0]
    rows = [(i, v.tolist(), int(i % 3) or None, "x") for i, v in enumerate(vectors)]
    rows += [(1000, None, 1, "x"), (1001, [float("nan")] * 8, 1, "x"), (1002, [None] * 8, 1, "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, error string")
    table.write.parquet(f"{tmp_dir}/embeddings.parquet")
    whole = np.floor(vectors.astype(np.float32).astype(float) * 1024).astype(int)
    code, errors, last = np.empty((700, 4), int), np.zeros(700, int), []
    for part in range(4):
        own = whole[:, 2 * part:2 * part + 2]
        entries = own[:256].copy()
        for final in [False] * 4 + [True]:
            distances = ((own[:, None] - entries) ** 2).sum(axis=2)
            nearest = distances.argmin(axis=1)
            if not final:
                entries = np.array([own[nearest == e].sum(axis=0) // max((nearest == e).sum(), 1) if (nearest == e).any()
                                    else entry for e, entry in enumerate(entries)])
        code[:, part], errors = nearest, errors + distances.min(axis=1)
        last += entries.ravel().tolist()
    books = digest(",".join(map(str, last)))
    found = {r.vec_id: tuple(r)[1:] for r in vector_codes.embedding_codes(spark, tmp_dir).collect()}
    assert found == {i: (bytes(code[i].tolist()).hex(), errors[i], errors[i % 3::3].sum(), books) for i in range(700)}


def test_codes_of_an_empty_table(spark, tmp_dir):
    spark.createDataFrame([], "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_dir}/embeddings.parquet")
    assert vector_codes.embedding_codes(spark, tmp_dir).count() == 0
