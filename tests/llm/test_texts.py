"""Language, quality, secrets and packing on small built texts."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from gridlake.llm import language, packing, quality, secrets
from gridlake.llm.common import table
from tests.conftest import data

ODD_TEXTS = [(1, None, "x"), (2, "", "x"), (3, " \n\n ", "x"), (4, "1234 !!", "x"), (4, "1234 !!", "x"), (None, "ein Wort", None)]
SCHEMA = "doc_id long, text string, score string"


def test_language_of_held_out_documents(spark):
    found = language.document_languages(spark, data("sf0.01")).where("held_out")
    truth = table(spark, data("sf0.01"), "documents").where("lang is not null").select("doc_id", "lang")
    right = found.join(truth, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_language_of_odd_texts(spark):
    learnt = language.learn_languages(spark.createDataFrame([("de", "der Hund und die Katze"), (None, "x"), ("en", None)],
                                                            "lang string, text string"))
    rows = language.identify_language(spark.createDataFrame(ODD_TEXTS, SCHEMA), learnt).collect()
    assert [r.lang_pred for r in rows] == ["und"] * 5 + ["de"]
    assert all(0 <= r.score <= 1 for r in rows)
    assert language.identify_language(spark.createDataFrame([], SCHEMA), {}).count() == 0


def test_quality_of_held_out_documents(spark):
    found = quality.document_quality(spark, data("sf0.01"))
    truth = table(spark, data("sf0.01"), "labels").select("doc_id", "quality")
    rows = found.where("held_out").join(truth, "doc_id").collect()
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.95
    assert found.count() == table(spark, data("sf0.01"), "documents").count()


def test_line_probabilities_match_enumeration():
    scores, change = np.array([0.5, -1.0, 2.0]), np.array([[0.3, -0.2], [-0.4, 0.6]])
    total, good = 0.0, np.zeros(3)
    for labels in np.ndindex(2, 2, 2):
        weight = np.exp(sum(scores[i] * l for i, l in enumerate(labels)) + change[labels[0], labels[1]]
                        + change[labels[1], labels[2]])
        total += weight
        good += weight * np.array(labels)
    forward, backward = quality._odds(np.exp(scores).tolist(), np.exp(change))
    assert np.allclose([f * b / (1 + f * b) for f, b in zip(forward, backward)], good / total)


def test_quality_without_labels_or_text(spark):
    docs = spark.createDataFrame(ODD_TEXTS, SCHEMA).drop("score")
    model = quality.learn_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert all(0 <= r.score <= 1 for r in quality.score_quality(docs, model).collect())


def test_secrets_in_made_up_credentials():
    # All keys here are made up for the test.
    folder = os.environ["TOKENIZER_DIR"]
    random = "q7Zp4xK9vB2mW8sD5tR1"
    text = f'é PassWord: "hunter22" token=ab AKIA{"A1" * 8} {"0af1" * 6} {random} 123e4567-e89b-12d3-a456-426614174000'
    found = [(text[s:e], kind) for s, e, kind in secrets.find_secrets(text, folder)]
    assert found == [('PassWord: "hunter22', "assign"), ("AKIA" + "A1" * 8, "access"), ("0af1" * 6, "hex"), (random, "random")]
    assert secrets.find_secrets(None, folder) == secrets.find_secrets("", folder) == []
    # A match that is too short still takes up its characters.
    assert secrets.find_secrets("password=token:abcdefgh", folder) == []


def test_random_strings_joined_to_readable_words():
    # All keys here are made up for the test.
    folder = os.environ["TOKENIZER_DIR"]
    keys = ["q7Zp4xK9vB2mW8sD5tR1", "qZpxKvBmWsDtRgHjLcNf", "q7Zp4xK9vB/2mW8sD5tR1"]
    for key in keys:
        for before, after in [("", ""), ("/account/settings/reset/", ""), ("authorization=", "/continue/reading/page"),
                              ("0af1" * 6 + "/", "")]:
            text = f"see {before}{key}{after} now"
            found = [text[s:e] for s, e, kind in secrets.find_secrets(text, folder) if kind == "random"]
            assert len(found) == 1 and key in found[0]
    for text in ("/account/settings/reset/continue/reading/page", "=" * 40 + "title" + "=" * 40, "12345678901234567890123",
                 "/account/settings/password/reset/users/profile/123E4567-E89B-12D3-A456-426614174000/continue/reading/page"):
        assert secrets.find_secrets(text, folder) == []


def test_redaction_keeps_all_rows(spark):
    docs = spark.createDataFrame([(1, "my secret=abcdefgh1 end", 23), (2, "clean", 5), (3, None, None)],
                                 "doc_id long, text string, n_chars long")  # made up for the test
    assert [tuple(r) for r in secrets.redact(docs).collect()] == [(1, "my [secret] end", 15), (2, "clean", 5), (3, None, None)]


@pytest.mark.parametrize("lengths", [[], [1], [1024, 1000, 24, 24, 512, 512, 1], [700] * 5 + [300] * 7])
def test_first_fit_matches_a_plain_search(lengths):
    bins, offsets = packing.first_fit_decreasing(np.array(lengths, int), 1024)
    used: list[int] = []
    for item in np.argsort(-np.array(lengths, int), kind="stable"):
        place = next((b for b, full in enumerate(used) if full + lengths[item] <= 1024), len(used))
        used += [0] * (place == len(used))
        assert (bins[item], offsets[item]) == (place, used[place])
        used[place] += lengths[item]


def test_packed_pieces_hold_every_token_once(spark):
    texts = [None, "", "one <|endoftext|> two", "Wörter\n\n  und 123 " * 900, "a" * 5000, "x", "x"]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(None, "x")], "doc_id long, text string")
    rows = packing.pack(packing.token_pieces(docs)).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for doc_id, text in enumerate(texts):
        pieces = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.start)
        ids = np.frombuffer(b"".join(r.token_ids for r in pieces), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert all(r.doc_tokens == len(ids) for r in pieces)
    for sequence in {r.sequence_id for r in rows}:
        end = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 1024
    assert packing.pack(packing.token_pieces(docs.limit(0))).count() == 0


def test_sequences_follow_the_stored_order(spark, tmp_dir):
    docs = spark.range(600).selectExpr("id as doc_id", "repeat('word ', cast(600 - id as int)) as text")
    # Later files are larger, and Spark reads large files first.
    files = [docs.where(f"doc_id >= {a} and doc_id < {b}").coalesce(1) for a, b in ((0, 20), (20, 150), (150, 600))]
    files[0].union(files[1]).union(files[2]).write.parquet(f"{tmp_dir}/docs")
    pieces = packing.token_pieces(spark.read.parquet(f"{tmp_dir}/docs"), ordered=True)
    rows = packing.pack(pieces, group=50, ordered=True).orderBy("sequence_id").collect()
    assert sorted(r.doc_id for r in rows) == list(range(600)) and "file" not in rows[0]
    stretches = [[r.doc_id for r in rows if r.sequence_id >> 32 == n] for n in range(13)]
    assert [sorted(s) for s in stretches] == [[i for i in range(600) if i * 13 // 600 == n] for n in range(13)]


def test_pipeline_packs_in_the_mixed_order(spark, tmp_dir):
    docs = spark.range(12000).selectExpr("id as doc_id", "'one word' as text")
    docs.repartitionByRange(3, "doc_id").sortWithinPartitions("doc_id").write.parquet(f"{tmp_dir}/docs")
    rows = corpus_pipeline.pack_sequences(spark, spark.read.parquet(f"{tmp_dir}/docs"), tmp_dir).collect()
    assert len(rows) == 12000 and all(r.sequence_id >> 32 == r.doc_id // 4000 for r in rows)
