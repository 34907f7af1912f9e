"""Very long texts, rare scripts, relative links and empty tables that the text operators have to take."""

from __future__ import annotations

import os
import time

from pyspark.sql import functions as F

from gridlake.llm import language, mixing, quality, secrets, url_filter, vocabulary


def test_letters_of_rare_scripts_count(spark):
    model = language.learn_languages(spark.createDataFrame([("got", "𐌰𐌱𐌲 𐌳𐌴"), ("en", "some words")], "lang string, text string"))
    docs = spark.createDataFrame([(1, "𐌰𐌱𐌲"), (2, "😀 12")], "doc_id long, text string")
    assert [r.lang_pred for r in language.identify_language(docs, model).orderBy("doc_id").collect()] == ["got", "und"]


def test_very_long_white_space_is_tokenized():
    folder = os.environ["TOKENIZER_DIR"]
    text = "one" + " " * 300_000 + "two <|endoftext|>"
    assert len(vocabulary.token_ids(text, folder)) == 300_003
    short = "one" + " " * 12_000 + "two <|endoftext|>"
    plain = vocabulary.load_encoding(folder).encode_to_numpy(short, allowed_special={vocabulary.END_OF_TEXT})
    assert vocabulary.token_ids(short, folder).tolist() == plain.tolist()


def test_many_secrets_in_one_text():
    text = " ".join(f"{n:024x}" for n in range(40_000))  # made up for the test
    start = time.process_time()
    assert len(secrets.find_secrets(text, os.environ["TOKENIZER_DIR"])) == 40_000
    assert time.process_time() - start < 5


def test_quality_learns_from_all_lines():
    def example(lines, good):
        return *quality.line_features("\n".join(lines)), good
    prose, junk = ["A line of ordinary words, as people write them."] * 60, ["$$ 99 >> BUY %% 00 ## !!"] * 60
    # Documents with junk only after line 60 are bad, others good.
    model = quality.fit_lines([example(prose * 2, 1), example(prose + junk * 3, 0)] * 30)
    assert quality.document_score("\n".join(prose), model) > quality.document_score("\n".join(junk), model)


def test_mixing_an_empty_table_and_clashing_columns(spark, tmp_dir):
    docs = spark.createDataFrame([(1, "text", "a", 7), (2, None, None, 8)], "doc_id long, text string, source string, mix int")
    docs.limit(0).write.parquet(f"{tmp_dir}/documents.parquet")
    assert mixing.mixed_documents(spark, tmp_dir).count() == 0
    assert sorted(r.mix for r in mixing.mix_sources(docs).collect()) == [7, 8]
    assert mixing.place_documents(docs, mixing.volume_weights(docs)).count() == 2


def test_relative_link_targets(spark):
    targets = {"//b.org/x": "https://b.org/x", "http://c.net/?u=1": "http://c.net/?u=1", "/y?to=http://d.de": "https://a.com/y?to=http://d.de",
               "page.html": "https://a.com/dir/page.html", "./z": "https://a.com/dir/z", "?id=1": "https://a.com/dir/here?id=1",
               "#top": None, "mailto:me": None}
    pages = spark.createDataFrame([("https://a.com/dir/here?q=2", f'<link rel="canonical" href="{t}">') for t in targets],
                                  "url string, html string")
    found = [r.target_url for r in url_filter.page_links(pages).orderBy(F.col("target_url")).collect()]
    assert found == sorted(t for t in targets.values() if t)
