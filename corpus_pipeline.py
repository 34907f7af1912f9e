"""Turn raw documents into a training corpus: filter, deduplicate, redact, mix and pack.

Each stage takes (spark, docs, folder of input tables) and returns a DataFrame,
which is stored as Parquet before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlake.llm import jaccard_join, mixing, packing, quality, secrets
from gridlake.llm.common import stored, table


def drop_low_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents that the line model accepts, learnt from the labelled ones."""
    model = quality.learn_quality(docs, table(spark, root, "labels"))
    return quality.score_quality(docs, model).where("predicted = 1").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group whose 5-word n-grams are at least 80 % alike."""
    return jaccard_join.keep_one(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace keys, tokens and other random strings; every document stays."""
    return secrets.redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Order the documents so that sources alternate by their target weights."""
    return mixing.mix_sources(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenize and pack into sequences of 1024 tokens, in the mixed order: one row per piece, with its token ids."""
    return packing.pack(packing.token_pieces(docs, ordered=True), ordered=True)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("secret scans", redact_secrets),
    ("mixing sources to target weights", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table in ``root``."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
