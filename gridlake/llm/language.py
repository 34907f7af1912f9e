"""Language identification with hyperdimensional letter n-gram profiles.

Every letter has a random vector of +1 and -1.  A trigram is the product of
its letters' vectors, each rotated by its place, so that ``abc`` and ``cba``
differ.  A text is the sum of its trigram vectors, a language the sum of its
texts.  Unrelated vectors are nearly orthogonal, so the cosine between a text
and a language says how alike their trigrams are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from gridlake.llm.common import held_out, table

DIMENSIONS = 1024
LETTERS = 40  # 0 is any gap between words, 1-26 are a-z, other letters share 13 codes
BATCH = 256


@lru_cache(maxsize=1)
def _letter_codes() -> np.ndarray:
    """The letter code of each code point below 65536."""
    codes = np.zeros(65536, np.uint16)
    for point in range(65536):
        letter = chr(point).lower()[:1]
        if letter.isalpha():
            codes[point] = ord(letter) - 96 if "a" <= letter <= "z" else 27 + ord(letter) % 13
    return codes


@lru_cache(maxsize=2)
def _trigram_vectors(dimensions: int) -> np.ndarray:
    letters = np.random.default_rng(7).choice(np.array([-1, 1], np.int8), (LETTERS, dimensions))
    first, second = np.roll(letters, 2, axis=1), np.roll(letters, 1, axis=1)
    pairs = first[:, None, :] * second[None, :, :]
    return (pairs[:, :, None, :] * letters).reshape(LETTERS ** 3, dimensions)


def trigrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct trigram codes of a text and their counts; empty for a text without letters."""
    points = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = _letter_codes()[np.minimum(points, 65535)]
    for place in np.flatnonzero(points > 65535):  # rare scripts: letters there count as other letters too
        codes[place] = 27 + points[place] % 13 if chr(points[place]).isalpha() else 0
    codes = np.concatenate([[0], codes, [0]]).astype(np.int32)
    codes = codes[np.concatenate([[True], (codes[1:] > 0) | (codes[:-1] > 0)])]
    if len(codes) < 3:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    grams = (codes[:-2] * LETTERS + codes[1:-1]) * LETTERS + codes[2:]
    counts = np.bincount(grams, minlength=0)
    found = np.flatnonzero(counts)
    return found, counts[found]


def _text_vectors(texts: list[str | None], dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """A vector per text, and whether it has letters; trigram counts times trigram vectors."""
    grams = [trigrams(t) for t in texts]
    used = np.unique(np.concatenate([g for g, _ in grams]))
    counts = np.zeros((len(texts), len(used)), np.float32)
    for row, (found, n) in enumerate(grams):
        counts[row, np.searchsorted(used, found)] = n
    vectors = counts @ _trigram_vectors(dimensions)[used.astype(np.int64)].astype(np.float32)
    return vectors, np.array([len(g) > 0 for g, _ in grams], bool)


def learn_languages(docs: DataFrame, dimensions: int = DIMENSIONS) -> dict[str, np.ndarray]:
    """One prototype vector per non-null ``lang``, summed over all texts of ``docs`` in that language.

    Each task counts the trigrams of a language first and sends one vector per
    language; the driver receives ``dimensions`` numbers per language.
    """
    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                found, counts = trigrams(text)
                if len(found):
                    totals.setdefault(lang, np.zeros(LETTERS ** 3))[found] += counts
        for lang, counts in totals.items():
            used = np.flatnonzero(counts)
            vector = counts[used] @ _trigram_vectors(dimensions)[used].astype(np.float64)
            yield pd.DataFrame({"lang": lang, "place": np.arange(dimensions), "total": vector.astype(np.int64)})

    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text")
    rows = (labelled.mapInPandas(partial, "lang string, place int, total long")
            .groupBy("lang", "place").agg(F.sum("total").alias("total")).collect())
    prototypes: dict[str, np.ndarray] = {}
    for lang, place, total in rows:
        prototypes.setdefault(lang, np.zeros(dimensions))[place] = total
    return dict(sorted(prototypes.items()))


def identify_language(docs: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the cosine with that language, to ``docs``.

    Whole texts are read.  A text that is null, empty or has no letters gets
    ``und`` and score 0, as does every text when no language was learnt; equal
    cosines go to the first language by name.  The input's own columns of these
    names are replaced.
    """
    names = list(prototypes)
    dimensions = len(next(iter(prototypes.values()))) if names else DIMENSIONS
    units = np.array([v / max(np.linalg.norm(v), 1e-12) for v in prototypes.values()], np.float32)

    def predict(texts: pd.Series) -> pd.DataFrame:
        langs, scores = [], []
        for start in range(0, len(texts), BATCH):
            vectors, lettered = _text_vectors(list(texts.iloc[start:start + BATCH]), dimensions)
            if not names:
                lettered[:] = False
                cosines = np.zeros((len(vectors), 1))
            else:
                cosines = (vectors @ units.T) / np.maximum(np.linalg.norm(vectors, axis=1), 1e-12)[:, None]
            best = cosines.argmax(axis=1)
            langs += [names[b] if ok else "und" for b, ok in zip(best, lettered)]
            scores += [float(np.clip(c[b], 0, 1)) if ok else 0.0 for c, b, ok in zip(cosines, best, lettered)]
        return pd.DataFrame({"lang_pred": langs, "score": scores}, columns=["lang_pred", "score"])

    udf = F.pandas_udf(predict, "lang_pred string, score double")
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    return docs.select(*kept, udf("text").alias("_language")).select(*kept, "_language.*")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict the language of every document; a quarter of them is held out from learning."""
    docs = table(spark, root, "documents")
    prototypes = learn_languages(docs.where(~held_out(F.col("doc_id"))))
    return identify_language(docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text"),
                             prototypes).drop("text")
