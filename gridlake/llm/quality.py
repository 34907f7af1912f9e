"""Text quality with a linear-chain conditional random field over a document's lines.

Every line is good or bad.  Its features describe the line and its two
neighbours, and the chain makes a change of label between lines cost something.
Forward-backward gives each line's probability of being good; weighted by line
length they make the document's quality.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from gridlake.llm.common import held_out, table

TRAINING_DOCUMENTS = 2500
CHAIN = 40  # lines that training keeps in one chain; longer documents are several
ACCEPT = 0.7
LINE_FEATURES = 12


@dataclass(frozen=True)
class LineModel:
    """Standardised feature weights, label-change scores and the calibration of a document's score."""
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray       # score of good over bad, bias last
    change: np.ndarray        # 2 x 2, from label to label
    calibration: tuple[float, float]


@lru_cache(maxsize=1)
def _character_kinds() -> np.ndarray:
    """0 other symbols, 1 lower-case and uncased letters, 2 upper-case letters, 3 digits, 4 white space, 5 sentence marks."""
    kinds = np.zeros(65536, np.uint8)
    for point in range(65536):
        char = chr(point)
        kinds[point] = (2 if char.isupper() else 1 if char.isalpha() else 3 if char.isdigit()
                        else 4 if char.isspace() else 5 if char in ".,;:!?'\"-()" else 0)
    return kinds


def line_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """A row of features per line, with those of the previous and next line, and the lines' lengths.

    A null or empty text is one empty line.
    """
    text = text or ""
    lines = text.split("\n")
    points = np.frombuffer((text + "\n").encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds = _character_kinds()[np.minimum(points, 65535)]
    lengths = np.diff(np.concatenate([[-1], np.flatnonzero(points == 10)])) - 1
    starts = np.concatenate([[0], np.cumsum(lengths + 1)[:-1]]).astype(np.int64)
    own = np.zeros((len(lines), LINE_FEATURES))
    size = np.maximum(lengths, 1)
    for kind in range(6):
        own[:, kind] = np.add.reduceat(kinds == kind, starts, dtype=np.int64) / size
    own[:, 4] -= 1 / size  # the line break
    own[:, 6] = np.log1p(lengths) / 5
    before = None
    for row, line in enumerate(lines):
        words = line.split()
        if words:
            own[row, 7] = len(set(words)) / len(words)
            own[row, 8] = min(len(line) / len(words), 40) / 10
            own[row, 9] = np.log1p(len(words)) / 5
            own[row, 10] = words[-1][-1] in ".!?"
        own[row, 11] = bool(words) and line == before
        before = line
    blank = np.zeros((1, LINE_FEATURES))
    around = np.hstack([own, np.vstack([blank, own[:-1]]), np.vstack([own[1:], blank])])
    return around, lengths


def _odds(emit: list, step: np.ndarray, inside: np.ndarray | None = None) -> tuple[list, list]:
    """Forward and backward odds of good over bad for each line; their product are the marginal odds.

    ``emit`` has a number per line, or for many chains at once an array per
    line; ``inside`` then says which lines each chain really has.
    """
    (bad_bad, bad_good), (good_bad, good_good) = step.tolist()
    forward, backward = [emit[0]], [1.0] * len(emit)
    for odds in emit[1:]:
        before = forward[-1]
        forward.append(odds * (bad_good + before * good_good) / (bad_bad + before * good_bad))
    for t in range(len(emit) - 2, -1, -1):
        ahead = emit[t + 1] * backward[t + 1]
        odds = (good_bad + good_good * ahead) / (bad_bad + bad_good * ahead)
        backward[t] = odds if inside is None else np.where(inside[t + 1], odds, 1.0)
    return forward, backward


def _expected(scores: np.ndarray, change: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """P(good) of every line of every chain, and the expected number of each change of label; lines come first."""
    step = np.exp(change)
    emit = list(np.exp(np.clip(scores, -30, 30)))
    forward, backward = _odds(emit, step, inside)
    good = np.stack([f * b for f, b in zip(forward, backward)])
    changes = np.zeros((2, 2))
    for t in range(len(emit) - 1):
        ahead = emit[t + 1] * backward[t + 1]
        both = np.stack([np.full_like(ahead, step[0, 0]), step[0, 1] * ahead,
                         step[1, 0] * forward[t], step[1, 1] * forward[t] * ahead])
        changes += (both / both.sum(axis=0) @ inside[t + 1]).reshape(2, 2)
    return good / (1 + good), changes


def document_score(text: str | None, model: LineModel) -> float:
    """Probability that a text is good, 0 to 1; empty and null texts are scored as one empty line."""
    features, lengths = line_features(text)
    return _calibrated(_weighted(features, lengths, model), model.calibration)


def _weighted(features: np.ndarray, lengths: np.ndarray, model: LineModel) -> float:
    scores = (features - model.mean) / model.scale @ model.weights[:-1] + model.weights[-1]
    forward, backward = _odds(np.exp(np.clip(scores, -30, 30)).tolist(), np.exp(model.change))
    good = [f * b / (1 + f * b) for f, b in zip(forward, backward)]
    return float(np.average(good, weights=lengths + 1))


def _logit(share: np.ndarray | float) -> np.ndarray | float:
    share = np.clip(share, 1e-6, 1 - 1e-6)
    return np.log(share / (1 - share))


def _calibrated(share: float, calibration: tuple[float, float]) -> float:
    return float(1 / (1 + np.exp(-np.clip(calibration[0] * _logit(share) + calibration[1], -500, 500))))


def _adam(value: np.ndarray, state: list, gradient: np.ndarray, step: int, rate: float) -> np.ndarray:
    state[0] = 0.9 * state[0] + 0.1 * gradient
    state[1] = 0.999 * state[1] + 0.001 * gradient ** 2
    return value - rate * state[0] / (1 - 0.9 ** step) / (np.sqrt(state[1] / (1 - 0.999 ** step)) + 1e-8)


def fit_lines(examples: list[tuple[np.ndarray, np.ndarray, int]], steps: int = 200) -> LineModel:
    """Fit on ``(features, line lengths, quality)`` per document; each line starts from its document's label."""
    width = 3 * LINE_FEATURES
    if len({quality for _, _, quality in examples}) < 2:
        known = examples[0][2] if examples else 1  # one label, or none: nothing to tell apart
        return LineModel(np.zeros(width), np.ones(width), np.append(np.zeros(width), 4.0 if known else -4.0),
                         np.zeros((2, 2)), (1.0, 0.0))
    lines = np.vstack([f for f, _, _ in examples])
    mean, scale = lines.mean(axis=0), lines.std(axis=0) + 1e-3
    chains = [(f[start:start + CHAIN], q) for f, _, q in examples for start in range(0, len(f), CHAIN)]
    count, labels = np.array([len(f) for f, _ in chains]), np.array([q for _, q in chains])
    padded = np.zeros((count.max(), len(chains), width + 1))
    for row, (features, _) in enumerate(chains):
        padded[:len(features), row, :-1] = (features - mean) / scale
        padded[:len(features), row, -1] = 1
    inside = np.arange(count.max())[:, None] < count[None, :]
    seen = np.diag([float((count - 1)[labels == 0].sum()), float((count - 1)[labels == 1].sum())])
    weights, change = np.zeros(width + 1), np.zeros((2, 2))
    states = [[0.0, 0.0], [0.0, 0.0]]
    for step in range(1, steps + 1):
        good, pairs = _expected(padded @ weights, change, inside)
        error = (good - labels[None, :]) * inside
        total = inside.sum()
        weights = _adam(weights, states[0], error.reshape(-1) @ padded.reshape(-1, width + 1) / total + 1e-3 * weights, step, 0.05)
        change = _adam(change, states[1], (pairs - seen) / total + 1e-2 * change, step, 0.05)
    model = LineModel(mean, scale, weights, change, (1.0, 0.0))
    shares = _logit(np.array([_weighted(f, n, model) for f, n, _ in examples]))
    labels = np.array([q for _, _, q in examples])
    slope, shift, states = np.array(1.0), np.array(0.0), [[0.0, 0.0], [0.0, 0.0]]
    for step in range(1, 1001):
        error = 1 / (1 + np.exp(-np.clip(slope * shares + shift, -500, 500))) - labels
        slope = _adam(slope, states[0], (error * shares).mean() + 1e-3 * slope, step, 0.02)
        shift = _adam(shift, states[1], error.mean(), step, 0.02)
    return LineModel(mean, scale, weights, change, (float(slope), float(shift)))


def learn_quality(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS) -> LineModel:
    """Fit the model on at most ``documents`` labelled documents, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); ids with
    contradicting labels are left out.  Features of all their lines are computed on
    the executors, and the driver fits the weights.
    """
    chosen = (labels.dropna(subset=["doc_id", "quality"]).groupBy("doc_id")
              .agg(F.min("quality").alias("quality"), F.max("quality").alias("_other"))
              .where("quality = _other").orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents).drop("_other"))

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, quality in zip(batch["text"], batch["quality"]):
                found, lengths = line_features(text)
                rows.append((quality, found.astype("<f4").tobytes(), lengths.astype("<i8").tobytes()))
            yield pd.DataFrame(rows, columns=["quality", "features", "lengths"])

    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"])
    rows = texts.orderBy("doc_id").mapInPandas(features, "quality int, features binary, lengths binary").collect()
    return fit_lines([(np.frombuffer(f, "<f4").reshape(-1, 3 * LINE_FEATURES).astype(float),
                       np.frombuffer(n, "<i8"), q) for q, f, n in rows])


def score_quality(docs: DataFrame, model: LineModel, accept: float = ACCEPT) -> DataFrame:
    """Add ``score`` and ``predicted`` (1 from ``accept`` on) to ``docs``; whole texts are scored, all rows stay."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([document_score(t, model) for t in texts], dtype=float)

    scored = docs.withColumn("score", score("text"))
    return scored.withColumn("predicted", F.when(F.col("score") >= accept, 1).otherwise(0))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Score every document; a quarter of them is held out from learning."""
    docs = table(spark, root, "documents")
    model = learn_quality(docs, table(spark, root, "labels").where(~held_out(F.col("doc_id"))))
    marked = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text")
    return score_quality(marked, model).drop("text")
