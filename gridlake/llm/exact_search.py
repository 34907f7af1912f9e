"""Exact top-k search by inner product with distributed histogram selection.

Every query is scored against every vector, cell by cell.  Histograms of the
scores, summed over all cells, narrow down each query's k-th best score until it
is known exactly; only scores that reach it are then written out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from gridlake.llm.common import stored, table

SCALE = 1024
BINS = 1024
ROWS_PER_CELL = 4096
QUERIES_PER_CELL = 1024
CELL = "cell long, ids binary, vectors binary"


def usable(vector: Column) -> Column:
    """False for null vectors and vectors with null or non-finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(vector.isNotNull() & finite, F.lit(False))


def _cells(vectors: DataFrame, rows: int, name: str) -> DataFrame:
    """Store ``id, vector`` (whole numbers) in cells of about ``rows`` rows, numbered from 0 without gaps."""
    numbered = stored(vectors.withColumn("_row", F.monotonically_increasing_id()), f"{name}-rows")
    count = numbered.count() // rows + 1

    def gather(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("_row")
        return pd.DataFrame({"cell": group["cell"].iloc[:1], "ids": [group["id"].to_numpy("<i8").tobytes()],
                             "vectors": [np.stack(group["vector"]).astype("<i8").tobytes()]})

    return stored(numbered.withColumn("cell", F.pmod(F.xxhash64("_row"), F.lit(count)))
                  .groupBy("cell").applyInPandas(gather, CELL), name)


def _scores(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, candidate ids and their score table; a query's own id scores lowest and is masked by callers."""
    queries, ids = np.frombuffer(row["query_ids"], "<i8"), np.frombuffer(row["ids"], "<i8")
    left = np.frombuffer(row["query_vectors"], "<i8").reshape(len(queries), -1)
    right = np.frombuffer(row["vectors"], "<i8").reshape(len(ids), -1)
    largest = float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * max(left.shape[1], 1)
    if largest < 2 ** 53:  # exact in double precision, which is far faster
        return queries, ids, (left.astype(float) @ right.T.astype(float)).astype(np.int64)
    return queries, ids, left @ right.T


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best candidates of each query: ``query_id, rank, vec_id, score``.

    Both tables have ``id`` (long) and ``vector`` (array of whole numbers whose
    inner products fit a long), all of one length.  Rows with a query's own id are no candidates for it.
    Ties go to the smaller id.  With fewer than ``k`` candidates all are returned; of
    repeated query ids one row is used, the one with the smallest vector.  Null ids take no part.

    Vectors and queries are stored in cells of bounded size, and each pairing of
    a query cell with a vector cell is one row of work.  A cell sends at most
    ``k`` histogram bins and ``2 k`` results per query: bins below its own ``k``
    best cannot hold the k-th best of all.  Cells are joined by shuffles, since packed
    vectors are far larger in memory than in files and would fill Spark's driver as broadcasts.
    """
    asked = queries.where("id is not null").groupBy("id").agg(F.min("vector").alias("vector"))
    right = _cells(vectors.where("id is not null").select("id", "vector"), ROWS_PER_CELL, "vector-cells")
    left = _cells(asked, QUERIES_PER_CELL, "query-cells").select(
        F.col("cell").alias("query_cell"), F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors"))
    last = right.agg(F.max("cell")).first()[0]
    if last is None:
        return _empty(vectors.sparkSession)

    def pairings(asked: DataFrame) -> DataFrame:
        paired = asked.withColumn("cell", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(last))))
        return right.hint("merge").join(paired.repartition("cell"), "cell")

    def bounds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.to_dict("records"):
                _, _, scores = _scores(row)
                yield pd.DataFrame({"low": [scores.min()], "high": [scores.max()]})

    low, high = pairings(left).mapInPandas(bounds, "low long, high long").agg(F.min("low"), F.max("high")).first()
    if low is None:
        return _empty(vectors.sparkSession)
    # Where the k-th best score of each query lies: from ``low`` on, over ``width`` scores, with ``above`` better ones.
    width = 1
    while low + width * BINS <= high:
        width *= BINS
    place = left.select("query_cell", F.lit(None).cast("binary").alias("lows"), F.lit(None).cast("binary").alias("aboves"))
    while True:
        place = _narrow(pairings(left.join(place.hint("merge"), "query_cell")), int(low), width, k)
        if width == 1:
            break
        width //= BINS
    return _select(pairings(left.join(place.hint("merge"), "query_cell")), k)


def _empty(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")


def _narrow(work: DataFrame, low: int, width: int, k: int) -> DataFrame:
    """Count scores in bins of ``width`` within each query's current range and keep the bin of the k-th best."""
    def histogram(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.to_dict("records"):
                queries, ids, scores = _scores(row)
                first = row["lows"] is None
                lows = np.full(len(queries), low) if first else np.frombuffer(row["lows"], "<i8")
                aboves = np.zeros(len(queries), int) if first else np.frombuffer(row["aboves"], "<i8")
                found = []
                for at, query in enumerate(queries):
                    bins = (scores[at][ids != query] - lows[at]) // width
                    bins = bins[(bins >= 0) & (bins < BINS)]
                    counts = np.bincount(bins, minlength=BINS)
                    filled = np.flatnonzero(counts)[::-1]
                    filled = filled[:np.searchsorted(np.cumsum(counts[filled]), k - aboves[at]) + 1]
                    # Lowest bin for a query with too few candidates, so that it keeps them all.
                    filled = filled if len(filled) else np.array([0])
                    found.append(pd.DataFrame({"query_cell": row["query_cell"], "at": at, "bin": filled,
                                               "n": counts[filled], "low": lows[at], "above": aboves[at]}))
                yield pd.concat(found)

    counted = (work.mapInPandas(
        histogram, "query_cell long, at int, bin int, n long, low long, above long")
        .groupBy("query_cell", "at", "bin", "low", "above").agg(F.sum("n").alias("n")))
    better = F.coalesce(F.sum("n").over(Window.partitionBy("query_cell", "at").orderBy(F.desc("bin"))
                                        .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) + F.col("above")
    # The k-th best is in the last bin with fewer than k better scores.
    chosen = (counted.withColumn("better", better).where(F.col("better") < k).groupBy("query_cell", "at")
              .agg(F.min(F.struct("bin", (F.col("low") + F.col("bin") * width).alias("low"), "better")).alias("best")))

    def gather(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("at")
        return pd.DataFrame({"query_cell": group["query_cell"].iloc[:1], "lows": [group["low"].to_numpy("<i8").tobytes()],
                             "aboves": [group["better"].to_numpy("<i8").tobytes()]})

    return stored(chosen.select("query_cell", "at", "best.low", "best.better").groupBy("query_cell")
                  .applyInPandas(gather, "query_cell long, lows binary, aboves binary"), "kth-scores")


def _select(work: DataFrame, k: int) -> DataFrame:
    """Write scores above the k-th best, and of those equal to it the smallest ids, then rank them."""
    def reach(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.to_dict("records"):
                queries, ids, scores = _scores(row)
                found = []
                for at, (query, least) in enumerate(zip(queries, np.frombuffer(row["lows"], "<i8"))):
                    own = ids != query
                    better = np.flatnonzero(own & (scores[at] > least))
                    equal = np.flatnonzero(own & (scores[at] == least))
                    chosen = np.concatenate([better, equal[np.argsort(ids[equal], kind="stable")[:k]]])
                    found.append(pd.DataFrame({"query_id": query, "vec_id": ids[chosen], "score": scores[at][chosen]}))
                yield pd.concat(found)

    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (work.mapInPandas(reach, "query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth embedding, by inner product of components scaled to whole numbers."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    vectors = (table(spark, root, "embeddings").where(usable(F.col("embedding")))
               .select(F.col("vec_id").alias("id"), whole.alias("vector")))
    return exact_top_k(vectors, vectors.where("id % 100 = 0"))
