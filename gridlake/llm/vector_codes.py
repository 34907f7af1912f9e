"""Vector codes by product quantization, with codebooks from dual-tree Lloyd rounds in whole numbers.

Vectors are cut into parts, and each part position has a codebook of entries.
In every round a tree over stored parts meets a tree over a codebook.  Distance
bounds between their nodes rule out entries for many parts at once; where one
entry is left, the node's sum moves to it as a whole, and only the leaves
that stay uncertain compare single parts with entries.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from gridlake.llm.common import stored, table
from gridlake.llm.exact_search import usable

SCALE = 1024
LEAF = 128          # parts in a leaf of their tree, less than twice as many at most
BLOCK_ROWS = 4096   # vectors under one set of trees
SALTS = 32          # pieces of a label with very many rows


def _edges(count: int, leaf: int) -> list[np.ndarray]:
    """Per level of a balanced tree over ``count`` rows, where its nodes begin, and the end; node ``n`` has children ``2 n`` and ``2 n + 1``."""
    return [np.arange(2 ** level + 1) * count >> level for level in range(max(count // leaf, 1).bit_length())]


def tree_order(points: np.ndarray, leaf: int = LEAF) -> np.ndarray:
    """An order of the points that makes every node of the tree one stretch: halves by the node's widest component."""
    order = np.arange(len(points))
    for edges in _edges(len(points), leaf)[:-1]:
        for start, end in zip(edges, edges[1:]):
            own = points[order[start:end]]
            widest = np.argmax(own.max(axis=0) - own.min(axis=0))
            order[start:end] = order[start:end][np.argsort(own[:, widest], kind="stable")]
    return order


def _boxes(points: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.minimum.reduceat(points, starts), np.maximum.reduceat(points, starts)


def _by_node(nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the pairs of each node start in a sorted list of nodes, and how many there are."""
    starts = np.flatnonzero(np.diff(nodes, prepend=-1))
    return starts, np.diff(starts, append=len(nodes))


def compare_singly(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """The nearest entry of every point, the first of equals, by exact squared distances while these fit 64 bits."""
    largest = float(max(np.abs(points).max(initial=0), np.abs(entries).max(initial=0)))
    exact = np.float64 if 4 * points.shape[1] * largest ** 2 < 2 ** 53 else np.int64  # the first is far faster
    points, entries = points.astype(exact), entries.astype(exact)
    # A point's own square is the same for all entries.
    return np.argmin((entries ** 2).sum(axis=1) - 2 * points @ entries.T, axis=1)


def nearest_entries(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest entry of every point (the first of equals), and each entry's sum and number of points.

    ``points`` are in the order of ``tree_order``.  Both trees are walked down
    together, with the pairs of nodes that may still hold a point and its nearest entry.
    """
    nearest = np.empty(len(points), np.int64)
    sums, counts = np.zeros_like(entries), np.zeros(len(entries), np.int64)
    by_tree = tree_order(entries, 1)
    ours, theirs = _edges(len(points), LEAF), _edges(len(entries), 1)
    node, other = np.zeros(1, np.int64), np.zeros(1, np.int64)
    for level in range(max(len(ours), len(theirs))):
        edges, ends = ours[min(level, len(ours) - 1)], theirs[min(level, len(theirs) - 1)]
        low, high = _boxes(points, edges[:-1])
        least, most = _boxes(entries[by_tree], ends[:-1])
        totals = np.add.reduceat(points, edges[:-1])
        between = np.maximum(0, np.maximum(least[other] - high[node], low[node] - most[other]))
        across = np.maximum(most[other] - low[node], high[node] - least[other])
        starts, pairs = _by_node(node)
        reach = np.repeat(np.minimum.reduceat((across ** 2).sum(axis=1), starts), pairs)
        possible = (between ** 2).sum(axis=1) <= reach
        node, other = node[possible], other[possible]
        # A node with one entry left goes to it as a whole.
        starts, pairs = _by_node(node)
        settled = starts[(pairs == 1) & (np.diff(ends)[other[starts]] == 1)]
        for n, entry in zip(node[settled], by_tree[ends[other[settled]]]):
            nearest[edges[n]:edges[n + 1]] = entry
            sums[entry] += totals[n]
            counts[entry] += edges[n + 1] - edges[n]
        node, other = np.delete(node, settled), np.delete(other, settled)
        if level + 1 < len(ours):
            node, other = np.concatenate([2 * node, 2 * node + 1]), np.tile(other, 2)
        if level + 1 < len(theirs):
            node, other = np.tile(node, 2), np.concatenate([2 * other, 2 * other + 1])
        by_node = np.argsort(node, kind="stable")
        node, other = node[by_node], other[by_node]
        if not len(node):
            return nearest, sums, counts
    for start, pairs in zip(*_by_node(node)):
        leaf = slice(edges[node[start]], edges[node[start] + 1])
        left = np.sort(np.concatenate([by_tree[ends[o]:ends[o + 1]] for o in other[start:start + pairs]]))
        nearest[leaf] = left[compare_singly(points[leaf], entries[left])]
        singly = leaf.start + np.argsort(nearest[leaf], kind="stable")
        moved, n = _by_node(nearest[singly])
        sums[nearest[singly[moved]]] += np.add.reduceat(points[singly], moved)
        counts[nearest[singly[moved]]] += n
    return nearest, sums, counts


def _parts(vectors: pd.Series, parts: int) -> np.ndarray:
    """Part position, vector and component of a column of vectors."""
    return np.stack(vectors).astype(np.int64).reshape(len(vectors), parts, -1).transpose(1, 0, 2)


def learn_codebooks(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> np.ndarray:
    """Codebooks (part, entry, component) for ``id, vector``, with vectors of whole numbers of one length.

    The first codebooks are the parts of the vectors with the smallest ids.  Each
    round gives every part to its nearest entry and moves entries to the mean of their parts,
    rounded down; entries without parts stay.  Trees are built once and stored.  A round
    sends one sum per component of the codebooks to Spark's driver, whatever the number of vectors.
    """
    first = vectors.orderBy(F.asc_nulls_last("id"), "vector").limit(entries).toPandas()
    if first.empty:
        return np.empty((parts, 0, 0), np.int64)
    if len(first["vector"].iloc[0]) % parts:
        raise ValueError(f"vectors of {len(first['vector'].iloc[0])} components cannot be cut into {parts} equal parts")
    codebooks = _parts(first["vector"], parts)

    def plant(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK_ROWS):
                cut = _parts(batch["vector"].iloc[start:start + BLOCK_ROWS], parts)
                yield pd.DataFrame({"part": range(parts), "points": [own[tree_order(own)].tobytes() for own in cut]})

    trees = stored(vectors.select("vector").mapInPandas(plant, "part int, points binary"), "part-trees")

    def means(codebooks: np.ndarray) -> np.ndarray:
        def total(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            found = np.zeros((*codebooks.shape[:2], codebooks.shape[2] + 1), np.int64)  # the last is the count
            for batch in batches:
                for part, points in zip(batch["part"], batch["points"]):
                    own = np.frombuffer(points, np.int64).reshape(-1, codebooks.shape[2])
                    _, sums, counts = nearest_entries(own, codebooks[part])
                    found[part] += np.column_stack([sums, counts])
            yield pd.DataFrame({"place": range(found.size), "total": found.ravel()})

        totals = trees.mapInPandas(total, "place long, total long").groupBy("place").agg(F.sum("total")).toPandas()
        found = totals.sort_values("place").iloc[:, 1].to_numpy(np.int64).reshape(*codebooks.shape[:2], -1)
        return np.where(found[..., -1:] > 0, found[..., :-1] // np.maximum(found[..., -1:], 1), codebooks)

    for _ in range(rounds):
        codebooks = means(codebooks)
    return codebooks


def encode_vectors(vector: Column, codebooks: np.ndarray) -> Column:
    """A struct of each vector's ``code`` (binary, one entry number per part) and ``error`` (squared distance)."""
    @F.pandas_udf("code binary, error long")
    def encode(vectors: pd.Series) -> pd.DataFrame:
        codes, errors = np.empty((len(vectors), len(codebooks)), np.uint8), np.zeros(len(vectors), np.int64)
        for part, own in enumerate(_parts(vectors, len(codebooks)) if len(vectors) else ()):
            order = tree_order(own)
            codes[order, part] = nearest_entries(own[order], codebooks[part])[0]
            errors += ((own - codebooks[part][codes[:, part]]) ** 2).sum(axis=1)
        return pd.DataFrame({"code": [code.tobytes() for code in codes], "error": errors})

    return encode(vector)


def with_group_total(rows: DataFrame, group: str, value: str, total: str) -> DataFrame:
    """Add the sum of ``value`` over all rows with an equal ``group``, nulls together; very large groups stay spread over tasks."""
    sums = (rows.groupBy(F.col(group).alias("_group")).agg(F.sum(value).alias(total))
            .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))))
    salted = rows.withColumn("_salt", F.pmod(F.monotonically_increasing_id(), F.lit(SALTS)).cast("int"))
    return (salted.join(sums, (F.col(group).eqNullSafe(F.col("_group"))) & (salted["_salt"] == sums["_salt"]))
            .drop("_group", "_salt"))


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """Codes of four bytes for all embeddings, with their errors, each label's total error and a digest of the codebooks."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    vectors = stored(table(spark, root, "embeddings").where(usable(F.col("embedding")))
                     .select("vec_id", "label", whole.alias("vector")), "whole-vectors")
    codebooks = learn_codebooks(vectors.select(F.col("vec_id").alias("id"), "vector"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    coded = stored(vectors.select("vec_id", "label", encode_vectors(F.col("vector"), codebooks).alias("found"))
                   .select("vec_id", "label", F.lower(F.hex("found.code")).alias("code"), "found.error"), "codes")
    return (with_group_total(coded, "label", "error", "label_error")
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
