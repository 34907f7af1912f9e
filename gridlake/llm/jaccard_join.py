"""Exact Jaccard join on word n-grams by universe partition.

The universe of n-grams is cut into segments, finer for larger sets.  Two sets
that differ in at most ``d`` n-grams differ in at most ``d`` segments, so of any
``d + k`` segments ``k`` are equal in both.  A set is therefore indexed under its
``d + k`` cheapest segments, judged by how common they are in the whole corpus,
and only sets that share some of them are compared in full.  Sets whose n-grams
crowd into too few segments are indexed with one-deletion neighbourhoods.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from gridlake.llm.common import bucketed, stored, table, temporary_tables
from gridlake.llm.components import connected_components

COUNTERS = 1 << 20      # of the sketch of segment frequencies
COMMON = 8              # times in one task from which a counter is reported
SPARE = 1.3             # segments for each one that has to be indexed
GROUP = 500             # sets compared with one other set in a task
CHUNK = 1 << 20         # bytes hashed at once
SKETCH = 1024           # bits of the smallest sketch of a set
BLOCK = 512             # sets with a common entry that one cell takes from each of two blocks
CELL_ROWS = 20_000      # mean number of entries compared at once
ODD = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit numbers so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _bytes() -> tuple[np.ndarray, np.ndarray]:
    """A random number per byte, equal for both cases of a letter, and whether the byte separates words."""
    values = np.random.default_rng(17).integers(1, 2 ** 63, 256, dtype=np.uint64)
    values[65:91] = values[97:123]
    separates = np.zeros(256, bool)
    separates[[32, *range(9, 14)]] = True
    return values, separates


@lru_cache(maxsize=1)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2 to the 64."""
    def power(base: int) -> np.ndarray:
        factors = np.full(length + 1, base, np.uint64)
        factors[0] = 1
        return np.cumprod(factors, dtype=np.uint64)
    return power(int(ODD)), power(pow(int(ODD), -1, 2 ** 64))


def _word_hashes(data: np.ndarray) -> np.ndarray:
    values, separates = _bytes()
    gap = np.concatenate([[True], separates[data], [True]])
    starts = np.flatnonzero(gap[:-1] & ~gap[1:])
    ends = np.flatnonzero(~gap[:-1] & gap[1:])
    powers, inverses = _powers(max(CHUNK, 1 << int(len(data)).bit_length()))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(values[data] * powers[:len(data)], dtype=np.uint64)])
    return _mix((sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word n-grams.

    Words are what white space (space, tab to carriage return) separates, with
    A-Z lower-cased.  A text with fewer words is one n-gram; one without words has none.
    """
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    parts, start = [], 0
    while start < len(data):
        end = start + CHUNK
        if end < len(data):  # end the piece at a separator
            rest = np.flatnonzero(_bytes()[1][data[end:]][:CHUNK])
            end = end + int(rest[0]) if len(rest) else len(data)
        parts.append(_word_hashes(data[start:end]))
        start = end
    hashes = np.concatenate(parts) if parts else np.empty(0, np.uint64)
    size = min(words, len(hashes))
    if size == 0:
        return hashes
    count = len(hashes) - size + 1
    total = hashes[:count] + np.uint64(size)
    for place in range(1, size):
        total = total * ODD + hashes[place:place + count]
    total = np.sort(_mix(total))
    return total[np.concatenate([[True], total[1:] != total[:-1]])]


def difference(one: int, other: int, percent: int) -> int:
    """The most n-grams in which sets of these sizes can differ with a similarity of ``percent`` or more."""
    return (100 - percent) * (one + other) // (100 + percent)


def segments(grams: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, int, int]]:
    """Signatures of a set's segments for each size band it can find partners in.

    With them come how many to index, and how many of those a partner shares at
    least.  A band holds sizes from a power of two up to the next.  Partners
    are sought in the band of the larger set, so a set near the top of its band is
    also segmented like the next one.
    """
    size = len(grams)
    if size == 0:
        return
    most = 100 * size // percent
    values = _mix(grams ^ ODD)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(values, dtype=np.uint64)])
    for band in range(size.bit_length(), most.bit_length() + 1):
        top = (1 << band) - 1
        count = int(SPARE * (difference(top, top, percent) + 1)) + 1
        differ = difference(size, min(most, top), percent)
        edges = np.arange(1, count, dtype=np.uint64) * np.uint64(2 ** 64 // count)
        cuts = np.concatenate([[0], np.searchsorted(grams, edges), [size]])
        filled = np.flatnonzero(cuts[1:] > cuts[:-1])
        label = (filled + (band << 40)).astype(np.uint64) * ODD
        totals = sums[cuts[filled + 1]] - sums[cuts[filled]] + label
        if len(filled) > differ:
            share = min(2 + differ // 16, len(filled) - differ)
            yield _mix(totals), differ + share, share
            continue
        # Too few segments for one to be sure to match: each also without any one n-gram.
        near = np.repeat(totals, cuts[filled + 1] - cuts[filled]) - values
        # With two differences or more for every segment, single n-grams are left.
        alone = values if differ >= 2 * len(filled) else values[:0]
        everything = np.unique(_mix(np.concatenate([totals, near, alone])))
        yield everything, len(everything), 1


def _counter(signatures: np.ndarray) -> np.ndarray:
    return (signatures >> np.uint64(44)).astype(np.int64)


def distinct_texts(docs: DataFrame) -> DataFrame:
    """Store ``node, text`` once per different text, with ``node`` its 64-bit hash, in buckets of ``node``.

    This is the only time that all texts are shuffled; copies within a task are dropped before.
    """
    return bucketed(docs.where("text is not null").select(F.xxhash64("text").alias("node"), "text")
                    .groupBy("node").agg(F.first("text").alias("text")), "texts", "node")


def text_facts(texts: DataFrame, words: int, percent: int) -> tuple[DataFrame, np.ndarray]:
    """``node, size, share`` per text, and how common segments are in ``COUNTERS`` counters over all texts.

    ``share`` is the least number of index entries that a similar text shares, 0 for a text without
    words.  Both come from one pass.  Signatures are not stored, as they take more room than the texts and are quickly
    derived again.  Spark's driver receives the counters of common segments.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            rows = []
            for node, text in zip(batch["node"], batch["text"]):
                grams, shares = shingles(text, words), []
                for found, _, share in segments(grams, percent):
                    np.add.at(counts, _counter(found), 1)
                    shares.append(share)
                rows.append((node, len(grams), min(shares, default=0)))
            yield pd.DataFrame(rows, columns=["node", "size", "share"]).assign(counter=None, n=None)
        common = np.flatnonzero(counts >= COMMON + 2 * counts.mean())
        yield pd.DataFrame({"node": None, "size": None, "share": None, "counter": common, "n": counts[common]})

    found = stored(texts.mapInPandas(cut, "node long, size long, share int, counter long, n long"), "facts")
    rows = found.where("counter IS NOT NULL").groupBy("counter").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(COUNTERS, np.int64)
    counts[rows["counter"].astype(int)] = rows["n"]
    return found.where("node IS NOT NULL").select("node", "size", "share"), counts


def index_entries(texts: DataFrame, frequencies: np.ndarray, words: int, percent: int) -> DataFrame:
    """``signature, node`` for the cheapest segments of each text that its band needs."""
    shared = texts.sparkSession.sparkContext.broadcast(frequencies)  # COUNTERS numbers

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            nodes, signatures = [], []
            for node, text in zip(batch["node"], batch["text"]):
                for found, needed, _ in segments(shingles(text, words), percent):
                    if len(found) > needed:
                        found = found[np.lexsort((found, shared.value[_counter(found)]))[:needed]]
                    nodes.append(np.full(len(found), node, np.int64))
                    signatures.append(found.view(np.int64))
            if nodes:
                yield pd.DataFrame({"signature": np.concatenate(signatures), "node": np.concatenate(nodes)})

    return texts.mapInPandas(index, "signature long, node long")


def verify_pairs(texts: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` of nodes whose n-gram sets are at least ``percent`` alike; ``texts`` has ``node, text``.

    Each text travels once for every ``a`` it is compared with.  A node with many
    partners has them dealt to groups of about ``GROUP``, each with its own copy of it.
    """
    groups = pairs.groupBy("a").agg(F.ceil(F.count("*") / GROUP).alias("groups"))
    members = pairs.join(groups, "a").select("a", F.pmod("b", "groups").alias("part"), F.col("b").alias("node"))
    leaders = groups.select("a", F.explode(F.sequence(F.lit(0).cast("long"), F.col("groups") - 1)).alias("part"),
                            F.col("a").alias("node"))

    def compare(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        first = key[0]
        own = shingles(group.loc[group["node"] == first, "text"].iloc[0], words)
        alike = []
        for node, text in zip(group["node"], group["text"]):
            if node != first:
                other = shingles(text, words)
                both = len(np.intersect1d(own, other, assume_unique=True))
                if both and 100 * both >= percent * (len(own) + len(other) - both):
                    alike.append(node)
        return pd.DataFrame({"a": np.full(len(alike), first, np.int64), "b": np.array(alike, np.int64)})

    wanted = stored(members.union(leaders), "wanted")
    return texts.join(wanted, "node").groupBy("a", "part").applyInPandas(compare, "a long, b long")


def _candidates(pairs: DataFrame, facts: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs ``a, b`` of a table with a row per shared entry that share enough and whose sizes allow a link."""
    def of(side: str) -> DataFrame:
        return facts.select(F.col("node").alias(side), F.col("size").alias(f"size_{side}"),
                            F.col("share").alias(f"share_{side}"))

    return (pairs.groupBy("a", "b").agg(F.count("*").alias("shared")).join(of("a"), "a").join(of("b"), "b")
            .where(F.col("shared") >= F.least("share_a", "share_b"))
            .where(100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b")).select("a", "b"))


def _still_open(entries: DataFrame, component: DataFrame) -> DataFrame:
    """``signature, node, component`` for entries that texts of different components share."""
    placed = stored(entries.select("signature", "node").join(component, "node", "left")
                    .select("signature", "node", F.coalesce("component", "node").alias("component")), "placed")
    apart = (placed.groupBy("signature").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low < high").select("signature"))
    return stored(placed.join(apart, "signature"), "open-entries")


def sketch(grams: np.ndarray) -> np.ndarray:
    """For each class of n-grams, whether the set has an odd number of them, as packed bits; about a bit per n-gram.

    Two sketches differ in no more bits than their sets differ in n-grams.
    """
    classes = max(SKETCH, 1 << len(grams).bit_length())
    odd = np.bincount((grams % np.uint64(classes)).astype(np.int64), minlength=classes) & 1
    return np.packbits(odd).view(np.uint64)


def fold(sketch: np.ndarray, length: int) -> np.ndarray:
    """The sketch of the same set in ``length`` numbers of 64 bits."""
    return np.bitwise_xor.reduce(sketch.reshape(-1, length), axis=0)


def _sketched(texts: DataFrame, words: int) -> DataFrame:
    """``node, size, whole, short`` for ``node, text``: the sketch, and the same folded to ``SKETCH`` bits."""
    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingles(text, words) for text in batch["text"]]
            drawn = [sketch(grams) for grams in sets]
            yield pd.DataFrame({"node": batch["node"], "size": [len(grams) for grams in sets],
                                "whole": [bits.tobytes() for bits in drawn],
                                "short": [fold(bits, SKETCH // 64).tobytes() for bits in drawn]})

    return texts.mapInPandas(draw, "node long, size long, whole binary, short binary")


def _may_link(bits: np.ndarray, sizes: np.ndarray, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Whether sizes and sketches allow a link between the sets ``a`` and ``b``."""
    fits = 100 * np.minimum(sizes[a], sizes[b]) >= percent * np.maximum(sizes[a], sizes[b])
    apart = np.bitwise_count(bits[a] ^ bits[b]).sum(axis=-1, dtype=np.int64)
    return fits & (apart <= difference(sizes[a], sizes[b], percent))


GROUPED = "group long, node long, component long"


def _name_groups(rows: pd.DataFrame, a: np.ndarray, b: np.ndarray) -> pd.DataFrame:
    """The rows that are in pairs ``a, b``, with a name for each group of rows that pairs connect, made from its nodes."""
    group, node = np.arange(len(rows)), rows["node"].to_numpy()
    while (group[a] != group[b]).any():
        low = np.minimum(group[a], group[b])
        np.minimum.at(group, a, low)
        np.minimum.at(group, b, low)
    members = np.unique(np.concatenate([a, b]))
    names = np.zeros(len(rows), np.uint64)
    np.add.at(names, group[members], _mix(node[members].view(np.uint64)))
    return pd.DataFrame({"group": names[group[members]].view(np.int64), "node": node[members],
                         "component": rows["component"].to_numpy()[members]})


def near_groups(entries: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """``group, node, component``: texts that may be linked across components, directly or through others of their group.

    The texts of an entry are compared by sketches inside a task, which returns a row per text
    however many partners it has.  A group is named after its texts, so one that
    several entries find is returned once.  An entry of more than ``BLOCK`` texts is
    split into blocks, and every two blocks are compared in a cell of their own.
    """
    blocks = entries.groupBy("signature").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    cells = (entries.join(blocks, "signature").withColumn("block", block).withColumn("other", other)
             .select("node", "component", F.xxhash64("signature", F.least("block", "other"), F.greatest("block", "other"))
                     .alias("cell")))
    tasks = entries.count() // CELL_ROWS + 1

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("cell")
        cell, component, size = (rows[c].to_numpy() for c in ("cell", "component", "size"))
        bits = np.frombuffer(b"".join(rows["short"]), np.uint64).reshape(len(rows), -1)
        one, step, found = np.arange(len(rows)), 1, [np.empty((2, 0), np.int64)]
        while len(one):
            one = one[one + step < len(rows)]
            one = one[cell[one] == cell[one + step]]
            a = one[component[one] != component[one + step]]
            a = a[_may_link(bits, size, a, a + step, percent)]
            found.append(np.stack([a, a + step]))
            step += 1
        return _name_groups(rows, *np.concatenate(found, axis=1))

    return (cells.join(sketches.drop("whole"), "node").withColumn("task", F.pmod("cell", F.lit(tasks))).groupBy("task")
            .applyInPandas(compare, GROUPED).distinct())


def thin_groups(groups: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The same as ``near_groups`` by whole sketches, which also tell long texts apart."""
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("size")
        component, size = rows["component"].to_numpy(), rows["size"].to_numpy()
        drawn = [np.frombuffer(whole, np.uint64) for whole in rows["whole"]]
        lengths = np.array([len(bits) for bits in drawn])
        found = [np.empty((2, 0), np.int64)]
        for length in np.unique(lengths):  # that of the smaller set of a pair
            at = np.flatnonzero(lengths >= length)
            bits = np.stack([fold(drawn[i], length) for i in at])
            for place in np.flatnonzero(lengths[at] == length):
                rest = np.arange(place + 1, len(at))
                rest = rest[component[at[rest]] != component[at[place]]]
                rest = rest[_may_link(bits, size[at], np.full(len(rest), place), rest, percent)]
                found.append(np.stack([np.full(len(rest), at[place]), at[rest]]))
        return _name_groups(rows, *np.concatenate(found, axis=1))

    return groups.join(sketches.drop("short"), "node").groupBy("group").applyInPandas(compare, GROUPED).distinct()


def merge_groups(groups: DataFrame) -> DataFrame:
    """The same rows with groups that share texts made one, so that each text is sent once; very large ones stay apart."""
    first = groups.groupBy("group").agg(F.min("node").alias("b"))
    cluster = stored(connected_components(groups.join(first, "group").select(F.col("node").alias("a"), "b")), "clusters")
    small = (cluster.groupBy("component").agg(F.count("*").alias("texts")).where(F.col("texts") <= 2 * BLOCK)
             .select("component"))
    merged = cluster.join(small, "component").select("node", F.col("component").alias("merged"))
    return groups.join(merged, "node", "left").select(
        F.coalesce("merged", "group").alias("group"), "node", "component").distinct()


def links_in_groups(texts: DataFrame, groups: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``a, b`` that join all similar texts of each group; pairs that are joined already are not compared.

    The n-grams of a group's texts meet in one task, so a group returns fewer links than it has texts.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(grams=[shingles(text, words).tobytes() for text in batch["text"]]).drop(columns="text")

    def verify(rows: pd.DataFrame) -> pd.DataFrame:
        node, component = rows["node"].to_numpy(), rows["component"].to_numpy().copy()
        sets = [np.frombuffer(grams, np.uint64) for grams in rows["grams"]]
        sizes = np.array([len(grams) for grams in sets])
        bits = np.stack([fold(sketch(grams), SKETCH // 64) for grams in sets])
        links = []
        for a in range(len(rows)):
            rest = np.arange(a + 1, len(rows))
            for b in rest[_may_link(bits, sizes, np.full(len(rest), a), rest, percent)]:
                if component[a] != component[b]:
                    both = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
                    if both and 100 * both >= percent * (sizes[a] + sizes[b] - both):
                        links.append((node[a], node[b]))
                        component[component == component[b]] = component[a]
        return pd.DataFrame(links, columns=["a", "b"], dtype=np.int64)

    return (texts.join(groups, "node").select("group", "node", "component", "text")
            .mapInPandas(cut, f"{GROUPED}, grams binary")
            .groupBy("group").applyInPandas(verify, "a long, b long"))


def similar_texts(texts: DataFrame, facts: DataFrame, frequencies: np.ndarray, words: int, percent: int) -> DataFrame:
    """``node, component`` for all texts (``node, text``) that are linked with another; the rest is from ``text_facts``.

    Every text is first compared with one other of each index entry, which joins
    most groups of near copies.  Texts that share entries but are still in
    different components are then compared by sketches, and those that pass in full.
    """
    entries = index_entries(texts, frequencies, words, percent)
    first = stored(entries.groupBy("signature").agg(F.min("node").alias("first"), F.max("node").alias("last"))
                   .where("first < last").select("signature", "first"), "signatures")
    shared = stored(entries.join(first, "signature").distinct(), "shared-entries")
    found = stored(facts.join(shared.select("node").distinct(), "node", "left_semi"), "shared-facts")
    tried = stored(_candidates(shared.where("first < node").select(F.col("first").alias("a"), F.col("node").alias("b")),
                               found, percent), "first-pairs")
    links = stored(verify_pairs(texts, tried, words, percent), "first-links")
    unsettled = _still_open(shared, connected_components(links))
    sketches = stored(_sketched(
        texts.join(unsettled.select("node").distinct(), "node", "left_semi"), words), "sketches")
    near = stored(thin_groups(near_groups(unsettled, sketches, percent), sketches, percent), "near-groups")
    groups = stored(merge_groups(near), "merged-groups")
    return connected_components(links.union(stored(links_in_groups(texts, groups, words, percent), "other-links")))


def text_components(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Store ``doc_id, node, n_shingles, component`` for every row of ``docs``; the last is a text's own hash if it is alone."""
    with temporary_tables(docs.sparkSession):
        texts = distinct_texts(docs)
        facts, frequencies = text_facts(texts, words, percent)
        component = stored(similar_texts(texts, facts, frequencies, words, percent), "components")
        return stored(docs.select("doc_id", F.when(F.col("text").isNotNull(), F.xxhash64("text")).alias("node"))
                      .join(facts.select("node", F.col("size").alias("n_shingles")), "node", "left")
                      .join(component, "node", "left")
                      .select("doc_id", "node", F.coalesce("n_shingles", F.lit(0)).alias("n_shingles"),
                              F.coalesce("component", "node").alias("component")), "nodes", keep=True)


def jaccard_components(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs`` (``doc_id``, ``text``).

    Documents link when the n-gram sets of their whole texts have a Jaccard
    similarity of at least ``percent`` hundredths.  ``component_id`` is the smallest
    ``doc_id`` reachable by links.  Documents that are null, empty or without words
    link with nothing and are their own component.
    """
    nodes = text_components(docs, words, percent)
    linked = nodes.where("n_shingles > 0")
    smallest = linked.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    alone = nodes.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return linked.join(smallest, "component").select("doc_id", "n_shingles", "component_id").union(alone)


def keep_one(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each component: that of its smallest ``doc_id``, then text hash; columns stay.

    An id that repeats with texts that are not alike keeps a row for each; of rows with equal id
    and text one stays.  Rows without words or with a null id are all kept.
    """
    nodes = text_components(docs.select("doc_id", "text"), words, percent).where("n_shingles > 0 AND doc_id IS NOT NULL")
    kept = nodes.groupBy("component").agg(F.min(F.struct("doc_id", F.col("node").alias("_node"))).alias("kept")).select("kept.*")
    once = (docs.withColumn("_node", F.xxhash64("text")).join(kept, ["doc_id", "_node"], "left_semi")
            .dropDuplicates(["doc_id", "_node"]).select(*docs.columns))
    has_words = F.coalesce(F.col("text"), F.lit("")).rlike("[^ \\t-\\r]")
    return once.union(docs.where(F.col("doc_id").isNull() | ~has_words))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Components of documents whose sets of 4-word n-grams are at least 85 % alike."""
    return jaccard_components(table(spark, root, "documents"), words=4, percent=85)
