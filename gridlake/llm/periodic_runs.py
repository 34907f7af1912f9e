"""Periodic runs in texts: stretches of words that repeat at least twice in a row.

A run of period ``q`` starts at words ``i`` and ``i + q`` whose following words
agree for the rest of the run, so both lie in one class of suffixes with a
common beginning of that length.  Classes are united by decreasing length of
the common beginning, and whenever two positions become neighbours at no more
than this length, they start a run.
"""

from __future__ import annotations

import re
from bisect import bisect

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

WORD = re.compile(r"[^ \t-\r]+")
SHORTEST = 12   # words of a run
BLOCK = 1000    # positions in one part of an ordered set

Run = tuple[int, int, int]


class Positions:
    """An ordered set of word positions, kept in sorted blocks so that adding to a large set stays cheap."""

    def __init__(self, position: int) -> None:
        self.blocks, self.size = [[position]], 1

    def __iter__(self):
        return (position for block in self.blocks for position in block)

    def add(self, position: int) -> tuple[int | None, int | None]:
        """Add a new position and return its neighbours."""
        at = max(bisect(self.blocks, [position]) - 1, 0)
        block = self.blocks[at]
        place = bisect(block, position)
        before = block[place - 1] if place else None
        after = block[place] if place < len(block) else self.blocks[at + 1][0] if at + 1 < len(self.blocks) else None
        block.insert(place, position)
        if len(block) > BLOCK:
            self.blocks[at:at + 1] = [block[:BLOCK // 2], block[BLOCK // 2:]]
        self.size += 1
        return before, after


def common_beginnings(symbols: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbours in the sorted suffixes that share at least ``least`` symbols: both positions and how many they share.

    Suffixes are ranked by their first 1, 2, 4, ... symbols until all differ.  The
    most that fit into ``least`` are enough to see that a text repeats nothing.
    """
    n, ranks, length = len(symbols), [symbols.astype(np.int32)], 1
    order = np.arange(n)
    while length < n:
        follows = np.zeros(n, np.int64)
        follows[:n - length] = ranks[-1][length:] + 1
        keys = ranks[-1].astype(np.int64) * (n + 1) + follows
        order = np.argsort(keys, kind="stable")
        new = np.concatenate([[0], np.cumsum(keys[order[1:]] != keys[order[:-1]])])
        ranks.append(np.empty(n, np.int32))
        ranks[-1][order] = new
        length *= 2
        if new[-1] == n - 1:
            if length <= least:
                return order[:0], order[:0], order[:0]
            break
    one, other, shared = order[:-1], order[1:], np.zeros(max(n - 1, 0), np.int64)
    for level in reversed(range(len(ranks))):
        padded = np.append(ranks[level], -1)
        shared += (padded[one + shared] == padded[other + shared]) << level
    enough = shared >= least
    return one[enough], other[enough], shared[enough]


def find_runs(words: list[str], shortest: int = SHORTEST) -> list[Run]:
    """All runs ``(start, length, period)`` of at least ``shortest`` words and two periods, by start, then period.

    A run has its smallest period, and no neighbouring word continues it.
    """
    if len(words) < shortest:
        return []
    numbers: dict[str, int] = {}
    symbols = np.array([numbers.setdefault(word, len(numbers)) for word in words])
    # A run shares all but a period with its own start, so half its length at least.
    one, other, shared = common_beginnings(symbols, (shortest + 1) // 2)
    sets: dict[int, Positions] = {}
    periods: dict[tuple[int, int], int] = {}
    falling = np.argsort(-shared, kind="stable")
    for a, b, common in zip(one[falling].tolist(), other[falling].tolist(), shared[falling].tolist()):
        small, large = sorted((sets.get(p) or Positions(p) for p in (a, b)), key=lambda s: s.size)
        sets.setdefault(next(iter(large)), large)
        last = None
        for position in small:
            before, after = large.add(position)
            sets[position] = large
            for start, again in ((before, position), (position, after)):
                if start is None or again is None or start == last and again == position:
                    continue  # the last were neighbours before
                period = again - start
                if period <= common and period + common >= shortest and (not start or words[start - 1] != words[again - 1]):
                    # A multiple of the period can come first while sets of equal rank are united.
                    run = start, period + common
                    periods[run] = min(period, periods.get(run, period))
            last = position
    return sorted((start, length, period) for (start, length), period in periods.items())


def collapse(words: list[str], runs: list[Run]) -> list[str]:
    """The words without those that a run repeats after its first period."""
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period:start + length] = False
    return words if kept.all() else [words[i] for i in np.flatnonzero(kept)]


def periodic_runs(text: Column, shortest: int = SHORTEST) -> Column:
    """A struct of ``runs`` (array of ``start, length, period``, in words) and the ``collapsed`` text.

    Words are what white space (space, tab to carriage return) separates.  In the
    collapsed text one space joins them, and of each run only the first period is
    left.  Whole texts are searched, with memory and time in proportion to their
    length (times its logarithm).  Null and empty texts have no runs and collapse to an empty text.
    """
    @F.pandas_udf("runs array<struct<start: long, length: long, period: long>>, collapsed string")
    def search(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for one in texts:
            words = WORD.findall(one or "")
            runs = find_runs(words, shortest)
            rows.append(([{"start": s, "length": n, "period": p} for s, n, p in runs], " ".join(collapse(words, runs))))
        return pd.DataFrame(rows, columns=["runs", "collapsed"])

    return search(text.cast("string"))


def run_report(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): its number of runs, the longest one, and digests.

    Of equally long runs the one with the smallest start, then period, is
    reported; without runs its columns are null.  ``runs_sha256`` is over a line
    ``start,length,period`` per run.
    """
    found = docs.select("doc_id", periodic_runs(F.col("text")).alias("found")).select("doc_id", "found.*")
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    period = -F.col("longest.col3")
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.col2")).alias("start"), "longest.length",
        period.alias("period"), F.floor(1000 * F.col("longest.length") / period).alias("exponent_milli"),
        F.sha2(F.concat_ws("", lines), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
