"""Pack tokenized documents into training sequences with first-fit decreasing bins."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from gridlake.llm.common import stored, table
from gridlake.llm.vocabulary import token_ids, tokenizer_folder

SEQUENCE = 1024
GROUP = 4096
PIECES = "doc_id long, start long, length long, doc_tokens long, token_ids binary"


def token_pieces(docs: DataFrame, vocabulary: str | None = None, sequence: int = SEQUENCE,
                 ordered: bool = False) -> DataFrame:
    """Tokenize every text, end it with token 0, and cut it into pieces of at most ``sequence`` tokens.

    ``token_ids`` holds a piece's ids as little-endian unsigned 32-bit numbers,
    ``start`` the number of its document's tokens before it.  A null or empty
    text is the single token 0; very long texts are encoded whole.  With ``ordered``, ``file`` and ``row`` say where
    the document stands in the files that ``docs`` is read from.
    """
    folder = vocabulary or tokenizer_folder()
    place = {"file": "_metadata.file_name", "row": "_metadata.row_index"} if ordered else {}

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, *at in zip(*[batch[c] for c in batch]):
                ids = np.append(token_ids(text or "", folder), 0).astype("<u4")
                rows += [(doc_id, start, min(sequence, len(ids) - start), len(ids),
                          ids[start:start + sequence].tobytes(), *at) for start in range(0, len(ids), sequence)]
            out = pd.DataFrame(rows, columns=["doc_id", "start", "length", "doc_tokens", "token_ids", *place])
            yield out.assign(doc_id=out["doc_id"].astype("Int64"))

    return (docs.select(F.col("doc_id").cast("long"), "text", *[F.col(c).alias(name) for name, c in place.items()])
            .mapInPandas(cut, PIECES + (", file string, row long" if ordered else "")))


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Give each length a bin and an offset in it, longest first, in the first bin with room.

    The bins' free space are the leaves of a tournament tree whose inner nodes
    hold the larger child, so the first bin with room is found by walking down
    from the root.  Equal lengths keep their order.
    """
    leaves = 1 << max(0, int(len(lengths) - 1).bit_length())
    free = [capacity] * (2 * leaves)
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for item in np.argsort(-lengths, kind="stable"):
        length, node = int(lengths[item]), 1
        while node < leaves:
            node = 2 * node if free[2 * node] >= length else 2 * node + 1
        bins[item], offsets[item] = node - leaves, capacity - free[node]
        free[node] -= length
        while node > 1:
            node //= 2
            free[node] = max(free[2 * node], free[2 * node + 1])
    return bins, offsets


def _stretches(pieces: DataFrame, count: int, groups: int) -> DataFrame:
    """Replace ``file`` and ``row`` by ``_group``, which numbers ``groups`` equal stretches of the file order.

    A task reads a file, or one split of it, from front to back, so a piece's
    place follows from its number within the task and the pieces in earlier splits.
    """
    task = F.shiftright("_row", 33)
    splits = pieces.groupBy("file", task.alias("_task")).agg(
        F.min("row").alias("_at"), F.min("_row").alias("_first"), F.count("*").alias("_pieces"))
    # Part numbers beyond five digits make longer names.
    earlier = Window.orderBy(F.length("file"), "file", "_at").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("file", "_task", (F.coalesce(F.sum("_pieces").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"))
    return (pieces.withColumn("_task", task).join(F.broadcast(splits), ["file", "_task"])  # a row per file split
            .withColumn("_group", F.floor((F.col("_row") + F.col("_shift")) * groups / max(count, 1)))
            .drop("file", "row", "_task", "_shift"))


def pack(pieces: DataFrame, sequence: int = SEQUENCE, group: int = GROUP, ordered: bool = False) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have a ``length`` from 1 to ``sequence``.

    The pieces are stored once, then dealt to groups of about ``group`` pieces,
    and each group is packed by itself, so memory does not grow with the input
    and a repeated document id is no hot key.  All columns and rows stay.

    Groups are random unless ``ordered``.  Then they are consecutive stretches
    of the order that ``file`` and ``row`` give, which are dropped.  Sequences are
    numbered by stretch and at random within it, as packing sorts by length.
    """
    dealt = stored(pieces.withColumn("_row", F.monotonically_increasing_id()), "pieces")
    count = dealt.count()
    groups = count // group + 1
    if ordered:
        dealt = _stretches(dealt, count, groups)
    else:
        dealt = dealt.withColumn("_group", F.pmod(F.xxhash64("_row"), F.lit(groups)))

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("_row")
        bins, offsets = first_fit_decreasing(rows["length"].to_numpy(), sequence)
        if ordered:
            bins = np.random.default_rng(int(rows["_group"].iloc[0])).permutation(bins.max() + 1)[bins]
        return rows.assign(sequence_id=rows["_group"] * 2**32 + bins, offset=offsets).drop(columns=["_row", "_group"])

    left_out = ("sequence_id", "offset", *(("file", "row") if ordered else ()))
    columns = [f for f in pieces.schema if f.name not in left_out]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in columns)
    packed = (dealt.drop("sequence_id", "offset").groupBy("_group")
              .applyInPandas(fit, f"{schema}, sequence_id long, offset long"))
    return packed


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens; one row per piece with a checksum of its ids."""
    pieces = token_pieces(table(spark, root, "documents"))
    return pack(pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids"))
