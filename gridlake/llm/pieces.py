"""SentencePiece encoding of merge-type models by a table of each prefix's last piece.

Merging from single characters gives every prefix of a text one encoding, and
so one last piece.  That piece is the longest vocabulary match ending there
which merging would leave beside the last piece before it.  With the table
filled from left to right, the encoding is read off from its end.  The work
grows with the length of a text, however long its words are.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from sentencepiece import SentencePieceProcessor

from gridlake.llm.common import table
from gridlake.llm.vocabulary import tokenizer_folder

SPACE = "▁"        # stands for a space within pieces
WORDS_KEPT = 1 << 17    # words whose ids a process remembers
PAIRS_KEPT = 1 << 19    # pairs of pieces whose comparison it remembers
LONGEST_WORD = 64       # characters of a word that is remembered
BATCH = 1 << 20         # characters encoded before results are handed on
NOTHING = -1            # instead of a piece
# Ways to cut a text into words, finest first: at spaces and between letters and other characters, at spaces, nowhere.
WORDS = (rf"{SPACE}*[^\W\d_²³¹]+|{SPACE}*(?:(?!{SPACE})[\W\d_²³¹])+|{SPACE}+", f"{SPACE}*[^{SPACE}]+|{SPACE}+", "(?s:.+)")


class PieceEncoder:
    """Encodes texts with the merge-type model in the file ``path``, which must have pieces for single bytes.

    User-defined symbols, which merging never splits, are not supported.
    """

    def __init__(self, path: str) -> None:
        self.model = SentencePieceProcessor(model_file=path)
        special = (self.model.is_control, self.model.is_unknown, self.model.is_unused, self.model.is_byte)
        self._pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        ids = [i for i in range(len(self._pieces)) if not any(kind(i) for kind in special)]
        self._order = {self._pieces[i]: -self.model.get_score(i) for i in ids}
        self._bytes = [self.model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if self.model.unk_id() in self._bytes:
            raise ValueError(f"{path} has no pieces for single bytes")
        self._matches = ahocorasick.Automaton()
        self._lengths = [len(piece.encode()) for piece in self._pieces]
        for i in ids:
            self._matches.add_word(self._pieces[i].encode().decode("latin-1"), (i, self._lengths[i] - 1))
        self._matches.make_automaton()
        # Words are encoded one by one, so no piece may reach from one into the next.
        self._words = next(re.compile(words) for words in WORDS if all(re.match(words, p)[0] == p for p in self._order))
        self._word_ids = lru_cache(WORDS_KEPT)(self._encode_word)
        self._apart: dict[int, bool] = {}  # by both ids in one number

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether merging the characters of two pieces ends with just these two; ``left`` may be ``NOTHING``.

        The neighbours whose union comes first in the model are merged first, the leftmost of equal ones.
        """
        pieces = [self._pieces[i] for i in (left, right) if i != NOTHING]
        parts, order = [*"".join(pieces)], self._order.get
        orders = [order(a + b, np.inf) for a, b in zip(parts, parts[1:])]
        while orders and (first := min(orders)) < np.inf:
            at = orders.index(first)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            around = parts[max(at - 1, 0):at + 2]
            orders[max(at - 1, 0):at + 2] = [order(a + b, np.inf) for a, b in zip(around, around[1:])]
        if len(self._apart) >= PAIRS_KEPT:
            self._apart.clear()
        self._apart[left << 32 | right] = parts == pieces
        return parts == pieces

    def _encode_word(self, word: str) -> bytes:
        letters = word.encode().decode("latin-1")  # one per byte, which keeps the automaton's nodes small
        last = [NOTHING] * (len(letters) + 1)  # per prefix; characters outside the vocabulary never merge
        known, settled = self._apart, -1
        for end, (piece, before) in self._matches.iter(letters):  # of matches with one end, the longest comes first
            if end != settled:
                pair = last[end - before] << 32 | piece
                if known[pair] if pair in known else self._stay_apart(last[end - before], piece):
                    last[end + 1] = piece
                    settled = end
        backwards, end = array("i"), len(letters)
        while end:
            piece = last[end]
            backwards.append(self._bytes[ord(letters[end - 1])] if piece == NOTHING else piece)
            end -= 1 if piece == NOTHING else self._lengths[piece]
        return backwards[::-1].tobytes()

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a whole text, followed by the end id; a null text is an empty one."""
        words = self._words.findall(self.model.normalize(text or ""))
        ids = [self._word_ids(word) if len(word) <= LONGEST_WORD else self._encode_word(word) for word in words]
        return np.append(np.frombuffer(b"".join(ids), np.int32), np.int32(self.model.eos_id()))


@lru_cache(maxsize=4)
def load_decoder(path: str) -> SentencePieceProcessor:
    """The public library's model, which is all that decoding needs."""
    return SentencePieceProcessor(model_file=path)


@lru_cache(maxsize=4)
def load_encoder(path: str) -> PieceEncoder:
    """The encoder for a model file, made once per Python process."""
    return PieceEncoder(path)


def default_model() -> str:
    """The merge-type model of 32,000 pieces in the folder of public tokenizers."""
    return os.path.join(tokenizer_folder(), "piece_bpe_32k.model")


def encode_pieces(docs: DataFrame, model: str | None = None) -> DataFrame:
    """``doc_id, ids, decoded`` for every row of ``docs`` (``doc_id``, ``text``): piece ids and the text they stand for.

    Whole texts are encoded, and the end id closes each list.  ``decoded`` differs from the
    text where the model's normalization changes it.  Null and empty texts give the end id alone.
    ``model`` is a file that every executor can read.  Results leave a task in batches of about
    ``BATCH`` characters, so that its memory does not depend on how many rows it reads.
    """
    path = model or default_model()

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = load_encoder(path)
        for batch in batches:
            for _, rows in batch.groupby(batch["text"].str.len().fillna(0).cumsum() // BATCH):
                ids = [encoder.encode(text) for text in rows["text"]]
                yield pd.DataFrame({"doc_id": rows["doc_id"].to_numpy(), "ids": ids,
                                    "decoded": [encoder.model.decode(one.tolist()) for one in ids]})

    return (docs.select(F.col("doc_id").cast("string"), F.col("text").cast("string"))  # exact also beside null ids
            .mapInPandas(encode, "doc_id string, ids array<int>, decoded string")
            .withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType)))


def decode_pieces(ids: Column, model: str | None = None) -> Column:
    """The texts that piece ids stand for; control ids stand for nothing, null lists for null."""
    path = model or default_model()

    @F.pandas_udf("string")
    def decode(lists: pd.Series) -> pd.Series:
        decoder = load_decoder(path)
        return pd.Series([None if one is None else decoder.decode(one.tolist()) for one in lists], dtype=object)

    return decode(ids)


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document and decode it again: the number of ids, and digests of the ids and of the decoded text."""
    return encode_pieces(table(spark, root, "documents")).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
