"""Public tokenizer vocabularies, loaded once per Python process from a folder given by the caller."""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# Splits text into words, numbers, punctuation and white space before merging; belongs to the vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
LONG_GAP = re.compile(r"\s{10000}")  # tiktoken's pattern matching fails on white space some ten times longer


def tokenizer_folder() -> str:
    """The folder that the environment variable TOKENIZER_DIR names."""
    return os.environ["TOKENIZER_DIR"]


@lru_cache(maxsize=4)
def load_encoding(folder: str) -> tiktoken.Encoding:
    """The byte-level vocabulary of about 50,000 tokens in ``folder``; end-of-text has the id after its last rank."""
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in file)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks,
                             special_tokens={END_OF_TEXT: len(ranks)})


@lru_cache(maxsize=4)
def _tokenizer(folder: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))


def token_ids(text: str, folder: str) -> np.ndarray:
    """The ids of a whole text; very long runs of white space take a slower library with the same ids."""
    if len(text) >= 10_000 and LONG_GAP.search(text):
        return np.array(_tokenizer(folder).encode(text, add_special_tokens=False).ids, np.uint32)
    return load_encoding(folder).encode_to_numpy(text, allowed_special={END_OF_TEXT})
