"""Byte-level byte-pair encoding of many short pieces of text."""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from monthcast.llm.word_tokens import byte_letters

#: How byte-level vocabularies cut a text into the parts that merges stay within.
PARTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A space between two other characters: byte-level vocabularies never join what is on its left to it.
BORDER = re.compile(r"(?<=\S) (?=\S)")
ODD_SPACES = re.compile(r"\A |  |\s \s| \Z")
SPACE_AT_EDGE = re.compile(r"\s \s| \Z")


def words_between_spaces(text: str) -> list[str]:
    """The text cut at single spaces, which are left out; other white space stays in the pieces."""
    return BORDER.split(text) if ODD_SPACES.search(text) else text.split(" ")


def token_bytes(definition: str) -> dict[int, bytes]:
    """The bytes that each token of a byte-level tokenizer file stands for, special tokens left out."""
    spec = json.loads(definition)
    special = {t["content"] for t in spec["added_tokens"]}
    value = {letter: byte for byte, letter in byte_letters().items()}
    return {n: bytes(value[c] for c in text) for text, n in spec["model"]["vocab"].items() if text not in special}


def byte_encoder(definition: str) -> Callable[[list[str]], tuple[np.ndarray, np.ndarray]]:
    """A function from pieces to all their ids in one array and the number of ids of each piece.

    The ids of such a file rank its merges, which is all that the encoder needs.
    Strings of special tokens are plain text. Pieces that start with a space are
    encoded as one text, as nothing joins what stands before a single space to it.
    """
    known = token_bytes(definition)
    width = np.zeros(1 + max(known), np.int64)
    width[list(known)] = [len(text) for text in known.values()]
    ranks = {text: number for number, text in known.items()}
    encode = tiktoken.Encoding("bytes", pat_str=PARTS, mergeable_ranks=ranks, special_tokens={})._core_bpe.encode_to_tiktoken_buffer

    def ids_of(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        line = "".join(pieces)
        if len(pieces) > 1 and (SPACE_AT_EDGE.search(line) or not all(map(str.startswith, pieces, repeat(" ")))):
            found = [np.frombuffer(encode(piece, set()), np.uint32) for piece in pieces]
            return np.concatenate(found), np.fromiter(map(len, found), np.int64, len(found))
        ids = np.frombuffer(encode(line, set()), np.uint32)
        stops = np.cumsum(pc.binary_length(pa.array(pieces, pa.string()).cast(pa.binary())).to_numpy())
        return ids, np.diff(np.searchsorted(np.cumsum(width[ids]), stops, side="right"), prepend=0)

    return ids_of
