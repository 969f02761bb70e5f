"""Byte-pair encoding by speculation and verification, and decoding.

The longest known token is taken again and again (speculation). By the rules of
byte-pair encoding this is right exactly if no two neighbours would have merged
across their border, which is tested for all neighbours of a batch at once. Only
words that fail the test are merged step by step.
"""

from __future__ import annotations

import json
import os
import unicodedata
from functools import lru_cache
from pathlib import Path

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from monthcast.llm.pieces import PieceTable
from monthcast.llm.storage import bound_batches, read_table
from monthcast.session import ship_package

#: How the vocabulary's texts are cut into words.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
WORD_END = "</w>"
#: A word's last letter is moved up by this much, so that one character stands for letter and word end.
LAST = 0x1000
NEVER = np.int64(1) << 40


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte: itself if it is printable, else the next one from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + k) for k, b in enumerate(hidden)}


class WordTokenizer:
    """Encodes and decodes with the vocabulary and merges of a tokenizer file that marks word ends."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.library = Tokenizer.from_str(definition)
        self.merger = self.library.model
        spec = json.loads(definition)
        vocabulary: dict[str, int] = spec["model"]["vocab"]
        self.special = [t["content"] for t in spec["added_tokens"]]
        size = 1 + max([*vocabulary.values(), *(t["id"] for t in spec["added_tokens"])])
        self.strings = [""] * size
        for text, number in [*vocabulary.items(), *((t["content"], t["id"]) for t in spec["added_tokens"])]:
            self.strings[number] = text
        self.letters = {b: letter for b, letter in byte_letters().items() if chr(b) != letter}

        self.longest = ahocorasick.Automaton()
        self.width = np.zeros(size, np.int64)
        for text, number in vocabulary.items():
            body = text.removesuffix(WORD_END)
            if body != text:
                body = body[:-1] + chr(ord(body[-1]) + LAST)
            self.longest.add_word(body, number)
            self.width[number] = len(body)
        self.longest.make_automaton()

        # A merge's rank is its place in the list; tokens that no merge makes have rank -1.
        merges = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in spec["model"]["merges"]]
        left, right, made = np.array(merges, np.int64).T
        self.rank = np.full(size, -1, np.int64)
        self.left, self.right = np.arange(size), np.arange(size)
        self.rank[made], self.left[made], self.right[made] = np.arange(len(made)), left, right
        pairs = left * size + right
        order = np.argsort(pairs)
        self.pairs, self.pair_rank = pairs[order], order
        self.sound = np.ones(size, bool)
        self.sound[made] = self.apart(left, right, np.arange(len(made)))

    def apart(self, a: np.ndarray, b: np.ndarray, until: np.ndarray | int = NEVER) -> np.ndarray:
        """Whether no merge with a rank below ``until`` joins the end of ``a`` to the start of ``b``.

        Undoes the merges that made both tokens, the latest first. At each moment
        the symbols next to the border could have merged instead, if their pair
        ranks before the merge that took one of them away. Of equal ranks the one
        further left comes first.
        """
        a, b = a.copy(), b.copy()
        until = np.broadcast_to(until, a.shape).copy()
        good, open_ = np.ones(len(a), bool), np.arange(len(a))
        while len(open_):
            x, y = a[open_], b[open_]
            pair = x * len(self.rank) + y
            at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
            joins = (self.pairs[at] == pair) & (self.pair_rank[at] < until[open_])
            good[open_[joins]] = False
            undo_a = self.rank[x] > self.rank[y]
            until[open_] = np.where(undo_a, self.rank[x], self.rank[y] + 1)
            a[open_] = np.where(undo_a, self.right[x], x)
            b[open_] = np.where(undo_a, y, self.left[y])
            open_ = open_[~joins & (np.maximum(self.rank[x], self.rank[y]) >= 0)]
        return good

    def _words(self, piece: str) -> list[str]:
        """A piece's words with a letter for each byte; capital sigma has one small form here, whatever follows."""
        piece = unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower()
        words = WORDS.findall(piece)
        if piece.isascii() and piece.isprintable():
            return words
        return [w.encode().decode("latin-1").translate(self.letters) for w in words]

    def encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces, which hold no white space, and the number of ids of each."""
        words, owner, whole = [], [], {}
        for k, piece in enumerate(pieces):
            if "<|" in piece and any(s in piece for s in self.special):
                whole[k] = self.library.encode(piece, add_special_tokens=False).ids
                continue
            found = self._words(piece)
            words += found
            owner += [k] * len(found)
        owners = np.array(owner, np.int64)

        line = "".join([w[:-1] + chr(ord(w[-1]) + LAST) for w in words])
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
        found = np.array(list(self.longest.iter_long(line)), np.int64).reshape(-1, 2)
        stop, ids = found[:, 0] + 1, found[:, 1]
        word = np.searchsorted(ends, stop)
        start = stop - self.width[ids]
        gap = start != np.concatenate([[0], stop[:-1]])
        wrong = gap | ~self.sound[ids]
        inner = np.flatnonzero(word[1:] == word[:-1])
        wrong[inner[~self.apart(ids[inner], ids[inner + 1])]] = True
        failed = np.zeros(len(words), bool)
        failed[word[wrong]] = True
        failed[np.bincount(word, self.width[ids], len(words)) != np.diff(ends, prepend=0)] = True

        merged = {k: [t.id for t in self.merger.tokenize(words[k])] for k in np.flatnonzero(failed)}
        good = ~failed[word]
        exact = [*((owners[k], k, v) for k, v in merged.items()), *((k, -1, v) for k, v in whole.items())]
        piece_of = np.concatenate([owners[word[good]], np.repeat([e[0] for e in exact], [len(e[2]) for e in exact]).astype(np.int64)])
        word_of = np.concatenate([word[good], np.repeat([e[1] for e in exact], [len(e[2]) for e in exact]).astype(np.int64)])
        every = np.concatenate([ids[good], np.array([i for e in exact for i in e[2]], np.int64)])
        order = np.lexsort((word_of, piece_of))
        return every[order], np.bincount(piece_of, minlength=len(pieces))

    def decode(self, ids: np.ndarray) -> str:
        """The tokens' strings with a space between them: this vocabulary's file names no decoder."""
        return " ".join(map(self.strings.__getitem__, ids.tolist()))


def pieces(text: str) -> list[str]:
    """The parts between white space; Python alone also counts four control characters as white space."""
    if any(c in text for c in "\x1c\x1d\x1e\x1f"):
        return [p for p in regex.split(r"\s+", text) if p]
    return text.split()


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> tuple[WordTokenizer, PieceTable]:
    tokenizer = WordTokenizer(definition)
    return tokenizer, PieceTable(tokenizer.encode_pieces)


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _packed(table: PieceTable, texts: pd.Series) -> list[bytes]:
    ids, lengths = table.ids_of([pieces(t or "") for t in texts])
    blob, ends = ids.astype("<u4").tobytes(), np.cumsum(lengths) * 4
    return [blob[a:b] for a, b in zip(ends - lengths * 4, ends)]


def encode_texts(docs: DataFrame, path: str) -> DataFrame:
    """``docs`` with ``ids``: the token ids of ``text`` as little-endian unsigned 32-bit integers.

    A null or empty text and one of white space alone have no ids. A column of the
    new name is replaced. The vocabulary file is read once, on the driver, and sent along.
    """
    spark = docs.sparkSession
    ship_package(spark)
    bound_batches(spark)
    definition = spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        _, table = _tokenizer(definition.value)
        return pd.Series(_packed(table, texts))

    return docs.select(*[c for c in docs.columns if c != "ids"], encode("text").alias("ids"))


def decode_ids(spark: SparkSession, ids: Column, path: str) -> Column:
    """The text that packed token ids stand for."""
    definition = spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))

    @F.pandas_udf("string")
    def decode(packed: pd.Series) -> pd.Series:
        tokenizer, _ = _tokenizer(definition.value)
        return pd.Series([tokenizer.decode(np.frombuffer(p, "<u4")) for p in packed])

    return decode(ids)


def round_trip(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded`` of every row of ``docs``, encoded and decoded in one pass."""
    spark = docs.sparkSession
    ship_package(spark)
    bound_batches(spark)
    definition = spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))

    @F.pandas_udf("ids binary, decoded string")
    def both(texts: pd.Series) -> pd.DataFrame:
        tokenizer, table = _tokenizer(definition.value)
        packed = _packed(table, texts)
        return pd.DataFrame({"ids": packed, "decoded": [tokenizer.decode(np.frombuffer(p, "<u4")) for p in packed]})

    return docs.select("doc_id", both("text").alias("_both")).select("doc_id", "_both.*")


def token_report(spark: SparkSession, root: str) -> DataFrame:
    """Number of tokens of every document, with checksums of its ids and of the text they decode to."""
    found = round_trip(read_table(spark, root, "documents").select("doc_id", "text"), tokenizer_file("word_bpe_49k.json"))
    return found.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def tokenize_documents(docs: DataFrame, path: str) -> DataFrame:
    """``docs`` with their token ids and the number of them."""
    return encode_texts(docs, path).withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))
