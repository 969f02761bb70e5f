"""Alignment of the tokens that two tokenizers make of the same text.

The places where a token of both ends cut a text into groups: the smallest parts
that both tokenizers cover with whole tokens. They are found by pointer jumping.
Every token points to the token of the other side that overlaps it and reaches
furthest right; following the pointers twice as far in each step brings every
token to the last one of its group, for all tokens of a batch at once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from monthcast.llm.byte_tokens import byte_encoder, token_bytes, words_between_spaces
from monthcast.llm.storage import bound_batches, read_table, stored
from monthcast.llm.word_tokens import tokenizer_file
from monthcast.session import ship_package

#: Most words remembered before the memory is emptied.
MOST_WORDS = 100_000
#: Characters of text that are aligned at once; a longer text is aligned whole.
AT_ONCE = 1 << 19
#: Most pairs of ids whose counts are sent to every task; more are joined by a shuffle.
MOST_SENT_PAIRS = 4_000_000

ALIGNED = "n_a long, n_b long, n_groups long, groups string, links array<struct<pair: long, n: int>>"
BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")


def last_of_group(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every token of both sides the number of the A token that ends its group.

    ``ends_a`` and ``ends_b`` hold the rising places where the tokens of each side
    end; both sides start at 0 and end at the same place.
    """
    n = len(ends_a)
    over_a = np.searchsorted(ends_b, ends_a)  # the B token that covers the last byte
    over_b = np.searchsorted(ends_a, ends_b)
    points = np.concatenate([np.where(ends_b[over_a] > ends_a, n + over_a, np.arange(n)), over_b])
    while True:
        further = points[points]
        if np.array_equal(further, points):
            return points[:n], points[n:]
        points = further


def overlaps(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of overlapping tokens, as numbers of A tokens and of B tokens."""
    first = np.searchsorted(ends_b, np.concatenate([[0], ends_a[:-1]]), side="right")
    count = np.searchsorted(ends_b, ends_a) - first + 1
    a = np.repeat(np.arange(len(ends_a)), count)
    return a, np.arange(len(a)) - np.repeat(np.cumsum(count) - count - first, count)


def _portions(texts: list[str | None]) -> Iterator[slice]:
    """Slices of ``texts`` that hold about ``AT_ONCE`` characters each."""
    start = held = 0
    for stop, text in enumerate(texts, 1):
        held += len(text or "")
        if held >= AT_ONCE or stop == len(texts):
            yield slice(start, stop)
            start, held = stop, 0


def _gather(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Places of all items of runs that start at ``starts``."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(lengths.sum())


class WordAligner:
    """Aligns the words between spaces, where both tokenizers cut, and remembers them."""

    def __init__(self, byte_definition: str, piece_model: bytes):
        self.encode_a = byte_encoder(byte_definition)
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.bytes_a = token_bytes(byte_definition)
        size = self.pieces.get_piece_size()
        self.bytes_b = [self._piece_bytes(self.pieces.id_to_piece(i)) for i in range(size)]
        self.width_a = np.zeros(1 + max(self.bytes_a), np.int64)
        self.width_a[list(self.bytes_a)] = [len(b) for b in self.bytes_a.values()]
        self.width_b = np.array([len(b) for b in self.bytes_b])
        # Each id as a decimal number with the sign that follows it.
        self.most = max(len(self.width_a), size)
        self.numbers = [f"{i}{sign}" for sign in ",|;" for i in range(self.most)]
        self.digits = np.array([len(s) for s in self.numbers])
        self._clear()

    @staticmethod
    def _piece_bytes(piece: str) -> bytes:
        byte = BYTE_PIECE.fullmatch(piece)
        return bytes([int(byte[1], 16)]) if byte else piece.replace("▁", " ").encode()

    def _clear(self) -> None:
        self.place: dict[str, int] = {}
        self.text: list[str] = []
        self.sizes = np.empty((5, 0), np.int64)  # tokens of A, of B, groups, links, whether bytes differ
        self.start = np.empty(0, np.int64)
        self.links = np.empty(0, np.int64)

    def _learn(self, words: list[str]) -> None:
        spaced = [" " + word for word in words]
        a, n_a = self.encode_a(spaced)
        found = self.pieces.encode(words, num_threads=1)
        # A word that the pieces don't give back has no tokens on either side, and a mark.
        other = [b"".join([self.bytes_b[i] for i in ids]) != word.encode() for ids, word in zip(found, spaced)]
        for k in np.flatnonzero(other):
            found[k] = []
        n_b = np.fromiter(map(len, found), np.int64, len(found))
        b = np.fromiter((i for ids in found for i in ids), np.int64, int(n_b.sum()))
        owner_a = np.repeat(np.arange(len(words)), n_a)
        fit = ~np.array(other, bool)
        a, owner_a = a[fit[owner_a]].astype(np.int64), owner_a[fit[owner_a]]
        owner_b = np.repeat(np.arange(len(words)), n_b)
        ends_a, ends_b = np.cumsum(self.width_a[a]), np.cumsum(self.width_b[b])
        group_a, group_b = last_of_group(ends_a, ends_b) if len(a) else (a, b)
        link_a, link_b = overlaps(ends_a, ends_b) if len(a) else (a, b)

        # All ids by group, those of A first, each with the sign after it.
        group, side = np.concatenate([group_a, group_b]), np.repeat([0, 1], [len(a), len(b)])
        order = np.lexsort((side, group))
        group, side, owner = group[order], side[order], np.concatenate([owner_a, owner_b])[order]
        sign = np.full(len(group), 2)
        sign[:-1][group[1:] == group[:-1]] = 1
        sign[:-1][(group[1:] == group[:-1]) & (side[1:] == side[:-1])] = 0
        written = sign * self.most + np.concatenate([a, b])[order]
        line = "".join(map(self.numbers.__getitem__, written.tolist()))
        stops = np.cumsum(np.bincount(owner, self.digits[written], len(words)).astype(np.int64)).tolist()

        known = len(self.place)
        self.place.update(zip(words, range(known, known + len(words))))
        self.text += [line[i:j] for i, j in zip([0, *stops], stops)]
        count = lambda owners: np.bincount(owners, minlength=len(words))
        n_links = count(owner_a[link_a])
        sizes = [count(owner_a), n_b, count(owner[sign == 2]), n_links, ~fit]
        self.start = np.concatenate([self.start, len(self.links) + np.cumsum(n_links) - n_links])
        self.sizes = np.concatenate([self.sizes, np.array(sizes, np.int64)], axis=1)
        self.links = np.concatenate([self.links, a[link_a] << 32 | b[link_b]])

    def align(self, texts: list[str | None]) -> pa.RecordBatch:
        """A row with the columns of ``ALIGNED`` for each text."""
        if len(self.place) > MOST_WORDS:
            self._clear()
        cut = [words_between_spaces(text) if text else [] for text in texts]
        words = [word for text in cut for word in text]
        new = set(words).difference(self.place)
        if new:
            self._learn(list(new))
        places = np.fromiter(map(self.place.__getitem__, words), np.int64, len(words))
        owner = np.repeat(np.arange(len(texts)), list(map(len, cut)))
        broken = np.zeros(len(texts), bool)
        broken[owner[self.sizes[4, places] > 0]] = True
        text = [self.text[p] for p in places.tolist()]
        edges = np.cumsum([0, *map(len, cut)]).tolist()
        groups = ["" if bad else "".join(text[i:j])[:-1] for bad, i, j in zip(broken.tolist(), edges, edges[1:])]

        # A word that a text repeats gives its links once, with the number of times.
        keep = ~broken[owner]
        size = len(self.place)
        once, times = np.unique(owner[keep] * size + places[keep], return_counts=True)
        owner_once, once = np.divmod(once, size)
        lengths = self.sizes[3, once]
        links = self.links[_gather(self.start[once], lengths)]
        offsets = np.concatenate([[0], np.cumsum(np.bincount(owner_once, lengths, len(texts)))]).astype(np.int32)
        pairs = pa.StructArray.from_arrays([links, np.repeat(times, lengths).astype(np.int32)], ["pair", "n"])
        total = lambda row: pa.array(np.bincount(owner[keep], self.sizes[row, places[keep]], len(texts)).astype(np.int64))
        return pa.RecordBatch.from_arrays(
            [total(0), total(1), total(2), pa.array(groups, pa.string()), pa.ListArray.from_arrays(offsets, pairs)],
            ["n_a", "n_b", "n_groups", "groups", "links"],
        )


@lru_cache(maxsize=1)
def _aligner(byte_definition: str, piece_model: bytes) -> WordAligner:
    return WordAligner(byte_definition, piece_model)


def align_texts(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """How a byte-level tokenizer (A) and a piece tokenizer (B) cut every text of ``docs``.

    Each text is read with one space before it, which the pieces add by themselves.
    A row for each row of ``docs``: ``doc_id``; ``n_a``, ``n_b`` and ``n_groups``;
    ``groups``, the ids of both sides in order, as in ``7,8|9;10|11,12``; ``links``,
    the overlapping pairs of tokens as A's id times 2^32 plus B's, with ``n``, how
    often. An entry of ``links`` may come again. A null or empty text, and one that
    the pieces don't give back byte for byte, has no tokens. Other columns are left
    out; rows that share an id, or have none, stay apart.
    """
    spark = docs.sparkSession
    ship_package(spark)
    bound_batches(spark)
    send = spark.sparkContext.broadcast
    definition, model = send(Path(byte_file).read_text(encoding="utf-8")), send(Path(piece_file).read_bytes())

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(definition.value, model.value)
        for batch in batches:
            texts = batch["text"].to_pylist()
            for part in _portions(texts):
                found = aligner.align(texts[part])
                ids = batch["doc_id"][part]
                yield pa.RecordBatch.from_arrays([ids, *found.columns], ["doc_id", *found.schema.names])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(align, f"doc_id {id_type}, {ALIGNED}")


def count_pairs(links: DataFrame) -> DataFrame:
    """``pair``, its ``total`` over all rows and whether it is the ``best`` of its B id, ties included.

    ``links`` has the columns ``pair`` and ``n``. There are at most as many pairs as
    the two vocabularies allow, however many texts there are.
    """
    same_b = Window.partitionBy(F.col("pair").bitwiseAND(F.lit((1 << 32) - 1)))
    totals = links.groupBy("pair").agg(F.sum("n").alias("total"))
    return totals.withColumn("best", F.col("total") == F.max("total").over(same_b))


def score_links(aligned: DataFrame) -> DataFrame:
    """``aligned``, as :func:`align_texts` returns it, with what its links are worth in all texts.

    ``n_links`` counts a text's links, ``n_best`` those whose pair is the most frequent
    of its B id, and ``count_sum`` adds up the totals of their pairs. ``links`` is left out.
    """
    rows = stored(aligned.withColumn("_row", F.monotonically_increasing_id()), "aligned-texts", compression="zstd")
    links = rows.select("_row", F.explode("links").alias("link")).select("_row", "link.*")
    totals = stored(count_pairs(links), "pair-totals")
    if totals.count() <= MOST_SENT_PAIRS:
        totals = F.broadcast(totals)
    worth = links.join(totals, "pair").groupBy("_row").agg(
        F.sum("n").alias("n_links"), F.sum(F.when(F.col("best"), F.col("n"))).alias("n_best"),
        F.sum(F.col("n") * F.col("total")).alias("count_sum"),
    )
    return rows.drop("links").join(worth, "_row", "left").drop("_row").na.fill(0, ["n_links", "n_best", "count_sum"])


def alignment_report(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two public vocabularies line up in every document."""
    docs = read_table(spark, root, "documents")
    aligned = align_texts(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    found = score_links(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
