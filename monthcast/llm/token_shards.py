"""Token files: a wavelet matrix for each shard of a corpus.

A shard holds the ids of consecutive documents as one plane of bits for each bit
of an id, the highest first. Each plane is ordered by the bits above it, which
makes the planes enough to read any token, count a token before a place and find
its occurrences without unpacking the shard. Shards are rows of Parquet files, so
Spark's own commit protocol covers lost executors and any store can hold them.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from monthcast.llm.byte_tokens import byte_encoder
from monthcast.llm.pieces import PieceTable
from monthcast.llm.storage import bound_batches, read_table, text_or_empty
from monthcast.llm.word_tokens import tokenizer_file
from monthcast.session import shared_dir, ship_package

#: Ids after which a shard ends with the current document.
SHARD_IDS = 1 << 20
#: Characters of text for each task that writes shards.
TASK_CHARACTERS = 1 << 24
#: Bytes of a plane between two stored counts of ones.
BLOCK = 64
SHARD_SCHEMA = (
    "part int, turn int, before long, doc_ids array<long>, lengths array<long>, n long, "
    "planes array<binary>, zeros array<long>, counts array<binary>"
)


@dataclass
class WaveletMatrix:
    """``n`` numbers as bit planes, with the zeros of each plane and counts of ones before every block."""

    n: int
    planes: list[bytes]
    zeros: list[int]
    counts: list[bytes]

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        planes, zeros, counts = [], [], []
        highest = int(ids.max(initial=0))
        order = ids.astype(np.uint16 if highest < 1 << 16 else np.uint32)
        for bit in reversed(range(max(1, highest.bit_length()))):
            ones = (order & order.dtype.type(1 << bit)) != 0
            low = order.compress(~ones)
            packed = np.packbits(ones)
            inner = np.bitwise_count(np.pad(packed, (0, -len(packed) % BLOCK)).reshape(-1, BLOCK)).sum(axis=1)
            planes.append(packed.tobytes())
            zeros.append(len(low))
            counts.append((np.cumsum(inner) - inner).astype("<u4").tobytes())
            order = np.concatenate([low, order.compress(ones)])
        return cls(len(ids), planes, zeros, counts)

    def unpack(self) -> np.ndarray:
        """All numbers in their first order."""
        order = np.zeros(self.n, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for bit, (plane, zeros) in enumerate(zip(reversed(self.planes), reversed(self.zeros))):
            ones = np.unpackbits(np.frombuffer(plane, np.uint8), count=self.n).view(bool)
            above = np.empty_like(order)
            above[np.flatnonzero(~ones)] = order[:zeros]
            above[np.flatnonzero(ones)] = order[zeros:] | order.dtype.type(1 << bit)
            order = above
        return order

    def _ones(self, level: int, place: int) -> int:
        """Ones of a plane before ``place``."""
        byte, rest = divmod(place, 8)
        block = byte // BLOCK
        stored = np.frombuffer(self.counts[level], "<u4")
        if block >= len(stored):  # the place after the last full block
            block = len(stored) - 1
        if block < 0:
            return 0
        plane = self.planes[level]
        inner = int.from_bytes(plane[block * BLOCK : byte]).bit_count()
        return int(stored[block]) + inner + ((plane[byte] >> (8 - rest)).bit_count() if rest else 0)

    def access(self, place: int) -> int:
        """The number at ``place``."""
        found = 0
        for level in range(len(self.planes)):
            ones = self._ones(level, place)
            bit = self.planes[level][place // 8] >> (7 - place % 8) & 1
            place = self.zeros[level] + ones if bit else place - ones
            found = found << 1 | bit
        return found

    def _range(self, number: int, stop: int) -> tuple[int, int]:
        """Where the occurrences of ``number`` before ``stop`` lie below the last plane."""
        start = 0
        if number >> len(self.planes):
            return 0, 0
        for level in range(len(self.planes)):
            a, b = self._ones(level, start), self._ones(level, stop)
            if number >> (len(self.planes) - 1 - level) & 1:
                start, stop = self.zeros[level] + a, self.zeros[level] + b
            else:
                start, stop = start - a, stop - b
        return start, stop

    def count(self, number: int, stop: int | None = None) -> int:
        """Occurrences of ``number`` before ``stop``, or all of them."""
        start, end = self._range(number, self.n if stop is None else stop)
        return end - start

    def find(self, number: int, turn: int) -> int:
        """The place of occurrence ``turn`` of ``number``, counted from 0."""
        start, stop = self._range(number, self.n)
        if not 0 <= turn < stop - start:
            raise IndexError(turn)
        place = start + turn
        for level in reversed(range(len(self.planes))):
            one = place >= self.zeros[level]
            wanted = place - self.zeros[level] if one else place
            low, high = 0, self.n - 1
            while low < high:  # the first place with more than ``wanted`` such bits up to it
                middle = (low + high) // 2
                ones = self._ones(level, middle + 1)
                if (ones if one else middle + 1 - ones) > wanted:
                    high = middle
                else:
                    low = middle + 1
            place = low
        return place


#: Texts with other white space beside a space, which can't be cut at every space.
ODD_SPACES = r"^ |  |[\s\pZ\x0B\x1C-\x1F\x{85}] [\s\pZ\x0B\x1C-\x1F\x{85}]| $"


def encode_texts(table: PieceTable, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All ids of the texts in one array and the number of ids of each text.

    A text is cut before every space, where no token crosses; the few that don't
    allow it are pieces of their own. Only the distinct words of a batch are looked up.
    """
    table.make_room()
    whole = pc.match_substring_regex(texts, ODD_SPACES)
    cut = pc.split_pattern(pc.if_else(whole, "", texts), " ")
    words = cut.flatten().dictionary_encode()
    sizes = pc.list_value_length(cut).to_numpy()
    spaced = pc.binary_join_element_wise("", words.dictionary, " ")
    places = table.places(spaced.to_numpy(zero_copy_only=False).tolist())[words.indices.to_numpy()]
    first = pc.if_else(whole, texts, pc.list_element(cut, 0))
    places[np.cumsum(sizes) - sizes] = table.places(first.to_pylist())
    return table.joined(places, sizes)


@lru_cache(maxsize=2)
def _pieces(definition: str) -> PieceTable:
    """Ids of pieces; those that hold the string of a special token, which stands for that token, by the library."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    library = Tokenizer.from_str(definition)
    library.no_truncation()
    library.no_padding()
    special = re.compile("|".join(re.escape(t.content) for t in library.get_added_tokens_decoder().values()) or r"\Z.")
    plain = byte_encoder(definition)

    def encode(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        marked = {k: piece for k, piece in enumerate(pieces) if special.search(piece)} if special.search("".join(pieces)) else {}
        ids, lengths = plain([piece if k not in marked else "" for k, piece in enumerate(pieces)] if marked else pieces)
        if marked:
            found = [library.encode(piece, add_special_tokens=False).ids for piece in marked.values()]
            places, sizes = list(marked), list(map(len, found))
            ids = np.insert(ids, np.repeat(np.cumsum(lengths)[places], sizes), [i for one in found for i in one])
            lengths[places] = sizes
        return ids, lengths

    return PieceTable(encode)


def write_shards(docs: DataFrame, path: str, folder: str, end_id: int) -> None:
    """Encode ``text``, end each document with ``end_id`` and write shards in ascending order of ``doc_id``.

    Rows without an id come first, rows that share an id in the order of their
    texts. A null text is empty and has only the end id. Documents are dealt to
    tasks by ranges of ids; a shard never ends within a document.
    """
    spark = docs.sparkSession
    ship_package(spark)
    bound_batches(spark)
    definition = spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = _pieces(definition.value)
        part, turn, before = TaskContext.get().partitionId(), 0, 0
        ids: list[np.ndarray] = []
        lengths: list[int] = []
        names: list[int | None] = []
        held = 0

        def shard() -> pd.DataFrame:
            made = WaveletMatrix.of(np.concatenate(ids))
            row = (part, turn, before, names, lengths, made.n, made.planes, made.zeros, made.counts)
            return pd.DataFrame([row], columns=["part", "turn", "before", "doc_ids", "lengths", "n", "planes", "zeros", "counts"])

        for batch in batches:
            found, counts = encode_texts(table, pa.array(batch["text"], pa.string()))
            found = np.insert(found, np.cumsum(counts), end_id)
            counts = counts + 1
            stops = np.cumsum(counts)
            done = 0
            while done < len(counts):
                first = stops[done] - counts[done]
                last = min(int(np.searchsorted(stops, first + SHARD_IDS - held)), len(counts) - 1)
                ids.append(found[first : stops[last]])
                lengths += counts[done : last + 1].tolist()
                names += [None if pd.isna(d) else int(d) for d in batch["doc_id"].iloc[done : last + 1]]
                held += int(stops[last] - first)
                done = last + 1
                if held >= SHARD_IDS:
                    yield shard()
                    ids, lengths, names, held, turn, before = [], [], [], 0, turn + 1, before + held
        if lengths:
            yield shard()

    texts = docs.select("doc_id", text_or_empty().alias("text"))
    characters = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    tasks = max(spark.sparkContext.defaultParallelism, -(-characters // TASK_CHARACTERS))
    ordered = texts.repartitionByRange(tasks, "doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInPandas(encode, SHARD_SCHEMA).write.parquet(folder)


def read_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shards of a folder with ``start``: the ids in all shards before."""
    shards = spark.read.schema(SHARD_SCHEMA).parquet(folder)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = shards.groupBy("part").agg(F.sum("n").alias("n"))  # a row for each task that wrote shards
    starts = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_start"))
    return shards.join(F.broadcast(starts), "part").withColumn("start", F.col("_start") + F.col("before")).drop("_start", "before")


def shard_documents(shards: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` of every document, from the planes of its shard."""

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids = WaveletMatrix(row.n, list(row.planes), list(row.zeros), []).unpack().astype("<u4")
                stops = np.cumsum(row.lengths)
                starts = stops - row.lengths
                yield pd.DataFrame({
                    "doc_id": pd.array(row.doc_ids, dtype="Int64"), "start": row.start + starts, "n_tokens": row.lengths,
                    "ids_crc32": [zlib.crc32(ids[a:b]) for a, b in zip(starts, stops)],
                })

    columns = shards.select("doc_ids", "lengths", "n", "planes", "zeros", "start")
    return columns.mapInPandas(unpack, "doc_id long, start long, n_tokens long, ids_crc32 long")


def find_token(shards: DataFrame, number: int) -> DataFrame:
    """Where a token occurs: ``doc_id`` and ``place``, the ids before it in its document.

    Shards without it are told by their counts alone; in the others each occurrence is
    followed up through the planes, and no shard is unpacked.
    """

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                matrix = WaveletMatrix(row.n, list(row.planes), list(row.zeros), list(row.counts))
                places = np.array([matrix.find(number, turn) for turn in range(matrix.count(number))], np.int64)
                stops = np.cumsum(row.lengths)
                owner = np.searchsorted(stops, places, side="right")
                ids = pd.array(row.doc_ids, dtype="Int64")[owner]
                yield pd.DataFrame({"doc_id": ids, "place": places - (stops - row.lengths)[owner]})

    return shards.select("doc_ids", "lengths", "n", "planes", "zeros", "counts").mapInPandas(search, "doc_id long, place long")


def token_file_report(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files, read them back and report where each document lies."""
    folder = shared_dir(spark, "token-shards")
    write_shards(read_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"), folder, end_id=2)
    return shard_documents(read_shards(spark, folder))
