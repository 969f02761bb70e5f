"""Near-duplicate vectors by product quantisation.

A vector's place in the coarse index is a cell: the nearest centroid of its first
half and that of its second half. Every vector leaves short codes of what remains,
one number for each small group of dimensions, in the lists of its nearest cells.
It then searches the list of its own cell: a table of distances from its exact
values to all codewords turns each code into a distance by look-ups alone. The
code's own error is known, so a pair can be passed over only if it is too far
apart. What is left is compared exactly.

Large groups need no search. Two vectors within half the allowed angle of a common
centre are linked for certain, so a group around a centre is counted and joined as
a whole, however many rows it holds. Centres lie so far apart that no link joins
two of these groups directly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthcast.llm.components import connected_components
from monthcast.llm.storage import read_table, stored
from monthcast.session import ship_package

#: Vectors that the index learns from, drawn by a hash of their ids.
SAMPLE = 16_384
#: Of the sample, those tried as centres of large groups, and the neighbours that make one.
TRIED, CROWD = 4096, 16
#: Vectors wanted in a cell, and the sampled vectors that each centroid needs.
PER_CELL, PER_CENTROID = 32, 32
#: Cells that list a vector, from the nearest ones of each half.
LISTED, NEAREST = 12, 6
#: Dimensions that share a codeword, and codewords for each such group.
WIDTH, CODEWORDS = 4, 256
#: Vectors of a cell that search together.
BLOCK = 4096


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows of length 1, in double precision."""
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances of all points to all centroids."""
    return np.maximum((points**2).sum(1)[:, None] - 2 * points @ centroids.T + (centroids**2).sum(1), 0)


def _centroids(points: np.ndarray, number: int, passes: int = 10) -> np.ndarray:
    """Centroids by Lloyd's method from evenly spaced points; one that loses all points stays."""
    found = points[np.linspace(0, len(points) - 1, min(number, len(points))).astype(int)].copy()
    for _ in range(passes):
        nearest = _distances(points, found).argmin(1)
        sizes = np.bincount(nearest, minlength=len(found))
        sums = np.stack([np.bincount(nearest, column, len(found)) for column in points.T], axis=1)
        found[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return found


@dataclass
class VectorIndex:
    """What the sample teaches: centres of large groups, centroids of both halves and codewords."""

    cosine: float
    centres: np.ndarray
    halves: list[np.ndarray]
    codewords: list[np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, rows: int, cosine: float) -> VectorIndex:
        """Learn from unit vectors; ``rows`` is the size of the whole table."""
        number = int(np.clip(math.sqrt(rows / PER_CELL), 1, max(1, len(sample) // PER_CENTROID)))
        middle = (sample.shape[1] + 1) // 2
        halves = [_centroids(half, number) for half in (sample[:, :middle], sample[:, middle:])]
        made = cls(cosine, cls._centres(sample, cosine), halves, [])
        own = np.stack([_distances(half, c).argmin(1) for half, c in zip((sample[:, :middle], sample[:, middle:]), halves)], axis=1)
        rest = sample - made.middle_of(own[:, 0], own[:, 1])
        made.codewords = [_centroids(rest[:, i : i + WIDTH], CODEWORDS) for i in range(0, sample.shape[1], WIDTH)]
        return made

    @staticmethod
    def _centres(sample: np.ndarray, cosine: float) -> np.ndarray:
        """Middles of crowded places, the most crowded first, each more than twice the allowed angle from the others."""
        apart = math.cos(min(2 * math.acos(cosine), math.pi)) - 1e-9
        tried = sample[:TRIED].astype(np.float32)
        near = np.concatenate([tried[i : i + 512] @ sample.astype(np.float32).T >= cosine for i in range(0, len(tried), 512)])
        crowd = near.sum(1)
        chosen = np.empty((0, sample.shape[1]))
        for k in np.argsort(-crowd, kind="stable"):
            if crowd[k] < CROWD:
                break
            if len(chosen) and (chosen @ sample[k]).max() >= apart:
                continue
            middle = unit(sample[near[k]].mean(0, keepdims=True))
            if not len(chosen) or (chosen @ middle[0]).max() < apart:
                chosen = np.concatenate([chosen, middle])
        return chosen

    def middle_of(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return np.concatenate([self.halves[0][first], self.halves[1][second]], axis=1)

    def group_of(self, vectors: np.ndarray) -> np.ndarray:
        """The centre within half the allowed angle of each vector, or -1."""
        if not len(self.centres):
            return np.full(len(vectors), -1)
        likeness = vectors @ self.centres.T
        return np.where(likeness.max(1) >= math.cos(math.acos(self.cosine) / 2) + 1e-9, likeness.argmax(1), -1)

    def cells_of(self, vectors: np.ndarray) -> np.ndarray:
        """The nearest cells of each vector, its own first."""
        middle, (first, second) = self.halves[0].shape[1], self.halves
        near, far = _distances(vectors[:, :middle], first), _distances(vectors[:, middle:], second)
        a, b = (np.argsort(d, axis=1)[:, :NEAREST] for d in (near, far))
        both = np.take_along_axis(near, a, 1)[:, :, None] + np.take_along_axis(far, b, 1)[:, None, :]
        best = np.argsort(both.reshape(len(vectors), -1), axis=1, kind="stable")[:, :LISTED]
        return np.take_along_axis(a, best // b.shape[1], 1) * len(second) + np.take_along_axis(b, best % b.shape[1], 1)

    def encode(self, vectors: np.ndarray, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of the vectors as seen from the middles of their cells, and the distance that each code is off."""
        rest = vectors - self.middle_of(*np.divmod(cells, len(self.halves[1])))
        codes, off = np.empty((len(rest), len(self.codewords)), np.uint8), np.zeros(len(rest))
        for j, words in enumerate(self.codewords):
            distance = _distances(rest[:, j * WIDTH : (j + 1) * WIDTH], words)
            codes[:, j] = distance.argmin(1)
            off += distance.min(1)
        return codes, np.sqrt(off)

    def search(self, vectors: np.ndarray, cell: int, codes: np.ndarray, off: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of searching vectors and of codes in a cell that may be alike enough."""
        rest = vectors - self.middle_of(*np.divmod(np.array([cell]), len(self.halves[1])))
        distance = np.zeros((len(vectors), len(codes)), np.float32)
        for j, words in enumerate(self.codewords):
            table = _distances(rest[:, j * WIDTH : (j + 1) * WIDTH], words).astype(np.float32)
            distance += table[:, codes[:, j]]
        return np.nonzero(np.sqrt(distance) <= math.sqrt(2 - 2 * self.cosine) + off + 1e-3)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _usable(vector: str = "vector") -> F.Column:
    """Whether a vector has a direction: no nulls, only finite numbers and one that isn't zero."""
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.col(vector).isNotNull() & sound & F.exists(vector, lambda x: x != 0)


def _index_rows(vectors: DataFrame, index: VectorIndex, width: int) -> DataFrame:
    """What each vector puts in the index: a code in every list, and itself as a search in its own cell.

    Members of large groups don't search; their only row of that kind names the group.
    """
    sent = vectors.sparkSession.sparkContext.broadcast(index)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = sent.value
        for batch in batches:
            if not len(batch):
                continue
            ids, values = batch["row"].to_numpy(), unit(_matrix(batch["vector"], width))
            group, cells = index.group_of(values), index.cells_of(values)
            repeated = np.repeat(np.arange(len(ids)), cells.shape[1])
            codes, off = index.encode(values[repeated], cells.ravel())
            yield pa.RecordBatch.from_arrays([
                pa.array(ids[repeated]), pa.array(cells.ravel()), pa.array(np.full(len(repeated), -1)),
                pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(off.astype(np.float32)),
            ], ["row", "cell", "group", "code", "off"])
            own = values.astype(np.float32)
            yield pa.RecordBatch.from_arrays([
                pa.array(ids), pa.array(cells[:, 0]), pa.array(group),
                pa.array([v.tobytes() if g < 0 else b"" for v, g in zip(own, group)], pa.binary()), pa.nulls(len(ids), pa.float32()),
            ], ["row", "cell", "group", "code", "off"])

    return vectors.mapInArrow(rows, "row long, cell long, group long, code binary, off float")


def _candidates(rows: DataFrame, index: VectorIndex) -> DataFrame:
    """Pairs of rows that may be alike enough, each once.

    A cell with very many searches is split; every part gets all codes of the cell.
    """
    searches = rows.where("off is null and group < 0")
    parts = searches.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("long").alias("parts"))
    dealt = rows.where("off is not null or group < 0").join(F.broadcast(parts), "cell")  # at most as many cells as pairs of centroids
    part = F.when(F.col("off").isNull(), F.array(F.pmod(F.xxhash64("row"), "parts"))).otherwise(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    dealt = dealt.select("cell", F.explode(part).alias("part"), "row", "code", "off")
    sent = rows.sparkSession.sparkContext.broadcast(index)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, place, asking, vectors = sent.value, None, [], []
        for batch in batches:
            if not len(batch):
                continue
            cell, part, ids = (batch[c].to_numpy() for c in ("cell", "part", "row"))
            codes, off = batch["code"].to_pylist(), batch["off"].to_numpy(zero_copy_only=False)
            borders = np.flatnonzero((np.diff(cell) != 0) | (np.diff(part) != 0)) + 1
            left, right = [], []
            for i, j in zip([0, *borders], [*borders, len(ids)]):
                if place != (cell[i], part[i]):
                    place, asking, vectors = (cell[i], part[i]), [], []
                first = i + int(np.isnan(off[i:j]).sum())  # the searches of a cell come before its codes
                asking += ids[i:first].tolist()
                vectors += codes[i:first]
                if first == j or not asking:
                    continue
                exact = np.frombuffer(b"".join(vectors), np.float32).reshape(len(vectors), -1)
                listed = np.frombuffer(b"".join(codes[first:j]), np.uint8).reshape(j - first, -1)
                a, b = index.search(exact, int(cell[i]), listed, off[first:j])
                left.append(np.array(asking)[a])
                right.append(ids[first:j][b])
            if left:
                a, b = np.concatenate(left), np.concatenate(right)
                pairs = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)])[:, a != b], axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])

    ordered = dealt.repartition("cell", "part").sortWithinPartitions("cell", "part", F.col("off").isNotNull())
    return ordered.mapInArrow(search, "a long, b long").distinct()


def _confirmed(pairs: DataFrame, vectors: DataFrame, width: int, cosine: float) -> DataFrame:
    """The pairs whose exact cosine is high enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                likeness = (unit(_matrix(batch["left"], width)) * unit(_matrix(batch["right"], width))).sum(1)
                yield batch.select(["a", "b"]).filter(pa.array(likeness >= cosine))

    left = vectors.select(F.col("row").alias("a"), F.col("vector").alias("left"))
    right = vectors.select(F.col("row").alias("b"), F.col("vector").alias("right"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInArrow(compare, "a long, b long")


def near_duplicate_vectors(embeddings: DataFrame, cosine: float = 0.95) -> DataFrame:
    """For every row of ``embeddings`` its links to rows with a cosine of ``cosine`` or more.

    Reads ``vec_id`` and ``embedding`` and returns ``vec_id``; ``n_links``, the other
    rows linked directly; ``component_id``, the smallest ``vec_id`` that links reach;
    ``kept``, whether that is the row's own. Vectors that are null, empty, zero or
    hold nulls or other than finite numbers link with nothing, nor do those whose
    length isn't the most frequent one. Repeated rows are rows of their own and link
    with each other. Other columns are left out. Links can be missed where neither
    vector is listed in the other's cell.
    """
    spark = embeddings.sparkSession
    ship_package(spark)
    rows = stored(embeddings.select(F.monotonically_increasing_id().alias("row"), "vec_id", F.col("embedding").alias("vector")), "vectors")
    sound = rows.where(_usable())
    size = sound.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if size is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    width = size["width"]
    sound = sound.where(F.size("vector") == width).select("row", "vector")
    sample = sound.orderBy(F.xxhash64("row"), "row").limit(SAMPLE).select("vector").toArrow()["vector"].combine_chunks()
    index = VectorIndex.fit(unit(_matrix(sample, width)), size["count"], cosine)

    listed = stored(_index_rows(sound, index, width), "vector-lists")
    members = listed.where("off is null and group >= 0").select("row", "group")
    sizes = F.broadcast(members.groupBy("group").agg((F.count(F.lit(1)) - 1).alias("n")))  # at most a centre for each tried vector
    links = stored(_confirmed(_candidates(listed, index), sound, width, cosine), "vector-links")

    single = links.select(F.explode(F.array("a", "b")).alias("row"), F.lit(1).cast("long").alias("n"))
    counts = single.union(members.join(sizes, "group").select("row", "n")).groupBy("row").agg(F.sum("n").alias("n_links"))
    # A large group hangs together by a node of its own, numbered below all rows.
    edges = links.union(members.select("row", -1 - F.col("group")))
    reached = stored(connected_components(edges).withColumnRenamed("node", "row"), "vector-components")
    lowest = rows.join(reached, "row").groupBy("component").agg(F.min("vec_id").alias("component_id"))
    named = rows.select("row", "vec_id").join(reached.join(lowest, "component"), "row", "left").join(counts, "row", "left")
    component = F.coalesce("component_id", "vec_id")
    return named.select(
        "vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def near_vector_report(spark: SparkSession, root: str) -> DataFrame:
    """Links and components of all stored vectors with a cosine of 0.95 or more."""
    return near_duplicate_vectors(read_table(spark, root, "embeddings"))
