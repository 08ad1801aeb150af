"""Hard negatives: for an anchor and a positive, the rows of other labels that score just below the positive.

Scores are inner products. One more component gives all vectors the same length, so that a window of scores is
an annulus around the anchor, and a multiway hyperplane tree finds the rows in it:

* A node has up to 16 split points, and a row belongs to the nearest one. The split points come from a sample of
  at most 4,096 rows (the smallest hashes of vec_id), taken far apart from each other.
* Each split point knows the least and greatest distance from it to the rows under each of its siblings. These
  ranges cover all rows, not the sample. With the anchor's own distance to the split point they bound how near
  and how far those rows can be; siblings that cannot reach the annulus are passed over.
* The leaves that are left are searched row by row, so nothing is missed. Rows of the sample that lie in a window
  raise its lower end beforehand.

Leaves are dealt to blocks of a bounded number of rows. A task holds one block while the anchors that need it
stream by, so very common vectors make more blocks, not larger ones.

Scores are exact where components are whole numbers and sums stay below 2^53.

Rows: those with a null label, a null vector, or a null or non-finite component take no part, nor do rows without
vec_id. Shorter vectors count as if they ended in zeros. Rows repeated in full count once; rows that share a
vec_id but differ each count as candidates, and as anchors only the least of them. Equal scores are ordered by
vec_id. Anchors without positives, and positives without negatives, give no rows. Other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderlake.llm.common import hold_and_stream, map_batches, stored
from tenderlake.session import cut_lineage

SAMPLE, SPLITS, LEAF_SAMPLE = 4096, 16, 256
BLOCK_ROWS = 4096
#: Distances are rounded; ranges are widened by this share of the greatest length.
SLACK = 1e-6

VECTOR = "vec_id long, label int, vector binary"
QUERY = "anchor long, own int, at binary, lows array<double>, highs array<double>"


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, label, embedding) of the rows that take part."""
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("int"), F.col("embedding").cast("array<double>")).filter(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & sound)


def matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(-1, width)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * (a @ b.T)
    return np.sqrt(np.maximum(squares, 0))


@dataclass
class Node:
    """Split points, what lies under each (a node's number, or -1 - leaf), and per pair (split point, sibling) the range of distances."""
    points: np.ndarray
    under: list[int]
    least: np.ndarray = field(init=False)
    most: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        self.least, self.most = (np.full((len(self.under),) * 2, end) for end in (np.inf, -np.inf))


class HyperplaneTree:
    """Vectors have one component more than the rows, which brings them all to the length ``reach``."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray, reach: float) -> None:
        self.ids, self.labels, self.rows, self.reach = ids, labels, rows, reach
        self.nodes: list[Node] = []
        self.leaves = 0
        self.blocks: dict[int, int] = {}
        self.root = self.grow(self.lifted(rows))

    @property
    def width(self) -> int:
        return self.rows.shape[1]

    def lifted(self, rows: np.ndarray) -> np.ndarray:
        return np.column_stack((rows, np.sqrt(np.maximum(self.reach ** 2 - (rows * rows).sum(1), 0))))

    def grow(self, rows: np.ndarray) -> int:
        points = [rows[0]] if len(rows) >= LEAF_SAMPLE else []
        nearest = np.full(len(rows), np.inf)
        while points and len(points) < SPLITS:
            nearest = np.minimum(nearest, distances(rows, points[-1][None])[:, 0])
            if nearest.max() <= SLACK * self.reach:
                break
            points.append(rows[nearest.argmax()])
        if len(points) < 2:
            self.leaves += 1
            return -self.leaves
        at = len(self.nodes)
        self.nodes.append(node := Node(np.array(points), [0] * len(points)))
        closest = distances(rows, node.points).argmin(1)
        node.under = [self.grow(rows[closest == k]) for k in range(len(points))]
        return at

    def descend(self, rows: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Per node that rows pass: its number, those rows, their distances to its split points, and the nearest one."""
        todo = [(self.root, np.arange(len(rows)))]
        while todo:
            at, members = todo.pop()
            if at >= 0 and len(members):
                far = distances(rows[members], self.nodes[at].points)
                closest = far.argmin(1)
                yield at, members, far, closest
                todo += [(under, members[closest == k]) for k, under in enumerate(self.nodes[at].under)]

    def leaves_of(self, rows: np.ndarray) -> np.ndarray:
        leaf = np.zeros(len(rows), np.int64)
        for at, members, _, closest in self.descend(self.lifted(rows)):
            leaf[members] = -1 - np.array(self.nodes[at].under)[closest]
        return leaf

    def visits(self, anchors: np.ndarray, near: np.ndarray, far: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """The leaves that can hold rows between the distances ``near`` and ``far`` (one column per window), and for which anchors."""
        anchors, slack = np.column_stack((anchors, np.zeros(len(anchors)))), SLACK * self.reach
        todo = [(self.root, np.arange(len(anchors)))]
        while todo:
            at, members = todo.pop()
            if at < 0:
                yield -1 - at, members
                continue
            node, own = self.nodes[at], distances(anchors[members], self.nodes[at].points)
            for k, under in enumerate(node.under):
                closest = np.maximum(own - node.most[:, k], node.least[:, k] - own).max(1) - slack
                farthest = (own + node.most[:, k]).min(1) + slack
                meets = ((closest[:, None] <= far[members]) & (farthest[:, None] >= near[members])).any(1)
                if meets.any():
                    todo.append((under, members[meets]))


def first_ones(scores: np.ndarray, fits: np.ndarray, low: float, high: float, most: int) -> np.ndarray:
    """Places of the ``most`` highest scores from ``low`` to ``high`` among those that fit; of equal ones, the first."""
    places = np.flatnonzero(fits & (scores >= low) & (scores <= high))
    if len(places) > most:
        places = places[scores[places] >= np.partition(scores[places], -most)[-most]]
    return places[np.argsort(-scores[places], kind="stable")[:most]]


def plant(rows: DataFrame) -> tuple[HyperplaneTree, DataFrame]:
    """The tree over ``rows`` (see ``usable``), and the rows with their leaf and block."""
    size = rows.agg(F.max(F.size("embedding")), F.max(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x))).first()
    width, reach = max(size[0] or 0, 1), float(size[1] or 0) ** 0.5
    padded = rows.withColumn("embedding", F.slice(F.concat("embedding", F.array_repeat(F.lit(0.0), width)), 1, width))
    chosen = padded.orderBy(F.xxhash64("vec_id"), "vec_id", "label", "embedding").limit(SAMPLE).distinct().toPandas().sort_values("vec_id")
    tree = HyperplaneTree(chosen.vec_id.to_numpy(np.int64), chosen.label.to_numpy(np.int64), np.array(chosen.embedding.tolist(), np.float64).reshape(-1, width), reach)
    sent = rows.sparkSession.sparkContext.broadcast(tree)

    def place(batch: pa.RecordBatch) -> Iterable[tuple]:
        vectors = np.array(batch.column("embedding").flatten()).reshape(-1, width)
        return zip(sent.value.leaves_of(vectors).tolist(), *(batch.column(c).to_pylist() for c in ("vec_id", "label")), (v.tobytes() for v in vectors), strict=True)

    placed = stored(map_batches(padded, place, f"leaf int, {VECTOR}"), "placed-vectors")

    def measure(batch: pa.RecordBatch) -> Iterator[tuple]:
        for at, _, far, closest in sent.value.descend(sent.value.lifted(matrix(batch.column("vector"), width))):
            for k in np.unique(closest).tolist():
                yield at, k, far[closest == k].min(0).tolist(), far[closest == k].max(0).tolist()

    ranges = map_batches(placed, measure, "node int, under int, least array<double>, most array<double>")
    ranges = ranges.select("node", "under", F.posexplode(F.arrays_zip("least", "most"))).groupBy("node", "under", "pos").agg(F.min("col.least"), F.max("col.most"))
    for at, under, point, least, most in ranges.collect():
        tree.nodes[at].least[point, under], tree.nodes[at].most[point, under] = least, most
    tree.blocks = {leaf: -(-n // BLOCK_ROWS) for leaf, n in placed.groupBy("leaf").count().collect()}
    counts = F.create_map(*(F.lit(x) for pair in tree.blocks.items() for x in pair)) if tree.blocks else F.create_map(F.lit(0), F.lit(1))
    return tree, placed.withColumn("block", F.pmod(F.xxhash64("vec_id"), counts[F.col("leaf")]).cast("int"))


def search(tree: Broadcast, placed: DataFrame, queries: DataFrame, same_label: bool, most: int) -> DataFrame:
    """(anchor, window, found, score, place): per window of ``queries``, the ``most`` best rows of the anchor's label, or of all others."""
    def route(batch: pa.RecordBatch) -> Iterator[tuple]:
        t: HyperplaneTree = tree.value
        anchors, own, at = batch.column("anchor").to_numpy(), batch.column("own").to_numpy(), matrix(batch.column("at"), t.width)
        lows, highs = (batch.column(c).to_pylist() for c in ("lows", "highs"))
        for row in range(len(at)):
            scores = t.rows @ at[row]
            fits = ((t.labels == own[row]) == same_label) & (t.ids != anchors[row])
            for w, (low, high) in enumerate(zip(lows[row], highs[row], strict=True)):
                best = first_ones(scores, fits, low, high, most)
                if len(best) == most:
                    lows[row][w] = scores[best[-1]]
        windows = max(map(len, lows))
        squares = (at * at).sum(1)[:, None] + t.reach ** 2
        near, far = (np.sqrt(np.maximum(squares - 2 * np.array([[*row, *[none] * (windows - len(row))] for row in ends]), 0)) for ends, none in ((highs, -np.inf), (lows, np.inf)))
        for leaf, members in t.visits(at, near, far):
            for k in members.tolist():
                for block in range(t.blocks.get(leaf, 0)):
                    yield leaf, block, int(anchors[k]), int(own[k]), at[k].tobytes(), lows[k], highs[k]

    def answer(block: pa.Table, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ids, labels, vectors = zip(*sorted(set(zip(*(block.column(c).to_pylist() for c in ("vec_id", "label", "vector")), strict=True))), strict=True)
        ids, labels, vectors = np.array(ids), np.array(labels), np.frombuffer(b"".join(vectors), np.float64).reshape(len(ids), -1)
        for first in range(0, batch.num_rows, 256):
            part, out = batch.slice(first, 256), []
            anchors, own = part.column("anchor").to_numpy(), part.column("own").to_numpy()
            lows, highs = (part.column(c).to_pylist() for c in ("lows", "highs"))
            for row, scores in enumerate(matrix(part.column("at"), vectors.shape[1]) @ vectors.T):
                fits = ((labels == own[row]) == same_label) & (ids != anchors[row])
                for w, (low, high) in enumerate(zip(lows[row], highs[row], strict=True)):
                    best = first_ones(scores, fits, low, high, most)
                    out.append((np.full(len(best), anchors[row]), np.full(len(best), w, np.int32), ids[best], scores[best]))
            yield pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*out, strict=True)], names=["anchor", "window", "found", "score"])

    routed = map_batches(queries, route, f"leaf int, block int, {QUERY}")
    found = hold_and_stream(placed, routed, ["leaf", "block"], answer, "anchor long, window int, found long, score double")
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "found")
    return found.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= most)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_per_cent: int = 80) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the anchors among ``vectors`` (vec_id, label, embedding).

    An anchor's positives are its best rows of the same label. The negatives of a positive are the best rows of
    other labels that score from ``least_per_cent`` per cent of the positive's score up to that score.
    """
    tree, placed = plant(usable(vectors))
    sent = vectors.sparkSession.sparkContext.broadcast(tree)
    anchors = placed.filter(is_anchor).groupBy(F.col("vec_id").alias("anchor")).agg(F.min(F.struct("label", "vector")).alias("least"))
    anchors = cut_lineage(anchors.select("anchor", F.col("least.label").alias("own"), F.col("least.vector").alias("at")))

    whole = anchors.withColumns({"lows": F.array(F.lit(float("-inf"))), "highs": F.array(F.lit(float("inf")))})
    near = cut_lineage(search(sent, placed, whole, True, positives).select("anchor", F.struct("place", "found", "score").alias("p")))
    chosen = near.groupBy("anchor").agg(F.sort_array(F.collect_list("p")).alias("p"))
    windows = anchors.join(chosen, "anchor").select("anchor", "own", "at", F.transform("p.score", lambda s: s * least_per_cent / 100).alias("lows"), F.col("p.score").alias("highs"))
    found = search(sent, placed, windows, False, negatives)
    return found.join(near, (near.anchor == found.anchor) & (near.p.place == found.window + 1)).select(
        found.anchor.alias("anchor_id"), F.col("p.found").alias("positive_id"), F.col("place").cast("int").alias("rank"), F.col("found").alias("negative_id"),
        F.col("p.score").alias("positive_score"), F.col("score").alias("negative_score"))
