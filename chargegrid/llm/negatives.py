"""Hard negatives: rows of another label that are nearly as close to an anchor as its positives.

Scores are inner products of whole-numbered vectors, so they are exact. One more
coordinate makes all vectors equally long. The score of a row is then a matter
of its distance from the anchor alone, and a window of scores is a ring around
the anchor.

The rows form a tree. Each node has several split points, and a row belongs to
the nearest one. For every two split points the node keeps the smallest and the
largest distance from the one to the rows of the other. With its own distance
from the first, an anchor knows how near and how far those rows can be, and
skips them if no part of its ring lies in between. The top of the tree deals
rows out to tasks, which grow the rest. Leaves are compared row by row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargegrid.llm.staging import staged

CELL_ROWS, MOST_CELLS = 8192, 256
BLOCK_ROWS, BLOCK_ASKS = 32768, 8192
LEAF_ROWS, BRANCHES = 512, 8
SLACK = 1e-6  # rounding of distances, as a part of the vectors' length
LARGEST = 1 << 49  # squared length up to which scores and their order fit whole numbers


class SplitPoints:
    """Split points of a node, with the ranges of distances between each of them and the rows of each."""

    def __init__(self, points: np.ndarray, radius: float):
        self.points, self.radius = points, radius  # points have the extra coordinate
        self.near = np.full((len(points), len(points)), np.inf)
        self.far = np.full((len(points), len(points)), -np.inf)

    def distances(self, vectors: np.ndarray) -> np.ndarray:
        """From each of the extended vectors to each split point."""
        squares = (vectors ** 2).sum(axis=1)[:, None] + self.radius ** 2 - 2 * vectors @ self.points.T
        return np.sqrt(np.maximum(squares, 0))

    def learn(self, distances: np.ndarray, cells: np.ndarray) -> None:
        """Widen the ranges by rows of which the cells are known."""
        for cell in np.unique(cells):
            own = distances[cells == cell]
            self.near[:, cell] = np.minimum(self.near[:, cell], own.min(axis=0))
            self.far[:, cell] = np.maximum(self.far[:, cell], own.max(axis=0))

    def reached(self, distances: np.ndarray, inner: np.ndarray, outer: np.ndarray) -> np.ndarray:
        """Which cells may hold rows in each ring; ``distances`` are those of its centre."""
        slack, out = SLACK * self.radius, np.empty((len(distances), len(self.points)), bool)
        for cell in range(len(self.points)):
            least = np.maximum(distances - self.far[:, cell], self.near[:, cell] - distances).max(axis=1)
            most = (distances + self.far[:, cell]).min(axis=1)
            out[:, cell] = (least <= outer + slack) & (most >= inner - slack)
        return out


class Asks:
    """Questions for the ``k`` best rows with scores from ``low`` to ``high``, and the best found so far."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, same: np.ndarray, low: np.ndarray, high: np.ndarray, radius: float, k: int):
        self.ids, self.labels, self.vectors, self.same, self.high = ids, labels, vectors, same, high
        self.low, self.reach = low, (vectors ** 2).sum(axis=1) + radius ** 2
        self.scores, self.found = np.full((len(ids), k), -np.inf), np.full((len(ids), k), np.iinfo(np.int64).max)

    def rings(self, some: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Inner and outer radius of the ring that can still hold a better row."""
        low = np.maximum(self.low[some], self.scores[some, -1])
        return (np.sqrt(np.maximum(self.reach[some] - 2 * x, 0)) for x in (self.high[some], low))

    def compare(self, some: np.ndarray, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        """Score rows, in the order of their ids, for ``some`` of the questions."""
        k = self.scores.shape[1]
        scores = self.vectors[some, :-1] @ vectors[:, :-1].T
        fits = (labels == self.labels[some, None]) == self.same[some, None]
        fits &= (scores >= self.low[some, None]) & (scores <= self.high[some, None]) & (ids != self.ids[some, None])
        order = np.where(fits, scores.astype(np.int64) * len(ids) + np.arange(len(ids))[::-1], np.iinfo(np.int64).min)
        best = np.argpartition(order, -k, axis=1)[:, -k:] if len(ids) > k else np.broadcast_to(np.arange(len(ids)), order.shape)
        found = np.take_along_axis(fits, best, axis=1)
        scores = np.concatenate([self.scores[some], np.where(found, np.take_along_axis(scores, best, axis=1), -np.inf)], axis=1)
        ids = np.concatenate([self.found[some], np.where(found, ids[best], np.iinfo(np.int64).max)], axis=1)
        order = np.lexsort((ids, -scores))[:, :k]
        self.scores[some], self.found[some] = np.take_along_axis(scores, order, axis=1), np.take_along_axis(ids, order, axis=1)


class Tree:
    """The rows of one task, in the order of their ids."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, radius: float):
        self.rows, self.children = (ids, labels, vectors), []
        if len(ids) > LEAF_ROWS:
            self.splits = SplitPoints(vectors[np.linspace(0, len(ids) - 1, BRANCHES).astype(int)], radius)
            distances = self.splits.distances(vectors)
            cells = distances.argmin(axis=1)
            if np.bincount(cells).max() < len(ids):  # else all are alike
                self.splits.learn(distances, cells)
                self.children = [Tree(ids[cells == c], labels[cells == c], vectors[cells == c], radius) for c in range(BRANCHES)]

    def search(self, asks: Asks, some: np.ndarray) -> None:
        """Answer ``some`` of the questions."""
        if not self.children:
            for at in range(0, len(self.rows[0]), LEAF_ROWS):
                asks.compare(some, *(x[at:at + LEAF_ROWS] for x in self.rows))
            return
        distances = self.splits.distances(asks.vectors[some])
        home = distances.argmin(axis=1)
        for at_home in (True, False):  # what is found at home narrows the ring
            for cell, child in enumerate(self.children):
                own = (home == cell) == at_home
                own[own] = self.splits.reached(distances[own], *asks.rings(some[own]))[:, cell]
                if own.any() and len(child.rows[0]):
                    child.search(asks, some[own])


def _matrix(column: pa.Array) -> np.ndarray:
    """The vectors of one or more rows."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


class Forest:
    """All rows dealt out to the cells of the top split points."""

    def __init__(self, rows: DataFrame, folder: str):
        """``rows`` has ``id``, ``label`` and ``vector``, whose last coordinate makes all equally long."""
        self.folder, self.searches = folder, 0
        count, self.radius = rows.agg(F.count("*"), F.max(F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)))).first()
        want = max(1, min(MOST_CELLS, count // CELL_ROWS))
        chosen = rows.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) <= (1 << 30) * want // max(count, 1)).select("vector").distinct().toArrow()
        if not len(chosen):
            chosen = rows.select("vector").limit(1).toArrow()
        self.splits = splits = SplitPoints(_matrix(chosen["vector"].combine_chunks()) if len(chosen) else np.zeros((1, 1)), self.radius or 0.0)

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                cells = np.concatenate([np.zeros(0, np.int32), *(splits.distances(_matrix(batch.column(2).slice(i, 1024))).argmin(axis=1) for i in range(0, len(batch), 1024))])
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells.astype(np.int32))], ["id", "label", "vector", "cell"])

        def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own = SplitPoints(splits.points, splits.radius)
            for batch in batches:
                for i in range(0, len(batch), 1024):
                    own.learn(own.distances(_matrix(batch.column(0).slice(i, 1024))), batch.column(1).slice(i, 1024).to_numpy())
            point, cell = np.nonzero(np.isfinite(own.near))
            yield pa.RecordBatch.from_pydict({"point": point, "cell": cell, "near": own.near[point, cell], "far": own.far[point, cell]})

        kind = dict(rows.dtypes)["label"]
        self.rows = staged(rows.select("id", "label", "vector").mapInArrow(place, f"id long, label {kind}, vector array<double>, cell int"), folder, "rows")
        known = (self.rows.select("vector", "cell").mapInArrow(ranges, "point long, cell long, near double, far double")
                 .groupBy("point", "cell").agg(F.min("near").alias("near"), F.max("far").alias("far")).toArrow())
        at = known["point"].to_numpy(), known["cell"].to_numpy()
        splits.near[at], splits.far[at] = known["near"].to_numpy(), known["far"].to_numpy()
        self.blocks = staged(self.rows.groupBy("cell").agg(F.ceil(F.count("*") / F.lit(float(BLOCK_ROWS))).cast("int").alias("row_blocks")), folder, "blocks")

    def _visits(self, asks: DataFrame, home: bool) -> DataFrame:
        """Add ``cell`` for each cell that may hold answers: the nearest one, or all others."""
        splits, names = self.splits, asks.columns

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in (batch.slice(i, 1024) for i in range(0, len(batch), 1024)):
                    vectors, low, high = (part.column(names.index(c)) for c in ("vector", "low", "high"))
                    vectors = _matrix(vectors)
                    distances = splits.distances(vectors)
                    reach = (vectors ** 2).sum(axis=1) + splits.radius ** 2
                    inner, outer = (np.sqrt(np.maximum(reach - 2 * x.to_numpy(), 0)) for x in (high, low))
                    cells = splits.reached(distances, inner, outer)
                    nearest = np.arange(len(splits.points)) == distances.argmin(axis=1)[:, None]
                    ask, cell = np.nonzero(cells & (nearest == home))
                    yield pa.RecordBatch.from_arrays([*part.take(pa.array(ask)).columns, pa.array(cell.astype(np.int32))], [*names, "cell"])

        return asks.mapInArrow(run, ", ".join(f"{n} {t}" for n, t in [*asks.dtypes, ("cell", "int")]))

    def _answers(self, visits: DataFrame, k: int) -> DataFrame:
        """The best ``k`` rows that each block of a cell has for each of its visitors."""
        radius = self.radius or 0.0
        guests = visits.groupBy("cell").agg(F.ceil(F.count("*") / F.lit(float(BLOCK_ASKS))).cast("int").alias("ask_blocks"))
        blocks = self.blocks.join(guests, "cell")

        def dealt(table: DataFrame, own: str, other: str, by: list[str]) -> DataFrame:
            return (table.join(F.broadcast(blocks), "cell")  # at most MOST_CELLS rows
                    .withColumns({own: F.pmod(F.xxhash64(*by), F.col(own)).cast("int"), other: F.explode(F.sequence(F.lit(0), F.col(other) - 1))})
                    .withColumn("group", F.struct("cell", "row_blocks", "ask_blocks")).drop("cell", "row_blocks", "ask_blocks"))

        def search(table: pa.Table) -> pa.Table:
            table = table.combine_chunks()
            ids, low, high = (table[c].to_numpy() for c in ("id", "low", "high"))
            about, same = table["about"].fill_null(0).to_numpy(), table["same"].fill_null(False).to_numpy()
            labels = table["label"].combine_chunks().dictionary_encode().indices.to_numpy()
            vectors, is_ask = _matrix(table["vector"].combine_chunks()), table["low"].is_valid().to_numpy()
            rows = np.flatnonzero(~is_ask)
            rows = rows[np.argsort(ids[rows], kind="stable")]
            asks = Asks(ids[is_ask], labels[is_ask], vectors[is_ask], same[is_ask], low[is_ask], high[is_ask], radius, k)
            Tree(ids[rows], labels[rows], vectors[rows], radius).search(asks, np.arange(len(asks.ids)))
            ask, place = np.nonzero(np.isfinite(asks.scores))
            return pa.table({"id": asks.ids[ask], "about": about[is_ask][ask], "found": asks.found[ask, place], "score": asks.scores[ask, place].astype(np.int64)})

        rows = dealt(self.rows, "row_blocks", "ask_blocks", ["id"])
        both = rows.unionByName(dealt(visits, "ask_blocks", "row_blocks", ["id", "about"]), allowMissingColumns=True)
        return both.groupBy("group").applyInArrow(search, "id long, about long, found long, score long")

    def best(self, asks: DataFrame, k: int) -> DataFrame:
        """The ``k`` rows with the highest scores for each question, ties by id: ``id``, ``about``, ``found``, ``score`` and ``rank``.

        ``asks`` has ``id`` and ``about`` (longs that name the question), ``label``,
        ``vector`` (its last coordinate is 0), ``same`` (whether rows must have that
        label or must not), and the lowest and highest score, ``low`` and ``high``.
        """
        self.searches += 1
        name = f"{self.folder}/search_{self.searches}"
        first = staged(self._answers(staged(self._visits(asks, True), name, "home"), k), name, "found_at_home")
        worst = first.groupBy("id", "about").agg(F.min("score").cast("double").alias("worst"), F.count("*").alias("times")).where(F.col("times") == k)
        narrowed = asks.join(worst, ["id", "about"], "left").withColumn("low", F.greatest("low", "worst")).drop("worst", "times")
        rest = self._answers(staged(self._visits(narrowed, False), name, "away"), k)
        rank = F.row_number().over(Window.partitionBy("id", "about").orderBy(F.desc("score"), "found"))
        return staged(first.unionByName(rest).withColumn("rank", rank).where(F.col("rank") <= k), name, "best")


def hard_negatives(vectors: DataFrame, anchors: str, folder: str, positives: int = 5, negatives: int = 3,
                   least: int = 50, most: int = 95, scale: int = 256) -> DataFrame:
    """For each anchor and each of its best positives, the best rows of other labels in a window of scores.

    ``vectors`` has ``vec_id`` (a long), ``embedding`` and ``label``; ``anchors``
    is an SQL condition on them. Components are multiplied by ``scale`` and
    rounded down. A score is the inner product with the anchor; equal ones are
    ranked by ``vec_id``. An anchor's positives are its first ``positives`` other
    rows of the same label. A negative's score is from ``least`` to ``most``
    percent of the positive's, so a positive below zero has none.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``. Rows with a null label or vector, or
    with a component that is null or not finite, take no part. Of rows that share
    an id only one does. Shorter vectors count as if zeros followed. Vectors so
    long that scores would not be exact raise ValueError.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & finite).select(
        F.col("vec_id").cast("long").alias("id"), F.struct("label", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"),
                                                           F.expr(anchors).alias("anchor")).alias("row"))
    rows = staged(usable.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"), folder, "usable")
    square = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)
    largest, width = rows.agg(F.coalesce(F.max(square), F.lit(0.0)), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    if largest > LARGEST:
        raise ValueError("vectors are too long for exact scores")
    padded = F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("vector")))
    forest = Forest(rows.select("id", "label", F.concat(padded, F.array(F.sqrt(F.lit(largest) - square))).alias("vector")), folder)
    asks = rows.where("anchor").select("id", "label", F.concat(padded, F.array(F.lit(0.0))).alias("vector"))
    bound = float(1 << 52)
    near = forest.best(asks.withColumns({"about": F.lit(0).cast("long"), "same": F.lit(True), "low": F.lit(-bound), "high": F.lit(bound)}), positives)
    pairs = near.where("score >= 0").select("id", F.col("found").alias("about"), F.col("score").alias("positive_score"))
    windows = pairs.join(asks, "id").select("id", "about", "label", "vector", F.lit(False).alias("same"),
                                            F.ceil(F.col("positive_score") * least / 100).cast("double").alias("low"),
                                            F.floor(F.col("positive_score") * most / 100).cast("double").alias("high"))
    found = forest.best(staged(windows, folder, "windows"), negatives)
    return found.join(pairs, ["id", "about"]).select(
        F.col("id").alias("anchor_id"), F.col("about").alias("positive_id"), F.col("rank").cast("int").alias("rank"), F.col("found").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
