"""Near-duplicate embeddings by an exact metric range join.

Unit vectors at cosine c are sqrt(2 - 2c) apart. Sampled pivots cut the vectors
of a label into cells, each vector living in the cell of its nearest pivot. By
the triangle inequality a vector can only have partners in another cell if it
lies close enough to the border between the two, so it visits just those cells.
Cells that are still large are cut again by pivots of their own, as long as that
saves work. What remains is cut into blocks of bounded size, and each pair of
blocks is joined on its own as a product of matrices.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargegrid.llm.components import components
from chargegrid.llm.staging import staged

CELL_ROWS, PIVOTS = 2048, 64
PLACED_ROWS = 1 << 14  # vectors compared with the pivots of their cell in one task
SLACK = 1e-9  # rounding of distances to borders


def _matrix(column: pa.Array) -> np.ndarray:
    """Rows of equal length as unit vectors in double precision."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = flat.reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _labels(near: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id that each row and column can reach through the links of ``near``."""
    far = np.iinfo(np.int64).max
    while True:
        up = np.minimum(left, np.where(near, right, far).min(axis=1, initial=far))
        down = np.minimum(right, np.where(near, up[:, None], far).min(axis=0, initial=far))
        if (up == left).all() and (down == right).all():
            return up, down
        left, right = up, down


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return finite & F.exists(vector, lambda x: x != 0)


def near_vectors(vectors: DataFrame, folder: str, cosine: float = 0.98) -> DataFrame:
    """Link vectors of the same label whose cosine is ``cosine`` or more.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``. Returns for every
    row ``vec_id``, ``n_links`` (other rows linked directly), ``component_id``
    (the smallest ``vec_id`` that links reach, its own included) and ``kept``,
    true for one row of each component. Vectors that are null, zero, empty or
    hold a null or a non-finite number link with nothing, nor do rows without a
    label. Vectors of different lengths never link. Equal vectors are joined as
    one with a count, so thousands of copies cost as much as one.
    """
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), "label")
    usable = rows.where(F.col("label").isNotNull() & _usable(F.col("embedding")))
    nodes = staged(usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), folder, "nodes")
    cells = _in_cells(nodes, folder, float(np.sqrt(2 - 2 * cosine)))
    found = staged(_joined(cells, cosine), folder, "found")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    roots = components(found.where("root <> id").select(F.col("id").alias("a"), F.col("root").alias("b")), folder)
    groups = staged(nodes.join(links, "id", "left").join(roots, nodes["id"] == roots["node"], "left")
                    .select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                            F.coalesce("root", "id").alias("root")), folder, "groups")
    component = F.coalesce(groups["root"], rows["vec_id"])
    return rows.join(groups, ["label", "embedding"], "left").select(
        rows["vec_id"], F.coalesce("links", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == rows["vec_id"]).alias("kept"))


CELL = ["label", "length", "path"]


def _in_cells(nodes: DataFrame, folder: str, reach: float) -> DataFrame:
    """Copies of the vectors for each pair of blocks in which they meet others.

    Returns ``cell`` (label, length, path, block and guest), ``visitor``,
    ``visits``, ``id``, ``copies`` and ``embedding``. A cell's residents are cut
    into blocks, and so are its visitors, numbered after them. Each block of
    residents meets itself (``guest`` equals ``block``) and every block numbered
    after it, whose vectors are then marked as visitors. So no group holds more
    than two blocks, however many vectors live in a cell or visit it.

    ``visits`` has a bit for each level of cells on which the vector is a
    visitor. Two vectors that share such a bit meet elsewhere as well, where one
    of them lives, and count only there.
    """
    members = staged(nodes.select("label", F.size("embedding").alias("length"), F.lit("").alias("path"), F.lit(True).alias("resident"),
                                  F.lit(0).cast("long").alias("visits"), "id", "copies", "embedding"), folder, "members")
    settled, level = [], 0
    while True:
        sizes = members.groupBy(*CELL).agg(F.count("*").alias("size")).where(F.col("size") > 2 * CELL_ROWS)
        large = staged(sizes, folder, f"crowded_{level}")
        if large.isEmpty():
            break
        placed = staged(_placed(members, large, level, reach), folder, f"placed_{level}")
        # A cut is kept if it halves the pairs to compare and at most doubles the vectors; so the cuts come to an end.
        parts = placed.select(*CELL, F.explode(F.concat(F.array("home"), "others")).alias("part")).groupBy(*CELL, "part").agg(
            F.count("*").cast("double").alias("n"))
        cut = staged(parts.groupBy(*CELL).agg(F.sum("n").alias("all"), F.sum(F.col("n") * F.col("n")).alias("pairs")).join(large, CELL)
                     .where("2 * pairs <= double(size) * size and all <= 2 * size").select(*CELL), folder, f"cut_{level}")
        settled.append(members.join(cut, CELL, "left_anti"))
        home = F.col("part") == F.col("home")
        inner = placed.join(cut, CELL, "left_semi").withColumn("part", F.explode(F.concat(F.array("home"), "others")))
        members = staged(inner.select("label", "length", F.concat_ws(".", "path", "part").alias("path"), home.alias("resident"),
                                      F.when(home, F.col("visits")).otherwise(F.col("visits").bitwiseOR(F.lit(1 << level))).alias("visits"),
                                      "id", "copies", "embedding"), folder, f"members_{level}")
        level += 1
    for other in settled:
        members = members.unionByName(other)
    return _in_blocks(members, folder)


def _placed(members: DataFrame, large: DataFrame, level: int, reach: float) -> DataFrame:
    """The vectors of large cells with the part of the cell in which each lives (``home``) and those that it visits (``others``)."""
    dealt = F.pmod(F.xxhash64("id", F.lit(level)), F.lit(1 << 30))
    inside = members.join(large.withColumn("blocks", F.ceil(F.col("size") / PLACED_ROWS).cast("int")), CELL)
    pivot = dealt * F.col("size") < F.least(F.lit(PIVOTS), F.ceil(2 * F.col("size") / CELL_ROWS)) * F.lit(1 << 30)
    pivots = inside.where(pivot).withColumns({"block": F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)), "pivot": F.lit(True)})
    asks = inside.withColumns({"block": F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"), "pivot": F.lit(False)})
    kept = [*CELL, "visits", "id", "copies", "embedding"]

    def place(block: pa.Table) -> pa.Table:
        chosen = block["pivot"].to_numpy()
        vectors = _matrix(block["embedding"].combine_chunks())
        order = np.argsort(block["id"].to_numpy()[chosen], kind="stable")  # every block numbers the pivots alike
        points, rows = vectors[chosen][order], vectors[~chosen]
        if len(points):
            near = rows @ points.T
            home = near.argmax(axis=1)
            apart = np.sqrt(np.maximum(0, 2 - 2 * points @ points.T))[home]
            # Distance to the border between two parts: (cos to own pivot - cos to other pivot) / distance of the pivots.
            close = near.max(axis=1, keepdims=True) - near <= (reach + SLACK) * apart + SLACK
            close &= np.arange(len(points)) > home[:, None]  # the lower part's vectors visit the higher part
        else:
            home, close = np.zeros(len(rows), np.int64), np.zeros((len(rows), 0), bool)
        others = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(close.sum(axis=1))]).astype(np.int32), np.nonzero(close)[1].astype(np.int32))
        found = block.filter(pa.array(~chosen)).select(kept)
        return found.append_column("home", pa.array(home.astype(np.int32))).append_column("others", others)

    types = dict(members.dtypes)
    schema = ", ".join(f"{c} {types[c]}" for c in kept) + ", home int, others array<int>"
    return asks.unionByName(pivots).select(*kept, "block", "pivot").groupBy(*CELL, "block").applyInArrow(place, schema)


def _in_blocks(stays: DataFrame, folder: str) -> DataFrame:
    resident = F.col("resident")

    def blocks_of(those: Column) -> Column:
        return F.ceil(F.count_if(those) / F.lit(2.0 * CELL_ROWS)).cast("int")

    blocks = staged(stays.groupBy(*CELL).agg(blocks_of(resident).alias("blocks"), blocks_of(~resident).alias("guests"))
                    .where("blocks > 0"), folder, "cells")
    dealt = F.xxhash64("id")
    own = F.when(resident, F.pmod(dealt, F.col("blocks"))).otherwise(F.col("blocks") + F.pmod(dealt, F.col("guests"))).cast("int")
    met = F.when(resident, F.col("blocks") + F.col("guests")).otherwise(F.col("blocks"))
    return (stays.join(blocks, CELL).withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), met - 1)))
            .withColumns({"block": F.least("own", "other"), "guest": F.greatest("own", "other")})
            .select(F.struct(*CELL, "block", "guest").alias("cell"), (F.col("own") != F.col("block")).alias("visitor"), "visits", "id", "copies", "embedding"))


def _joined(cells: DataFrame, cosine: float) -> DataFrame:
    """Per pair of blocks and vector: how many rows it links with there, and the smallest id it reaches."""
    def join(key: tuple[pa.Scalar, ...], cell: pa.Table) -> pa.Table:
        pair, cell = key[0].as_py(), cell.combine_chunks()
        visitor, visits, ids, copies = (cell[c].to_numpy() for c in ("visitor", "visits", "id", "copies"))
        vectors = _matrix(cell["embedding"].combine_chunks())
        home = np.flatnonzero(~visitor)
        within = pair["block"] == pair["guest"]
        asks = home if within else np.flatnonzero(visitor)  # residents meet each other only in their block's own group
        links, roots, hung = np.zeros(len(ids), np.int64), ids.copy(), []
        for at in range(0, len(asks), CELL_ROWS):
            part = asks[at:at + CELL_ROWS]
            near = vectors[part] @ vectors[home].T >= cosine
            near[ids[part][:, None] == ids[home]] = False
            if visits.any():
                near &= (visits[part][:, None] & visits[home]) == 0
            links[part] += near @ copies[home]
            if not within:
                links[home] += near.T @ copies[part]
            some, other = part[near.any(axis=1)], home[near.any(axis=0)]
            if len(some):
                up, down = _labels(near[near.any(axis=1)][:, near.any(axis=0)], roots[some], roots[other])
                hung += [(ids[some], up), (ids[other], down)]
                roots[some] = up
                roots[other] = np.minimum(roots[other], down)
        nodes, below = (np.concatenate([ids[links > 0], *x]) for x in (zip(*hung, strict=True) if hung else ((), ())))
        counts = np.concatenate([links[links > 0], np.zeros(len(nodes) - (links > 0).sum(), np.int64)])
        return pa.table({"id": nodes, "links": counts, "root": below})

    return cells.groupBy("cell").applyInArrow(join, "id long, links long, root long")
