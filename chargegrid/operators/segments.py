"""Station segmentation: feature vectors, k-means, silhouette and cluster reports.

The feature matrix standardises seven station measures with population
statistics computed in one aggregation and one-hot encodes the charger type
against the sorted vocabulary of types. K-means runs from several starts at
once: each step is one aggregate over the stations for all of them, and the
steps end when no start gets a lower cost.
The silhouette is an all-pairs statistic: it is computed block against
block in grouped pandas functions, and only per-station sums leave a task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargegrid.session import shared_root, ship_package

NUMERIC_FEATURES = ["latitude", "longitude", "total_sessions", "avg_energy", "avg_duration", "total_energy",
                    "total_revenue"]
MAX_K = 4
N_STARTS = 10
SEED = 42
START_POINTS = 4096  # sampled vectors among which all starts choose their first centres
SAMPLE_POINTS = 20_000
BLOCK_ROWS = 16384        # every station is sent to each block once, so large blocks mean little to shuffle
PAIRS_AT_ONCE = 1 << 19   # distances held at once
CLOSE = 1e-5              # pairs whose squared distance is a smaller share of their squared length are measured again


def _one_row_join(left: DataFrame, right: DataFrame) -> DataFrame:
    return left.withColumn("_one", F.lit(1)).join(right.withColumn("_one", F.lit(1)), "_one").drop("_one")


def preprocessing_stats(features: DataFrame) -> DataFrame:
    """One row: mean and population deviation of each numeric feature, and the charger vocabulary."""
    aggs = []
    for c in NUMERIC_FEATURES:
        aggs += [F.avg(F.col(c).cast("double")).alias(f"mean_{c}"), F.stddev_pop(F.col(c).cast("double")).alias(f"sd_{c}")]
    levels = F.array_sort(F.collect_set("charger_type"))
    has_null = F.max(F.col("charger_type").isNull().cast("int")) == 1
    return features.agg(*aggs, levels.alias("_lv"), has_null.alias("_hn")).select(
        "*", F.when(F.col("_hn"), F.concat(F.col("_lv"), F.array(F.lit(None).cast("string"))))
        .otherwise(F.col("_lv")).alias("levels")).drop("_lv", "_hn")


def apply_preprocessing(features: DataFrame, stats: DataFrame) -> DataFrame:
    """(station_id, features, levels) using fitted ``stats``; unseen types encode as all zeros."""
    j = _one_row_join(features, stats)
    zs = []
    for c in NUMERIC_FEATURES:
        v, m, sd = F.col(c).cast("double"), F.col(f"mean_{c}"), F.col(f"sd_{c}")
        zs.append(F.when(v.isNull() | sd.isNull() | (sd == 0), F.lit(0.0)).otherwise((v - m) / sd))
    onehot = F.transform("levels", lambda lv: F.when(
        (lv.isNull() & F.col("charger_type").isNull()) | (lv == F.col("charger_type")), F.lit(1.0)).otherwise(F.lit(0.0)))
    return j.select("station_id", F.concat(F.array(*zs), onehot).alias("features"), "levels")


def feature_matrix(features: DataFrame) -> DataFrame:
    return apply_preprocessing(features, preprocessing_stats(features))


def cluster_count(n: int, max_k: int = MAX_K) -> int:
    """k = 1 for fewer than two stations, else max(2, min(max_k, n))."""
    return 1 if n < 2 else max(2, min(max_k, n))


def _nearest_label(centers: list[list[float]]):
    """Expression: index of the nearest center (first on ties) for the ``features`` column."""
    dists = [F.aggregate(F.arrays_zip(F.col("features").alias("a"), F.array(*[F.lit(x) for x in c]).alias("b")),
                         F.lit(0.0), lambda acc, p: acc + (p["a"] - p["b"]) * (p["a"] - p["b"]))
             for c in centers]
    best = F.struct(dists[0].alias("d"), F.lit(0).alias("i"))
    for i, d in enumerate(dists[1:], start=1):
        cand = F.struct(d.alias("d"), F.lit(i).alias("i"))
        best = F.when(cand["d"] < best["d"], cand).otherwise(best)
    return best["i"]


def assign_segments(matrix: DataFrame, centers: list[list[float]]) -> DataFrame:
    """(station_id, cluster_id, centre_distance): the nearest of fitted ``centers``, the lowest label on ties."""
    nearest = F.element_at(F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centers]), _nearest_label(centers) + 1)
    apart = F.aggregate(F.arrays_zip(F.col("features").alias("a"), nearest.alias("b")), F.lit(0.0),
                        lambda acc, p: acc + (p["a"] - p["b"]) * (p["a"] - p["b"]))
    return matrix.select("station_id", _nearest_label(centers).alias("cluster_id"), F.sqrt(apart).alias("centre_distance"))


def _first_centers(sample: np.ndarray, k: int, starts: int, seed: int) -> np.ndarray:
    """Centres of each start, (starts, k, dim): sampled vectors, chosen far apart by squared distance."""
    out = []
    for start in range(starts):
        rng = np.random.default_rng(seed + start)
        chosen = [rng.integers(len(sample))]
        near = ((sample - sample[chosen[0]]) ** 2).sum(axis=1)
        for _ in range(1, k):
            chosen.append(rng.choice(len(sample), p=near / near.sum()) if near.sum() > 0 else rng.integers(len(sample)))
            near = np.minimum(near, ((sample - sample[chosen[-1]]) ** 2).sum(axis=1))
        out.append(sample[chosen])
    return np.stack(out)


def _step(points: DataFrame, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The cost of every start and the means of its clusters, in one pass over the vectors.

    An empty cluster moves to a vector that is farthest from its own centre.
    Tasks return one row for each start and cluster, so little reaches the driver.
    """
    starts, k, dim = centers.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts, costs = np.zeros((starts, k, dim)), np.zeros((starts, k), np.int64), np.zeros((starts, k))
        apart, far = np.full((starts, k), -1.0), np.zeros((starts, k, dim))
        for batch in batches:
            x = batch.column(0).flatten().to_numpy().reshape(len(batch), dim)
            for start in range(starts):
                squares = ((x[:, None] - centers[start]) ** 2).sum(axis=2)
                label, own = squares.argmin(axis=1), squares.min(axis=1)
                for c in np.unique(label):
                    mine = label == c
                    sums[start, c] += x[mine].sum(axis=0)
                    counts[start, c] += mine.sum()
                    costs[start, c] += own[mine].sum()
                    if own[mine].max() > apart[start, c]:
                        apart[start, c], far[start, c] = own[mine].max(), x[mine][own[mine].argmax()]
        start, c = np.nonzero(counts)
        yield pa.RecordBatch.from_pydict({"start": start, "label": c, "n": counts[start, c], "cost": costs[start, c], "sums": list(sums[start, c]),
                                          "far": [{"apart": d, "at": v.tolist()} for d, v in zip(apart[start, c], far[start, c], strict=True)]})

    rows = points.mapInArrow(run, "start long, label long, n long, cost double, sums array<double>, far struct<apart double, at array<double>>")
    found = rows.groupBy("start", "label").agg(F.sum("n").alias("n"), F.sum("cost").alias("cost"), F.max("far").alias("far"),
                                               F.array(*[F.sum(F.get("sums", i)) for i in range(dim)]).alias("sums")).collect()
    costs, means = np.zeros(starts), np.full(centers.shape, np.nan)
    for r in found:
        costs[r.start] += r.cost
        means[r.start, r.label] = np.array(r.sums) / r.n
    for start in range(starts):
        spare = sorted((r.far for r in found if r.start == start), key=lambda f: f["apart"], reverse=True)
        for label, vector in zip(np.flatnonzero(np.isnan(means[start, :, 0])), spare, strict=False):
            means[start, label] = vector["at"]
        means[start] = np.where(np.isnan(means[start]), centers[start], means[start])
    return costs, means


def _lloyd(points: DataFrame, centers: np.ndarray) -> np.ndarray:
    """The centres of the start with the lowest cost. All starts advance together until none gets better.

    A start goes on only while its cost falls, so the loop ends.
    """
    lowest, best = np.full(len(centers), np.inf), centers.copy()
    while True:
        costs, means = _step(points, centers)
        better = costs < lowest
        lowest[better], best[better] = costs[better], centers[better]
        if not better.any():
            return best[lowest.argmin()]
        centers = np.where(better[:, None, None], means, best)


def _use_every_label(labelled: DataFrame, k: int) -> DataFrame:
    """Give labels that no station has to stations that equal others of their cluster.

    This only happens with fewer different vectors than clusters, so those stations stay as near to their new centre.
    """
    firsts = labelled.groupBy("label").agg(F.min("station_id").alias("station_id"))
    used = {r.label for r in firsts.collect()}
    spare = [c for c in range(k) if c not in used]
    if not spare or not used:
        return labelled
    moved = labelled.join(firsts, "station_id", "left_anti").orderBy(F.desc("station_id")).limit(len(spare)).select("station_id").collect()
    label = F.col("label")
    for row, c in zip(moved, spare, strict=False):
        label = F.when(F.col("station_id") == row.station_id, c).otherwise(label)
    return labelled.withColumn("label", label)


def station_clusters(matrix: DataFrame, max_k: int = MAX_K, n_starts: int = N_STARTS, seed: int = SEED) -> tuple[DataFrame, list[list[float]]]:
    """((station_id, cluster_id), centers): k-means labels numbered by each cluster's lowest station_id.

    Every label is used, also if there are fewer different vectors than clusters.
    """
    shared_root(matrix.sparkSession)
    ship_package(matrix.sparkSession)
    pts = matrix.select("station_id", "features").checkpoint()
    n = pts.count()
    k = cluster_count(n, max_k)
    if k == 1:
        labelled = pts.withColumn("label", F.lit(0))
    else:
        sample = pts.select("features").distinct().orderBy(F.xxhash64("features")).limit(START_POINTS).collect()
        starts = _first_centers(np.array([r.features for r in sample], float), k, n_starts, seed)
        labelled = pts.withColumn("label", _nearest_label(_lloyd(pts.select("features"), starts).tolist()))
        labelled = _use_every_label(labelled.checkpoint(), k)
    clusters = labelled.groupBy("label").agg(F.min("station_id").alias("first"), *[
        F.avg(F.get("features", i)).alias(f"m{i}") for i in range(len(pts.first()["features"]) if n else 0)]).collect()
    clusters.sort(key=lambda r: r["first"])
    number = F.lit(0)
    for i, r in enumerate(clusters):
        number = F.when(F.col("label") == r.label, i).otherwise(number)
    return labelled.select("station_id", number.cast("int").alias("cluster_id")), [list(r[2:]) for r in clusters]


def _distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Euclidean distance of every pair, from inner products.

    Those lose digits where two vectors are close, so such pairs are measured by their differences.
    """
    sizes = (points ** 2).sum(axis=1)[:, None]
    squares = points @ (-2.0 * others.T)
    squares += sizes
    squares += (others ** 2).sum(axis=1)
    i, j = np.nonzero(squares <= CLOSE * sizes)
    squares[i, j] = ((points[i] - others[j]) ** 2).sum(axis=1)
    return np.sqrt(squares, out=squares)


def _block_sums(pdf: pd.DataFrame) -> pd.DataFrame:
    """Distance sums and counts to each cluster for the stations of one block pair.

    A pair of blocks that both need scores is measured once and credited to both sides.
    """
    scored, ref = (pdf[pdf["side"] == side] for side in (0, 1))
    cols = ["station_id", "label", "cluster", "dist_sum", "n"]
    if scored.empty or ref.empty:
        return pd.DataFrame(columns=cols)
    points, others = (np.stack(x["features"].to_numpy()) for x in (scored, ref))
    ids, other_ids = scored["station_id"].to_numpy(), ref["station_id"].to_numpy()
    labels, other_labels = scored["label"].to_numpy(), ref["label"].to_numpy()
    both, shared = bool(pdf["both"].iloc[0]), np.isin(ids, other_ids).any()
    own, other = np.unique(labels), np.unique(other_labels)
    rows, columns = (labels[:, None] == own).astype(float), (other_labels[:, None] == other).astype(float)
    sums, counts = np.zeros((len(ids), len(other))), np.tile(columns.sum(axis=0), (len(ids), 1))
    back, back_n = np.zeros((len(other_ids), len(own))), np.tile(rows.sum(axis=0), (len(other_ids), 1))
    step = max(1, PAIRS_AT_ONCE // len(others))
    for at in range(0, len(points), step):
        part = slice(at, at + step)
        apart = _distances(points[part], others)
        if shared:  # a station is not compared with itself
            i, j = np.nonzero(ids[part, None] == other_ids)
            apart[i, j] = 0.0
            np.subtract.at(counts, at + i, columns[j])
            np.subtract.at(back_n, j, rows[at + i])
        sums[part] = apart @ columns
        if both:
            back += apart.T @ rows[part]

    def credit(ids: np.ndarray, labels: np.ndarray, clusters: np.ndarray, sums: np.ndarray, counts: np.ndarray) -> pd.DataFrame:
        k = len(clusters)
        return pd.DataFrame({"station_id": ids.repeat(k), "label": labels.repeat(k), "cluster": np.tile(clusters, len(ids)),
                             "dist_sum": sums.ravel(), "n": counts.ravel().astype(np.int64)})

    out = [credit(ids, labels, other, sums, counts)]
    if both:
        out.append(credit(other_ids, other_labels, own, back, back_n))
    return pd.concat(out, ignore_index=True)[cols]


def silhouette(matrix: DataFrame, labels: DataFrame, sample_points: int | None = None,
               block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Mean Euclidean silhouette; one row (silhouette, n_points, n_clusters).

    With ``sample_points`` set, only the stations with the smallest hashes of
    station_id (at most that many) are scored, each against all stations.
    """
    ship_package(matrix.sparkSession)
    pts = matrix.select("station_id", "features").join(labels.select("station_id", F.col("cluster_id").alias("label")),
                                                       "station_id").where(F.col("label").isNotNull()).persist()
    stats = pts.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("label").alias("k")).first()
    n, k = stats["n"], stats["k"]
    scored = pts
    if sample_points is not None and n > sample_points:
        scored = pts.withColumn("_h", F.xxhash64("station_id")).orderBy("_h", "station_id").limit(sample_points).drop("_h")
    m = min(n, sample_points) if sample_points is not None else n
    spark = matrix.sparkSession
    if n == 0 or k < 2 or n <= k:
        pts.unpersist()
        return spark.createDataFrame([(None, int(m), int(k))], "silhouette double, n_points long, n_clusters long")
    bs = max(1, math.ceil(m / block_rows))
    br = max(1, math.ceil(n / block_rows))

    def blk(nb):
        return F.pmod(F.xxhash64("station_id"), F.lit(nb)).cast("int")

    whole = m == n
    others = F.sequence(F.col("i") if whole else F.lit(0), F.lit(br - 1))  # with all stations scored, a pair of blocks meets once
    s_side = scored.select("station_id", "label", "features", blk(bs).alias("i"), F.lit(0).alias("side")) \
        .select("*", F.explode(others).alias("j"))
    askers = F.sequence(F.lit(0), F.col("j") if whole else F.lit(bs - 1))
    r_side = pts.select("station_id", "label", "features", blk(br).alias("j"), F.lit(1).alias("side")) \
        .select("*", F.explode(askers).alias("i"))
    both = s_side.unionByName(r_side).withColumn("both", F.lit(whole) & (F.col("i") != F.col("j")))
    # A pair of blocks is little data but much work, so pairs are dealt out by number, not by size.
    sums = both.repartition(bs * (bs + 1) // 2 if whole else bs * br, "i", "j").groupBy("i", "j").applyInPandas(
        _block_sums, "station_id long, label int, cluster int, dist_sum double, n long")
    per = sums.groupBy("station_id", "label", "cluster").agg(F.sum("dist_sum").alias("d"), F.sum("n").alias("c"))
    per = per.withColumn("mean", F.try_divide(F.col("d"), F.col("c")))
    s = per.groupBy("station_id", "label").agg(
        F.max(F.when(F.col("cluster") == F.col("label"), F.col("c"))).alias("own_n"),
        F.max(F.when(F.col("cluster") == F.col("label"), F.col("mean"))).alias("a"),
        F.min(F.when(F.col("cluster") != F.col("label"), F.col("mean"))).alias("b"),
    )
    sv = F.when(F.coalesce(F.col("own_n"), F.lit(0)) == 0, F.lit(0.0)).otherwise(
        F.coalesce(F.try_divide(F.col("b") - F.col("a"), F.greatest("a", "b")), F.lit(0.0)))
    out = s.agg(F.avg(sv).alias("silhouette"), F.count(F.lit(1)).alias("n_points")) \
        .select("silhouette", "n_points", F.lit(int(k)).cast("long").alias("n_clusters"))
    return out


def _feature_matrix_sql() -> str:
    from chargegrid.operators.stations import STATION_FEATURES_SQL
    stats = ", ".join(f"avg(CAST({c} AS DOUBLE)) AS m_{c}, stddev_pop(CAST({c} AS DOUBLE)) AS s_{c}"
                      for c in NUMERIC_FEATURES)
    zs = ", ".join(f"CASE WHEN f.{c} IS NULL OR s_{c} IS NULL OR s_{c} = 0 THEN 0.0 ELSE (f.{c} - m_{c}) / s_{c} END"
                   for c in NUMERIC_FEATURES)
    return f"""
WITH f AS ({STATION_FEATURES_SQL}),
st AS (SELECT {stats},
              list_sort(list_distinct(list(charger_type) FILTER (WHERE charger_type IS NOT NULL))) AS lv0,
              bool_or(charger_type IS NULL) AS hn FROM f),
v AS (SELECT *, CASE WHEN hn THEN list_append(lv0, NULL) ELSE lv0 END AS levels FROM st)
SELECT f.station_id,
       [{zs}] || list_transform(v.levels, lambda l: CASE WHEN (l IS NULL AND f.charger_type IS NULL) OR l = f.charger_type
                                                  THEN 1.0 ELSE 0.0 END) AS features,
       v.levels
FROM f, v
"""


FEATURE_MATRIX_SQL = _feature_matrix_sql()
