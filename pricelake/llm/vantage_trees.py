"""Nearest neighbours with vantage-point trees over shards of near vectors.

Vectors are dealt to cells, each to its nearest pivot, and every cell is cut into trees of
bounded size. A node of a tree splits its points by their distance to one of them, the
vantage point. By the triangle inequality a half, or a whole cell, can hold no point nearer
than its gap to the query; it is skipped if ``factor`` times the gap exceeds the distance of
the worst neighbour found so far. Factor 1 never misses a neighbour; larger factors skip
more and may miss some.

A query first searches the cell of its own nearest pivot. The worst neighbour found there
tells which other cells it has to visit, and they return only what is nearer. Queries travel
in blocks, so neither a tree nor a task holds all queries or all vectors.

An id stands for one query and one candidate a tree however often its row is repeated. Null vectors are
left out; vectors of different lengths are never compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelake.llm.staging import staged
from pricelake.session import prepare
from pricelake.sources.tables import Tables

SHARD = 4096  # vectors in a tree, on average
PIVOTS = 1024  # at most as many cells for vectors of one length
BLOCK = 1024  # queries searched at once, on average
LEAF = 32
FACTOR = 3.0
ROUNDING = 1e-9  # keeps ties at equal distance in exact search


def usable(vector: Column) -> Column:
    """Whether a vector can be compared: not null, not zero and finite throughout."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(((a[:, None, :] - b[None, :, :]) ** 2).sum(axis=-1))


def middle(low: int, high: int) -> int:
    """Where the outer half of a node's points (low + 1 to high) begins."""
    return low + 1 + (high - low) // 2


def build(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(order, bounds): points in tree order; by vantage point, the inner half's largest and the
    outer half's smallest distance."""
    order = np.arange(len(points))
    bounds = np.zeros((len(points), 2))
    todo = [(0, len(points))]
    while todo:
        low, high = todo.pop()
        if high - low <= LEAF:
            continue
        far = distances(points[order[low : low + 1]], points[order[low + 1 : high]])[0]
        ranks = np.argsort(far, kind="stable")
        order[low + 1 : high] = order[low + 1 : high][ranks]
        split = middle(low, high)
        bounds[low] = far[ranks[split - low - 2]], far[ranks[split - low - 1]]
        todo += [(low + 1, split), (split, high)]
    return order, bounds


class Nearest:
    """The ``k`` nearest points found so far for each query, ties to the smaller id.

    Points farther than a query's ``limit`` may be left out.
    """

    def __init__(self, ids: np.ndarray, k: int, limit: np.ndarray):
        self.own = ids
        self.limit = limit
        self.distance = np.full((len(ids), k), np.inf)
        self.ids = np.full((len(ids), k), np.iinfo(np.int64).max)

    def worst(self, which: np.ndarray) -> np.ndarray:
        return np.minimum(self.distance[which, -1], self.limit[which])

    def offer(self, which: np.ndarray, ids: np.ndarray, far: np.ndarray) -> None:
        far = np.where(self.own[which][:, None] == ids[None], np.inf, far)
        better = (far <= self.worst(which)[:, None]).any(axis=1)
        which, far = which[better], far[better]
        far = np.concatenate([self.distance[which], far], axis=1)
        ids = np.concatenate([self.ids[which], np.broadcast_to(ids, (len(which), len(ids)))], axis=1)
        best = np.lexsort((ids, far), axis=1)[:, : self.ids.shape[1]]
        self.distance[which] = np.take_along_axis(far, best, axis=1)
        self.ids[which] = np.take_along_axis(ids, best, axis=1)


def search(
    points: np.ndarray,
    ids: np.ndarray,
    bounds: np.ndarray,
    queries: np.ndarray,
    query_ids: np.ndarray,
    k: int,
    factor: float,
    limit: np.ndarray | None = None,
) -> Nearest:
    """Search a tree (points and ids in its order) for all queries together."""
    found = Nearest(query_ids, k, np.full(len(queries), np.inf) if limit is None else limit)
    todo = [(0, len(points), np.arange(len(queries)), np.zeros(len(queries)))]
    while todo:
        low, high, which, gap = todo.pop()
        open_ = gap * factor <= found.worst(which) + ROUNDING
        which = which[open_]
        if high == low or not len(which):
            continue
        if high - low <= LEAF:
            found.offer(which, ids[low:high], distances(queries[which], points[low:high]))
            continue
        far = distances(queries[which], points[low : low + 1])[:, 0]
        found.offer(which, ids[low : low + 1], far[:, None])
        split = middle(low, high)
        inner = (low + 1, split, np.maximum(far - bounds[low, 0], 0))
        outer = (split, high, np.maximum(bounds[low, 1] - far, 0))
        near_inner = inner[2] <= outer[2]
        # The last one pushed is searched first: each query starts with its own half.
        for half, part in ((outer, near_inner), (inner, ~near_inner), (inner, near_inner), (outer, ~near_inner)):
            todo.append((half[0], half[1], which[part], half[2][part]))
    return found


class Cells:
    """The pivots of each vector length; ``radius`` is how far the vectors of a cell lie from its pivot."""

    def __init__(self, pivots: dict[int, np.ndarray]):
        self.pivots = pivots
        self.radius = {width: np.zeros(len(p)) for width, p in pivots.items()}

    def far(self, vectors: np.ndarray) -> np.ndarray:
        """The distance of each vector to each pivot of its length."""
        pivots = self.pivots[vectors.shape[1]]
        step = max(1, (1 << 22) // pivots.size)
        parts = [distances(vectors[i : i + step], pivots) for i in range(0, len(vectors), step)]
        return np.concatenate(parts)

    def to_visit(self, vector: np.ndarray, worst: float, factor: float) -> np.ndarray:
        """Other cells that may hold a point nearer than ``worst``, by the relaxed inequality."""
        far = self.far(vector[None])[0]
        home = int(far.argmin())
        # A point lies within its cell's radius, and is no nearer to the home pivot than to its own.
        gap = np.maximum(far - self.radius[len(vector)], (far - far[home]) / 2)
        near = gap * factor <= worst + ROUNDING
        near[home] = False
        return np.flatnonzero(near)


@dataclass
class Forest:
    """``trees`` (width, cell, part, points, ids, bounds) and ``parts``, the trees of each cell."""

    cells: Cells
    trees: DataFrame
    parts: DataFrame


def _tree(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("id")
    points = np.stack(rows["vector"].to_numpy()).astype(np.float64)
    ids = rows["id"].to_numpy(np.int64)
    again = np.append(False, (ids[1:] == ids[:-1]) & (points[1:] == points[:-1]).all(axis=1))
    points, ids = points[~again], ids[~again]
    order, bounds = build(points)
    packed = (x.tobytes() for x in (points[order], ids[order], bounds))
    place = (rows[c].iloc[0] for c in ("width", "cell", "part"))
    return pd.DataFrame([(*place, *packed)], columns=["width", "cell", "part", "points", "ids", "bounds"])


def _pivots(vectors: DataFrame, wanted: int) -> Cells:
    """At most ``wanted`` different vectors of each length, spread by a hash of their ids."""
    group = F.pmod(F.xxhash64("id"), F.lit(wanted))
    chosen = vectors.groupBy(F.size("vector"), group).agg(F.min("id").alias("id")).select("id")
    rows = vectors.join(F.broadcast(chosen), "id", "left_semi").select("vector").distinct().collect()
    by_width: dict[int, list[list[float]]] = {}
    for vector in sorted(r.vector for r in rows):
        by_width.setdefault(len(vector), []).append(vector)
    return Cells({width: np.array(found, np.float64) for width, found in by_width.items()})


def _home(cells: Cells) -> Callable[[Column], Column]:
    """(cell, far): the nearest pivot of a vector and its distance."""

    @F.pandas_udf("cell int, far double")
    def home(vectors: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame({"cell": 0, "far": 0.0}, index=vectors.index)
        for _, same in vectors.groupby(vectors.map(len)):
            far = cells.far(np.stack(same.to_numpy()).astype(np.float64))
            out.loc[same.index, "cell"] = far.argmin(axis=1)
            out.loc[same.index, "far"] = far.min(axis=1)
        return out

    return home


def build_trees(vectors: DataFrame) -> Forest:
    """Index all rows of (id, vector)."""
    prepare(vectors.sparkSession)
    vectors = vectors.select("id", "vector").dropna()
    cells = _pivots(vectors, min(PIVOTS, max(1, -(-vectors.count() // SHARD))))
    home = _home(cells)(F.col("vector"))
    placed = staged(vectors.withColumn("home", home).select("id", "vector", F.size("vector").alias("width"), "home.*"), "placed")
    sizes = placed.groupBy("width", "cell").agg(F.max("far").alias("radius"), F.count("*").alias("n"))
    sizes = sizes.withColumn("parts", F.ceil(F.col("n") / SHARD)).drop("n").checkpoint()
    for row in sizes.collect():  # no more rows than pivots
        cells.radius[row.width][row.cell] = row.radius
    part = F.pmod(F.xxhash64("id"), F.col("parts")).alias("part")
    dealt = placed.join(F.broadcast(sizes), ["width", "cell"]).select("id", "vector", "width", "cell", part)
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shape = "width int, cell int, part long, points binary, ids binary, bounds binary"
    trees = dealt.repartition(tasks, "width", "cell", "part").groupBy("width", "cell", "part").applyInPandas(_tree, shape)
    return Forest(cells, staged(trees, "trees"), sizes.select("width", "cell", "parts"))


def _search_cells(forest: Forest, asked: DataFrame, blocks: int, k: int, factor: float) -> DataFrame:
    """(query_id, id, distance): what the trees of ``cell`` hold for the rows (id, vector, cell, worst) of ``asked``."""
    width = F.size("vector").alias("width")
    block = F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block")
    packed = asked.groupBy(width, "cell", block).agg(F.collect_list(F.struct("id", "vector", "worst")).alias("queries"))
    every_part = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part")
    sent = packed.join(F.broadcast(forest.parts), ["width", "cell"]).select("width", "cell", "queries", every_part)
    # A fixed number of tasks: the rows are few and small for the work that they mean.
    tasks = int(asked.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = sent.repartition(tasks, "width", "cell", "part").join(forest.trees, ["width", "cell", "part"])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                points = np.frombuffer(row.points).reshape(-1, row.width)
                ids, bounds = np.frombuffer(row.ids, np.int64), np.frombuffer(row.bounds).reshape(-1, 2)
                vectors = np.array([q["vector"] for q in row.queries], np.float64)
                query_ids = np.array([q["id"] for q in row.queries], np.int64)
                limit = np.array([q["worst"] for q in row.queries], np.float64)
                found = search(points, ids, bounds, vectors, query_ids, k, factor, limit)
                out = pd.DataFrame(
                    {"query_id": np.repeat(query_ids, k), "id": found.ids.ravel(), "distance": found.distance.ravel()}
                )
                yield out[np.isfinite(out["distance"]) & (out["distance"] <= np.repeat(limit, k))]

    return pairs.mapInPandas(run, "query_id long, id long, distance double")


def _best(found: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k)


def nearest(forest: Forest, queries: DataFrame, k: int = 10, factor: float = FACTOR) -> DataFrame:
    """(query_id, rank, id, distance): the ``k`` nearest other vectors of each query (id, vector).

    Fewer if there are fewer; queries of a length that no candidate has find none.
    """
    cells = forest.cells
    known = F.size("vector").isin(list(cells.pivots))
    queries = queries.select("id", "vector").filter(known).groupBy("id").agg(F.min("vector").alias("vector")).checkpoint()
    blocks = max(1, -(-queries.count() // BLOCK))
    at_home = queries.withColumn("cell", _home(cells)(F.col("vector"))["cell"]).withColumn("worst", F.lit(float("inf")))
    first = staged(_best(_search_cells(forest, at_home, blocks, k, factor), k), "near")

    @F.pandas_udf("array<int>")
    def others(vectors: pd.Series, worst: pd.Series) -> pd.Series:
        return pd.Series([cells.to_visit(np.asarray(v, np.float64), w, factor) for v, w in zip(vectors, worst, strict=True)])

    last = first.filter(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("distance").alias("worst"))
    away = queries.join(last, "id", "left").withColumn("worst", F.coalesce("worst", F.lit(float("inf"))))
    away = away.withColumn("cell", F.explode(others("vector", "worst")))
    rest = _search_cells(forest, away, blocks, k, factor)
    return _best(first.drop("rank").unionByName(rest), k).select("query_id", "rank", "id", "distance")


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 10 nearest vectors of every vector whose id is divisible by 100."""
    rows = Tables(spark, base_dir).embeddings.filter(usable(F.col("embedding")))
    vectors = rows.select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    found = nearest(build_trees(vectors), vectors.filter("id % 100 = 0"))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("distance").alias("score"))
