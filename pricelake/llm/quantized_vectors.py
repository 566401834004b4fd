"""Near-duplicate vectors by product quantisation.

Vectors are dealt to coarse lists by their nearest centre. What is left after taking the
centre away is cut into parts, and each part becomes the number of its nearest code word.
A vector searches the lists near it: a table of distances from its own parts to all code
words gives its distance to every listed code by a few look-ups. Pairs that may be close
enough are compared exactly.

Nothing is lost to the codes: each knows how far it lies from its vector, and this much is
added to the search radius. Lists are searched if they could hold a link. Two linked vectors
on different sides of the border between two lists can't both be further from it than half
the radius, so it's enough that each searches half the radius beyond its own list. Chance
rarely sends a difference straight across a border, the less the longer the vectors are, and
``certainty`` makes use of it: it is the number of standard deviations allowed for, and
``math.inf`` the proven bound.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm.staging import staged
from pricelake.llm.vantage_trees import usable
from pricelake.operators.components import connected_components
from pricelake.sources.tables import Tables

SAMPLE = 65_536  # vectors from which centres and code words are learnt, on average
PARTS = 16  # code words of a vector
WORDS = 256  # code words to choose from in each part
ROUNDS = 6  # of k-means
TILE = 1024  # vectors of a list, and vectors searching it, compared at once on average
CERTAINTY = 4.0
ROUNDING = 1e-6


def squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of ``a`` to all rows of ``b``."""
    return np.maximum((a**2).sum(1)[:, None] - 2 * a @ b.T + (b**2).sum(1)[None], 0)


def nearest_of(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    steps = range(0, len(points), 4096)
    return np.concatenate([np.empty(0, np.int64), *(squares(points[i : i + 4096], centres).argmin(1) for i in steps)])


def k_means(points: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    centres = points[np.sort(rng.choice(len(points), min(k, len(points)), replace=False))]
    for _ in range(ROUNDS):
        own = nearest_of(points, centres)
        sizes = np.bincount(own, minlength=len(centres))
        sums = np.stack([np.bincount(own, x, len(centres)) for x in points.T], axis=1)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return centres


class Codebook:
    """Centres of the lists and code words of the parts, for vectors of one length."""

    def __init__(self, sample: np.ndarray, lists: int):
        """``sample``: unit vectors; without any, there is one list, and codes tell nothing."""
        rng = np.random.default_rng(17)
        width = sample.shape[1]
        self.centres = k_means(sample, lists, rng) if len(sample) else np.zeros((1, width))
        left = sample - self.centres[nearest_of(sample, self.centres)]
        self.parts = np.array_split(np.arange(width), min(PARTS, width))
        self.words = [k_means(left[:, p], WORDS, rng) if len(sample) else np.zeros((1, len(p))) for p in self.parts]

    def lists_of(self, units: np.ndarray, reach: float) -> tuple[np.ndarray, list[np.ndarray]]:
        """Each vector's own list, and all lists with a border at most ``reach`` away."""
        far = squares(units, self.centres)
        own = far.argmin(1)
        apart = np.sqrt(squares(self.centres[own], self.centres))
        near = far - far[np.arange(len(units)), own][:, None] <= 2 * (reach + ROUNDING) * apart
        near[np.arange(len(units)), own] = True
        return own, [np.flatnonzero(x) for x in near]

    def encode(self, units: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(codes, errors): the code words of each vector, and how far they are from it."""
        left = units - self.centres[own]
        codes = np.stack([nearest_of(left[:, p], w) for p, w in zip(self.parts, self.words)], axis=1)
        for i, (p, w) in enumerate(zip(self.parts, self.words)):
            left[:, p] -= w[codes[:, i]]
        return codes.astype(np.uint8), np.sqrt((left**2).sum(1))

    def distances(self, units: np.ndarray, one_list: int, codes: np.ndarray) -> np.ndarray:
        """Squared distances of vectors to the codes of one list, by table look-up."""
        left = units - self.centres[one_list]
        total = np.zeros((len(units), len(codes)))
        for i, (p, w) in enumerate(zip(self.parts, self.words)):
            total += squares(left[:, p], w)[:, codes[:, i]]
        return total


def smallest_labels(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes the least node that links (a, b) connect it with."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new


def _link_tile(book: Codebook, rows: pd.DataFrame, one_list: int, cosine: float) -> pd.DataFrame:
    """(node, other, links) of one tile: each node's new links, and a node it is connected with."""
    units = np.frombuffer(b"".join(rows["vector"]), np.float32 if len(rows["vector"].iloc[0]) == 4 * book.centres.shape[1] else np.float64)
    units = units.reshape(len(rows), -1).astype(np.float64)
    units /= np.sqrt((units**2).sum(1))[:, None]
    listed = rows["listed"].to_numpy(bool)
    asking, held = np.flatnonzero(~listed), np.flatnonzero(listed)
    nodes, copies, own = (rows[c].to_numpy(np.int64) for c in ("node", "copies", "own"))
    codes = np.frombuffer(b"".join(rows["codes"].iloc[held]), np.uint8).reshape(len(held), -1)
    radius = math.sqrt(2 - 2 * cosine) + rows["error"].to_numpy()[held] + ROUNDING
    close = book.distances(units[asking], one_list, codes) <= radius**2
    some, such = np.flatnonzero(close.any(1)), np.flatnonzero(close.any(0))
    exact = (units[asking[some]] @ units[held[such]].T >= cosine) & close[np.ix_(some, such)]
    i, j = np.nonzero(exact)
    a, b = asking[some[i]], held[such[j]]
    other = nodes[a] != nodes[b]
    a, b = a[other], b[other]
    links = np.bincount(a, copies[b], len(rows))
    # A listed vector that searches the other's list as well finds the link there by itself.
    rest = own[a] != one_list
    a_, b_ = a[rest], b[rest]
    lists = [np.frombuffer(x, np.int32) for x in rows["lists"].iloc[held]]
    place = np.zeros(len(rows), np.int64)
    place[held] = np.arange(len(held))
    span = len(book.centres)
    searched = np.concatenate([np.empty(0, np.int64), *(k * span + x.astype(np.int64) for k, x in enumerate(lists))])
    alone = ~np.isin(place[b_] * span + own[a_], searched)
    links += np.bincount(b_[alone], copies[a_[alone]], len(rows))
    label = smallest_labels(len(rows), a, b)
    linked = np.unique(np.concatenate([a, b]))
    return pd.DataFrame({"node": nodes[linked], "other": nodes[label[linked]], "links": links[linked].astype(np.int64)})


def _packed(vectors: pa.Array) -> list[bytes]:
    """The bytes of each list of floats."""
    flat = vectors.values.to_numpy(zero_copy_only=False)
    ends = vectors.offsets.to_numpy()
    return [flat[i:j].tobytes() for i, j in zip(ends[:-1], ends[1:])]


def vector_links(nodes: DataFrame, cosine: float, certainty: float = CERTAINTY, sample: int = SAMPLE) -> DataFrame:
    """(node, other, links): parts of each node's number of links, and nodes it is connected with.

    ``nodes``: rows of (node, vector, copies) with a whole number for each distinct vector.
    """
    spark = nodes.sparkSession
    total = nodes.count()
    share = min(1.0, sample / max(total, 1))
    chosen = nodes.filter(F.pmod(F.xxhash64("node"), F.lit(1 << 40)) <= int(share * (1 << 40)))
    learnt: dict[int, list] = {}
    for vector in chosen.select("vector").toPandas()["vector"]:
        learnt.setdefault(len(vector), []).append(vector)
    books = {}
    for width, vectors in learnt.items():
        units = np.array(vectors, np.float64)
        units /= np.sqrt((units**2).sum(1))[:, None]
        lists = min(len(units) // 16, 4 * math.isqrt(int(len(units) / share)))
        books[width] = Codebook(units, max(1, lists))
    shared = spark.sparkContext.broadcast(books)

    def book_of(width: int) -> Codebook:
        return shared.value.get(width) or Codebook(np.empty((0, width)), 1)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, TILE) for b in batches for i in range(0, b.num_rows, TILE)):
            vectors = _packed(batch.column("vector"))
            kind = batch.column("vector").type.value_type.to_pandas_dtype()
            widths = np.array([len(x) for x in vectors]) // np.dtype(kind).itemsize
            for width in np.unique(widths):
                which = np.flatnonzero(widths == width)
                book = book_of(int(width))
                units = np.frombuffer(b"".join(vectors[i] for i in which), kind).reshape(-1, width).astype(np.float64)
                units /= np.sqrt((units**2).sum(1))[:, None]
                reach = math.sqrt(2 - 2 * cosine) / 2 * min(1.0, certainty / math.sqrt(width))
                own, lists = book.lists_of(units, reach)
                codes, errors = book.encode(units, own)
                yield pa.RecordBatch.from_pydict(
                    {
                        "node": batch.column("node").take(pa.array(which)),
                        "copies": batch.column("copies").take(pa.array(which)),
                        "width": pa.array(np.full(len(which), width, np.int32)),
                        "own": pa.array(own.astype(np.int32)),
                        "lists": pa.array([x.astype(np.int32).tolist() for x in lists], pa.list_(pa.int32())),
                        "codes": pa.array([x.tobytes() for x in codes], pa.binary()),
                        "error": pa.array(errors),
                        "vector": pa.array([vectors[i] for i in which], pa.binary()),
                    }
                )

    fields = "node long, copies long, width int, own int, lists array<int>, codes binary, error double, vector binary"
    placed = staged(nodes.select("node", "copies", "vector").mapInArrow(place, fields), "coded-vectors")

    # Long lists, and lists that many vectors search, are compared in tiles. There is a row for each list.
    asked = placed.select("width", "own", F.explode("lists").alias("list"))
    in_list = F.col("list") == F.col("own")
    tiles = staged(
        asked.groupBy("width", "list").agg(
            F.ceil(F.count(F.when(in_list, 1)) / TILE).alias("rows"), F.ceil(F.count(F.lit(1)) / TILE).alias("columns")
        ),
        "tiles",
    )
    every = {x: F.explode(F.sequence(F.lit(1).cast("long"), x)).alias(x[:-1]) for x in ("rows", "columns")}
    one = {x: (1 + F.pmod(F.xxhash64("node"), F.col(x))).alias(x[:-1]) for x in ("rows", "columns")}
    listed = placed.withColumn("list", F.col("own")).join(tiles, ["width", "list"])
    listed = listed.select("*", one["rows"], every["columns"], F.lit(True).alias("listed"))
    asking = placed.withColumn("list", F.explode("lists")).join(tiles.filter("rows > 0"), ["width", "list"])
    asking = asking.select("*", one["columns"], every["rows"], F.lit(False).alias("listed"))
    names = ["width", "list", "row", "column", "listed", "node", "copies", "own", "vector"]
    both = listed.select(*names, "codes", "error", "lists").unionByName(asking.select(*names), allowMissingColumns=True)

    def link(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.assign(lists=[b"" if x is None else np.asarray(x, np.int32).tobytes() for x in rows["lists"]])
        return _link_tile(book_of(int(key[0])), rows, int(key[1]), cosine)

    key = ["width", "list", "row", "column"]
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return both.repartition(tasks, *key).groupBy(*key).applyInPandas(link, "node long, other long, links long")


def near_vectors(
    df: DataFrame, cosine: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding", **options
) -> DataFrame:
    """(id, n_links, component_id, kept) for every row of ``df``.

    Vectors are linked if their cosine is at least ``cosine``; ``n_links`` counts the rows
    that a row is linked with, copies included. ``component_id`` is the least id reached by
    links, ``kept`` marks its row. Vectors of different length, rows without an id and
    vectors that are null, zero or not finite are linked with nothing. ``options`` are
    those of ``vector_links``.
    """
    rows = df.select(F.col(id_col).alias("id"), F.when(usable(F.col(vector_col)) & F.col(id_col).isNotNull(), F.col(vector_col)).alias("vector"))
    distinct = rows.filter("vector IS NOT NULL").groupBy("vector").agg(F.min("id").alias("least"), F.count(F.lit(1)).alias("copies"))
    nodes = staged(distinct.withColumn("node", F.monotonically_increasing_id()), "vectors")
    found = staged(vector_links(nodes, cosine, **options), "vector-links")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(found.select(F.col("node").alias("src"), F.col("other").alias("dst")))
    named = nodes.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    named = named.join(links, "node", "left")
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    done = named.join(least, "component").select(
        "vector", "copies", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"
    )
    # A vector with over a thousandth of all rows is looked up in a table that then has under a thousand rows.
    many = F.col("copies") * 1000 > rows.count()
    often, seldom = (done.filter(x).drop("copies") for x in (many, ~many))
    common = often.select(F.col("vector").alias("_vector"), F.struct("n_links", "component_id").alias("common"))
    joined = rows.join(F.broadcast(common), F.col("vector") == F.col("_vector"), "left").drop("_vector")
    hot = F.col("common").isNotNull()
    n, least_id = F.col("n_links"), F.col("component_id")
    out = joined.filter(hot).select("id", "common.*").unionByName(joined.filter(~hot).drop("common").join(seldom, "vector", "left").select("id", n, least_id))
    out = out.select("id", F.coalesce(n, F.lit(0)).cast("long").alias("n_links"), F.coalesce(least_id, "id").alias("component_id"))
    return out.withColumn("kept", F.col("id").eqNullSafe(F.col("component_id")))


def embedding_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every vector with its number of near duplicates and its group."""
    return near_vectors(Tables(spark, base_dir).embeddings).withColumnRenamed("id", "vec_id")
