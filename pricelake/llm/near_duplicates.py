"""Near-duplicate documents: MinHash banding, verified links, connected components.

Documents with the same set of word shingles are one node from the start, so a group of
copies costs one row. Nodes that agree in a band of minima share a bucket. Comparing all
pairs of a bucket would cost its square, so links are found in two steps:

1. Each node is compared with one node of each of its buckets, and the verified links are
   joined to components.
2. Only buckets that still hold several components are compared in full, in tiles of a
   few hundred nodes. A tile counts all its intersections at once and returns just enough
   links to connect what belongs together.

Both steps confirm links on full shingle sets. The number of minima follows from the
threshold: a pair just at the threshold is missed once in ``1 / MISSED`` cases.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType

from pricelake.llm.staging import staged
from pricelake.operators.components import connected_components
from pricelake.sources.tables import Tables

MISSED = 1e-4
ROWS = 8  # minima that must agree; fewer fill buckets with texts that only share a passage
TILE = 512  # nodes compared at once
COLUMNS = 1024  # shingles counted at once
LINES = 64  # nodes of a tile whose pairs are judged at once
PIECE = 256  # texts held as Python objects at once; Spark hands over thousands
SLACK = 4.5  # standard errors below the threshold at which a signature still counts


def banding(percent: int) -> tuple[int, int]:
    """(bands, rows): as many bands of ROWS minima as the share of missed pairs allows."""
    return math.ceil(math.log(MISSED) / math.log(1 - (percent / 100) ** ROWS)), ROWS


def shingles(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of ``width`` consecutive words; of all words if there are fewer."""
    words = (text or "").encode().lower().split()  # bytes: only A-Z change, only ASCII spaces part words
    if not words:
        return np.empty(0, np.uint64)
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    mixed = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        mixed = (mixed ^ codes[k : len(codes) - width + 1 + k]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed)


def minima(sets: np.ndarray, factors: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """The least value of each universal hash function over a set."""
    folded = (sets >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(factors), 0xFFFFFFFF, np.uint32)
    for i in range(0, len(folded), 512):
        np.minimum(least, (folded[None, i : i + 512] * factors[:, None] + shifts[:, None]).min(axis=1), out=least)
    return least


def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, ``PIECE`` at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, PIECE):
            yield batch.slice(start, PIECE)


def signatures(df: DataFrame, width: int, percent: int, id_col: str, text_col: str) -> DataFrame:
    """(id, n, node, bands, marks): set size, set digest, band hashes and a byte of each minimum."""
    bands, rows = banding(percent)
    random = np.random.default_rng(11)
    factors = random.integers(0, 1 << 31, bands * rows, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    shifts = random.integers(0, 1 << 32, bands * rows, dtype=np.uint32)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            out = []
            for text in batch["text"].to_pylist():
                found = shingles(text, width)
                least = minima(found, factors, shifts)
                keys = [xxhash.xxh3_64_intdigest(x.tobytes()) - (1 << 63) for x in least.reshape(bands, rows)]
                out.append((len(found), xxhash.xxh3_128_digest(found.tobytes()), keys, least.astype(np.uint8).tobytes()))
            kinds = {"n": pa.int64(), "node": pa.binary(), "bands": pa.list_(pa.int64()), "marks": pa.binary()}
            signed = {name: pa.array(column, kind) for (name, kind), column in zip(kinds.items(), zip(*out), strict=True)}
            yield pa.RecordBatch.from_pydict({"id": batch["id"], **signed})

    kind = df.schema[id_col].dataType.simpleString()
    rows_in = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows_in.mapInArrow(sign, f"id {kind}, n long, node binary, bands array<long>, marks binary")


def _sets(texts: DataFrame, width: int) -> DataFrame:
    """(node, shingles): the packed set of each text under its digest."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            packed = [shingles(x, width).tobytes() for x in batch["text"].to_pylist()]
            nodes = [xxhash.xxh3_128_digest(x) for x in packed]
            yield pa.RecordBatch.from_pydict({"node": pa.array(nodes, pa.binary()), "shingles": pa.array(packed, pa.binary())})

    return texts.select("text").mapInArrow(pack, "node binary, shingles binary")


@F.pandas_udf(DoubleType())
def agreement(a: pd.Series, b: pd.Series) -> pd.Series:
    """The share of equal bytes of two signatures."""
    pairs = zip(a, b, strict=True)
    return pd.Series([float(np.mean(np.frombuffer(x, np.uint8) == np.frombuffer(y, np.uint8))) for x, y in pairs], dtype=float)


@F.pandas_udf(LongType())
def common(a: pd.Series, b: pd.Series) -> pd.Series:
    """The number of shingles in both sets."""
    pairs = zip(a, b, strict=True)
    return pd.Series(
        [len(np.intersect1d(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), True)) for x, y in pairs], dtype="int64"
    )


def tile_links(sets: list[np.ndarray], groups: list, percent: int) -> list[tuple[int, int]]:
    """Pairs of positions, similar and of different groups, that connect all such pairs."""
    sizes = np.array([len(s) for s in sets])
    codes, which, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    shared = times[which] > 1
    place = np.cumsum(times > 1)[which[shared]] - 1
    owner = owner[shared]
    both = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(place, kind="stable")
    place, owner = place[order], owner[order]
    for start in range(0, int(place[-1]) + 1 if len(place) else 0, COLUMNS):
        a, b = np.searchsorted(place, (start, start + COLUMNS))
        marks = np.zeros((len(sets), COLUMNS), np.float32)
        marks[owner[a:b], place[a:b] - start] = 1
        both += marks @ marks.T
    parent = {g: g for g in groups}

    def root(g):
        while parent[g] != g:
            parent[g] = parent[parent[g]]
            g = parent[g]
        return g

    links = []
    for start in range(0, len(sets), LINES):
        inter = both[start : start + LINES].astype(np.int64)
        similar = 100 * inter >= percent * (sizes[start : start + LINES, None] + sizes[None] - inter)
        for i, j in zip(*np.nonzero(np.triu(similar, start + 1)), strict=True):
            i += start
            a, b = root(groups[i]), root(groups[j])
            if a != b:
                parent[a] = b
                links.append((int(i), int(j)))
    return links


def _tiled(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(src, dst): links inside buckets (band, key) of members (node, component, n_bucket)."""
    tiles = F.ceil(F.col("n_bucket") / TILE)
    own = F.pmod(F.xxhash64("node"), tiles)
    placed = members.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), tiles - 1)))
    tile = (F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    kind = sets.schema["node"].dataType.simpleString()

    def link(docs: pd.DataFrame) -> pd.DataFrame:
        found = tile_links([np.frombuffer(x, np.uint64) for x in docs["shingles"]], list(map(bytes, docs["component"])), percent)
        nodes = docs["node"].tolist()
        return pd.DataFrame([(nodes[i], nodes[j]) for i, j in found], columns=["src", "dst"])

    # One tile at a time comes to a worker, so that its memory doesn't depend on the number of tiles.
    in_tile = placed.select("band", "key", *tile, "node", "component").join(sets, "node")
    return in_tile.groupBy("band", "key", "low", "high").applyInPandas(link, f"src {kind}, dst {kind}")


def near_duplicates(
    df: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, n_shingles, component_id, kept) for every row of ``df``.

    Documents are linked if the sets of their ``width``-word shingles share ``percent`` per
    cent of their union. ``component_id`` is the least id that can be reached, ``kept``
    marks the document of that id. Texts without words are linked with nothing. Rows that
    repeat an id are kept or dropped together; a row without an id is kept if its component
    has no id at all.
    """
    _, rows = banding(percent)
    signed = staged(signatures(df, width, percent, id_col, text_col), "signatures")
    # Equal sets have equal signatures, so any one stands for all.
    nodes = staged(
        signed.filter("n > 0").groupBy("node").agg(F.min("id").alias("least"), *(F.first(c).alias(c) for c in ("n", "bands", "marks"))),
        "nodes",
    )
    in_band = nodes.select("node", F.posexplode("bands").alias("band", "key"))
    buckets = in_band.groupBy("band", "key").agg(F.min("node").alias("centre"), F.count(F.lit(1)).alias("n_bucket"))
    members = staged(in_band.join(buckets.filter("n_bucket > 1"), ["band", "key"]), "members")

    texts = df.select(F.col(id_col).alias("least"), F.col(text_col).alias("text"))
    compared = members.select("node").distinct().join(nodes.select("node", "least"), "node")
    # An id can have several texts, and a text no id, so sets are known by what they hold.
    asked = compared.select(F.col("least").alias("_least")).distinct()
    held = _sets(texts.join(asked, F.col("least").eqNullSafe(F.col("_least")), "left_semi"), width)
    sets = staged(held.dropDuplicates(["node"]).join(compared, "node", "left_semi"), "sets")

    n_marks = banding(percent)[0] * rows
    least_agreement = percent / 100 - SLACK * math.sqrt(percent / 100 * (1 - percent / 100) / n_marks)
    a, b = (nodes.select(F.col("node").alias(x), F.col("n").alias(f"n_{x}"), F.col("marks").alias(f"m_{x}")) for x in ("src", "dst"))
    s, t = (sets.select(F.col("node").alias(x), F.col("shingles").alias(f"s_{x}")) for x in ("src", "dst"))
    stars = members.filter("node != centre").select(F.col("centre").alias("src"), F.col("node").alias("dst")).distinct()
    likely = (
        stars.join(a, "src")
        .join(b, "dst")
        .filter(100 * F.least("n_src", "n_dst") >= percent * F.greatest("n_src", "n_dst"))
        .filter(agreement("m_src", "m_dst") >= least_agreement)
        .select("src", "dst", "n_src", "n_dst")
    )
    # Written between the two Python steps, so that a task never keeps a worker for each at once.
    both = staged(likely, "likely").join(s, "src").join(t, "dst").withColumn("common", common("s_src", "s_dst"))
    links = both.filter(100 * F.col("common") >= percent * (F.col("n_src") + F.col("n_dst") - F.col("common"))).select("src", "dst")
    joined = staged(connected_components(links), "components")

    labelled = staged(
        members.join(joined, "node", "left").withColumn("component", F.coalesce("component", "node")).drop("centre"), "labelled"
    )
    mixed = labelled.groupBy("band", "key").agg(F.min("component").alias("x"), F.max("component").alias("y")).filter("x != y")
    more = _tiled(labelled.join(mixed.select("band", "key"), ["band", "key"]), sets, percent)
    edges = joined.select(F.col("node").alias("src"), F.col("component").alias("dst")).unionByName(more)
    components = connected_components(edges)

    named = nodes.select("node", "least").join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    of_node = named.join(least, "component").select("node", "component_id")
    labels = signed.select("id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("node")).alias("node"))
    done = labels.join(of_node, "node", "left").withColumn(
        "component_id", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id"))
    )
    return done.select("id", "n_shingles", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def keep_one_of_each(df: DataFrame) -> DataFrame:
    """``df`` with one document of each group of near duplicates (five words, 80 per cent)."""
    kept = near_duplicates(df).filter("kept").select(F.col("id").alias("_id")).distinct()
    return df.join(kept, F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi")


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its near-duplicate component (three words, 85 per cent)."""
    docs = Tables(spark, base_dir).documents.select("doc_id", "text")
    return near_duplicates(docs, width=3, percent=85).withColumnRenamed("id", "doc_id")
