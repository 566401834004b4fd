"""Near-duplicate vectors against brute force."""

import math

import numpy as np

from pricelake.llm.quantized_vectors import embedding_groups, near_vectors, smallest_labels


def plain(rows, cosine=0.95):
    """id -> (links, least id reached) of rows with distinct ids."""
    ok = [(i, np.array(v, float)) for i, v in rows if i is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    links, label = {i: 0 for i, _ in rows}, {i: i for i, _ in rows}
    for width in {len(v) for _, v in ok}:
        ids = [i for i, v in ok if len(v) == width]
        units = np.stack([v / np.linalg.norm(v) for _, v in ok if len(v) == width])
        for a, b in zip(*np.nonzero(np.triu(units @ units.T >= cosine, 1))):
            a, b = ids[a], ids[b]
            links[a] += 1
            links[b] += 1
            if label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = {i: low if x == high else x for i, x in label.items()}
    return {i: (links[i], label[i]) for i in links}


def test_groups_of_made_up_vectors(spark):
    rng = np.random.default_rng(3)
    centre = rng.normal(size=24)
    rows = [(i, (centre + rng.normal(size=24) * 0.25).tolist()) for i in range(700)]  # close to the limit
    rows += [(1000 + i, rng.normal(size=24).tolist()) for i in range(900)]
    rows += [(2000 + i, rows[i % 3][1]) for i in range(40)]  # copies
    rows += [(3000, None), (3001, [0.0] * 24), (3002, [math.nan] * 24), (3003, [1.0, 2.0]), (3004, [2.0, 4.0]), (3005, [None, 1.0]), (3006, [])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "1 AS component_id")
    got = {r.id: (r.n_links, r.component_id) for r in near_vectors(df, certainty=math.inf, sample=800).collect()}
    assert got == plain(rows)
    assert near_vectors(df.limit(0)).count() == 0
    twice = near_vectors(spark.createDataFrame([(1, [1.0]), (1, [1.0]), (None, [1.0])], "vec_id long, embedding array<double>"))
    assert sorted((r.id or 0, r.n_links, r.kept) for r in twice.collect()) == [(0, 0, True), (1, 1, True), (1, 1, True)]


def test_stored_vectors(spark, medium, odd):
    for folder in (medium, odd):
        rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
        got = {r.vec_id: (r.n_links, r.component_id) for r in embedding_groups(spark, folder).collect()}
        assert got == plain(rows)


def test_labels():
    a, b = np.array([5, 4, 3, 8]), np.array([4, 3, 2, 9])
    assert smallest_labels(10, a, b).tolist() == [0, 1, 2, 2, 2, 2, 6, 7, 8, 8]
