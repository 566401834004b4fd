"""Nearest neighbours and near duplicates against brute force."""

from itertools import combinations

import numpy as np
import pyarrow as pa

from pricelake.llm import vantage_trees
from pricelake.llm.near_duplicates import document_groups, keep_one_of_each, near_duplicates, shingles, tile_links
from pricelake.llm.staging import staged
from pricelake.llm.vantage_trees import build, embedding_neighbours, nearest, build_trees, search


def test_factor_one_is_exact():
    rng = np.random.default_rng(2)
    points = rng.integers(0, 4, (900, 4)).astype(float)  # many ties and copies
    ids = rng.permutation(900).astype(np.int64)
    order, bounds = build(points)
    found = search(points[order], ids[order], bounds, points[:60], ids[:60], 10, 1.0)
    for q in range(60):
        far = np.sqrt(((points - points[q]) ** 2).sum(axis=1))
        far[q] = np.inf
        assert found.ids[q].tolist() == ids[np.lexsort((ids, far))[:10]].tolist()


def test_recall(spark, medium):
    rows = spark.read.parquet(f"{medium}/embeddings.parquet").toPandas()
    points, ids = np.stack(rows["embedding"]).astype(float), rows["vec_id"].to_numpy()
    got = embedding_neighbours(spark, medium).toPandas().sort_values("rank").groupby("query_id")["vec_id"].apply(set)
    hits = []
    for q in np.flatnonzero(ids % 100 == 0):
        far = np.sqrt(((points - points[q]) ** 2).sum(axis=1))
        far[q] = np.inf
        hits.append(len(got[ids[q]] & set(ids[np.lexsort((ids, far))[:10]])) / 10)
    assert len(got) == len(hits) and np.mean(hits) >= 0.9


def test_cells_are_searched_exactly_at_factor_one(spark, monkeypatch):
    # Made-up clusters, one of them a single vector repeated under many ids.
    monkeypatch.setattr(vantage_trees, "SHARD", 100)
    rng = np.random.default_rng(5)
    points = np.concatenate([rng.normal(i % 7, 0.3, (1, 6)) for i in range(900)] + [np.ones((400, 6))])
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    vectors = spark.createDataFrame([*rows, rows[3], rows[3], (5000, None)], "id long, vector array<double>")
    forest = build_trees(vectors)
    assert forest.trees.count() > 8 and forest.trees.select("cell").distinct().count() > 3
    got = nearest(forest, vectors.filter("id % 50 = 3"), 10, 1.0).orderBy("query_id", "rank").collect()
    want = []
    for q in range(3, len(points), 50):
        far = np.sqrt(((points - points[q]) ** 2).sum(axis=1))
        far[q] = np.inf
        want += [(q, int(i)) for i in np.lexsort((np.arange(len(points)), far))[:10]]
    assert [(r.query_id, r.id) for r in got] == want


def test_odd_vectors(spark, odd):
    rows = embedding_neighbours(spark, odd).toPandas()
    assert np.isfinite(rows["score"]).all() and (rows["query_id"] != rows["vec_id"]).all()
    two = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, [1.0])], "id long, vector array<double>")
    assert {(r.query_id, r.id) for r in nearest(build_trees(two), two).collect()} == {(1, 2), (2, 1)}
    assert nearest(build_trees(two.limit(0)), two.limit(0)).count() == 0


def plain_groups(texts, width, percent):
    sets = {i: set(shingles(t, width).tolist()) for i, t in texts}
    label = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common) and label[a] != label[b]:
            low, high = sorted((label[a], label[b]))
            label = {i: low if x == high else x for i, x in label.items()}
    return label


def test_groups_equal_brute_force(spark, small):
    texts = [tuple(r) for r in spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").collect()]
    got = {r.doc_id: r.component_id for r in document_groups(spark, small).collect()}
    assert got == plain_groups(texts, 3, 85)


def test_large_group_and_odd_rows(spark):
    # Made-up texts: edits of one text, so that many pairs lie close to the limit.
    rng = np.random.default_rng(4)
    base = [f"w{i}" for i in range(120)]
    texts = []
    for i in range(150):
        words = list(base)
        for at in rng.choice(120, 4, replace=False):
            words[at] = f"x{i}y{at}"
        texts.append((i, " ".join(words)))
    texts += [(200, "Two  words"), (201, "two words"), (202, "two words"), (203, ""), (204, None), (205, " \n"), (206, texts[0][1])]
    df = spark.createDataFrame(texts, "doc_id long, text string")
    got = {r.id: r.component_id for r in near_duplicates(df, 3, 85).collect()}
    assert got == plain_groups(texts, 3, 85)
    kept = keep_one_of_each(df)
    assert kept.columns == df.columns and {203, 204, 205, 200, 202} <= {r.doc_id for r in kept.collect()}
    assert keep_one_of_each(df.limit(0)).count() == 0


def test_tile_links_connect_all_similar_sets():
    rng = np.random.default_rng(6)
    sets = [np.unique(rng.integers(0, 60, 50).astype(np.uint64)) for _ in range(80)]
    links = tile_links(sets, list(range(80)), 60)
    label = plain = {i: i for i in range(80)}
    for a, b in combinations(range(80), 2):
        common = len(np.intersect1d(sets[a], sets[b]))
        if 100 * common >= 60 * (len(sets[a]) + len(sets[b]) - common):
            plain = {i: plain[a] if x == plain[b] else x for i, x in plain.items()}
    for a, b in links:
        label = {i: label[a] if x == label[b] else x for i, x in label.items()}
    groups = lambda of: {frozenset(i for i in of if of[i] == x) for x in of.values()}
    assert groups(label) == groups(plain)


def test_ids_with_two_texts_and_texts_without_id(spark):
    # Made-up texts: each pair differs in one word.
    pairs = [[" ".join([f"{p}{i}" for i in range(60)] + [end]) for end in ("one", "two")] for p in "abc"]
    rows = [(1, pairs[0][0]), (1, pairs[1][0]), (2, pairs[0][1]), (3, pairs[1][1]), (None, pairs[2][0]), (None, pairs[2][1])]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, 85).collect()
    assert {r.id: r.component_id for r in got} == {1: 1, 2: 1, 3: 1, None: None}


def test_staged_steps_hand_few_texts_to_python_at_once(spark):
    def count(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": pa.array([batch.num_rows], pa.int64())})

    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    counts = [r["n"] for r in staged(spark.range(0, 2500, 1, 1).mapInArrow(count, "n long"), "test-batches").collect()]
    assert sum(counts) == 2500 and max(counts) <= 1000
    assert spark.conf.get(setting) == before
