"""Printing families against a plain union-find."""

import pandas as pd
import pytest

from pricelake.operators.components import connected_components
from pricelake.plans import families


def union_find_groups(cp):
    parent = {u: u for u in cp.unique_id}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for col in ("card_unique_id", "tcgplayer_id"):
        first = {}
        for u, k in zip(cp.unique_id, cp[col]):
            if k is None or (isinstance(k, float) and pd.isna(k)):
                continue
            if k in first:
                parent[find(u)] = find(first[k])
            else:
                first[k] = u
    members = {}
    for u in cp.unique_id:
        members.setdefault(find(u), []).append(u)
    return {u: (min(m), len(m)) for m in members.values() for u in m}


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_groups_match_union_find(spark, request, which):
    base = request.getfixturevalue(which)
    want = union_find_groups(pd.read_parquet(f"{base}/card_printing.parquet"))
    got = {r.unique_id: (r.group_id, r.group_size) for r in families.product_groups(spark, base).collect()}
    assert got == want


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(f"n{i:03d}", f"n{i + 1:03d}") for i in range(200)], "src string, dst string")
    comps = {r.component for r in connected_components(edges).collect()}
    assert comps == {"n000"}
