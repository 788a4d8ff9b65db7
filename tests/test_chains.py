"""Connected chains checked against a union-find brute force."""

import random

from typedocs.operators.chains import connected_chains


def brute_force(links):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for path, key in links:
        find(path)
        if key is not None:
            a, b = find(path), find(("key", key))
            if a != b:
                parent[a] = b
    groups = {}
    for path, _ in links:
        groups.setdefault(find(path), set()).add(path)
    out = {}
    for members in groups.values():
        for p in members:
            out[p] = (min(members), len(members))
    return out


def test_chains_match_union_find(spark):
    rng = random.Random(5)
    links = []
    for i in range(200):
        path = f"p{i:03d}"
        links.append((path, rng.choice([None, f"c:{rng.randrange(60)}"])))
        links.append((path, rng.choice([None, None, f"t:{rng.randrange(80)}"])))
    df = spark.createDataFrame(links, "path string, key string")
    got = {r.path: (r.chain, r.chain_size) for r in connected_chains(df).collect()}
    assert got == brute_force(links)
