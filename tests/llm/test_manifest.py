"""The manifest against a tree built in plain Python, on rows made up for the test."""

import hashlib

from pyspark.sql import functions as F

from feedhealth.llm.manifest import folded, leaf_digest, manifest, proof

COLUMNS = ["doc_id", "source", "n", "text"]
SCHEMA = "doc_id long, source string, n int, text string, tree string, path string"  # the last two clash on purpose


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:4]])


def tree(leaves):
    """The root of the leaves, and each leaf's siblings from its own level up."""
    paths, nodes = [[] for _ in leaves], [(d, [k]) for k, d in enumerate(leaves)]
    while len(nodes) > 1:
        above = []
        for start in range(0, len(nodes), 3):
            run = nodes[start:start + 3]
            for own, members in run:
                for k in members:
                    paths[k] += [d for d, other in run if other is not members]
            above.append((digest(*[d for d, _ in run]), [k for _, members in run for k in members]))
        nodes = above
    return nodes[0][0], paths


def expected(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    found, subroots = [], []
    for name in names:
        members = sorted(groups[name], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        subroot, paths = tree([leaf(r) for r in members])
        subroots.append(subroot)
        found.append([(r[0], leaf(r), subroot, path) for r, path in zip(members, paths, strict=True)])
    root, tops = tree(subroots)
    return sorted(((key, own, subroot, root, digest(*path, *top)) for group, top in zip(found, tops, strict=True)
                   for key, own, subroot, path in group), key=str)


def test_manifest_equals_a_tree_built_in_python(spark):
    rows = [(k, "hot", k % 7, f"text {k} é\n", "x", "y") for k in range(250)]
    rows += [(k, s, None, t, None, None) for k, s, t in [
        (1, None, None), (2, None, ""), (3, "", "a"), (5, "é", "b"), (5, "é", "b"), (5, "é", "c"), (None, "é", "d"),
        (9, "z", "x" * 5000), (10, "hot", "twin"), (-4, "hot", "before")]]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = manifest(docs, COLUMNS)
    assert sorted([tuple(r) for r in got.select(
        "doc_id", "leaf", "subroot", "root", proof(F.col("path"))).collect()], key=str) == expected(rows)


def test_only_unaltered_rows_lead_to_the_root(spark):
    rows = [(k, "ab"[k % 2], 1, f"line\n{k}", None, None) for k in range(20)]
    altered = F.when(F.col("doc_id") < 5, F.lit("altered")).otherwise(F.col("text"))
    copy = leaf_digest(F.col("doc_id"), F.col("source"), F.col("n"), altered)
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("copy", copy)
    found = manifest(docs, COLUMNS, keep=("copy",))
    right = found.where(folded(F.col("copy"), F.col("path")) == F.col("root"))
    assert sorted(r.doc_id for r in right.collect()) == list(range(5, 20))


def test_single_rows_and_no_rows(spark):
    one = manifest(spark.createDataFrame([(None, None, None, None, None, None)], SCHEMA), COLUMNS).collect()
    assert len(one) == 1 and one[0].leaf == one[0].root == one[0].subroot == digest("----") and one[0].path == []
    assert manifest(spark.createDataFrame([], SCHEMA), COLUMNS).count() == 0
