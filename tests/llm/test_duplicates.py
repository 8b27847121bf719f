"""Exact and near duplicates against brute force, on rows made up for the tests."""

import random
import re
from itertools import combinations

from pyspark.sql import functions as F

from feedhealth.llm import components, exact_duplicates, near_duplicates

SCHEMA = "doc_id long, text string, hash string"  # hash: an extra column with a clashing name
SPACE = r"[\x20\x09-\x0D]+"


def odd_texts():
    rng = random.Random(3)
    words = [f"w{k}" for k in range(400)]
    base = [rng.choice(words) for _ in range(120)]
    texts = [None, "", " \n", "one", "One ", "a b c", " ".join(base), "  ".join(base), "x " * 3000, "été là"]
    for edits in range(1, 26):
        changed = list(base)
        for _ in range(edits // 2):
            changed[rng.randrange(120)] = rng.choice(words)
        texts.append(" ".join(changed))
    texts += [" ".join(rng.choice(words) for _ in range(60)) for _ in range(15)]
    return list(enumerate(texts))


def grouped(ids, linked):
    least = {i: i for i in ids}
    while True:
        before = dict(least)
        for a, b in linked:
            least[a] = least[b] = min(least[a], least[b])
        if least == before:
            return least


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "x") for i, t in rows], SCHEMA)


def test_exact_duplicates_match_brute_force_even_with_colliding_hashes(spark):
    rows = odd_texts()
    same = {i: re.sub(SPACE, " ", t or "") for i, t in rows}
    keep = {i: min(j for j in same if same[j] == same[i]) for i in same}
    for digest in (F.md5, lambda text: F.length(text) % 7):
        members = exact_duplicates.duplicate_members(frame(spark, rows), digest=digest).collect()
        assert {r.id: r.keep_id for r in members if r.group_size > 1} == {
            i: k for i, k in keep.items() if list(keep.values()).count(k) > 1}
    kept = exact_duplicates.drop_exact_duplicates(frame(spark, rows))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(keep.values())) and kept.columns == ["doc_id", "text", "hash"]
    assert exact_duplicates.drop_exact_duplicates(frame(spark, [])).count() == 0


def test_near_duplicates_match_brute_force(spark):
    rows = odd_texts()
    low = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = {}
    for i, t in rows:
        words = [w for w in re.split(SPACE, (t or "").translate(low)) if w]
        sets[i] = {tuple(words[k:k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    linked = [(a, b) for a, b in combinations(sets, 2)
              if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    got = near_duplicates.near_duplicates(frame(spark, rows), width=4).collect()
    assert {r.id: (r.n_shingles, r.component_id) for r in got} == {
        i: (len(sets[i]), least) for i, least in grouped(sets, linked).items()}
    assert near_duplicates.drop_near_duplicates(frame(spark, [])).count() == 0


def test_signatures_within_the_threshold_share_a_key():
    rng = random.Random(5)
    for _ in range(300):
        one = bytearray(rng.randrange(256) for _ in range(near_duplicates.CHUNKS * near_duplicates.ENTRIES))
        two = bytearray(one)
        for k in rng.sample(range(len(two)), near_duplicates.MOST_DIFFERENCES):
            two[k] ^= rng.randrange(1, 256)
        keys = [set(near_duplicates.index_keys(near_duplicates.np.array(s, "uint16")).tolist()) for s in (one, two)]
        assert keys[0] & keys[1]


def test_components_of_chains_and_stars(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 130)] + [(7, 7), (200, 150), (1, 0)]
    got = components.components(spark.createDataFrame(edges, "a long, b long")).collect()
    want = grouped({x for e in edges for x in e}, edges)
    assert {r.id: r.component_id for r in got} == {i: c for i, c in want.items() if i != c}
