"""Repeated passages against a count of all long strings, on texts made up for the test."""

import random
from collections import Counter

from feedhealth.llm import repeated_passages
from feedhealth.llm.repeated_passages import LENGTH, without_repeats


def brute_force(rows):
    texts = [(t or "").encode() for _, t in rows]
    seen = Counter(t[p:p + LENGTH] for t in texts for p in range(len(t) - LENGTH + 1))
    found = []
    for (key, _), text in zip(rows, texts, strict=True):
        gone = [False] * (len(text) + 1)
        end = 0
        for p in range(len(text) - LENGTH + 1):
            if seen[text[p:p + LENGTH]] > 1:
                for q in range(max(p, end), p + LENGTH):
                    gone[q] = True
                end = p + LENGTH
        borders = [p for p in range(len(text) + 1) if gone[p] != (p > 0 and gone[p - 1])]
        found.append((key, len(text), tuple(zip(borders[::2], borders[1::2], strict=True)),
                      bytes(b for b, g in zip(text, gone) if not g)))
    return sorted(found, key=str)


def texts():
    rng = random.Random(4)
    prose = lambda n: "".join(rng.choice("abcdé \n") for _ in range(n))
    passage, other = prose(700), prose(450)
    rows = [prose(rng.randrange(1200)) for _ in range(20)]
    rows += [prose(rng.randrange(500)) + passage + prose(rng.randrange(500)) for _ in range(12)]
    rows += [passage[k:k + 420] + prose(50) for k in range(0, 280, 40)]
    rows += [other + prose(10) + other, other[:330] + "x" + other[331:], other[5:] + "y", "ab" * 600, "z" * 399, "z" * 400, "q" * 401]
    rows += [rows[3], rows[25], rows[25], None, "", prose(9000) + passage[:400], passage[100:499]]
    return [(k, t) for k, t in enumerate(rows)] + [(3, rows[3]), (3, "short"), (None, passage), (None, None)]


def test_every_repeated_long_string_goes(spark):
    rows = texts()
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in rows], "doc_id long, text string, id string, version int")
    got = without_repeats(docs).collect()
    assert sorted([(r.id, r.n_bytes, tuple(tuple(s) for s in r.spans), bytes(r.kept)) for r in got], key=str) == brute_force(rows)


def test_runs_cut_at_chunks_cover_every_string():
    repeated_passages._powers.cache_clear()
    data = repeated_passages.np.frombuffer(random.Random(2).randbytes(5000), "uint8")
    starts, ends = repeated_passages.np.array([0, 300, 300, 2000]), repeated_passages.np.array([300, 300, 2000, 5000])
    chunk, repeated_passages.CHUNK = repeated_passages.CHUNK, 700
    try:
        runs = [(a, b) for lo, hi, *_ in repeated_passages.anchored_runs(data, starts, ends) for a, b in zip(lo, hi, strict=True)]
    finally:
        repeated_passages.CHUNK = chunk
        repeated_passages._powers.cache_clear()
    assert sorted(p for a, b in runs for p in range(a, b + 1)) == [*range(300, 1601), *range(2000, 4601)]


def test_no_documents(spark):
    assert without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
