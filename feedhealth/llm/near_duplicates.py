"""Near-duplicate documents: b-bit MinHash signatures, a multi-index Hamming join, exact confirmation.

A document is the set of its distinct word shingles. Its signature has
``CHUNKS * ENTRIES`` MinHash values of sixteen bits. Two signatures that differ
in at most ``2 * CHUNKS - 1`` entries have, by the pigeonhole principle, a
chunk with at most one difference. Each chunk is therefore indexed once for
every entry left out, and every pair under the distance threshold meets under
an equal key. Links are then confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from ..tables import read_table
from .components import components
from .text import batch_words, written

CHUNKS = 8
ENTRIES = 5
#: Signatures that differ in so many entries at most always share a key.
MOST_DIFFERENCES = 2 * CHUNKS - 1
#: Pairs that share a key are compared by their texts if no more entries differ.
MOST_COMPARED = 20
#: Members of a family that are compared at a time, on either side.
CELL = 1000
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD,
                 0xC4CEB9FE1A85EC53, 0x2545F4914F6CDD1D, 0xA0761D6478BD642F], dtype=np.uint64)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """For each text the sorted hashes of its distinct shingles of ``width`` words.

    A text of fewer words is one shingle; a text without a word has none.
    """
    words, owner = batch_words(texts, lower=True)
    coded = words.dictionary_encode()
    values = pd.util.hash_array(np.array(coded.dictionary.to_pylist(), dtype=object), categorize=False)
    hashes = values[coded.indices.to_numpy()] if len(words) else np.zeros(0, np.uint64)
    bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
    rolled = np.zeros(len(hashes), np.uint64)
    for k in range(width):
        rolled[:len(hashes) - k] += _mixed(hashes[k:] * _ODD[k % 8] + np.uint64(k))
    found = []
    for start, end in zip(bounds[:-1], bounds[1:], strict=True):
        if 0 < end - start < width:
            short = sum((_mixed(hashes[start + k:start + k + 1] * _ODD[k % 8] + np.uint64(k)) for k in range(end - start)),
                        np.array([end - start], np.uint64))
            found.append(short)
        else:
            found.append(np.unique(rolled[start:max(start, end - width + 1)]))
    return found


def signature(shingles: np.ndarray) -> np.ndarray:
    """The low sixteen bits of each of the signature's minima."""
    n = CHUNKS * ENTRIES
    seeds = np.random.default_rng(20).integers(1, 1 << 63, size=(2, n), dtype=np.uint64) | np.uint64(1)
    least = np.full(n, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 2048):
        part = shingles[start:start + 2048, None] * seeds[0] + seeds[1]
        np.minimum(least, (part ^ (part >> np.uint64(31))).min(axis=0), out=least)
    return (_mixed(least) & np.uint64(0xFFFF)).astype(">u2")


def index_keys(signature: np.ndarray) -> np.ndarray:
    """One key of 64 bits for each chunk and each of its entries left out."""
    chunks = signature.reshape(CHUNKS, ENTRIES).astype(np.uint64)
    keys = []
    for left_out in range(ENTRIES):
        value = np.zeros(CHUNKS, np.uint64)
        for entry in np.delete(chunks, left_out, axis=1).T:
            value = (value << np.uint64(16)) | entry
        place = np.arange(CHUNKS, dtype=np.uint64) * np.uint64(ENTRIES) + np.uint64(left_out + 1)
        keys.append(_mixed(value ^ _mixed(place * _ODD[0])).view(np.int64))
    return np.concatenate(keys)


def signatures(docs: DataFrame, id_column: str, text_column: str, width: int) -> DataFrame:
    """``id``, ``n_shingles``, ``set_key`` (128-bit hash of the shingle set), ``signature`` and index ``keys``."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import hashlib

        for batch in batches:
            for start in range(0, len(batch), 2000):
                part = batch.slice(start, 2000)
                sets = shingle_sets(part.column(1), width)
                signed = [signature(s) if len(s) else None for s in sets]
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.md5(s.tobytes()).digest() if len(s) else None for s in sets], pa.binary()),
                    pa.array([None if s is None else s.tobytes() for s in signed], pa.binary()),
                    pa.array([None if s is None else index_keys(s) for s in signed], pa.list_(pa.int64()))],
                    names=["id", "n_shingles", "set_key", "signature", "keys"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column), F.coalesce(F.col(text_column), F.lit(""))).mapInArrow(
        sign, f"id {kind}, n_shingles long, set_key binary, signature binary, keys array<long>")


def _confirmed(pairs: DataFrame, texts: DataFrame, width: int, similarity: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose full shingle sets are similar enough."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                linked = []
                for x, y in zip(shingle_sets(part.column(2), width), shingle_sets(part.column(3), width), strict=True):
                    common = len(np.intersect1d(x, y, assume_unique=True))
                    linked.append(100 * common >= similarity * (len(x) + len(y) - common))
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1)], names=["a", "b"]).filter(
                    pa.array(linked, pa.bool_()))

    kind = pairs.schema["a"].dataType.simpleString()
    joined = (pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
              .join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b"))
    return joined.select("a", "b", "text_a", "text_b").mapInArrow(compare, f"a {kind}, b {kind}")


def _links_in_cells(members: DataFrame, texts: DataFrame, width: int, similarity: int) -> DataFrame:
    """Links between members of a family that are in different parts.

    ``members`` has ``leader``, ``node``, ``part``, ``home`` (the part of the
    leader) and ``cells``, the number of cells on a side. Members outside the home part are compared with all members. A
    family is cut into cells of at most ``CELL`` members on either side, and a
    cell returns one link for each member and part it is linked with.
    """
    def compare(cell: pa.Table) -> pa.Table:
        cell = cell.combine_chunks()
        sets = shingle_sets(cell.column("text").combine_chunks(), width)
        sizes = np.array([len(s) for s in sets])
        coded = np.unique(np.concatenate(sets), return_inverse=True)[1]
        starts = np.cumsum(sizes) - sizes
        asks = cell.column("asks").to_numpy()
        rows = np.flatnonzero(~asks)
        part = np.array(cell.column("part").combine_chunks().dictionary_encode().indices)
        mark = np.zeros(coded.max(initial=0) + 1, np.int32)
        links = []
        for k in np.flatnonzero(asks):
            own = coded[starts[k]:starts[k] + sizes[k]]
            mark[own] = 1
            common = np.add.reduceat(mark[coded], starts)[rows]
            mark[own] = 0
            near = rows[(100 * common >= similarity * (sizes[rows] + sizes[k] - common)) & (part[rows] != part[k])]
            links += [(k, near[i]) for i in np.unique(part[near], return_index=True)[1]]
        a, b = (pa.array([x[side] for x in links], pa.int64()) for side in (0, 1))
        return pa.table({"a": cell.column("node").take(a), "b": cell.column("node").take(b)})

    own = F.pmod(F.hash("node"), F.col("cells"))
    every = F.explode(F.sequence(F.lit(0), F.col("cells") - 1))
    placed = (members.select("leader", "node", "part", own.alias("row"), every.alias("column"), F.lit(False).alias("asks"))
              .unionByName(members.where("part != home").select(
                  "leader", "node", "part", every.alias("row"), own.alias("column"), F.lit(True).alias("asks"))))
    kind = members.schema["node"].dataType.simpleString()
    return (placed.join(texts.withColumnRenamed("id", "node"), "node").groupBy("leader", "row", "column")
            .applyInArrow(compare, f"a {kind}, b {kind}"))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 5,
                    similarity: int = 80) -> DataFrame:
    """``id``, ``n_shingles`` and ``component_id`` (the smallest linked id) of every document.

    Documents with ``100 * intersection >= similarity * union`` of their
    shingle sets are linked, and links are followed. Documents with equal sets
    are represented by the smallest id. Within an index bucket, members are
    first compared with its leader only, the member with the most neighbours.
    The buckets of a leader are its family. Members that this leaves outside
    the leader's component are then compared with the whole family, so no link
    is lost and a group of copies isn't spread into all its pairs.

    Signatures estimate similarity. Pairs that differ in more than
    ``MOST_DIFFERENCES`` entries mostly share a key as well. Of pairs at exactly
    0.8, about 3 in 100,000 share none or differ in more than ``MOST_COMPARED``
    entries. Such a link is missed unless other documents connect the two.

    Null, empty and wordless texts have no shingles and link with nothing;
    rows without an id are left out of the links and keep a null id; rows that
    repeat an id are one node.
    """
    spark = docs.sparkSession
    ship_package(spark)
    signed = written(signatures(docs, id_column, text_column, width), "signatures")
    usable = signed.where("n_shingles > 0 and id is not null")
    classes = written(usable.groupBy("set_key").agg(
        F.min("id").alias("node"), F.min_by("signature", "id").alias("signature"),
        F.min_by("keys", "id").alias("keys")), "set_classes")

    keyed = classes.select("node", F.explode("keys").alias("key"))
    sizes = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    shared = written(keyed.join(sizes, "key"), "shared_keys")
    central = shared.groupBy("node").agg(F.sum("n").alias("neighbours"))
    leaders = written(shared.join(central, "node").groupBy("key").agg(
        F.max(F.struct("neighbours", "node")).alias("most")).select("key", F.col("most.node").alias("leader")), "bucket_leaders")
    families = written(shared.select("key", "node").join(leaders, "key").select("leader", "node").distinct(), "families")
    texts = written(docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
                    .join(families.select(F.col("node").alias("id")).distinct().hint("merge"), "id")
                    .dropDuplicates(["id"]), "candidate_texts")

    signs = classes.select("node", "signature")
    stars = (families.where("node != leader").select(F.col("leader").alias("a"), F.col("node").alias("b"))
             .join(signs.select(F.col("node").alias("a"), F.col("signature").alias("sign_a")), "a")
             .join(signs.select(F.col("node").alias("b"), F.col("signature").alias("sign_b")), "b")
             .where(differences("sign_a", "sign_b") <= MOST_COMPARED).select("a", "b"))
    links = written(_confirmed(stars, texts, width, similarity), "near_links")
    parts = written(components(links).withColumnRenamed("id", "node"), "near_parts")

    placed = families.join(parts, "node", "left").select("leader", "node", F.coalesce("component_id", "node").alias("part"))
    homes = placed.where("leader = node").select("leader", F.col("part").alias("home"))
    cells = families.groupBy("leader").agg(F.ceil(F.count("*") / CELL).cast("int").alias("cells"))
    open_families = written(placed.join(homes, "leader").where("part != home").select("leader", "home").distinct()
                            .join(cells, "leader"), "open_leaders")
    members = written(placed.join(open_families, "leader"), "open_families")
    more = written(_links_in_cells(members, texts, width, similarity), "near_links")
    found = components(links.unionByName(more))

    nodes = usable.join(classes.select("set_key", "node"), "set_key").select("id", "node").join(
        found.withColumnRenamed("id", "node"), "node", "left").select(
        "id", F.coalesce("component_id", "node").alias("component_id")).distinct()
    return signed.select("id", "n_shingles").join(nodes, "id", "left").select(
        "id", "n_shingles", F.coalesce("component_id", "id").alias("component_id"))


def differences(left: str, right: str):
    """In how many entries of two bytes two signatures differ."""
    total = F.lit(0)
    for start in range(0, 2 * CHUNKS * ENTRIES, 6):
        number = lambda c: F.conv(F.hex(F.substring(F.col(c), start + 1, 6)), 16, 10).cast("long")
        bits = number(left).bitwiseXOR(number(right))
        for shift in (8, 4, 2, 1):
            bits = bits.bitwiseOR(F.shiftright(bits, shift))
        total = total + F.bit_count(bits.bitwiseAND(F.lit(0x000100010001)))
    return total


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         width: int = 5, similarity: int = 80) -> DataFrame:
    """``docs`` with the smallest id of each group of near duplicates only; columns unchanged."""
    dropped = near_duplicates(docs, id_column, text_column, width, similarity).where("id != component_id").select(
        F.col("id").alias(id_column)).distinct()
    return docs.join(dropped.hint("merge"), id_column, "left_anti").select(docs.columns)


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document, on shingles of four words."""
    docs = read_table(spark, tables_dir, "documents")
    return near_duplicates(docs, width=4).select(
        F.col("id").alias("doc_id"), "n_shingles", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
