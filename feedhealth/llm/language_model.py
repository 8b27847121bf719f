"""Perplexity of texts under a hierarchical Pitman-Yor language model.

Tokens are the words of a text and one end mark. The context of a token is the
token before it; the first follows the end mark of another text. Every token
that occurs is a context with a restaurant of its own, however rare.
The restaurants of all contexts share a parent that knows no context. Each
table of the parent sends the spelling of its word to restaurants for
characters: one for every context of up to three characters, again sharing the
restaurant of the next shorter context as parent, down to a uniform
distribution. Words that never occurred get a probability that way.

Seatings are sampled by Gibbs sweeps; in a sweep, all customers of a dish are
seated anew given the tables of all other dishes. Predictive probabilities are
averaged over the sweeps after the first. Pairs of context and word, words, and
the longest character contexts are counted and seated on Spark. All grams count;
an alphabet of ``SYMBOLS`` bounds them to ``SYMBOLS ** ORDER``, however large the
corpus. Tables of pairs hold 64-bit fingerprints in place of words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from ..session import ship_package
from ..tables import read_table
from .text import batch_words, discard, slices, written

#: The end of a text, as a word; words proper never hold white space.
END = "\n"
#: Symbols of the spelling model: end of word, any other character, and the most frequent characters.
SYMBOLS = 64
OTHER_CHARACTERS = 1 << 20
#: Characters of the longest context, and the character itself.
ORDER = 4
#: Parts in which the restaurants of the longest contexts are seated, of ``SYMBOLS ** ORDER / BLOCKS`` grams at most.
BLOCKS = 32
DISCOUNT, STRENGTH = 0.6, 1.0
#: Words that make up one in so many tokens or more are broadcast when pairs look up their words.
FREQUENT = 2_000_000
#: Parts of the table of pairs that are shuffled one after another, so that disks never hold the whole shuffle.
PORTIONS = 4


def seat(customers: np.ndarray, opening: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Tables of each dish after its customers sat down one after another (Chinese restaurant process).

    ``opening`` is the weight of a new table for the dish: (strength + discount
    * tables of the restaurant) * probability of the dish in the parent. After the
    first 32 customers, groups of a thirty-second of those seated sit down at a time.
    """
    tables = np.minimum(customers, 1).astype(np.int64)
    seated = tables.copy()
    open_ = np.flatnonzero(customers > seated)
    while len(open_):
        n, t, o = seated[open_], tables[open_], opening[open_]
        some = np.minimum(customers[open_] - n, np.maximum(1, n // 32))
        tables[open_] += rng.binomial(some, o / (o + n - discount * t))
        seated[open_] += some
        open_ = open_[customers[open_] > seated[open_]]
    return tables


@dataclass(frozen=True)
class Level:
    """Restaurants for contexts of one length. Grams are contexts followed by a character, as sorted numbers."""

    grams: np.ndarray
    mass: np.ndarray  # by gram: its share without the parent's part
    contexts: np.ndarray
    backing: np.ndarray  # by context: the parent's share; the last is for contexts without a restaurant


def _place(keys: np.ndarray, asked: np.ndarray) -> np.ndarray:
    """Positions in sorted ``keys``, ``len(keys)`` for those not found."""
    if not len(keys):
        return np.zeros(len(asked), np.int64)
    at = np.minimum(np.searchsorted(keys, asked), len(keys) - 1)
    return np.where(keys[at] == asked, at, len(keys))


@dataclass(frozen=True)
class Spelling:
    """Character restaurants and the alphabet they use."""

    alphabet: np.ndarray  # sorted code points with a symbol of their own
    levels: list[Level]  # from the shortest context to the longest

    def grams(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each character of the words, and the end of each: its gram, its word, and whether it has no symbol."""
        texts = words.to_pylist()
        codes = np.frombuffer(("\0".join(texts) + "\0").encode("utf-32-le", "replace"), np.uint32)
        lengths = np.array([len(t) + 1 for t in texts], np.int64)
        owner = np.repeat(np.arange(len(texts)), lengths)
        at = _place(self.alphabet, codes)
        symbols = np.where(at < len(self.alphabet), at + 2, 1)
        ends = np.cumsum(lengths)
        symbols[ends - 1] = 0
        place = np.arange(len(codes)) - np.repeat(ends - lengths, lengths)
        gram = symbols.copy()
        for k in range(1, ORDER):
            gram[k:] += np.where(place[k:] >= k, symbols[:-k], 0) * SYMBOLS ** k
        return gram, owner, symbols == 1

    def probability(self, gram: np.ndarray, length: int = ORDER) -> np.ndarray:
        """Of each gram's character after its context, cut to ``length - 1`` characters."""
        found = np.full(len(gram), 1 / SYMBOLS)
        for k, level in enumerate(self.levels[:length], start=1):
            cut = gram % SYMBOLS ** k
            mass = np.append(level.mass, 0.0)[_place(level.grams, cut)]
            found = mass + level.backing[_place(level.contexts, cut // SYMBOLS)] * found
        return found

    def log_probability(self, words: pa.Array) -> np.ndarray:
        """Natural log-probability of each word's spelling."""
        gram, owner, other = self.grams(words)
        distinct, back = np.unique(gram, return_inverse=True)
        return np.bincount(owner, np.log(self.probability(distinct))[back] - other * np.log(OTHER_CHARACTERS),
                           minlength=len(words))


def seat_level(grams: np.ndarray, customers: np.ndarray, parent: np.ndarray,
               rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tables of each gram, its ``mass`` and its context's ``backing``, given its probability in the parent."""
    context = np.unique(grams // SYMBOLS, return_inverse=True)[1]
    tables = np.minimum(customers, 1)
    for _ in range(2):
        opening = (STRENGTH + DISCOUNT * np.bincount(context, tables)[context]) * parent
        tables = seat(customers, opening, DISCOUNT, rng)
    held = STRENGTH + np.bincount(context, customers)[context]
    laid = np.bincount(context, tables)[context]
    return tables, (customers - DISCOUNT * tables) / held, (STRENGTH + DISCOUNT * laid) / held


def _level(grams: np.ndarray, mass: np.ndarray, backing: np.ndarray) -> Level:
    contexts, first = np.unique(grams // SYMBOLS, return_index=True)
    return Level(grams, mass, contexts, np.append(backing[first], 1.0))


def seat_characters(words: DataFrame, before: Spelling, seed: list[int]) -> Spelling:
    """A new seating of the characters of ``words`` (``word``, and ``laid``: how often it is spelt).

    ``before`` is the seating of the sweep before, without levels at first. The
    restaurants of the longest contexts are seated on Spark, those of shorter
    ones, with ``SYMBOLS ** (ORDER - 1)`` grams at most, on the driver.
    """
    shared = words.sparkSession.sparkContext.broadcast(before)

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            gram, owner, _ = shared.value.grams(batch.column(0))
            distinct, back = np.unique(gram, return_inverse=True)
            counts = np.bincount(back, batch.column(1).to_numpy()[owner]).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(distinct), pa.array(counts)], names=["gram", "n"])

    def seat_block(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        block = block.sort_by("gram")
        grams = block.column("gram").to_numpy()
        tables, mass, backing = seat_level(grams, block.column("n").to_numpy(), shared.value.probability(grams, ORDER - 1),
                                           np.random.default_rng([*seed, key[0].as_py()]))
        return pa.table({"gram": grams.astype(np.int32), "tables": tables, "mass": mass.astype(np.float32),
                         "backing": backing.astype(np.float32)})

    block = F.pmod(F.hash(F.floor(F.col("gram") / SYMBOLS)), F.lit(BLOCKS))
    seated = (words.select("word", "laid").mapInArrow(spell, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
              .groupBy(block.alias("block")).applyInArrow(seat_block, "gram int, tables long, mass float, backing float")
              .toArrow().sort_by("gram"))
    grams, tables, mass, backing = (seated.column(c).to_numpy() for c in ("gram", "tables", "mass", "backing"))
    longest, rng = _level(grams, mass, backing), np.random.default_rng(seed)
    model = before
    for _ in range(2):
        levels, keys, customers = [longest], grams, tables
        for k in range(ORDER - 1, 0, -1):  # tables of a level are the customers of its parents
            keys, parent = np.unique(keys % SYMBOLS ** k, return_inverse=True)
            customers = np.bincount(parent, customers, minlength=len(keys)).astype(np.int64)
            customers, *shares = seat_level(keys, customers, model.probability(keys, k - 1), rng)
            levels.insert(0, _level(keys, *shares))
        model = Spelling(before.alphabet, levels)
    return model


def batch_tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct tokens of the texts; for every token its place among them, that of its context, and its text."""
    words, owner = batch_words(texts, lower=True)
    rows = len(texts)
    coded = pa.concat_arrays([words, pa.array([END] * rows, pa.string())]).dictionary_encode()
    token = coded.indices.to_numpy().astype(np.int64)
    starts, ends = (np.searchsorted(owner, np.arange(rows), side=s) for s in ("left", "right"))
    before = np.concatenate([np.arange(len(words)), ends]) - 1
    owner = np.concatenate([owner, np.arange(rows)])
    return coded.dictionary, token, np.where(before >= starts[owner], token[before], token[-1]), owner


def fingerprints(words: pa.Array) -> np.ndarray:
    """A 64-bit number for each word."""
    return pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False).view(np.int64)


def distinct_words(docs: DataFrame, text_column: str) -> DataFrame:
    """Every ``word`` of the texts, end mark included, and its fingerprint ``key``."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = batch_tokens(batch.column(0))[0]
            yield pa.RecordBatch.from_arrays([words, pa.array(fingerprints(words))], names=["word", "key"])

    return docs.select(text_column).mapInArrow(find, "word string, key long").distinct()


def pair_counts(docs: DataFrame, text_column: str, learn: Column) -> DataFrame:
    """Every ``context`` and ``key`` of a word after it, as fingerprints, and how often it was learnt (``n``)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            known = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
            words, token, context, owner = batch_tokens(batch.column(0))
            keys, pairs = fingerprints(words), context * len(words) + token
            for learnt in (True, False):
                distinct, n = np.unique(pairs[known[owner] == learnt], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys[distinct // len(words)]), pa.array(keys[distinct % len(words)]),
                                                  pa.array(n * learnt)], names=["context", "key", "n"])

    return (docs.select(F.col(text_column).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
            .mapInArrow(count, "context long, key long, n long").groupBy("context", "key").agg(F.sum("n").alias("n")))


def in_portion(k: int) -> Column:
    """Whether a ``pair`` belongs to part ``k`` of ``PORTIONS``."""
    return F.pmod("pair", F.lit(PORTIONS)) == k


def looked_up(pairs: DataFrame, contexts: DataFrame, words: DataFrame, tokens: int) -> DataFrame:
    """``pairs`` with the columns of ``contexts`` (by ``context``; ``held`` is how often it was learnt) and of
    ``words`` (by ``key``; ``word_n`` likewise). Only pairs with a rare word are shuffled."""
    common = [F.broadcast(t.where(F.col(c) * FREQUENT >= max(1, tokens))) for t, c in ((contexts, "held"), (words, "word_n"))]
    found = pairs.join(common[0], "context", "left").join(common[1], "key", "left")
    rare = F.col("held").isNull() | F.col("word_n").isNull()
    return found.where(~rare).unionByName(found.where(rare).select(*pairs.columns).join(contexts, "context").join(words, "key"))


def served(words: DataFrame, spelling: Spelling, arrived: int, laid: int) -> DataFrame:
    """``words`` with their probability in the parent restaurant (``parent``) and the weight of a new table there."""
    shared = words.sparkSession.sparkContext.broadcast(spelling)

    def serve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            customers, tables = (batch.column(c).to_numpy() for c in ("arrived", "laid"))
            spelt = np.maximum(np.exp(shared.value.log_probability(batch.column("word"))), 1e-300)
            opening = (STRENGTH + DISCOUNT * laid) * spelt
            parent = (customers - DISCOUNT * tables + opening) / (STRENGTH + arrived)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(parent), pa.array(opening)],
                                             names=[*batch.schema.names, "parent", "opening"])

    added = [StructField(c, DoubleType()) for c in ("parent", "opening")]
    return words.mapInArrow(serve, StructType([*words.schema, *added]))


def seated(dishes: DataFrame, customers: str, tables: str, seed: list[int]) -> DataFrame:
    """``dishes`` with new ``tables`` for their ``customers``, given the weight of a new table (``opening``)."""
    def sit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        draws = np.random.default_rng([*seed, TaskContext.get().partitionId()])
        for batch in batches:
            found = seat(batch.column(customers).to_numpy(), batch.column("opening").to_numpy(), DISCOUNT, draws)
            yield batch.set_column(batch.schema.get_field_index(tables), tables, pa.array(found))

    return dishes.mapInArrow(sit, dishes.schema)


@dataclass(frozen=True)
class LanguageModel:
    """``pairs`` has for each ``pair`` of context and word how often it was learnt (``n``), how often the word
    was (``word_n``), and the probability of the word in the context (``chance``)."""

    pairs: DataFrame
    tokens: int
    types: int


def fit(docs: DataFrame, text_column: str = "text", learn: Column | None = None, sweeps: int = 3, seed: int = 7) -> LanguageModel:
    """Learn from the rows of ``docs`` where ``learn`` holds; words of the other rows are scored by spelling.

    Null and empty texts hold their end mark only.
    """
    spark = docs.sparkSession
    ship_package(spark)
    pairs = written(pair_counts(docs, text_column, F.lit(True) if learn is None else learn), "word_pairs")
    count = (F.sum("n").alias("n"), F.count_if(F.col("n") > 0).alias("pairs"))
    none = F.array().cast("array<double>")
    # At first, every pair has one table. Pairs learnt once keep it, so only the others are seated.
    contexts = written(pairs.groupBy("context").agg(*count).withColumn("tables", F.col("pairs")).withColumn("backing", none), "contexts")
    words = written(distinct_words(docs, text_column).join(pairs.groupBy("key").agg(*count), "key")
                    .withColumn("arrived", F.col("pairs")).withColumn("laid", F.least("pairs", F.lit(1)).cast("long"))
                    .withColumn("parents", none), "words")
    repeated = pairs.where("n > 1").withColumn("tables", F.lit(1).cast("long")).withColumn("all_tables", F.lit(0).cast("long"))
    backing = (STRENGTH + DISCOUNT * F.col("tables")) / (STRENGTH + F.col("n"))
    letters = (words.where("laid > 0").select(F.explode(F.split("word", "")).alias("c")).where("c != ''")
               .groupBy("c").count().orderBy(F.desc("count"), "c").limit(SYMBOLS - 2).collect())
    spelling = Spelling(np.array(sorted(ord(r["c"][0]) for r in letters) or [0], np.uint32), [])
    total = lambda c: F.coalesce(F.sum(c), F.lit(0))
    for sweep in range(sweeps):
        spelling = seat_characters(words.where("laid > 0"), spelling, [seed, sweep])
        tokens, types, arrived, laid = words.agg(total("n"), F.count_if(F.col("n") > 0), total("arrived"), total("laid")).first()
        now = served(words, spelling, arrived, laid)
        if sweep or sweeps == 1:
            now = now.withColumn("parents", F.concat("parents", F.array("parent")))
        now = written(now, "served_words")
        discard(words)
        if sweep == sweeps - 1:
            break
        weighed = looked_up(repeated, contexts.select("context", F.col("n").alias("held"), F.col("tables").alias("laid")),
                            now.select("key", F.col("n").alias("word_n"), "parent"), tokens)
        opening = (STRENGTH + DISCOUNT * F.col("laid")) * F.col("parent")
        before = contexts, now, repeated
        repeated = written(seated(weighed.select("context", "key", "n", "tables", "all_tables", opening.alias("opening")),
                                  "n", "tables", [seed, sweep, 0]).drop("opening")
                           .withColumn("all_tables", F.col("all_tables") + F.col("tables")), "seated_pairs")
        more = lambda by, pairs=repeated: pairs.groupBy(by).agg(F.sum(F.col("tables") - 1).alias("more"))
        opened = F.col("pairs") + F.coalesce("more", F.lit(0))
        contexts = written(contexts.join(more("context"), "context", "left").withColumn("tables", opened).drop("more")
                           .withColumn("backing", F.concat("backing", F.array(backing))), "contexts")
        words = written(seated(now.join(more("key"), "key", "left").withColumn("arrived", opened).drop("more"),
                               "arrived", "laid", [seed, sweep, 1]).drop("parent", "opening"), "words")
        discard(*before)
    if sweeps == 1:
        contexts, repeated = contexts.withColumn("backing", F.array(backing)), repeated.withColumn("all_tables", F.col("tables"))
    samples = max(1, sweeps - 1)
    own = F.col("n") * samples - DISCOUNT * F.col("all_tables")
    shared = sum((F.col("backing")[k] * F.col("parents")[k] for k in range(samples)), F.lit(0.0))
    tabled = (pairs.where("n < 2").withColumn("all_tables", F.col("n") * samples)
              .unionByName(repeated.select("context", "key", "n", "all_tables")))
    chances = (looked_up(tabled, contexts.select("context", F.col("n").alias("held"), "backing"),
                         now.select("key", F.col("n").alias("word_n"), "parents"), tokens)
               .select(F.col("context").bitwiseXOR(F.shiftleft("key", 1)).bitwiseXOR(F.shiftrightunsigned("key", 63)).alias("pair"),
                       "n", "word_n", ((own / (STRENGTH + F.col("held")) + shared) / samples).cast("float").alias("chance")))
    portions = [written(chances.where(in_portion(k)), "pair_chances") for k in range(PORTIONS)]
    discard(pairs, contexts, now, repeated)
    return LanguageModel(reduce(DataFrame.unionByName, portions), tokens, types)


def score(docs: DataFrame, model: LanguageModel, text_column: str = "text", common: int = 1_000_000) -> DataFrame:
    """``docs`` without the text, with ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    ``score`` is the model's log10 probability of the text, ``base_score`` that
    of an add-0.1 unigram model. Pairs of words that make up one in ``common``
    tokens or more are broadcast; the others of each text are joined with the
    table of pairs. Every pair must have been seen by :func:`fit`, to learn from
    or not.
    """
    spark = docs.sparkSession
    values = ((F.col("word_n") > 0).cast("double").alias("known"),
              F.log10((F.col("word_n") + 0.1) / (model.tokens + 0.1 * (model.types + 1))).alias("base"),
              F.log10(F.col("chance").cast("double")).alias("model"))
    top = model.pairs.where(F.col("n") * common >= max(1, model.tokens)).select("pair", *values).toArrow().sort_by("pair")
    shared = spark.sparkContext.broadcast((
        top.column("pair").to_numpy(), [np.append(top.column(c).to_numpy(), 0.0) for c in ("known", "base", "model")]))
    added = (text_column, "n_tokens", "n_known", "base_score", "score")
    names = {f"kept_{k}": f for k, f in enumerate(f for f in docs.schema if f.name not in added)}
    rests = [f"rest_{k}" for k in range(PORTIONS)]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, values = shared.value
        for batch in slices(batches):
            rows = len(batch)
            words, token, context, owner = batch_tokens(batch.column("text"))
            keys = fingerprints(words).view(np.uint64)
            turned = (keys << np.uint64(1)) ^ (keys >> np.uint64(63))
            pairs = (keys[context] ^ turned[token]).view(np.int64)
            at = _place(frequent, pairs)
            rest = np.flatnonzero(at == len(frequent))
            rest = rest[np.argsort(owner[rest], kind="stable")]
            parts = [rest[pairs[rest] % PORTIONS == k] for k in range(PORTIONS)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(n) for n in names] + [pa.array(np.bincount(owner, minlength=rows))]
                + [pa.array(np.bincount(owner, v[at], minlength=rows)) for v in values]
                + [pa.ListArray.from_arrays(pa.array(np.searchsorted(owner[part], np.arange(rows + 1)).astype(np.int32)), pa.array(pairs[part]))
                   for part in parts],
                names=[*names, "n_tokens", "known", "base", "model", *rests])

    kept = "".join(f"{n} {f.dataType.simpleString()}, " for n, f in names.items())
    first = written(docs.select(*[docs[f"`{f.name}`"].alias(n) for n, f in names.items()], docs[text_column].alias("text")).mapInArrow(
        sums, f"{kept}n_tokens long, known double, base double, model double, {', '.join(f'{r} array<long>' for r in rests)}")
        .withColumn("_row", F.monotonically_increasing_id()), "text_scores")
    met = [written(first.select("_row", F.explode(rest).alias("pair"))
                   .join(model.pairs.where(in_portion(k)).select("pair", *values).hint("shuffle_hash"), "pair")
                   .groupBy("_row").agg(*[F.sum(c).alias(c) for c in ("known", "base", "model")]), "rest_scores") for k, rest in enumerate(rests)]
    rest = reduce(DataFrame.unionByName, met).groupBy("_row").agg(*[F.sum(c).alias(f"more_{c}") for c in ("known", "base", "model")])
    whole = lambda c: F.col(c) + F.coalesce(F.col(f"more_{c}"), F.lit(0))
    return first.drop(*rests).join(rest, "_row", "left").select(
        *[F.col(n).alias(f.name) for n, f in names.items()], "n_tokens", whole("known").cast("long").alias("n_known"), whole("base").alias("base_score"),
        whole("model").alias("score"))


def perplexity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probabilities of every document; a tenth of the documents is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    docs = read_table(spark, tables_dir, "documents").select("doc_id", held_out.alias("held_out"), "text")
    model = fit(docs, learn=~F.col("held_out"))
    return score(docs, model).select("doc_id", "held_out", "n_tokens", "n_known",
                                     F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
