"""URL filter: explicit rules first, then the words in host names and paths.

Concatenated host names are split into words by a unigram Viterbi search, with
word counts from the pages' own text. A multinomial naive Bayes classifier then
scores host words and path tokens. It learns from all URLs. Examples to block
are those whose page is about unwanted topics, by the words of its text, and
those with such a word themselves; the others are examples to allow. So the
host of a gambling site is blocked whatever its name.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from ..tables import read_table
from .text import written

#: Words of unwanted topics: gambling, drugs, adult content, fraud, advertising.
UNWANTED = ("casino", "poker", "bet", "bets", "betting", "jackpot", "slots", "lottery", "pills", "pharmacy", "viagra", "cialis",
            "adult", "porn", "sex", "xxx", "escort", "spam", "malware", "phishing", "warez", "torrent", "payday", "loans", "ads",
            "adserver", "doubleclick", "clickbait")
#: Host and path of a rule, and its verdict.
RULES = (("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"),
         ("com", "/de/", "block"))
#: A page is about unwanted topics if one in so many of its words is listed, and so many are in all.
ONE_WORD_IN, LEAST_WORDS = 50, 3
BUCKETS = 1 << 16
LONGEST_WORD = 24


def url_host(url: Column) -> Column:
    """From the first ``://`` to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"^[\s\S]*?://([^/?#]*)", 1)
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^[\s\S]*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules=RULES) -> tuple[Column, Column]:
    """The longest rule for the host or a domain above it whose path starts the URL's path, and its verdict."""
    found, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule_host, rule_path, rule_verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(rule_path)
        found = F.when(fits, rule_host + rule_path).otherwise(found)
        verdict = F.when(fits, rule_verdict).otherwise(verdict)
    return found, verdict


def split_words(name: str, counts: dict[str, int], total: int) -> list[str]:
    """The most probable words that make up ``name``; unknown strings cost ten times more for each letter."""
    best = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        options = []
        for start in range(max(0, end - LONGEST_WORD), end):
            word = name[start:end]
            chance = counts[word] / total if word in counts else 10.0 / (total * 10.0 ** len(word))
            options.append((best[start][0] + math.log(chance), start))
        best.append(max(options))
    words, end = [], len(name)
    while end:
        start = best[end][1]
        words.append(name[start:end])
        end = start
    return words[::-1]


def _page_text(html: Column) -> Column:
    return F.regexp_replace(F.lower(F.coalesce(html, F.lit(""))), r"<[^>]*>", " ")


def about_unwanted(html: Column) -> Column:
    """Whether a page's text is about unwanted topics."""
    text = _page_text(html)
    listed = F.regexp_count(text, F.lit(rf"(?<![a-z])(?:{'|'.join(UNWANTED)})(?![a-z])"))
    return (listed >= LEAST_WORDS) & (ONE_WORD_IN * listed >= F.regexp_count(text, F.lit("[a-z]+")))


def page_word_counts(html: Column, pages: DataFrame) -> DataFrame:
    """``word`` and ``n``: words of the Latin alphabet in the pages' text."""
    return (pages.select(F.explode(F.split(_page_text(html), "[^a-z]+")).alias("word"))
            .where(F.length("word").between(1, LONGEST_WORD)).groupBy("word").agg(F.count("*").alias("n")))


def host_words(hosts: DataFrame, words: DataFrame) -> DataFrame:
    """``host`` and its ``words``: labels are cut at dots, hyphens and digits, then split into known words.

    Only counts of words that occur inside a host name are gathered, for each
    name apart; their number is bounded by the length of a name.
    """
    cut = F.filter(F.split("host", "[^a-z]+"), lambda x: F.length(x) > 0)
    parts = hosts.where("host != ''").select("host", F.posexplode(cut).alias("place", "part"))
    names = parts.select("part").distinct()
    inside = names.select("part", F.explode(F.flatten(F.transform(
        F.sequence(F.lit(1), F.length("part")), lambda i: F.transform(
            F.sequence(F.lit(1), F.least(F.lit(LONGEST_WORD), F.length("part") - i + 1)),
            lambda n: F.substring("part", i, n))))).alias("word")).distinct()
    listed = hosts.sparkSession.createDataFrame([(w, 1000) for w in UNWANTED], "word string, n long")
    total = words.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0] + 1000 * len(UNWANTED)
    known = inside.join(words.unionByName(listed).groupBy("word").agg(F.sum("n").alias("n")), "word").groupBy("part").agg(
        F.map_from_entries(F.collect_list(F.struct("word", "n"))).alias("counts"))
    split = F.udf(lambda part, counts: split_words(part, counts or {}, total), "array<string>")
    found = names.join(known, "part", "left").select("part", split("part", "counts").alias("words"))
    return parts.join(found, "part").groupBy("host").agg(
        F.flatten(F.transform(F.sort_array(F.collect_list(F.struct("place", "words"))), lambda x: x["words"])).alias("words"))


def judge_urls(pages: DataFrame, url_column: str = "url", html_column: str = "html", rules=RULES) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict`` (allow or block) and the classifier's ``score``.

    A rule's verdict holds where a rule fits; ``rule`` is null elsewhere. The
    score is the log-odds for blocking. URLs that are null or have no ``://``
    have empty parts and are judged by the classifier's prior alone.
    """
    spark = pages.sparkSession
    ship_package(spark)
    pages = pages.withColumns({"host": url_host(F.col(url_column)), "path": url_path(F.col(url_column))})
    hosts = written(host_words(pages.select("host").distinct(), written(page_word_counts(F.col(html_column), pages), "page_words"))
                    .select(F.col("host").alias("_host"), F.col("words").alias("_words")), "host_words")
    path_words = F.filter(F.split(F.regexp_replace(F.lower("path"), r"\d+", " 0 "), r"[^\p{L}0]+"), lambda x: F.length(x) > 0)
    tokens = F.concat(F.coalesce("_words", F.array().cast("array<string>")), F.transform(path_words, lambda x: F.concat(F.lit("/"), x)))
    buckets = F.transform("_tokens", lambda x: F.pmod(F.xxhash64(x), F.lit(BUCKETS)).cast("int"))
    coded = (pages.join(hosts, pages["host"] == hosts["_host"], "left").withColumn("_tokens", tokens)
             .withColumn("_buckets", buckets))

    unwanted = F.arrays_overlap("_tokens", F.array(*[F.lit(p + w) for w in UNWANTED for p in ("", "/")]))
    examples = coded.select((F.coalesce(unwanted, F.lit(False)) | about_unwanted(F.col(html_column))).alias("bad"), "_buckets")
    counted = (examples.select("bad", F.explode(F.concat(F.array(F.lit(-1)), "_buckets")).alias("bucket"))
               .groupBy("bucket").agg(F.count_if(F.col("bad")).alias("bad"), F.count_if(~F.col("bad")).alias("good")).toPandas())
    counts = np.zeros((BUCKETS + 1, 2))
    counts[counted["bucket"]] = counted[["bad", "good"]]
    examples_of, counts = counts[BUCKETS] + 1, counts[:BUCKETS] + 0.01
    chance = np.log(counts / counts.sum(axis=0))
    shared = spark.sparkContext.broadcast((chance[:, 0] - chance[:, 1], math.log(examples_of[0] / examples_of[1])))

    @F.pandas_udf("double")
    def odds(found):  # noqa: ANN001
        import pandas as pd
        weights, prior = shared.value
        return pd.Series([prior + weights[b].sum() for b in found], dtype=float)

    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    return coded.withColumn("score", odds("_buckets")).withColumns({
        "rule": rule, "verdict": F.coalesce(verdict, F.when(F.col("score") > 0, "block").otherwise("allow"))}).drop(
        "_host", "_words", "_tokens", "_buckets")


def url_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on the URL of every page."""
    return judge_urls(read_table(spark, tables_dir, "pages")).select("page_id", "host", "path", "rule", "verdict", "score")
