"""Quality rules: clean a text line by line, then reject it if too much was lost.

Everything is Spark expressions on one row; no rows are exchanged.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import read_table
from .text import word_array

#: Phrases that site notices hold, in the languages of the corpus.
NOTICES = ("cookies?", "javascript", "all rights reserved", "terms of (?:use|service)", "privacy policy", "sign in", "log in",
           "alle rechte vorbehalten", "datenschutz(?:erklärung)?", "tous droits réservés", "mentions légales",
           "todos los derechos reservados", "política de privacidad")
#: Words that notices are made of.
NOTICE_WORDS = ("©", "accept", "accepting", "account", "agree", "all", "browser", "consent", "continue", "continuing", "cookie", "cookies",
                "copyright", "disabled", "enable", "experience", "improve", "in", "javascript", "log", "password", "please", "policy",
                "preferences", "privacy", "register", "reserved", "rights", "service", "settings", "sign", "site", "terms", "use",
                "uses", "using", "website", "akzeptieren", "alle", "datenschutz", "datenschutzerklärung", "rechte", "vorbehalten",
                "accepter", "droits", "légales", "mentions", "réservés", "tous", "utilise", "aceptar", "derechos", "los", "política",
                "privacidad", "reservados", "todos")
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5


def _bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _count(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))


def repeated_words(words: Column) -> Column:
    """Words covered by five-word windows that occur twice or more, first occurrences included."""

    def covered(hashes: Column) -> Column:
        pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeated(sorted_pairs: Column) -> Column:
            same = lambda x, i: F.coalesce(F.get(sorted_pairs, i)["h"] == x["h"], F.lit(False))
            hits = F.filter(sorted_pairs, lambda x, i: same(x, i - 1) | same(x, i + 1))
            return F.sort_array(F.transform(hits, lambda x: x["i"]))

        def total(starts: Column) -> Column:
            spans = F.transform(starts, lambda s, i: F.least(
                F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - s, F.lit(WINDOW))))
            return F.aggregate(spans, F.lit(0), lambda a, x: a + x)

        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
            _bind(_bind(pairs, repeated), total))

    windows = F.transform(F.sequence(F.lit(0), F.size(words) - WINDOW),
                          lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]))
    return F.when(F.size(words) <= WINDOW, 0).otherwise(_bind(windows, covered))


def _whole(words: tuple[str, ...]) -> str:
    """A pattern for any of the words or phrases, not as parts of longer words."""
    return r"(?iu)(?<![\p{L}\p{N}])(?:" + "|".join(words) + r")(?![\p{L}\p{N}])"


def bad_line(line: Column) -> Column:
    """Whether a line is navigation, symbols, shouting, unpunctuated filler or boilerplate.

    * navigation and symbols: one symbol or more for every four words;
    * shouting: one run of exclamation marks for every four words, twice at least;
    * punctuation: eight words or more without any sentence mark;
    * boilerplate: a phrase of site notices, in a line that consists of their words by half or more.
    """
    words = _count(line, r"[^\x20\x09-\x0D]+")
    return _bind(words, lambda n: (
        (4 * _count(line, r"[#*$%&|<>»›]+") >= F.greatest(n, F.lit(5)))
        | (4 * _count(line, "!{2,}") >= F.greatest(n, F.lit(5)))
        | ((n >= 8) & ~line.rlike(r"[.!?:;,…。！？]"))
        | (line.rlike(_whole(NOTICES)) & (2 * _count(line, _whole(NOTICE_WORDS)) >= n))))


def without_bad_lines(text: Column) -> Column:
    """A text without its bad lines and menus; blank lines go with the line before them.

    A menu is a run of three lines or more that have at most four words and 40
    characters each and no sentence mark. Single headings stay.
    """
    lines = F.split(text, r"\n(?=[^\n]*[^\x20\x09-\x0D])")
    short = lambda x: (_count(x, r"[^\x20\x09-\x0D]+").between(1, 4) & (F.length(F.btrim(x, F.lit(" \t\n\x0b\f\r"))) <= 40)
                       & ~x.rlike(r"[.!?:;,…。！？]"))

    def cleaned(found: Column) -> Column:
        at = lambda i: F.coalesce(F.get(found, i)["short"], F.lit(False))
        kept = F.filter(found, lambda x, i: ~bad_line(x["line"]) & ~(x["short"] & (
            at(i - 1) & at(i - 2) | at(i - 1) & at(i + 1) | at(i + 1) & at(i + 2))))
        return F.array_join(F.transform(kept, lambda x: x["line"]), "\n")

    return _bind(F.transform(lines, lambda x: F.struct(x.alias("line"), short(x).alias("short"))), cleaned)


def quality(docs: DataFrame, text_column: str = "text", most_lost: float = 0.4) -> DataFrame:
    """``docs`` with word statistics, the cleaned text and the verdict.

    Added columns (they replace columns of the same name): ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``clean_text``, ``base_failed`` and ``kept``. Menus and lines that fail a
    rule of :func:`bad_line` are removed; a text is kept unless more than
    ``most_lost`` of its characters went, it has under ten words, or over a
    fifth of its words repeat. Null and empty texts have zero counts and fail.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    lines = F.split(text, "\n")
    worded = F.filter(lines, lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    stats = _bind(word_array(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        repeated_words(w).cast("long").alias("n_repeat_words")))
    found = docs.withColumn("_stats", stats).withColumns({
        "n_words": F.col("_stats.n_words"),
        "word_chars": F.col("_stats.word_chars"),
        "n_symbols": _count(text, SYMBOLS).cast("long"),
        "n_dup_lines": _bind(worded, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": F.col("_stats.n_repeat_words"),
        "clean_text": without_bad_lines(text),
    }).drop("_stats")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return found.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.length("clean_text") >= (1 - most_lost) * F.length(text)))


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word statistics and the verdict of the quality rules for every document."""
    return quality(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
