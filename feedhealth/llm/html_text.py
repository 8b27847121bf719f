"""Main text of web pages, by deducing the template that pages of a host share.

Tokens are elements in their context (the path of tags and classes to them) and
the texts inside them. Tokens with the same number of occurrences on every page
of a host form an equivalence class; classes that occur on enough pages make up
the host's template, nested by path. A text in one class with an element around
it belongs to the template. The element that holds the text that varies is the
content slot. A page's main text is what fills that slot, without the template's
texts. Names of tags and classes help with menus, adverts, forms and comments
whose text varies.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter, defaultdict
from collections.abc import Collection, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from ..tables import read_table
from .text import written

#: Comments, elements whose content is no text, and tags. What isn't closed ends with the page, so a page is read in one pass.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|template|noscript|svg|math|iframe|object|canvas|textarea)\b[^>]*>"
    r".*?(?:</(?P=raw)\s*>|\Z)|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)"
    r"(?P<rest>(?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)",
    re.S | re.I)
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that the start of these elements closes, if they are the innermost open one.
CLOSES = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"td", "th", "tr", "p"},
          "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"}}
APART_TAGS = frozenset("nav footer aside form button select dialog menu head".split())
APART_WORDS = frozenset("ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie "
                        "cookies discussion footer login menu modal nav navbar navigation newsletter notice pagination popup "
                        "promo promotion related replies reply respond search share sharing sidebar social sponsor sponsored "
                        "subscribe toolbar widget".split())
#: Words that may stand beside those in the name of a class, as in ``site-footer`` or ``related-posts``.
PART_WORDS = frozenset("area articles bar block box button buttons container entry form inner item items link links list main "
                       "message page post posts section site text wrap wrapper".split())
#: Elements that never hold an article, however much text they have.
CLOSED = tuple(f"!{tag}" for tag in sorted(APART_TAGS - {"form", "dialog"}))
NAMES = re.compile(r"\b(?:class|id|role|itemprop)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
QUOTED = re.compile(r"\"[^\"]*\"|'[^']*'")
HIDDEN = re.compile(r"(?:^|\s)hidden(?=[\s=/]|$)", re.I)
UNSEEN = re.compile(r"\sstyle\s*=\s*(?:\"[^\"]*|'[^']*|\S*)display\s*:\s*none|\saria-hidden\s*=\s*[\"']?true", re.I)
#: Elements deeper than this share the path of the one around them, unless they stand apart.
DEPTH = 50
#: Elements that name what follows them.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 dt th caption legend summary".split())
#: Pages with a text that makes it part of a template, at least.
LEAST_PAGES = 3


def _segment(name: str, rest: str, in_article: bool) -> str:
    """An element's part of a path: its tag and class words, after ``!`` if it stands apart from the main text."""
    names: list[list[str]] = []
    if rest:
        for found in NAMES.findall(rest):
            names += [re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1-\2", n).lower()) for n in "".join(found).split()]
    marks = APART_WORDS if in_article else APART_WORDS | {"header"}
    apart = name not in ("html", "body") and (
        name in APART_TAGS or name == "header" and not in_article
        or any(not marks.isdisjoint(n) and all(w in marks or w in PART_WORDS for w in n) for n in names)
        or bool(rest and (HIDDEN.search(QUOTED.sub("''", rest)) or UNSEEN.search(rest))))
    return ("!" if apart else "") + ".".join([name, *[w for n in names for w in n][:3]])


def blocks(page: str, times: dict[str, int] | None = None) -> Iterator[tuple[str, str]]:
    """The path and the text of each block of a page, in page order; blocks without text included.

    ``times`` receives the number of elements by path.
    """
    stack: list[tuple[str, str]] = []
    opened: Counter = Counter()
    path, text, at = "", [], 0
    unseen: list[str] = []  # an inline element that stands apart, and the elements open in it

    def block() -> Iterator[tuple[str, str]]:
        yield path, " ".join(html.unescape("".join(text)).split())
        text.clear()

    def close() -> str:
        name = stack.pop()[0]
        opened[name] -= 1
        return name

    for found in MARKUP.finditer(page):
        if not unseen:
            text.append(page[at:found.start()])
        at = found.end()
        name = (found["name"] or "").lower()
        if not name:
            continue
        if unseen:
            if not found["end"]:
                if name not in EMPTY and not found["rest"].endswith("/"):
                    unseen.append(name)
                continue
            if name in unseen:
                while unseen.pop() != name:
                    pass
                continue
            if name in INLINE or not opened[name]:
                continue
            unseen.clear()  # it was never closed, and ends with the block around it
        if name in INLINE:
            if found["rest"] and name not in EMPTY and not found["end"] and _segment(name, found["rest"], True)[0] == "!":
                unseen.append(name)
            continue
        if name == "br":
            text.append(" ")
            continue
        yield from block()
        if name in EMPTY:
            continue
        if found["end"]:
            if opened[name]:
                while close() != name:
                    pass
        else:
            closed = CLOSES.get(name, {"p"})
            while stack and stack[-1][0] in closed:
                close()
            above = stack[-1][1] if stack else ""
            own = _segment(name, found["rest"], "/article" in above)
            deep = len(stack) >= DEPTH and (own[0] != "!" or "/!" in above)
            stack.append((name, above if deep else f"{above}/{own}"))
            opened[name] += 1
            if times is not None:
                times[stack[-1][1]] += 1
        path = stack[-1][1] if stack else ""
    if not unseen:
        text.append(page[at:])
    yield from block()


def content_slot(tokens: list[tuple[str, int]]) -> str:
    """The path of the element that holds the article, from element paths and the amount of text in each.

    An ``article`` with at least a tenth of the text, else ``main``, else the
    innermost element that holds seven tenths of its parent's text. An element
    that stands apart by its name, but has nearly all text, holds the article.
    """
    held, top = dict(tokens), ""
    while True:
        inside = {p: n for p, n in held.items() if p == top or p.startswith(f"{top}/")}
        apart = {p: n for p, n in inside.items() if p.rfind("/!") >= len(top) and p.find("/!", len(top)) == p.rfind("/")}
        best = max((p for p in apart if p.rpartition("/")[2].split(".")[0] not in CLOSED), key=lambda p: (apart[p], p), default=None)
        if best is None or 20 * (inside.get(top, 0) - sum(apart.values())) >= apart[best]:
            break
        top = best
    useful = {p: n for p, n in inside.items() if "/!" not in p[len(top):]}
    total = max(useful.values(), default=0)
    for mark in ("article", "articlebody", "main"):
        named = [p for p, n in useful.items() if mark in p.rpartition("/")[2].split(".") and 10 * n >= total and n]
        if named:
            return min(named, key=lambda p: (p.count("/"), -useful[p], p))
    slot = top
    while True:
        below = [p for p in useful if p.rpartition("/")[0] == slot and p]
        best = max(below, key=lambda p: (useful[p], p), default=None)
        if best is None or 10 * useful[best] < 7 * useful.get(slot, total) or not useful[best] or best.endswith("/p"):
            return slot
        slot = best


def _held(page: str) -> tuple[list[tuple[str, str]], dict[str, int], dict[str, int]]:
    """The blocks of a page; occurrences by path; characters of text in each path and below."""
    times, chars = defaultdict(int, {"": 1}), defaultdict(int)
    found, own = list(blocks(page, times)), defaultdict(int)
    for path, text in found:
        own[path] += len(text)
    for path, n in own.items():
        while path:
            chars[path] += n
            path = path.rpartition("/")[0]
        chars[""] += n
    return found, times, chars


def _text_key(path: str, text: str) -> int:
    """64 bits that stand for a text in its element."""
    return int.from_bytes(hashlib.blake2b(f"{path}\n{text}".encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def main_text(page: str, slot: str | None, fixed: Collection[int] = ()) -> str:
    """What fills the content slot, block by block, without the template's ``fixed`` texts (by key).

    A heading that recurs on every page stays if text of the article follows
    it. A page without that slot is judged by itself.
    """
    found, _, chars = _held(page)
    if slot is None or not chars.get(slot):
        slot = content_slot(list(chars.items()))
    fixed, kept, own = frozenset(fixed), [], False
    for path, text in reversed(found):
        if text and (path == slot or path.startswith(f"{slot}/")) and "/!" not in path[len(slot):]:
            own = not fixed or _text_key(path, text) not in fixed or (own and path.rpartition("/")[2].split(".")[0] in HEADINGS)
            if own:
                kept.append(text)
    return "\n".join(reversed(kept))


def _template(classes: list) -> tuple[str, list[int]]:
    """The content slot and the keys of the template's texts, from a host's equivalence classes."""
    varying = {t["path"]: t["chars"] for c in classes for t in c["tokens"] if t["text"] is None}
    fixed = []
    for found in classes:
        around = {t["path"] for t in found["tokens"] if t["text"] is None}
        for token in found["tokens"]:
            if token["text"] is None:
                continue
            above = [token["path"]]
            while above[-1]:
                above.append(above[-1].rpartition("/")[0])
            if not around.isdisjoint(above):
                fixed.append(token["text"])
                for path in above:
                    varying[path] = varying.get(path, 0) - token["chars"]
    return content_slot(list(varying.items())), sorted(fixed)


def templates(pages: DataFrame, least_share: float = 0.2) -> DataFrame:
    """The template of every ``host``: its equivalence ``classes``, its content ``slot`` and its ``fixed`` texts (keys).

    ``pages`` has ``host``, ``page_id`` and ``html``. Occurrence vectors are
    compared by the sum of a hash of page and count, so a host's pages never
    meet in one task. Classes on less than ``least_share`` of the pages are no
    part of a template; that also bounds what is gathered for a host. Texts that
    only copies of one page share are no part of it either.
    """
    ship_package(pages.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for host, page_id, page in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                found, times, chars = _held(page)
                texts = Counter((path, text) for path, text in found if text)
                keys = {token: _text_key(*token) for token in texts}
                whole = sum(keys.values()) % (1 << 62)
                rows += [(host, page_id, path, None, times.get(path, 0), n, whole) for path, n in chars.items()]
                rows += [(host, page_id, token[0], keys[token], n, n * len(token[1]), whole) for token, n in texts.items()]
            columns = list(zip(*rows, strict=True)) or [()] * 7
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.string() if k in (0, 2) else pa.int64()) for k, c in enumerate(columns)],
                names=["host", "page_id", "path", "text", "times", "chars", "whole"])

    seen = pages.select("host", F.col("page_id").cast("long"), F.coalesce("html", F.lit(""))).mapInArrow(
        count, "host string, page_id long, path string, text long, times long, chars long, whole long")
    tokens = seen.groupBy("host", "path", "text").agg(
        F.count("*").alias("pages"), F.sum("chars").alias("chars"),
        F.sum(F.xxhash64("page_id", "times").cast("decimal(38,0)")).alias("vector"),
        (F.min("whole") < F.max("whole")).alias("differ")).where((F.col("pages") >= LEAST_PAGES) & F.col("differ") | F.col("text").isNull())
    sizes = tokens.where("path = '' and text is null").select("host", F.col("pages").alias("host_pages"))
    frequent = tokens.join(sizes, "host").where(F.col("pages") >= least_share * F.col("host_pages"))
    classes = frequent.groupBy("host", "pages", "vector").agg(
        F.sort_array(F.collect_list(F.struct("path", "text", "chars"))).alias("tokens"))
    template = F.udf(_template, "slot string, fixed array<long>")
    return classes.groupBy("host").agg(F.sort_array(F.collect_list(F.struct("pages", "tokens")), asc=False).alias("classes")) \
        .withColumn("_template", template("classes")).select("host", "classes", "_template.*")


def extract_text(pages: DataFrame, url_column: str = "url", html_column: str = "html", id_column: str = "page_id") -> DataFrame:
    """``pages`` with the main ``text`` of each (an existing column of that name is replaced).

    Null and empty pages give an empty text; pages without a host are treated
    as one host.
    """
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url_column), F.lit("")), r"://([^/?#]*)", 1))
    found = written(templates(pages.select(host.alias("host"), F.col(id_column).alias("page_id"), F.col(html_column).alias("html")))
                    .select(F.col("host").alias("_host"), F.col("slot").alias("_slot"), F.col("fixed").alias("_fixed")), "page_templates")

    @F.pandas_udf("string")
    def text_of(page, slot, fixed):
        import pandas as pd
        return pd.Series([main_text(p or "", s, () if f is None else f) for p, s, f in zip(page, slot, fixed, strict=True)], dtype=object)

    return (pages.withColumn("_host", host).join(found, "_host", "left")
            .withColumn("text", text_of(F.col(html_column), F.col("_slot"), F.col("_fixed"))).drop("_host", "_slot", "_fixed"))


def page_text_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page, with its length in characters."""
    return extract_text(read_table(spark, tables_dir, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
