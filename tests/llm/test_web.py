"""Page text, URL verdicts and archives on pages made up for the tests."""

import gzip
import random
import time

import pytest

from feedhealth.llm import html_text, url_filter, warc

ARTICLE = """<!DOCTYPE html><html><head><title>t</title><script>var a="</p>";</script></head><body><nav><a href=/>Home</a></nav>
<div class="cookie-notice">We use cookies</div><{tag}><h1>Fish &amp; ships</h1><p>First <b>bo</b>ld
 line.<br>Still first<p>Second &eacute;<div class="share">Share!</div><form>Mail <input></form>
<div id=comments><p>Nice one</p></div></{tag}><aside>Related</aside><footer>&copy; me</footer></body></html>"""
TEXT = "Fish & ships\nFirst bold line. Still first\nSecond é"


def test_main_text_with_and_without_article_tags(spark):
    rows = [(k, f"https://a.example/{k}", ARTICLE.replace("{tag}", "article")) for k in range(4)]
    rows += [(10 + k, f"https://b.example/{k}", ARTICLE.replace("{tag}", "section")) for k in range(4)]
    rows += [(20, None, None), (21, "https://a.example/x", ""), (22, "", "just <i>text</i>"), (23, "https://c.example", "<p>a<p>b")]
    got = {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert {got[k] for k in (0, 1, 2, 3, 10, 11, 12, 13)} == {TEXT}
    assert (got[20], got[21], got[22], got[23]) == ("", "", "just text", "a\nb")


def test_template_groups_elements_with_equal_occurrences(spark):
    pages = [("h", k, "<body><nav>x</nav><article>" + "<p>t</p>" * (k + 1) + "</article></body>") for k in range(5)]
    row = html_text.templates(spark.createDataFrame(pages, "host string, page_id long, html string")).first()
    classes = [{t.path for t in c.tokens} for c in row.classes]
    assert row.slot == "/body/article" and {"/body/article/p"} in classes


def test_texts_of_the_template_leave_the_article(spark):
    page = ("<html><body><article><h1>Title {k}</h1><p>Story {k} of the harbour.</p><div class=zone><p>Win a boat today!</p></div>"
            "<p>More on {k}.</p><p>Written by the harbour desk.</p></article></body></html>")
    copied = "<html><body><article><h1>Copy</h1><p>One text at many addresses.</p></article></body></html>"
    rows = [(k, f"https://a.example/{k}", page.replace("{k}", str(k))) for k in range(6)]
    rows += [(10 + k, f"https://b.example/{k}", copied) for k in range(6)]
    got = {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [got[k] for k in range(6)] == [f"Title {k}\nStory {k} of the harbour.\nMore on {k}." for k in range(6)]
    assert {got[10 + k] for k in range(6)} == {"Copy\nOne text at many addresses."}


def test_recurring_headings_of_the_article_stay(spark):
    page = ("<html><body><article><h1>Dish {k}</h1><h2>Ingredients</h2><ul><li>{k} eggs<li>{k} figs</ul><h2>Method</h2><p>Stir {k} times."
            "<h2>Read next</h2><p>Our newest dishes</article></body></html>")
    rows = [(k, f"https://a.example/{k}", page.replace("{k}", str(k))) for k in range(6)]
    got = {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {k: f"Dish {k}\nIngredients\n{k} eggs\n{k} figs\nMethod\nStir {k} times." for k in range(6)}


@pytest.mark.parametrize(("inside", "text"), [
    ('The <span class="advert">buy <b>now</b> </span>sea', "The sea"), ('The <a class=share href=/>Share</a> sea', "The sea"),
    ("The <span hidden>x</span><i>old</i> sea", "The old sea"), ("The <a title=Bob's href=/>sea</a>, Ann's too", "The sea, Ann's too"),
    ('The <i title="a > b">sea</i> 1 < 2', "The sea 1 < 2"), ('The sea<span class="ad">unclosed', "The sea")])
def test_inline_elements_and_their_attributes(inside, text):
    assert html_text.main_text(f"<body><article><p>{inside}</p><p>It ends here.</article>", None) == f"{text}\nIt ends here."


@pytest.mark.parametrize("part", ["<a ", "<div>", '<a ="', "<i class=ad>", "<p", "<script ", "<!-", "<div></b-x>", "<div class=ad><b>"])
def test_a_megabyte_of_broken_markup_takes_seconds(part):
    start = time.monotonic()
    assert html_text.main_text("<p>sea</p>" + part * (1_000_000 // len(part)), None) == "sea"
    assert time.monotonic() - start < 20


@pytest.mark.parametrize("around", ['body class="has-sidebar"', 'body class="search"', 'div class="no-comments"', 'div class="overflow-hidden"',
                                    'div data-state="hidden"', 'div class="widget"', 'form id="page"'])
def test_elements_around_the_article_do_not_stand_apart(around):
    page = f"<html><{around}><nav>Home</nav><div><p>A long story of the sea.</p><div class=site-footer>me</div><p hidden>x</p></div></html>"
    assert html_text.main_text(page, None) == "A long story of the sea."


@pytest.mark.parametrize(("url", "rule", "verdict"), [
    ("http://x.org/a", "org/", "allow"), ("http://EXAMPLE.org/es/1", "example.org/es/", "block"),
    ("https://m.example.org/en/12?q", "example.org/en/1", "block"), ("http://a.com/de/x", "com/de/", "block"),
    ("http://casinowinner.net/en/5", None, "block"), ("http://gardenhouse.net/en/5", None, "allow"), (None, None, "allow"),
    ("no scheme", None, "allow")])
def test_url_verdicts(spark, url, rule, verdict):
    words = "<p>" + "garden house winner wind free bird " * 50
    rows = [(k, f"http://garden{k % 3}.net/en/{k}", words) for k in range(40)] 
    rows += [*((50 + k, f"http://casino{k}.net/en/{k}", words) for k in range(9)), (99, url, None)]
    got = url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string")).where("page_id = 99").first()
    assert (got.rule, got.verdict) == (rule, verdict)


def test_host_without_a_listed_word_is_blocked_by_its_pages(spark):
    prose = "<p>" + "the keeper of the garden house walked along the shore " * 9
    rows = [(k, f"http://garden{k % 5}.net/en/{k}", prose) for k in range(60)]
    rows += [(100 + k, f"http://riverkeeper.net/en/{k}", "<p>play poker at the casino and win the jackpot " + "today " * 20) for k in range(30)]
    rows += [(200, "http://riverkeeper.net/en/rules", prose), (201, "http://garden9.net/en/1", "<p>he once lost a bet " + prose)]
    got = {r.page_id: r.verdict for r in url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert {k for k, v in got.items() if v == "block"} == {*range(100, 130), 200}


def test_host_names_are_split_into_words():
    counts = {"garden": 50, "house": 40, "a": 100, "den": 5}
    assert url_filter.split_words("gardenhouseq", counts, 1000) == ["garden", "house", "q"]


def test_loser_tree_merges_runs_in_order():
    rng = random.Random(8)
    for runs in (0, 1, 2, 3, 7, 16):
        made = [sorted(({"url_key": rng.choice("abc"), "captured": str(rng.randrange(5)), "page_id": rng.randrange(9)}
                        for _ in range(rng.randrange(12))), key=warc._place) for _ in range(runs)]
        assert [warc._place(c) for c in warc.merge_runs(made)] == sorted(warc._place(c) for run in made for c in run)


def test_archive_round_trip(spark, tmp_path):
    rows = [(1, "http://b.example/x\r\ny", "same"), (5, "http://a.example/", "same"), (3, None, None), (4, "http://a.example/", ""),
            (7, "http://www.a.example/", "WARC/1.1\r\n\r\nContent-Length: 3\r\n\r\n é" * 9000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archive(pages, str(tmp_path / "archive"), file_bytes=40_000)
    got = warc.capture_index(spark, str(tmp_path / "archive"), captures_per_range=2).collect()
    assert {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in got} == {
        1: (4, "revisit", 5), 5: (4, "response", None), 3: (0, "revisit", 4), 4: (0, "response", None),
        7: (len(rows[4][2].encode()), "response", None)}
    history = [(r.url_key, r.captured, r.page_id) for r in sorted(got, key=lambda r: (r.position, r.place))]
    assert history == sorted(history) and len({r.position for r in got}) > 1 and len({r.file for r in got}) > 1
    for row in got:
        with gzip.open(row.file.removeprefix("file:")) as unpacked:
            unpacked.seek(row.start)
            assert next(warc.parse_records(unpacked))["page_id"] == row.page_id
