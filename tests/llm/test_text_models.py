"""Quality rules, language, perplexity, mixing and encoding on rows made up for the tests."""

import collections
import math
import os
import random
import re
import time
from pathlib import Path

import pyarrow as pa
import pytest

import corpus_pipeline
from feedhealth.llm import language, language_model, mixing, quality, sentencepiece_codec
from feedhealth.session import checkpoint_root, local_path

GOOD = "The keeper walked along the shore, counted the boats and wrote the number down. Nobody asked why it mattered.\n"
MORE = "Later she told the whole story again to her younger brother, who laughed.\n"
SCHEMA = "doc_id long, text string, lang string"


def test_quality_counts_and_verdicts(spark):
    nav = "Home | News | Sport | Weather | Shop | About | Contact | Help | Jobs | More"
    texts = [GOOD, None, "", f"{nav}\n{nav}", GOOD + GOOD, GOOD + MORE + nav, "a b c d e a b c d e x", "#$ %", "word " * 5000]
    rows = quality.quality(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.kept for r in rows] == [True, False, False, False, False, True, False, False, False]
    assert (rows[6].n_words, rows[6].n_repeat_words, rows[6].word_chars) == (11, 10, 11)
    assert rows[4].n_dup_lines == 1 and rows[7].n_symbols == 3 and rows[8].n_repeat_words == 5000
    assert rows[5].clean_text == (GOOD + MORE).rstrip("\n")


def test_menus_without_separators_go_and_headings_stay(spark):
    menu = "Home\nAbout us\n\nContact\nOur shop\nJobs\nLatest news\nHelp\nMy account\n"
    texts = [menu, "The shore\n\n" + GOOD + MORE, menu + GOOD + MORE + GOOD.replace("boats", "gulls")]
    rows = quality.quality(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert not rows[0].kept and rows[1].kept and rows[1].clean_text == texts[1]
    assert "Home" not in rows[2].clean_text and "Jobs" not in rows[2].clean_text and GOOD.strip() in rows[2].clean_text


def test_notices_go_and_prose_that_mentions_their_words_stays(spark):
    prose = ("She found a job in design in the spring.", "There was a sign in the window, and nobody read it.",
             "He ate the baked cookies, one after another.", "They talked about the privacy policy of the town for an hour.")
    notices = ("We use cookies to improve your experience on our site.", "Please sign in to your account.", "Log in.",
               "© 2020 Example Ltd. All rights reserved.", "Tous droits réservés.", "Please enable JavaScript in your browser.",
               "By continuing you accept our terms of use and privacy policy.")
    text = "\n".join(line for pair in zip(prose * 2, notices) for line in pair)
    row = quality.quality(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert row.clean_text == "\n".join((prose * 2)[:7])


def test_quality_counts_equal_a_plain_count(spark):
    rng = random.Random(8)
    space = [" ", "  ", "\n", "\t", "\n\n", "\r\n", "\x0b"]
    texts = ["".join(rng.choice(["a", "b", "é", "#x", "$", "n|m", "\xa0"]) + rng.choice(space) for _ in range(rng.randrange(60)))
             for _ in range(60)] + [None, "", " ", "a\n" * 30]
    rows = quality.quality(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    for row, text in zip(rows, texts, strict=True):
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        repeated = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))


def samples(seed, n):
    rng = random.Random(seed)
    lists = {"en": "the of and to in that was his with this have from which".split(),
             "de": "der die und das nicht ein ist mit auch sich auf für werden".split()}
    return [(k, " ".join(rng.choice(lists[lang]) for _ in range(30)), lang) for k in range(n) for lang in [("en", "de")[k % 2]]]


def test_language_held_out_accuracy_and_odd_texts(spark):
    model = language.fit(spark.createDataFrame([*samples(1, 60), (90, None, "en"), (91, "xyz", None)], SCHEMA))
    rows = [*samples(2, 40), (100, None, "en"), (101, "12 %% 3", "de"), (102, "the " * 400_000, "en")]
    got = {r.doc_id: (r.lang_pred, r.score) for r in language.predict(spark.createDataFrame(rows, SCHEMA), model).collect()}
    assert all(got[i][0] == lang for i, _, lang in rows if i not in (100, 101))
    assert got[100] == got[101] == ("und", 0.0) and all(0 <= s <= 1 for _, s in got.values())
    empty = language.fit(spark.createDataFrame([], SCHEMA))
    assert {r.lang_pred for r in language.predict(spark.createDataFrame(rows[:3], SCHEMA), empty).collect()} == {"und"}


def test_perplexity_base_score_and_order(spark):
    rows = [(i, t, lang) for i, t, lang in samples(3, 80)] + [(200, None, ""), (201, "zq jx vv", "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    model = language_model.fit(docs, learn=docs.doc_id < 60)
    got = {r.doc_id: r for r in language_model.score(docs, model, common=5).collect()}
    tokens = {i: [*(t or "").split(), "\n"] for i, t, _ in rows}
    counts = collections.Counter(w for i, words in tokens.items() if i < 60 for w in words)
    total = sum(counts.values())
    for i, words in tokens.items():
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words)
        assert got[i].base_score == pytest.approx(base) and got[i].n_tokens == len(words) and got[i].score < 0
        assert got[i].n_known == sum(counts[w] > 0 for w in words)
    assert all(got[i].score > got[i].base_score for i in range(60, 80)), "contexts tell the language"
    assert got[201].score / 4 < got[70].score / 31


def test_perplexity_takes_any_column_names(spark):
    docs = spark.createDataFrame([(1, "a b a", "x", 2, 3.0)], "known long, text string, model string, rest int, `base.x` double")
    row = language_model.score(docs, language_model.fit(docs)).first()
    assert row[:4] == (1, "x", 2, 3.0) and (row.n_tokens, row.n_known) == (4, 4)


def test_context_words_are_exact_and_grow_with_the_corpus(spark):
    rng = random.Random(3)
    words = [f"w{k}" for k in range(40)]
    texts = [" ".join(rng.choices(words, [1 / (k + 1) for k in range(40)], k=rng.randrange(80))) for _ in range(400)]
    docs = [spark.createDataFrame([(t,) for t in texts[:n]], "text string").repartition(p) for n, p in ((20, 1), (400, 7))]
    few, many = ({(r.context, r.key): r.n for r in language_model.pair_counts(d, "text", language_model.F.lit(True)).collect()} for d in docs)
    tokens = [["\n", *t.split(), "\n"] for t in texts]
    counts = collections.Counter(pair for own in tokens for pair in zip(own, own[1:], strict=False))
    keys = dict(zip([*words, "\n"], language_model.fingerprints(pa.array([*words, "\n"])).tolist(), strict=True))
    assert len(few) < len(many) and many == {(keys[a], keys[b]): n for (a, b), n in counts.items()}
    assert {a for a, _ in many} == set(keys.values()), "every word is a context"


def test_rare_words_are_contexts_and_chances_add_up(spark):
    rng = random.Random(8)
    nouns = [f"noun{k}" for k in range(150)]
    learnt = [" ".join(f"{w} after{w}" for w in rng.sample(nouns, 8)) for _ in range(120)]
    asked = [f"{a} after{b}" for a in nouns[:3] for b in nouns]
    docs = spark.createDataFrame([(k, t, k < 120) for k, t in enumerate([*learnt, *asked])], "id long, text string, learn boolean")
    model = language_model.fit(docs, learn=docs.learn)
    scores = [{r.id: r for r in language_model.score(docs, model, common=c).collect()} for c in (1, 500)]
    for k in range(len(learnt) + len(asked)):
        assert scores[0][k].score == pytest.approx(scores[1][k].score)
    for a in range(3):
        after = [scores[0][120 + 150 * a + b].score for b in range(150)]
        assert max(after) == after[a] and after[a] > 1 + sorted(after)[-2], "the word before tells the next one"
    chances = model.pairs.agg({"chance": "min"}).first()[0], model.pairs.agg({"chance": "max"}).first()[0]
    assert 0 < chances[0] < chances[1] < 1


def test_fitting_leaves_only_the_table_of_pairs_on_disk(spark):
    root = Path(local_path(checkpoint_root(spark))) / "feedhealth"
    before = set(root.glob("*/*"))
    model = language_model.fit(spark.createDataFrame(samples(4, 20), SCHEMA))
    assert {path.parent.name for path in set(root.glob("*/*")) - before} == {"pair_chances"}
    assert model.pairs.count() > 0


def test_every_gram_counts_and_spellings_add_up(spark):
    np = language_model.np
    rng = random.Random(9)
    words = {"".join(rng.choices("abcdeé", k=rng.randrange(1, 9))) for _ in range(3000)}
    spelling = language_model.Spelling(np.array(sorted(map(ord, "abcdeé")), np.uint32), [])
    table = spark.createDataFrame([(w, 1) for w in words], "word string, laid long")
    for sweep in range(2):
        spelling = language_model.seat_characters(table, spelling, [1, sweep])
    size, order = language_model.SYMBOLS, language_model.ORDER
    grams = set(spelling.grams(pa.array(sorted(words)))[0].tolist())
    assert set(spelling.levels[-1].grams.tolist()) == grams and len(spelling.levels) == order
    for context in {g // size for g in grams} | {size ** (order - 1) - 1}:
        assert spelling.probability(context * size + np.arange(size)).sum() == pytest.approx(1, abs=1e-5)


def test_seating_opens_tables_as_the_process_expects():
    np = language_model.np
    tables = language_model.seat(np.full(4000, 10), np.full(4000, 2.0), 0.5, np.random.default_rng(1))
    expected = 1.0
    for n in range(1, 10):
        expected += 2.0 / (2.0 + n - 0.5 * expected)
    assert tables.mean() == pytest.approx(expected, rel=0.03) and tables.min() >= 1


def test_mixing_meets_its_targets(spark):
    rng = random.Random(4)
    domains = {"clean": "harbour lamp winter carried letters", "junk": "buy%% now!! | | free$$", "toxic": "fool idiot shut moron ugly"}
    rows = [(k, " ".join(rng.choice(domains[d].split()) for _ in range(20)), d) for k in range(300) for d in [list(domains)[k % 3]]]
    docs = spark.createDataFrame([*((i, t) for i, t, _ in rows), (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, d) for i, _, d in rows if i % 2] + [(5000, None)], "doc_id long, domain string")
    got = mixing.mix(docs, labels, {"clean": 0.8, "junk": 0.2}).collect()
    total = [sum(r.n_tokens * r.rate * r.posterior[k] for r in got) for k in range(3)]
    assert [t / sum(total) for t in total] == pytest.approx([0.8, 0.2, 0.0], abs=0.01)
    assert all(r.rate >= 0 and abs(r.copies - r.rate) < 1 for r in got) and len(got) == 302


@pytest.mark.parametrize("toxic", [0, 1, 100])
def test_corpus_keeps_clean_documents_however_rare_toxic_text_is(spark, tmp_path, toxic):
    rng = random.Random(5)  # the insults are made up for the test
    words = ["harbour lamp winter carried letters".split(), "fool idiot shut moron ugly".split()]
    docs = spark.createDataFrame([(k, " ".join(rng.choices(words[k < toxic], k=20))) for k in range(1000)], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k < toxic), 1) for k in range(1000)], "doc_id long, toxic int, quality int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    kept = {r.doc_id for r in corpus_pipeline.mixed(spark, docs, str(tmp_path)).collect()}
    assert kept >= set(range(toxic, 1000)) and len(kept) - (1000 - toxic) <= 20


def test_mixing_takes_any_domains_and_columns(spark):
    words = {"code": "def return import class while", "law": "court shall section party clause", "verse": "rose moon heart sigh dew"}
    rows = [(k, " ".join(random.Random(k).choices(words[d].split(), k=40)), "x", 1.0) for k in range(300) for d in [sorted(words)[k % 3]]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string, rate double")
    labels = spark.createDataFrame([(k, [*sorted(words), "other"][k % 3]) for k in range(150)], "doc_id long, domain string")
    got = mixing.mix(docs, labels, {"verse": 0.5, "code": 0.3, "law": 0.2}).collect()
    held = [sum(r.n_tokens * r.rate * r.posterior[k] for r in got) for k in range(3)]
    assert [round(h / sum(held), 2) for h in held] == [0.5, 0.3, 0.2]


def test_pieces_equal_the_library_and_decode_to_the_text(spark):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library, model = sentencepiece.SentencePieceProcessor(model_file=path), sentencepiece_codec.PieceModel(path)
    rng = random.Random(6)
    texts = ["", " ", "a  b   \n\n  ç 日本 \x00", "    " * 9, "👍🏽 naïve", GOOD * 300, "x" * 3000] + [
        "".join(rng.choice("abcdeé  \n\t.,12日s") for _ in range(rng.randrange(1, 80))) for _ in range(300)]
    assert model.encode(pa.array(texts)).to_pylist() == library.encode(texts)
    rows = spark.createDataFrame([*enumerate(texts), (999, None)], "doc_id long, text string")
    assert all(r.restored for r in sentencepiece_codec.encoded_documents(rows, model).collect())
    assert model.decode(pa.array([[5000, -3, 10 ** 6], None], pa.list_(pa.int32()))).to_pylist()[1] is None


@pytest.mark.parametrize("alphabet", ["的是不了人我在有他这日本国会", "กขคงจฉชซญดตถทธนบปผ", "ABCDEFGHabcdefgh0123456789+/"])
def test_long_texts_without_spaces_are_encoded_in_seconds(alphabet):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    text = "".join(random.Random(2).choices(alphabet, k=100_000))
    model, start = sentencepiece_codec.PieceModel(path), time.monotonic()
    assert model.encode(pa.array([text])).to_pylist()[0] == sentencepiece.SentencePieceProcessor(model_file=path).encode(text)
    assert time.monotonic() - start < 30


def test_unigram_models_take_the_best_path(tmp_path):
    import sentencepiece
    from sentencepiece.sentencepiece_model_pb2 import ModelProto

    model = ModelProto()
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model.ParseFromString(file.read())
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    for k, piece in enumerate(model.pieces):
        piece.score = -1 - k / 3000
    (tmp_path / "unigram.model").write_bytes(model.SerializeToString())
    library = sentencepiece.SentencePieceProcessor(model_file=str(tmp_path / "unigram.model"))
    ours = sentencepiece_codec.PieceModel(str(tmp_path / "unigram.model"))
    texts = GOOD.split()
    assert ours.encode(pa.array(texts)).to_pylist() == library.encode(texts)
