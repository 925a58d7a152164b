"""Main texts, URL rules and languages of pages."""

import random
import time
from collections import Counter

import duckdb
import numpy as np
import pytest

from conftest import data_dir
from pyspark.sql import functions as F

from postlake.llm import language_id, main_text, url_rules
from postlake.llm.page_examples import labelled_pages


def test_held_out_pages_are_labelled_right():
    model, right, total = main_text.default_model(), 0, 0
    for page, labels in labelled_pages(200, seed=5):
        found = [main_text.features(*b) for b in main_text.blocks(page)]
        assert len(found) == len(labels)
        right += sum(a == b for a, b in zip(model.label(found), labels))
        total += len(labels)
    assert right / total > 0.98


def test_viterbi_finds_the_best_of_all_labellings():
    draw = np.random.default_rng(3)
    model = main_text.ChainModel()
    model.steps = draw.normal(size=(2, 2))
    model.weights = {str(i): draw.normal(size=2) for i in range(6)}
    page = [[str(i), str((i * i) % 6)] for i in range(6)]
    scores = model.scores(page)

    def value(labels):
        return sum(scores[i][x] for i, x in enumerate(labels)) + sum(model.steps[a, b] for a, b in zip(labels, labels[1:]))

    best = max(([n >> i & 1 for i in range(6)] for n in range(64)), key=value)
    assert model.label(page) == best
    weights = np.array([np.exp(value([n >> i & 1 for i in range(6)])) for n in range(64)])
    first = sum(w for n, w in enumerate(weights) if n & 1) / weights.sum()
    assert model.expected(scores)[0][0, 1] == pytest.approx(first)


def test_main_text_of_a_page_with_everything_around_it(spark):
    page = """<!DOCTYPE html><html><head><title>no</title><style>p{}</style><script>var a="</p>";</script></head><body>
    <header><a href="/">Site</a></header><nav><ul><li><a href="/a">A</a></li></ul></nav>
    <div class="cookie-notice"><p>We store things.</p></div><!-- no <p>comment</p> -->
    <article><h1>Caf&eacute; &amp; bar</h1><p>One\n  <b>two</b>&nbsp;three<br>four.<p>Short</p>
    <div class="ad"><p>Buy this now, it is really good.</p></div><p>Last one, cut</article>
    <section id="comments"><p>I liked reading this very much.</p></section><aside><p>More to read here.</p></aside>
    <form><p>Your name</p></form><footer>&copy; us</footer>"""
    rows = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<p")], "page_id long, html string")
    got = {r.page_id: r.text for r in rows.select("page_id", main_text.main_text("html").alias("text")).collect()}
    assert got[1] == "Café & bar\n\nOne two three four.\n\nShort\n\nLast one, cut"
    assert got[2] == got[3] == ""


def article(*paragraphs):
    """A made-up page around paragraphs."""
    return f"<html><body><nav><ul><li><a href='/'>Home</a></li></ul></nav><article><h1>Title</h1>{''.join(paragraphs)}</article></body></html>"


@pytest.mark.parametrize("before", ['<p title="5" tall">', "<p class=x' y>", "<p><svg/>", "<p><button>", "<p><math />", "<p><select>", "<p a=\"b>c\">"])
def test_broken_markup_hides_no_text(before):
    texts = [f"Paragraph {i} tells something about the river and the town." for i in range(8)]
    page = article(*(f"{before}{t}</p>" for t in texts))
    assert main_text.extract(page, main_text.default_model()) == "\n\n".join(["Title", *texts])


@pytest.mark.parametrize("part", ["<a", "<a ", "<a b=", "<a b='", "<button>", "<div>", "<!-- ", "</p", "<p title=\"", "<svg", "<![", "<a = "])
def test_hostile_pages_take_linear_time(part):
    start = time.process_time()
    list(main_text.blocks(part * (1_000_000 // len(part))))
    list(main_text.blocks("<div>" * 50_000 + "</x>" * 50_000 + "</div>" * 50_000))
    assert time.process_time() - start < 10


@pytest.mark.parametrize("root", ("sf0.01", "odd"))
def test_url_verdicts_match_sql(spark, root):
    con = duckdb.connect()
    con.execute(f"create view pages as select * from '{data_dir()}/{root}/pages.parquet'")
    got = Counter(tuple(r) for r in url_rules.run_url_verdicts(spark, f"{data_dir()}/{root}").collect())
    assert got == Counter(con.sql(url_rules.URL_VERDICTS_SQL).fetchall())


def test_url_rules_precedence(spark):
    rules = url_rules.rule_table(spark, (("b.com", "/", "block"), ("com", "/x/", "allow"), ("com", "/x/", "block"), ("a.b.com", "/x", "allow")))
    urls = ["http://A.B.com/x/1?q", "http://b.com/x/", "http://bb.com/", "http://c.com/x/#", "b.com/", None, "http://b.com", "x://y://b.com/"]
    rows = spark.createDataFrame([(u, "kept") for u in urls], "url string, rule string")
    got = {r.row.url: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(rows, rules).collect()}
    assert got["http://A.B.com/x/1?q"] == ("a.b.com", "/x/1", "a.b.com/x", "allow")
    assert got["http://b.com/x/"][2:] == ("b.com/", "block")
    assert got["http://c.com/x/#"][2:] == ("com/x/", "block")
    assert got["http://bb.com/"][2:] == got["http://b.com"][2:] == (None, "allow")
    assert got[None] == got["b.com/"] == ("", "", None, "allow")
    assert url_rules.judge_urls(rows.limit(0), rules).count() == 0


def test_languages_use_all_evidence(spark):
    draw = random.Random(2)
    vocabulary = {"de": "der und nicht wasser straße".split(), "en": "the and water street of".split(), "fr": "le et eau rue été".split()}
    rows = [(f"{lang}.x", lang, " ".join(draw.choices(words, k=20))) for lang, words in vocabulary.items() for _ in range(60)]
    known = spark.createDataFrame(rows, "host string, lang string, text string")
    model = language_id.fit_texts(known)
    odd = [("en.x", "de", " ".join(["the water"] * 9)), ("fr.x", None, None), ("new.x", None, "12 %% 34"), (None, "zz", "été rue"), ("en.x", "en", "")]
    cases = spark.createDataFrame([*rows, *odd], "host string, lang string, text string")
    judged = language_id.identify_languages(cases, model, *(cases[c] for c in ("text", "lang", "host", "host"))).collect()
    assert len(judged) == len(rows) + len(odd)
    got = {tuple(r.row): r.language for r in judged}
    assert sum(got[r] == r[1] for r in rows) >= 0.99 * len(rows)
    assert got[odd[0]] == "en" and got[odd[1]] == "fr" and got[odd[3]] == "fr" and got[odd[4]] == "en"


def test_documents_of_every_labelled_language_are_accepted(spark):
    draw = random.Random(4)
    vocabulary = {
        "en": "the and water street of".split(), "it": "della acqua strada perché gli".split(), "pt": "não água rua você uma".split(),
        "ru": "вода улица это который где".split(), "nl": "het water straat niet een".split(), "pl": "woda ulica który jest się".split(),
    }
    rows = [(i, " ".join(draw.choices(vocabulary[lang], k=30)), lang, "a") for i, lang in enumerate([*vocabulary] * 40)]
    unnamed = [(1000, " ".join(["вода улица"] * 9), None, None), (1001, " ".join(["acqua strada"] * 9), "mul", "b")]
    refused = [(1002, None, "en", "a"), (1003, " ", "it", "a"), (1004, "12 34 %%", None, "new")]
    docs = spark.createDataFrame([*rows, *unnamed, *refused], "doc_id long, text string, lang string, source string")
    kept = language_id.accepted_documents(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r[0] for r in [*rows, *unnamed]}
    model = language_id.fit_texts(docs)
    assert model.languages == tuple(sorted(vocabulary))
    judged = language_id.identify_languages(docs, model, docs.text, F.lit(None), F.lit(None), F.lit(None))
    assert all(r.language == r.row.lang for r in judged.where("row.doc_id < 1000").collect())
    assert language_id.accepted_documents(docs.limit(0)).collect() == []
    assert language_id.accepted_documents(docs.withColumn("lang", F.lit(None).cast("string"))).collect() == []
