"""Word hashes, token counts, secrets and page texts against plain versions of the same rules."""

from __future__ import annotations

import hashlib
import os
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyloom.llm import html_text, secret_scan, token_counts, words
from skyloom.llm.store import table

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TEXTS = st.lists(st.none() | st.text(st.sampled_from("aAbBzZé \t\n'　"), max_size=60), max_size=8)


@given(TEXTS)
@settings(max_examples=200, deadline=None)
def test_word_hashes_name_words(texts):
    split = [WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for t in texts]
    hashes, counts = words.word_hashes(pa.array(texts, pa.string()))
    assert counts.tolist() == [len(w) for w in split]
    names = dict(zip(hashes.tolist(), (w for row in split for w in row)))
    assert [names[h] for h in hashes.tolist()] == [w for row in split for w in row]
    assert len(names) == len(set(names.values()))
    runs, have = words.ngram_hashes(hashes, counts, 3)
    expected = [[tuple(w[i:i + 3]) for i in range(max(1, len(w) - 2))] if w else [] for w in split]
    assert have.tolist() == [len(r) for r in expected]
    assert len(set(runs.tolist())) == len({r for row in expected for r in row})


def test_long_texts_hash_like_their_words():
    long = " ".join(f"word{i % 977}" for i in range(60_000)) + " " + "x" * (3 * words.PIECE) + " end"
    hashes, counts = words.word_hashes(pa.array(["word1 end", long, None, "x" * (3 * words.PIECE)]))
    assert counts.tolist() == [2, 60_002, 0, 1]
    assert hashes[0] == hashes[3] and hashes[1] == hashes[2 + 60_001] and hashes[-1] == hashes[2 + 60_000]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY)


@pytest.fixture(scope="module")
def counter(vocabulary):
    return token_counts.PrefixCounter(vocabulary)


def test_frequent_pieces_outlive_a_full_cache(counter, monkeypatch):
    monkeypatch.setattr(token_counts, "CACHED_PIECES", 50)
    for i in range(20):
        texts = [f"the same words and number{chr(97 + i)}{chr(97 + k)}" for k in range(26)]
        for text, (_, totals) in zip(texts, counter.all_counts(texts)):
            assert totals[-1] == len(counter.tokenizer.encode(text, add_special_tokens=False).ids)
        assert "the" in counter.known and len(counter.known) + len(counter.older) < 200


@given(st.text(max_size=40) | st.text(st.sampled_from("aAéßΣσİıK'sTre12½²  \t\x1f\x85<|>́­"), max_size=30))
@settings(max_examples=600, deadline=None)
def test_token_counts_of_any_text(counter, text):
    ends, totals = counter.counts(text)
    assert (totals[-1] if len(totals) else 0) == len(counter.tokenizer.encode(text, add_special_tokens=False).ids)
    assert len(ends) == len(totals) and (np.diff(ends) > 0).all() and (np.diff(totals) > 0).all()


def test_every_prefix_has_its_own_count(counter):
    text = "It's 2024: the Übermaß of WORDS,   they'll say!! <|endoftext|> and more"
    for sample in (text, text.replace("<|endoftext|>", "")):
        for end, total in zip(*counter.counts(sample)):
            assert total == len(counter.tokenizer.encode(sample[:end], add_special_tokens=False).ids)


def test_token_table_and_budget(spark, vocabulary):
    from pyspark.sql import functions as F

    rows = [(1, "one two three", "x"), (2, None, "x"), (3, "", "x"), (3, "  ", "x"), (None, "word " * 5000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, totals string")
    out = token_counts.prefix_token_counts(docs, vocabulary)
    got = out.select("doc_id", "n_bytes", token_counts.whole_count(F.col("totals")).alias("n"),
                     token_counts.prefix_within(F.col("ends"), F.col("totals"), 2).alias("cut")).collect()
    assert sorted((tuple(r) for r in got), key=str) == sorted([(1, 13, 3, 7), (2, 0, 0, 0), (3, 0, 0, 0), (3, 2, 0, 0), (None, 25_000, 5000, 9)], key=str)
    assert token_counts.prefix_token_counts(docs.limit(0), vocabulary).count() == 0


# Made-up secrets, written for this test only.
SECRET_TEXTS = [
    None, "", "nothing here", "password = 'hunter2hunter2' and Token:abc", "API_KEY=\"token=abcdefgh\"", "api-key: abcdefgh",
    "x AKIA" + "A1" * 8 + " AKIA123 akia" + "A1" * 8, "é" * 5 + "0123456789abcdef" * 2 + "G" + "a" * 23, "secret: " + "f" * 30,
    "-----BEGIN RSA PRIVATE KEY-----", "see ftp://me:pass1@host/x", "passwd:=abcdef PASSWD : abcdefg", "ſecret=abcdefg toKen=abcdefg",
    "word " * 30_000 + "secret=abcdefgh", "password=" + "password=" * 3,
]


def base_spans(text):
    """The three base kinds, straight from their definition."""
    assign = r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [(m.start(), 0, m.end(), "assign") for m in re.finditer(assign, text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def test_secrets_equal_a_full_scan():
    scanner = secret_scan.Scanner()
    found = scanner.spans(pa.array(SECRET_TEXTS))
    for text, spans in zip(SECRET_TEXTS, found):
        kinds = {r.kind for r in secret_scan.BASE_RULES}
        assert [(k, a, b) for a, b, k, *_ in spans if k in kinds] == base_spans(text or "")
    assert found[9][0][2] == "private_key" and found[10][0][2] == "login_url"


def test_trigram_queries():
    assert secret_scan.trigram_query("AKIA[A-Z0-9]+") == ("and", (("or", (("and", ("aki", "kia")),)),))
    assert secret_scan.trigram_query("[0-9a-f]{24,}") in (("and", ()), secret_scan.EVERY)
    assert "pas" in str(secret_scan.trigram_query(secret_scan.BASE_RULES[0].pattern))


def test_secret_digest_of_the_documents(spark, sf_small):
    rows = {r["doc_id"]: r for r in secret_scan.document_secrets(spark, sf_small).collect()}
    docs = table(spark, sf_small, "documents").collect()
    assert len(rows) == len(docs)
    for d in docs:
        spans = base_spans(d["text"] or "")
        r = rows[d["doc_id"]]
        assert r["base_sha256"] == hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in spans).encode()).hexdigest()
        assert [r["n_assign"], r["n_access"], r["n_hex"]] == [sum(k == n for k, *_ in spans) for n in ("assign", "access", "hex")]


def test_masking_keeps_all_else(spark):
    rows = [(i, t, "kept") for i, t in enumerate(SECRET_TEXTS)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    out = secret_scan.mask_secrets(docs)
    got = {r["doc_id"]: r["text"] for r in out.collect()}
    assert out.columns == docs.columns and out.count() == len(rows)
    assert got[0] is None and got[1] == "" and got[2] == "nothing here" and got[3] == "password = '[secret]' and Token:abc"
    assert secret_scan.mask_secrets(docs.limit(0)).count() == 0


def test_masking_removes_the_body_of_a_private_key():
    # Made-up keys, written for this test only.
    lines = ["MIIEow" + "Ab3+/xYz" * 7 + "Qw"] * 5 + ["dGVzdA=="]
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    fields = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0123\n\n"
    scanner = secret_scan.Scanner()
    for between in ("\n", "\r\n", "\\n", " ", "\n> "):
        body = between.join(["", *lines])
        for key in (begin + body + between + end, begin + body, begin + "\n" + fields + body, begin + body.removesuffix("dGVzdA==") + "dGVz"):
            text = f"Before {key}\nSome text after it. {begin}{body}{between}{end} The end - really."
            hidden = secret_scan.masked(text, scanner.spans(pa.array([text]))[0], "[secret]")
            assert hidden == "Before [secret]\nSome text after it. [secret] The end - really."
    many = (begin + "\nword ") * 20_000
    assert len(scanner.spans(pa.array([many]))[0]) == 20_000


def test_logins_behind_very_long_runs():
    # Made-up logins, written for this test only.
    scanner = secret_scan.Scanner()
    texts = ["x" * 1_000_000 + "://", "x1." * 300_000 + " 7http://me:pass1@host", "see http://me:pass1@host and +ftp://you:pass2@host"]
    found = scanner.spans(pa.array(texts))
    assert [[s[2] for s in spans] for spans in found] == [[], ["login_url"], ["login_url"] * 2]
    assert secret_scan.masked(texts[2], found[2], "*") == "see http://me:*@host and +ftp://you:*@host"


PAGE = """<html><head><title>T</title><style>p{}</style></head><body><div class="site-header">Top</div><nav><ul><li>Menu</ul></nav>
<div class="ad">Buy</div><div class="post-%d"><h1>Title &amp; more</h1><p><b>First   paragraph, long enough to count here.<br>
<p>Second &lt;one&gt; of the article, also long enough.</p><!-- <p>hidden</p> --><script>var a="</p>";</script></div>
<div id="comments"><p>A reader says that this is quite a long comment, longer than the text, with commas, and so on, and on.</p></div>
<footer>&copy; us</footer></body></html>"""
ARTICLE = "Title & more\nFirst paragraph, long enough to count here.\nSecond <one> of the article, also long enough."


def test_main_text_and_votes(spark):
    short = '<body><div class="post-9"><p>Short.</p></div><div class="other"><p>Some longer text that is not where the host puts its articles.</p></div>'
    rows = [(i, "http://Host.example/a?%d" % i, PAGE % i) for i in range(4)] + [
        (9, "http://host.example:80/b", short), (10, None, PAGE % 1), (11, "http://x.example", None), (12, "http://x.example", ""),
        (13, "nonsense", "plain text &amp; no tags"), (14, "http://y.example", "<article><p>Cut off in the mid"), (14, "http://y.example", "a < b <p cla")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "'x' as path", "'y' as host")
    got = sorted((r["page_id"], r["text"]) for r in html_text.extract_pages(pages).collect())
    assert got == [(0, ARTICLE), (1, ARTICLE), (2, ARTICLE), (3, ARTICLE), (9, "Short."), (10, ARTICLE), (11, ""), (12, ""),
                   (13, "plain text & no tags"), (14, "Cut off in the mid"), (14, "a < b")]
    assert html_text.extract_pages(pages.limit(0)).count() == 0


LONG = "A sentence of the article, with a comma, that is long enough to count as running text. "
OTHER = '<div class="sidebar"><article><h2>Card</h2><p>Another article is announced in this box.</p></article></div>'
REPLIES = '<div id="comments"><article class="comment"><p>A reader says that this is quite a long comment, with commas.</p></article></div>'


@pytest.mark.parametrize("wrapper", [
    '<div class="content-sidebar-wrap"><main><h1>Title</h1><p>%s</p>%s</main></div>',
    '<div class="has-sidebar comments-open"><article><h1>Title</h1><p>%s</p></article>%s</div>',
    '<div class="site has-sidebar"><div class="with-nav"><div class="post"><h1>Title</h1><p>%s</p></div></div>%s</div>',
    '<form id="page-form"><div class="post"><h1>Title</h1><p>%s</p></div>%s</form>',
    '<div class="elementor-widget"><div class="elementor-widget-container"><h1>Title</h1><p>%s</p></div></div>%s',
])
def test_layout_around_an_article_is_not_a_sidebar(wrapper):
    for others in ("", OTHER + REPLIES):
        found = html_text.blocks("<body><div>Logo</div>" + wrapper % (LONG * 3, others) + others)
        assert [t for _, t in found] == ["Logo", "Title", (LONG * 3).strip()]


@pytest.mark.parametrize("page", [
    "<article><h1>Title</h1><div class=lead><p>%s</p></div><div class=body><p>%s</p></div></article>",
    "<main><h1>Title</h1><article><div class=lead><p>%s</p></div><div class=body><p>%s</p></div></article></main>",
    "<main><div class=post><h1>Title</h1><section class=a><p>%s</p></section></div><section class=b><p>%s</p></section></main>",
    "<div class=page><div class=post><h1>Title</h1><div class=lead><p>%s</p></div><div class='w-1/2'><p>%s</p></div></div></div>",
    "<div class=post><h2>Title</h2><div class=lead><p>%s</p></div><div class=body><p>%s</p></div></div>",
])
def test_split_articles_stay_whole(page):
    for lead, body in ((2, 30), (5, 5), (30, 2)):
        html = "<div class=other><p>Some other text that is not part of it.</p></div>" + page % (LONG * lead, LONG * body)
        found = html_text.blocks(html)
        whole = "\n".join(["Title", (LONG * lead).strip(), (LONG * body).strip()])
        for path in (None, html_text.best_container(found)):
            assert html_text.main_text(html, path) == whole


def test_articles_keep_parts_with_telling_words_in_their_names():
    part = '<div class="%s"><p>This part is long enough to be a paragraph.</p></div>'
    page = "<article><h1>Title</h1><p>" + LONG + "</p>" + part + "</article>"
    for name in ("product-promotion-analysis", "menuSurvey", "notice-period", "ad-hoc-study"):
        assert "This part" in html_text.main_text(page % name, None)
    for name in ("ad", "related-posts", "newsletter-signup box", "share-buttons", "promo-banner"):
        assert html_text.main_text(page % name, None) == "Title\n" + LONG.strip()


def test_formulas_stay_in_their_sentence():
    page = "<article><p>Here <math><mrow><mi>x</mi><mo>=</mo><mn>2</mn></mrow><annotation>x=2</annotation></math> holds, as was shown.</p></article>"
    assert html_text.main_text(page, None) == "Here x=2 holds, as was shown."


def test_deeply_nested_pages():
    import time

    began = time.process_time()
    html = "<div><p>Some text in a paragraph.</p>" * 4000
    assert html_text.main_text(html, None).count("Some text") >= 1 and time.process_time() - began < 2


def test_hot_hosts_are_split_beyond_the_broadcast_bound(spark, monkeypatch):
    pages = spark.createDataFrame([(i, f"http://h{i % 10 // 9}.example/{i}", PAGE % i) for i in range(40)], "page_id long, url string, html string")
    expected = sorted(map(tuple, html_text.extract_pages(pages).collect()))
    monkeypatch.setattr(html_text, "BROADCAST_BYTES", 0)
    split = html_text.extract_pages(pages)
    assert sorted(map(tuple, split.collect())) == expected and {r[2] for r in expected} == {ARTICLE}


def test_pages_hold_only_their_article(spark, sf_small):
    from html import unescape

    texts = {r["page_id"]: r for r in html_text.page_texts(spark, sf_small).collect()}
    for page in table(spark, sf_small, "pages").collect():
        article = re.search(r"<article>(.*?)(?:</article>|$)", page["html"] or "", re.S)
        parts = [" ".join(unescape(re.sub("<[^>]*>", " ", p)).split()) for p in re.split("</?(?:p|h1)>", article[1])] if article else []
        assert texts[page["page_id"]]["text"].split() == " ".join(parts).split()
        assert texts[page["page_id"]]["text"] == "\n".join(p for p in parts if p)
        assert texts[page["page_id"]]["n_chars"] == len(texts[page["page_id"]]["text"])
