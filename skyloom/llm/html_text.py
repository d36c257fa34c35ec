"""Main text of web pages, by the places on which a host's pages agree.

Pages of one host share templates. Each page scores its own containers by the running
text in them and names the best one, widened to the whole article, by its path of tags
and classes, with numbers generalised. The pages of a host vote, and every page is then read at the winning path;
a page without it, or without text there, is read at its own best path.
"""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyloom.llm.store import table, written

_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>""")
_LOOSE_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)([^>]*+)>")
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_NUMBER = re.compile(r"\d+")

RAW_TAGS = frozenset("script style noscript template iframe textarea title svg annotation annotation-xml noembed noframes xmp".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE_TAGS = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt
    ruby s samp small span strike strong sub sup time tt u var math menclose mfenced mfrac mi mmultiscripts mn mo mover
    mpadded mphantom mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics""".split())
CLOSES_PARAGRAPH = frozenset("""address article aside blockquote center details dialog dir div dl fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul""".split())
CLOSES_ITSELF = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
                 "th": {"td", "th"}, "option": {"option"}}
OTHER_TAGS = frozenset("head nav footer aside button select menu dialog object canvas audio video map".split())
OTHER_ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog alert menu menubar toolbar form".split())
OTHER_NAMES = frozenset("""ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion banner sidebar
    menu nav navbar navigation breadcrumb breadcrumbs footer masthead comment comments respond replies disqus discussion cookie
    cookies consent notice notices gdpr newsletter subscribe subscription signup login popup modal overlay share sharing social
    related recommended toolbar pagination pager widget copyright skip""".split())
# Words that say nothing of an element's content. A name inside an article counts only if it has no words but these and the ones above.
LAYOUT_NAMES = frozenset("""area article articles bar block bottom box button buttons container content entries form group head heading
    icons inline inner items left link links list media outer panel post posts primary right section secondary slot stories title top
    unit wrap wrapper""".split())
PAGE_NAMES = frozenset("site page top global main".split())
# Sections whose entries are often articles themselves, and those whose h1 is the site's name.
LIST_NAMES = frozenset("comment comments respond replies disqus discussion related recommended".split())
SITE_NAMES = frozenset("header masthead nav navbar navigation menu".split())
LEAST_PARAGRAPH = 25
BROADCAST_BYTES = 32 << 20  # hosts and their paths are broadcast up to this size
HOST_PARTS = 64  # beyond it, parts that each host's pages are split into


def _other(tag: str, names: dict[str, str], inside_article: bool) -> bool:
    """Whether an element's tag or role says that it holds something other than the page's article."""
    return tag in OTHER_TAGS or names.get("role", "").lower() in OTHER_ROLES or tag == "header" and not inside_article


def _other_names(tag: str, names: dict[str, str], inside_article: bool) -> set[str]:
    """The words in an element's class and id, if they sound like something other than the page's article."""
    if tag in ("article", "main"):
        return set()
    labels = " ".join(names.get(n, "") for n in ("class", "id"))
    named = [{w.lower() for w in _WORD.findall(label)} for label in labels.split()]
    if inside_article:
        named = [words for words in named if words <= OTHER_NAMES | LAYOUT_NAMES | PAGE_NAMES | {"header"}]
    words = set().union(*named)
    other = words & OTHER_NAMES
    # Page builders call each part of an article a widget, with their own name before the word.
    if other == {"widget"} and (inside_article or not any(w.lower().startswith("widget") for w in labels.split())):
        return set()
    return words if other or "header" in words and words & PAGE_NAMES else set()


@dataclass
class _Doubtful:
    """An element that sounds like other content, and what it holds; ``own`` leaves out doubtful elements inside it."""

    above: int
    words: set[str]
    holds: set[str] = field(default_factory=set)
    own: set[str] = field(default_factory=set)
    length: int = 0
    own_length: int = 0


def _layout(doubtful: list[_Doubtful], marks: set[str], length: int) -> set[int]:
    """The doubtful elements that are layout around the page's article.

    ``marks`` (main, article, h1) and ``length`` say what the page has outside all of them. An element
    around the main element is layout, and so is one around an article or h1 if the page has more text
    in it than elsewhere, or no other h1.
    """
    for e in reversed(doubtful):
        e.length += e.own_length
        if e.above >= 0:
            doubtful[e.above].length += e.length
    found = {-1}
    for i in sorted(range(len(doubtful)), key=lambda i: -doubtful[i].length):
        e = doubtful[i]
        more = e.length > length
        if e.words & LIST_NAMES:
            layout = more and e.holds and not marks
        elif more:
            layout = e.holds or not marks and e.words & {"sidebar", "widget"}
        else:
            layout = "h1" in e.holds - marks and not e.words & SITE_NAMES
        if e.above in found and (layout or "main" in e.holds):
            found.add(i)
            marks, length = marks | e.own, length + e.own_length
    return found


def blocks(html: str) -> list[tuple[str, str]]:
    """(path, text) of each block outside menus and the like, in page order; white space made single spaces."""
    out: list[tuple[str, str, int]] = []
    stack: list[tuple[str, str, bool, bool, int]] = []  # tag, path, is other content, is inside an article, doubtful element around it
    opened: Counter[str] = Counter()  # tags on the stack
    pieces: list[str] = []
    doubtful: list[_Doubtful] = []
    marks: set[str] = set()

    def flush() -> None:
        if pieces:
            text = " ".join("".join(pieces).split())
            if text:
                out.append((stack[-1][1], text, stack[-1][4]) if stack else ("body", text, -1))
            pieces.clear()

    def close(tags: set[str] | frozenset[str], until: frozenset[str] = frozenset()) -> None:
        if not any(opened[t] for t in tags):
            return
        for i in range(len(stack) - 1, -1, -1):
            if stack[i][0] in tags:
                opened.subtract(entry[0] for entry in stack[i:])
                del stack[i:]
                return
            if stack[i][0] in until:
                return

    at, end = 0, len(html)
    while at < end:
        mark = html.find("<", at)
        text = html[at:mark if mark >= 0 else end]
        if text and not (stack and stack[-1][2]):
            pieces.append(unescape(text))
        if mark < 0:
            break
        if html.startswith("<!--", mark):
            to = html.find("-->", mark + 4)
            at = to + 3 if to >= 0 else end
            continue
        if html[mark + 1:mark + 2] in ("!", "?"):
            to = html.find(">", mark)
            at = to + 1 if to >= 0 else end
            continue
        m = _TAG.match(html, mark) or _LOOSE_TAG.match(html, mark)
        if not m:
            if re.match(r"</?[a-zA-Z]", html[mark:mark + 3]):
                break  # the page ends inside a tag
            if not (stack and stack[-1][2]):
                pieces.append("<")
            at = mark + 1
            continue
        at, closing, tag = m.end(), bool(m[1]), m[2].lower()
        if tag in RAW_TAGS:
            if not closing and not m[3].endswith("/"):
                to = re.compile(f"</{re.escape(tag)}", re.I).search(html, at)
                at = html.find(">", to.end()) + 1 or end if to else end
            continue
        if tag in INLINE_TAGS and not (not closing and "=" in m[3] and tag in ("span", "small") and _NAMES.search(m[3])):
            if not closing or not (stack and stack[-1][0] == tag):
                continue
        if tag in VOID_TAGS:
            if tag == "br":
                pieces.append(" ")
            elif tag == "hr":
                flush()
            continue
        if tag in ("span", "small") and not closing:
            names = {n.lower(): a or b or c for n, a, b, c in _NAMES.findall(m[3])}
            if _other(tag, names, True) or _other_names(tag, names, True):
                above = stack[-1] if stack else ("", "body", False, False, -1)
                stack.append((tag, above[1], True, *above[3:]))
                opened[tag] += 1
            continue
        if tag not in INLINE_TAGS:
            flush()
        if tag in ("html", "body"):
            continue  # often left out, so paths start below them
        if closing:
            close({tag})
            continue
        if tag in CLOSES_PARAGRAPH:
            close({"p"}, frozenset(("table", "td", "button")))
        if tag in CLOSES_ITSELF:
            close(CLOSES_ITSELF[tag], frozenset(("ul", "ol", "dl", "table", "select")))
        names = {n.lower(): a or b or c for n, a, b, c in _NAMES.findall(m[3])} if "=" in m[3] else {}
        above = stack[-1] if stack else ("", "body", False, False, -1)
        label = ".".join([tag, *sorted(_NUMBER.sub("#", names.get("class", "").replace("/", "-")).split())])
        other, around = above[2] or _other(tag, names, above[3]), above[4]
        if not other:
            if tag in ("main", "article", "h1"):
                (doubtful[around].own if around >= 0 else marks).add(tag)
                holder = around
                while holder >= 0 and tag not in doubtful[holder].holds:
                    doubtful[holder].holds.add(tag)
                    holder = doubtful[holder].above
            elif tag == "form" or names and _other_names(tag, names, above[3]):
                doubtful.append(_Doubtful(around, _other_names(tag, names, above[3])))
                around = len(doubtful) - 1
        stack.append((tag, f"{above[1]}/{label}", other, above[3] or tag in ("article", "main"), around))
        opened[tag] += 1
    flush()
    if not doubtful:
        return [(path, text) for path, text, _ in out]
    for _, text, around in out:
        if around >= 0:
            doubtful[around].own_length += len(text)
    kept = _layout(doubtful, marks, sum(len(text) for _, text, around in out if around < 0))
    return [(path, text) for path, text, around in out if around in kept]


def best_container(found: list[tuple[str, str]]) -> str | None:
    """Path of the container with the most running text; a block counts half one level further up."""
    scores: dict[str, float] = defaultdict(float)
    for path, text in found:
        if len(text) >= LEAST_PARAGRAPH:
            above, _, last = path.rpartition("/")
            home = above if re.match(r"(?:p|h\d|pre|blockquote|li|dd|dt|td)(?:\.|$)", last) else path
            weight = len(text) + 20.0 * text.count(",")
            while home and weight >= 1:
                scores[home] += weight
                home, weight = home.rpartition("/")[0], weight / 2
    return max(scores, key=lambda p: (scores[p], len(p), p)) if scores else None


def _enclosing(path: str, tag: str) -> str | None:
    """The outermost container on ``path`` with this tag."""
    m = re.match(rf"(?:[^/]+/)*?{tag}(?:\.[^/]*)?(?=/|$)", path)
    return m and m[0]


def whole_article(found: list[tuple[str, str]], path: str | None) -> str | None:
    """``path`` widened to the container of the whole article that it is part of.

    That is the article element, or the main element if only that holds the headline. On a page without
    them it is the lowest container of the text and the nearest headline, or, without a headline, of all running
    text short of the body.
    """
    if path is None:
        return None
    headlines = [p for p, _ in found if re.match(r"h1(?:\.|$)", p.rpartition("/")[2])]
    article, main = _enclosing(path, "article"), _enclosing(path, "main")
    if article or main:
        inside = lambda top: any(p.startswith(f"{top}/") for p in headlines)
        return main if not article or main and inside(main) and not inside(article) else article
    top = path.split("/", 2)[:2]
    shared = lambda places: os.path.commonprefix([f"{path}/", *(f"{p}/" for p in places)]).rpartition("/")[0]
    if headlines:
        return max((shared([p]) for p in headlines), key=len)
    return shared(p for p, t in found if len(t) >= LEAST_PARAGRAPH and p.split("/", 2)[:2] == top) or path


def text_at(found: list[tuple[str, str]], path: str | None) -> str:
    """The blocks in containers at ``path``, one a line."""
    return "\n".join(t for p, t in found if path is not None and (p == path or p.startswith(path + "/")))


def main_text(html: str, path: str | None) -> str:
    """The page's text at its host's path, else at its own best path, else all of its blocks."""
    found = blocks(html)
    for place in (path, best_container(found)):
        if text_at(found, place):
            return text_at(found, whole_article(found, place))
    return "\n".join(t for _, t in found)


def extract_pages(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """(key, url, text) with every page's main text; a null or empty page gives an empty text.

    A page whose url names no host is read at its own best path. Repeated rows are kept.
    """
    host = F.nullif(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1)), F.lit(""))
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), host.alias("host"), F.coalesce(html, F.lit("")).alias("html"))
    kind = pages.schema[key].dataType.simpleString()

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pages = map(blocks, batch.column(1).to_pylist())
            best = [whole_article(found, best_container(found)) for found in pages]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(best, pa.string())], ["host", "path"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h, p) for h, p in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["key", "url", "text"])

    votes = (rows.where("host is not null").select("host", "html").mapInArrow(vote, "host string, path string")
             .where("path is not null").groupBy("host", "path").count())
    winners = votes.groupBy("host").agg(F.max(F.struct("count", "path"))["path"].alias("path"))
    winners = written(winners, "host_paths")
    size = winners.agg(F.sum(F.octet_length("host") + F.octet_length("path") + 64)).first()[0] or 0
    if size <= BROADCAST_BYTES:
        joined = rows.join(F.broadcast(winners), "host", "left")
    else:
        parts = F.explode(F.sequence(F.lit(0), F.lit(HOST_PARTS - 1)))
        joined = (rows.withColumn("part", F.pmod(F.xxhash64("key", "url"), F.lit(HOST_PARTS)).cast("int"))
                  .join(winners.withColumn("part", parts), ["host", "part"], "left"))
    joined = joined.select("key", "url", "html", "path")
    return joined.mapInArrow(read, f"key {kind}, url string, text string").withColumnRenamed("key", key)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page, with its length in code points."""
    return extract_pages(table(spark, folder, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))
