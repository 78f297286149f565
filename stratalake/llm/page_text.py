"""Main text of web pages, found by a vote on container paths per host.

Pages of one host share a template.  Every page scores the containers that hold
its running text and votes for the best one by its generalised path: the tags
and classes from the root, with numbers in class names masked.  The path with
most votes on a host then says where the text of each of its pages is; a page
without that path falls back to its own best container.

Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and
reader comments never count as text.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from stratalake.llm.storage import stored

UNREAD = set("script style noscript template iframe svg button select textarea title object canvas".split())
# A start tag of one of these ends the one before, if that has no end tag.
UNNESTED = {"button", "select"}
# A tag without a closing sign reaches to the next tag.  Possessive quantifiers keep odd quotes from costing more than one look.
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^<>]*+>?"""
                    r"""|<(/?)([a-zA-Z][^\s/<>]*+)((?:"[^"]*"|'[^']*'|[^<>"'])*+(?=>)|[^<>]*+)>?""", re.DOTALL)
NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
# Elements that hold blocks and have an end tag of their own.
CONTAINERS = set("""html body main article section div nav header footer aside form table ul ol dl figure blockquote
    details dialog fieldset menu center""".split())
# Elements that end a block of text but may lack an end tag.
BLOCKS = set("p h1 h2 h3 h4 h5 h6 li dt dd tr td th pre hr caption figcaption address legend summary option".split())
# What ends such an element, besides its end tag: the next of its kind, or any block for those that hold none.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"},
            "caption": {"caption"}, "figcaption": {"figcaption"}, "summary": {"summary"}, "legend": {"legend"}}
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
SIDE_TAGS = set("nav header footer aside form menu dialog".split())
# Words in a class, id or role that mark something beside the article.
SIDE_WORDS = set("""ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie
    cookies consent gdpr notice alert sidebar complementary menu nav navbar navigation breadcrumb breadcrumbs toolbar
    header masthead footer contentinfo comment comments disqus respond replies share sharing social related recommended
    newsletter subscribe signup login popup modal overlay dialog widget pagination pager search form""".split())
# Elements within a line, and words in their classes, that may mark an advert.
INLINE = {"span", "a", "ins"}
ADVERT_WORDS = set("ad ads advert adverts advertisement advertising sponsor sponsored promo promotion".split())
WRAPPER_WORDS = {"no", "has", "with", "without"}
# Hosts whose winning path is sent to every task; with more hosts, pages and paths are joined by host.
BROADCAST_HOSTS = 200_000


def _side_word(names: list[str], inside: bool) -> str | None:
    """The word that marks an element as standing beside the article, if any; ``inside`` one, a header belongs to it."""
    for name in names:
        words = re.split(r"[-_]+|(?<=[a-z])(?=[A-Z])", name)
        if words[0].lower() not in WRAPPER_WORDS:
            for word in (words[0].lower(), words[-1].lower()):
                if word in SIDE_WORDS and not (inside and word == "header"):
                    return word
    return None


def _names(tag: str, attributes: dict[str, str]) -> list[str]:
    """Class, id and role names.  Ids of headings and sections are often made from their text, so only single words of sections count."""
    id = attributes.get("id", "")
    if tag in HEADINGS or tag == "section" and re.search(r"[-_\s]", id):
        id = ""
    return " ".join([attributes.get("class", ""), id, attributes.get("role", "")]).split()


def _tags(page: str) -> Iterator[tuple[int, int, str, bool, str]]:
    """Start, end, name, whether it is an end tag, and attributes of all tags; comments and unread elements have no name."""
    at, endless = 0, set()
    while m := MARKUP.search(page, at):
        tag, at = (m[2] or "").lower(), m.end()
        if tag in UNREAD and not m[1] and not m[3].endswith("/") and tag not in endless:
            closing = re.compile(rf"<{'/?' if tag in UNNESTED else '/'}{tag}(?=[\s/>])[^<>]*+>?", re.IGNORECASE).search(page, at)
            if closing is None:
                endless.add(tag)
            elif closing[0][1] == "/":
                at, tag = closing.end(), ""
        yield m.start(), at, tag, bool(m[1]), m[3] or ""


def text_blocks(page: str) -> Iterator[tuple[tuple[str, ...], str]]:
    """Container path and text of every block, in page order, without what stands beside the article."""
    stack: list[tuple[str, str, str | None]] = []  # tag, path step, why its text is left out
    words: list[str] = []
    hidden: tuple[str, int] | None = None  # a block beside the article, and the number of containers around it
    advert, depth, done = "", 0, 0  # an advert within a line, and how many elements of its kind are open

    def block() -> Iterator[tuple[tuple[str, ...], str]]:
        text = " ".join("".join(words).split())
        words.clear()
        if text:
            yield tuple(step for _, step, _ in stack), text

    for start, end, tag, is_end, attributes in _tags(page):
        if not hidden and not advert and not any(side for _, _, side in stack):
            words.append(html.unescape(page[done:start]))
        done = end
        if tag == "br":
            words.append(" ")
        named = not is_end and (tag in CONTAINERS or tag in BLOCKS or tag in INLINE)
        found = {k.lower(): a or b or c for k, a, b, c in NAMES.findall(attributes)} if named else {}
        if tag not in CONTAINERS and tag not in BLOCKS:
            if tag == advert:
                depth += -1 if is_end else 1
                advert = advert if depth else ""
            elif tag in INLINE and found and not advert and _side_word(found.get("class", "").split(), True) in ADVERT_WORDS:
                advert, depth = tag, 1
            continue
        yield from block()
        advert = ""
        if is_end:
            at = max((i for i, entry in enumerate(stack) if entry[0] == tag), default=None)
            if at is not None:
                del stack[at:]
            if hidden and (hidden == (tag, len(stack)) or len(stack) < hidden[1]):
                hidden = None
            continue
        if hidden and hidden[1] == len(stack) and (hidden[0] not in ENDED_BY or tag in ENDED_BY[hidden[0]]):
            hidden = None
        names = _names(tag, found)
        inside = any(t in ("article", "main") for t, _, _ in stack)
        if tag in BLOCKS:
            if not hidden and tag != "hr" and _side_word(names, inside):
                hidden = tag, len(stack)
            continue
        side = None if tag in ("html", "body", "main") else _side_word(names, inside)
        if tag in SIDE_TAGS and not (tag == "header" and inside):
            side = side or tag
        if tag in ("main", "article") and not side:
            # A wrapper with a misleading name does not hide the article in it; comments may hold articles.
            stack = [(t, s, w if w and w.startswith(("comment", "repl", "disqus")) else None) for t, s, w in stack]
        label = ".".join([tag, *sorted({re.sub(r"\d+", "#", c) for c in found.get("class", "").split()})])
        stack.append((tag, label, side))
    if not hidden and not advert and not any(side for _, _, side in stack):
        words.append(html.unescape(page[done:]))
    yield from block()


def best_path(blocks: list[tuple[tuple[str, ...], str]]) -> tuple[str, int]:
    """Path of the container that holds most running text, and its score.

    A block counts for its nearest article, or else its main element; without
    either, for its container in full and for outer ones by half at each step.
    """
    scores: dict[str, float] = defaultdict(float)
    for path, text in blocks:
        for kind in ("article", "main"):
            at = max((i for i, step in enumerate(path) if step.split(".")[0] == kind), default=None)
            if at is not None:
                scores["/".join(path[:at + 1])] += 2 * len(text)
                break
        else:
            for up in range(len(path)):
                scores["/".join(path[:len(path) - up])] += len(text) / 2 ** up
    if not scores:
        return "", 0
    path = min(scores, key=lambda p: (-scores[p], p))
    return path, round(scores[path])


@F.pandas_udf(StructType([StructField("path", StringType()), StructField("score", LongType())]))
def _vote(page: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([best_path(list(text_blocks(p or ""))) for p in page], columns=["path", "score"])


@F.pandas_udf(StringType())
def _extract(page: pd.Series, path: pd.Series) -> pd.Series:
    return pd.Series([main_text(p or "", w) for p, w in zip(page, path, strict=True)], dtype=object)


def main_text(page: str, path: str | None) -> str:
    """Blocks under ``path``, one to a line; under the page's own best path if it has none there."""
    blocks = [("/".join(steps) + "/", text) for steps, text in text_blocks(page)]
    own = [text for steps, text in blocks if path and steps.startswith(path + "/")]
    if not own and blocks:
        best = best_path([(tuple(steps[:-1].split("/")), text) for steps, text in blocks])[0] + "/"
        own = [text for steps, text in blocks if steps.startswith(best) or best == "/"]
    return "\n".join(own)


def host_of(url: str) -> Column:
    """The lower-cased host of an address; empty for NULL or an address without one."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)),
                      F.lit(""))


def extract_main_text(pages: DataFrame, url: str = "url", page: str = "html", out: str = "main_text") -> DataFrame:
    """``pages`` with the main text of each page in the column ``out``.

    White space inside a block becomes one space, character references are
    decoded, and blocks are joined by line feeds.  NULL and empty pages, and
    pages with nothing but side matter, give the empty string.  Pages without
    an address vote together.  All rows and other columns stay.
    """
    votes = (pages.select(host_of(url).alias("host"), _vote(page).alias("v")).where("v.path != ''")
             .groupBy("host", "v.path").agg(F.count(F.lit(1)).alias("pages"), F.sum("v.score").alias("score")))
    winners = stored(votes.groupBy("host").agg(F.max_by("path", F.struct("pages", "score", "path")).alias("path")),
                     "host-paths")
    winners = winners.select(F.col("host").alias("_main_text_host"), F.col("path").alias("_main_text_path"))
    if winners.count() <= BROADCAST_HOSTS:
        winners = F.broadcast(winners)
    joined = pages.join(winners, host_of(url) == F.col("_main_text_host"), "left")
    return joined.withColumn(out, _extract(page, "_main_text_path")).drop("_main_text_host", "_main_text_path")
