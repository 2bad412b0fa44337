"""Main text of web pages by the container that the pages of a host agree on.

First every page scores its containers by the running text they hold.  Spark adds the scores up per host
and generalised path (tags with their classes, digits levelled), and the path with most support wins.
Then every page is read again and gives the text under its host's winning path, or, where it has no
such container, under its own best one.  If the headline stands before that container, the text between them counts too.

Menus, headers, footers, sidebars, notices, adverts, forms, comments, scripts and styles never count as text; the header
of an article does.  Containers are told by their tag, or by a class that names such a thing: ``cookie-notice`` does,
``notice-period`` does not.  Work grows in proportion to a page's length, however deep or broken its markup.
A null or empty page gives an empty text.  Repeated rows give repeated results.  A page without a URL
keeps to its own best container.  Columns other than those named are ignored.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.frames import stored
from martwright.sources.tables import read_table

MAX_BROADCAST_HOSTS = 100_000

# A comment or declaration; an element whose content is no text; a tag; a tag with an open quote.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>"""
    r"""|<(?P<raw>script|style|noscript|template|svg|iframe|textarea|select|title|math|object)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"""
    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<more>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|</?[a-z][^>]*>""", re.S | re.I)
CLASSES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

CONTAINERS = frozenset("html body main article section div aside nav header footer form table tbody tr td ul ol dl "
                       "blockquote figure fieldset details dialog menu".split())
BLOCKS = CONTAINERS | frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre th hr address figcaption caption summary thead tfoot".split())
NEVER_TEXT = frozenset("nav aside footer form menu dialog button head".split())
NOISE = frozenset("ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent "
                  "contentinfo cookie cookies disclaimer disqus footer header masthead menu modal nav navbar navigation newsletter notice notices "
                  "popup promo promotion related replies reply respond search share sharing sidebar signup social sponsor sponsored subscribe "
                  "toolbar widget widgets".split())
# Words that say how a thing is laid out, not what it is.
LAYOUT = frozenset("area articles bar block bottom box buttons container content group holder inner item items left links list main outer panel "
                   "placeholder posts primary right row secondary section slot stories top trail unit wrap wrapper zone".split())
ARTICLE = frozenset("article entry main post story".split())
TAG_START = re.compile("<[a-z/!?]", re.I)


@lru_cache(maxsize=100_000)
def is_noise(classes: str, in_article: bool) -> bool:
    """Whether one of the classes names something that is no part of an article."""
    for name in classes.split():
        words = [w for w in re.split(r"[^a-z]+", name) if w and w not in LAYOUT]
        if words and words[-1] in NOISE and not (words[-1] == "header" and (in_article or words[0] in ARTICLE)):
            return True
    return False


class Container(NamedTuple):
    tag: str
    path: str  # a hash of the generalised names from the root down to this container
    parent: int
    article: int  # the innermost article or main element around it or itself, or -1
    noise: bool


class Block(NamedTuple):
    container: int
    text: str
    link_chars: int  # how much of the source is link text
    headline: bool


def page_blocks(page: str) -> tuple[list[Container], list[Block]]:
    """The containers of a page, parents first, and its text blocks in page order."""
    from xxhash import xxh3_64_hexdigest

    containers, blocks = [Container("", "", -1, -1, False)], []
    current, noisy, still_open = 0, 0, Counter()
    parts, link_chars, in_link, headline, at = [], 0, False, False, 0

    def close() -> None:
        nonlocal parts, link_chars
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append(Block(current, text, link_chars, headline))
        parts, link_chars = [], 0

    end = page.rfind(">") + 1  # no tag is closed beyond
    for mark in MARKUP.finditer(page, 0, end):
        if not noisy and mark.start() > at:
            parts.append(page[at:mark.start()])
            link_chars += in_link * (mark.start() - at)
        at = mark.end()
        tag = (mark["tag"] or "").lower()
        if tag == "a":
            in_link = not mark["end"]
        elif tag == "br":
            parts.append(" ")
        elif tag in BLOCKS or tag in NEVER_TEXT:
            close()
            headline = tag == "h1" and not mark["end"]
            if tag not in CONTAINERS and tag not in NEVER_TEXT:
                continue
            if not mark["end"]:
                if mark["more"].endswith("/"):
                    continue
                classes = " ".join("".join(m) for m in CLASSES.findall(mark["more"])).lower()
                around = containers[current]
                noise = tag in NEVER_TEXT or (tag == "header" and around.article < 0) or (
                    tag not in ("html", "body") and is_noise(classes, around.article >= 0))
                kind = re.sub(r"\d+", "#", ".".join([tag, *classes.split()]))
                article = len(containers) if tag in ("article", "main") else around.article
                containers.append(Container(tag, xxh3_64_hexdigest(f"{around.path}>{kind}"), current, article, noise))
                current, noisy = len(containers) - 1, noisy + noise
                still_open[tag] += 1
            elif still_open[tag]:
                while True:
                    closed = containers[current]
                    current, noisy = closed.parent, noisy - closed.noise
                    still_open[closed.tag] -= 1
                    if closed.tag == tag:
                        break
    if not noisy:
        rest = page[max(at, end):]
        broken = TAG_START.search(rest)
        parts += [page[at:end], rest[:broken.start()] if broken else rest]
    close()
    return containers, blocks


def path_scores(containers: list[Container], blocks: list[Block]) -> Counter:
    """Running text by path.  An article or main element takes all text inside it; others pass half to their parent."""
    scores: Counter = Counter()
    for block in blocks:
        own, around = max(0, len(block.text) - 2 * block.link_chars), containers[block.container]
        if around.article >= 0:
            scores[containers[around.article].path] += 2 * own
        else:
            scores[around.path] += own
            scores[containers[around.parent].path if around.parent > 0 else around.path] += own / 2
    return scores


def main_text(page: str, winning: str | None) -> str:
    """Text of the containers at the ``winning`` path, or of the page's own best container if it has none there."""
    containers, blocks = page_blocks(page)

    def below(path: str) -> list[int]:
        """The blocks in containers at ``path``."""
        inside: list[bool] = []
        for c in containers:
            inside.append(c.path == path or (c.parent >= 0 and inside[c.parent]))
        return [k for k, b in enumerate(blocks) if inside[b.container]]

    chosen = below(winning) if winning is not None else []
    if not chosen:
        scores = path_scores(containers, blocks)
        chosen = below(max(scores, key=lambda p: (scores[p], p))) if scores else []
    if chosen and not any(blocks[k].headline for k in chosen):
        before = [k for k in range(chosen[0]) if blocks[k].headline]
        chosen = [k for k in range(before[-1] if before else chosen[0], chosen[0]) if 2 * blocks[k].link_chars < len(blocks[k].text)] + chosen
    return "\n".join(blocks[k].text for k in chosen)


def winning_paths(pages: DataFrame, url: str = "url", page: str = "html") -> DataFrame:
    """``host`` and the path ``winning`` that most of the host's running text lies under."""

    def batches(rows):
        for batch in rows:
            votes: Counter = Counter()
            for host, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                scores = path_scores(*page_blocks(text or ""))
                total = sum(scores.values()) or 1
                for path, points in scores.items():
                    votes[host, path] += points / total
            yield pa.RecordBatch.from_pydict({
                "host": pa.array([h for h, _ in votes], pa.string()), "path": pa.array([p for _, p in votes], pa.string()),
                "votes": pa.array(votes.values(), pa.float64())})

    hosts = pages.select(host(url).alias("host"), F.col(page).alias("html")).filter("host is not null")
    votes = hosts.mapInArrow(batches, "host string, path string, votes double").groupBy("host", "path").agg(
        F.round(F.sum("votes"), 6).alias("votes"))
    return votes.groupBy("host").agg(F.max(F.struct("votes", "path"))["path"].alias("winning"))


def host(url: str):
    return F.nullif(F.lower(F.regexp_extract(url, "^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]+)", 1)), F.lit(""))


def extract(pages: DataFrame, key: str, url: str = "url", page: str = "html") -> DataFrame:
    """Key, URL and main ``text`` of every page."""
    winners = stored(winning_paths(pages, url, page), "host_paths")
    few = winners.limit(MAX_BROADCAST_HOSTS + 1).count() <= MAX_BROADCAST_HOSTS
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), F.col(page).alias("html"), host(url).alias("host"))
    joined = rows.join(F.broadcast(winners) if few else winners.hint("merge"), "host", "left").select("key", "url", "html", "winning")

    def batches(batches_in):
        for batch in batches_in:
            texts = [main_text(p or "", w) for p, w in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], names=["key", "url", "text"])

    kind = pages.schema[key].dataType.simpleString()
    return joined.mapInArrow(batches, f"key {kind}, url string, text string").withColumnsRenamed({"key": key, "url": url})


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract(read_table(spark, data_dir, "pages"), "page_id").withColumn("n_chars", F.length("text").cast("long"))
