"""Main text of web pages, from the container that a host's pages agree on.

Every page scores its containers by the text in their paragraphs, less what is link text.  The scores are
votes for the container's generalised path of tags and classes, added up per host.  Each page is then
extracted again from the host's winning path; a page without it falls back to its own best container.
Navigation, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader comments never count.
An element that only its labels mark as such is kept when it holds most of the page's article or paragraph text.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TAG = re.compile(r"<(?:!--(?:.*?-->|.*\Z)|(/?)([a-zA-Z][^\s/>]*)|[!?][^>]*>)", re.S)
TAG_STOP = re.compile(r"=\s*([\"'])|>")  # the start of a quoted value, or the end of the tag
LABEL = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = set("script style textarea title noscript template iframe xmp".split())
SKIPPED = RAW | set("head nav header footer aside form button select svg menu dialog object canvas".split())
SKIPPED_LABELS = set(
    "ad ads advert adverts advertisement sponsored promo promotion banner sidebar menu nav navbar navigation breadcrumb "
    "breadcrumbs header masthead footer cookie cookies consent notice notices alert popup modal overlay comment comments "
    "disqus respond share sharing social related recommended newsletter subscribe signup login search pagination "
    "widget toolbar contentinfo complementary".split())
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
             "strong sub sup time tt u var wbr br".split())
CONTAINERS = set("body div section article main td blockquote".split())
ARTICLE = ("article", "main")


def _labels(tag: str, attributes: str) -> tuple[str, bool]:
    """Generalised class part of a path (numbers dropped), and whether the labels mark page furniture."""
    classes, furniture = "", False
    if "=" in attributes and tag not in ("html", "body"):
        for name, a, b, c in LABEL.findall(attributes):
            words = [w for w in re.split(r"[^a-z]+", (a or b or c).lower()) if w]
            furniture |= tag not in ARTICLE and not SKIPPED_LABELS.isdisjoint(words)
            if name.lower() == "class":
                classes = "." + ".".join(sorted(set(words))) if words else ""
    return classes, furniture


def blocks(page: str | None) -> list[tuple[tuple[str, ...], str, int]]:
    """Text blocks outside page furniture: (paths of the containers around it, text, link characters)."""
    wrappers: set[int] = set()
    while True:
        sizes: dict[int, list[int]] = {0: [0, 0]}
        before: dict[int, list[int]] = {}
        found = list(_blocks(page or "", wrappers, sizes, before))
        kind = int(any(size[1] for size in sizes.values()))  # article text where there is any, else paragraphs
        total = sum(size[kind] for size in sizes.values())
        # comments can outweigh a short text, but follow it
        wrapper = next((at for at, size in sizes.items() if at and 2 * size[kind] > total
                        and 10 * before[at][kind] < size[kind]), None)
        if wrapper is None:
            return found
        wrappers.add(wrapper)


def _tag_end(page: str, at: int, unclosed: set[int]) -> int:
    """Place of the ``>`` that ends the tag whose attributes start at ``at``: the first outside quoted values, or the
    first of all if a value is never closed.  ``unclosed`` keeps the values found to lead to no end, so that reading
    a page takes time in proportion to its length."""
    start, values = at, []
    while stop := TAG_STOP.search(page, at):
        if not stop[1]:
            return stop.start()
        values.append(stop.start())
        close = -1 if stop.start() in unclosed else page.find(stop[1], stop.end())
        if close < 0:
            break
        at = close + 1
    unclosed.update(values)
    return page.find(">", start)


def _blocks(page: str, wrappers: set[int], sizes: dict[int, list[int]],
            before: dict[int, list[int]]) -> Iterator[tuple[tuple[str, ...], str, int]]:
    """The blocks when the labelled elements at ``wrappers`` are kept.  ``sizes`` gets the paragraph and article text
    of every element skipped for its labels, and under 0 what is shown; ``before`` what was shown ahead of each."""
    # tag, path, and 0 when shown, -1 when skipped for a tag, else the place of the element skipped for its labels
    stack: list[tuple[str, str, int]] = [("", "", 0)]
    parts: list[str] = []
    links = at = 0
    last_end = page.rfind(">")
    unclosed: set[int] = set()

    def finished() -> Iterator[tuple[tuple[str, ...], str, int]]:
        nonlocal parts, links
        text = " ".join(html.unescape("".join(parts)).split())
        around = tuple(path for tag, path, _ in stack if tag in CONTAINERS)
        parts, size, links = [], links, 0
        if text:
            yield around, text, size

    while at < len(page):
        open_at = page.find("<", at)
        stop = len(page) if open_at < 0 else open_at
        _, path, skipped = stack[-1]
        if stop > at and skipped >= 0:
            article = "/article" in path or "/main" in path
            if article or "/p/" in path or "/p." in path or path.endswith("/p"):
                size = len(page[at:stop].strip())
                sizes[skipped][0] += size
                sizes[skipped][1] += size * article
        if stop > at and not skipped:
            parts.append(page[at:stop])
            if any(tag == "a" for tag, _, _ in stack[-4:]):
                links += stop - at
        if open_at < 0:
            break
        found = open_at < last_end and TAG.match(page, open_at)
        if not found:
            if not stack[-1][2]:
                parts.append("<")
            at = open_at + 1
            continue
        at = found.end()
        if not found[2]:
            continue
        end_at = _tag_end(page, at, unclosed)
        attributes, at = page[at:end_at], end_at + 1
        tag = found[2].lower()
        if tag == "br":
            parts.append(" ")
            continue
        if tag not in INLINE | RAW and not stack[-1][2]:
            yield from finished()
        if found[1]:
            depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == tag), 0)
            inner = {t for t, _, _ in stack[depth + 1 :]} if depth else set()
            if depth and not (tag in INLINE and inner - INLINE):
                del stack[depth:]
            continue
        if tag in VOID or attributes.endswith("/") and tag not in RAW:
            continue
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if tag not in INLINE:  # a new block ends an open paragraph, item or cell of the same kind
            closes = {"li": ("li",), "td": ("td", "th"), "th": ("td", "th"), "tr": ("tr",), "dt": ("dt", "dd"),
                      "dd": ("dt", "dd"), "option": ("option",)}.get(tag, ("p",))
            for k in range(len(stack) - 1, 0, -1):
                if stack[k][0] in closes:
                    del stack[k:]
                    break
                if stack[k][0] not in INLINE and stack[k][0] not in ("p", "tbody"):
                    break
        classes, furniture = _labels(tag, attributes)
        skipped = -1 if tag in SKIPPED else stack[-1][2]
        if furniture and not skipped and open_at + 1 not in wrappers:
            skipped = open_at + 1
            sizes[skipped], before[skipped] = [0, 0], sizes[0][:]
        stack.append((tag, f"{stack[-1][1]}/{tag}{classes}", skipped))
    yield from finished()


def container_scores(found: list[tuple[tuple[str, ...], str, int]]) -> dict[str, float]:
    """Score per container path: text without links, most for the container directly around it.

    Text inside an article element counts for the outermost such element, so that it stays whole."""
    scores: dict[str, float] = defaultdict(float)
    for around, text, links in found:
        size = max(0, len(text) - 2 * links)
        article = next((p for p in around if p.rpartition("/")[2].split(".")[0] in ARTICLE), None)
        if article:
            scores[article] += 2 * size
        else:
            for steps, path in enumerate(reversed(around[-3:])):
                scores[path] += size / (1, 1.5, 4)[steps]
    return scores


def _best(scores: dict[str, float]) -> str | None:
    return min(scores, key=lambda path: (-scores[path], path), default=None)


def main_text(page: str | None, path: str | None = None) -> str:
    """Text blocks of the container at ``path``, one per line; without it, of the page's own best."""
    found = blocks(page)
    if path is None or not any(path in around for around, _, _ in found):
        path = _best(container_scores(found))
    return "\n".join(text for around, text, _ in found if path is None or path in around)


def _vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        votes: dict[tuple[str, str], float] = defaultdict(float)
        for host, page in zip(batch["host"], batch["html"], strict=True):
            scores = container_scores(blocks(page))
            total = sum(scores.values())
            for path, score in scores.items():
                votes[host, path] += score / total if total else 0.0
        yield pd.DataFrame([(h, p, v) for (h, p), v in votes.items()], columns=["host", "path", "votes"])


def _extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = [main_text(page, path) for page, path in zip(batch["html"], batch["path"], strict=True)]
        yield batch[["page_id", "url"]].assign(text=texts)


def extract_pages(pages: DataFrame) -> DataFrame:
    """page_id, url and main text of every row of ``pages`` (page_id, url, html).

    Null, empty and textless pages give an empty text.  Pages without a readable host vote and are extracted as
    one host; rows may repeat.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]+)", 1)), F.lit(""))
    rows = pages.select("page_id", "url", F.col("html").cast("string").alias("html"), host.alias("host"))
    votes = (rows.select("host", "html").mapInPandas(_vote, "host string, path string, votes double")
             .groupBy("host", "path").agg(F.round(F.sum("votes"), 6).alias("votes")))
    order = Window.partitionBy("host").orderBy(F.desc("votes"), "path")
    winners = votes.withColumn("place", F.row_number().over(order)).where("place = 1").select("host", "path")
    kind = pages.schema["page_id"].dataType.simpleString()
    return rows.join(winners, "host", "left").mapInPandas(_extract, f"page_id {kind}, url string, text string")
