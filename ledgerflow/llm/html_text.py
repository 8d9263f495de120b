"""HTML extraction: the main text of a page, without what its host repeats on other pages.

Markup decides where it speaks: text inside the article element is the article, and menus,
headers, footers, sidebars, forms and the like are not. For text that no element vouches for,
the host decides: what all pages of a host show outside their articles is cut into suffixes,
suffixes that start with the same long run meet in one group, and a run found on two pages or
more is boilerplate. So a menu in plain markup goes even if all other pages mark it as a menu.
What the repeated runs don't cover stays.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.url_filter import url_host
from ledgerflow.session import new_work_dir
from ledgerflow.sources.store import publish

TAG = re.compile(r"<!--|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>")
ATTRIBUTE = re.compile(r"\b(class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+)", re.I)
#: Elements whose content is text up to their end tag, whatever it looks like.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "xmp", "noframes"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins",
          "kbd", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u",
          "var", "wbr"}
#: Elements, roles, class names and ids that mark other things than the main text.
ASIDE = {"head", "nav", "footer", "aside", "form", "button", "select", "option", "menu", "dialog", "svg", "object",
         "canvas", "audio", "video"}
ASIDE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "menu"}
ASIDE_NAMES = {"ad", "ads", "advert", "adverts", "advertisement", "advertising", "sponsor", "sponsored", "promo",
               "banner", "cookie", "cookies", "consent", "notice", "alert", "sidebar", "menu", "nav", "navbar",
               "navigation", "breadcrumb", "breadcrumbs", "footer", "header", "comment", "comments", "disqus",
               "related", "share", "sharing", "social", "newsletter", "subscribe", "popup", "modal"}
#: Words that a class name like ``site-footer`` may add to one of these. Any other word, as in
#: ``has-sidebar`` or ``article-header``, makes it a name for something else.
PLAIN_WORDS = {"site", "page", "global", "top", "bottom", "left", "right", "main", "list", "area", "section", "box",
               "bar", "block", "wrapper", "container", "slot", "unit", "posts", "links", "buttons", "form", "reader",
               "user", "thread", "widget"}
MAIN, MAIN_ROLES = {"article", "main"}, {"article", "main"}


def _is_aside_name(name: str, inside_main: bool) -> bool:
    words = set(re.split(r"[-_]+", name.lower()))
    return (bool(words & ASIDE_NAMES) and words <= ASIDE_NAMES | PLAIN_WORDS
            and not (inside_main and "header" in words))  # an article's own header holds its title


def _standing(name: str, attributes: str, inside_main: bool) -> int:
    """1 for an element that holds the main text, -1 for one that holds something else, or 0.

    Class names and ids decide as a whole, and only for elements that may stand beside an article.
    """
    marks: dict[str, list[str]] = {}
    if "=" in attributes:
        for kind, value in ATTRIBUTE.findall(attributes):
            marks.setdefault(kind.lower(), []).extend(value.strip("\"'").split())
    roles = {r.lower() for r in marks.get("role", [])}
    if name in ASIDE or name == "header" and not inside_main or roles & ASIDE_ROLES:
        return -1
    if name in MAIN or roles & MAIN_ROLES:
        return 1
    named = name not in INLINE and name not in ("html", "body")
    return -int(named and any(_is_aside_name(n, inside_main) for k in ("class", "id") for n in marks.get(k, [])))


def page_texts(page: str) -> tuple[list[str], list[str], list[str]]:
    """Blocks of text inside the main elements, blocks that no element places, and those beside
    the main text, as in menus and footers."""
    main: list[str] = []
    other: list[str] = []
    beside: list[str] = []
    open_tags: list[tuple[str, int, int]] = []  # name, asides around and with it, mains
    asides = mains = at = 0
    block: list[str] = []

    def close_block() -> None:
        if text := " ".join(html.unescape("".join(block)).split()):
            (beside if asides else main if mains else other).append(text)
        block.clear()

    while tag := TAG.search(page, at):
        block.append(page[at:tag.start()])
        at = tag.end()
        if tag.group() == "<!--":
            end = page.find("-->", at)
            at = len(page) if end < 0 else end + 3
            continue
        if not tag.group(2):
            continue
        name = tag.group(2).lower()
        if name not in INLINE:
            close_block()
        if tag.group(1):
            for i in range(len(open_tags) - 1, -1, -1):
                if open_tags[i][0] == name:
                    close_block()
                    del open_tags[i:]
                    _, asides, mains = open_tags[-1] if open_tags else ("", 0, 0)
                    break
        elif name in RAW:
            end = re.compile(f"</{re.escape(name)}[^a-zA-Z]", re.I).search(page, at)
            at = end.start() if end else len(page)
        elif name not in EMPTY and not tag.group(3).endswith("/"):
            if standing := _standing(name, tag.group(3), mains > 0):
                close_block()
                asides, mains = asides + (standing < 0), mains + (standing > 0)
            if standing or name not in INLINE | {"p", "li"}:  # these may stay open for good
                open_tags.append((name, asides, mains))
    block.append(page[at:])
    close_block()
    return main, other, beside


def _runs(host: str, tokens: list[str], run_tokens: int) -> list[bytes]:
    """A digest of the run that starts at each token, the same for equal runs of one host."""
    return [hashlib.blake2b("\n".join([host, *tokens[i:i + run_tokens]]).encode(), digest_size=16).digest()
            for i in range(len(tokens) - run_tokens + 1)]


def _parsed(pages: DataFrame, key: str, url: str, markup: str, run_tokens: int) -> DataFrame:
    """Every page with its main elements' text, or else with its unplaced tokens and their runs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [page_texts(p or "") for p in batch.column(2).to_pylist()]
            tokens = [[] if m else " ".join(o).split() for m, o, _ in found]
            runs = [_runs(h, t, run_tokens) for h, t in zip(batch.column(1).to_pylist(), tokens, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([" ".join(m) for m, _, _ in found], pa.string()),
                 pa.array(tokens, pa.list_(pa.string())), pa.array(runs, pa.list_(pa.binary()))],
                names=["row", "text", "tokens", "runs"])

    source = pages.select(F.struct(pages[f"`{key}`"].alias("key"), pages[f"`{url}`"].alias("url")).alias("row"),
                          url_host(pages[f"`{url}`"]), pages[f"`{markup}`"].cast("string"))
    kind = source.schema["row"].dataType.simpleString()
    return source.mapInArrow(run, f"row {kind}, text string, tokens array<string>, runs array<binary>")


def _repeated_runs(pages: DataFrame, url: str, markup: str, run_tokens: int) -> DataFrame:
    """The runs that two pages or more of a host show outside their main elements."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs: list[bytes] = []
            for host, page in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                _, *outside = page_texts(page or "")
                runs.extend({r for blocks in outside for r in _runs(host, " ".join(blocks).split(), run_tokens)})
            yield pa.RecordBatch.from_arrays([pa.array(runs, pa.binary())], names=["run"])

    return (pages.select(url_host(pages[f"`{url}`"]), pages[f"`{markup}`"].cast("string"))
            .mapInArrow(run, "run binary").groupBy("run").agg(F.count(F.lit(1)).alias("n_pages"))
            .where("n_pages > 1").select("run"))


def main_texts(pages: DataFrame, key: str = "page_id", url: str = "url", markup: str = "html",
               run_tokens: int = 8) -> DataFrame:
    """Every page with its main text: (key, url, text).

    Character references are decoded, white space in a block becomes one space, and blocks are
    joined by one space in page order. A page with an article or main element gives that
    element's text. Another page gives its text outside menus and the like, less all runs of
    ``run_tokens`` tokens that another page of the host has too, outside its own article. Null and
    empty pages give the empty text; pages without a URL count as one host; repeated rows are pages
    of their own.
    """
    parsed = publish(_parsed(pages, key, url, markup, run_tokens)
                     .withColumn("page", F.monotonically_increasing_id()),
                     new_work_dir(pages.sparkSession, "pages"))
    open_pages = parsed.where(F.size("tokens") > 0)
    covered = (open_pages.select("page", F.posexplode("runs").alias("at", "run"))
               .join(_repeated_runs(pages, url, markup, run_tokens), "run").groupBy("page")
               .agg(F.sort_array(F.collect_set("at")).alias("covered")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for tokens, at in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                edges = np.zeros(len(tokens) + run_tokens + 1, np.int64)
                starts = np.array(at or [], np.int64)
                np.add.at(edges, starts, 1)
                np.add.at(edges, starts + run_tokens, -1)
                stays = np.cumsum(edges)[:len(tokens)] == 0
                texts.append(" ".join(t for t, s in zip(tokens, stays.tolist(), strict=True) if s))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())],
                                             names=["row", "text"])

    kind = parsed.schema["row"].dataType.simpleString()
    rest = (open_pages.join(covered, "page", "left").select("row", "tokens", "covered")
            .mapInArrow(run, f"row {kind}, text string"))
    return (parsed.where(F.size("tokens") == 0).select("row", "text").union(rest)
            .select(F.col("row.key").alias(key), F.col("row.url").alias("url"), "text"))


def extracted_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page of the ``pages`` table and its length."""
    return main_texts(spark.read.parquet(f"{folder}/pages.parquet")).withColumn(
        "n_chars", F.length("text").cast("long"))
