"""Main text of web pages, by deducing the template that pages of one host share.

Every container of a page is a token, named by its path, and so is every text block at its path. Tokens
that occur on the same pages of a host form an equivalence class; their occurrence vectors are compared by
a sum of per-page hash weights, so a host's pages never meet in one task. Containers on at least half of the
host's pages are its template. Paths nest them, and the text that changes within each fills its slot:

* Text blocks of a class with a container around most of its pages' text are boilerplate. A line that
  just comes up on many pages is in no such class.
* The deepest container with at least half of the host's text is the slot of the article.
* Another slot is no part of the article if most of its text is links (menus), if the page repeats it
  (comments, teasers), or if its texts come back on other pages much more often than the article's
  (adverts). Plain lists, tables and headings without a class or id can only be menus, and inside the article's
  slot only named containers full of links go.

All other text is the page's own and stays, wherever it stands, as headline and lead are often outside the
slot of the article. So does what the page itself marks as its article.

The template needs three pages of a host. Besides it, elements whose tag, class, id or role says that they are menu,
header, footer, sidebar, notice, advert, form, script, style or reader comments never count as text.
Names count as a whole: has-sidebar is a layout, not a sidebar. An element around the page's main part, or around
its only articles, is kept whatever its name; beside another article, it holds comments or teasers.

Inside a block white space becomes one space; blocks follow in page order, joined by one space. A null or
empty page has empty text. Pages with null or unusable addresses form one host. Rows that repeat an id are
separate pages. Captures with the same content count as one page of their host, and each gets its text.
Columns other than the id, the address and the page are ignored.
"""

from __future__ import annotations

import hashlib
import html as entities
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ambulytics.llm.tables import read_table, saved, small_batches, type_of

TEMPLATE_SHARE = 0.5
TEMPLATE_PAGES = 3
FRAME_SHARE = 0.5
LINK_SHARE = 0.5
RECORDS = 2
RETURNING_SHARE = 0.5
#: Sums are taken modulo this prime, where n copies of a page can each count as exactly 1 / n.
_PRIME = (1 << 61) - 1
_FLUSH = 200_000

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|iframe|svg|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^'\">]|\"[^\"]*\"|'[^']*')*)>"
    r"|<[!?][^>]*>",
    re.S | re.I,
)
_HINTS = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Paths inside an element that the page itself marks as its article.
_MARKED = re.compile(r"(?:^|/)(?:article|main)\b")
#: Elements that never hold article text.
_ASIDE_TAGS = frozenset("nav header footer aside form head menu button select dialog".split())
#: Names in class, id or role that mark a part as something other than the article.
_ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo "
    "cookie cookies disqus footer header menu modal nav navbar navigation newsletter notice popup promo related "
    "replies search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: Words that may stand beside them in a compound, as in top-banner; others, as in has-sidebar, describe a layout.
_PLACE_WORDS = frozenset(
    "area bar block bottom box buttons global items left links list main mobile posts primary reader right secondary section site "
    "top user".split()
)
#: Inline elements that can hold an advert or a share link within a paragraph.
_INLINE = frozenset("a ins span".split())
_BLOCKS = frozenset(
    "address article aside blockquote body br button caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section select summary "
    "table tbody td tfoot th thead tr ul".split()
)
_EMPTY = frozenset("br hr".split())


class _Element:
    """An open element: its tag, its name within a path, and what it says about its text."""

    def __init__(self, tag: str, name: str, aside: bool):
        self.tag, self.name, self.aside = tag, name, aside
        self.holds_main = self.holds_article = False


class Block(NamedTuple):
    """A text block: the path of its containers, its text, how much of it is links, and the elements on the path."""

    path: str
    text: str
    links: int
    containers: list[_Element]


def _marks_aside(name: str) -> frozenset[str]:
    """The words by which a whole class, id or role marks an aside; numbers in it do not count."""
    words = frozenset(w for w in re.split(r"[^a-z0-9]+", name.lower()) if w and not w[0].isdigit())
    if words & {"comments", "comment"}:
        words -= {"post", "entry", "article"}
    return words & _ASIDE_WORDS if words <= _ASIDE_WORDS | _PLACE_WORDS else frozenset()


def _is_aside(tag: str, hints: list[str], path: list[_Element]) -> bool:
    if tag in ("html", "body", "main", "article"):
        return False
    words = {w for h in hints for name in h.split() for w in _marks_aside(name)}
    if any(e.tag in ("article", "main") for e in path):  # an article's own header holds its title
        return (tag in _ASIDE_TAGS and tag != "header") or bool(words - {"header"})
    return tag in _ASIDE_TAGS or bool(words)


def _hints(attributes: str | None) -> list[str]:
    return ["".join(h[1:]) for h in _HINTS.findall(attributes)] if attributes else []


def text_blocks(page: str | None) -> Iterator[Block]:
    """The blocks of a page that may belong to an article, as far as its tags and names tell."""
    page, at = page or "", 0
    path: list[_Element] = []
    parts: list[str] = []
    blocks: list[tuple[Block, list[_Element]]] = []
    article_outside = in_link = False
    links = 0
    hidden: list[str] = []  # open inline elements from an inline aside inwards

    def end_block() -> None:
        nonlocal links
        text = " ".join(entities.unescape("".join(parts)).split())
        parts.clear()
        if text:
            containers = [e for e in path if e.tag != "p" and e.name != "li"]
            block = Block("/".join(e.name for e in containers), text, min(links, len(text)), containers)
            blocks.append((block, [e for e in path if e.aside]))
        links = 0

    def add(text: str) -> None:
        nonlocal links
        if text and not hidden:
            parts.append(text)
            links += len(text.strip()) * in_link

    for found in _MARKUP.finditer(page):
        add(page[at : found.start()])
        at = found.end()
        tag = (found[3] or "").lower()
        if tag in _INLINE:
            if tag == "a":
                in_link = not found[2]
            if found[2]:
                if tag in hidden:
                    del hidden[len(hidden) - 1 - hidden[::-1].index(tag) :]
            elif hidden or any(_marks_aside(name) for h in _hints(found[4]) for name in h.split()):
                hidden.append(tag)
        if tag not in _BLOCKS:
            continue
        end_block()
        if tag in _EMPTY:
            continue
        hidden.clear()
        if found[2]:
            for k in range(len(path) - 1, -1, -1):
                if path[k].tag == tag:
                    del path[k:]
                    break
            continue
        if path and path[-1].tag == "p":
            path.pop()
        if tag == "li" and path and path[-1].tag == "li":
            path.pop()
        if tag in ("article", "main"):
            article_outside |= tag == "article" and not any(e.aside for e in path)
            for e in path:
                e.holds_main |= tag == "main"
                e.holds_article |= tag == "article"
        hints = _hints(found[4])
        name = ".".join([tag, *sorted(w.replace("/", "") for h in hints for w in h.split() if not re.search(r"\d", w))])
        path.append(_Element(tag, name, _is_aside(tag, hints, path)))
    add(page[at:])
    end_block()
    for block, asides in blocks:
        if all(e.holds_main or (e.holds_article and not article_outside) for e in asides):
            yield block


def _text_token(text: str) -> bytes:
    return hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=16).digest()


_SUMS = ("vector", "pages", "seen", "chars", "page_chars", "links", "elements")


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums per host, path and text (null for the container itself).

    vector and pages: weights and number of the different pages it is on; seen: number of captures; chars, links: length
    of its text and of the links in it; page_chars: length of all text of its pages; elements: how often it stands there.
    """
    tokens: dict[tuple[str, str, bytes | None], list[int]] = {}

    def made() -> pa.RecordBatch:
        keys, sums = list(tokens), np.array(list(tokens.values()), np.int64).reshape(-1, len(_SUMS))
        kinds = (pa.string(), pa.string(), pa.binary())
        return pa.RecordBatch.from_arrays(
            [*(pa.array([k[n] for k in keys], t) for n, t in enumerate(kinds)), *(pa.array(x) for x in sums.T)],
            ["host", "path", "text", *_SUMS],
        )

    for batch in small_batches(batches, 1):
        for host, page, weight, copies in zip(batch.column(0).to_pylist(), batch.column(1), *(batch.column(k).to_pylist() for k in (2, 3)), strict=True):
            share = pow(copies, -1, _PRIME)
            own: dict[tuple[str, bytes | None], list[int]] = {("", None): [0, 0, 1]}
            last: dict[str, _Element] = {}
            for path, text, links, containers in text_blocks(page.as_py()):
                names = [e.name for e in containers]
                around = ["/".join(names[:k]) for k in range(len(names) + 1)]  # from the page as a whole, which has no name, inwards
                for token in ((path, _text_token(text)), *((x, None) for x in around)):
                    entry = own.setdefault(token, [0, 0, 0])
                    entry[0] += len(text)
                    entry[1] += links
                for container, element in zip(around[1:], containers, strict=True):
                    if last.get(container) is not element:
                        last[container] = element
                        own[container, None][2] += 1
            for (path, text), (chars, links, elements) in own.items():
                entry = tokens.setdefault((host, path, text), [0] * len(_SUMS))
                entry[0] = (entry[0] + weight * share) % _PRIME
                entry[1] = (entry[1] + share) % _PRIME
                for k, n in enumerate((1, chars, own["", None][0], links, elements), 2):
                    entry[k] += n
            if len(tokens) > _FLUSH:
                yield made()
                tokens.clear()
    yield made()


def _modular_sum(column: str) -> Column:
    return (F.sum(F.col(column).cast("decimal(38,0)")) % F.lit(_PRIME)).cast("bigint").alias(column)


def _within(path: Column, container: Column) -> Column:
    """Whether path is the container or leads into it."""
    return (container == "") | F.concat(path, F.lit("/")).startswith(F.concat(container, F.lit("/")))


def _other_slots(containers: DataFrame, texts: DataFrame) -> DataFrame:
    """Template containers that hold menus, records or adverts rather than the article: host, path."""
    names = F.split("path", "/")
    around = F.array_distinct(F.transform(F.sequence(F.lit(0), F.size(names)), lambda k: F.array_join(F.slice(names, 1, k), "/")))
    returning = (
        texts.groupBy("host", "path").agg(F.sum("chars").alias("varying"), F.sum(F.when(F.col("pages") > 1, F.col("chars"))).alias("again"))
        .select("host", F.explode(around).alias("path"), "varying", "again")
        .groupBy("host", "path").agg((F.sum("again") / F.sum("varying")).alias("returning"))
    )
    # A host's template has about as many containers as one of its pages, so these windows are small.
    host = Window.partitionBy("host")
    slot = F.struct(F.size(names).alias("depth"), "chars", "path", F.coalesce("returning", F.lit(0.0)).alias("returning"))
    judged = (
        containers.join(returning, ["host", "path"], "left")
        .withColumn("host_chars", F.max("chars").over(host))
        .withColumn("slot", F.max(F.when(F.col("chars") >= FRAME_SHARE * F.col("host_chars"), slot)).over(host))
    )
    inside = _within(F.col("path"), F.col("slot.path"))
    named = F.element_at(names, -1).rlike(r"^(div|section|ul|ol|li|dl|table)\.")
    menu = (F.col("links") >= LINK_SHARE * F.col("chars")) & (named | ~inside)
    records = F.col("elements") >= RECORDS * F.col("seen")
    adverts = (F.col("returning") >= RETURNING_SHARE) & (F.col("returning") > 2 * F.col("slot.returning"))
    other = menu | (named & ~inside & (records | F.coalesce(adverts, F.lit(False))))
    return judged.where(~_within(F.col("slot.path"), F.col("path")) & other).select("host", "path")


def deduce_templates(pages: DataFrame) -> DataFrame:
    """Templates of pages (html, host), one row per host: host, boilerplate (texts), other_slots (paths)."""
    pages = pages.select("host", "html", F.sha2(F.coalesce("html", F.lit("")), 256).alias("digest"))
    contents = saved(pages.groupBy("host", "digest").agg(F.count(F.lit(1)).alias("copies")), "page-contents")
    repeated = saved(contents.where("copies > 1"), "repeated-contents")
    weight = F.xxhash64("digest").bitwiseAND(F.lit((1 << 60) - 1))
    found = pages.join(repeated, ["host", "digest"], "left").select("host", "html", weight, F.coalesce("copies", F.lit(1))).mapInArrow(
        _occurrences, "host string, path string, text binary, " + ", ".join(f"{n} bigint" for n in _SUMS)
    )
    sums = [_modular_sum(n) for n in _SUMS[:2]] + [F.sum(n).alias(n) for n in _SUMS[2:]]
    tokens = saved(found.groupBy("host", "path", "text").agg(*sums), "page-tokens")
    sizes = saved(contents.groupBy("host").agg(F.count(F.lit(1)).alias("host_pages")).where(F.col("host_pages") >= TEMPLATE_PAGES), "host-sizes")
    tokens = tokens.join(sizes, "host")
    shared = F.col("pages") >= F.greatest(F.lit(TEMPLATE_PAGES), F.ceil(F.col("host_pages") * TEMPLATE_SHARE))
    template = saved(tokens.where(shared).drop("host_pages"), "template-tokens")
    containers = template.where("text is null")
    frames = containers.where(F.col("chars") >= FRAME_SHARE * F.col("page_chars")).select("host", "vector").distinct()
    boilerplate = template.where("text is not null").join(frames, ["host", "vector"], "left_semi")
    slots = _other_slots(containers, tokens.where(F.col("text").isNotNull() & ~shared))
    return (
        boilerplate.select("host", "text", F.lit(None).cast("string").alias("path"))
        .unionByName(slots.select("host", F.lit(None).cast("binary").alias("text"), "path"))
        .groupBy("host").agg(F.collect_set("text").alias("boilerplate"), F.collect_set("path").alias("other_slots"))
    )


def _main_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, 2):
        texts = []
        for page, boilerplate, slots in zip(batch.column(2), batch.column(3).to_pylist(), batch.column(4).to_pylist(), strict=True):
            drop, others = set(boilerplate or ()), tuple(f"{x}/" for x in slots or ())
            texts.append(" ".join(
                b.text for b in text_blocks(page.as_py())
                if _MARKED.search(b.path) or not (f"{b.path}/".startswith(others) or (drop and _text_token(b.text) in drop))
            ))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["id", "url", "text"])


def host_of(url: Column) -> Column:
    """Host of an address in lower case; empty if there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[a-zA-Z][\w+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1)), F.lit(""))


def extract_main_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """One row per page: id, url, text."""
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), F.col(html_column).alias("html"), host_of(F.col(url_column)).alias("host"))
    templates = saved(deduce_templates(rows), "templates")
    return rows.join(templates, "host", "left").select("id", "url", "html", "boilerplate", "other_slots").mapInArrow(
        _main_texts, f"id {type_of(pages, id_column)}, url string, text string"
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page with its length in characters."""
    found = extract_main_text(read_table(spark, folder, "pages")).withColumnRenamed("id", "page_id")
    return found.withColumn("n_chars", F.char_length("text").cast("long"))
