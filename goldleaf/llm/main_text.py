"""Extract the main text of web pages with a tree of the styles that the pages of a site share.

The pages of one host are merged by the paths of their elements.  A branch whose content hardly
differs between distinct pages has a low entropy: it is part of the site's frame and carries nothing of the single page.  Elements
that by their name or class are menus, notices, adverts and the like are left out on any page.
"""

from __future__ import annotations

import hashlib
import html
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

#: Elements that never hold main text.
FRAME = {"nav", "header", "footer", "aside", "form", "script", "style", "noscript", "template", "head", "iframe", "svg",
         "button", "select", "dialog", "menu", "object", "canvas", "textarea"}
#: Words in a class, id or role that mark the same.
FRAME_WORDS = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent",
               "cookie", "cookies", "footer", "header", "masthead", "menu", "nav", "navbar", "navigation", "newsletter",
               "notice", "popup", "promo", "related", "replies", "share", "sharing", "sidebar", "social", "sponsor",
               "sponsored", "subscribe", "toolbar", "widget"}
#: Elements within a line of text; all others begin and end a block.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
          "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u",
          "var", "wbr"}
_RAW = {"script", "style", "textarea", "title", "noscript", "iframe"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that end when a new one of the same kind begins beside them.
_CLOSES = {"p": {"p"}, "li": {"li"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"}, "dd": {"dd", "dt"},
           "dt": {"dd", "dt"}, "option": {"option"}}
#: What a paragraph can't contain, so that it ends before it.
_BREAKS_P = {"address", "article", "aside", "blockquote", "div", "dl", "fieldset", "footer", "form", "h1", "h2", "h3", "h4",
             "h5", "h6", "header", "hr", "main", "menu", "nav", "ol", "p", "pre", "section", "table", "ul"}

#: Distinct pages that a branch must have before its importance says anything, and the least importance to stay.
LEAST_PAGES = 8
LEAST_IMPORTANCE = 0.1
#: Tasks that the pages of one site may be spread over.
SHARES = 64

_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?][^>]*>", re.S)
_MARKS = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

#: Names that say whether a page has such a part, as in no-sidebar.
_ABSENT = re.compile(r"(?<![a-z])(?:no|has|with|without)[-_]\S*")


class Block(NamedTuple):
    """A block of text, the path of the element that holds it, and whether an article or main element is around it."""

    path: str
    text: str
    main: bool


class _Element(NamedTuple):
    name: str
    path: str
    framed: bool
    main: bool
    marked: tuple[int, ...]  # the elements around it, itself included, whose names mark them as frame


def blocks(page: str) -> list[Block]:
    """The blocks of a page in order, without frame elements; unclosed and misnested tags are borne as browsers do.

    An element marked as frame by its class or id only is kept if it holds an article or main element, or, on a page
    without those, most of the text.
    """
    out: list[tuple[Block, tuple[int, ...]]] = []
    holders: set[int] = set()
    text: list[str] = []
    stack = [_Element("", "", False, False, ())]

    def flush() -> None:
        joined = " ".join(html.unescape("".join(text)).split())
        if joined and not stack[-1].framed:
            holder = next(e for e in reversed(stack) if e.name not in INLINE)
            out.append((Block(holder.path, joined, holder.main), stack[-1].marked))
        text.clear()

    def close(names: set[str], within: set[str]) -> None:
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth].name in names:
                if any(e.name not in INLINE for e in stack[depth:]) or (stack[-1].framed, stack[-1].marked) != (
                        stack[depth - 1].framed, stack[depth - 1].marked):
                    flush()
                del stack[depth:]
                return
            if stack[depth].name in within:
                return

    done = 0
    while m := _TAG.search(page, done):
        text.append(page[done:m.start()])
        done = m.end()
        name = (m[2] or "").lower()
        if not name:
            continue
        if m[1]:
            close({name}, {"article", "body", "td", "th"} - {name} if name in INLINE or name == "p" else set())
            continue
        if name in _VOID:
            if name not in INLINE:
                flush()
            elif name == "br":
                text.append(" ")
            continue
        if name in _BREAKS_P:
            close({"p"}, {"article", "div", "section", "td", "th", "li", "blockquote"})
        if name in _CLOSES:
            close(_CLOSES[name], {"ul", "ol", "dl", "table", "select", "article", "div"})
        marks = " ".join(a or b or c for a, b, c in _MARKS.findall(m[3])) if "=" in m[3] else ""
        names = _ABSENT.sub("", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", marks).lower()) if marks else ""
        words = FRAME_WORDS.intersection(re.split(r"[^a-z]+", names))
        up = stack[-1]
        if up.main:
            words -= {"header", "masthead"}  # an article's own header holds its title
        framed = up.framed or name in FRAME and not (name == "header" and up.main)
        marked = up.marked
        if name in ("article", "main"):
            if not words and not framed:
                holders.update(marked)
        elif words and name not in ("html", "body"):
            marked += (done,)
        if name not in INLINE or (framed, marked) != (up.framed, up.marked):
            flush()
        if name in _RAW and (end := re.compile(f"</{name}", re.I).search(page, done)):
            done = end.start()
        path = up.path if name in INLINE else f"{up.path}/{name}" + (f".{marks}" if marks else "")
        stack.append(_Element(name, path, framed or name == "title", up.main or name in ("article", "main"), marked))
    text.append(page[done:] if not page[done:].startswith("<") else "")
    flush()
    if not any(block.main and holders.issuperset(marked) for block, marked in out):
        sizes = Counter[int]()
        for block, marked in out:
            sizes.update(dict.fromkeys(marked, len(block.text)))
        total = sum(len(block.text) for block, _ in out)
        holders.update(at for at, size in sizes.items() if 2 * size > total)
    return [block for block, marked in out if holders.issuperset(marked)]


def _branches(path: str) -> Iterator[str]:
    """The path of an element and of all elements around it."""
    at = path.find("/", 1)
    while at > 0:
        yield path[:at]
        at = path.find("/", at + 1)
    yield path


def _hashed(text: str) -> int:
    return zlib.crc32(text.encode("utf-8", "surrogatepass")) | len(text) << 32


def _contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each page and branch a hash of all text below it, with a hash of the whole page's blocks."""
    for batch in batches:
        hosts, copies, paths, contents = [], [], [], []
        for host, page in zip(batch.column("host").to_pylist(), batch.column("html")):
            below: dict[str, int] = {}
            whole = hashlib.blake2b(digest_size=8)
            for block in blocks(page.as_py() or ""):
                whole.update(f"{block.path}\n{block.text}\n".encode("utf-8", "surrogatepass"))
                for path in _branches(block.path):
                    below[path] = (below.get(path, 0) * 31 + _hashed(block.text)) % (1 << 61)
            hosts += [host] * len(below)
            copies += [int.from_bytes(whole.digest(), "little", signed=True)] * len(below)
            paths += below
            contents += below.values()
        yield pa.RecordBatch.from_arrays(
            [pa.array(hosts, pa.string()), pa.array(copies, pa.int64()), pa.array(paths, pa.string()), pa.array(contents, pa.int64())],
            names=["host", "page", "path", "content"])


def frame_branches(pages: DataFrame) -> DataFrame:
    """The branches (``host``, ``path``) of each site whose content is nearly the same on all pages.

    Importance is the entropy of a branch's content over the site's pages, as a share of the most that so many
    pages could have: 0 if all show the same, 1 if each shows something else.  Branches on few pages can't be judged.
    Copies of a page count once: what they share is the page, not the site's frame.
    """
    counts = (pages.mapInArrow(_contents, "host string, page long, path string, content long").distinct()
              .groupBy("host", "path", "content").agg(F.count("*").alias("n")))
    return (counts.groupBy("host", "path").agg(F.sum("n").alias("pages"), F.sum(F.col("n") * F.log("n")).alias("same"))
            .where(F.col("pages") >= LEAST_PAGES)
            .where(1 - F.col("same") / (F.col("pages") * F.log("pages")) < LEAST_IMPORTANCE).select("host", "path"))


def main_text(pages: DataFrame) -> DataFrame:
    """Extract the main text of every page of ``pages`` (``page_id``, ``url``, ``html``).

    Returns per row ``page_id``, ``url``, ``text`` (blocks in page order, one per line, with single spaces) and ``n_chars``.
    If a page has article or main elements, only blocks in them count; else all blocks outside frame elements do.
    A null or empty html gives an empty text; pages without a host are taken as one site.

    A site's frame branches are few, as one site has few kinds of pages, and only they are sent back to the pages.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", "://([^/?#]*)", 1)), F.lit(""))
    sited = pages.select(F.col("page_id").cast("long"), "url", host.alias("host"), "html")
    frames = frame_branches(sited).groupBy("host").agg(F.collect_list("path").alias("frames"))
    # A site with very many pages is dealt out over several tasks, each with its own copy of the branches.
    frames = frames.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    sited = sited.withColumn("share", F.coalesce(F.pmod(F.xxhash64("page_id"), F.lit(SHARES)).cast("int"), F.lit(0)))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for page, frames in zip(batch.column("html"), batch.column("frames").to_pylist()):
                found, shared = blocks(page.as_py() or ""), set(frames or ())
                inner = any(b.main for b in found)
                texts.append("\n".join(b.text for b in found if b.main >= inner and shared.isdisjoint(_branches(b.path))))
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array([len(t) for t in texts], pa.int64())], names=["page_id", "url", "text", "n_chars"])

    return (sited.join(frames, ["host", "share"], "left").select("page_id", "url", "html", "frames")
            .mapInArrow(extract, "page_id long, url string, text string, n_chars long"))
