"""Main text of web pages, by the template that the pages of a host share.

Pages of one host come from few templates. Tokens are containers, named by their path of
tags, and runs of text within them. Those that occur on exactly the same pages of a host (one occurrence
vector) form an equivalence class. A class is valid when its members nest: text that stands on every page
that has its container belongs to the template with it, and is removed, be it marked as a
menu or not. The containers that every page has, nested in each other, lead to the slot to extract: the innermost
one that holds nearly all text outside menus, adverts and the like.

Occurrence vectors are never gathered: each page adds a hash of its
number to a fingerprint, combined by exclusive or in each task first, so a host of any
size costs one row for each kind of token and task.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.llm.texts import mix
from hirelake.session import materialize

#: Share of a host's text, and of each page's, that the slot must hold.
MIN_SHARE = 0.9
#: Pages on which text must recur to belong to a template.
MIN_PAGES = 5

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|iframe|svg|textarea|title|select)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>|[^<]+|<", re.I | re.S)
_HINT = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_SPACE = re.compile(r"\s+")

#: Elements that hold other blocks.
_CONTAINERS = set("html body main article section div nav header footer aside form ul ol dl table".split())
#: Elements that do not break a line of text.
_INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
              "strong sub sup time tt u var wbr".split())
#: Elements that never hold the article's text.
_ASIDE = set("nav header footer aside form button dialog menu".split())
#: Words in a class, id or role that mark such elements.
_ASIDE_HINTS = set("ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary "
                   "consent contentinfo cookie cookies disqus footer header masthead menu nav navbar navigation newsletter "
                   "notice notices popup promo promoted related share sharing sidebar social sponsor sponsored "
                   "subscribe toolbar widget".split())


#: An article's own header holds its headline.
_HEADERS = set("header masthead".split())
_ARTICLES = set("article main".split())

#: Readers' comments can outgrow the text that they are about.
_COMMENTS = set("comment comments disqus".split())


def _shown(texts: list[tuple], unclear: set[int], articles: dict[int, str]) -> set[int]:
    """Which of the ``unclear`` elements hold the page's main element or longest article, or else most of its text."""
    sizes: Counter[int] = Counter()
    total = 0
    for _, _, text, inside in texts:
        size = len(text.strip())
        total += size
        for element in inside:
            sizes[element] += size
    full = [a for a in articles if sizes[a]]
    if not full:
        return {e for e in unclear if 2 * sizes[e] > total}
    best = max(full, key=lambda a: (articles[a] == "main", sizes[a]))
    return unclear & set(next(inside for *_, inside in texts if best in inside))


def pieces(html: str) -> Iterator[tuple[tuple[str, ...], bool, str]]:
    """Each run of text with its containers from outside in, and whether it begins a new block.

    Containers are written ``name`` or ``name.class``. Text in menus, adverts, forms, scripts,
    comments and the like is left out, but not in the header of an article; a form, or an element that only its class, id or role marks
    as such, is kept if it holds the page's article or most of its text. An end tag without a start is ignored, and one that
    closes an outer element closes what is open inside.
    """
    stack: list[tuple[str, str, bool, int]] = []
    texts: list[tuple[tuple[str, ...], bool, str, tuple[int, ...]]] = []
    unclear: set[int] = set()
    articles: dict[int, str] = {}
    inside: tuple[int, ...] = ()
    path: tuple[str, ...] = ()
    hidden, new_block = 0, True
    for match in _TOKEN.finditer(html):
        name = match[3]
        if name is None:
            text = match[0]
            if text[0] != "<" or text == "<":
                if not hidden:
                    texts.append((path, new_block, text, inside))
                    new_block = False
            continue
        name = name.lower()
        if name not in _INLINE:
            new_block = True
        if match[2]:
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth][0] == name:
                    hidden -= sum(s[2] for s in stack[depth:])
                    del stack[depth:]
                    path = tuple(s[1] for s in stack if s[1])
                    inside = tuple(s[3] for s in stack if s[3])
                    break
        elif name in _CONTAINERS or name in _ASIDE or (match[4] and name in ("span", "p", "li", "td")):
            hints = " ".join("".join(h) for h in _HINT.findall(match[4])).lower() if match[4] else ""
            within = any(s[0] in _ARTICLES for s in stack)
            asides = _ASIDE_HINTS - _HEADERS if within else _ASIDE_HINTS
            marked = name not in ("html", "body", "main", "article") and not asides.isdisjoint(re.split(r"[^a-z]+", hints))
            aside = name in _ASIDE and name != "form" and not (within and name == "header") or not _COMMENTS.isdisjoint(hints.split()) and marked
            maybe = not aside and (marked or name == "form")
            if aside or maybe or name in _CONTAINERS:
                number = match.start() + 1 if maybe or name in ("main", "article") else 0
                if maybe:
                    unclear.add(number)
                elif number:
                    articles[number] = name
                role = (f"{name}.{hints}" if hints else name) if name in _CONTAINERS else ""
                stack.append((name, role, aside, number))
                hidden += aside
                path = tuple(s[1] for s in stack if s[1])
                inside = tuple(s[3] for s in stack if s[3])
    unclear -= _shown(texts, unclear, articles) if unclear else set()
    for path, new_block, text, inside in texts:
        if unclear.isdisjoint(inside):
            yield path, new_block, text


def _text_token(path: tuple[str, ...], text: str) -> str | None:
    """Name of a run of text in its container; None within an article, whose recurring headings are its own."""
    if any(role.partition(".")[0] in _ARTICLES for role in path) or not text.strip():
        return None
    return f"{'/'.join(path)}\n{hashlib.blake2b(text.strip().encode('utf-8', 'surrogatepass'), digest_size=8).hexdigest()}"


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprint, pages and text length of each token of each host, summed over a batch, and the range of its pages' digests."""
    for batch in batches:
        found: dict[tuple[str, str], list[int]] = {}
        for page_id, host, html, digest in zip(*(batch.column(c).to_pylist() for c in ("page_key", "host", "html", "digest"))):
            seen: Counter[str] = Counter()
            for path, _, text in pieces(html or ""):
                size = len(text.strip())
                for depth in range(len(path) + 1) if size else ():
                    seen["/".join(path[:depth])] += size
                token = _text_token(path, text)
                if token:
                    seen[token] += size
            page = int(mix(np.array([page_id], np.int64).view(np.uint64))[0])
            for token, size in seen.items():
                known = found.setdefault((host, token), [0, 0, 0, digest, digest])
                known[:] = known[0] ^ page, known[1] + 1, known[2] + size, min(known[3], digest), max(known[4], digest)
        prints, pages, chars, least, most = zip(*found.values()) if found else ((),) * 5
        yield pa.record_batch({
            "host": pa.array([k[0] for k in found], pa.string()), "token": pa.array([k[1] for k in found], pa.string()),
            "print": np.array(prints, np.uint64).view(np.int64), "pages": pa.array(pages, pa.int64()),
            "chars": pa.array(chars, pa.int64()), "least": pa.array(least, pa.int64()), "most": pa.array(most, pa.int64())})


def _extract(min_share: float):
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for html, slot, common in zip(*(batch.column(c).to_pylist() for c in ("html", "slot", "common"))):
                inner, whole = [], []
                held_chars = chars = 0
                common, gap = set(common or ()), False
                for path, new_block, text in pieces(html or ""):
                    gap |= new_block
                    if common and _text_token(path, text) in common:
                        continue
                    joined, size = "/".join(path), len(text.strip())
                    whole.append((" " if gap else "") + text)
                    gap = False
                    chars += size
                    if not slot or joined == slot or joined.startswith(slot + "/"):
                        inner.append(whole[-1])
                        held_chars += size
                text = unescape("".join(inner if held_chars >= min_share * chars else whole))
                texts.append(_SPACE.sub(" ", text).strip())
            yield pa.record_batch({"page_id": batch.column("page_id"), "url": batch.column("url"),
                                   "text": pa.array(texts, pa.string())})
    return extract


def templates(pages: DataFrame, min_share: float = MIN_SHARE, min_pages: int = MIN_PAGES) -> DataFrame:
    """For each host the container of its pages' main text (``slot``, a path) and the text that its template repeats (``common``)."""
    keyed = pages.select(F.xxhash64("page_id", "url").alias("page_key"), "host", "html", F.xxhash64("html").alias("digest"))
    tokens = materialize(keyed.mapInArrow(
        _tokens, "host string, token string, print long, pages long, chars long, least long, most long").groupBy("host", "token").agg(
        F.bit_xor("print").alias("print"), F.sum("pages").alias("pages"), F.sum("chars").alias("chars"),
        F.min("least").alias("least"), F.max("most").alias("most")), "page-tokens")
    root = tokens.where("token = ''").select("host", F.col("print").alias("root_print"), F.col("chars").alias("all_chars"))
    containers = tokens.where(~F.col("token").contains("\n"))
    slots = containers.join(root, "host").where(
        (F.col("print") == F.col("root_print")) & (F.col("chars") >= min_share * F.col("all_chars"))).groupBy("host").agg(
        F.max(F.struct(F.length("token"), "token"))["token"].alias("slot"))
    # Text on few pages, or on copies of one page only, is no template. What is left is about as much as one page holds.
    recurring = tokens.where(F.col("token").contains("\n") & (F.col("pages") >= min_pages) & (F.col("least") < F.col("most")))
    common = recurring.withColumn("container", F.substring_index("token", "\n", 1)).join(containers.select(
        "host", F.col("token").alias("container"), "print", "pages"), ["host", "container", "print", "pages"]).groupBy("host").agg(
        F.collect_set("token").alias("common"))
    return slots.join(common, "host", "full")


def main_text(pages: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """page_id, url and main ``text`` of every row of ``pages`` (page_id, url, html).

    Character references are decoded, white space within a block becomes one space, and blocks
    are joined by one space in page order. A null or empty page, or one without text outside
    menus and the like, gives an empty text. Pages with a null url form one host. Repeated rows
    give repeated rows. Text that every page with its container repeats, on MIN_PAGES pages or more, is left out
    unless it stands in an article. A page whose text stands to less than ``min_share`` in its host's slot
    is taken whole but for its menus, adverts and so on. An empty table gives an empty table.
    """
    hosted = pages.select("page_id", "url", "html", F.coalesce(
        F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1)), F.lit("")).alias("host"))
    # Written first, so that Spark knows its size and broadcasts it only if it is small.
    known = materialize(templates(hosted, min_share), "page-templates")
    return hosted.join(known, "host", "left").select("page_id", "url", "html", "slot", "common").mapInArrow(_extract(min_share), "page_id long, url string, text string")
