"""Main text of web pages by the best contiguous region.

A page is a row of words and tags.  Words speak for content and tags against
it, with weights learned from pages that mark their article; the contiguous
stretch with the highest sum is the content region, found in one linear scan.
Elements that are never part of an article (menus, adverts, forms, comments ...)
are left out of it wherever they stand, unless they frame the article itself.
"""

from __future__ import annotations

import html
import re
from bisect import bisect
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from crible.llm.batches import bounded_sample, map_batches, texts_of

#: Elements whose content is no text, elements that frame an article, and words that name such frames.
HIDDEN = "script|style|noscript|template|svg|math|iframe|object|textarea|select|title|canvas|audio|video"
FURNITURE = frozenset("nav footer aside form button dialog menu".split())
FURNITURE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner banners breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer menu modal nav navbar navigation newsletter notice notices popup promo promotion related share "
    "sharing sidebar social sponsor sponsored subscribe subscription toolbar widget".split())
FURNITURE_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu".split())
#: First words of names that tell what stands beside an element's content, as in has-sidebar.
BESIDE = frozenset("has with no without".split())
MARKED = frozenset(("article", "main"))
#: Largest weight of a word or tag, so that a few odd ones cannot outvote a paragraph.
STRONGEST = 3.0
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
TABLE_PARTS = frozenset("caption thead tbody tfoot tr td th".split())
#: Elements that an end tag inside them does not reach beyond.
SCOPES = frozenset("table caption td th".split())
#: By start tag: the open elements that it ends, and those that shield them.
IMPLIED_ENDS = {
    **{tag: (("p",), ("button", "table", "caption", "td", "th"))
       for tag in (BLOCKS | {"dialog"}) - TABLE_PARTS - set("html head body legend".split())},
    "li": (("li", "p"), ("ul", "ol", "menu", "table")),
    **dict.fromkeys(("dd", "dt"), (("dd", "dt", "p"), ("dl", "table"))),
    **dict.fromkeys(("td", "th"), (("td", "th", "caption"), ("table",))),
    "tr": (("tr", "td", "th", "caption"), ("table",)),
    **dict.fromkeys(("thead", "tbody", "tfoot"), (("thead", "tbody", "tfoot", "tr", "td", "th", "caption"), ("table",))),
}

_TOKEN = re.compile(
    rf"""<!--.*?(?:-->|\Z)
       | <(?P<hidden>{HIDDEN})\b(?:[^>=/]++|/(?!>)|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))*+
         (?:/>|[^>]*+>.*?(?:</(?P=hidden)\s*>|\Z))
       | <(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*+)(?P<rest>(?:"[^"]*+"|'[^']*+'|[^>"']++)*+)>
       | </?[a-z!?/][^>]*+>?
       | (?P<text>[^<]++|<)""", re.VERBOSE | re.DOTALL | re.IGNORECASE)
_ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_PART = re.compile(r"[a-z]+")


def _element_ends(matches: list[re.Match], tags: list[str]) -> dict[int, int]:
    """By start tag, the first token after its element; elements that reach the page's end are left out.

    End tags that HTML lets authors omit are put where a browser sees them.
    """
    ends: dict[int, int] = {}
    stack: list[int] = []
    depths: defaultdict[str, list[int]] = defaultdict(list)
    blocks, scopes = [-1], [-1]

    def close(depth: int, at: int) -> None:
        while len(stack) > depth:
            start = stack.pop()
            depths[tags[start]].pop()
            for kept in (blocks, scopes):
                if kept[-1] == len(stack):
                    kept.pop()
            ends.setdefault(start, at)

    for i, (m, tag) in enumerate(zip(matches, tags)):
        if not tag or tag in VOID and tag != "hr":
            continue
        if m["end"]:
            own = depths[tag][-1] if depths[tag] else -1
            shield = -1 if tag == "table" else (depths["table"] or [-1])[-1] if tag in TABLE_PARTS else scopes[-1]
            if own < 0 or own < shield or tag in ("html", "body"):
                continue
            ends.setdefault(stack[own], i + 1)
            if own >= blocks[-1] or tag in BLOCKS:
                close(own, i)
            continue
        if tag in IMPLIED_ENDS:
            ended, shields = IMPLIED_ENDS[tag]
            inner = [depths[t][-1] for t in ended if depths[t]]
            if inner:
                shield = max((depths[t][-1] for t in shields if depths[t]), default=-1)
                close(min((d for d in inner if d > shield), default=len(stack)), i)
        if tag not in VOID and not m["rest"].endswith("/"):
            for kept, kinds in ((blocks, BLOCKS), (scopes, SCOPES)):
                if tag in kinds:
                    kept.append(len(stack))
            depths[tag].append(len(stack))
            stack.append(i)
    return ends


def _articles(matches: list[re.Match], tags: list[str], ends: dict[int, int]) -> list[int]:
    """Start tags of the page's main elements and of its longest article."""
    starts = [i for i, tag in enumerate(tags) if tag in MARKED and not matches[i]["end"]]
    longest = max((i for i in starts if tags[i] == "article"), default=None,
                  key=lambda i: matches[ends.get(i, len(tags)) - 1].end() - matches[i].end())
    return [i for i in starts if tags[i] == "main" or i == longest]


def _is_furniture(tag: str, rest: str, marked: bool) -> bool:
    if tag in FURNITURE or tag == "header" and not marked:
        return True
    if tag in MARKED or tag in ("html", "body") or "=" not in rest:
        return False
    for name, *values in _ATTRIBUTE.findall(rest):
        known = FURNITURE_ROLES if name.lower() == "role" else FURNITURE_NAMES
        for value in "".join(values).lower().split():
            parts = _PART.findall(value)
            if not known.isdisjoint(parts) and parts[0] not in BESIDE:
                return True
    return False


def tokens_of(page: str) -> list[tuple[str, str, int, bool]]:
    """``(kind, text, block, marked)`` in page order.

    ``kind`` is a tag's name, ``word`` for text, or ``link`` for text inside a
    link; ``block`` numbers the stretches between block elements, and
    ``marked`` tells whether the page's own markup calls the place an article.
    Text inside furniture does not appear, only its tags do.  What holds the
    page's main element or its longest article is no furniture.
    """
    matches = list(_TOKEN.finditer(page))
    tags = [(m["tag"] or "").lower() for m in matches]
    ends = _element_ends(matches, tags)
    articles = _articles(matches, tags, ends)
    # Tokens before ``resume`` lie inside furniture.
    found, block, resume, marked, links = [], 0, 0, 0, 0
    for i, (m, tag) in enumerate(zip(matches, tags)):
        text, outside = m["text"], i < resume
        if text is not None:
            if not outside:
                found.append(("link" if links else "word", text, block, marked > 0))
            continue
        if not tag:
            continue
        if tag in BLOCKS:
            block += 1
        if m["end"]:
            if not outside:
                marked -= marked > 0 and tag in MARKED
                links -= links > 0 and tag == "a"
            continue
        if tag == "br" and not outside:
            found.append(("word", " ", block, marked > 0))
        elif (not outside and tag not in VOID and not m["rest"].endswith("/") and _is_furniture(tag, m["rest"], marked > 0)
              and bisect(articles, i) == bisect(articles, ends.get(i, len(tags)) - 1)):
            resume = ends.get(i, len(tags))
        elif not outside:
            marked += tag in MARKED
            links += tag == "a"
        found.append((tag, "", block, marked > 0))
    return found


def fit(pages: list[str]) -> dict[str, float]:
    """Weights per token kind from pages that mark their article.

    The weight is the logarithm of how much more often a kind stands inside
    than outside; words stay above zero and tags below.
    """
    inside, outside = Counter(), Counter()
    for page in pages:
        found = tokens_of(page)
        if any(marked for *_, marked in found):
            for kind, text, _, marked in found:
                (inside if marked else outside)[kind] += len(text.split()) if text else 1
    weights = {"word": 1.0}
    total_in, total_out = sum(inside.values()) + 1, sum(outside.values()) + 1
    for kind in inside.keys() | outside.keys():
        ratio = np.log((inside[kind] + 0.5) / total_in) - np.log((outside[kind] + 0.5) / total_out)
        ratio = float(np.clip(ratio, -STRONGEST, STRONGEST))
        weights[kind] = max(0.1, ratio) if kind == "word" else min(-0.05, ratio) if kind != "link" else ratio
    return weights


def main_text(page: str, weights: dict[str, float], other_tag: float = -0.5) -> str:
    """Blocks of the best region, one per line."""
    found = tokens_of(page)
    best, begin, end, total, start = 0.0, 0, 0, 0.0, 0
    for i, (kind, text, _, _) in enumerate(found):
        total += weights.get(kind, other_tag) * (len(text.split()) if text else 1)
        if total <= 0:
            total, start = 0.0, i + 1
        elif total >= best:
            best, begin, end = total, start, i + 1
    blocks: dict[int, list[str]] = {}
    for _, text, block, _ in found[begin:end]:
        if text:
            blocks.setdefault(block, []).append(text)
    lines = (" ".join(html.unescape("".join(parts)).split()) for parts in blocks.values())
    return "\n".join(line for line in lines if line)


def train(pages: DataFrame, rows: int = 1000) -> dict[str, float]:
    """Learn the weights from at most ``rows`` pages; without a marked article only words count."""
    sample = bounded_sample(pages.select("page_id", "html"), "page_id", rows)
    return fit(sorted(r["html"] for r in sample.where("html is not null").select("html").collect()))


def extract_main_text(pages: DataFrame, weights: dict[str, float]) -> DataFrame:
    """``page_id, url, text``: the article of every page, from its whole source.

    Character references are decoded, white space inside a block becomes one
    blank and blocks are joined by line breaks.  A NULL or empty page, or one
    without words, has an empty text; repeated rows and NULL ids get a row
    each; an empty table gives no rows.
    """
    def start():
        return lambda batch: [batch.column("page_id"), batch.column("url"),
                              pa.array([main_text(p, weights) for p in texts_of(batch, "html")], pa.string())]

    return map_batches(pages.select(pages["page_id"].cast("long").alias("page_id"), "url", "html"),
                       "page_id long, url string, text string", start)
