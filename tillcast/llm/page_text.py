"""Main text of web pages: the marked article, or what is left without menus, adverts and the texts that a host's pages share."""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import defaultdict
from itertools import accumulate

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.session import cut_lineage

#: Comments, elements whose content is no markup, tags, and text.
TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|textarea|select|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
                   r"|<[/!?]?[a-zA-Z](?:[^>\"']|\"[^\"]*\"|'[^']*')*>|<[/!?]?[a-zA-Z][^>]*>|[^<]+|<", re.DOTALL | re.IGNORECASE)
TAG_START = re.compile(r"<[/!?]?[a-zA-Z]|<!")
NAME = re.compile(r"</?([a-zA-Z][\w:-]*)")
LABEL = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
#: Elements that run on with the text around them; all others end a block.
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strong sub sup time tt u var wbr".split())
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that frame an article, and the class names, ids and roles that do.  A name counts as a whole: "site-footer", but not "has-sidebar".
FRAME = frozenset("nav header footer aside form button dialog menu iframe".split())
FRAME_WORD = (r"(?:ads?|advert[^\W_]*|banner|sponsor[^\W_]*|promo[^\W_]*|nav[^\W_]*|menu[^\W_]*|breadcrumbs?|header|masthead|footer|sidebar|side"
              r"|comments?|replies|disqus|cookies?|consent|notice|alert|popup|modal|newsletter|subscribe|signup|login|share|social"
              r"|related|recommended|widget|search|pagination|contentinfo|complementary)")
FRAME_LABEL = re.compile(rf"(?:(?:site|page|top|bottom|left|right|main|reader|user|google|dfp|gpt)[_-]+)*{FRAME_WORD}"
                         rf"(?:[_-]+(?:{FRAME_WORD}|area|bar|bottom|box|buttons?|form|icons|left|links|list|posts|right|section|slot|thread|top|unit|\d+))*", re.IGNORECASE)
COMMENT_LABEL = re.compile(r"(?:[a-z]+[_-]+)?(?:comments?|replies|disqus)(?:[_-]+(?:area|body|box|item|list|section|text|thread|\d+))*", re.IGNORECASE)
CONTENT = frozenset(("article", "main"))
LEAST_PAGES = 3


def _name(tag: str) -> str:
    match = NAME.match(tag)
    return match[1].lower() if match else ""


def _labels(tag: str) -> str:
    return " ".join(a or b or c for a, b, c in LABEL.findall(tag))


def _pieces(page: str | None) -> list[str]:
    """Tags and texts of the page, in time proportional to its length.

    An unfinished tag at the end is left out: without that, every ``<`` of a
    broken page would be followed to its end.
    """
    page = page or ""
    last = page.rfind(">") + 1
    unfinished = TAG_START.search(page, last)
    whole = page[:unfinished.start()] if unfinished else page
    return [match[0] for match in TOKEN.finditer(whole) if not match[1] and not match[0].startswith(("<!", "<?"))]


def host(url: Column | str) -> Column:
    """Host of a page's address; pages without one share the host ''."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^(?:[a-zA-Z][\w+.-]*:)?//([^/?#]*)", 1)), F.lit(""))


def _ends(pieces: list[str], names: list[str]) -> dict[int, int]:
    """Where each element ends, by where it starts.

    A closing tag also ends what was left open inside its element.  If that
    is an article with a closing tag of its own, the outer tag is a stray one
    and ends nothing.  Inline tags end only themselves, and a new block ends
    an open paragraph.
    """
    closed, waiting = set(), {name: [] for name in CONTENT}
    for at, name in enumerate(names):
        if name in CONTENT:
            if pieces[at][1] != "/":
                waiting[name].append(at)
            elif waiting[name]:
                closed.add(waiting[name].pop())
    ends: dict[int, int] = {}
    #: Open elements, innermost last: all, by name, those that aren't inline, and the articles that an outer tag can't end.
    opened: list[int] = []
    named: defaultdict[str, list[int]] = defaultdict(list)
    blocks: list[int] = []
    walls: list[int] = []

    def innermost(stack: list[int]) -> int:
        while stack and stack[-1] in ends:
            stack.pop()
        return stack[-1] if stack else -1

    def end_from(start: int, at: int) -> None:
        while opened and opened[-1] >= start:
            ends.setdefault(opened.pop(), at)

    for at, name in enumerate(names):
        if not name or name in VOID or pieces[at].endswith("/>"):
            continue
        if pieces[at][1] != "/":
            if name not in INLINE:
                if (block := innermost(blocks)) >= 0 and names[block] == "p":
                    end_from(block, at)
                blocks.append(at)
            if at in closed:
                walls.append(at)
            opened.append(at)
            named[name].append(at)
        elif (start := innermost(named[name])) >= 0:
            if name in INLINE:
                ends[start] = at
            elif name in CONTENT or innermost(walls) < start:
                end_from(start, at)
    end_from(0, len(pieces))
    return ends


def _frames(pieces: list[str], names: list[str], ends: dict[int, int]) -> set[int]:
    """Starts of the elements that hold no article: menus, headers, footers, sidebars, notices, adverts, forms and comments.

    The page's article is its longest article element outside comments, if
    that has most of the text that the page shows.  Other articles, which may
    be teasers or comments, are left out.  An element around the article or
    the main element is no frame, whatever its name.
    """
    lengths = list(accumulate((0 if name else len(piece.strip()) for piece, name in zip(pieces, names, strict=True)), initial=0))
    length = lambda start: lengths[ends[start]] - lengths[start]
    labels = {start: _labels(pieces[start]).split() for start in ends}
    frames = {start for start in ends if names[start] not in CONTENT and names[start] not in ("html", "body")
              and (names[start] in FRAME or any(map(FRAME_LABEL.fullmatch, labels[start])))}
    comments = {start for start in ends if any(map(COMMENT_LABEL.fullmatch, labels[start]))}
    mains = [start for start in ends if names[start] == "main"]
    articles = [start for start in ends if names[start] == "article"]
    commented = _inside(comments, ends)
    own = sorted((start for start in articles if start not in commented), key=lambda start: (-length(start), start))[:1]
    around = lambda start, kept: bisect_left(kept, start) != bisect_left(kept, ends[start])
    if own and not mains:
        shown = lengths[-1] - sum(length(start) for start in _outermost({f for f in frames if not around(f, own)} | comments, ends))
        if 5 * length(own[0]) < shown:
            own = []
    kept = sorted(mains + own)
    others = {start for start in articles if own and not around(start, own) and not own[0] < start < ends[own[0]]
              or not own and not around(start, mains)}
    return {start for start in frames | comments if not around(start, kept)} | others


def _outermost(starts: set[int], ends: dict[int, int]) -> list[int]:
    """Those of the elements that are in no other of them."""
    found, reached = [], -1
    for start in sorted(starts):
        if start >= reached:
            found.append(start)
            reached = ends[start]
    return found


def _inside(outer: set[int], ends: dict[int, int]) -> set[int]:
    """Elements that are among ``outer`` or in one of them."""
    found, reached = set(), -1
    for start in sorted(ends):
        if start in outer:
            reached = max(reached, ends[start])
        if start < reached:
            found.add(start)
    return found


def _blocks(page: str | None) -> tuple[list[tuple[str, bool]], bool]:
    """Texts outside frames, each with whether it is in an article or main element, and whether the page has one."""
    pieces = _pieces(page)
    names = [_name(piece) if piece[0] == "<" else "" for piece in pieces]
    ends = _ends(pieces, names)
    frames = _frames(pieces, names, ends)
    content = {start for start in ends if names[start] in CONTENT and start not in frames}
    blocks, current = [], []
    inside = framed = 0
    for at, (piece, name) in enumerate(zip([*pieces, ""], [*names, "html"], strict=True)):
        if not name:
            if at >= framed:
                current.append(piece)
            continue
        if name not in INLINE:
            if text := " ".join(html.unescape("".join(current)).split()):
                blocks.append((text, at <= inside))
            current = []
        if at in content:
            inside = max(inside, ends[at])
        if at in frames:
            framed = max(framed, ends[at])
    return blocks, bool(content)


def _text_key(text: str) -> str:
    return xxhash.xxh3_128_hexdigest(text.encode("utf-8", "replace"))


def main_text(page: str | None, template: frozenset[str] = frozenset()) -> str:
    """Text of the page's article; '' if there is none.

    Menus, headers, footers, sidebars, notices, adverts, forms and comments
    are dropped.  If the page has an article or main element, the rest of it
    is the text; otherwise it is the rest of the page without the texts whose
    keys the template holds.
    """
    blocks, marked = _blocks(page)
    return " ".join(text for text, inside in blocks if (inside if marked else not template or _text_key(text) not in template))


def page_texts(page: Column | str) -> Column:
    """Keys of the distinct texts that a page has outside frames, with their lengths."""
    @F.pandas_udf("map<string,int>")
    def texts(pages: pd.Series) -> pd.Series:
        return pd.Series([{_text_key(text): len(text) for text, _ in _blocks(page)[0]} for page in pages], dtype="object")

    return texts(page)


def templates(pages: DataFrame, least_share: float = 0.5, own_share: float = 0.25) -> DataFrame:
    """``host, template``: keys of the texts that each host repeats around its articles.

    These are texts found with at least three different contents and with
    ``least_share`` of the host's contents.  The content that a page shows
    around a text is its longest text among those on fewer pages of the host,
    if these make up ``own_share`` of the page; otherwise the text itself is
    the content.  So near copies of a story, which differ in an advert or a
    comment, count once and cannot make the story a template.
    """
    distinct = pages.select(host("url").alias("host"), F.xxhash64("html").alias("page"), "html").where("html is not null")
    texts = cut_lineage(distinct.select("host", "page", F.explode(page_texts("html")).alias("text", "chars")))
    texts = texts.groupBy("host", "text", "page").agg(F.max("chars").alias("chars"))
    shared = texts.groupBy("host", "text").agg(F.count("*").alias("pages")).where(F.col("pages") >= 2)
    spread = texts.join(shared, ["host", "text"], "left").select("host", "page", "text", "chars", F.coalesce("pages", F.lit(1)).alias("pages"))
    whole = Window.partitionBy("host", "page")
    rarer = whole.orderBy("pages").rangeBetween(Window.unboundedPreceding, -1)
    shown = spread.select(
        "host", "text", "pages",
        F.when(F.sum("chars").over(rarer) >= F.sum("chars").over(whole) * own_share,
               F.max(F.struct("chars", "text")).over(rarer)["text"]).otherwise(F.col("text")).alias("content"),
        (F.struct("pages", "chars", "text") == F.max(F.struct("pages", "chars", "text")).over(whole)).alias("widest"))
    # The content around a page's most shared text stands for the page; it is counted under the text ''.
    counts = cut_lineage(shown.where(F.col("widest") | (F.col("pages") >= LEAST_PAGES))
                         .select("host", "content", F.explode(F.when(F.col("widest"), F.array("text", F.lit(""))).otherwise(F.array("text"))).alias("text"))
                         .groupBy("host", "text").agg(F.count_distinct("content").alias("contents"))
                         .where((F.col("text") == "") | (F.col("contents") >= LEAST_PAGES)))
    sizes = counts.where("text = ''").select("host", F.col("contents").alias("all_contents"))
    return (counts.where("text <> ''").join(sizes, "host").where(F.col("contents") >= F.col("all_contents") * least_share)
            .groupBy("host").agg(F.collect_list("text").alias("template")))


def extract(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for every page, with ``text`` '' where a page has no article.

    Null pages and addresses are allowed, repeated rows stay repeated, and
    other columns are ignored.  A page whose host has fewer than three
    different contents is read without a template.
    """
    @F.pandas_udf("string")
    def text(html_pages: pd.Series, found: pd.Series) -> pd.Series:
        return pd.Series([main_text(page, frozenset(() if template is None else template))
                          for page, template in zip(html_pages, found, strict=True)], dtype="object")

    deduced = cut_lineage(templates(pages))
    rows = pages.select("page_id", "url", "html", host("url").alias("host"))
    return rows.join(deduced, "host", "left").select("page_id", "url", text("html", "template").alias("text"))
