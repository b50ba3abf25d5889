"""The main text of web pages, found with the template that a site's pages share.

Every tag of a page, with the tags around it, and every piece of text is a
token. Tokens that each page of a site has equally often, in one order, are the
frame of the site's template. Between them are slots. Classes of a tag and its
texts that repeat together, as often as a page needs, nest in these. What the
template does not fix is the page's own text. Of this, the text extracted is
what stands in the article. On pages that mark no article, it is what stands in
no part known to hold something else.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.sources.tables import read_table

PAGES_TOGETHER = 64
LEAST_PAGES = 6
#: Elements further inside than this count as part of the one around them, as browsers do it.
DEEPEST = 512

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:=\s*+(?:"[^"]*+"|'[^']*+')|[^>])*+)(?:>|\Z)""", re.S)
_NAMED = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no markup.
_RAW = frozenset("script style textarea title noscript iframe template svg math xmp".split())
_INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
                    "strong sub sup time tt u var wbr".split())
#: Start tags that end an open element of the same kind.
_CLOSES = {"p": {"p"}, "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"},
           "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"}}
_ENDS_PARAGRAPH = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol pre "
                            "section table ul figure".split())
_SCOPES = frozenset("ul ol table dl div article section main body html select td th".split())
_ASIDE_TAGS = frozenset("nav header footer aside form button select menu dialog head object audio video canvas".split())
#: Words in class, id or role that name parts other than the article.
_ASIDE_NAMES = frozenset("ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies "
                         "copyright disqus footer gdpr header login masthead menu modal nav navbar navigation newsletter notice notices "
                         "popup promo recommended related replies reply search share sharing sidebar signup skip social sponsor "
                         "sponsored subscribe toolbar widget".split())


#: Elements that hold a text's own words, whatever they are called.
_TEXT_TAGS = _INLINE | frozenset("p h1 h2 h3 h4 h5 h6".split())


_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())


@dataclass
class Piece:
    """Text directly inside one place of a page."""

    path: tuple[str, ...]
    block: int
    text: str
    at: int


#: A page's texts, and the place and path of every start tag, both in page order.
Page = tuple[list[Piece], list[tuple[int, tuple[str, ...]]]]
#: A text with its path, or None with the path of a tag.
Token = tuple[tuple[str, ...], str | None]


def parse(source: str) -> Page:
    """The texts and start tags of a page, with places counted over both."""
    pieces, tags, open_, block, at = [], [], [], 0, 0
    too_deep: Counter[str] = Counter()

    def text(part: str) -> None:
        if part and not part.isspace():
            pieces.append(Piece(tuple(open_), block, html.unescape(part), len(pieces) + len(tags)))
        elif part and pieces and pieces[-1].block == block:
            pieces[-1].text += " "

    while at < len(source):
        m = _TOKEN.search(source, at)
        text(source[at:m.start() if m else len(source)])
        if not m:
            break
        at, name = m.end(), (m[2] or "").lower()
        if not name:
            continue
        if name not in _INLINE:
            block += 1
        if name == "br" and pieces:
            pieces[-1].text += " "
        if m[1]:
            if too_deep[name]:
                too_deep[name] -= 1
                continue
            kinds = [o.split(".")[0] for o in open_]
            if name in kinds:
                del open_[len(kinds) - 1 - kinds[::-1].index(name):]
            continue
        names = re.findall("[a-z]+", " ".join(_NAMED.findall(m[3])).lower())
        kinds = [o.split(".")[0] for o in open_]
        closes = _CLOSES.get(name, {"p"} if name in _ENDS_PARAGRAPH else set())
        for i in range(len(kinds) - 1, -1, -1):
            if kinds[i] in closes:
                del open_[i:]
            elif kinds[i] in _SCOPES:
                break
        tags.append((len(pieces) + len(tags), (*open_, ".".join([name, *names]))))
        if name in _RAW:
            end = re.compile(rf"</{name}\b[^>]*>?", re.I).search(source, at)
            at = end.end() if end else len(source)
        elif name not in _VOID and not m[3].rstrip().endswith("/"):
            if len(open_) < DEEPEST:
                open_.append(tags[-1][1][-1])
            else:
                too_deep[name] += 1
    return pieces, tags


def _is_article(element: str) -> bool:
    tag, *names = element.split(".")
    return tag in ("article", "main") and _ASIDE_NAMES.isdisjoint(names)


@lru_cache(10_000)
def _in_article(path: tuple[str, ...]) -> bool:
    return any(map(_is_article, path))


@lru_cache(10_000)
def _aside(path: tuple[str, ...], marked: bool) -> bool:
    """Whether a path leads through a part that holds something else than the article.

    Inside an article, only tags say so. ``named_parts`` has what names say there.
    """
    inside = False
    for element in path:
        tag, *names = element.split(".")
        inside = inside or _is_article(element)
        if tag in ("body", "html", "article", "main"):
            continue
        if tag in _ASIDE_TAGS and not (marked and tag == "header") or not inside and not _ASIDE_NAMES.isdisjoint(names):
            return True
    return False


@lru_cache(10_000)
def named_parts(path: tuple[str, ...]) -> tuple[tuple[str, ...], ...]:
    """The containers on a path, from the article down, whose names say that they hold something else."""
    start = next((i for i, e in enumerate(path) if _is_article(e)), len(path))
    return tuple(path[:i + 1] for i in range(start + 1, len(path)) if path[i].split(".")[0] not in _TEXT_TAGS
                 and not _ASIDE_NAMES.isdisjoint(set(path[i].split(".")[1:]) - {"header"}))


def other_parts(pieces: Iterable[Piece], fixed: set[Token]) -> set[tuple[str, ...]]:
    """Named containers inside an article that do hold something else.

    A name alone may be chance, as a section on related work shows. Text that the
    site's template puts there confirms it, or that there is nothing but links.
    """
    held: dict[tuple[str, ...], list[Piece]] = defaultdict(list)
    for p in pieces:
        for part in named_parts(p.path):
            held[part].append(p)

    def under(p: Piece, *tags: str) -> bool:
        return any(e.split(".")[0] in tags for e in p.path)

    return {part for part, texts in held.items() if not any(under(p, "h1") for p in texts)
            and (any(_token(p) in fixed for p in texts) or all(under(p, "a") for p in texts))}


def marks_article(page: Page) -> bool:
    """Whether an element of the page says where its article is."""
    return any(_in_article(p.path) and not _aside(p.path, True) for p in page[0])


def _token(piece: Piece) -> Token:
    return piece.path, " ".join(piece.text.split())


def _differing(pages: list[Page], marked: bool) -> list[Page]:
    """Pages that are no copies of one another.

    Articles that share over half of their text are copies with changes: what
    they have in common is the article's, and says nothing about the site.
    """
    chosen: list[tuple[Page, set[str], int]] = []
    for page in pages:
        own = {p.text for p in page[0] if not marked or _in_article(p.path) and not _aside(p.path, True)}
        size = sum(map(len, own))
        if own and not any(2 * sum(map(len, own & other)) > min(size, n) if marked else own == other for _, other, n in chosen):
            chosen.append((page, own, size))
    return [page for page, _, _ in chosen]


def _longest_order(places: np.ndarray) -> np.ndarray:
    """The most columns that grow from one to the next in every row."""
    by_first = np.argsort(places[0], kind="stable")
    places = places[:, by_first]
    if (np.diff(places) > 0).all():
        return by_first
    length, before = np.ones(places.shape[1], int), np.full(places.shape[1], -1)
    for k in range(1, len(length)):
        fits = np.flatnonzero((places[:, :k] < places[:, k:k + 1]).all(0))
        if len(fits):
            before[k] = fits[np.argmax(length[fits])]
            length[k] = length[before[k]] + 1
    chain = [int(np.argmax(length))]
    while before[chain[-1]] >= 0:
        chain.append(int(before[chain[-1]]))
    return by_first[chain[::-1]]


def template_texts(pages: list[Page], marked: bool) -> set[Token]:
    """Texts that belong to the template of these pages of one site, with their paths.

    ``marked`` says whether the pages mark their articles.
    """
    pages = _differing(pages, marked)
    if len(pages) < LEAST_PAGES:
        return set()
    common: dict[Token, list[list[int]]] = {}
    for i, (pieces, tags) in enumerate(pages):
        here: dict[Token, list[int]] = defaultdict(list)
        for at, path in tags:
            here[path, None].append(at)
        for p in pieces:
            here[_token(p)].append(p.at)
        common = {t: [*common[t], here[t]] for t in common if t in here} if i else {t: [at] for t, at in here.items()}

    steady = [t for t, places in common.items() if len(set(map(len, places))) == 1]
    frame = [(t, [at[n] for at in common[t]]) for t in steady for n in range(len(common[t][0]))]
    if not frame:
        return set()
    places = np.array([at for _, at in frame]).T
    order = _longest_order(places)
    moved = {frame[k][0] for k in set(range(len(frame))).difference(order.tolist())}
    fixed = {t for t in steady if t[1] is not None and t not in moved}
    # A repeated text belongs to the template if a tag always comes with it, each time in one slot of the frame.
    for (path, text), at in common.items():
        tag = common.get((path, None))
        if text is None or tag is None or (path, text) in steady or list(map(len, at)) != list(map(len, tag)):
            continue
        if all(_nests(np.array(a), np.array(b), row) for a, b, row in zip(tag, at, places[:, order])):
            fixed.add((path, text))
    return fixed


def _nests(starts: np.ndarray, ends: np.ndarray, frame: np.ndarray) -> bool:
    """Whether starts and ends take turns, with nothing of the frame between a start and its end."""
    return bool((starts < ends).all() and (ends[:-1] < starts[1:]).all()
                and (np.searchsorted(frame, starts) == np.searchsorted(frame, ends)).all())


def main_text(page: Page, fixed: set[Token], marked: bool) -> str:
    """The article's blocks, one a line, without those that the template fixes.

    A fixed heading stays if the page's own text follows it, as under "Introduction".
    """
    blocks: dict[int, list[Piece]] = defaultdict(list)
    others = other_parts(page[0], fixed)
    for p in page[0]:
        if (_in_article(p.path) or not marked) and not _aside(p.path, marked) and others.isdisjoint(named_parts(p.path)):
            blocks[p.block].append(p)
    # Fixed words beside a page's own are part of its sentences.
    own, headings = [], []
    for b in blocks.values():
        level = next((i for i, e in enumerate(b[0].path) if e.split(".")[0] in _HEADINGS), None)
        if not all(_token(p) in fixed for p in b):
            own += [h for h, around in headings if b[0].path[:len(around)] == around] + [b]
            headings = []
        elif level is None:
            headings = []
        else:
            headings.append((b, b[0].path[:level]))
    return "\n".join(filter(None, (" ".join("".join(p.text for p in b).split()) for b in own)))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of each page: page_id, url and text.

    Pages of one host are read together, at most about ``PAGES_TOGETHER`` at a
    time. Only page_id, url and html are read, and each row gives one row. A
    null or empty page has an empty text; pages without url count as one host.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    own = pages.select("page_id", "url", "html", host.alias("host"))
    # Only hosts with more pages than that are sent to all tasks, so that no host's pages meet in one.
    large = own.groupBy("host").agg(F.ceil(F.count("*") / PAGES_TOGETHER).alias("parts")).where("parts > 1")
    dealt = own.join(F.broadcast(large), "host", "left").withColumn(
        "part", F.pmod(F.xxhash64("page_id", "url"), F.coalesce("parts", F.lit(1))))

    def extract(group: pa.Table) -> pa.Table:
        parsed = [parse(h or "") for h in group.column("html").to_pylist()]
        marked = [marks_article(p) for p in parsed]
        fixed = {kind: template_texts([p for p, m in zip(parsed, marked) if m == kind], kind) for kind in set(marked)}
        texts = pa.array([main_text(p, fixed[m], m) for p, m in zip(parsed, marked)], pa.string())
        return pa.table([group.column("page_id"), group.column("url"), texts], ["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return dealt.groupBy("host", "part").applyInArrow(extract, f"page_id {kind}, url string, text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page, and its length in characters."""
    return extract_main_text(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))
