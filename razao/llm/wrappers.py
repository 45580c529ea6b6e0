"""Main text of web pages by wrappers inferred for each host.

Pages of one host come from a template.  A wrapper is a regular expression
without alternatives over tags and text slots, learned from a few pages of
the host: repeated runs of a page are folded into repeated groups, then the
next page is aligned with the wrapper so far, and what only one of them has
becomes an optional group.  The wrapper says which places of the template
hold text; those outside menus, adverts, forms and the like are the content
places, and the text of every page of the host is read from them.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator, Set
from dataclasses import dataclass
from difflib import SequenceMatcher

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from razao.session import work_dir

PAGES_PER_HOST = 8
LONGEST_GROUP = 24
ENCLOSED = 0.8   # part of the text that an element around the whole page holds
MOST_BROADCAST = 8 << 20   # bytes; larger tables of wrappers are joined by a shuffle

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|select)\b"
                   r"[^>]*>.*?(?:</\1\s*>|\Z)|<!?/?[a-zA-Z](?:[^>\"']|\"[^\"]*\"|'[^']*')*>|[^<]+|<",
                   re.DOTALL | re.IGNORECASE)
TAG = re.compile(r"<(/?)([a-zA-Z][\w:-]*)(.*)", re.DOTALL)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
SPACE = re.compile(r"\s+")
FRAMED = re.compile(r"(?:^|/)(?:article|main)(?![\w:-])")

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements that stand inside a line of text; all others begin a new block.
INLINE = frozenset("a abbr b bdi bdo br cite code data del dfn em font i img ins kbd label mark q s "
                   "samp small span strong sub sup time tt u var wbr".split())
# Elements and words in class names that mark what surrounds an article.
SIDE_ELEMENTS = frozenset("head nav footer aside form button menu dialog".split())
SIDE_WORDS = frozenset("ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments "
                       "cookie cookies disqus footer menu modal nav navbar navigation newsletter notice "
                       "pagination popup promo promoted related share sharing sidebar social sponsor "
                       "sponsored subscribe toolbar widget".split())
# A start tag on the left ends an open element on the right, as browsers do.
CLOSES = {"li": {"li"}, "p": {"p"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
          "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}}


@dataclass(frozen=True)
class Group:
    """Part of a wrapper that may be missing (``?``) or come again (``+``)."""

    parts: tuple
    mark: str


def _label(name: str, rest: str) -> str:
    """An element's name with its class, id and role words."""
    words = sorted({word for found in NAMED.findall(rest) for word in "".join(found).lower().split()})
    return ".".join([name, *words])


def read_page(page: str) -> Iterator[tuple[str, str, bool]]:
    """Yield (token, text, new block) of a page.

    Tags are tokens of their own; a text's token is its path of open elements.
    """
    path: list[str] = []
    block = True
    for match in TOKEN.finditer(page):
        part = match[0]
        if part[0] != "<" or part == "<":
            yield "/".join(path), part, block
            if part.strip():
                block = False
            continue
        tag = TAG.match(part)
        if match[1] or not tag:
            continue
        closing, name = bool(tag[1]), tag[2].lower()
        if name not in INLINE:
            block = True
        if closing:
            open_names = [label.split(".", 1)[0] for label in path]
            if name in open_names:
                del path[len(path) - 1 - open_names[::-1].index(name):]
        else:
            if name not in INLINE and name not in VOID:
                while path and path[-1].split(".", 1)[0] in INLINE:
                    path.pop()   # an unclosed inline element ends with its block
                if path and path[-1].split(".", 1)[0] in CLOSES.get(name, {"p"}):
                    path.pop()
            if name not in VOID and not part.endswith("/>"):
                path.append(_label(name, tag[3]))
        yield f"<{tag[1]}{name}>", "", block


def fold(tokens: list) -> list:
    """Turn runs that come several times in a row into repeated groups."""
    for width in range(1, LONGEST_GROUP + 1):
        folded, at = [], 0
        while at < len(tokens):
            run, end = tokens[at:at + width], at + width
            while len(run) == width and tokens[end:end + width] == run:
                end += width
            if end > at + width:
                folded.append(run[0] if width == 1 and isinstance(run[0], Group)
                              else Group(tuple(run), "+"))
                at = end
            else:
                folded.append(tokens[at])
                at += 1
        tokens = folded
    return tokens


def align(wrapper: list, page: list) -> list:
    """Generalise a wrapper so that it also describes a folded page."""
    merged: list = []
    for kind, a, b, c, d in SequenceMatcher(None, wrapper, page, autojunk=False).get_opcodes():
        if kind == "equal":
            merged.extend(wrapper[a:b])
            continue
        for part in (wrapper[a:b], page[c:d]):
            if len(part) == 1 and isinstance(part[0], Group) and part[0].mark == "?":
                merged.append(part[0])
            elif part:
                merged.append(Group(tuple(part), "?"))
    return merged


def infer_wrapper(pages: list[str]) -> list:
    """The wrapper of some pages of one host, aligned one after the other."""
    wrapper: list | None = None
    for page in pages:
        folded = fold([token for token, text, _ in read_page(page) if not text or text.strip()])
        wrapper = folded if wrapper is None else align(wrapper, folded)
    return wrapper or []


def text_places(wrapper: list | tuple) -> set[str]:
    """The paths of all text slots of a wrapper."""
    places: set[str] = set()
    for part in wrapper:
        if isinstance(part, Group):
            places |= text_places(part.parts)
        elif not part.startswith("<"):
            places.add(part)
    return places


def _prefixes(path: str) -> list[str]:
    """The paths of the elements around a text, from the outermost to its own."""
    labels = path.split("/")
    return ["/".join(labels[:end]) for end in range(1, len(labels) + 1)]


def enclosing_elements(sizes: dict[str, int]) -> set[str]:
    """Elements around nearly all of an article, or of the text of a page without one.

    ``sizes`` holds the characters of text at each place.  Such an element
    frames the page, so its class says nothing about the text: a body with the
    class has-sidebar is no sidebar.  Menus, footers and the like do not count.
    """
    sizes = {path: size for path, size in sizes.items()
             if not any(label.split(".")[0] in SIDE_ELEMENTS - {"form"} for label in path.split("/"))}
    sizes = {path: size for path, size in sizes.items() if FRAMED.search(path)} or sizes
    around: Counter[str] = Counter()
    for path, size in sizes.items():
        for element in _prefixes(path)[:-1]:
            around[element] += size
    return {element for element, size in around.items() if size >= ENCLOSED * sum(sizes.values())}


def is_content(path: str, enclosing: Set[str] = frozenset()) -> bool:
    """Whether text at a path belongs to the article and not to what surrounds it.

    Elements in ``enclosing`` may be forms and have any class.
    """
    inside = False
    for element in _prefixes(path):
        name, *words = element.rsplit("/", 1)[-1].split(".")
        if name in ("html", "body") or element in enclosing:
            words = []
        if name in SIDE_ELEMENTS and not (name == "form" and element in enclosing):
            return False
        if any(not SIDE_WORDS.isdisjoint(re.split(r"[-_]", word)) for word in words):
            return False
        if name == "header" and not inside:
            return False
        inside |= name in ("article", "main")
    return True


def text_sizes(page: str) -> Counter[str]:
    """The characters of text at each place of a page."""
    sizes: Counter[str] = Counter()
    for path, text, _ in read_page(page):
        if text.strip():
            sizes[path] += len(text.strip())
    return sizes


def main_text(page: str, content: Set[str], outside: Set[str] = frozenset()) -> str:
    """The text at content places: one line for each block, single spaces within.

    The host's wrapper gives its places with ``content`` and those ``outside``
    of it.  If the page itself has text in an article or main element, only
    that counts.
    """
    parts = [(path, text, new) for path, text, new in read_page(page) if text]
    own = text_sizes(page)
    # Places that the wrapper's pages never showed are judged by the page itself.
    unknown = own.keys() - content - outside
    enclosing = enclosing_elements(own) if unknown else set()
    content = (own.keys() & content) | {path for path in unknown if is_content(path, enclosing)}
    content = {path for path in content if FRAMED.search(path)} or content
    blocks: list[list[str]] = [[]]
    for path, text, new in parts:
        if new and blocks[-1]:
            blocks.append([])
        if path in content:
            blocks[-1].append(text)
    lines = (SPACE.sub(" ", html.unescape("".join(block))).strip() for block in blocks)
    return "\n".join(line for line in lines if line)


def host_wrappers(pages: DataFrame, pages_per_host: int = PAGES_PER_HOST) -> DataFrame:
    """(host, places): the text places of each host's wrapper, and whether they hold content.

    The wrapper is learned from up to ``pages_per_host`` pages, those with the
    smallest hashes of their ids.
    """
    # The rank is limited before the shuffle, so few pages travel with their html.
    chosen = Window.partitionBy("host").orderBy(F.xxhash64("page_id"), "page_id", F.xxhash64("html"))
    sample = (pages.select("host", "page_id", "html").withColumn("rank", F.row_number().over(chosen))
              .where(F.col("rank") <= pages_per_host).select("host", "html"))

    def infer(group: pa.Table) -> pa.Table:
        html_pages = sorted(set(group.column("html").to_pylist()))
        enclosing = enclosing_elements(sum(map(text_sizes, html_pages), Counter()))
        places = [(path, is_content(path, enclosing)) for path in sorted(text_places(infer_wrapper(html_pages)))]
        return pa.table({"host": group.column("host").slice(0, 1),
                         "places": pa.array([places], pa.map_(pa.string(), pa.bool_()))})

    return sample.groupBy("host").applyInArrow(infer, "host string, places map<string, boolean>")


def _small(table: DataFrame, most_bytes: int) -> DataFrame:
    """Mark a stored table for broadcast if it was measured to be small enough."""
    size = table.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(table) if size <= most_bytes else table


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return page_id, url, text and n_chars for every page.

    Null and empty pages, and pages without an article, give an empty text.
    Pages without a url share one wrapper; repeated rows give repeated results.
    """
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://([^/?#]*)", 1), F.lit("")))
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), host.alias("host"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for page, places in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                texts.append(main_text(page, {path for path, inside in places or () if inside},
                                       {path for path, inside in places or () if not inside}))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                 pa.array([len(text) for text in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    work_dir(pages.sparkSession)
    known = _small(host_wrappers(pages).checkpoint(), MOST_BROADCAST)
    return (pages.join(known, "host", "left").select("page_id", "url", "html", "places")
            .mapInArrow(extract, "page_id bigint, url string, text string, n_chars bigint"))
