"""Main text of web pages, from the template that the pages of a host share.

Pages of a host are filled from a template. Its tags occur equally often on
each page, so they share an occurrence vector; tags that came with a page's
content do not. Tags with one vector form an equivalence class:

1. A page is read as a sequence of elements and text blocks. An element's place
   is the path of open elements down to it, with their class, id and role.
2. For each host, every place is counted page by page. A hash of page and
   count, summed over pages, stands for the place's occurrence vector, so no
   vector or page list is ever gathered. Places with equal sums form a class.
   A class with enough pages and tokens, each of them once a page, is valid.
3. The valid classes are nested by their paths into the host's template. The
   text under an element of it, down to the next such element, fills a slot.
4. A slot holds the article if most of its text, over all pages of the host,
   lies in elements named so, and boilerplate if it lies in navigation, adverts,
   comments and the like, or in lists of links. An unnamed slot holds
   boilerplate if most pages have the same text there.
5. Each page's article slots are extracted, and all that the page itself names
   as its article, however rare on the host. Within them, only what the page
   names as boilerplate is left out. A host with too few pages for a template
   goes by names alone.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonewatch.llm.storage import stored

# Names of HTML elements, by what they do to text.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("script style noscript template head title svg math object iframe canvas audio video select option textarea".split())
BOILERPLATE = frozenset("nav footer aside form button menu dialog header".split())
MAIN = frozenset(["article", "main"])
# Words in class, id or role that name an element as boilerplate or as the article.
BOILERPLATE_NAMES = re.compile(
    r"(?:^|[^a-z])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|masthead|menu|modal|nav|navbar|"
    r"navigation|newsletter|notice|notification|pagination|popup|promo|promotion|recommended|related|replies|share|sharing|sidebar|signup|skip|"
    r"social|sponsored|sponsor|subscribe|subscription|toolbar|widget|alert|login|search|copyright|contentinfo|complementary)(?:$|[^a-z])"
)
MAIN_NAMES = re.compile(r"(?:^|[^a-z])(?:article|main|articlebody|post-?(?:body|content|text)|entry-?(?:content|text)|article-?(?:body|content|text)|story-?(?:body|text)|main-?(?:content|text)|content|post|entry|story)(?:$|[^a-z])")
# Words that may follow those of boilerplate without changing what they mean.
PARTS = frozenset("area bar block body bottom box button buttons container content group icon icons inner item items left link links list main outer panel right row section text top wrap wrapper".split())
#: A template token must be on so many pages of its host, and a text that repeats on so many of them is boilerplate.
LEAST_PAGES, REPEATED = 4, 0.5
#: Tokens of a valid class, at least.
LEAST_TOKENS = 2
#: Places on a smaller part of a host's pages don't count for its template, which bounds the template's size.
LEAST_SHARE = 0.01
#: Elements nested deeper share the place of the one above them.
DEEPEST = 100

_TAG = re.compile(r"<!--.*?(?:-->|$)|<!\[CDATA\[.*?\]\]>|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*|[^>]*)>", re.S)
_NAMES = re.compile(r"""\b(class|id|role|hidden|aria-hidden|itemprop)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""", re.I)
_RAW_TEXT = {n: re.compile(rf"</{n}\b[^>]*>?", re.I) for n in ("script", "style", "textarea", "title", "noscript", "iframe")}
_CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


def blocks(page: str, elements: Counter[str] | None = None) -> list[tuple[str, str, int]]:
    """The text blocks of a page in order: place, text, and role (1 in a marked article, -1 in boilerplate, else 0).

    The places of all elements are counted in ``elements``. An element that is
    named as boilerplate, or is a form, and yet holds most of the page's text
    and a heading or article is a frame around the page. It is read as if it
    had no name.
    """
    frames: set[str] = set()
    while True:
        own: Counter[str] = Counter()
        found, dropped, holds = _read(page, own, frames)
        total = sum(len(text) for _, text, _ in found)
        more = {place for place, size in dropped.items() if 2 * size > total and place in holds} - frames
        if not more:
            if elements is not None:
                elements.update(own)
            return found
        frames |= more


def _read(page: str, elements: Counter[str], frames: set[str]) -> tuple[list[tuple[str, str, int]], Counter[str], set[str]]:
    """The blocks; how much text the outermost elements named as boilerplate hold; and which of these hold a heading or article."""
    found: list[tuple[str, str, int]] = []
    dropped: Counter[str] = Counter()
    holds: set[str] = set()
    open_: list[tuple[str, str, int, str]] = [("", "", 0, "")]  # name, path, role and the element above that is named as boilerplate
    last = page.rfind(">")
    text: list[str] = []
    at, links, plain = 0, 0, False  # open links, and whether the block has text outside of them

    def add(piece: str) -> None:
        nonlocal plain
        text.append(piece)
        plain = plain or not links and not piece.isspace()

    def end_block() -> None:
        nonlocal plain
        joined = " ".join(html.unescape("".join(text)).split())
        if joined:
            role = open_[-1][2]
            found.append((open_[-1][1], joined, role if plain or role else -1))
            if open_[-1][3]:
                dropped[open_[-1][3]] += len(joined)
        text.clear()
        plain = False

    while at < len(page):
        tag = _TAG.search(page, at) if at <= last else None
        if tag is None:
            cut = re.compile(r"<(?:[/!?a-zA-Z]|$)").search(page, at)  # a tag that never ends takes the rest of the page
            add(page[at : cut.start() if cut else None])
            break
        if tag.start() > at:
            add(page[at : tag.start()])
        at = tag.end()
        closes, name = tag[1], (tag[2] or "").lower()
        if name == "a":
            links = 0 if closes else 1
        if not name or name in INLINE:
            continue
        end_block()
        if closes:
            depth = next((i for i in range(len(open_) - 1, 0, -1) if open_[i][0] == name), 0)
            if depth:
                del open_[depth:]
        elif name in _RAW_TEXT:
            end = _RAW_TEXT[name].search(page, at)
            at = end.end() if end else len(page)
        elif name not in VOID:
            if name in _CLOSED_BY and open_[-1][0] in _CLOSED_BY[name]:
                open_.pop()
            if open_[-1][0] == "p":  # a block element ends an open paragraph
                open_.pop()
            names = " ".join(a or b or c for k, a, b, c in _NAMES.findall(tag[3]) if "hidden" not in k.lower()).lower()
            own = name + ("." + re.sub(r"[\d/]+", "0", names) if names else "")
            place = f"{open_[-1][1]}/{own}" if len(open_) <= DEEPEST else open_[-1][1]
            above, cause = open_[-1][2:]
            role = above if place in frames else _role(name, names, tag[3], above)
            if above != -1 and role == -1 and name not in HIDDEN and (name == "form" or name not in BOILERPLATE) and not _hidden(tag[3]):
                cause = place
            if cause and (name in MAIN or name == "h1"):
                holds.add(cause)
            open_.append((name, place, role, cause))
            elements[place] += 1
    end_block()
    return found, dropped, holds


def _role(name: str, names: str, attributes: str, above: int) -> int:
    if above == -1 or name in HIDDEN or _hidden(attributes):
        return -1
    if name in ("html", "body"):
        return above
    if name in BOILERPLATE and not (name == "header" and above == 1):
        return -1
    # A page laid out with a sidebar isn't one.
    own = [n for n in names.split() if not n.startswith(("has-", "with-", "no-", "without-"))]
    if name not in MAIN and any(map(BOILERPLATE_NAMES.search, own)):
        # In an article a name must end as boilerplate does, for "share-prices" may be what it is about; and it has a header.
        if above != 1 or any(_ends_as_boilerplate(n) for n in own):
            return -1
    return 1 if name in MAIN or any(map(MAIN_NAMES.search, own)) else above


def _ends_as_boilerplate(name: str) -> bool:
    if not BOILERPLATE_NAMES.search(name):
        return False
    words = [w for w in re.split("[^a-z]+", name) if w and w not in PARTS]
    return bool(words) and words[-1] != "header" and bool(BOILERPLATE_NAMES.search(words[-1]))


def _hidden(attributes: str) -> bool:
    return "hidden" in attributes.lower() and bool(re.search(r"(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*[\"']?true|display:\s*none", attributes, re.I))


def _filling(place: str, text: str) -> int:
    """Stands for a text in a place."""
    return int.from_bytes(hashlib.blake2b(f"{place}\n{text}".encode(), digest_size=8).digest(), "little", signed=True)


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each page its places, with their number, length of text, how much more of it is article than boilerplate, and filling."""
    for batch in batches:
        rows = []
        for i, page in enumerate(batch.column("html").to_pylist()):
            elements: Counter[str] = Counter({"": 1})
            size: Counter[str] = Counter()
            named: Counter[str] = Counter()
            fillings: dict[str, int] = {}
            for place, text, role in blocks(page or "", elements):
                size[place] += len(text)
                named[place] += role * len(text)
                if not role and place not in fillings:
                    fillings[place] = _filling(place, text)
            rows += [(i, place, n, size[place], named[place], fillings.get(place)) for place, n in elements.items()]
        i, place, *numbers = zip(*rows) if rows else [()] * 6
        yield pa.RecordBatch.from_arrays(
            [
                *(batch.column(c).take(pa.array(i, pa.int64())) for c in ("host", "page_id")), pa.array(place, pa.string()),
                *(pa.array(x, pa.int64()) for x in numbers),
            ],
            ["host", "page_id", "place", "n", "size", "named", "filling"],
        )


def find_templates(pages: DataFrame) -> DataFrame:
    """The template of each host with enough pages, as its slots.

    ``pages`` has host, page_id and html. Returns host, article and other (the
    places of template elements whose slots hold the article, or do not) and
    repeated (hashes of place and text that most pages share).
    """
    kind = pages.schema["page_id"].dataType.simpleString()
    found = pages.mapInArrow(_tokens, f"host string, page_id {kind}, place string, n long, size long, named long, filling long")
    # The count of a text in a place is small next to the pages, and is summed before the shuffle.
    fillings = found.groupBy("host", "place", "filling").agg(
        F.count("*").alias("n"), F.sum(F.shiftright(F.xxhash64("page_id", "n"), 34)).alias("vector"),
        F.min(F.col("n") == 1).alias("once"), F.sum("size").alias("size"), F.sum("named").alias("named"),
    )
    known = F.when(F.col("filling").isNotNull(), F.struct("n", "filling"))
    places = fillings.groupBy("host", "place").agg(
        F.sum("n").alias("pages"), F.sum("vector").alias("vector"), F.min("once").alias("once"),
        F.sum("size").alias("size"), F.sum("named").alias("named"), F.max(known).alias("most"),
    ).where(F.col("pages") >= LEAST_PAGES)
    constant = F.when(F.col("once") & (F.col("most.n") > REPEATED * F.col("pages")), F.col("most.filling")).alias("repeated")
    # An equivalence class: the places of a host with one occurrence vector.
    tokens = F.collect_list(F.struct("place", "size", "named", constant)).alias("tokens")
    classes = stored(places.groupBy("host", "vector", "pages", "once").agg(tokens), "classes")
    valid = (F.col("once") & (F.size("tokens") >= LEAST_TOKENS)).alias("valid")
    # Every page has its root, so that class has the host's number of pages.
    hosts = classes.groupBy("host").agg(F.max("pages").alias("all_pages"))
    frequent = classes.join(hosts, "host").where(F.col("pages") >= LEAST_SHARE * F.col("all_pages"))
    return frequent.groupBy("host").agg(F.collect_list(F.struct(valid, "tokens")).alias("classes")).mapInArrow(
        _nest, "host string, article array<string>, other array<string>, repeated array<long>"
    )


def _nest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nest the valid classes of each host into its template and tell what the slots hold."""
    for batch in batches:
        found = [slots(classes) for classes in batch.column("classes").to_pylist()]
        article, other, repeated = zip(*found) if found else ((), (), ())
        names = pa.list_(pa.string())
        yield pa.RecordBatch.from_arrays(
            [batch.column("host"), pa.array(article, names), pa.array(other, names), pa.array(repeated, pa.list_(pa.int64()))],
            ["host", "article", "other", "repeated"],
        )


def slots(classes: list[dict]) -> tuple[list[str], list[str], list[int]]:
    """The template elements whose slots hold the article, those of all other slots, and the texts that repeat."""
    template = {t["place"] for c in classes if c["valid"] for t in c["tokens"]}
    size: Counter[str] = Counter()
    named: Counter[str] = Counter()
    repeated = []
    for token in (t for c in classes for t in c["tokens"]):
        slot = innermost(token["place"], template)
        size[slot] += token["size"]
        named[slot] += token["named"]
        if token["repeated"] is not None:
            repeated.append(token["repeated"])
    filled = {place for place in template if size[place]}
    article = {place for place in filled if 2 * named[place] > size[place]}
    other = filled - article
    # An element without text of its own is no slot. What a rare page has there is part of the article
    # if all slots in the element are, and else belongs to the slot around it.
    article |= (around(article) - around(other)) & template - filled
    return sorted(article), sorted(other), repeated


def around(places: set[str]) -> set[str]:
    """All elements that some of the places lie in."""
    found: set[str] = set()
    for place in places:
        while place and (place := place.rpartition("/")[0]) not in found:
            found.add(place)
    return found


def innermost(place: str, template: set[str]) -> str:
    """The template element that a place lies in; the page itself if there is none."""
    while place and place not in template:
        place = place.rpartition("/")[0]
    return place


def extract_text(pages: DataFrame) -> DataFrame:
    """The main text of every page: page_id, url, text and n_chars (its code points).

    Character references are decoded, white space in a block becomes one
    space, and blocks are joined by one space in page order. NULL and empty
    pages have an empty text. Pages without a host share one template.
    Repeated rows each get a row.
    """
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//([^/?#]*)", 1), F.lit("")))
    rows = pages.select("page_id", "url", "html", host.alias("host"))
    templates = stored(find_templates(rows), "templates")
    kind = pages.schema["page_id"].dataType.simpleString()
    return rows.join(templates, "host", "left").select("page_id", "url", "html", "article", "other", "repeated").mapInArrow(
        _main_text, f"page_id {kind}, url string, text string, n_chars long"
    )


def _main_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [
            fill(page or "", set(article or ()), set(other or ()), set(repeated or ()))
            for page, article, other, repeated in zip(*(batch.column(c).to_pylist() for c in ("html", "article", "other", "repeated")))
        ]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(list(map(len, texts)), pa.int64())],
            ["page_id", "url", "text", "n_chars"],
        )


def fill(page: str, article: set[str], other: set[str], repeated: set[int]) -> str:
    """What a page has in the article slots of its template and in what it names its article, or, if that is nothing, all that doesn't repeat."""
    own = [block for block in blocks(page) if block[2] >= 0]
    template = article | other
    found = [text for place, text, role in own if role or innermost(place, template) in article]
    if not found:
        found = [text for place, text, _ in own if not repeated or _filling(place, text) not in repeated]
    return " ".join(found)
