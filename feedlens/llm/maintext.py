"""Main text of web pages, by container paths whose text differs from page to page of a host."""

from __future__ import annotations

import hashlib
import html
import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.store import stored
from feedlens.operators.relational import broadcast_if_small

#: A comment, an element without page text, or a tag.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|textarea|title|iframe|select|button)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+|[^>]*)>"
    r"|<[!?][^>]*>", re.IGNORECASE | re.DOTALL)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
#: Elements that hold no article text.
ASIDE_TAGS = frozenset("nav header footer aside form head menu dialog".split())
#: Words in class names, ids and roles of menus, notices, adverts and reader comments.
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo banner nav navbar navigation menu "
    "breadcrumb breadcrumbs header masthead footer sidebar aside related recommended share sharing "
    "social cookie cookies consent notice popup modal newsletter subscribe signup login search comment "
    "comments disqus replies responses complementary contentinfo".split())
#: Words that may stand beside those in a compound such as site-nav or ad-slot-3. Other compounds,
#: such as has-sidebar or comments-open, tell of the page and not of the element.
BESIDE_WORDS = frozenset(
    "site page main top bottom global primary secondary bar box list links link items item posts articles stories "
    "wrapper wrap container area section block widget widgets unit slot buttons button form left right".split())
#: These also tell of the article, so they stand beside all words but those for its own head.
ARTICLE_WORDS = frozenset("post entry article user reader".split())
HEAD_WORDS = frozenset("header masthead banner".split())
#: What a form holds only if it is wrapped around a whole page.
PAGE_PARTS = re.compile(r"<(?:article|main|section|nav|header|footer|h1)\b", re.IGNORECASE)
FORM_END = re.compile("</form", re.IGNORECASE)
#: Elements that hold the page or its article, whatever their class names say.
PAGE_TAGS = frozenset("html body main article".split())
CONTAINERS = frozenset("html body main article section div td center".split())
#: Tags inside a line of text; all others end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby "
    "s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: A block of a page: its container path, its text, and whether it says anything besides links.
Block = tuple[tuple[str, ...], str, bool]


def _aside(tag: str, names: str) -> bool:
    if tag in ASIDE_TAGS or not names or tag in PAGE_TAGS:
        return tag in ASIDE_TAGS
    for name in names.split():
        own = set(re.findall("[a-z]+", name))
        if HEAD_WORDS.isdisjoint(own):
            own -= ARTICLE_WORDS
        if not ASIDE_WORDS.isdisjoint(own) and own <= ASIDE_WORDS | BESIDE_WORDS:
            return True
    return False


def _holds_article(tag: str, page: str, at: int, inside: list[tuple[str, str]]) -> bool:
    """Whether a form or header that starts at ``at`` is a part of the article or has it inside."""
    if tag == "header":
        return any(outer == "article" for outer, _ in inside)
    if tag != "form":
        return False
    found = FORM_END.search(page, at)
    end = found.start() if found else len(page)
    return 2 * (end - at) > len(page) or bool(PAGE_PARTS.search(page, at, end))


def page_blocks(page: str) -> list[Block]:
    """The text blocks of a page outside menus and the like, each with its container path.

    A path lists the containers around a block, outermost first, as tag and class with
    digits made equal, and a number that tells apart containers of one name. A title
    says something even if it is a link.
    """
    blocks: list[Block] = []
    path: list[tuple[str, str]] = []
    held: list[str] = []
    made = 0
    skipped: dict[str, int] | None = None
    linked = said = False

    def hold(text: str) -> None:
        nonlocal said
        held.append(text)
        said = said or not linked and bool(re.search(r"\w", html.unescape(text)))

    def flush() -> None:
        nonlocal said
        text = " ".join(html.unescape("".join(held)).split())
        held.clear()
        if text:
            blocks.append((tuple(name for _, name in path), text, said))
        said = False

    at = 0
    for m in MARKUP.finditer(page):
        if skipped is None and m.start() > at:
            hold(page[at:m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        closing = bool(m[2])
        if skipped is not None:
            if tag in VOID:
                continue
            if not closing:
                skipped[tag] += 1
                continue
            skipped[tag] -= 1
            if not (skipped[tag] == 0 and tag == skipped_tag):
                if skipped[tag] >= 0 or all(t != tag for t, _ in path):
                    continue
            else:
                skipped = None
                continue
            skipped = None  # an outer element ends, and the skipped one with it
        names = " ".join(a or b or c for a, b, c in NAMES.findall(m[4])).lower() if m[4] and not closing else ""
        if not closing and tag not in VOID and _aside(tag, names) and not _holds_article(tag, page, at, path):
            if tag not in INLINE:
                flush()
            skipped, skipped_tag = defaultdict(int, {tag: 1}), tag
            continue
        if tag in INLINE:
            if tag == "br":
                held.append(" ")
            elif tag == "a":
                linked = not closing and "href" in m[4].lower()
            continue
        flush()
        linked = linked and not closing  # a link left open ends with its block
        said = tag in ("h1", "h2") and not closing
        if tag not in CONTAINERS:
            continue
        if not closing:
            made += 1
            path.append((tag, f"{tag}.{re.sub(r'[0-9]+', '#', names)}|{made}"))
        else:
            for i in range(len(path) - 1, -1, -1):
                if path[i][0] == tag:
                    del path[i:]
                    break
    if skipped is None:
        hold(page[at:])
    flush()
    return blocks


def _general(path: tuple[str, ...]) -> str:
    return ">".join(name.rpartition("|")[0] for name in path)


def _article(blocks: list[Block]) -> list[Block]:
    return [block for block in blocks if block[2]] or blocks


def _section(path: tuple[str, ...]) -> tuple[str, ...]:
    """The path down to the first container below the page's own."""
    return path[:next((i + 1 for i, name in enumerate(path) if not name.startswith(("html.", "body."))), len(path))]


def text_by_path(blocks: list[Block]) -> dict[str, str]:
    """The text that stands under each generalised path of a page."""
    texts: dict[str, list[str]] = defaultdict(list)
    for path, text, _ in _article(blocks):
        texts[_general(path)].append(text)
    return {path: "\n".join(found) for path, found in texts.items()}


def text_at(blocks: list[Block], repeated: list[str] | None) -> str:
    """The article of a page: its blocks without those under paths that repeat all over the host.

    The path with most of the page's text stays if little would be left without it. Of the rest,
    the smallest container with all that says something besides links is read, links included.
    """
    if repeated:
        sizes = {path: len(text) for path, text in text_by_path(blocks).items()}
        lost = set(repeated)
        top = max(sizes, key=sizes.__getitem__, default=None)
        if 4 * sum(n for path, n in sizes.items() if path not in lost) < sizes.get(top, 0):
            lost.discard(top)
        blocks = [block for block in blocks if _general(block[0]) not in lost]
    own = _article(blocks)
    if not own:
        return ""
    first, last = min(path for path, _, _ in own), max(path for path, _, _ in own)
    same = next((i for i, (a, b) in enumerate(zip(first, last)) if a != b), min(len(first), len(last)))
    # where only the page itself holds the whole article, sections of mere links are menus
    sections = {_section(path) for path, _, _ in own}
    return "\n".join(text for path, text, _ in blocks if path[:same] == first[:same] and _section(path) in sections)


def _votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        votes = [(host, path, int.from_bytes(hashlib.blake2b(text.encode(), digest_size=8).digest(), signed=True), len(text))
                 for host, page in zip(batch.column("host").to_pylist(), batch.column("html"))
                 for path, text in text_by_path(page_blocks(page.as_py() or "")).items()]
        columns = zip(*votes) if votes else [[]] * 4
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(x), t) for x, t in zip(columns, (pa.string(), pa.string(), pa.int64(), pa.int64()))],
            ["host", "path", "said", "size"])


def repeated_paths(pages: DataFrame) -> DataFrame:
    """Per ``host``, the ``paths`` that say the same on most pages, unlike the host's articles.

    Every page votes with the text it has under each path. The articles' path is the one with
    most different text. A path on three pages or more repeats when its text varies less than
    half as much as theirs, so a host full of copies keeps its articles.
    """
    # stored, because the votes are read twice and cost a reading of all pages
    votes = stored(pages.select("host", "html").mapInArrow(_votes, "host string, path string, said long, size long")
                   .groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("size").alias("size"),
                                                F.approx_count_distinct("said").alias("texts")), "path-votes") \
        .withColumn("varies", F.least(F.col("texts") / F.col("n"), F.lit(1.0)))
    ranked = votes.groupBy("host").agg(F.max(F.struct(F.col("size") * F.col("varies"), "varies"))["varies"].alias("usual"))
    return (votes.join(ranked, "host").where("n >= 3 AND 2 * varies < usual")
            .groupBy("host").agg(F.collect_list("path").alias("paths")))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 512):
            part = batch.slice(at, 512)
            texts = [text_at(page_blocks(page.as_py() or ""), paths.as_py())
                     for page, paths in zip(part.column("html"), part.column("paths"))]
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), part.column("url"), pa.array(texts, pa.string()),
                 pa.array(list(map(len, texts)), pa.int64())], ["id", "url", "text", "n_chars"])


def extract_main_text(pages: DataFrame, id_col: str, url_col: str, html_col: str) -> DataFrame:
    """The article text of every page: its blocks in order, one per line.

    Returns one row per input row: ``id``, ``url``, ``text`` (empty if there is none) and
    ``n_chars``. Boxes that say the same on most pages of a host are left out (see
    ``repeated_paths``), as are menus, forms, comments and the like by their tags and class
    names. Repeated rows give equal texts, though copies of a page count as pages of its host.
    Pages without a host (null or odd URLs) vote together. A null page is empty; very long ones
    are read whole. Other columns are ignored.
    """
    pages = pages.select(
        F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"),
        F.coalesce(F.lower(F.regexp_extract(F.col(url_col), r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]+)", 1)),
                   F.lit("")).alias("host"))
    # small as a rule, so that whole pages need not be dealt by host
    repeated = broadcast_if_small(repeated_paths(pages))
    return (pages.join(repeated, "host", "left").select("id", "url", "html", "paths")
            .mapInArrow(_extract, "id long, url string, text string, n_chars long"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of all ``pages``."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return extract_main_text(pages, "page_id", "url", "html").withColumnRenamed("id", "page_id")
