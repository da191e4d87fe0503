"""The main text of web pages by the distribution of text over their lines.

Markup is stripped into blocks, one line each, and every line weighs what it
holds of running text: little where it is mostly links, nothing where it
belongs to a menu, an advert or other page furniture.  The weights are summed
over windows of neighbouring lines.  Text begins where the sum surges and ends
where it dives to nothing; all lines between are kept, save page furniture.
Short lines at the ends that are no paragraphs, such as stray menu entries, go.

An ``article`` element is read by itself and kept, however short, unless its
heading is a link: then it only announces another page.  Text outside has to
stand comparison with it.  Adverts and the like within a text do not end it.

White space within a block becomes one space, blocks are joined by line ends,
character references are decoded.  Null and empty pages give an empty text.
Pages that end in the middle of their markup are read as far as they go, and
page furniture that is never closed hides nothing.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.llm.tokens import slices
from tripscope.sources.tables import read_table

# Elements that begin and end a block.
BLOCKS = frozenset(
    "address article aside blockquote body dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html legend li main menu nav ol optgroup option p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements that never hold main text, and those whose content is no text at all.
FURNITURE = frozenset("aside button dialog fieldset footer form header menu nav select".split())
NO_TEXT = "script|style|noscript|template|svg|math|head|iframe|object|textarea|canvas|audio|video|title"
HEADINGS, HEADING = frozenset(("h1", "h2", "h3")), 25  # a heading weighs as much as a sentence at least
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Words that name page furniture in classes, ids and roles.
FURNITURE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent cookie cookies "
    "disqus footer gdpr header masthead menu nav navbar navigation newsletter notice notices pager pagination popup promo promoted "
    "related replies respond search share sharing sidebar signup skyscraper social sponsor sponsored subscribe toolbar widget".split()
)
# Beside one of these, other words in a name mean the same; with any others it names a subject, as "share-price" does.
PLAIN_WORDS = frozenset(
    "area articles bar block box button buttons container content form global icons inner item items label links list main page panel "
    "posts primary secondary section site slot stories top bottom left right text title wrap wrapper".split()
)
COMMENT_WORDS = frozenset("comment comments disqus replies respond".split())
# Furniture that stands in the middle of a text.
BETWEEN = frozenset(
    "ad ads advert adverts advertisement advertising banner newsletter promo promoted related share sharing signup social sponsor "
    "sponsored subscribe widget".split()
)
LEGAL = re.compile(r"(?:©|\(c\)\s|copyright\b).{0,200}\Z", re.IGNORECASE | re.DOTALL)
CONTENT_WORDS = frozenset("article content entry has main no post story text with".split())
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<skip>{NO_TEXT})\b[^>]*(?<!/)>.*?(?:</(?P=skip)\s*>|\Z)|<[!?][^>]*>"
    r"""|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<more>(?:[^>"']|"[^"]*"|'[^']*')*+|[^>]*)>|<[/a-z][^<>]*\Z""",
    re.IGNORECASE | re.DOTALL,
)
NAMED = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)


def _names_furniture(words: list[str], element: str, attribute: str, in_article: bool) -> bool:
    if not in_article:
        return words[0] not in CONTENT_WORDS and not FURNITURE_WORDS.isdisjoint((words[0], words[-1]))
    if attribute == "id" and element == "section":  # what the section is about, as a link target
        return not COMMENT_WORDS.isdisjoint(words)
    return not FURNITURE_WORDS.isdisjoint(words) and all(w in FURNITURE_WORDS or w in PLAIN_WORDS or w.isdigit() for w in words)


def _furniture(name: str, attributes: str, in_article: bool) -> str:
    """``around`` or ``between`` for page furniture around a text or in its midst, else nothing."""
    if name in FURNITURE and not (name == "header" and in_article):
        return "between" if name == "aside" else "around"
    if not attributes or name in ("html", "body", "main") or in_article and name in ("h1", "h2", "h3", "h4", "h5", "h6"):
        return ""
    for attribute, *values in NAMED.findall(attributes):
        for value in "".join(values).lower().split():
            words = re.split(r"[-_]+", value)
            if _names_furniture(words, name, attribute.lower(), in_article):
                return "around" if BETWEEN.isdisjoint(words) else "between"
    return ""


@dataclass
class Section:
    """Lines of an outermost ``article`` element, or between two of them.

    A line is ``(text, weight, firm)``; firm lines are never taken for stray
    menu entries.  Page furniture outside articles is a line without text.
    """

    article: bool
    announces: bool = False
    lines: list[tuple[str, int, bool]] = field(default_factory=list)


def page_sections(page: str) -> list[Section]:
    """All blocks of a page in their order."""
    sections = [Section(False)]
    text: list[str] = []
    links: list[str] = []  # what of the text is within links
    in_link, heading, paragraph = False, False, False
    skipped: list[str] = []  # open elements of page furniture, outermost first
    kind = ""
    last_end: dict[str, int] = {}  # by element, where its last end tag is
    article = 0

    def close_block() -> None:
        block, linked = (" ".join(html.unescape("".join(x)).split()) for x in (text, links))
        text.clear()
        links.clear()
        section = sections[-1]
        legal = bool(block) and not section.article and LEGAL.match(block)
        if block and not skipped and not legal:
            mostly_links = 2 * len(linked) > len(block)
            section.announces |= heading and mostly_links
            weight = 0 if mostly_links else max(len(block), HEADING if heading else 0)
            firm = section.article or paragraph
            section.lines.append((block, max(weight, int(firm)), firm))
        elif block and not section.article and (legal or kind == "around"):
            section.lines.append(("", 0, False))

    at = 0
    for token in TOKEN.finditer(page):
        piece = page[at : token.start()]
        at = token.end()
        if piece:
            text.append(piece)
            if in_link:
                links.append(piece)
        name = (token["name"] or "").lower()
        if not name:
            continue
        if name in BLOCKS:
            close_block()
            heading = name in HEADINGS and not token["end"]
            paragraph = name == "p" and not token["end"]
        elif name == "br":
            text.append(" ")
            if in_link:
                links.append(" ")
        if name == "a":
            in_link = not token["end"]
        if name in ("article", "main") and skipped and skipped[0] in ("nav", "header", "menu") and not token["end"]:
            skipped.clear()  # it was never closed
        if skipped:
            if name == skipped[-1] and token["end"]:
                skipped.pop()
            elif not token["end"] and (name == skipped[0] and name not in VOID and name not in ("p", "li")):
                skipped.append(name)
            elif skipped[-1] == "p" and name in BLOCKS:
                skipped.pop()
            if skipped or token["end"]:
                continue
        if token["end"]:
            if name == "article" and article:
                article -= 1
                if not article:
                    sections.append(Section(False))
        elif name not in VOID and not token["more"].endswith("/") and (found := _furniture(name, token["more"], article > 0)):
            if name not in last_end:
                last_end[name] = max((m.start() for m in re.finditer(f"</{re.escape(name)}", page, re.IGNORECASE)), default=-1)
            if last_end[name] > at or name in ("p", "li"):
                skipped.append(name)
                kind = found
        elif name == "article":
            if not article:
                sections.append(Section(True))
            article += 1
    text.append(page[at:])
    if in_link:
        links.append(page[at:])
    close_block()
    return sections


def main_text(page: str | None, window: int = 3, surge: int = 80, short: int = 25, bonus: int = 3, rival: float = 0.25) -> str:
    """Main text of one page: the lines between the surges and dives of windowed text length.

    Lines of an article weigh ``bonus`` times as much.  Text outside has to
    reach the share ``rival`` of the greatest sum in such an article.
    """
    stretches: list[tuple[int, bool, list[tuple[str, int, bool]]]] = []  # greatest sum, with bonus or not, lines
    for section in page_sections(page or ""):
        favoured = section.article and not section.announces
        weights = [w * (bonus if favoured else 1) for _, w, _ in section.lines]
        before = 0
        for i, line in enumerate(section.lines):
            total = sum(weights[max(0, i - window // 2) : i + window // 2 + 1])
            if total:
                most, _, held = stretches.pop() if before else (0, favoured, [])
                held.append(line)
                stretches.append((max(most, total), favoured, held))
            before = total
    least = min(surge, max((most for most, _, _ in stretches), default=0))
    outside = max(least, rival * max((most for most, favoured, _ in stretches if favoured), default=0))
    kept: list[str] = []
    for most, favoured, held in stretches:
        if not favoured and most < outside:
            continue
        for end in (0, -1):
            while len(held) > 1 and not held[end][2] and (
                not held[end][1] or held[end][1] < short and held[end][0][-1] not in ".!?:;\"'”»…"
            ):
                held.pop(end)
        kept += [text for text, _, _ in held if text]
    return "\n".join(kept)


def with_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` for every row of ``pages``, which has ``html`` besides."""

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1000):
            texts = [main_text(p) for p in batch["html"].to_pylist()]
            yield pa.record_batch([batch["page_id"], batch["url"], pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(extracted, "page_id bigint, url string, text string")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    return with_main_text(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
