"""Main text of web pages as the maximum-scoring run of words and tags.

A page is read as a sequence of tags, which score negative, and words, which
score positive. Sections that are mostly boilerplate add nothing and are left
out, wherever they stand. One linear scan finds the contiguous region with the
highest sum.

Both scores are learned from labelled pages, those that mark their own content with
``article`` or ``main``: a tag costs the more the oftener it stands outside of the
content, and sections whose words mostly lie outside are boilerplate.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import map_rows

LABELLED = 1000  # pages that weights are learned from, chosen by a hash of their id
TAG_COST = -0.25  # of a tag that no labelled page has
HABIT = 20  # uses of each tag, at that cost, that are added to the counted ones
WORD_SCORE = 1.0
HARDLY = 0.05  # share of an article's words that boilerplate inside it must leave

CONTENT = {"article", "main"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Elements that carry no text of a page.
SILENT = "script|style|noscript|template|title|svg|iframe|select|button|textarea"
# Sections that are boilerplate on most sites; labelled pages can add to this, not remove.
BOILERPLATE = {"nav", "header", "footer", "aside", "form", "menu", "dialog"}
BOILERPLATE_NAME = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|consent|cookies?|"
    r"footer|header|menu|nav|navbar|newsletter|notice|popup|promo|related|share|sidebar|social|"
    r"sponsored|subscribe|widget)(?:$|[\s_-])", re.I)
# Elements inside a line of text; all others start a new block.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label "
             "mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())

TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({SILENT})\b[^>]*+>.*?(?:</\1\s*>|\Z)|<[!?][^>]*+>"
    r"|<(/?)([a-z][^\s/>]*+)((?:\"[^\"]*+\"|'[^']*+'|[^'\">])*+)>", re.I | re.S)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


@dataclass(eq=False)
class Section:
    """An element named like a section, and the words read in it so far."""

    name: str
    in_content: bool  # it stands inside an article or main element
    words: int = 0
    marked: int = 0  # words in article or main elements


@dataclass
class Run:
    """Text between two tags, its block, and the tags before it in the same sections.

    Where a section begins or ends, a run without text holds the tags so far.
    """

    text: str
    words: int
    sections: tuple[Section, ...]
    in_content: bool
    block: int
    tags_before: tuple[str, ...]
    heading: bool = False


def section(tag: str, attributes: str) -> str | None:
    """What names an element as a section: its tag, with its class, id or role if any.

    ``html`` and ``body`` hold the whole page, so they are none.
    """
    if tag in ("html", "body"):
        return None
    names = " ".join(" ".join(filter(None, m)) for m in NAMES.findall(attributes))
    if names:
        return f"{tag} {' '.join(names.lower().split())}"
    return tag if tag in BOILERPLATE else None


def runs(page: str) -> Iterator[Run]:
    """The page's text between tags, in order."""
    stack: list[tuple[str, Section | None]] = []
    at = block = 0
    tags: tuple[str, ...] = ()

    def in_content() -> bool:
        return any(tag in CONTENT for tag, _ in stack)

    def edge() -> Run:
        return Run("", 0, tuple(own for _, own in stack if own), False, block, tags)

    for match in [*TOKEN.finditer(page), None]:
        text = page[at:match.start() if match else len(page)]
        if text and not text.isspace():
            text = html.unescape(text)
            run = Run(text, len(text.split()), tuple(own for _, own in stack if own), in_content(),
                      block, tags, any(tag in HEADINGS for tag, _ in stack))
            for own in run.sections:
                own.words += run.words
                own.marked += run.words * run.in_content
            yield run
            tags = ()
        elif text:
            yield Run(" ", 0, (), False, block, ())
        if match is None:
            return
        at = match.end()
        tag = (match[3] or "").lower()
        if not tag:
            continue
        name = None if match[2] or tag in VOID or match[4].endswith("/") else section(tag, match[4])
        if name and tags:
            yield edge()
            tags = ()
        tags += (tag,)
        if tag == "br":
            yield Run(" ", 0, (), False, block, ())
        block += tag not in INLINE
        if match[2]:
            for n in range(len(stack) - 1, -1, -1):
                if stack[n][0] == tag:
                    if any(own for _, own in stack[n:]):
                        yield edge()
                        tags = ()
                    del stack[n:]
                    break
        elif tag not in VOID and not match[4].endswith("/"):
            stack.append((tag, Section(name, in_content()) if name else None))


def learn(pages: Iterable[str]) -> dict[str, float]:
    """Scores of tags, such as ``<p>``, and of words in sections, from pages that mark their content."""
    inside, outside = Counter(), Counter()
    for page in pages:
        for run in runs(page):
            side = inside if run.in_content else outside
            if run.words:
                side.update(f"<{tag}>" for tag in run.tags_before)
            for name in {own.name for own in run.sections}:
                side[name] += run.words
    weights = {}
    for name in {*inside, *outside}:
        if name.startswith("<"):
            weights[name] = (HABIT * TAG_COST - outside[name]) / (HABIT + inside[name] + outside[name])
        elif outside[name] > 3 * inside[name]:
            weights[name] = -WORD_SCORE
    return weights


def boilerplate(name: str, weights: dict[str, float]) -> bool:
    """Whether a section of this name is boilerplate on most pages."""
    tag, _, names = name.partition(" ")
    return weights.get(name, 0) < 0 or tag in BOILERPLATE or bool(BOILERPLATE_NAME.search(names))


def word_scores(found: list[Run], weights: dict[str, float]) -> list[float]:
    """What one word of each run adds: nothing if any section around it is boilerplate.

    A section around most of the page's article or main element is a wrapper,
    whatever its name; without such an element, one around most of the words. Inside the
    element, a section is one if hardly a word would be left without it. Headings
    in an article's own header stay.
    """
    words = sum(run.words for run in found)
    marked = sum(run.words for run in found if run.in_content)
    left_out: dict[Section, bool] = {}
    for run in found:
        for own in run.sections:
            if own not in left_out:
                most = 2 * own.marked > marked if marked else 2 * own.words > words
                left_out[own] = boilerplate(own.name, weights) and (own.in_content or not most)

    def kept(run: Run) -> bool:
        around = [own for own in run.sections if left_out[own]]
        return not around or run.heading and all(
            own.in_content and own.name.split()[0] == "header" for own in around)

    while sum(run.words for run in found if run.in_content and kept(run)) < marked * HARDLY:
        inner = [own for own, out in left_out.items() if out and own.in_content]
        if not inner:
            break
        left_out[max(inner, key=lambda own: own.words)] = False
    return [WORD_SCORE if kept(run) else 0.0 for run in found]


def main_text(page: str | None, weights: dict[str, float]) -> str:
    """The text of the highest-scoring region: a line for each block, white space made single."""
    found = list(runs(page or ""))
    scores = word_scores(found, weights)
    best = total = 0.0
    start, region = 0, (0, 0)
    for n, (run, score) in enumerate(zip(found, scores)):
        if not score:
            continue
        total += sum(weights.get(f"<{tag}>", TAG_COST) for tag in run.tags_before)
        if total <= 0:
            total, start = 0.0, n
        total += score * run.words
        if total > best:
            best, region = total, (start, n + 1)
    blocks: dict[int, list[str]] = {}
    for run, score in zip(found[slice(*region)], scores[slice(*region)]):
        if score > 0:
            blocks.setdefault(run.block, []).append(run.text)
    lines = [" ".join("".join(texts).split()) for texts in blocks.values()]
    return "\n".join(line for line in lines if line)


def fit(pages: DataFrame, labelled: int = LABELLED) -> dict[str, float]:
    """Learn the scores from at most ``labelled`` pages that mark their content."""
    marked = pages.filter(F.lower("html").rlike("<(article|main)[ >]")).select("page_id", "html")
    chosen = marked.select("page_id").distinct().orderBy(F.xxhash64("page_id"), "page_id").limit(labelled)
    ids = [row[0] for row in chosen.collect() if row[0] is not None]
    rows = marked.filter(F.col("page_id").isin(ids)).collect() if ids else []
    return learn(row["html"] for row in rows)


def extract(pages: DataFrame, weights: dict[str, float]) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages``.

    ``text`` is empty where a page has none or its html is null. Repeated rows
    are answered one by one; an empty table gives an empty result; other
    columns are not read.
    """
    def make():
        def run(batch):
            texts = [main_text(page.as_py(), weights) for page in batch.column(2)]
            return [batch.column(0), batch.column(1), texts, [len(text) for text in texts]]
        return run

    return map_rows(pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), "html"),
                    "page_id long, url string, text string, n_chars long", make)
