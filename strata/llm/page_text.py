"""Main text of web pages, by comparing each page with one near it by URL.

Pages are sorted by host and path, so pages made from one template stand next
to each other. A page is paired with the nearest one before or after it that is
neither a copy nor nearly one, as those say nothing about the template; of the
two, the one whose path is more alike. Both pages' lines are aligned by their
longest common subsequence, and lines that both have are the template's and go.

Markup that names its purpose comes first: lines in menus, footers, adverts,
forms, comments and the like never count, and where a page marks its article,
its text is that article, also in an element whose name says otherwise if no
longer text is left without it. Articles that quote or copy each other stay whole.
A form counts as text where it wraps the page rather than asks for input.
"""

from __future__ import annotations

import pickle
import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import chain, islice
from os.path import commonprefix
from tempfile import SpooledTemporaryFile

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BLOCKS = set("address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main nav ol option p pre section summary table tbody td tfoot th thead title tr ul".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
NOT_TEXT = set("aside button dialog footer head iframe menu nav noscript object script select style svg template textarea title".split())
ARTICLE = {"article", "main"}
#: Elements that a form holds only if it wraps a page.
PAGE_PARTS = ARTICLE | set("aside footer h1 header nav section".split())
#: Start tags that end an open paragraph, and those that end an open element of their kind, unless one of the second set was opened since.
ENDS_PARAGRAPH = set("address article aside blockquote center details dialog dir div dl dd dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section summary table ul".split())
_CELLS, _TERMS, _GROUPS = {"td", "th"}, {"dt", "dd"}, {"tbody", "tfoot", "thead"}
ENDS_ITEM = {"li": ({"li"}, BLOCKS - {"address", "div", "li", "p"})} | dict.fromkeys(_TERMS, (_TERMS, BLOCKS - _TERMS - {"address", "div", "p"})) | dict.fromkeys(_CELLS, (_CELLS, {"table"})) | {"tr": ({"tr"}, {"table"})} | dict.fromkeys(_GROUPS, (_GROUPS, {"table"}))
_HOLDS_PARAGRAPHS = {"button", "caption", "object", "table", "td", "template", "th"}
#: Names in class, id or role of elements beside the text.
BESIDE_TEXT = re.compile(
    r"(?:^|\s)(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|disqus|footer|gdpr|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|popup|promo|related|replies|respond|search|share|sharing|sidebar|site-header|social|sponsor\w*|subscribe|toolbar|widget)(?:[-_]\w+)*(?:\s|$)", re.I)
#: Those among them that hold articles of others, such as comments and teasers.
OTHERS_TEXT = re.compile(r"(?:^|\s)(?:ads?|advert\w*|comments?|disqus|newsletter|popup|promo|related|replies|respond|sponsor\w*|widget)(?:[-_]\w+)*(?:\s|$)", re.I)

#: Pages that share this part of their characters, in common lines, are copies or nearly so.
NEAR_COPY = 0.8
_RUN_BYTES = 1 << 24


class _Lines(HTMLParser):
    """Collects a page's lines, each with how it stands in a marked article: 2 inside, 1 inside but in an element named like one beside the text, 0 outside."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, int, int, bool]] = []  # name; what held before it: text, in the article, number of the form, an article would be text
        self.lines: list[tuple[str, int, int]] = []
        self.parts: list[str] = []
        self.text, self.article, self.form, self.may_be_text = True, 0, 0, True
        self.forms, self.wrappers = 0, {0}

    def end_line(self) -> None:
        if line := " ".join("".join(self.parts).split()):
            self.lines.append((line, self.article, self.form))
        self.parts = []

    def end_element(self, names: set[str], within: set[str] = frozenset()) -> None:
        """Ends the innermost open element of these names and all in it, unless one of ``within`` was opened since."""
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] in names:
                _, self.text, self.article, self.form, self.may_be_text = self.open[k]
                del self.open[k:]
                return
            if self.open[k][0] in within:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_line()
        elif tag == "br":
            self.parts.append(" ")
        if tag in ENDS_ITEM:
            self.end_element(*ENDS_ITEM[tag])
        if tag in ENDS_PARAGRAPH:
            self.end_element({"p"}, _HOLDS_PARAGRAPHS)
        if tag in VOID:
            return
        self.open.append((tag, self.text, self.article, self.form, self.may_be_text))
        if tag in PAGE_PARTS:
            self.wrappers.add(self.form)
        if tag == "form":
            self.forms += 1
            self.form = self.forms
        names = [value for name, value in attrs if value and name in ("class", "id", "role")]
        if tag in ARTICLE:
            if not self.article:
                self.article = 2 if self.text else 1
                self.text = self.may_be_text
        elif tag in NOT_TEXT or (tag == "header" and not self.article):
            self.text = self.may_be_text = False
        elif tag not in ("html", "body") and any(map(BESIDE_TEXT.search, names)):
            self.text = False
            self.may_be_text &= not self.article and not any(map(OTHERS_TEXT.search, names))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_line()
        self.end_element({tag})

    def handle_data(self, data: str) -> None:
        if self.text:
            self.parts.append(data)


def page_lines(html: str) -> tuple[list[str], bool]:
    """Lines of a page that its markup doesn't rule out, and whether it marks an article, whose lines these then are."""
    parser = _Lines()
    parser.feed(html)
    parser.close()
    parser.end_line()
    lines = [line for line in parser.lines if line[2] in parser.wrappers] or parser.lines
    rest, wrapped, article = ([line for line, inside, _ in lines if inside == k] for k in range(3))
    if not article and sum(map(len, wrapped)) > sum(map(len, rest)):
        article = wrapped
    return (article, True) if article else (rest, False)


def shared_lines(lines: list[str], other: list[str]) -> set[int]:
    """Places in ``lines`` of a longest common subsequence with ``other``."""
    places = defaultdict(list)
    for k in range(len(other) - 1, -1, -1):
        places[other[k]].append(k)
    ends: list[int] = []  # the smallest last place in other of a common subsequence, by length
    found: list[tuple[int, tuple | None]] = []  # where it ends in lines, and what comes before
    for i, line in enumerate(lines):
        for k in places.get(line, ()):
            length = bisect_left(ends, k)
            entry = (i, found[length - 1] if length else None)
            ends[length : length + 1], found[length : length + 1] = [k], [entry]
    shared, entry = set(), found[-1] if found else None
    while entry:
        shared.add(entry[0])
        entry = entry[1]
    return shared


def near_copies(lines: list[str], other: list[str], shared: set[int]) -> bool:
    """Whether the ``shared`` places of ``lines`` hold nearly all text of both pages."""
    return sum(len(lines[i]) for i in shared) >= NEAR_COPY * max(sum(map(len, lines)), sum(map(len, other)))


def without_template(lines: list[str], others: list[list[str]]) -> list[str]:
    """``lines`` without those that the first of ``others`` which is no copy or near copy has too; all if there is none."""
    for other in others:
        shared = shared_lines(lines, other)
        if not near_copies(lines, other, shared):
            return [line for i, line in enumerate(lines) if i not in shared]
    return lines


def without_templates(pages: Iterator[tuple[dict, list[str], bool]]) -> Iterator[tuple[dict, list[str]]]:
    """Each page's row and lines without its template's; ``pages`` (row, lines, marks an article) are sorted by host and path.

    Pages that mark their article stay as they are and tell nothing about others' templates.
    Copies and near copies in a row wait for the page that follows them, in a
    temporary file if they are many, so memory doesn't grow with their number.
    """
    before, first, last, run = None, None, None, SpooledTemporaryFile(_RUN_BYTES)
    for page in chain(pages, [None]):
        if page and (page[2] or not page[1]):
            yield page[:2]
            continue
        beside = page and first and page[0]["host"] == first[0]["host"]
        if first and not (beside and near_copies(page[1], first[1], shared_lines(page[1], first[1]))):
            others = [other for other in (before, page if beside else None) if other]
            end = run.tell()
            run.seek(0)
            while run.tell() < end:
                row, lines, _ = pickle.load(run)
                others.sort(key=lambda other: -len(commonprefix([row["path"], other[0]["path"]])))
                yield row, without_template(lines, [other[1] for other in others])
            run.close()
            before, first, run = last if beside else None, None, SpooledTemporaryFile(_RUN_BYTES)
        if page:
            first, last = first or page, page
            pickle.dump(page, run)
    run.close()


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) for every row of ``pages``: its main text, one block a line, empty if it has none.

    Null html is empty; pages with a null url share one host without a name.
    Pages are compared within their partition. One without any other page of
    its host there, copies and near copies aside, keeps all its lines.
    """
    url = F.coalesce("url", F.lit(""))
    keyed = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), F.lower(F.regexp_extract(url, r"^\w+://([^/?#]*)", 1)).alias("host"), F.regexp_extract(url, r"^\w+://[^/?#]*([^?#]*)", 1).alias("path"))
    order = ["host", "path", "page_id"]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parsed() -> Iterator[tuple[dict, list[str], bool]]:
            for batch in batches:
                for at in range(0, batch.num_rows, 256):
                    for row in batch.slice(at, 256).to_pylist():
                        yield row, *page_lines(row.pop("html"))

        texts = ({"page_id": row["page_id"], "url": row["url"], "text": "\n".join(lines)} for row, lines in without_templates(parsed()))
        while out := list(islice(texts, 256)):
            yield pa.RecordBatch.from_pylist(out, schema)

    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string())])
    rows = keyed.withColumn("page_id", F.col("page_id").cast("bigint")).repartitionByRange(*order).sortWithinPartitions(*order)
    return rows.mapInArrow(extract, "page_id bigint, url string, text string")


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page and its length."""
    return extract_text(spark.read.parquet(f"{tables}/pages.parquet")).withColumn("n_chars", F.length("text").cast("bigint"))
