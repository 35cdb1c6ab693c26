"""Reading stored well pages with narrow patterns, inside the JVM.

Pages are real-world HTML: unclosed tags, tag-like text inside scripts and
comments. :func:`visible_markup` first removes scripts, styles and comments
(whichever starts first wins, as an HTML tokenizer would), and the
extractors then match only the shapes the well page uses: ``<dt>``/``<dd>``
pairs, the version picker list, the selected-version label and links. They
do not run scripts or work out what a browser would show.
"""

from __future__ import annotations

from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.json import let

_NOISE = (r"(?is)<!--.*?(?:-->|$)|<script\b[^>]*>.*?(?:</script\s*>|$)"
          r"|<style\b[^>]*>.*?(?:</style\s*>|$)")
_WS_EDGES = r"^\s+|\s+$"

# All named character references of HTML, as name\u0001value pairs.
_NAMED = "\u0002".join(f"{name}\u0001{value}" for name, value in html5.items() if name.endswith(";"))


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def visible_markup(html) -> Column:
    """The page without scripts, styles and comments."""
    return F.regexp_replace(_c(html), _NOISE, "")


def decode_entities(text) -> Column:
    """Decode numeric (``&#233;``, ``&#xE9;``) and named character references."""
    tokens = F.regexp_extract_all(_c(text), F.lit(r"(&#[0-9]{1,7};|&#[xX][0-9a-fA-F]{1,6};|&[a-zA-Z][a-zA-Z0-9]*;|[^&]+|&)"), 1)

    def one(tok):
        dec = F.regexp_extract(tok, r"^&#([0-9]+);$", 1)
        hexa = F.regexp_extract(tok, r"^&#[xX]([0-9a-fA-F]+);$", 1)
        code = F.when(dec != "", F.conv(dec, 10, 16)).when(hexa != "", F.upper(hexa))
        as_char = F.decode(F.unhex(F.lpad(code, 8, "0")), "UTF-32")
        named = F.regexp_extract(tok, r"^&([a-zA-Z][a-zA-Z0-9]*;)$", 1)
        named_value = F.when(named != "", F.try_element_at(F.str_to_map(F.lit(_NAMED), F.lit("\u0002"), F.lit("\u0001")), named))
        return F.coalesce(F.when(code.isNotNull(), as_char), named_value, tok)

    decoded = F.array_join(F.transform(tokens, one), "")
    return F.when(_c(text).contains("&"), decoded).otherwise(_c(text))


def strip_ws(text) -> Column:
    """Trim spaces, tabs and newlines (``trim`` leaves tabs and newlines)."""
    return F.regexp_replace(_c(text), _WS_EDGES, "")


def element_text(inner) -> Column:
    """Text of an element's inner markup: tags removed, entities decoded, trimmed."""
    return strip_ws(decode_entities(F.regexp_replace(_c(inner), r"<[^>]*>", "")))


# A <dt> and, when the next element is a <dd>, that <dd>; text between the
# two (not an element) is allowed. A <dd> without its end tag stops at the
# next <dt> or the end of the list.
_DT_DD = (r"(?is)<dt\b[^>]*>(.*?)</dt\s*>[^<]*"
          r"(<dd\b[^>]*>(.*?)(?:</dd\s*>|(?=<dt\b|</dl\s*>)))?")


def label_values(markup) -> Column:
    """``array<struct<label, value>>`` of a page's ``<dt>``/``<dd>`` pairs.

    One entry per distinct label, the first occurrence in document order
    winning; ``value`` is NULL when the element after the ``<dt>`` is not a
    ``<dd>``.
    """
    m = _c(markup)
    labels = F.transform(F.regexp_extract_all(m, F.lit(_DT_DD), 1), element_text)
    has_dd = F.regexp_extract_all(m, F.lit(_DT_DD), 2)
    values = F.regexp_extract_all(m, F.lit(_DT_DD), 3)

    def pick(b):
        zipped = F.arrays_zip(b["labels"].alias("label"), b["has"].alias("has"), b["raw"].alias("raw"))
        first = F.filter(zipped, lambda x, i: F.array_position(b["labels"], x["label"]) == i + 1)
        return F.transform(first, lambda x: F.struct(
            x["label"].alias("label"),
            F.when(x["has"] != "", element_text(x["raw"])).alias("value")))

    # The label list is read once per pair below; bind it so it is decoded once.
    return let({"labels": labels, "has": has_dd, "raw": values}, pick)


def field_value(pairs, label: str) -> Column:
    """Value of the first ``<dt>`` whose text is ``label`` (NULL if absent)."""
    hit = F.filter(pairs, lambda x: x["label"] == F.lit(label))
    return F.when(F.size(hit) > 0, hit[0]["value"])


def has_field(pairs, label: str) -> Column:
    return F.exists(pairs, lambda x: x["label"] == F.lit(label))


_CLASS_HAS = r"""\sclass\s*=\s*(?:"[^"]*{0}[^"]*"|'[^']*{0}[^']*'|[^\s>]*{0}[^\s>]*)"""


def version_list_items(markup) -> Column:
    """Texts of the spans inside the ``li`` items of the first ``ul`` whose
    class contains ``versionList``, in page order; NULL without such a list."""
    m = _c(markup)
    ul = r"(?is)<ul\b[^>]*" + _CLASS_HAS.format("versionList") + r"[^>]*>(.*?)(?:</ul\s*>|$)"
    found = m.rlike(ul)
    inner = F.regexp_extract(m, ul, 1)
    items = F.regexp_extract_all(inner, F.lit(r"(?is)<li\b[^>]*>(.*?)(?=<li\b|</li\s*>|$)"), 1)
    spans = F.flatten(F.transform(items, lambda li: F.regexp_extract_all(
        li, F.lit(r"(?is)<span\b[^>]*>(.*?)</span\s*>"), 1)))
    return F.when(found, F.transform(spans, element_text))


def selected_version(markup) -> Column:
    """Trimmed text of the span whose class contains ``selectedVersion`` (NULL if none)."""
    m = _c(markup)
    pat = r"(?is)<span\b[^>]*" + _CLASS_HAS.format("selectedVersion") + r"[^>]*>(.*?)</span\s*>"
    return F.when(m.rlike(pat), element_text(F.regexp_extract(m, pat, 1)))


def link_targets(markup) -> Column:
    """``href`` values of the ``a`` elements, in page order."""
    pat = r"""(?is)<a\b[^>]*?\shref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))"""
    m = _c(markup)
    dq = F.regexp_extract_all(m, F.lit(pat), 1)
    sq = F.regexp_extract_all(m, F.lit(pat), 2)
    bare = F.regexp_extract_all(m, F.lit(pat), 3)
    return F.transform(F.arrays_zip(dq.alias("a"), sq.alias("b"), bare.alias("c")),
                       lambda x: decode_entities(F.concat(x["a"], x["b"], x["c"])))


def version_number(text) -> Column:
    """The integer after ``Version `` in a label, or NULL."""
    n = F.regexp_extract(_c(text), r"Version\s+([0-9]+)", 1)
    return F.when(n != "", n.try_cast("int"))


def split_version_label(text) -> Column:
    """``struct(name, range)`` of a picker item ``name (range)``.

    Split at the first `` (``; the range loses one trailing ``)``; without
    `` (`` the whole text is the name and the range is NULL.
    """
    t = _c(text)
    pos = F.instr(t, " (")
    name = F.when(pos > 0, F.substring_index(t, " (", 1)).otherwise(t)
    rest = F.regexp_extract(t, r"(?s)^.*? \((.*)$", 1)
    rng = F.when(pos > 0, F.regexp_replace(rest, r"\)$", ""))
    return F.struct(name.alias("name"), rng.alias("range"))


def page_title(markup) -> Column:
    """Text of the first ``<h1>`` (NULL if none)."""
    pat = r"(?is)<h1\b[^>]*>(.*?)</h1\s*>"
    m = _c(markup)
    return F.when(m.rlike(pat), element_text(F.regexp_extract(m, pat, 1)))
