"""Column expressions for parsing wiki markup in dump lines."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    concat,
    concat_ws,
    explode,
    instr,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    substr,
    substring,
    substring_index,
    transform,
    translate,
    trim,
    try_element_at,
    upper,
    when,
)

from linkloom.functions.slots import drop_trailing_empty, evaluate_once

# Dump markup patterns. A dot matches anything but CR, LF, U+0085, U+2028 and U+2029.
TITLE_PATTERN = r"<title>(.*?)</title>"
TEXT_PATTERN = r"<text(.*?)</text>"
LINK_PATTERN = r"\[\[(.*?)\]\]"
REDIRECT_PATTERN = r"(?i)>#REDIRECT"
PAGE_OPEN = "<page>"
PAGE_CLOSE = "</page>"
CATEGORY_PREFIX = "Category:"
NAMESPACES = ("Category", "File", "Project", "Talk", "Template")
MAIN_NAMESPACE = "Main"


def page_title(line: Column) -> Column:
    """Extract the line's last title verbatim; null or empty if the line is not a page."""
    return try_element_at(regexp_extract_all(line, lit(TITLE_PATTERN)), lit(-1))


def usable_title(line: Column) -> Column:
    """Emit one row with the line's title, or no row if the line is not a page.

    Uses ``explode`` because a filter would evaluate the regex twice.
    """
    last_match = F.slice(regexp_extract_all(line, lit(TITLE_PATTERN)), -1, 1)
    return explode(array_remove(last_match, ""))


def text_blocks(line: Column) -> Column:
    """Extract the line's text blocks, each starting right after ``<text``."""
    return regexp_extract_all(line, lit(TEXT_PATTERN))


def link_targets(line: Column) -> Column:
    """Extract all links from the text blocks in order, removing leftover double brackets."""
    # No link can match across a line feed, so all blocks can be searched together.
    matches = regexp_extract_all(concat_ws("\n", text_blocks(line)), lit(LINK_PATTERN))
    return transform(matches, lambda link: replace(replace(link, lit("[[")), lit("]]")))


def link_slots(line: Column) -> Column:
    """Return the link array used for ranking. A null line gives an empty array, never null."""
    return drop_trailing_empty(link_targets(line))


def has_redirect_mark(line: Column) -> Column:
    """Check whether the line's text starts with the redirect keyword."""
    return line.rlike(REDIRECT_PATTERN)


def text_after(text: Column, separator: str) -> Column:
    """Return the substring after the first ``separator``, or null if it is not found."""
    position = instr(text, separator)
    return when(position > 0, substr(text, position + len(separator)))


def strip_link_label(target: Column) -> Column:
    """Remove the link label, so ``A#b|c`` becomes ``A#b``."""
    return substring_index(target, "|", 1)


def get_link_label(target: Column) -> Column:
    """Return the link label (``c`` in ``A#b|c``), or null if there is none."""
    return text_after(target, "|")


def get_link_section(target: Column) -> Column:
    """Return the link section (``b`` in ``A#b|c``), or null if there is none."""
    return text_after(strip_link_label(target), "#")


def resolve_link_title(target: Column, source_title: Column) -> Column:
    """Normalize a link to a title: single spaces, an uppercase first letter, no section or label.

    A link with an empty title, such as ``#History``, resolves to ``source_title``.
    """

    def resolve_title(title: Column) -> Column:
        first_upper = upper(substring(title, 1, 1))
        return (
            when(title == "", source_title)
            .when(length(first_upper) == 1, concat(first_upper, substr(title, lit(2))))
            .otherwise(title)
        )

    raw_title = substring_index(strip_link_label(target), "#", 1)
    return evaluate_once(trim(regexp_replace(raw_title, "[ _]+", " ")), resolve_title)


def namespace(title: Column, namespaces: Sequence[str] = NAMESPACES) -> Column:
    """Return the prefix before the first colon if it is a known namespace, otherwise ``Main``."""
    prefix = substring_index(title, ":", 1)
    is_known = title.contains(":") & prefix.isin(list(namespaces))
    return when(is_known, prefix).otherwise(MAIN_NAMESPACE)


def extract_host(page: Column) -> Column:
    """Extract the host from a ``host/Title`` address, lowercasing only ASCII letters."""
    host = substring_index(page, "/", 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)
