"""Text scrubbing expressions for song texts.

Every function maps a string Column to a string Column with built-in Spark SQL
expressions, so they stay inside whole-stage code generation and pass NULL
through.  Patterns are Java regular expressions; the character classes are
spelled out so that their meaning does not depend on regex flags.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.isspace() sees it: ASCII space, tab, line
# feed, vertical tab, form feed, carriage return, U+001C..U+001F, U+0085, U+00A0,
# U+1680, U+2000..U+200A, U+2028, U+2029, U+202F, U+205F and U+3000.
UNICODE_SPACE = (
    r"\t\n\x0B\f\r\x1C-\x1F \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"
)

# ASCII white space as Java's \s sees it: space, tab, line feed, vertical tab,
# form feed, carriage return.
ASCII_SPACE = r" \t\n\x0B\f\r"

# ASCII word characters as Java's \w sees them, one by one: Java looks single characters up
# in a table, but tries ranges one after another, which takes over ten times as long.
ASCII_WORD = string.ascii_letters + string.digits + "_"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_header(c: Column | str) -> Column:
    """Drop the first line and the line feeds right after it.

    A carriage return before the first line feed is part of the dropped header;
    text without a line feed is returned unchanged.
    """
    return F.regexp_replace(_c(c), r"\A[^\n]*\n+", "")


def collapse_whitespace(c: Column | str) -> Column:
    """Each maximal run of Unicode white space becomes one space; nothing is trimmed."""
    return F.regexp_replace(_c(c), f"[{UNICODE_SPACE}]+", " ")


def strip_non_ascii(c: Column | str) -> Column:
    """Delete every character above U+007F; neighbours join, nothing is transliterated."""
    return F.regexp_replace(_c(c), r"[^\x00-\x7F]+", "")


def strip_bracket_tags(c: Column | str) -> Column:
    """Delete each ``[...]`` span that closes on its own line, left to right, no nesting."""
    return F.regexp_replace(_c(c), r"\[[^\]\n]*\]", "")


def cleanse(c: Column | str) -> Column:
    """Prepare a text for tokenizing.

    Trims U+0020 at both ends, deletes every character that is neither an ASCII
    word character nor ASCII white space, then squeezes each run of two or more
    ASCII white-space characters into one space.  Case is kept and a single line
    feed survives.
    """
    kept = F.regexp_replace(F.trim(_c(c)), f"[^{ASCII_WORD}{ASCII_SPACE}]+", "")
    return F.regexp_replace(kept, f"[{ASCII_SPACE}]{{2,}}", " ")


def tokenize(c: Column | str) -> Column:
    """Lower-case and split at every single ASCII white-space character.

    Empty tokens at the end are dropped and kept elsewhere: ``''`` gives
    ``['']``, ``' '`` gives ``[]``, ``' hello'`` gives ``['', 'hello']``.
    """
    lowered = F.lower(_c(c))
    body = F.regexp_replace(lowered, f"[{ASCII_SPACE}]+\\z", "")
    return (
        F.when(lowered == F.lit(""), F.array(F.lit("")))
        .when(body == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(body, f"[{ASCII_SPACE}]", -1))
    )


def remove_words(tokens: Column | str, words: list[str]) -> Column:
    """Drop tokens equal to one of ``words`` ignoring case; order and repeats stay.

    The list becomes a hash-set lookup inside the JVM.
    """
    lowered = sorted({w.lower() for w in words})
    return F.filter(_c(tokens), lambda t: ~F.lower(t).isin(lowered))


def is_blank(c: Column | str) -> Column:
    """True when the text is NULL, empty, or only Unicode white space."""
    col = _c(c)
    return col.isNull() | ~col.rlike(f"[^{UNICODE_SPACE}]")


def page_url(base: str, artist: Column | str, title: Column | str) -> Column:
    """``base + artist + '-' + title + '-lyrics'`` with spaces (U+0020 only) as ``-``."""
    return F.concat(
        F.lit(base),
        F.translate(_c(artist), " ", "-"),
        F.lit("-"),
        F.translate(_c(title), " ", "-"),
        F.lit("-lyrics"),
    )
