"""Text predicates and formatting as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace that makes a value "blank": space, tab, line feed, vertical tab,
# form feed and carriage return (Java's \s class, as used by rlike).
_BLANK = r"\A\s*\z"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: str | Column) -> Column:
    """TRUE when the value is NULL or holds only whitespace; never NULL."""
    c = col_(c)
    return c.isNull() | c.rlike(_BLANK)


def not_blank(c: str | Column) -> Column:
    return ~is_blank(c)


def full_match(c: str | Column, pattern: str) -> Column:
    """Whole-value regex match (anchored with \\A and \\z, so a trailing
    newline never matches); NULL stays NULL."""
    return col_(c).rlike(r"\A(?:" + pattern + r")\z")


def fit_text(c: str | Column, limit: int) -> Column:
    """Cut text longer than ``limit`` characters to ``limit - 3`` plus '...'."""
    c = col_(c)
    return F.when(F.length(c) > limit, F.concat(F.substring(c, 1, limit - 3), F.lit("..."))).otherwise(c)


def full_name(first: str | Column, middle: str | Column, last: str | Column) -> Column:
    """Upper-cased ``FIRST [MIDDLE] LAST`` with outer spaces removed.

    A NULL first or last name gives NULL; a NULL middle name is skipped. Only
    spaces are trimmed, so tabs and inner spacing survive as stored.
    """
    middle_part = F.when(col_(middle).isNotNull(), F.concat(F.upper(col_(middle)), F.lit(" "))).otherwise(F.lit(""))
    return F.trim(F.concat(F.upper(col_(first)), F.lit(" "), middle_part, F.upper(col_(last))))


def full_address(line1, line2, city, state, zip_code) -> Column:
    """``line1[, line2], city, ST zip`` with outer spaces removed; NULL when a
    required part (line 1, city, state, zip) is NULL."""
    line2_part = F.when(col_(line2).isNotNull(), F.concat(F.lit(", "), col_(line2))).otherwise(F.lit(""))
    return F.trim(F.concat(col_(line1), line2_part, F.lit(", "), col_(city), F.lit(", "),
                           col_(state), F.lit(" "), col_(zip_code)))


def title_case(c: str | Column) -> Column:
    """A name in title case, without outer white space; NULL when blank.

    Letters are upper-case at the start, after white space or a hyphen, and after an
    apostrophe behind a word's first letter (O'Neil, but Mary's). Inner white space
    and other characters stay."""
    start, raised = r"(?:^|[\s\-])", "\u0001"
    name = F.lower(F.regexp_replace(col_(c), r"^\s+|\s+$", ""))
    marked = F.regexp_replace(name, rf"(?<={start})(?=\p{{L}})|(?<={start}\p{{L}}['\u2019])(?=\p{{L}})", raised)
    parts = F.transform(F.split(marked, raised), lambda part, i: F.when(i == 0, part).otherwise(
        F.concat(F.upper(F.substring(part, 1, 1)), part.substr(F.lit(2), F.length(part)))))
    return F.nullif(F.array_join(parts, ""), F.lit(""))
