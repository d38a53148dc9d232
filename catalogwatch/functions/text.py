"""Text cleaning functions with full Unicode whitespace support."""

from collections.abc import Callable, Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# The characters with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
WHITESPACE_PATTERN = r"\p{IsWhite_Space}+"


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` references it repeatedly."""
    return F.transform(F.array(value), func)[0]


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing whitespace."""
    return F.btrim(text, F.lit(WHITESPACE))


def normalize_whitespace(text: ColumnOrName) -> Column:
    """Collapse consecutive whitespace to a single space and trim both ends."""
    return F.trim(F.regexp_replace(text, WHITESPACE_PATTERN, " "))


def has_text(text: ColumnOrName) -> Column:
    """Check for a non-whitespace character. As a filter, this is much cheaper than normalizing whitespace first."""
    return as_column(text).rlike(r"\P{IsWhite_Space}")


def non_empty(text: ColumnOrName) -> Column:
    """Convert empty strings to null."""
    text = as_column(text)
    return F.when(text != "", text)


def first_non_empty(*texts: ColumnOrName) -> Column:
    """Return the first value that is neither null nor empty, or null if there is none."""
    return F.coalesce(*map(non_empty, texts))


def normalize_label(text: ColumnOrName) -> Column:
    """Normalize whitespace and uppercase a brand or name for comparison. Null becomes an empty string."""
    return F.coalesce(F.upper(normalize_whitespace(text)), F.lit(""))


def casefold(text: ColumnOrName) -> Column:
    """Case-fold text for case-insensitive comparison. Uppercasing first maps the German sharp s to ``ss``."""
    # The no-op concat stops the optimizer from simplifying lower(upper(x)) to lower(x).
    return F.lower(F.concat(F.upper(text), F.lit("")))


def contains_any(text: Column, substrings: Iterable[str]) -> Column:
    """Check whether the text contains any of the literal substrings."""
    return reduce(or_, (text.contains(substring) for substring in substrings))


def split_list(text: ColumnOrName, separator_pattern: str) -> Column:
    """Split a delimited string on the ``separator_pattern`` regex into trimmed, non-empty items."""
    items = F.split(F.coalesce(text, F.lit("")), separator_pattern)
    return F.array_remove(F.transform(items, strip), "")


def words(text: ColumnOrName) -> Column:
    """Tokenize text into distinct lowercase words. Null yields an empty array."""
    tokens = F.split(F.lower(F.coalesce(text, F.lit(""))), WHITESPACE_PATTERN)
    return F.array_remove(F.array_distinct(tokens), "")
