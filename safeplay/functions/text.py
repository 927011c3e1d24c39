"""Text clean-up expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character that counts as white space in free text: ASCII tab to
# carriage return, the four information separators U+001C-U+001F, space,
# next line, no-break space, ogham space, the U+2000-U+200A spaces, line and
# paragraph separators, narrow no-break space, medium mathematical space and
# the ideographic space.
WHITESPACE_CLASS = (
    r"[\t\n\u000B\f\r\u001C-\u001F\u0020\u0085\u00A0\u1680\u2000-\u200A"
    r"\u2028\u2029\u202F\u205F\u3000]"
)


def collapse_whitespace(c: Column) -> Column:
    """Replace each maximal run of white space with one ASCII space; ends are kept."""
    return F.regexp_replace(c, WHITESPACE_CLASS + "+", " ")


def empty_to_null(c: Column) -> Column:
    """The empty string becomes null; any other value, spaces included, is kept."""
    return F.nullif(c, F.lit(""))
