"""Cleaning and tokenizing lines of text with built-in expressions only.

The rules keep the behaviour the text jobs have always had:

* a byte-order mark is removed only together with a carriage return right after
  it; a lone BOM stays in the text;
* tab becomes a space; CR, LF and the characters ``( ) ' " , . *`` are deleted,
  so ``a.b`` becomes ``ab``; other punctuation (``; : ! ? - _`` and curly
  quotes) stays inside words;
* a line that is empty after that is dropped, *before* whitespace is trimmed,
  so a line of only spaces yields one empty token (the length filter removes it);
* runs of Unicode whitespace, including the no-break space and the separators
  U+001C..U+001F, collapse to one space; the line is trimmed, lower-cased and
  split on the space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Byte-order mark followed by carriage return: removed as a pair.
BOM_CR = "\ufeff\r"
# Tab (mapped to a space), then the characters deleted from every line.
TAB = "\t"
DELETED_CHARS = "\r\n()'\",.*"
# Unicode whitespace, the characters for which Python's str.isspace() is true:
# tab, LF, VT, FF, CR, the separators U+001C..U+001F, space, NEL, no-break
# space, ogham space mark, U+2000..U+200A, line and paragraph separators,
# narrow no-break space, medium mathematical space and ideographic space.
WHITESPACE_CLASS = (r"[\t\n\x{0b}\x{0c}\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}"
                    r"\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]")
WHITESPACE_RUN = WHITESPACE_CLASS + "+"

MIN_WORD_LENGTH = 3


def clean_line(line: Column) -> Column:
    """Remove BOM+CR pairs, turn tabs into spaces, delete CR, LF and ``()'",.*``."""
    return F.translate(F.replace(line, F.lit(BOM_CR), F.lit("")),
                       TAB + DELETED_CHARS, " ")


def normalize(cleaned: Column) -> Column:
    """Collapse whitespace runs to one space, trim and lower-case."""
    return F.lower(F.trim(F.regexp_replace(cleaned, WHITESPACE_RUN, " ")))


def tokens(line: Column, min_len: int = MIN_WORD_LENGTH) -> Column:
    """Array of the kept words of one raw line.

    Words longer than ``min_len`` characters are kept; length counts code points.
    Splitting the lower-cased line on whitespace runs yields exactly the words of
    collapse-trim-split, plus empty strings at the ends that the length filter
    removes; an empty or blank line therefore yields no word. One regex pass.
    """
    words = F.split(F.lower(clean_line(line)), WHITESPACE_RUN, -1)
    return F.filter(words, lambda w: F.length(w) > min_len)
