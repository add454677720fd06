"""Text semantics of the loader, as native Spark column expressions.

The raw files were cleaned with Python string methods, which differ from Spark's
built-ins: ``trim`` removes only spaces and ``initcap`` capitalises only after a
space.  The builders below reproduce Python's ``strip``, ``title``, ``istitle``
and ``islower`` with regular expressions and higher-order array functions, so
they stay inside whole-stage code generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens that the CSV loader reads as a missing value (pandas' default NA list,
# plus the empty string).  Matched exactly: case and padding count.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Characters for which Python's str.isspace() is true: ASCII whitespace, the
# separators U+001C..U+001F, NEL, no-break space, the Unicode space separators,
# and the line and paragraph separators.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The same set as a regular-expression class (Java regex and RE2 syntax).
WHITESPACE_CLASS = "[" + "".join(f"\\x{{{ord(ch):x}}}" for ch in WHITESPACE) + "]"

# Letters that carry case: upper, lower and title case.
CASED = r"\p{Lu}\p{Ll}\p{Lt}"


def null_missing(c: Column) -> Column:
    """NULL when the text is one of the loader's missing-value tokens."""
    return F.when(~c.isin(*MISSING_TOKENS), c)


def strip(c: Column) -> Column:
    """Remove Unicode whitespace at both ends, like Python's ``str.strip()``.

    Text that begins and ends with a visible ASCII character, by far the common case,
    is told by two comparisons and left as it is; trimming costs ten times as much."""
    visible = c.between("!", "~") & F.substring(c, -1, 1).between("!", "~")
    return F.when(visible, c).otherwise(F.btrim(c, F.lit(WHITESPACE)))


def is_blank(c: Column) -> Column:
    """True for NULL or text made only of Unicode whitespace (two-valued)."""
    return c.isNull() | (strip(c) == F.lit(""))


def title(c: Column) -> Column:
    """Python's ``str.title()``: a cased letter after a cased letter is lower-cased,
    every other cased letter upper-cased, everything else unchanged.

    The text is split after every uncased character, so each piece is a run of
    cased letters optionally ended by one uncased character; the first character
    of a piece is upper-cased and the rest lower-cased.  In text of ASCII letters and
    spaces alone that is what ``initcap`` does, at a fraction of the cost.
    """
    pieces = F.split(c, f"(?<=[^{CASED}])")
    any_text = F.array_join(
        F.transform(
            pieces,
            # The piece is lower-cased whole so context rules (a word-final sigma) see the letters before them.
            lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(F.lower(p), 2, 1 << 30)),
        ),
        "",
    )
    return F.when(c.rlike(r"\A[A-Za-z ]*\z"), F.initcap(c)).otherwise(any_text)


def is_title(c: Column) -> Column:
    """Python's ``str.istitle()``; NULL in, NULL out."""
    return (
        c.rlike(f"[{CASED}]")
        & ~c.rlike(f"[{CASED}][\\p{{Lu}}\\p{{Lt}}]")
        & ~c.rlike(f"(^|[^{CASED}])\\p{{Ll}}")
    )


def is_lower(c: Column) -> Column:
    """Python's ``str.islower()``; NULL in, NULL out."""
    return c.rlike(f"[{CASED}]") & ~c.rlike(r"[\p{Lu}\p{Lt}]")


def normalize_method(c: Column) -> Column:
    """Payment method spelling as the loader normalises it: stripped, then title-cased."""
    return title(strip(c))
