"""Text cleaning expressions.

Every function here returns a ``Column`` built from Spark built-ins, so the
cleaning stays inside whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space: Java's \s (space, \t, \n, \x0B, \f, \r), the Unicode
# separator categories (\p{Z}: no-break space, ideographic space, line and
# paragraph separators, ...) and NEXT LINE (\x85).  Together they are the
# Unicode White_Space property, so tabs are trimmed as well as spaces.
WHITE_SPACE_CLASS = r"[\s\p{Z}\x{85}]"
TRIM_PATTERN = rf"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$"

# The same characters listed one by one for Spark's native trim: space, tab,
# line feed, vertical tab, form feed, carriage return, next line, no-break
# space, ogham space mark, the spaces U+2000 to U+200A, line separator,
# paragraph separator, narrow no-break space, medium mathematical space and
# ideographic space.
WHITE_SPACE_CHARS = (" \t\n\x0b\x0c\r\x85\xa0\u1680"
                     + "".join(chr(c) for c in range(0x2000, 0x200B))
                     + "\u2028\u2029\u202f\u205f\u3000")

# Values that mean "missing" in census text after trimming (case-sensitive):
# the empty string, the question mark and the usual NA spellings.
MISSING_MARKERS = (
    "", "?", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan",
    "-NaN", "-nan", "<NA>", "#N/A", "#NA",
)

# Fields of delivered census CSV files that read as missing (case-sensitive).
CSV_MISSING_MARKERS = (
    "?", "", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan",
    "<NA>", "#N/A", "#NA",
)

# A plain decimal number: optional sign, digits, optional fraction, optional
# exponent.  NaN, infinity, thousands separators and letters do not match.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Integer text: optional sign and ASCII digits only.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_unicode(c: str | Column) -> Column:
    """Remove surrounding Unicode white space (tabs included).

    Spark's trim with an explicit character set: generated code that scans
    the ends of the string, with no regular expression per row.
    """
    return F.trim(col_of(c), F.lit(WHITE_SPACE_CHARS))


def null_if_in(c: str | Column, markers: Iterable[str]) -> Column:
    """Null the value when it equals one of ``markers``; keep nulls null."""
    c = col_of(c)
    return F.when(~c.isin(*list(markers)), c)


def clean_text(c: str | Column, markers: Iterable[str] = MISSING_MARKERS) -> Column:
    """Trim Unicode white space, then turn missing markers into nulls."""
    return null_if_in(trim_unicode(c), markers)


def empty_to_null(c: str | Column) -> Column:
    c = col_of(c)
    return F.when(c != "", c)


def strip_trailing(c: str | Column, chars: str = ".") -> Column:
    """Remove every trailing occurrence of the characters in ``chars``."""
    return F.rtrim(col_of(c), F.lit(chars))


def nfc(c: str | Column) -> Column:
    """Unicode NFC normalisation on the JVM (ICU ships with Spark).

    ASCII text is already in NFC; it is recognised by having as many bytes
    as characters and passed through, so only other text pays for the
    reflective call.
    """
    c = col_of(c)
    return F.when(F.octet_length(c) == F.char_length(c), c).when(
        c.isNotNull(),
        F.call_function("reflect", F.lit("com.ibm.icu.text.Normalizer"),
                        F.lit("compose"), c, F.lit(False)),
    )


def parse_decimal(c: str | Column) -> Column:
    """Trimmed text as a double when it is a plain finite decimal, else null.

    Decimal text too large for a double (which would read as infinity) is
    null as well.
    """
    t = trim_unicode(c)
    d = t.try_cast("double")
    return F.when(t.rlike(DECIMAL_PATTERN) & (F.abs(d) < float("inf")), d).otherwise(
        F.lit(None).cast("double"))


def parse_integer(c: str | Column) -> Column:
    """Integer text as bigint; anything else (padding included) is null."""
    c = col_of(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("bigint")).otherwise(
        F.lit(None).cast("bigint"))
