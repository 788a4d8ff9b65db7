"""Text building blocks: decoding, stripping, flattening and first lines.

Every function maps Columns to Columns with built-in Spark expressions, so a
rule set stays inside whole-stage code generation and works unchanged on
batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters, followed by the byte-order mark U+FEFF.
# strip() removes these from both ends of a value.
WHITESPACE = (
    "\t\n\u000b\u000c\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
STRIP_CHARS = WHITESPACE + "\ufeff"

def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(binary: Column | str) -> Column:
    """Decode bytes as UTF-8; each invalid byte sequence becomes U+FFFD.

    A leading byte-order mark is kept as U+FEFF, like a whole-text file read.
    """
    return F.make_valid_utf8(col_of(binary).cast("string"))


def is_valid_utf8(binary: Column | str) -> Column:
    return F.is_valid_utf8(col_of(binary).cast("string"))


def strip(c: Column | str) -> Column:
    """Remove Unicode white space and U+FEFF at both ends (plain trim only removes spaces)."""
    return F.btrim(col_of(c), F.lit(STRIP_CHARS))


def flatten(doc: Column | str) -> Column:
    """Put a document on one line: each CRLF, lone CR and lone LF becomes one space.

    Done with literal byte-level replacements (much cheaper than a regex or
    ``translate``); the result is never longer than the input.
    """
    crlf = F.replace(col_of(doc), F.lit("\r\n"), F.lit(" "))
    return F.replace(F.replace(crlf, F.lit("\r"), F.lit(" ")), F.lit("\n"), F.lit(" "))


def flatten_lf_join(doc: Column | str) -> Column:
    """The older flattening rule: delete every LF, turn every CR into a space.

    Equal to :func:`flatten` on documents whose line breaks are all CRLF; on
    LF-only documents it glues the last word of a line to the next line.
    """
    no_lf = F.replace(col_of(doc), F.lit("\n"), F.lit(""))
    return F.replace(no_lf, F.lit("\r"), F.lit(" "))


def first_line(doc: Column | str) -> Column:
    """The first non-blank line, stripped; '' for a blank document, null for null."""
    head = F.substring_index(strip(doc), "\n", 1)
    return strip(F.replace(head, F.lit("\r"), F.lit(" ")))


def normal_title(title: Column | str) -> Column:
    """Title key that ignores case and spacing: stripped, inner runs of white space
    made one space, upper-cased."""
    return F.upper(F.regexp_replace(strip(title), r"(?U)\s+", " "))


def base_name(path: Column | str) -> Column:
    return F.regexp_extract(col_of(path), r"[^/]*$", 0)


def is_hidden_name(path: Column | str) -> Column:
    """File streams ignore files whose base name starts with '_' or '.'."""
    return base_name(path).rlike(r"^[_.]")
