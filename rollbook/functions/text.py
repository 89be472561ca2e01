"""String cleaning and matching as native Column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.isspace() accepts, which is what the feed's
# strip() removes: U+0009-000D, U+001C-001F, U+0020, U+0085, U+00A0, U+1680,
# U+2000-200A, U+2028, U+2029, U+202F, U+205F and U+3000.  Zero-width space
# (U+200B) and the byte order mark (U+FEFF) are not white space.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0 "
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "    　"
)

# Cells a spreadsheet export uses for "no value"; the bulk rebuild reads a
# cell equal to one of these, exactly, as NULL.  The empty cell is one too.
BULK_NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.btrim(col_of(c), F.lit(WHITESPACE))


def clean(c) -> Column:
    """Strip white space; NULL or an empty result gives NULL."""
    return F.nullif(strip_ws(c), F.lit(""))


def bulk_null(c) -> Column:
    """NULL when the raw cell equals a bulk NULL token, else the cell unchanged."""
    c = col_of(c)
    return F.when(~c.isin(*BULK_NULL_TOKENS), c)


def usable(c) -> Column:
    """True when the value is non-empty after stripping white space."""
    return clean(c).isNotNull()


def ascii_lower(c) -> Column:
    """Lower-case A-Z only; other letters keep their case when matching."""
    return F.translate(col_of(c), _UPPER, _LOWER)


def like_contains(c, text: str) -> Column:
    """c LIKE '%text%' with ASCII case folding.

    % and _ in the text stay wildcards, a backslash is literal and only ASCII
    letters ignore case.  NULL never matches.
    """
    folded = text.translate(str.maketrans(_UPPER, _LOWER)).replace("\\", "\\\\")
    return F.coalesce(ascii_lower(c).like(f"%{folded}%"), F.lit(False))


def blank(c) -> Column:
    """NULL or exactly ''."""
    c = col_of(c)
    return c.isNull() | (c == "")


def present(c) -> Column:
    """Non-NULL and not exactly ''."""
    c = col_of(c)
    return c.isNotNull() & (c != "")
