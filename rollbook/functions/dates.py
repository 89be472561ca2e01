"""Date normalization for feed cells."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.functions.text import clean, col_of

# Patterns tried in order; the first that parses a real calendar date wins.
# The first five are the upload formats (full month name with and without a
# space after the comma, ISO with optional zero padding, month-first and
# day-first slashes); the rest cover the other layouts seen in feeds.
DATE_FORMATS = (
    "MMMM d,yyyy",
    "MMMM d, yyyy",
    "yyyy-M-d",
    "M/d/yyyy",
    "d/M/yyyy",
    "MMM d, yyyy",
    "d MMMM yyyy",
    "d MMM yyyy",
    "d-MMM-yyyy",
    "yyyy/M/d",
    "yyyyMMdd",
    "yyyy-MM-dd'T'HH:mm:ss",
)

# The text shape each pattern can parse.  A pattern is tried only on values of
# its shape: a failed parse costs an exception inside the JVM, and most values
# fit one shape only.
_SHAPES = {
    "MMMM d,yyyy": r"^[A-Za-z]+ [0-9]{1,2},[0-9]{4}$",
    "MMMM d, yyyy": r"^[A-Za-z]+ [0-9]{1,2}, [0-9]{4}$",
    "yyyy-M-d": r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$",
    "M/d/yyyy": r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$",
    "d/M/yyyy": r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$",
    "MMM d, yyyy": r"^[A-Za-z]+ [0-9]{1,2}, [0-9]{4}$",
    "d MMMM yyyy": r"^[0-9]{1,2} [A-Za-z]+ [0-9]{4}$",
    "d MMM yyyy": r"^[0-9]{1,2} [A-Za-z]+ [0-9]{4}$",
    "d-MMM-yyyy": r"^[0-9]{1,2}-[A-Za-z]+-[0-9]{4}$",
    "yyyy/M/d": r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$",
    "yyyyMMdd": r"^[0-9]{8}$",
    "yyyy-MM-dd'T'HH:mm:ss": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$",
}


def _attempt(value, fmt: str):
    shape = _SHAPES.get(fmt)
    parsed = F.try_to_date(value, fmt)
    return parsed if shape is None else F.when(value.rlike(shape), parsed)


def squeeze(c) -> Column:
    """Runs of spaces collapsed to one, the copy of a cleaned value that is parsed."""
    return F.regexp_replace(col_of(c), " {2,}", " ")


def parse_date_text(squeezed, cleaned, formats=DATE_FORMATS) -> Column:
    """ISO text of the first pattern that parses ``squeezed``, else ``cleaned``."""
    squeezed = col_of(squeezed)
    parsed = F.coalesce(*[_attempt(squeezed, f) for f in formats])
    return F.coalesce(F.date_format(parsed, "yyyy-MM-dd"), col_of(cleaned))


def with_normalized_dates(df, sources: dict, keep=()):
    """Select ``keep`` plus each ``name: source column`` normalized as a date.

    Cleaning and squeezing happen in a first projection so that every parse
    attempt reads a computed column instead of re-evaluating the cleaning.
    """
    staged = df.select(
        *keep,
        *[clean(src).alias(f"_c_{name}") for name, src in sources.items()],
    ).select(*keep, *[F.col(f"_c_{n}") for n in sources], *[squeeze(f"_c_{n}").alias(f"_s_{n}") for n in sources])
    return staged.select(*keep, *[parse_date_text(f"_s_{n}", f"_c_{n}").alias(n) for n in sources])


def normalize_date(c, formats=DATE_FORMATS) -> Column:
    """ISO yyyy-MM-dd text when the cleaned value parses, else the cleaned text.

    Runs of spaces are collapsed only in the copy that is parsed.  NULL or
    blank gives NULL.  Normalizing twice equals normalizing once.
    """
    cleaned = clean(col_of(c))
    squeezed = F.regexp_replace(cleaned, " {2,}", " ")
    parsed = F.coalesce(*[_attempt(squeezed, f) for f in formats])
    return F.coalesce(F.date_format(parsed, "yyyy-MM-dd"), cleaned)
