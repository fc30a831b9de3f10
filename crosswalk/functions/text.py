"""Text cleaning and ISSN well-formedness as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# The C0 and C1 control characters: U+0000-U+001F and U+007F-U+009F.  Java's
# \p{Cntrl} covers only the first range and DEL, so the ranges are explicit.
CONTROL_CHARS = r"[\x00-\x1F\x7F-\x9F]"

# Well-formed ISSN text: four ASCII digits, a hyphen, three digits and a check
# character that is a digit or an upper-case X.
ISSN_PATTERN = r"^[0-9]{4}-[0-9]{3}[0-9X]\z"


def _c(value) -> Column:
    return F.col(value) if isinstance(value, str) else value


def trim_spaces(text) -> Column:
    """Strip ASCII spaces (U+0020) only from both ends; tabs and NBSP stay."""
    return F.btrim(_c(text), F.lit(" "))


def trim_quotes(text) -> Column:
    """Strip every leading and trailing double quote."""
    return F.btrim(_c(text), F.lit('"'))


def strip_control_chars(text) -> Column:
    """Delete every control character anywhere in the text."""
    return F.regexp_replace(_c(text), CONTROL_CHARS, "")


def clean_value(text) -> Column:
    """The cleaning applied to non-manual titles and publishers.

    Leading and trailing double quotes go first, then control characters are
    deleted everywhere.  There is deliberately no final trim.
    """
    return strip_control_chars(trim_quotes(text))


def contains_ci(text, needle: str) -> Column:
    """True when ``text`` contains ``needle`` ignoring case; NULL for NULL."""
    return F.lower(_c(text)).contains(needle.lower())


def prefixed_id(prefix: str, key) -> Column:
    """``prefix || key``; NULL in gives NULL out."""
    return F.concat(F.lit(prefix), _c(key))


def normalize_title(text) -> Column:
    """Lower case, runs of Unicode white space collapsed to one space, ends trimmed."""
    # the two letters whose lower case depends on their place or takes two characters
    lower = F.lower(F.translate(_c(text), "\u03a3\u0130", "\u03c3i"))
    collapsed = F.regexp_replace(lower, r"(?U)\s+", " ")
    return F.regexp_replace(collapsed, r"^ | $", "")


def issn_check_char(text) -> Column:
    """The check character an ISSN's first seven digits call for ('0'-'9' or 'X')."""
    t = _c(text)
    positions = [1, 2, 3, 4, 6, 7, 8]
    weights = [8, 7, 6, 5, 4, 3, 2]
    total = None
    for pos, w in zip(positions, weights):
        term = F.substring(t, pos, 1).cast("int") * F.lit(w)
        total = term if total is None else total + term
    check = (F.lit(11) - total % 11) % 11
    return F.when(check == 10, F.lit("X")).otherwise(check.cast("string"))


def issn_problem(text) -> Column:
    """NULL for a well-formed ISSN, else 'pattern' (bad shape) or 'check' (bad check digit)."""
    t = _c(text)
    return (F.when(t.isNull(), F.lit(None).cast("string"))
             .when(~t.rlike(ISSN_PATTERN), F.lit("pattern"))
             .when(F.substring(t, 9, 1) != issn_check_char(t), F.lit("check")))


def register_sql_functions(spark: SparkSession) -> None:
    """Make the cleaning functions callable from SQL in this session."""
    spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION strip_control_chars(t STRING) "
              "RETURNS STRING RETURN regexp_replace(t, '[\\\\x00-\\\\x1F\\\\x7F-\\\\x9F]', '')")
