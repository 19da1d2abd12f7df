"""Small text helpers built from native Spark expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobsift.functions import patterns as P


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flatten(text) -> Column:
    """Replace every line feed and every carriage return by one space (CR LF gives two)."""
    return F.replace(F.replace(col(text), F.lit("\n"), F.lit(" ")), F.lit("\r"), F.lit(" "))


def strip(text) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(col(text), F.lit(P.STRIP), F.lit(""))


def first_group(text, pattern: str, group: int = 1) -> Column:
    """Group of the first match, or NULL when nothing matches (an empty group stays '')."""
    return F.get(F.regexp_extract_all(col(text), F.lit(pattern), F.lit(group)), 0)


def first_filled(text, pattern: str, group: int = 1) -> Column:
    """``first_group`` for groups that are never empty; it stops at the first match."""
    return F.nullif(F.regexp_extract(col(text), pattern, group), F.lit(""))


def squeeze_white(text) -> Column:
    """Collapse every run of Unicode white space to one space."""
    return F.regexp_replace(col(text), F.lit(P.WHITE_RUN), F.lit(" "))


def normalize_title(text) -> Column:
    """Trim, collapse inner white space and upper-case a job title."""
    return F.upper(squeeze_white(strip(text)))


def file_name_of(path) -> Column:
    """The text after the last '/' of a path."""
    return F.substring_index(col(path), "/", -1)


def is_hidden(path) -> Column:
    """Names starting with '_' or '.' are temporary or hidden files."""
    name = file_name_of(path)
    return name.startswith("_") | name.startswith(".")


def two_digit_year(yy) -> Column:
    """Century for a two-digit year: 69-99 are 19xx, 00-68 are 20xx."""
    return F.when(col(yy) >= F.lit("69"), F.concat(F.lit("19"), col(yy))).otherwise(
        F.concat(F.lit("20"), col(yy))
    )


def code_points(text) -> Column:
    """Number of Unicode code points (Spark's length counts code points)."""
    return F.length(col(text)).cast("bigint")
