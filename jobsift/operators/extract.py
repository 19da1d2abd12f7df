"""Bulletin and record structuring: the text feed and the JSON feed to one posting layout.

All operators are narrow projections (no shuffle, no Python), so they work unchanged on
batch tables and on streaming DataFrames.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.functions import fields
from jobsift.functions import patterns as P
from jobsift.functions.text import file_name_of, flatten, strip, two_digit_year
from jobsift.schema import POSTING_COLUMNS

FLAT = "__flat"


def flatten_newlines(df: DataFrame, text_col: str = "value") -> DataFrame:
    """Replace each line feed and carriage return of ``text_col`` by one space, in place."""
    return df.withColumn(text_col, flatten(text_col))


def _with_flat(df: DataFrame, text_col: str) -> DataFrame:
    # Flatten once in its own projection so every extractor reads the same column.
    return df.withColumn(FLAT, flatten(text_col))


def field_columns(
    names: Iterable[str], raw: Column, flat: Column
) -> list[tuple[str, Column]]:
    out: list[tuple[str, Column]] = []
    for name in names:
        if name not in fields.FIELD_BUILDERS:
            raise ValueError(
                f"unknown field {name!r}; choose from {', '.join(fields.FIELD_NAMES)}"
            )
        out.extend(fields.FIELD_BUILDERS[name](raw, flat))
    return out


def extract_fields(
    df: DataFrame,
    names: Sequence[str] = tuple(fields.FIELD_NAMES),
    text_col: str = "value",
    keep: Sequence[str] = ("path", "modified_at"),
) -> DataFrame:
    """Apply a chosen set of field extractors in one pass.

    ``names`` are field names (``salary`` gives salary_start and salary_end; ``position``
    is the flattened-text variant). The result keeps ``keep`` and adds one column per field.
    """
    staged = _with_flat(df, text_col)
    cols = field_columns(names, F.col(text_col), F.col(FLAT))
    return staged.select(*keep, *[c.alias(n) for n, c in cols])


def structure_bulletins(
    df: DataFrame, text_col: str = "value", keep: Sequence[str] = ("path", "modified_at")
) -> DataFrame:
    """Turn bulletin texts into postings: ``keep`` columns plus the 13 posting columns."""
    names = [n for n in fields.FIELD_NAMES if n != "position"]
    out = extract_fields(df, names, text_col=text_col, keep=keep)
    return out.select(*keep, *POSTING_COLUMNS)


def conform_records(records: DataFrame, keep: Sequence[str] = ("path",)) -> DataFrame:
    """Parsed JSON records to the 13 posting columns (values untouched) plus ``keep``."""
    return records.select(*POSTING_COLUMNS, *keep)


def union_feeds(text_postings: DataFrame, json_postings: DataFrame) -> DataFrame:
    """Bag union of both feeds by column name; duplicates are kept."""
    return text_postings.unionByName(json_postings)


def position_variants(df: DataFrame, text_col: str = "value") -> DataFrame:
    """The title rule on raw text and on flattened text, side by side."""
    raw = F.col(text_col)
    return df.select(
        "path",
        "modified_at",
        fields.file_name(raw).alias("position_raw"),
        fields.position(flatten(raw)).alias("position_flat"),
    )


def complete_from_names(postings: DataFrame) -> DataFrame:
    """``postings`` with class code and opening date taken from the file name where the text has none.

    ``filled`` lists the columns completed this way, ``conflicts`` those for which text and name
    have different values; the text's value stays.
    """
    name = file_name_of("path")
    code, digits = (F.regexp_extract(name, P.NAMED_POSTING, i) for i in (1, 2))
    day = F.try_to_date(F.concat(F.substring(digits, 1, 4), two_digit_year(F.substring(digits, 5, 2))), "MMddyyyy")
    named = {"classcode": F.when(code != "", code), "start_date": F.when(digits != "", day)}

    def columns_where(condition) -> Column:
        return F.array_compact(F.array(*[F.when(condition(F.col(c), value), c) for c, value in named.items()]))

    return postings.select(
        *[F.coalesce(c, named[c]).alias(c) if c in named else c for c in postings.columns],
        columns_where(lambda text, value: text.isNull() & value.isNotNull()).alias("filled"),
        columns_where(lambda text, value: text != value).alias("conflicts"),
    )


def split_sections(files: DataFrame, text_col: str = "value") -> DataFrame:
    """``path, section, heading, text`` for each section of each text, numbered from 1.

    A section runs from its heading line to the next one. Lines before the first heading are a
    section without one. Every line that is not blank is in one section; a blank text has none.
    """
    lines = files.select("path", fields.stripped_lines(text_col).alias("lines"))
    # Line 0 stands for the heading that the beginning lacks.
    heads = F.filter(F.sequence(F.lit(1), F.size("lines")), lambda i: F.element_at("lines", i).rlike(f"^(?:{P.HEADING})$"))
    heads = lines.select("path", "lines", F.concat(F.array(F.lit(0)), heads, F.array(F.size("lines") + 1)).alias("heads"))

    def section(head: Column, i: Column) -> Column:
        own = F.slice("lines", head + 1, F.element_at("heads", i + 2) - head - 1)
        title = F.when(head > 0, strip(F.regexp_replace(F.upper(F.get("lines", head - 1)), F.lit(r":\z"), F.lit(""))))
        return F.struct(title.alias("heading"), F.array_join(F.filter(own, lambda line: line != ""), "\n").alias("text"))

    sections = F.transform(F.slice("heads", F.lit(1), F.size("heads") - 1), section)
    sections = F.filter(sections, lambda s: s["heading"].isNotNull() | (s["text"] != ""))
    # An inner explode would first filter by the size of its array, and work that out again from the text.
    found = heads.select("path", sections.alias("sections")).select("path", F.posexplode_outer("sections").alias("at", "s"))
    return found.where("at is not null").select("path", (F.col("at") + 1).alias("section"), "s.heading", "s.text")
