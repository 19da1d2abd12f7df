"""Column builders for every bulletin field.

Each builder takes the text column (raw or flattened, as documented) and returns a
native Spark expression; nothing runs in Python on the executors. A NULL text gives
NULL, and an impossible date gives NULL rather than an error.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobsift.functions import patterns as P
from jobsift.functions.text import col, first_filled, first_group, flatten, strip, two_digit_year


def file_name(raw) -> Column:
    """Title line: first line of the stripped raw text, carriage returns made spaces."""
    # White space at the line's end stays if more text follows. Only a text of one line is stripped as a whole.
    line = F.coalesce(first_filled(raw, P.FIRST_OF_LINES), strip(raw))
    return F.replace(line, F.lit("\r"), F.lit(" "))


def position(flat) -> Column:
    """The title rule applied to flattened text, which is the whole stripped text."""
    return strip(flat)


def class_code(flat) -> Column:
    return first_filled(flat, P.CLASS_CODE)


def start_date(flat) -> Column:
    """MM-DD-YY after 'Open Date:'; only the first match counts, invalid dates give NULL."""
    m = first_filled(flat, P.START_DATE)
    full = F.concat(F.substring(m, 1, 6), two_digit_year(F.substring(m, 7, 2)))
    return F.try_to_date(full, "MM-dd-yyyy")


def end_date(flat) -> Column:
    """First upper-case 'MONTH D, YYYY' anywhere in the text."""
    m = first_filled(flat, P.END_DATE, 0)
    return F.try_to_date(F.regexp_replace(m, F.lit(r"(?U)\s"), F.lit(" ")), "MMMM d, yyyy")


def _amount(text: Column) -> Column:
    return F.replace(text, F.lit(","), F.lit("")).try_cast("double")


def salary(flat) -> tuple[Column, Column]:
    """(salary_start, salary_end): first amount and last amount with 'to' between them."""
    c = col(flat)
    # Without a match the text is empty, which is no number and gives NULL.
    return _amount(F.regexp_extract(c, P.SALARY, 1)), _amount(F.regexp_extract(c, P.SALARY, 2))


def requirements(flat) -> Column:
    return strip(first_group(flat, P.REQUIREMENTS))


def notes(flat) -> Column:
    return strip(first_group(flat, P.NOTES))


def duties(flat) -> Column:
    return strip(first_group(flat, P.DUTIES))


def selection_words(flat) -> Column:
    """Every capitalised word before a spaced dot, in order; NULL when there is none."""
    words = F.regexp_extract_all(col(flat), F.lit(P.SELECTION), F.lit(1))
    return F.when(F.size(words) > 0, words)


def selection(flat) -> Column:
    """selection_words rendered as '[Essay, Interview]'."""
    words = F.regexp_extract_all(col(flat), F.lit(P.SELECTION), F.lit(1))
    # Words are never empty, so only a text without any gives "[]".
    return F.nullif(F.concat(F.lit("["), F.array_join(words, ", "), F.lit("]")), F.lit("[]"))


def experience_length(flat) -> Column:
    return first_filled(flat, P.EXPERIENCE)


def education_length(flat) -> Column:
    return first_filled(flat, P.EDUCATION)


def application_location(flat) -> Column:
    c = col(flat)
    return F.when(c.isNull(), F.lit(None).cast("string")).when(
        c.rlike(P.ONLINE), F.lit("Online")
    ).otherwise(F.lit("Mail or In Person"))


# Field name -> builder of (output column name, expression) pairs, given raw and flat text.
FieldBuilder = Callable[[Column, Column], list[tuple[str, Column]]]

FIELD_BUILDERS: dict[str, FieldBuilder] = {
    "file_name": lambda raw, flat: [("file_name", file_name(raw))],
    "position": lambda raw, flat: [("position", position(flat))],
    "classcode": lambda raw, flat: [("classcode", class_code(flat))],
    "start_date": lambda raw, flat: [("start_date", start_date(flat))],
    "end_date": lambda raw, flat: [("end_date", end_date(flat))],
    "salary": lambda raw, flat: list(zip(("salary_start", "salary_end"), salary(flat))),
    "req": lambda raw, flat: [("req", requirements(flat))],
    "notes": lambda raw, flat: [("notes", notes(flat))],
    "duties": lambda raw, flat: [("duties", duties(flat))],
    "selection": lambda raw, flat: [("selection", selection(flat))],
    "experience_length": lambda raw, flat: [("experience_length", experience_length(flat))],
    "education_length": lambda raw, flat: [("education_length", education_length(flat))],
    "application_location": lambda raw, flat: [
        ("application_location", application_location(flat))
    ],
}

FIELD_NAMES = list(FIELD_BUILDERS)


# ---------------------------------------------------------------------------
# Tolerant rules: opt-in alternatives that recover values the strict rules miss.
# ---------------------------------------------------------------------------

_MONTH_LIST = [m.lower() for m in P.MONTHS_ANY_CASE.split("|")]


def _month_number(name: Column) -> Column:
    return F.array_position(F.array(*[F.lit(m) for m in _MONTH_LIST]), F.lower(name))


def deadline_date(flat) -> Column:
    """First 'Month D, YYYY' (any case) inside the APPLICATION DEADLINE section."""
    section = first_group(flat, P.DEADLINE_SECTION)
    month = first_group(section, P.DEADLINE_DATE, 1)
    day = first_group(section, P.DEADLINE_DATE, 2)
    year = first_group(section, P.DEADLINE_DATE, 3)
    text = F.concat_ws("-", year, _month_number(month).cast("string"), day)
    return F.when(month.isNotNull(), F.try_to_date(text, "yyyy-M-d"))


def salary_tolerant(flat) -> tuple[Column, Column]:
    """(salary_low, salary_high) of the first range or flat rate; '$ 52,000' counts."""
    low = first_group(flat, P.SALARY_TOLERANT, 1)
    high = first_group(flat, P.SALARY_TOLERANT, 2)
    high = F.when((high.isNull()) | (high == ""), low).otherwise(high)
    return _amount(low), _amount(high)


def open_date_tolerant(flat) -> Column:
    """Open date with one- or two-digit month and day, '-' or '/', two- or four-digit year."""
    month = first_group(flat, P.OPEN_DATE_TOLERANT, 1)
    day = first_group(flat, P.OPEN_DATE_TOLERANT, 2)
    year = first_group(flat, P.OPEN_DATE_TOLERANT, 3)
    year = F.when(F.length(year) == 2, two_digit_year(year)).otherwise(year)
    return F.when(
        month.isNotNull(),
        F.try_to_date(F.concat_ws("-", year, month, day), "yyyy-M-d"),
    )


# Number words one to ten, mapped to 1..10 by position.
_YEAR_WORDS = ["one", "two", "three", "four", "five", "six", "seven", "eight", "nine", "ten"]


def experience_years(text) -> Column:
    """Whole years from either feed's wording: 'Two' -> 2, '1-2 years' -> 1, else NULL."""
    t = F.lower(strip(text))
    word = F.regexp_extract(t, r"^(" + "|".join(_YEAR_WORDS) + r")(?![\p{L}])", 1)
    digits = F.regexp_extract(t, r"^([0-9]+)", 1)
    from_word = F.array_position(F.array(*[F.lit(w) for w in _YEAR_WORDS]), word)
    return (
        F.when(word != "", from_word.cast("int"))
        .when(digits != "", digits.try_cast("int"))
    )


def stripped_lines(raw) -> Column:
    """The raw text split at line feeds, each line stripped of Unicode white space."""
    return F.transform(F.split(col(raw), "\n", -1), lambda line: strip(line))


def duties_from_lines(lines) -> Column:
    """Duties under a 'DUTIES' or 'DUTIES:' heading line, up to a line starting 'REQUIREMENT'.

    ``lines`` should be a column computed by ``stripped_lines`` in an earlier projection,
    so the split runs once per row however often it is referenced here.
    """
    lines = col(lines)
    start = F.array_position(
        F.transform(lines, lambda line: line.isin("DUTIES", "DUTIES:")), F.lit(True)
    )
    rest = F.slice(lines, start + 1, F.greatest(F.size(lines) - start, F.lit(0)))
    stop = F.array_position(
        F.transform(rest, lambda line: line.startswith("REQUIREMENT")), F.lit(True)
    )
    section = F.when(stop > 0, F.slice(rest, F.lit(1), stop - 1)).otherwise(rest)
    body = F.array_join(F.filter(section, lambda line: line != ""), " ")
    return F.when(start > 0, body)


def duties_by_lines(raw) -> Column:
    """``duties_from_lines`` on the raw text, as one expression."""
    return duties_from_lines(stripped_lines(raw))
