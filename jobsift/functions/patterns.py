"""Regular expressions of the bulletin field extractors (Java regex syntax).

All patterns run on the flattened text (line feeds and carriage returns turned into
spaces) unless a builder says otherwise. ``(?U)`` makes ``\\s`` and ``\\d`` Unicode-aware
(any Unicode white space, any decimal digit) while ``[A-Z]`` and ``[a-z]`` stay ASCII.
``(?s)`` lets ``.`` cross the few line terminators that survive flattening.
"""

# Number words accepted before "years" in the length fields, as the feed writes them.
NUMBER_WORDS = (
    "(One|Two|Three|Four|Five|Six|Seven|Eight|Nine|Ten|one|two|three|four|five)"
)

# Upper-case English month names, January to December.
MONTHS_UPPER = (
    "JANUARY|FEBRUARY|MARCH|APRIL|MAY|JUNE|JULY|AUGUST|SEPTEMBER|OCTOBER|NOVEMBER|DECEMBER"
)

# A dollar amount that needs a thousands comma: $1,000 or $1,234,567 (cents are not part of it).
AMOUNT = r"\$(\d{1,3}(?:,\d{3})+)"

CLASS_CODE = r"(?U)Class Code:\s+(\d+)"
START_DATE = r"(?U)Open [Dd]ate:\s+(\d{2}-\d{2}-\d{2})"
# A look-ahead for the first letter spares the alternatives at most places.
END_DATE = r"(?U)(?=[ADFJMNOS])(?:" + MONTHS_UPPER + r")\s\d{1,2},\s\d{4}"
# First amount, the first "to" after it, then the last amount in the text. The atomic
# group keeps the lazy part from re-scanning; it cannot change which text matches.
SALARY = r"(?sU)" + AMOUNT + r"(?>.+?to).+" + AMOUNT
REQUIREMENTS = r"(?sU)REQUIREMENTS?/\s?MINIMUM QUALIFICATIONS?(.*)PROCESS NOTE"
NOTES = r"(?isU)notes?:(.*?)duties"
DUTIES = r"(?sU)DUTIES:(.*?)REQ[A-Z]"
SELECTION = r"(?U)([A-Z][a-z]++)\s\.\s"
EXPERIENCE = r"(?U)(?=[EFNOSTfot][ehinow])" + NUMBER_WORDS + r"\syears?\sof\sfull[-\s]time"
EDUCATION = r"(?U)(?=[EFNOSTfot][ehinow])" + NUMBER_WORDS + r"[-\s]years?\s(?:college|university)"
ONLINE = r"(?iU)applications? will only be accepted on-?line"

# The first line that is not blank, if another such line follows.
FIRST_OF_LINES = r"(?U)\A\s*+([^\n]*+)\n\s*+\S"

# Leading white space, or trailing white space not preceded by white space. The guard
# keeps a long inner run of spaces from being rescanned at every position. The look-ahead
# spares it at all other characters.
STRIP = r"(?U)^\s+|(?=\s)(?<!\s)\s+$"
WHITE_RUN = r"(?U)\s+"

# Tolerant rules, opt-in alternatives to the extractors above.
MONTHS_ANY_CASE = (
    "January|February|March|April|May|June|July|August|September|October|November|December"
)
DEADLINE_SECTION = r"(?sU)APPLICATION DEADLINE(.*?)(?:SELECTION PROCESS|\z)"
DEADLINE_DATE = r"(?iU)(" + MONTHS_ANY_CASE + r")\s+(\d{1,2}),\s+(\d{4})"
SALARY_TOLERANT = r"(?U)\$\s?(\d{1,3}(?:,\d{3})+)(?:\s*to\s*\$\s?(\d{1,3}(?:,\d{3})+))?"
OPEN_DATE_TOLERANT = r"(?iU)open date:\s*(\d{1,2})[-/](\d{1,2})[-/](\d{4}|\d{2})"

# File names end like 'CLERK 1742 021516.txt': class code, then opening date as MMDDYY.
NAMED_POSTING = r" ([0-9]{4}) ([0-9]{6})(?![0-9])"

# Heading lines: capitals without small letters or digits, or a line that only says 'Notes:'.
HEADING = r"(?:[^\p{Lu}\p{Ll}\p{Nd}]*+\p{Lu}){3}[^\p{Ll}\p{Nd}]*+|(?i:notes?:)"
