"""Independent per-row Python statements of the field rules, used only as test oracles.

They read the documented patterns with Python's ``re`` (whose ``\\s``, ``\\d`` and
case-folding are Unicode-aware) and its string methods, so a wrong Spark expression
cannot agree with itself.
"""

import re
from datetime import date

_WS = "\t\n\x0b\x0c\r \x85\xa0                　"
NUM = "(One|Two|Three|Four|Five|Six|Seven|Eight|Nine|Ten|one|two|three|four|five)"
MONTHS = ["JANUARY", "FEBRUARY", "MARCH", "APRIL", "MAY", "JUNE", "JULY", "AUGUST",
          "SEPTEMBER", "OCTOBER", "NOVEMBER", "DECEMBER"]
S = "[" + _WS + "]"


def ustrip(t):
    return t.strip(_WS)


def flat(t):
    return None if t is None else t.replace("\n", " ").replace("\r", " ")


def file_name(raw):
    if raw is None:
        return None
    return ustrip(raw).split("\n")[0].replace("\r", " ")


def first(p, t, g=1, flags=0):
    m = re.search(p, t, flags)
    return m.group(g) if m else None


def _mkdate(y, m, d):
    try:
        return date(y, m, d)
    except ValueError:
        return None


def fields(raw):
    if raw is None:
        return dict.fromkeys(["file_name", "start_date", "end_date", "salary_start", "salary_end",
                              "classcode", "req", "notes", "duties", "selection",
                              "experience_length", "education_length", "application_location"])
    f = flat(raw)
    out = {"file_name": file_name(raw)}
    sd = first(r"Open [Dd]ate:" + S + r"+([0-9]{2}-[0-9]{2}-[0-9]{2})", f)
    if sd:
        mm, dd, yy = int(sd[0:2]), int(sd[3:5]), int(sd[6:8])
        out["start_date"] = _mkdate((1900 if yy >= 69 else 2000) + yy, mm, dd)
    else:
        out["start_date"] = None
    ed = re.search("(" + "|".join(MONTHS) + ")" + S + r"([0-9]{1,2})," + S + r"([0-9]{4})", f)
    out["end_date"] = _mkdate(int(ed.group(3)), MONTHS.index(ed.group(1)) + 1, int(ed.group(2))) if ed else None
    amt = r"\$([0-9]{1,3}(?:,[0-9]{3})+)"
    m = re.search(amt + r".+?to.+" + amt, f, re.S)
    out["salary_start"] = float(m.group(1).replace(",", "")) if m else None
    out["salary_end"] = float(m.group(2).replace(",", "")) if m else None
    out["classcode"] = first(r"Class Code:" + S + r"+([0-9]+)", f)
    r = first(r"REQUIREMENTS?/" + S + r"?MINIMUM QUALIFICATIONS?(.*)PROCESS NOTE", f, flags=re.S)
    out["req"] = None if r is None else ustrip(r)
    n = first(r"notes?:(.*?)duties", f, flags=re.S | re.I)
    out["notes"] = None if n is None else ustrip(n)
    d = first(r"DUTIES:(.*?)REQ[A-Z]", f, flags=re.S)
    out["duties"] = None if d is None else ustrip(d)
    sel = re.findall(r"([A-Z][a-z]+)" + S + r"\." + S, f)
    out["selection"] = "[" + ", ".join(sel) + "]" if sel else None
    out["experience_length"] = first(NUM + S + "years?" + S + "of" + S + "full[-" + _WS + "]time", f)
    out["education_length"] = first(NUM + "[-" + _WS + "]years?" + S + "(?:college|university)", f)
    on = re.search(r"applications? will only be accepted on-?line", f, re.I)
    out["application_location"] = "Online" if on else "Mail or In Person"
    return out
