"""Column expressions for the text rules the audit depends on.

Everything here builds native Spark expressions, so it runs inside
whole-stage codegen on the executors; nothing calls back into Python.

White space follows Python's ``str.isspace``: the Unicode ``White_Space``
characters plus the four information separators U+001C..U+001F.  Spark's
``trim`` only removes ASCII spaces, so stripping is written as a regex.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex character class for one white-space character, Python rules.
WS = r"[\s\x1c-\x1f]"
_STRIP_RE = rf"(?U)^{WS}+|{WS}+$"
_RUNS_RE = rf"(?U){WS}+"

# Author strings are split at these separators, case-sensitively.
AUTHOR_SEPARATORS = ", | and | & "

# Academic title tokens dropped from person-name keys.
NAME_TITLE_TOKENS = ["dr", "prof", "h", "hj", "ir", "drs", "dra", "kh"]

# An optional sign followed by ASCII digits.
_INT_TEXT_RE = r"^[+-]?[0-9]+$"


def col_(c) -> Column:
    """A column from a name or a column."""
    return F.col(c) if isinstance(c, str) else c


def strip(c) -> Column:
    """Remove leading and trailing white space; inner spaces and case stay."""
    return F.regexp_replace(col_(c), _STRIP_RE, "")


def collapse_ws(c) -> Column:
    """Replace every run of white space by one space."""
    return F.regexp_replace(col_(c), _RUNS_RE, " ")


def title_key(c) -> Column:
    """Lower-cased title, stripped, inner white-space runs collapsed."""
    return collapse_ws(strip(F.lower(col_(c))))


def parse_int(c) -> Column:
    """Integer value of a stripped text that is an optional sign and ASCII
    digits fitting 32 bits; NULL for anything else (``n.d.``, ``2024.0``,
    ``''``, NULL)."""
    s = strip(c)
    return F.when(s.rlike(_INT_TEXT_RE), s.try_cast("int"))


def digits_int(c) -> Column:
    """Integer value of a stripped text of ASCII digits only, else NULL."""
    s = strip(c)
    return F.when(s.rlike(r"^[0-9]+$"), s.try_cast("int"))


def is_int_text(c) -> Column:
    """Whether the stripped text is an optional sign and ASCII digits."""
    return strip(c).rlike(_INT_TEXT_RE)


def split_authors(c) -> Column:
    """Author pieces: the string stripped, then split at ``', '``, ``' and '``
    or ``' & '``.  Pieces are not trimmed.  NULL or ``''`` gives ``[]``; a
    blank string gives ``['']``."""
    s = col_(c)
    return F.when(s.isNull() | (s == ""), F.array().cast("array<string>")).otherwise(
        F.split(strip(s), AUTHOR_SEPARATORS, -1)
    )


def join_authors(c) -> Column:
    """Author pieces joined with ``', '``."""
    return F.array_join(col_(c), ", ")


def person_name_key(c) -> Column:
    """Comparable key of a person's name.

    Lower-case; drop everything from the first comma on (suffix degrees such
    as ``, M.Pd.``); turn every character that is not a letter, digit or
    white space into a space; drop academic title tokens; join the remaining
    tokens with one space.  NULL stays NULL; nothing left gives ``''``.
    """
    s = F.substring_index(F.lower(col_(c)), ",", 1)
    s = F.regexp_replace(s, rf"(?U)[^\p{{L}}\p{{Nd}}\s\x1c-\x1f]", " ")
    tokens = F.split(strip(s), _RUNS_RE, -1)
    titles = F.array(*[F.lit(t) for t in NAME_TITLE_TOKENS])
    kept = F.filter(tokens, lambda t: (t != "") & ~F.array_contains(titles, t))
    return F.when(col_(c).isNotNull(), F.array_join(kept, " "))


def name_tokens(key) -> Column:
    """Tokens of a name key (``[]`` for ``''``)."""
    k = col_(key)
    return F.when(k == "", F.array().cast("array<string>")).otherwise(F.split(k, " ", -1))


def yes_no(c) -> Column:
    """Boolean flag as the report label ``YA`` / ``TIDAK``."""
    return F.when(col_(c), F.lit("YA")).otherwise(F.lit("TIDAK"))


def utc_day(ts) -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_(ts)) / F.lit(86_400_000_000)).cast("int"))


def scholar_search_url(title) -> Column:
    """Search link for a title: spaces become ``+``, nothing else is escaped."""
    return F.concat(
        F.lit("https://scholar.google.com/scholar?oi=bibs&hl=en&q="),
        F.translate(col_(title), " ", "+"),
    )
