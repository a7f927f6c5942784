"""Scalar column expressions for Common Log Format records.

A log line such as::

    a.example - - [01/Mar/2025:10:00:00 -0400] "GET /a HTTP/1.0" 200 10

is split at single spaces, except inside double quotes, into eight
positional tokens.  The bracket does not group, so the timestamp becomes two
tokens (``[01/Mar/2025:10:00:00`` and ``-0400]``).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The eight positional tokens of a Common Log Format line, in order.
RAW_COLUMNS = (
    "visitor",
    "ident",
    "auth_user",
    "time_token",
    "zone_token",
    "request",
    "status",
    "bytes_token",
)
RAW_SCHEMA = ", ".join(f"{name} string" for name in RAW_COLUMNS)

# The four columns every count is taken over.
HIT_COLUMNS = ("visitor", "visitor_time", "url", "status")

# Status codes the URL report counts by default, compared as text.
ALLOWED_STATUSES = ("200", "302", "403", "404", "500", "501")

# CSV options that give the log tokenizer: single-space separator, double
# quotes group, backslash escapes a quote inside a quoted token but not another
# backslash, and an empty token reads as null.
TOKEN_OPTIONS = {"sep": " ", "quote": '"', "escape": "\\", "charToEscapeQuoteEscaping": "\x00", "mode": "PERMISSIVE"}

# Text between double quotes, and a token without them.  Possessive, so that
# long lines need no backtracking.
_QUOTED = r'(?:[^"\\]++|\\"?+)*+'
_PLAIN = r'[^" ][^ ]*+|'
# One token of any line: quoted text, what is glued to its closing quote, or a plain token.
_ANY_TOKEN = rf'(?:"({_QUOTED})(?:"|\z)([^ ]*+)|({_PLAIN}))(?: |\z)'

# English month abbreviations and their numbers, as printed in the time token.
MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun",
          "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

# A status is well formed when it holds a digit 1-5 followed by two digits
# anywhere in the token; the test is deliberately unanchored.
STATUS_PATTERN = "[1-5][0-9][0-9]"

_TIME_TOKEN = (
    r"^\[([0-9]{2})/(" + "|".join(MONTHS) + r")/([0-9]{4})"
    r":([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_carriage_return(line: str | Column) -> Column:
    """Drop one trailing carriage return, as left by CRLF files.

    A suffix test and a substring, not a regular expression: a regex search
    would walk every position of long lines.
    """
    c = _col(line)
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def is_blank_line(line: str | Column) -> Column:
    """True for an empty line or one of only spaces and tabs (no record).

    Trimming copies a line character by character, so only lines that start
    like a blank one are trimmed.
    """
    c = _col(line)
    return ((c == "") | c.startswith(" ") | c.startswith("\t")) & (F.length(F.btrim(c, F.lit(" \t"))) == 0)


def _usual_tokens(c: Column) -> tuple[Column, list[Column]]:
    """Whether a line is five plain tokens, a quoted request and plain ones, and the eight tokens if it is.

    Lines with a backslash, a line break or a NUL never count as such.
    """
    parts = F.split(c, '"', 3)
    head, tail = F.split(F.get(parts, F.lit(0)), " ", -1), F.split(F.get(parts, F.lit(2)), " ", 4)
    status, size = F.get(tail, F.lit(1)), F.get(tail, F.lit(2))
    usual = (F.size(head) == 6) & (F.get(head, F.lit(5)) == "") & (F.get(tail, F.lit(0)) == "")
    usual &= ~F.contains(F.concat_ws("", status, size), F.lit('"'))
    for odd in "\\\n\r\x00":  # searching for each is faster than a regular expression
        usual &= ~F.contains(c, F.lit(odd))
    tokens = [*(F.get(head, F.lit(i)) for i in range(5)), F.get(parts, F.lit(1)), status, size]
    return F.coalesce(usual, F.lit(False)), [F.nullif(t, F.lit("")) for t in tokens]


def tokenize(line: str | Column, names: Sequence[str] = RAW_COLUMNS) -> Column:
    """Struct of the positional tokens of a log line, by default the eight of the Common Log Format.

    Missing tokens are null, tokens past the last of ``names`` are dropped, and an empty
    token between two adjacent spaces is null.  The line should already be
    free of its trailing carriage return.

    Most lines of a log have one form and are split at their quotes and spaces, which
    costs less than parsing them.  The CSV parser reads the others, and
    all lines if more than eight tokens are asked for.  Where text follows a closing quote or a
    quote stays open, such as a raw quote inside a request, it leaves a quote in
    a token; regular expressions then split the line again, and so they do if it
    ends with a backslash, which the parser would drop.
    """
    c = _col(line)
    quoted, glued, plain = (F.regexp_extract_all(c, F.lit(_ANY_TOKEN), F.lit(group)) for group in (1, 2, 3))
    parts = F.arrays_zip(quoted.alias("quoted"), glued.alias("glued"), plain.alias("plain"))
    tokens = F.transform(parts, lambda t: F.nullif(
        F.concat(F.replace(t["quoted"], F.lit('\\"'), F.lit('"')), t["glued"], t["plain"]), F.lit("")))
    by_hand = F.transform(F.array(tokens), lambda t: F.struct(*[F.get(t, F.lit(i)).alias(name) for i, name in enumerate(names)]))[0]

    def checked(parsed: Column) -> Column:
        joined = F.concat_ws("", *(parsed[name] for name in names))
        return F.when(F.contains(joined, F.lit('"')) | F.endswith(c, F.lit("\\")), by_hand).otherwise(parsed)

    schema = ", ".join(f"{name} string" for name in names)
    # The lambda's argument is computed once, though it is used many times.
    parsed = F.transform(F.array(F.from_csv(c, schema, TOKEN_OPTIONS)), checked)[0]
    if len(names) > len(RAW_COLUMNS):
        return parsed
    usual, tokens = _usual_tokens(c)
    return F.when(usual, F.struct(*(token.alias(name) for token, name in zip(tokens, names)))).otherwise(parsed)


def to_log_line(names: Sequence[str] = RAW_COLUMNS) -> Column:
    """A log line that :func:`tokenize` splits into the tokens in the columns ``names`` again.

    Tokens with a space, a quote or a carriage return are quoted.  A backslash at their end
    follows the closing quote, which it would hide otherwise.  Null and empty tokens both read
    back as null.  Tokens must not hold line feeds, which end a line.
    """

    def written(token: Column) -> Column:
        head = F.regexp_replace(token, r"\\+\z", "")
        quoted = F.concat(F.lit('"'), F.replace(head, F.lit('"'), F.lit('\\"')), F.lit('"'), F.substring(token, F.length(head) + 1, F.length(token)))
        return F.when(F.coalesce(token, F.lit("")) == "", '""').when(token.rlike('[ "\r]'), quoted).otherwise(token)

    return F.concat_ws(" ", *(written(F.col(name)) for name in names))


def printed_offset(zone_token: str | Column) -> Column:
    """Interval by which a zone token such as ``-0400]`` is ahead of UTC; null unless it has exactly that form."""
    z = _col(zone_token)
    sign = F.when(z.startswith("-"), -1).otherwise(1)
    hours, minutes = (sign * z.substr(at, 2).try_cast("int") for at in (2, 4))
    return F.when(z.rlike(r"^[+-]([01][0-9]|2[0-3])[0-5][0-9]\]\z"), F.make_dt_interval(F.lit(0), hours, minutes))


def _iso_day(t: Column) -> Column:
    """The day of a well-formed time token as ``yyyy-MM-dd`` text."""
    day, month, year = t.substr(2, 2), t.substr(5, 3), t.substr(9, 4)
    month_no = F.lpad((F.array_position(F.array(*[F.lit(m) for m in MONTHS]), month)).cast("string"), 2, "0")
    return F.concat_ws("-", year, month_no, day)


def log_date(time_token: str | Column) -> Column:
    """Calendar day printed in a ``[dd/MMM/yyyy:HH:mm:ss`` time token.

    The zone token is ignored, so the printed day is kept whatever the
    offset.  Anything but an exact match -- one-digit day, unknown month,
    impossible date, hour 24, trailing text -- gives null.  Built from one
    regular expression match, after which every part has a fixed place, and
    ``try_cast``, so it does not depend on the session's ANSI mode or datetime
    parser policy.
    """
    t = _col(time_token)
    return F.when(t.rlike(_TIME_TOKEN), _iso_day(t).try_cast("date"))


def log_timestamp(time_token: str | Column) -> Column:
    """Printed local time of a time token as ``timestamp_ntz``; null when invalid.

    Same rules as :func:`log_date`; the zone token is ignored, so day
    boundaries are those printed in the log.
    """
    t = _col(time_token)
    return F.when(t.rlike(_TIME_TOKEN), F.concat_ws(" ", _iso_day(t), t.substr(14, 8)).try_cast("timestamp_ntz"))


def request_url(request: str | Column) -> Column:
    """Second word of the request when split at every single space.

    ``GET  /a`` (two spaces) gives the empty string; a request without a
    space gives null.  Nothing is normalised.
    """
    return F.get(F.split(_col(request), " "), 1)


def is_rejected(status: str | Column) -> Column:
    """True when the status token is null or holds no ``[1-5][0-9][0-9]``."""
    s = _col(status)
    return s.isNull() | ~s.rlike(STATUS_PATTERN)


def status_allowed(status: str | Column, codes: Iterable[str] = ALLOWED_STATUSES) -> Column:
    """True when the status equals one of the codes exactly, as text.

    Codes are compared as strings so a malformed status never fails a cast;
    a null status is never allowed.
    """
    codes = [str(c) for c in codes]
    return F.coalesce(_col(status).isin(codes), F.lit(False))
