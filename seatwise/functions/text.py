"""Text column expressions, all built from native Spark functions so they stay
inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from seatwise import profile

# Every character Python's str.isspace() accepts: Java's Unicode White_Space
# plus the four information separators U+001C..U+001F.
WHITESPACE_RUN = r"(?U)[\s\x1c-\x1f]+"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_ws(c) -> Column:
    """Collapse every whitespace run to one space and trim; empty becomes null."""
    return F.nullif(F.trim(F.regexp_replace(col_of(c), WHITESPACE_RUN, " ")), F.lit(""))


def strip_ws(c) -> Column:
    """Remove leading and trailing whitespace (Python str.strip semantics)."""
    return F.regexp_replace(col_of(c), r"^(?U)[\s\x1c-\x1f]+|(?U)[\s\x1c-\x1f]+$", "")


def first_int(c, pattern: str) -> Column:
    """Group 1 of the first case-insensitive match as a long, else null."""
    s = F.regexp_extract(col_of(c), "(?iU)" + pattern, 1)
    return F.when(s != "", s).try_cast("long")


def count_text_to_long(c) -> Column:
    """A count written as text becomes a long when it is a whole decimal number.

    '5.0' and ' 7 ' convert; 'n/a', '-', 'NaN', '1.234' and empty give null."""
    s = strip_ws(c)
    m = r"^([+-]?)0*([0-9]+)(?:\.([0-9]+))?$"
    whole = s.rlike(m) & (F.regexp_replace(F.regexp_extract(s, m, 3), "0", "") == "")
    digits = F.concat(F.regexp_extract(s, m, 1), F.regexp_extract(s, m, 2))
    return F.when(whole, digits.try_cast("long"))


def quote_literal(text: str) -> str:
    """A Java regex that matches ``text`` literally."""
    return "\\Q" + text.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def quote_literal_col(c) -> Column:
    """Column form of :func:`quote_literal` for per-row patterns."""
    return F.concat(F.lit("\\Q"), F.replace(col_of(c), F.lit("\\E"), F.lit("\\E\\\\E\\Q")),
                    F.lit("\\E"))


def section(c, start: str, ends: list[str]) -> Column:
    """Text after the first ``start`` heading up to the earliest later end heading
    (or the end of the text), normalised; null when missing or empty."""
    alternatives = "|".join(quote_literal(e) for e in ends)
    pattern = f"(?isu){quote_literal(start)}(.*?)(?:{alternatives}|\\z)"
    return normalize_ws(F.regexp_extract(col_of(c), pattern, 1))


def location_pattern() -> str:
    prefixes = "|".join(profile.LOCATION_PREFIXES)
    stops = "|".join(profile.LOCATION_STOPS)
    return (r"(?iU)\b(?:" + prefixes + r")\s+[A-Za-zÀ-ÿ0-9 .,'’()/-]+?(?=\s+(?:" + stops + r"|$))")


def find_location(c) -> Column:
    """First 'Kota …' / 'Kabupaten …' phrase before a stop word, normalised."""
    return normalize_ws(F.regexp_extract(col_of(c), location_pattern(), 0))


def fold_repeated_city(loc, city) -> Column:
    """A location that is the search city repeated two or more times becomes the
    search city as configured."""
    q = quote_literal_col(F.trim(col_of(city)))
    pat = F.concat(F.lit("(?iu)^(?:"), q, F.lit(r")(?:(?U)[\s\x1c-\x1f]+(?:"), q, F.lit("))+$"))
    loc = col_of(loc)
    city = col_of(city)
    return F.when(city.isNotNull() & (F.trim(city) != "") & F.regexp_like(loc, pat), city).otherwise(loc)


def education_tags(c) -> Column:
    """Known education levels named in the text, whole words, in fixed order."""
    c = col_of(c)
    hits = [F.when(c.rlike(r"(?iU)\b" + lvl + r"\b"), F.lit(lvl)) for lvl in profile.EDUCATION_LEVELS]
    return F.nullif(F.concat_ws(", ", *hits), F.lit(""))


def title_case(c) -> Column:
    """Python-style title case: every maximal run of letters starts upper case and
    continues lower case; a run begins after any non-letter."""
    parts = F.split(col_of(c), r"(?<=\P{L})(?=\p{L})")
    return F.array_join(F.transform(parts, lambda p: F.concat(F.upper(F.substring(p, 1, 1)),
                                                              F.lower(F.substring(p, 2, 1 << 30)))), "")


UUID_RE = r"[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}"


def slug_title(url) -> Column:
    """Readable title from a listing URL's last path segment."""
    last = F.regexp_extract(F.regexp_replace(col_of(url), "/+$", ""), "([^/]*)$", 1)
    bare = F.regexp_replace(last, "-" + UUID_RE + "$", "")
    return title_case(F.translate(bare, "-", " "))


def slugify(c) -> Column:
    """File-name slug: lower case, runs of other than a-z0-9 to '_', outer '_' removed."""
    s = F.regexp_replace(F.lower(col_of(c)), "[^a-z0-9]+", "_")
    return F.regexp_replace(s, "^_+|_+$", "")


def casefold(c) -> Column:
    """Case folding for grouping labels (lower case of the upper case, so that
    'ß' and 'SS' fold alike)."""
    return F.lower(F.upper(col_of(c)))


def py_normalize(text):
    """Python twin of :func:`normalize_ws` for per-row helpers."""
    if text is None:
        return None
    out = " ".join(text.split())
    return out or None

