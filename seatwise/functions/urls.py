"""Listing URL canonicalisation as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from seatwise import profile
from seatwise.functions.text import col_of

_SCHEME = r"^[A-Za-z][A-Za-z0-9+.\-]*:"


def _remove_dot_segments(path: Column) -> Column:
    """Resolve '.' and '..' path segments the way a browser does."""
    segs = F.split(path, "/")
    # The first element is '' for an absolute path; keep it as the root marker.
    rest = F.slice(segs, 2, 1 << 30)
    stack = F.aggregate(
        rest,
        F.array().cast("array<string>"),
        lambda acc, s: F.when(s == ".", acc)
        .when(s == "..", F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0))))
        .otherwise(F.concat(acc, F.array(s))),
    )
    last = F.element_at(segs, -1)
    trailing = F.when(last.isin(".", ".."), F.lit("/")).otherwise(F.lit(""))
    return F.concat(F.lit("/"), F.array_join(stack, "/"), trailing)


def resolve(href, base: str = profile.SITE_ROOT) -> Column:
    """Resolve a link against the site root, as a browser does, with fragment
    and query cut and trailing slashes removed."""
    base = base.rstrip("/")
    scheme_of_base = base.split("//", 1)[0]  # 'https:'
    h = F.regexp_replace(F.regexp_replace(col_of(href), r"[\t\r\n]", ""), r"^[\x00-\x20]+|[\x00-\x20]+$", "")
    h = F.substring_index(h, "#", 1)
    h = F.substring_index(h, "?", 1)
    absolute = F.when(h.rlike(_SCHEME), h) \
        .when(h.startswith("//"), F.concat(F.lit(scheme_of_base), h)) \
        .when(h.startswith("/"), F.concat(F.lit(base), h)) \
        .otherwise(F.concat(F.lit(base + "/"), h))
    # Split into 'scheme://authority' and path; non-hierarchical URLs keep no path.
    m = r"^([A-Za-z][A-Za-z0-9+.\-]*://[^/]*)(/.*)?$"
    head = F.regexp_extract(absolute, m, 1)
    path = F.regexp_extract(absolute, m, 2)
    # The scheme is case-insensitive and written lower case; the rest keeps its case.
    head = F.concat(F.lower(F.substring_index(head, ":", 1)), F.lit(":"),
                    F.substring(head, F.instr(head, ":") + 1, 1 << 30))
    resolved = F.when(F.regexp_extract(absolute, m, 1) == "", absolute).otherwise(
        F.concat(head, F.when(path == "", F.lit("")).otherwise(_remove_dot_segments(path))))
    return F.regexp_replace(resolved, "/+$", "")


def canonical_url(href, base: str = profile.SITE_ROOT) -> Column:
    """Canonical listing URL of a link, or null when it is not a listing link."""
    r = resolve(href, base)
    detail = "(?i)" + profile.DETAIL_PATH.replace("/", "/") + r"[^/?#]+$"
    return F.when(r.rlike(detail), r)
