"""URL column functions: path segment, category slug, allow-list, staged file name.

All of them are built-in Spark expressions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Path of a URL: an optional scheme, an optional //authority, then everything up to
# the first '?' or '#'.
_PATH = r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?(?://[^/?#]*)?([^?#]*)"
# A final ';params' part (a ';' with no '/' after it).
_PARAMS = r";[^/]*$"
# The last run of non-'/' characters, trailing slashes ignored.
_LAST_SEGMENT = r"([^/]+)/*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def url_path(url: Column | str) -> Column:
    """Path part of a URL, without query and fragment; not decoded."""
    return F.regexp_extract(_col(url), _PATH, 1)


def last_path_segment(url: Column | str) -> Column:
    """Last path segment, ignoring query, fragment, a final ;params and trailing
    slashes. Empty for an empty path; NULL for a NULL URL."""
    path = F.regexp_replace(url_path(url), _PARAMS, "")
    return F.regexp_extract(path, _LAST_SEGMENT, 1)


def category_slug(url: Column | str) -> Column:
    """Category of a list URL: its last segment with every '-pdf' removed and every
    '-' turned into '_'."""
    segment = last_path_segment(url)
    return F.translate(F.replace(segment, F.lit("-pdf"), F.lit("")), "-", "_")


def has_category(category: Column | str) -> Column:
    c = _col(category)
    return F.coalesce(c != F.lit(""), F.lit(False))


def allowed_url(url: Column | str, host: str) -> Column:
    """True when the URL starts with http:// or https://, then exactly ``host``,
    then '/'. Case-sensitive; NULL gives false."""
    c = _col(url)
    ok = c.startswith(f"http://{host}/") | c.startswith(f"https://{host}/")
    return F.coalesce(ok, F.lit(False))


def staged_file_name(category: Column | str, run_date: str, prefix: str) -> Column:
    """``<prefix>_<category>_<YYYY-MM-DD>.csv`` for a run date."""
    day = F.date_format(F.to_date(F.lit(run_date)), "yyyy-MM-dd")
    return F.concat(F.lit(f"{prefix}_"), _col(category), F.lit("_"), day, F.lit(".csv"))
