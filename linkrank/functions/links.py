"""Column expressions for the link rules. All are Spark built-ins, so they run
inside whole-stage codegen on the executors.

The rules:

* a page name is usable when it is non-empty and holds no ``~`` (``~`` marks
  namespaced pages such as ``Talk~X``);
* an href is URL-decoded as UTF-8: ``+`` becomes a space, ``%XX`` becomes that
  byte, invalid byte sequences become U+FFFD; a ``%`` not followed by two hex
  digits makes the href malformed;
* a decoded href names an article when it matches :data:`LINK_PATTERN`
  (a relative path ``./`` or ``../`` ending in ``<name>.html`` whose file name
  holds no ``~``); the captured name is the link target.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Article link pattern: relative href ending in "<name>.html", no "~" in the name.
LINK_PATTERN = r"^\..*/([^~]+)\.html$"

# Page-name pattern: non-empty and no "~" anywhere.
NAME_PATTERN = r"^[^~]+$"

# A percent sign that does not start a two-digit hex escape.
MALFORMED_ESCAPE = r"%(?![0-9A-Fa-f]{2})"

# A full address: "//host", or a scheme such as "https:".
EXTERNAL = r"^[ \t\n\f\r]*(//|[A-Za-z][A-Za-z0-9+.-]*:)"

# Rejection reasons, in the order in which they are tested; the first one wins.
NO_SEPARATOR = "no_separator"
BAD_NAME = "bad_name"
MALFORMED_XML = "malformed_xml"
BAD_ESCAPE = "bad_escape"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_name(name) -> Column:
    """True when a page name is non-empty and has no ``~``; NULL for a NULL name."""
    return _col(name).rlike(NAME_PATTERN)


def has_malformed_escape(href) -> Column:
    """True when the href holds a ``%`` that is not followed by two hex digits."""
    return _col(href).rlike(MALFORMED_ESCAPE)


def is_external(href) -> Column:
    """True when the href names a host or a scheme, so that it leaves the wiki."""
    return _col(href).rlike(EXTERNAL)


def url_decode(href) -> Column:
    """The decoded href, or NULL when it holds a malformed escape."""
    h = _col(href)
    return F.when(has_malformed_escape(h), F.lit(None).cast("string")).otherwise(F.try_url_decode(h))


def url_decode_keep_raw(href) -> Column:
    """The decoded href, or the href unchanged when it holds a malformed escape."""
    h = _col(href)
    return F.when(has_malformed_escape(h), h).otherwise(F.try_url_decode(h))


def link_target(decoded, pattern: str = LINK_PATTERN) -> Column:
    """The page name an article link points to, or NULL when the href is not one."""
    t = F.regexp_extract(_col(decoded), pattern, 1)
    return F.when(t != F.lit(""), t)


def header_target(decoded) -> Column:
    """Loose target rule: text after the last ``/``, cut at ``#`` or ``?``, minus a final ``.html``."""
    last = F.regexp_extract(_col(decoded), r"([^/]*)$", 1)
    cut = F.regexp_extract(last, r"^([^#?]*)", 1)
    name = F.regexp_replace(cut, r"\.html$", "")
    return F.when(name != F.lit(""), name)


def rank_text(node_id, rank) -> Column:
    """One output line ``(name,rank)``: no quoting, rank in Java's double text."""
    return F.concat(F.lit("("), _col(node_id), F.lit(","), _col(rank).cast("string"), F.lit(")"))
