"""URL parts as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def url_host(c: Column | str) -> Column:
    """Text between '://' and the next '/', '?' or end, lower-cased; null when
    the text has no '://'."""
    u = _col(c)
    host = F.regexp_extract(u, r"://([^/?]*)", 1)
    return F.when(F.instr(u, "://") > 0, F.lower(host))


def url_path(c: Column | str) -> Column:
    """From the '/' after the host up to '?' or end; '/' when empty."""
    path = F.regexp_extract(_col(c), r"://[^/?]*([^?]*)", 1)
    return F.when(path == "", F.lit("/")).otherwise(path)


def url_query(c: Column | str) -> Column:
    """The text after the first '?', empty when there is none."""
    u = _col(c)
    pos = F.instr(u, "?")
    return F.when(pos > 0, u.substr(pos + 1, F.length(u))).otherwise(F.lit(""))
