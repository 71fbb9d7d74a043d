"""The site of a page: the host of its URL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def url_host(url: Column | str) -> Column:
    """Host of a URL parsed as an RFC 2396 URI with a server-based authority.

    User info, port, path, query and fragment are removed; case, a leading
    ``www.``, a trailing dot and IPv6 brackets are kept.  The result is null
    when the URL does not parse (a space or angle bracket, for example), has
    no authority (``dns:...``), or its host is not a valid name (an
    underscore or a non-ASCII letter).  Runs inside the JVM, per row.
    """
    col = F.col(url) if isinstance(url, str) else url
    return F.try_parse_url(col, F.lit("HOST"))
