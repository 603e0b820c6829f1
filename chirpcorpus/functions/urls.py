"""URL expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Host part of an absolute URL: after ``://``, up to ``/``, ``?``, ``#`` or the end.
_AUTHORITY = r"://([^/?#]*)"


def url_host(url: Column) -> Column:
    """Lower-cased host of ``url`` with one leading ``www.`` and any port removed.

    Returns NULL when the URL has no ``://``.
    """
    authority = F.when(url.contains("://"), F.regexp_extract(url, _AUTHORITY, 1))
    host = F.regexp_replace(F.lower(authority), r":\d*$", "")
    return F.regexp_replace(host, r"^www\.", "")
