"""Extract URL components without decoding them. The host retains any port or user name."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def url_host(url: Column | str) -> Column:
    """Return the ASCII-lowercased host between the first ``://`` and ``/``, ``?`` or ``#``. Empty if absent."""
    host = F.coalesce(F.regexp_extract(url, _HOST_AND_PATH, 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column | str) -> Column:
    """Return the path between the host and ``?`` or ``#``. Empty if the URL is null or has no ``://``."""
    return F.coalesce(F.regexp_extract(url, _HOST_AND_PATH, 2), F.lit(""))
