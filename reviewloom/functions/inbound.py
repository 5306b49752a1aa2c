"""The inbound file-name test applied before a file is loaded."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted uploads live under this prefix and carry this suffix (both case-sensitive).
INBOUND_PREFIX = "elt-inbound/"
INBOUND_SUFFIX = ".json"


def is_accepted_file(name: Column | str, prefix: str = INBOUND_PREFIX, suffix: str = INBOUND_SUFFIX) -> Column:
    """True when the object path starts with ``prefix`` and ends with ``suffix``.

    Nested folders pass; ``.JSON``, ``.json.gz`` and other prefixes fail. The
    prefix test is pushed into Parquet scans as a ``StringStartsWith`` filter.
    """
    col = F.col(name) if isinstance(name, str) else name
    return col.startswith(prefix) & col.endswith(suffix)
