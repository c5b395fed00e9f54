"""Content keys for trips.

No raw layout carries a trip id, so a trip's identity is the SHA-256 of its
identifying fields joined by ``|``.  ``concat_ws`` skips NULL parts, so rows
that differ only by a missing field can share a key; deduplication then keeps
one of them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_SEPARATOR = "|"


def content_key(*parts: Column) -> Column:
    """Lower-hex SHA-256 of the parts as text, joined by ``|``, NULL parts skipped."""
    return F.sha2(F.concat_ws(KEY_SEPARATOR, *[p.cast("string") for p in parts]), 256)
