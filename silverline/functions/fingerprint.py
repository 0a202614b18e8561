"""Row fingerprints used by change detection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The lead columns whose change makes an update, in hashing order.
TRACKED_LEAD_COLUMNS = ("FirstName", "LastName", "Company", "Email", "Phone", "Status")
# Text placed between values before hashing.
FINGERPRINT_SEPARATOR = "||"


def row_fingerprint(columns: Sequence[str] = TRACKED_LEAD_COLUMNS, separator: str = FINGERPRINT_SEPARATOR) -> Column:
    """Lower-case SHA-256 hex of the values joined by ``separator``.

    NULL values are skipped together with their separator, so the fingerprint
    is never NULL, and a value moving into a neighbouring NULL column keeps it.
    """
    return F.sha2(F.concat_ws(separator, *[F.col(c) for c in columns]), 256)
