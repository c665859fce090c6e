"""End-to-end jobs over a folder of landed tables.

Every job takes ``(spark, base)`` where ``base`` holds one Parquet dataset per
table (``<base>/<table>.parquet``) and returns the result as a DataFrame.
Jobs that write tables do so under the session's shared scratch folder and
return what they read back.
"""

from __future__ import annotations


def table_path(base: str, table: str) -> str:
    """Where a landed table lives under ``base``."""
    return f"{base.rstrip('/')}/{table}.parquet"
