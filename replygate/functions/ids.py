"""Deterministic identifiers that are stable across task retries and job reruns."""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, lit, regexp_replace, sha2


def stable_uuid(namespace: str, key: Column | str) -> Column:
    """Return a deterministic UUID in version 4 format, derived from a hash of the namespace and key."""
    digest = sha2(concat_ws("/", lit(namespace), key), 256)
    return regexp_replace(
        digest, "^(.{8})(.{4})(.{3})(.{3})(.{12}).*", "$1-$2-4$3-a$4-$5"
    )
