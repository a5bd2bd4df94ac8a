"""Hash and checksum expressions that let comparisons shuffle digests instead of full definitions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DIGEST_BYTES = 32
_TERM_LENGTH = 21

# A multiset checksum sums three 64-bit terms per element, each derived from a different third of its SHA-256.
CHECKSUM_TERMS = ("_term_0", "_term_1", "_term_2")


def sha256(value: Column | str) -> Column:
    """Return the SHA-256 of the bytes (UTF-8 for strings) as lowercase hex, or null for null input."""
    return F.sha2(value, 256)


def fingerprint(column: str) -> Column:
    """Reduce a string or binary column to at most 32 bytes for equality checks, keeping the column name.

    Values shorter than a digest are left unhashed; their length means they cannot collide with a digest.
    """
    is_short = F.octet_length(column) < _DIGEST_BYTES
    return (
        F.when(is_short, F.col(column).cast("binary"))
        .otherwise(F.unhex(sha256(column)))
        .alias(column)
    )


def row_digest(*columns: str) -> Column:
    """Return the SHA-256 of several string or binary columns.

    Values are length-prefixed to keep field boundaries unambiguous and to distinguish null from empty.
    """
    fields = []
    for column in columns:
        fields.append(
            F.concat_ws("", F.octet_length(column), F.lit(":")).cast("binary")
        )
        fields.append(F.coalesce(F.col(column).cast("binary"), F.lit(b"")))
    return sha256(F.concat(*fields))


def checksum_terms(digest_column: str) -> dict[str, Column]:
    """Return the terms that one element contributes to a multiset checksum, keyed by column name."""
    return {
        name: F.xxhash64(
            F.substring(digest_column, 1 + i * _TERM_LENGTH, _TERM_LENGTH)
        ).cast("decimal(28,0)")
        for i, name in enumerate(CHECKSUM_TERMS)
    }


def sum_checksum_terms() -> list[Column]:
    """Return aggregates that sum the checksum terms. The sums are order-independent and can be re-aggregated."""
    return [F.sum(name).alias(name) for name in CHECKSUM_TERMS]


def checksum() -> Column:
    """Compute a multiset checksum from its summed terms. Null sums represent the empty multiset."""
    return sha256(F.concat_ws(":", *CHECKSUM_TERMS))
