"""Set fingerprints for comparing track lists without collecting them.

A fingerprint is the set's size and the XOR of its members' 128-bit hashes. It is order-independent
and aggregated map-side, so a set of any size takes 24 bytes. Members must be distinct.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def member_hashes(*cols: Column | str) -> list[Column]:
    """Return a member's 128-bit hash as two 64-bit columns, ``high`` and ``low``."""
    return [F.xxhash64(F.lit(half), *cols).alias(half) for half in ("high", "low")]


def set_fingerprint() -> Column:
    """Aggregate rows of :func:`member_hashes` into a set fingerprint."""
    return F.struct(
        F.count("*").alias("size"),
        F.bit_xor("high").alias("high"),
        F.bit_xor("low").alias("low"),
    )


def array_fingerprint(members: Column) -> Column:
    """Compute the set fingerprint from an array of :func:`member_hashes` structs."""

    def xor_hashes(half: str) -> Column:
        zero = F.lit(0).cast("bigint")
        return F.aggregate(members[half], zero, lambda acc, x: acc.bitwiseXOR(x)).alias(
            half
        )

    return F.struct(
        F.size(members).cast("bigint").alias("size"),
        xor_hashes("high"),
        xor_hashes("low"),
    )


def minhash_signature(member: Column | str, num_hashes: int) -> Column:
    """Aggregate a set into its MinHash signature.

    Two signatures match at each position with probability equal to the sets' Jaccard similarity.
    """
    return F.array(
        *(F.min(F.xxhash64(F.lit(seed), member)) for seed in range(num_hashes))
    )
