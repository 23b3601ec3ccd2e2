"""Use binary Golay codewords as anchor points for 64-bit fingerprints.

The Golay code is perfect: every 23-bit word is within Hamming distance 3 of exactly one of its
4,096 codewords, so no smaller covering set exists. Fingerprints are assigned by their low 23 bits;
a code over all 64 bits would require thousands of replicas per fingerprint.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CODE_LENGTH = 23
CHECK_BITS = 11
COVERING_RADIUS = 3
# The generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b110001110101


def replicate_to_anchors(fingerprints: DataFrame, threshold: int) -> DataFrame:
    """Replicate each ``fingerprint`` to every ``anchor`` within ``COVERING_RADIUS + threshold``.

    ``resident`` flags the single anchor that covers the fingerprint. By the triangle inequality,
    every fingerprint within Hamming distance ``threshold`` of it is also sent to that anchor.
    """
    # One row per syndrome, with fewer than 2**23 offsets in total.
    offsets = fingerprints.sparkSession.createDataFrame(
        _offsets(COVERING_RADIUS + threshold)
    )
    syndrome_sql = " + ".join(
        f"(bit_count(fingerprint & {mask}) & 1) * {2**bit}"
        for bit, mask in enumerate(_parity_checks())
    )
    return (
        fingerprints.withColumn("syndrome", F.expr(syndrome_sql))
        .join(F.broadcast(offsets), "syndrome")
        .select("fingerprint", F.explode("offsets").alias("offset"))
        .select(
            "fingerprint",
            F.expr(f"int(fingerprint & {2**CODE_LENGTH - 1}) ^ offset").alias("anchor"),
            (F.bit_count("offset") <= COVERING_RADIUS).alias("resident"),
        )
    )


def _parity_checks() -> list[int]:
    """Return the parity-check masks that compute a word's syndrome (the word modulo the generator)."""
    remainders = [1]
    while len(remainders) < CODE_LENGTH:
        shifted = remainders[-1] << 1
        remainders.append(shifted ^ GENERATOR if shifted >> CHECK_BITS else shifted)
    return [
        sum(
            (remainder >> bit & 1) << position
            for position, remainder in enumerate(remainders)
        )
        for bit in range(CHECK_BITS)
    ]


def _offsets(radius: int) -> pa.Table:
    """Return, per syndrome, the XOR masks with at most ``radius`` set bits that give a codeword."""
    error_patterns = np.zeros(1, np.int32)
    for position in range(CODE_LENGTH):
        error_patterns = np.append(
            error_patterns,
            error_patterns[np.bitwise_count(error_patterns) < radius] | 1 << position,
        )
    syndromes = sum(
        (np.bitwise_count(error_patterns & mask) & 1).astype(np.int32) << bit
        for bit, mask in enumerate(_parity_checks())
    )
    grouped = pa.table({"syndrome": syndromes, "offset": error_patterns}).group_by(
        "syndrome"
    )
    return grouped.aggregate([("offset", "list")]).rename_columns(
        {"offset_list": "offsets"}
    )
