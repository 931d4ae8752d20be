"""Hash-based expressions: deterministic pseudorandom numbers and group fingerprints."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    conv,
    sha2,
    shiftrightunsigned,
    substring,
    xxhash64,
)

from loadwright.functions.scalars import WIDE_INTEGER_TYPE

_HEX_DIGITS_PER_SLICE = 15
_SLICES = 3


def uniform(*cols: Column | str) -> Column:
    """Return a pseudorandom number in [0, 1) that depends only on ``cols``.

    Unlike ``rand``, it is stable across task retries and changes in row order or file layout.
    """
    return shiftrightunsigned(xxhash64(*cols), 11) / float(2**53)


def digest(text: Column | str) -> Column:
    """Return the SHA-256 hash of a serialized row, as expected by ``multiset_fingerprint``."""
    return sha2(text, 256)


def multiset_fingerprint(
    row_digest: Column, multiplicity: Column | None = None
) -> Column:
    """Aggregate a group into a 64-character fingerprint that matches for equal multisets of rows.

    It sums 180 bits of each row's digest. Sums are order-independent and allow partial aggregation
    before the shuffle, and unlike with XOR, duplicate rows don't cancel out.
    """
    sums = []
    for start in range(1, _SLICES * _HEX_DIGITS_PER_SLICE, _HEX_DIGITS_PER_SLICE):
        digest_slice = conv(substring(row_digest, start, _HEX_DIGITS_PER_SLICE), 16, 10)
        slice_value = digest_slice.cast("bigint").cast(WIDE_INTEGER_TYPE)
        sums.append(
            F.sum(
                slice_value if multiplicity is None else slice_value * multiplicity
            ).cast("string")
        )
    return digest(concat_ws(":", *sums))
