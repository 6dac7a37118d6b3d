"""Bit-pack several small measures into one integer to reduce shuffle size.

After compression, each column that differs from the previous row takes space, even for small values.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tillweek.functions.amounts import AMOUNT_TYPE, TOTAL_TYPE, from_cents
from tillweek.functions.columns import any_of

_PACKED_COLUMN = "_packed"
_OVERFLOW_COLUMN = "_as_given"
_MAX_BITS = 63


def shuffle_packed(
    df: DataFrame,
    bit_widths: Mapping[str, int],
    shuffle: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``shuffle`` with each amount or count in ``bit_widths`` packed into that many bits.

    Packing is lossless: a row with a negative or oversized value carries its original measures.
    Packing is skipped if any measure has another type. ``shuffle`` must not read the measures.
    """
    if sum(bit_widths.values()) > _MAX_BITS:
        raise ValueError(
            f"Expected at most {_MAX_BITS} bits in all, but got {dict(bit_widths)}"
        )
    types = {name: df.schema[name].dataType for name in bit_widths}
    if any(
        dtype not in (AMOUNT_TYPE, TOTAL_TYPE, LongType()) for dtype in types.values()
    ):
        return shuffle(df)
    bit_fields = []
    overflow_checks = []
    restored = {}
    offset = 0
    for name, width in bit_widths.items():
        value = F.col(name)
        is_count = types[name] == LongType()
        mask = 2**width - 1
        in_range = value.between(
            0, mask - 1 if is_count else from_cents(F.lit(mask - 1))
        )
        int_value = value if is_count else (value * 100).cast("long")
        # Encoded values start at 1, reserving 0 for null or out-of-range values.
        bit_fields.append(
            F.shiftleft(F.when(in_range, int_value + 1).otherwise(0), offset)
        )
        overflow_checks.append(~in_range)
        encoded = F.shiftright(_PACKED_COLUMN, offset).bitwiseAND(mask)
        decoded = encoded - 1 if is_count else from_cents(encoded - 1)
        restored[name] = F.when(encoded > 0, decoded).otherwise(
            F.col(_OVERFLOW_COLUMN)[name]
        )
        offset += width
    packed_cols = {
        _OVERFLOW_COLUMN: F.when(any_of(overflow_checks), F.struct(*bit_widths)),
        _PACKED_COLUMN: reduce(Column.bitwiseOR, bit_fields),
    }
    return (
        shuffle(df.withColumns(packed_cols).drop(*bit_widths))
        .withColumns(restored)
        .drop(*packed_cols)
    )
