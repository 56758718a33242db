"""Compact binary encoding of string ids, since shuffle compression does not shrink hex digits."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    length,
    lit,
    lower,
    replace,
    substring,
    unhex,
    when,
)

from feedops.functions.columns import ColumnOrName, column

_UUID_PATTERN = r"\A[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"
_UUID_BYTES = 16
_UUID_GROUPS = ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))

# Makes non-UUID ids longer than a packed UUID, so the two encodings cannot collide.
_PADDING = bytes(_UUID_BYTES + 1)


def pack_id(id_col: ColumnOrName) -> Column:
    """Encode a string id as binary without collisions. A lowercase UUID takes only 16 bytes."""
    id_col = column(id_col)
    uuid_bytes = unhex(replace(id_col, lit("-")))
    return when(id_col.rlike(_UUID_PATTERN), uuid_bytes).otherwise(
        concat(id_col.cast("binary"), lit(_PADDING))
    )


def unpack_id(packed: ColumnOrName) -> Column:
    """Decode the output of `pack_id` back to the original string id."""
    hex_digits = lower(F.hex(packed))
    num_bytes = length(packed)
    uuid = concat_ws("-", *[hex_digits.substr(*group) for group in _UUID_GROUPS])
    non_uuid = substring(packed, 1, num_bytes - len(_PADDING)).cast("string")
    return when(num_bytes == _UUID_BYTES, uuid).otherwise(non_uuid)


def apply_with_packed_id(
    transform: Callable[..., DataFrame], *dfs: DataFrame, key: str = "id"
) -> DataFrame:
    """Run `transform(*dfs)` with the string column `key` packed, then unpack it in the result.

    `transform` must preserve `key` and use it only as a grouping or join key.
    """
    result = transform(*[df.withColumn(key, pack_id(key)) for df in dfs])
    return result.withColumn(key, unpack_id(key))
