"""Stable surrogate keys.

A surrogate id is a pure function of the natural key, so every build gives a
natural key the same id, ids of different builds can be compared, and a
foreign key can be derived from the child's own natural values without a join
to the parent. The id is the first 60 bits of the MD5 of an unambiguous
encoding of the key parts (each part as ``<length>:<text>``, ``-`` for null),
so ``('a', null)`` and ``(null, 'a')`` differ. Collisions would surface as
primary-key duplicates in the model's validation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_text(*parts: Column) -> Column:
    encoded = []
    for p in parts:
        s = p.cast("string")
        encoded.append(F.coalesce(F.concat(F.length(s).cast("string"), F.lit(":"), s), F.lit("-")))
    return F.concat_ws(",", *encoded)


def surrogate_key(*parts: Column | str) -> Column:
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    return F.conv(F.substring(F.md5(key_text(*cols)), 1, 15), 16, 10).cast("long")


#: Keys that every task may hold.
BROADCAST_KEYS = 2_000_000


def few_keys(keys: DataFrame) -> DataFrame:
    """``keys``, sent to every task if they are few, so that the rows that they are looked up for aren't shuffled."""
    return F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys
