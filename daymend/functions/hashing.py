"""Row hashes and composite IDs built from nullable columns."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StructField

from daymend.functions.columns import column, to_comparable, is_comparable, quoted

_LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def row_hash(fields: Iterable[StructField], seed: int = 0) -> Column:
    """Compute a null-safe 64-bit hash of the given columns.

    Spark's hash functions skip nulls, so ``(null, 1)`` and ``(1, null)`` would collide. To avoid
    this, each atomic value is followed by a null indicator, and nested values are hashed as JSON.
    """
    hash_args, nested_cols = [str(seed)], []
    for field in fields:
        name, data_type = field.name, field.dataType
        if isinstance(data_type, AtomicType) and is_comparable(data_type):
            hash_args += [quoted(name), f"isnull({quoted(name)})"]
        else:
            nested_cols.append(to_comparable(column(name), data_type).alias(name))
    atomic_hash = F.expr(f"xxhash64({', '.join(hash_args)})")
    return (
        F.xxhash64(
            atomic_hash, F.to_json(F.struct(*nested_cols), _LOSSLESS_JSON_OPTIONS)
        )
        if nested_cols
        else atomic_hash
    )


def hashed_id(key_cols: Iterable[str]) -> Column:
    """Build a deterministic 64-character SHA-256 ID from the key column values.

    Values are serialized as a JSON array before hashing, which distinguishes null from an empty
    string and avoids collisions when a value contains a delimiter.
    """
    return F.sha2(
        F.to_json(F.array(*(column(key).cast("string") for key in key_cols))), 256
    )


def readable_id(key_cols: Iterable[str], separator: str = ":") -> Column:
    """Concatenate the key values with a separator, returning null if any value is null.

    Distinct keys can collide if any value other than the last contains the separator.
    """
    parts = [
        part
        for key in key_cols
        for part in (F.lit(separator), column(key).cast("string"))
    ]
    return F.concat(*parts[1:])
