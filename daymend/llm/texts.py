"""Process a text column in Arrow slices of bounded size.

Throughout the package, a word is a run of characters other than ASCII whitespace
(``\\x20`` and ``\\x09-\\x0D``), and a null text is treated as an empty string.
"""

import gc
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from daymend.functions.columns import column
from daymend.llm.arrays import lengths_to_offsets, sum_runs
from daymend.llm.memory import release_memory

SLICE_BYTES = 2**19

MeasureFn = Callable[[pa.Array], Mapping[str, Sequence]]


def text_or_empty(name: str) -> Column:
    """Return the named column as a string, with nulls replaced by the empty string."""
    return F.coalesce(column(name).cast("string"), F.lit(""))


def make_temp_column_name(prefix: str) -> str:
    """Return a unique temporary column name that will not collide with the caller's columns."""
    return f"{prefix}_{uuid.uuid4().hex}"


def iter_slices(values: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a string or binary array into even slices of about ``max_bytes``. A single value is never split."""
    offsets = lengths_to_offsets(pc.binary_length(values).to_numpy() + 8)
    byte_bounds = np.linspace(0, offsets[-1], -(-offsets[-1] // max_bytes) + 1)
    return (
        slice(start, stop)
        for start, stop in pairwise(
            np.unique(np.searchsorted(offsets, byte_bounds)).tolist()
        )
    )


def to_bytes_array(values: pa.Array) -> np.ndarray:
    """Convert a string or binary array to a NumPy array of Python ``bytes``."""
    return values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def translate_texts(texts: pa.Array, table: bytes) -> pa.Array:
    """Apply ``bytes.translate`` to non-null texts. The table must change only ASCII bytes."""
    return pa.array(
        [text.translate(table) for text in to_bytes_array(texts)], pa.binary()
    ).view(pa.string())


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a batch of texts, concatenated and dictionary-encoded as indices into a shared vocabulary."""

    codes: np.ndarray
    lengths: np.ndarray
    vocabulary: pa.Array


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split non-null texts into words. The vocabulary may contain the empty string, but no code refers to it."""
    parts = pc.ascii_split_whitespace(texts)
    encoded = parts.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    is_word = codes != pc.index(encoded.dictionary, "").as_py()
    return TokenizedTexts(
        codes[is_word],
        sum_runs(is_word, pc.list_value_length(parts).to_numpy()),
        encoded.dictionary,
    )


class BoundedCache(dict):
    """Memoize a function by its argument. Long keys are not cached, and the cache is cleared when full."""

    def __init__(
        self, compute: Callable, max_entries: int = 250_000, max_key_length: int = 64
    ):
        super().__init__()
        self._compute = compute
        self._max_entries = max_entries
        self._max_key_length = max_key_length

    def __missing__(self, key):
        value = self._compute(key)
        if len(key) <= self._max_key_length:
            if len(self) >= self._max_entries:
                self.clear()
            self[key] = value
        return value


def with_computed_columns(
    df: DataFrame,
    source: Column,
    setup_fn: Callable[[], MeasureFn],
    output_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns declared in ``output_ddl``, computed from a non-null string or binary expression.

    ``setup_fn`` runs once per task and returns a function that maps a slice of values to one
    sequence per output column. Only ``source`` leaves the JVM, and there is no shuffle. As with
    ``withColumn``, an existing column with the same name is replaced.
    """
    schema = StructType.fromDDL(output_ddl)
    fields = list(to_arrow_schema(schema))

    def compute_partition(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from compute_slices(batches, setup_fn())
        gc.collect()
        release_memory()

    def compute_slices(
        batches: Iterator[pa.Array], measure_fn: MeasureFn
    ) -> Iterator[pa.Array]:
        for values in batches:
            for row_slice in iter_slices(values, slice_bytes):
                results = measure_fn(values[row_slice])
                yield pa.StructArray.from_arrays(
                    [pa.array(results[f.name], f.type) for f in fields], fields=fields
                )

    # Mark the UDF as nondeterministic, or a filter on an output column would evaluate it a second time.
    compute_udf = F.arrow_udf(compute_partition, schema).asNondeterministic()
    temp_col = make_temp_column_name("measures")
    output_cols = {name: F.col(temp_col)[name] for name in schema.names}
    return (
        df.withColumn(temp_col, compute_udf(source))
        .withColumns(output_cols)
        .drop(temp_col)
    )
