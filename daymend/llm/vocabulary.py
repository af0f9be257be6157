"""Word counts and ids for a training corpus, stored in shards that tasks memory-map."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from daymend.llm.blocks import (
    Lookup,
    serve_requests_from_files,
    assign_ids_by_frequency,
    aggregate_requests,
)
from daymend.llm.shared_files import (
    open_arrow_reader,
    arrow_writer,
    make_attempt_filename,
)


def write_vocabulary(requests: DataFrame, num_shards: int, directory: str) -> DataFrame:
    """Sum the word counts in ``requests`` and write them to shard files, with ids starting at 1.

    Returns the ``file`` name and ``n_words`` of each non-empty ``shard``. The files are written when
    the result is evaluated, so the caller must materialize it.
    """

    def write_shard(shard_requests: pa.Table) -> pa.Table:
        shard = shard_requests["shard"][0].as_py()
        (hashes,), counts, _, _ = aggregate_requests(shard_requests)
        words = pa.record_batch(
            {
                "hash": hashes,
                "count": counts,
                "id": assign_ids_by_frequency(counts, shard, num_shards) + 1,
            }
        )
        filename = make_attempt_filename(f"words-{shard:06}")
        with arrow_writer(f"{directory}/{filename}", words.schema) as writer:
            writer.write_batch(words)
        return pa.table(
            {
                "shard": [shard],
                "file": [filename],
                "n_words": [np.count_nonzero(counts)],
            }
        )

    return requests.groupBy("shard").applyInArrow(
        write_shard, "shard long, file string, n_words long"
    )


def look_up_words(
    requests: DataFrame, shard_files: DataFrame, directory: str
) -> DataFrame:
    """Look up the count and id of each requested word. Both are 0 for an out-of-vocabulary word."""
    return serve_requests_from_files(requests, shard_files, directory, _open_shard)


def _open_shard(location: str | None) -> Lookup:
    """Return the lookup function for a shard. A shard without a file treats every word as unknown."""
    columns = (
        open_arrow_reader(location).get_batch(0).columns
        if location
        else [pa.array([0])] * 3
    )
    hashes, *value_arrays = (array.to_numpy() for array in columns)

    def look_up(keys: list[np.ndarray]) -> list[np.ndarray]:
        positions = np.minimum(np.searchsorted(hashes, keys[0]), len(hashes) - 1)
        return [
            np.where(hashes[positions] == keys[0], values[positions], 0)
            for values in value_arrays
        ]

    return look_up
