"""Keyed first-arrival selection for landing streams.

A landing stream carries every landing of every path. Where later steps need each path as soon
as it lands, its first row is kept and the key remembered in checkpointed state: within a
micro-batch the least row wins, and a key seen in an earlier batch emits nothing.
Spark remembers the keys itself but can't sort the rows of a stream, so the least rows of a
micro-batch are chosen in Python, many keys at once. The rows should be narrow, without
document texts.
"""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from jobsift.session import ship_by_value

ship_by_value(__name__)


def _least_rows(key: list[str], order: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Task that leaves one row of each key in its partition: the least by ``order``, NULL last."""

    def least(rows: pa.Table) -> pa.Table:
        sorted_rows = pc.sort_indices(rows, [(name, "ascending") for name in order])
        keys = rows.select(key).take(sorted_rows).append_column("__row", sorted_rows)
        # Only a single thread keeps the order that "first" goes by.
        firsts = keys.group_by(key, use_threads=False).aggregate([("__row", "first")])
        return rows.take(firsts["__row_first"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Repeats leave each batch at once, so a key with many rows doesn't fill the memory.
        found = [least(pa.Table.from_batches([batch])) for batch in batches]
        if found:
            yield from least(pa.concat_tables(found)).to_batches()

    return run


def keep_first(stream: DataFrame, key: str | list[str], order: Sequence[str]) -> DataFrame:
    """First row per ``key`` across the whole stream, least ``order`` first within a batch."""
    key = [key] if isinstance(key, str) else list(key)
    least = stream.repartition(*key).mapInArrow(_least_rows(key, list(order)), stream.schema)
    return least.dropDuplicates(key)
