"""Run NumPy and Arrow code inside Spark tasks on chunks of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import frostdock
from frostdock.llm.arrays import lengths_to_offsets, run_starts
from frostdock.sources.scratch import ScratchDirectory

# Maps each column name to a list, NumPy array or Arrow array.
Columns = Mapping[str, Sequence | np.ndarray | pa.Array]

CHUNK_BYTES = 2 << 20
_BYTES_PER_ROW = 64
_LIBRARY_ARCHIVE = "frostdock-library.zip"

# Both Spark and Python hold each batch off-heap, so lower Spark's default limit of 64 MB.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "5500k"


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's record batches. It may yield any number of results."""
    to_table = _prepare_output_converter(df.sparkSession, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield from to_table(columns).to_batches()
        _release_memory()

    return df.mapInArrow(process_partition, schema)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    sized_by: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Split each partition with ``chunks`` and apply ``func`` to every chunk."""
    return map_partitions(
        df, lambda batches: map(func, chunks(batches, sized_by, chunk_bytes)), schema
    )


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Group by ``keys`` and apply ``func`` to each group. The caller must bound the group size."""
    to_table = _prepare_output_converter(df.sparkSession, schema)
    groups = df.groupBy(*keys)
    return groups.applyInArrow(
        lambda group: to_table(_apply_to_groups(func, group)), schema
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    key: str,
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Like ``map_groups``, but for two DataFrames cogrouped by ``key``."""
    to_table = _prepare_output_converter(left.sparkSession, schema)
    groups = left.groupBy(key).cogroup(right.groupBy(key))
    return groups.applyInArrow(
        lambda lhs, rhs: to_table(_apply_to_groups(func, lhs, rhs)), schema
    )


def chunks(
    batches: Iterable[pa.RecordBatch],
    sized_by: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches by row so each chunk, excluding its last row, is under ``chunk_bytes``."""
    for batch in batches:
        sizes = (
            pc.binary_length(batch[sized_by]).fill_null(0).to_numpy() + _BYTES_PER_ROW
        )
        starts = run_starts(lengths_to_offsets(sizes)[:-1] // chunk_bytes)
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack array slices into binary values, which Spark transfers without per-element work."""
    byte_offsets = offsets.astype(np.int64) * values.itemsize
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values.view(np.uint8))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def unpack_binary(
    packed: pa.Array | pa.ChunkedArray, dtype: np.typing.DTypeLike
) -> np.ndarray:
    """Unpack the binary values produced by ``pack_binary`` into one flat array."""
    return np.frombuffer(b"".join(packed.to_pylist()), dtype)


def utf8_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes and offsets of ``texts``, which must have no nulls."""
    texts = texts.cast(pa.large_string())
    if not len(texts):
        return b"", np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def _apply_to_groups(func: Callable[..., Columns], *groups: pa.Table) -> Columns:
    result = func(*groups)
    if sum(group.nbytes for group in groups) > CHUNK_BYTES:
        _release_memory()
    return result


def _release_memory() -> None:
    """Release unused memory to the OS, so reused workers do not retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _prepare_output_converter(
    spark: SparkSession, schema: str
) -> Callable[[Columns], pa.Table]:
    """Set up the executors and return a function that converts columns to an Arrow table.

    The table conforms to ``schema``, with missing columns filled with nulls.
    """
    _ship_library(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def to_table(columns: Columns) -> pa.Table:
        num_rows = len(next(iter(columns.values())))
        missing_fields = [field for field in arrow_schema if field.name not in columns]
        null_columns = {
            field.name: pa.nulls(num_rows, field.type) for field in missing_fields
        }
        return pa.table({**columns, **null_columns}, schema=arrow_schema)

    return to_table


def _ship_library(spark: SparkSession) -> None:
    """Ship this library to the executors once, unless it was already submitted as an archive."""
    sc = spark.sparkContext
    package_dir = Path(frostdock.__file__).parent
    if not package_dir.is_dir() or any(
        name.endswith(_LIBRARY_ARCHIVE) for name in sc.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.write(source, source.relative_to(package_dir.parent))
    scratch = ScratchDirectory(spark, "library")
    scratch.publish_bytes(_LIBRARY_ARCHIVE, buffer.getvalue())
    sc.addPyFile(f"{scratch.path}/{_LIBRARY_ARCHIVE}")
