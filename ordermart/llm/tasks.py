"""Utilities for running numpy code in Spark tasks: code distribution, bounded batching and shared file I/O."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import lru_cache
from itertools import batched, pairwise
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordermart import files
from ordermart.scratch import get_shared_root

Batches = Iterator[pa.RecordBatch]
Kept = TypeVar("Kept")

_PACKAGE_DIR = Path(files.__file__).parent
_ROW_BATCH_SIZE = 256
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@lru_cache(maxsize=1)
def prepare_session(spark: SparkSession) -> None:
    """Ship this package to the executors and set a small Arrow batch size unless one is already configured.

    Shipping is skipped if the package was submitted as an archive, since the executors already have it.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, "8m")
    if not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    path = f"{files.create_temp_dir(spark, get_shared_root(spark))}/{_PACKAGE_DIR.name}-{uuid.uuid4().hex}.zip"
    files.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(files.qualify_path(spark, path))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow`` after making this package importable on the executors."""
    prepare_session(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_rows(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Flat-map ``func`` over the rows, passing columns as keyword arguments and emitting small Arrow batches."""
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def process_partition(batches: Batches) -> Batches:
        slices = (
            batch[i : i + _ROW_BATCH_SIZE]
            for batch in batches
            for i in range(0, len(batch), _ROW_BATCH_SIZE)
        )
        results = (
            result
            for chunk in slices
            for row in chunk.to_pylist()
            for result in func(**row)
        )
        for chunk in batched(results, _ROW_BATCH_SIZE):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))

    return map_batches(df, process_partition, schema)


def make_scoring_udf(
    spark: SparkSession, score: Callable[[pa.Array], np.ndarray]
) -> Callable[[Column | str], Column]:
    """Broadcast the ``score`` function of a fixed-size model and wrap it in a UDF. Null text is treated as empty."""
    prepare_session(spark)
    broadcast_scorer = spark.sparkContext.broadcast(score)

    @arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        release_worker_memory()
        chunk_scores = [
            broadcast_scorer.value(texts[row_slice])
            for row_slice in slice_by_bytes(texts, 2 << 20)
        ]
        return pa.array(np.concatenate([np.empty(0), *chunk_scores]))

    return lambda text: score_texts(coalesce(make_valid_utf8(text), lit("")))


@lru_cache(maxsize=1)
def kept_in_worker(factory: Callable[[str], Kept], argument: str) -> Kept:
    """Cache ``factory(argument)`` across tasks in this Python worker until ``release_worker_memory`` clears it."""
    return factory(argument)


def release_worker_memory() -> None:
    """Free the cached object and unused Arrow memory left in this Python worker by earlier jobs."""
    kept_in_worker.cache_clear()
    pa.default_memory_pool().release_unused()


def slice_by_bytes(texts: pa.Array, target_bytes: int) -> list[slice]:
    """Return row slices of about ``target_bytes`` each. An oversized text is never split."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // target_bytes, prepend=-1)
    )
    return [
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(texts)])
    ]


def iter_text_batches(
    batches: Batches, target_bytes: int
) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Yield document ids and texts in chunks of about ``target_bytes``."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], target_bytes):
            yield batch["doc_id"][row_slice].to_numpy(), batch["text"][row_slice]


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Batches:
    """Rebatch rows so that no key spans two batches. The input must be sorted by the numeric ``key`` column."""
    pending = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start:
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        elif pending and pending[-1][key][-1].as_py() != keys[0]:
            yield pa.concat_batches(pending)
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def prepare_output_dir(spark: SparkSession, output_dir: str) -> str:
    """Create the output directory if needed and return its URI for use in tasks. Raise if it is not empty."""
    if files.list_directory(spark, output_dir):
        raise FileExistsError(f"{output_dir} is not empty")
    files.ensure_directory(spark, output_dir)
    return files.to_uri(spark, output_dir)


def open_input(uri: str) -> pa.NativeFile:
    """Open a file on shared storage for random-access reads."""
    file_system, path = FileSystem.from_uri(uri)
    return file_system.open_input_file(path)


@contextmanager
def open_output(folder_uri: str, name: str) -> Iterator[pa.NativeFile]:
    """Open a temporary file on shared storage and rename it on success, so a retried task overwrites its output."""
    file_system, output_dir = FileSystem.from_uri(folder_uri)
    temp_path = f"{output_dir}/.{name}.{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    file_system.move(temp_path, f"{output_dir}/{name}")
