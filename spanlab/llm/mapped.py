"""Share objects backed by large arrays between tasks through memory-mapped files.

All tasks on a machine share one copy of the arrays in the page cache, and the arrays' total size
may exceed the machine's memory.
"""

import pickle
import uuid
from collections.abc import Callable, Sequence
from typing import Any

import pyarrow as pa
from pyspark import SparkFiles, cloudpickle
from pyspark.sql import SparkSession

from spanlab.sources.filesystem import open_store

MOUNTED = "file:"


def write_mmap_object(value: Any, folder_uri: str) -> str:
    """Serialize ``value`` from a task to a unique file in a shared folder and return its name."""
    buffers, name = [], f"{uuid.uuid4().hex}.arrow"
    pickled = cloudpickle.dumps(value, protocol=5, buffer_callback=buffers.append)
    # Use one column per array, because Arrow aligns columns but not the values within a column.
    columns = [
        pa.array([bytes(buffer)], pa.large_binary()) for buffer in (pickled, *buffers)
    ]
    batch = pa.record_batch(columns, list(map(str, range(len(columns)))))
    fs, folder = open_store(folder_uri)
    fs.create_dir(folder)
    with fs.open_output_stream(f"{folder}/{name}") as file:
        with pa.ipc.new_file(file, batch.schema) as writer:
            writer.write(batch)
    return name


def make_mmap_loader(
    spark: SparkSession, folder_uri: str, names: Sequence[str]
) -> Callable[[], list]:
    """Return a function that loads the objects in a task. Remote files are fetched by Spark."""
    if folder_uri.startswith(MOUNTED):
        return lambda: [
            _load_mmap_object(f"{open_store(folder_uri)[1]}/{name}") for name in names
        ]
    for name in names:
        spark.sparkContext.addFile(f"{folder_uri}/{name}")
    return lambda: [_load_mmap_object(SparkFiles.get(name)) for name in names]


def _load_mmap_object(path: str) -> Any:
    batch = pa.ipc.open_file(pa.memory_map(path)).get_batch(0)
    pickled, *buffers = (column[0].as_buffer() for column in batch.columns)
    return pickle.loads(pickled, buffers=buffers)
