"""Files that tasks write to and read from the folder all executors share.

Any file system that Arrow knows will do.  A file is named after its task
attempt, and only the names that successful tasks return are ever read, so a
repeated or abandoned task leaves nothing behind in the results.
"""

from __future__ import annotations

import re
import tempfile

import numpy as np
from pyarrow import fs
from pyspark import TaskContext


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI or plain path."""
    local = re.match(r"(?:file:)?/+(.*)", uri)
    return (fs.LocalFileSystem(), f"/{local[1]}") if local else fs.FileSystem.from_uri(uri)


def task_file(folder: str, number: int, ending: str) -> str:
    """A name for the ``number``-th file of the running task attempt."""
    context = TaskContext.get()
    return f"{folder}/part-{context.partitionId():06d}-{context.taskAttemptId()}-{number:04d}{ending}"


def write_file(uri: str, parts: list[bytes]) -> None:
    system, path = locate(uri)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    with system.open_output_stream(path, compression=None) as out:
        for part in parts:
            out.write(part)


def read_file(uri: str) -> bytes:
    system, path = locate(uri)
    with system.open_input_stream(path, compression=None) as source:
        return source.read()


def map_file(uri: str, dtype: np.dtype) -> np.ndarray:
    """The file as a memory-mapped array; one from afar is first copied to an unnamed local file."""
    system, path = locate(uri)
    if isinstance(system, fs.LocalFileSystem):
        return np.memmap(path, dtype, "r")
    with tempfile.TemporaryFile() as copy, system.open_input_stream(path, compression=None) as source:
        while part := source.read(1 << 24):
            copy.write(part)
        copy.flush()
        return np.memmap(copy, dtype, "r")
