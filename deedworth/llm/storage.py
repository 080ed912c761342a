"""Direct file I/O from tasks, for formats that Spark has no writer for.

Each task attempt writes to unique file names and reports them in its output, which Spark commits for only one
attempt. A lost executor can therefore leave an orphaned file behind, but every reported file is complete.
"""

import string
import uuid
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext


def generate_unique_name() -> str:
    """Return a file name, without an extension, that is unique across tasks and attempts."""
    return f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}"


def create(folder_uri: str, name: str) -> pa.NativeFile:
    """Open a new file for writing."""
    file_system, folder = _resolve_filesystem(folder_uri)
    file_system.create_dir(folder)
    return file_system.open_output_stream(f"{folder}/{name}", compression=None)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, path = _resolve_filesystem(uri)
    return file_system.open_input_file(path)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the PyArrow filesystem and path for a Spark URI, which may use non-ASCII characters or ``s3a://``."""
    return FileSystem.from_uri(
        quote(uri, safe=string.punctuation).replace("s3a://", "s3://", 1)
    )
