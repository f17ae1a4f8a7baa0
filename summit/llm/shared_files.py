"""Files that executors write to, and read from, the cluster's shared folder."""

from __future__ import annotations

import re

import pyarrow as pa
from pyarrow import fs


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a Hadoop-style URI or plain path."""
    if uri.startswith("/"):
        return fs.LocalFileSystem(), uri
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


def open_input(uri: str) -> pa.NativeFile:
    """Open a file for random access, memory-mapped where it is a local path."""
    system, path = open_folder(uri)
    if isinstance(system, fs.LocalFileSystem):
        return pa.memory_map(path)
    return system.open_input_file(path)
