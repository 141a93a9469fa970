"""Binary files in shared storage, written and read inside tasks.

Paths may be local folders that all executors share or any address that Arrow's
file systems open. Every task attempt writes under a name of its own, and only
the files named in a stage's committed output count, so lost executors and
repeated attempts leave nothing wrong behind.
"""

from __future__ import annotations

from uuid import uuid4

import pyarrow.fs as pafs


def open_fs(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a path or address, and the path inside it."""
    return pafs.FileSystem.from_uri(path) if ":" in path.split("/")[0] else (pafs.LocalFileSystem(), path)


def create(folder: str, suffix: str) -> tuple[str, pafs.FileSystem, object]:
    """A new file with a unique name in ``folder``: its path, file system and stream."""
    path = f"{folder}/{uuid4().hex}{suffix}"
    fs, inner = open_fs(path)
    fs.create_dir(inner.rpartition("/")[0], recursive=True)
    return path, fs, fs.open_output_stream(inner, compression=None)
