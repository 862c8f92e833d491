"""Files that tasks write to and read from a shared folder, wherever it is stored."""

from __future__ import annotations

import posixpath
from contextlib import contextmanager

from pyarrow import fs


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    if path.startswith("file:/") and not path.startswith("file://"):
        path = path.removeprefix("file:")
    return fs.FileSystem.from_uri(path)


@contextmanager
def new_file(path: str):
    """A writable stream to a new file, whose folder is made if needed."""
    store, inner = locate(path)
    store.create_dir(posixpath.dirname(inner), recursive=True)
    with store.open_output_stream(inner, compression=None) as out:
        yield out


@contextmanager
def existing_file(path: str, start: int = 0):
    """A readable stream of a file from a byte on."""
    store, inner = locate(path)
    with store.open_input_file(inner) as file:
        file.seek(start)
        yield file
