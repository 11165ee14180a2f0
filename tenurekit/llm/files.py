"""Files that tasks write into, and read from, the shared folder themselves.

A file gets its name only when it is whole: it is written under a temporary name
that no other attempt uses and then renamed.  Attempts at the same part write the
same bytes, so it doesn't matter which one comes last.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import fs


def _at(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


def make_folder(path: str) -> None:
    system, name = _at(path)
    system.create_dir(name, recursive=True)


@contextmanager
def committed(path: str) -> Iterator[fs.FileSystem]:
    """A stream whose bytes become the file ``path`` at the end, or nothing if the block fails."""
    system, name = _at(path)
    draft = f"{name}.{uuid.uuid4().hex}.tmp"
    with system.open_output_stream(draft, compression=None) as out:
        yield out
    system.move(draft, name)


def opened(path: str):
    system, name = _at(path)
    return system.open_input_stream(name, compression=None)


def read(path: str) -> bytes:
    with opened(path) as file:
        return file.read()
