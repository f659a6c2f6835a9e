"""Reading and writing small-record files from tasks, on any file system pyarrow knows."""

from __future__ import annotations

import uuid

from pyarrow import fs


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder, and the folder's path in it."""
    if "://" not in uri and uri.startswith("file:"):
        uri = uri[len("file:") :]
    return fs.FileSystem.from_uri(uri)


def write_once(uri: str, name: str, write) -> int:
    """Write a file under a temporary name and then move it into place; returns its size.

    A repeated or speculative task writes the same bytes, so whichever
    attempt moves last leaves the same file.
    """
    store, folder = open_store(uri)
    store.create_dir(folder, recursive=True)
    partial = f"{folder}/_{name}.{uuid.uuid4().hex[:8]}"
    with store.open_output_stream(partial) as out:
        write(out)
        size = out.tell()
    store.move(partial, f"{folder}/{name}")
    return size
