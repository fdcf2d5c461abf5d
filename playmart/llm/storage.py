"""Binary files that tasks write to, and read from, storage shared by the cluster."""

from __future__ import annotations

import uuid

from pyarrow import fs


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI such as ``hdfs://...``, ``s3://...``, ``file:/...`` or of a plain absolute path."""
    return fs.FileSystem.from_uri("file://" + path[5:] if path.startswith("file:/") and not path.startswith("file://") else path)


def new_file(folder: str, name: str):
    """Open a file for writing under a name that no other attempt uses; returns its path and the stream.

    A repeated or speculative task writes a file of its own. Readers only open
    the files that a stored index names, and that index holds one attempt of each task.
    """
    path = f"{folder}/{name}-{uuid.uuid4().hex[:12]}"
    store, inner = locate(path)
    store.create_dir(inner.rpartition("/")[0], recursive=True)
    return path, store.open_output_stream(inner)


def open_file(path: str):
    """Open a file for random access."""
    store, inner = locate(path)
    return store.open_input_file(inner)
