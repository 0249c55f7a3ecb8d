"""Binary files that tasks write to and read from the cluster's shared folder."""

from __future__ import annotations

import re
import uuid

import pyarrow as pa
from pyarrow import fs


def _located(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


def create(folder: str, suffix: str) -> tuple[str, pa.NativeFile]:
    """A new file in ``folder`` and its address.

    Every attempt of a task writes a file of its own name. Callers return the addresses as rows of
    a written table, so a file left by a lost attempt is in no list and is never read.
    """
    system, path = _located(folder)
    system.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    return f"{folder}/{name}", system.open_output_stream(f"{path}/{name}", compression=None)


def read(uri: str) -> pa.NativeFile:
    """The file at an address from ``create``, for sequential or random reads."""
    system, path = _located(uri)
    return system.open_input_file(path)
