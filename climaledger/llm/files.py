"""Files that tasks write to the cluster's shared folder and read back.

Every attempt of a task writes under a name of its own and reports it in its
output row; only reported files count, so a lost or repeated attempt leaves at
worst a file that nobody reads.
"""

from __future__ import annotations

import re
import uuid

from pyarrow import fs


def open_fs(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder or file URI (local paths and ``file:/x`` included)."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


def write_new(folder: str, suffix: str, parts: list) -> str:
    """Write ``parts`` one after the other to a new file; return its URI."""
    uri = f"{folder}/{uuid.uuid4().hex}{suffix}"
    system, path = open_fs(uri)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    with system.open_output_stream(path) as out:
        for part in parts:
            out.write(part)
    return uri


def read_all(uri: str) -> bytes:
    system, path = open_fs(uri)
    with system.open_input_stream(path) as source:
        return source.read()
