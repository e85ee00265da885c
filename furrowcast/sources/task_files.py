"""Files that tasks open themselves, through Arrow's file systems."""

import os
import posixpath
import re
import uuid

from pyarrow import fs


def resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The Arrow file system of an absolute URI, and the path within it."""
    if local := re.fullmatch(r"(?s)file:/*(/.*)", uri):
        return fs.LocalFileSystem(), local[1]
    if os.path.isabs(uri):
        return fs.LocalFileSystem(), uri
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def write_atomic(file_system: fs.FileSystem, path: str, content: bytes) -> None:
    """Write a file that gets its name only once it is complete, so a task can safely run twice."""
    unfinished = posixpath.join(posixpath.dirname(path), f".{uuid.uuid4().hex}.partial")
    with file_system.open_output_stream(unfinished) as file:
        file.write(content)
    file_system.move(unfinished, path)
