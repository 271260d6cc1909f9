"""File access from executor tasks, where Spark's own file system layer is unavailable."""

import os
import re
from urllib.parse import quote

from pyarrow import fs


def mounted_path(location: str) -> str | None:
    """Return a local path that native libraries can open, or None if the location is remote."""
    scheme, _, rest = location.partition("://")
    if rest and scheme != "file":
        return None
    return os.path.abspath(re.sub(r"\Afile:/+", "/", location))


def open_storage(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a mounted path or URI to a file system and the path within it."""
    if path := mounted_path(location):
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(
        quote(re.sub(r"\As3a://", "s3://", location), safe="/:@")
    )


def read_bytes(location: str) -> bytes:
    """Read the entire contents of a file."""
    filesystem, path = open_storage(location)
    with filesystem.open_input_file(path) as stream:
        return stream.read()
