"""Files that tasks open by path: local paths and file-system URIs (hdfs://, s3://, ...)."""

from __future__ import annotations

import io
import os


def _located(path: str):
    """The Arrow file system that holds ``path``, and the path inside it.

    Only scheme and host are parsed as a URI, so percent signs in names stay as they are.
    """
    from pyarrow import fs
    scheme, remote, rest = path.partition("://")
    if not remote:
        return fs.LocalFileSystem(), os.path.abspath(path.removeprefix("file:"))
    host, _, inner = rest.partition("/")
    if scheme == "file":
        return fs.LocalFileSystem(), f"/{inner}"
    filesystem, base = fs.FileSystem.from_uri(f"{scheme}://{host}/")
    return filesystem, f"{base.rstrip('/')}/{inner}"


def open_output(path: str):
    """A writable binary stream at ``path``; parent folders are created."""
    filesystem, inner = _located(path)
    filesystem.create_dir(inner.rsplit("/", 1)[0], recursive=True)
    return filesystem.open_output_stream(inner, compression=None)


def open_input(path: str) -> io.BufferedReader:
    """A buffered, seekable reader of the file at ``path``."""
    filesystem, inner = _located(path)
    return io.BufferedReader(filesystem.open_input_file(inner), 1 << 20)
