"""Files that tasks write to and read from shared storage."""

from __future__ import annotations

import io
import uuid

from ledgerlens.storage import open_input, open_output


def new_file(folder: str, suffix: str) -> str:
    """A path for one task attempt's file.

    Attempts never share a file. Callers list finished files in a table that
    Spark commits, so what a lost attempt left behind is never read.
    """
    return f"{folder}/{uuid.uuid4().hex}{suffix}"


def open_new(path: str) -> io.BufferedWriter:
    return io.BufferedWriter(open_output(path), 1 << 20)


def open_existing(path: str) -> io.BufferedReader:
    """A buffered, seekable reader of a local path or a file-system URI."""
    return open_input(path)
