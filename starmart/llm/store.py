"""Files that tasks write and read themselves, in storage that all executors share."""

from __future__ import annotations

import uuid

from pyarrow import fs


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder or file, given as a URI or an absolute path, and its path there."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri[5:].lstrip("/")
    return fs.FileSystem.from_uri(uri)


def fresh_file(folder: str, part: int, suffix: str) -> str:
    """A name that no other attempt at the same part uses.

    Readers go by the list of files that Spark committed, so a file left by a lost task is never read.
    """
    return f"{folder.rstrip('/')}/part-{part:05d}-{uuid.uuid4().hex}{suffix}"


def create_folder(folder: str) -> str:
    system, path = file_system(folder)
    system.create_dir(path, recursive=True)
    return folder
