"""Files that tasks write into, and read from, a folder that all executors share."""

from __future__ import annotations

import uuid

from pyarrow import fs


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder given as a URI or an absolute path."""
    return fs.FileSystem.from_uri(uri) if "://" in uri or uri.startswith("file:") else (fs.LocalFileSystem(), uri)


def new_file(uri: str, suffix: str) -> tuple[str, fs.FileSystem, str]:
    """Name, file system and path of a new file in a folder.

    Each attempt of a task takes a new name, and readers open only the files that the
    finished attempts have returned, so attempts that are lost or repeated do no harm.
    """
    system, path = open_folder(uri)
    system.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    return name, system, f"{path}/{name}"
