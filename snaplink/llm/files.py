"""Files that tasks write and read themselves, on any file system that pyarrow knows."""

from __future__ import annotations

import re

from pyarrow import fs


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder given by path or URI."""
    folder = re.sub(r"^file:/+", "/", folder)
    return (fs.LocalFileSystem(), folder) if folder.startswith("/") else fs.FileSystem.from_uri(folder)
