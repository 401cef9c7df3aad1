"""File-system access for metadata steps (markers, listings, streamed reads inside tasks)."""

from __future__ import annotations

import os

from pyarrow import fs as pafs


def filesystem(path: str) -> tuple[pafs.FileSystem, str]:
    """Filesystem and path for a location: plain local paths, ``file:`` URIs and other URIs."""
    if path.startswith("file:") and not path.startswith("file://"):
        path = "file://" + path[len("file:"):]
    elif "://" not in path:
        path = "file://" + os.path.abspath(path)
    return pafs.FileSystem.from_uri(path)
