"""Files of the cluster's shared folder, opened from Python tasks."""

from __future__ import annotations

from pyarrow import fs


def filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI and the path within it."""
    if "://" not in uri or uri.startswith("file:"):
        path = uri.removeprefix("file:")
        return fs.LocalFileSystem(), "/" + path.lstrip("/") if uri.startswith("file:") else path
    return fs.FileSystem.from_uri(uri)
