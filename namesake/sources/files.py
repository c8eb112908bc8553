"""File access from within Spark tasks, for formats that Spark cannot split."""

from __future__ import annotations

from urllib.parse import quote

from pyarrow import fs

from namesake.runtime import ship_to_executors


@ship_to_executors
def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path to an Arrow file system and the path within it."""
    scheme, _, fs_path = (
        ("file", "", path) if path.startswith("/") else path.partition(":")
    )
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + fs_path.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(fs_path, safe='/:@')}"
    )
