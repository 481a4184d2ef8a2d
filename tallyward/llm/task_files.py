"""Helpers for files that Python tasks access directly, on local or shared storage."""

from __future__ import annotations

import os
import uuid

from pyarrow.fs import FileSystem, LocalFileSystem

_STAGING_PREFIX = ".draft-"


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a path or URI to a filesystem and the path within it."""
    if uri.startswith("file:"):
        return LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    if "://" not in uri:
        return LocalFileSystem(), os.path.abspath(uri)
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def make_staging_name(suffix: str) -> str:
    """Return a unique staging file name that readers skip, so output from a failed task attempt is never read."""
    return f"{_STAGING_PREFIX}{uuid.uuid4().hex}{suffix}"


def get_committed_name(staging_name: str) -> str:
    """Return the final name that a staging file gets once its job succeeds."""
    return staging_name.replace(_STAGING_PREFIX, "part-", 1)
