"""Publishes a directory only once it is fully written, so that a failed write leaves the previous version intact.

The new version is written under ``_staging`` next to the target and then swapped in by rename. The previous one is
archived under ``_replaced`` with a version number until a retention policy removes it; another run's output is never
deleted here. Parquet readers ignore both because of the leading underscore. Only one writer at a time may publish to a path.
"""

import posixpath
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from gridshare.sources.files import discarded_on_error, exists, glob, move

STAGING = "_staging"
REPLACED = "_replaced"


@contextmanager
def publishing(spark: SparkSession, path: str, replace: bool = True) -> Iterator[str]:
    """Yield an empty staging directory and publish it to ``path`` if the ``with`` block succeeds."""
    _finish_swap(spark, path)
    if not replace and exists(spark, path):
        raise FileExistsError(f"{path} exists already")
    with discarded_on_error(spark, _sibling_path(path, STAGING)) as staging_dir:
        yield staging_dir
        try:
            if replace and exists(spark, path):
                move(spark, path, _outgoing_path(path))
            move(spark, staging_dir, path)
        finally:
            _finish_swap(spark, path)


def resolve_published_path(spark: SparkSession, path: str) -> str:
    """Return the location to read ``path`` from, falling back to the outgoing version during an unfinished swap."""
    return (
        path
        if exists(spark, path) or not exists(spark, _outgoing_path(path))
        else _outgoing_path(path)
    )


def list_previous_versions(spark: SparkSession, path: str) -> list[str]:
    """List the archived versions of ``path``, oldest first."""
    return glob(spark, f"{_sibling_path(path, REPLACED)}/[0-9]*")


def _sibling_path(path: str, area: str) -> str:
    parent, name = posixpath.split(path.rstrip("/"))
    return posixpath.join(parent, area, name)


def _outgoing_path(path: str) -> str:
    return f"{_sibling_path(path, REPLACED)}/outgoing"


def _finish_swap(spark: SparkSession, path: str) -> None:
    """Archive the outgoing version if the new one is in place; otherwise roll back to it."""
    if exists(spark, _outgoing_path(path)):
        version = (
            max(
                (
                    int(posixpath.basename(folder))
                    for folder in list_previous_versions(spark, path)
                ),
                default=0,
            )
            + 1
        )
        move(
            spark,
            _outgoing_path(path),
            (
                f"{_sibling_path(path, REPLACED)}/{version:06d}"
                if exists(spark, path)
                else path
            ),
        )
