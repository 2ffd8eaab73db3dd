"""Files that tasks write themselves, below a folder that all executors share."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import SparkSession

from ledgerlens.session import ship_by_value

PIECE = 64 << 20  # bytes that one task copies, about


def file_system(path: str) -> tuple[pa.fs.FileSystem, str]:
    """The file system of ``path``; a URI with one slash gets the three it needs."""
    if path.startswith("file:/") and not path.startswith("file://"):
        path = "file://" + path.removeprefix("file:")
    return pa.fs.FileSystem.from_uri(path)


def is_mounted(path: str) -> bool:
    """Whether ``path`` is on a local or mounted disk, where a file can be written at several places at once."""
    return isinstance(file_system(path)[0], pa.fs.LocalFileSystem)


def _copy(target: str):
    def run(piece: tuple[str, int, int, int]) -> None:
        source, start, size, place = piece
        with open(source, "rb") as old, open(target, "r+b") as new:
            old.seek(start)
            new.seek(place)
            while size and (data := old.read(min(size, 1 << 22))):
                new.write(data)
                size -= len(data)
    return run


def join_files(spark: SparkSession, parts: list[str], target: str) -> None:
    """Join ``parts`` in order into the new file ``target``; tasks copy bounded pieces, each to its own place.

    All files are on a mounted disk (``is_mounted``).
    """
    place, pieces = 0, []
    for part in parts:
        size = os.path.getsize(part)
        pieces += [(part, start, min(PIECE, size - start), place + start) for start in range(0, size, PIECE)]
        place += size
    with open(target, "xb") as new:
        new.truncate(place)
    if pieces:
        tasks = max(spark.sparkContext.defaultParallelism, place // PIECE)
        spark.sparkContext.parallelize(pieces, min(len(pieces), tasks)).foreach(_copy(target))


ship_by_value(__name__)
