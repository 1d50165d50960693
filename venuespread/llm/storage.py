"""Tables and files that a job writes to the shared folder while it runs."""

from __future__ import annotations

import os
import uuid

from pyarrow import fs
from pyspark.sql import DataFrame

from ..config import new_run_dir


DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saved(df: DataFrame, name: str, drop_shuffles: bool = False) -> DataFrame:
    """Write df under the shared folder and read it back.

    Later steps start from the written rows, so a lost executor costs no
    recomputation and every reader sees the same rows.  With drop_shuffles the
    rows shuffled for df leave the disks as soon as it is written.
    """
    path, conf = os.path.join(new_run_dir(df.sparkSession, name), "table"), df.sparkSession.conf
    before = conf.get(DROP_SHUFFLES)
    conf.set(DROP_SHUFFLES, str(drop_shuffles or before == "true").lower())
    try:
        df.write.parquet(path)
    finally:
        conf.set(DROP_SHUFFLES, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path inside it."""
    if "://" in path or path.startswith("file:"):
        return fs.FileSystem.from_uri(path if "://" in path else "file://" + path[len("file:"):])
    return fs.LocalFileSystem(), path


class SegmentWriter:
    """Writes one new file piece by piece, under a name no other task attempt uses.

    A task that is run again writes another file; only files named in a
    committed manifest are ever read.
    """

    def __init__(self, folder: str, suffix: str):
        self.path = f"{folder.rstrip('/')}/{uuid.uuid4().hex}{suffix}"
        system, inner = filesystem(self.path)
        system.create_dir(os.path.dirname(inner), recursive=True)
        self.stream, self.size = system.open_output_stream(inner, compression=None), 0

    def add(self, data: bytes) -> int:
        """Append data and return the offset at which it starts."""
        at = self.size
        self.stream.write(data)
        self.size += len(data)
        return at

    def close(self) -> None:
        self.stream.close()


def read_segment(path: str, offset: int, length: int) -> bytes:
    system, inner = filesystem(path)
    with system.open_input_file(inner) as source:
        return source.read_at(length, offset)
