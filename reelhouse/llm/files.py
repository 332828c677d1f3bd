"""Binary files that tasks write to, and read from, the cluster's shared storage."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from reelhouse.llm.columns import written
from reelhouse.session import work_folder


def storage(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a URI (file, hdfs, s3, gs) or of an absolute path."""
    return fs.FileSystem.from_uri(uri)


class Writer:
    """A new file in a folder, whose name no other task or attempt can take."""

    def __init__(self, folder: str, ending: str):
        self.store, path = storage(folder)
        self.store.create_dir(path, recursive=True)
        self.uri = f"{folder}/{uuid.uuid4().hex}{ending}"
        self.out = self.store.open_output_stream(storage(self.uri)[1], compression=None)

    def write(self, data: bytes) -> None:
        self.out.write(data)

    def close(self) -> None:
        self.out.close()


def read_stream(uri: str) -> pa.NativeFile:
    """The raw bytes of a file, from its start."""
    store, path = storage(uri)
    return store.open_input_stream(path, compression=None)


def write_files(rows: DataFrame, purpose: str, write: Callable[[str, Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: str) -> DataFrame:
    """Run ``write(folder, batches)`` in every task and return the table of files it reports.

    The table lists the files of finished tasks only. What a lost or repeated
    attempt left behind has another name and is never read.
    """
    folder = work_folder(rows.sparkSession, purpose)
    return written(rows.mapInArrow(lambda batches: write(folder, batches), schema), f"{purpose}-files")
