"""A Spark data source that writes each row as a text file with a name of its own.

    spark.dataSource.register(ReportFiles)
    rows.write.format("report_files").mode("append").save(path)      # columns folder, name and text

Tasks write into a hidden folder of the job. Only when all have finished do the files move to their places, each in
one step, so a failed or repeated task leaves no report. (A task that outlives its failed job may leave the hidden
folder.) A file of the same name is replaced; others stay.
"""

from __future__ import annotations

import sys
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Row
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage
from pyspark.sql.types import StructType

# The classes travel with the tasks, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Files that are moved at a time.
MOVERS = 16


@dataclass
class Written(WriterCommitMessage):
    """The files of one task: where each was written, and its folder and name."""

    files: list[tuple[str, str, str]]


class ReportFiles(DataSource):
    @classmethod
    def name(cls) -> str:
        return "report_files"

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceWriter:
        if overwrite:
            raise ValueError("files are replaced by name: use mode 'append'")
        return ReportWriter(self.options["path"])


class ReportWriter(DataSourceWriter):
    def __init__(self, path: str) -> None:
        self.path, self.job = path.rstrip("/"), f".writing-{uuid.uuid4().hex}"

    def store(self) -> tuple[fs.FileSystem, str]:
        """The file system and the folder in it; ``path`` is a URI or an absolute path."""
        return fs.FileSystem.from_uri(self.path)

    def write(self, iterator: Iterator[Row]) -> Written:
        store, top = self.store()
        own, files = f"{top}/{self.job}/{uuid.uuid4().hex}", []
        store.create_dir(own)
        for row in iterator:
            at = f"{own}/{len(files)}"
            with store.open_output_stream(at) as out:
                out.write(row["text"].encode())
            files.append((at, row["folder"], row["name"]))
        return Written(files)

    def commit(self, messages: list[Written | None]) -> None:
        store, top = self.store()
        files = [file for message in messages if message for file in message.files]
        for folder in {folder for _, folder, _ in files}:
            store.create_dir(f"{top}/{folder}")
        with ThreadPoolExecutor(MOVERS) as pool:
            list(pool.map(lambda file: store.move(file[0], f"{top}/{file[1]}/{file[2]}"), files))
        self.abort(messages)

    def abort(self, messages: list[Written | None]) -> None:
        """Removes the job's hidden folder, with what is left in it."""
        store, top = self.store()
        if store.get_file_info(f"{top}/{self.job}").type == fs.FileType.Directory:
            store.delete_dir(f"{top}/{self.job}")
