"""A text folder that shows the lines of a micro-batch all at once or not at all.

Programs that are no Spark readers (``tail``, log shippers) see whatever files a
folder holds, also those of a batch that fails half-way. Here tasks write to a
hidden folder, and one rename publishes what the successful ones wrote.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamArrowWriter, WriterCommitMessage
from pyspark.sql.streaming import StreamingQuery

from eventide.streaming.batches import batch_path
from eventide.streaming.sinks import CHECKPOINT_INTERVAL

#: Readers, Spark among them, skip folders whose names begin with an underscore.
HIDDEN = "_unpublished"


class PublishedLines(DataSource):
    """Sink for streams with one string column; the option ``path`` names the folder."""

    @classmethod
    def name(cls) -> str:
        return "published_lines"

    def streamWriter(self, schema, overwrite: bool) -> LineWriter:
        return LineWriter(self.options["path"])


@dataclass
class WrittenLines(WriterCommitMessage):
    """The file that a task wrote, None if it had no rows."""

    file: str | None


class LineWriter(DataSourceStreamArrowWriter):
    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenLines:
        files, root = FileSystem.from_uri(self.path)
        batches = (batch for batch in iterator if len(batch))
        first = next(batches, None)
        if first is None:
            return WrittenLines(None)
        files.create_dir(f"{root}/{HIDDEN}")
        name = f"{root}/{HIDDEN}/{uuid.uuid4().hex}.txt"
        with files.open_output_stream(name) as out:
            for batch in (first, *batches):
                out.write("".join(f"{line or ''}\n" for line in batch.column(0).to_pylist()).encode())
        return WrittenLines(name)

    def commit(self, messages: list[WrittenLines | None], batchId: int) -> None:
        files, root = FileSystem.from_uri(self.path)
        written = [m.file for m in messages if m and m.file]
        target = batch_path(root, batchId)
        files.create_dir(root)
        if files.get_file_info(target).type != FileType.NotFound:
            # Published before a failure kept the checkpoint from noting it; the rows are the same.
            self.abort(messages, batchId)
        elif written:
            whole = f"{root}/{HIDDEN}/{uuid.uuid4().hex}"
            files.create_dir(whole)
            for number, file in enumerate(written):
                files.move(file, f"{whole}/part-{number:05}.txt")
            files.move(whole, target)

    def abort(self, messages: list[WrittenLines | None], batchId: int) -> None:
        files, _ = FileSystem.from_uri(self.path)
        for message in messages:
            if message and message.file:
                files.delete_file(message.file)


def start_published_lines(stream: DataFrame, out: str, checkpoint: str, column: str = "line", *,
                          trigger: dict | None = None) -> StreamingQuery:
    """Write one text line per record; each micro-batch becomes visible as a whole, once.

    Null values give empty lines. ``out`` belongs to one checkpoint, since a
    batch id that it already holds counts as written. It must be on a file
    system that Arrow can open and that renames folders, such as HDFS or a
    shared disk. What a lost task leaves behind stays in the hidden folder.
    """
    stream.sparkSession.dataSource.register(PublishedLines)
    return (stream.select(F.col(column).cast("string").alias("value")).writeStream
            .format(PublishedLines.name()).option("path", out).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": CHECKPOINT_INTERVAL})).start())
