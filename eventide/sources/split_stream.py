"""A streaming source of split positions, with one offset for each split.

The offset that a checkpoint saves is a map from split to the next position, so
splits advance unevenly and each resumes at its own place. The source yields
positions only; numbers follow from them by column expressions
(:mod:`eventide.functions.lcg`).
"""

from __future__ import annotations

import json
import time
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

#: Positions that one task reads of one split.
BLOCK = 1 << 20
_ROWS = 1 << 16


class SplitPositions(DataSource):
    """Rows ``split_idx, seq`` of the splits in the option ``starts``.

    ``starts`` is a JSON object from split number to first position and ``end``
    the position that every split stops before. With ``rate``, each split has
    that many new positions a second since ``since`` (epoch seconds).
    """

    @classmethod
    def name(cls) -> str:
        return "split_positions"

    def schema(self) -> str:
        return "split_idx int, seq long"

    def streamReader(self, schema) -> DataSourceStreamReader:
        return SplitReader(dict(self.options))


class SplitReader(DataSourceStreamReader):
    def __init__(self, options: dict[str, str]):
        self.starts = {split: int(at) for split, at in json.loads(options["starts"]).items()}
        self.end = int(options["end"])
        self.rate = float(options["rate"]) if "rate" in options else None
        self.since = float(options.get("since", 0))

    def initialOffset(self) -> dict:
        return self.starts

    def latestOffset(self) -> dict:
        if self.rate is None:
            return {split: max(at, self.end) for split, at in self.starts.items()}
        made = max(0, int((time.time() - self.since) * self.rate))
        return {split: max(at, min(self.end, at + made)) for split, at in self.starts.items()}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [InputPartition((int(split), at, min(at + BLOCK, end[split])))
                for split, first in start.items() for at in range(first, end[split], BLOCK)]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        split, first, end = partition.value
        for at in range(first, end, _ROWS):
            seq = np.arange(at, min(at + _ROWS, end))
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(seq), split, np.int32)), pa.array(seq)],
                                             ["split_idx", "seq"])


def position_stream(spark: SparkSession, starts: dict[int, int], end: int, rate: float | None = None,
                    since: float | None = None) -> DataFrame:
    """The positions of each split from ``starts`` up to, not including, ``end``, as a stream."""
    spark.dataSource.register(SplitPositions)
    source = spark.readStream.format(SplitPositions.name()).option("starts", json.dumps(starts)).option("end", end)
    if rate is not None:
        source = source.option("rate", rate).option("since", time.time() if since is None else since)
    return source.load()
