"""Merge the small files that a streaming archive writer leaves, while it goes on writing and others read.

Batches are written to the newest epoch, a folder that every merge closes by opening the next one. A merge rewrites only
the dates that new batches touch, into few files, and then publishes a manifest: which folder holds each date, which
batches are merged, and the first epoch that may still hold others. Readers take the newest complete manifest and list
only epochs from there on. A merge that stops half way has published nothing, so the archive stays as it was.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fraudflow.streaming.store import child_folders, committed, make_folder

FILE_ROWS = 1_000_000
MANIFEST = "event_date date, folder string, batch string, first_epoch long"


class CompactedArchive:
    """An append-only table by event date under ``path``; one merge runs at a time."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, time_col: str = "event_time"):
        self.spark, self.path, self.schema, self.time_col = spark, path.rstrip("/"), schema, time_col

    def _numbers(self, kind: str, name: str) -> list[int]:
        return sorted(int(child.removeprefix(f"{name}=")) for child in child_folders(self.spark, f"{self.path}/{kind}"))

    def _manifest(self) -> tuple[int, dict, set[str], int]:
        """The newest complete merge: its number, the folder of each date, the batches merged, the first open epoch."""
        for run in reversed(self._numbers("manifests", "run")):
            if committed(self.spark, f"{self.path}/manifests/run={run}"):
                rows = self.spark.read.schema(MANIFEST).parquet(f"{self.path}/manifests/run={run}").collect()
                return (run, {r.event_date: r.folder for r in rows if r.folder}, {r.batch for r in rows if r.batch},
                        max(r.first_epoch for r in rows))
        return -1, {}, set(), 0

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Write one batch; a batch that is there already is not written again."""
        epoch = max(self._numbers("batches", "epoch"), default=0)
        _, _, merged, first = self._manifest()
        there = merged | set(self._open_batches(first, set()))
        if any(name.split("/")[1].partition(".")[0] == f"batch={batch_id}" for name in there):
            return
        # Every attempt has its own folder; those that failed are never read.
        rows.select(*self.schema.names).write.parquet(f"{self.path}/batches/epoch={epoch}/batch={batch_id}.{uuid.uuid4().hex}")
        if self._manifest()[3] > epoch:
            raise RuntimeError(f"batch {batch_id} took longer to write than two merges; write it again")

    def _open_batches(self, first_epoch: int, merged: set[str]) -> list[str]:
        found = []
        for epoch in self._numbers("batches", "epoch"):
            if epoch >= first_epoch:
                names = (f"epoch={epoch}/{name}" for name in child_folders(self.spark, f"{self.path}/batches/epoch={epoch}"))
                found += [name for name in names if name not in merged and committed(self.spark, f"{self.path}/batches/{name}")]
        return found

    def _rows(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def read(self) -> DataFrame:
        """Every row once, merged or not."""
        _, dates, merged, first = self._manifest()
        return self._rows([*dates.values(), *(f"{self.path}/batches/{name}" for name in self._open_batches(first, merged))])

    def compact(self) -> int:
        """Merge all batches not merged yet into one file per date, and one more for every full million rows; returns how
        many batches it merged."""
        run, dates, merged, first = self._manifest()
        epochs = self._numbers("batches", "epoch")
        batches = self._open_batches(first, merged)
        if not batches:
            return 0
        current = epochs[-1]
        make_folder(self.spark, f"{self.path}/batches/epoch={current + 1}")
        day = F.to_date(self.time_col)
        new = self._rows([f"{self.path}/batches/{name}" for name in batches])
        touched = [row[0] for row in new.select(day).distinct().collect()]  # one value a day
        rows = new.unionByName(self._rows([dates[date] for date in touched if date in dates])).withColumn("event_date", day)
        files = rows.groupBy("event_date").agg((F.floor(F.count(F.lit(1)) / FILE_ROWS) + 1).alias("_files"))
        # One row a day; rows without a date share a file.
        dealt = (rows.join(F.broadcast(files), "event_date", "left")
                     .withColumn("_file", F.pmod(F.xxhash64(*self.schema.names), F.coalesce("_files", F.lit(1)))))
        run = 1 + max([run, *self._numbers("merged", "run")])
        target = f"{self.path}/merged/run={run}"
        (dealt.repartition("event_date", "_file").select(*self.schema.names, "event_date")
              .write.partitionBy("event_date").parquet(target))
        dates |= {date: f"{target}/event_date={date or '__HIVE_DEFAULT_PARTITION__'}" for date in touched}
        # Batches being written now may still land in the current epoch, so readers go on listing it until the next merge.
        merged = {name for name in merged | set(batches) if int(name.split("/")[0].removeprefix("epoch=")) >= current}
        entries = [*((date, folder, None, current) for date, folder in dates.items()), *((None, None, name, current) for name in merged)]
        self.spark.createDataFrame(entries, MANIFEST).coalesce(1).write.parquet(f"{self.path}/manifests/run={run}")
        return len(batches)


def files_per_date(archive: CompactedArchive) -> DataFrame:
    """Rows and data files of every event date."""
    rows = archive.read().select(F.to_date(archive.time_col).alias("event_date"), F.input_file_name().alias("file"))
    return rows.groupBy("event_date").agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct("file").alias("file_count"))
