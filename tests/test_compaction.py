from collections import Counter

import pytest
from pyspark.sql import functions as F

from compare import normalize, spark_rows
from fraudflow.sources.tables import ARCHIVE_SCHEMA, PAYMENT_ARCHIVE, read_table
from fraudflow.streaming import compaction
from fraudflow.streaming.compaction import CompactedArchive, files_per_date


def rows_of(df):
    return Counter(tuple(map(normalize, row)) for row in spark_rows(df)[1])


def test_merged_archive_holds_every_row_once(spark, sf0001, tmp_path, monkeypatch):
    table = read_table(spark, sf0001, PAYMENT_ARCHIVE).where("event_time < '2026-01-12'")
    part = F.pmod(F.xxhash64(*table.columns), F.lit(6))
    archive = CompactedArchive(spark, str(tmp_path / "archive"), ARCHIVE_SCHEMA)
    for k in range(4):
        archive.append(table.where(part == k), k)
    archive.append(table.where(part == 3), 3)  # repeated after a failure
    assert rows_of(archive.read()) == rows_of(table.where(part < 4))

    write, during = CompactedArchive._rows, []

    def late_batch(self, folders):
        # A batch arrives while the merge reads, in the epoch that was open before it.
        if not during:
            during.append(True)
            table.where(part == 4).write.parquet(str(tmp_path / "archive/batches/epoch=0/batch=4"))
        return write(self, folders)

    monkeypatch.setattr(CompactedArchive, "_rows", late_batch)
    assert archive.compact() == 4
    monkeypatch.undo()
    assert rows_of(archive.read()) == rows_of(table.where(part < 5))
    assert archive.compact() == 1 and archive.compact() == 0
    assert rows_of(archive.read()) == rows_of(table.where(part < 5))
    assert all(r.file_count == 1 for r in files_per_date(archive).collect())

    # A merge that stops before its manifest changes nothing.
    archive.append(table.where(part == 5), 5)
    monkeypatch.setattr(compaction, "MANIFEST", "broken")
    with pytest.raises(Exception):
        archive.compact()
    monkeypatch.undo()
    assert rows_of(archive.read()) == rows_of(table)
    monkeypatch.setattr(compaction, "FILE_ROWS", 20)
    assert archive.compact() == 1 and rows_of(archive.read()) == rows_of(table)
    assert all(r.file_count <= 1 + r.row_count // 20 for r in files_per_date(archive).collect())
