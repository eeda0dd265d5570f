import contextlib
import io
from collections import Counter

from pyspark.sql import functions as F

from compare import normalize, spark_rows
from fraudflow.plans import history
from fraudflow.sources.tables import PAYMENT_ARCHIVE, read_table


def rows_of(df):
    return Counter(tuple(normalize(v) for v in row) for row in spark_rows(df)[1])


def test_partitioned_history_reads_back_exactly(spark, odd, tmp_path):
    archive = read_table(spark, odd, PAYMENT_ARCHIVE)
    path = str(tmp_path / "by_date")
    history.write_by_date(archive, path)
    back = history.read_by_date(spark, path)
    assert back.filter(F.col("event_date") != F.to_date("event_time")).count() == 0
    assert rows_of(back.select(*archive.columns)) == rows_of(archive)


def test_range_scan_prunes_dates(spark, odd, tmp_path):
    archive = read_table(spark, odd, PAYMENT_ARCHIVE)
    path = str(tmp_path / "by_date")
    history.write_by_date(archive, path)
    scanned = history.scan_range(history.read_by_date(spark, path).filter(
        (F.col("event_date") >= F.lit(history.RANGE_START[:10]).cast("date"))
        & (F.col("event_date") <= F.lit(history.RANGE_END[:10]).cast("date"))), history.RANGE_START, history.RANGE_END)
    captured = io.StringIO()
    with contextlib.redirect_stdout(captured):
        scanned.explain()
    assert "PartitionFilters: [isnotnull(event_date" in captured.getvalue()
    assert rows_of(scanned.drop("event_date")) == rows_of(history.history_date_range_scan(spark, odd))
