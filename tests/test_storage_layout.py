"""Results do not depend on how tables are stored or partitioned, nor on earlier runs of a stream."""

import pytest

from fraudflow.config import MODEL_NAME
from fraudflow.operators import model as M
from fraudflow.plans import streams
from fraudflow.session import work_path
from fraudflow.sources.replay import land_in_order
from fraudflow.sources.tables import read_table
from fraudflow.streaming.runner import await_all
from fraudflow.streaming.store import BatchTable


def test_stream_reads_a_folder_of_part_files_like_one_file(spark, sf0001):
    root = work_path(spark, "folder_tables")
    read_table(spark, sf0001, "payment_feed").repartition(3).write.parquet(f"{root}/payment_feed.parquet")
    parts = streams.stream_archive(spark, root)
    whole = streams.stream_archive(spark, sf0001)
    assert parts.count() > 0
    assert parts.exceptAll(whole).count() == whole.exceptAll(parts).count() == 0


def test_new_checkpoint_adds_to_a_kept_table(spark):
    root = work_path(spark, "kept_table")
    table = BatchTable(spark, f"{root}/out")
    for run, n in enumerate((10, 25)):
        spark.range(n).write.parquet(f"{root}/in{run}")
        for _ in range(2):  # the second start finds nothing new
            query = (spark.readStream.schema("id long").parquet(f"{root}/in{run}").writeStream
                     .foreachBatch(lambda rows, batch: table.write_batch(rows, batch) and None)
                     .option("checkpointLocation", f"{root}/checkpoint{run}").trigger(availableNow=True).start())
            await_all([query])
    assert table.read().count() == 35


def test_failing_sink_stops_the_others(spark):
    root = work_path(spark, "failing_sink")

    def fail(rows, batch):
        raise ValueError("no disk")

    rate = spark.readStream.format("rate").load()
    queries = [rate.writeStream.format("noop").option("checkpointLocation", f"{root}/a").start(),
               rate.writeStream.foreachBatch(fail).option("checkpointLocation", f"{root}/b").start()]
    with pytest.raises(Exception, match="no disk"):
        await_all(queries)
    assert not any(query.isActive for query in queries)


def test_table_with_one_order_value_lands(spark):
    folder = work_path(spark, "one_value")
    land_in_order(spark.createDataFrame([(7,)], "msg_id long"), folder, "msg_id")
    assert spark.read.parquet(folder).count() == 1


def test_split_and_forest_do_not_depend_on_partitions(spark, sf0001):
    rows = M.training_rows(read_table(spark, sf0001, "payment_archive"))
    results = set()
    for parts in (1, 4, 8):
        train, test = M.random_split(rows.repartition(parts))
        model = M.fit_forest(train)
        scores = M.score(model, test).select("amount", "probability").collect()
        results.add((train.count(), tuple(sorted(map(repr, scores)))))
    assert len(results) == 1


def test_unreadable_run_table_is_an_error(spark):
    root = work_path(spark, "broken_registry")
    assert M.ModelRegistry(spark, root).next_version(MODEL_NAME) == 1
    spark.createDataFrame([("x",)], "value string").write.text(f"{root}/runs")
    with pytest.raises(Exception):
        M.ModelRegistry(spark, root).next_version(MODEL_NAME)
