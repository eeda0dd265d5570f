"""Model: training rows, splits, the random-forest classifier, PR-AUC and a file-based registry.

Training reads the archive, keeps rows whose four inputs and label are present, fits
``VectorAssembler -> RandomForestClassifier`` (unscaled inputs, key type treated as a number, no class
weights) and measures the area under the precision-recall curve on a holdout. Every fitted model is
published as the next version of its name, with no quality gate; scoring loads the newest version.
"""

from __future__ import annotations

import sys
import uuid
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudflow.config import DEFAULT_FOREST, MODEL_FEATURES, MODEL_LABEL, ForestParams
from fraudflow.operators.totals import in_ranges, with_running_totals
from fraudflow.session import materialize
from fraudflow.streaming.store import claim

TRAINING_COLUMNS = (*MODEL_FEATURES, MODEL_LABEL)


# Partitions a forest is fitted on; part of the model's definition, like its seed. Raise it for archives whose
# partitions would not fit into an executor's memory.
FIT_PARTITIONS = 32
# Training rows that a forest takes one by one. Longer tables are summed up by bins first; see ``binned_points``.
FIT_ROWS = 200_000
# Partitions of what they are summed up to: every partition adds statistics of all tree nodes to each pass.
POINT_PARTITIONS = 12
# Values, or ranges of values, that a forest tells apart in each input.
BINS = 32


class TrainingDataError(ValueError):
    """The training set is empty or holds a single label value."""


def training_rows(archive: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Archive rows usable for training: inputs and label all present and the amount not NaN.

    Written as ``isNotNull`` terms so the Parquet scan can use them; out-of-range values stay.
    """
    present = F.lit(True)
    for name in TRAINING_COLUMNS:
        present = present & F.col(name).isNotNull()
    return archive.filter(present & ~F.isnan("amount")).select(*keep, *TRAINING_COLUMNS)


def label_counts(rows: DataFrame, label: str = MODEL_LABEL) -> DataFrame:
    return rows.groupBy(label).agg(F.count(F.lit(1)).alias("row_count"))


def require_two_classes(counts: list) -> None:
    """Refuse to train on an empty or single-class set; ``counts`` are collected label counts."""
    total = sum(r["row_count"] for r in counts)
    if total == 0:
        raise TrainingDataError("no training rows: every archived row lacks an input or the label")
    if len(counts) < 2:
        raise TrainingDataError(f"training rows hold a single label value ({counts[0][0]}); cannot train")


def hash_side(txn_id, train_percent: int = 70) -> F.Column:
    """Repeatable split by payment id: copies of one payment always fall on the same side.

    side = 'train' when (((id + 42) mod 2147483647) * 1103515245 mod 2147483647) mod 100 < 70, in
    64-bit integers; a null id goes to 'test'.
    """
    modulus = F.lit(2147483647).cast("long")
    mixed = (((txn_id + F.lit(42)) % modulus) * F.lit(1103515245).cast("long")) % modulus
    return F.when(txn_id.isNotNull() & ((mixed % 100) < train_percent), F.lit("train")).otherwise(F.lit("test"))


def label_random_split(rows: DataFrame, train_fraction: float = 0.7, seed: int = 42) -> DataFrame:
    """Seeded random split, neither stratified nor ordered by time, as a column ``side``.

    A row's side follows from its values, the seed and its number among equal rows, so the split is the same
    however the rows are stored or partitioned. Equal rows are counted where they are read and numbered afterwards,
    so they are never gathered.
    """
    counted = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies"))
    numbered = counted.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))))
    draw = F.pmod(F.xxhash64(*rows.columns, "_copy", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    return numbered.withColumn("side", F.when(draw < train_fraction, "train").otherwise("test")).select(*rows.columns, "side")


def random_split(rows: DataFrame, train_fraction: float = 0.7, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """The two sides of ``label_random_split``, drawn once however often they are read."""
    sides = materialize(label_random_split(rows, train_fraction, seed))
    return tuple(sides.where(F.col("side") == side).drop("side") for side in ("train", "test"))


def assembler(features=MODEL_FEATURES, output: str = "features") -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol=output)


def feature_arrays(rows: DataFrame) -> DataFrame:
    """The model's input vector as an array of doubles, and the label as a double."""
    return (assembler().transform(rows)
                       .select(vector_to_array("features").alias("features"),
                               F.col(MODEL_LABEL).cast("double").alias("label")))


def forest_pipeline(params: ForestParams = DEFAULT_FOREST, features=MODEL_FEATURES) -> Pipeline:
    # cacheNodeIds and a larger node-statistics budget cut the passes over the data for deep trees;
    # they change how the forest is grown, not which forest is grown.
    forest = RandomForestClassifier(featuresCol="features", labelCol=MODEL_LABEL,
                                    numTrees=params.num_trees, maxDepth=params.max_depth, seed=params.seed,
                                    cacheNodeIds=True, maxMemoryInMB=1024)
    return Pipeline(stages=[assembler(features), forest])


def fit_forest(train: DataFrame, params: ForestParams = DEFAULT_FOREST, features=MODEL_FEATURES) -> PipelineModel:
    """Fit on a fixed number of partitions with sorted rows: the forest draws its samples per partition, so
    equal rows then give equal forests whatever the input's files and the cluster's cores.

    A forest keeps a few hundred bytes for each row and reads them again for every level of its trees. More than
    ``FIT_ROWS`` rows are therefore summed up by the bins it tells apart, and the model then begins with these bins.
    """
    columns = [*features, MODEL_LABEL]
    rows = train.select(*columns)
    total = rows.count()
    if total <= FIT_ROWS:
        placed = rows.repartition(FIT_PARTITIONS, *columns).sortWithinPartitions(*columns)
        return forest_pipeline(params, features).fit(placed)
    bins = input_bins(rows, total, features)
    binned = bins.getOutputCols()
    order = [*binned, MODEL_LABEL, "copy"]
    points = binned_points(bins.transform(rows), total, binned)
    placed = points.repartition(POINT_PARTITIONS, *order).sortWithinPartitions(*order)
    pipeline = forest_pipeline(params, binned)
    # All bins have been chosen; with room to spare the forest keeps every one of them.
    pipeline.getStages()[-1].setWeightCol("weight").setMaxBins(2 * BINS)
    return PipelineModel([bins, *pipeline.fit(placed).stages])


def input_bins(rows: DataFrame, total: int, features=MODEL_FEATURES) -> Bucketizer:
    """Cuts each input into at most ``BINS`` bins: one per value if there are no more values, else about equally many of
    the ``total`` rows in each. The values are counted exactly, so equal rows give equal bins."""
    each = F.explode(F.array(*[F.struct(F.lit(i).alias("input"), F.col(name).cast("double").alias("v"))
                               for i, name in enumerate(features)]))
    counts = rows.select(each.alias("e")).groupBy("e.input", "e.v").agg(F.count(F.lit(1)).alias("n"))
    ranged = in_ranges(counts.withColumn("one", F.lit(1)), "input", "v")
    values = ranged.groupBy("input").agg(F.count(F.lit(1)).alias("values"))
    ranked = with_running_totals(ranged, ["v"], {"upto": "n", "place": "one"}, by=("input",)).join(F.broadcast(values), "input")
    part = F.when(F.col("values") <= BINS, F.col("place")).otherwise(F.floor((F.col("upto") - F.col("n")) * BINS / total))
    starts = ranked.groupBy("input", part.alias("part")).agg(F.min("v").alias("start")).collect()
    cuts = [sorted(r.start for r in starts if r.input == i)[1:] for i in range(len(features))]
    # The first bin stays empty: the forest takes zeros for absent values and estimates how many there are.
    return Bucketizer(splitsArray=[[-float("inf"), -sys.float_info.max, *cut, float("inf")] for cut in cuts],
                      inputCols=list(features), outputCols=[f"{name}_bin" for name in features])


def binned_points(rows: DataFrame, total: int, binned: list[str]) -> DataFrame:
    """Rows with equal bins and label as a few points that share their number as ``weight``.

    A forest cannot tell such rows apart. Each of its trees draws the points anew, so frequent combinations get several
    (numbered by ``copy``), none much heavier than ``total / FIT_ROWS`` rows. The points are at most ``FIT_ROWS`` and one
    for every combination.
    """
    counts = rows.groupBy(*binned, MODEL_LABEL).agg(F.count(F.lit(1)).alias("n"))
    copies = F.ceil(F.col("n") * FIT_ROWS / total).cast("int")
    return counts.select(*binned, MODEL_LABEL, (F.col("n") / copies).alias("weight"),
                         F.explode(F.sequence(F.lit(1), copies)).alias("copy"))


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``probability`` (of fraud, a double) and ``prediction`` (1 when above 0.5) to ``rows``."""
    scored = model.transform(rows)
    fraud = vector_to_array(F.col("probability"))[1].alias("probability")
    kept = [c for c in rows.columns if c not in ("features", "rawPrediction", "probability", "prediction")]
    return (scored.select(*kept, fraud)
                  .withColumn("prediction", F.when(F.col("probability") > 0.5, 1).otherwise(0)))


def evaluator_pr_auc(model: PipelineModel, rows: DataFrame) -> float:
    """Area under the PR curve of the forest's raw score, as Spark's evaluator computes it."""
    evaluator = BinaryClassificationEvaluator(labelCol=MODEL_LABEL, rawPredictionCol="rawPrediction",
                                              metricName="areaUnderPR")
    return evaluator.evaluate(model.transform(rows).withColumn(MODEL_LABEL, F.col(MODEL_LABEL).cast("double")))


def exact_pr_auc(scored: DataFrame, score_col: str, label_col: str = MODEL_LABEL) -> DataFrame:
    """Exact area under the precision-recall curve, one row ``pr_auc``.

    For each distinct score from highest to lowest, precision and recall over rows scoring at least it;
    the trapezoid sum starts at recall 0 with the first point's precision. Null without positives.
    Rows are reduced to one per distinct score first, and their running totals are taken range by range.
    """
    labelled = scored.filter(F.col(label_col).isNotNull())
    per_score = (labelled.groupBy(F.col(score_col).alias("s"))
                         .agg(F.count(F.when(F.col(label_col) == 1, 1)).alias("pos"),
                              F.count(F.when(F.col(label_col) != 1, 1)).alias("neg")))
    ranged = in_ranges(per_score, F.desc("s"))
    curve = with_running_totals(ranged, [F.desc("s")], {"tp": "pos", "fp": "neg"})
    all_pos = ranged.agg(F.sum("pos").alias("all_pos"))
    # The point before a score is what is left of the totals without its own rows.
    tp, fp = F.col("tp") - F.col("pos"), F.col("fp") - F.col("neg")
    precision = F.col("tp") / (F.col("tp") + F.col("fp"))
    area = F.sum(F.col("pos") * (precision + F.coalesce(F.try_divide(tp, tp + fp), precision)) / 2)
    return (curve.agg(area.alias("area")).join(all_pos)
                 .select(F.when(F.col("all_pos") > 0, F.try_divide("area", "all_pos")).cast("double").alias("pr_auc")))


def input_drift(baseline: DataFrame, current: DataFrame, date_col: str, features=MODEL_FEATURES) -> DataFrame:
    """How far each date's inputs lie from the baseline's: the largest gap between their distribution functions.

    One row per date of ``current`` and input, with the date's ``requests`` and ``drift`` (the two-sample
    Kolmogorov-Smirnov statistic, from 0 for equal distributions to 1); null with an empty baseline. Between two
    values of a date only the baseline's function grows, so the gap is largest at one of the date's values or just
    before it. Both sides are reduced to counts per distinct value before anything is sorted.
    """
    def values(rows: DataFrame, date: Column) -> DataFrame:
        each = F.explode(F.array(*[F.struct(F.lit(name).alias("input"), F.col(name).cast("double").alias("v"))
                                   for name in features]))
        return (rows.select(date.alias("date"), each.alias("e")).groupBy("date", "e.input", "e.v")
                    .agg(F.count(F.lit(1)).alias("n")))

    # The baseline has no date; one before all others keeps groups free of nulls.
    none = F.lit("0001-01-01").cast("date")
    both = values(baseline, none).unionByName(values(current, F.col(date_col)))
    both = both.select("*", F.when(F.col("date") == none, F.col("n")).otherwise(0).alias("base"))
    ranged = in_ranges(both, "input", "v")
    counted = with_running_totals(ranged, ["v"], {"base_upto": "base"}, by=("input",))
    dated = with_running_totals(ranged, ["v"], {"upto": "n"}, by=("input", "date"))
    # Rows of one value have the same baseline total; the baseline's own count tells what lies strictly below.
    at = counted.groupBy("input", "v").agg(F.max("base_upto").alias("base_upto"), F.sum("base").alias("base_at"))
    sizes = ranged.groupBy("input", "date").agg(F.sum("n").alias("requests"))
    base_size = sizes.where(F.col("date") == none).select("input", F.col("requests").alias("base_size"))
    gap = F.greatest(F.abs(F.col("base_upto") / F.col("base_size") - F.col("upto") / F.col("requests")),
                     F.abs((F.col("base_upto") - F.col("base_at")) / F.col("base_size")
                           - (F.col("upto") - F.col("n")) / F.col("requests")))
    return (dated.where(F.col("date") != none).select("input", "date", "v", "n", "upto").join(at, ["input", "v"])
                 .join(sizes, ["input", "date"]).join(base_size, "input", "left")
                 .groupBy(F.col("date").alias(date_col), "input")
                 .agg(F.max("requests").alias("requests"), F.max(gap).alias("drift")))


RUN_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("ended_at", T.TimestampType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("version", T.LongType()),
    T.StructField("num_trees", T.IntegerType()),
    T.StructField("max_depth", T.IntegerType()),
    T.StructField("train_rows", T.LongType()),
    T.StructField("test_rows", T.LongType()),
    T.StructField("pr_auc", T.DoubleType()),
])


@dataclass
class ModelRegistry:
    """Models saved as ``<root>/models/<name>/version=<n>`` and a run table at ``<root>/runs``.

    ``history`` optionally holds earlier runs (``model_name, version, status``) from another
    registry; new versions continue after its largest finished version.
    """

    spark: SparkSession
    root: str
    history: DataFrame | None = None

    def model_path(self, name: str, version: int) -> str:
        return f"{self.root}/models/{name}/version={version}"

    def _runs_path(self) -> str:
        return f"{self.root}/runs"

    def runs(self) -> DataFrame:
        try:
            return self.spark.read.schema(RUN_SCHEMA).parquet(self._runs_path())
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], RUN_SCHEMA)

    def next_version(self, name: str) -> int:
        versions = self.runs().filter(F.col("model_name") == name).select("version")
        if self.history is not None:
            finished = self.history.filter((F.col("model_name") == name) & (F.col("status") == "FINISHED")
                                           & F.col("version").isNotNull()).select("version")
            versions = versions.unionByName(finished)
        top = versions.agg(F.max("version")).first()[0]
        return int(top or 0) + 1

    def claim_version(self, name: str) -> int:
        """The next version, reserved for this run: runs that finish together get different ones."""
        version = self.next_version(name)
        while not claim(self.spark, f"{self.root}/claims/{name}/{version}"):
            version += 1
        return version

    def publish(self, model: PipelineModel, run: dict) -> None:
        """Save the model as its version, then append its run row: a run row marks a complete model."""
        model.write().save(self.model_path(run["model_name"], run["version"]))
        self.record(run | {"status": "FINISHED"})

    def record(self, run: dict) -> None:
        """Append a run that ends now to the run table."""
        run = run | {"ended_at": datetime.now(timezone.utc)}
        self.spark.createDataFrame([run], RUN_SCHEMA).coalesce(1).write.mode("append").parquet(self._runs_path())

    def latest_version(self, name: str) -> int | None:
        top = self.runs().filter(F.col("model_name") == name).agg(F.max("version")).first()[0]
        return None if top is None else int(top)

    def load_latest(self, name: str) -> tuple[int, PipelineModel]:
        """The newest saved version; raises when none exists, before any scoring starts.

        A saved version never changes, so a model already loaded in this process is reused.
        """
        version = self.latest_version(name)
        if version is None:
            raise FileNotFoundError(f"no saved model named {name!r} under {self.root}")
        path = self.model_path(name, version)
        if path not in _LOADED:
            _LOADED[path] = PipelineModel.load(path)
        return version, _LOADED[path]


_LOADED: dict[str, PipelineModel] = {}


def train_and_publish(archive: DataFrame, registry: ModelRegistry, name: str,
                      params: ForestParams = DEFAULT_FOREST) -> dict:
    """The nightly job: training rows, random split, fit, PR-AUC on the holdout, publish, record.

    A run that fails is recorded as such, without a version, before its error is raised.
    """
    run = {"run_id": uuid.uuid4().hex, "model_name": name, "started_at": datetime.now(timezone.utc),
           "num_trees": params.num_trees, "max_depth": params.max_depth}
    # The payment id takes part in the split, not in the model.
    rows = training_rows(archive, keep=("txn_id",)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        require_two_classes(label_counts(rows).collect())
        train, test = random_split(rows, params.train_fraction, params.split_seed)
        model = fit_forest(train, params)
        measured = {"train_rows": train.count(), "test_rows": test.count(),
                    "pr_auc": float(evaluator_pr_auc(model, test)), "version": registry.claim_version(name)}
        registry.publish(model, run | measured)
        return run | measured
    except Exception:
        registry.record(run | {"status": "FAILED"})
        raise
    finally:
        rows.unpersist()


def weekly_backtest(rows: DataFrame, params: ForestParams = DEFAULT_FOREST) -> DataFrame:
    """Retrain week by week in time order: each week is scored by a forest fitted on all rows before it.

    ``rows`` are training rows with their ``event_time``; weeks start on Monday 00:00 UTC. One row per week but the
    first: ``week_start``, ``train_rows``, ``test_rows`` and ``pr_auc``, null if the week has no fraud or the rows before
    it one label only. The rows are prepared once; every window reads the weeks it needs from there.
    """
    spark = rows.sparkSession
    prepared = materialize(rows.select(F.to_date(F.date_trunc("week", "event_time")).alias("week_start"), *TRAINING_COLUMNS))
    weeks = (prepared.groupBy("week_start").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(MODEL_LABEL) == 1).alias("fraud"))
                     .orderBy("week_start").collect())
    out, seen, fraud = [], 0, 0
    for week in weeks:
        if seen:
            area = None
            if week.fraud and 0 < fraud < seen:
                model = fit_forest(prepared.filter(F.col("week_start") < F.lit(week.week_start)), params)
                scored = score(model, prepared.filter(F.col("week_start") == F.lit(week.week_start)))
                area = exact_pr_auc(scored, "probability").first()[0]
            out.append((week.week_start, seen, week.n, area))
        seen, fraud = seen + week.n, fraud + week.fraud
    return spark.createDataFrame(out, "week_start date, train_rows long, test_rows long, pr_auc double")


def latest_registered(runs: DataFrame) -> DataFrame:
    """Per model name, the finished run with the largest version: the one scoring loads."""
    finished = runs.filter((F.col("status") == "FINISHED") & F.col("version").isNotNull())
    best = F.max_by(F.struct("model_name", "version", "run_id", "pr_auc", "ended_at"),
                    F.struct("version", "ended_at"))
    return finished.groupBy("model_name").agg(best.alias("r")).select("r.*")


def quality_regressions(runs: DataFrame) -> DataFrame:
    """Finished versions whose PR-AUC is below that of the previous finished version of the same name.

    Every trained model is published with no quality gate, so this is where a worse model shows up.
    The run table holds a handful of rows per name; the window per name is tiny.
    """
    finished = runs.filter((F.col("status") == "FINISHED") & F.col("version").isNotNull())
    by_version = Window.partitionBy("model_name").orderBy("version")
    return (finished.select("model_name", "version", "pr_auc",
                            F.lag("version").over(by_version).alias("previous_version"),
                            F.lag("pr_auc").over(by_version).alias("previous_pr_auc"))
                    .filter(F.col("pr_auc") < F.col("previous_pr_auc"))
                    .withColumn("pr_auc_drop", F.col("previous_pr_auc") - F.col("pr_auc")))
