"""Random-forest action model: training with a cross-validated search, evaluation, scoring.

The forest sees the 13 panel features of single clean rows. Labels use the fixed
ids buy=0, sell=1, hold=2, so slot i of every probability vector is always the
same action. Cross-validation folds come from the seeded stratified fold
assignment (a `foldCol`), so the search is reproducible and independent of
partitioning; Spark ML parallelises the grid points.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelspark.functions import clip_for_scoring, encode_action
from panelspark.models import store
from panelspark.operators import split as SP
from panelspark.schema import ACTIONS, FEATURES
from panelspark.session import checkpoint_dir


#: Rows of a partition while a forest is trained: few at first, to use more cores, and more once there are `MANY` partitions.
PARTITION_ROWS, MANY, FULL_PARTITION_ROWS = 25_000, 16, 100_000


@dataclass
class ForestConfig:
    """Forest run settings (defaults follow the service's documented search)."""

    test_size: float = 0.2
    val_size: float = 0.2
    seed: int = SP.SEED
    num_trees: int = 100
    max_depth: int = 30  # the deepest Spark grows; in effect no limit
    leaf_grid: list[int] = field(default_factory=lambda: [1, 5])
    subset_grid: list[str] = field(default_factory=lambda: ["sqrt", "0.5"])
    folds: int = 3
    parallelism: int = 4
    features: list[str] = field(default_factory=lambda: list(FEATURES))

    def __post_init__(self) -> None:
        SP.check_share("test_size", self.test_size)
        SP.check_share("val_size", self.val_size)
        if self.num_trees < 1 or self.max_depth < 1 or self.folds < 2:
            raise ValueError("num_trees and max_depth must be positive and folds at least 2")


def _estimator(cfg: ForestConfig) -> tuple[Pipeline, RandomForestClassifier]:
    assembler = VectorAssembler(inputCols=cfg.features, outputCol="features", handleInvalid="error")
    # node ids cached per row (checkpointed every 10 iterations in the shared
    # checkpoint folder) and a larger per-pass statistics budget: fewer passes
    # over the data per tree level for deep trees
    rf = RandomForestClassifier(featuresCol="features", labelCol="label_id", numTrees=cfg.num_trees,
                                maxDepth=cfg.max_depth, seed=cfg.seed, cacheNodeIds=True,
                                checkpointInterval=10, maxMemoryInMB=512)
    return Pipeline(stages=[assembler, rf]), rf


def prepare(rows: DataFrame) -> DataFrame:
    """Add the numeric class id of the label."""
    return rows.withColumn("label_id", encode_action("label").cast("double"))


def partitions(rows: int) -> int:
    """How many partitions a forest is trained on."""
    return max(1, min(-(-rows // PARTITION_ROWS), MANY), -(-rows // FULL_PARTITION_ROWS))


def spread(rows: DataFrame, columns: list[str]) -> DataFrame:
    """`columns` of the rows that a forest learns from, in memory, in as many partitions as their number needs.

    For each level of its trees, every partition makes and sends its own counts for all
    nodes, so many small partitions cost far more than their rows. Rows are placed and
    ordered by their values: the same rows always give the same forest.
    """
    known = rows.select(*columns)
    return known.repartition(partitions(known.count()), *columns).sortWithinPartitions(*columns).cache()


def train(spark: SparkSession, train_rows: DataFrame, cfg: ForestConfig) -> tuple[PipelineModel, list[dict]]:
    """Cross-validated search on the training rows, then a refit of the best point on all of them."""
    checkpoint_dir(spark)  # node-id caching checkpoints into the shared folder
    pipe, rf = _estimator(cfg)
    folds = SP.stratified_folds(train_rows, "label", ["ticker", "date"], cfg.folds, cfg.seed)
    folds = spread(prepare(folds), [*cfg.features, "label_id", "fold"])
    grid = (ParamGridBuilder().addGrid(rf.minInstancesPerNode, cfg.leaf_grid)
            .addGrid(rf.featureSubsetStrategy, cfg.subset_grid).build())
    evaluator = MulticlassClassificationEvaluator(labelCol="label_id", predictionCol="prediction",
                                                  metricName="f1")
    cv = CrossValidator(estimator=pipe, estimatorParamMaps=grid, evaluator=evaluator, numFolds=cfg.folds, foldCol="fold",
                        parallelism=cfg.parallelism, seed=cfg.seed)
    cv_model = cv.fit(folds)
    results = []
    best = max(range(len(grid)), key=lambda i: (cv_model.avgMetrics[i], -i))
    for i, pm in enumerate(grid):
        results.append({
            "min_rows_per_leaf": int(pm[rf.minInstancesPerNode]),
            "feature_subset": str(pm[rf.featureSubsetStrategy]),
            "mean_f1": float(cv_model.avgMetrics[i]),
            "chosen": i == best,
        })
    folds.unpersist()
    return cv_model.bestModel, results


def fit(spark: SparkSession, train_rows: DataFrame, cfg: ForestConfig) -> PipelineModel:
    """A forest with the first settings of the search grid, without a search."""
    checkpoint_dir(spark)
    pipe, rf = _estimator(cfg)
    rows = spread(prepare(train_rows), [*cfg.features, "label_id"])
    model = pipe.fit(rows, {rf.minInstancesPerNode: cfg.leaf_grid[0], rf.featureSubsetStrategy: cfg.subset_grid[0]})
    rows.unpersist()
    return model


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add predicted_action and prob_buy / prob_sell / prob_hold."""
    out = model.transform(rows)
    p = vector_to_array(F.col("probability"))
    action = F.element_at(F.array(*[F.lit(a) for a in ACTIONS]), F.col("prediction").cast("int") + 1)
    return out.withColumn("predicted_action", action).select(
        *rows.columns, "predicted_action",
        p[0].alias("prob_buy"), p[1].alias("prob_sell"), p[2].alias("prob_hold"),
    )


def model_features(model: PipelineModel) -> list[str]:
    """The feature list the model was trained on, in training order."""
    return list(model.stages[0].getInputCols())


def align(df: DataFrame, expected: list[str], strict: bool = False) -> tuple[list[str], list[str]]:
    """(usable, unusable) expected features: present with a numeric type, in training order."""
    types = {f.name: f.dataType for f in df.schema.fields}
    usable = [f for f in expected if isinstance(types.get(f), T.NumericType)]
    missing = [f for f in expected if f not in usable]
    if strict and missing:
        raise ValueError("table lacks usable features: " + ", ".join(missing))
    return usable, missing


def safe_rows(df: DataFrame, features: list[str]) -> DataFrame:
    """Missing or infinite feature values -> 0, others clipped to the float32 range."""
    return df.select(*[clip_for_scoring(F.col(c)).alias(c) if c in features else F.col(c) for c in df.columns])


def save(spark: SparkSession, model: PipelineModel, root: str, info: dict) -> str:
    path = store.new_version(root)
    model.write().save(f"{path}/model")
    store.mark_complete(spark, path, {**info, "features": model_features(model)})
    return path


def load(spark: SparkSession, root: str) -> tuple[PipelineModel, str] | None:
    path = store.latest_version(spark, root)
    if path is None:
        return None
    return PipelineModel.load(f"{path}/model"), path


def feature_importance(model: PipelineModel) -> list[tuple[str, float]]:
    imp = model.stages[-1].featureImportances.toArray()
    return list(zip(model_features(model), [float(x) for x in imp]))
