"""Load saved detectors and report on their usability, feature importance and feature alignment."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from skyvet.functions.arrays import literal_array
from skyvet.operators.forest import FoldModel, Forest
from skyvet.primitives.joins import broadcast_if_small
from skyvet.schema import DEFAULT_THRESHOLD, FOLD_COUNT

TOP_FEATURES = 20


class NoDetectorError(LookupError):
    """Raised when no saved detector has a model for fold 0."""


@dataclass(frozen=True)
class Detector:
    """An ensemble of fold models that raises an alarm when their mean probability exceeds ``threshold``."""

    detector_id: int
    threshold: float
    forest: Forest

    @property
    def feature_names(self) -> tuple[str, ...]:
        """The feature names in the order the models expect."""
        return self.forest.models[0].feature_names


@dataclass(frozen=True)
class DetectorRegistry:
    """The tables of saved detectors. Their size scales with the number of models, not with log volume."""

    detectors: DataFrame
    fold_models: DataFrame
    tree_nodes: DataFrame

    def loaded_models(self) -> DataFrame:
        """Return each detector's models from fold 0 up to the first missing fold."""
        expected_fold = (
            F.row_number().over(Window.partitionBy("detector_id").orderBy("fold")) - 1
        )
        valid_models = self.fold_models.filter(F.col("fold").between(0, FOLD_COUNT - 1))
        return (
            valid_models.withColumn("_earlier", expected_fold)
            .filter("_earlier = fold")
            .drop("_earlier")
        )

    def overview(self) -> DataFrame:
        """Summarize each saved detector: its loadable models, its threshold and whether it is the current one."""
        tree_counts = self.tree_nodes.groupBy("model_id").agg(
            F.count_distinct("tree_no").alias("trees")
        )
        detector_stats = (
            self.loaded_models()
            .join(tree_counts, "model_id", "left")
            .groupBy("detector_id")
            .agg(
                F.count("*").alias("models"),
                F.sum("trees").alias("trees"),
                F.max(F.size("feature_names")).alias("names"),
            )
        )
        usable = self.detectors.join(
            self.fold_models.filter("fold = 0"), "detector_id", "left_semi"
        )
        current_id = usable.agg(
            F.max(F.struct("saved_at", "detector_id"))["detector_id"]
        ).scalar()
        return self.detectors.join(detector_stats, "detector_id", "left").select(
            "detector_id",
            F.expr("int(coalesce(models, 0)) AS model_count"),
            F.expr("models IS NOT NULL AS usable"),
            F.expr("coalesce(trees, 0) AS tree_count"),
            F.expr("coalesce(names, 0) AS feature_count"),
            F.coalesce("threshold", F.lit(DEFAULT_THRESHOLD)).alias("threshold"),
            F.col("detector_id").eqNullSafe(current_id).alias("is_current"),
        )

    def usable(self) -> list[Detector]:
        """Return all detectors with a loadable model, newest first."""
        return [self._detector(row) for row in self._newest_first().collect()]

    def current(self) -> Detector:
        """Return the most recently saved usable detector."""
        latest_row = self._newest_first().first()
        if latest_row is None:
            raise NoDetectorError(
                "No saved detector has a model for fold 0. Train one first."
            )
        return self._detector(latest_row)

    def next_id(self) -> int:
        """Return the highest saved detector ID plus one, including unusable detectors."""
        return self.detectors.selectExpr("coalesce(max(detector_id), 0) + 1").first()[0]

    def forest(self, models: Sequence[FoldModel]) -> Forest:
        """Build a forest from the given models and their nodes."""
        return Forest(
            tuple(models),
            self.tree_nodes.filter(
                F.col("model_id").isin([m.model_id for m in models])
            ),
        )

    def top_features(self, top_n: int = TOP_FEATURES) -> DataFrame:
        """Return the ``top_n`` most important features of each usable detector."""
        return top_features(self.loaded_models(), self.tree_nodes, top_n)

    def alignment_report(self, available: Sequence[str]) -> DataFrame:
        """Report missing, extra and matched features in ``available`` per usable detector, with their split counts."""
        keys = ["detector_id", "feature"]
        fold0_models = self.fold_models.filter("fold = 0")
        expected = fold0_models.select(
            "detector_id",
            F.posexplode("feature_names").alias("feature_index", "feature"),
        )
        actual = fold0_models.select(
            "detector_id",
            F.explode(literal_array(available, "string")).alias("feature"),
            F.lit(True).alias("offered"),
        )
        split_counts = (
            _feature_split_stats(self.loaded_models(), self.tree_nodes)
            .groupBy(*keys)
            .agg(F.sum("splits").alias("splits"))
        )
        status_sql = "CASE WHEN offered IS NULL THEN 'missing' WHEN feature_index IS NULL THEN 'extra' ELSE 'matched' END"
        return (
            expected.join(actual, keys, "full")
            .join(split_counts, keys, "left")
            .selectExpr(
                *keys,
                f"{status_sql} AS status",
                "feature_index",
                "coalesce(splits, 0) AS splits",
            )
        )

    def _newest_first(self) -> DataFrame:
        model = F.struct("fold", "model_id", "base_margin", "feature_names")
        models = (
            self.loaded_models()
            .groupBy("detector_id")
            .agg(F.sort_array(F.collect_list(model)).alias("models"))
        )
        return self.detectors.join(models, "detector_id").orderBy(
            F.desc("saved_at"), F.desc("detector_id")
        )

    def _detector(self, row: Row) -> Detector:
        models = [
            FoldModel(m.model_id, m.fold, m.base_margin, tuple(m.feature_names))
            for m in row.models
        ]
        threshold = DEFAULT_THRESHOLD if row.threshold is None else row.threshold
        return Detector(row.detector_id, threshold, self.forest(models))


def with_stored_threshold(df: DataFrame, detectors: DataFrame) -> DataFrame:
    """Add ``stored_threshold`` by joining on ``detector_id``, using the default where none was stored."""
    thresholds = detectors.select(
        "detector_id", F.col("threshold").alias("stored_threshold")
    )
    joined = df.join(broadcast_if_small(thresholds), "detector_id", "left")
    return joined.withColumn(
        "stored_threshold", F.coalesce("stored_threshold", F.lit(DEFAULT_THRESHOLD))
    )


def top_features(
    models: DataFrame, nodes: DataFrame, top_n: int = TOP_FEATURES
) -> DataFrame:
    """Rank each detector's features by mean gain per split, averaged over all its models (0 where unused)."""
    detector_window = Window.partitionBy("detector_id")
    importance = (
        _feature_split_stats(
            models.withColumn("model_count", F.count("*").over(detector_window)), nodes
        )
        .groupBy("detector_id", "feature")
        .agg(
            F.expr("sum(gain) / max(model_count) AS importance"),
            F.expr("int(count(*)) AS models_using"),
        )
    )
    rank = F.row_number().over(detector_window.orderBy(F.desc("importance"), "feature"))
    ranked = importance.select(
        "detector_id", rank.alias("place"), "feature", "importance", "models_using"
    )
    return ranked.filter(F.col("place") <= top_n)


def _feature_split_stats(models: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return one row per model and split feature, with the model's columns, the split count and the mean gain."""
    return (
        nodes.filter("left_node != -1")
        .groupBy("model_id", "feature_index")
        .agg(F.count("*").alias("splits"), F.avg("gain").alias("gain"))
        .join(models, "model_id")
        .withColumn("feature", F.get("feature_names", "feature_index"))
    )
