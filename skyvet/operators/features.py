"""Build the model input: one feature vector per epoch."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    StructField,
    StructType,
)

from skyvet.functions.arrays import literal_array
from skyvet.functions.signal import SIGNAL_QUALITY
from skyvet.operators.cleaning import reading_names
from skyvet.operators.series import (
    ChannelRows,
    build_channel_rows,
    plan_receiver_slices,
)
from skyvet.operators.series_arrays import (
    BatchTransform,
    compose_transforms,
    summarize_epochs,
)
from skyvet.operators.sky import (
    CROSS_CHANNEL_AGGREGATES,
    EPOCH_LABEL_AGGREGATES,
    Statistics,
)
from skyvet.operators.windows import all_series_features
from skyvet.primitives.joins import broadcast_if_small
from skyvet.primitives.moments import summarize_groups, summarize_leave_one_out
from skyvet.primitives.slices import SlicePlan
from skyvet.schema import EPOCH_KEYS, FEATURE_METADATA_COLUMNS, quoted

# Aggregations applied to each channel value per epoch.
EPOCH_AGGREGATIONS = ("mean", "std", "max", "min")

# Excluded to avoid leakage: a model would learn when and on which satellites the recorded attacks happened.
IDENTIFYING_READINGS = ("prn", "rx_time", "tow")

# Constant subscripts let Spark prune the columns of a stored table, but many more would exceed codegen size limits.
_MAX_SUBSCRIPTS = 128


@dataclass(frozen=True)
class EpochFeatures:
    """Epochs whose array column ``features`` holds one finite double for each of ``names``.

    One array instead of hundreds of columns keeps plans small and within whole-stage code generation.
    Rows built directly from a log have ``map_at_source``, which recomputes them with an extra transform appended.
    """

    rows: DataFrame
    names: tuple[str, ...]
    map_at_source: Callable[[BatchTransform, StructType | str], DataFrame] | None = (
        field(default=None, compare=False)
    )

    @classmethod
    def from_columns(
        cls, df: DataFrame, metadata_cols: Sequence[str] = FEATURE_METADATA_COLUMNS
    ) -> "EpochFeatures":
        """Assemble all columns of ``df`` except ``metadata_cols`` into the feature array."""
        names = tuple(sorted(set(df.columns) - set(metadata_cols)))
        passthrough_cols = [name for name in df.columns if name in metadata_cols]
        vector = (
            f"CAST(array({', '.join(map(quoted, names))}) AS ARRAY<DOUBLE>) AS features"
        )
        return cls(df.selectExpr(*passthrough_cols, vector), names)

    @property
    def other_columns(self) -> list[str]:
        """Names of the non-feature columns, such as keys and labels."""
        return [name for name in self.rows.columns if name != "features"]

    def to_columns(self) -> DataFrame:
        """Expand the feature array into one named column per feature."""
        feature_exprs = [
            f"features[{index}] AS {quoted(name)}"
            for index, name in enumerate(self.names)
        ]
        return self.rows.selectExpr(*self.other_columns, *feature_exprs)

    def with_rows(self, rows: DataFrame) -> "EpochFeatures":
        """Wrap other rows, such as a filtered or joined copy, with the same feature names."""
        return EpochFeatures(rows, self.names)

    def map_batches(
        self, transform: BatchTransform, schema: StructType | str
    ) -> DataFrame:
        """Apply ``rows.mapInArrow``, fused with feature computation if possible so features stay in the worker."""
        return (self.map_at_source or self.rows.mapInArrow)(transform, schema)

    def aligned(self, names: Sequence[str]) -> "EpochFeatures":
        """Select exactly the features in ``names``, in that order, filling missing ones with 0."""
        if tuple(names) == self.names:
            return self
        positions = {name: index for index, name in enumerate(self.names)}
        if len(names) <= _MAX_SUBSCRIPTS:
            exprs = (
                (
                    f"coalesce(features[{positions[name]}], 0D)"
                    if name in positions
                    else "0D"
                )
                for name in names
            )
            vector = F.expr(f"CAST(array({', '.join(exprs)}) AS ARRAY<DOUBLE>)")
        else:
            source_indices = literal_array(
                [positions.get(name, -1) for name in names], "int"
            )
            vector = F.transform(
                source_indices,
                lambda index: F.coalesce(F.get("features", index), F.lit(0.0)),
            )
        return EpochFeatures(self.rows.withColumn("features", vector), tuple(names))

    def values(self, *passthrough_cols: str) -> DataFrame:
        """Explode to one row per epoch and feature, with ``passthrough_cols``, ``feature_no`` and ``value``."""
        return self.rows.select(
            *passthrough_cols, F.posexplode("features").alias("feature_no", "value")
        )

    def feature_name(self) -> Column:
        """Return a column that maps ``feature_no`` to its feature name."""
        return F.get(literal_array(self.names, "string"), "feature_no").alias("feature")


def feature_names(log: DataFrame) -> tuple[str, ...]:
    """Return the feature names that ``epoch_features`` produces for this log's schema. No data is read."""
    return tuple(_feature_definitions(log))


def epoch_features(log: DataFrame, slices: SlicePlan | None = None) -> EpochFeatures:
    """Aggregate a raw log to one row per clean epoch, with features sorted by name.

    The standard readings produce 428 features and each additional reading adds four. Undefined
    statistics are 0. A labelled log also yields a ``spoofed`` column.
    """
    return aggregate_to_epochs(
        build_channel_rows(log, all_series_features(), slices=slices), log
    )


def labelled_epoch_features(log: DataFrame) -> EpochFeatures:
    """Compute ``epoch_features``, keeping only epochs with at least one labelled clean line."""
    tags = {"labelled": ("any", "spoofed IS NOT NULL")}
    return aggregate_to_epochs(
        build_channel_rows(log, all_series_features()), log, tags, only="labelled"
    )


def aggregate_to_epochs(
    channels: ChannelRows,
    log: DataFrame,
    tags: Statistics | None = None,
    only: str | None = None,
) -> EpochFeatures:
    """Aggregate channel rows to one row per epoch, deriving the feature definitions from the columns of ``log``.

    ``tags`` defines extra integer columns like ``spoofed``, each as a statistic and its input SQL expression.
    The tag named by ``only`` acts as a filter: epochs where it is 1 are kept and the tag itself is dropped.
    """
    definitions = _feature_definitions(log)
    reducers = channels.features.reducers
    tags = {
        **(EPOCH_LABEL_AGGREGATES if "spoofed" in log.columns else {}),
        **(tags or {}),
    }
    aggs = {"features": list(definitions.values())} | {
        name: [statistic] for name, statistic in tags.items()
    }
    output_tags, split_epochs = [name for name in tags if name != only], None
    if channels.parted is not None:
        split_epochs = summarize_groups(
            channels.parted.filter("epoch_time IS NOT NULL"),
            EPOCH_KEYS,
            aggs,
            False,
            reducers,
        )

    def unpack_tags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            filtered = (
                batch.filter(batch[only].flatten().to_numpy() == 1) if only else batch
            )
            if len(filtered):
                columns = {name: filtered[name] for name in (*EPOCH_KEYS, "features")}
                yield pa.record_batch(
                    columns
                    | {
                        name: filtered[name].flatten().cast(pa.int32())
                        for name in output_tags
                    }
                )

    def map_at_source(transform: BatchTransform, schema: StructType | str) -> DataFrame:
        rows = summarize_epochs(
            channels, aggs, compose_transforms(unpack_tags, transform), schema
        )
        return (
            rows
            if split_epochs is None
            else rows.union(
                split_epochs.mapInArrow(
                    compose_transforms(unpack_tags, transform), schema
                )
            )
        )

    fields = [
        *(channels.context.schema[key] for key in EPOCH_KEYS),
        StructField("features", ArrayType(DoubleType())),
    ]
    schema = StructType(
        [*fields, *(StructField(name, IntegerType()) for name in output_tags)]
    )
    return EpochFeatures(
        map_at_source(lambda batches: batches, schema),
        tuple(definitions),
        map_at_source,
    )


def channel_ablation_features(
    log: DataFrame, target_epochs: DataFrame
) -> EpochFeatures:
    """Compute leave-one-out features per target epoch and ``channel``, from the ``remaining_rows`` clean lines.

    The remaining lines keep the series values computed on the full log, and lines with a null channel are never
    left out. ``target_epochs`` must be materialized, with one row per epoch and no nulls; its columns are preserved.
    """
    log = log.join(
        broadcast_if_small(target_epochs.select("receiver_id").distinct()),
        "receiver_id",
        "left_semi",
    )
    # Mark the lines while they are still narrow to avoid a join after the derived columns are added.
    markers = broadcast_if_small(
        target_epochs.select(*EPOCH_KEYS, F.struct("*").alias("_chosen"))
    )
    marked_log = log.join(markers, list(EPOCH_KEYS), "left")
    channels = build_channel_rows(
        marked_log, all_series_features(), ["_chosen"], plan_receiver_slices(log)
    )
    keys = {f"_key_{name}": name for name in target_epochs.columns}
    lines = channels.windowed.filter("_chosen IS NOT NULL")
    lines = lines.withColumns(
        {key: F.col("_chosen")[name] for key, name in keys.items()}
    )

    definitions = _feature_definitions(log)
    aggs = {
        "features": list(definitions.values()),
        "remaining_rows": [("count", "true")],
    }
    rows = summarize_leave_one_out(
        lines, list(keys), "channel", aggs, channels.features.reducers
    )
    rows = rows.withColumnsRenamed(keys).withColumn(
        "remaining_rows", F.expr("bigint(remaining_rows[0])")
    )
    return EpochFeatures(rows.filter("channel IS NOT NULL"), tuple(definitions))


def _feature_definitions(log: DataFrame) -> dict[str, tuple[str, str]]:
    """Map each feature name to its statistic and input expression, sorted by name."""
    readings = [name for name in reading_names(log) if name not in IDENTIFYING_READINGS]
    definitions = {
        f"{name}_{statistic}": (statistic, quoted(name))
        for name in (*readings, *SIGNAL_QUALITY, *all_series_features().columns)
        for statistic in EPOCH_AGGREGATIONS
    }
    # A cross-channel value is constant within an epoch, so its mean, min and max equal the value itself.
    for name, (statistic, expr) in CROSS_CHANNEL_AGGREGATES.items():
        definitions |= {
            f"{name}_{agg}": ("zero" if agg == "std" else statistic, expr)
            for agg in EPOCH_AGGREGATIONS
        }
    return dict(sorted(definitions.items()))
