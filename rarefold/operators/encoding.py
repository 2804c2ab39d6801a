"""Label encoding, one-hot encoding, feature scaling and class weights."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarefold.functions.columns import column, indicator, named_struct
from rarefold.functions.numbers import as_double
from rarefold.operators.joins import Lookup, denormalize
from rarefold.operators.ranking import running_totals
from rarefold.operators.shape import cast_columns, unpivot_columns
from rarefold.runtime.scratch import materialize
from rarefold.runtime.sizing import collect_bounded

MAX_INDICATOR_COLUMNS = 2000


def label_from_set(name: str, negatives: Collection[str]) -> Column:
    """Return a binary label: 0 for values in `negatives` and 1 otherwise, including for null."""
    return 1 - indicator(column(name).isin(list(negatives)))


def one_hot(
    df: DataFrame,
    cols: Sequence[str],
    drop_first: bool = False,
    levels: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Add a 0/1 column `<column>_<value>` per value, in sorted order. Null encodes as all zeros.

    If `levels` is omitted, it is inferred from `df`. For high-cardinality columns, use
    `sparse_matrix`.
    """
    if levels is None:
        level_rows = collect_bounded(
            _levels(df, cols), MAX_INDICATOR_COLUMNS, "category values"
        )
        levels = {
            name: [value for col_name, value in level_rows if col_name == name]
            for name in cols
        }
    return df.select(
        "*",
        *(
            indicator(column(name).cast("string") == value).alias(f"{name}_{value}")
            for name in cols
            for value in sorted(levels[name])[int(drop_first) :]
        ),
    )


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse numeric matrix with any number of features.

    `columns` maps the zero-based `feature_no` to its `feature` name. `rows` has the ID and `cells`,
    an array of (`feature_no`, `feature`, `feature_value`) that omits zero-valued indicators.
    """

    columns: DataFrame
    rows: DataFrame


def sparse_matrix(
    df: DataFrame, id_col: str, numeric: Sequence[str], categorical: Sequence[str]
) -> SparseMatrix:
    """Build a matrix of `numeric` columns as doubles, followed by one-hot `categorical` columns.

    The vocabulary stays distributed, so it can be as large as the data.
    """
    col_position = F.array_position(F.lit(list(categorical)), F.col("column_name"))
    levels = materialize(
        _levels(df, categorical).withColumn("owner_no", col_position), "levels"
    )
    level_cell = named_struct(
        feature_no=(F.col("rank") + len(numeric) - 1).cast("int"),
        feature=F.concat_ws("_", "column_name", "value"),
        feature_value=1.0,
    )
    vocabulary = materialize(
        running_totals(levels, ["owner_no", "value"]).select(
            "*", level_cell.alias("cell")
        ),
        "vocabulary",
    )
    join_keys = {
        name: f"_level_{position}" for position, name in enumerate(categorical)
    }
    lookups = [
        Lookup(
            key,
            vocabulary.filter(F.col("column_name") == name),
            "value",
            {"cell": f"{key}_at"},
        )
        for name, key in join_keys.items()
    ]
    numeric_cells = (
        named_struct(feature_no=position, feature=name, feature_value=as_double(name))
        for position, name in enumerate(numeric)
    )
    keyed_df = df.select(
        column(id_col),
        *(column(name) for name in numeric if name != id_col),
        *(column(name).cast("string").alias(key) for name, key in join_keys.items()),
    )
    indicator_cells = (
        F.when(F.col(key).isNull(), F.array()).otherwise(F.array(f"{key}_at"))
        for key in join_keys.values()
    )
    cells = F.concat(F.array(*numeric_cells), *indicator_cells)
    numeric_features = df.sparkSession.range(1).select(
        F.posexplode(F.lit(list(numeric)))
    )
    return SparseMatrix(
        columns=vocabulary.select("cell.feature_no", "cell.feature").union(
            numeric_features
        ),
        rows=denormalize(keyed_df, lookups).select(
            column(id_col), cells.alias("cells")
        ),
    )


@dataclass(frozen=True)
class Moments:
    """Count, mean and population standard deviation of non-missing values; 0 if there are none."""

    count: int
    mean: float
    deviation: float


def moments(df: DataFrame, cols: Sequence[str]) -> dict[str, Moments]:
    """Compute each column's `Moments` in one scan. A constant column's deviation is exactly 0."""

    def aggregate_moments(value: Column) -> Column:
        stddev = F.when(F.min(value) < F.max(value), F.stddev_pop(value)).otherwise(0.0)
        return F.struct(F.count(value), F.coalesce(F.avg(value), F.lit(0.0)), stddev)

    stats = df.agg(*(aggregate_moments(as_double(name)) for name in cols)).first()
    return {name: Moments(*row) for name, row in zip(cols, stats, strict=True)}


def standardize(
    df: DataFrame,
    cols: Sequence[str],
    fit_on: DataFrame | None = None,
    prefix: str = "z_",
) -> DataFrame:
    """Add each column's z-score, using the population standard deviation (0 if constant)."""
    z_scores = {}
    for name, stats in moments(df if fit_on is None else fit_on, cols).items():
        centred = as_double(name) - stats.mean
        zero_or_null = F.when(centred.isNotNull(), 0.0)
        z_scores[prefix + name] = (
            centred / stats.deviation if stats.deviation else zero_or_null
        )
    return df.withColumns(z_scores)


@dataclass(frozen=True)
class ClassBalance:
    """Class counts of a binary training set, with weights to correct class imbalance."""

    label: str
    negatives: int
    positives: int

    @classmethod
    def of(cls, train: DataFrame, label: str) -> ClassBalance:
        """Count the negative and positive rows in `train`."""
        counts = train.agg(
            *(F.count_if(column(label) == value) for value in (0, 1))
        ).first()
        return cls(label, *counts)

    @property
    def rows(self) -> int:
        """The number of labelled rows."""
        return self.negatives + self.positives

    def balanced_weight(self) -> Column:
        """Return row weights that average 1 and give each class the same total weight."""
        n_classes = bool(self.negatives) + bool(self.positives)
        class_size = F.when(column(self.label) == 1, self.positives).otherwise(
            self.negatives
        )
        return F.try_divide(
            F.lit(float(self.rows)), class_size.cast("double") * n_classes
        )

    def ratio_weight(self) -> Column:
        """Return a weight of 1 for negatives and the negative-to-positive ratio for positives."""
        positive_weight = self.negatives / max(self.positives, 1)
        return F.when(column(self.label) == 1, positive_weight).otherwise(1.0)


def _levels(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return unpivot_columns(cast_columns(df, "string", cols), cols).distinct()
