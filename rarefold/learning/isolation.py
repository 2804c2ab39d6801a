"""The isolation forest of Liu, Ting and Zhou (2008): odd rows fall out after few random cuts."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarefold.functions.columns import column
from rarefold.functions.numbers import floor_div
from rarefold.functions.vectors import map_vectors, to_matrix
from rarefold.learning.complete_trees import CompleteTrees
from rarefold.operators.splits import sample_exactly
from rarefold.runtime.session import task_slots
from rarefold.runtime.shipping import ship_package

_TREE_SCHEMA = (
    "tree BIGINT, feature ARRAY<BIGINT>, cut ARRAY<DOUBLE>, value ARRAY<DOUBLE>"
)


@dataclass(frozen=True)
class IsolationForest:
    """Trees whose leaves hold the number of cuts that it takes to isolate a row there."""

    trees: CompleteTrees
    sample_rows: int

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        id_col: str,
        vector: str,
        seed: int,
        trees: int = 100,
        sample_rows: int = 256,
    ) -> IsolationForest:
        """Grow each tree, in a task, on its own small sample, as the method prescribes."""
        points = df.select(column(id_col), column(vector).alias("vector"))
        pool = sample_exactly(points, id_col, trees * sample_rows, seed)
        pooled = pool.count()
        if not pooled:
            raise ValueError("There are no rows to learn from")
        size = min(sample_rows, pooled)
        # Trees take consecutive runs of the shuffled pool, which starts over if it is too small.
        places = F.sequence(
            F.col("draw_no") - 1, F.lit(trees * size - 1), F.lit(pooled)
        )
        dealt = pool.withColumn("place", F.explode(places))
        ship_package(df.sparkSession)
        grown = (
            dealt.select(floor_div(F.col("place"), size).alias("tree"), "vector")
            .repartition(min(task_slots(df.sparkSession), trees), "tree")
            .groupBy("tree")
            .applyInArrow(lambda sample: _build_tree(sample, seed), _TREE_SCHEMA)
            .toArrow()
            .sort_by("tree")
        )
        return cls(
            CompleteTrees(*(to_matrix(grown[part]) for part in CompleteTrees._fields)),
            size,
        )

    def score(self, vector: str) -> Column:
        """The anomaly score from 0 to 1; about 0.5 is ordinary and higher is easier to isolate."""
        mean_depth = map_vectors(vector, self.trees.total, "double") / len(
            self.trees.value
        )
        return F.pow(
            2.0, -mean_depth / max(_average_path_length(self.sample_rows), 1.0)
        )


def _build_tree(sample: pa.Table, seed: int) -> pa.Table:
    tree = sample["tree"][0].as_py()
    random = np.random.default_rng([seed, tree])
    height = (len(sample) - 1).bit_length()
    feature, cut, value = (matrix[0] for matrix in CompleteTrees.unsplit(1, height))
    waiting = [(1, 0, to_matrix(sample["vector"]))]
    while waiting:
        node, level, points = waiting.pop()
        varying = np.flatnonzero(np.ptp(points, axis=0)) if len(points) else []
        if level == height or not len(varying):
            leftmost_leaf = (node << (height - level)) - 2**height
            value[leftmost_leaf] = level + _average_path_length(len(points))
            continue
        feature[node] = random.choice(varying)
        values = points[:, feature[node]]
        cut[node] = random.uniform(values.min(), values.max())
        right = values > cut[node]
        waiting += [
            (2 * node, level + 1, points[~right]),
            (2 * node + 1, level + 1, points[right]),
        ]
    return pa.table(
        {"tree": [tree], "feature": [feature], "cut": [cut], "value": [value]}
    )


def _average_path_length(rows: int) -> float:
    """The mean number of random cuts that isolate one of so many rows."""
    if rows <= 2:
        return float(rows == 2)
    return 2 * (math.log(rows - 1) + np.euler_gamma) - 2 * (rows - 1) / rows
