"""Deterministic, rank-seeded k-means clustering on Apache Spark."""

import sys

from pyspark import cloudpickle

from rankmeans.centroids import Centroids
from rankmeans.functions.distances import Metric
from rankmeans.operators.assign import assign
from rankmeans.operators.kmeans import (
    Model,
    cluster_table,
    fit_column,
    fit_columns,
    fit_points,
    refine_points,
    tiers,
)
from rankmeans.operators.lloyd import Fit, Rules
from rankmeans.operators.points import points_from_array, points_from_columns
from rankmeans.operators.seeding import SeedRule

# Serialize helpers by value with each task, so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "Centroids",
    "Fit",
    "Metric",
    "Model",
    "Rules",
    "SeedRule",
    "assign",
    "cluster_table",
    "fit_column",
    "fit_columns",
    "fit_points",
    "points_from_array",
    "points_from_columns",
    "refine_points",
    "tiers",
]
