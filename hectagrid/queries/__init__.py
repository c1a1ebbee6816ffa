"""Predefined queries for a land-use study, each taking a SparkSession and a data directory.

Queries supply concrete layer names and parameters to the generic jobs and operators. Those that
write results also accept an ``output_dir``, which defaults to a new shared scratch directory.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from hectagrid.queries import (
    changes,
    comparisons,
    fieldwork,
    inputs,
    overlays,
    rollups,
    siting,
)
