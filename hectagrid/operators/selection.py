"""Select squares by score: top N, up to an area target, or as a stratified sample."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, row_number

from hectagrid.functions.common import round_score, double, named, total
from hectagrid.lattice import Lattice
from hectagrid.operators.ranking import with_running_totals, with_rank

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def select_top_squares(category_sums: DataFrame, limit: int) -> DataFrame:
    """Return the top squares per category, ranked in ``place``; the lower ``square_id`` wins ties.

    Spark applies a small row number limit before the shuffle, so each task emits only its top
    rows. Limits above that threshold fall back to range-partitioned ranking.
    """
    order = [expr(round_score("category_score")).desc(), "square_id"]
    if limit <= int(category_sums.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        rank = row_number().over(Window.partitionBy("category_name").orderBy(*order))
        ranked = category_sums.withColumn("place", rank)
    else:
        ranked = with_rank(category_sums, order, ["category_name"]).drop("place_total")
    return ranked.filter(f"place <= {limit:d}").withColumn(
        "place", col("place").cast("int")
    )


def apply_restrictions(scores: DataFrame, restrictions: DataFrame) -> DataFrame:
    """Add each square's restricting layers as ``blocked_by``, or its ``allowed_score`` if none."""
    layers = "array_join(sort_array(collect_set(origin_layer)), ',')"
    blocked = restrictions.groupBy("square_id").agg(*named(blocked_by=layers))
    return scores.join(blocked, "square_id", "left").selectExpr(
        "*", "if(blocked_by IS NULL, total_score, NULL) AS allowed_score"
    )


def compute_available_area(pieces: DataFrame, lattice: Lattice) -> DataFrame:
    """Sum piece ``area`` per square, capped at a full square, and keep only positive totals."""
    area = f"least({total('area_overlap')}, {lattice.square_area})"
    return pieces.groupBy("square_id").agg(*named(area=area)).filter("area > 0")


def select_to_area_target(candidates: DataFrame, one_in: int) -> DataFrame:
    """Select the top squares by ``total_score`` until they cover 1 / ``one_in`` of all ``area``.

    Adds ``place`` and ``running_area``. The last square meets or exceeds the target.
    """
    with_sort_key = candidates.selectExpr(
        "*", f"-{round_score('total_score')} AS order"
    )
    running_totals = with_running_totals(
        with_sort_key, ["order", "square_id"], place="1L", running_area="area"
    )
    prior_shortfall = round_score(
        f"running_area_total / {one_in:d} - (running_area - area)"
    )
    return running_totals.filter(f"place = 1 OR {prior_shortfall} > 0").select(
        *candidates.columns, "place", "running_area"
    )


def with_stratum(scores: DataFrame, high_threshold: float) -> DataFrame:
    """Add ``stratum``: 'low' if ``total_score`` <= 0, 'high' if >= the threshold, else 'middle'."""
    score = round_score("total_score")
    return scores.selectExpr(
        "*",
        f"""CASE WHEN {score} <= 0 THEN 'low'
                 WHEN {score} >= {double(high_threshold)} THEN 'high' ELSE 'middle' END AS stratum""",
    )


def stratified_sample(squares: DataFrame, one_in: int, seed: int = 0) -> DataFrame:
    """Sample exactly 1 / ``one_in`` of the squares in each ``stratum``, rounded up.

    Sampling uses a hash of ``square_id``, so it is deterministic regardless of row order.
    ``sample_weight`` is the number of squares in the stratum that each sampled square represents.
    """
    hashed = squares.selectExpr("*", f"xxhash64(square_id, {seed:d}) AS lot")
    sample_size = f"ceil(place_total / {one_in:d})"
    return (
        with_rank(hashed, ["lot", "square_id"], ["stratum"])
        .filter(f"place <= {sample_size}")
        .selectExpr(
            *squares.columns,
            "place_total AS stratum_size",
            f"place_total / {sample_size} sample_weight",
        )
    )
