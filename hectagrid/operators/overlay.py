"""Cut shapes along a grid, and measure the pieces against their cells and layers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from hectagrid.execution import distinct_names
from hectagrid.functions.common import (
    Sql,
    to_column_exprs,
    named,
    is_in,
    percent,
    total,
)
from hectagrid.functions.edges import (
    edge_height_at,
    mean_clamped,
    edge_intersects_box,
    snap_area_to_box,
)
from hectagrid.functions.geometry import BOUNDS, Box
from hectagrid.lattice import Lattice
from hectagrid.operators.grid import (
    BLOCK_ROWS,
    BUCKET_KEY,
    CELL_COLUMNS,
    POSITION_COLUMNS,
    SLICE_BOX,
    Grid,
)
from hectagrid.operators.joins import lookup_join
from hectagrid.operators.shapes import (
    build_outlines,
    split_into_strips,
    select_usable_features,
)

LAYER_SQUARE_KEY = ("origin_layer", "square_id")
PIECE_ORIGIN_KEY = ("origin_layer", "origin_featureid")
ORIGIN_ALIASES = ("layer_name AS origin_layer", "fid AS origin_featureid")
SHARE_COLUMNS = ("item_percentage_overlap", "item_percentage_population")
# A piece that is ready for scoring. It has its feature's score and knows if its layer has any.
MEASURED_COLUMNS = (
    *PIECE_ORIGIN_KEY,
    "square_id",
    *BOUNDS,
    "shared_area",
    "area_overlap",
    *SHARE_COLUMNS,
)
MEASURED_COLUMNS += ("score", "is_scored")


def join_strips_to_cells(
    outlined: DataFrame, grid: Grid, reach: float = 0.0
) -> DataFrame:
    """Pair each strip of an outline with the slices of the cells beside it, by an equi-join."""
    return (
        split_into_strips(outlined, grid.lattice, reach)
        .join(grid.slices(), ["strip", "block"])
        .filter("slice_ymax >= low AND slice_ymin <= high")
    )


def get_passthrough_columns(outlined: DataFrame) -> list[str]:
    """The columns that ride along with an outline."""
    return [name for name in outlined.columns if name != "edges"]


def compute_edge_terms(
    candidates: DataFrame, box: Box, wanted: Sql = "true"
) -> DataFrame:
    """One row per ``wanted`` edge ``e`` of outlines beside a box, with its ``area_term``.

    The terms of an outline add up to its area inside the box. As plain rows they are computed in
    generated code, several times faster than a fold over the array would be.
    """
    lifts = [
        f"if(west < east, {edge_height_at('e', x, box.ymin)}, 0D) AS {x}_y"
        for x in ("west", "east")
    ]
    mean_height = mean_clamped("west_y", "east_y", f"({box.ymax} - {box.ymin})")
    return (
        candidates.selectExpr("*", "explode_outer(edges) AS e")
        .filter(wanted)
        .selectExpr(
            "*",
            f"greatest(e.start, {box.xmin}) west",
            f"least(e.stop, {box.xmax}) east",
        )
        .selectExpr("*", *lifts)
        .selectExpr("*", f"e.side * (east - west) * {mean_height} AS area_term")
    )


def _aggregate_edge_terms(
    candidates: DataFrame, box: Box, keys: Sequence[str], contact: bool, **more: Sql
) -> DataFrame:
    """Per key, the ``shared_area`` of the outlines with their boxes and whether any ``touches``."""
    matters = f"""greatest(e.y0, e.y1) >= {box.ymin}
        AND (e.side != 0 OR least(e.y0, e.y1) <= {box.ymax})"""
    touches = f"bool_or({edge_intersects_box('e', box)})" if contact else "false"
    sums = named(shared_area="sum(area_term)", touches=touches, **more)
    return compute_edge_terms(candidates, box, matters).groupBy(*keys).agg(*sums)


def _filter_intersecting(sums: DataFrame) -> DataFrame:
    """Of the :func:`_edge_sums` of outlines and whole cells, the pairs that meet."""
    return (
        sums.withColumn(
            "shared_area", expr(snap_area_to_box("shared_area", Box.named()))
        )
        .filter("shared_area > 0 OR touches")
        .drop("touches")
    )


def _aggregate_pieces(
    candidates: DataFrame, box: Box, keys: Sequence[str], contact: bool = True
) -> DataFrame:
    """Add up the edges of each outline and cell, and keep the pairs that meet."""
    cell = {side: f"max({side})" for side in BOUNDS}
    return _filter_intersecting(
        _aggregate_edge_terms(candidates, box, keys, contact, **cell)
    )


def clip_to_grid(outlined: DataFrame, grid: Grid, *, contact: bool = True) -> DataFrame:
    """One row per outline and cell that meet, with the cell and their ``shared_area``.

    Touching counts as meeting unless ``contact`` is off. The other columns are carried along and
    must tell the outlines apart.
    """
    if grid.index().slots is not None:
        return _clip_before_join(outlined, grid, contact)
    keys = [*get_passthrough_columns(outlined), "square_id"]
    return _aggregate_pieces(
        join_strips_to_cells(outlined, grid), SLICE_BOX, keys, contact
    )


def _clip_before_join(outlined: DataFrame, grid: Grid, contact: bool) -> DataFrame:
    """Cut along the lattice's squares and the odd cells, and only then look the cells up.

    So no edge is shuffled, however large the grid. The join drops the squares that are no cell.
    """
    index = grid.index()
    lattice = grid.lattice
    carried = get_passthrough_columns(outlined)
    near = split_into_strips(outlined, lattice).filter(index.on_grid)
    sides = ", ".join(
        f"'{name}', {at}" for name, at in zip(SLICE_BOX, lattice.square("strip", "n"))
    )
    square = f"named_struct('slot', n, 'odd_id', string(NULL), {sides})"
    boxes = f"transform({_spanned_rows(lattice)}, n -> {square})"
    if index.odd_slices is not None:
        near = near.join(broadcast(index.odd_slices), list(BUCKET_KEY), "left")
        reached = "filter(odd, s -> s.slice_ymax >= low AND s.slice_ymin <= high)"
        boxes = f"concat({boxes}, coalesce({reached}, array()))"
    candidates = near.selectExpr("*", f"inline({boxes})").withColumnRenamed(
        "odd_id", "cut_along"
    )
    sums = (
        _aggregate_edge_terms(
            candidates, SLICE_BOX, [*carried, "strip", "slot", "cut_along"], contact
        )
        .filter("shared_area > 0 OR touches")
        .join(index.slots.hint("merge"), ["strip", "slot"])
        .filter("cut_along <=> odd_id")
    )
    if index.has_split_cells:
        whole = named(shared_area="sum(shared_area)", touches="bool_or(touches)")
        sums = sums.groupBy(*carried, *CELL_COLUMNS).agg(*whole)
    return _filter_intersecting(
        sums.select(*carried, "square_id", "shared_area", "touches", *BOUNDS)
    )


def _spanned_rows(lattice: Lattice) -> Sql:
    """Array of the lattice rows that a strip reaches in its block."""
    first = f"greatest({lattice.row('low')}, block * {BLOCK_ROWS})"
    last = f"least({lattice.row('high')}, (block + 1) * {BLOCK_ROWS} - 1)"
    return f"sequence({first}, {last})"


def cut_features(features: DataFrame, grid: Grid, *columns: Sql) -> DataFrame:
    """The pieces of the usable features, named by ``origin_layer`` and ``origin_featureid``."""
    return clip_to_grid(
        build_outlines(
            select_usable_features(
                features, grid.lattice.srid, *ORIGIN_ALIASES, *columns
            )
        ),
        grid,
    )


def clip_to_lattice(outlined: DataFrame, lattice: Lattice) -> DataFrame:
    """Like :func:`cut` for the endless grid of a lattice, whose squares need no join.

    The one shuffle comes before the squares are listed, so that no task lists all of a vast shape.
    """
    keys = [*get_passthrough_columns(outlined), "grid_col", "block"]
    candidates = (
        split_into_strips(outlined, lattice)
        .withColumnRenamed("strip", "grid_col")
        .repartition(*keys)
        .selectExpr("*", f"explode({_spanned_rows(lattice)}) AS grid_row")
        .selectExpr("*", *lattice.square(*POSITION_COLUMNS).columns())
    )
    return _aggregate_pieces(candidates, Box.named(), [*keys, "grid_row"]).drop("block")


def with_overlap(pieces: DataFrame) -> DataFrame:
    """Add ``area_overlap`` and its share of the cell to pieces that know ``has_polygons``.

    In a layer of points and lines every piece counts one square metre, so that rules on area
    still give it a score.
    """
    area = "if(has_polygons, shared_area, 1D)"
    of_cell = percent(area, Box.named().area)
    return pieces.withColumns(
        to_column_exprs(area_overlap=area, item_percentage_overlap=of_cell)
    )


def measure_pieces(pieces: DataFrame, layer_totals: DataFrame) -> DataFrame:
    """``MEASURED`` pieces: each one's area, and its shares of the cell and of the layer."""
    facts = layer_totals.selectExpr(
        "layer_name AS origin_layer", "has_polygons", "is_scored", "share_base"
    )
    of_layer = to_column_exprs(
        item_percentage_population=percent("area_overlap", "share_base")
    )
    return (
        with_overlap(pieces.join(facts, "origin_layer"))
        .withColumns(of_layer)
        .select(*MEASURED_COLUMNS)
    )


def to_unscored_pieces(measured: DataFrame) -> DataFrame:
    """Pieces without a score, whose ``complete_`` columns are still their own values."""
    return measured.withColumns(
        to_column_exprs(
            complete_overlap_square="area_overlap",
            complete_percentage_overlap_square="item_percentage_overlap",
            complete_percentage_population="item_percentage_population",
            feature_score="double(NULL)",
        )
    )


def aggregate_layer_cells(pieces: DataFrame) -> DataFrame:
    """Per layer and square: its pieces, those without a score, and summed area and score."""
    return pieces.groupBy(*LAYER_SQUARE_KEY).agg(
        *named(
            pieces="count(*)",
            null_scores="count_if(feature_score IS NULL)",
            area_overlap=total("area_overlap"),
            feature_score=total("feature_score"),
        )
    )


def with_cell_totals(pieces: DataFrame, cell_area: Sql) -> DataFrame:
    """Write the layer's whole cover of a square to each of its pieces, which know ``share_base``.

    The sums are joined back rather than taken over a window, which could not split a hot square.
    A piece that is alone in its square needs none. ``pieces`` counts those that share it.
    """
    shared = (
        pieces.groupBy(*LAYER_SQUARE_KEY)
        .agg(*named(pieces="count(*)", cover="sum(area_overlap)"))
        .filter("pieces > 1")
    )
    cover = "coalesce(cover, area_overlap, 0D)"
    totals = to_column_exprs(
        pieces="coalesce(pieces, 1)",
        complete_overlap_square=cover,
        complete_percentage_overlap_square=percent(cover, cell_area),
        complete_percentage_population=percent(cover, "share_base"),
    )
    return (
        lookup_join(pieces, shared, LAYER_SQUARE_KEY).withColumns(totals).drop("cover")
    )


def with_feature_scores(pieces: DataFrame, features: DataFrame) -> DataFrame:
    """Stored pieces as ``MEASURED``, with the ``score`` that their features have now.

    Unless rules score its layer, a piece whose feature is gone keeps the score it was stored with.
    """
    counts = features.groupBy("layer_name").agg(*named(scores="count(score)"))
    ruled = distinct_names(counts.filter("scores = 0"), "layer_name")
    is_scored = f"NOT {is_in('origin_layer', ruled)}"
    scores = features.selectExpr(*ORIGIN_ALIASES, "score", "true AS is_present").filter(
        is_scored
    )
    joined = pieces.filter(is_scored).join(scores, list(PIECE_ORIGIN_KEY), "left")
    own = to_column_exprs(
        score="if(is_present, score, feature_score)", is_scored="true"
    )
    none = to_column_exprs(score="double(NULL)", is_scored="false")
    others = pieces.filter(f"NOT ({is_scored})").withColumns(none)
    return (
        joined.withColumns(own)
        .select(*MEASURED_COLUMNS)
        .union(others.select(*MEASURED_COLUMNS))
    )
