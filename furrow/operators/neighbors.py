"""Exact k-nearest-neighbor search on the sphere, without a cross join.

1. Locations with identical coordinates form one *site*. Only the first few by name are neighbor candidates.
2. The points adjacent to a site on a Z-order curve give its search radius (``reach``), which is guaranteed to contain
   enough neighbors.
3. Each site queries a grid whose cells are just wider than its search diameter. Dense regions use fine grids and
   isolated points use coarse ones, so each point is compared with only a few sites per grid.
4. Distances are rounded to the meter, so dense clusters produce ties, which are broken by name. The grids index only
   the first few points by name from each sub-meter cell (``box``). A site searches a cell's subcells only while the
   remaining points could include a better neighbor.
"""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furrow.columns import STATE_YEAR_KEY, RAIN_COL, TEMP_COL
from furrow.functions.sphere import (
    AXES,
    EARTH_RADIUS_KM,
    chord_distance,
    great_circle_km,
    unit_vector,
    z_order,
)
from furrow.operators.locations import parse_locations
from furrow.operators.ordering import BLOCK_COLUMN, split_into_blocks
from furrow.operators.skew import salted_join
from furrow.session import checkpoint

NEIGHBORS = 3

_KM_DECIMALS = 3
_SITE_COLUMNS = ["lat", "lon"]
_UNIT_SPHERE_DIAMETER = 2.0
_ROUNDING_TOLERANCE = 1e-14

# From 76 cm down to the limit of coordinate precision. Two points in one cell are less than twice its width apart.
_CELL_WIDTHS = [2.0**-bits for bits in range(23, 46)]

# A point just outside the search radius may still win a tie by name, and its cell's representatives may be farther out.
_TIE_MARGIN = 1.01 * 10**-_KM_DECIMALS / EARTH_RADIUS_KM + 2 * _CELL_WIDTHS[0]


def find_nearest_neighbors(locations: DataFrame, k: int = NEIGHBORS) -> DataFrame:
    """Find each location's ``k`` nearest neighbors, ranked by distance rounded to the meter and then by name.

    There is no distance limit. Locations with invalid coordinates are excluded.
    """
    points = _get_valid_points(locations)
    # Search for k + 1, since a location is among the nearest to its own site.
    nearest = _find_nearest_per_site(_with_search_radius(points, k + 1), k + 1)
    neighbors = F.slice(
        F.filter("nearest", lambda entry: entry["neighbor"] != F.col("state")), 1, k
    )
    ranked = salted_join(
        points, nearest, _SITE_COLUMNS, spread_by="state", how="inner"
    ).select("state", F.posexplode(neighbors))
    return ranked.select(
        "state", (F.col("pos") + 1).alias("rank_no"), "col.neighbor", "col.distance_km"
    )


def impute_seasons_from_neighbors(
    yields: DataFrame, seasons: DataFrame, locations: DataFrame, k: int = NEIGHBORS
) -> DataFrame:
    """Impute missing season weather for yields with a known location, averaging over the neighbors that have data."""
    seasons = checkpoint(seasons)
    yields_without_season = yields.join(seasons, STATE_YEAR_KEY, "left_anti").join(
        parse_locations(locations), "state", "left_semi"
    )
    donor_lookups = checkpoint(
        yields_without_season.join(
            find_nearest_neighbors(locations, k), "state", "left"
        ).select(*STATE_YEAR_KEY, "neighbor")
    )
    donors = seasons.withColumnRenamed("state", "neighbor")
    return (
        salted_join(donor_lookups, donors, ["neighbor", "year"], spread_by="state")
        .groupBy(STATE_YEAR_KEY)
        .agg(
            F.count(TEMP_COL).cast("int").alias("donor_count"),
            F.avg(TEMP_COL).alias(TEMP_COL),
            F.avg(RAIN_COL).alias(RAIN_COL),
        )
    )


def _get_valid_points(locations: DataFrame) -> DataFrame:
    """Return the locations with valid coordinates, normalizing longitude at the poles and the antimeridian."""
    lon = (
        F.when(F.abs("lat") == 90, 0.0)
        .when(F.col("lon") == -180, 180.0)
        .otherwise(F.col("lon"))
    )
    has_valid_coordinates = F.col("lat").between(-90, 90) & F.col("lon").between(
        -180, 180
    )
    return (
        parse_locations(locations).filter(has_valid_coordinates).withColumn("lon", lon)
    )


def _with_search_radius(points: DataFrame, count: int) -> DataFrame:
    """Keep each site's first ``count`` points, adding a search radius covering ``count`` points and its cell width."""
    candidates = (
        points.withColumn(
            "site_rank",
            F.row_number().over(Window.partitionBy(_SITE_COLUMNS).orderBy("state")),
        )
        .filter(F.col("site_rank") <= count)
        .withColumn("vector", unit_vector(F.col("lat"), F.col("lon")))
        .withColumn("curve", z_order(F.col("vector")))
    )
    order = ["curve", *_SITE_COLUMNS, "site_rank"]
    nearby_vectors = F.collect_list("vector").over(
        Window.partitionBy(BLOCK_COLUMN).orderBy(order).rowsBetween(-count, count)
    )
    chord_distances = F.sort_array(
        F.transform("nearby", lambda other: chord_distance(F.col("vector"), other))
    )
    return checkpoint(
        split_into_blocks(candidates, order)
        .withColumn("nearby", nearby_vectors)
        .withColumn(
            "reach",
            F.coalesce(F.get(chord_distances, count - 1), F.lit(_UNIT_SPHERE_DIAMETER))
            + _TIE_MARGIN,
        )
        .withColumn("cell_width", F.pow(2, F.ceil(F.log2(2 * F.col("reach")))))
        .select("state", *_SITE_COLUMNS, "site_rank", "vector", "reach", "cell_width")
    )


def _find_nearest_per_site(candidates: DataFrame, count: int) -> DataFrame:
    """Return one row per site, with its ``count`` nearest candidates in the sorted array ``nearest``."""
    representatives = checkpoint(
        _get_cell_representatives(candidates, _CELL_WIDTHS[0], count)
    )
    pairs = _join_on_grid_cells(candidates, representatives)
    if representatives.filter("other.stands_for_rest").isEmpty():
        return _select_nearest(pairs, count)

    for width, subcell_width in pairwise(_CELL_WIDTHS):
        pairs = checkpoint(pairs)
        nearest = checkpoint(_select_nearest(pairs, count))
        min_distance, max_distance = _cell_distance_bounds(width)
        may_improve = F.struct(
            min_distance.alias("distance_km"), "neighbor"
        ) < F.element_at("nearest", -1)
        cells_to_refine = (
            pairs.filter(F.col("stands_for_rest") & (min_distance < max_distance))
            .join(nearest, _SITE_COLUMNS)
            .filter(may_improve)
        )
        cells_to_refine = checkpoint(
            cells_to_refine.select(
                *_SITE_COLUMNS,
                F.struct(*_SITE_COLUMNS).alias("site"),
                F.col("box").alias("outer_box")
            )
        )
        if cells_to_refine.isEmpty():
            return nearest
        subcell_points = _get_cell_representatives(
            candidates, subcell_width, count
        ).select("other", _grid_cell(width).alias("outer_box"))
        best_pairs = nearest.select(
            *_SITE_COLUMNS, F.inline("nearest")
        ).withColumnRenamed("distance_km", "km")
        new_pairs = _measured(
            salted_join(cells_to_refine, subcell_points, ["outer_box"], "site", "inner")
        )
        pairs = new_pairs.unionByName(best_pairs, allowMissingColumns=True)
    return _select_nearest(pairs, count)


def _grid_cell(width: float) -> Column:
    return F.array(*(F.floor(F.col("vector")[axis] / width) for axis in AXES))


def _cell_distance_bounds(width: float) -> tuple[Column, Column]:
    """Return lower and upper bounds on the rounded distance from the site to any point in the cell ``box``."""
    site_vector = unit_vector(F.col("lat"), F.col("lon"))
    center_offsets = [
        F.abs(site_vector[axis] - (F.col("box")[index] + 0.5) * width)
        for index, axis in enumerate(AXES)
    ]

    def compute_bound(sign: int) -> Column:
        chord = F.sqrt(
            sum(
                F.greatest(offset + sign * width / 2, F.lit(0.0)) ** 2
                for offset in center_offsets
            )
        )
        half_chord = F.least(
            F.greatest((chord + sign * _ROUNDING_TOLERANCE) / 2, F.lit(0.0)), F.lit(1.0)
        )
        return F.round(2 * EARTH_RADIUS_KM * F.asin(half_chord), _KM_DECIMALS)

    return compute_bound(-1), compute_bound(1)


def _get_cell_representatives(
    candidates: DataFrame, width: float, count: int
) -> DataFrame:
    """Return each cell's first ``count`` points by name as ``other``, plus one to represent any remaining points.

    At the smallest cell width, all points are returned.
    """
    with_cells = candidates.withColumn("box", _grid_cell(width))
    ranked = with_cells.withColumn(
        "box_rank", F.row_number().over(Window.partitionBy("box").orderBy("state"))
    )
    if width > _CELL_WIDTHS[-1]:
        ranked = ranked.filter(F.col("box_rank") <= count + 1)
    is_overflow = (F.col("box_rank") > count).alias("stands_for_rest")
    return ranked.select(
        "vector",
        F.struct("state", *_SITE_COLUMNS, "vector", "box", is_overflow).alias("other"),
    )


def _measured(pairs: DataFrame) -> DataFrame:
    """Compute the great-circle distance from each site to its ``other`` point. All compared pairs pass through here."""
    distance_km = great_circle_km(
        F.col("lat"), F.col("lon"), F.col("other.lat"), F.col("other.lon")
    ).alias("km")
    return pairs.select(
        *_SITE_COLUMNS,
        distance_km,
        F.col("other.state").alias("neighbor"),
        "other.box",
        "other.stands_for_rest"
    )


def _select_nearest(pairs: DataFrame, count: int) -> DataFrame:
    order = ["distance_km", "neighbor"]
    return (
        pairs.select(
            *_SITE_COLUMNS, F.round("km", _KM_DECIMALS).alias("distance_km"), "neighbor"
        )
        .withColumn(
            "place",
            F.dense_rank().over(Window.partitionBy(_SITE_COLUMNS).orderBy(order)),
        )
        .filter(F.col("place") <= count)
        .groupBy(_SITE_COLUMNS)
        .agg(F.sort_array(F.collect_set(F.struct(*order))).alias("nearest"))
    )


def _join_on_grid_cells(candidates: DataFrame, representatives: DataFrame) -> DataFrame:
    """Join each site to the cell representatives within its search radius."""

    def get_cell_index(axis: str, offset: Column | float = 0.0) -> Column:
        return F.floor((F.col("vector")[axis] + offset) / F.col("cell_width"))

    queries = candidates.filter(F.col("site_rank") == 1)
    for axis in AXES:
        overlapping_cells = F.sequence(
            get_cell_index(axis, -F.col("reach")), get_cell_index(axis, F.col("reach"))
        )
        queries = queries.withColumn(axis, F.explode(overlapping_cells))

    # Safe to collect: widths are powers of two between the tie margin and the whole sphere, so there are fewer than 30.
    widths = candidates.agg(F.collect_set("cell_width")).first()[0]
    join_keys = ["cell_width", *AXES]
    grid_index = representatives.withColumn(
        "cell_width", F.explode(F.lit(widths).cast("array<double>"))
    ).select(
        "other", "cell_width", *(get_cell_index(axis).alias(axis) for axis in AXES)
    )
    # Fine cells have few representatives but may have many sites, and coarse cells the reverse, so each join salts its
    # skewed side. Spark underestimates the size of both exploded inputs, so the merge hints prevent a broadcast join.
    is_fine = F.col("cell_width") <= 8 * _TIE_MARGIN
    fine_pairs = salted_join(
        queries.filter(is_fine),
        grid_index.filter(is_fine).hint("merge"),
        join_keys,
        "state",
        "inner",
    )
    coarse_pairs = salted_join(
        grid_index.filter(~is_fine),
        queries.filter(~is_fine).hint("merge"),
        join_keys,
        "other.state",
        "inner",
    )
    pairs = fine_pairs.unionByName(coarse_pairs)
    return _measured(
        pairs.filter(
            chord_distance(F.col("vector"), F.col("other.vector")) <= F.col("reach")
        )
    )
