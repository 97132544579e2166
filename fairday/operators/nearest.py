"""Exact k-nearest-neighbour join with bounded work per search, even in dense areas.

Searches are equi-joined to places on grid cells. On its own, that would pair every search in a
city centre with every place there, so denser cells are handled separately:

* in a *busy* cell, searches are salted into tiles and matched to their nearest places with NumPy;
* a *crowded* cell is recursively subdivided, and child cells that cannot contain one of a
  search's nearest places are pruned for that search.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fairday.functions.geo import EARTH_RADIUS_M, great_circle_m
from fairday.functions.numeric import all_of
from fairday.operators.ordering import top
from fairday.operators.reshape import Keys, summarise
from fairday.session import materialize, get_shuffle_partitions

# Cell sizes in degrees, from about 28 km down to about 10 cm. Powers of two nest exactly.
_CELL_DEGREES = tuple(0.25 / 4**level for level in range(10))
CELL_KEY = ("cell_y", "cell_x")
_AXES = (
    ("latitude", "lat_reach", "place_lat"),
    ("longitude", "lon_reach", "place_lon"),
)

# Distances are compared in whole metres, so places within this tolerance of each other may tie.
_TIE_TOLERANCE_M = 1.5
_SEARCHES_PER_TILE = 2000
_PAIRS_PER_STEP = 100_000


@dataclass(frozen=True)
class NearestJoin:
    """Find the ``limit`` nearest places for each search, among those matching on the ``on`` join keys.

    A search is identified by ``search_key`` and ``on``. Its bounding box is centred on ``latitude``
    and ``longitude``, with half-extents ``lat_reach`` and ``lon_reach``. A place has ``place_id``,
    ``latitude`` and ``longitude``. ``busy`` and ``crowded`` are the place counts above which a cell
    is salted or subdivided, respectively; they affect performance only, never the result.
    """

    search_key: Keys
    on: Keys
    limit: int
    busy: int = 128
    crowded: int = 4096

    def candidates(self, searches: DataFrame, places: DataFrame) -> DataFrame:
        """Join searches to candidate places in their bounding box, adding ``distance_m`` in whole metres.

        The result always includes each search's nearest places, ranked by distance and then ``place_id``.
        """
        places = with_cell(places).withColumnsRenamed(
            {centre: place for centre, _, place in _AXES}
        )
        search_cells = explode_search_cells(searches)
        busy_cells = self._cells_above(places, self.busy)
        if busy_cells.isEmpty():
            pairs = search_cells.join(places, self._cell_key)
        else:
            pairs = search_cells.join(self._outside(places, busy_cells), self._cell_key)
            for leaf in self._leaves(
                self._inside(search_cells, busy_cells), self._inside(places, busy_cells)
            ):
                pairs = pairs.unionByName(self._shortlist(*leaf))
        in_bbox = all_of(
            F.abs(F.col(place) - F.col(centre)) <= F.col(reach)
            for centre, reach, place in _AXES
        )
        distance = great_circle_m(
            F.col("latitude"),
            F.col("longitude"),
            F.col("place_lat"),
            F.col("place_lon"),
        )
        return (
            pairs.filter(in_bbox)
            .withColumn("distance_m", F.floor(distance))
            .drop(*CELL_KEY)
        )

    @property
    def _cell_key(self) -> list[str]:
        return [*self.on, *CELL_KEY]

    def _cells_above(self, places: DataFrame, threshold: int) -> DataFrame:
        return (
            places.groupBy(self._cell_key)
            .count()
            .filter(F.col("count") > threshold)
            .select(self._cell_key)
        )

    def _inside(self, df: DataFrame, cells: DataFrame) -> DataFrame:
        return df.join(cells, self._cell_key, "left_semi")

    def _outside(self, df: DataFrame, cells: DataFrame) -> DataFrame:
        return df.join(cells, self._cell_key, "left_anti")

    def _leaves(
        self, search_cells: DataFrame, places: DataFrame
    ) -> Iterator[tuple[DataFrame, DataFrame]]:
        """Yield ``(search_cells, places)`` for the leaf cells at each grid level."""
        # Subdivision cannot separate places with identical coordinates, and only the first ``limit`` can qualify.
        places = top(
            places,
            [*self.on, "place_lat", "place_lon"],
            ["place_id"],
            self.limit,
            "_copy",
        ).drop("_copy")
        parent_cols = {f"parent_{cell}": F.col(cell) for cell in CELL_KEY}
        extents = {
            f"{place}_{agg_fn.__name__}": agg_fn(place)
            for _, _, place in _AXES
            for agg_fn in (F.min, F.max)
        }
        for degrees in _CELL_DEGREES[1:]:
            search_cells = materialize(search_cells)
            places = materialize(places)
            crowded_cells = self._cells_above(places, self.crowded)
            if crowded_cells.isEmpty():
                break
            yield self._outside(search_cells, crowded_cells), self._outside(
                places, crowded_cells
            )
            child_places = (
                self._inside(places, crowded_cells)
                .withColumns(parent_cols)
                .withColumns(_cell_of_place(degrees))
            )
            child_cells = summarise(
                child_places,
                [*self._cell_key, *parent_cols],
                places=F.count("*"),
                **extents,
            )
            expanded = (
                search_cells.withColumns(parent_cols)
                .drop(*CELL_KEY)
                .join(child_cells, [*self.on, *parent_cols])
            )
            search_cells = self._promising(expanded).select(search_cells.columns)
            places = child_places.drop(*parent_cols)
        yield search_cells, places

    def _promising(self, search_cells: DataFrame) -> DataFrame:
        """Prune cells outside the bounding box or beyond the distance bound of the ``limit`` nearest places."""
        overlaps = []
        contained = []
        midpoint = []
        sides = []
        for centre, reach, place in _AXES:
            low = F.col(f"{place}_min")
            high = F.col(f"{place}_max")
            reach = F.col(reach)
            overlaps.append(
                (low - F.col(centre) <= reach) & (high - F.col(centre) >= -reach)
            )
            contained.append(
                (low - F.col(centre) >= -reach) & (high - F.col(centre) <= reach)
            )
            midpoint.append((low + high) / 2)
            sides.append(high - low)
        distance = great_circle_m(F.col("latitude"), F.col("longitude"), *midpoint)
        radius = EARTH_RADIUS_M * F.radians(F.hypot(*sides)) / 2
        cell_bounds = search_cells.filter(all_of(overlaps)).withColumns(
            {"near": distance - radius, "far": distance + radius}
        )
        search_window = Window.partitionBy(*self.search_key, *self.on)
        guaranteed_count = F.sum(F.when(all_of(contained), F.col("places"))).over(
            search_window.orderBy("far")
        )
        max_distance = F.min(F.when(F.col("certain") >= self.limit, F.col("far"))).over(
            search_window
        )
        bounded = cell_bounds.withColumn("certain", guaranteed_count).withColumn(
            "horizon", max_distance
        )
        return bounded.filter(
            F.col("horizon").isNull()
            | (F.col("near") <= F.col("horizon") + _TIE_TOLERANCE_M)
        )

    def _shortlist(self, search_cells: DataFrame, places: DataFrame) -> DataFrame:
        """Pair each search with its nearest places per cell, salting cells with many searches into tiles."""
        limit = self.limit
        key_aliases = {name: f"place_{name}" for name in (*self._cell_key, "tile")}

        def to_unit_vectors(
            latitudes: np.ndarray, longitudes: np.ndarray
        ) -> np.ndarray:
            lat_rad = np.radians(latitudes)
            lon_rad = np.radians(longitudes)
            return np.array(
                [
                    np.cos(lat_rad) * np.cos(lon_rad),
                    np.cos(lat_rad) * np.sin(lon_rad),
                    np.sin(lat_rad),
                ]
            )

        def find_nearest(search_table: pa.Table, place_table: pa.Table) -> pa.Table:
            (lat, lat_reach), (lon, lon_reach) = (
                [search_table[name].to_numpy() for name in axis[:2]] for axis in _AXES
            )
            place_lat = place_table["place_lat"].to_numpy()
            place_lon = place_table["place_lon"].to_numpy()
            place_vectors = to_unit_vectors(place_lat, place_lon)
            index_pairs = [np.empty((2, 0), int)]
            num_batches = min(
                len(lat), -(-len(lat) * len(place_lat) // _PAIRS_PER_STEP)
            )
            for batch in (
                np.array_split(np.arange(len(lat)), num_batches) if num_batches else ()
            ):
                in_bbox = np.abs(place_lat - lat[batch, None]) <= lat_reach[batch, None]
                in_bbox &= (
                    np.abs(place_lon - lon[batch, None]) <= lon_reach[batch, None]
                )
                cosines = np.where(
                    in_bbox,
                    to_unit_vectors(lat[batch], lon[batch]).T @ place_vectors,
                    -1.0,
                )
                kth = -min(limit, len(place_lat))
                max_angle = (
                    np.arccos(np.partition(cosines, kth)[:, kth].clip(-1, 1))
                    + _TIE_TOLERANCE_M / EARTH_RADIUS_M
                )
                search_idx, place_idx = np.nonzero(
                    in_bbox & (cosines >= np.cos(max_angle)[:, None])
                )
                index_pairs.append(np.array([batch[search_idx], place_idx]))
            search_idx, place_idx = np.hstack(index_pairs)
            left = search_table.drop_columns("tile").take(search_idx)
            right = place_table.drop_columns(list(key_aliases.values())).take(place_idx)
            return pa.table(
                [*left.columns, *right.columns],
                [*left.column_names, *right.column_names],
            )

        tile_counts = summarise(
            search_cells,
            self._cell_key,
            tiles=F.ceil(F.count("*") / _SEARCHES_PER_TILE),
        )
        salted = search_cells.join(tile_counts, self._cell_key).withColumn(
            "tile", F.pmod(F.xxhash64(*self.search_key), "tiles")
        )
        all_tiles = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
        replicated = (
            places.join(tile_counts, self._cell_key)
            .withColumn("tile", all_tiles)
            .withColumnsRenamed(key_aliases)
        )
        schema = StructType(
            [*search_cells.schema, *places.drop(*self._cell_key).schema]
        ).toNullable()
        left, right = (
            df.drop("tiles")
            .repartition(get_shuffle_partitions(df.sparkSession), *key)
            .groupBy(*key)
            for df, key in [(salted, key_aliases), (replicated, key_aliases.values())]
        )
        return left.cogroup(right).applyInArrow(find_nearest, schema)


def _cell_of_place(degrees: float) -> dict[str, Column]:
    return {
        cell: F.floor(F.col(place) / degrees)
        for cell, (_, _, place) in zip(CELL_KEY, _AXES, strict=True)
    }


def with_cell(places: DataFrame, degrees: float = _CELL_DEGREES[0]) -> DataFrame:
    """Add the grid cell containing each row's ``latitude`` and ``longitude``."""
    return places.withColumns(
        {
            cell: F.floor(F.col(axis[0]) / degrees)
            for cell, axis in zip(CELL_KEY, _AXES, strict=True)
        }
    )


def explode_search_cells(
    searches: DataFrame, degrees: float = _CELL_DEGREES[0]
) -> DataFrame:
    """Explode each search into one row per grid cell that its bounding box intersects."""
    for cell, (centre, reach, _) in zip(CELL_KEY, _AXES, strict=True):
        # Pad for floating-point error; each place is later checked against the exact bounding box.
        bounds = [
            F.floor((F.col(centre) + sign * (F.col(reach) + 1e-9)) / degrees)
            for sign in (-1, 1)
        ]
        searches = searches.withColumn(cell, F.explode(F.sequence(*bounds)))
    return searches
