"""Search for spots and assign them to plan slots.

``plans`` is the output of :func:`build_plan_outlines`. The arrays collected per plan are bounded by the
number of slots in a day.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fairday.config import CATEGORIES
from fairday.functions.geo import search_box
from fairday.functions.numeric import lookup
from fairday.functions.text import non_empty
from fairday.operators.geocoding import (
    PROVIDERS,
    explode_providers,
    resolve_locations,
    provider_rank,
)
from fairday.operators.nearest import (
    CELL_KEY,
    NearestJoin,
    explode_search_cells,
    with_cell,
)
from fairday.operators.ordering import top
from fairday.operators.reshape import Keys, record, summarise
from fairday.operators.schedules import (
    PLAN_RULES,
    PlanRules,
    has_point,
    build_schedules,
    slot_times,
)
from fairday.session import broadcast_if_small, materialize, get_shuffle_partitions

# Place kinds for each slot kind, in order of preference.
KEYWORDS = {
    "outdoor": ["park", "shrine", "viewpoint", "garden"],
    "indoor": ["aquarium", "gallery", "museum", "cinema"],
    "relax": ["cafe", "hot_spring", "library", "spa"],
    "lunch": ["restaurant", "ramen", "soba"],
    "cafe": ["cafe"],
}
SEARCHED_KEYWORDS = 2

# A spot name may already be in the plan, so fetch more candidates than slots and more results than candidates.
EXTRA_CANDIDATES = 1
EXTRA_RESULTS = 2

MIN_WISH_RADIUS_M = 5000

SPOT_COLUMNS = ("spot_name", "spot_source", "place_id", "distance_m")
_SLOT_DEMAND_KEY = ("request_id", "slot_kind", "needed")

# Target number of wish-to-name comparisons per task.
COMPARISONS_PER_TILE = 50_000_000


def build_plan_outlines(
    validated_requests: DataFrame, places: DataFrame, rules: PlanRules = PLAN_RULES
) -> DataFrame:
    """Build slots and wishes for valid requests with a resolvable location, without assigning spots."""
    plans = build_schedules(
        resolve_locations(validated_requests.filter(F.col("status") == "ok"), places),
        rules,
    )
    location_columns = ["area_name", "latitude", "longitude", "radius_m"]
    return materialize(
        plans.select(
            "request_id",
            "received_at",
            "category",
            *location_columns,
            "slots",
            "wishes",
        )
    )


def _select_spots(places: DataFrame) -> DataFrame:
    name = F.coalesce(
        non_empty(F.col("name")), non_empty(F.substring_index("display_name", ",", 1))
    )
    eligible_places = places.filter(
        F.col("provider").isin(*PROVIDERS)
        & (F.col("kind") != "area")
        & name.isNotNull()
    )
    return eligible_places.select(
        "place_id", "provider", "kind", name.alias("spot_name"), "latitude", "longitude"
    )


def _fallback_search_link(keyword: Column) -> Column:
    """Build a search-link placeholder to use when no spot is found."""
    null_bigint = F.lit(None).cast("bigint")
    name = F.concat(F.lit("nearby "), keyword)
    return record(
        spot_name=name,
        spot_source=F.lit("link"),
        place_id=null_bigint,
        distance_m=null_bigint,
    )


def _search(
    searches: DataFrame,
    spots: DataFrame,
    search_key: Keys,
    join_column: str,
    limit: int,
) -> DataFrame:
    """Return the nearest spots in each search's ``radius_m`` bounding box, from the first provider with a match."""
    bounded_searches = explode_providers(
        searches.withColumns(search_box(F.col("latitude"), F.col("radius_m")))
    )
    candidates = NearestJoin(search_key, [join_column, "provider"], limit).candidates(
        bounded_searches, spots
    )
    order_by = ["choice", "distance_m", "place_id"]
    first_provider = F.first("provider").over(
        Window.partitionBy(*search_key).orderBy(*order_by)
    )
    ranked = top(
        candidates.withColumn("choice", provider_rank()), search_key, order_by, limit
    ).withColumn("spot_source", first_provider)
    return ranked.filter(F.col("provider") == F.col("spot_source"))


def nearby(
    requests: DataFrame,
    places: DataFrame,
    limit: int = 5,
    rules: PlanRules = PLAN_RULES,
) -> DataFrame:
    """Return the nearest places of the preferred kind for each request's category."""
    kind_by_category = {category: KEYWORDS[category][0] for category in CATEGORIES}
    searches = requests.filter(has_point()).select(
        "request_id",
        "latitude",
        "longitude",
        rules.radius_m().alias("radius_m"),
        lookup(F.col("category"), kind_by_category).alias("kind"),
    )
    spots = _select_spots(places).filter(F.col("kind").isin(*kind_by_category.values()))
    matches = _search(searches.dropna(), spots, ["request_id"], "kind", limit)
    return matches.select(
        "request_id", "rank_no", "place_id", "spot_name", "spot_source", "distance_m"
    )


def match_spots_to_wishes(wishes: DataFrame, spots: DataFrame) -> DataFrame:
    """Match each ``wish`` to spots by kind or name substring, within the grid cells its search covers.

    Wishes are deduplicated per cell. To limit skew, cells with many comparisons are salted into several tiles.
    """
    bounded_wishes = wishes.withColumns(
        search_box(F.col("latitude"), F.col("radius_m"))
    )
    wish_cells = materialize(
        explode_search_cells(bounded_wishes).select("wish", *CELL_KEY).distinct()
    )
    indexed_spots = with_cell(spots)
    cell_counts = (
        wish_cells.groupBy(*CELL_KEY)
        .count()
        .join(summarise(indexed_spots, CELL_KEY, spots=F.count("*")), list(CELL_KEY))
    )
    num_tiles = F.least(
        F.ceil(F.col("count") * F.col("spots") / COMPARISONS_PER_TILE), F.col("spots")
    ).alias("tiles")
    cells = broadcast_if_small(
        materialize(cell_counts.select(*CELL_KEY, num_tiles)), F.lit(64)
    )

    salted_key = [*CELL_KEY, "tile"]
    salted_spots = indexed_spots.join(cells, list(CELL_KEY)).withColumn(
        "tile", F.pmod(F.xxhash64("place_id"), "tiles")
    )
    replicated_wishes = wish_cells.join(cells, list(CELL_KEY)).withColumn(
        "tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    )
    joined = salted_spots.repartition(
        get_shuffle_partitions(spots.sparkSession), *salted_key
    ).join(replicated_wishes.drop("tiles"), salted_key)
    return joined.filter(
        (F.col("kind") == F.col("wish")) | F.contains("spot_name", "wish")
    ).select(*spots.columns, "wish")


def find_nearest_wish_spots(plans: DataFrame, places: DataFrame) -> DataFrame:
    """Return the nearest spot for each wish that has a slot, falling back to a search link."""
    scheduled_wishes = F.slice("wishes", 1, F.array_size("slots"))
    wishes = plans.select(
        "request_id",
        "latitude",
        "longitude",
        F.greatest("radius_m", F.lit(MIN_WISH_RADIUS_M)).alias("radius_m"),
        F.posexplode(scheduled_wishes).alias("index", "wish"),
    ).withColumn("wish_no", F.col("index") + 1)
    wish_key = ["request_id", "wish_no"]
    matches = materialize(match_spots_to_wishes(wishes, _select_spots(places)))
    nearest = _search(wishes, matches, wish_key, "wish", limit=1).select(
        *wish_key, F.struct(*SPOT_COLUMNS).alias("spot")
    )
    spots = wishes.join(nearest, wish_key, "left").withColumn(
        "spot", F.coalesce("spot", _fallback_search_link(F.col("wish")))
    )
    return spots.select(*wish_key, "wish", "spot.*")


def _compute_slot_demand(plans: DataFrame) -> DataFrame:
    """Count the candidates ``needed`` per plan and slot kind, for slots not filled by wishes."""
    free_slot_kinds = F.slice(
        "slots.kind", F.array_size("wishes") + 1, F.array_size("slots")
    )
    exploded = plans.withColumn("free", free_slot_kinds).withColumn(
        "slot_kind", F.explode(F.array_distinct("free"))
    )
    slot_count = F.array_size("free") - F.array_size(
        F.array_remove("free", F.col("slot_kind"))
    )
    needed = (slot_count + EXTRA_CANDIDATES).alias("needed")
    return exploded.select(
        "request_id", "slot_kind", needed, "latitude", "longitude", "radius_m"
    )


def _search_keyword_matches(
    slot_demand: DataFrame, places: DataFrame, rules: PlanRules
) -> DataFrame:
    """Search the top keywords of each slot kind in a single join, returning one row per ``hit``."""
    keywords = F.slice(lookup(F.col("slot_kind"), KEYWORDS), 1, SEARCHED_KEYWORDS)
    searches = slot_demand.select(
        "*", F.posexplode(keywords).alias("search_no", "kind")
    )
    searched_kinds = [
        kind for kinds in KEYWORDS.values() for kind in kinds[:SEARCHED_KEYWORDS]
    ]
    spots = _select_spots(places).filter(F.col("kind").isin(searched_kinds))
    max_results = rules.max_slots + EXTRA_CANDIDATES + EXTRA_RESULTS
    matches = _search(
        searches, spots, [*_SLOT_DEMAND_KEY, "search_no"], "kind", max_results
    )
    candidate = record(keyword=F.col("kind"), spot=F.struct(*SPOT_COLUMNS)).alias(
        "candidate"
    )
    top_matches = matches.filter(F.col("rank_no") <= F.col("needed") + EXTRA_RESULTS)
    return top_matches.select(
        *_SLOT_DEMAND_KEY, F.struct("search_no", "rank_no", candidate).alias("hit")
    )


def _build_candidate_lists(
    plans: DataFrame, places: DataFrame, rules: PlanRules
) -> DataFrame:
    """Build a ranked ``candidates`` array of (keyword, spot) structs per plan and slot kind."""
    slot_demand = _compute_slot_demand(plans)
    hits = _search_keyword_matches(slot_demand, places, rules).unionByName(
        slot_demand.select(*_SLOT_DEMAND_KEY), allowMissingColumns=True
    )
    grouped_hits = summarise(
        hits, _SLOT_DEMAND_KEY, hits=F.sort_array(F.collect_list("hit"))
    )
    needed = F.col("needed")
    keywords = lookup(F.col("slot_kind"), KEYWORDS)
    # Include a search only if earlier ones returned too few hits, i.e. its first hit is at a position <= needed.
    selected_hits = F.filter(
        "hits",
        lambda hit: F.array_position("hits.search_no", hit["search_no"]) <= needed,
    )
    shortfall = F.greatest(needed - F.array_size("found"), F.lit(0))
    links = F.transform(
        F.slice(keywords, 1, shortfall),
        lambda keyword: record(keyword=keyword, spot=_fallback_search_link(keyword)),
    )
    matches = grouped_hits.withColumn("found", selected_hits["candidate"])
    return matches.select(
        *_SLOT_DEMAND_KEY, F.concat("found", links).alias("candidates")
    )


def find_spot_candidates(
    plans: DataFrame, places: DataFrame, rules: PlanRules = PLAN_RULES
) -> DataFrame:
    """Return candidate spots per plan and unfilled slot kind, padded with search links."""
    entries = F.posexplode_outer("candidates").alias("index", "entry")
    exploded = _build_candidate_lists(plans, places, rules).select("*", entries)
    candidate_no = (F.col("index") + 1).alias("candidate_no")
    return exploded.select(
        "request_id",
        "slot_kind",
        candidate_no,
        "needed",
        "entry.keyword",
        "entry.spot.*",
    )


def _with_spot_options(
    plans: DataFrame, places: DataFrame, rules: PlanRules
) -> DataFrame:
    """Add ``wished`` (spots for wishes) and ``offered`` (candidates by slot kind) to each plan.

    A union with a single aggregation avoids two joins.
    """
    wish_spots = find_nearest_wish_spots(plans, places).select(
        "request_id",
        F.struct("wish_no", F.struct(*SPOT_COLUMNS).alias("spot")).alias("wished"),
    )
    candidate_spots = _build_candidate_lists(plans, places, rules).select(
        "request_id", F.struct("slot_kind", "candidates.spot").alias("offered")
    )
    combined = plans.select("request_id", F.struct("*").alias("plan"))
    for options in (wish_spots, candidate_spots):
        combined = combined.unionByName(options, allowMissingColumns=True)
    return summarise(
        combined,
        ["request_id"],
        plan=F.first("plan", ignorenulls=True),
        wished=F.sort_array(F.collect_list("wished"))["spot"],
        offered=F.map_from_entries(F.collect_list("offered")),
    ).select("plan.*", "wished", "offered")


def build_itineraries(
    plans: DataFrame, places: DataFrame, rules: PlanRules = PLAN_RULES
) -> DataFrame:
    """Add ``stops`` to each plan: wishes first, then the first unused candidate for each remaining slot."""

    def append_next_spot(visited: Column, kind: Column) -> Column:
        unvisited = F.filter(
            F.col("offered")[kind],
            lambda spot: ~F.array_contains(visited["spot_name"], spot["spot_name"]),
        )
        return F.concat(
            visited,
            F.array(
                F.coalesce(
                    F.get(unvisited, 0),
                    _fallback_search_link(lookup(kind, KEYWORDS)[0]),
                )
            ),
        )

    def build_stop(slot: Column, index: Column) -> Column:
        kind = F.when(index < F.array_size("wished"), "wish").otherwise(slot["kind"])
        spot_fields = (F.col("spots")[index][name].alias(name) for name in SPOT_COLUMNS)
        return F.struct(
            (index + 1).alias("slot_no"),
            *slot_times(slot),
            kind.alias("slot_kind"),
            *spot_fields,
        )

    free_slot_kinds = F.slice(
        "slots.kind", F.array_size("wished") + 1, F.array_size("slots")
    )
    assigned = _with_spot_options(plans, places, rules).withColumn(
        "spots", F.aggregate(free_slot_kinds, F.col("wished"), append_next_spot)
    )
    return assigned.select(
        *plans.columns, F.transform("slots", build_stop).alias("stops")
    )
