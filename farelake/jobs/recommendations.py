"""Cross-selling: recommend routes a customer has not travelled yet and measure the hit rate on later purchases."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    flatten,
    floor,
    get,
    inline,
    lit,
    posexplode_outer,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from farelake.concurrency import run_concurrently
from farelake.functions.trips import MISSING_VALUE, route
from farelake.operators.lookups import Lookup
from farelake.operators.ordering import with_running_totals
from farelake.sources.layers import LayerVersion
from farelake.sources.scratch import materialize

ROUTES_PER_CUSTOMER = 5
HOME_WEIGHT = 0.5

# Routes are ranked per origin and globally. The global ranking uses this sentinel key, which no valid origin has.
_GLOBAL_ORIGIN = MISSING_VALUE

# The top N routes of each ranking are also stored as an array, which covers all but customers with the most routes.
MAX_LISTED_PLACES = 64
_TRIPS_PER_ROW = MAX_LISTED_PLACES // 2


class RouteRecommender:
    """Scores routes by their share of global sales and of sales from the customer's home (most frequent origin).

    Both shares increase with popularity, so the best new routes are near the top of the global and home rankings.
    The search depth is bounded by the customer's own route count, which keeps the cost linear and avoids a cross
    join of customers and routes. If that depth is within ``MAX_LISTED_PLACES``, candidates come from the two top-N
    arrays without a shuffle; otherwise they come from a join with the full rankings.
    """

    def __init__(self, train: DataFrame):
        self.histories = materialize(_build_customer_histories(train))
        self.customers = self.histories.filter(col("part") == 0)
        trips_by_route = (
            _explode_trips(self.histories)
            .filter(_is_valid_route())
            .groupBy(route("origin", "destination").alias("route"))
        )
        route_sales = materialize(
            trips_by_route.agg(
                F.min("origin").alias("origin"), F.sum("count").alias("sales")
            ).withColumn("ranking", explode(array("origin", lit(_GLOBAL_ORIGIN))))
        )
        ranked = with_running_totals(
            route_sales, [desc("sales"), "route"], {"place": lit(1)}, ["ranking"]
        )
        self.rankings = Lookup.of(ranked.drop("place_all"), ["ranking", "place"])
        top_routes = Lookup.of(
            self.rankings.table.filter(col("place") <= MAX_LISTED_PLACES), ["ranking"]
        )
        entries = sort_array(collect_list(struct("place", "route", "origin", "sales")))
        self.lists = replace(
            top_routes,
            table=materialize(
                top_routes.table.groupBy("ranking").agg(entries.alias("entries"))
            ),
        )
        sales_by_origin = route_sales.groupBy(col("ranking").alias("home")).agg(
            F.sum("sales").alias("home_sales")
        )
        self.home_sales = Lookup.of(sales_by_origin, ["home"])
        self.all_sales = self.home_sales.table.agg(F.max("home_sales")).first()[0] or 1

    def recommend(
        self, count: int = ROUTES_PER_CUSTOMER, home_weight: float = HOME_WEIGHT
    ) -> DataFrame:
        """Return each customer's top ``count`` routes not travelled in either direction, breaking ties by name."""
        return _explode_with_rank(self.shortlists(count, home_weight))

    def shortlists(
        self, count: int = ROUTES_PER_CUSTOMER, home_weight: float = HOME_WEIGHT
    ) -> DataFrame:
        """Return the recommendations as one row per customer, with routes and scores in the ``best`` array."""
        depth = 2 * col("routes") + count
        short_histories = self.customers.filter(depth <= MAX_LISTED_PLACES).withColumn(
            "depth", depth.cast("int")
        )
        long_histories = self.histories.filter(depth > MAX_LISTED_PLACES).withColumn(
            "depth", depth
        )
        return self._from_lists(short_histories, count, home_weight).union(
            self._from_rankings(long_histories, count, home_weight)
        )

    def _score(self, origin: Column, sales: Column, home_weight: float) -> Column:
        home_share = when(origin == col("home"), sales / col("home_sales")).otherwise(
            0.0
        )
        return home_weight * home_share + (1 - home_weight) * sales / self.all_sales

    def _from_lists(
        self, customers: DataFrame, count: int, home_weight: float
    ) -> DataFrame:
        global_entries = (
            self.lists.table.filter(col("ranking") == _GLOBAL_ORIGIN)
            .select("entries")
            .scalar()
        )
        home_candidates = F.filter(
            F.slice("entries", 1, "depth"), lambda entry: entry.origin == col("home")
        )
        other_candidates = F.filter(
            "overall", lambda entry: entry.origin != col("home")
        )
        candidates = concat(coalesce(home_candidates, array()), other_candidates)
        travelled_routes = flatten(
            transform(
                "trips",
                lambda trip: _bidirectional_routes(trip.origin, trip.destination),
            )
        )

        def exclude_routes(routes: Column) -> Column:
            return F.filter(
                candidates, lambda entry: ~array_contains(routes, entry.route)
            )

        def to_sort_key(entry: Column) -> Column:
            negated_score = -self._score(entry.origin, entry.sales, home_weight)
            return struct(negated_score.alias("loss"), entry.route.alias("route"))

        # Bind the travelled routes to a lambda argument so they are evaluated once, not once per candidate.
        new_routes = transform(array(travelled_routes), exclude_routes)[0]
        top_routes = F.slice(sort_array(transform(new_routes, to_sort_key)), 1, count)
        best = transform(
            top_routes,
            lambda entry: struct(
                entry.route.alias("route"), (-entry.loss).alias("score")
            ),
        )
        with_home_sales = self.home_sales.attach(customers, "customer")
        with_entries = self.lists.attach(
            with_home_sales, "customer", {"ranking": "home"}, like=customers
        )
        return with_entries.withColumn(
            "overall", F.slice(global_entries, 1, "depth")
        ).select("customer", best.alias("best"))

    def _from_rankings(
        self, histories: DataFrame, count: int, home_weight: float
    ) -> DataFrame:
        candidate_ranks = (
            self.home_sales.attach(histories.filter(col("part") == 0), "customer")
            .withColumn(
                "ranking", explode(array_distinct(array("home", lit(_GLOBAL_ORIGIN))))
            )
            .withColumn("place", explode(sequence(lit(1), "depth")))
        )
        travelled_route = explode(
            _bidirectional_routes(col("origin"), col("destination"))
        )
        rank_window = Window.partitionBy("customer").orderBy(desc("score"), "route")
        sorted_entries = sort_array(
            collect_list(struct("rank", struct("route", "score").alias("entry")))
        )
        return (
            self.rankings.attach(candidate_ranks, "customer")
            .filter(
                (col("origin") == col("home")) != (col("ranking") == _GLOBAL_ORIGIN)
            )
            .select(
                "customer",
                "route",
                self._score(col("origin"), col("sales"), home_weight).alias("score"),
            )
            .join(
                _explode_trips(histories).select(
                    "customer", travelled_route.alias("route")
                ),
                ["customer", "route"],
                "left_anti",
            )
            .withColumn("rank", row_number().over(rank_window))
            .filter(col("rank") <= count)
            .groupBy("customer")
            .agg(sorted_entries["entry"].alias("best"))
        )


def _is_valid_route() -> Column:
    return (col("origin") != MISSING_VALUE) & (col("destination") != MISSING_VALUE)


def _bidirectional_routes(origin: Column, destination: Column) -> Column:
    return array(route(origin, destination), route(destination, origin))


def _build_customer_histories(train: DataFrame) -> DataFrame:
    """Aggregate each customer's ``home``, ``routes`` count and ``trips``, chunked into parts to limit row size."""
    customer_window = Window.partitionBy("customer")
    departures = F.sum(when(_is_valid_route(), col("count")).otherwise(0)).over(
        Window.partitionBy("customer", "origin")
    )
    summary_columns = {
        "home": F.min(struct(-col("departures"), "origin")).over(customer_window)[
            "origin"
        ],
        "routes": F.count("*").over(customer_window),
        "part": floor(
            (row_number().over(customer_window.orderBy("origin")) - 1) / _TRIPS_PER_ROW
        ),
    }
    trip_counts = (
        train.groupBy("customer", "origin", "destination")
        .count()
        .repartition("customer")
    )
    grouped = (
        trip_counts.withColumn("departures", departures)
        .withColumns(summary_columns)
        .groupBy("customer", *summary_columns)
    )
    return grouped.agg(
        collect_list(struct("origin", "destination", "count")).alias("trips")
    )


def _explode_trips(histories: DataFrame) -> DataFrame:
    return histories.select("customer", inline("trips"))


def _explode_with_rank(shortlists: DataFrame, *extra_columns: str) -> DataFrame:
    # A non-outer explode would make Spark infer a filter that evaluates the array a second time.
    entries = shortlists.select(
        "customer", *extra_columns, posexplode_outer("best").alias("index", "entry")
    )
    return entries.dropna(subset="index").select(
        "customer", (col("index") + 1).alias("rank"), "entry.*", *extra_columns
    )


def build_recommendations(
    train: DataFrame,
    holdout: DataFrame,
    out: LayerVersion,
    count: int = ROUTES_PER_CUSTOMER,
    home_weight: float = HOME_WEIGHT,
) -> None:
    """Write ``recommendations`` fitted on ``train``; ``is_hit`` flags routes the customer bought in ``holdout``.

    The ``hit_share`` report gives the share of customers with a hit, for the model and a popularity-only baseline.
    """
    recommender = RouteRecommender(train)
    purchased_routes = holdout.select(
        col("customer").alias("buyer"), route("origin", "destination").alias("bought")
    )
    purchased_routes = materialize(purchased_routes.distinct())
    # A nullable join condition would make Spark infer a filter that evaluates the array a second time.
    is_recommended = coalesce(array_contains("best.route", col("bought")), lit(False))
    is_hit = (col("customer") == col("buyer")) & is_recommended

    def write_recommendations() -> DataFrame:
        joined = recommender.shortlists(count, home_weight).join(
            purchased_routes, is_hit, "left"
        )
        # Unlike a groupBy, a window reuses the join's output ordering and needs no extra sort.
        customer_window = Window.partitionBy("customer")
        with_hits = joined.withColumn(
            "hits", collect_list("bought").over(customer_window)
        )
        ranked = _explode_with_rank(
            with_hits.filter(col("bought").eqNullSafe(get("hits", 0))), "hits"
        )
        flagged = ranked.withColumn(
            "is_hit", array_contains("hits", col("route"))
        ).drop("hits")
        return out.write("recommendations", flagged)

    model_hits, baseline_hits, customer_count = run_concurrently(
        out.spark,
        lambda: write_recommendations()
        .filter("is_hit")
        .select("customer")
        .distinct()
        .count(),
        lambda: recommender.shortlists(count, 0.0)
        .join(purchased_routes, is_hit, "left_semi")
        .count(),
        recommender.customers.count,
    )
    out.report(
        "hit_share",
        (
            {
                "model": model_hits / customer_count,
                "baseline": baseline_hits / customer_count,
            }
            if customer_count
            else {}
        ),
    )
