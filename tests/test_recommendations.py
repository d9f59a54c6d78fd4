import random
from collections import Counter

from farelake.jobs.recommendations import MAX_LISTED_PLACES, RouteRecommender
from farelake.sources.tables import create_literal_df
from tests.comparing import to_sorted_rows


def test_recommendations_match_brute_force_scoring_for_any_history_size(spark):
    rng = random.Random(0)
    cities = "0ABCDEFGHIJKLMNOP"
    trip_counts = {"agency": 150, **{f"c{i}": 1 + i % 40 for i in range(60)}}
    trips = [
        (customer, *rng.sample(cities, 2))
        for customer, count in trip_counts.items()
        for _ in range(count)
    ]
    trips.append(("homeless", "0", "A"))
    assert len({trip for trip in trips if trip[0] == "agency"}) > MAX_LISTED_PLACES
    route_counts = Counter(trip[1:] for trip in trips if "0" not in trip)
    origin_counts = Counter(origin for origin, _ in route_counts.elements())

    def compute_top_routes(customer):
        history = [trip[1:] for trip in trips if trip[0] == customer]
        home_city = min(
            (-sum(route[0] == origin and "0" not in route for route in history), origin)
            for origin, _ in history
        )[1]
        scores = {
            " -> ".join(route): 0.5
            * (count / origin_counts[home_city] if route[0] == home_city else 0)
            + 0.5 * count / route_counts.total()
            for route, count in route_counts.items()
            if route not in history and route[::-1] not in history
        }
        return sorted(scores.items(), key=lambda entry: (-entry[1], entry[0]))[:5]

    recommender = RouteRecommender(
        create_literal_df(
            spark, trips, "customer string, origin string, destination string"
        )
    )
    expected = [
        (customer, compute_top_routes(customer))
        for customer in sorted([*trip_counts, "homeless"])
    ]
    assert (
        sorted(
            (row.customer, list(map(tuple, row.best)))
            for row in recommender.shortlists().collect()
        )
        == expected
    )
    expected_ranked = [
        (customer, rank, *entry)
        for customer, top_routes in expected
        for rank, entry in enumerate(top_routes, start=1)
    ]
    assert to_sorted_rows(recommender.recommend()) == expected_ranked
