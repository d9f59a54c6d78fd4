from unittest.mock import patch

from farelake.llm import components
from farelake.llm.components import connected_components
from farelake.sources.tables import create_literal_df


def test_long_chain_and_star_each_form_one_component(spark):
    chain_edges = [(node, node + 1) for node in range(3000)]
    star_edges = [(-1, -node) for node in range(2, 2000)]
    roots_df = connected_components(
        create_literal_df(
            spark,
            [*chain_edges, *star_edges, *star_edges, (9000, 9000), (1, None)],
            "a long, b long",
        )
    )
    assert sorted(
        row["count"] for row in roots_df.groupBy("root").count().collect()
    ) == [1999, 3001]
    # The optimizer's size estimate must not compound across iterations.
    assert len(
        roots_df._jdf.queryExecution()
        .optimizedPlan()
        .stats()
        .simpleString()
        .partition("E+")[2]
    ) <= len("999 B")


def test_stars_of_any_size_are_contracted_in_one_iteration(spark):
    star_edges = [
        (-size, size + leaf) for size in (1, 30, 2000) for leaf in range(size)
    ]
    with patch.object(components, "_hook", wraps=components._hook) as hook_spy:
        roots_df = connected_components(
            create_literal_df(spark, star_edges, "a long, b long")
        )
    assert sorted(
        row["count"] for row in roots_df.groupBy("root").count().collect()
    ) == [2, 31, 2001]
    assert hook_spy.call_count == 1
