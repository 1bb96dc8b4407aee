import re

from cutline.llm.components import connected_components


def test_chain_contraction_avoids_broadcasts_and_exploding_size_estimates(spark):
    components_df = connected_components(
        spark.range(24).selectExpr("id AS a", "id + 1 AS b")
    )
    rows = components_df.collect()
    assert sorted(row.id for row in rows) == list(range(25))
    assert len({row.component for row in rows}) == 1
    query_execution = components_df._jdf.queryExecution()
    assert "BroadcastExchange" not in query_execution.executedPlan().toString()
    exponents = re.findall(
        r"sizeInBytes=[\d.]+E\+(\d+)", query_execution.stringWithStats()
    )
    assert max(map(int, exponents), default=0) < 100
