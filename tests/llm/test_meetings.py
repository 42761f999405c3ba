"""Links within groups, found block by block, against the known classes of made-up members."""

import pytest
from pyspark.sql import functions as F

from tripmeter.llm.components import components
from tripmeter.llm.meetings import spanning_group_links


@pytest.mark.parametrize("classes, most_copies", [(1, 1.5), (3, 40)])
def test_members_of_a_class_are_connected(spark, classes, most_copies):
    """With one class, as in a group of near copies, each member moves about once."""
    members = spark.range(200).selectExpr("5L as `group`", "id as node", "1 as size", "200L as group_size", "0 as members")
    moved = []

    def linked(dealt):
        moved.append(dealt.count())
        other = dealt.withColumnRenamed("node", "other")
        pairs = dealt.join(other, ["group", "low", "high"]).where((F.col("node") - F.col("other")) % classes == 0)
        return pairs.selectExpr("node as a", "other as b")

    found = components(spanning_group_links(members, 10, linked)).collect()
    assert {r.node: r.component for r in found} == {i: i % classes for i in range(classes, 200)}
    assert sum(moved) <= 200 * most_copies
