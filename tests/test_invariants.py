"""Results do not depend on partitioning."""

import pytest

from hromada.plans import comparisons, statements


@pytest.mark.parametrize("report", [statements.fiscal_indicators, comparisons.surplus_waterfall])
def test_results_survive_repartitioning(spark, sf001, report):
    def run(partitions):
        spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        try:
            return sorted((tuple(r) for r in report(spark, sf001).collect()), key=str)
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "4")
            spark.conf.set("spark.sql.adaptive.enabled", "true")

    assert run(1) == run(7)
