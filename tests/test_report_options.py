"""Reports with other arguments than their defaults."""

from hromada.plans import comparisons, statements


def test_pages_follow_each_other(spark, sf0001):
    table = statements.fiscal_indicators(spark, sf0001).orderBy("city", "rep_period").collect()
    pages = [statements.statement_page(spark, sf0001, page, 7).collect() for page in range(3)]
    rows = [r for page in pages for r in sorted(page, key=lambda r: r.position)]
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    assert [(r.city, r.rep_period) for r in rows] == [(r.city, r.rep_period) for r in table[:21]]
    assert statements.statement_page(spark, sf0001, len(table), 7).count() == 0


def test_waterfall_of_one_community_is_its_part_of_the_whole(spark, sf0001):
    every = comparisons.surplus_waterfall(spark, sf0001).collect()
    for city in sorted({r.city for r in every})[:2]:
        one = comparisons.surplus_waterfall(spark, sf0001, city=city).collect()
        assert len(one) == 11
        assert sorted(map(tuple, one), key=str) == sorted((tuple(r) for r in every if r.city == city), key=str)
    assert comparisons.surplus_waterfall(spark, sf0001, city="nowhere").count() == 0
