"""Connected components of edge tables."""

from brewlake.operators.components import connected_components


def test_long_chain_takes_few_rounds(spark, monkeypatch):
    from pyspark.sql.classic.dataframe import DataFrame

    rounds, plain = [], DataFrame.checkpoint
    monkeypatch.setattr(DataFrame, "checkpoint", lambda self, *a: rounds.append(1) or plain(self, *a))
    chain = spark.range(1, 600).selectExpr("id as a", "id - 1 as b").unionByName(spark.createDataFrame([(900, 901), (7, 7), (None, 3)], "a long, b long"))
    got = {r.node: r.component for r in connected_components(chain).collect()}
    assert got == {**{i: 0 for i in range(600)}, 900: 900, 901: 900}
    assert len(rounds) <= 14


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a string, b string")).collect() == []
