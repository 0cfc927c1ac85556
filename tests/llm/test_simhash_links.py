from riskloom.llm import components, simhash


def test_fingerprint_index_is_not_broadcast(spark, capsys):
    prints = spark.createDataFrame([(0, "a"), (7, "b"), (15, "c"), (-1, "d")], "fingerprint long, first string")
    links = simhash._links(prints, 3)
    links.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert sorted(map(tuple, links.distinct().collect())) == [("a", "b"), ("b", "c")]


def test_no_table_of_groups_passes_through_the_driver(spark, monkeypatch):
    plans, stored = [], components.stored

    def recorded(df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stored(df, name)

    monkeypatch.setattr(components, "stored", recorded)
    docs = spark.createDataFrame([(1, "a b c"), (2, "a b c"), (3, "d e f g")], "doc_id long, text string")
    found = simhash.near_duplicates(docs)
    plans.append(found._jdf.queryExecution().executedPlan().toString())
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == {1: 1, 2: 1, 3: 3}
    assert any("SortMergeJoin" in p for p in plans) and not any("BroadcastHashJoin" in p for p in plans)
