from tenurekit.plans import features


def test_split_rows_are_read_without_a_join(spark, monkeypatch, tmp_path):
    rows = spark.createDataFrame([(f"m{i}", i % 3 == 0, i) for i in range(200)], "msno string, my_is_churn boolean, x int")
    monkeypatch.setattr(features, "wide_table_job", lambda *_: rows)
    wide, train, test = features.split_tables(spark, str(tmp_path))
    assigned = dict(features.stratified_split_job(spark, str(tmp_path)).select("msno", "split").collect())
    assert wide.columns == [*rows.columns, "split"]
    assert sorted(map(tuple, wide.collect())) == sorted((*r, assigned[r.msno]) for r in rows.collect())
    assert {r.msno for r in train.collect()} == {m for m, s in assigned.items() if s == "train"}
    assert {r.msno for r in test.collect()} == {m for m, s in assigned.items() if s == "test"}
    assert "Join" not in wide._jdf.queryExecution().optimizedPlan().toString()
