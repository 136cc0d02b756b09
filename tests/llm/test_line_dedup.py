"""Line deduplication of a table with columns named like the operator's own, and repeated rows; texts are made up."""

from ledgerlens.llm import line_dedup


def test_clashing_columns_and_repeated_rows(spark):
    rows = [(1, "a shared long line\nown text of one", 7), (2, "A shared long line \nown text of two", 8), (2, "A shared long line \nown text of two", 8)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lines int")
    left = line_dedup.without_repeated_lines(table)
    assert left.columns == table.columns
    assert sorted(map(tuple, left.collect())) == [(1, rows[0][1], 7), (2, "own text of two", 8), (2, "own text of two", 8)]


def test_stored_runs_are_not_shuffled_again(spark):
    keys = spark.range(1000).selectExpr("xxhash64(id) as key", "hash(id) as check")
    runs = line_dedup.LineRuns(spark, buckets=4)
    try:
        runs.add(keys.where("key > 0"))
        left = runs.new_keys(keys.repartition(4, "key", "check").hint("merge"))
        assert left.count() == keys.where("key <= 0").count()
        run_side = left._jdf.queryExecution().executedPlan().toString().split("LeftAnti")[1]
        assert run_side.count("Exchange") == 1 and "Bucketed: true" in run_side
    finally:
        runs.drop()
