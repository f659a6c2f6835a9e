from phrasestats.session import path_exists, stage_result, stage_table


def test_a_result_outlives_the_tables_made_for_it(spark):
    made = []

    def double():
        first = stage_table(spark.range(5), "first")
        made.append(first.inputFiles()[0].rpartition("/")[0])
        return first.selectExpr("id * 2 AS id")

    kept = stage_table(spark.range(3), "kept")
    result = stage_result(spark, double, "result")
    assert sorted(r.id for r in result.collect()) == [0, 2, 4, 6, 8]
    assert not path_exists(spark, made[0])
    assert kept.count() == 3
