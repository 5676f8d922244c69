from tallyloom.llm.id_filter import prefilter_by_ids


def test_prefilter_has_no_false_negatives_and_few_false_positives(large_spark):
    df = large_spark.range(-15_000, 15_000)
    ids_df = large_spark.range(-15_000, 15_000, 3)
    passed_ids = [
        row.id
        for row in prefilter_by_ids(
            df, ids_df.selectExpr("int(id) AS id"), "id"
        ).collect()
    ]
    assert (
        set(passed_ids) >= set(range(-15_000, 15_000, 3))
        and len(set(passed_ids)) == len(passed_ids) < 10_100
    )


def test_non_numeric_ids_pass_unless_id_list_is_empty(spark):
    df = spark.createDataFrame([("a",), ("b",), (None,)], "id string")
    assert prefilter_by_ids(df, df.where("id = 'a'"), "id").count() == 3
    assert prefilter_by_ids(df, df.limit(0), "id").count() == 0
