"""Reading Parquet tables."""

from __future__ import annotations

from tallyline.sources.tables import table


def test_a_table_is_a_file_or_a_folder_of_files(spark, scratch):
    spark.range(90).repartition(3).write.parquet(f"{scratch}/many.parquet")
    read = table(spark, f"{scratch}/", "many")
    assert read.count() == 90
    assert "Exchange" not in read._jdf.queryExecution().executedPlan().toString()
