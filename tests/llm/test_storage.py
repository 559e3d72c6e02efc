"""Intermediate tables of corpus jobs."""

import os

from incident_analytics.llm import storage


def test_saved_tables_stay_until_they_are_removed(spark):
    storage.remove_saved(spark)
    df = spark.range(5)
    kept = [storage.saved(df, "one"), storage.saved(df.where("id > 2"), "two")]
    assert [x.count() for x in kept] == [5, 2]
    folders = [os.path.dirname(x.inputFiles()[0].removeprefix("file://")) for x in kept]
    assert all(map(os.path.isdir, folders))
    assert storage.remove_saved(spark) == 2 and storage.remove_saved(spark) == 0
    assert not any(map(os.path.exists, folders))


def test_one_table_is_removed(spark):
    storage.remove_saved(spark)
    one, two = storage.saved(spark.range(5), "one"), storage.saved(spark.range(3), "two")
    folder = os.path.dirname(one.inputFiles()[0].removeprefix("file://"))
    storage.remove(one)
    assert not os.path.exists(folder) and two.count() == 3 and storage.remove_saved(spark) == 1
