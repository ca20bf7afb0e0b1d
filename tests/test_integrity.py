import os

import pytest
from quadrant.runtime import scratch_path
from quadrant.sources import versioned


def small_tables(spark):
    # Made-up lending rows with one violation of each kind.
    t = {
        "category": spark.createDataFrame([(1, "Science Fiction"), (2, "science fiction"), (3, "Médecine"),
                                           (4, "Medecine "), (5, None)], "id long, category_name string"),
        "author": spark.createDataFrame([(1, "A", None), (2, "B" * 101, "x")],
                                        "id long, first_name string, last_name string"),
        "book": spark.createDataFrame([(1, "t", 1, 1, 1450, 1), (2, "u", 9, 3, 1999, 0), (2, "u", 9, 3, 1999, 0)],
                                      "id long, title string, author_id long, category_id long, "
                                      "publication_year short, copies_owned int"),
    }
    return t


def test_half_made_commit_record_counts_for_nothing(spark):
    folder = scratch_path(spark, "appended")
    rows = spark.range(5)
    rows.limit(0).write.json(f"{folder}/_batches/b1")  # as a stop during the commit leaves it
    assert versioned.committed_batch(spark, folder, "b1") is None
    for _ in range(2):
        versioned.append_once({"t": rows}, folder, "b1")
    assert versioned.read_appended(spark, folder, "t", spark.range(0)).count() == 5


@pytest.fixture
def joins_by_shuffle(spark):
    """Joins shuffle both sides unless a job asks for a broadcast."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")
