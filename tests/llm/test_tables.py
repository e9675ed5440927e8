import timeit
from pathlib import Path

import numpy as np
import pytest

from aerolake.llm.tables import packed, settled
from aerolake.llm.words import distinct


def shuffle_files(spark):
    manager = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return {str(x) for folder in manager.localDirs() for x in Path(folder.getPath()).rglob("shuffle_*.data")}


@pytest.mark.parametrize("store", [settled, packed])
def test_a_stored_table_leaves_no_shuffle_files(spark, store):
    before = shuffle_files(spark)
    stored = store(spark.range(1000).repartition(3, "id"))
    assert stored.count() == 1000
    wide = store(stored.repartition(3, "id"))
    assert sorted(x.id for x in wide.collect()) == list(range(1000))
    left = shuffle_files(spark) - before
    assert all(Path(x).stat().st_size < 500 for x in left)


def test_distinct_values_are_sorted_and_found_fast():
    values = np.random.default_rng(3).integers(0, 2**62, 200_000)
    values = np.r_[values, values[:1000]]
    assert distinct(values).tolist() == sorted(set(values.tolist()))
    assert distinct(values[:0]).tolist() == []
    sort = min(timeit.repeat(lambda: np.sort(values), number=1, repeat=5))
    assert min(timeit.repeat(lambda: distinct(values), number=1, repeat=5)) < 4 * sort
