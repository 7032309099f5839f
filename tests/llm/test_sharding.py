"""The reproducible shuffle into shards, on rows made up for the test."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from equiscan.llm.sharding import assign_shards, shuffled, unshuffled, write_shards


@pytest.mark.parametrize("total", [1, 2, 3, 7, 64, 1000, 65_537])
def test_shuffle_is_a_permutation_and_can_be_undone(total):
    numbers = np.arange(total)
    places = shuffled(numbers, total)
    assert sorted(places) == numbers.tolist()
    assert unshuffled(places, total).tolist() == numbers.tolist()
    if total > 100:
        assert abs(np.corrcoef(numbers, places)[0, 1]) < 0.15
        assert (shuffled(numbers, total, seed=7) != places).mean() > 0.9


def test_large_tables_need_no_table_of_places():
    total = 10 ** 12 + 39
    numbers = np.array([0, 1, total // 2, total - 1])
    places = shuffled(numbers, total)
    assert ((places >= 0) & (places < total)).all() and len(set(places)) == 4
    assert unshuffled(places, total).tolist() == numbers.tolist()


@pytest.fixture(scope="module")
def rows(spark):
    """Odd rows: nulls, repeated ids and texts, and columns named like the added ones."""
    data = [(i, f"text {i}") for i in range(50)] + [(None, "a"), (None, None), (7, "text 7"), (7, None)]
    data += [(None, "copy")] * 60
    return spark.createDataFrame(data, "doc_id long, text string").withColumns(
        {"slot": F.lit("mine"), "_part": F.lit(1), "note": F.lit("kept")}).drop("_part")


def test_shards_are_level_and_gapless(rows):
    out = assign_shards(rows, 7, ["doc_id", "text"]).collect()
    assert len(out) == 114 and {r.note for r in out} == {"kept"}
    slots = [sorted(r.slot for r in out if r.shard == shard) for shard in range(7)]
    assert all(own == list(range(len(own))) for own in slots)
    assert {len(own) for own in slots} <= {16, 17}


def test_places_do_not_depend_on_partitioning(rows):
    def places(frame):
        return sorted((str(r.doc_id), str(r.text), r.shard, r.slot)
                      for r in assign_shards(frame, 5, ["doc_id", "text"]).collect())

    assert places(rows) == places(rows.repartition(11, "text").orderBy(F.desc("text")))


def test_empty_table_and_fewer_rows_than_shards(rows):
    assert assign_shards(rows.limit(0), 3, ["doc_id"]).columns[-2:] == ["shard", "slot"]
    assert assign_shards(rows.limit(0), 3, ["doc_id"]).count() == 0
    assert {r.slot for r in assign_shards(rows.limit(2), 3, ["doc_id"]).collect()} == {0}
    with pytest.raises(ValueError):
        assign_shards(rows, 0, ["doc_id"])


def test_shards_as_files(spark, rows, tmp_path):
    write_shards(rows, str(tmp_path / "shards"), 4, ["doc_id", "text"])
    assert len(list((tmp_path / "shards").glob("shard=*"))) == 4
    assert spark.read.parquet(str(tmp_path / "shards")).count() == 114
