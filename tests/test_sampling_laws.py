"""Sampling sizes are exact, sides disjoint, and draws repeat whatever the partitioning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pitchweave.config import DEFAULT
from pitchweave.operators import sampling as smp
from pitchweave.plans.modeling import encoded_frame
from pitchweave.plans.sampling import expected_train_size, split_then_balance_frame


@pytest.fixture(scope="module")
def encoded(spark, data_root):
    df, _ = encoded_frame(spark, f"{data_root}/sf0.01")
    return df.select("pa_id", "outcome").checkpoint()


def test_oversample_balances_exactly_and_repeats(encoded):
    a = smp.oversample(encoded, 333)
    b = smp.oversample(encoded.repartition(3), 333)
    sizes = smp.class_sizes(encoded)
    n_major = max(sizes.values())
    counts = {r["outcome"]: r["count"] for r in a.groupBy("outcome").count().collect()}
    assert counts == {0: n_major, 1: n_major}
    assert a.select(F.count_distinct("draw_id")).first()[0] == 2 * n_major
    assert sorted(a.collect()) == sorted(b.collect())


def test_undersample_keeps_distinct_rows(encoded):
    u = smp.undersample(encoded, 333)
    n_minor = min(smp.class_sizes(encoded).values())
    assert u.count() == 2 * n_minor == u.select(F.count_distinct("pa_id")).first()[0]


def test_shuffle_ids_are_one_to_n(encoded):
    s = smp.shuffle_ids(encoded, 333, key="pa_id")
    n = encoded.count()
    r = s.agg(F.min("sample_id"), F.max("sample_id"), F.count_distinct("sample_id")).first()
    assert tuple(r) == (1, n, n)


def test_split_sizes_round_half_to_even(encoded):
    split = smp.split_rows(encoded, 333, 0.8, key="pa_id")
    n = encoded.count()
    assert split.where("split = 'train'").count() == expected_train_size(n, 0.8)
    assert expected_train_size(5, 0.5) == 2 and expected_train_size(7, 0.5) == 4


def test_split_then_balance_keeps_sides_apart(spark, data_root):
    df = split_then_balance_frame(spark, f"{data_root}/sf0.01", DEFAULT)
    train = {r[0] for r in df.where("split = 'train'").select("pa_id").distinct().collect()}
    test_rows = df.where("split = 'test'").select("pa_id").collect()
    assert not train & {r[0] for r in test_rows}
    assert len(test_rows) == len({r[0] for r in test_rows})
    sizes = {r["outcome"]: r["count"] for r in df.where("split = 'train'").groupBy("outcome").count().collect()}
    assert sizes[0] == sizes[1]


def test_empty_class_fails(spark):
    only_ones = spark.createDataFrame([("a", 1), ("b", 1)], "pa_id string, outcome int")
    with pytest.raises(ValueError):
        smp.class_balance(only_ones)


def test_bucket_bits_grow_with_rows_and_stay_bounded():
    from pitchweave.operators.ranking import MAX_BUCKET_BITS, MIN_BUCKET_BITS, bucket_bits

    assert bucket_bits(None) == MIN_BUCKET_BITS
    assert bucket_bits(1_000) == MIN_BUCKET_BITS
    assert MIN_BUCKET_BITS < bucket_bits(10**10) <= MAX_BUCKET_BITS
    assert bucket_bits(10**15) == MAX_BUCKET_BITS


def test_numbering_does_not_depend_on_bucket_count(spark):
    from pitchweave.functions.columns import seeded_hash
    from pitchweave.operators.ranking import hash_numbered

    df = spark.range(5000).selectExpr("cast(id as string) AS k").withColumn("_h", seeded_hash(7, "t", "k"))
    coarse = {r.k: r.row_id for r in hash_numbered(df, [], "_h", "k").collect()}
    fine = {r.k: r.row_id for r in hash_numbered(df, [], "_h", "k", rows=10**12).collect()}
    assert coarse == fine and sorted(coarse.values()) == list(range(1, 5001))
