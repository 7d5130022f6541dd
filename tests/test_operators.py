import random
from collections import Counter
from itertools import permutations

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from raceform.operators import keyed, metrics, ordered, split, statistics
from raceform.operators.components import connected_components
from raceform.operators.joins import look_up
from raceform.operators.ordered import Slices, RollingAggregate
from raceform.operators.salting import look_up_salted
from tests.support import assert_same_rows, values


@pytest.fixture(scope="module")
def skewed(spark):
    """Skewed data (about 1/3 hot key, 1/5 null key) with nulls and ties in the sort column."""
    rng = random.Random(0)
    keys = ["hot"] * 5 + [None] * 3 + list("abcdefg")
    rows = [
        (
            rng.choice(keys),
            rng.choice([None, 1, 1, 1, 2, 3]),
            n,
            rng.choice([None, *range(9)]),
        )
        for n in range(900)
    ]
    return (
        spark.createDataFrame(rows, "key string, day int, id int, x int")
        .coalesce(3)
        .cache()
    )


def test_keep_last_keeps_whole_rows_and_treats_null_keys_as_equal(spark):
    df = spark.createDataFrame(
        [(None, 1, "a"), (None, 2, None), ("", 1, "c")], ["k", "n", "v"]
    )
    assert values(keyed.keep_last(df, ["k"], ["n"]), "k", "v") == [
        ("", "c"),
        (None, None),
    ]


def test_upsert_replaces_whole_rows_and_is_idempotent(spark):
    target = spark.createDataFrame(
        [(1, "old", 5), (2, "kept", 6)], "k int, v string, extra int"
    )
    updates = spark.createDataFrame([(1, None), (3, "added")], "k int, v string")
    df = keyed.upsert(target, updates, ["k"])
    assert values(df, "k", "v", "extra") == [
        (1, None, None),
        (2, "kept", 6),
        (3, "added", None),
    ]
    assert_same_rows(keyed.upsert(df, updates, ["k"]), df)


def test_only_hot_keys_are_sliced_and_slice_size_is_bounded(skewed, cut_small_groups):
    sliced = Slices.of(skewed, ["key"], ["day", "id"]).assign(skewed)
    sizes = sliced.groupBy("key", "_slice").count().collect()
    n_slices = Counter(size.key for size in sizes)
    assert {key for key, count in n_slices.items() if count > 1} == {"hot", None}
    assert max(size["count"] for size in sizes) <= 900 / 8


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize(
    "kept", ["true", "id % 23 = 0"], ids=["all", "short_and_empty_slices"]
)
def test_sliced_windows_match_native_windows(skewed, cut_small_groups, keys, kept):
    slices = Slices.of(skewed, keys, ["day", "id"])
    df = skewed.where(kept)
    assert slices.n_cuts
    aggregates = [
        RollingAggregate("mean", F.avg, "x", 3),
        RollingAggregate("n", F.count, "id", 40),
    ]
    actual = ordered.with_rolling_aggregates(df, slices, aggregates)
    actual = ordered.with_row_number(actual, slices, "at", "of")
    window = Window.partitionBy(*keys).orderBy(F.asc_nulls_last("day"), "id")
    expected = {
        "mean": F.avg("x").over(window.rowsBetween(-3, -1)),
        "n": F.count("id").over(window.rowsBetween(-40, -1)),
        "at": F.row_number().over(window).cast("long"),
        "of": F.count("*").over(Window.partitionBy(*keys)),
    }
    assert_same_rows(actual, df.withColumns(expected))


def test_medians_are_exact(skewed, cut_small_groups):
    df = skewed.withColumn("empty", F.lit(None).cast("int"))
    columns = ["x", "id", "empty"]
    for keys in (["key"], []):
        expected = df.groupBy(*keys).agg(
            *[F.median(name).alias(name) for name in columns]
        )
        assert_same_rows(statistics.exact_medians(df, columns, keys), expected)


@pytest.mark.parametrize("bracket", [(0.47, 0.53), (0.1, 0.2)], ids=["hit", "missed"])
def test_medians_are_exact_inside_and_outside_quantile_bracket(
    skewed, monkeypatch, bracket
):
    monkeypatch.setattr(statistics, "_BRACKET", bracket)
    df = skewed.withColumn("empty", F.lit(None).cast("int"))
    expected = {"x": df.agg(F.median("x")).first()[0], "id": 449.5, "empty": None}
    assert statistics.column_medians(df, list(expected), df.count()) == expected


def test_concordance_matches_brute_force_pair_counts(skewed, cut_small_groups):
    df = skewed.dropna(subset="x").withColumn("outcome", F.col("id") % 37)
    expected = {}
    for a, b in permutations(df.collect(), 2):
        if a.key == b.key and a.outcome < b.outcome:
            counts = expected.setdefault(a.key, Counter(n_pairs=0, n_right=0, n_tied=0))
            counts.update(n_pairs=1, n_right=a.x < b.x, n_tied=a.x == b.x)
    actual = statistics.concordance(df, ["key"], "x", "outcome")
    assert_same_rows(
        actual, [{"key": key, **counts} for key, counts in expected.items()]
    )


def test_binary_metrics_give_ties_half_credit_and_require_both_classes(spark):
    rows = [
        ("both", 0, 0.1),
        ("both", 0, 0.4),
        ("both", 1, 0.4),
        ("both", 1, 0.8),
        ("one", 1, 0.5),
    ]
    actual = metrics.binary_metrics(
        spark.createDataFrame(rows, ["g", "y", "p"]), "y", "p", ["g"]
    )
    both_classes, single_class = values(actual, "g", "auc", "brier", "log_loss")
    assert both_classes[1:] == pytest.approx((0.875, 0.1425, 0.438905), abs=1e-6)
    assert single_class == ("one", None, None, None)


@pytest.mark.parametrize(
    ("n_rows", "n_train"), [(0, 0), (1, 0), (2, 1), (7, 5), (35, 28)]
)
def test_training_split_takes_first_80_percent(
    spark, cut_small_groups, n_rows, n_train
):
    df = spark.range(n_rows)
    cutoff = split.TrainingEnd.of(df, ["id"])
    assert cutoff.n_rows == n_train
    assert values(df.where(cutoff.condition(df, ["id"])), "id") == [*range(n_train)]


def make_groups(spark, sizes):
    rows = [
        (group, member) for group, size in enumerate(sizes) for member in range(size)
    ]
    return spark.createDataFrame(pd.DataFrame(rows, columns=["group", "member"]))


def test_connected_components_handles_long_paths_and_star_graphs(spark):
    path = random.Random(0).sample(range(100), 100)
    edges = [*zip(path, path[1:]), *((500, n) for n in range(200, 260)), (900, 900)]
    roots = connected_components(spark.createDataFrame(edges, "one int, other int"))
    expected = {n: 0 for n in range(1, 100)} | {n: 200 for n in [*range(201, 260), 500]}
    assert values(roots, "node", "root") == sorted(expected.items())


def test_salted_lookup_spreads_hot_keys_and_matches_unsalted(
    skewed, cut_small_groups, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.enabled", "false")
    key_counts = skewed.where("NOT key <=> 'a'").groupBy("key").count()
    df = look_up_salted(skewed, key_counts, ["key"], "id", counted=skewed)
    assert_same_rows(df, look_up(skewed, key_counts, ["key"]))
    n_partitions = Counter(
        key for key, _ in set(df.select("key", F.spark_partition_id()).collect())
    )
    assert n_partitions["hot"] > 3 and n_partitions[None] > 2 and n_partitions["b"] == 1
