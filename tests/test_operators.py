"""Test the generic operators against brute force, on skewed synthetic data where one key has a third of the rows."""

import random
from collections import defaultdict
from datetime import date, timedelta
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from deskmart.operators.components import connected_components
from deskmart.operators.days import (
    DayRange,
    fill_gaps,
    merge_spans,
    sum_over_day_ranges,
)
from deskmart.operators.joins import distinct_lookup_join, lookup_join
from deskmart.operators.ordering import with_lag_and_running_totals
from deskmart.operators.skew import (
    SAMPLE_FRACTION_KEY,
    find_hot_keys_per_key_set,
    with_split_counts,
)
from deskmart.operators.spelling import (
    build_one_edit_edges,
    find_one_edit_pairs,
    find_pairs_within_distance,
)
from deskmart.session import session_settings
from deskmart.storage.scratch import checkpoint_rows
from deskmart.storage.sizes import (
    SMALL_INPUT_BYTES_KEY,
    can_broadcast,
    is_small,
    parse_bytes,
)
from tests.brute_force import edit_distance, find_components
from tests.helpers import (
    get_physical_plan,
    create_file_backed_df,
    collect_sorted_tuples,
)

EIGHT_FIXED_PARTITIONS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.adaptive.enabled": "false",
}


def day(number: int) -> date:
    return date(2025, 1, 1) + timedelta(days=number)


def make_skewed_key(number: int) -> int | None:
    return 0 if number % 3 == 0 else None if number % 5 == 0 else number % 997


def largest_partition_share(df) -> float:
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture(scope="module")
def skewed(spark):
    return create_file_backed_df(
        spark,
        [(row_id, make_skewed_key(row_id)) for row_id in range(30_000)],
        "id bigint, key bigint",
    )


@pytest.fixture(scope="module")
def even_keys(spark):
    return create_file_backed_df(
        spark,
        [(key, f"v{key}") for key in range(0, 997, 2)],
        "key bigint, value string",
    )


def looked_up(number: int) -> tuple:
    key = make_skewed_key(number)
    return number, f"v{key}" if key is not None and key % 2 == 0 else None


def test_parse_bytes_accepts_spark_size_strings():
    assert [parse_bytes(size) for size in ("10485760b", "64MB", "1g", "-1")] == [
        10485760,
        64 << 20,
        1 << 30,
        -1,
    ]
    with pytest.raises(ValueError):
        parse_bytes("plenty")


def test_lookup_is_broadcast_only_when_known_to_be_small(spark, even_keys):
    assert can_broadcast(even_keys)
    assert not is_small(spark.range(10**9))
    assert not can_broadcast(even_keys.join(spark.range(10**9).toDF("key"), "key"))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100b"}):
        assert "Broadcast" not in get_physical_plan(
            lookup_join(even_keys, even_keys.select("key"), ["key"], ["value"])
        )


def test_high_row_count_prevents_broadcast_despite_small_size(spark):
    df = spark.range(1_100_000)
    assert is_small(df)
    assert not can_broadcast(df)
    assert can_broadcast(df.filter("id < 1000"))


def test_only_frequent_keys_are_hot_even_with_more_partitions_than_sampled_rows(
    spark, skewed
):
    with session_settings(
        spark, {SMALL_INPUT_BYTES_KEY: "-1", "spark.sql.shuffle.partitions": "200"}
    ):
        hot_keys, hot_ids = find_hot_keys_per_key_set(skewed, [["key"], ["id"]])
    assert hot_ids is None
    hot_rows_df = with_split_counts(skewed, ["key"], hot_keys).filter("_pieces > 1")
    assert collect_sorted_tuples(hot_rows_df.select("key").distinct()) == [
        (0,),
        (None,),
    ]


@pytest.mark.parametrize("fraction", ["0", "5", "1%"])
def test_invalid_sample_fraction_raises_even_on_small_input(spark, even_keys, fraction):
    with session_settings(spark, {SAMPLE_FRACTION_KEY: fraction}), pytest.raises(
        ValueError, match=SAMPLE_FRACTION_KEY
    ):
        find_hot_keys_per_key_set(even_keys, [["key"]])


def test_lookup_join_matches_plain_join(skewed, even_keys, at_both_sizes):
    expected = sorted(map(looked_up, range(30_000)), key=repr)
    assert (
        collect_sorted_tuples(
            lookup_join(skewed, even_keys, ["key"], ["id"]), "id", "value"
        )
        == expected
    )
    match_count = sum(value is not None for _, value in expected)
    for how, count in {
        "inner": match_count,
        "left_semi": match_count,
        "left_anti": 30_000 - match_count,
    }.items():
        assert lookup_join(skewed, even_keys, ["key"], ["id"], how).count() == count


def test_lookup_join_spreads_hot_and_null_keys_across_partitions(
    spark, skewed, even_keys, as_if_large
):
    with session_settings(spark, EIGHT_FIXED_PARTITIONS):
        assert largest_partition_share(skewed.join(even_keys, "key", "left")) > 1 / 3
        assert (
            largest_partition_share(lookup_join(skewed, even_keys, ["key"], ["id"]))
            < 1 / 4
        )


@pytest.mark.parametrize("copied", ["id", "6L"], ids=["many rows", "one row"])
def test_distinct_lookup_join_removes_duplicates(
    spark, skewed, even_keys, at_both_sizes, copied
):
    duplicates_df = spark.range(15_000).selectExpr(f"{copied} AS id").join(skewed, "id")
    joined_df = distinct_lookup_join(
        checkpoint_rows(skewed.union(duplicates_df)), even_keys, ["key"], "id"
    )
    assert collect_sorted_tuples(joined_df, "id", "value") == sorted(
        map(looked_up, range(30_000)), key=repr
    )


def test_lag_and_running_totals_match_brute_force(skewed, at_both_sizes):
    previous_ids = {}
    running_totals = defaultdict(int)
    expected = []
    for row_id in range(30_000):
        key = make_skewed_key(row_id)
        running_totals[key] += row_id
        expected.append((row_id, previous_ids.get(key), running_totals[key]))
        previous_ids[key] = row_id
    result_df = with_lag_and_running_totals(
        skewed, ["key"], ["id"], previous=["id"], running=["id"]
    )
    assert collect_sorted_tuples(
        result_df, "id", "previous_id", "running_id"
    ) == sorted(expected, key=repr)


def test_lag_and_running_totals_split_hot_key_across_partitions(
    spark, skewed, as_if_large
):
    with session_settings(spark, EIGHT_FIXED_PARTITIONS):
        result_df = checkpoint_rows(
            with_lag_and_running_totals(
                skewed.filter("key = 0"), ["key"], ["id"], previous=["id"]
            )
        )
        assert largest_partition_share(result_df) < 1 / 2


def test_sum_over_day_ranges_uses_inclusive_bounds(spark):
    rng = random.Random(0)
    daily_rows = [
        (rng.choice("ab"), day(rng.randrange(800)), rng.randrange(9))
        for _ in range(900)
    ] + [("a", None, 5)]
    anchors = {(rng.choice("abc"), day(rng.randrange(-5, 810))) for _ in range(900)}
    ranges = {
        "before": DayRange("n", -7, -1),
        "on": DayRange("n", 0, 0),
        "after": DayRange("n", 2, 400),
    }

    def sum_in_range(group: str, anchor: date, day_range: DayRange) -> int:
        return sum(
            n
            for key, row_date, n in daily_rows
            if key == group
            and row_date
            and day_range.first <= (row_date - anchor).days <= day_range.last
        )

    totals_df = sum_over_day_ranges(
        create_file_backed_df(
            spark, [*anchors, *anchors, ("a", None)], "key string, day date"
        ),
        create_file_backed_df(spark, daily_rows, "key string, day date, n bigint"),
        ["key"],
        ranges,
    )
    expected = [
        (*anchor, *(sum_in_range(*anchor, day_range) for day_range in ranges.values()))
        for anchor in anchors
    ]
    assert collect_sorted_tuples(totals_df) == sorted(expected, key=repr)


def test_fill_gaps_covers_each_group_from_first_day_to_end_date(spark):
    series_df = create_file_backed_df(
        spark,
        [("a", day(0), 2), ("a", day(2), 1), (None, day(3), 7)],
        "key string, day date, n bigint",
    )
    expected = [
        ("a", day(0), 2),
        ("a", day(1), 0),
        ("a", day(2), 1),
        ("a", day(3), 0),
        (None, day(3), 7),
    ]
    assert (
        collect_sorted_tuples(fill_gaps(series_df, ["key"], ["n"], end=day(3)))
        == expected
    )


def test_merge_spans_merges_contained_and_adjacent_spans(spark):
    spans = [
        (day(first), day(last), 1)
        for first, last in [(0, 20), (2, 3), (10, 11), (21, 22), (24, 25), (24, 24)]
    ]
    merged_df = merge_spans(
        create_file_backed_df(spark, spans, "first_day date, last_day date, n bigint"),
        [],
        1,
        ["n"],
    )
    assert collect_sorted_tuples(merged_df) == [
        (day(0), day(22), 4),
        (day(24), day(25), 2),
    ]


def test_connected_components_handles_long_chains_and_large_star_graphs(spark):
    rng = random.Random(0)
    edges = [(i, i + 1) for i in range(400)]
    edges += [(1000, 1001 + i) for i in range(400)]
    edges += [
        (rng.randrange(2000, 2600), rng.randrange(2000, 2600)) for _ in range(300)
    ] + [(9000, 9000)]
    nodes_by_component = defaultdict(set)
    for node, component in connected_components(
        create_file_backed_df(spark, edges, "node bigint, other bigint")
    ).collect():
        nodes_by_component[component].add(node)
    assert set(map(frozenset, nodes_by_component.values())) == find_components(
        edges
    ) - {frozenset([9000])}


def generate_short_strings(seed: int, count: int, max_length: int) -> list[str]:
    rng = random.Random(seed)
    return sorted(
        {
            "".join(rng.choices("ab😀\té", k=rng.randrange(max_length + 1)))
            for _ in range(count)
        }
    )


def create_string_df(spark, column_name: str, values: list[str]):
    return create_file_backed_df(
        spark, [(value,) for value in values], f"{column_name} string"
    )


def test_one_edit_pairs_match_brute_force(spark):
    left = generate_short_strings(1, 300, 7)
    right = generate_short_strings(2, 300, 7)
    pairs_df = find_one_edit_pairs(
        create_string_df(spark, "typed", left),
        create_string_df(spark, "known", [*right, *right, None]),
    )
    assert collect_sorted_tuples(pairs_df) == sorted(
        (pair for pair in product(left, right) if edit_distance(*pair) == 1), key=repr
    )


def test_one_edit_edges_give_same_components_as_brute_force(spark):
    strings = [text for text in generate_short_strings(3, 400, 7) if len(text) > 3]
    edges = collect_sorted_tuples(
        build_one_edit_edges(create_string_df(spark, "text", strings))
    )
    assert find_components(edges) == find_components(
        pair for pair in combinations(strings, 2) if edit_distance(*pair) == 1
    )


@pytest.mark.parametrize("limit", [1, 2, 3])
def test_pairs_within_distance_match_brute_force(spark, limit):
    left = generate_short_strings(4, 150, 8)
    right = generate_short_strings(5, 60, 8)
    pairs_df = find_pairs_within_distance(
        create_string_df(spark, "typed", left),
        create_string_df(spark, "known", right),
        limit,
    )
    distances = [(*pair, edit_distance(*pair)) for pair in product(left, right)]
    assert collect_sorted_tuples(pairs_df) == sorted(
        (row for row in distances if row[2] <= limit), key=repr
    )
