"""Tests comparing the generic operators with Python reference implementations on random, skewed data."""

import random
from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from shoptrail.operators.as_of import join_as_of
from shoptrail.operators.components import connected_components
from shoptrail.operators.joins import lookup_join
from shoptrail.operators.markov import removal_probabilities
from shoptrail.operators.ordered import (
    LastValue,
    RunningSum,
    range_partition_and_sort,
    row_number,
    with_running_aggregates,
)
from shoptrail.operators.pagerank import pagerank
from shoptrail.operators.pairs import recurring_pairs
from shoptrail.operators.subsequences import find_frequent_subsequences
from shoptrail.operators.timelines import leading_sums, trailing_sums
from shoptrail.storage.scratch import CHECKPOINT_SETTING
from tests.brute_force import stationary_scores, success_without
from tests.support import assert_rows, make_df, physical_plan, create_isolated_session

KEYS = ["hot"] * 4 + [None, "", "a", "b", "c", "d"]


@pytest.fixture
def chance():
    return random.Random(11)


@pytest.fixture(params=["spark", "strained_spark"])
def any_spark(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("key", ["key", None])
def test_running_aggregates(any_spark, chance, key):
    rows = [
        (chance.choice([*KEYS, f"lone {n}"]), n, chance.choice([None, None, n]))
        for n in range(200)
    ]
    expected, values_by_key = [], defaultdict(list)
    for row in rows:
        values = values_by_key[row[0] if key else "all"]
        last_non_null = next(
            (value for value in reversed(values) if value is not None), None
        )
        values.append(row[2])
        expected.append((*row, len(values), sum(filter(None, values)), last_non_null))

    chance.shuffle(rows)
    actual_df = with_running_aggregates(
        make_df(any_spark, "key string, time int, value int", rows),
        key,
        ["time"],
        number=row_number(),
        total=RunningSum(col("value")),
        before=LastValue(col("value"), include_current=False),
    )
    assert_rows(actual_df, expected)


def test_range_partitioning_distributes_identical_rows(strained_spark):
    df = strained_spark.range(0, 8_000, numPartitions=8).select(lit("hot").alias("key"))
    partition_sizes = range_partition_and_sort(df, ["key"]).groupBy("_slice").count()
    assert partition_sizes.agg(F.max("count")).first()[0] <= 2_000


def test_as_of_join(any_spark, chance):
    times = [None, *range(15)]
    rows = [(chance.choice(KEYS), chance.choice(times)) for _ in range(80)]
    history = [
        (chance.choice(KEYS), chance.choice(times), serial) for serial in range(60)
    ]

    def get_latest_match(key, time):
        candidates = [
            (t, n)
            for k, t, n in history
            if None not in (key, time, t) and k == key and t <= time
        ]
        return max(candidates, default=(None, None))

    joined_df = join_as_of(
        make_df(any_spark, "key string, time int", rows),
        make_df(any_spark, "key string, time int, serial int", history),
        key="key",
        time="time",
        values=["serial"],
        tie_break=["serial"],
    )
    actual_df = joined_df.selectExpr(
        "key", "time", "as_of.time AS since", "as_of.serial"
    )
    assert_rows(actual_df, [(*row, *get_latest_match(*row)) for row in rows])


def test_lookup_join_between_aggregations_uses_aqe_skew_join(spark):
    session = create_isolated_session(
        spark,
        {
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 64,
        },
    )
    ids = session.range(0, 60_000, numPartitions=8)
    skewed_df = ids.selectExpr("if(id % 3 = 0, 0, id) AS key", "rand(1) AS value")
    totals = skewed_df.groupBy("key").agg(F.sum("value").alias("total"))
    shares = (
        lookup_join(skewed_df, totals, ["key"])
        .groupBy("key")
        .agg(expr("sum(value / total) AS share"))
    )
    invalid_or_hot_df = shares.where("abs(share - 1) > 1e-9 OR key = 0")
    assert [row.key for row in invalid_or_hot_df.collect()] == [0]
    assert "skew=true" in physical_plan(invalid_or_hot_df)


@pytest.mark.parametrize(
    ("sums", "direction"), [(trailing_sums, -1), (leading_sums, 1)]
)
def test_sliding_window_sums(spark, chance, sums, direction):
    values = {
        (chance.choice(KEYS), chance.randrange(-40, 40)): chance.uniform(-5, 5)
        for _ in range(200)
    }
    values["hot", 3] = float("nan")

    def sum_window(key, second):
        return sum(
            v
            for (k, s), v in values.items()
            if k == key and 0 <= direction * (s - second) <= 7
        )

    timeline = make_df(
        spark,
        "key string, second bigint, value double",
        [(*key_time, v) for key_time, v in values.items()],
    )
    actual_df = sums(timeline, "key", 7, total=col("value")).drop("value")
    assert_rows(actual_df, [(*key_time, sum_window(*key_time)) for key_time in values])


@pytest.mark.parametrize("edges_in_memory", [1, 500_000])
def test_connected_components_with_chains_stars_and_isolated_nodes(
    spark, chance, edges_in_memory
):
    chain = [f"link {n}" for n in chance.sample(range(60), 60)]
    star = ["hub", *(f"spoke {n}" for n in range(50))]
    components = [chain, star, ["lone"], ["é", "z", "😀", "￮"]]
    edges = [
        *zip(chain, chain[1:]),
        *((spoke, "hub") for spoke in star),
        ("lone", "lone"),
    ]
    edges += combinations(components[-1], 2)

    session = create_isolated_session(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 8}
    )
    actual_df = connected_components(
        make_df(session, "a string, b string", edges * 2), edges_in_memory
    )
    assert_rows(
        actual_df,
        [
            (node, min(component), len(component))
            for component in components
            for node in component
        ],
    )


def test_pagerank_with_dangling_nodes_cycles_and_isolated_nodes(spark, chance):
    nodes = [f"page {n}" for n in range(20)] + ["lone", "dead end", "ping", "pong"]
    weights = Counter(tuple(chance.sample(nodes[:20], 2)) for _ in range(60))
    weights.update(
        [("page 1", "dead end"), ("page 2", "ping"), ("ping", "pong"), ("pong", "ping")]
    )
    scores = pagerank(
        make_df(spark, "node string", [(node,) for node in nodes]),
        make_df(
            spark,
            "source string, target string, weight bigint",
            [(*e, w) for e, w in weights.items()],
        ),
        damping=0.6,
    )
    assert_rows(scores, stationary_scores(nodes, weights, 0.6).items(), tolerance=1e-8)


def test_removal_probabilities(spark):
    states = list("abcde")
    rng = np.random.default_rng(3)
    start_probs = dict(zip(states, rng.dirichlet(np.ones(5)), strict=True))
    transitions, success_probs = {}, {}
    for state in states:
        *outgoing_probs, success_probs[state], _ = rng.dirichlet([1, 1, 1, 3, 6])
        transitions |= {
            (state, str(target)): p
            for target, p in zip(rng.choice(states, 3, False), outgoing_probs)
        }

    actual_df = removal_probabilities(
        make_df(
            spark,
            "state string, start double, win double",
            [(s, start_probs[s], success_probs[s]) for s in states],
        ),
        make_df(
            spark,
            "state string, target string, probability double",
            [(*edge, p) for edge, p in transitions.items()],
        ),
    )
    baseline = success_without(None, start_probs, transitions, success_probs)
    assert_rows(
        actual_df,
        [
            (
                state,
                baseline,
                success_without(state, start_probs, transitions, success_probs),
            )
            for state in states
        ],
    )


@pytest.mark.parametrize("length", [1, 2, 150])
def test_removal_probabilities_on_slowly_absorbing_cycle(spark, length):
    transition_prob, success_prob = 0.9999, 0.00004
    cycle = spark.range(length).selectExpr("id", "string(id) AS state")
    states = cycle.selectExpr(
        "state", "double(id = 0) AS start", f"{success_prob}D AS win"
    )
    transitions = cycle.selectExpr(
        "state",
        f"string((id + 1) % {length}) AS target",
        f"{transition_prob}D AS probability",
    )
    expected = [(str(n), 0.4, 0.4 * (1 - transition_prob**n)) for n in range(length)]
    assert_rows(removal_probabilities(states, transitions), expected)
    with pytest.raises(ValueError, match="max_size"):
        removal_probabilities(states, transitions, max_size=1)


@pytest.mark.slow
def test_removal_probabilities_scale_to_thousands_of_connected_states(spark):
    states = spark.range(4_000).selectExpr(
        "string(id) AS state", "1 / 4000 AS start", "0.03D AS win"
    )
    links = states.selectExpr("state", "explode(sequence(1, 20)) AS link")
    transitions = links.selectExpr(
        "state",
        "string(pmod(hash(state, link), 4000)) AS target",
        "0.045D AS probability",
    )
    row_by_state = {
        row.state: row for row in removal_probabilities(states, transitions).collect()
    }
    start_probs = dict.fromkeys(row_by_state, 1 / 4_000)
    weights = Counter()
    for state, target, probability in transitions.collect():
        weights[state, target] += probability
    expected = (
        0.3,
        success_without("7", start_probs, weights, dict.fromkeys(row_by_state, 0.03)),
    )
    assert len(row_by_state) == 4_000 and row_by_state["7"][1:] == pytest.approx(
        expected, rel=1e-9
    )


def test_iterative_operators_delete_intermediate_checkpoints(spark):
    session = create_isolated_session(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 8}
    )
    chain = session.range(60).selectExpr("id AS a", "id + 1 AS b")
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_SETTING), "shoptrail")
    paths_before = set(checkpoint_dir.glob("*"))
    connected_components(chain, edges_in_memory=8)
    pagerank(
        session.range(61).toDF("node"),
        chain.selectExpr("a AS source", "b AS target", "1 AS weight"),
        0.2,
    )
    remaining = sorted(
        path.name.split("-")[0] for path in set(checkpoint_dir.glob("*")) - paths_before
    )
    assert remaining == ["components", "leaders", "nodes", "scores"]


@pytest.mark.parametrize("tile_size", [3, 500])
def test_recurring_pairs(any_spark, chance, tile_size):
    items = [f"item {n:02}" for n in range(30)]
    groups = [
        items,
        items[5:],
        *(chance.sample(items, chance.randrange(1, 6)) for _ in range(25)),
    ]
    item_counts = Counter(item for group in groups for item in group)
    pair_counts = Counter(
        pair for group in groups for pair in combinations(sorted(group), 2)
    )

    memberships = [
        (str(group_id), item) for group_id, group in enumerate(groups) for item in group
    ]
    assert_rows(
        recurring_pairs(
            make_df(any_spark, "group string, item string", memberships), tile_size
        ),
        [
            (a, b, count, item_counts[a], item_counts[b])
            for (a, b), count in pair_counts.items()
            if count >= 2
        ],
    )


def test_pruning_long_sequences_preserves_frequent_subsequences(any_spark, chance):
    sequences = [
        chance.choices("abcd", [8, 4, 2, 1], k=chance.choice([1, 3, 6, 40]))
        for _ in range(30)
    ]
    sequences += [list("a" * 60 + "b" + "a" * 30 + "dc"), ["rare"]]
    support_counts = Counter(
        pattern
        for items in sequences
        for length in (1, 2, 3)
        for pattern in set(combinations(items, length))
    )

    rows = [
        (str(n), position, item)
        for n, items in enumerate(sequences)
        for position, item in enumerate(items)
    ]
    items = make_df(
        any_spark,
        "sequence_id string, place int, item string",
        chance.sample(rows, len(rows)),
    )
    assert_rows(
        find_frequent_subsequences(
            items, ["place"], min_support=0.125, max_length=3, piece_size=32
        ),
        [
            (list(pattern), count, count / 32)
            for pattern, count in support_counts.items()
            if count >= 4
        ],
    )
