"""Scalability tests for query plans: skew handling, bounded work and pushdown."""

import itertools
import math
import random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc_nulls_first, lag, spark_partition_id, struct

from bidloom import runtime
from bidloom.operators import components
from bidloom.operators.joins import broadcast_if_small, lookup
from bidloom.operators.latest import build_daily_series, date_ordered_window
from bidloom.operators.ordering import with_position, with_running_totals
from bidloom.operators.similarity import generate_candidate_pairs, find_similar_phrases
from bidloom.sources.history import History
from bidloom.sources.tables import StoredHistory, read_latest_exports
from tests.builders import campaign, history
from tests.compare import (
    QUERIES,
    SQL_BY_QUERY,
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def cluster(spark):
    """Simulate a cluster with kilobyte-scale AQE thresholds and automatic broadcasts disabled."""
    session = spark.newSession()
    for name, value in {
        "autoBroadcastJoinThreshold": "-1",
        "adaptive.coalescePartitions.enabled": "false",
        "adaptive.advisoryPartitionSizeInBytes": "8k",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "shuffle.partitions": "23",
    }.items():
        session.conf.set(f"spark.sql.{name}", value)
    return session


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_against_own_aggregate_uses_skew_join(cluster, how):
    skewed_df = cluster.range(60_000, numPartitions=12).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "sha1(string(id)) AS payload"
    )
    joined_df = lookup(skewed_df, skewed_df.groupBy("key").count(), ["key"], how)
    aggregated_df = joined_df.groupBy("key").agg(F.max(struct(*joined_df.columns)))
    aggregated_df.collect()
    assert "skew=true" in get_physical_plan(aggregated_df)


def test_broadcasts_only_tables_within_size_limit(spark):
    large_df = spark.range(10**9).selectExpr("string(id) AS key")
    lookup_df = spark.range(10).selectExpr("repeat(string(id), 1000) AS key")
    assert "Broadcast" in get_physical_plan(
        lookup(large_df, broadcast_if_small(lookup_df, 20_000), ["key"], "semi")
    )
    assert "Broadcast" not in get_physical_plan(
        lookup(large_df, broadcast_if_small(lookup_df, 10_000), ["key"], "semi")
    )


def test_running_totals_for_skewed_group_are_correct_and_balanced(cluster):
    rng = random.Random(0)
    rows = [
        (rng.choice([1] * 8 + [0, 2]), rng.choice([None, 1, 2]), n, n % 7)
        for n in range(9000)
    ]
    df = cluster.createDataFrame(rows, "owner int, grade int, id int, amount int")
    order_by = [desc_nulls_first("grade"), "id"]
    totals_df = with_running_totals(
        df, ["owner"], order_by, {"position": "1", "sum": "amount"}
    )
    actual = totals_df.select("*", spark_partition_id()).collect()

    expected = []
    rows.sort(key=lambda row: (row[0], -(row[1] or 9), row[2]))
    for _, group in itertools.groupby(rows, key=lambda row: row[0]):
        group = list(group)
        sums = itertools.accumulate(row[3] for row in group)
        expected += [
            (*row, n, total) for n, (row, total) in enumerate(zip(group, sums), start=1)
        ]
    assert_same_rows([row[:-1] for row in actual], expected)
    partition_ids = [row[-1] for row in actual]
    assert max(map(partition_ids.count, set(partition_ids))) < len(rows) / 3


@pytest.mark.parametrize(
    "name",
    [
        "weak_campaigns",
        "strong_keywords",
        "spend_concentration",
        "clean_campaign_families",
        "hierarchy_orphans",
        "latest_state_upsert",
        "snapshot_write",
    ],
)
def test_matches_sql_with_many_partitions_and_no_broadcasts(cluster, odd_dir, name):
    assert_matches_sql(QUERIES[name](cluster, odd_dir), odd_dir, SQL_BY_QUERY[name])


def test_daily_series_deduplicates_hot_keys_before_shuffle(cluster):
    def make_series(n_duplicates):
        df = cluster.range(3000 + n_duplicates).selectExpr(
            "if(id < 3000, id div 3, 0) AS key",
            "DATE '2026-04-01' + int(id % 3) AS report_date",
            "id AS source_row",
        )
        daily_df = build_daily_series(df, ["key"])
        return daily_df.withColumn(
            "before", lag("source_row").over(date_ordered_window(["key"]))
        )

    assert (
        get_physical_plan(make_series(n_duplicates=3)).count("Exchange")
        == get_physical_plan(make_series(n_duplicates=3)).count("Sort ")
        == 1
    )
    skewed_df = make_series(n_duplicates=6000)
    assert "WindowGroupLimit" in get_physical_plan(skewed_df).rpartition("Exchange")[2]
    assert skewed_df.count() == 3000
    assert collect_sorted_rows(skewed_df.filter("key = 0"), "source_row") == [
        (8997,),
        (8998,),
        (8999,),
    ]


def test_connected_components_of_long_chain_converge_in_logarithmic_iterations(
    spark, monkeypatch
):
    checkpoints = []

    def checkpoint_spy(df):
        checkpoints.append(df)
        return runtime.checkpoint(df)

    monkeypatch.setattr(components, "checkpoint", checkpoint_spy)
    length = 400
    nodes = spark.createDataFrame(
        itertools.product([1, 2], range(length)), ["account_id", "id"]
    )
    edges = nodes.filter(f"account_id = 1 AND id NOT IN (99, {length - 1})").selectExpr(
        "account_id", "id AS a", "id + 1 AS b"
    )
    groups = components.with_component(nodes, "id", edges).groupBy(
        "account_id", "component"
    )
    id_ranges = set(
        collect_sorted_rows(groups.agg(F.min("id"), F.max("id")).drop("component"))
    )
    assert id_ranges == {
        (1, 0, 99),
        (1, 100, length - 1),
        *((2, n, n) for n in range(length)),
    }
    assert len(checkpoints) < 4 * math.log2(length)


@pytest.mark.parametrize("threshold", [0.5, 0.75, 0.9])
def test_similar_phrases_match_brute_force_jaccard_across_lengths(spark, threshold):
    rng = random.Random(0)
    vocabulary = [f"w{n}" for n in range(60)]
    phrases = set()
    for size in [*range(1, 18), 40, 55]:
        base_tokens = rng.sample(vocabulary, size)
        for _ in range(25):
            sampled_tokens = rng.sample(
                base_tokens, max(1, size - rng.randrange(4 + size // 3))
            )
            phrases.add(
                " ".join(sampled_tokens + rng.choices(vocabulary, k=rng.randrange(3)))
            )
    expected = [
        (1, a, b, similarity)
        for a, b in itertools.combinations(sorted(phrases), 2)
        for tokens_a, tokens_b in [(set(a.split()), set(b.split()))]
        if (similarity := len(tokens_a & tokens_b) / len(tokens_a | tokens_b))
        >= threshold
    ]
    rows = [(1, phrase) for phrase in phrases] + [(2, min(phrases))]
    actual_df = find_similar_phrases(
        spark.createDataFrame(rows, ["account_id", "phrase"]), threshold
    )
    assert_same_rows(actual_df.collect(), expected)


@pytest.mark.parametrize("n_own_words", [2, 4])
def test_candidate_pairs_exclude_phrases_sharing_only_a_template(spark, n_own_words):
    def make_phrase(index):
        unique_tokens = [f"own{index}_{n}" for n in range(n_own_words)]
        return " ".join(unique_tokens + [f"shared{n}" for n in range(12 - n_own_words)])

    for size in (500, 2000):
        phrases = [
            make_phrase(index) + suffix
            for index in range(size)
            for suffix in ("", " too")
        ]
        rows = [(1, index, phrase) for index, phrase in enumerate(phrases)]
        pairs_df = generate_candidate_pairs(
            spark.createDataFrame(rows, ["account_id", "id", "phrase"]), 0.75
        )
        assert pairs_df.distinct().count() == size and pairs_df.count() <= 3 * size


def test_latest_exports_prune_partitions_and_keep_inactive_accounts(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    rows = [
        campaign(on=date, account_id=account)
        for date in range(1, 6)
        for account in range(30)
    ]
    History(session, tmp_path).save(
        history(session, [*rows, campaign(on=2, account_id=99)])
    )
    latest_df = read_latest_exports(session, StoredHistory(str(tmp_path)))
    partition_filters = (
        get_physical_plan(latest_df)
        .partition("PartitionFilters: ")[2]
        .partition("]")[0]
    )
    assert "IN (2026-04-02,2026-04-05)" in partition_filters
    expected = {(99, 2), *((account, 5) for account in range(30))}
    assert (
        set(collect_sorted_rows(latest_df, "account_id", "day(report_date)"))
        == expected
    )


def test_ranked_rows_are_sorted_without_extra_shuffle(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(5000).selectExpr(
        "least(id % 10, 2) AS account_id", "-id AS grade"
    )
    ranked_df = with_position(df, ["grade"])
    assert "partitioning(" not in get_physical_plan(ranked_df)
    by_account = itertools.groupby(sorted(df.collect()), key=lambda row: row.account_id)
    assert ranked_df.collect() == [
        (*row, n)
        for _, account_rows in by_account
        for n, row in enumerate(account_rows, start=1)
    ]


def test_latest_rows_are_filtered_pruned_and_deduplicated_before_single_shuffle(
    spark, sample_dir
):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = get_physical_plan(QUERIES["keyword_classes"](session, sample_dir))
    _, before_shuffle = plan.split("Exchange")
    assert "WindowGroupLimit" in before_shuffle
    assert "PushedFilters: [In(entity, [Keyword,Product Targeting])" in before_shuffle
    assert "keyword_text" not in before_shuffle


def test_recommendations_avoid_shuffles_and_python_udfs(spark, sample_dir):
    plan = get_physical_plan(QUERIES["recommendations"](spark, sample_dir))
    assert "Exchange" not in plan and "Python" not in plan


@pytest.mark.parametrize("name", ["class_summary", "threshold_what_if", "rule_hits"])
def test_summaries_scan_history_once(spark, sample_dir, name):
    assert get_physical_plan(QUERIES[name](spark, sample_dir)).count("FileScan") == 1


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
