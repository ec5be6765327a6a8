"""Data quality checks on stored history: invalid rows, orphaned rows and inconsistent metrics."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    expr,
    isnotnull,
    isnull,
    when,
    xxhash64,
)

from bidloom.functions.dates import parse_compact_date
from bidloom.functions.numbers import ratio
from bidloom.functions.text import is_digits, is_one_of
from bidloom.operators.joins import broadcast_if_small, lookup
from bidloom.operators.metrics import (
    from_cents,
    nullify_non_finite,
    to_cents,
    zero_missing,
)
from bidloom.runtime import checkpoint
from bidloom.schema import (
    AD_GROUP_CHILDREN,
    BIDDABLE_ENTITIES,
    CAMPAIGN_CHILDREN,
    ENTITY_KEY,
    ID_COLUMNS,
    MATCH_TYPES,
    METRICS,
    ID_COLUMN_BY_ENTITY,
    ROW_KEY,
    SNAPSHOT_KEY,
    STATES,
    TARGETING_TYPES,
)

# The ratios that the platform exports, with their numerators and denominators.
EXPORTED_RATIOS = {
    "click_through_rate": ("clicks", "impressions"),
    "conversion_rate": ("orders", "clicks"),
    "acos": ("spend", "sales"),
    "cpc": ("spend", "clicks"),
    "roas": ("sales", "spend"),
}

# Patterns for IDs that a spreadsheet converted to scientific notation, and for valid IDs.
SCIENTIFIC_ID_PATTERN = r"\A[1-9]\.[0-9]{1,14}E\+[0-9]{2}\z"
VALID_ID_PATTERN = r"\A[1-9][0-9]{0,17}\z"


def _build_validation_checks() -> dict[str, Column]:
    missing_id = (
        f"(entity = '{entity}' AND {id_column} IS NULL)"
        for entity, id_column in ID_COLUMN_BY_ENTITY.items()
    )
    out_of_range = (f"{n} < 0 OR {n} >= double('inf')" for n in (*METRICS, "units"))
    invalid_date = (
        isnotnull(n) & isnull(parse_compact_date(n)) for n in ("start_date", "end_date")
    )
    return {
        "bad_entity": isnull("entity") | ~is_one_of("entity", ID_COLUMN_BY_ENTITY),
        "missing_id": expr(" OR ".join(["campaign_id IS NULL", *missing_id])),
        "bad_id": reduce(or_, (~is_digits(name) for name in ID_COLUMNS)),
        "bad_value": ~is_one_of("state", STATES)
        | ~is_one_of("targeting_type", TARGETING_TYPES)
        | (expr("entity = 'Keyword'") & ~is_one_of("match_type", MATCH_TYPES)),
        "bad_date": reduce(or_, invalid_date),
        "bad_metric": expr(" OR ".join(out_of_range)),
        "clicks_over_impressions": expr("clicks > impressions"),
    }


def with_problems(history_df: DataFrame) -> DataFrame:
    """Add `problems`, an array of failed export format checks, or null for a valid row."""
    failed_checks = (
        when(condition, check_name)
        for check_name, condition in _build_validation_checks().items()
    )
    return history_df.withColumn("problems", concat_ws(",", *failed_checks)).withColumn(
        "problems", expr("split(nullif(problems, ''), ',')")
    )


def hierarchy_orphans(history_df: DataFrame) -> DataFrame:
    """Return rows whose parent campaign or ad group is missing from the same snapshot.

    Parents are looked up once per ad group instead of once per row, and only the few ad groups
    with a missing parent are joined back to the rows.
    """
    campaign_key = [*SNAPSHOT_KEY, "campaign_id"]
    ad_group_key = [*campaign_key, "ad_group_id"]
    children_df = history_df.filter(
        is_one_of("entity", CAMPAIGN_CHILDREN + AD_GROUP_CHILDREN)
    ).withColumn("needs_ad_group", is_one_of("entity", AD_GROUP_CHILDREN))
    campaigns_df = history_df.filter("entity = 'Campaign'").selectExpr(
        *campaign_key, "true AS found"
    )
    is_parent = (
        "entity = 'Ad Group' AND campaign_id IS NOT NULL AND ad_group_id IS NOT NULL"
    )
    orphan_groups_df = (
        children_df.groupBy(*ad_group_key)
        .agg(
            expr(f"bool_or(needs_ad_group) AND NOT bool_or({is_parent}) AS no_ad_group")
        )
        .transform(lookup, campaigns_df.distinct(), campaign_key)
        .selectExpr(*ad_group_key, "found IS NULL AS missing_campaign", "no_ad_group")
        .filter("missing_campaign OR no_ad_group")
    )
    return (
        lookup(
            children_df,
            broadcast_if_small(orphan_groups_df),
            ad_group_key,
            "inner",
            nulls_match=True,
        )
        .selectExpr(
            *ROW_KEY,
            "entity",
            "campaign_id",
            "ad_group_id",
            "missing_campaign",
            "needs_ad_group AND no_ad_group AS missing_ad_group",
        )
        .filter("missing_campaign OR missing_ad_group")
    )


def reconcile_campaigns(history_df: DataFrame) -> DataFrame:
    """Reconcile each campaign's clicks and spend against the totals of its keywords and targets."""
    side_filters = {"own": "entity = 'Campaign'", "child": "entity != 'Campaign'"}
    status_sql = """
        CASE WHEN own_spend IS NULL THEN 'no_campaign_row'
             WHEN child_spend IS NULL THEN 'no_children'
             WHEN own_clicks = child_clicks AND own_spend = child_spend THEN 'equal'
             ELSE 'different' END"""
    return (
        history_df.filter(is_one_of("entity", ("Campaign", *BIDDABLE_ENTITIES)))
        .filter("campaign_id IS NOT NULL")
        .transform(to_cents, "spend")
        .transform(zero_missing, "clicks", "spend")
        .groupBy(*SNAPSHOT_KEY, "campaign_id")
        .agg(
            *(
                expr(f"try_sum({name}) FILTER (WHERE {condition}) AS {side}_{name}")
                for side, condition in side_filters.items()
                for name in ("clicks", "spend")
            )
        )
        .withColumn("status", expr(status_sql))
        .transform(from_cents, "own_spend", "child_spend")
    )


def audit_exported_ratios(
    history_df: DataFrame, tolerance: float = 0.0051
) -> DataFrame:
    """Compare each snapshot's exported ratios with ratios recomputed from its metrics.

    The default tolerance allows for two-decimal rounding; many larger errors mean a unit mismatch.
    """
    abs_errors = {
        name: F.abs(col(name) - ratio(*operands))
        for name, operands in EXPORTED_RATIOS.items()
    }
    return (
        nullify_non_finite(history_df)
        .withColumns(abs_errors)
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            *(
                expr(
                    f"""struct(count({name}) AS n_compared,
                    count_if({name} > {tolerance}) AS n_off, max({name}) AS max_gap) AS {name}"""
                )
                for name in abs_errors
            )
        )
        .unpivot(list(SNAPSHOT_KEY), list(abs_errors), "ratio", "audit")
        .select(*SNAPSHOT_KEY, "ratio", "audit.*")
    )


def find_entity_key_collisions(history_df: DataFrame) -> DataFrame:
    """Find duplicate entity keys within a snapshot. The latest state keeps only one row per key."""

    def has_multiple_values(*names: str) -> Column:
        # Hashes can be aggregated without a sort. xxhash64 skips nulls, so include null flags.
        fingerprint = xxhash64(*names, *map(isnull, names))
        return F.min(fingerprint) != F.max(fingerprint)

    cause = (
        when(has_multiple_values("ad_id", "placement"), "siblings")
        .when(has_multiple_values("state", "bid", *METRICS), "conflict")
        .otherwise("repeat")
    )
    return (
        nullify_non_finite(history_df)
        .groupBy(*ENTITY_KEY, "report_date")
        .agg(
            expr("count(*) AS n_rows"),
            expr("max(source_row) AS kept_row"),
            cause.alias("cause"),
        )
        .filter("n_rows > 1")
    )


def damaged_id_recovery(history_df: DataFrame) -> DataFrame:
    """Match corrupted IDs like `1.23457E+14` to the account's valid IDs that round to them.

    Each valid ID is formatted at every precision seen in its account's corrupted IDs (at most
    14), which turns the search into an equi-join.
    """
    scope_key = ["account_id", "id_column"]
    id_counts_df = checkpoint(
        history_df.unpivot(
            "account_id",
            ["campaign_id", "ad_group_id", "keyword_id"],
            "id_column",
            "id",
        )
        .filter("id IS NOT NULL")
        .groupBy(*scope_key, "id")
        .agg(expr("count(*) AS n_rows"))
    )
    corrupted_df = id_counts_df.filter(
        f"id RLIKE r'{SCIENTIFIC_ID_PATTERN}'"
    ).withColumnRenamed("id", "damaged_id")
    precisions_df = corrupted_df.selectExpr(
        *scope_key, "instr(damaged_id, 'E') - 2 AS digits"
    ).distinct()
    candidates_df = (
        lookup(
            id_counts_df.filter(f"id RLIKE r'{VALID_ID_PATTERN}'"),
            precisions_df,
            scope_key,
            "inner",
        )
        .withColumn(
            "head", expr("string((bigint(rpad(id, digits + 1, '0')) + 5) div 10)")
        )
        .withColumn(
            "damaged_id",
            expr(
                """format_string('%s.%sE+%02d', left(head, 1), substr(head, 2, digits - 1),
                length(id) - 1 + length(head) - digits)"""
            ),
        )
        .groupBy(*scope_key, "damaged_id")
        .agg(expr("count(*) AS n_candidates"), expr("min(bigint(id)) AS candidate"))
    )
    return corrupted_df.join(
        candidates_df, [*scope_key, "damaged_id"], "left"
    ).selectExpr(
        *scope_key,
        "damaged_id",
        "n_rows",
        "coalesce(n_candidates, 0) AS n_candidates",
        "if(n_candidates = 1, string(candidate), NULL) AS recovered_id",
    )
