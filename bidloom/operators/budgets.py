"""Campaign budget pacing, spend anomaly detection and budget reallocation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr, median

from bidloom.operators.joins import lookup
from bidloom.operators.latest import campaign_days
from bidloom.operators.metrics import from_cents, to_cents
from bidloom.operators.ordering import with_running_totals
from bidloom.operators.trend import day_over_day_delta
from bidloom.runtime import checkpoint
from bidloom.schema import CAMPAIGN_KEY


def compute_daily_spend(history: DataFrame) -> DataFrame:
    """Return daily campaign rows with a known `day_spend`, with spend and budget in cents.

    A drop in cumulative spend indicates a correction or reset, so that day is excluded.
    """
    return (
        to_cents(campaign_days(history), "spend", "daily_budget")
        .withColumn("day_spend", day_over_day_delta(CAMPAIGN_KEY, "spend"))
        .filter("day_spend >= 0")
    )


def budget_pacing(history: DataFrame) -> DataFrame:
    """Compute each campaign's budget utilization and count its at-budget and zero-spend days."""
    return (
        compute_daily_spend(history)
        .filter("daily_budget > 0")
        .groupBy(*CAMPAIGN_KEY)
        .agg(
            expr("count(*) AS n_days"),
            expr("count_if(day_spend >= daily_budget) AS n_at_budget"),
            expr("count_if(day_spend = 0) AS n_idle"),
            expr("sum(day_spend) AS total_spend"),
            expr("sum(daily_budget) AS total_budget"),
        )
        .withColumn("utilization", expr("total_spend / total_budget"))
        .transform(from_cents, "total_spend", "total_budget")
    )


def spend_anomalies(
    history: DataFrame, max_score: float = 5, min_days: int = 7
) -> DataFrame:
    """Find days more than `max_score` median absolute deviations from a campaign's median spend."""
    campaign_window = Window.partitionBy(*CAMPAIGN_KEY)
    return (
        compute_daily_spend(history)
        .withColumns(
            {
                "n_days": count("day_spend").over(campaign_window),
                "median_spend": median("day_spend").over(campaign_window),
            }
        )
        .filter(f"n_days >= {min_days}")
        .withColumn("excess", expr("day_spend - median_spend"))
        .withColumn("mad", median(F.abs("excess")).over(campaign_window))
        .filter(f"mad > 0 AND abs(excess) > {max_score} * mad")
        .withColumn("score", expr("excess / mad"))
        .select(
            *CAMPAIGN_KEY, "report_date", "day_spend", "median_spend", "mad", "score"
        )
        .transform(from_cents, "day_spend", "median_spend", "mad")
    )


def _solve_budget_scale(campaigns: DataFrame, floor: float, cap: float) -> DataFrame:
    """Solve for the `scale` at which each account's clamped budgets sum to its original total.

    All campaigns start at the cap. As the scale decreases, each drops below the cap and later
    reaches the floor. Savings are linear between these breakpoints, so cumulative sums give the
    savings at each one, and the solution is interpolated between the two that bracket it.
    Descending order adds the smallest ROAS values first, which limits floating-point error when
    they differ by many orders of magnitude.
    """
    breakpoints = campaigns.selectExpr(
        *CAMPAIGN_KEY,
        f"""stack(2,
            {cap} / merit, {cap} * old_budget, -old_budget * merit,
            {floor} / merit, -{floor} * old_budget, old_budget * merit
        ) AS (scale, level_step, slope_step)""",
    )
    step_columns = {"level": "level_step", "slope": "slope_step"}
    cumulative = with_running_totals(
        breakpoints, ["account_id"], [desc("scale"), "campaign_id"], step_columns
    )
    required_savings = campaigns.groupBy("account_id").agg(
        expr(f"({cap} - 1) * sum(old_budget) AS needed")
    )
    return (
        lookup(cumulative, required_savings, ["account_id"])
        .withColumn("saved", expr("level + slope * scale"))
        .groupBy("account_id", "needed")
        .agg(
            expr("max((scale, saved)) FILTER (WHERE saved > needed) AS low"),
            expr("min((scale, saved)) FILTER (WHERE saved <= needed) AS high"),
        )
        .selectExpr(
            "account_id",
            """low.scale + (high.scale - low.scale) * (low.saved - needed)
                / (low.saved - high.saved) AS scale""",
        )
    )


def reallocate_budgets(
    snapshots: DataFrame, floor: float = 0.5, cap: float = 2.0
) -> DataFrame:
    """Reallocate each account's daily budget toward campaigns with a higher return on ad spend.

    Each budget is multiplied by a factor proportional to ROAS and clamped to [`floor`, `cap`],
    preserving the account's total. `snapshots` must contain one snapshot per account.
    """
    if not 0 < floor < 1 < cap:
        raise ValueError("floor must lie between 0 and 1, and cap above 1")
    campaigns = checkpoint(
        campaign_days(snapshots)
        .filter(
            "lower(state) = 'enabled' AND daily_budget > 0 AND spend > 0 AND sales > 0"
        )
        .selectExpr(
            *CAMPAIGN_KEY, "daily_budget AS old_budget", "sales / spend AS roas"
        )
        # Clamp extreme ROAS values to prevent underflow or overflow in the sums.
        .withColumn("merit", expr("least(greatest(roas, 1e-100), 1e100)"))
    )
    return lookup(
        campaigns, _solve_budget_scale(campaigns, floor, cap), ["account_id"]
    ).selectExpr(
        *campaigns.drop("merit").columns,
        f"old_budget * least(greatest(scale * merit, {floor}), {cap}) AS new_budget",
    )
