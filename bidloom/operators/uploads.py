"""Validate upload sheets, resolve their parent references and apply their changes.

`uploads` contains `upload_id`, `source_row`, `account_id`, `submitted_at` and the raw upload
columns. It must already be deduplicated.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    lower,
    when,
)

from bidloom.functions.dates import parse_compact_date
from bidloom.functions.text import is_amount, is_digits, is_one_of, trim_to_null
from bidloom.operators.joins import lookup
from bidloom.operators.latest import newest
from bidloom.operators.metrics import nullify_non_finite
from bidloom.schema import (
    AD_GROUP_CHILDREN,
    CAMPAIGN_CHILDREN,
    ENTITY_KEY,
    ID_COLUMNS,
    MATCH_TYPES,
    OPERATIONS,
    ID_COLUMN_BY_ENTITY,
    STATES,
    TARGETING_TYPES,
    UPLOAD_COLUMNS,
)

UPLOAD_KEY = ("upload_id", "source_row")

# Fields the platform requires on all rows, and on create operations for each entity type.
ALWAYS_REQUIRED = ("product", "entity", "campaign_id")
REQUIRED_TO_CREATE = {
    "Campaign": (
        "campaign_name",
        "start_date",
        "targeting_type",
        "state",
        "daily_budget",
    ),
    "Ad Group": ("ad_group_id", "ad_group_name", "ad_group_default_bid", "state"),
    "Keyword": ("ad_group_id", "keyword_text", "match_type", "state"),
    "Product Ad": ("ad_group_id", "sku", "state"),
}

AMOUNT_FIELDS = ("bid", "daily_budget", "ad_group_default_bid")
EDITABLE_FIELDS = ("state", *AMOUNT_FIELDS)
EDITABLE_ENTITIES = ("Campaign", "Ad Group", "Keyword", "Product Targeting")


def normalize_uploads(uploads: DataFrame) -> DataFrame:
    """Trim the upload columns, convert blanks to null and lowercase the enum columns."""
    enum_columns = ("operation", "state", "targeting_type", "match_type")
    return uploads.withColumns(
        {
            c: lower(trim_to_null(c)) if c in enum_columns else trim_to_null(c)
            for c in UPLOAD_COLUMNS
        }
    )


def _build_validation_rules() -> Iterator[tuple[str, str, Column]]:
    """Yield (verdict, field, failure condition) rules for normalized rows, in priority order."""
    yield "ignored", "operation", isnull("operation")
    yield "bad_operation", "operation", ~is_one_of("operation", OPERATIONS)
    for field in ALWAYS_REQUIRED:
        yield "missing_field", field, isnull(field)
    for entity, fields in REQUIRED_TO_CREATE.items():
        for field in fields:
            condition = (
                f"operation = 'create' AND entity = '{entity}' AND {field} IS NULL"
            )
            yield "missing_field", field, expr(condition)
    is_edit = expr("operation != 'create'")
    for field in ID_COLUMNS:
        entities = [
            entity for entity, id_col in ID_COLUMN_BY_ENTITY.items() if id_col == field
        ]
        yield "bad_id", field, is_edit & coalesce(
            ~is_digits(field), is_one_of("entity", entities)
        )
    for field in ("start_date", "end_date"):
        yield "bad_format", field, isnotnull(field) & isnull(parse_compact_date(field))
    for field in AMOUNT_FIELDS:
        yield "bad_format", field, ~is_amount(field)
    yield "bad_format", "percentage", ~is_digits("percentage")
    yield "bad_value", "state", ~is_one_of("state", STATES)
    yield "bad_value", "targeting_type", ~is_one_of("targeting_type", TARGETING_TYPES)
    is_keyword = expr("entity = 'Keyword'")
    yield "bad_value", "match_type", is_keyword & ~is_one_of("match_type", MATCH_TYPES)
    yield "bad_value", "entity", ~is_one_of("entity", ID_COLUMN_BY_ENTITY)


def judge(uploads: DataFrame) -> DataFrame:
    """Normalize and validate uploads, adding `verdict` and `faulty_field` (null if valid)."""
    errors = (
        when(condition, f"{verdict}:{field}")
        for verdict, field, condition in _build_validation_rules()
    )
    return (
        normalize_uploads(uploads)
        .withColumn("fault", coalesce(*errors, lit("valid:")))
        .selectExpr(
            "* EXCEPT (fault)",
            "substring_index(fault, ':', 1) AS verdict",
            "nullif(substring_index(fault, ':', -1), '') AS faulty_field",
        )
    )


def _with_parent_id(df: DataFrame, parent_entity: Column) -> DataFrame:
    return df.withColumn("parent_entity", parent_entity).withColumn(
        "parent_id", expr("if(parent_entity = 'Campaign', campaign_id, ad_group_id)")
    )


def _select_parents(df: DataFrame) -> DataFrame:
    return _with_parent_id(
        df.filter("entity IN ('Campaign', 'Ad Group')"), col("entity")
    )


def resolve_parent_links(uploads: DataFrame, history: DataFrame) -> DataFrame:
    """Resolve each created entity's parent from history, or by temporary ID in the same upload."""
    created = normalize_uploads(uploads).filter("operation = 'create'")
    children = _with_parent_id(
        created.filter(is_one_of("entity", CAMPAIGN_CHILDREN + AD_GROUP_CHILDREN)),
        when(is_one_of("entity", CAMPAIGN_CHILDREN), "Campaign").otherwise("Ad Group"),
    )
    parent_key = ["parent_entity", "parent_id"]
    existing_parents = (
        _select_parents(history)
        .selectExpr("account_id", *parent_key, "true AS known")
        .distinct()
    )
    new_parents = (
        _select_parents(created)
        .filter(~is_digits("parent_id"))
        .groupBy("upload_id", *parent_key)
        .agg(expr("min(source_row) AS parent_row"))
    )
    status_expr = """
        CASE WHEN parent_id IS NULL THEN 'no_id'
             WHEN is_real_id THEN if(known, 'existing', 'unknown')
             WHEN parent_row IS NULL THEN 'unresolved'
             WHEN parent_row < source_row THEN 'linked'
             ELSE 'misordered' END AS status"""
    return (
        children.transform(lookup, existing_parents, ["account_id", *parent_key])
        .transform(lookup, new_parents, ["upload_id", *parent_key])
        .withColumn("is_real_id", is_digits("parent_id"))
        .selectExpr(
            *UPLOAD_KEY, "account_id", "entity", "parent_id", status_expr, "parent_row"
        )
    )


def get_reported_settings(history: DataFrame) -> DataFrame:
    """Return the editable fields of each editable entity from its latest report."""
    latest = newest(history.filter(is_one_of("entity", EDITABLE_ENTITIES)), ENTITY_KEY)
    return nullify_non_finite(latest).selectExpr(
        *ENTITY_KEY, "report_date", "lower(state) AS state", *AMOUNT_FIELDS
    )


def get_requested_changes(validated_uploads: DataFrame) -> DataFrame:
    """Return valid updates and archives, casting amounts to double. Archives only set `state`."""
    return validated_uploads.filter(
        "verdict = 'valid' AND operation != 'create'"
    ).selectExpr(
        *UPLOAD_KEY,
        "submitted_at",
        *ENTITY_KEY,
        "if(operation = 'archive', 'archived', state) AS state",
        *(
            f"if(operation = 'update', try_cast({c} AS double), NULL) AS {c}"
            for c in AMOUNT_FIELDS
        ),
    )


def with_change_effect(changes: DataFrame, reported: DataFrame) -> DataFrame:
    """Add each change's `effect`: applied, unmatched, before_report or after_archive.

    Archived is a terminal state, so each change only needs to be compared with the entity's first
    pending archive. This avoids processing an entity's changes sequentially, regardless of volume.
    """
    baseline = reported.selectExpr(
        *ENTITY_KEY, "report_date", "state AS reported_state"
    )
    joined = lookup(changes, baseline, ENTITY_KEY, nulls_match=True).selectExpr(
        "*",
        "(submitted_at, upload_id, source_row) AS turn",
        "date(submitted_at) >= report_date AS is_pending",
    )
    first_archives = (
        joined.filter("is_pending AND state = 'archived'")
        .groupBy(*ENTITY_KEY)
        .agg(expr("min(turn) AS last_turn"))
    )
    effect_expr = """
        CASE WHEN report_date IS NULL THEN 'unmatched'
             WHEN NOT is_pending THEN 'before_report'
             WHEN reported_state = 'archived' OR turn > last_turn THEN 'after_archive'
             ELSE 'applied' END AS effect"""
    return lookup(joined, first_archives, ENTITY_KEY, nulls_match=True).selectExpr(
        *changes.columns, "turn", effect_expr
    )


def apply_changes(reported: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the latest non-null value of each setting for entities with applied changes."""
    latest_value_exprs = (
        expr(f"max_by({c}, turn) FILTER (WHERE {c} IS NOT NULL) AS new_{c}")
        for c in EDITABLE_FIELDS
    )
    updates = (
        changes.filter("effect = 'applied'")
        .groupBy(*ENTITY_KEY)
        .agg(*latest_value_exprs, expr("count(*) AS n_applied"))
    )
    return lookup(reported, updates, ENTITY_KEY, "inner", nulls_match=True).selectExpr(
        *ENTITY_KEY,
        *(f"coalesce(new_{c}, {c}) AS {c}" for c in EDITABLE_FIELDS),
        "n_applied",
    )
