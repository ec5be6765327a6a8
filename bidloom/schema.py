"""The canonical schema of an advertising export and the keys that identify its rows."""

SHEET_NAME = "Sponsored Products Campaigns"
PRODUCT = "Sponsored Products"

# Header -> storage type for a complete export, in the platform's column order.
HEADER_TYPES = {
    "Product": "string",
    "Entity": "string",
    "Operation": "string",
    "Campaign ID": "string",
    "Ad Group ID": "string",
    "Portfolio ID": "string",
    "Ad ID": "string",
    "Keyword ID": "string",
    "Product Targeting ID": "string",
    "Campaign Name": "string",
    "Ad Group Name": "string",
    "Start Date": "string",
    "End Date": "string",
    "Targeting Type": "string",
    "State": "string",
    "Daily Budget": "double",
    "SKU": "string",
    "Ad Group Default Bid": "double",
    "Bid": "double",
    "Keyword Text": "string",
    "Match Type": "string",
    "Bidding Strategy": "string",
    "Placement": "string",
    "Percentage": "double",
    "Product Targeting Expression": "string",
    "Impressions": "bigint",
    "Clicks": "bigint",
    "Click-Through Rate": "double",
    "Spend": "double",
    "Sales": "double",
    "Orders": "bigint",
    "Units": "bigint",
    "Conversion Rate": "double",
    "ACOS": "double",
    "CPC": "double",
    "ROAS": "double",
    "Date": "string",
    "Report Date": "date",
}

# Column name -> header. Column names are the headers converted to snake case.
HEADERS = {h.lower().replace(" ", "_").replace("-", "_"): h for h in HEADER_TYPES}
COLUMN_TYPES = {name: HEADER_TYPES[header] for name, header in HEADERS.items()}

# The report date comes from the file name; all other columns come from the sheet.
EXPORT_COLUMNS = tuple(name for name in HEADERS if name != "report_date")
UPLOAD_COLUMNS = EXPORT_COLUMNS[: EXPORT_COLUMNS.index("impressions")]
ID_COLUMNS = tuple(name for name in EXPORT_COLUMNS if name.endswith("_id"))
DOUBLE_COLUMNS = tuple(
    name for name in EXPORT_COLUMNS if COLUMN_TYPES[name] == "double"
)

COUNT_METRICS = ("impressions", "clicks", "orders")
MONEY_METRICS = ("spend", "sales")
METRICS = (*COUNT_METRICS, *MONEY_METRICS)

SNAPSHOT_KEY = ("account_id", "report_date")
ROW_KEY = (*SNAPSHOT_KEY, "source_row")
CAMPAIGN_KEY = ("account_id", "campaign_id")
KEYWORD_KEY = (*CAMPAIGN_KEY, "ad_group_id", "keyword_id")
ENTITY_KEY = (
    "account_id",
    "entity",
    "campaign_id",
    "ad_group_id",
    "keyword_id",
    "product_targeting_id",
)

# Entity type -> the column that holds its ID.
ID_COLUMN_BY_ENTITY = {
    "Campaign": "campaign_id",
    "Bidding Adjustment": "campaign_id",
    "Ad Group": "ad_group_id",
    "Keyword": "keyword_id",
    "Negative Keyword": "keyword_id",
    "Product Ad": "ad_id",
    "Product Targeting": "product_targeting_id",
}
CAMPAIGN_CHILDREN = ("Ad Group", "Bidding Adjustment")
AD_GROUP_CHILDREN = ("Keyword", "Negative Keyword", "Product Ad", "Product Targeting")
BIDDABLE_ENTITIES = ("Keyword", "Product Targeting")

# Allowed values for the platform's enum columns.
OPERATIONS = ("create", "update", "archive")
STATES = ("enabled", "paused", "archived")
TARGETING_TYPES = ("manual", "auto")
MATCH_TYPES = ("exact", "phrase", "broad")

# Lineage columns that identify a stored row's account and source.
LINEAGE_TYPES = {
    "account_id": "bigint",
    "source_row": "bigint",
    "loaded_at": "timestamp_ntz",
    "source_id": "bigint",
    "source_file": "string",
    "extra": "map<string,string>",
}
STORED_TYPES = COLUMN_TYPES | LINEAGE_TYPES


def build_ddl(*names: str) -> str:
    """Build a DDL schema string for the given canonical or lineage columns."""
    return ", ".join(f"{name} {STORED_TYPES[name]}" for name in names)
