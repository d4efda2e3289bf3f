"""Raw tables and their declared schemas. Dates arrive as spreadsheet serial numbers, so they are read as strings."""

from pyspark.sql import DataFrame, SparkSession

TICKET_TEXT_COLUMNS = (
    "requester_email",
    "requester_name",
    "subject",
    "status",
    "priority",
    "created_at",
    "resolved_at",
    "tags",
    "partner_label",
)
TICKET_COLUMNS = ("ticket_id", *TICKET_TEXT_COLUMNS)
_TICKET = "ticket_id bigint, " + ", ".join(
    f"{column} string" for column in TICKET_TEXT_COLUMNS
)

SCHEMAS = {
    "tickets": _TICKET,
    "ticket_updates": f"update_id bigint, {_TICKET}, updated_at timestamp_ntz, exported_at timestamp_ntz",
    "ticket_csv_lines": "line_id bigint, file_name string, line string",
    "investors": """
        investor_id string, user_id string, email string, full_name string, entity_id string,
        country string, created_at string, relationship_manager_id string""",
    "entities": """
        entity_id string, entity_name string, partner_id string, entity_type string, kyc_status string""",
    "relationship_managers": "rm_id string, partner_id string, name string, email string",
    "fund_closes": """
        close_id string, fund_id string, fund_name string, partner_id string, close_number int,
        scheduled_close_date string, close_status string, total_committed_aum bigint""",
    "partners": "partner_id string, partner_name string, partner_type string",
    "partner_label_map": "partner_label_normalised string, partner_id string, canonical_partner_name string",
    "time_entries": "entry_id bigint, ticket_id bigint, agent_id bigint, started_at timestamp_ntz, minutes int",
    "agent_rota": "rota_id bigint, agent_id bigint, week_start date, ticket_hours double",
    "address_reviews": """
        review_id bigint, requester_email string, platform_role string, platform_id string,
        reviewed_at timestamp_ntz""",
}


def source_path(source_dir: str, table: str) -> str:
    """Return the path of a raw table: a Parquet file or directory named after the table."""
    return f"{source_dir}/{table}.parquet"


def read_source(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(source_path(source_dir, table))
