"""Specs for every table that the jobs write, grouped by namespace.

``raw`` and ``seeds`` hold ingested data, ``staging`` the cleaning views, ``marts`` the analyst-facing tables,
``live`` the streaming outputs, ``audit`` the check results, and ``state`` the state that jobs need to resume.
"""

from deskmart.sources.raw import SCHEMAS
from deskmart.storage.partitions import BY_ADDRESS, BY_MONTH, BY_TICKET
from deskmart.storage.tables import TableSpec

_VERSION_DDL = "update_id bigint, updated_at timestamp_ntz"
_RUNUP_COUNTS_DDL = """
    tickets_30d_before_close_same_partner bigint, tickets_30d_before_close_all_partners bigint,
    investor_tickets_30d bigint, rm_tickets_30d bigint, high_priority_tickets_30d bigint"""
_TICKET_RUN_DDL = """
    requester_email string, first_day date, last_day date, ticket_count bigint,
    high_priority_tickets bigint"""
_LOAD_COUNTS_DDL = "ticket_count bigint, investor_tickets bigint, rm_tickets bigint, high_priority_tickets bigint"
_STATE_DDL = (
    "requester_email string, status string, priority string, partner_label_raw string"
)
_BAD_SERIAL_DDL = "source_table string, column_name string, row_id string, raw_value string, problem string"

CURRENT_TICKETS = TableSpec(
    "raw",
    "current_tickets",
    f"{SCHEMAS['tickets']}, {_VERSION_DDL}",
    key=("ticket_id",),
    partitioning=BY_TICKET,
)
CSV_TICKETS = TableSpec("raw", "csv_tickets", SCHEMAS["tickets"], key=("ticket_id",))
CONSOLIDATED_TICKETS = TableSpec(
    "raw", "consolidated_tickets", f"{SCHEMAS['tickets']}, feed string", ("ticket_id",)
)

PARTNER_LABEL_MAP = TableSpec(
    "seeds",
    "partner_label_map",
    SCHEMAS["partner_label_map"],
    key=("partner_label_normalised",),
)

DIM_REQUESTERS = TableSpec(
    "marts",
    "dim_requesters",
    """requester_email string, requester_name string, requester_type string, investor_id string,
    investor_name string, entity_id string, entity_type string, kyc_status string,
    relationship_manager_id string, rm_id string, rm_name string, partner_id string, partner_name string,
    partner_type string""",
    key=("requester_email",),
    partitioning=BY_ADDRESS,
)
FCT_TICKETS = TableSpec(
    "marts",
    "fct_tickets",
    """ticket_id bigint, requester_email string, subject string, status string, priority string,
    created_at timestamp_ntz, resolved_at timestamp_ntz, resolution_time_hours bigint, is_resolved boolean,
    tags string, partner_label_raw string, requester_type string, investor_id string, investor_name string,
    rm_id string, rm_name string, entity_id string, entity_type string, investor_kyc_status string,
    investor_rm_id string, partner_id string, partner_name string, partner_type string,
    partner_resolution_source string, ticket_month timestamp_ntz, ticket_week timestamp_ntz,
    ticket_day_of_week int, ticket_hour_of_day int""",
    key=("ticket_id",),
    partitioning=BY_MONTH,
)
FCT_TICKET_VOLUME_BY_CLOSE = TableSpec(
    "marts",
    "fct_ticket_volume_by_close",
    f"""close_id string, fund_id string, fund_name string, partner_id string, partner_name string,
    close_number int, scheduled_close_date date, close_status string, total_committed_aum_gbp bigint,
    days_until_close int, {_RUNUP_COUNTS_DDL}""",
    key=("close_id",),
)
FCT_TICKET_TAGS = TableSpec(
    "marts",
    "fct_ticket_tags",
    """ticket_id bigint, tag string, created_at timestamp_ntz, requester_type string, investor_id string,
    partner_id string""",
    key=("ticket_id", "tag"),
)
FCT_TICKET_THEMES = TableSpec(
    "marts",
    "fct_ticket_themes",
    "ticket_id bigint, key_words string, created_at timestamp_ntz, tags string",
    key=("ticket_id", "key_words"),
)
SUBJECT_THEMES = TableSpec(
    "marts",
    "subject_themes",
    """key_words string, kind string, ticket_count bigint, first_day date, last_day date, nearest_tag string,
    nearest_tag_share double""",
    key=("key_words",),
)
FCT_INVESTOR_SUPPORT_SUMMARY = TableSpec(
    "marts",
    "fct_investor_support_summary",
    """investor_id string, investor_name string, total_tickets bigint, most_common_tag string,
    avg_resolution_hours double, last_ticket_date date""",
    key=("investor_id",),
)

LIVE_TICKETS = TableSpec(
    "live", "fct_tickets", FCT_TICKETS.ddl, FCT_TICKETS.key, BY_MONTH
)
LIVE_DAILY_COUNTS = TableSpec(
    "live",
    "daily_partner_counts",
    f"ticket_date date, partner_id string, {_LOAD_COUNTS_DDL}",
    key=("ticket_date", "partner_id"),
)
LIVE_CLOSE_PRESSURE = TableSpec(
    "live",
    "close_pressure",
    f"close_id string, partner_id string, scheduled_close_date date, {_RUNUP_COUNTS_DDL}",
    key=("close_id",),
)
LIVE_OPEN_QUEUE = TableSpec(
    "live",
    "open_queue",
    "partner_id string, priority string, open_tickets bigint, oldest_created_at timestamp_ntz",
    key=("partner_id", "priority"),
)
LIVE_STATUS_CHANGES = TableSpec(
    "live",
    "status_changes",
    """ticket_id bigint, version_count bigint, status_changes bigint, reopenings bigint,
    pending_seconds bigint, last_status string, last_updated_at timestamp_ntz""",
    key=("ticket_id",),
    partitioning=BY_TICKET,
)
LIVE_EXPORT_HEALTH = TableSpec(
    "live",
    "export_health",
    """exported_at timestamp_ntz, row_count bigint, version_count bigint, late_versions bigint,
    missing_address_versions bigint, undated_versions bigint, hours_since_previous bigint""",
    key=("exported_at",),
)
LIVE_BURSTS = TableSpec(
    "live",
    "requester_bursts",
    _TICKET_RUN_DDL,
    ("requester_email", "first_day"),
    BY_ADDRESS,
)
LIVE_STATE_HISTORY = TableSpec(
    "live",
    "ticket_state_history",
    f"""ticket_id bigint, period_number int, {_STATE_DDL}, valid_from timestamp_ntz, valid_to timestamp_ntz,
    is_current boolean""",
    key=("ticket_id", "period_number"),
    partitioning=BY_TICKET,
)

TEST_RESULTS = TableSpec(
    "audit",
    "test_results",
    "model string, column_name string, test_kind string, failures bigint, passed boolean",
    key=("model", "column_name", "test_kind"),
)
REJECTED_CSV_LINES = TableSpec(
    "audit",
    "rejected_csv_lines",
    f"{SCHEMAS['ticket_csv_lines']}, reason string",
    key=("line_id",),
)
BAD_SERIALS = TableSpec(
    "audit",
    "bad_serials",
    _BAD_SERIAL_DDL,
    key=("source_table", "column_name", "row_id"),
)
SHARED_ADDRESSES = TableSpec(
    "audit",
    "shared_addresses",
    "model string, email string, accounts bigint",
    key=("model", "email"),
)
MODEL_SCORES = TableSpec(
    "audit",
    "model_scores",
    "job string, measure string, value double",
    key=("job", "measure"),
)
SEGMENT_PROFILES = TableSpec(
    "audit",
    "segment_profiles",
    "segment int, investors bigint, tag string, share double",
    key=("segment", "tag"),
)
UNKNOWN_ACCOUNTS = TableSpec(
    "audit", "unknown_accounts", SCHEMAS["address_reviews"], key=("requester_email",)
)

FACT_VERSIONS = TableSpec(
    "state",
    "fact_versions",
    f"ticket_id bigint, {_VERSION_DDL}",
    ("ticket_id",),
    BY_TICKET,
)
TICKET_SENDERS = TableSpec(
    "state",
    "ticket_senders",
    f"ticket_id bigint, requester_email string, requester_name string, created_at timestamp_ntz, {_VERSION_DDL}",
    key=("ticket_id",),
    partitioning=BY_TICKET,
)
OPEN_TICKETS = TableSpec(
    "state",
    "open_tickets",
    "ticket_id bigint, partner_id string, priority string, created_at timestamp_ntz",
    key=("ticket_id",),
    partitioning=BY_TICKET,
)
OPEN_TICKETS_BY_DAY = TableSpec(
    "state",
    "open_tickets_by_day",
    "partner_id string, priority string, created_at timestamp_ntz, open_tickets bigint",
    key=("partner_id", "priority", "created_at"),
)
STATUS_VERSIONS = TableSpec(
    "state",
    "status_versions",
    f"ticket_id bigint, status string, {_VERSION_DDL}",
    ("update_id",),
    BY_TICKET,
)
REQUESTER_RUNS = TableSpec(
    "state",
    "requester_runs",
    _TICKET_RUN_DDL,
    ("requester_email", "first_day"),
    BY_ADDRESS,
)
STATE_VERSIONS = TableSpec(
    "state",
    "state_versions",
    f"ticket_id bigint, {_STATE_DDL}, {_VERSION_DDL}",
    ("ticket_id", "update_id"),
    BY_TICKET,
)
ADDRESS_VERDICTS = TableSpec(
    "state",
    "address_verdicts",
    SCHEMAS["address_reviews"],
    ("requester_email",),
    BY_ADDRESS,
)

ALL_TABLES = tuple(
    spec for spec in list(globals().values()) if isinstance(spec, TableSpec)
)
