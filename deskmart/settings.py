"""Business rules and default dates shared across jobs."""

from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import SparkSession


class DomainList(NamedTuple):
    """Email domains that a deployment can override with a comma-separated session setting."""

    setting: str
    default: tuple[str, ...]

    def of(self, spark: SparkSession) -> tuple[str, ...]:
        """Return the domains configured in the session, falling back to the defaults."""
        configured = spark.conf.get(self.setting, None)
        return (
            tuple(domain.strip().lower() for domain in configured.split(","))
            if configured
            else self.default
        )


# Email domains of platform staff and of personal email providers.
STAFF_DOMAINS = DomainList(
    "spark.deskmart.staffDomains", ("corp.example", "corp-uk.example")
)
PERSONAL_DOMAINS = DomainList(
    "spark.deskmart.personalDomains",
    (
        "mailbox.example",
        "postal.example",
        "inbox.example",
        "letters.example",
        "webmail.example",
    ),
)

# The documented values of each categorical column.
UNRESOLVED_STATUSES = ("open", "pending")
RESOLVED_STATUSES = ("resolved", "closed")
ROUTINE_PRIORITIES = ("low", "medium")
HIGH_PRIORITIES = ("high", "urgent")
PARTNER_TYPES = ("wealth_manager", "fund_manager", "family_office")
ENTITY_TYPES = ("individual", "corporate", "trust", "pension_fund")
KYC_STATUSES = ("approved", "pending", "expired", "rejected")
CLOSE_STATUSES = ("upcoming", "completed", "cancelled")
KNOWN_REQUESTER_TYPES = ("investor", "relationship_manager")
UNKNOWN_REQUESTER_TYPES = ("unknown_personal", "unknown_business")
PARTNER_SOURCES = ("email_match", "label_fallback", "unresolved")

# Length in days of the run-up window before a fund close, excluding the close date.
RUNUP_DAYS = 30

# Jobs never read the system clock, so reruns are deterministic. A scheduler passes its own dates;
# these defaults are the dates of the full export and the last daily export.
RUN_DATE = date(2026, 1, 1)
REFRESH_DATE = date(2026, 2, 12)
FRESHNESS_CHECK_TIME = datetime(2026, 2, 12, 12)

# Models are trained on data before this date and evaluated on the data that follows.
TRAINING_CUTOFF = date(2025, 7, 1)
# The daily forecast is backtested on the last quarter before the full export.
DAILY_BACKTEST_START = date(2025, 10, 1)
