"""Column-level test definitions for the models, and the queries that find violations.

Only 'not_null' checks nulls; the other test kinds ignore them and treat the empty string as a regular value.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmart import settings
from deskmart.functions.text import literals_sql
from deskmart.operators.joins import lookup_join
from deskmart.quality.verdict import CheckResult
from deskmart.sources.literal import create_literal_df
from deskmart.storage.layout import TEST_RESULTS


@dataclass(frozen=True)
class ColumnTest:
    """A constraint on one column. ``parent`` is the referenced model and its key column."""

    model: str
    column: str
    kind: str
    accepted: tuple[str, ...] = ()
    parent: tuple[str, str] | None = None


def not_null(model: str, column: str) -> list[ColumnTest]:
    """Declare that the column contains no nulls."""
    return [ColumnTest(model, column, "not_null")]


def key(model: str, column: str) -> list[ColumnTest]:
    """Declare that the column is unique and non-null."""
    return [ColumnTest(model, column, "unique"), *not_null(model, column)]


def accepted_values(model: str, column: str, *accepted: str) -> list[ColumnTest]:
    """Declare that every non-null value in the column is one of ``accepted``."""
    return [ColumnTest(model, column, "accepted_values", accepted=accepted)]


def foreign_key(model: str, column: str, parent: str) -> list[ColumnTest]:
    """Declare that the column is non-null and references the key of the same name in ``parent``."""
    return [
        ColumnTest(model, column, "relationships", parent=(parent, column)),
        *not_null(model, column),
    ]


_EXTERNAL_TYPES = (*settings.KNOWN_REQUESTER_TYPES, *settings.UNKNOWN_REQUESTER_TYPES)

DECLARED_TESTS = (
    *key("stg_tickets", "ticket_id"),
    *not_null("stg_tickets", "requester_email"),
    *accepted_values(
        "stg_tickets",
        "status",
        *settings.UNRESOLVED_STATUSES,
        *settings.RESOLVED_STATUSES,
    ),
    *accepted_values(
        "stg_tickets",
        "priority",
        *settings.ROUTINE_PRIORITIES,
        *settings.HIGH_PRIORITIES,
    ),
    *key("stg_partners", "partner_id"),
    *accepted_values("stg_partners", "partner_type", *settings.PARTNER_TYPES),
    *key("stg_relationship_managers", "rm_id"),
    *key("stg_relationship_managers", "email"),
    *foreign_key("stg_relationship_managers", "partner_id", "stg_partners"),
    *key("stg_investors", "investor_id"),
    *key("stg_investors", "email"),
    *foreign_key("stg_investors", "entity_id", "stg_entities"),
    *key("stg_entities", "entity_id"),
    *foreign_key("stg_entities", "partner_id", "stg_partners"),
    *accepted_values("stg_entities", "entity_type", *settings.ENTITY_TYPES),
    *accepted_values("stg_entities", "kyc_status", *settings.KYC_STATUSES),
    *key("stg_fund_closes", "close_id"),
    *foreign_key("stg_fund_closes", "partner_id", "stg_partners"),
    *accepted_values("stg_fund_closes", "close_status", *settings.CLOSE_STATUSES),
    *key("partner_label_map", "partner_label_normalised"),
    *not_null("partner_label_map", "partner_id"),
    *not_null("partner_label_map", "canonical_partner_name"),
    *key("dim_requesters", "requester_email"),
    *not_null("dim_requesters", "requester_type"),
    *accepted_values("dim_requesters", "requester_type", *_EXTERNAL_TYPES, "internal"),
    *key("fct_tickets", "ticket_id"),
    *accepted_values("fct_tickets", "requester_type", *_EXTERNAL_TYPES),
    *accepted_values(
        "fct_tickets", "partner_resolution_source", *settings.PARTNER_SOURCES
    ),
    *key("fct_ticket_volume_by_close", "close_id"),
)

# Audited but not in ``DECLARED_TESTS``: no mart drops or duplicates rows when an investor's manager is unknown.
INVESTOR_MANAGER_LINK = ColumnTest(
    "stg_investors",
    "relationship_manager_id",
    "relationships",
    parent=("stg_relationship_managers", "rm_id"),
)

Models = Mapping[str, DataFrame]


def _filter_applicable_tests(
    models: Models, tests: Iterable[ColumnTest], kind: str | None = None
) -> list[ColumnTest]:
    return [
        test for test in tests if test.model in models and kind in (None, test.kind)
    ]


def _count_values(models: Models, tests: Sequence[ColumnTest]) -> DataFrame:
    """Count the occurrences of each value in each tested column, scanning each model once.

    For columns that only need a null count, non-null values are replaced by a constant to avoid shuffling them.
    """
    unpivoted_dfs = []
    for model, df in models.items():
        model_tests = [test for test in tests if test.model == model]
        value_exprs = {
            test.column: f"nvl2({test.column}, '', NULL)" for test in model_tests
        }
        value_exprs |= {
            test.column: f"string({test.column})"
            for test in model_tests
            if test.kind in ("unique", "accepted_values")
        }
        structs_sql = ", ".join(
            f"struct('{column}' AS column_name, {expr} AS value)"
            for column, expr in value_exprs.items()
        )
        if value_exprs:
            unpivoted_dfs.append(
                df.selectExpr(f"'{model}' AS model", f"inline(array({structs_sql}))")
            )
    grouped = reduce(DataFrame.unionByName, unpivoted_dfs).groupBy(
        "model", "column_name", "value"
    )
    return grouped.agg(F.count("*").alias("row_count"))


def _is_duplicate() -> Column:
    return F.expr("value IS NOT NULL AND row_count > 1")


def _is_unaccepted(tests: Sequence[ColumnTest]) -> Column:
    conditions = [
        f"model = '{test.model}' AND column_name = '{test.column}' "
        f"AND value NOT IN ({literals_sql(test.accepted)})"
        for test in tests
        if test.accepted
    ]
    return F.expr(" OR ".join(conditions) or "false")


def find_duplicate_values(
    models: Models, tests: Iterable[ColumnTest] = DECLARED_TESTS
) -> DataFrame:
    """Return the values that fail a 'unique' test on the given models, with their row counts."""
    counts = _count_values(models, _filter_applicable_tests(models, tests, "unique"))
    return counts.filter(_is_duplicate()).withColumnRenamed("value", "key_value")


def find_unaccepted_values(
    models: Models, tests: Iterable[ColumnTest] = DECLARED_TESTS
) -> DataFrame:
    """Return the values that fail an 'accepted_values' test on the given models, with their row counts."""
    tests = _filter_applicable_tests(models, tests, "accepted_values")
    return (
        _count_values(models, tests)
        .filter(_is_unaccepted(tests))
        .withColumnRenamed("value", "bad_value")
    )


def find_orphan_rows(
    models: Models, tests: Iterable[ColumnTest] = DECLARED_TESTS
) -> DataFrame:
    """Return the rows that fail a 'relationships' test, each identified by its model's first column."""
    violations = []
    for test in _filter_applicable_tests(models, tests, "relationships"):
        parent, parent_key = test.parent
        child_rows = models[test.model].filter(f"{test.column} IS NOT NULL")
        child_rows = child_rows.selectExpr(
            f"{child_rows.columns[0]} AS row_id", f"{test.column} AS missing_value"
        )
        keys = models[parent].selectExpr(f"{parent_key} AS missing_value")
        orphan_rows = lookup_join(
            child_rows, keys, ["missing_value"], spread_by=["row_id"], how="left_anti"
        )
        labels = f"'{test.model}' AS model", f"'{test.column}' AS column_name"
        violations.append(orphan_rows.selectExpr(*labels, "row_id", "missing_value"))
    return reduce(DataFrame.unionByName, violations)


def run_tests(
    models: Models, tests: Iterable[ColumnTest] = DECLARED_TESTS
) -> CheckResult:
    """Run all tests for the given models in one query. The result has one row per test.

    ``failures`` counts distinct values for 'unique' and 'accepted_values', and rows for the other two kinds.
    """
    tests = _filter_applicable_tests(models, tests)
    failures = (
        _count_values(models, tests)
        .groupBy("model", "column_name")
        .agg(
            F.count_if(_is_duplicate()).alias("unique"),
            F.expr("sum(row_count) FILTER (WHERE value IS NULL)").alias("not_null"),
            F.count_if(_is_unaccepted(tests)).alias("accepted_values"),
        )
        .unpivot(["model", "column_name"], None, "test_kind", "failures")
    )
    if any(test.parent for test in tests):
        orphan_counts = (
            find_orphan_rows(models, tests)
            .groupBy("model", "column_name")
            .agg(F.count("*").alias("failures"))
        )
        failures = failures.unionByName(
            orphan_counts.withColumn("test_kind", F.lit("relationships"))
        )

    # Safe to collect: there are only a few counts per tested column. An empty model produces none.
    failures_by_key = {
        (row.model, row.column_name, row.test_kind): row.failures
        for row in failures.collect()
    }
    counts = {
        test: failures_by_key.get((test.model, test.column, test.kind)) or 0
        for test in tests
    }
    rows = [
        (test.model, test.column, test.kind, count, count == 0)
        for test, count in counts.items()
    ]
    problems = tuple(
        f"{test.model}.{test.column} {test.kind} ({count})"
        for test, count in counts.items()
        if count
    )
    return CheckResult(
        f"{len(tests)} column tests",
        create_literal_df(failures.sparkSession, rows, TEST_RESULTS.ddl),
        problems,
    )
