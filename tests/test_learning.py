"""Models outperform their baselines on held-out tickets, without target leakage."""

import math
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import product
from statistics import mean, median

import numpy as np
import pytest

from deskmart.learning import jobs, scores
from tests.compare import run_spec
from tests.helpers import collect_by_key, create_file_backed_df, collect_sorted_tuples
from tests.made_up import generate_messy_tables, serial, write_source_dir

CUTOFF = datetime(2025, 7, 1)


@pytest.fixture(scope="module")
def source_dir(supplied):
    return str(supplied / "sf0.01")


@pytest.fixture(scope="module")
def fact(source_dir):
    return run_spec("fct_tickets", source_dir)


@pytest.fixture(scope="module")
def tags_of(source_dir):
    tags_by_ticket = defaultdict(set)
    for row in run_spec("external_ticket_tags", source_dir):
        tags_by_ticket[row.ticket_id].add(row.tag)
    return tags_by_ticket


def is_new(ticket) -> bool:
    return ticket.created_at is not None and ticket.created_at >= CUTOFF


def read_model_scores(spark, job_name: str) -> dict[str, float]:
    return dict(
        collect_sorted_tuples(
            spark.table("audit.model_scores").filter(f"job = '{job_name}'"),
            "measure",
            "value",
        )
    )


def read_error_ratio(spark, job_name: str) -> float:
    metrics = read_model_scores(spark, job_name)
    return metrics["model_error"] / metrics["baseline_error"]


def compute_error_ratio(rows) -> float:
    labelled_rows = [row for row in rows if row.actual_tickets is not None]
    model_error = sum(
        abs(row.predicted_tickets - row.actual_tickets) for row in labelled_rows
    )
    return model_error / sum(
        abs(row.baseline_tickets - row.actual_tickets) for row in labelled_rows
    )


def test_close_forecast_outperforms_training_mean(spark, source_dir, warehouse_dir):
    closes = [
        row
        for row in run_spec("fct_ticket_volume_by_close", source_dir)
        if row.scheduled_close_date
    ]
    counts = [
        (
            row.close_id,
            row.scheduled_close_date,
            row.tickets_30d_before_close_same_partner,
        )
        for row in closes
    ]
    rows = jobs.forecast_close_tickets(spark, source_dir, warehouse_dir).collect()
    assert {row.close_id: row.actual_tickets for row in rows} == {
        close_id: count if day < date(2026, 1, 1) else None
        for close_id, day, count in counts
        if day >= date(2025, 7, 31)
    }
    assert rows[0].baseline_tickets == pytest.approx(
        mean(count for _, day, count in counts if day < CUTOFF.date())
    )
    assert compute_error_ratio(rows) < 0.5
    assert read_error_ratio(spark, "forecast_close_tickets") == pytest.approx(
        compute_error_ratio(rows)
    )


def test_daily_forecast_outperforms_previous_quarter_mean(
    spark, source_dir, warehouse_dir, fact
):
    daily_counts = Counter(
        ticket.created_at.date() for ticket in fact if ticket.created_at
    )
    days = [date(2025, 10, 1) + timedelta(offset) for offset in range(-91, 91)]
    rows = sorted(
        jobs.forecast_daily_tickets(spark, source_dir, warehouse_dir).collect()
    )
    assert [(row.forecast_date, row.actual_tickets) for row in rows] == [
        (day, daily_counts[day]) for day in days[91:]
    ]
    assert rows[0].baseline_tickets == pytest.approx(
        mean(daily_counts[day] for day in days[:91])
    )
    assert compute_error_ratio(rows) < 0.7
    assert read_error_ratio(spark, "forecast_daily_tickets") == pytest.approx(
        compute_error_ratio(rows)
    )


def test_resolution_model_outperforms_training_median(
    spark, source_dir, warehouse_dir, fact
):
    hours = {
        t.ticket_id: t.resolution_time_hours
        for t in fact
        if t.is_resolved and t.resolved_at and t.created_at
    }
    hours = {ticket_id: value for ticket_id, value in hours.items() if value >= 0}
    training_median = median(
        hours[t.ticket_id]
        for t in fact
        if t.ticket_id in hours and t.resolved_at < CUTOFF
    )
    rows = jobs.predict_resolution_hours(spark, source_dir, warehouse_dir).collect()
    expected = {
        ticket.ticket_id: hours.get(ticket.ticket_id)
        for ticket in fact
        if is_new(ticket)
    }
    assert {row.ticket_id: row.actual_hours for row in rows} == expected
    labelled_rows = [row for row in rows if row.actual_hours is not None]
    model_error = sum(
        abs(row.predicted_hours - row.actual_hours) for row in labelled_rows
    )
    assert model_error < 0.8 * sum(
        abs(training_median - row.actual_hours) for row in labelled_rows
    )
    assert read_model_scores(spark, "predict_resolution_hours")[
        "model_error"
    ] == pytest.approx(model_error / len(labelled_rows))


def test_priority_classifier_meets_auc_and_mean_calibration_thresholds(
    spark, source_dir, warehouse_dir, fact
):
    predictions_df = jobs.predict_high_priority(spark, source_dir, warehouse_dir)
    assert set(collect_by_key(predictions_df, "ticket_id")) == {
        ticket.ticket_id for ticket in fact if is_new(ticket)
    }
    metrics = scores.compute_classifier_metrics(
        predictions_df, "is_high_priority", "probability"
    )
    assert metrics.area_under_roc > 0.75
    assert metrics.mean_probability == pytest.approx(metrics.true_share, abs=0.04)
    assert read_model_scores(spark, "predict_high_priority") == vars(metrics)


def test_auc_counts_ties_as_half(spark):
    rows = [(True, 0.9), (True, 0.5), (False, 0.5), (False, 0.1), (None, 0.0)]
    metrics = scores.compute_classifier_metrics(
        create_file_backed_df(spark, rows, "label boolean, p double"), "label", "p"
    )
    assert metrics == scores.ClassifierMetrics(4, 0.875, pytest.approx(0.5), 0.5)


def test_tag_suggestions_meet_hit_rate_threshold(
    spark, source_dir, warehouse_dir, fact, tags_of
):
    rows = collect_by_key(
        jobs.suggest_tags(spark, source_dir, warehouse_dir), "ticket_id"
    )
    assert set(rows) == {
        t.ticket_id
        for t in fact
        if is_new(t) or not t.created_at or not tags_of[t.ticket_id]
    }
    for ticket_id, row in rows.items():
        assert row.suggested_tag is not None
        assert row[2:] == (
            (True, row.suggested_tag in tags_of[ticket_id])
            if tags_of[ticket_id]
            else (False, None)
        )
    assert mean(row.hit for row in rows.values() if row.is_tagged) > 0.8
    hits = [row.hit for row in rows.values() if row.is_tagged]
    assert read_model_scores(spark, "suggest_tags") == pytest.approx(
        {"rows": len(hits), "hit_rate": mean(hits)}
    )


def test_segments_are_compact_and_assigned_by_nearest_centroid(
    spark, source_dir, warehouse_dir, fact, tags_of
):
    tag_histories = defaultdict(list)
    for ticket in fact:
        if ticket.investor_id:
            tag_histories[ticket.investor_id].append(tags_of[ticket.ticket_id])
    tag_counts = Counter(
        tag for history in tag_histories.values() for tags in history for tag in tags
    )
    top_tags = sorted(tag_counts, key=lambda tag: (-tag_counts[tag], tag))[:10]
    rows = jobs.investor_segments(spark, source_dir, warehouse_dir).collect()
    assert {row[:2] for row in rows} == {
        (investor_id, len(history))
        for investor_id, history in tag_histories.items()
        if len(history) >= 3
    }

    features = np.array(
        [
            [
                mean(tag in tags for tags in tag_histories[row.investor_id])
                for tag in top_tags
            ]
            for row in rows
        ]
    )
    segments = np.array([row.segment for row in rows])
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(6)]
    )
    distances = np.linalg.norm(features[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), segments]
    assert [row.distance for row in rows] == pytest.approx(assigned_distances)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.95
    assert (assigned_distances**2).sum() <= 0.7 * (
        (features - features.mean(axis=0)) ** 2
    ).sum()
    profile_rows = collect_sorted_tuples(spark.table("audit.segment_profiles"))
    assert len(profile_rows) == centroids.size
    for segment, investor_count, tag, share in profile_rows:
        assert (investor_count, share) == pytest.approx(
            ((segments == segment).sum(), centroids[segment, top_tags.index(tag)])
        )


@pytest.mark.parametrize(
    ("name", "prediction", "outcome"),
    [
        (
            "predict_resolution_hours",
            "predicted_hours",
            {"status": "closed", "resolved_at": "46100"},
        ),
        (
            "predict_high_priority",
            "probability",
            {"priority": "urgent", "status": "open", "resolved_at": None},
        ),
        ("suggest_tags", "suggested_tag", {"tags": "leaked"}),
    ],
)
def test_holdout_labels_do_not_leak_into_predictions(
    spark, messy_desk, tmp_path, name, prediction, outcome
):
    tables = generate_messy_tables(seed=1)
    holdout_ids = {
        ticket.ticket_id
        for ticket in run_spec("stg_tickets", messy_desk)
        if is_new(ticket)
    }
    tables["tickets"] = [
        {**row, **outcome} if row["ticket_id"] in holdout_ids else row
        for row in tables["tickets"]
    ]
    job = getattr(jobs, name)
    original_predictions = collect_sorted_tuples(
        job(spark, messy_desk), "ticket_id", prediction
    )
    assert all(value is not None for _, value in original_predictions)
    assert (
        collect_sorted_tuples(
            job(spark, write_source_dir(tmp_path, **tables)), "ticket_id", prediction
        )
        == original_predictions
    )


@pytest.mark.parametrize(
    ("name", "unaffected"),
    [
        ("forecast_daily_tickets", "true"),
        ("forecast_close_tickets", "scheduled_close_date <= '2025-10-31'"),
    ],
)
def test_forecast_period_tickets_do_not_leak_into_forecast(
    spark, messy_desk, tmp_path, name, unaffected
):
    tables = generate_messy_tables(seed=1)
    spike_fields = {"created_at": serial("2025-10-01"), "partner_label": "alder"}
    tables["tickets"] += [
        {"ticket_id": ticket_id, **spike_fields} for ticket_id in range(500)
    ]
    before_df, after_df = (
        getattr(jobs, name)(spark, input_dir).filter(unaffected).drop("actual_tickets")
        for input_dir in (messy_desk, write_source_dir(tmp_path, **tables))
    )
    assert collect_sorted_tuples(after_df) == collect_sorted_tuples(before_df) != []
    assert all(
        math.isfinite(row.predicted_tickets) and row.predicted_tickets >= 0
        for row in after_df.collect()
    )


@pytest.mark.parametrize(
    ("name", "column", "expected"),
    [
        ("forecast_close_tickets", "predicted_tickets", [0.0]),
        ("forecast_daily_tickets", "predicted_tickets", [0.0] * 91),
        ("predict_resolution_hours", "predicted_hours", [0.0]),
        ("predict_high_priority", "probability", [0.0]),
        ("suggest_tags", "suggested_tag", [None]),
        ("investor_segments", "segment", []),
        ("discover_subject_topics", "key_words", []),
    ],
)
def test_jobs_return_defaults_without_training_data(
    spark, tmp_path, name, column, expected
):
    input_dir = write_source_dir(
        tmp_path,
        tickets=[{"ticket_id": 1, "created_at": serial("2025-12-01")}],
        fund_closes=[
            {
                "close_id": "c",
                "scheduled_close_date": serial("2026-02-01"),
                "close_status": "upcoming",
            }
        ],
    )
    assert [
        row[column] for row in getattr(jobs, name)(spark, input_dir).collect()
    ] == expected


def test_close_forecast_falls_back_to_baseline_with_one_training_row(spark, tmp_path):
    days = ["2025-03-20", "2025-10-20", "2025-10-21"]
    input_dir = write_source_dir(
        tmp_path,
        relationship_managers=[
            {"rm_id": "m", "partner_id": "p", "email": "m@x.example"}
        ],
        tickets=[
            {
                "ticket_id": ticket_id,
                "requester_email": "m@x.example",
                "created_at": serial(day),
            }
            for ticket_id, day in enumerate(days)
        ],
        fund_closes=[
            {
                "close_id": day,
                "partner_id": "p",
                "scheduled_close_date": serial(day),
                "close_status": "completed",
            }
            for day in ("2025-04-01", "2025-12-01")
        ],
    )
    assert collect_sorted_tuples(jobs.forecast_close_tickets(spark, input_dir)) == [
        ("2025-12-01", date(2025, 12, 1), 1.0, 1.0, 0)
    ]


@pytest.mark.parametrize("pasted_mails", [0, 9])
def test_resolution_model_learns_rare_slow_ticket_type(spark, tmp_path, pasted_mails):
    # A synthetic email with thousands of tokens. When included, each is more frequent than the slow tickets' tokens.
    email_body = " ".join(map("".join, product("bcdfghjklmnpqrs", repeat=3)))
    history = [("password reset", "2025-01-01")] * 995 + [
        ("legal dispute", "2025-01-31")
    ] * 8
    history += [(email_body, "2025-01-01")] * pasted_mails
    tickets = [
        {
            "subject": subject,
            "status": "closed",
            "created_at": serial("2025-01-01"),
            "resolved_at": serial(day),
        }
        for subject, day in history
    ]
    tickets += [
        {"subject": text, "created_at": serial("2025-08-06")}
        for text in ("password reset", "legal dispute")
    ]
    input_dir = write_source_dir(
        tmp_path,
        tickets=[
            {"ticket_id": ticket_id, **row} for ticket_id, row in enumerate(tickets)
        ],
    )
    fast_hours, slow_hours = (
        row.predicted_hours
        for row in sorted(jobs.predict_resolution_hours(spark, input_dir).collect())
    )
    assert fast_hours < 1
    assert 600 < slow_hours <= 720


def test_tag_suggestions_are_case_insensitive_and_default_to_most_frequent_tag(
    spark, tmp_path
):
    history = [("Neue Straße", "address")] * 20 + [("Passport scan", "kyc")] * 30
    tickets = [
        {"subject": subject, "tags": tag, "created_at": serial("2025-01-01")}
        for subject, tag in history
    ]
    tickets += [
        {"subject": subject}
        for subject in ("straße", "STRASSE", "STRAẞE", "never seen", None)
    ]
    input_dir = write_source_dir(
        tmp_path,
        tickets=[
            {"ticket_id": ticket_id, **row} for ticket_id, row in enumerate(tickets)
        ],
    )
    suggested_tags = [
        row.suggested_tag
        for row in sorted(jobs.suggest_tags(spark, input_dir).collect())
    ]
    assert suggested_tags == ["address", "address", "address", "kyc", "kyc"]


def test_investors_without_any_tags_form_one_segment(spark, tmp_path):
    tickets = [
        {"ticket_id": ticket_id, "requester_email": f"{ticket_id % 2}@x.example"}
        for ticket_id in range(7)
    ]
    investors = [{"investor_id": f"i{i}", "email": f"{i}@x.example"} for i in range(2)]
    segments_df = jobs.investor_segments(
        spark, write_source_dir(tmp_path, tickets=tickets, investors=investors)
    )
    assert collect_sorted_tuples(segments_df) == [("i0", 4, 0, 0.0), ("i1", 3, 0, 0.0)]


@pytest.mark.parametrize("last_export", [date(2025, 12, 31), date(2025, 11, 15)])
def test_staffing_plan_covers_forecast_and_clears_backlog(spark, tmp_path, last_export):
    # Synthetic data: ten tickets per day, half of them urgent. The latest 40 tickets are still open.
    tickets = [
        {
            "ticket_id": ticket_id,
            "created_at": serial(last_export - timedelta(ticket_id // 10)),
            "priority": "urgent" if ticket_id % 2 else "low",
            "status": "open" if ticket_id < 40 else "closed",
        }
        for ticket_id in range(2000)
    ]
    closes = [
        {
            "close_id": "c",
            "scheduled_close_date": serial("2026-02-17"),
            "close_status": "upcoming",
        }
    ]
    staffing_df = jobs.weekly_staffing_plan(
        spark,
        write_source_dir(tmp_path, tickets=tickets, fund_closes=closes),
        weeks=3,
        routine_minutes=30,
        high_priority_minutes=90,
        agent_hours_per_week=40,
        weeks_to_clear_backlog=2,
    )
    assert staffing_df.collect() == [
        (date(2026, 1, 5), 0, 0, 70.0, 20.0, 90.0, 3),
        (date(2026, 1, 12), 0, 1, 70.0, 20.0, 90.0, 3),
        (date(2026, 1, 19), 0, 1, 70.0, 0.0, 70.0, 2),
    ]


def test_discovers_seeded_topics_unless_named_by_existing_tag(
    spark, tmp_path, warehouse_dir
):
    # Synthetic subjects: every topic combined with every template.
    tag_by_topic = {
        "Source of wealth form": "kyc",
        "magic link": "login",
        "capital call": "capital_call",
        "Gift deed": None,
    }
    tag_by_topic["passkey"] = "login"
    templates = [
        "{} not working",
        "Please help with the {}",
        "Re: {} looks wrong",
        "{}?",
        "{} (ref 12)",
    ]
    subjects = [
        (template.format(topic), tag)
        for topic, tag in tag_by_topic.items()
        for template in templates
    ] * 2
    subjects += [(None, None), ("once only", "kyc")]
    tickets = [
        {"ticket_id": ticket_id, "subject": text, "tags": tag}
        for ticket_id, (text, tag) in enumerate(subjects)
    ]
    topics_df = jobs.discover_subject_topics(
        spark, write_source_dir(tmp_path / "desk", tickets=tickets), warehouse_dir
    )
    assert collect_sorted_tuples(
        spark.table("marts.subject_themes"),
        "key_words",
        "ticket_count",
        "nearest_tag",
        "kind",
    ) == [
        ("gift deed", 10, None, "cuts_across_tags"),
        ("looks wrong", 10, "login", "boilerplate"),
        ("magic link", 10, "login", "refines_tag"),
        ("not working", 10, "login", "boilerplate"),
        ("passkey", 10, "login", "refines_tag"),
        ("source wealth form", 10, "kyc", "refines_tag"),
    ]
    rows = topics_df.collect()
    assert [row.kind == "boilerplate" for row in rows] == [False] * 40 + [True] * 20
    expected = [
        ticket["ticket_id"]
        for ticket in tickets
        if "passkey" in (ticket["subject"] or "")
    ]
    assert [row.ticket_id for row in rows if row.key_words == "passkey"] == expected
    assert collect_sorted_tuples(
        spark.table("marts.fct_ticket_themes"), "ticket_id"
    ) == collect_sorted_tuples(topics_df, "ticket_id")


def test_single_topic_is_not_classified_as_boilerplate(spark, tmp_path):
    tickets = [
        {"ticket_id": ticket_id, "subject": "passkey", "tags": "login"}
        for ticket_id in range(100)
    ]
    topics_df = jobs.discover_subject_topics(
        spark, write_source_dir(tmp_path, tickets=tickets)
    )
    assert (
        collect_sorted_tuples(topics_df, "key_words", "kind")
        == [("passkey", "refines_tag")] * 100
    )


def run_daily_forecast(
    spark, path, ticket_counts_by_age: dict[int, int]
) -> list[float]:
    days = [
        serial(date(2025, 10, 1) - timedelta(age))
        for age, count in ticket_counts_by_age.items()
        for _ in range(count)
    ]
    input_dir = write_source_dir(
        path,
        tickets=[
            {"ticket_id": ticket_id, "created_at": day}
            for ticket_id, day in enumerate(days)
        ],
    )
    return [
        row.predicted_tickets
        for row in sorted(jobs.forecast_daily_tickets(spark, input_dir).collect())
    ]


@pytest.mark.parametrize("days", [1, 55, 56])
def test_constant_history_gives_constant_forecast_regardless_of_length(
    spark, tmp_path, days
):
    assert (
        run_daily_forecast(spark, tmp_path, dict.fromkeys(range(1, days + 1), 100))
        == [100.0] * 91
    )


def test_forecast_uses_history_beyond_two_years_and_is_robust_to_date_outlier(
    spark, tmp_path
):
    constant_history = dict.fromkeys(range(1, 750), 10)
    growth_forecast = run_daily_forecast(
        spark, tmp_path / "grown", constant_history | dict.fromkeys(range(750, 1100), 2)
    )
    assert 10.5 < growth_forecast[0] < growth_forecast[-1]
    assert run_daily_forecast(
        spark, tmp_path / "misdated", constant_history | {9000: 1}
    ) == pytest.approx([10] * 91, rel=0.05)


def test_partner_forecasts_outperform_baseline_and_sum_to_overall_forecast(
    spark, source_dir, warehouse_dir, fact
):
    rows = jobs.partner_staffing_plan(spark, source_dir, warehouse_dir).collect()
    assert {row.partner_id for row in rows} == {
        row.partner_id for row in fact + run_spec("stg_partners", source_dir)
    }
    counts = Counter(
        (ticket.partner_id, ticket.ticket_week.date())
        for ticket in fact
        if ticket.created_at
    )
    for row in rows:
        is_complete_week = row.week_start <= date(2025, 12, 22)
        assert row.actual_tickets == (
            counts[row.partner_id, row.week_start] if is_complete_week else None
        )
    assert read_error_ratio(spark, "partner_staffing_plan") < 0.8

    for week in jobs.weekly_staffing_plan(spark, source_dir).collect():
        partner_total = sum(
            row.forecast_tickets for row in rows if row.week_start == week.week_start
        )
        assert partner_total == pytest.approx(week.forecast_tickets, rel=0.001)


def test_partner_staffing_uses_only_partner_history_before_plan_date(spark, tmp_path):
    # Synthetic data: one partner ticket and one unattributed ticket per day, plus a spike on the plan date.
    plan_date = date(2025, 10, 1)
    tickets = [
        {
            "created_at": serial(plan_date - timedelta(age)),
            "status": "open" if age <= 12 else "closed",
            **requester,
        }
        for age in [0] * 50 + list(range(1, 120))
        for requester in ({"requester_email": "m@x.example"}, {})
    ]
    time_entries = [(200, 20, 9), (200, 40, 9), (201, 120, 9), (201, 480, 10)]
    input_dir = write_source_dir(
        tmp_path,
        tickets=[
            {"ticket_id": ticket_id, **row} for ticket_id, row in enumerate(tickets)
        ],
        partners=[{"partner_id": "busy"}, {"partner_id": "idle"}],
        relationship_managers=[
            {"rm_id": "m", "partner_id": "busy", "email": "m@x.example"}
        ],
        time_entries=[
            {
                "entry_id": entry_id,
                "ticket_id": ticket_id,
                "minutes": minutes,
                "started_at": datetime(2025, month, 1),
            }
            for entry_id, (ticket_id, minutes, month) in enumerate(time_entries)
        ],
    )
    staffing_df = jobs.partner_staffing_plan(
        spark, input_dir, run_date=plan_date, backtest_date=plan_date, weeks=1
    )
    assert collect_sorted_tuples(staffing_df.drop("plan_date", "week_start")) == [
        ("busy", 7.0, 7.0, None, 12, 12.0, 0.4),
        ("idle", 0.0, 0.0, None, 0, 0.0, 0.0),
        (None, 7.0, 7.0, None, 12, 12.0, 0.4),
    ]
