"""Source data generators for tests. All names, email addresses and deliberately corrupted values are synthetic."""

import csv
import io
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from deskmart.sources.raw import SCHEMAS, TICKET_COLUMNS

Rows = list[dict]

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

_BAD_SERIALS = [
    None,
    "",
    "  ",
    "#VALUE!",
    "14/03/2024",
    "45310,5",
    "0",
    "60.9",
    "20240314",
    "4.5e4",
    "45900\n",
]
_STATUSES = [
    "open",
    " Pending",
    "RESOLVED",
    "closed ",
    "closed",
    "resolved",
    "pending",
    "on hold",
    "",
    None,
]
_PRIORITIES = ["low", "Medium", "medium", " high", "URGENT", "p1", "", None]
_TAGS = [
    "kyc",
    "KYC ",
    " documents",
    "payment",
    "log in",
    "Rückruf",
    "",
    "\tkyc",
    "😀",
    "ｚ",
]
_SUBJECTS = [
    "Passport scan",
    " passport SCAN ",
    "Re: Passport scan",
    'Wire "stuck", why?',
    "a\nb",
    "???",
    "",
    None,
]
_NAMES = ["Ann Lee", " ann lee ", "Lee, Ann", "A. Lee", "Bo Ek", "Zoë Ünal", "", None]
_LABELS = [
    "Alder",
    " ALDER ",
    "alder w",
    "alderr",
    "birch",
    "birdh",
    "gone",
    "n/a",
    "😀lder",
    "  ",
    None,
    None,
    None,
]
_PARTNER_IDS = ["p1", "p1", "p1", "p2", "p3", "no such partner", "", None]
_SHARED_ADDRESSES = [
    "shared@firm.example",
    " SHARED@firm.example",
    "both@corp.example",
    "",
    None,
]
_UNKNOWN_ADDRESSES = [
    *(
        None,
        "",
        "  ",
        "by phone",
        "@firm.example",
        "+x@firm.example",
        "nobody@",
        "a@b@firm.example",
    ),
    *(
        "qa@corp.example",
        " QA@Corp-UK.example ",
        "qa@mail.corp.example",
        "qa@corp.example\t",
    ),
    *(
        "investor1@postal.example",
        "investor2+desk@mailbox.example",
        "\tinvestor3@mailbox.example",
    ),
    *(
        "investor😀@mailbox.example",
        "invstor4@mailbox.example",
        "ivnestor5@mailbox.example",
        "ÜNAL@inbox.example",
    ),
]


def serial(day: date | str, fraction: str = "") -> str:
    """Format a date as a spreadsheet serial number."""
    day = date.fromisoformat(day) if isinstance(day, str) else day
    return f"{(day - date(1899, 12, 30)).days}{fraction}"


def write_source_table(path: Path, source: str, rows: Rows) -> None:
    """Write rows to a single Parquet file using the source's schema. Omitted columns are null."""
    fields = [field.split() for field in SCHEMAS[source].split(",")]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            rows, pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields])
        ),
        path,
    )


def write_source_dir(source_dir: Path, **tables: Rows) -> str:
    """Write all source tables to a directory and return its path. Omitted tables are empty."""
    for source in SCHEMAS:
        write_source_table(
            source_dir / f"{source}.parquet", source, tables.get(source, [])
        )
    return str(source_dir)


def generate_messy_tables(seed: int, ticket_count: int = 900) -> dict[str, Rows]:
    """Generate all source tables from small value pools so ties, nulls, duplicate keys and orphan rows are common."""
    rng = random.Random(seed)
    platform_tables = _generate_platform_tables(rng)
    known_emails = [
        row["email"]
        for table in ("investors", "relationship_managers")
        for row in platform_tables[table]
    ]
    emails = known_emails + _UNKNOWN_ADDRESSES
    # Add skew: one email address accounts for a third of the tickets.
    emails += [known_emails[0]] * (len(emails) // 2)

    tickets = [_generate_ticket(rng, 2**33 + i, emails) for i in range(ticket_count)]
    tickets += [
        {**ticket, "ticket_id": ticket["ticket_id"] + 10**6}
        for ticket in rng.sample(tickets, 30)
    ]
    updates = [
        _generate_ticket_update(rng, i, ticket_count, emails)
        for i in range(ticket_count // 2)
    ]
    return {
        **platform_tables,
        "tickets": _add_duplicates(rng, tickets),
        "ticket_updates": _add_duplicates(rng, updates),
        "ticket_csv_lines": _generate_csv_lines(rng, emails),
        "time_entries": _add_duplicates(
            rng,
            [_generate_time_entry(rng, i, ticket_count) for i in range(ticket_count)],
        ),
        "address_reviews": _add_duplicates(
            rng,
            [
                _generate_review(rng, i, known_emails[:5] + _UNKNOWN_ADDRESSES)
                for i in range(80)
            ],
        ),
        "agent_rota": [_generate_rota_row(rng, i) for i in range(40)],
    }


def _add_duplicates(rng: random.Random, rows: Rows) -> Rows:
    rows = rows + rng.choices(rows, k=len(rows) // 10)
    return rng.sample(rows, len(rows))


def _random_serial_date(rng: random.Random, start_date: date, days: int) -> str | None:
    if rng.random() < 0.08:
        return rng.choice(_BAD_SERIALS)
    fraction = rng.choice(["", ".0", ".49999", ".5", ".50694", ".75 ", ".999999"])
    return serial(start_date + timedelta(days=rng.randrange(days)), fraction)


def _generate_ticket(
    rng: random.Random,
    ticket_id: int,
    emails: list[str | None],
    latest: date = date(2026, 1, 3),
) -> dict:
    created_date = latest - timedelta(days=rng.randrange(rng.choice([40, 500])))
    return {
        "ticket_id": ticket_id,
        "requester_email": rng.choice(emails),
        "requester_name": rng.choice(_NAMES),
        "subject": rng.choice(_SUBJECTS),
        "status": rng.choice(_STATUSES),
        "priority": rng.choice(_PRIORITIES),
        "created_at": _random_serial_date(rng, created_date, 1),
        "resolved_at": _random_serial_date(rng, created_date - timedelta(days=1), 12),
        "tags": (
            ",".join(rng.choices(_TAGS, k=rng.randrange(5)))
            if rng.random() < 0.9
            else None
        ),
        "partner_label": rng.choice(_LABELS),
    }


def _generate_ticket_update(
    rng: random.Random, update_id: int, ticket_count: int, emails: list[str | None]
) -> dict:
    ticket_id = 2**33 + rng.randrange(ticket_count - 120, ticket_count + 40)
    updated_on = datetime(2026, 1, 1) + timedelta(days=rng.randrange(0, 36, 4))
    return {
        **_generate_ticket(rng, ticket_id, emails, latest=date(2026, 1, 20)),
        "update_id": update_id,
        "updated_at": updated_on
        + timedelta(milliseconds=rng.choice([0, 0, 700, 43_200_400])),
        "exported_at": updated_on
        + timedelta(hours=rng.choice([24, 24, 48, 49.5, 240])),
    }


def _generate_time_entry(rng: random.Random, entry_id: int, ticket_count: int) -> dict:
    offset = timedelta(minutes=17 * entry_id, seconds=entry_id % 60)
    return {
        "entry_id": entry_id,
        "agent_id": entry_id % 4 or None,
        "ticket_id": (
            2**33 + rng.randrange(ticket_count + 40) if rng.random() < 0.95 else None
        ),
        "started_at": rng.choice(
            [datetime(2025, 3, 1) + offset, datetime(2025, 12, 1) + offset, None]
        ),
        "minutes": rng.choice([1, 7, 20, 45, 480, 481, 0, -5, None]),
    }


def _generate_rota_row(rng: random.Random, rota_id: int) -> dict:
    return {
        "rota_id": rota_id,
        "agent_id": rng.randint(1, 4),
        "week_start": date(2025, 12, 1)
        + timedelta(days=rng.choice([0, 3, 7, 21, 28, 35])),
        "ticket_hours": rng.choice([30.0, 30.0, 7.5, 0.0, -1.0, float("nan"), None]),
    }


def _generate_review(
    rng: random.Random, review_id: int, emails: list[str | None]
) -> dict:
    investor = ("investor", f"i{rng.randrange(36)}")
    manager = ("relationship_manager", f"m{rng.randrange(12)}")
    role, account_id = rng.choice(
        [*[investor, manager] * 3, (None, None), ("Investor", "i1"), ("investor", "m1")]
    )
    return {
        "review_id": review_id,
        "requester_email": rng.choice(emails),
        "platform_role": role,
        "platform_id": account_id,
        "reviewed_at": datetime(rng.choice([2024, 2025]), rng.choice([2, 8]), 1),
    }


def _generate_platform_tables(rng: random.Random) -> dict[str, Rows]:
    def enumerate_emails(pattern: str, count: int) -> enumerate:
        return enumerate([pattern.format(i) for i in range(count)] + _SHARED_ADDRESSES)

    partners = [
        ("p1", " Alder Wealth ", "Wealth_Manager"),
        ("p2", "Birch", "bank"),
        ("p3", None, None),
        ("p4", "", ""),
    ]
    labels = [
        ("alder", "p1", "Alder Wealth"),
        ("alder w", "p1", "Alder Wealth"),
        ("birch", "p2", "Birch & Co"),
        ("birth", "p3", 'Cedar, "the" firm'),
        (" Unused", "p3", ""),
        ("gone", "left long ago", "Gone"),
    ]
    return {
        "partners": [
            dict(zip(("partner_id", "partner_name", "partner_type"), row))
            for row in partners
        ],
        "partner_label_map": [
            dict(
                zip(
                    (
                        "partner_label_normalised",
                        "partner_id",
                        "canonical_partner_name",
                    ),
                    row,
                )
            )
            for row in labels
        ],
        "entities": [
            {
                "entity_id": f"e{i}",
                "entity_name": rng.choice(_NAMES),
                "partner_id": rng.choice(_PARTNER_IDS) if i else "p1",
                "entity_type": rng.choice(["individual", " Trust", "club", None]),
                "kyc_status": rng.choice(["approved", "PENDING", "expired", "", None]),
            }
            for i in range(16)
        ],
        "investors": [
            {
                "investor_id": f"i{i}",
                "user_id": rng.choice([f"u{i}", None]),
                "email": email,
                "full_name": rng.choice(_NAMES),
                "entity_id": (
                    rng.choice(
                        [*(f"e{entity_index}" for entity_index in range(18)), "", None]
                    )
                    if i
                    else "e0"
                ),
                "country": rng.choice([" Norway", "norway", None]),
                "created_at": _random_serial_date(rng, date(2024, 12, 1), 390),
                "relationship_manager_id": rng.choice(
                    ["m0", "m0", "m1", "no such manager", "", None, None]
                ),
            }
            for i, email in enumerate_emails("Investor{}@mailbox.example", 30)
        ],
        "relationship_managers": [
            {
                "rm_id": f"m{i}",
                "partner_id": rng.choice(_PARTNER_IDS),
                "name": rng.choice(_NAMES),
                "email": email,
            }
            for i, email in enumerate_emails(" manager{}@firm.example", 6)
        ],
        "fund_closes": [
            {
                "close_id": f"c{i}",
                "fund_id": rng.choice(["f1", "f1", "f2", "f3", None]),
                "fund_name": rng.choice([" Fund I", "Fund II", None]),
                "partner_id": rng.choice(_PARTNER_IDS),
                "close_number": rng.choice([1, 1, 2, 3, None]),
                "scheduled_close_date": _random_serial_date(
                    rng,
                    *rng.choice([(date(2024, 10, 1), 560), (date(2025, 12, 28), 8)]),
                ),
                "close_status": rng.choice(
                    [
                        "upcoming",
                        " Upcoming",
                        "completed",
                        "COMPLETED",
                        "cancelled",
                        "",
                        None,
                    ]
                ),
                "total_committed_aum": rng.choice([0, 5, 10**12, None]),
            }
            for i in range(70)
        ],
    }


def _generate_csv_lines(rng: random.Random, emails: list[str | None]) -> Rows:
    lines = [
        None,
        "",
        " ",
        ",".join(TICKET_COLUMNS),
        '"7",,"",,,,,,,',
        "007,,,,,,,,,",
        "9" * 19 + ",,,,,,,,,",
    ]
    for _ in range(120):
        ticket = _generate_ticket(rng, rng.randrange(80), emails)
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(
            ticket[column] for column in TICKET_COLUMNS
        )
        line = buffer.getvalue().replace("\n", " ")
        malformed_lines = [
            line[: len(line) // 2],
            f"{line},extra",
            line.replace('"', ""),
            f"#{line}",
            f'{line}"',
        ]
        lines.append(rng.choice(malformed_lines) if rng.random() < 0.3 else line)
    return [
        {"line_id": i, "file_name": f"queue_{i // 50}.csv", "line": line}
        for i, line in enumerate(lines)
    ]
