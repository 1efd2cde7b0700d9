"""Source tables for tests. All ids, quiz answers and malformed values are synthetic."""

import random
import shutil
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from holdfast.sources import roles

Tables = Mapping[str, Sequence[dict]]

SETTINGS_AND_TREES = (
    "country_tiers",
    "feature_catalog",
    "model_picks",
    "wordings",
    "tree_nodes",
)

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
}

_EDGE_CASE_IDS = [
    "",
    " u1",
    "U1",
    "NA",
    'a,"b"',
    "two\nlines",
    "cr\r\nlf",
    "\\",
    "#7",
    "ü",
    "😀",
    "￮",
]
_TIMES = [
    *(
        f"2025-01-{day:02} {hour:02}:30:00+00:00"
        for day in range(1, 29, 2)
        for hour in (0, 23)
    ),
    *(
        "2025-01-05",
        "2025-01-19",
        "2025-01-19T00:00:00.000001Z",
        "2025-01-18T23:59:59.999999",
    ),
    *("2025-01-10 01:00:00+05:30", "2025-01-10 22:00:00-08:00", "2025-03-09 02:30:00"),
    *(
        "1969-12-31T23:59:59.5Z",
        "2025-02-30",
        "2025-01-01 25:00:00",
        "2025-1-5",
        "2025",
        "today",
    ),
    *(
        "2025-01-05 ",
        "2025-01-05\n",
        "2025-01-05 10:00",
        "2025-01-05T10:00:00.1234567Z",
        "",
        None,
    ),
]
_NUMBERS = ["40", "12.5", " 8 ", "1.2e2", "-25", "+.5", "7.", "30000", "0", "-0"]
_INVALID_NUMBERS = [
    "5s",
    "5d",
    "0x10",
    "12,5",
    "NaN",
    "Infinity",
    "1e999",
    "\t4",
    "free",
    "",
    None,
]
_AMOUNTS = [9.75, 19.5, 120.0, -19.5, 0.0, float("nan"), None]
_BOOLEAN_STRINGS = [
    "true",
    "TRUE",
    "False",
    "false",
    "false",
    "false",
    "1",
    "0",
    " true",
    None,
]
_COUNTRIES = ["US", "US", "US", "DE", "BR", "NG", "NA", "us", "DE ", "", None]
_MODELS = [
    f"{media_type}_{letter}" for media_type in ("image", "video") for letter in "abcd"
]

_VALUES_BY_COLUMN = {
    "churn_status": [
        *["not_churned"] * 5,
        *["vol_churn", "invol_churn"] * 2,
        "Vol_Churn",
        None,
    ],
    "generation_id": ["g1", "g2", "g3", "", None],
    "created_at": _TIMES,
    "status": ["completed", "completed", "failed", "nsfw", "Completed", "queued", None],
    "credit_cost": _NUMBERS * 2 + _INVALID_NUMBERS,
    "generation_type": [*_MODELS, "Video_A", "", None],
    "resolution": [
        "480",
        "480p",
        "720",
        "720p",
        "768",
        "1080",
        "1080p",
        "1080P",
        "4k",
        None,
    ],
    "duration": _NUMBERS + _INVALID_NUMBERS,
    "subscription_start_date": _TIMES,
    "subscription_plan": [
        "basic",
        "pro",
        "creator",
        "teams",
        "ultimate",
        "Pro",
        "legacy",
        None,
    ],
    "country_code": _COUNTRIES,
    "purchase_type": [
        "Subscription Create",
        "Subscription Update",
        "Credits package",
        "",
        None,
    ],
    "purchase_amount_dollars": _AMOUNTS,
    "amount_in_usd": _AMOUNTS,
    "failure_code": [None, None, None, "declined", "none", ""],
    "card_brand": ["brand_a", None],
    "card_funding": ["credit", "credit", "debit", "Debit", None],
    "bank_country": _COUNTRIES,
    "billing_address_country": _COUNTRIES,
    "card_country": _COUNTRIES,
    "cvc_check": ["pass", "pass", "fail", "not_provided", "unavailable", None],
    "card_3d_secure_support": ["recommended", "optional", "required", None],
    "is_3d_secure_authenticated": _BOOLEAN_STRINGS,
    "digital_wallet": ["none", "none", "none", "None", "wallet_a", None],
    "is_business": _BOOLEAN_STRINGS,
    "is_virtual": _BOOLEAN_STRINGS,
    "is_prepaid": _BOOLEAN_STRINGS,
    "frustration": [
        "high-cost",
        "confusing",
        "Inconsistent results",
        "limited",
        "Limited",
        None,
    ],
    "first_feature": [
        "make-video",
        "enlarge",
        " enlarge",
        "VIDEO",
        '{models} $1",\n\\',
        "",
        None,
    ],
    "flow_type": ["personal", "invited", "team", None],
    "experience": ["beginner", "advanced", "expert", " Beginner\t", None],
    "usage_plan": ["limited", "daily", None],
    "role": [
        "filmmaker",
        "\xa0Creator\t\n",
        "AGENCY-LEAD",
        "Art Director",
        "ÉLÈVE ",
        " ",
        None,
    ],
    "source": ["youtube", "twitter", "instagram", "YouTube", None],
    "team_size": ["1", "small", "growing", "midsize", "enterprise", "huge", None],
}


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate six tables of edge-case values, skewed so one user has about a third of the rows.

    Ids overlap between cohorts, some rows are duplicated, many train users have no data and
    therefore tie on every score, and the test cohort has no user list.
    """
    rng = random.Random(seed)
    user_ids = [*(f"u{i}" for i in range(70)), *_EDGE_CASE_IDS, None, None]
    transaction_ids = [*(f"t{i}" for i in range(130)), *["t_hot"] * 12, "", None, None]
    row_counts = {
        "users": 200,
        "gens": 900,
        "props": 260,
        "purch": 320,
        "txn": 520,
        "quizzes": 300,
    }
    start = datetime(2025, 1, 20, tzinfo=timezone.utc)

    def generate_row(role: roles.Role) -> dict:
        row = {
            name: rng.choice(_VALUES_BY_COLUMN[name])
            for name in role.columns
            if name in _VALUES_BY_COLUMN
        }
        row["cohort"] = (
            "train" if role is roles.ROSTER else rng.choice(["train", "test"])
        )
        row["user_id"] = "u0" if rng.random() < 1 / 3 else rng.choice(user_ids)
        if "transaction_id" in role.columns:
            row["transaction_id"] = rng.choice(transaction_ids)
        if role is roles.ATTEMPTS and rng.random() < 0.6:
            row["user_id"] = None
        return row

    tables = {}
    for role in roles.ROLES:
        rows = [generate_row(role) for _ in range(row_counts[role.name])]
        rows += rng.choices(rows, k=20)
        rows += [{"cohort": "test"}, {"cohort": "train", "user_id": "x"}]
        if role is roles.ROSTER:
            rows += [{**generate_row(role), "user_id": f"idle{i}"} for i in range(30)]
        row_seqs = rng.sample(range(10 * len(rows)), len(rows))
        tables[role.table] = [
            {
                **values,
                "row_seq": row_seq,
                "loaded_at": start + timedelta(hours=row_seq * 7 % 2200),
            }
            for values, row_seq in zip(rows, row_seqs, strict=True)
        ]
    return tables


def to_arrow(role: roles.Role, rows: Sequence[dict]) -> pa.Table:
    """Convert rows to an Arrow table with the role's source schema."""
    fields = (field.split() for field in role.table_schema.split(", "))
    schema = pa.schema({name: _ARROW_TYPES[sql_type] for name, sql_type in fields})
    return pa.Table.from_pylist(rows, schema)


def write_warehouse(
    folder: Path,
    tables: Tables,
    settings_from: str,
    tables_to_copy: Sequence[str] = SETTINGS_AND_TREES,
) -> str:
    """Write source tables as Parquet and copy settings and tree tables from ``settings_from``."""
    for role in roles.ROLES:
        pq.write_table(
            to_arrow(role, tables[role.table]), folder / f"{role.table}.parquet"
        )
    for name in tables_to_copy:
        shutil.copyfile(f"{settings_from}/{name}.parquet", folder / f"{name}.parquet")
    return str(folder)
