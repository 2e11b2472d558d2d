"""Generate a small source dataset with nulls, ties, duplicates, hot keys and malformed text.

All values are synthetic, and much of the text is intentionally malformed.
"""

import random
from collections.abc import Callable
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField

from flockmart import schemas

# The last two IDs sort differently by code point than by UTF-16 code unit.
_EDGE_CASE_IDS = ["hot", "hot ", "HOT", "", "it's", "～", "\U0001f64f"]
_PERSON_IDS = _EDGE_CASE_IDS + [f"p{number:x}" for number in range(150)]
_FAMILY_IDS = _EDGE_CASE_IDS + [f"f{number}" for number in range(70)]
_PROCESS_IDS = _EDGE_CASE_IDS + [f"r{number}" for number in range(12)]
_TASK_IDS = _EDGE_CASE_IDS + [f"t{number}" for number in range(110)]

_TEXTS = [
    None,
    "",
    "Null",
    "NA",
    " padded ",
    'a "quote", a comma',
    "two\nlines\r\n\\",
    "Ünï 🙏",
]
_PLACES = [
    None,
    "",
    "NA",
    "null",
    "Östra",
    "ÖSTRA",
    " östra",
    "North",
    "North",
    "South",
]
_ZIPS = [None, "", "00123", "12\n", "١٢٣", "A1", "Null"]
_DATE_STRINGS = [
    *[
        None,
        "",
        "Null",
        " Null ",
        "1900-01-01",
        "0000-01-01",
        "2019",
        "2019-02-30",
        "2019-2-3",
    ],
    *[
        "2000-02-29",
        "2008-02-29 10:00",
        "2020-02-29T00",
        "2011-01-15",
        "2011-01-16x",
        "2023-01-16",
    ],
    *[
        "1959-01-15",
        "1983-01-20",
        "2007-03-14",
        "2024-01-16",
        "2031-01-15",
        " 1990-03-15",
    ],
    *["0001-01-15", "1582-10-10", "9999-12-31", "٢٠١٩-٠١-٠١"],
    *[
        "03/04/2019",
        "13/04/2019",
        "30/02/2019",
        "5 Mar 2001",
        "05 mar 2001",
        "31 Apr 2001",
    ],
]
_DATES = [
    None,
    date(1900, 1, 1),
    date(2012, 2, 29),
    date(2018, 12, 31),
    date(2019, 1, 1),
] + [date(year, 1, day) for year in (2020, 2023, 2024) for day in (1, 15, 16, 22)]
# The second and third timestamps fall in a daylight saving time gap and overlap, respectively.
_TIMESTAMPS = [
    datetime(2019, 12, 28),
    datetime(2023, 3, 12, 2, 30),
    datetime(2023, 11, 5, 1, 30),
    datetime(2024, 1, 8),
    datetime(2024, 1, 15, 23, 59, 59, 999999),
]
_TIME_DELTAS = [
    timedelta(0),
    timedelta(microseconds=1),
    timedelta(hours=1),
    timedelta(7),
    timedelta(8),
]

_VALUES_BY_COLUMN = {
    "user_type_id": [None, 99, 1, 1, 1, 1, 1, 2, 2, 2, 2, 2, 3, 4, 5],
    "first_name": [None, " ", "Ann", "ann ", "Anna", "Änn", "Nan", "An", "Ann🙏"],
    "last_name": [None, "Lee", "Lee", "LEE", "Le", "Ли"],
    "member_status": [
        None,
        "Active",
        "Active",
        "active",
        "Inactive",
        "Ex-Member",
        "Deceased",
    ],
    "gender": [
        None,
        "",
        "male",
        "FEMALE",
        "male ",
        "non-binary",
        "FÉMININ",
        "n/a  1x🙏y",
    ],
    "dob": _DATE_STRINGS + ["2000-02-29"] * 15,
    "baptism_date": _DATE_STRINGS,
    "volunteer_type": [None, "", "Null", "false", " ", "Choir", "Usher"],
    "country_code": [None, "", "XA", "Not Set", "🙏🙏🙏🙏🙏"],
    "process_status": [None, "Open", "Closed"],
    "task_type": [None, "Call", "follow-up", "Follow-up", "Follow-up", "Follow-up"],
    "task_priority": [None, "High"],
    "task_status": [
        None,
        "To Do",
        "To Do",
        "In Progress",
        "Cancelled",
        "Completed",
        "Completed",
    ],
    "followup_user_role": [None, "", "Primary", "Observer"],
    "kind": [None, "testimony", "service_request", "pledge", "pledge", "pledge"],
    "amount": [None, 0, 10, 10, 25, -10, 2**40],
    **dict.fromkeys(["state", "country", "fam_state", "fam_country"], _PLACES),
    **dict.fromkeys(["zip", "fam_zip"], _ZIPS),
}
_FOREIGN_KEY_VALUES = {
    "fam_id": _FAMILY_IDS,
    "process_id": _PROCESS_IDS,
    "task_id": _TASK_IDS,
    "followup_user": _PERSON_IDS,
    "person_id": _PERSON_IDS,
}


def tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for all source tables. Each entity's last five IDs arrive only via CDC."""
    rng = random.Random(seed)
    user_types = ["Visitor", "Member", "Leader", "visitor", None]
    rows = {
        "user_type": [
            {"id": key, "name": name} for key, name in enumerate(user_types, start=1)
        ]
    }
    ids_by_table = {
        "fam": _FAMILY_IDS,
        "person": _PERSON_IDS,
        "process": _PROCESS_IDS,
        "task": _TASK_IDS,
    }
    for table, keys in ids_by_table.items():
        rows[table] = [_row(rng, table) | {"id": key} for key in keys[:-5]]
        updates = [
            _row(rng, table) | {"id": _sample_skewed_key(rng, keys)} for _ in keys
        ]
        rows[f"{table}_changes"] = _changes(rng, updates + rows[table][:20], ["id"])
    rows["task_assignee"] = _add_duplicates(
        rng, [_row(rng, "task_assignee") for _ in range(250)]
    )
    updates = [_row(rng, "task_assignee") for _ in range(120)] + rows["task_assignee"][
        :40
    ]
    rows["task_assignee_changes"] = _changes(rng, updates, schemas.ASSIGNMENT_KEY)
    activities = [
        _row(rng, "person_activity") | {"activity_id": key} for key in range(300)
    ]
    rows["person_activity"] = _add_duplicates(rng, activities)
    return rows


def write(folder: Path, rows: dict[str, list[dict]]) -> str:
    """Write all source tables. Tables missing from ``rows`` are empty; missing columns are null."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in schemas.SOURCE_SCHEMAS:
        write_file(folder / f"{table}.parquet", table, rows.get(table, []))
    return str(folder)


def write_file(path: Path, table: str, rows: list[dict]) -> None:
    """Write rows of a source table as one Parquet file."""
    schema = to_arrow_schema(schemas.SOURCE_SCHEMAS[table])
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def _row(rng: random.Random, table: str) -> dict:
    def sample_timestamp() -> datetime:
        return rng.choice(_TIMESTAMPS) + rng.choice(_TIME_DELTAS)

    generators_by_type: dict[object, Callable[[], object]] = {
        schemas.TEXT: lambda: rng.choice(_TEXTS),
        schemas.BIGINT: lambda: 0,
        schemas.DATE: lambda: rng.choice(_DATES),
        schemas.BOOLEAN: lambda: rng.choice([None, True, False]),
        schemas.TIMESTAMP: lambda: None if rng.random() < 0.1 else sample_timestamp(),
    }

    def sample_value(column: StructField) -> object:
        if column.name in _VALUES_BY_COLUMN:
            return rng.choice(_VALUES_BY_COLUMN[column.name])
        if column.name in _FOREIGN_KEY_VALUES:
            return (
                None
                if rng.random() < 0.05
                else _sample_skewed_key(rng, _FOREIGN_KEY_VALUES[column.name])
            )
        return (
            sample_timestamp()
            if column.name == "recorded_at"
            else generators_by_type[column.dataType]()
        )

    return {
        column.name: sample_value(column) for column in schemas.SOURCE_SCHEMAS[table]
    }


def _sample_skewed_key(rng: random.Random, keys: list[str]) -> str:
    return "hot" if rng.random() < 1 / 3 else rng.choice(keys)


def _changes(
    rng: random.Random, updates: list[dict], key_columns: list[str]
) -> list[dict]:
    changes = []
    for change_id, row in zip(
        rng.sample(range(-(2**50), 2**50), len(updates)), updates
    ):
        changed_at = datetime(2024, 1, 16) + timedelta(hours=12 * rng.randrange(14))
        metadata = {
            "change_id": change_id,
            "extract_date": date(2024, 1, rng.choice([16, 17, 19, 20, 21, 22])),
            "changed_at": changed_at + timedelta(seconds=rng.randrange(2)),
            "is_deleted": rng.random() < 0.2,
        }
        payload_columns = key_columns if metadata["is_deleted"] else row
        changes.append(metadata | {name: row[name] for name in payload_columns})
    return _add_duplicates(rng, changes)


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    return rng.sample(rows, len(rows))
