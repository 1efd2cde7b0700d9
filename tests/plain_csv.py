"""Pure-Python CSV parsing and file selection, used as a reference for the Spark implementations."""

import csv
import math
import re
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import pyarrow as pa

from holdfast.queries.sql import build_statement
from holdfast.sources.roles import ROLES, Role
from tests import made_up
from tests.support import connect_duckdb

NULL_VALUES = {
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "<NA>",
    "NaN",
    "nan",
    "None",
    "NULL",
    "null",
}
ROLE_BY_NAME = {role.name: role for role in ROLES}


def parse_records(text: str) -> list[list[str]]:
    """Parse CSV text character by character into records, each a list of fields."""
    records = []
    record = []
    field = ""
    state = "line start"
    for char in [*re.findall(r"\r\n|.", text.removeprefix("﻿"), re.DOTALL), None]:
        if state == "quoted" and char is not None:
            field, state = (
                (field, "closed") if char == '"' else (field + char, "quoted")
            )
        elif char == '"' and state != "plain":
            field = field + ('"' if state == "closed" else "")
            state = "quoted"
        elif char == ",":
            record = [*record, field]
            field = ""
            state = "field start"
        elif char in ("\n", "\r\n", None):
            if state != "line start":
                records.append([*record, field])
            record, field, state = [], "", "line start"
        else:
            field, state = field + char, "plain"
    return records


def select_input_files(
    files: Iterable[Mapping],
) -> dict[tuple[str, str, str], tuple[str, list[list[str]]]]:
    """Return the name and records of the file selected for each (folder, cohort, role)."""
    selected_files = {}
    for file in sorted(files, key=lambda file: file["file_name"]):
        name = file["file_name"]
        lower_name = file["file_name"].lower()
        is_output = "predictions" in lower_name or "submission" in lower_name
        if is_output or name.startswith(".") or not name.endswith(".csv"):
            continue
        records = parse_records(file["content"] or "")
        matching_roles = [
            role.name
            for role in ROLES
            if records and set(role.signature) <= set(records[0])
        ]
        for cohort in ("train", "test") if matching_roles else ():
            key = (file["folder"], cohort, matching_roles[0])
            if f"{cohort}_" in lower_name and key not in selected_files:
                selected_files[key] = name, records
                break
    return selected_files


def _parse_amount(text: str | None) -> float | None:
    if text is None or not re.fullmatch(r" *[-+.\deE]+ *", text):
        return None
    try:
        return float(text) if math.isfinite(float(text)) else None
    except ValueError:
        return None


def load(role: Role, records: Sequence[Sequence[str]]) -> list[dict]:
    """Convert records to numbered rows in the role's schema, skipping any longer than the header."""
    header, rows = records[0], []
    for record_no, record in enumerate(records[1:], 1):
        if len(record) <= len(header):
            padded = [*record, *[""] * len(header)]
            raw_values = {name: padded[header.index(name)] for name in header}
            values = {
                name: text
                for name, text in raw_values.items()
                if text not in NULL_VALUES
            }
            row = {name: values.get(name) for name in role.columns}
            amounts = {
                name: _parse_amount(row[name])
                for name in row
                if role.columns[name] == "double"
            }
            rows.append(
                {**row, **amounts, "record_no": record_no, "row_seq": record_no}
            )
    return rows


def features(tables: made_up.Tables, settings_folder: str) -> pa.Table:
    """Compute the feature table from source rows by running the reference SQL in DuckDB."""
    connection = connect_duckdb(settings_folder)
    for role in ROLES:
        connection.from_arrow(made_up.to_arrow(role, tables[role.table])).create_view(
            role.table
        )
    return connection.sql(build_statement("feature_table")).to_arrow_table()


def tables_by_folder(selected_files: Mapping) -> dict[str, dict[str, list[dict]]]:
    """Load the selected files into source tables, grouped by folder."""
    folders = defaultdict(lambda: defaultdict(list))
    for (folder, cohort, role_name), (_, records) in selected_files.items():
        role = ROLE_BY_NAME[role_name]
        folders[folder][role.table] += [
            {**row, "folder": folder, "cohort": cohort} for row in load(role, records)
        ]
    return folders


def write_exports(folder: Path, tables: made_up.Tables) -> list[dict]:
    """Write source tables as eleven CSV files in ``row_seq`` order; return names and contents."""
    folder.mkdir(exist_ok=True)
    for role in ROLES:
        for cohort in ("train",) if role.name == "users" else ("train", "test"):
            rows = sorted(tables[role.table], key=lambda row: row.get("row_seq", 0))
            path = folder / f"{cohort}_{role.name}.csv"
            with path.open("w", newline="", encoding="utf-8") as file:
                writer = csv.DictWriter(
                    file,
                    sorted(role.columns),
                    extrasaction="ignore",
                    lineterminator="\n",
                )
                writer.writeheader()
                writer.writerows(row for row in rows if row["cohort"] == cohort)
    return [
        {"folder": "", "file_name": path.name, "content": path.read_bytes().decode()}
        for path in folder.iterdir()
    ]
