"""Generate small random tables dominated by invalid and edge-case data. All values are synthetic.

Low-cardinality ids and values force key collisions, exact threshold hits and frequent ties.
"""

import random

from bidloom.schema import (
    COLUMN_TYPES,
    HEADERS,
    ID_COLUMNS,
    ID_COLUMN_BY_ENTITY,
    UPLOAD_COLUMNS,
)
from tests.builders import day, make_delivery, make_timestamp, workbook

NAN, INF = float("nan"), float("inf")
ACCOUNT_IDS = [-7, 0, 2**62]
WORDS = ["oak", "Oak", "lamp", "red", "set", "caf\xe9", "café", "\U0001f4a1", "Ａ"]
WHITESPACE = [" ", " ", " ", "  ", "\t", "\xa0", "\n", "　"]
NAMES = [None, None, None, "", " ", "Spring", "spring", 'a "b",\nc', "\U0001f4a1", "Ａ"]
MONEY_AMOUNTS = [
    0.0,
    -0.0,
    1.005,
    2.675,
    0.004,
    6.0,
    10.0,
    29.0,
    30.0,
    40.0,
    100.0,
    100.0,
    -2.345,
]

VALUES_BY_COLUMN = {
    "product": ["Sponsored Products"],
    "entity": [
        *ID_COLUMN_BY_ENTITY,
        *["Keyword"] * 6,
        *["Campaign"] * 2,
        "keyword",
        "Campaign ",
        "",
    ],
    "campaign_id": ["11"] * 9
    + ["12"] * 3
    + ["", "1.0E+01", "draft", "9995", "1.00E+04"],
    "ad_group_id": ["21"] * 8 + ["22"] * 3 + ["", "2.1E+01", "21\n", "2.150E+01"],
    "portfolio_id": ["5", "6", ""],
    "ad_id": [None, None, "41", "42"],
    "keyword_id": ["30", "31", "31", "32", "315", "324", "3.2E+02", "0320", "٣"],
    "product_targeting_id": [None] * 8 + ["51", ""],
    "campaign_name": NAMES,
    "ad_group_name": NAMES,
    "start_date": ["20240229"] * 9 + ["20250229", "2026011", "00000101", "20260101\n"],
    "end_date": [None] * 9 + ["99991231", "2026-1-1"],
    "targeting_type": ["manual", "auto"] * 4 + ["Auto", "other"],
    "state": ["enabled"] * 8 + ["Enabled", "paused", "ARCHIVED", "running", ""],
    "daily_budget": [10.0, 25.005, 0.004, 0.0, -1.0, NAN],
    "sku": ["007", "7", ""],
    "ad_group_default_bid": [0.5, 0.019, 1.25, INF],
    "bid": [0.75, 0.75, 0.7505, 0.751, 0.02, 1.005, 0.0, NAN],
    "match_type": [
        "exact",
        "EXACT",
        "broad",
        "negative exact",
        *["Negative Phrase"] * 2,
    ],
    "bidding_strategy": ["fixed", "Fixed", "unknown"],
    "placement": ["top", ""],
    "percentage": [35.0, -INF],
    "impressions": [0, -5, 900, 999, 1000, 3000, 5000, 5000, 2**40],
    "clicks": [0, -1, 2, 2, 3, 20, 21, 30, 50, 60],
    "orders": [0, 0, 0, -1, 1, 6, 9, 9],
    "units": [0, 1, 1, -1],
    "spend": [*MONEY_AMOUNTS, NAN, INF],
    "sales": [*MONEY_AMOUNTS, NAN, -INF],
    **dict.fromkeys(
        ["click_through_rate", "conversion_rate", "acos", "cpc"], [0.0, 0.3, NAN]
    ),
}
NUMBER_CELLS = (
    "12 12.0 12.5 -12.5 +7 .5 5. 1e2 1E-2 0.004 1.005 nan inf 1e999 1,200 $5 -- 5d 0x10"
)
ID_CELLS = "11 11 11.0 1.1E+1 21 21.9 31 31 -1.0 -0.5 nan 1e19 007 1.23457E+14 draft"
NUMERIC_CELL_VALUES = {
    text: float(text) for text in "12 12.5 -12.5 1E-2 11 21.9 -0.5 1e19 007".split()
}
AMOUNT_STRINGS = (
    [None] * 4 + ["0.75"] * 6 + [" 0.7505 ", "1.005", "2", "0.02", "", "$1", "1.", ".5"]
)


def _generate_text(rng):
    words = rng.choices(WORDS, k=rng.choice([0, 1, 1, 1, 2, 2, 3, 4, 5, 30]))
    return rng.choice(["", " "]) + "".join(
        word + rng.choice(WHITESPACE) for word in words
    )


def _generate_fields(rng, null_share=0.06):
    values = {name: rng.choice(choices) for name, choices in VALUES_BY_COLUMN.items()}
    values["keyword_text"] = _generate_text(rng)
    return {name: value for name, value in values.items() if rng.random() > null_share}


def _generate_history(rng):
    for account_id, last_day in zip(ACCOUNT_IDS, (24, 24, 20)):
        total_spend = 0.0
        for day_num in range(1, last_day + 1):
            total_spend += rng.choice([5.0, 5.005, 5.5, 6.0, 4.5, 0.0, 90.0, -20.0])
            if rng.random() < 0.1 and day_num < last_day:
                continue
            n_rows = 400 if day_num == last_day else rng.choice([1, 60, 60, 60])
            rows = [_generate_fields(rng) for _ in range(n_rows)]
            rows.append(
                _generate_fields(rng)
                | {"entity": "Campaign", "campaign_id": "13", "spend": total_spend}
            )
            if day_num == last_day:
                keywords = (
                    {"entity": "Keyword", "keyword_id": str(n)} for n in range(100, 160)
                )
                rows += [_generate_fields(rng) | keyword for keyword in keywords]
            for row_num, row in zip(rng.sample(range(-5, 1000), len(rows)), rows):
                loaded_at = make_timestamp(
                    day_num + rng.choice([1] * 60 + [2]), hour=23
                )
                key = {
                    "account_id": account_id,
                    "report_date": day(day_num),
                    "source_row": row_num,
                }
                yield row | key | {"loaded_at": loaded_at}


def _generate_cell(rng, column, fields):
    if rng.random() < 0.1 or column == "product_targeting_id":
        return None
    if column in ID_COLUMNS or column is None:
        return rng.choice(ID_CELLS.split())
    if COLUMN_TYPES[column] in ("double", "bigint"):
        return rng.choice([*NUMBER_CELLS.split(), "", " 7 ", "7\t", "7\n", "1 2"])
    return fields.get(column)


def _generate_sheets(rng):
    files = []
    rows = [{"sheet_id": 999, "source_row": 2, "cells": ["no such sheet"]}]
    unknown_headers = [
        "ID",
        "Brand ID",
        "Grid",
        "Bid ",
        "campaign_id",
        "Notes (täglich, v1.2)",
        "",
        None,
    ]
    for sheet_id in range(60):
        columns = [
            (name, header) for name, header in HEADERS.items() if rng.random() < 0.9
        ]
        columns += [
            (None, header)
            for header in rng.choices(unknown_headers, k=rng.randrange(3))
        ]
        columns = rng.sample(columns, len(columns) if sheet_id else 0)
        date = f"{day(rng.choice([3, 19, 20, 24, 24, 25, 26])):%Y%m%d}"
        file_names = [f"a_{date}.xlsx"] * 6 + [
            f"{date}1200",
            "20261340",
            f"123456789_{date}",
            "x",
        ]
        apply_case = rng.choice([str.lower, str.upper, str])
        dtypes = ["text", "int", "float", "float", None]
        headers = [
            {"name": h and apply_case(h), "kind": rng.choice(dtypes)}
            for _, h in columns
        ]
        files.append(
            {
                "sheet_id": sheet_id,
                "account_id": rng.choice([*ACCOUNT_IDS, 5]),
                "file_name": rng.choice(file_names),
                "arrived_at": make_timestamp(rng.randrange(27, 30)),
                "headers": headers,
            }
        )
        for row_num in rng.sample(
            range(2, 99), 0 if sheet_id % 9 == 8 else rng.choice([1, 2, 25])
        ):
            fields = _generate_fields(rng)
            cells = [_generate_cell(rng, column, fields) for column, _ in columns] + [
                "surplus"
            ]
            cells = cells[: len(cells) - rng.choice([0, 1, 1, 5])]
            row = {"sheet_id": sheet_id, "source_row": row_num, "cells": cells}
            rows += [row] * rng.choice([1, 1, 3])
    return files, rows


def _generate_uploads(rng):
    operations = (
        ["update"] * 9 + ["create"] * 4 + [" Update ", "archive", "delete", " ", None]
    )
    for upload_id in range(40):
        metadata = {
            "upload_id": upload_id,
            "account_id": rng.choice(ACCOUNT_IDS),
            "submitted_at": make_timestamp(
                rng.choice([2, 12, 16, 20, 23, 24, 24, 25]), hour=0
            ),
        }
        for row_num in range(2, 60):
            fields = _generate_fields(rng, null_share=0.03) | {
                "operation": rng.choice(operations),
                "percentage": rng.choice([None] * 12 + ["35", "35%"]),
                "match_type": rng.choice([None, "exact", " Broad", "PHRASE", "wide"]),
                "bid": rng.choice(AMOUNT_STRINGS),
                "daily_budget": rng.choice(
                    [None, None, "20", rng.choice(AMOUNT_STRINGS)]
                ),
                "ad_group_default_bid": rng.choice([None, "0.4"]),
            }
            row = (
                metadata
                | {"source_row": row_num}
                | {n: fields.get(n) for n in UPLOAD_COLUMNS}
            )
            yield from [row] * rng.choice([1, 1, 2])


def _generate_workbooks(rng, files, rows):
    """Yield a workbook per sheet, with some numbers as numeric cells and some files truncated."""
    for sheet in files:
        sheet_rows = [[header["name"] for header in sheet["headers"]]]
        for row in rows:
            if row["sheet_id"] == sheet["sheet_id"]:
                sheet_rows.append(
                    [
                        rng.choice([NUMERIC_CELL_VALUES.get(cell, cell), cell])
                        for cell in row["cells"]
                    ]
                )
                sheet_rows += [[]] * rng.choice([0, 0, 1])
        dated_name = (
            f"{rng.choice(['', 'b', '_', '~$', 'ü '])}{sheet['file_name']}.xlsx"
        )
        paths = [("queue", dated_name)] * 6 + [
            ("queue", dated_name.upper()),
            ("queue/old", dated_name),
        ]
        folder, name = rng.choice([*paths, *[("input", "report.xlsx")] * 3])
        account_id = rng.choice([sheet["account_id"], rng.randrange(10, 25)])
        content = workbook(sheet_rows, shared=rng.random() < 0.5)[
            : rng.choice([None] * 9 + [0, 700])
        ]
        yield make_delivery(
            sheet["sheet_id"], name, content, rng.randrange(27, 30), account_id, folder
        )


def generate_edge_case_tables(seed=1):
    """Return generated rows for all input tables, keyed by table name."""
    rng = random.Random(seed)
    files, rows = _generate_sheets(rng)
    return {
        "ad_history": list(_generate_history(rng)),
        "sheet_files": files,
        "sheet_rows": rows,
        "upload_rows": list(_generate_uploads(rng)),
        "workbook_files": list(_generate_workbooks(rng, files, rows)),
    }
