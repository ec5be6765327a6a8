"""Builders for small test inputs. All advertisers, keywords and metrics are synthetic."""

import datetime
import io
import zipfile
from xml.sax.saxutils import escape

import pyarrow as pa
from pyarrow import parquet
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bidloom.schema import SHEET_NAME
from bidloom.sources.tables import SCHEMAS

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
DOCUMENT_RELS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"


def day(day_number):
    """Return the given day of April 2026. Out-of-range days roll over into other months."""
    return datetime.date(2026, 3, 31) + datetime.timedelta(days=day_number)


def make_timestamp(day_number, hour=12):
    return datetime.datetime.combine(day(day_number), datetime.time(hour))


def make_arrow_table(table_name, rows):
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def make_dataframe(spark, table_name, rows):
    """Build an input table's DataFrame from dictionaries. Missing columns are null."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), StructType.fromDDL(SCHEMAS[table_name])
    )


def write_tables(folder, **tables):
    """Write every input table to `folder` and return its path. Omitted tables are empty."""
    folder.mkdir(exist_ok=True)
    for name in SCHEMAS:
        parquet.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def history_rows(rows):
    """Apply defaults to history rows: account 1, day 1 and sequential source row numbers."""
    defaults = {"account_id": 1, "report_date": day(1), "loaded_at": make_timestamp(2)}
    return [
        {**defaults, "source_row": row_number, **row}
        for row_number, row in enumerate(rows, start=2)
    ]


def history(spark, rows):
    return make_dataframe(spark, "ad_history", history_rows(rows))


def campaign(campaign_id="1", on=1, **values):
    return {
        "entity": "Campaign",
        "campaign_id": campaign_id,
        "report_date": day(on),
        **values,
    }


def keyword(keyword_id="3", on=1, **values):
    ids = {"campaign_id": "1", "ad_group_id": "2", "keyword_id": keyword_id}
    return {"entity": "Keyword", **ids, "report_date": day(on), **values}


def metrics(impressions, clicks, orders, spend, sales):
    return dict(
        impressions=impressions, clicks=clicks, orders=orders, spend=spend, sales=sales
    )


def make_export_sheets(spark, *exports):
    """Build the (sheet_files, sheet_rows) DataFrames for account 1.

    Each export is a (file name, {header: kind}, rows) tuple, given in arrival order.
    """
    files, rows = [], []
    for sheet_id, (file_name, header_kinds, export_rows) in enumerate(exports, start=1):
        headers = [{"name": name, "kind": kind} for name, kind in header_kinds.items()]
        metadata = {
            "file_name": file_name,
            "arrived_at": make_timestamp(sheet_id),
            "headers": headers,
        }
        files.append({"sheet_id": sheet_id, "account_id": 1, **metadata})
        for row_number, cells in enumerate(export_rows, start=2):
            rows.append(
                {"sheet_id": sheet_id, "source_row": row_number, "cells": cells}
            )
    return make_dataframe(spark, "sheet_files", files), make_dataframe(
        spark, "sheet_rows", rows
    )


class RawCell(str):
    """Raw cell XML, starting at the attributes, such as `t="e"><v>#N/A</v>`."""


def archive(parts):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zip_file:
        for name, text in parts.items():
            zip_file.writestr(name, text)
    return buffer.getvalue()


def _make_relationships_xml(*relationships):
    elements = "".join(
        f'<Relationship Id="r{index}" Type="{DOCUMENT_RELS_NS}/{rel_type}" Target="{target}"/>'
        for index, (rel_type, target) in enumerate(relationships)
    )
    return f'<Relationships xmlns="{PACKAGE_RELS_NS}">{elements}</Relationships>'


def make_workbook_parts(rows, sheet=SHEET_NAME, shared=True):
    """Build the XML parts of a workbook whose second sheet contains `rows`, header row first."""
    shared_strings = []

    def render_cell(value):
        if isinstance(value, RawCell):
            return value
        if not isinstance(value, str):
            return f"><v>{value!r}</v>"
        text = f'<t xml:space="preserve">{escape(value, {"\r": "&#13;"})}</t>'
        shared_strings.append(f"<si>{text}</si>")
        return (
            f't="s"><v>{len(shared_strings) - 1}</v>'
            if shared
            else f't="inlineStr"><is>{text}</is>'
        )

    def get_column_letters(index):
        return ("", "A", "B")[index // 26] + chr(ord("A") + index % 26)

    sheet_data = "".join(
        f'<row r="{row_number}">'
        + "".join(
            f'<c r="{get_column_letters(index)}{row_number}" {render_cell(value)}</c>'
            for index, value in enumerate(row)
            if value is not None
        )
        + "</row>"
        for row_number, row in enumerate(rows, start=1)
    )
    sheets_xml = (
        f'<sheet name="Portfolios" r:id="r0"/><sheet name="{sheet}" r:id="r1"/>'
    )
    return {
        "_rels/.rels": _make_relationships_xml(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f"""<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{DOCUMENT_RELS_NS}">
            <sheets>{sheets_xml}</sheets></workbook>""",
        "xl/_rels/workbook.xml.rels": _make_relationships_xml(
            ("worksheet", "other.xml"),
            ("worksheet", "/xl/data.xml"),
            ("sharedStrings", "text.xml"),
        ),
        "xl/other.xml": f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData/></worksheet>',
        "xl/data.xml": f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{sheet_data}</sheetData></worksheet>',
        "xl/text.xml": f'<sst xmlns="{SPREADSHEET_NS}">{"".join(shared_strings)}</sst>',
    }


def workbook(rows, **options):
    return archive(make_workbook_parts(rows, **options))


def make_campaign_workbook(*click_counts):
    """Build a workbook with one campaign per click count."""
    rows = [
        ["Campaign", campaign_id, clicks]
        for campaign_id, clicks in enumerate(click_counts, start=1)
    ]
    return workbook([["Entity", "Campaign ID", "Clicks"], *rows])


def make_delivery(file_id, file_name, content, arrived=1, account_id=1, folder="queue"):
    location = {"account_id": account_id, "folder": folder, "file_name": file_name}
    return {
        "file_id": file_id,
        **location,
        "arrived_at": make_timestamp(arrived),
        "content": content,
    }


def write_files(root, files):
    """Write {relative path: bytes} under `root`."""
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)
    return str(root)


def make_parquet_snapshot(columns, **options):
    """Serialize a {header: values} mapping to Parquet bytes."""
    buffer = io.BytesIO()
    parquet.write_table(pa.table(columns), buffer, **options)
    return buffer.getvalue()
