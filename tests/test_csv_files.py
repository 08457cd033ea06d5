"""Tests for CSV file ingestion. The malformed files below are synthetic test data."""

import csv
import io
import json
import random
import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starmart.functions.csv_text import split_fields, split_records
from starmart.plans import model
from starmart.plans.refresh import refresh
from tests.archives import write_archive

HEADER = "invoiceid,invoicedate,deliveryinstructions,weight\n"


def sidecar(**column_types):
    return json.dumps(
        [
            {
                "column_name": name,
                "data_type": data_type,
                "is_nullable": "YES" if index else "NO",
            }
            for index, (name, data_type) in enumerate(column_types.items())
        ]
    )


SIDECAR = sidecar(
    invoiceid="BIGINT",
    invoicedate="date",
    deliveryinstructions="text",
    weight="numeric",
)

TRAILING_TEXTS = [" and more", SIDECAR, "]", " junk ]", ',"x"', ',"x"]']

# Each case is (sidecar schema, CSV text, expected ledger status, expected record count).
CASES = [
    (
        SIDECAR,
        HEADER + '1,2023-01-31," a,""b""\n\nc ",1.5\n\n2.0,2023-02-01,NA,\n',
        "SUCCESS",
        2,
    ),
    (SIDECAR, HEADER + '1,2024-01-01,resent,-1e3\n3,,"",.5\n3,,second,', "SUCCESS", 3),
    (SIDECAR, (HEADER + "4,2023-01-01,x,1\n").replace("\n", "\r\n"), "SUCCESS", 1),
    (SIDECAR, HEADER, "SUCCESS", 0),
    (SIDECAR, "", "SUCCESS", 0),
    (SIDECAR, " \n", "SUCCESS", 0),
    (
        sidecar(customerid="integer", invoiceid="text"),
        "customerid,invoiceid\n7,5\n",
        "SUCCESS",
        1,
    ),
    (sidecar(customerid="integer"), "customerid\n7\n", "SUCCESS", 1),
    (SIDECAR, HEADER + "6,2023-01-01,x,heavy\n", "ERROR", 0),
    (SIDECAR, HEADER + "20,2023-01-01,x,1\n21.5,2023-01-01,x,1\n", "ERROR", 0),
    (SIDECAR, HEADER + "22,2023-02-30,x,1\n", "ERROR", 0),
    (SIDECAR, HEADER + "23,2023-2-3,x,1\n", "ERROR", 0),
    (SIDECAR, HEADER + " 24,2023-01-01,x,1\n", "ERROR", 0),
    (SIDECAR, HEADER + ",2023-01-01,x,1\n", "ERROR", 0),
    (SIDECAR, HEADER + "99999999999999999999,2023-01-01,x,1\n", "ERROR", 0),
    (SIDECAR, HEADER + "25,2023-01-01,x,1\n26,2023-01", "ERROR", 0),
    (SIDECAR, HEADER + "27,2023-01-01,x,1,extra\n", "ERROR", 0),
    (SIDECAR, HEADER + '28,2023-01-01,x,"1', "ERROR", 0),
    (SIDECAR, HEADER + '29,2023-01-01,"x"y,1\n', "ERROR", 0),
    (SIDECAR, "invoicedate,invoiceid,deliveryinstructions,weight\n,30,,\n", "ERROR", 0),
    (sidecar(customerid="integer"), "customerid\n3000000000\n", "ERROR", 0),
    (SIDECAR[:-9], HEADER + "31,,,\n", "ERROR", 0),
    *[(SIDECAR + suffix, HEADER + "37,,,\n", "ERROR", 0) for suffix in TRAILING_TEXTS],
    (SIDECAR.replace("YES", "yes"), HEADER + "32,,,\n", "ERROR", 0),
    (SIDECAR.replace('"', "'"), HEADER + "33,,,\n", "ERROR", 0),
    (SIDECAR.replace('"text"', "5"), HEADER + "34,,,\n", "ERROR", 0),
    (sidecar(invoiceid="bigint")[1:-1], "invoiceid\n35\n", "ERROR", 0),
    ("[null]", "", "ERROR", 0),
    (None, HEADER + "36,,,\n", "SKIPPED", 0),
    (SIDECAR, None, "SKIPPED", 0),
]


def write_landing_archive(directory, *files):
    rows = [
        {
            "file_id": file_id,
            "table_name": "invoices",
            "source_db": f"branch_{file_id}",
            "landed_at": datetime(2024, 1, 1),
            "schema_json": schema_json,
            "csv_text": csv_text,
        }
        for file_id, (schema_json, csv_text, *_) in enumerate(files)
    ]
    return write_archive(directory, landing_files=rows)


def test_splitting_matches_csv_module_on_random_text(frame):
    rng = random.Random(6)
    texts = ["".join(rng.choices('ab,,""\n', k=rng.randrange(14))) for _ in range(3000)]
    records_col = F.transform(split_records(F.col("text")), split_fields)
    for text, records in (
        frame("text string", *zip(texts)).select("text", records_col).collect()
    ):
        assert records == read_csv(text), text


def read_csv(text):
    return [record for record in csv.reader(io.StringIO(text, newline="")) if record]


def convert(text, data_type):
    if text == "":
        return None
    if data_type in ("bigint", "integer"):
        return int(re.sub(r"\.0*$", "", text))
    return {"numeric": float, "date": date.fromisoformat}.get(data_type, str)(text)


def parse_and_validate_records(file, schema=None):
    """Return a file's records cast to ``schema`` (default: its sidecar), or None if invalid."""
    try:
        fields = json.loads(file["schema_json"])
        column_names = [field["column_name"] for field in fields]
        header, *records = read_csv(file["csv_text"]) or [column_names]
        sidecar_schema = {
            f["column_name"]: (f["data_type"].lower(), f["is_nullable"]) for f in fields
        }
        schema = schema or sidecar_schema
        raw_rows = [dict(zip(header, record, strict=True)) for record in records]
        typed_rows = [
            {n: convert(raw.get(n, ""), dtype) for n, (dtype, _) in schema.items()}
            for raw in raw_rows
        ]
    except ValueError:
        return None
    violates_not_null = any(
        row[name] is None
        for row in typed_rows
        for name in schema
        if schema[name][1] == "NO"
    )
    return typed_rows if header == column_names and not violates_not_null else None


@pytest.fixture(scope="module")
def sample_files(larger_archive):
    files = pq.read_table(f"{larger_archive}/landing_files.parquet").to_pylist()
    return sorted(files, key=lambda file: (file["landed_at"], file["file_id"]))


def is_complete(file):
    return file["schema_json"] is not None and file["csv_text"] is not None


def reference_load_files(files):
    """Return the expected load result per file and the set of keys loaded into each table."""
    results = []
    loaded_keys = {table_name: set() for table_name in model.INCREMENTAL_TABLES}
    for file in (
        file
        for file in files
        if is_complete(file) and file["table_name"] in loaded_keys
    ):
        table_name, records, price_by_key = (
            file["table_name"],
            parse_and_validate_records(file),
            {},
        )
        for row in records or []:
            price_by_key.setdefault(
                row[model.INCREMENTAL_TABLES[table_name].key[0]],
                row.get("extendedprice"),
            )
        inserted_prices = [
            Decimal(str(price_by_key[key] or 0))
            for key in price_by_key.keys() - loaded_keys[table_name]
        ]
        loaded_keys[table_name] |= price_by_key.keys()
        amount = sum(inserted_prices, Decimal()).quantize(
            Decimal("0.01"), ROUND_HALF_UP
        )
        status, record_count = (
            ("ERROR", 0) if records is None else ("SUCCESS", len(records))
        )
        metrics = (record_count, len(inserted_prices), amount)
        results.append(
            (file["file_id"], table_name, file["landed_at"], status, *metrics)
        )
    return results, loaded_keys
