"""Builders for small extract archives. All names and figures are synthetic test data."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

ID = pa.int64()
INT = pa.int32()
TEXT = pa.string()
FLAG = pa.bool_()
DATE = pa.date32()
TIME = pa.timestamp("us")
MONEY = pa.decimal128(10, 2)
RATE = pa.decimal128(6, 3)

COLUMNS = {
    "invoices": dict(
        invoiceid=ID,
        invoicedate=DATE,
        customerid=ID,
        salespersonpersonid=ID,
        accountspersonid=ID,
        deliverymethodid=ID,
        iscreditnote=FLAG,
        deliveryinstructions=TEXT,
        comments=TEXT,
        arrived_at=TIME,
    ),
    "invoicelines": dict(
        invoicelineid=ID,
        invoiceid=ID,
        stockitemid=ID,
        description=TEXT,
        quantity=INT,
        unitprice=MONEY,
        taxrate=RATE,
        taxamount=MONEY,
        extendedprice=MONEY,
        lineprofit=MONEY,
        arrived_at=TIME,
    ),
    "customertransactions": dict(
        customertransactionid=ID,
        customerid=ID,
        transactiontypeid=ID,
        invoiceid=ID,
        paymentmethodid=ID,
        transactiondate=DATE,
        transactionamount=MONEY,
        outstandingbalance=MONEY,
        finalizationdate=DATE,
        extracted_at=TIME,
    ),
    "customers": dict(
        customerid=ID,
        customername=TEXT,
        billtocustomerid=ID,
        customercategoryid=ID,
        deliverymethodid=ID,
        deliverycityid=ID,
        creditlimit=MONEY,
        accountopeneddate=DATE,
        paymentdays=INT,
        isoncredithold=FLAG,
        deliveryaddressline1=TEXT,
        deliveryaddressline2=TEXT,
        extracted_at=TIME,
    ),
    "people": dict(
        personid=ID,
        fullname=TEXT,
        isemployee=INT,
        issalesperson=INT,
        emailaddress=TEXT,
        extracted_at=TIME,
    ),
    "stockitems": dict(
        stockitemid=ID,
        stockitemname=TEXT,
        brand=TEXT,
        size=TEXT,
        taxrate=RATE,
        unitprice=MONEY,
        customfields=TEXT,
        marketingcomments=TEXT,
        extracted_at=TIME,
    ),
    "cities": dict(
        cityid=ID,
        cityname=TEXT,
        stateprovinceid=ID,
        latestrecordedpopulation=ID,
        extracted_at=TIME,
    ),
    "stateprovinces": dict(
        stateprovinceid=ID,
        stateprovincecode=TEXT,
        stateprovincename=TEXT,
        countryid=ID,
        salesterritory=TEXT,
        extracted_at=TIME,
    ),
    "countries": dict(
        countryid=ID,
        ountryname=TEXT,
        formalname=TEXT,
        isoalpha3code=TEXT,
        latestrecordedpopulation=ID,
        extracted_at=TIME,
    ),
    "lookups": dict(lookupid=ID, listname=TEXT, lookupname=TEXT, extracted_at=TIME),
    "load_control": dict(
        table_name=TEXT,
        strategy=TEXT,
        snapshot_id=ID,
        watermark_date=DATE,
        loaded_at=TIME,
        rows_total=ID,
        rows_inserted=ID,
        rows_updated=ID,
        rows_deleted=ID,
        status=TEXT,
    ),
    "landing_files": dict(
        file_id=ID,
        table_name=TEXT,
        source_db=TEXT,
        landed_at=TIME,
        schema_json=TEXT,
        csv_text=TEXT,
    ),
}

EDGE_CASE_STRINGS = [
    None,
    "",
    " \t",
    "NA",
    "Alpha",
    "\xa0Alpha\n",
    "alpha",
    "a|b",
    'say "hi", \\ then\r\nleave',
    "Café",
    "Café",
    "\u200bzero",
    "\U0001f600",
    "～",
    "long " * 60,
]

EXTRACT_TIMESTAMPS = [
    datetime(2022, 3, 1),
    datetime(2022, 11, 5, 8, 30, 0, 123456),
    datetime(2023, 3, 26, 2, 30),
    datetime(2023, 3, 26, 18),
    datetime(2024, 9, 1),
]


def write_archive(folder: Path, **tables: list[dict]) -> str:
    """Write a complete archive. Omitted tables are empty and omitted columns are null."""
    folder.mkdir(exist_ok=True)
    for name, columns in COLUMNS.items():
        arrow_table = pa.Table.from_pylist(tables.get(name, []), pa.schema(columns))
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate random tables with many edge cases.

    These include nulls, orphaned foreign keys, name collisions, ties, duplicate rows, missed
    extracts and late-arriving rows.
    """
    rng = random.Random(seed)
    dates = [
        date(2021, 12, 31) + timedelta(days=rng.randrange(1100)) for _ in range(25)
    ]
    dates += [extracted_at.date() for extracted_at in EXTRACT_TIMESTAMPS]
    choices = {
        "invoiceid": range(1, 210),
        "customerid": range(1, 27),
        "billtocustomerid": range(1, 27),
        "stockitemid": range(1, 33),
        "invoicedate": [*dates * 3, date(1899, 12, 31), date(1900, 1, 1)],
        "issalesperson": [0, 1, 1, 1],
        "brand": [None, "(no brand)", " Alpha", "Alpha"],
        "salesterritory": [
            "Amber Coast",
            " Lake Belt",
            "Twin Rivers",
            "High Moors",
            "",
        ],
        "lookupname": [
            "Corner Shop",
            "Cash | Carry ",
            "Own Van",
            "Night Van",
            "(none)",
            " ",
        ],
        ID: range(1, 10),
        INT: range(-2, 9),
        TEXT: EDGE_CASE_STRINGS,
        FLAG: [True, False],
        DATE: dates,
        MONEY: [
            Decimal(text)
            for text in ("0", "-0.04", "2.5", "-2.5", "10.01", "999.95", "7e5")
        ],
        RATE: [Decimal("7.125")],
        TIME: [
            *EXTRACT_TIMESTAMPS,
            *[datetime.combine(day, datetime.min.time()) for day in dates],
        ],
    }

    def generate_value(column: str, dtype: pa.DataType):
        is_null = dtype != TIME and rng.random() < 0.08
        return None if is_null else rng.choice(choices.get(column) or choices[dtype])

    def generate_row(table: str, **overrides) -> dict:
        return {
            column: generate_value(column, dtype)
            for column, dtype in COLUMNS[table].items()
        } | overrides

    def generate_extracts(
        table: str, keys: list[dict], timestamps: list[datetime]
    ) -> list[dict]:
        rows = []
        for key in keys:
            state = generate_row(table)
            for extracted_at in timestamps:
                changed_column = rng.choice(list(COLUMNS[table]))
                state = state | {
                    changed_column: generate_value(
                        changed_column, COLUMNS[table][changed_column]
                    )
                }
                if rng.random() < 0.9:
                    rows.append(state | key | {"extracted_at": extracted_at})
        return rows

    def generate_with_sequential_ids(
        table: str, count: int, timestamps: list[datetime]
    ) -> list[dict]:
        key_column = next(iter(COLUMNS[table]))
        return generate_extracts(
            table, [{key_column: n} for n in range(1, count + 1)], timestamps
        )

    def shuffle_with_duplicates(rows: list[dict]) -> list[dict]:
        return rng.sample(rows, len(rows)) + rng.choices(rows, k=len(rows) // 5)

    invoices = [generate_row("invoices", invoiceid=n) for n in range(1, 201)]
    for invoice in invoices:
        if invoice["invoicedate"] and rng.random() < 0.97:
            midnight = datetime.combine(invoice["invoicedate"], datetime.min.time())
            days_late = rng.choice([-3, 0, 0, 0, 1, 20, 90])
            invoice["arrived_at"] = midnight + timedelta(days=days_late)
    list_names = (
        "customercategories",
        "deliverymethods",
        "paymentmethods",
        "transactiontypes",
        "other",
    )
    lookup_keys = [
        {"lookupid": n, "listname": name} for name in list_names for n in range(1, 9)
    ]
    return {
        "invoices": shuffle_with_duplicates(invoices),
        "invoicelines": shuffle_with_duplicates(
            [generate_row("invoicelines", invoicelineid=n**2) for n in range(500)]
        ),
        "customertransactions": generate_with_sequential_ids(
            "customertransactions", 260, EXTRACT_TIMESTAMPS[::2]
        ),
        "customers": generate_with_sequential_ids("customers", 25, EXTRACT_TIMESTAMPS),
        "people": generate_with_sequential_ids("people", 9, EXTRACT_TIMESTAMPS),
        "stockitems": generate_with_sequential_ids(
            "stockitems", 30, EXTRACT_TIMESTAMPS[:4]
        ),
        "cities": generate_with_sequential_ids(
            "cities", 9, [EXTRACT_TIMESTAMPS[0], EXTRACT_TIMESTAMPS[3]]
        ),
        "stateprovinces": generate_with_sequential_ids(
            "stateprovinces", 8, EXTRACT_TIMESTAMPS
        ),
        "countries": generate_with_sequential_ids(
            "countries", 8, EXTRACT_TIMESTAMPS[2:3]
        ),
        "lookups": generate_extracts("lookups", lookup_keys, EXTRACT_TIMESTAMPS[1:]),
        "load_control": [
            generate_row(
                "load_control",
                table_name=name,
                strategy="incremental" if name.startswith("invoice") else "snapshot",
                watermark_date=rng.choice([None, *sorted(dates)[:15]]),
                loaded_at=datetime(2021, 1, 1) + timedelta(weeks=week),
                status=rng.choice(["SUCCESS", "SUCCESS", "ERROR", "success"]),
            )
            for week in range(15)
            for name in ("invoices", "invoicelines", "people", "People")
        ],
    }


def build_valid_tables() -> dict[str, list[dict]]:
    """Build a dataset of two invoices and three lines in which every non-null foreign key resolves."""
    lookup_names = {
        "customercategories": "Kiosk",
        "deliverymethods": "Van",
        "paymentmethods": "Cash",
        "transactiontypes": "Charge",
    }
    party_ids = {"customerid": 1, "salespersonpersonid": 1, "accountspersonid": 1}
    tables = {
        "people": [{"personid": 1, "fullname": "Ash", "issalesperson": 1}],
        "customers": [{"customerid": 1, "customercategoryid": 1, "deliverycityid": 1}],
        "cities": [{"cityid": 1, "cityname": "Port", "stateprovinceid": 1}],
        "stateprovinces": [
            {"stateprovinceid": 1, "countryid": 1, "salesterritory": "Coast"}
        ],
        "countries": [{"countryid": 1, "ountryname": "Isle"}],
        "stockitems": [{"stockitemid": 1, "stockitemname": "Mug"}, {"stockitemid": 2}],
        "lookups": [
            {
                "lookupid": 1,
                "listname": list_name,
                "lookupname": lookup_names[list_name],
            }
            for list_name in lookup_names
        ],
        "customertransactions": [
            {
                "customertransactionid": 1,
                "invoiceid": 1,
                "outstandingbalance": Decimal("2.05"),
            }
        ],
        "invoices": [
            {
                "invoiceid": 1,
                "invoicedate": date(2024, 1, 5),
                "deliverymethodid": 1,
                **party_ids,
            },
            {"invoiceid": 2, "invoicedate": date(2024, 2, 5), **party_ids},
        ],
        "invoicelines": [
            {
                "invoicelineid": 1,
                "invoiceid": 1,
                "stockitemid": 1,
                "extendedprice": Decimal("10"),
            },
            {
                "invoicelineid": 2,
                "invoiceid": 1,
                "stockitemid": 2,
                "extendedprice": Decimal("5.5"),
            },
            {
                "invoicelineid": 3,
                "invoiceid": 2,
                "stockitemid": 1,
                "extendedprice": Decimal("7"),
            },
        ],
    }
    timestamps = dict.fromkeys(("extracted_at", "arrived_at"), datetime(2024, 3, 1))
    return {name: [row | timestamps for row in rows] for name, rows in tables.items()}
