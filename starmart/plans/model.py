"""Table definitions for the sales mart, from the source tables to the star schema."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from starmart.operators.changes import SNAPSHOT_ID
from starmart.operators.dimensions import DimensionSpec
from starmart.sources.warehouse import BRONZE, GOLD, SILVER, Table

# Recorded in the _source column of bronze rows.
SOURCE_NAME = "wholesale"

ID = COUNT = LongType()
INT = IntegerType()
TEXT = StringType()
DATE = DateType()
TIME = TimestampNTZType()
MONEY = DecimalType(10, 2)
MONEY_TOTAL = DecimalType(20, 2)

# Hidden partition column for staging and gold fact tables. It is 0 for rows with a null date.
YEAR = "_year"
_INVOICE_YEAR_PARTITION = {YEAR: "coalesce(year(invoicedate), 0)"}
_DATEKEY_YEAR_PARTITION = {YEAR: "coalesce(int(datekey div 10000), 0)"}


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Bronze


@dataclass(frozen=True)
class SourceTable:
    """An operational table, and the bronze table of the same name that mirrors it."""

    name: str
    key: tuple[str, ...]
    bronze: Table


def _snapshot_table(name: str, *key: str, **columns: DataType) -> SourceTable:
    """Define a snapshot table. Without ``columns``, its change log uses the first extract's schema."""
    change_log_schema = _schema(
        **columns, _change_op=TEXT, _snapshot_id=ID, _loaded_at=TIME, _source=TEXT
    )
    return SourceTable(
        name,
        key,
        Table(BRONZE, name, change_log_schema if columns else None, (SNAPSHOT_ID,)),
    )


def _incremental_table(name: str, key: str) -> SourceTable:
    return SourceTable(name, (key,), Table(BRONZE, name))


# Extracted in full on every run; bronze stores their change log.
SNAPSHOT_TABLES = {
    table.name: table
    for table in (
        _snapshot_table("people", "personid"),
        _snapshot_table("customers", "customerid"),
        _snapshot_table("cities", "cityid"),
        _snapshot_table("stateprovinces", "stateprovinceid"),
        _snapshot_table("countries", "countryid"),
        _snapshot_table("stockitems", "stockitemid"),
        _snapshot_table(
            "lookups",
            "lookupid",
            "listname",
            lookupid=ID,
            listname=TEXT,
            lookupname=TEXT,
        ),
        _snapshot_table("customertransactions", "customertransactionid"),
    )
}

# Append-only; extracted incrementally from a date watermark.
INVOICES = _incremental_table("invoices", "invoiceid")
INVOICE_LINES = _incremental_table("invoicelines", "invoicelineid")
INCREMENTAL_TABLES = {table.name: table for table in (INVOICES, INVOICE_LINES)}

SOURCE_TABLES = {**SNAPSHOT_TABLES, **INCREMENTAL_TABLES}

# Maps each list in the lookups table to its (ID column, name column).
LOOKUP_LISTS = {
    "customercategories": ("customercategoryid", "customercategoryname"),
    "deliverymethods": ("deliverymethodid", "deliverymethodname"),
    "paymentmethods": ("paymentmethodid", "paymentmethodname"),
    "transactiontypes": ("transactiontypeid", "transactiontypename"),
}

LEDGER = Table(
    BRONZE,
    "_load_control",
    _schema(
        table_name=TEXT,
        strategy=TEXT,
        snapshot_id=ID,
        watermark_date=DATE,
        loaded_at=TIME,
        rows_total=COUNT,
        rows_inserted=COUNT,
        rows_updated=COUNT,
        rows_deleted=COUNT,
        status=TEXT,
    ),
)

# One row per ingested branch file. Exists only in warehouses loaded from branch files.
BRANCH_FILES = Table(
    BRONZE,
    "_branch_files",
    _schema(
        file_id=ID,
        table_name=TEXT,
        loaded_at=TIME,
        status=TEXT,
        rows_total=COUNT,
        rows_inserted=COUNT,
        amount=MONEY_TOTAL,
        watermark_date=DATE,
    ),
)


# Silver


def _dimension_staging_table(name: str, **columns: DataType) -> Table:
    return Table(SILVER, name, _schema(**columns, _loaded_at=TIME, _source_snapshot=ID))


STG_EMPLOYEES = _dimension_staging_table(
    "stg_employees", personid=ID, fullname=TEXT, issalesperson=INT
)
STG_CUSTOMERS = _dimension_staging_table(
    "stg_customers", customerid=ID, customername=TEXT, category=TEXT, deliverycityid=ID
)
STG_LOCATIONS = _dimension_staging_table(
    "stg_locations",
    locationid=ID,
    city=TEXT,
    state=TEXT,
    country=TEXT,
    salesterritory=TEXT,
)
STG_PRODUCTS = _dimension_staging_table(
    "stg_products", stockitemid=ID, stockitemname=TEXT, brand=TEXT
)
STG_DELIVERY_METHODS = _dimension_staging_table(
    "stg_deliverymethods", deliverymethodid=ID, deliverymethodname=TEXT
)
STG_PAYMENT_METHODS = _dimension_staging_table(
    "stg_paymentmethods", paymentmethodid=ID, paymentmethodname=TEXT
)
STG_TRANSACTION_TYPES = _dimension_staging_table(
    "stg_transactiontypes", transactiontypeid=ID, transactiontypename=TEXT
)
STG_SALES = Table(
    SILVER,
    "stg_fact_sales",
    _schema(
        saleskey=ID,
        invoiceid=ID,
        invoicedate=DATE,
        salespersonpersonid=ID,
        accountspersonid=ID,
        customerid=ID,
        stockitemid=ID,
        deliverycityid=ID,
        deliverymethodid=ID,
        quantity=INT,
        unitprice=MONEY,
        taxamount=MONEY,
        extendedprice=MONEY,
        lineprofit=MONEY,
        _loaded_at=TIME,
    ),
    hidden=_INVOICE_YEAR_PARTITION,
)
STG_INVOICES = Table(
    SILVER,
    "stg_fact_invoices",
    _schema(
        invoiceid=ID,
        invoicedate=DATE,
        salespersonpersonid=ID,
        accountspersonid=ID,
        customerid=ID,
        deliverycityid=ID,
        deliverymethodid=ID,
        invoiceamount=MONEY_TOTAL,
        paymentdelay_days=INT,
        outstandingbalance=MONEY_TOTAL,
        _loaded_at=TIME,
    ),
    hidden=_INVOICE_YEAR_PARTITION,
)

SILVER_TABLES = (
    STG_EMPLOYEES,
    STG_CUSTOMERS,
    STG_LOCATIONS,
    STG_PRODUCTS,
    STG_DELIVERY_METHODS,
    STG_PAYMENT_METHODS,
    STG_TRANSACTION_TYPES,
    STG_SALES,
    STG_INVOICES,
)


# Gold


@dataclass(frozen=True)
class Dimension:
    """An SCD Type 2 dimension table and the staging table it is loaded from."""

    table: Table
    staging: Table
    spec: DimensionSpec


def _build_dimension(
    name: str, staging: Table, business_key: str, *attributes: str
) -> Dimension:
    spec = DimensionSpec(f"{name}key", business_key, attributes)
    scd_fields = _schema(
        **{spec.surrogate_key: ID}, version=INT, date_from=TIME, date_to=TIME
    )
    business_fields = [staging.schema[column] for column in (business_key, *attributes)]
    return Dimension(
        Table(GOLD, f"dim{name}", StructType([*scd_fields, *business_fields])),
        staging,
        spec,
    )


EMPLOYEE = _build_dimension(
    "employee", STG_EMPLOYEES, "personid", "fullname", "issalesperson"
)
CUSTOMER = _build_dimension(
    "customer", STG_CUSTOMERS, "customerid", "customername", "category"
)
LOCATION = _build_dimension(
    "location",
    STG_LOCATIONS,
    "locationid",
    "city",
    "state",
    "country",
    "salesterritory",
)
PRODUCT = _build_dimension(
    "product", STG_PRODUCTS, "stockitemid", "stockitemname", "brand"
)
DELIVERY_METHOD = _build_dimension(
    "deliverymethod", STG_DELIVERY_METHODS, "deliverymethodid", "deliverymethodname"
)
PAYMENT_METHOD = _build_dimension(
    "paymentmethod", STG_PAYMENT_METHODS, "paymentmethodid", "paymentmethodname"
)
DIMENSIONS = (EMPLOYEE, CUSTOMER, LOCATION, PRODUCT, DELIVERY_METHOD, PAYMENT_METHOD)

DATE_DIMENSION = Table(
    GOLD, "dimdate", _schema(datekey=INT, date=DATE, year=INT, month=INT, day=INT)
)


@dataclass(frozen=True)
class DimensionRole:
    """A foreign key from a fact to a dimension: ``key`` in gold, ``staged_id`` in silver."""

    key: str
    staged_id: str
    dimension: Dimension


SALESPERSON_ROLE = DimensionRole("employeekey", "salespersonpersonid", EMPLOYEE)
ACCOUNTS_PERSON_ROLE = DimensionRole(
    "accountsemployeekey", "accountspersonid", EMPLOYEE
)
CUSTOMER_ROLE = DimensionRole("customerkey", "customerid", CUSTOMER)
PRODUCT_ROLE = DimensionRole("productkey", "stockitemid", PRODUCT)
LOCATION_ROLE = DimensionRole("locationkey", "deliverycityid", LOCATION)
DELIVERY_METHOD_ROLE = DimensionRole(
    "deliverymethodkey", "deliverymethodid", DELIVERY_METHOD
)


@dataclass(frozen=True)
class Fact:
    """A gold fact table. Its ``key`` is the source system's ID, so it is stable across reloads."""

    table: Table
    staging: Table
    key: str
    staged_key: str
    roles: tuple[DimensionRole, ...]
    day: str = "invoicedate"

    @property
    def dimension_tables(self) -> set[Table]:
        """The dimension tables that the fact references."""
        return {role.dimension.table for role in self.roles}

    @property
    def foreign_keys(self) -> tuple[str, ...]:
        """The foreign key columns, including the date key."""
        return (*[role.key for role in self.roles], "datekey")


SALES_FACT = Fact(
    Table(
        GOLD,
        "factsales",
        _schema(
            saleskey=ID,
            invoiceid=ID,
            datekey=INT,
            employeekey=ID,
            customerkey=ID,
            productkey=ID,
            locationkey=ID,
            quantity=INT,
            unitprice=MONEY,
            taxamount=MONEY,
            extendedprice=MONEY,
            lineprofit=MONEY,
        ),
        hidden=_DATEKEY_YEAR_PARTITION,
    ),
    STG_SALES,
    key="saleskey",
    staged_key="saleskey",
    roles=(SALESPERSON_ROLE, CUSTOMER_ROLE, PRODUCT_ROLE, LOCATION_ROLE),
)
INVOICE_FACT = Fact(
    Table(
        GOLD,
        "factinvoices",
        _schema(
            invoicefactkey=ID,
            invoiceid=ID,
            datekey=INT,
            employeekey=ID,
            customerkey=ID,
            locationkey=ID,
            accountsemployeekey=ID,
            deliverymethodkey=ID,
            invoiceamount=MONEY_TOTAL,
            paymentdelay_days=INT,
            outstandingbalance=MONEY_TOTAL,
        ),
        hidden=_DATEKEY_YEAR_PARTITION,
    ),
    STG_INVOICES,
    key="invoicefactkey",
    staged_key="invoiceid",
    roles=(
        SALESPERSON_ROLE,
        ACCOUNTS_PERSON_ROLE,
        CUSTOMER_ROLE,
        LOCATION_ROLE,
        DELIVERY_METHOD_ROLE,
    ),
)
FACTS = (SALES_FACT, INVOICE_FACT)

GOLD_TABLES = (DATE_DIMENSION, *[entity.table for entity in (*DIMENSIONS, *FACTS)])
BRONZE_TABLES = (*[table.bronze for table in SOURCE_TABLES.values()], LEDGER)
ALL_TABLES = (*BRONZE_TABLES, *SILVER_TABLES, *GOLD_TABLES)


# Payments (optional tables, created only on request)

STG_PAYMENTS = Table(
    SILVER,
    "stg_fact_payments",
    _schema(
        customertransactionid=ID,
        invoiceid=ID,
        transactiondate=DATE,
        customerid=ID,
        paymentmethodid=ID,
        transactiontypeid=ID,
        amount=MONEY,
        _loaded_at=TIME,
    ),
)
TRANSACTION_TYPE = _build_dimension(
    "transactiontype", STG_TRANSACTION_TYPES, "transactiontypeid", "transactiontypename"
)
PAYMENT_METHOD_ROLE = DimensionRole(
    "paymentmethodkey", "paymentmethodid", PAYMENT_METHOD
)
TRANSACTION_TYPE_ROLE = DimensionRole(
    "transactiontypekey", "transactiontypeid", TRANSACTION_TYPE
)
PAYMENT_FACT = Fact(
    Table(
        GOLD,
        "factpayments",
        _schema(
            customertransactionid=ID,
            invoiceid=ID,
            datekey=INT,
            customerkey=ID,
            paymentmethodkey=ID,
            transactiontypekey=ID,
            amount=MONEY,
        ),
        hidden=_DATEKEY_YEAR_PARTITION,
    ),
    STG_PAYMENTS,
    key="customertransactionid",
    staged_key="customertransactionid",
    roles=(CUSTOMER_ROLE, PAYMENT_METHOD_ROLE, TRANSACTION_TYPE_ROLE),
    day="transactiondate",
)
