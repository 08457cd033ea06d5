"""Warehouse data quality checks: the fast post-load quality gate and the full validation.

Each check reports one metric from a metric query. Checks on the same table share a query, and all
queries run concurrently. A check that cannot run, for example because a table is missing, is
reported as a failure.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.quality import FAIL, WARN
from starmart.plans import measurements, model
from starmart.plans.model import INVOICE_FACT, SALES_FACT, Fact
from starmart.session import map_concurrently, create_literal_df
from starmart.sources.json_reports import save_report
from starmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

GATE_REPORT = "quality_gate"
VALIDATION_REPORT = "validation"


@dataclass(frozen=True)
class CheckResult:
    """A check's metric value and status. If it could not run, ``error`` replaces the value."""

    check_name: str
    subject: str
    value: float | None
    status: str
    error: str | None = None


_CHECK_RESULT_SCHEMA = (
    "check_name string, subject string, value double, status string, error string"
)


@dataclass(frozen=True)
class QualityReport:
    """The results of a set of checks. Warnings alone do not fail the report."""

    findings: list[CheckResult]

    def with_status(self, status: str) -> list[CheckResult]:
        """Return the results with the given status."""
        return [result for result in self.findings if result.status == status]

    @property
    def passed(self) -> bool:
        """Whether no check failed."""
        return not self.with_status(FAIL)


@dataclass(frozen=True)
class MetricQuery:
    """A query function from ``measurements`` and the arguments to pass after the warehouse."""

    query: Callable[..., DataFrame]
    arguments: tuple = ()


@dataclass(frozen=True)
class Check:
    """The query to run for a ``subject`` and the name of the metric (``figure``) to report."""

    subject: str
    measurement: MetricQuery
    figure: str


def _key_checks(query: Callable[..., DataFrame], fact: Fact, *keys: str) -> list[Check]:
    metric_query = MetricQuery(query, (fact, keys))
    return [Check(f"{fact.table.name}.{key}", metric_query, key) for key in keys]


def _orphan_checks(fact: Fact, *keys: str) -> list[Check]:
    return _key_checks(measurements.orphan_figures, fact, *keys)


def _unmapped_checks(fact: Fact, *keys: str) -> list[Check]:
    return _key_checks(measurements.unmapped_figures, fact, *keys)


def _dimension_checks(metric_name: str) -> list[Check]:
    return [
        Check(
            dimension.table.name,
            MetricQuery(measurements.member_figures, (dimension,)),
            metric_name,
        )
        for dimension in model.DIMENSIONS
    ]


GATE_CHECKS = {
    "orphan": [
        *_orphan_checks(
            SALES_FACT, "customerkey", "employeekey", "locationkey", "productkey"
        ),
        *_orphan_checks(
            INVOICE_FACT,
            "customerkey",
            "employeekey",
            "locationkey",
            "deliverymethodkey",
        ),
    ],
    "unmapped": [
        *_unmapped_checks(SALES_FACT, "customerkey", "productkey"),
        *_unmapped_checks(INVOICE_FACT, "deliverymethodkey"),
    ],
    "duplicate": _dimension_checks("duplicates"),
    "null_percent": _dimension_checks("null_percent"),
    "reconciliation": _dimension_checks("tolerant_gap"),
}

_ALL_ORPHAN_CHECKS = [
    check for fact in model.FACTS for check in _orphan_checks(fact, *fact.foreign_keys)
]

VALIDATION_CHECKS = {
    "layer_counts": [
        Check(str(table), MetricQuery(measurements.table_size_figures), str(table))
        for table in model.ALL_TABLES
    ],
    "reconciliation": _dimension_checks("strict_gap"),
    "orphan_keys": _ALL_ORPHAN_CHECKS,
    "unmapped_keys": [
        check
        for fact in model.FACTS
        for check in _unmapped_checks(fact, *[role.key for role in fact.roles])
    ],
    "duplicate_current": _dimension_checks("duplicates"),
    "null_percent": _dimension_checks("null_percent"),
    "date_coverage": [
        check for check in _ALL_ORPHAN_CHECKS if check.figure == "datekey"
    ],
    "load_status": [
        Check(str(model.LEDGER), MetricQuery(measurements.ledger_figures), "errors")
    ],
}


def run_gate(warehouse: Warehouse) -> QualityReport:
    """Run the five groups of post-load checks and save the report."""
    return run_checks(warehouse, GATE_CHECKS, GATE_REPORT)


def validate(warehouse: Warehouse) -> QualityReport:
    """Run all eight groups of checks across every layer and the ledger, and save the report."""
    return run_checks(warehouse, VALIDATION_CHECKS, VALIDATION_REPORT)


def run_checks(
    warehouse: Warehouse, check_groups: Mapping[str, Sequence[Check]], report_name: str
) -> QualityReport:
    """Run every check, log warnings and failures, and save the results as a JSON report."""

    def collect_metrics(
        metric_query: MetricQuery,
    ) -> tuple[dict[str, list], str | None]:
        try:
            rows = metric_query.query(warehouse, *metric_query.arguments).collect()
        except Exception as error:
            return {}, str(error).strip().partition("\n")[0]
        return {metric_name: outcome for metric_name, *outcome in rows}, None

    checks = [
        (check_name, check)
        for check_name, group in check_groups.items()
        for check in group
    ]
    unique_queries = list(dict.fromkeys(check.measurement for _, check in checks))
    query_results = dict(
        zip(
            unique_queries,
            map_concurrently(warehouse.spark, collect_metrics, unique_queries),
            strict=True,
        )
    )
    check_results = []
    for check_name, check in checks:
        metrics, error = query_results[check.measurement]
        value, status = metrics.get(check.figure, (None, FAIL))
        check_results.append(
            CheckResult(check_name, check.subject, value, status, error)
        )
    report = QualityReport(check_results)

    for result in report.with_status(WARN) + report.with_status(FAIL):
        check_name, subject, value, status, error = astuple(result)
        log.warning("%s %s %s: %s", status, check_name, subject, error or value)
    log.info("%s %s", report_name, "passed" if report.passed else "failed")
    results_df = create_literal_df(
        warehouse.spark, map(astuple, report.findings), _CHECK_RESULT_SCHEMA
    )
    report_df = results_df.withColumn("passed", F.lit(report.passed))
    save_report(report_df.coalesce(1), warehouse.report_path(report_name))
    return report
