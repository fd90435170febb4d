"""Data quality checks for the stored tables, run as a report or enforced before publishing."""

import logging
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from moorline.functions.ais import VESSEL_GROUPS
from moorline.operators import quality
from moorline.sources.scratch import materialize, scratch_scope
from moorline.sources.tables import TableStore

log = logging.getLogger(__name__)

Tables = Mapping[str, DataFrame]

RESULTS_TABLE = "check_results"
VIOLATIONS_TABLE = "check_violations"

_CHECK_KEY_COLUMNS = ["check_name", "table_name", "column_name"]
_AS_JSON = "to_json(struct(*)) AS row"


class DataQualityError(Exception):
    """Raised when a table fails a required data quality check."""


@dataclass(frozen=True)
class Check:
    """A named check on one table or column; ``find`` returns its violations.

    Row-level checks also set ``condition``, the violation predicate, so they can share a scan.
    """

    name: str
    table: str
    column: str
    find: Callable[[Tables], DataFrame]
    condition: str | None = None

    def labels(self) -> list[str]:
        """Return SQL expressions for the three columns that identify the check in a report."""
        values = (self.name, self.table, self.column)
        return [
            f"'{value}' AS {label}" for value, label in zip(values, _CHECK_KEY_COLUMNS)
        ]


def _column_check(
    name: str, check_fn: Callable[..., DataFrame], table: str, column: str, *args
) -> Check:
    return Check(
        name, table, column, lambda tables: check_fn(tables[table], column, *args)
    )


def _table_check(
    name: str, check_fn: Callable[[DataFrame], DataFrame], table: str
) -> Check:
    return Check(name, table, "*", lambda tables: check_fn(tables[table]))


def _row_check(name: str, condition: str, table: str, column: str = "*") -> Check:
    return Check(
        name, table, column, lambda tables: tables[table].filter(condition), condition
    )


def _not_null_checks(table: str, *columns: str) -> list[Check]:
    return [
        _row_check("not_null", f"{column} IS NULL", table, column) for column in columns
    ]


def _port_foreign_key_check(table: str) -> Check:
    def find_orphans(tables: Tables) -> DataFrame:
        return quality.check_relationship(tables[table], "port_code", tables["ports"])

    return Check("relationship", table, "port_code", find_orphans)


# These hold for any input. A violation means that a table is corrupt or was built incorrectly.
INVARIANTS = (
    *_not_null_checks("clean_positions", "mmsi", "observed_at", "lat", "lon"),
    _table_check("one_ping", quality.check_one_ping_per_timestamp, "clean_positions"),
    *_not_null_checks("vessel_profiles", "mmsi"),
    _column_check("unique", quality.check_unique, "vessel_profiles", "mmsi"),
    *_not_null_checks("port_positions", "port_code"),
    _port_foreign_key_check("port_positions"),
    _row_check("times_ordered", quality.inconsistent_times_condition(), "port_visits"),
    *_not_null_checks(
        "port_call_facts", "port_call_id", "port_code", "vessel_group", "is_complete"
    ),
    _column_check("unique", quality.check_unique, "port_call_facts", "port_call_id"),
    _port_foreign_key_check("port_call_facts"),
    _column_check(
        "accepted_values",
        quality.check_accepted_values,
        "port_call_facts",
        "vessel_group",
        list(VESSEL_GROUPS),
    ),
    _row_check(
        "milestones_ordered", quality.MILESTONES_OUT_OF_ORDER, "port_call_facts"
    ),
)

# The last two depend on the port list and the feed, so their failures need manual review.
ALL_CHECKS = (
    *INVARIANTS,
    _table_check("no_overlap", quality.check_no_overlapping_visits, "port_visits"),
    _table_check("disjoint", quality.check_ports_disjoint, "ports"),
)


@dataclass(frozen=True)
class CheckReport:
    """The result of :func:`run_checks`.

    Attributes:
        results: One row per check, with ``violations`` and ``passed``.
        violations: One row per violation, with the offending ``row`` as JSON.
        passed: Whether every check passed.
    """

    results: DataFrame
    violations: DataFrame
    passed: bool


@contextmanager
def logged_failure(what: str) -> Iterator[None]:
    """Log and suppress errors from a missing or unreadable table; ``what`` names the operation."""
    try:
        yield
    except (KeyError, PySparkException, Py4JJavaError) as error:
        log.error("%s failed: %s", what, str(error).partition("\n")[0])


def run_checks(
    tables: Tables, store: TableStore, checks: Sequence[Check] = ALL_CHECKS
) -> CheckReport:
    """Run all checks and write ``check_results`` and ``check_violations``.

    A failed check doesn't abort the run. A check that can't execute, e.g. because of a missing
    column or a corrupt file, fails with a null count. All checks share one job, and are retried
    separately only if that job fails.
    """
    spark, check_queries = store.spark, {}
    for check in checks:
        with logged_failure(f"planning the check {check.name} of {check.table}"):
            check_queries[check] = check.find(tables)

    def write_violations(
        violations_by_group: Mapping[tuple[Check, ...], DataFrame],
    ) -> DataFrame:
        empty_df = spark.sql(
            f"SELECT {', '.join(checks[0].labels())}, '' AS row WHERE false"
        )
        all_violations = reduce(DataFrame.union, violations_by_group.values(), empty_df)
        return store.write(VIOLATIONS_TABLE, all_violations.hint("rebalance"))

    scans, violations = _build_scans(tables, check_queries), None
    with logged_failure("running the checks together"):
        violations = write_violations(scans)
    if violations is None:
        with scratch_scope(spark):
            scans = _successful_scans(scans)
            violations = write_violations(scans)

    executed_checks = {check for group in scans for check in group}
    check_structs = [
        f"struct({', '.join(check.labels())}, {check in executed_checks} AS ran)"
        for check in checks
    ]
    results = store.write(
        RESULTS_TABLE,
        spark.sql(f"SELECT inline(array({', '.join(check_structs)}))")
        .join(
            violations.groupBy(*_CHECK_KEY_COLUMNS).count(), _CHECK_KEY_COLUMNS, "left"
        )
        .selectExpr(
            *_CHECK_KEY_COLUMNS,
            "IF(ran, coalesce(count, 0), NULL) AS violations",
            "ran AND count IS NULL AS passed",
        ),
    )
    failures = results.filter("NOT passed").collect()
    for name, table, column, count, _ in failures:
        log.warning(
            "check %s of %s.%s failed with %s violations", name, table, column, count
        )
    log.info("%d of %d checks passed", len(checks) - len(failures), len(checks))
    return CheckReport(results, violations, passed=not failures)


def require_invariants(name: str, rows: DataFrame, **parents: DataFrame) -> DataFrame:
    """Return ``rows`` unchanged, or raise :class:`DataQualityError` on an invariant violation."""
    tables = {name: rows, **parents}
    check_queries = {
        check: check.find(tables) for check in INVARIANTS if check.table == name
    }
    if scans := _build_scans(tables, check_queries):
        violations = reduce(DataFrame.union, scans.values())
        check_labels = violations.selectExpr(
            "check_name || '(' || column_name || ')' AS check"
        )
        if failures := check_labels.groupBy("check").count().collect():
            raise DataQualityError(f"{name} has violations: {dict(failures)}")
    return rows


def publish_checked(
    store: TableStore, name: str, rows: DataFrame, **parents: DataFrame
) -> DataFrame:
    """Validate a table with :func:`require_invariants`, then write and return it."""
    with scratch_scope(store.spark):
        return store.write(
            name, require_invariants(name, materialize(rows, name), **parents)
        )


def _build_scans(
    tables: Tables, check_queries: Mapping[Check, DataFrame]
) -> dict[tuple[Check, ...], DataFrame]:
    """Return labelled violations per check group. Row-level checks share one scan per table."""
    scans, row_checks_by_table = {}, defaultdict(list)
    for check, violations in check_queries.items():
        if check.condition:
            row_checks_by_table[check.table].append(check)
        else:
            scans[(check,)] = violations.selectExpr(*check.labels(), _AS_JSON)
    for table, group in row_checks_by_table.items():
        label_exprs = (
            f"IF({row_check.condition}, struct({', '.join(row_check.labels())}), NULL)"
            for row_check in group
        )
        invalid_rows = tables[table].filter(
            " OR ".join(f"({row_check.condition})" for row_check in group)
        )
        labels = f"inline(array_compact(array({', '.join(label_exprs)})))"
        scans[tuple(group)] = invalid_rows.selectExpr(labels, _AS_JSON)
    return scans


def _successful_scans(
    scans: Mapping[tuple[Check, ...], DataFrame],
) -> dict[tuple[Check, ...], DataFrame]:
    materialized_scans = {}
    for group, violations in scans.items():
        with logged_failure(f"checking {group[0].table}"):
            materialized_scans[group] = materialize(violations, "violations")
    return materialized_scans
