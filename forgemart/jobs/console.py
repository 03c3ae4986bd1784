"""Ad hoc, read-only SQL over the seven warehouse tables.

Validation guards against mistakes but is not a sandbox: statements run with the Spark
application's privileges and can read the tables in its catalog.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor, wait

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from forgemart.operators.reports import MAX_ROWS
from forgemart.schemas import Table
from forgemart.session import map_concurrently
from forgemart.sources.scratch import share_scratch_root
from forgemart.sources.tables import inline_table
from forgemart.sources.views import register_views, warehouse_tables
from forgemart.sources.warehouse import Warehouse

DEFAULT_TIMEOUT_SECONDS = 10.0

# A statement must start with an allowed keyword and must not contain a forbidden one anywhere.
ALLOWED_LEADING_KEYWORDS = ("SELECT", "WITH")
FORBIDDEN_KEYWORDS = (
    "INSERT",
    "UPDATE",
    "DELETE",
    "DROP",
    "TRUNCATE",
    "ALTER",
    "CREATE",
    "GRANT",
    "REVOKE",
    "COPY",
    "VACUUM",
    "MERGE",
)

_CONSOLE_SETTINGS = {
    "spark.sql.runSQLOnFiles": "false",
    "spark.sql.variable.substitute": "false",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.ansi.doubleQuotedIdentifiers": "true",
    "spark.sql.session.timeZone": "UTC",
}

# Built-in functions that call arbitrary Java methods and could therefore modify files.
_REFLECTION_FUNCTIONS = ("reflect", "try_reflect", "java_method")


class StatementError(ValueError):
    """A statement was rejected or failed. ``outcome`` is empty, not_select, forbidden or failed."""

    def __init__(self, outcome: str, message: str, keyword: str | None = None):
        super().__init__(message)
        self.outcome = outcome
        self.keyword = keyword


def validate_statement(sql_text: str | None) -> str:
    """Return the trimmed statement without trailing semicolons, or raise ``StatementError``."""
    statement = (sql_text or "").strip().rstrip(";")
    if not statement:
        raise StatementError("empty", "The statement is empty.")
    if re.match(r"\(*\s*(\S*)", statement)[1].upper() not in ALLOWED_LEADING_KEYWORDS:
        raise StatementError(
            "not_select", "A statement must start with SELECT or WITH."
        )
    for token in re.findall(r"\w+", statement):
        if token.upper() in FORBIDDEN_KEYWORDS:
            raise StatementError(
                "forbidden", f"The word {token} is not allowed.", token.upper()
            )
    return statement


class SqlConsole:
    """Runs ad hoc SQL in a dedicated session, over the tables returned by ``load_tables``."""

    def __init__(
        self,
        spark: SparkSession,
        load_tables: Callable[[SparkSession], Mapping[Table, DataFrame]],
    ):
        share_scratch_root(spark)
        self._session = spark.newSession()
        inherited_conf = self._session.conf.getAll
        for key, value in (spark.conf.getAll | _CONSOLE_SETTINGS).items():
            if inherited_conf.get(key) != value and spark.conf.isModifiable(key):
                self._session.conf.set(key, value)
        _disable_reflection(self._session)
        register_views(load_tables(self._session))

    @classmethod
    def over(cls, warehouse: Warehouse) -> SqlConsole:
        """Create a console over the currently published warehouse snapshot."""
        return cls(
            warehouse.spark,
            lambda spark: warehouse_tables(Warehouse(spark, warehouse.root)),
        )

    def run(
        self, sql_text: str | None, timeout: float | None = DEFAULT_TIMEOUT_SECONDS
    ) -> DataFrame:
        """Eagerly run a statement and return its first ``MAX_ROWS`` rows, preserving their order.

        Raises ``StatementError`` if it is rejected, fails or exceeds ``timeout`` seconds.
        """
        statement = validate_statement(sql_text)
        session = self._session_for(statement)
        sc = session.sparkContext
        job_tag = f"statement-{uuid.uuid4().hex}"

        def execute() -> DataFrame:
            sc.addJobTag(job_tag)
            sc.setInterruptOnCancel(True)
            return _materialize_limited_rows(session.sql(statement))

        with ThreadPoolExecutor(1) as pool:
            future = pool.submit(inheritable_thread_target(session)(execute))
            if wait([future], timeout).not_done:
                # Keep cancelling: a query runs several jobs and only active ones can be cancelled.
                while not future.done():
                    sc.cancelJobsWithTag(job_tag)
                    wait([future], 0.1)
                raise StatementError(
                    "failed", f"The statement took more than {timeout} seconds."
                )
        try:
            return future.result()
        except (PySparkException, Py4JJavaError) as error:
            reason = str(error).strip().partition("\n")[0]
            raise StatementError("failed", f"The statement failed: {reason}") from error

    def run_all(self, calls: DataFrame, timeout: float | None = None) -> DataFrame:
        """Run each call's ``sql_text``; return ``outcome``, forbidden ``keyword`` and ``row_count``.

        Spark plans SQL on the driver, so the distinct statements are collected. Each runs once.
        """

        def try_run(sql_text: str) -> tuple:
            try:
                return sql_text, "ok", None, self.run(sql_text, timeout).count()
            except StatementError as error:
                return sql_text, error.outcome, error.keyword, None

        calls = calls.select("call_id", "sql_text").fillna({"sql_text": ""})
        statements = [
            row.sql_text for row in calls.select("sql_text").distinct().collect()
        ]
        outcomes = inline_table(
            calls.sparkSession,
            map_concurrently(self._session, try_run, statements),
            "sql_text string, outcome string, keyword string, row_count bigint",
        )
        return calls.join(outcomes, "sql_text").drop("sql_text")

    def _session_for(self, statement: str) -> SparkSession:
        """Return the session, or a clone without whole-stage codegen if the statement uses range().

        Spark's generated code for range() can miss a cancellation and keep running.
        """
        if not re.search(r"\brange\s*\(", statement, re.IGNORECASE):
            return self._session
        clone = SparkSession(
            self._session.sparkContext, self._session._jsparkSession.cloneSession()
        )
        clone.conf.set("spark.sql.codegen.wholeStage", "false")
        return clone


def find_referenced_tables(statement: str, tables: Iterable[Table]) -> list[Table]:
    """Return the tables whose names appear as tokens in the statement."""
    tokens = set(re.findall(r"\w+", statement.lower()))
    return [table for table in tables if table.name in tokens]


def _materialize_limited_rows(df: DataFrame) -> DataFrame:
    """Materialize up to ``MAX_ROWS`` rows in the JVM, preserving their order and types."""
    spark = df.sparkSession
    limited_jdf = df.limit(MAX_ROWS)._jdf
    jdf = spark._jsparkSession.createDataFrame(
        limited_jdf.collectAsList(), limited_jdf.schema()
    )
    return DataFrame(jdf, spark)


def _disable_reflection(session: SparkSession) -> None:
    def reject_call(*_: object) -> str:
        raise PermissionError("Statements may not call Java methods.")

    for name in _REFLECTION_FUNCTIONS:
        session.udf.register(name, reject_call)
