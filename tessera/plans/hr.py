"""Staff reports: rule checks, headcounts, salary bands, the wide employee view and job history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.aggregate import group_histogram
from tessera.operators.hierarchy import walk_parents
from tessera.operators.history import capture_history
from tessera.operators.integrity import ForeignKey, RowCheck, UniqueKey, check_constraints, check_schema
from tessera.tables import read_table


def check_hr_constraints(employees: DataFrame) -> DataFrame:
    """Violations of the staff table's declared rules, one row per rule."""
    return check_constraints(
        employees,
        not_null=["last_name", "email", "hire_date", "job_id"],
        primary_key="employee_id",
        unique=["email"],
        checks=[("salary_positive", F.col("salary") > 0)],
        self_references=[("manager_foreign_key", "manager_id", "employee_id")],
    )


def run_check_hr_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_hr_constraints(read_table(spark, data_dir, "employees"))


CHECK_HR_CONSTRAINTS_SQL = """
SELECT 'last_name_not_null' AS rule, COUNT(*) FILTER (WHERE last_name IS NULL) AS violations FROM employees
UNION ALL SELECT 'email_not_null', COUNT(*) FILTER (WHERE email IS NULL) FROM employees
UNION ALL SELECT 'hire_date_not_null', COUNT(*) FILTER (WHERE hire_date IS NULL) FROM employees
UNION ALL SELECT 'job_id_not_null', COUNT(*) FILTER (WHERE job_id IS NULL) FROM employees
UNION ALL SELECT 'employee_id_primary_key', COUNT(*) FROM employees e
  WHERE employee_id IS NULL OR (SELECT COUNT(*) FROM employees f WHERE f.employee_id = e.employee_id) > 1
UNION ALL SELECT 'email_unique', COUNT(*) FROM employees e
  WHERE email IS NOT NULL AND (SELECT COUNT(*) FROM employees f WHERE f.email = e.email) > 1
UNION ALL SELECT 'salary_positive', COUNT(*) FILTER (WHERE salary <= 0) FROM employees
UNION ALL SELECT 'manager_foreign_key', COUNT(*) FROM employees e
  WHERE manager_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM employees f WHERE f.employee_id = e.manager_id)
"""


def headcount_by_job(employees: DataFrame, min_salary: int = 5000) -> DataFrame:
    """Employees earning at least ``min_salary`` per department and job, ordered by both."""
    paid = employees.filter((F.col("salary") >= min_salary) & F.col("department_id").isNotNull())
    return (paid.groupBy("department_id", "job_id").agg(F.count(F.lit(1)).alias("headcount"))
            .orderBy("department_id", "job_id"))


def run_headcount_by_job(spark: SparkSession, data_dir: str, min_salary: int = 5000) -> DataFrame:
    return headcount_by_job(read_table(spark, data_dir, "employees"), min_salary)


HEADCOUNT_BY_JOB_SQL = """
SELECT department_id, job_id, COUNT(*) AS headcount FROM employees
WHERE salary >= 5000 AND department_id IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
"""


def salary_band_histogram(employees: DataFrame, width: int = 2500, bins: int = 10) -> DataFrame:
    """Per job, employee counts in ``bins`` salary bands of ``width``; out-of-band salaries skipped."""
    return group_histogram(employees, "job_id", "salary", width, bins)


def run_salary_band_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return salary_band_histogram(read_table(spark, data_dir, "employees"))


SALARY_BAND_HISTOGRAM_SQL = (
    "SELECT job_id, ["
    + ", ".join(f"COUNT(*) FILTER (WHERE salary >= {b * 2500} AND salary < {(b + 1) * 2500})" for b in range(10))
    + "] AS counts FROM employees GROUP BY job_id"
)


def lookup(lookups: DataFrame, kind: str) -> DataFrame:
    """The codes of one kind: job, location, country or region."""
    return lookups.filter(F.col("kind") == kind)


def employee_details(employees: DataFrame, departments: DataFrame, lookups: DataFrame) -> DataFrame:
    """Each employee with the names of department, job, city, country and region.

    Every employee gives one row; a name is null where the department or code is unknown. The department
    and code tables are small, and Spark broadcasts them when they are below its size threshold.
    """
    jobs = lookup(lookups, "job").select(F.col("code").alias("job_id"), F.col("name").alias("job_title"))
    locations = lookup(lookups, "location").select(
        F.col("code").alias("location_id"), F.col("name").alias("city"), "state_province", F.col("parent_code").alias("country_id"))
    countries = lookup(lookups, "country").select(
        F.col("code").alias("country_id"), F.col("name").alias("country_name"), F.col("parent_code").alias("region_id"))
    regions = lookup(lookups, "region").select(F.col("code").alias("region_id"), F.col("name").alias("region_name"))
    places = locations.join(countries, "country_id", "left").join(regions, "region_id", "left")
    units = (departments.select(F.col("department_id").cast("int").alias("department_id"), "department_name", "location_id")
             .join(places, "location_id", "left"))
    return (employees.join(jobs, "job_id", "left").join(units, "department_id", "left")
            .select("employee_id", "first_name", "last_name", "email", "phone_number", "hire_date", "salary", "commission_pct",
                    "manager_id", "job_id", "job_title", "department_id", "department_name", "location_id", "city",
                    "state_province", "country_id", "country_name", "region_name"))


def run_employee_details(spark: SparkSession, data_dir: str) -> DataFrame:
    return employee_details(*[read_table(spark, data_dir, t) for t in ("employees", "hr_departments", "hr_lookups")])


EMPLOYEE_DETAILS_SQL = """
SELECT e.employee_id, e.first_name, e.last_name, e.email, e.phone_number, e.hire_date, e.salary, e.commission_pct,
       e.manager_id, e.job_id, j.name AS job_title, e.department_id, d.department_name, d.location_id, l.name AS city,
       l.state_province, l.parent_code AS country_id, c.name AS country_name, r.name AS region_name
FROM employees e
LEFT JOIN hr_lookups j ON j.kind = 'job' AND j.code = e.job_id
LEFT JOIN hr_departments d ON d.department_id = e.department_id
LEFT JOIN hr_lookups l ON l.kind = 'location' AND l.code = d.location_id
LEFT JOIN hr_lookups c ON c.kind = 'country' AND c.code = l.parent_code
LEFT JOIN hr_lookups r ON r.kind = 'region' AND r.code = c.parent_code
"""


def _code_rule(name: str, table: str, column: str, kind: str, where: Column | None = None) -> ForeignKey:
    return ForeignKey(name, table, [column], "hr_lookups", ["code"], where, F.col("kind") == kind)


def hr_schema_rules() -> list[ForeignKey | UniqueKey | RowCheck]:
    """The keys and date rules that hold between staff, departments, codes and earlier posts."""
    return [
        _code_rule("dept_loc_fk", "hr_departments", "location_id", "location"),
        ForeignKey("dept_mgr_fk", "hr_departments", ["manager_id"], "employees", ["employee_id"]),
        _code_rule("loc_c_id_fk", "hr_lookups", "parent_code", "country", F.col("kind") == "location"),
        _code_rule("countr_reg_fk", "hr_lookups", "parent_code", "region", F.col("kind") == "country"),
        ForeignKey("emp_dept_fk", "employees", ["department_id"], "hr_departments", ["department_id"]),
        _code_rule("emp_job_fk", "employees", "job_id", "job"),
        ForeignKey("jhist_emp_fk", "hr_job_history", ["employee_id"], "employees", ["employee_id"]),
        ForeignKey("jhist_dept_fk", "hr_job_history", ["department_id"], "hr_departments", ["department_id"]),
        _code_rule("jhist_job_fk", "hr_job_history", "job_id", "job"),
        UniqueKey("jhist_emp_id_st_date_pk", "hr_job_history", ["employee_id", "start_date"]),
        RowCheck("jhist_end_date_nn", "hr_job_history", F.col("end_date").isNotNull()),
        RowCheck("jhist_date_interval", "hr_job_history", F.col("end_date") > F.col("start_date")),
    ]


def run_check_hr_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of the staff schema's rules across its tables."""
    names = ("employees", "hr_departments", "hr_lookups", "hr_job_history")
    return check_schema({name: read_table(spark, data_dir, name) for name in names}, hr_schema_rules())


def _missing_sql(rule: str, table: str, column: str, target: str, where: str = "true") -> str:
    return (f"SELECT '{rule}' AS rule, COUNT(*) AS violations FROM {table} t WHERE {where} AND t.{column} IS NOT NULL "
            f"AND NOT EXISTS (SELECT 1 FROM {target} = t.{column})")


CHECK_HR_SCHEMA_SQL = " UNION ALL ".join([
    _missing_sql("dept_loc_fk", "hr_departments", "location_id", "hr_lookups WHERE kind = 'location' AND code"),
    _missing_sql("dept_mgr_fk", "hr_departments", "manager_id", "employees WHERE employee_id"),
    _missing_sql("loc_c_id_fk", "hr_lookups", "parent_code", "hr_lookups x WHERE x.kind = 'country' AND x.code", "t.kind = 'location'"),
    _missing_sql("countr_reg_fk", "hr_lookups", "parent_code", "hr_lookups x WHERE x.kind = 'region' AND x.code", "t.kind = 'country'"),
    _missing_sql("emp_dept_fk", "employees", "department_id", "hr_departments d WHERE d.department_id"),
    _missing_sql("emp_job_fk", "employees", "job_id", "hr_lookups WHERE kind = 'job' AND code"),
    _missing_sql("jhist_emp_fk", "hr_job_history", "employee_id", "employees e WHERE e.employee_id"),
    _missing_sql("jhist_dept_fk", "hr_job_history", "department_id", "hr_departments d WHERE d.department_id"),
    _missing_sql("jhist_job_fk", "hr_job_history", "job_id", "hr_lookups WHERE kind = 'job' AND code"),
    """SELECT 'jhist_emp_id_st_date_pk', CAST(COALESCE(SUM(n), 0) AS BIGINT) FROM
       (SELECT COUNT(*) AS n FROM hr_job_history GROUP BY employee_id, start_date HAVING COUNT(*) > 1)""",
    "SELECT 'jhist_end_date_nn', COUNT(*) FILTER (WHERE end_date IS NULL) FROM hr_job_history",
    "SELECT 'jhist_date_interval', COUNT(*) FILTER (WHERE end_date <= start_date) FROM hr_job_history",
])


def reporting_lines(employees: DataFrame) -> DataFrame:
    """Each employee's level, top manager, and number of people directly and altogether below them."""
    lines = walk_parents(employees, "employee_id", "manager_id")
    direct = employees.filter(F.col("manager_id").isNotNull()).groupBy(F.col("manager_id").alias("employee_id")).agg(
        F.count(F.lit(1)).alias("direct_reports"))
    return lines.join(direct, "employee_id", "left").select(
        "employee_id", "level", F.col("top").alias("top_employee_id"), F.coalesce("direct_reports", F.lit(0)).alias("direct_reports"),
        F.col("below").alias("all_reports"))


def run_reporting_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting_lines(read_table(spark, data_dir, "employees"))


REPORTING_LINES_SQL = """
WITH RECURSIVE line AS (
  SELECT employee_id, 0 AS level, [employee_id] AS path FROM employees e
  WHERE manager_id IS NULL OR NOT EXISTS (SELECT 1 FROM employees m WHERE m.employee_id = e.manager_id)
  UNION ALL
  SELECT e.employee_id, l.level + 1, list_append(l.path, e.employee_id) FROM employees e JOIN line l ON e.manager_id = l.employee_id),
above AS (SELECT unnest(path) AS employee_id FROM line)
SELECT e.employee_id, l.level, l.path[1] AS top_employee_id,
       (SELECT COUNT(*) FROM employees r WHERE r.manager_id = e.employee_id) AS direct_reports,
       CASE WHEN l.level IS NOT NULL THEN (SELECT COUNT(*) - 1 FROM above a WHERE a.employee_id = e.employee_id) END AS all_reports
FROM employees e LEFT JOIN line l ON l.employee_id = e.employee_id
"""


def record_job_history(old: DataFrame, new: DataFrame, as_of: dt.date | str = "2024-06-30",
                       previous: DataFrame | None = None) -> DataFrame:
    """History rows for employees whose job or department changed between two snapshots."""
    return capture_history(old, new, "employee_id", ["job_id", "department_id"], "hire_date", as_of, previous)


def append_history(history: DataFrame, path: str) -> None:
    """Append history rows to the stored history table (one Parquet dataset)."""
    history.write.mode("append").parquet(path)
