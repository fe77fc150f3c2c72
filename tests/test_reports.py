import pytest

from tessera.plans import feed, hr, weblog
from tests.oracle import assert_same

CASES = [
    ("check_hr_constraints", hr.run_check_hr_constraints, hr.CHECK_HR_CONSTRAINTS_SQL),
    ("headcount_by_job", hr.run_headcount_by_job, hr.HEADCOUNT_BY_JOB_SQL),
    ("salary_band_histogram", hr.run_salary_band_histogram, hr.SALARY_BAND_HISTOGRAM_SQL),
    ("parse_access_log", weblog.run_parse_access_log, weblog.PARSE_ACCESS_LOG_SQL),
    ("access_status_per_hour", weblog.run_access_status_per_hour, weblog.ACCESS_STATUS_PER_HOUR_SQL),
    ("product_page_views", weblog.run_product_page_views, weblog.PRODUCT_PAGE_VIEWS_SQL),
    ("word_count", feed.run_word_count, feed.WORD_COUNT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_dir, name, job, sql):
    assert_same(job(spark, data_dir), sql, data_dir)


def test_parse_writes_request_and_reject_tables(spark, data_dir):
    from pyspark.sql import functions as F
    from tessera.operators.quarantine import register_split
    from tessera.session import fresh_dir
    from tessera.tables import read_table
    log = read_table(spark, data_dir, "access_log")
    path = weblog.parse_access_log(log, fresh_dir(spark, "log"))
    register_split(spark, path, "parsed_requests_t", "rejected_lines_t", weblog.REQUEST_COLUMNS, weblog.RAW_COLUMNS)
    good, bad = spark.table("parsed_requests_t"), spark.table("rejected_lines_t")
    assert good.count() + bad.count() == log.count()
    assert bad.filter(F.col("line").rlike(r'^\S+ - - \[.*\] "\S+ \S+ HTTP/1\.1" [0-9]{3} ([0-9]+|-) "[^"]*" ".*"$')).count() == 0
    assert sorted(bad.columns) == ["line", "source"]
