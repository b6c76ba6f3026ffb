"""Every job with a plain-SQL statement gives the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest

from eventide import jobs
from eventide.operators import flatten_sql
from eventide.plans import reports_sql
from tests.oracle import compare, duck

FLATTEN_CHECKS = {
    "flatten_events": flatten_sql.FLATTEN_STAGED_EVENTS_SQL,
    "flatten_raw_events": flatten_sql.FLATTEN_RAW_EVENTS_SQL,
    "flatten_events_keep_incomplete": flatten_sql.FLATTEN_KEEP_INCOMPLETE_SQL,
    "flatten_events_uncollapsed": flatten_sql.FLATTEN_UNCOLLAPSED_SQL,
    "flatten_events_true_instant": flatten_sql.FLATTEN_TRUE_INSTANT_SQL,
    "flatten_events_truncate_text": flatten_sql.FLATTEN_TRUNCATE_TEXT_SQL,
    "flatten_events_session_either": flatten_sql.FLATTEN_SESSION_EITHER_SQL,
    "flatten_events_web_info": flatten_sql.FLATTEN_WEB_INFO_SQL,
}
REPORT_CHECKS = {name[:-4].lower(): getattr(reports_sql, name) for name in dir(reports_sql)
                 if name.endswith("_SQL") and not name.startswith("_")}
CHECKS = {**FLATTEN_CHECKS, **REPORT_CHECKS}


@pytest.mark.parametrize("name", sorted(CHECKS))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, folder, name):
    tables = f"{data_root}/{folder}"
    only_spark, only_sql = compare(getattr(jobs, name)(spark, tables), duck(tables), CHECKS[name])
    assert not only_spark and not only_sql, (list(only_spark.elements())[:3],
                                             list(only_sql.elements())[:3])
