import pytest

from feedhealth.plans import audit
from tests.compare import assert_same

CASES = [
    (audit.monitoring_gap_audit, audit.MONITORING_GAP_AUDIT_SQL),
    (audit.silence_detection_delay, audit.SILENCE_DETECTION_DELAY_SQL),
    (audit.feed_limit_baselines, audit.FEED_LIMIT_BASELINES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    tables_dir = request.getfixturevalue(folder)
    assert_same(job(spark, tables_dir), tables_dir, sql)
