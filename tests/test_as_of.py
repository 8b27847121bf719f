import pytest

from feedhealth.plans import enrichment, evaluation, events, health, profiles
from tests.compare import assert_same

OTHER_AS_OF = "2026-03-20 06:30:00"
CASES = [
    (profiles.profile_freshness_table, profiles.PROFILE_FRESHNESS_TABLE_SQL),
    (profiles.profile_freshness_asset, profiles.PROFILE_FRESHNESS_ASSET_SQL),
    (profiles.profile_fused, profiles.PROFILE_FUSED_SQL),
    (evaluation.eval_silence_current, evaluation.EVAL_SILENCE_CURRENT_SQL),
    (enrichment.dash_active_kpis, enrichment.DASH_ACTIVE_KPIS_SQL),
    (enrichment.dash_top_groups, enrichment.DASH_TOP_GROUPS_SQL),
    (events.gap_event_crossref, events.GAP_EVENT_CROSSREF_SQL),
    (events.silent_registered_assets, events.SILENT_REGISTERED_ASSETS_SQL),
    (health.telemetry_subject_health, health.TELEMETRY_SUBJECT_HEALTH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_other_as_of(spark, sf001, job, sql):
    shifted = sql.replace("2026-03-30 00:00:00+00", OTHER_AS_OF + "+00")
    assert shifted != sql
    assert_same(job(spark, sf001, as_of=OTHER_AS_OF), sf001, shifted)
