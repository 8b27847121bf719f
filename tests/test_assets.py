"""Assets as of an event's time against brute force, and merged registrations against SQL."""

import pytest

from feedhealth.plans import assets

from .compare import assert_same


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_assets_registered_twice_are_merged(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert_same(assets.asset_registry_merge(spark, tables), tables, assets.ASSET_REGISTRY_MERGE_SQL)
