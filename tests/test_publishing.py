"""Tests for the permanent report views, queried from a separate Spark session."""

from datetime import date

import pytest

from frostdock.plans.images.sql import IMAGE_MATCH_SHARES
from frostdock.plans.ledger.sql import EXPENSE_BY_MONTH
from frostdock.plans.publishing.views import (
    IMAGE_VIEW,
    LEDGER_VIEW,
    Deployment,
    deploy_views,
)
from frostdock.sources import catalog
from frostdock.sources.warehouse import read_table
from tests.comparing import assert_matches_sql


@pytest.mark.usefixtures("as_if_large")
def test_views_match_reference_sql_and_redeploy_replaces_only_ledger(spark, rough_dir):
    namespace = catalog.create_scratch_namespace(spark)
    reader_session = spark.newSession()
    for table in ("expenses", "image_tasks"):
        read_table(spark, rough_dir, table).write.saveAsTable(f"{namespace}.{table}")

    assert set(deploy_views(spark, namespace, date(2022, 10, 1)).values()) == {
        Deployment.CREATED
    }
    assert deploy_views(spark, namespace, date(2022, 9, 1)) == {
        LEDGER_VIEW: Deployment.REPLACED,
        IMAGE_VIEW: Deployment.REFUSED,
    }

    ledger_df, images_df = (
        reader_session.table(f"{namespace}.{view}")
        for view in (LEDGER_VIEW, IMAGE_VIEW)
    )
    assert assert_matches_sql(ledger_df, EXPENSE_BY_MONTH, rough_dir) > 0
    assert assert_matches_sql(images_df, IMAGE_MATCH_SHARES, rough_dir) > 0
    created_dates = images_df.toArrow()["created_date"].to_pylist()
    assert created_dates == sorted(created_dates)
    plan = (
        images_df.filter("plant_id = 130")
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    assert plan.index("Join LeftOuter") < plan.index("= 130")
