"""Permanent views for the ledger and pallet image reports, which reflect current table data.

The catalog can store only SQL text, so these reimplement
``ledger.expenses.unpivot_expenses_by_month`` and ``images.reports.compute_match_shares`` in
Spark SQL. Tests check that the SQL and DataFrame implementations match.
"""

import logging
import math
from datetime import date
from enum import StrEnum

from pyspark.sql import SparkSession

from frostdock.operators.skew import max_rows_per_key, task_count
from frostdock.plans.images.reports import REPORTING_START
from frostdock.plans.ledger.expenses import LEDGER_KEY
from frostdock.sources.catalog import create_view, quote_identifier
from frostdock.sources.schemas import MONTH_NAMES

log = logging.getLogger(__name__)

LEDGER_VIEW = "expense_by_month"
IMAGE_VIEW = "image_match_shares"

# Salt the self-join on duplicate keys: hash credits into buckets and replicate debits to each one.
# Identical credit rows are numbered first so that they also spread across buckets.
_LEDGER_BY_MONTH_SQL = """
WITH keys AS (
    SELECT {key}, ceil(count(*) / {rows_per_part}) AS parts FROM {expenses} GROUP BY ALL
), debits AS (
    SELECT /*+ REPARTITION({tasks}, {key}, part) */ {key}, array({debits}) AS debits, part
    FROM (SELECT * FROM {expenses} JOIN keys USING ({key}))
    LATERAL VIEW explode(sequence(0, parts - 1)) AS part
), counted AS (
    SELECT {key}, array({credits}) AS credits, count(*) AS copies FROM {expenses} GROUP BY ALL
), credits AS (
    SELECT /*+ REPARTITION({tasks}, {key}, part) */
           {key}, credits, pmod(xxhash64(credits, copy), parts) AS part
    FROM (SELECT * FROM counted JOIN keys USING ({key}))
    LATERAL VIEW explode(sequence(1, copies)) AS copy
)
SELECT {key}, elt(earlier + 1, {months}) AS month,
       format_string('%02d/01/%d', earlier + 1, fiscal_year) AS mmddyyyy,
       cell.debits AS expense_debit, cell.credits AS expense_credit
FROM (SELECT * FROM debits JOIN credits USING ({key}, part))
LATERAL VIEW posexplode(arrays_zip(debits, credits)) AS earlier, cell
WHERE cell.debits IS NOT NULL AND cell.credits IS NOT NULL
"""

_IMAGE_SHARES_SQL = """
WITH kept AS (
    SELECT * FROM {analyses}
    WHERE created_date BETWEEN TIMESTAMP_NTZ '{start}' AND TIMESTAMP_NTZ '{today}'
), by_type AS (
    SELECT image_id, created_date, {white} AS case_match_pct, {other} AS case_mismatch_pct
    FROM (SELECT image_id, created_date, analysis_pallet_type, count(*) AS n FROM kept GROUP BY ALL)
), by_verdict AS (
    SELECT image_id, created_date,
           {accepted} AS case_count_match_pct, {rejected} AS case_count_mismatch_pct
    FROM (SELECT image_id, created_date, case_count_accepted, count(*) AS n FROM kept GROUP BY ALL)
), shares AS (
    SELECT * FROM by_type JOIN by_verdict USING (image_id, created_date)
)
SELECT plant_id, kept.image_id, kept.created_date,
       monthname(kept.created_date) AS month, year(kept.created_date) AS year,
       case_match_pct, case_mismatch_pct, case_count_match_pct, case_count_mismatch_pct,
       kept.* EXCEPT (plant_id, image_id, created_date)
FROM kept LEFT JOIN shares
  ON shares.image_id = kept.image_id AND shares.created_date = kept.created_date
ORDER BY created_date, image_id, response_date, lpn
"""


class Deployment(StrEnum):
    CREATED = "created"
    REPLACED = "replaced"
    REFUSED = "refused"


def deploy_views(
    spark: SparkSession, namespace: str, today: date
) -> dict[str, Deployment]:
    """Create both views over the namespace's ``expenses`` and ``image_tasks`` tables.

    An existing ledger view is replaced. An existing image view is left unchanged, because its
    results depend on the date in its definition.
    """
    ledger_view = f"{namespace}.{LEDGER_VIEW}"
    image_view = f"{namespace}.{IMAGE_VIEW}"
    ledger_view_existed = create_view(
        spark, ledger_view, _build_ledger_query(spark, namespace), replace=True
    )
    if image_view_existed := create_view(
        spark, image_view, _build_image_query(namespace, today), replace=False
    ):
        log.warning("%s exists already, and stays as it is", image_view)
    return {
        LEDGER_VIEW: Deployment.REPLACED if ledger_view_existed else Deployment.CREATED,
        IMAGE_VIEW: Deployment.REFUSED if image_view_existed else Deployment.CREATED,
    }


def _build_ledger_query(spark: SparkSession, namespace: str) -> str:
    return _LEDGER_BY_MONTH_SQL.format(
        expenses=quote_identifier(f"{namespace}.expenses"),
        key=", ".join(LEDGER_KEY),
        debits=", ".join(f"debit_amount_{month}" for month in MONTH_NAMES),
        credits=", ".join(f"credit_amount_{month}" for month in MONTH_NAMES),
        months=", ".join(f"'{month.upper()}'" for month in MONTH_NAMES),
        rows_per_part=math.isqrt(max_rows_per_key(spark)),
        tasks=task_count(spark),
    )


def _build_image_query(namespace: str, today: date) -> str:
    def build_share_sql(condition: str) -> str:
        return (
            f"if({condition}, n * 100D / (SELECT count_if({condition}) FROM kept), 0D)"
        )

    return _IMAGE_SHARES_SQL.format(
        analyses=quote_identifier(f"{namespace}.image_tasks"),
        start=REPORTING_START,
        today=today,
        white=build_share_sql("analysis_pallet_type = 'WHITE'"),
        other=build_share_sql("analysis_pallet_type <> 'WHITE'"),
        accepted=build_share_sql("case_count_accepted = 1"),
        rejected=build_share_sql("case_count_accepted = 0"),
    )
