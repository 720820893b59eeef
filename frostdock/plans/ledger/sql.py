"""Ledger reports in plain DuckDB SQL, which unpivot the monthly amount columns before joining."""

from frostdock.plans.costing.sql import PAY_LINES

LEDGER_CELLS = """
SELECT * EXCLUDE (cell), split_part(cell, '_', 1) AS side,
       month(strptime(split_part(cell, '_', 3), '%b'))::INT AS month
FROM expenses UNPIVOT INCLUDE NULLS (amount FOR cell IN (COLUMNS('_amount_')))
"""

EXPENSE_BY_MONTH = f"""
WITH cells AS (SELECT * RENAME (month AS number) FROM ({LEDGER_CELLS}) WHERE amount IS NOT NULL)
SELECT plant_id, department, gl_company, account_unit, account, sub_account, fiscal_year,
       upper(strftime(make_date(2000, number, 1), '%b')) AS month,
       printf('%02d/01/%d', number, fiscal_year) AS mmddyyyy,
       debit.amount AS expense_debit, credit.amount AS expense_credit
FROM cells debit JOIN cells credit USING (
    plant_id, department, gl_company, account_unit, account, sub_account, fiscal_year, number
)
WHERE debit.side = 'debit' AND credit.side = 'credit'
"""

EXPENSE_ROLLUP_TO_DATE = f"""
WITH cells AS (FROM ({LEDGER_CELLS}) WHERE fiscal_year IS NOT NULL), monthly AS (
    SELECT level, plant_id, department, fiscal_year, month, coalesce(sum(amount), 0) AS net_expense
    FROM (
        SELECT 'department' AS level, * FROM cells
        UNION ALL BY NAME
        SELECT 'plant' AS level, * EXCLUDE (department) FROM cells
        UNION ALL BY NAME
        SELECT 'total' AS level, * EXCLUDE (plant_id, department) FROM cells
    )
    GROUP BY ALL
)
SELECT own.*,
       sum(own.net_expense) OVER (
           PARTITION BY own.level, own.plant_id, own.department, own.fiscal_year ORDER BY own.month
       ) AS year_to_date,
       earlier.net_expense AS prior_year_expense
FROM monthly own LEFT JOIN monthly earlier
  ON earlier.level = own.level AND earlier.plant_id IS NOT DISTINCT FROM own.plant_id
 AND earlier.department IS NOT DISTINCT FROM own.department
 AND earlier.fiscal_year = own.fiscal_year - 1 AND earlier.month = own.month
"""

WAGES_AGAINST_LEDGER = f"""
WITH payroll AS (
    SELECT plant_id, account, year, month, sum(wage_amount) AS paid FROM ({PAY_LINES}) GROUP BY ALL
), ledger AS (
    SELECT plant_id, account, fiscal_year AS year, month, sum(amount) AS booked
    FROM ({LEDGER_CELLS}) WHERE account IN (SELECT dst_account FROM wages) GROUP BY ALL
)
SELECT plant_id, account, year, month,
       coalesce(paid, 0) AS payroll_amount, coalesce(booked, 0) AS ledger_amount,
       payroll_amount - ledger_amount AS difference
FROM payroll FULL JOIN ledger USING (plant_id, account, year, month)
WHERE plant_id IS NOT NULL AND account IS NOT NULL AND year IS NOT NULL
"""
