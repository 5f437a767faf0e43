"""Reference SQL for the account ledgers, the dated grouping and the published exports."""

from carepath.plans.audits_sql import TOP_PRIORITY_ENCOUNTER_SQL
from carepath.plans.extracts_sql import ENCOUNTER_EXTRACT_SQL, PAYMENT_EXTRACT_SQL, PERIOD_ACCOUNTS_SQL
from carepath.plans.loads_sql import CLINIC_GROUP_HISTORY_SQL
from carepath.plans.reports_sql import _FY, _LABEL_ID

OPEN_ACCOUNTS_BY_MONTH_END_SQL = """
WITH a AS (SELECT DISTINCT * FROM accounts WHERE account_id IS NOT NULL AND billed_date IS NOT NULL),
m AS (SELECT CAST(last_day(d) AS DATE) AS month_end
      FROM (SELECT unnest(generate_series((SELECT date_trunc('month', min(billed_date)) FROM a),
                                          (SELECT max(run_date) FROM a), INTERVAL 1 MONTH)) AS d))
SELECT month_end, """ + _LABEL_ID.format(c="fin_class") + """ AS fin_class_id,
       count(DISTINCT account_id) AS accounts, CAST(sum(total_charges) AS DECIMAL(28, 2)) AS charges
FROM a JOIN m ON billed_date <= month_end AND month_end <= run_date
             AND (zero_balance_date IS NULL OR zero_balance_date > month_end)
GROUP BY ALL
"""

RECONCILE_ACCOUNT_CHARGES_SQL = """
WITH h AS (SELECT account_id, sum(coalesce(total_charges, 0)) AS header
           FROM (SELECT DISTINCT * FROM accounts) GROUP BY account_id),
l AS (SELECT account_id, sum(coalesce(charge_amount, 0)) AS line
      FROM (SELECT DISTINCT tx_id, account_id, charge_amount FROM charge_lines) GROUP BY account_id)
SELECT coalesce(h.account_id, l.account_id) AS account_id, CAST(header AS DECIMAL(28, 2)) AS header_charges,
       CAST(line AS DECIMAL(28, 2)) AS line_charges,
       CAST(coalesce(header, 0) - coalesce(line, 0) AS DECIMAL(28, 2)) AS difference,
       CASE WHEN line IS NULL THEN 'header_only' WHEN header IS NULL THEN 'lines_only'
            WHEN header = line THEN 'equal' ELSE 'different' END AS status
FROM h FULL JOIN l ON h.account_id IS NOT DISTINCT FROM l.account_id
"""

REIMBURSEMENT_SCHEDULE_SQL = """
WITH p AS (SELECT DISTINCT * FROM (""" + PERIOD_ACCOUNTS_SQL + """)),
t AS (""" + TOP_PRIORITY_ENCOUNTER_SQL + """)
SELECT """ + _LABEL_ID.format(c="payor1") + """ AS payor1_id, t.dept_id, t.visit_type_id,
       count(DISTINCT p.account_id) AS accounts, CAST(sum(total_charges) AS DECIMAL(28, 2)) AS charges,
       CAST(sum(total_payments) AS DECIMAL(28, 2)) AS payments,
       -CAST(sum(total_payments) AS DOUBLE) / count(DISTINCT p.account_id) AS payment_per_account
FROM p LEFT JOIN t ON p.account_id = t.account_id
GROUP BY 1, 2, 3
"""

VOLUME_BY_GROUP_AT_ADMISSION_SQL = """
WITH h AS (""" + CLINIC_GROUP_HISTORY_SQL + """),
e AS (SELECT DISTINCT encounter_id, admit_ts, dept_id, """ + _FY.format(ts="admit_ts") + """ AS fiscal_year
      FROM encounters WHERE appt_status_code = '2' AND encounter_id IS NOT NULL AND admit_ts IS NOT NULL),
w AS (SELECT fiscal_year, clinic_group, encounter_id AS then_id, NULL AS now_id
      FROM e LEFT JOIN h ON e.dept_id = h.dept_id AND (valid_from IS NULL OR valid_from <= admit_ts)
                        AND (valid_to IS NULL OR valid_to > admit_ts)
      UNION ALL
      SELECT fiscal_year, clinic_group, NULL, encounter_id
      FROM e LEFT JOIN h ON e.dept_id = h.dept_id AND is_current)
SELECT fiscal_year, clinic_group, count(DISTINCT then_id) AS encounters_at_admission,
       count(DISTINCT now_id) AS encounters_current
FROM w GROUP BY fiscal_year, clinic_group
"""

PUBLISH_EXPORTS_SQL = """
SELECT export, fiscal_year, fiscal_month, count(*) AS rows, count(DISTINCT account_id) AS accounts
FROM (SELECT 'encounters' AS export, fiscal_year, fiscal_month, account_id FROM (""" + ENCOUNTER_EXTRACT_SQL + """)
      UNION ALL
      SELECT 'payments', fiscal_year, fiscal_month, account_id FROM (""" + PAYMENT_EXTRACT_SQL + """))
GROUP BY export, fiscal_year, fiscal_month
"""
