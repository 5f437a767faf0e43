"""Plain SQL statements of the reports, for cross-checking (DuckDB dialect)."""

from carepath.plans.audits_sql import _FIRST_PAYMENT_ROWS
from carepath.plans.extracts_sql import (COMPLETED_ENCOUNTERS_SQL, ENCOUNTER_EXTRACT_SQL,
                                         FISCAL_START, PAYMENT_EXTRACT_SQL,
                                         PERIOD_ACCOUNTS_SQL, RULE_LIST, _LABEL_ID,
                                         _LABEL_NAME)

_COMPLETED_EXTRACT = ("(SELECT * FROM (" + ENCOUNTER_EXTRACT_SQL + ") WHERE appt_status_code IN "
                      + RULE_LIST.format("completed_status") + " AND encounter_id IS NOT NULL)")

_ANY_TELE = ("(telehealth_visit = 'Y' OR telehealth_modifier = 'Y' OR telehealth_procedure = 'Y'"
             " OR telehealth_encounter = 'Y')")

_FY = ("CAST(year({ts}) + CASE WHEN " + FISCAL_START + " > 1 AND month({ts}) >= " + FISCAL_START
       + " THEN 1 ELSE 0 END AS INTEGER)")

TELEHEALTH_SHARE_BY_FISCAL_MONTH_SQL = """
WITH r AS """ + _COMPLETED_EXTRACT + """,
tele AS (SELECT DISTINCT encounter_id FROM r WHERE """ + _ANY_TELE + """)
SELECT fiscal_year, fiscal_month, count(DISTINCT encounter_id) AS encounters,
       count(DISTINCT CASE WHEN encounter_id IN (SELECT encounter_id FROM tele)
                           THEN encounter_id END) AS telehealth,
       count(DISTINCT CASE WHEN encounter_id IN (SELECT encounter_id FROM tele)
                           THEN encounter_id END) / count(DISTINCT encounter_id) AS share
FROM r GROUP BY fiscal_year, fiscal_month
"""

TELEHEALTH_SHARE_BY_CLINIC_GROUP_SQL = """
WITH r AS """ + _COMPLETED_EXTRACT + """
SELECT clinic_group, count(DISTINCT encounter_id) AS encounters,
       count(DISTINCT CASE WHEN telehealth_visit = 'Y' THEN encounter_id END) AS by_visit_type,
       count(DISTINCT CASE WHEN telehealth_modifier = 'Y' THEN encounter_id END) AS by_modifier,
       count(DISTINCT CASE WHEN telehealth_procedure = 'Y' THEN encounter_id END) AS by_procedure,
       count(DISTINCT CASE WHEN telehealth_encounter = 'Y' THEN encounter_id END)
           AS by_encounter_type,
       count(DISTINCT CASE WHEN """ + _ANY_TELE + """ THEN encounter_id END) AS any_test,
       count(DISTINCT CASE WHEN """ + _ANY_TELE + """ THEN encounter_id END)
           / count(DISTINCT encounter_id) AS share
FROM r GROUP BY clinic_group
"""

TELEHEALTH_METHOD_OVERLAP_SQL = """
WITH r AS """ + _COMPLETED_EXTRACT + """,
e AS (
    SELECT encounter_id,
           bool_or(coalesce(telehealth_visit = 'Y', false)) AS by_visit_type,
           bool_or(coalesce(telehealth_modifier = 'Y', false)) AS by_modifier,
           bool_or(coalesce(telehealth_procedure = 'Y', false)) AS by_procedure,
           bool_or(coalesce(telehealth_encounter = 'Y', false)) AS by_encounter_type
    FROM r GROUP BY encounter_id
)
SELECT by_visit_type, by_modifier, by_procedure, by_encounter_type, count(*) AS encounters
FROM e GROUP BY ALL
"""

FQHC_SHARE_BY_FISCAL_YEAR_SQL = """
WITH r AS """ + _COMPLETED_EXTRACT + """
SELECT fiscal_year, count(DISTINCT encounter_id) AS encounters,
       count(DISTINCT CASE WHEN site_name IS NOT NULL THEN encounter_id END) AS fqhc_encounters,
       count(DISTINCT CASE WHEN site_name IS NOT NULL THEN encounter_id END)
           / count(DISTINCT encounter_id) AS share
FROM r GROUP BY fiscal_year
"""

PAYOR_MIX_BY_SERVICE_LINE_SQL = """
WITH r AS """ + _COMPLETED_EXTRACT + """,
l AS (SELECT service_line, count(DISTINCT encounter_id) AS n FROM r GROUP BY service_line)
SELECT r.service_line, r.payor_id, r.payor_name, count(DISTINCT r.encounter_id) AS encounters,
       count(DISTINCT r.encounter_id) / any_value(l.n) AS share
FROM r JOIN l ON r.service_line IS NOT DISTINCT FROM l.service_line
GROUP BY r.service_line, r.payor_id, r.payor_name
"""

VISIT_TIER_MIX_BY_CLINIC_GROUP_SQL = """
WITH r AS (SELECT * FROM (""" + COMPLETED_ENCOUNTERS_SQL + """) WHERE encounter_id IS NOT NULL),
g AS (SELECT clinic_group, count(DISTINCT encounter_id) AS n FROM r GROUP BY clinic_group)
SELECT r.clinic_group, r.visit_priority, count(DISTINCT r.encounter_id) AS encounters,
       count(DISTINCT r.encounter_id) / any_value(g.n) AS share
FROM r JOIN g ON r.clinic_group IS NOT DISTINCT FROM g.clinic_group
GROUP BY r.clinic_group, r.visit_priority
"""

REVENUE_BY_PAYOR_FISCAL_YEAR_SQL = """
SELECT fiscal_year, payor1_id, payor1_name, count(*) AS accounts,
       CAST(sum(total_charges) AS DECIMAL(28, 2)) AS charges,
       CAST(sum(total_payments) AS DECIMAL(28, 2)) AS payments,
       CASE WHEN sum(total_charges) <> 0
            THEN -CAST(sum(total_payments) AS DOUBLE) / CAST(sum(total_charges) AS DOUBLE)
       END AS collection_rate
FROM (""" + _FIRST_PAYMENT_ROWS + """)
GROUP BY fiscal_year, payor1_id, payor1_name
"""

COLLECTION_RATE_BY_FIN_CLASS_SQL = """
WITH d AS (SELECT DISTINCT * FROM (""" + PERIOD_ACCOUNTS_SQL + """)),
r AS (SELECT """ + _LABEL_ID.format(c="fin_class") + """ AS fin_class_id,
             """ + _LABEL_NAME.format(c="fin_class") + """ AS fin_class_name, d.* FROM d)
SELECT fin_class_id, fin_class_name, count(DISTINCT account_id) AS accounts,
       CAST(sum(total_charges) AS DECIMAL(28, 2)) AS charges,
       CAST(sum(total_payments) AS DECIMAL(28, 2)) AS payments,
       CAST(sum(total_adjustments) AS DECIMAL(28, 2)) AS adjustments,
       CAST(sum(balance) AS DECIMAL(28, 2)) AS balance,
       CASE WHEN sum(total_charges) <> 0
            THEN -CAST(sum(total_payments) AS DOUBLE) / CAST(sum(total_charges) AS DOUBLE)
       END AS collection_rate
FROM r GROUP BY fin_class_id, fin_class_name
"""

_DISTINCT_ACCOUNTS = "(SELECT DISTINCT * FROM accounts WHERE account_id IS NOT NULL)"

BALANCE_AGING_BUCKETS_SQL = """
WITH r AS (
    SELECT account_id, balance,
           CASE WHEN discharge_ts IS NULL THEN 'unknown'
                WHEN run_date - CAST(discharge_ts AS DATE) <= 30 THEN '0-30'
                WHEN run_date - CAST(discharge_ts AS DATE) <= 60 THEN '31-60'
                WHEN run_date - CAST(discharge_ts AS DATE) <= 90 THEN '61-90'
                WHEN run_date - CAST(discharge_ts AS DATE) <= 120 THEN '91-120'
                WHEN run_date - CAST(discharge_ts AS DATE) <= 180 THEN '121-180'
                WHEN run_date - CAST(discharge_ts AS DATE) <= 365 THEN '181-365'
                ELSE 'over_365' END AS bucket
    FROM """ + _DISTINCT_ACCOUNTS + """ WHERE balance <> 0
)
SELECT bucket, count(DISTINCT account_id) AS accounts,
       CAST(sum(balance) AS DECIMAL(28, 2)) AS balance
FROM r GROUP BY bucket
"""

PROVIDER_ACCOUNT_VOLUME_SQL = """
SELECT attending_provider_name, """ + _FY.format(ts="admit_ts") + """ AS fiscal_year,
       count(DISTINCT account_id) AS accounts,
       CAST(sum(total_charges) AS DECIMAL(28, 2)) AS charges,
       CAST(sum(balance) AS DECIMAL(28, 2)) AS balance
FROM """ + _DISTINCT_ACCOUNTS + """ GROUP BY ALL
"""

BAD_DEBT_RATE_BY_PAYOR_SQL = """
WITH r AS (SELECT """ + _LABEL_ID.format(c="payor1") + """ AS payor1_id, *
           FROM """ + _DISTINCT_ACCOUNTS + """)
SELECT payor1_id, count(DISTINCT account_id) AS accounts,
       count(DISTINCT CASE WHEN bad_debt = 'Y' THEN account_id END) AS bad_debt_accounts,
       count(DISTINCT CASE WHEN bad_debt = 'Y' THEN account_id END)
           / count(DISTINCT account_id) AS rate
FROM r GROUP BY payor1_id
"""

ZERO_BALANCE_DAYS_BY_PAYOR_SQL = """
WITH r AS (SELECT """ + _LABEL_ID.format(c="payor1") + """ AS payor1_id,
                  account_id, zero_balance_date - billed_date AS days
           FROM """ + _DISTINCT_ACCOUNTS + """
           WHERE billed_date IS NOT NULL AND zero_balance_date IS NOT NULL)
SELECT payor1_id, count(DISTINCT account_id) AS accounts,
       avg(days) AS mean_days, CAST(max(days) AS INTEGER) AS max_days
FROM r GROUP BY payor1_id
"""

UNBILLED_ACCOUNTS_SQL = """
SELECT account_id, bill_status, stop_bill, total_charges,
       CAST(run_date - CAST(discharge_ts AS DATE) AS INTEGER) AS days_since_discharge
FROM """ + _DISTINCT_ACCOUNTS + """ WHERE billed_date IS NULL
"""

MONTHLY_VOLUME_BY_DEPARTMENT_SQL = """
SELECT dept_id, CAST(date_trunc('month', admit_ts) AS DATE) AS month,
       count(DISTINCT encounter_id) AS encounters,
       count(DISTINCT CASE WHEN appt_status_code IN """ + RULE_LIST.format(
           "completed_status") + """ THEN encounter_id END) AS completed,
       count(DISTINCT CASE WHEN appt_status_code = '3' THEN encounter_id END) AS canceled,
       count(DISTINCT CASE WHEN appt_status_code = '4' THEN encounter_id END) AS no_show
FROM encounters WHERE admit_ts IS NOT NULL AND encounter_id IS NOT NULL
GROUP BY ALL
"""

CANCELLATION_RATE_BY_VISIT_TYPE_SQL = """
SELECT visit_type_id, count(DISTINCT encounter_id) AS encounters,
       count(DISTINCT CASE WHEN appt_status_code = '3' THEN encounter_id END) AS canceled,
       count(DISTINCT CASE WHEN appt_status_code = '4' THEN encounter_id END) AS no_show,
       (count(DISTINCT CASE WHEN appt_status_code = '3' THEN encounter_id END)
        + count(DISTINCT CASE WHEN appt_status_code = '4' THEN encounter_id END))
        / count(DISTINCT encounter_id) AS rate
FROM encounters
WHERE visit_type_id IS NOT NULL AND encounter_id IS NOT NULL AND appt_status_code IS NOT NULL
GROUP BY visit_type_id
"""

_COMPLETED_ROWS = ("(SELECT * FROM encounters WHERE appt_status_code IN "
                   + RULE_LIST.format("completed_status") + " AND {})")

ENCOUNTERS_PER_ACCOUNT_BY_FISCAL_YEAR_SQL = """
WITH c AS (
    SELECT """ + _FY.format(ts="admit_ts") + """ AS fiscal_year, account_id,
           count(DISTINCT encounter_id) AS c
    FROM """ + _COMPLETED_ROWS.format(
        "account_id IS NOT NULL AND encounter_id IS NOT NULL AND admit_ts IS NOT NULL") + """
    GROUP BY ALL
)
SELECT fiscal_year, CASE WHEN c > 10 THEN 'over_10' ELSE CAST(c AS VARCHAR) END AS bucket,
       count(*) AS accounts
FROM c GROUP BY ALL
"""

FISCAL_YEAR_GROWTH_BY_DEPARTMENT_SQL = """
WITH c AS (
    SELECT dept_id, """ + _FY.format(ts="admit_ts") + """ AS fiscal_year,
           count(DISTINCT encounter_id) AS encounters
    FROM """ + _COMPLETED_ROWS.format("encounter_id IS NOT NULL AND admit_ts IS NOT NULL") + """
    GROUP BY ALL
)
SELECT c.dept_id, c.fiscal_year, c.encounters, coalesce(p.encounters, 0) AS prior,
       CASE WHEN coalesce(p.encounters, 0) <> 0
            THEN (c.encounters - p.encounters) / p.encounters END AS growth
FROM c LEFT JOIN c p ON c.dept_id IS NOT DISTINCT FROM p.dept_id
                     AND p.fiscal_year = c.fiscal_year - 1
"""

DAYS_BETWEEN_VISITS_SQL = """
WITH v AS (
    SELECT account_id, encounter_id, min(admit_ts) AS admit_ts
    FROM """ + _COMPLETED_ROWS.format(
        "account_id IS NOT NULL AND encounter_id IS NOT NULL AND admit_ts IS NOT NULL") + """
    GROUP BY account_id, encounter_id
)
SELECT account_id, encounter_id, admit_ts,
       lag(encounter_id) OVER w AS previous_encounter_id,
       CAST(CAST(admit_ts AS DATE) - CAST(lag(admit_ts) OVER w AS DATE) AS INTEGER)
           AS days_since_previous
FROM v WINDOW w AS (PARTITION BY account_id ORDER BY admit_ts, encounter_id)
"""

CHARGE_VOLUME_BY_PROCEDURE_SQL = """
WITH tx AS (SELECT DISTINCT * FROM charge_lines),
s AS (SELECT tx.*, string_split_regex(modifiers, '[,.]') AS p FROM tx)
SELECT hcpcs_code, CAST(year(service_date) AS INTEGER) AS service_year, count(*) AS lines,
       CAST(sum(units) AS BIGINT) AS units,
       CAST(sum(charge_amount) AS DECIMAL(28, 2)) AS amount,
       count(CASE WHEN len(p) <= 4 AND list_contains(p, """ + RULE_LIST.format(
           "telehealth_modifier") + """) THEN 1 END) AS telehealth_lines
FROM s GROUP BY ALL
"""

UNMATCHED_PERIOD_ACCOUNTS_SQL = """
SELECT account_id, primary_encounter_id,
       CASE WHEN primary_encounter_id IS NULL THEN 'no_primary_encounter'
            WHEN NOT EXISTS (SELECT 1 FROM encounters e
                             WHERE e.encounter_id = x.primary_encounter_id)
                 THEN 'encounter_not_found'
            WHEN NOT EXISTS (SELECT 1 FROM encounters e
                             WHERE e.encounter_id = x.primary_encounter_id
                               AND e.account_id = x.account_id) THEN 'other_account'
            ELSE 'not_prioritized' END AS reason
FROM (""" + PAYMENT_EXTRACT_SQL + """) x
WHERE enc_account_id IS NULL
"""


PAYOR_REVENUE_BY_SERVICE_LINE_SQL = """
SELECT service_line, payor1_id, payor1_name, count(*) AS accounts,
       CAST(sum(total_charges) AS DECIMAL(28, 2)) AS total_charges,
       CAST(sum(total_payments) AS DECIMAL(28, 2)) AS total_payments,
       CAST(sum(insurance_payments) AS DECIMAL(28, 2)) AS total_insurance_payments,
       CAST(sum(patient_payments) AS DECIMAL(28, 2)) AS total_patient_payments,
       CAST(sum(total_adjustments) AS DECIMAL(28, 2)) AS total_adjustments,
       CAST(sum(insurance_adjustments) AS DECIMAL(28, 2)) AS total_insurance_adjustments,
       CAST(sum(patient_adjustments) AS DECIMAL(28, 2)) AS total_patient_adjustments,
       CAST(sum(balance) AS DECIMAL(28, 2)) AS total_balance
FROM (""" + _FIRST_PAYMENT_ROWS + """)
GROUP BY service_line, payor1_id, payor1_name
"""

RETURN_VISIT_RATE_BY_FISCAL_YEAR_SQL = """
WITH d AS (""" + DAYS_BETWEEN_VISITS_SQL + """)
SELECT """ + _FY.format(ts="admit_ts") + """ AS fiscal_year, count(*) AS visits,
       count(*) FILTER (WHERE days_since_previous <= 30) AS return_visits,
       CAST(count(*) FILTER (WHERE days_since_previous <= 30) AS DOUBLE) / count(*) AS share
FROM d GROUP BY ALL
"""

DASHBOARD_DRILLDOWN_SQL = """
WITH v AS (
    SELECT year(e.admit_ts) + (month(e.admit_ts) >= 7)::INT AS fiscal_year, upper(rtrim(g.service_line, ' ')) AS service_line,
           g.clinic_group, e.dept_id, e.encounter_id, e.account_id, a.patient_mrn
    FROM encounters e LEFT JOIN clinic_groups g ON e.dept_id = g.dept_id LEFT JOIN accounts a ON e.account_id = a.account_id
    WHERE e.appt_status_code = '2' AND e.encounter_id IS NOT NULL AND e.admit_ts IS NOT NULL
)
SELECT CASE grouping(fiscal_year, service_line, clinic_group, dept_id)
            WHEN 15 THEN 0 WHEN 7 THEN 1 WHEN 3 THEN 2 WHEN 1 THEN 3 ELSE 4 END AS level,
       CAST(fiscal_year AS INTEGER) AS fiscal_year, service_line, clinic_group, dept_id, count(DISTINCT encounter_id) AS encounters,
       count(DISTINCT account_id) AS accounts, count(DISTINCT patient_mrn) AS patients
FROM v GROUP BY GROUPING SETS ((), (fiscal_year), (fiscal_year, service_line), (fiscal_year, service_line, clinic_group),
                               (fiscal_year, service_line, clinic_group, dept_id))
"""
