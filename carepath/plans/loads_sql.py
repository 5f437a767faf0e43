"""Plain SQL statements of the loads and streaming results (DuckDB dialect).

The streaming and incremental jobs must end with the same tables as these
one-shot statements over the whole input.
"""

from carepath.plans.extracts_sql import ENCOUNTER_EXTRACT_SQL, PERIOD_TEST, RULE, RULE_LIST

_E13 = ("account_id, encounter_id, admit_ts, payor_id, payor_name, dept_id, dept_name, "
        "enc_type_code, enc_type, visit_type_id, visit_type_name, appt_status_code, "
        "appt_status")

INGEST_ENCOUNTERS_SQL = """
SELECT """ + _E13 + """, min(loaded_at) AS loaded_at
FROM encounters WHERE encounter_id IS NOT NULL AND admit_ts IS NOT NULL
GROUP BY ALL
"""

UPSERT_ENCOUNTER_BATCHES_SQL = INGEST_ENCOUNTERS_SQL
STREAM_ENCOUNTER_DEDUP_SQL = INGEST_ENCOUNTERS_SQL

INGEST_CHARGE_LINES_SQL = "SELECT DISTINCT * FROM charge_lines"

INGEST_ACCOUNTS_SQL = "SELECT DISTINCT * FROM accounts WHERE account_id IS NOT NULL"

INGEST_DEPARTMENT_LOOKUPS_SQL = """
WITH k AS (SELECT dept_id FROM clinic_groups UNION SELECT dept_id FROM fqhc_sites)
SELECT k.dept_id,
       (SELECT count(*) FROM clinic_groups g WHERE g.dept_id = k.dept_id) AS in_clinic_groups,
       (SELECT count(*) FROM fqhc_sites f WHERE f.dept_id = k.dept_id) AS in_fqhc_sites,
       (SELECT count(*) FROM encounters e WHERE e.dept_id = k.dept_id) AS encounter_rows
FROM k
"""

UPDATE_CLINIC_GROUPS_SQL = """
WITH latest AS (
    SELECT dept_id, clinic_group, service_line FROM (
        SELECT *, row_number() OVER (PARTITION BY dept_id ORDER BY updated_at DESC) AS rn
        FROM clinic_group_updates) WHERE rn = 1
)
SELECT dept_id, clinic_group, service_line FROM clinic_groups
WHERE dept_id NOT IN (SELECT dept_id FROM latest)
UNION ALL
SELECT dept_id, clinic_group, service_line FROM latest
"""

CLINIC_GROUP_HISTORY_SQL = """
WITH v AS (
    SELECT DISTINCT dept_id, clinic_group, service_line,
           CAST(NULL AS TIMESTAMP) AS valid_from FROM clinic_groups
    UNION
    SELECT dept_id, clinic_group, service_line, updated_at FROM clinic_group_updates
)
SELECT dept_id, clinic_group, service_line, valid_from,
       (SELECT min(u.valid_from) FROM v u
        WHERE u.dept_id = v.dept_id
          AND u.valid_from IS NOT NULL
          AND (v.valid_from IS NULL OR u.valid_from > v.valid_from)) AS valid_to,
       (SELECT min(u.valid_from) FROM v u
        WHERE u.dept_id = v.dept_id
          AND u.valid_from IS NOT NULL
          AND (v.valid_from IS NULL OR u.valid_from > v.valid_from)) IS NULL AS is_current
FROM v
"""

CLEAN_PRIORITY_LIST_SQL = """
SELECT line_no, tier, replace(replace(line, '''', ''), '"', '') AS line
FROM priority_list_lines
"""


def _drift_counts(day: str) -> str:
    cut = f"TIMESTAMP '{day}'"
    enc = f"(SELECT * FROM encounters WHERE loaded_at <= {cut})"
    lines = f"(SELECT * FROM charge_lines WHERE loaded_at <= {cut})"
    extract = (ENCOUNTER_EXTRACT_SQL.replace("FROM encounters e", f"FROM {enc} e")
               .replace("FROM charge_lines", f"FROM {lines}"))
    return f"""
    SELECT 'in_period_encounters' AS stage, count(*) AS n FROM {enc} x
    WHERE {PERIOD_TEST.format(ts='x.admit_ts')}
    UNION ALL SELECT 'encounter_extract', count(*) FROM ({extract})
    UNION ALL SELECT 'encounters_per_account_accounts', count(*) FROM (
        SELECT account_id FROM {enc} y
        WHERE appt_status_code IN {RULE_LIST.format('completed_status')}
          AND account_id IS NOT NULL AND encounter_id IS NOT NULL
        GROUP BY account_id)
    """


ARRIVAL_COUNT_DRIFT_SQL = """
SELECT a.stage, a.n AS rows_day1, b.n AS rows_day2, b.n - a.n AS added
FROM (""" + _drift_counts("2022-06-23 00:00:00") + """) a
JOIN (""" + _drift_counts("2022-06-24 00:00:00") + """) b ON a.stage = b.stage
"""

_MOD_SLOTS = """(len(string_split_regex(modifiers, '[,.]')) <= 4
     AND list_contains(string_split_regex(modifiers, '[,.]'), """ + RULE.format(
    "telehealth_modifier") + """))"""

STREAM_TELEHEALTH_ACCOUNTS_SQL = """
WITH l AS (
    SELECT account_id, loaded_at, coalesce(""" + _MOD_SLOTS + """, false) AS m,
           coalesce(starts_with(hcpcs_code, """ + RULE.format(
    "telehealth_procedure_prefix") + """), false) AS p
    FROM charge_lines WHERE account_id IS NOT NULL
)
SELECT account_id, bool_or(m) AS by_modifier, bool_or(p) AS by_procedure,
       min(loaded_at) AS first_seen_at
FROM l WHERE m OR p GROUP BY account_id
"""

STREAM_ACCOUNT_ENCOUNTER_COUNTS_SQL = """
SELECT account_id, count(DISTINCT encounter_id) AS encounters, max(loaded_at) AS last_loaded_at
FROM encounters
WHERE appt_status_code IN """ + RULE_LIST.format("completed_status") + """
  AND account_id IS NOT NULL AND encounter_id IS NOT NULL
GROUP BY account_id
"""

STREAM_MONTHLY_VOLUME_SQL = """
WITH r AS (
    SELECT dept_id, CAST(date_trunc('month', admit_ts) AS DATE) AS month, encounter_id,
           loaded_at > admit_ts + INTERVAL 30 DAY AS late
    FROM encounters
    WHERE appt_status_code IN """ + RULE_LIST.format("completed_status") + """
      AND encounter_id IS NOT NULL AND admit_ts IS NOT NULL
)
SELECT dept_id, month,
       count(DISTINCT CASE WHEN NOT late THEN encounter_id END) AS encounters,
       count(CASE WHEN late THEN 1 END) AS late_rows
FROM r GROUP BY dept_id, month
"""

STREAM_DAILY_CHARGES_SQL = """
WITH tx AS (SELECT DISTINCT tx_id, service_date, charge_amount, loaded_at FROM charge_lines)
SELECT service_date, count(*) AS lines, CAST(sum(charge_amount) AS DECIMAL(28, 2)) AS amount,
       count(CASE WHEN loaded_at > CAST(service_date AS TIMESTAMP) + INTERVAL 30 DAY
                  THEN 1 END) AS late_lines
FROM tx GROUP BY service_date
"""
