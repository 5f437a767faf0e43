"""Plain SQL statements of the audits, for cross-checking (DuckDB dialect)."""

from carepath.plans.extracts import PAYMENT_EXTRACT_COLUMNS
from carepath.plans.extracts_sql import (COMPLETED_ENCOUNTERS_SQL, ENCOUNTER_EXTRACT_SQL,
                                         LOAD_PRIORITY_LIST_SQL, PAYMENT_EXTRACT_SQL,
                                         PERIOD_ACCOUNTS_SQL, PERIOD_TEST,
                                         PRIORITIZED_ENCOUNTERS_SQL, RULE_LIST,
                                         SCORED_ENCOUNTERS_SQL,
                                         TELEHEALTH_MODIFIER_LINES_SQL)

UNASSIGNED_VISIT_TYPES_SQL = """
SELECT visit_type_id, visit_type_name, count(*) AS rows
FROM encounters
WHERE visit_type_id IS NOT NULL
  AND visit_type_id NOT IN (SELECT visit_type_id FROM (""" + LOAD_PRIORITY_LIST_SQL + """))
GROUP BY visit_type_id, visit_type_name
"""

OVERLAPPING_DEPT_RULES_SQL = """
WITH d AS (SELECT DISTINCT dept_id, service_line FROM clinic_groups),
m AS (
    SELECT dept_id, service_line,
           coalesce(dept_id IN """ + RULE_LIST.format("lab_dept") + """, false) AS lab,
           coalesce(dept_id IN """ + RULE_LIST.format("aid_dept") + """, false) AS aid,
           coalesce(upper(rtrim(service_line)) IN (
               SELECT upper(rtrim(code)) FROM rule_codes
               WHERE rule = 'priority1_service_line'), false) AS line
    FROM d
)
SELECT dept_id, service_line,
       CAST(CAST(lab AS INTEGER) + CAST(aid AS INTEGER) + CAST(line AS INTEGER) AS INTEGER)
           AS matches,
       CAST(CASE WHEN lab THEN 2 WHEN aid THEN 3 WHEN line THEN 1 ELSE 3 END AS INTEGER)
           AS dept_priority
FROM m
WHERE CAST(lab AS INTEGER) + CAST(aid AS INTEGER) + CAST(line AS INTEGER) >= 2
"""

ROWS_BY_ENCOUNTER_COUNT_SQL = """
SELECT n_encounters, count(*) AS rows FROM (""" + PRIORITIZED_ENCOUNTERS_SQL + """)
GROUP BY n_encounters
"""

TOP_PRIORITY_ENCOUNTER_SQL = """
WITH s AS (""" + SCORED_ENCOUNTERS_SQL + """),
t AS (SELECT s.*, min(score) OVER (PARTITION BY account_id) AS top_priority,
             row_number() OVER (PARTITION BY account_id ORDER BY score ASC NULLS LAST,
                 encounter_id NULLS FIRST, dept_id NULLS FIRST, dept_name NULLS FIRST,
                 clinic_group NULLS FIRST, service_line NULLS FIRST,
                 visit_type_id NULLS FIRST, visit_type_name NULLS FIRST,
                 enc_type_code NULLS FIRST, enc_type NULLS FIRST) AS rn
      FROM s)
SELECT account_id, encounter_id, dept_id, visit_type_id, enc_type_code, dept_priority,
       visit_priority, score, top_priority
FROM t WHERE rn = 1
"""

DUPLICATE_PAYMENT_KEYS_SQL = """
SELECT account_id, encounter_id, count(*) AS rows FROM (""" + PRIORITIZED_ENCOUNTERS_SQL + """)
GROUP BY account_id, encounter_id HAVING count(*) > 1
"""

COMBINED_EXTRACT_SQL = """
WITH e AS (
    SELECT account_id, encounter_id, count(*) AS encounter_rows
    FROM (""" + ENCOUNTER_EXTRACT_SQL + """)
    WHERE account_id IS NOT NULL AND encounter_id IS NOT NULL
    GROUP BY account_id, encounter_id
), h AS (
    SELECT DISTINCT * FROM (""" + PERIOD_ACCOUNTS_SQL + """)
), p AS (
    SELECT account_id, primary_encounter_id AS encounter_id,
           CAST(sum(total_charges) AS DECIMAL(28, 2)) AS total_charges,
           CAST(sum(balance) AS DECIMAL(28, 2)) AS balance
    FROM h WHERE account_id IS NOT NULL AND primary_encounter_id IS NOT NULL
    GROUP BY account_id, primary_encounter_id
)
SELECT coalesce(e.account_id, p.account_id) AS account_id,
       coalesce(e.encounter_id, p.encounter_id) AS encounter_id,
       CASE WHEN e.account_id IS NOT NULL AND p.account_id IS NOT NULL THEN 'both'
            WHEN e.account_id IS NOT NULL THEN 'encounter_only'
            ELSE 'payment_only' END AS status,
       CAST(coalesce(e.encounter_rows, 0) AS BIGINT) AS encounter_rows,
       p.total_charges, p.balance
FROM e FULL OUTER JOIN p ON e.account_id = p.account_id AND e.encounter_id = p.encounter_id
"""

# Row-key order first; the remaining columns break ties between differing rows.
_PAYMENT_ORDER = ", ".join(
    f"{c} NULLS FIRST" for c in
    ["encounter_id", "dept_id", "dept_name", "clinic_group", "service_line", "visit_type_id",
     "visit_type_name", "enc_type_code", "enc_type"]
    + [c for c in PAYMENT_EXTRACT_COLUMNS if c != "account_id"])

_FIRST_PAYMENT_ROWS = """
SELECT * FROM (
    SELECT x.*, row_number() OVER (PARTITION BY account_id ORDER BY """ + _PAYMENT_ORDER + """)
        AS rn
    FROM (""" + PAYMENT_EXTRACT_SQL + """) x
) WHERE rn = 1
"""

PAYMENT_SUMMARY_SQL = """
SELECT fiscal_year, clinic_group, count(*) AS accounts,
       CAST(sum(total_charges) AS DECIMAL(28, 2)) AS total_charges,
       CAST(sum(total_payments) AS DECIMAL(28, 2)) AS total_payments,
       CAST(sum(insurance_payments) AS DECIMAL(28, 2)) AS total_insurance_payments,
       CAST(sum(patient_payments) AS DECIMAL(28, 2)) AS total_patient_payments,
       CAST(sum(total_adjustments) AS DECIMAL(28, 2)) AS total_adjustments,
       CAST(sum(insurance_adjustments) AS DECIMAL(28, 2)) AS total_insurance_adjustments,
       CAST(sum(patient_adjustments) AS DECIMAL(28, 2)) AS total_patient_adjustments,
       CAST(sum(balance) AS DECIMAL(28, 2)) AS total_balance
FROM (""" + _FIRST_PAYMENT_ROWS + """)
GROUP BY fiscal_year, clinic_group
"""

_E14 = ("account_id, encounter_id, admit_ts, payor_id, payor_name, dept_id, dept_name, "
        "enc_type_code, enc_type, visit_type_id, visit_type_name, appt_status_code, "
        "appt_status")

ENCOUNTER_KEY_AUDIT_SQL = """
SELECT
  (SELECT count(*) FROM encounters) AS rows,
  (SELECT count(*) FROM encounters WHERE account_id IS NULL) AS null_account_rows,
  (SELECT count(*) FROM encounters WHERE encounter_id IS NULL) AS null_encounter_rows,
  (SELECT count(DISTINCT encounter_id) FROM encounters) AS encounters,
  (SELECT count(*) FROM (SELECT encounter_id FROM (SELECT DISTINCT """ + _E14 + """
                                                   FROM encounters)
                         WHERE encounter_id IS NOT NULL
                         GROUP BY encounter_id HAVING count(*) > 1)) AS multi_row_encounters,
  (SELECT count(*) FROM encounters)
    - (SELECT count(*) FROM (SELECT DISTINCT * FROM encounters)) AS exact_repeats,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM encounters))
    - (SELECT count(*) FROM (SELECT DISTINCT """ + _E14 + """ FROM encounters))
    AS resent_repeats
"""

VISIT_TYPE_NAME_CONFLICTS_SQL = """
SELECT visit_type_id, list_sort(list(DISTINCT visit_type_name)) AS names, count(*) AS rows
FROM encounters
WHERE visit_type_id IS NOT NULL AND visit_type_name IS NOT NULL
GROUP BY visit_type_id
HAVING count(DISTINCT visit_type_name) >= 2
"""

MODIFIER_PARSE_AUDIT_SQL = """
WITH l AS (
    SELECT modifiers, count(*) AS lines, string_split_regex(modifiers, '[,.]') AS p
    FROM charge_lines WHERE modifiers IS NOT NULL GROUP BY modifiers
), i AS (
    SELECT modifiers, lines, 'too_many_parts' AS issue FROM l WHERE len(p) > 4
    UNION ALL SELECT modifiers, lines, 'empty_part' FROM l WHERE list_contains(p, '')
    UNION ALL SELECT modifiers, lines, 'padded_part' FROM l
        WHERE len(list_filter(p, lambda x: regexp_matches(x, '^\\s|\\s$'))) > 0
    UNION ALL SELECT modifiers, lines, 'dot_separator' FROM l WHERE contains(modifiers, '.')
    UNION ALL SELECT modifiers, lines, 'repeated_code' FROM l
        WHERE len(list_distinct(p)) < len(p)
)
SELECT modifiers, issue, lines FROM i
"""

PAYOR_LABEL_PARSE_AUDIT_SQL = """
WITH v AS (
    SELECT 'fin_class' AS column_name, fin_class AS label FROM accounts
    UNION ALL SELECT 'payor1', payor1 FROM accounts
    UNION ALL SELECT 'payor2', payor2 FROM accounts
    UNION ALL SELECT 'payor3', payor3 FROM accounts
    UNION ALL SELECT 'payor4', payor4 FROM accounts
), c AS (
    SELECT column_name, label, count(*) AS rows FROM v WHERE label IS NOT NULL
    GROUP BY column_name, label
), k AS (
    SELECT *, instr(label, '{') AS o FROM c
), t AS (
    SELECT column_name, label, rows,
        CASE WHEN o = 0 THEN 'no_brace'
             WHEN o = 1 THEN 'no_name'
             WHEN instr(substring(label, o + 1), '}') = 0 THEN 'unclosed'
             WHEN instr(substring(label, o + 1), '}') = 1 THEN 'empty_id'
             WHEN substring(label, o - 1, 1) <> ' ' THEN 'no_space'
        END AS issue
    FROM k
)
SELECT column_name, label, issue, rows FROM t WHERE issue IS NOT NULL
"""

STAGE_COUNTS_SQL = """
SELECT 'in_period_encounters' AS stage, count(*) AS rows, count(DISTINCT account_id) AS accounts
FROM encounters WHERE """ + PERIOD_TEST.format(ts="admit_ts") + """
UNION ALL SELECT 'encounter_extract', count(*), count(DISTINCT account_id)
FROM (""" + ENCOUNTER_EXTRACT_SQL + """)
UNION ALL SELECT 'telehealth_modifier_lines', count(*), count(DISTINCT account_id)
FROM (""" + TELEHEALTH_MODIFIER_LINES_SQL + """)
UNION ALL SELECT 'completed_encounters', count(*), count(DISTINCT account_id)
FROM (""" + COMPLETED_ENCOUNTERS_SQL + """)
UNION ALL SELECT 'prioritized_encounters', count(*), count(DISTINCT account_id)
FROM (""" + PRIORITIZED_ENCOUNTERS_SQL + """)
UNION ALL SELECT 'period_accounts', count(*), count(DISTINCT account_id)
FROM (""" + PERIOD_ACCOUNTS_SQL + """)
UNION ALL SELECT 'payment_extract', count(*), count(DISTINCT account_id)
FROM (""" + PAYMENT_EXTRACT_SQL + """)
"""
