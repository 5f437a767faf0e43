"""Plain SQL statements of the extracts, for cross-checking the DataFrame code.

Each constant is a standalone query over tables registered under their own
names (encounters, accounts, charge_lines, clinic_groups, fqhc_sites,
priority_list_lines, rule_codes).  They are written with ordinary joins,
subqueries and windows, not the rewrites the DataFrame code uses, so that
a match checks those rewrites.  The SQL dialect is DuckDB's.
"""

# Rule values read from the rule table.
RULE = "(SELECT code FROM rule_codes WHERE rule = '{}')"
RULE_LIST = "(SELECT code FROM rule_codes WHERE rule = '{}')"

PERIOD_TEST = (
    "{ts} BETWEEN CAST(CAST(" + RULE.format("period_start") + " AS DATE) AS TIMESTAMP)"
    " AND CAST(CAST(" + RULE.format("period_end") + " AS DATE) AS TIMESTAMP)")

FISCAL_START = "CAST(" + RULE.format("fiscal_start_month") + " AS INTEGER)"


def calendar_sql(ts: str) -> str:
    return (
        f"strftime({ts}, '%B') AS month_name, "
        f"CAST(year({ts}) AS INTEGER) AS calendar_year, "
        f"CAST(year({ts}) + CASE WHEN {FISCAL_START} > 1 AND month({ts}) >= {FISCAL_START}"
        f" THEN 1 ELSE 0 END AS INTEGER) AS fiscal_year, "
        f"CASE WHEN {ts} IS NOT NULL THEN lpad(CAST(((month({ts}) - {FISCAL_START} + 12) % 12) + 1"
        f" AS VARCHAR), 2, '0') || '-' || strftime({ts}, '%b') END AS fiscal_month")


TELEHEALTH_MODIFIER_LINES_SQL = """
WITH parts AS (
    SELECT account_id, modifiers, string_split_regex(modifiers, '[,.]') AS p
    FROM charge_lines WHERE modifiers IS NOT NULL
), slots AS (
    SELECT account_id, modifiers,
           CASE WHEN len(p) <= 4 THEN nullif(p[1], '') END AS modifier_1,
           CASE WHEN len(p) <= 4 THEN nullif(p[2], '') END AS modifier_2,
           CASE WHEN len(p) <= 4 THEN nullif(p[3], '') END AS modifier_3,
           CASE WHEN len(p) <= 4 THEN nullif(p[4], '') END AS modifier_4
    FROM parts
)
SELECT DISTINCT account_id, modifiers, modifier_1, modifier_2, modifier_3, modifier_4
FROM slots
WHERE modifier_1 IN """ + RULE_LIST.format("telehealth_modifier") + """
   OR modifier_2 IN """ + RULE_LIST.format("telehealth_modifier") + """
   OR modifier_3 IN """ + RULE_LIST.format("telehealth_modifier") + """
   OR modifier_4 IN """ + RULE_LIST.format("telehealth_modifier") + """
"""

_PROCEDURE_ACCOUNTS = (
    "(SELECT account_id FROM charge_lines WHERE starts_with(hcpcs_code, "
    + RULE.format("telehealth_procedure_prefix") + ") GROUP BY account_id)")

ENCOUNTER_EXTRACT_SQL = """
WITH modifier_lines AS (""" + TELEHEALTH_MODIFIER_LINES_SQL + """),
base AS (
    SELECT e.account_id, e.encounter_id, e.admit_ts, e.payor_id, e.payor_name, e.dept_id,
           e.dept_name, e.enc_type_code, e.enc_type, e.visit_type_id, e.visit_type_name,
           e.appt_status_code, e.appt_status, f.site_name, g.clinic_group, g.service_line
    FROM encounters e
    LEFT JOIN fqhc_sites f ON e.dept_id = f.dept_id
    LEFT JOIN clinic_groups g ON e.dept_id = g.dept_id
    WHERE """ + PERIOD_TEST.format(ts="e.admit_ts") + """
      AND e.visit_type_id IS NOT NULL
    GROUP BY ALL
)
SELECT account_id, encounter_id, admit_ts, payor_id, payor_name, dept_id, dept_name, enc_type,
       visit_type_id, visit_type_name, site_name, clinic_group, service_line,
       """ + calendar_sql("admit_ts") + """,
       appt_status_code, appt_status,
       CASE WHEN visit_type_id IN """ + RULE_LIST.format("telehealth_visit_type") + """
            THEN 'Y' ELSE 'N' END AS telehealth_visit,
       CASE WHEN account_id IN (SELECT account_id FROM modifier_lines GROUP BY account_id)
            THEN 'Y' END AS telehealth_modifier,
       CASE WHEN account_id IN """ + _PROCEDURE_ACCOUNTS + """ THEN 'Y' END
            AS telehealth_procedure,
       CASE WHEN enc_type_code IN """ + RULE_LIST.format("telehealth_enc_type") + """
            THEN 'Y' END AS telehealth_encounter
FROM base
"""

LOAD_PRIORITY_LIST_SQL = """
SELECT DISTINCT trim(piece) AS visit_type_id, tier
FROM (SELECT tier,
             unnest(string_split(replace(replace(line, '''', ''), '"', ''), ',')) AS piece
      FROM priority_list_lines)
WHERE trim(piece) <> ''
"""

_TIERS = ("SELECT visit_type_id, CAST(min(tier) AS INTEGER) AS visit_priority FROM ("
          + LOAD_PRIORITY_LIST_SQL + ") GROUP BY visit_type_id")

VISIT_PRIORITY_CATALOG_SQL = """
SELECT p.visit_type_id, p.visit_type_name, t.visit_priority
FROM (SELECT visit_type_id, visit_type_name FROM encounters
      WHERE visit_type_id IS NOT NULL GROUP BY ALL) p
LEFT JOIN (""" + _TIERS + """) t ON p.visit_type_id = t.visit_type_id
"""

_DEPT_PRIORITY = """CAST(CASE
    WHEN dept_id IN """ + RULE_LIST.format("lab_dept") + """ THEN 2
    WHEN dept_id IN """ + RULE_LIST.format("aid_dept") + """ THEN 3
    WHEN upper(rtrim(service_line)) IN (SELECT upper(rtrim(code)) FROM rule_codes
                                       WHERE rule = 'priority1_service_line') THEN 1
    ELSE 3 END AS INTEGER)"""

COMPLETED_ENCOUNTERS_SQL = """
WITH tiers AS (""" + _TIERS + """),
base AS (
    SELECT e.account_id, e.encounter_id, e.dept_id, e.dept_name, g.clinic_group,
           g.service_line, e.visit_type_id, e.visit_type_name, t.visit_priority,
           e.enc_type_code, e.enc_type
    FROM encounters e
    LEFT JOIN clinic_groups g ON e.dept_id = g.dept_id
    LEFT JOIN tiers t ON e.visit_type_id = t.visit_type_id
    WHERE e.appt_status_code IN """ + RULE_LIST.format("completed_status") + """
      AND e.visit_type_id IS NOT NULL
    GROUP BY ALL
)
SELECT account_id, encounter_id,
       count(encounter_id) OVER (PARTITION BY account_id) AS n_encounters,
       count(dept_id) OVER (PARTITION BY encounter_id) AS n_depts,
       dept_id, dept_name, clinic_group, service_line,
       """ + _DEPT_PRIORITY + """ AS dept_priority,
       visit_type_id,
       CASE WHEN visit_type_id IN """ + RULE_LIST.format("telehealth_visit_type") + """
            THEN 'Y' ELSE 'N' END AS telehealth_visit,
       visit_type_name, visit_priority, enc_type_code, enc_type,
       CASE WHEN enc_type_code IN """ + RULE_LIST.format("telehealth_enc_type") + """
            THEN 'Y' ELSE 'N' END AS telehealth_encounter
FROM base
"""

SCORED_ENCOUNTERS_SQL = """
WITH c AS (""" + COMPLETED_ENCOUNTERS_SQL + """)
SELECT c.*,
       CAST(visit_priority + dept_priority AS BIGINT) * count(*) OVER (
           PARTITION BY account_id, encounter_id, dept_id, dept_name, clinic_group,
                        service_line, visit_type_id, visit_type_name, visit_priority) AS score
FROM c WHERE account_id IS NOT NULL
"""

PRIORITIZED_ENCOUNTERS_SQL = """
WITH s AS (""" + SCORED_ENCOUNTERS_SQL + """)
SELECT account_id, encounter_id, n_encounters, n_depts, dept_id, dept_name, clinic_group,
       service_line, dept_priority, visit_type_id, telehealth_visit, visit_type_name,
       visit_priority, enc_type_code, enc_type, telehealth_encounter,
       min(score) OVER (PARTITION BY account_id) AS top_priority
FROM s
"""

PERIOD_ACCOUNTS_SQL = """
SELECT * FROM accounts
WHERE account_id IS NOT NULL
  AND """ + PERIOD_TEST.format(ts="admit_ts") + """
  AND upper(rtrim(is_valid_patient)) IN (SELECT upper(rtrim(code)) FROM rule_codes
                                         WHERE rule = 'valid_patient')
"""

ENCOUNTERS_PER_ACCOUNT_SQL = """
WITH c AS (
    SELECT account_id, count(DISTINCT encounter_id) AS c FROM encounters
    WHERE appt_status_code IN """ + RULE_LIST.format("completed_status") + """
      AND account_id IS NOT NULL
    GROUP BY account_id
)
SELECT """ + ", ".join(
    f"CAST(sum(CASE WHEN c = {k} THEN 1 ELSE 0 END) AS BIGINT) AS n_{k}" for k in range(1, 11)
) + """, CAST(sum(CASE WHEN c > 10 THEN 1 ELSE 0 END) AS BIGINT) AS n_over_10
FROM c
"""

_LABEL_ID = ("CASE WHEN instr({c}, '{{') > 0 AND instr({c}, '}}') > instr({c}, '{{') "
             "THEN substring({c}, instr({c}, '{{') + 1, instr({c}, '}}') - instr({c}, '{{') - 1) END")
_LABEL_NAME = ("CASE WHEN instr({c}, '{{') >= 2 THEN left({c}, instr({c}, '{{') - 2) END")


def label_sql(c: str, id_name: str, name_name: str) -> str:
    return (_LABEL_ID.format(c=c) + f" AS {id_name}, "
            + _LABEL_NAME.format(c=c) + f" AS {name_name}")


PAYMENT_EXTRACT_SQL = """
WITH modifier_lines AS (""" + TELEHEALTH_MODIFIER_LINES_SQL + """),
p AS (""" + PERIOD_ACCOUNTS_SQL + """),
r AS (""" + PRIORITIZED_ENCOUNTERS_SQL + """)
SELECT r.account_id AS enc_account_id, r.encounter_id, p.account_id, p.primary_encounter_id,
       p.admit_ts, p.discharge_ts, """ + calendar_sql("p.admit_ts") + """,
       p.bill_status, p.bill_ind, p.billed_date, p.stop_bill, p.patient_mrn,
       p.patient_last_name, p.patient_first_name, p.base_class, p.account_class,
       """ + label_sql("p.fin_class", "fin_class_id", "fin_class_name") + """,
       p.service_provider_title, p.service_provider_name, p.admit_provider_name,
       p.admit_provider_title, p.attending_provider_name, p.attending_provider_title,
       r.dept_id, r.dept_name, r.clinic_group, r.service_line, r.dept_priority,
       r.enc_type_code, r.enc_type, r.visit_type_id, r.visit_type_name,
       r.telehealth_encounter, r.visit_priority, r.top_priority, r.telehealth_visit,
       CASE WHEN r.account_id IN (SELECT account_id FROM modifier_lines GROUP BY account_id)
            THEN 'Y' END AS telehealth_modifier,
       CASE WHEN r.account_id IN """ + _PROCEDURE_ACCOUNTS + """ THEN 'Y' END
            AS telehealth_procedure,
       p.location_name, p.billing_type, p.hospital_service, p.length_of_stay,
       p.admit_source, p.admit_type, p.patient_status, p.total_charges, p.total_payments,
       p.insurance_payments, p.patient_payments, p.total_adjustments,
       p.insurance_adjustments, p.patient_adjustments, p.balance, p.zero_balance_date,
       """ + ", ".join(label_sql(f"p.payor{i}", f"payor{i}_id", f"payor{i}_name")
                       for i in range(1, 5)) + """,
       p.payor1_aid_code, p.payor2_aid_code, p.bad_debt, p.mother_account_id, p.run_date
FROM p LEFT JOIN r ON p.account_id = r.account_id AND p.primary_encounter_id = r.encounter_id
"""
