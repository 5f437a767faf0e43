"""Declared schemas of the input tables.

Reading with these schemas (never inferring) keeps types stable when a file
is missing a column or a batch is entirely NULL in one of them.
"""

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_TS = T.TimestampNTZType()
_D = T.DateType()
_M = T.DecimalType(18, 2)


def _struct(*cols):
    return T.StructType([T.StructField(name, kind, True) for name, kind in cols])


ENCOUNTERS = _struct(
    ("account_id", _L), ("encounter_id", _L), ("admit_ts", _TS),
    ("payor_id", _S), ("payor_name", _S), ("dept_id", _S), ("dept_name", _S),
    ("enc_type_code", _S), ("enc_type", _S), ("visit_type_id", _S),
    ("visit_type_name", _S), ("appt_status_code", _S), ("appt_status", _S),
    ("loaded_at", _TS),
)

# The 13 encounter columns that identify a row; loaded_at only records arrival.
ENCOUNTER_ROW_KEY = [f.name for f in ENCOUNTERS.fields if f.name != "loaded_at"]

ACCOUNTS = _struct(
    ("account_id", _L), ("primary_encounter_id", _L), ("admit_ts", _TS),
    ("discharge_ts", _TS), ("is_valid_patient", _S), ("bill_status", _S),
    ("bill_ind", _S), ("billed_date", _D), ("stop_bill", _S),
    ("patient_mrn", _S), ("patient_last_name", _S), ("patient_first_name", _S),
    ("base_class", _S), ("account_class", _S), ("fin_class", _S),
    ("service_provider_title", _S), ("service_provider_name", _S),
    ("admit_provider_name", _S), ("admit_provider_title", _S),
    ("attending_provider_name", _S), ("attending_provider_title", _S),
    ("location_name", _S), ("billing_type", _S), ("hospital_service", _S),
    ("length_of_stay", _I), ("admit_source", _S), ("admit_type", _S),
    ("patient_status", _S), ("total_charges", _M), ("total_payments", _M),
    ("insurance_payments", _M), ("patient_payments", _M),
    ("total_adjustments", _M), ("insurance_adjustments", _M),
    ("patient_adjustments", _M), ("balance", _M), ("zero_balance_date", _D),
    ("payor1", _S), ("payor2", _S), ("payor3", _S), ("payor4", _S),
    ("payor1_aid_code", _S), ("payor2_aid_code", _S), ("bad_debt", _S),
    ("mother_account_id", _L), ("run_date", _D),
)

CHARGE_LINES = _struct(
    ("tx_id", _L), ("account_id", _L), ("service_date", _D),
    ("hcpcs_code", _S), ("modifiers", _S), ("units", _I),
    ("charge_amount", _M), ("loaded_at", _TS),
)

CLINIC_GROUPS = _struct(("dept_id", _S), ("clinic_group", _S), ("service_line", _S))

FQHC_SITES = _struct(("dept_id", _S), ("site_name", _S))

CLINIC_GROUP_UPDATES = _struct(
    ("dept_id", _S), ("clinic_group", _S), ("service_line", _S),
    ("updated_at", _TS), ("updated_by", _S),
)

PRIORITY_LIST_LINES = _struct(("line_no", _L), ("tier", _I), ("line", _S))

RULE_CODES = _struct(("rule", _S), ("code", _S))

SCHEMAS = {
    "encounters": ENCOUNTERS,
    "accounts": ACCOUNTS,
    "charge_lines": CHARGE_LINES,
    "clinic_groups": CLINIC_GROUPS,
    "fqhc_sites": FQHC_SITES,
    "clinic_group_updates": CLINIC_GROUP_UPDATES,
    "priority_list_lines": PRIORITY_LIST_LINES,
    "rule_codes": RULE_CODES,
}
