"""Explicit schemas of the source tables and of the growth report.

Sources are read with these schemas rather than inferred ones, so a file with a drifted type
fails at the scan instead of deep inside a job. Timestamps are local wall-clock times without
a zone (``timestamp_ntz``); ids are ``bigint``.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
TS = TimestampNTZType()
STR = StringType()
BOOL = BooleanType()
DEC = DecimalType(18, 4)

OBSERVATIONS = ArrayType(
    StructType([StructField("concept_uuid", STR), StructField("value_json", STR)])
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


CONCEPT = _schema(
    ("uuid", STR), ("name", STR), ("data_type", STR), ("answers", ArrayType(STR)),
    ("is_voided", BOOL),
)

ADDRESS = _schema(
    ("id", ID), ("uuid", STR), ("type", STR), ("block", STR), ("gp", STR),
    ("village_hamlet", STR), ("project_block", STR), ("sector", STR), ("awc", STR),
    ("is_voided", BOOL), ("last_modified_date_time", TS),
)

INDIVIDUAL = _schema(
    ("id", ID), ("uuid", STR), ("first_name", STR), ("last_name", STR), ("gender", STR),
    ("date_of_birth", DateType()), ("address_id", ID), ("father_husband_name", STR),
    ("mother_name", STR), ("is_voided", BOOL), ("created_date_time", TS),
    ("last_modified_date_time", TS),
)

HOUSEHOLD = _schema(
    ("id", ID), ("uuid", STR), ("household_number", STR), ("awc_name", STR),
    ("is_voided", BOOL), ("last_modified_date_time", TS),
)

GROUP_SUBJECT = _schema(
    ("id", ID), ("group_subject_id", ID), ("member_subject_id", ID),
    ("membership_role", STR), ("is_voided", BOOL), ("last_modified_date_time", TS),
)

# Every stored version of households and memberships, one row for each.
HOUSEHOLD_HISTORY = _schema(
    ("id", ID), ("household_id", ID), ("awc_name", STR), ("is_voided", BOOL), ("last_modified_date_time", TS),
)

GROUP_SUBJECT_HISTORY = _schema(
    ("id", ID), ("membership_id", ID), ("group_subject_id", ID), ("member_subject_id", ID),
    ("is_voided", BOOL), ("last_modified_date_time", TS),
)

RELATIONSHIP_TYPE = _schema(("id", ID), ("name", STR), ("is_voided", BOOL))

RELATIONSHIP = _schema(
    ("id", ID), ("individual_a_id", ID), ("individual_b_id", ID),
    ("relationship_type_id", ID), ("is_voided", BOOL), ("last_modified_date_time", TS),
)

PROGRAM_ENROLMENT = _schema(
    ("id", ID), ("uuid", STR), ("individual_id", ID), ("program", STR),
    ("enrolment_date_time", TS), ("program_exit_date_time", TS), ("is_voided", BOOL),
    ("last_modified_date_time", TS), ("observations", OBSERVATIONS),
)

PROGRAM_ENCOUNTER = _schema(
    ("id", ID), ("uuid", STR), ("program_enrolment_id", ID), ("individual_id", ID),
    ("encounter_type", STR), ("earliest_visit_date_time", TS), ("max_visit_date_time", TS),
    ("encounter_date_time", TS), ("cancel_date_time", TS), ("is_voided", BOOL),
    ("last_modified_date_time", TS), ("observations", OBSERVATIONS),
)

# Yes/No survey answers of a growth visit, in report order.
GROWTH_ANSWERS = [
    "to_be_monitored_by_qrt", "going_to_ppk", "going_to_creche", "exclusively_breastfed",
    "currently_breastfed", "receiving_egg_from_awc", "receiving_thr_from_awc",
    "attended_vhnd_last_month", "enrolled_in_cmam", "availing_athr_under_cmam",
    "received_additional_thr_mspy",
]

CHILD_GROWTH_MONITORING = _schema(
    ("id", ID), ("individual_id", ID), ("program_enrolment_id", ID),
    ("earliest_visit_date_time", TS), ("encounter_date_time", TS), ("cancel_date_time", TS),
    ("is_voided", BOOL), ("last_modified_date_time", TS),
    ("weight_for_age_status", STR), ("weight_for_height_status", STR),
    ("height_for_age_status", STR), ("nutritional_status", STR), ("growth_faltering", STR),
    ("height", DEC), ("weight", DEC), ("treatment_advice", STR),
    ("days_attended_awc_last_month", DEC),
    *[(name, STR) for name in GROWTH_ANSWERS],
)

CHILD_NRC_ADMISSION = _schema(
    ("id", ID), ("uuid", STR), ("individual_id", ID), ("program_enrolment_id", ID),
    ("encounter_date_time", TS), ("admission_status", STR), ("is_voided", BOOL),
    ("last_modified_date_time", TS),
)

SOURCES: dict[str, StructType] = {
    "concept": CONCEPT,
    "address": ADDRESS,
    "individual": INDIVIDUAL,
    "household": HOUSEHOLD,
    "group_subject": GROUP_SUBJECT,
    "household_history": HOUSEHOLD_HISTORY,
    "group_subject_history": GROUP_SUBJECT_HISTORY,
    "individual_relationship_type": RELATIONSHIP_TYPE,
    "individual_relationship": RELATIONSHIP,
    "program_enrolment": PROGRAM_ENROLMENT,
    "program_encounter": PROGRAM_ENCOUNTER,
    "child_growth_monitoring": CHILD_GROWTH_MONITORING,
    "child_nrc_admission": CHILD_NRC_ADMISSION,
}

# The growth report: (column, Spark type, label in the written table), in report order.
# The labels are the report's published column headings, spelled exactly as its readers
# expect them (including their typos).
REPORT_COLUMNS: list[tuple[str, object, str]] = [
    ("project_block", STR, "Project/Block"),
    ("block", STR, "Block"),
    ("sector", STR, "Sector"),
    ("gp", STR, "GP"),
    ("awc", STR, "AWC"),
    ("village_hamlet", STR, "Village/Hamlet"),
    ("hh_id", ID, "HH ID"),
    ("beneficiary_id", ID, "Beneficiary ID"),
    ("child_name", STR, "Name of Child Benefeciaries"),
    ("date_of_birth", DateType(), "Date of Birth"),
    ("father_name", STR, "Father's name"),
    ("mother_name", STR, "Mother's Name"),
    ("date_of_measurement", DateType(), "Date of Measurement"),
    ("nutritional_status", STR, "Nutritional Status"),
    ("severely_underweight", STR, "Severely Underweight"),
    ("moderately_underweight", STR, "Moderately Underweight"),
    ("sam", STR, "SAM"),
    ("relapse", STR, "Is it a relapse child (Yes/No)"),
    ("to_be_monitored_by_qrt", STR, "To be monitored by QRT"),
    ("admitted_to_nrc_before", STR, "Was the child admitted to NRC before"),
    ("mam", STR, "MAM"),
    ("moderately_stunted", STR, "Moderately Stunted"),
    ("severely_stunted", STR, "Severely Stunted"),
    ("growth_falter_status", STR, "Growth Falter Status (GF-1/GF-2)"),
    ("height", DEC, "Height"),
    ("weight", DEC, "Weight"),
    ("going_to_ppk", STR, "Is the child going to PPK?"),
    ("going_to_creche", STR, "Is the child going to Creche?"),
    ("exclusively_breastfed", STR, "Is the child being currently exclusively breastfed?"),
    ("currently_breastfed", STR, "Is the child being currently breastfed?"),
    ("days_attended_awc_last_month", DEC, "Number of day attended AWC (last month)"),
    ("receiving_egg_from_awc", STR, "Is the child receiving egg from AWC"),
    ("receiving_thr_from_awc", STR, "Is the child receiving THR from AWC"),
    ("attended_vhnd_last_month", STR, "Did the child attended VHND last month"),
    ("treatment_advice", STR, "What is the treatment advise for the SAM/MAM/GF2 child?"),
    ("enrolled_in_cmam", STR, "Is the child enrolled in the CMAM program?"),
    ("availing_athr_under_cmam", STR,
     "Is the child availing benefits (ATHR) under the CMAM program?"),
    ("received_additional_thr_mspy", STR, "Did you receive additional THR (MSPY)?"),
    ("date_of_last_sam", DateType(), "Date of Last SAM"),
    ("date_of_last_mam", DateType(), "Date of Last MAM"),
]

REPORT_SCHEMA = StructType([StructField(c, t, True) for c, t, _ in REPORT_COLUMNS])
REPORT_NAMES = [c for c, _, _ in REPORT_COLUMNS]
REPORT_LABELS = {c: label for c, _, label in REPORT_COLUMNS}

# Column groups of the report, each written by one component.
IDENTITY_COLUMNS = ["child_name", "date_of_birth", "father_name", "mother_name"]
STATUS_DATE_COLUMNS = ["date_of_last_sam", "date_of_last_mam"]
FLAG_COLUMNS = [
    "severely_underweight", "moderately_underweight", "sam", "mam", "moderately_stunted",
    "severely_stunted",
]
MEASUREMENT_COLUMNS = [
    "date_of_measurement", "growth_falter_status", "height", "weight",
    "to_be_monitored_by_qrt", "going_to_ppk", "going_to_creche", "exclusively_breastfed",
    "currently_breastfed", "days_attended_awc_last_month", "receiving_egg_from_awc",
    "receiving_thr_from_awc", "attended_vhnd_last_month", "treatment_advice",
    "enrolled_in_cmam", "availing_athr_under_cmam", "received_additional_thr_mspy",
]
VILLAGE_COLUMNS = ["block", "gp", "village_hamlet"]
CENTRE_COLUMNS = ["hh_id", "project_block", "sector", "awc"]
GEOGRAPHY_COLUMNS = VILLAGE_COLUMNS + CENTRE_COLUMNS

PROPOSAL_SCHEMA = _schema(
    ("trigger_uuid", STR), ("enrolment_uuid", STR), ("name", STR), ("encounter_type", STR),
    ("earliest_date", TS), ("max_date", TS),
)
