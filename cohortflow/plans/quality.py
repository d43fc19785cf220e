"""Data-quality jobs: observation profiles, reference integrity and visit validation.

Validation routes each visit row to a clean table (one copy per id) or a quarantine table with
its problems, and writes counts per problem. Every check is a column expression or a keyed
join, so validation is one pass over the visits plus joins to the enrolment table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.functions.observations import answer_number, has_answer_key
from cohortflow.functions.predicates import completed, flag
from cohortflow.session import new_run_dir, stored
from cohortflow.sources.tables import Tables

# Visit types and the programme each belongs to, as the forms define them.
TYPE_PROGRAM = {
    "Growth Monitoring": "Child",
    "QRT Child": "Child",
    "Child Home Visit": "Child",
    "ANC": "Pregnancy",
    "QRT PW": "Pregnancy",
    "PW Home Visit": "Pregnancy",
    "Delivery": "Pregnancy",
}

# Problems, in the order they are reported.
PROBLEMS = [
    "repeated_row", "unknown_enrolment", "individual_mismatch", "type_not_in_program",
    "null_observations", "unknown_concept", "repeated_concept", "malformed_value",
    "non_numeric_value", "completed_and_cancelled",
]
# Those found in single entries of a visit's observations.
ENTRY_PROBLEMS = ["unknown_concept", "malformed_value", "non_numeric_value"]
# Problems that do not keep a row out of the clean table: copies are cleaned by keeping one,
# and a repeated concept is resolved by keeping its last entry.
NON_BLOCKING = {"repeated_row", "repeated_concept"}


def observation_profile(encounters: DataFrame, concepts: DataFrame) -> DataFrame:
    """Per concept used in visit observations: entries, visits, unparseable, range, values.

    Answers recur, so equal ones are counted first and each different one is read once.
    """
    obs = F.col("observations")
    # Of the entries for one concept in a list the first stands for the visit.
    first = F.transform(obs, lambda o, i: (i == 0) | ~F.exists(
        F.slice(obs, 1, i), lambda x: x["concept_uuid"].eqNullSafe(o["concept_uuid"])))
    first = F.when(F.size(F.array_distinct(obs["concept_uuid"])) == F.size(obs),
                   F.array_repeat(F.lit(True), F.size(obs))).otherwise(first)
    e = (encounters.select("id", "observations").dropDuplicates(["id"])
         .select(F.explode(F.arrays_zip(obs["concept_uuid"].alias("concept_uuid"),
                                        obs["value_json"].alias("value_json"), first.alias("first"))).alias("e"))
         .select("e.*"))
    values = e.groupBy("concept_uuid", "value_json").agg(
        F.count(F.lit(1)).alias("entries"), F.count_if("first").alias("encounters"))
    num = answer_number(F.col("value_json"))
    names = concepts.select(F.col("uuid").alias("concept_uuid"), F.col("name").alias("concept_name"))
    profile = values.groupBy("concept_uuid").agg(
        F.sum("entries").alias("entries"), F.sum("encounters").alias("encounters"),
        F.sum(F.when(has_answer_key(F.col("value_json")), 0).otherwise(F.col("entries"))).alias("unparseable"),
        F.min(num).alias("min_number"), F.max(num).alias("max_number"),
        F.count("value_json").alias("distinct_values"))
    return profile.join(names, "concept_uuid", "left").select(
        "concept_uuid", "concept_name", "entries", "encounters", "unparseable", "min_number", "max_number",
        "distinct_values")


def reference_integrity_check(t: Tables) -> DataFrame:
    """Per reference 'table.column': non-null rows and rows whose value has no target row."""
    refs = [
        ("individual", "address_id", "address", "id"),
        ("program_enrolment", "individual_id", "individual", "id"),
        ("program_encounter", "individual_id", "individual", "id"),
        ("child_nrc_admission", "individual_id", "individual", "id"),
        ("group_subject", "member_subject_id", "individual", "id"),
        ("individual_relationship", "individual_a_id", "individual", "id"),
        ("individual_relationship", "individual_b_id", "individual", "id"),
        ("program_encounter", "program_enrolment_id", "program_enrolment", "id"),
        ("child_growth_monitoring", "program_enrolment_id", "program_enrolment", "id"),
        ("group_subject", "group_subject_id", "household", "id"),
        ("household", "awc_name", "address", "uuid"),
        ("individual_relationship", "relationship_type_id", "individual_relationship_type", "id"),
    ]
    parts = []
    for src, col, dst, key in refs:
        values = t[src].select(F.col(col).alias("v")).filter(F.col("v").isNotNull())
        targets = t[dst].select(F.col(key).alias("v")).distinct().withColumn("found", F.lit(True))
        j = values.join(targets, "v", "left")
        parts.append(j.agg(F.count(F.lit(1)).alias("non_null_rows"),
                           F.count(F.when(F.col("found").isNull(), 1)).alias("unresolved_rows"))
                     .select(F.lit(f"{src}.{col}").alias("reference"), "non_null_rows",
                             "unresolved_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def encounter_problems(encounters: DataFrame, enrolments: DataFrame, concepts: DataFrame,
                       earlier: DataFrame | None = None) -> DataFrame:
    """Per visit id its ``copies``, the array ``problems`` of problem names found, and ``old``.

    ``old`` is true for ids that ``earlier`` holds too; those count as one more copy. Only ids and what
    was found about them are shuffled, never the observations, as rows with one id are copies.
    """
    rows = encounters.filter("id is not null")
    found = visit_problems(rows, enrolments).unionByName(entry_problems(rows, concepts), allowMissingColumns=True)
    if earlier is not None:
        found = found.unionByName(earlier.select("id", F.lit(True).alias("old")), allowMissingColumns=True)
    else:
        found = found.withColumn("old", F.lit(None).cast("boolean"))
    seen = found.groupBy("id").agg(
        F.count("row").alias("rows"), flag(F.bool_or("old")).alias("old"),
        *[flag(F.bool_or(p)).alias(p) for p in PROBLEMS if p != "repeated_row"]).filter("rows > 0")
    seen = seen.withColumn("copies", F.col("rows") + F.col("old").cast("int")).withColumn(
        "repeated_row", F.col("copies") > 1)
    return seen.select("id", "copies", "old", F.array_compact(F.array(*[
        F.when(F.col(p), F.lit(p)) for p in PROBLEMS])).alias("problems"))


def visit_problems(rows: DataFrame, enrolments: DataFrame) -> DataFrame:
    """Per visit row its problems other than those of single entries, each a boolean column."""
    obs = F.col("observations")
    rows = rows.select(
        "id", "program_enrolment_id", "individual_id", "encounter_type", obs.isNull().alias("null_observations"),
        (F.size(obs) > F.size(F.array_distinct(obs["concept_uuid"]))).alias("repeated_concept"),
        (completed() & F.col("cancel_date_time").isNotNull()).alias("completed_and_cancelled"))
    enr = enrolments.select(F.col("id").alias("program_enrolment_id"),
                            F.col("individual_id").alias("enrolment_person"),
                            F.col("program").alias("enrolment_program"), F.lit(True).alias("known"))
    required = F.create_map(*[x for k, v in TYPE_PROGRAM.items() for x in (F.lit(k), F.lit(v))])
    need = F.try_element_at(required, F.col("encounter_type"))
    known = flag(F.col("known"))
    return rows.join(enr, "program_enrolment_id", "left").select(
        "id", F.lit(1).alias("row"), (~known).alias("unknown_enrolment"),
        (known & ~F.col("individual_id").eqNullSafe(F.col("enrolment_person"))).alias("individual_mismatch"),
        (known & need.isNotNull() & ~F.col("enrolment_program").eqNullSafe(need)).alias("type_not_in_program"),
        "null_observations", "repeated_concept", "completed_and_cancelled")


def entry_problems(rows: DataFrame, concepts: DataFrame) -> DataFrame:
    """Per entry of a visit's observations, whether it has each of ``ENTRY_PROBLEMS``."""
    known = concepts.select(F.col("uuid").alias("concept_uuid"), "data_type")
    entries = rows.select("id", F.inline("observations")).join(known, "concept_uuid", "left")
    entries = entries.select("id", "data_type", has_answer_key(F.col("value_json")).alias("readable"), F.when(
        F.col("data_type") == "Numeric", answer_number(F.col("value_json"))).alias("n"))
    return entries.select(
        "id", F.col("data_type").isNull().alias("unknown_concept"), (~F.col("readable")).alias("malformed_value"),
        ((F.col("data_type") == "Numeric") & F.col("readable") & F.col("n").isNull()).alias("non_numeric_value"))


def clean_visits(encounters: DataFrame, found: DataFrame) -> DataFrame:
    """One copy of each visit without a blocking problem that is not ``old``.

    ``found`` holds the rows of ``encounter_problems`` with problems. All other visits pass as they are, so
    only repeated ones are grouped.
    """
    again = found.filter(~_blocking() & ~F.col("old"))
    rows = encounters.filter("id is not null")
    return rows.join(found.select("id"), "id", "left_anti").select(*encounters.columns).unionByName(
        rows.join(again.select("id"), "id", "left_semi").dropDuplicates(["id"]).select(*encounters.columns))


def quarantined_visits(encounters: DataFrame, found: DataFrame) -> DataFrame:
    """One copy of each visit with a blocking problem that is not ``old``, with its ``problems``."""
    held = found.filter(_blocking() & ~F.col("old")).select("id", "problems")
    return encounters.join(held, "id").dropDuplicates(["id"]).select(*encounters.columns, "problems")


def _blocking() -> Column:
    return F.size(F.filter("problems", lambda p: ~p.isin(list(NON_BLOCKING)))) > 0


def validate_encounters(encounters: DataFrame, enrolments: DataFrame, concepts: DataFrame,
                        out_dir: str | None = None) -> DataFrame:
    """(id, problem) for every problem found; optionally writes the clean, quarantine and
    count tables under ``out_dir``."""
    found = encounter_problems(encounters, enrolments, concepts).filter(F.size("problems") > 0)
    if out_dir is not None:
        found = stored(found, "visit_problems")
    pairs = found.select("id", F.explode("problems").alias("problem"))
    if out_dir is not None:
        clean_visits(encounters, found).write.mode("overwrite").parquet(f"{out_dir}/validated")
        quarantined_visits(encounters, found).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
        pairs.write.mode("overwrite").parquet(f"{out_dir}/problems")
        pairs = pairs.sparkSession.read.parquet(f"{out_dir}/problems")
        pairs.groupBy("problem").agg(F.count(F.lit(1)).alias("rows")) \
            .write.mode("overwrite").parquet(f"{out_dir}/problem_counts")
    return pairs


# --------------------------------------------------------------------------- jobs (spark, dir)

def observation_profile_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = Tables(spark, sf_dir)
    return observation_profile(t.program_encounter, t.concept)


def reference_integrity_check_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reference_integrity_check(Tables(spark, sf_dir))


def validate_encounters_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate all visits, writing the clean, quarantine and count tables to a fresh folder."""
    t = Tables(spark, sf_dir)
    out = new_run_dir(spark, "validate_encounters")
    return validate_encounters(t.program_encounter, t.program_enrolment, t.concept, out)
