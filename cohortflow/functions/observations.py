"""Decoding of observation lists: ``array<struct<concept_uuid, value_json>>``.

``value_json`` holds ``{"answer": v}`` where ``v`` is a number, a string, an answer-concept
uuid or an array of answer uuids. Jobs that decode everything join the entries to the concept
dictionary (``decoded_entries``), so its size does not matter. Rules that ask a few named questions
read them within the row (``Questions``), with no join.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def dedup_observations(obs: Column) -> Column:
    """Keep the last entry of each concept in a list; order is otherwise kept.

    An entry is dropped when a later entry of the same list names the same concept (the later
    one is the correction). Works within the row, so it costs no shuffle.
    """
    later = F.filter(
        obs,
        lambda x, i: ~F.exists(
            F.slice(obs, i + 2, F.greatest(F.size(obs) - i - 1, F.lit(1))),
            lambda y: y["concept_uuid"] == x["concept_uuid"],
        ) | (i + 1 == F.size(obs)),
    )
    # Few lists name a concept twice; comparing all entries is left to those.
    return F.when(F.size(F.array_distinct(obs["concept_uuid"])) == F.size(obs), obs).otherwise(later)


def _closed(value_json: Column) -> Column:
    """The text as the first of two list elements; the second holds the text's hash.

    A text that goes on after its object, or closes the list itself, cannot also give its own hash as
    the list's second and last element.
    """
    return F.concat(F.lit("["), value_json, F.lit(',{"end":'), F.xxhash64(value_json), F.lit("}]"))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def _answer(value_json: Column, kind: str) -> Column:
    """The answer of a strict JSON object."""
    parsed = F.from_json(_closed(value_json), f"ARRAY<STRUCT<answer: {kind}, end: BIGINT>>",
                         {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    return _let(parsed, lambda p: F.when(
        (F.size(p) == 2) & (F.get(p, 1)["end"] == F.xxhash64(value_json)), F.get(p, 0)["answer"]))


def answer_number(value_json: Column | str) -> Column:
    """The answer when it is a JSON number, else null (strings such as '12,5' or 'NA' too)."""
    value_json = F.col(value_json) if isinstance(value_json, str) else value_json
    return _let(_answer(value_json, "DOUBLE"), lambda n: F.when(F.abs(n) < F.lit(float("inf")), n))


def answer_text(value_json: Column) -> Column:
    """The answer as text, unchanged; arrays come back as their JSON text."""
    return _answer(value_json, "STRING")


def answer_uuids(value_json: Column) -> Column:
    """The answer as a list of uuids: an array as given, or a single uuid as one element."""
    one = _let(answer_text(value_json), lambda text: F.when(text.isNotNull(), F.array(text)))
    return F.when(value_json.contains("["), F.coalesce(_answer(value_json, "ARRAY<STRING>"), one)).otherwise(one)


def has_answer_key(value_json: Column | str) -> Column:
    """True when ``value_json`` is a JSON object with the key ``answer`` (its value may be null)."""
    value_json = F.col(value_json) if isinstance(value_json, str) else value_json
    part = lambda p, path, *kind: F.call_function("try_variant_get", p, F.lit(path), *map(F.lit, kind))
    return F.coalesce(_let(F.call_function("try_parse_json", _closed(value_json)), lambda p: (
        part(p, "$[0].answer").isNotNull() & part(p, "$[2]").isNull()
        & (part(p, "$[1].end", "bigint") == F.xxhash64(value_json)))), F.lit(False))


def decoded_entries(entries: DataFrame, keys: list[str], concepts: DataFrame) -> DataFrame:
    """Typed values of entries (``keys``, ``concept_uuid``, ``value_json``) whose concept is known.

    Adds the concept's name and type, and ``value_number``, ``value_text`` or ``value_coded``, whichever
    fits the type. Concepts and answers are found by joins. ``keys`` and ``concept_uuid`` must name an
    entry; only answers that are lists are taken apart and grouped again.
    """
    known = concepts.select(F.col("uuid").alias("concept_uuid"), F.col("name").alias("concept_name"), "data_type")
    answers = concepts.select(F.col("uuid").alias("answer_uuid"), F.col("name").alias("answer_name"))
    found = entries.join(known, "concept_uuid").select(*keys, "concept_uuid", "concept_name", "data_type", "value_json")
    value, kind = F.col("value_json"), F.col("data_type")
    listed = F.coalesce((kind == "Coded") & value.contains("["), F.lit(False))
    none = F.array().cast("array<string>")
    single = (found.filter(~listed).withColumn("answer", F.when(kind != "Numeric", answer_text(value)))
              .withColumn("answer_uuid", F.when(kind == "Coded", F.col("answer")))
              .join(answers, "answer_uuid", "left").select(
        *keys, "concept_uuid", "concept_name", "data_type",
        F.when(kind == "Numeric", answer_number(value)).alias("value_number"),
        F.when(kind == "Text", F.col("answer")).alias("value_text"),
        F.when(F.col("answer_name").isNotNull(), F.array("answer_name"))
        .when(F.col("answer_uuid").isNotNull(), none).alias("value_coded")))
    several = found.filter(listed).withColumn("uuids", answer_uuids(value)).select(
        *keys, "concept_uuid", "concept_name", "data_type", F.col("uuids").isNotNull().alias("readable"),
        F.posexplode_outer("uuids").alias("place", "answer_uuid"))
    names = F.array_sort(F.collect_list(F.when(F.col("answer_name").isNotNull(), F.struct("place", "answer_name"))))
    several = several.join(answers, "answer_uuid", "left").groupBy(
        *keys, "concept_uuid", "concept_name", "data_type", "readable").agg(names.alias("names")).select(
        *keys, "concept_uuid", "concept_name", "data_type", F.lit(None).cast("double").alias("value_number"),
        F.lit(None).cast("string").alias("value_text"),
        F.when(F.col("readable"), F.col("names")["answer_name"]).alias("value_coded"))
    return single.unionByName(several)


@dataclass
class Questions:
    """A few named questions of the concept dictionary, with the names of the answers they list."""

    uuids: dict[str, list[str]]          # question name -> uuids of the concepts with this name
    types: dict[str, str]                # question name -> data type
    answers: dict[str, str]              # answer uuid -> name

    @classmethod
    def from_frame(cls, concept: DataFrame, *names: str) -> "Questions":
        """Reads the named questions only. A name that no concept has is taken as a uuid.

        If a coded question lists no answers, any answer of the dictionary can be one of its.
        """
        rows = concept.filter(F.col("name").isin(*names) | F.col("uuid").isin(*names)).select(
            "uuid", "name", "data_type", "answers")
        asked = rows.collect()
        listed = rows.select(F.explode("answers").alias("uuid"))
        if any(r["data_type"] == "Coded" and not r["answers"] for r in asked):
            listed = listed.unionByName(concept.filter("data_type = 'NA'").select("uuid"))
        answers = concept.join(listed, "uuid", "left_semi").select("uuid", "name").collect()
        uuids = {n: sorted(r["uuid"] for r in asked if r["name"] == n) or [n] for n in names}
        types = {r["uuid"]: r["data_type"] for r in asked}
        return cls(uuids, {n: types.get(u[0]) for n, u in uuids.items()}, {r["uuid"]: r["name"] for r in answers})

    def answer_names(self, uuids: Column) -> Column:
        """Names of the answer uuids, in list order; those that no question lists are dropped."""
        if not self.answers:
            return F.when(uuids.isNotNull(), F.array().cast("array<string>"))
        names = F.create_map(*[F.lit(x) for pair in sorted(self.answers.items()) for x in pair])
        return F.transform(F.filter(uuids, lambda u: F.map_contains_key(names, u)), lambda u: names[u])

    def asked(self, obs: Column) -> Column:
        """The entries for these questions only, in list order."""
        uuids = sorted({u for found in self.uuids.values() for u in found})
        return F.filter(obs, lambda x: x["concept_uuid"].isin(uuids))

    def entry_for(self, obs: Column, question: str) -> Column:
        """``value_json`` of the last entry for a question."""
        hits = F.filter(obs, lambda x: x["concept_uuid"].isin(self.uuids[question]))
        return F.try_element_at(hits, F.lit(-1))["value_json"]

    def number(self, obs: Column, question: str) -> Column:
        return answer_number(self.entry_for(obs, question))

    def text(self, obs: Column, question: str) -> Column:
        return answer_text(self.entry_for(obs, question))

    def coded(self, obs: Column, question: str) -> Column:
        return self.answer_names(answer_uuids(self.entry_for(obs, question)))

    def typed_value(self, obs: Column, question: str) -> tuple[Column, Column, Column]:
        """(number, text, coded names) of a question, each null unless it fits the question's type."""
        kind = self.types[question]
        return (self.number(obs, question) if kind == "Numeric" else F.lit(None).cast("double"),
                self.text(obs, question) if kind == "Text" else F.lit(None).cast("string"),
                self.coded(obs, question) if kind == "Coded" else F.lit(None).cast("array<string>"))
