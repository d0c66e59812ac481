"""Bulk property lookups against current entities.

A request names an entity id and a property as a client typed it.  The
answer is the attribute whose key equals the name exactly, else the first
attribute in document order whose normalised key equals the lower-cased
name.  Requests are reduced to distinct (oid, pid) pairs before any join, so
a pair asked a million times is resolved once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.functions.json_values import attribute_time, json_member
from sitepulse.functions.keys import normalize_key
from sitepulse.functions.times import parse_event_time, utc_date
from sitepulse.operators.entities import RESERVED_KEYS, valid_lines
from sitepulse.operators.joins import join_small

OK = "ok"
ENTITY_NOT_FOUND = "entity_not_found"
PROPERTY_NOT_FOUND = "property_not_found"


def distinct_requests(requests: DataFrame) -> DataFrame:
    """Requests reduced to distinct (oid, pid) pairs."""
    return requests.select("oid", "pid").distinct()


def match_property(doc_map, pid) -> Column:
    """The entry of an entity that answers a property name, null when none does."""
    answers = F.filter(F.map_entries(doc_map), lambda e: ~e["key"].isin(*RESERVED_KEYS) & (
        (e["key"] == pid) | (normalize_key(e["key"]) == F.lower(pid))))
    return F.coalesce(F.get(F.filter(answers, lambda e: e["key"] == pid), F.lit(0)), F.get(answers, F.lit(0)))


def with_answer(held: DataFrame) -> DataFrame:
    """Replace the entity (``doc_map``, null when unknown) held against each ``pid`` by status and answer."""
    entry = F.col("entry")
    status = (F.when(F.col("doc_map").isNull(), F.lit(ENTITY_NOT_FOUND))
              .when(entry.isNull(), F.lit(PROPERTY_NOT_FOUND)).otherwise(F.lit(OK)))
    return (held.withColumn("entry", match_property(F.col("doc_map"), F.col("pid")))
            .select(*[c for c in held.columns if c != "doc_map"], status.alias("status"),
                    entry["key"].alias("matched_key"),
                    F.to_json(json_member(entry["value"], "$.value")).alias("value_json"),
                    F.when(entry.isNotNull(), attribute_time(entry["value"])).alias("timestamp")))


def request_statuses(entities: DataFrame, requests: DataFrame) -> DataFrame:
    """One row per distinct (oid, pid): status plus the answer when resolved."""
    return with_answer(distinct_requests(requests).join(entities.select("oid", "doc_map"), "oid", "left")
                       .select("oid", "pid", "doc_map"))


def resolve(entities: DataFrame, requests: DataFrame) -> DataFrame:
    """The attribute answering each distinct resolvable (oid, pid).

    Columns: oid, pid, matched_key, value_json, timestamp.
    """
    return request_statuses(entities, requests).where(F.col("status") == OK).drop("status")


def unresolved(entities: DataFrame, requests: DataFrame) -> DataFrame:
    """Distinct (oid, pid) requests without an answer, with the reason."""
    return request_statuses(entities, requests).where(F.col("status") != OK).select("oid", "pid", "status")


def answer_requests(entities: DataFrame, requests: DataFrame) -> DataFrame:
    """Each request with its status and answer.

    The per-pair answers are joined back to the requests; the answers table
    is broadcast when its size allows, so a hot pair on the request side
    needs no shuffle.
    """
    statuses = request_statuses(entities, requests)
    answered = join_small(requests.select("request_id", "oid", "pid"), statuses, ["oid", "pid"],
                          how="left", name="lookup-answers")
    return answered.select("request_id", "oid", "pid", "status", "matched_key", "value_json",
                           "timestamp")


def answers_at_request_time(lines: DataFrame, requests: DataFrame) -> DataFrame:
    """Each request answered from the latest export taken until then, with the ages of export and value.

    An entity's export times are kept as one list for each day, with the last
    time before that day.  Requests look their time up in these lists, so they are
    neither sorted nor gathered by entity.  What is asked many times of one
    export is answered once.
    """
    exports = (valid_lines(lines).groupBy("oid", "fetched_at")
               .agg(F.max_by(F.struct("doc_map"), "fetched_at").alias("e")).select("oid", "fetched_at", "e.doc_map"))
    asked = requests.select("request_id", "oid", "pid", "requested_at", utc_date("requested_at").alias("day"))
    taken = (valid_lines(lines).groupBy("oid", utc_date("fetched_at").alias("day"))
             .agg(F.collect_set("fetched_at").alias("times"), F.max("fetched_at").alias("latest")))
    days = taken.unionByName(asked.select("oid", "day").distinct(), allowMissingColumns=True).groupBy("oid", "day").agg(
        F.any_value("times", ignoreNulls=True).alias("times"), F.max("latest").alias("latest"))
    earlier = Window.partitionBy("oid").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("oid", "day", "times", F.max("latest").over(earlier).alias("earlier"))
    same_day = F.array_max(F.filter("times", lambda t: t <= F.col("requested_at")))
    found = join_small(asked, days, ["oid", "day"], name="export-times").select(
        "request_id", "oid", "pid", "requested_at", F.coalesce(same_day, "earlier").alias("fetched_at"))
    distinct = found.select("oid", "pid", "fetched_at").distinct()
    answers = with_answer(distinct.join(exports, ["oid", "fetched_at"], "left").select("oid", "pid", "fetched_at", "doc_map"))
    answers = join_small(found, answers, ["oid", "pid", "fetched_at"], name="answers")

    def age(since) -> Column:
        return (F.unix_micros("requested_at") - F.unix_micros(since)) / 1e6

    return answers.select("request_id", "oid", "pid", "requested_at", "status", "matched_key", "value_json", "timestamp",
                          "fetched_at", age(F.col("fetched_at")).alias("export_age_seconds"),
                          age(parse_event_time("timestamp")).alias("value_age_seconds"))


def hit_rate_by_property(answers: DataFrame) -> DataFrame:
    """Per requested name: requests, answered and not found by reason."""
    return answers.groupBy("pid").agg(
        F.count("*").alias("n_requests"),
        F.count_if(F.col("status") == OK).alias("n_ok"),
        F.count_if(F.col("status") == PROPERTY_NOT_FOUND).alias("n_property_not_found"),
        F.count_if(F.col("status") == ENTITY_NOT_FOUND).alias("n_entity_not_found"),
    )


def lookup_entities(entities: DataFrame, requests: DataFrame) -> DataFrame:
    """Current entities asked for by exact id, each once."""
    return entities.join(requests.select("oid").distinct(), "oid", "left_semi")


def normalized_keys(attributes: DataFrame) -> DataFrame:
    """Each distinct attribute key with its normalised form."""
    keys = attributes.select("key").distinct()
    return keys.select("key", normalize_key(F.col("key")).alias("normalized"))
