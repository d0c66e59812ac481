"""Jobs over the broker's entity exports: current entities, descriptions, lookups.

Current state is one line per entity id, the latest export.  All jobs build
on :func:`current` so a whole-fleet listing, a lookup batch and a registry
check read the exports the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.operators import entities as ent
from sitepulse.operators import lookups, registry
from sitepulse.session import state_path, work_path
from sitepulse.sinks.adapter import write_adapter_documents as _write_docs
from sitepulse.sinks.tables import read_back, write_table
from sitepulse.sources.tables import read_table

DEFAULT_ADAPTER_ID = "SmartBuilding-adapter"


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "entity_docs")


def current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current entities: the latest valid export line per id, parsed."""
    return ent.current_entities(_lines(spark, data_dir))


def _attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ent.entity_attributes(current(spark, data_dir))


def load_entities(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Every valid export line as fixed entity columns; invalid lines go to quarantine."""
    quarantine = quarantine or work_path(spark, "entity_quarantine", data_dir)
    lines = _lines(spark, data_dir)
    write_table(ent.invalid_lines(lines), quarantine)
    return ent.entity_columns(ent.valid_lines(lines))


def entity_snapshot_upsert(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Merge the exports into a persistent current-state table and return it."""
    from sitepulse.sinks.snapshots import upsert_entities
    target = target or state_path(spark, "entity_snapshot", data_dir)
    return upsert_entities(spark, _lines(spark, data_dir), target)


def entity_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every attribute change between consecutive exports of each entity."""
    return ent.attribute_history(_lines(spark, data_dir))


def entity_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ids of valid entity lines, as the adapter registers them at start."""
    return ent.entity_ids(_lines(spark, data_dir))


def entity_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current entity's attributes in document order, with kind, value JSON and times."""
    return _attributes(spark, data_dir).select(
        "oid", "pos", "key", "kind", "value_json", "observed_at", "modified_at", "created_at")


def attribute_value_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """The declared data type (integer, double, boolean, string) of each Property value."""
    return ent.attribute_value_types(_attributes(spark, data_dir))


def attribute_descriptors(spark: SparkSession, data_dir: str) -> DataFrame:
    """One property descriptor per Property attribute, as a thing description lists it."""
    return ent.attribute_descriptors(_attributes(spark, data_dir))


def attribute_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """The time reported for each attribute: observed, else modified, else created, else ''."""
    return ent.attribute_times(_attributes(spark, data_dir))


def gps_descriptors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longitude and latitude descriptors of current entities with a location point."""
    return ent.gps_descriptors(current(spark, data_dir))


def entity_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Building space, city and country of each current entity."""
    return ent.entity_locations(current(spark, data_dir))


def thing_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One thing description per current entity: identity, locations and descriptors."""
    return ent.thing_descriptions(current(spark, data_dir))


def publish_thing_descriptions(spark: SparkSession, data_dir: str, output: str | None = None,
                               adapter_id: str = DEFAULT_ADAPTER_ID) -> DataFrame:
    """The adapter listing: quarantine bad lines, describe every current entity, write the document."""
    output = output or work_path(spark, "publish_thing_descriptions", data_dir)
    lines = _lines(spark, data_dir)
    write_table(ent.invalid_lines(lines), f"{output}/quarantine")
    things = ent.thing_descriptions(ent.current_entities(lines))
    _write_docs(things, f"{output}/documents", adapter_id=adapter_id)
    return things.select(F.lit(adapter_id).alias("adapter_id"), *things.columns)


def write_adapter_documents(spark: SparkSession, data_dir: str, buckets: int = 8,
                            output: str | None = None,
                            adapter_id: str = DEFAULT_ADAPTER_ID) -> DataFrame:
    """Write the thing descriptions as one adapter document per bucket; count per bucket."""
    output = output or work_path(spark, "adapter_documents", data_dir, f"b{buckets}")
    lines = _lines(spark, data_dir)
    things = ent.thing_descriptions(ent.current_entities(lines))
    return _write_docs(things, output, adapter_id=adapter_id, buckets=buckets)


# ---------------------------------------------------------------- lookups

def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lookup_requests")


def lookup_entities_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current entities asked for by a batch of requests, by exact id, each once."""
    found = lookups.lookup_entities(current(spark, data_dir), _requests(spark, data_dir))
    return found.select("oid", ent.entity_type(F.col("doc_map")).alias("entity_type"),
                        ent.entity_name(F.col("doc_map")).alias("name"), "fetched_at")


def resolve_property_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The attribute answering each distinct requested (entity, property name)."""
    return lookups.resolve(current(spark, data_dir), _requests(spark, data_dir))


def unresolved_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct requests without an answer: unknown entity or unknown property."""
    return lookups.unresolved(current(spark, data_dir), _requests(spark, data_dir))


def answer_property_lookups(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Answer a batch of property requests and write the answers as a table."""
    output = output or work_path(spark, "lookup_answers", data_dir)
    answers = lookups.answer_requests(current(spark, data_dir), _requests(spark, data_dir))
    write_table(answers, output)
    return read_back(spark, output, answers.schema)


def lookup_hit_rate_by_property(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per requested property name: requests answered and not found, by reason."""
    answers = lookups.answer_requests(current(spark, data_dir), _requests(spark, data_dir))
    return lookups.hit_rate_by_property(answers)


def lookup_answer_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request answered from the export current at its time, with that answer's age."""
    return lookups.answers_at_request_time(_lines(spark, data_dir), _requests(spark, data_dir))


def normalize_attribute_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised form of every attribute key seen in any valid export line."""
    return lookups.normalized_keys(ent.entity_attributes(ent.valid_lines(_lines(spark, data_dir))))


def registry_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered things against current entities: both, unregistered or orphan, and unknown pids."""
    entities = current(spark, data_dir)
    things = read_table(spark, data_dir, "registered_things")
    return registry.registry_drift(things, entities, ent.entity_attributes(entities))
