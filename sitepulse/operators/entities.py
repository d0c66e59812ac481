"""NGSI-LD entity exports: parsing, current state, attributes and thing descriptions.

Each export line is parsed once into ``map<string, variant>``, which keeps the
keys in document order (the order decides which attribute answers a loose
lookup and the order of descriptors) and keeps every value's JSON type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitepulse.functions.json_values import (attribute_time, json_member, json_number, json_string, parse_json_object,
                                             value_type)

RESERVED_KEYS = ("id", "type", "createdAt")
HREF = "/objects/{oid}/properties/{pid}"

# The fixed site of the adapter: location type, label and id of the city and
# country levels of every thing description.
DEFAULT_SITE = (
    ("s4bldg:BuildingSpace", "Office", None),
    ("s4city:City", "Toulouse", None),
    ("s4city:Country", "France", "http://dbpedia.org/resource/France"),
)
# Static GPS descriptors: pid, monitors, output field name.
GPS_DESCRIPTORS = (
    ("longitude", "adapters:GPSLongitude", "longitude_value"),
    ("latitude", "adapters:GPSLatitude", "latitude_value"),
)


def parse_entity_lines(lines: DataFrame) -> DataFrame:
    """Parse export lines into ``doc_map``; ``oid`` is null for an invalid line.

    A line is valid when it is one JSON object with a text ``id`` and nothing after it.
    """
    return (lines.withColumn("doc_map", parse_json_object("doc"))
            .withColumn("oid", json_string(F.col("doc_map")["id"])))


def valid_lines(lines: DataFrame) -> DataFrame:
    """Export lines that parse as a JSON object with a text id."""
    return parse_entity_lines(lines).where(F.col("oid").isNotNull())


def invalid_lines(lines: DataFrame) -> DataFrame:
    """Lines that are not a JSON object with a text id, for quarantine."""
    return parse_entity_lines(lines).where(F.col("oid").isNull()).select("doc", "fetched_at")


def entity_type(doc_map: Column) -> Column:
    """The entity's ``type`` when it is text."""
    return json_string(doc_map["type"])


def entity_ids(lines: DataFrame) -> DataFrame:
    """The registry of known entity ids: distinct ids of valid export lines."""
    return valid_lines(lines).select("oid").distinct()


def entity_name(doc_map: Column) -> Column:
    """The name as text, or ``name.value`` when name is a property object."""
    name = doc_map["name"]
    return F.coalesce(json_string(name), json_string(json_member(name, "$.value")))


def entity_columns(parsed: DataFrame) -> DataFrame:
    """Fixed entity columns of parsed lines."""
    m = F.col("doc_map")
    coords = json_member(m["location"], "$.value.coordinates")
    return parsed.select(
        "oid",
        json_string(m["type"]).alias("entity_type"),
        entity_name(m).alias("name"),
        json_string(json_member(m["containedIn"], "$.object")).alias("contained_in"),
        json_number(json_member(coords, "$[0]")).alias("longitude"),
        json_number(json_member(coords, "$[1]")).alias("latitude"),
        F.size(m).alias("n_keys"),
        "fetched_at",
    )


def current_entities(lines: DataFrame) -> DataFrame:
    """One parsed line per entity id: the latest export (ties: any one).

    ``max_by`` is a partial aggregate, so older copies are dropped on the map
    side before the shuffle on ``oid``; only the parsed document travels, not
    the raw text as well.  Columns: oid, fetched_at, doc_map.
    """
    latest = (valid_lines(lines).groupBy("oid")
              .agg(F.max_by(F.struct("fetched_at", "doc_map"), F.col("fetched_at")).alias("e")))
    return latest.select("oid", "e.fetched_at", "e.doc_map")


def entity_attributes(entities: DataFrame) -> DataFrame:
    """One row per top-level key except id, type and createdAt, with its position.

    Columns: oid, pos, key, attr (variant), kind, value (variant), value_json,
    observed_at, modified_at, created_at.
    """
    exploded = entities.select("oid", F.posexplode("doc_map").alias("pos", "key", "attr"))
    attr = F.col("attr")
    value = json_member(attr, "$.value")
    return (exploded.where(~F.col("key").isin(*RESERVED_KEYS))
            .select("oid", F.col("pos").cast("int").alias("pos"), "key", "attr",
                    json_string(json_member(attr, "$.type")).alias("kind"),
                    value.alias("value"),
                    F.to_json(value).alias("value_json"),
                    F.try_variant_get(attr, "$.observedAt", "string").alias("observed_at"),
                    F.try_variant_get(attr, "$.modifiedAt", "string").alias("modified_at"),
                    F.try_variant_get(attr, "$.createdAt", "string").alias("created_at")))


def attribute_times(attributes: DataFrame) -> DataFrame:
    """The reported time of each attribute (observed, modified, created, else '')."""
    return attributes.select("oid", "pos", "key", attribute_time("attr").alias("timestamp"))


def attribute_value_types(attributes: DataFrame) -> DataFrame:
    """The declared data type of each ``Property`` attribute's value."""
    return (attributes.where(F.col("kind") == "Property")
            .select("oid", "pos", "key", value_type("value").alias("value_type")))


def attribute_descriptors(attributes: DataFrame) -> DataFrame:
    """One property descriptor per ``Property`` attribute."""
    return (attributes.where(F.col("kind") == "Property")
            .select("oid", "pos", F.col("key").alias("pid"), F.col("key").alias("monitors"),
                    F.lit(HREF).alias("href"), F.lit("object").alias("output_type"),
                    value_type("value").alias("value_type")))


def coordinates(doc_map: Column) -> tuple[Column, Column]:
    """Longitude and latitude of ``location.value.coordinates`` when both are numbers."""
    coords = json_member(doc_map["location"], "$.value.coordinates")
    return json_number(json_member(coords, "$[0]")), json_number(json_member(coords, "$[1]"))


def gps_descriptors(entities: DataFrame) -> DataFrame:
    """Longitude then latitude descriptors of entities with a two-number location."""
    lon, lat = coordinates(F.col("doc_map"))
    rows = F.array(*[F.struct(F.lit(p).alias("pid"), F.lit(m).alias("monitors"),
                              F.lit(f).alias("field_name"), c.alias("static_value"))
                     for (p, m, f), c in zip(GPS_DESCRIPTORS, (lon, lat))])
    return (entities.where(lon.isNotNull() & lat.isNotNull())
            .select("oid", F.posexplode(rows).alias("pos", "d"))
            .select("oid", F.col("pos").cast("int").alias("pos"), "d.*"))


def located_in(doc_map: Column, site=DEFAULT_SITE) -> Column:
    """The three location levels: building space (from containedIn), city, country."""
    building = json_string(json_member(doc_map["containedIn"], "$.object"))
    levels = []
    for i, (ltype, label, lid) in enumerate(site):
        location_id = building if i == 0 else F.lit(lid).cast("string")
        levels.append(F.struct(F.lit(ltype).alias("location_type"), F.lit(label).alias("label"),
                               location_id.alias("location_id")))
    return F.array(*levels)


def entity_locations(entities: DataFrame, site=DEFAULT_SITE) -> DataFrame:
    """Three location rows per entity: building space, city, country."""
    return (entities.select("oid", F.posexplode(located_in(F.col("doc_map"), site)).alias("pos", "l"))
            .select("oid", F.col("pos").cast("int").alias("pos"), "l.*"))


def _descriptor(pid, monitors, vtype, static) -> Column:
    return F.struct(pid.alias("pid"), monitors.alias("monitors"), F.lit(HREF).alias("href"),
                    vtype.alias("value_type"), static.cast("double").alias("static_value"))


def thing_descriptions(entities: DataFrame, site=DEFAULT_SITE) -> DataFrame:
    """One thing description per entity, built row-wise with array functions (no shuffle).

    Properties list the ``Property`` attributes in document order, then the
    longitude and latitude descriptors when the entity has a location point.
    """
    m = F.col("doc_map")
    attrs = F.filter(F.map_entries(m), lambda e: (~e["key"].isin(*RESERVED_KEYS))
                     & F.coalesce(json_string(json_member(e["value"], "$.type")) == "Property", F.lit(False)))
    attr_desc = F.transform(attrs, lambda e: _descriptor(
        e["key"], e["key"], value_type(json_member(e["value"], "$.value")), F.lit(None)))
    lon, lat = coordinates(m)
    gps = F.when(lon.isNotNull() & lat.isNotNull(), F.array(*[
        _descriptor(F.lit(p), F.lit(mon), F.lit("double"), c)
        for (p, mon, _), c in zip(GPS_DESCRIPTORS, (lon, lat))])).otherwise(F.array().cast(
            "array<struct<pid:string,monitors:string,href:string,value_type:string,static_value:double>>"))
    return entities.select(
        "oid", entity_name(m).alias("name"), F.lit("core:Device").alias("type"),
        F.lit("0.1").alias("version"), located_in(m, site).alias("located_in"),
        F.array().cast("array<string>").alias("actions"), F.array().cast("array<string>").alias("events"),
        F.concat(attr_desc, gps).alias("properties"))


def _field(name, predicate, schema_type) -> Column:
    return F.struct(F.lit(name).alias("name"), F.lit(predicate).cast("string").alias("predicate"),
                    F.struct(schema_type.alias("type")).alias("schema"))


def document_things(things: DataFrame) -> DataFrame:
    """Thing descriptions in the nested shape the adapter publishes, one row per thing.

    Each property gets a ``read_link`` with its ``href``, an ``output`` of type
    ``object`` with its fields, and for GPS descriptors a ``static-value``
    holding the coordinate; null members are left out when written as JSON.
    """
    def prop(p):
        gps = p["static_value"].isNotNull()
        attr_fields = F.array(_field("property", None, F.lit("string")),
                              _field("timestamp", "core:timestamp", F.lit("long")),
                              _field("value", "core:value", p["value_type"]))
        gps_fields = F.array(F.struct(F.concat(p["pid"], F.lit("_value")).alias("name"),
                                      F.lit("core:value").alias("predicate"),
                                      F.struct(F.lit("double").alias("type")).alias("schema")))
        static = F.when(gps, F.struct(
            F.when(p["pid"] == "longitude", p["static_value"]).alias("longitude_value"),
            F.when(p["pid"] == "latitude", p["static_value"]).alias("latitude_value")))
        return F.struct(p["pid"].alias("pid"), p["monitors"].alias("monitors"), F.struct(
            p["href"].alias("href"), static.alias("static-value"),
            F.struct(F.lit("object").alias("type"),
                     F.when(gps, gps_fields).otherwise(attr_fields).alias("field")).alias("output"),
        ).alias("read_link"))

    return things.select(
        "name", "oid", "type", "version", F.col("located_in").alias("located-in"), "actions", "events",
        F.transform("properties", prop).alias("properties"))


def held_value(attr: Column) -> Column:
    """What an attribute holds: its ``value``, else a relationship's ``object``,
    else the attribute itself when it is not an object (plain text such as a name)."""
    return F.coalesce(json_member(attr, "$.value"), json_member(attr, "$.object"),
                      F.when(~F.schema_of_variant(attr).startswith("OBJECT"), attr))


def attribute_history(lines: DataFrame) -> DataFrame:
    """Every attribute change between consecutive exports of the same entity.

    Columns: oid, key, fetched_at (the export where the change shows),
    previous_fetched_at, change ('added', 'removed' or 'changed'),
    old_value_json, new_value_json.  The compared value is what the attribute
    holds (see :func:`held_value`), as parsed JSON (variants), so ``4512.0``
    and ``4512`` are the same value and a new ``observedAt`` alone is no
    change.  The first export of an entity has nothing to compare with and
    reports nothing.

    The previous export is found by a window over one entity's distinct
    export times, whose size is the number of exports (bounded by time, not
    by data volume); attribute versions are then matched by an equi-join on
    (entity, key, export time), which has no hot key.
    """
    from pyspark.sql import Window

    versions = (valid_lines(lines).groupBy("oid", "fetched_at")
                .agg(F.any_value("doc_map").alias("doc_map")))
    by_entity = Window.partitionBy("oid").orderBy("fetched_at")
    pairs = (versions.select("oid", "fetched_at")
             .withColumn("previous_fetched_at", F.lag("fetched_at").over(by_entity))
             .where(F.col("previous_fetched_at").isNotNull()))
    exploded = (versions.select("oid", "fetched_at", F.posexplode("doc_map").alias("pos", "key", "attr"))
                .where(~F.col("key").isin(*RESERVED_KEYS))
                .select("oid", "fetched_at", "key", F.to_json(held_value(F.col("attr"))).alias("value_json")))
    cur = exploded.join(pairs, ["oid", "fetched_at"])
    prev = exploded.select("oid", "key", F.col("fetched_at").alias("previous_fetched_at"),
                           F.col("value_json").alias("old_value_json"), F.lit(True).alias("had_key"))
    removed = (prev.join(pairs, ["oid", "previous_fetched_at"])
               .join(cur.select("oid", "fetched_at", "key"), ["oid", "fetched_at", "key"], "left_anti")
               .select("oid", "key", "fetched_at", "previous_fetched_at", F.lit("removed").alias("change"),
                       "old_value_json", F.lit(None).cast("string").alias("new_value_json")))
    joined = cur.join(prev, ["oid", "key", "previous_fetched_at"], "left")
    change = (F.when(F.col("had_key").isNull(), F.lit("added"))
              .when(~F.col("old_value_json").eqNullSafe(F.col("value_json")), F.lit("changed")))
    kept = (joined.select("oid", "key", "fetched_at", "previous_fetched_at", change.alias("change"),
                          "old_value_json", F.col("value_json").alias("new_value_json"))
            .where(F.col("change").isNotNull()))
    return kept.unionByName(removed)
