"""Parse and profile web store event attributes, which arrive as a JSON object in the string column ``props``.

Each string is parsed once into a variant. This preserves each value's JSON type, so ``"12"`` or ``1.5`` is
never coerced to an integer, as it would be by a cast.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsmith.settings import ATTRIBUTE_TYPES, DEFAULTS, Settings

# Maps the leading keyword of a Spark variant schema to its JSON type name.
_JSON_TYPE_NAMES = {
    "BIGINT": "integer",
    "DECIMAL": "number",
    "DOUBLE": "number",
    "STRING": "text",
    "BOOLEAN": "flag",
    "ARRAY": "list",
    "OBJECT": "object",
    "VOID": "null",
}


def type_events(events: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add a typed column per declared attribute, ``other_attributes`` as JSON, and a ``problem`` error code.

    ``problem`` is ``malformed`` for invalid JSON or duplicate keys, and ``not_an_object`` for non-object JSON.
    Otherwise it names the first attribute that is required but absent or null (``missing_<name>``), or has the
    wrong type (``invalid_<name>``). Such attributes are set to null. Null ``props`` is read as an empty object.
    """
    web, typed_cols, error_cols = settings.web, {}, []
    for name, attr_type in web.required + web.optional:
        raw_value = F.try_element_at("_members", F.lit(name))
        actual_type = F.coalesce(_infer_json_type(raw_value), F.lit("null"))
        type_matches = (
            actual_type.isin(attr_type, "integer")
            if attr_type == "number"
            else actual_type == attr_type
        )
        typed_cols[name] = F.when(
            type_matches, raw_value.try_cast(ATTRIBUTE_TYPES[attr_type])
        )
        if (name, attr_type) in web.required:
            error_cols.append(F.when(actual_type == "null", f"missing_{name}"))
        error_cols.append(
            F.when(~type_matches & (actual_type != "null"), f"invalid_{name}")
        )

    undeclared = F.map_filter("_members", lambda name, _: ~name.isin(*typed_cols))
    parse_error = F.when(~F.col("_is_json"), "malformed").when(
        F.isnull("_members"), "not_an_object"
    )
    return _parse_attributes(events).select(
        *events.columns,
        *(value.alias(name) for name, value in typed_cols.items()),
        F.when(F.size(undeclared) > 0, F.to_json(undeclared)).alias("other_attributes"),
        F.coalesce(parse_error, *error_cols).alias("problem"),
    )


def profile_attributes(events: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return event counts and first and last timestamps per event type, attribute and JSON type (``kind``).

    Schema drift (a new attribute or a changed type) appears as a row with a recent ``first_seen``. ``share`` is
    relative to all events of the type, including those without a valid JSON object. A null event type forms
    its own group.
    """
    entry = F.explode("_members").alias("attribute", "value")
    attributes = _parse_attributes(events).select("event_type", "ts", entry)
    stats = attributes.groupBy(
        "event_type", "attribute", _infer_json_type(F.col("value")).alias("kind")
    ).agg(
        F.count("*").alias("event_count"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
    )
    totals = events.groupBy(F.col("event_type").alias("counted_type")).count()
    declared = [name for name, _ in settings.web.required + settings.web.optional]
    return stats.join(totals, F.equal_null("event_type", "counted_type")).select(
        *stats.columns,
        (F.col("event_count") / F.col("count")).alias("share"),
        F.col("attribute").isin(declared).alias("is_declared"),
    )


def _parse_attributes(events: DataFrame) -> DataFrame:
    # Spark ignores content after the first JSON value. Detect it by parsing [payload, hash] and checking the hash.
    payload = F.coalesce("props", F.lit("{}"))
    wrapped = F.concat(
        F.lit("["), payload, F.lit(","), F.xxhash64(payload).cast("string"), F.lit("]")
    )
    is_json = F.equal_null(
        F.try_variant_get("_list", "$[1]", "bigint"), F.xxhash64(payload)
    )
    attributes = F.when(
        is_json, F.try_variant_get("_list", "$[0]", "map<string, variant>")
    )
    parsed = events.withColumn("_list", F.try_parse_json(wrapped))
    return parsed.withColumns({"_is_json": is_json, "_members": attributes})


def _infer_json_type(value: Column) -> Column:
    type_map = F.create_map(
        *(F.lit(name) for pair in _JSON_TYPE_NAMES.items() for name in pair)
    )
    return F.try_element_at(
        type_map, F.regexp_extract(F.schema_of_variant(value), "[A-Z]+", 0)
    )
