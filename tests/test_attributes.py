import json
from datetime import datetime

import pytest

from shelfsmith import Warehouse
from shelfsmith.jobs.validation import validate_web_events
from shelfsmith.operators.attributes import profile_attributes, type_events
from shelfsmith.settings import Settings
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.tables import table

ATTRIBUTE_SETTINGS = Settings.from_toml("""
    web.required = [["sku", "integer"]]
    web.optional = [["price", "number"], ["page.name", "text"], ["gift", "flag"]]
    """)
PYTHON_TYPES = {
    "integer": (int,),
    "number": (int, float),
    "text": (str,),
    "flag": (bool,),
}
# Synthetic JSON payloads, some of them deliberately invalid.
TEXTS = [
    '{"sku": 7001}',
    ' {"sku": -1, "price": 9.99, "page.name": "caf\\u00e9 \\"x\\"", "gift": false} ',
    '{"sku": 1, "price": 10, "gift": null, "page": {"name": 3}, "SKU": [1, null]}',
    '{"sku": 1, "price": 1e3}',
    '{"sku": "7001", "price": 2.5}',
    '{"sku": 1.5}',
    '{"sku": true}',
    '{"sku": 1, "price": "9.99", "gift": 1}',
    '{"sku": 1, "page.name": 5}',
    '{"sku": null, "gift": "yes"}',
    "[]",
    '"sku"',
    "null",
    '{"sku": 1',
    '{"sku": 1}{"sku": 2}',
    "",
    None,
]


def events(spark, payloads, event_type="view"):
    rows = [
        (i, datetime(2018, 1, 1 + i), 1, event_type, 0.0, payload)
        for i, payload in enumerate(payloads)
    ]
    return table(spark, "events", *rows)


def plain_typing(text):
    try:
        attributes = json.loads("{}" if text is None else text)
    except ValueError:
        return *[None] * 5, "malformed"
    if not isinstance(attributes, dict):
        return *[None] * 5, "not_an_object"
    values, errors = [], []
    for name, type_name in (
        ATTRIBUTE_SETTINGS.web.required + ATTRIBUTE_SETTINGS.web.optional
    ):
        value = attributes.pop(name, None)
        values.append(value if type(value) in PYTHON_TYPES[type_name] else None)
        if value is None and name == "sku":
            errors.append("missing_sku")
        elif value is not None and values[-1] is None:
            errors.append(f"invalid_{name}")
    return *values, attributes or None, next(iter(errors), None)


def test_typed_attributes_match_reference_parser(spark):
    typed = (
        type_events(events(spark, TEXTS), ATTRIBUTE_SETTINGS)
        .orderBy("event_id")
        .collect()
    )
    actual = [
        (*row[6:10], json.loads(row.other_attributes or "null"), row.problem)
        for row in typed
    ]
    assert actual == list(map(plain_typing, TEXTS))


def test_validation_is_idempotent_and_quarantines_raw_payloads(spark, out):
    warehouse = Warehouse(spark, out, {"events": events(spark, TEXTS)})
    for _ in range(2):
        assert validate_web_events(warehouse, out, ATTRIBUTE_SETTINGS).count() == len(
            TEXTS
        )
    assert collect_sorted_rows(
        spark.read.parquet(f"{out}/web_events"), "event_id"
    ) == list(zip(range(4)))
    quarantined = spark.read.parquet(f"{out}/event_quarantine").select(
        "event_id", "props"
    )
    assert_same_rows(quarantined, list(enumerate(TEXTS))[4:])


def test_profile_tracks_new_attributes_and_type_changes(spark):
    payloads = ['{"sku": 1}', '{"sku": 2}', "{", '{"sku": "3", "size": null}']
    profile = profile_attributes(
        events(spark, payloads, event_type=None), ATTRIBUTE_SETTINGS
    )
    first, second, _, last = (datetime(2018, 1, 1 + i) for i in range(4))
    assert collect_sorted_rows(profile) == [
        (None, "size", "null", 1, last, last, 0.25, False),
        (None, "sku", "integer", 2, first, second, 0.5, True),
        (None, "sku", "text", 1, last, last, 0.25, True),
    ]


def test_rejects_unknown_attribute_type():
    with pytest.raises(ValueError, match="integer, number, text, flag"):
        Settings.from_toml('web.optional = [["when", "date"]]')
