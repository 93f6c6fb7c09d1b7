"""Repaired registration messages against a plain reading of their JSON."""

from __future__ import annotations

import json
import re

import pytest

from regstream.operators.repairs import repair_messages
from regstream.plans import quality
from regstream.schemas import RECORD_FIELDS
from regstream.session import run_folder


def plain_repair(value: str | None) -> tuple:
    """Reasons left and the fields of one message."""
    try:
        pairs = json.loads(value, object_pairs_hook=lambda p: [("object", p)] if p is None else tuple(p))
        assert isinstance(pairs, tuple)
    except (TypeError, ValueError, AssertionError):
        return ["unparseable"], [None] * len(RECORD_FIELDS)
    reasons, values = set(), []
    for field in RECORD_FIELDS:
        found = [v for k, v in pairs if k == field] or \
                [v for k, v in pairs if re.sub("[A-Z]", lambda m: m[0].lower(), k) == field]
        if not found:
            reasons.add("missing_field")
        elif found[-1] is None:
            reasons.add("null_field")
        elif isinstance(found[-1], (list, tuple)):
            reasons.add("wrong_type")
        value = found[-1] if found else None
        values.append(value if value is None or isinstance(value, str) else json.dumps(value))
        if field == "email" and value is not None and not re.fullmatch(r"[^@\s]+@[^@\s]*\.[^@\s]*", str(value)):
            reasons.add("bad_email")
    return sorted(reasons), values


# Made-up records.
WHOLE = {f: f"some {f}" for f in RECORD_FIELDS} | {"email": "a@b.c"}
NO_EMAIL = {k: v for k, v in WHOLE.items() if k != "email"}


@pytest.mark.parametrize("value", [
    json.dumps(WHOLE), json.dumps(WHOLE | {"post_code": 999}), json.dumps(WHOLE | {"gender": True, "EMAIL": "x"}),
    json.dumps(NO_EMAIL | {"Email": "old", "eMail": "c@d.e"}), json.dumps(NO_EMAIL | {"Email": None}),
    json.dumps(NO_EMAIL), json.dumps(WHOLE | {"phone": None}), json.dumps(WHOLE | {"email": "none"}),
    json.dumps(WHOLE)[:-1] + ', "email": "last@b.c"}', json.dumps(NO_EMAIL | {"emaİl": "a@b.c"}), "{}"])
def test_messages_are_repaired_as_far_as_they_allow(spark, value):
    row = repair_messages(spark.createDataFrame([(value, False)], "value string, unparseable boolean")).first()
    reasons, values = plain_repair(value)
    assert (row["reasons"], row["repaired"], [row[f] for f in RECORD_FIELDS]) == (reasons, not reasons, values)


def test_nested_values_stay_wrong(spark):
    value = json.dumps(WHOLE | {"address": {"city": "x"}, "phone": [1]})
    row = repair_messages(spark.createDataFrame([(value, False)], "value string, unparseable boolean")).first()
    assert (row["reasons"], row["address"], row["phone"]) == (["wrong_type"], '{"city":"x"}', "[1]")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_message_is_stored_or_kept_back_once(spark, data_root, folder):
    data, out, key = f"{data_root}/{folder}", run_folder(spark, "repair-test"), ["topic", "partition", "offset"]
    counts = []
    for _ in range(2):
        judged = quality.repair_quarantined_registrations(spark, data, out_dir=out)
        stored, left = spark.read.parquet(f"{out}/stored"), spark.read.parquet(f"{out}/unrepaired")
        counts.append((stored.count(), left.count(), judged.where("repaired").count()))
    messages = quality.topic_messages(spark, data)
    assert counts[0] == counts[1] and counts[0][2] > 0
    both = stored.select(key).unionAll(left.select(key))
    assert both.count() == both.distinct().count() == messages.count()
    raw = {tuple(r[k] for k in key): r["value"] for r in messages.collect()}
    for row in judged.collect():
        value = raw[tuple(row[k] for k in key)]
        reasons, values = plain_repair(None if value is None else bytes(value).decode())
        assert (row["reasons"], [row[f] for f in RECORD_FIELDS]) == (reasons, values)
