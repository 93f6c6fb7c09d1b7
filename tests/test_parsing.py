"""Parse rules for registration messages, on small rows built here (made up for the test)."""

from __future__ import annotations

from pyspark.sql import functions as F

from regstream.operators import quality as q
from regstream.operators import registrations as reg
from regstream.schemas import RECORD_FIELDS

GOOD = ('{"id": "a1", "first_name": "Zoé", "last_name": "N\\u00f6el", "gender": "female", '
        '"address": "1 Rue Haute, Beaulac", "post_code": "12345", "email": "zoe.noel1@example.org", '
        '"username": "zoe.noel1", "registered_date": "2024-06-01T10:00:00.123456Z", '
        '"phone": "+33612345678", "picture": "https://img.example.net/seed/zoe.noel1/200/200"}')


def messages(spark, values):
    rows = [(None if v is None else v.encode("utf-8"), "users_created", 0, i, i)
            for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "value binary, topic string, partition int, offset bigint, t long")
    return df.withColumn("timestamp", F.timestamp_seconds(F.lit(1717236000) + F.col("t"))).drop("t")


def parse(spark, values):
    return {r["offset"]: r for r in reg.parse_registration_messages(messages(spark, values)).collect()}


def test_good_record_is_parsed_exactly(spark):
    r = parse(spark, [GOOD])[0]
    assert r["first_name"] == "Zoé" and r["last_name"] == "Nöel"
    assert r["registered_date"] == "2024-06-01T10:00:00.123456Z"


def test_bad_inputs_give_all_null_fields_and_keep_the_row(spark):
    bad = [None, "", "ping", "{}", "[]", "null", '{"id": "a"', '[{"id": "x"}]']
    out = parse(spark, bad)
    assert len(out) == len(bad)
    for r in out.values():
        assert all(r[f] is None for f in RECORD_FIELDS)


def test_key_case_extra_keys_numbers_nulls_and_repeats(spark):
    out = parse(spark, [
        '{"Email": "x@y.z", "extra": 1, "post_code": 999, "id": null}',
        '{"id": "first", "id": "last", "gender": {"n": 1}}',
    ])
    assert out[0]["email"] is None
    assert out[0]["post_code"] == "999"
    assert out[0]["id"] is None
    assert out[1]["id"] == "last"
    assert out[1]["gender"] == '{"n":1}'


def test_required_and_type_flags(spark):
    checked = {r["offset"]: r for r in q.with_message_checks(messages(spark, [
        GOOD, '{"id": "b", "post_code": 999, "email": null}', "not json"])).collect()}
    assert checked[0]["missing_fields"] == [] and checked[0]["wrong_type_fields"] == []
    assert checked[1]["wrong_type_fields"] == ["post_code"]
    assert checked[1]["null_fields"] == ["email"]
    assert "first_name" in checked[1]["missing_fields"]
    assert checked[2]["unparseable"] and checked[2]["missing_fields"] is None


def test_format_and_range_flags(spark):
    bad = GOOD.replace("2024-06-01T10:00:00.123456Z", "2024-02-30T10:00:00Z") \
              .replace("zoe.noel1@example.org", "no-at-sign").replace("+33612345678", "0612345678") \
              .replace('"12345"', '"1234"').replace('"female"', '" Female"')
    rows = {r["offset"]: r for r in q.with_message_checks(messages(spark, [GOOD, bad])).collect()}
    good, b = rows[0], rows[1]
    assert good["email_ok"] and good["phone_ok"] and good["post_code_ok"] and good["picture_ok"]
    assert good["registered_date_ok"] and good["gender_ok"] and good["registered_ok"]
    assert not b["email_ok"] and not b["phone_ok"] and not b["post_code_ok"]
    assert not b["registered_date_ok"] and not b["gender_ok"] and b["incomplete"]


def test_encode_then_parse_is_identity(spark, sf001):
    from regstream.plans.messages import parsed_messages

    parsed = parsed_messages(spark, sf001)
    encoded = reg.encode_json_messages(parsed)
    back = reg.parse_registration_messages(encoded.withColumn("timestamp", F.current_timestamp()))
    cols = ["topic", "partition", "offset", *RECORD_FIELDS]
    assert back.select(cols).exceptAll(parsed.select(cols)).count() == 0
    assert parsed.select(cols).exceptAll(back.select(cols)).count() == 0


def test_ingest_chain_has_no_shuffle_or_python(spark, sf001):
    from regstream.plans.messages import topic_messages

    rows = reg.to_stored_rows(topic_messages(spark, sf001), clock=F.col("timestamp"))
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "Python" not in plan
