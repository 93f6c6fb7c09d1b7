"""Inputs that look right at first sight: trailing text, new checkpoints, repeated publishing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from regstream.operators.quality import with_message_checks
from regstream.plans import messages
from regstream.session import run_folder
from regstream.streaming import registrations as rs


@pytest.mark.parametrize("text, parsed", [
    ('{"id":"1"}', "1"), (' {"id":"1"}\n', "1"), ('{"id":"1"} trailing', None), ('{"id":"1"} {"id":"2"}', None),
    ('{"id":"1"},{"id":"2"}', None), ("{'id':'1','post_code':999}", None), ('{"id":"1"', None), ("[]", None),
    ('{"id":"1"}]x', None), ('{"id":"1"}] [{"id":"2"}', None), ('{"id":NaN}', None), ('{"id":"1"},', None),
    ('{"id":"1","_end":"1"}', "1"), ('{"id":"1"},{"_end":"1"}', None), ('"text"', None), ("5", None),
    ("null", None), ("", None), (None, None), ("ping", None)])
def test_only_one_whole_json_object_is_parsed(spark, text, parsed):
    row = spark.createDataFrame([(text,)], "value string").select(
        F.lit("users_created").alias("topic"), F.lit(0).alias("partition"), F.lit(0).alias("offset"),
        F.current_timestamp().alias("timestamp"), F.col("value").cast("binary").alias("value"))
    checked = with_message_checks(row).first()
    assert checked["id"] == parsed and checked["unparseable"] == (parsed is None)


def test_a_trailing_newline_is_no_valid_format(spark):
    # Made-up values that are valid but for their last character.
    record = '{"email":"a@b.c\\n","phone":"+33612345678\\n","post_code":"75001\\n","registered_date":"2024-01-01T00:00:00Z\\n"}'
    row = spark.createDataFrame([(record,)], "value string").select(
        F.lit("users_created").alias("topic"), F.lit(0).alias("partition"), F.lit(0).alias("offset"),
        F.current_timestamp().alias("timestamp"), F.col("value").cast("binary").alias("value"))
    checked = with_message_checks(row).first()
    assert not any(checked[c] for c in ("email_ok", "phone_ok", "post_code_ok", "registered_date_ok"))


def test_streams_read_a_folder_of_part_files(spark, sf001):
    folder = run_folder(spark, "parts")
    spark.read.parquet(f"{sf001}/user_messages.parquet").repartition(3).write.parquet(f"{folder}/user_messages.parquet")
    from_folder = rs.ingest_registrations(spark, folder)
    assert from_folder.count() == messages.parse_registration_messages(spark, sf001).count() > 0
    assert from_folder.exceptAll(rs.ingest_registrations(spark, sf001)).count() == 0


def test_a_new_checkpoint_loses_no_batch(spark, sf001):
    out = run_folder(spark, "checkpoints")
    rows = rs.reg.to_stored_rows(rs.message_stream(spark, sf001), clock=F.col("timestamp"))
    for checkpoint, part in (("a", "offset % 2 = 0"), ("b", "offset % 2 = 1"), ("b", "offset % 2 = 1")):
        rs.run(rows.where(part).writeStream.option("checkpointLocation", f"{out}/{checkpoint}")
               .foreachBatch(rs.batch_writer(f"{out}/table", f"{out}/rejects")))
    stored = spark.read.parquet(f"{out}/table")
    assert stored.count() == messages.parse_registration_messages(spark, sf001).count()
