"""Streams over tables stored as one file and as a folder of part files."""

import datetime as dt

import pytest

from feedlens.plans import streams
from feedlens.plans.streams import envelope_source
from feedlens.sources.sinks import console
from feedlens.sources.tables import read_table, stream_folder
from feedlens.streaming import runner
from feedlens.streaming.counts import append_rows


@pytest.mark.parametrize("job, table", [
    (streams.event_running_counts, "event_lines"),
    (streams.access_request_counts, "access_lines"),
    (streams.envelope_event_counts, "envelopes"),
])
def test_part_files_give_what_one_file_gives(spark, data_dir, scratch, job, table):
    folder = f"{data_dir}/sf0.001"
    read_table(spark, folder, table).repartition(4).write.parquet(f"{scratch}/{table}.parquet")
    assert sorted(job(spark, scratch).collect()) == sorted(job(spark, folder).collect())


def test_records_of_a_stream_with_other_column_names(spark, scratch):
    """A stored table stands in for the record stream; its connector is another format with such options."""
    sent = dt.datetime(2024, 1, 1)
    spark.createDataFrame([("s-1", "7", "key", sent, b'{"value": "x"}')],
                          "shard string, sequenceNumber string, partitionKey string, approximateArrivalTimestamp timestamp, data binary"
                          ).write.parquet(f"{scratch}/in")
    spark.conf.set("spark.sql.streaming.schemaInference", "true")
    try:
        records = envelope_source(spark, "feed", "here", "parquet", {"path": f"{scratch}/in"}, {"shard_id": "shard"})
    finally:
        spark.conf.unset("spark.sql.streaming.schemaInference")
    append_rows(records, f"{scratch}/out", f"{scratch}/ck")
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/out").collect()] == [("s-1", "7", "key", sent, '{"value": "x"}')]


def test_console_preview_takes_every_row(spark, scratch):
    spark.range(25).write.parquet(f"{scratch}/in")
    query = runner.run(console(stream_folder(spark, f"{scratch}/in", spark.range(1).schema), rows=3), f"{scratch}/ck")
    assert query.exception() is None
    assert sum(p["numInputRows"] for p in query.recentProgress) == 25
    assert "ConsoleTable" in query.lastProgress["sink"]["description"]
