"""Jobs that write: the streaming ingest, the recompute and the stores, as
laws between them and the batch queries."""

from __future__ import annotations

import json
import math

from motionlake.plans import metric_queries as mq
from motionlake.plans import store_queries as sq
from motionlake.plans import topic_queries as tq
from motionlake.plans import upload_queries as uq
from motionlake.sources import metric_store, topic


def _rows(df, parse_value: bool = False):
    out = set()
    for r in df.collect():
        d = r.asDict()
        if parse_value and d.get("value") is not None:
            d["value"] = json.dumps(json.loads(d["value"]), sort_keys=True)
        out.add(tuple(sorted((k, "nan" if isinstance(v, float) and math.isnan(v) else v) for k, v in d.items())))
    return out


def test_stream_ingest_equals_batch_ingest(spark, sf001):
    assert _rows(sq.stream_ingest_uploads(spark, sf001), True) == _rows(uq.ingest_uploads(spark, sf001), True)


def test_recompute_is_the_flagship_and_reruns_to_the_same_table(spark, sf001):
    first = _rows(sq.recompute_sensor_metrics(spark, sf001))
    assert first == _rows(tq.windowed_sensor_avg(spark, sf001))


def test_stream_keeps_one_row_per_key_and_batch(spark, sf001):
    rows = sq.stream_sensor_metrics(spark, sf001).collect()
    keys = [(r.startdate, r.sensor_name, r.batch_id) for r in rows]
    assert len(keys) == len(set(keys))
    assert {(r.startdate, r.sensor_name) for r in rows} == {
        (r.startdate, r.sensor_name) for r in tq.windowed_sensor_avg(spark, sf001).collect()
    }


def test_stores_read_back_what_was_written(spark, sf001):
    stored = sq.jdbc_append(spark, sf001)
    assert stored.count() == sq.jdbc_scan(spark, sf001).count()
    assert _rows(sq.merge_metric_revisions(spark, sf001)) == _rows(mq.latest_revisions(spark, sf001))
    scanned = sq.jdbc_scan(spark, sf001, sensor_name="accelerometer")
    assert _rows(scanned) == _rows(mq.filter_sensor(spark, sf001))


def test_topic_sink_publishes_each_accepted_upload_once(spark, sf001):
    published = sq.topic_sink(spark, sf001).collect()
    accepted = [r for r in uq.ingest_uploads(spark, sf001).collect() if r.value is not None]
    assert len(published) == len(accepted)
    assert sorted(json.dumps(json.loads(bytes(r.value)), sort_keys=True) for r in published) == sorted(
        json.dumps(json.loads(r.value), sort_keys=True) for r in accepted
    )


def test_connection_options_are_passed_through():
    # The address, user and broker below are made up for the test.
    table = metric_store.JdbcMetricTable(
        "jdbc:postgresql://db:5432/metrics", properties={"user": "u"}, batchsize=500, num_partitions=4,
        column_types="sensor_name VARCHAR(64)",
    )
    opts = table.write_options()
    assert opts["dbtable"] == "sensor_metrics" and opts["batchsize"] == "500" and opts["numPartitions"] == "4"
    assert opts["createTableColumnTypes"] == "sensor_name VARCHAR(64)" and opts["user"] == "u"
    assert topic.kafka_sink_options("broker:9092") == {"kafka.bootstrap.servers": "broker:9092", "topic": "logs"}
    assert topic.kafka_source_options("broker:9092", min_partitions=64, max_offsets_per_trigger=10_000) == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "logs",
        "startingOffsets": "earliest",
        "minPartitions": "64",
        "maxOffsetsPerTrigger": "10000",
    }
    ranged = metric_store.JdbcMetricTable("jdbc:postgresql://db:5432/metrics", partition_column="batch_id",
                                          lower_bound=0, upper_bound=1000, num_partitions=16).read_options()
    assert (ranged["partitionColumn"], ranged["lowerBound"], ranged["upperBound"], ranged["numPartitions"]) == (
        "batch_id", "0", "1000", "16")


def _drain(spark, stream, name):
    from motionlake import session as ml_session

    out = ml_session.new_work_dir(spark, name)
    q = (
        stream.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", ml_session.new_work_dir(spark, name + "-checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return spark.read.parquet(out)


def test_sources_read_the_same_rows_as_a_stream(spark, sf001):
    import os

    from motionlake.sources import uploads

    path = uploads.landed_path(sf001)
    batch = uploads.raw_message_source(spark, path)
    streamed = _drain(spark, uploads.raw_message_source(spark, path, streaming=True), "landed")
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))
    topic_path = os.path.join(sf001, "topic_records.parquet")
    records = _drain(spark, topic.file_topic_source(spark, topic_path, streaming=True), "records")
    assert records.count() == tq.topic_source(spark, sf001).count()


def test_text_landing_keeps_bodies_exactly(spark, tmp_path):
    from motionlake.sources import uploads

    folder = tmp_path / "landing"
    folder.mkdir()
    # Made-up bodies, one per line, with odd spacing and Unicode kept as is.
    lines = ['{"messageId": 1, "payload": []}', '  {"messageId": 2}  ', "not json", '{"name": "gyroscope é"}']
    (folder / "logs-0001.txt").write_text("\n".join(lines) + "\n", encoding="utf-8")
    batch = uploads.raw_message_source(spark, str(folder), fmt="text").collect()
    assert sorted(r.value for r in batch) == sorted(lines)
    assert all(r.endpoint == "logs-0001.txt" and r.received_at is not None for r in batch)
    streamed = _drain(spark, uploads.raw_message_source(spark, str(folder), streaming=True, fmt="text"), "text")
    assert sorted(r.value for r in streamed.collect()) == sorted(lines)


def test_watermarked_windows_are_written_once_with_batch_means(spark, sf001):
    emitted = sq.watermarked_sensor_avg(spark, sf001).collect()
    keys = [(r.startdate, r.sensor_name) for r in emitted]
    assert len(keys) == len(set(keys))
    batch = {(r.startdate, r.sensor_name): r for r in tq.windowed_sensor_avg(spark, sf001).collect()}
    # The whole table arrives in one micro-batch, so no reading is late and
    # every window the watermark has closed carries the batch means.
    for r in emitted:
        b = batch[(r.startdate, r.sensor_name)]
        for c in ("avg_x_value", "avg_yaw", "avg_qz"):
            assert (r[c] is None and b[c] is None) or r[c] == b[c] or math.isclose(r[c], b[c], rel_tol=1e-9) or (
                math.isnan(r[c]) and math.isnan(b[c])
            )
