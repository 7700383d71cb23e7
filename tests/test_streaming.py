from table_checks import assert_matches_sql, data_dir

from clipframe.operators import service_log as svc
from clipframe.operators import uploads as up
from clipframe.streaming import streams


def _copy_table(tmp_path, name, parts=1, order=None):
    """A folder holding one table split into ``parts`` Parquet files (in ``order``), so a stream sees
    several arrivals."""
    import pyarrow.parquet as pq

    src = f"{data_dir('odd')}/{name}.parquet"
    table = pq.read_table(src)
    if order:
        table = table.sort_by(order)
    folder = tmp_path / "lake"
    folder.mkdir(exist_ok=True)
    step = max(1, -(-table.num_rows // parts))
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), folder / f"{name}-{i:02d}.parquet")
    return str(folder)


def test_stream_uploads_equal_batch_and_survive_restart(spark, tmp_path):
    folder = _copy_table(tmp_path, "upload_requests", parts=3)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    streams.stream_uploads(spark, folder, out, ck, max_files=1)
    first = streams.read_parts(spark, out, "verdicts").count()
    streams.stream_uploads(spark, folder, out, ck, max_files=1)
    again = streams.read_parts(spark, out, "verdicts")
    assert again.count() == first
    assert_matches_sql(again.select(*up.ingest_uploads(spark.read.parquet(folder)).columns), data_dir("odd"),
                       up.INGEST_UPLOADS_SQL)


def test_stream_request_stats_equal_batch(spark, tmp_path):
    folder = _copy_table(tmp_path, "request_log", parts=4, order="request_id")
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    streams.stream_request_stats(spark, folder, out, ck, max_files=1)
    table = streams.request_stats_table(spark, out)
    assert_matches_sql(table, data_dir("odd"), svc.STREAM_REQUEST_STATS_SQL)
    # a restart with nothing new changes nothing
    streams.stream_request_stats(spark, folder, out, ck, max_files=1)
    assert streams.request_stats_table(spark, out).count() == table.count()
