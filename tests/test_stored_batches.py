import datetime as dt
from tourwise.sources.sinks import Warehouse

LOG = "rid BIGINT, changed TIMESTAMP, load_id BIGINT"


def test_one_load_over_two_batches_keeps_every_row(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    rows = lambda *ids: spark.createDataFrame([(k, dt.datetime(2024, 1, 1), 7) for k in ids], LOG)
    warehouse.append_batch("tours", rows(1, 2), 0)
    warehouse.append_batch("tours", rows(3), 1)
    warehouse.append_batch("tours", rows(3), 1)
    assert sorted(r.rid for r in warehouse.raw("tours").collect()) == [1, 2, 3]
    warehouse.append_raw("tours", rows(4), 8)
    assert sorted((r.rid, r.load_id) for r in warehouse.raw("tours").collect()) == [(1, 7), (2, 7), (3, 7), (4, 8)]
