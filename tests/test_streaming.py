"""Streaming scoring resumes from its checkpoint without losing or repeating rows and ends
with the batch result (requests made up for the test)."""

import datetime as dt
import json
import os
import random
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from riskweave.operators import requests as req
from riskweave.operators import training as trn
from riskweave.plans.scoring import score_valid
from riskweave.sources.files import load_model, save_model
from riskweave.sources.tables import RISK_REQUESTS_SCHEMA
from riskweave.streaming.score_stream import run_to_end


def _body(rng, broken=False):
    fields = {f: round(rng.uniform(0, 100), 2) for f in req.NUMBER_FIELDS}
    fields.update({f: rng.randint(1, 5) for f in req.CODE_FIELDS})
    if broken:
        fields.pop("amount_sum")
    return json.dumps(fields)


def test_stream_restart_equals_batch(spark):
    rng = random.Random(5)
    rows = [(i, dt.datetime(2024, 1, 1) + dt.timedelta(minutes=i), _body(rng, broken=(i % 9 == 0))) for i in range(60)]
    rows += [rows[3], rows[10]]  # retried deliveries of earlier requests, in a later file
    train = spark.createDataFrame(
        [(*[rng.uniform(0, 100) for _ in req.NUMBER_FIELDS], *[float(rng.randint(1, 5)) for _ in req.CODE_FIELDS],
          rng.randint(0, 1)) for _ in range(80)],
        ", ".join(f"{f} double" for f in req.REQUEST_FIELDS) + ", is_high_risk int")
    model = trn.fit_preset(train.withColumn("CustomerId", F.monotonically_increasing_id().cast("string")),
                           req.REQUEST_FIELDS, "is_high_risk", "random_forest", {"n_estimators": 10})
    root = tempfile.mkdtemp(prefix="riskweave-stream-test-")
    model_path = f"{root}/model"
    save_model(model, model_path)
    source = f"{root}/in"
    os.makedirs(source)
    chunks = [rows[0:20], rows[20:40], rows[40:62]]

    def drop(i):
        spark.createDataFrame(chunks[i], RISK_REQUESTS_SCHEMA).coalesce(1).write.mode("append").parquet(source)

    drop(0)
    first = run_to_end(spark, source, model_path, f"{root}/out", files_per_batch=1)
    assert first.count() == len({r[0] for r in chunks[0] if r[0] % 9 != 0})
    drop(1)
    drop(2)
    final = run_to_end(spark, source, model_path, f"{root}/out", files_per_batch=1)
    batch_in = spark.read.schema(RISK_REQUESTS_SCHEMA).parquet(source)
    checked = req.validate_requests(batch_in)
    batch = score_valid(load_model(model_path), checked.where("valid").dropDuplicates(["request_id"]))
    got = sorted((r.request_id, r.risk_probability, r.risk_label) for r in final.collect())
    want = sorted((r.request_id, r.risk_probability, r.risk_label) for r in batch.collect())
    assert got == want
    assert len(got) == len({r[0] for r in got})
    rejects = spark.read.parquet(f"{root}/out/rejects")
    assert rejects.count() == checked.where("NOT valid").count()
    assert rejects.where("errors[0] = 'amount_sum:missing'").count() == rejects.count()

    # a file is replaced by a longer one of the same name
    name = next(n for n in os.listdir(source) if n.endswith(".parquet"))
    old = spark.read.schema(RISK_REQUESTS_SCHEMA).parquet(f"{source}/{name}").collect()
    more = [(i, dt.datetime(2024, 2, 1), _body(rng, broken=(i % 9 == 0))) for i in range(100, 110)]
    table = pa.Table.from_pylist([dict(zip(RISK_REQUESTS_SCHEMA.names, r)) for r in [*map(tuple, old), *more]],
                                 pa.schema({"request_id": pa.int64(), "received_at": pa.timestamp("us", "UTC"), "payload": pa.string()}))
    pq.write_table(table, f"{source}/{name}")
    if os.path.exists(f"{source}/.{name}.crc"):
        os.remove(f"{source}/.{name}.crc")
    again = run_to_end(spark, source, model_path, f"{root}/out")
    assert again.count() == len(got) + sum(i % 9 != 0 for i in range(100, 110)) == again.select("request_id").distinct().count()
    assert run_to_end(spark, source, model_path, f"{root}/out").count() == again.count()
