"""The decision model: split laws on the tables, held-out accuracy on separable records."""

import random

from pyspark.sql import functions as F

from parquetry import schema as S
from parquetry.plans import classifier as C
from parquetry.sources.tables import table
from tests.conftest import tables


def test_split_covers_each_decided_application_once(spark):
    pub = table(spark, tables("sf0.1"), "published_applications")
    rows = C.labelled(pub)
    train, test = C.split(rows)
    keys = pub.where(F.col("decision").isin(*S.ALLOWED_DECISIONS) & F.col(S.KEY).isNotNull()).select(S.KEY).distinct()
    assert train.count() + test.count() == keys.count()
    assert train.join(test, S.KEY, "inner").count() == 0


def test_held_out_accuracy_on_separable_records(spark):
    # Made-up records: accepted ones mention "widget", rejected ones "gadget".
    rnd = random.Random(7)
    words = ["alpha", "beta", "gamma", "delta", "omega", "sigma"]
    rows = []
    for i in range(600):
        accepted = i % 2 == 0
        text = " ".join(rnd.choice(words) for _ in range(6)) + (" widget" if accepted else " gadget")
        rec = {f: None for f in S.RECORD_FIELDS}
        rec.update(application_number=f"{10_000_000 + i}", decision="ACCEPTED" if accepted else "REJECTED",
                   title=text, abstract=text, main_cpc_label=rnd.choice(["A01B1/00", "G06F3/00"]))
        rows.append((*[rec[f] for f in S.RECORD_FIELDS], 2018))
    schema = S.RECORD_SCHEMA.simpleString()[:-1] + ",year:int>"
    df = spark.createDataFrame(rows, schema)
    m = C.train_decision_model(df)
    r = C.evaluate(m).first()
    assert r.n_test > 50 and r.accuracy >= 0.95 and r.area_under_roc >= 0.95
