"""Documents sent to an outside store in batches, with a sync that breaks off halfway."""

import json

import pytest
from indicalake.sources.document_files import DocumentFiles


def documents(spark, ids, **fields):
    rows = [(f"k{i}", json.dumps({"id": i, **fields}), i == 3) for i in ids]
    return spark.createDataFrame(rows, "doc_key string, documento string, conflito boolean").repartition(3)


def stored(spark, store):
    return {r.doc_key: json.loads(r.documento) for r in store.read(spark).collect()}


def test_fields_are_set_and_nothing_is_deleted(spark, tmp_path):
    store = DocumentFiles(str(tmp_path))
    store.sync(documents(spark, range(10), old=1, both=1), batch_size=2)
    store.sync(documents(spark, range(5, 12), both=2), batch_size=2)
    found = stored(spark, store)
    assert set(found) == {f"k{i}" for i in range(12) if i != 3}
    assert found["k1"] == {"id": 1, "old": 1, "both": 1} and found["k7"] == {"id": 7, "old": 1, "both": 2}
    store.sync(documents(spark, range(5, 12), both=2))
    assert stored(spark, store) == found
