"""Which payloads are JSON objects, and that no rewrite of one is ever null."""

import pytest
from pyspark.sql import functions as F

from feedworks.functions.json import is_json_object, set_fields
from feedworks.operators.decode import check_transactions
from feedworks.operators.lookups import latest_customers
from feedworks.operators.rules import edit_label, order_routes
from feedworks.sources.feeds import ENVELOPE

# Made-up payloads; the corrupted ones are deliberate.
TXN = '"customerId": "C1", "channel": "ATM", "city": "Pune", "amount": 9'
OBJECTS = ["{}", "{%s}" % TXN, " {%s}\n" % TXN, "{'a': 1}", '{"a": {"b": 1}, "c": [{"b": 1}, null]}', '{"a": "}] {"}']
OTHERS = [
    None, "", " ", "x", "[]", "[{}]", "1", '{"a": 1', "{a: 1}", '{"a": 1} {"b": 2}', '{"a": 1}, {"b": 2}', '{"a": 1}}', '{"a": 1} xyz}',
    '{"a": 1, "a": 2}', '{"a": {"b": 1, "b": 2}}', '{"a": "x\ty"}',
]


@pytest.mark.parametrize("texts, expect", [(OBJECTS, True), (OTHERS, False)])
def test_objects_are_told_from_other_text(spark, texts, expect):
    rows = spark.createDataFrame([(t,) for t in texts], "value string")
    is_object = is_json_object("value")
    rows = rows.select("value", is_object.alias("is_object"), F.when(is_object, set_fields("value", {"n": F.lit("x")})).alias("new"))
    for row in rows.collect():
        assert row.is_object is expect, row.value
        assert not expect or row.new is not None, row.value


def test_every_feed_rejects_broken_payloads(spark):
    broken = ['{%s} {"b": 2}', "{%s}}", "{%s} xyz}", '{%s, "x": {"b": 1, "b": 2}}', '{%s, "x": "a\tb"}']
    fields = TXN + ', "price": 5000, "name": "Ann", "bot": true'
    rows = [(i, 0, None, str(i), b % fields) for i, b in enumerate(broken)]
    feed = spark.createDataFrame(rows, "seq long, topic_partition int, ts timestamp, key string, value string")
    assert feed.columns == ENVELOPE.fieldNames()
    assert check_transactions(feed).filter("reason is null").isEmpty()
    assert latest_customers(feed).isEmpty()
    assert order_routes(feed.filter(is_json_object("value"))).isEmpty()
    assert {r[0] for r in feed.select(edit_label(F.col("value"))).collect()} == {"error"}
