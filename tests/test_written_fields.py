"""Fields of any JSON type as text, the way they are written."""

import pytest

from feedworks.operators.lookups import customer_versions, keyed_orders

# Made-up payload parts: what follows "customerId", and the key it gives.
KEYS = {
    '"12"': "12", "12": "12", '" 12 "': " 12 ", "900709235.0": "900709235.0", "1.10": "1.10", "1e3": "1e3", "-0": "-0", "0": "0",
    "[1, 2]": "[1, 2]", '{"a": [1.0, "}"],  "b": {}}': '{"a": [1.0, "}"],  "b": {}}', "true": "true", "null": "", "'x'": "x",
    "123456789012345678901234567890": "123456789012345678901234567890",
}


@pytest.mark.parametrize("around", ['{"customerId": %s}', '{"a": {"customerId": 7.0}, "b": "\\"customerId\\": 8.0", "customerId" :%s , "c": [1.50]}'])
def test_customer_keys_as_written(spark, around):
    rows = [(i, None, around % v) for i, v in enumerate(KEYS)]
    got = keyed_orders(spark.createDataFrame(rows, "seq int, ts timestamp, value string")).collect()
    assert [r.customer_key for r in sorted(got)] == list(KEYS.values())


def test_absent_keys_long_payloads_and_names(spark):
    long = '{"gift": "%s", "items": [%s], "customerId": 2.50}' % ("it\\\"s " * 20000, ", ".join(['{"n": null}'] * 3000))
    rows = [(1, None, "{}"), (2, None, "[]"), (3, None, long), (4, None, None)]
    got = keyed_orders(spark.createDataFrame(rows, "seq int, ts timestamp, value string")).collect()
    assert [(r.seq, r.customer_key) for r in sorted(got)] == [(1, ""), (3, "2.50")]
    log = spark.createDataFrame([("1", 1, None, '{"name": 1.0}'), ("2", 2, None, None)], "key string, seq int, ts timestamp, value string")
    assert [tuple(r.state) for r in sorted(customer_versions(log).collect())] == [(True, "1.0"), (False, None)]
