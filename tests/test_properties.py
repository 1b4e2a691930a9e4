"""Property checks: generated inputs, one Spark job per generated batch."""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import bruteforce as bf
from feedworks.functions.json import is_json_object
from feedworks.functions.text import mask_ascii_digits, space_tokens
from feedworks.operators.rules import amount_tier

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

# Text drawn from letters, ASCII and non-ASCII digits, spaces, tabs and
# newlines, the characters the line and id rules treat specially.
TEXT = st.text(alphabet=st.sampled_from(list("aZß İΣς09٣ \t\n,.")), max_size=30)


@SETTINGS
@given(st.lists(TEXT, min_size=1, max_size=40))
def test_masking_keeps_length_and_is_idempotent(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select("v", mask_ascii_digits("v").alias("m"), mask_ascii_digits(mask_ascii_digits("v")).alias("mm")).collect()
    for r in rows:
        assert len(r["m"]) == len(r["v"])
        assert r["mm"] == r["m"]
        assert not any(c in "0123456789" for c in r["m"])
        assert all(a == b or (a in "0123456789" and b == "*") for a, b in zip(r["v"], r["m"]))


@SETTINGS
@given(st.lists(TEXT, min_size=1, max_size=40))
def test_tokens_match_plain_split(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    for r in df.select("v", space_tokens("v").alias("t")).collect():
        assert r["t"] == bf.tokens(r["v"])


@SETTINGS
@given(st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=1, max_size=60))
def test_tiers_partition_amounts(spark, amounts):
    df = spark.createDataFrame([(a,) for a in amounts], "a double")
    for r in df.select("a", amount_tier(df["a"]).alias("t")).collect():
        assert r["t"] == bf.tier(r["a"])


JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers(-10**6, 10**6) | st.text(alphabet="ab\"' ", max_size=5),
    lambda inner: st.lists(inner, max_size=3) | st.dictionaries(st.text(alphabet="abc", min_size=1, max_size=3), inner, max_size=3),
    max_leaves=6,
)


@SETTINGS
@given(st.lists(JSON_VALUES, min_size=1, max_size=30))
def test_object_check_matches_standard_parser(spark, values):
    texts = [json.dumps(v) for v in values] + [json.dumps(v)[:-1] for v in values if isinstance(v, dict)]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    for r in df.select("v", is_json_object("v").alias("ok")).collect():
        assert r["ok"] == (bf.parse_object(r["v"]) is not None), r["v"]


PRICES = st.one_of(
    st.integers(-10**12, 10**12).map(str),
    st.decimals(min_value=-10**6, max_value=10**6, places=3, allow_nan=False, allow_infinity=False).map(str),
    st.decimals(min_value=-10**6, max_value=10**6, places=2, allow_nan=False, allow_infinity=False).map(
        lambda d: json.dumps(" " + str(d) + " ")
    ),
    st.sampled_from(['"x"', "true", "null", '"NaN"', '"1e3"', '""', '"-"', '"+.5"', '"5."']),
)


@SETTINGS
@given(st.lists(PRICES, min_size=1, max_size=40))
def test_order_price_rules_match_plain_python(spark, prices):
    from feedworks.operators.rules import order_routes

    rows = [(i, '{"price":%s}' % p) for i, p in enumerate(prices)]
    df = spark.createDataFrame(rows, "seq long, value string").withColumn("key", F.lit(None).cast("string"))
    got = {r["seq"]: r["route"] for r in order_routes(df).collect()}
    for i, p in enumerate(prices):
        assert got[i] == bf.order_route(json.loads('{"price":%s}' % p)), p


@SETTINGS
@given(st.lists(PRICES, min_size=1, max_size=40))
def test_transaction_amount_rules_match_plain_python(spark, amounts):
    import math

    from feedworks.operators.decode import check_transactions

    rows = [
        (i, 0, None, None, '{"customerId":"C","channel":"ATM","city":"X","amount":%s}' % a) for i, a in enumerate(amounts)
    ]
    feed = spark.createDataFrame(rows, "seq long, topic_partition int, ts timestamp, key string, value string")
    got = {r["seq"]: (r["reason"], r["amount"]) for r in check_transactions(feed).collect()}
    for i, a in enumerate(amounts):
        expect = bf.number_or_decimal_text(json.loads(a))
        reason, amount = got[i]
        if expect is None or not math.isfinite(expect):
            assert reason is not None, a
        else:
            assert reason is None and math.isclose(amount, expect, rel_tol=1e-12), a
