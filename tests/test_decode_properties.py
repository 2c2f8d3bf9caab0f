"""Payment decoding on generated payloads against the plain-Python decoder."""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keyflow.functions import decode_transaction, transaction_json, with_transaction
from tests import brute

# Payload pieces made up for the test, including deliberately broken ones.
SCALARS = st.one_of(
    st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=8),
    st.integers(-10**9, 10**9),
    st.floats(allow_nan=False, allow_infinity=False, width=32),
    st.booleans(),
    st.none(),
    st.sampled_from(["12.5", "-3", "1e3", ".5", "5.", "x", "", " 7", "+2.25"]),
)
VALUES = st.one_of(SCALARS, st.lists(SCALARS, max_size=2), st.dictionaries(st.sampled_from(["a", "b"]), SCALARS, max_size=2))
NAMES = st.sampled_from(["name", "amount", "timestamp", "Name", "extra"])


@st.composite
def payloads(draw):
    pairs = draw(st.lists(st.tuples(NAMES, VALUES), max_size=4))
    body = "{" + ",".join(f"{json.dumps(k)}{draw(st.sampled_from(['', ' ']))}:{json.dumps(v)}"
                          for k, v in pairs) + "}"
    text = draw(st.sampled_from(["", " ", "\n"])) + body
    tail = draw(st.sampled_from(["", " junk", "}", "{\"x\":1}"]))
    cut = draw(st.integers(0, 3))
    text = text + tail
    if cut == 0 and len(text) > 2:
        text = text[: draw(st.integers(1, len(text) - 1))]
    return text


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(texts=st.lists(payloads(), min_size=20, max_size=40))
def test_decode_matches_plain_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    staged = with_transaction(df, F.col("v"), "t").select("v", "t")
    single = df.select("v", decode_transaction(F.col("v")).alias("t"))
    for frame in (staged, single):
        out = frame.select("v", "t.*", transaction_json(F.col("t.name"), F.col("t.amount"), F.col("t.timestamp")).alias("j"))
        for r in out.collect():
            expected = brute.decode_txn(r["v"])
            assert (r["name"], r["amount"], r["timestamp"], r["error"]) == expected, r["v"]
            if expected[3] is None:
                name, amount, ts = expected[:3]
                head, _, rest = r["j"].partition(',"amount":')
                amount_text, _, tail = rest.partition(',"timestamp":')
                want_head, _, want_rest = brute.txn_json(name, amount, ts).partition(',"amount":')
                want_amount, _, want_tail = want_rest.partition(',"timestamp":')
                assert (head, tail) == (want_head, want_tail), r["v"]
                assert brute.is_shortest_double_text(amount_text, amount), (r["v"], amount_text)
