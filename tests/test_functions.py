"""Column functions on small hand-built rows, odd rows included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyflow.functions import (append_header, bytes_to_count, count_to_bytes, decode_transaction,
                               first_header, header_count, named_header, parse_local_timestamp,
                               parse_vote, space_tokens, transaction_json, transaction_text,
                               utf8_text, utf8_valid)
from keyflow.schemas import HEADERS


def one_column(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_space_tokens(spark):
    lines = ["Red fish blue fish", "red  FISH", " one", "two  ", "", "   ", "fish, a\tb", None]
    expected = [["red", "fish", "blue", "fish"], ["red", "", "fish"], ["", "one"], ["two"], [""], [],
                ["fish,", "a\tb"], None]
    got = [r[0] for r in one_column(spark, lines).select(space_tokens(F.lower("v"))).collect()]
    assert got == expected


def test_final_sigma_and_dotted_i(spark):
    got = one_column(spark, ["ΟΔΟΣ ΣΑΣ", "İSTANBUL"]).select(space_tokens(F.lower("v"))).collect()
    assert [r[0] for r in got] == [["οδος", "σας"], ["i̇stanbul"]]


def test_utf8_repair(spark):
    # Byte strings made up for the test: invalid and truncated UTF-8 sequences.
    raw = [b"ok", b"\xff", b"a\xe2\x82", b"\xed\xa0\x80", b"\xe2\x82\xac", None]
    got = one_column(spark, raw, "binary").select(utf8_text(F.col("v")), utf8_valid(F.col("v"))).collect()
    assert [tuple(r) for r in got] == [("ok", True), ("�", False), ("a�", False),
                                       ("���", False), ("€", True), (None, None)]


def test_parse_vote(spark):
    values = ["ann,blue", "bob,GREEN", "Ann,green", "bob,yellow", "no comma", "cy, red", ",red",
              "dee,red,extra", "eve,,red", "ann,", ",", "", None, "fay,red,,"]
    df = spark.createDataFrame([(None if v is None else v.encode(),) for v in values], "v binary")
    got = [tuple(r[0]) for r in df.select(parse_vote(F.col("v"))).collect()]
    assert got == [
        ("ann", "ann", "blue", None), ("bob", "bob", "green", None), ("Ann", "ann", "green", None),
        ("bob", "bob", "yellow", "colour_not_allowed"), (None, None, None, "no_comma"),
        ("cy", "cy", " red", "colour_not_allowed"), ("", "", "red", None),
        ("dee", "dee", "red", None), ("eve", "eve", "", "colour_not_allowed"),
        (None, None, None, "missing_field"), (None, None, None, "missing_field"),
        (None, None, None, "no_comma"), (None, None, None, "null_value"), ("fay", "fay", "red", None),
    ]


# Payment payloads made up for the test, many deliberately broken.
PAYLOADS = [
    ('{"name":"A","amount":5,"timestamp":"t"}', ("A", 5.0, "t", None), '{"name":"A","amount":5.0,"timestamp":"t"}'),
    ('{ "amount": 1.50, "name": "A" }', ("A", 1.5, None, None), '{"name":"A","amount":1.5,"timestamp":null}'),
    ('{"name":"A"}', ("A", 0.0, None, None), '{"name":"A","amount":0.0,"timestamp":null}'),
    ('{"name":"A","amount":null}', ("A", 0.0, None, None), None),
    ('{"amount":1}', (None, 1.0, None, None), '{"name":null,"amount":1.0,"timestamp":null}'),
    ('{"name":"A","amount":"12.5"}', ("A", 12.5, None, None), None),
    ('{"name":"A","amount":""}', ("A", 0.0, None, None), None),
    ('{"name":7}', ("7", 0.0, None, None), '{"name":"7","amount":0.0,"timestamp":null}'),
    ('{"name":"A","name":"B"}', ("B", 0.0, None, None), None),
    ('{"name":"A"} junk', ("A", 0.0, None, None), None),
    ('{"amount":12345678.5}', (None, 12345678.5, None, None), '{"name":null,"amount":1.23456785E7,"timestamp":null}'),
    ('{"amount":0.00015,"name":"q\\"\\\\\\t\\u0001é"}', ('q"\\\t\x01é', 0.00015, None, None),
     '{"name":"q\\"\\\\\\t\\u0001é","amount":1.5E-4,"timestamp":null}'),
    ('{"name":"A","amount":"x"}', (None, None, None, "bad_type"), None),
    ('{"name":{"a":1}}', (None, None, None, "bad_type"), None),
    ('{"timestamp":[1]}', (None, None, None, "bad_type"), None),
    ('{"name":"A","x":1}', (None, None, None, "unknown_field"), None),
    ('{"Name":"A"}', (None, None, None, "unknown_field"), None),
    ("{'name':'A'}", (None, None, None, "malformed_json"), None),
    ('[{"name":"A"}]', (None, None, None, "malformed_json"), None),
    ("null", (None, None, None, "malformed_json"), None),
    ("{bad", (None, None, None, "malformed_json"), None),
    ("", (None, None, None, "malformed_json"), None),
    (None, (None, None, None, "malformed_json"), None),
]


def test_decode_and_encode_transaction(spark):
    df = one_column(spark, [p[0] for p in PAYLOADS]).select(decode_transaction(F.col("v")).alias("t"))
    df = df.select("t.*", transaction_json(F.col("t.name"), F.col("t.amount"), F.col("t.timestamp")).alias("j"))
    for (payload, fields, json_text), row in zip(PAYLOADS, df.collect()):
        assert tuple(row)[:4] == fields, payload
        if json_text is not None:
            assert row["j"] == json_text, payload


def test_transaction_text(spark):
    df = spark.createDataFrame([("A", 5.0, None), (None, 1.0e7, "t")], "n string, a double, t string")
    got = [r[0] for r in df.select(transaction_text(F.col("n"), F.col("a"), F.col("t"))).collect()]
    assert got == ["Transaction(name=A, amount=5.0, timestamp=null)",
                   "Transaction(name=null, amount=1.0E7, timestamp=t)"]


def test_count_bytes_round_trip(spark):
    df = spark.createDataFrame([(258,), (0,), (2**40 + 7,)], "n long")
    rows = df.select(count_to_bytes(F.col("n")).alias("b")).select("b", bytes_to_count(F.col("b")).alias("n")).collect()
    assert bytes(rows[0]["b"]) == bytes.fromhex("0000000000000102")
    assert [r["n"] for r in rows] == [258, 0, 2**40 + 7]
    assert all(len(r["b"]) == 8 for r in rows)


def test_headers(spark):
    rows = [([("name", b"A")],), ([("trace", b"A"), ("name", b"B")],), ([("name", None)],), ([],), (None,)]
    df = spark.createDataFrame(rows, T.StructType([T.StructField("h", HEADERS)]))
    got = df.select(first_header(F.col("h"))["key"], named_header(F.col("h"), "name")["value"],
                    header_count(F.col("h")),
                    append_header(F.col("h"), "name", F.lit("Z"))).collect()
    assert [r[0] for r in got] == ["name", "trace", "name", None, None]
    assert [r[1] for r in got] == [b"A", b"B", None, None, None]
    assert [r[2] for r in got] == [1, 2, 1, 0, 0]
    assert [len(r[3]) for r in got] == [2, 3, 2, 1, 1]
    assert tuple(got[4][3][0]) == ("name", b"Z")


def test_parse_local_timestamp(spark):
    texts = ["2024-01-01T10:15", "2024-01-01T10:15:30", "2024-01-01T10:15:30.123456789",
             "2024-01-01T10:15:30.1", "2026-02-30T10:15", "2024-01-01 10:15", "2024-01-01",
             "2024-01-01T24:00", "2024-01-01T10:15:30.", "x"]
    got = [r[0] for r in one_column(spark, texts).select(parse_local_timestamp(F.col("v"))).collect()]
    assert got == [dt.datetime(2024, 1, 1, 10, 15), dt.datetime(2024, 1, 1, 10, 15, 30),
                   dt.datetime(2024, 1, 1, 10, 15, 30, 123456), dt.datetime(2024, 1, 1, 10, 15, 30, 100000),
                   None, None, None, None, None, None]
