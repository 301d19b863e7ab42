"""Personal data and secrets. All addresses, numbers and credentials here are made up for the tests."""

import pytest

from parcelstar.llm import personal_data, secrets, spans


def found(spark, module, text, out):
    docs = spark.createDataFrame([(text, 1)], "text string, start int")
    return [(s["kind"], s["value"]) for s in module.with_spans(docs, out=out).first()[out]]


@pytest.mark.parametrize("text,expected", [
    (None, []), ("", []), ("nothing here 12", []),
    ("a@b.c_d@e.f x@y", [("email", "a@b.c"), ("email", "_d@e.f")]),
    ("1.2.3.4.5.6.7.8 and 1.2.3.256", [("ip", "1.2.3.4"), ("ip", "5.6.7.8")]),
    ("card 4111 1111 1111 1111, not 4111 1111 1111 1112", [("card", "4111 1111 1111 1111")]),
    ("é🙂 +1 (555) 010-9999.", [("phone", "+1 (555) 010-9999")]),
    ("IBAN GB82 WEST 1234 5698 7654 32", [("iban", "GB82 WEST 1234 5698 7654 32")]),
    ("IBAN GB83 WEST 1234 5698 7654 32", []),
    ("DE89 3704 0044 0532 0130 00 BIC COBADEFF", [("iban", "DE89 3704 0044 0532 0130 00")]),
    ("DE89 3704 0044 0532 0130 00 500 EUR", [("iban", "DE89 3704 0044 0532 0130 00")]),
    ("GB39 WEST 12345698765430", [("iban", "GB39 WEST 12345698765430"), ("card", "12345698765430")]),
    ("REF ES12 DE89370400440532013000 GB82 WEST 1234 5698 7654 32 A", [
        ("iban", "DE89370400440532013000"), ("iban", "GB82 WEST 1234 5698 7654 32")]),
    ("call 555-010-9999", [("local_phone", "555-010-9999")]), ("part 555-010-9999", []),
])
def test_personal_data(spark, text, expected):
    assert found(spark, personal_data, text, "pii") == expected


@pytest.mark.parametrize("text,expected", [
    (None, []), ("token: abc", []),
    ("Api_Key = 'abcdef' ", [("assign", "Api_Key = 'abcdef")]),
    ("secret:token :abcdefgh", []),
    ("AKIA" + "Z" * 16, [("access", "AKIA" + "Z" * 16)]),
    ("deadbeef" * 3, [("hex", "deadbeef" * 3)]),
    ("key aB3" + "x" * 37, []),
    ("https://store.example.com aB3" + "x" * 37, [("linked_secret", "aB3" + "x" * 37)]),
    ("AWS_ACCESS_KEY_ID=AKIA" + "Z" * 16 + "\nAWS_SECRET_ACCESS_KEY=aB3/" + "x" * 36,
     [("access", "AKIA" + "Z" * 16), ("linked_secret", "aB3/" + "x" * 36)]),
    ("ID=QX7" + "Z" * 17 + " KEY=aB3" + "x" * 27, [("linked_id", "QX7" + "Z" * 17), ("linked_secret", "aB3" + "x" * 27)]),
    ("https://store.example.com KEY=\"aB3" + "x" * 83 + "==\"", [("linked_secret", "aB3" + "x" * 83 + "==")]),
    ("postgres://me:aB3" + "x" * 37 + "@db.example.com/x", [("linked_secret", "aB3" + "x" * 37)]),
    ("https://example.com/docs/Release2019/notes https://example.com/b", []),
    ("see docs/QX7" + "Z" * 17 + "/page", []),
])
def test_secrets(spark, text, expected):
    assert found(spark, secrets, text, "secrets") == expected


def test_positions_count_code_points_and_long_texts_are_read_whole(spark):
    text = "🙂é " * 100_000 + "me@example.com"
    docs = spark.createDataFrame([(text,)], "text string")
    span = personal_data.with_spans(docs).first()["pii"][0]
    assert (span["start"], span["end"]) == (300_000, 300_014)


def test_redaction_joins_overlapping_spans_and_keeps_columns(spark):
    docs = spark.createDataFrame([(1, "mail me@example.com or +1 1.2.3.4 55 now", 3), (2, None, 3)], "doc_id int, text string, pii int")
    got = personal_data.redacted(docs)
    assert got.columns == docs.columns
    assert [r["text"] for r in got.orderBy("doc_id").collect()] == ["mail <EMAIL> or +1 <IP> 55 now", None]


def test_redaction_covers_account_numbers_that_look_like_cards(spark):
    docs = spark.createDataFrame([("to GB39 WEST 12345698765430 now",)], "text string")
    assert personal_data.redacted(docs).first()["text"] == "to <IBAN> now"


def test_spans_are_written_in_order(spark):
    docs = personal_data.with_spans(spark.createDataFrame([("1.2.3.4 a@b.c",)], "text string"))
    assert docs.select(spans.written(docs["pii"])).first()[0] == "ip:0:7,email:8:13"
