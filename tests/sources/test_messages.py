"""Verdicts on raw messages. The damaged payloads are made up for the test."""

from datetime import datetime

from orderflow.sources.messages import parse_messages
from tests.support.tables import collect_sorted_rows


def message(row='{"address_id": 1}', table='"addresses"', op='"insert"', more=""):
    return f'{{"table": {table}, "op": {op}, "row": {row}{more}}}'


def parse_payloads(spark, payloads, *columns):
    messages_df = spark.createDataFrame(
        list(enumerate(payloads)), "change_id long, payload string"
    )
    return [
        row[1:]
        for row in collect_sorted_rows(
            parse_messages(messages_df), "change_id", *columns
        )
    ]


def test_classifies_valid_and_invalid_payloads(spark):
    cases = {
        message(): "ok",
        f"\n {message()}\t": "ok",
        message(table='"\\u0061ddresses"'): "ok",
        message(
            '{"address_id": -9223372036854775808, "extra": {"deep": [1e400]}}'
        ): "ok",
        message('{"address_id": 1, "x": {"a": 1, "a": 2}}'): "ok",
        message(f'{{"address_id": 1, "x": {"9" * 5000}}}'): "ok",
        message(f'{{"address_id": 1, "x": {"[" * 1200}{"]" * 1200}}}'): "ok",
        message(more=', "op": "upsert"'): "unknown_op",
        message(f'{{"address_id": {"9" * 1200}}}'): "bad_key",
        message(more=', "x": 1, "x": NaN'): "unreadable",
        None: "unreadable",
        "": "unreadable",
        '"text"': "unreadable",
        f"[{message()}]": "unreadable",
        message()[:-1]: "unreadable",
        message() + " trailing": "unreadable",
        message() + message(): "unreadable",
        message() + "," + message(): "unreadable",
        message().replace('"', "'"): "unreadable",
        message(table='"Addresses"'): "unknown_table",
        message().replace("table", "Table"): "unknown_table",
        message(op="null"): "unknown_op",
        message(op='["insert"]'): "unknown_op",
        message('{"address_id": "1"}'): "bad_key",
        message('{"address_id": 1.0}'): "bad_key",
        message('{"address_id": 9223372036854775808}'): "bad_key",
        message("[1]"): "bad_key",
        message(table='"customer_addresses"'): "bad_key",
    }
    verdicts = [verdict for (verdict,) in parse_payloads(spark, cases, "verdict")]
    assert dict(zip(cases, verdicts)) == cases


def test_text_is_unescaped_and_mistyped_values_are_null(spark):
    rows = [
        '{"address_id": 1, "postal_code": "00123", "city": " A\\n\\"\\u00e9\\ud83d\\ude42 "}',
        '{"address_id": 1, "postal_code": 123, "city": {"name": "A"}}',
    ]
    actual = parse_payloads(spark, map(message, rows), "postal_code", "city")
    assert actual == [("00123", ' A\n"é🙂 '), (None, None)]


def test_duplicate_json_keys_use_last_value(spark):
    row = '{"address_id": 1, "city": "A", "address_id": -9223372036854775808, "city": "\\u00e9🙂"}'
    assert parse_payloads(spark, [message(row)], "address_id", "city") == [
        (-(2**63), "é🙂")
    ]


def test_parses_only_valid_iso_timestamps(spark):
    timestamps = [
        '"2025-01-02T03:04:05.678"',
        '"2025"',
        '"2025-02-30T00:00:00"',
        '"now"',
        "20250102",
    ]
    actual = parse_payloads(
        spark, [message(more=f', "changed_at": {t}') for t in timestamps], "changed_at"
    )
    assert actual == [(datetime(2025, 1, 2, 3, 4, 5, 678000),)] + [(None,)] * 4
