"""Tests for publishing captured lines and decoding messages. All malformed input is synthetic."""

import json
import random

import pytest
from pyspark.errors import PySparkException

from tests.support import by_hand, odd_rows
from tests.support.compare import to_dicts
from tests.support.tables import make_df, message_bytes, read_rows, record_line
from wirewatch.operators import messages, records
from wirewatch.plans.ingest.jobs import publish_traffic_feed
from wirewatch.plans.steps.jobs import encode_json
from wirewatch.schemas import TRAFFIC_TYPES

REQUIRED_FIELDS = b'"duration": 1, "src_bytes": 2, "dst_bytes": 3'

EDGE_CASE_PAYLOADS = (
    b'{%s, "duration": 9}' % REQUIRED_FIELDS,
    b'{%s, "duration": "9"}' % REQUIRED_FIELDS,
    b'{%s, "duration": null}' % REQUIRED_FIELDS,
    b'{"duration": "x", "protocol_type": "a", %s, "protocol_type": "b"}'
    % REQUIRED_FIELDS,
    b'{"label": {"a": 1, "a": 2}, %s}' % REQUIRED_FIELDS,
    b'{"label": [{"label": 1}], %s}' % REQUIRED_FIELDS,
    b'{"\\u006cabel": 1, %s}' % REQUIRED_FIELDS,
    b'{"label": -0, %s}' % REQUIRED_FIELDS,
    b'{"label": 1e0, %s}' % REQUIRED_FIELDS,
    b'{"label": 1%s, %s}' % (b"0" * 60, REQUIRED_FIELDS),
    b'{"label": NaN, %s}' % REQUIRED_FIELDS,
    b'{"protocol_type": [1,"a"], %s}' % REQUIRED_FIELDS,
    b'{"protocol_type": "\t", %s}' % REQUIRED_FIELDS,
    b'{"_end": "x", %s}' % REQUIRED_FIELDS,
    b'{%s},{"_end": "x"}' % REQUIRED_FIELDS,
    b"{%s,}" % REQUIRED_FIELDS,
    b"{%s} // note" % REQUIRED_FIELDS,
    b"\xef\xbb\xbf{%s}" % REQUIRED_FIELDS,
    (b"{%s}" % REQUIRED_FIELDS).decode().encode("utf-16-le"),
)


def make_mutated_messages(count: int) -> list[bytes]:
    """Return copies of a valid message, each with one byte inserted, replaced or removed."""
    rng = random.Random(1)
    valid_payload = message_bytes(src_bytes=120, dst_bytes=45, label=1)
    mutated = []
    for _ in range(count):
        payload = rng.choice([valid_payload, valid_payload.replace(b" ", b"")])
        offset = rng.choice(
            [rng.randrange(120), rng.randrange(len(payload)), len(payload) - 1]
        )
        new_byte = rng.choice(
            [b"", *(bytes([byte]) for byte in b'019-+.e",:{}[] \\\n\x80')]
        )
        mutated.append(
            payload[:offset] + new_byte + payload[offset + rng.randrange(2) :]
        )
    return mutated


def make_messages_df(spark, payloads):
    rows = (
        {"message_id": index, "value": payload}
        for index, payload in enumerate(payloads)
    )
    return make_df(spark, "traffic_messages", rows).select("message_id", "value")


def test_decoding_matches_strict_reference_parser(spark):
    messages_df = make_messages_df(
        spark,
        [
            *odd_rows.EDGE_CASE_MESSAGES,
            *EDGE_CASE_PAYLOADS,
            *make_mutated_messages(3000),
        ],
    )
    mismatches = [
        row
        for row in to_dicts(messages.decode_messages(messages_df))
        if {name: row[name] for name in TRAFFIC_TYPES} != by_hand.decode(row["value"])
    ]
    assert mismatches == []


def test_leading_whitespace_does_not_change_decoded_fields(spark):
    payloads = make_mutated_messages(1000)
    # A leading space bypasses the fast path without changing the JSON content.
    padded_payloads = [b" " + payload for payload in payloads]
    original_rows, padded_rows = (
        to_dicts(
            messages.decode_full_records(make_messages_df(spark, variant)).orderBy(
                "message_id"
            )
        )
        for variant in (payloads, padded_payloads)
    )
    assert len(original_rows) > 100
    assert original_rows == padded_rows


def test_every_message_is_either_scorable_or_rejected(spark):
    payloads = [
        *odd_rows.EDGE_CASE_MESSAGES,
        *EDGE_CASE_PAYLOADS,
        *make_mutated_messages(500),
    ]
    messages_df = make_messages_df(spark, payloads)
    valid_df = messages.decode_scorable_traffic(messages_df).select("message_id")
    rejected_df = messages.rejected_messages(messages_df).select("message_id")
    assert sorted(row.message_id for row in valid_df.union(rejected_df).collect()) == [
        *range(len(payloads))
    ]


@pytest.mark.parametrize("job", [publish_traffic_feed, encode_json])
def test_encoded_messages_match_source_lines(spark, odd_dir, job):
    lines = read_rows(odd_dir, "capture_lines")
    expected = [
        (row["line_id"], by_hand.expected_message(row["line"])) for row in lines
    ]
    rows = to_dicts(job(spark, odd_dir).orderBy("line_id"))
    actual = [(row["line_id"], json.loads(row["message"])) for row in rows]
    assert actual == sorted(pair for pair in expected if pair[1])
    for row, (_, fields) in zip(rows, actual):
        assert all(
            row[name] == fields.get(name)
            for name in row.keys() - {"line_id", "message"}
        )


def test_strict_parsing_reports_invalid_integer(spark):
    lines_df = make_df(spark, "capture_lines", [{"line": record_line(src_bytes="abc")}])
    with pytest.raises(PySparkException, match="src_bytes is not an integer: 'abc'"):
        records.parse_captured_lines(lines_df, strict=True).collect()
