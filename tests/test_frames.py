"""The frame decoder against a plain one that reads message by message."""

import datetime as dt
import random

from marketpulse.sources.frames import SCHEMA_ID, WIRE_FIELDS, decode_frames

SCHEMA = "partition int, offset long, timestamp timestamp, value binary"


def plain_strings(body):
    """The nine strings of a record, or none if it does not hold exactly these."""
    out = []
    for _ in WIRE_FIELDS:
        n = shift = 0
        while True:
            if not body or shift > 63:
                return None
            n |= (body[0] & 127) << shift
            more, body = body[0] > 127, body[1:]
            if not more:
                break
            shift += 7
        n = n // 2 if n % 2 == 0 else -1
        if not 0 <= n <= len(body):
            return None
        try:
            out.append(body[:n].decode())
        except UnicodeDecodeError:
            return None
        body = body[n:]
    return None if body else out


def plain_decode(value):
    value = value or b""
    header = int.from_bytes(value[1:5], "big", signed=True) if len(value) >= 5 else None
    checks = [(not value, "empty"), (value[:1] != b"\0", "bad_magic"), (header is None, "short_header"),
              (header != SCHEMA_ID, "unknown_schema")]
    reason = next((name for failed, name in checks if failed), None)
    fields = plain_strings(value[5:]) if reason is None else None
    if fields is None:
        reason = reason or "bad_body"
    return (value[0] if value else None, header, reason is None, reason, *(fields or [None] * 9))


def varint(n, padding=0):
    out = []
    while n > 127 or padding:
        out.append(n & 127 | 128)
        n, padding = n >> 7, padding - (n < 128)
    return bytes([*out, n])


def made_up_frames(rng, count):
    """Valid messages, and ones with cut, changed, added or oddly written bytes."""
    alphabet = ["a", " ", "é", "漢", "\U0001F600", "\n", "0"]
    for i in range(count):
        fields = ["".join(rng.choices(alphabet, k=rng.choice([0, 1, 5, 70, 9000 if i % 50 == 0 else 3]))).encode() for _ in WIRE_FIELDS]
        body = b"".join(varint(2 * len(f), rng.choice([0, 0, 0, 2, 7])) + f for f in fields)
        value = bytearray(b"\0" + SCHEMA_ID.to_bytes(4, "big") + body)
        for _ in range(rng.choice([0, 0, 1, 2])):
            value[rng.randrange(len(value))] = rng.choice([0, 1, 127, 128, 255, rng.randrange(256)])
        yield bytes(value[:rng.choice([len(value)] * 5 + [rng.randrange(len(value) + 1)])]) + b"x" * (i % 17 == 0)


def test_random_frames(spark):
    long_lengths = [b"\0\0\0\0\1" + b"\x80" * n + last + b"\0" * 8 for n in range(7, 12) for last in (b"\0", b"\1", b"\2")]
    values = [None, b"", b"\0", b"\0\0\0\0\1", b"\0\xff\xff\xff\xff", *long_lengths, *made_up_frames(random.Random(7), 3000)]
    rows = [(i % 5, i, dt.datetime(2024, 1, 1), v) for i, v in enumerate(values)]
    got = decode_frames(spark.createDataFrame(rows, SCHEMA).repartition(3)).orderBy("offset").collect()
    assert [tuple(r)[3:] for r in got] == [plain_decode(v) for v in values]
    assert 500 < sum(r.valid for r in got) < 2900
    assert decode_frames(spark.createDataFrame([], SCHEMA)).count() == 0
