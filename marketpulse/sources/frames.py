"""The binary frame of a post message, decoded and encoded.

A frame is one magic byte (0), a 4-byte big-endian schema id, then an Avro record
of nine strings, each written as a zigzag-varint byte length followed by UTF-8
bytes. Spark's Avro connector is an optional package, so decoding runs as an
Arrow-batched ``mapInArrow`` step that reads one field of a whole batch at a time
with numpy. (A decoder built only from Spark's
higher-order functions gave the same rows but ran far slower, because those
functions are interpreted and each substring walks the whole value.) Encoding is
composed from built-in binary functions and stays in the JVM.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Field order of the post record on the wire.
WIRE_FIELDS = [
    "id", "title", "selftext", "score", "num_comments", "author", "created_utc", "url", "permalink",
]

MAGIC = 0
SCHEMA_ID = 1

DECODED_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("magic", T.IntegerType()),
        T.StructField("schema_id", T.IntegerType()),
        T.StructField("valid", T.BooleanType()),
        T.StructField("reason", T.StringType()),
    ]
    + [T.StructField(f, T.StringType()) for f in WIRE_FIELDS]
)


def _read_lengths(
    data: np.ndarray, pos: np.ndarray, end: np.ndarray, ok: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Read a zigzag varint at ``pos`` of every message that is still ``ok``.

    Returns the lengths, the positions after them, and the messages that hold as many bytes.
    """
    length, pos, more = np.zeros(len(pos), np.int64), pos.copy(), ok
    for shift in range(0, 70, 7):
        ok = ok & ~(more & (pos >= end))
        more = more & ok
        byte = data[np.minimum(pos, len(data) - 1)].astype(np.int64)
        if shift < 63:
            length[more] |= (byte[more] & 0x7F) << shift
        else:
            ok = ok & ~(more & (byte > 0))
        pos += more
        more = more & (byte >= 0x80)
        if not more.any():
            break
    # An odd number stands for a negative length.
    return length >> 1, pos, ok & (length & 1 == 0) & ((length >> 1) <= end - pos)


def _cut_out(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> pa.Array:
    """The given stretches of ``data`` as a binary column."""
    ends = np.cumsum(length)
    places = np.repeat((start - ends + length).astype(np.int32), length) + np.arange(ends[-1], dtype=np.int32)
    offsets = np.concatenate([[0], ends]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(length), [None, pa.py_buffer(offsets), pa.py_buffer(data[places])])


def _is_text(column: pa.Array) -> np.ndarray:
    """Which values are valid UTF-8. Single values are looked at only where a column has a broken one."""
    def valid(value: bytes) -> bool:
        try:
            value.decode("utf-8")
        except UnicodeDecodeError:
            return False
        return True

    try:
        column.cast(pa.string())
    except pa.ArrowInvalid:
        return np.array([valid(value) for value in column.to_pylist()])
    return np.ones(len(column), bool)


def _decode_batches(schema_id: int):
    """Decode whole Arrow batches: each step handles one field of all messages at once."""
    header = [
        ("partition", pa.int32()), ("offset", pa.int64()), ("timestamp", pa.timestamp("us", tz="UTC")),
        ("magic", pa.int32()), ("schema_id", pa.int32()), ("valid", pa.bool_()), ("reason", pa.string())]
    arrow_schema = pa.schema(header + [(f, pa.string()) for f in WIRE_FIELDS])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("value").cast(pa.large_binary()).fill_null(b"")
            offsets = np.frombuffer(values.buffers()[1], np.int64)[values.offset:values.offset + len(values) + 1]
            # Zeros at the end let a header be read from any message, however short.
            data = np.concatenate([np.frombuffer(values.buffers()[2] or b"", np.uint8), np.zeros(5, np.uint8)])
            start, end = offsets[:-1], offsets[1:]
            magic = data[start].astype(np.int32)
            found_id = sum(data[start + i].astype(np.int64) << (8 * (4 - i)) for i in range(1, 5)).astype(np.int32)
            whole = end - start >= 5
            checks = [(end > start, "empty"), (magic == MAGIC, "bad_magic"), (whole, "short_header"),
                      (found_id == schema_id, "unknown_schema")]
            ok = np.logical_and.reduce([passed for passed, _ in checks])

            pos, places = start + 5, []
            for _ in WIRE_FIELDS:
                length, pos, ok = _read_lengths(data, pos, end, ok)
                places.append((pos, length))
                pos = np.where(ok, pos + length, pos)
            ok &= pos == end
            fields = [_cut_out(data, at, np.where(ok, length, 0)) for at, length in places] if len(values) else []
            for column in fields:
                ok &= _is_text(column)

            valid = pa.array(ok)
            reason = pa.array(np.select([~passed for passed, _ in checks], [name for _, name in checks], "bad_body"), pa.string())
            nothing = pa.scalar(None, pa.string())
            yield pa.RecordBatch.from_arrays([
                *(batch.column(name).cast(kind) for name, kind in header[:3]),
                pa.array(magic, mask=end == start), pa.array(found_id, mask=~whole), valid,
                pc.if_else(valid, nothing, reason),
                *(pc.if_else(valid, column.view(pa.string()), nothing) for column in fields),
                *(pa.nulls(0, pa.string()) for _ in WIRE_FIELDS[len(fields):]),
            ], schema=arrow_schema)

    return run


def decode_frames(topic: DataFrame, schema_id: int = SCHEMA_ID) -> DataFrame:
    """Decode every topic message (repeats included) into header fields and nine strings.

    ``valid`` is false and the nine fields are null when the frame cannot be decoded;
    ``reason`` names the first failed check: empty, bad_magic, short_header,
    unknown_schema or bad_body. Text is kept byte for byte.
    """
    slim = topic.select("partition", "offset", "timestamp", "value")
    return slim.mapInArrow(_decode_batches(schema_id), DECODED_SCHEMA)


def _varint(n: Column) -> Column:
    """Little-endian base-128 varint of a non-negative long, as binary (up to 10 bytes)."""
    parts = []
    for i in range(10):
        rest = F.shiftright(n, 7 * i)
        more = F.shiftright(n, 7 * (i + 1)) > 0
        low7 = rest.bitwiseAND(127)
        byte = F.when(more, low7.bitwiseOR(128)).otherwise(low7)
        as_bin = F.unhex(F.lpad(F.hex(byte), 2, "0"))
        parts.append(as_bin if i == 0 else F.when(rest > 0, as_bin).otherwise(F.lit(b"")))
    return F.concat(*parts)


def avro_string(col: Column) -> Column:
    """One Avro string: zigzag varint of the UTF-8 byte length, then the bytes."""
    data = F.encode(col, "UTF-8")
    return F.concat(_varint(F.octet_length(data).cast("long") * 2), data)


def frame_value(fields: list[Column], schema_id: int = SCHEMA_ID) -> Column:
    """The framed binary value of a record of strings, built from built-in functions."""
    header = F.unhex(F.lit("00" + format(schema_id, "08x")))
    return F.concat(header, *[avro_string(c) for c in fields])
