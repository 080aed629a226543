"""Token ids against the tokenizer run on whole texts, and round trips through them."""

import hashlib
import os
import random
from array import array

import pytest
import tiktoken

from marketpulse.llm import token_ids

FOLDER = os.environ.get("TOKENIZER_DIR", "")


@pytest.fixture(scope="module")
def own():
    return token_ids.Tokenizer(token_ids.read_ranks(FOLDER))


# Made-up texts of odd characters, blanks and control strings.
ODD = ["", " ", "\n\n a", "it's 12 o'clock", "<|endoftext|> x", "naïve  çà 　 漢字かな", "\U0001F600 é \x1c\x85", "0½²"]


def test_ids_and_bytes_of_every_row(spark):
    rows = [(i, t, "x", 1) for i, t in enumerate([*ODD, None, ODD[3]])] + [(3, ODD[3], None, None), (None, "no id", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, data int")
    whole = tiktoken.Encoding("whole text", pat_str=token_ids.SPLIT_PATTERN, special_tokens={},
                              mergeable_ranks=token_ids.tokenizer(token_ids.read_ranks(FOLDER))._pieces._mergeable_ranks)
    decoded = token_ids.decode_ids(token_ids.encode_texts(docs, FOLDER), FOLDER)
    got = sorted((r.doc_id is None, r.doc_id, list(r.ids), bytes(r.data)) for r in decoded.collect())
    want = sorted((i is None, i, whole.encode_ordinary(t or ""), (t or "").encode()) for i, t, *_ in rows)
    assert got == want
    digests = sorted(tuple(r) for r in token_ids.token_digests(decoded).collect() if r.doc_id is not None)
    assert digests == [(i, len(ids), hashlib.sha256(array("I", ids)).hexdigest(), hashlib.sha256(data).hexdigest())
                       for no_id, i, ids, data in want if not no_id]
    assert token_ids.token_digests(token_ids.decode_ids(token_ids.encode_texts(docs.limit(0), FOLDER), FOLDER)).count() == 0


def test_cuts_change_no_ids(own, monkeypatch):
    rng = random.Random(5)
    text = "".join(rng.choice(["a", "b ", " ", "\n", "'s", "9", "é", "!", "　", "the "]) for _ in range(20_000))
    want = own._pieces.encode_ordinary(text)
    for size in (1, 7, 1000):
        monkeypatch.setattr(token_ids, "LONG_TEXT", size)
        assert own.encode(text).tolist() == want


@pytest.mark.parametrize("end", ["", "x", "\n", "x y"])
def test_long_blanks_encode_as_one_piece(own, end):
    for text in ("w" + " " * 5000 + end, "\n " * 2500 + end):
        want = own._pieces.encode_ordinary(text)
        padded = "word " * 20_000 + text
        assert own.encode(padded).tolist()[-len(want) + 2:] == own._pieces.encode_ordinary(padded)[-len(want) + 2:]


def test_very_long_texts(own):
    for text in (" " * 2_000_000 + "x", "a" * 1_000_000, "漢字" * 200_000):
        assert own.decode(own.encode(text).tolist()) == text.encode()
