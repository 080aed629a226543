"""Packing, quality rules, near copies, passages and mixing on small made-up documents."""

import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marketpulse.llm import jaccard, mixing, packing, quality
from marketpulse.llm.common import BATCH_BYTES, stored
from marketpulse.llm.words import slices, word_hashes

SCHEMA = "doc_id long, text string, lang string, source string, _bucket string"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def made_up(rng, n):
    return " ".join("".join(rng.choices("aeinorst", k=rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Random texts, near copies, a shared passage, and odd rows: null, empty, blank, repeated."""
    rng = random.Random(3)
    texts = [made_up(rng, rng.randint(12, 200)) for _ in range(30)]
    passage = made_up(rng, 60)
    texts += [texts[0], texts[1] + " extra", "x " + texts[2].upper()]
    texts += [f"{made_up(rng, 30)} {passage}\n{made_up(rng, 30)}" for _ in range(3)]
    texts += [None, "", " \n ", "one", "one two", "One TWO", "same same same same same same same same same same same"]
    out = [(i, t, "en" if i % 3 else "de", f"s{i % 2}", "b") for i, t in enumerate(texts)]
    return out + [out[5], (None, "no id", None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_packed_ids_are_the_tokenizer_s(spark, docs, rows):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    packed = packing.pack_documents(docs, folder, capacity=64, with_ids=True).collect()
    pieces, sequences = {}, {}
    for r in packed:
        pieces.setdefault(r.doc_id, []).append((r.piece, r.start, list(r.ids)))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for doc_id, text, *_ in rows[:-2]:
        if doc_id == 5:
            continue  # packed twice
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END_ID]
        assert [x for _, _, part in sorted(pieces[doc_id]) for x in part] == ids
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64
    assert len(sequences) <= 1.03 * sum(r.length for r in packed) / 64 + 1


@pytest.mark.parametrize("text", ["a  b", " a", "a \n b\n\nc ", "\t", "don't  it's 12  34", "é ü  x", "<|x|>  !"])
def test_segments_encode_like_whole_texts(text):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, packing.RANKS_FILE), "rb") as f:
        ids = packing.WordIds(f.read()).encode(text)
    want = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json")).encode(text, add_special_tokens=False).ids
    assert [int.from_bytes(ids[i:i + 4], "little") for i in range(0, len(ids), 4)] == want


def test_quality_counts_match_a_plain_version(docs, rows):
    got = {r.doc_id: r for r in quality.quality_report(docs).collect()}
    for doc_id, text, *_ in rows:
        text = text or ""
        words = WORDS.findall(text)
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        seen, covered = Counter(windows), set()
        for i, w in enumerate(windows):
            if seen[w] > 1:
                covered.update(range(i, i + 5))
        r = got[doc_id]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert not (r.base_failed and r.kept)
    assert got[0].kept and not got[36].kept


def components_by_brute_force(rows, k, percent):
    sets = {}
    for doc_id, text, *_ in rows:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORDS.findall(text or "")]
        sets[doc_id] = {tuple(words[i:i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    return group


@pytest.mark.parametrize("k, percent", [(3, 90), (5, 80)])
def test_near_copies_match_all_pairs(docs, rows, k, percent):
    known = [r for r in rows if r[0] is not None]
    got = {r.doc_id: r.component_id for r in jaccard.near_copies(docs.where("doc_id is not null"), k, percent).collect()}
    assert got == components_by_brute_force(known, k, percent)


def test_one_near_copy_stays(docs):
    kept = jaccard.without_near_copies(docs)
    ids = Counter(r.doc_id for r in kept.collect())
    assert kept.columns == docs.columns
    assert ids[0] == ids[5] == ids[None] == 1 and not ids[30] and not ids[31]


def test_long_texts_reach_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows]), pa.array([batch.nbytes])], names=["n", "size"])

    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    texts = spark.range(0, 3000, 1, 1).select(F.repeat(F.lit("word "), 2000).alias("text"))
    found = stored(texts.mapInArrow(sizes, "n long, size long"), "sizes").collect()
    assert sum(r.n for r in found) == 3000 and max(r["size"] for r in found) < 2 * BATCH_BYTES
    assert spark.conf.get(name) == before


def test_words_of_large_batches_are_hashed_in_little_memory():
    batch = pa.RecordBatch.from_arrays([pa.array(["word " * 400] * 4000)], names=["text"])
    tracemalloc.start()
    try:
        n = sum(len(word_hashes(part.column(0), fold_case=False)[0]) for part in slices([batch], 0))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert n == 4000 * 400 and peak < 40 << 20


def test_mix_reaches_its_weights(spark):
    rows = [(i, "word " * 100, "en" if i % 4 else "de", f"s{i % 3}", "b") for i in range(4000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = mixing.mix(docs, F.lit("all"), {"lang": {"en": 1.0, "de": 1.0}}, share=0.6, max_epochs=1)
    tokens = dict(mixed.groupBy("lang").agg(F.sum("epochs")).collect())
    # German runs out at 1,000 documents; English takes what is left of the 2,400.
    assert tokens["de"] == 1000 and abs(tokens["en"] - 1400) < 20
