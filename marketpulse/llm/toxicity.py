"""Find toxic spans with a linear-chain conditional random field.

Labels say only whether a whole document is toxic. Words are labelled from them:
a word is toxic in a toxic document when it, or its beginning, is never seen in clean
ones. The field then learns weights for words and word beginnings, so that new forms
of a known stem are found, and how labels follow each other. Each line is one chain.
A document's score is the highest marginal probability of any of its words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.llm.common import read
from marketpulse.llm.language import in_fold
from marketpulse.llm.words import slices

TOXIC_TEXTS = 1500
CLEAN_TEXTS = 3000
TRAINING_LINES = 6000
PREFIXES = (4, 5, 6)
#: A telling word or beginning occurs in so many toxic documents, and in this share of them.
MIN_DOCS = 4
MIN_SHARE = 0.02
ROUNDS = 60
THRESHOLD = 0.7
PADDED_CELLS = 1 << 18
MAX_CACHED_WORDS = 500_000
LETTERS = re.compile(r"[^\W\d_]+")


def features(word: str) -> list[str]:
    """The word itself and its beginnings, marked with a trailing dash."""
    return [word, *(word[:n] + "-" for n in PREFIXES if len(word) >= n)]


def marginals(weights: np.ndarray, lengths: np.ndarray, follow: np.ndarray, expect: np.ndarray | None = None) -> np.ndarray:
    """Probability that each word is toxic, by the forward-backward algorithm.

    ``weights`` holds the words' log weights for the toxic label, line after line;
    ``follow`` the factors for a label after another. ``expect`` gets the expected
    counts of label pairs added.
    """
    out, starts = np.zeros(len(weights)), np.cumsum(lengths) - lengths
    order = np.argsort(lengths, kind="stable")
    order = order[lengths[order] > 0]
    while len(order):
        # Lines of similar length share a padded block.
        n = max(1, min(len(order), PADDED_CELLS // max(1, int(lengths[order[min(len(order), 2048) - 1]])), 2048))
        rows, order = order[:n], order[n:]
        size = int(lengths[rows].max())
        inside = np.arange(size)[:, None] < lengths[rows]
        at = np.where(inside, starts[rows] + np.arange(size)[:, None], 0)
        factor = np.stack([np.ones(at.shape), np.exp(np.clip(weights[at], -30, 30))], -1)
        ahead = np.empty_like(factor)
        state = np.full((n, 2), 1.0)
        for t in range(size):
            state = (state if t == 0 else state @ follow) * factor[t]
            state /= state.sum(1, keepdims=True)
            ahead[t] = state
        back = np.ones((n, 2))
        both = np.empty(at.shape)
        for t in range(size - 1, -1, -1):
            joint = ahead[t] * back
            both[t] = joint[:, 1] / joint.sum(1)
            if t:
                seen = factor[t] * back
                if expect is not None:
                    pair = ahead[t - 1][:, :, None] * follow * seen[:, None, :]
                    expect += (pair / pair.sum((1, 2), keepdims=True))[inside[t]].sum(0)
                back = np.where(inside[t][:, None], seen @ follow.T, 1.0)
                back /= back.sum(1, keepdims=True)
        out[at[inside]] = both[inside]
    return out


class SpanTagger:
    """Weights of features for the toxic label and factors for label pairs."""

    def __init__(self):
        self.weight: dict[str, float] = {}
        self.bias = -8.0
        self.follow = np.ones((2, 2))

    def fit(self, toxic: list[str], clean: list[str]) -> None:
        docs = [[LETTERS.findall(line) for line in text.lower().split("\n")] for text in [*toxic, *clean]]
        seen = [Counter(f for doc in part for f in {f for line in doc for w in line for f in features(w)})
                for part in (docs[:len(toxic)], docs[len(toxic):])]
        expected = len(toxic) / max(1, len(clean))
        tell = {f for f, n in seen[0].items() if n >= max(MIN_DOCS, MIN_SHARE * len(toxic))
                and seen[1][f] * expected * 20 < n}
        lines, labels = [], []
        for i, doc in enumerate(docs):
            for line in doc:
                marks = [i < len(toxic) and any(f in tell for f in features(w)) for w in line]
                if line and (any(marks) or len(lines) % 2 == 0 or i >= len(toxic)):
                    lines.append(line)
                    labels.append(marks)
        some = np.random.default_rng(0).permutation(len(lines))[:TRAINING_LINES]
        lines, labels = [lines[i] for i in some], [labels[i] for i in some]
        if not any(map(any, labels)):
            return
        names = sorted({f for line in lines for w in line for f in features(w)})
        index = {f: i for i, f in enumerate(names)}
        words = [[index[f] for f in features(w)] for line in lines for w in line]
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        feature = np.concatenate(words)
        lengths = np.array([len(line) for line in lines])
        wanted = np.concatenate(labels).astype(float)
        first = np.zeros(len(wanted), bool)
        first[np.cumsum(lengths) - lengths] = True
        pairs = np.zeros((2, 2))
        np.add.at(pairs, (wanted[:-1][~first[1:]].astype(int), wanted[1:][~first[1:]].astype(int)), 1)
        value, bias, follow = np.zeros(len(names)), self.bias, np.zeros((2, 2))
        for _ in range(ROUNDS):
            expect = np.zeros((2, 2))
            scores = bias + np.bincount(word, value[feature], len(words))
            error = wanted - marginals(scores, lengths, np.exp(follow), expect)
            step = np.bincount(feature, error[word], len(names)) - 0.01 * value
            value += 2.0 * step / (1 + np.abs(step))
            follow += 0.5 * (pairs - expect) / (10 + pairs + expect)
        self.weight = {f: float(v) for f, v in zip(names, value) if abs(v) > 0.05}
        self.follow = np.exp(follow)

    def __call__(self, word: str) -> float:
        return self.bias + sum(self.weight.get(f, 0.0) for f in features(word))


class _Scores(dict):
    def __init__(self, tagger: SpanTagger):
        super().__init__()
        self._tagger = tagger

    def __missing__(self, word: str) -> float:
        if len(self) >= MAX_CACHED_WORDS:
            self.clear()
        self[word] = score = self._tagger(word)
        return score


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> SpanTagger:
    """Train on at most ``TOXIC_TEXTS`` and ``CLEAN_TEXTS`` labelled documents."""
    chosen = [r for value, n in ((1, TOXIC_TEXTS), (0, CLEAN_TEXTS))
              for r in labels.where((F.col("toxic") == value) & F.col("doc_id").isNotNull()).select("doc_id", "toxic").take(n)]
    sample = F.broadcast(docs.sparkSession.createDataFrame(chosen, "doc_id long, toxic int"))
    rows = docs.where("text is not null").select("doc_id", "text").join(sample, "doc_id").select("text", "toxic").collect()
    model = SpanTagger()
    model.fit(*([r["text"] for r in rows if r["toxic"] == value] for value in (1, 0)))
    return model


def toxic_spans(docs: DataFrame, model: SpanTagger, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row ``doc_id``, ``score`` from 0 to 1 and ``spans``, the offsets of words that are likely toxic.

    Offsets are code points, the end exclusive. Null texts and texts without letters
    score 0. Repeated rows are scored one by one.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("score", pa.float64()),
                        ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight = _Scores(model).__getitem__
        for batch in slices(batches, 1):
            texts = [t or "" for t in batch.column(1).to_pylist()]
            lines = [[LETTERS.findall(line) for line in t.split("\n")] for t in texts]
            lengths = np.array([len(line) for doc in lines for line in doc], int)
            weights = np.fromiter((weight(w.lower()) for doc in lines for line in doc for w in line), float, lengths.sum())
            chance = marginals(weights, lengths, model.follow)
            ends = np.cumsum([sum(map(len, doc)) for doc in lines])
            scores, spans = [], []
            for text, start, end in zip(texts, np.append(0, ends), ends):
                own = chance[start:end]
                scores.append(float(own.max(initial=0.0)))
                found = [m.span() for m in LETTERS.finditer(text)] if scores[-1] >= 0.5 else []
                spans.append([{"start": a, "end": b} for (a, b), p in zip(found, own) if p >= 0.5])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores, pa.float64()), pa.array(spans, schema.field("spans").type)], schema=schema)

    rows = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
    return rows.mapInArrow(run, "doc_id long, score double, spans array<struct<start:int,end:int>>")


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the labels is held out of training."""
    docs, labels = read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels")
    model = fit_toxicity(docs, labels.where(~in_fold("doc_id", 3, 1)))
    return toxic_spans(docs, model).select(
        "doc_id", in_fold("doc_id", 3, 1).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "spans")
