"""Language identification with a small bidirectional recurrent network over bytes.

The network reads windows of a text in both directions and gives every byte a
probability for each language; a document's probabilities are their mean over the
whole text. It is trained here, by backpropagation through time, on a bounded sample.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.llm.common import read
from marketpulse.llm.words import slices

WINDOW = 64
HIDDEN = 12
TEXTS_PER_LANGUAGE = 200
STEPS = 250
BATCH = 256
UNDETERMINED = "und"
LETTER = regex.compile(r"\p{L}")


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class ByteTagger:
    """Gated recurrent units in both directions and a softmax over labels at each byte."""

    def __init__(self, n_labels: int, seed: int = 0):
        rng = np.random.default_rng(seed)
        h = HIDDEN
        shapes = {"in0": (256, 3 * h), "in1": (256, 3 * h), "rec0": (h, 3 * h), "rec1": (h, 3 * h), "out": (2 * h, n_labels)}
        self.weights = {n: rng.normal(0, 0.3, s).astype(np.float32) for n, s in shapes.items()}

    def states(self, x: np.ndarray, side: int, keep: bool) -> tuple[np.ndarray, list]:
        """Hidden states for byte windows ``x`` (rows are positions), read from the start."""
        table, recurrent, h = self.weights[f"in{side}"], self.weights[f"rec{side}"], HIDDEN
        state = np.zeros((x.shape[1], h), np.float32)
        out, tape = np.empty((*x.shape, h), np.float32), []
        for t, column in enumerate(x):
            given, past = table[column], state @ recurrent
            gates = _sigmoid(given[:, :2 * h] + past[:, :2 * h])
            update, reset = gates[:, :h], gates[:, h:]
            new = np.tanh(given[:, 2 * h:] + reset * past[:, 2 * h:])
            if keep:
                tape.append((state, update, reset, new, past[:, 2 * h:]))
            state = new + update * (state - new)
            out[t] = state
        return out, tape

    def probabilities(self, x: np.ndarray, keep: bool = False):
        """Label probabilities (position, window, label) of windows ``x`` (window, position)."""
        x = np.ascontiguousarray(x.T)
        ahead, tape0 = self.states(x, 0, keep)
        back, tape1 = self.states(x[::-1], 1, keep)
        out = self.weights["out"]
        scores = ahead @ out[:HIDDEN] + back[::-1] @ out[HIDDEN:]
        scores = np.exp(scores - scores.max(-1, keepdims=True))
        scores /= scores.sum(-1, keepdims=True)
        return (scores, (x, ahead, back, tape0, tape1)) if keep else scores

    def gradients(self, x: np.ndarray, labels: np.ndarray, inside: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean log loss over the positions ``inside`` the texts."""
        scores, (bytes_, ahead, back, *tapes) = self.probabilities(x, keep=True)
        scores[:, np.arange(len(labels)), labels] -= 1
        delta = scores * (inside.T / inside.sum())[..., None]
        out = self.weights["out"]
        states = (ahead, back[::-1])
        grads = {"out": np.concatenate([np.einsum("tbh,tbl->hl", s, delta) for s in states])}
        for side, tape in enumerate(tapes):
            given = delta @ out[side * HIDDEN:(side + 1) * HIDDEN].T
            order = bytes_
            if side:
                given, order = given[::-1], bytes_[::-1]
            recurrent = self.weights[f"rec{side}"]
            table, weights = np.zeros((256, 3 * HIDDEN), np.float32), np.zeros_like(recurrent)
            carry = np.zeros_like(given[0])
            for t in range(len(tape) - 1, -1, -1):
                state, update, reset, new, past = tape[t]
                carry = carry + given[t]
                d_new = carry * (1 - update) * (1 - new * new)
                d_update = carry * (state - new) * update * (1 - update)
                d_reset = d_new * past * reset * (1 - reset)
                to_past = np.concatenate([d_update, d_reset, d_new * reset], 1)
                np.add.at(table, order[t], np.concatenate([d_update, d_reset, d_new], 1))
                weights += state.T @ to_past
                carry = carry * update + to_past @ recurrent.T
            grads |= {f"in{side}": table, f"rec{side}": weights}
        return grads

    def fit(self, texts: list[bytes], labels: np.ndarray, seed: int = 0) -> None:
        """Train on random windows, some cut short so that short texts are known too (Adam)."""
        rng = np.random.default_rng(seed)
        mean = {n: np.zeros_like(w) for n, w in self.weights.items()}
        square = {n: np.zeros_like(w) for n, w in self.weights.items()}
        by_label = [np.flatnonzero(labels == k) for k in range(labels.max() + 1)]
        for step in range(1, STEPS + 1):
            wanted = rng.integers(0, len(by_label), BATCH)
            x, inside = np.zeros((BATCH, WINDOW), np.uint8), np.zeros((BATCH, WINDOW), np.float32)
            for i, label in enumerate(wanted):
                text = texts[rng.choice(by_label[label])]
                start = rng.integers(0, max(1, len(text) - WINDOW))
                part = text[start:start + (WINDOW if i % 4 else rng.integers(6, WINDOW))]
                x[i, :len(part)], inside[i, :len(part)] = np.frombuffer(part, np.uint8), 1
            rate = 0.02 * min(1, 2 * (1 - step / (STEPS + 1)))
            for name, grad in self.gradients(x, wanted, inside).items():
                mean[name] += 0.1 * (grad - mean[name])
                square[name] += 0.01 * (grad * grad - square[name])
                self.weights[name] -= rate * (mean[name] / (1 - 0.9**step)) / (
                    np.sqrt(square[name] / (1 - 0.99**step)) + 1e-8)


def fit_languages(docs: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> tuple[ByteTagger, list[str]]:
    """Train on at most ``per_language`` texts of each value of ``lang``."""
    docs = docs.where("lang is not null and length(text) > 0")
    names = sorted(r[0] for r in docs.select("lang").distinct().collect())
    texts, labels = [], []
    for k, name in enumerate(names):
        own = [r[0].encode() for r in docs.where(F.col("lang") == name).select("text").take(per_language)]
        texts += own
        labels += [k] * len(own)
    model = ByteTagger(len(names))
    if len(names) > 1:
        model.fit(texts, np.array(labels))
    return model, names


def predict_languages(docs: DataFrame, model: ByteTagger, names: list[str], id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Per row ``doc_id``, ``lang_pred`` and ``score``, the mean probability of that language over all bytes.

    A text that is null or has no letter, and every text of a model without
    languages, is ``und`` with score 0. Repeated rows are predicted one by one.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("lang_pred", pa.string()), ("score", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            texts = [t or "" for t in batch.column(1).to_pylist()]
            data = [t.encode() if names and LETTER.search(t) else b"" for t in texts]
            counts = np.array([-(-len(d) // WINDOW) for d in data])
            windows = np.frombuffer(b"".join(d.ljust(n * WINDOW, b"\0") for d, n in zip(data, counts)), np.uint8)
            windows = windows.reshape(-1, WINDOW)
            sums = np.zeros((len(windows), max(1, len(names))))
            for start in range(0, len(windows), 4096):
                part = windows[start:start + 4096]
                sums[start:start + len(part)] = np.einsum("tbl,bt->bl", model.probabilities(part), part != 0)
            total = np.zeros((len(data), sums.shape[1]))
            np.add.at(total, np.repeat(np.arange(len(data)), counts), sums)
            share = total / np.maximum(total.sum(1, keepdims=True), 1e-9)
            best = share.argmax(1)
            labels = [names[b] if d else UNDETERMINED for b, d in zip(best, data)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(labels, pa.string()), pa.array(np.clip(share.max(1), 0, 1))], schema=schema)

    rows = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
    return rows.mapInArrow(run, "doc_id long, lang_pred string, score double")


def in_fold(id_col: str, folds: int, fold: int) -> Column:
    """Whether the id's checksum falls into one of ``folds`` equal parts."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == fold, F.lit(False))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of the documents is held out of training."""
    docs = read(spark, sf_dir, "documents")
    model, names = fit_languages(docs.where(~in_fold("doc_id", 5, 0)))
    return predict_languages(docs, model, names).select("doc_id", in_fold("doc_id", 5, 0).alias("held_out"), "lang_pred", "score")
