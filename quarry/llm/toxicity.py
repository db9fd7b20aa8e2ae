"""Toxicity of documents, scored by a small recurrent network over overlapping windows of words.

Each word enters the network as an embedding of the whole word and the mean embedding of its
character trigrams, so that unseen forms of a known stem count too. A gated recurrent layer
reads each window in both directions, attention pools its states, and a logistic output scores
the window. A document's score is that of its most toxic window. Everything is trained here, in
numpy, on labelled documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.shared import Words, by_slices, byte_table, labelled_sample, split_words

WINDOW = 32
# Words between the starts of two windows, when scoring and when training.
STEP, TRAINING_STEP = 16, 26
# Labelled documents that training uses at most.
MAX_TRAINING_ROWS = 4_000
# Windows of clean documents for each window of a toxic one, in training.
CLEAN_SHARE = 4
# Words of fewer training documents have no embedding of their own, only their trigrams'.
LEAST_TEXTS = 6
WORD_SLOTS, TRIGRAM_SLOTS, WIDTH, HIDDEN = 1 << 15, 1 << 13, 8, 8
BYTES = byte_table(lower=True, only_letters=True)
Weights = dict[str, np.ndarray]


def windows_of(words: Words, step: int = STEP) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers of every window, a row of ``WINDOW`` each with -1 behind a text's end, and the text of each.

    Windows start every ``step`` words until one reaches the end; a text without words has one empty window.
    """
    counts = np.diff(words.bounds)
    n = 1 + np.maximum(0, -(-(counts - WINDOW) // step))
    text = np.repeat(np.arange(len(counts)), n)
    start = step * (np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n))
    inside = start[:, None] + np.arange(WINDOW)
    return np.where(inside < counts[text][:, None], words.bounds[text][:, None] + inside, -1), text


def trigrams_of(words: Words, some: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slots of the trigrams around each byte of ``some`` words, given by number, and where each word's begin."""
    size = words.ends[some] - words.starts[some]
    bounds = np.concatenate([[0], np.cumsum(size)])
    at = np.arange(bounds[-1]) + np.repeat(words.starts[some] - bounds[:-1], size)
    before, here, after = (words.data[np.maximum(at + k, 0)].astype(np.int64) for k in (-1, 0, 1))
    before[at == 0] = 32
    return ((before * 961 + here) * 967 + after) * 2654435761 >> 9 & (TRIGRAM_SLOTS - 1), bounds


def word_inputs(net: Weights, slots: np.ndarray, codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The input vector of each word, and one of zeros at the end, which position -1 finds."""
    out = np.zeros((len(slots) + 1, 2 * WIDTH), np.float32)
    if len(slots):
        out[:-1, :WIDTH] = net["words"][net["place"][slots]]
        out[:-1, WIDTH:] = np.add.reduceat(net["trigrams"][codes], bounds[:-1], axis=0) / np.diff(bounds)[:, None]
    return out


def different_words(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Number of the first occurrence of each different word, and which of them stands at each position.

    One more position at the end stands for no word.
    """
    _, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
    return first, np.append(which, len(first))


def _sums(rows: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """Sums of the rows of ``values`` that have the same number in ``rows``, for numbers below ``n``."""
    return np.stack([np.bincount(rows, column, n) for column in values.T], axis=1).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _read(net: Weights, way: str, x: np.ndarray, there: np.ndarray, steps: range, keep: list | None) -> list[np.ndarray]:
    """States of one direction after each step, by position; hidden units come first, windows second."""
    h, out = np.zeros((HIDDEN, x.shape[1]), np.float32), [np.zeros(0)] * WINDOW
    w, u, b, c = (net[way + name] for name in "wubc")
    for t in steps:
        a, s = w.T @ x[t].T + b, u.T @ h
        gates = _sigmoid(a[: 2 * HIDDEN] + s[: 2 * HIDDEN])
        z, r = gates[:HIDDEN], gates[HIDDEN:]
        s_n = s[2 * HIDDEN :] + c
        n = np.tanh(a[2 * HIDDEN :] + r * s_n)
        if keep is not None:
            keep.append((t, h, z, r, s_n, n))
        h = h + there[t] * (1 - z) * (n - h)
        out[t] = h
    return out


def forward(net: Weights, x: np.ndarray, there: np.ndarray, kept: dict | None = None) -> np.ndarray:
    """Logit of each window. ``x`` is by position, window and input; ``there`` tells which positions have a word."""
    ways = {"f": range(WINDOW), "b": range(WINDOW - 1, -1, -1)}
    notes = {way: [] if kept is not None else None for way in ways}
    states = np.concatenate([np.stack(_read(net, way, x, there, steps, notes[way])) for way, steps in ways.items()], axis=1)
    pull = np.einsum("k,tkn->tn", net["attend"], states) + np.where(there > 0, 0, -30).astype(np.float32)
    share = np.exp(pull - pull.max(axis=0))
    share /= share.sum(axis=0)
    pooled = np.einsum("tn,tkn->kn", share, states)
    if kept is not None:
        kept.update(notes=notes, states=states, share=share, pooled=pooled)
    return net["out"] @ pooled + net["bias"]


def backward(net: Weights, x: np.ndarray, there: np.ndarray, kept: dict, slope: np.ndarray) -> tuple[Weights, np.ndarray]:
    """Gradients of all weights but the embeddings, and those of ``x``, for the logits' ``slope``."""
    states, share, pooled = kept["states"], kept["share"], kept["pooled"]
    grads = {"out": pooled @ slope, "bias": slope.sum(keepdims=True)}
    d_pooled = net["out"][:, None] * slope
    d_pull = share * np.einsum("kn,tkn->tn", d_pooled, states - pooled)
    grads["attend"] = np.einsum("tn,tkn->k", d_pull, states)
    d_states = share[:, None] * d_pooled + net["attend"][None, :, None] * d_pull[:, None]
    d_x = np.zeros_like(x)
    for k, way in enumerate("fb"):
        w, u = net[way + "w"], net[way + "u"]
        g = {name: np.zeros_like(net[way + name]) for name in "wubc"}
        d_h = np.zeros_like(states[0, :HIDDEN])
        for t, h, z, r, s_n, n in reversed(kept["notes"][way]):
            d_h = d_h + d_states[t, k * HIDDEN : (k + 1) * HIDDEN]
            move = there[t] * d_h
            d_n = move * (1 - z) * (1 - n * n)
            d_a = np.concatenate([-move * (n - h) * z * (1 - z), d_n * s_n * r * (1 - r), d_n])
            d_s = np.concatenate([d_a[: 2 * HIDDEN], d_n * r])
            g["w"] += (d_a @ x[t]).T
            g["u"] += h @ d_s.T
            g["b"] += d_a.sum(axis=1, keepdims=True)
            g["c"] += d_s[2 * HIDDEN :].sum(axis=1, keepdims=True)
            d_x[t] += (w @ d_a).T
            d_h = d_h - move * (1 - z) + u @ d_s
        grads |= {way + name: value for name, value in g.items()}
    return grads, d_x


def new_network(seed: int = 5) -> Weights:
    rng = np.random.default_rng(seed)
    made = {"words": (WORD_SLOTS + 1, WIDTH, 0.1), "trigrams": (TRIGRAM_SLOTS, WIDTH, 0.1)}
    for way in "fb":
        made |= {way + "w": (2 * WIDTH, 3 * HIDDEN, 0.25), way + "u": (HIDDEN, 3 * HIDDEN, 0.25), way + "b": (3 * HIDDEN, 1, 0), way + "c": (HIDDEN, 1, 0)}
    net = {name: (scale * rng.standard_normal((a, b))).astype(np.float32) for name, (a, b, scale) in made.items()}
    net |= {name: (0.25 * rng.standard_normal(2 * HIDDEN)).astype(np.float32) for name in ("attend", "out")}
    return net | {"bias": np.zeros(1, np.float32), "place": np.arange(WORD_SLOTS)}


def _logits(net: Weights, inputs: np.ndarray, places: np.ndarray, at_once: int = 768) -> np.ndarray:
    parts = [places[at : at + at_once].T for at in range(0, len(places), at_once)]
    found = [forward(net, inputs[part], (part < len(inputs) - 1).astype(np.float32)) for part in parts]
    return np.concatenate(found) if found else np.zeros(0)


def text_scores(net: Weights, texts: pa.Array) -> np.ndarray:
    """Score of each text: that of its most toxic window."""
    words = split_words(texts, BYTES)
    places, text = windows_of(words)
    first, which = different_words(words)
    inputs = word_inputs(net, (words.hashes[first] % WORD_SLOTS).astype(np.int64), *trigrams_of(words, first))
    most = np.full(len(texts), -np.inf)
    np.maximum.at(most, text, _logits(net, inputs, which[places]))
    return _sigmoid(most)


def fit(texts: pa.Array, labels: np.ndarray, epochs: int = 4, batches: int = 60, rate: float = 0.015, seed: int = 5) -> Weights:
    """A network trained on windows of labelled texts by Adam, in at least ``batches`` steps an epoch where there is enough text.

    A toxic text need not be toxic throughout: after the first epoch, only those of its windows
    count as toxic that the network takes for it, and its most toxic one. Windows of clean texts
    are thinned out, and the output's bias is corrected for that. Without texts of both labels
    the network isn't trained and scores their share.
    """
    net, rng = new_network(seed), np.random.default_rng(seed)
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    if len(np.unique(labels)) < 2:
        return net | {"out": 0 * net["out"], "bias": np.log([share / (1 - share)]).astype(np.float32)}
    words = split_words(texts, BYTES)
    places, text = windows_of(words, TRAINING_STEP)
    different, which = different_words(words)
    codes, bounds = trigrams_of(words, different)
    slots, y, places = (words.hashes[different] % WORD_SLOTS).astype(np.int64), labels[text].astype(np.float32), which[places]
    in_texts = np.unique(slots[which[:-1]] * len(texts) + np.repeat(np.arange(len(texts)), np.diff(words.bounds))) // len(texts)
    net["place"] = np.where(np.bincount(in_texts, minlength=WORD_SLOTS) < LEAST_TEXTS, WORD_SLOTS, np.arange(WORD_SLOTS))
    toxic, clean = np.flatnonzero(y == 1), np.flatnonzero(y == 0)
    trained = [name for name in net if name != "place"]
    first, second, step = {k: np.zeros_like(net[k]) for k in trained}, {k: np.zeros_like(net[k]) for k in trained}, 0
    for epoch in range(epochs):
        if epoch:
            logits = _logits(net, word_inputs(net, slots, codes, bounds), places[toxic])
            most = np.full(len(texts), -np.inf)
            np.maximum.at(most, text[toxic], logits)
            shown = toxic[(logits > 0) | (logits == most[text[toxic]])]
        else:
            shown = toxic
        taken = min(len(clean), CLEAN_SHARE * len(toxic))
        rows = rng.permutation(np.concatenate([shown, rng.choice(clean, taken, replace=False)]))
        batch = min(512, max(16, len(rows) // batches))
        for at in range(0, len(rows), batch):
            some = rows[at : at + batch]
            there = places[some].T < len(different)
            used, position = np.unique(places[some].T[there], return_inverse=True)
            row = np.full(there.shape, len(used))
            row[there] = position
            size = bounds[used + 1] - bounds[used]
            own = np.concatenate([[0], np.cumsum(size)])
            code = codes[np.arange(own[-1]) + np.repeat(bounds[used] - own[:-1], size)]
            x, kept, there = word_inputs(net, slots[used], code, own)[row], {}, there.astype(np.float32)
            slope = (_sigmoid(forward(net, x, there, kept)) - y[some]) / len(some)
            grads, d_x = backward(net, x, there, kept, slope)
            d_word = _sums(row.ravel(), d_x.reshape(-1, 2 * WIDTH), len(used) + 1)[:-1]
            grads["words"] = _sums(net["place"][slots[used]], d_word[:, :WIDTH], WORD_SLOTS + 1)
            grads["trigrams"] = _sums(code, np.repeat(d_word[:, WIDTH:] / size[:, None], size, axis=0), TRIGRAM_SLOTS)
            step += 1
            for name in trained:
                first[name] += 0.1 * (grads[name] - first[name])
                second[name] += 0.01 * (grads[name] ** 2 - second[name])
                pace = rate * (1 - epoch / epochs) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
                net[name] -= pace * first[name] / (np.sqrt(second[name]) + 1e-7)
    net["bias"] += np.float32(np.log(taken / len(clean)))
    return net


def train(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_rows: int = MAX_TRAINING_ROWS,
) -> Weights:
    """A network fitted to at most ``max_rows`` labelled documents; labels without a value or an id are left out."""
    rows = labelled_sample(docs, labels, id_col, text_col, label_col, max_rows).toPandas().sort_values(["label", "text"])
    return fit(pa.array(rows["text"], pa.string()), rows["label"].to_numpy(np.int64))


def score(text: Column | str, net: Weights) -> Column:
    """Toxicity of whole texts, from 0 to 1. Nulls count as empty texts."""

    @F.arrow_udf(T.DoubleType())
    def toxicity(texts: pa.Array) -> pa.Array:
        return by_slices(texts, lambda part: pa.array(text_scores(net, part), pa.float64()), pa.float64())

    return toxicity(text)
