"""Language of documents, read byte by byte by a small recurrent network.

A gated recurrent layer reads a text's bytes in both directions and gives every position its own
chances for the languages; a document's chances are the means over all of its positions. A text
in two languages therefore gets a share for each. Texts are read in passages of ``PASSAGE``
bytes, which are independent of each other, so that many are read at once and a text of any
length takes the same memory. Everything is trained here, in numpy, by backpropagation through
time on documents whose language is known.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.shared import text_slices

PASSAGE = 128
HIDDEN = 8
# Documents of each language, and in all, that training uses at most, and passages of each of them.
MAX_LANGUAGE_ROWS, MAX_TRAINING_ROWS, TRAINING_PASSAGES = 1_000, 20_000, 2
# Passages that are read at once.
AT_ONCE = 1024
# Predicted for texts without any letter.
UNKNOWN = "und"
Weights = dict[str, np.ndarray]


@dataclass
class Network:
    languages: list[str]
    weights: Weights


def passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All bytes of ``texts``, and the start, length and text number of each passage, in order.

    Every byte lies in exactly one passage; empty texts have none.
    """
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    n = -(-np.diff(offsets) // PASSAGE)
    text = np.repeat(np.arange(len(texts)), n)
    start = offsets[text] + PASSAGE * (np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n))
    return data, start, np.minimum(PASSAGE, offsets[text + 1] - start), text


def blocks(start: np.ndarray, length: np.ndarray, at_once: int) -> list[np.ndarray]:
    """Numbers of the passages in groups to read at once, the longest first within and between them."""
    order = np.argsort(-length, kind="stable")
    return [order[at : at + at_once] for at in range(0, len(order), at_once)]


def _codes(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of passages, a row for each position, and how many of them reach that position. The longest comes first."""
    steps = np.arange(length[0] if len(length) else 0)
    reach = np.searchsorted(-length, -steps, "left")
    return data[np.minimum(start + steps[:, None], len(data) - 1)], reach


def _bent(x: np.ndarray) -> np.ndarray:
    """x / (1 + |x|), in place: bounded like tanh, and several times faster to compute."""
    x /= 1 + np.abs(x)
    return x


def _read(net: Weights, way: str, codes: np.ndarray, reach: np.ndarray, keep: list | None = None):
    """Yields each step's position and the states of the passages that reach it, one column for each."""
    w, u, c = (net[way + name] for name in "wuc")
    h = np.zeros((HIDDEN, codes.shape[1]), w.dtype)
    for t in range(len(codes)) if way == "f" else range(len(codes) - 1, -1, -1):
        old = h[:, : reach[t]]
        a, s = np.take(w, codes[t, : reach[t]], axis=1), u @ old
        gates = _bent(a[: 2 * HIDDEN] + s[: 2 * HIDDEN])
        gates += 1
        gates *= 0.5
        z, r = gates[:HIDDEN], gates[HIDDEN:]
        s_n = s[2 * HIDDEN :] + c
        n = _bent(a[2 * HIDDEN :] + r * s_n)
        if keep is not None:
            keep.append((t, old.copy(), z, r, s_n, n))
        old += z * (n - old)
        yield t, old


def _chances(logits: np.ndarray) -> np.ndarray:
    logits -= logits.max(axis=0)
    np.exp(logits, out=logits)
    logits /= logits.sum(axis=0)
    return logits


def position_sums(net: Weights, codes: np.ndarray, reach: np.ndarray) -> np.ndarray:
    """Sum of each passage's chances over its positions: a row for each language."""
    ahead = [net["fo"] @ h + net["bias"] for _, h in _read(net, "f", codes, reach)]
    sums = np.zeros((len(net["bias"]), codes.shape[1]))
    for t, h in _read(net, "b", codes, reach):
        sums[:, : reach[t]] += _chances(ahead[t] + net["bo"] @ h)
    return sums


def loss_and_gradients(net: Weights, codes: np.ndarray, reach: np.ndarray, labels: np.ndarray) -> tuple[float, Weights]:
    """Mean surprise at the right language over all positions, and its gradients.

    The gradients are taken back through every step of both directions.
    """
    kept: dict[str, list] = {"f": [], "b": []}
    states = {way: {t: h.copy() for t, h in _read(net, way, codes, reach, kept[way])} for way in "fb"}
    grads, total, loss = {name: np.zeros_like(value) for name, value in net.items()}, reach.sum(), 0.0
    slopes = {}
    for t, n in enumerate(reach):
        some = labels[:n], np.arange(n)
        chance = _chances(net["fo"] @ states["f"][t] + net["bo"] @ states["b"][t] + net["bias"])
        loss -= np.log(np.maximum(chance[some], 1e-30)).sum() / total
        chance[some] -= 1
        slopes[t] = chance / total
        grads["bias"] += slopes[t].sum(axis=1, keepdims=True)
    for way in "fb":
        u, inputs = net[way + "u"], []
        d_h = np.zeros((HIDDEN, codes.shape[1]), u.dtype)
        for t, h, z, r, s_n, n in reversed(kept[way]):
            grads[way + "o"] += slopes[t] @ states[way][t].T
            here = d_h[:, : reach[t]]
            here += net[way + "o"].T @ slopes[t]
            # The slope of y = x / (1 + |x|) is (1 - |y|)^2; a gate is (1 + y) / 2.
            d_n = here * z * (1 - np.abs(n)) ** 2
            d_z, d_r = (0.5 * (1 - np.abs(2 * gate - 1)) ** 2 for gate in (z, r))
            d_a = np.concatenate([here * (n - h) * d_z, d_n * s_n * d_r, d_n])
            d_s = np.concatenate([d_a[: 2 * HIDDEN], d_n * r])
            grads[way + "u"] += d_s @ h.T
            grads[way + "c"] += d_s[2 * HIDDEN :].sum(axis=1, keepdims=True)
            inputs.append((codes[t, : reach[t]], d_a))
            here *= 1 - z
            here += u.T @ d_s
        which, values = (np.concatenate(part, axis=-1) for part in zip(*inputs))
        grads[way + "w"] += np.stack([np.bincount(which, row, 256) for row in values]).astype(u.dtype)
    return loss, grads


def new_weights(n_languages: int, seed: int = 7) -> Weights:
    rng, made = np.random.default_rng(seed), {"bias": (n_languages, 1, 0)}
    for way in "fb":
        made |= {way + "w": (3 * HIDDEN, 256, 0.3), way + "u": (3 * HIDDEN, HIDDEN, 0.3), way + "c": (HIDDEN, 1, 0), way + "o": (n_languages, HIDDEN, 0.3)}
    return {name: (scale * rng.standard_normal((a, b))).astype(np.float32) for name, (a, b, scale) in made.items()}


def fit(texts: pa.Array, languages: list[str], epochs: int = 8, batch: int = 256, rate: float = 0.02, seed: int = 7) -> Network:
    """A network trained by Adam on whole ``texts``, each in the language given for it."""
    known = sorted(set(languages))
    labels = np.searchsorted(known, languages) if known else np.zeros(0, np.int64)
    net, rng = new_weights(len(known), seed), np.random.default_rng(seed)
    data, start, length, text = passages(texts)
    if len(known) < 2:
        return Network(known, net)
    first, second, step = {k: np.zeros_like(v) for k, v in net.items()}, {k: np.zeros_like(v) for k, v in net.items()}, 0
    epochs = max(epochs, -(-60 * batch // max(len(start), 1)))
    for epoch in range(epochs):
        order = rng.permutation(len(start))
        for at in range(0, len(order), batch):
            some = order[at : at + batch]
            some = some[np.argsort(-length[some], kind="stable")]
            _, grads = loss_and_gradients(net, *_codes(data, start[some], length[some]), labels[text[some]])
            step += 1
            size = np.sqrt(sum((g**2).sum() for g in grads.values()))
            for name in net:
                grad = grads[name] / max(1, size)
                first[name] += 0.1 * (grad - first[name])
                second[name] += 0.01 * (grad**2 - second[name])
                pace = rate * (1 - epoch / epochs) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
                net[name] -= pace * first[name] / (np.sqrt(second[name]) + 1e-7)
    return Network(known, net)


def text_chances(net: Weights, texts: pa.Array) -> np.ndarray:
    """Chance of each language for each text, a row for each text; zeros for empty texts."""
    data, start, length, text = passages(texts)
    sums, n_bytes = np.zeros((len(texts), len(net["bias"]))), np.zeros(len(texts))
    for some in blocks(start, length, AT_ONCE):
        found = position_sums(net, *_codes(data, start[some], length[some]))
        np.add.at(sums, text[some], found.T)
    np.add.at(n_bytes, text, length)
    return sums / np.maximum(n_bytes, 1)[:, None]


@F.arrow_udf(T.StringType())
def _spread_passages(texts: pa.Array) -> pa.Array:
    """Some passages of each text, evenly spread over all of it and joined; characters cut in two are left out."""
    out = []
    for part in text_slices(texts):
        data, start, length, text = passages(part)
        bounds = np.searchsorted(text, np.arange(len(part) + 1))
        for a, b in zip(bounds[:-1], bounds[1:]):
            some = np.unique(np.linspace(a, b - 1, TRAINING_PASSAGES).round().astype(np.int64)) if b > a else []
            out.append(b"".join(data[start[i] : start[i] + length[i]].tobytes() for i in some).decode("utf-8", "ignore"))
    return pa.array(out, pa.string())


def train(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    language_col: str = "lang",
    max_language_rows: int = MAX_LANGUAGE_ROWS,
    max_rows: int = MAX_TRAINING_ROWS,
) -> Network:
    """A network fitted to the documents whose language is known.

    At most ``max_language_rows`` documents of each language are taken, those with the smallest
    hash of their id, and ``max_rows`` in all, so that rare languages are learned too. Rows
    without an id, a text or a language are left out.
    """
    rows = docs.where(F.col(id_col).isNotNull() & F.col(language_col).isNotNull() & F.col(text_col).isNotNull())
    rows = rows.select(F.xxhash64(F.col(id_col).cast("string")).alias("_hash"), F.col(language_col).alias("_language"), F.col(text_col).alias("_text"))
    place = F.row_number().over(Window.partitionBy("_language").orderBy("_hash"))
    keys = rows.select("_hash", "_language").distinct().withColumn("_place", place)
    chosen = keys.where(F.col("_place") <= max_language_rows).orderBy("_place", "_hash", "_language").limit(max_rows)
    # Rows with one id count as one document, with whichever text comes first.
    found = rows.join(F.broadcast(chosen), ["_hash", "_language"]).select("_hash", "_language", _spread_passages("_text").alias("_text"))
    taken = found.groupBy("_hash", "_language").agg(F.min("_text").alias("_text")).toPandas().sort_values(["_hash", "_language"])
    return fit(pa.array(taken["_text"], pa.string()), list(taken["_language"]))


def predict(text: Column | str, net: Network) -> Column:
    """The likeliest language of whole texts and its chance, as a struct of ``language`` and ``score``.

    A text that is null or has no letter, and every text when no language was learned, gets
    ``und`` with score 0. Of equally likely languages the first by name is taken.
    """
    kind = pa.struct([("language", pa.string()), ("score", pa.float64())])
    names = pa.array(net.languages, pa.string())

    @F.arrow_udf(T.StructType([T.StructField("language", T.StringType()), T.StructField("score", T.DoubleType())]))
    def language(texts: pa.Array) -> pa.Array:
        parts = []
        for part in text_slices(texts):
            chances = text_chances(net.weights, part)
            best = chances.argmax(axis=1)
            parts.append(pa.StructArray.from_arrays([names.take(pa.array(best)), pa.array(chances[np.arange(len(best)), best].clip(0, 1))], fields=list(kind)))
        return pa.concat_arrays(parts) if parts else pa.array([], kind)

    text = F.col(text) if isinstance(text, str) else text
    unknown = F.struct(F.lit(UNKNOWN).alias("language"), F.lit(0.0).alias("score"))
    return F.when(text.rlike(r"\p{L}"), language(text)).otherwise(unknown) if net.languages else unknown
