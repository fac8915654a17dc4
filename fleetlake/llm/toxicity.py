"""Toxicity scores from a bidirectional gated recurrent network.

The network reads windows of words. Each word enters as the sum of a vector for
the word and one for its characters, two recurrent passes read the window in
both directions, and attention decides which positions count. It is trained
and run in numpy. A text's score is that of its most toxic window, and windows
overlap, so no phrase is only ever seen cut in two.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.text_arrays import LETTERS, Texts, Words, find_words, range_hashes, slices

WINDOW, STRIDE = 24, 16
_WORD_SLOTS, _CHAR_SLOTS, _CHARS = 1 << 14, 1 << 12, 3
_SIZE, _HIDDEN = 12, 8
_BATCH = 256
#: Texts a word must occur in to get a vector of its own.
LEAST_TEXTS = 10
#: How often a round shows the one window that stands for a toxic text.
REPEATS = 4
#: Steps of a round at least; fewer windows are shown more often.
LEAST_STEPS = 100
#: From this score on, a window is toxic enough to stand for its text.
SURE = 0.7
#: Windows scored at once.
_AT_ONCE = 4096


class Inputs(NamedTuple):
    """Words of a slice in the order they come, as indexes into distinct words."""

    word: np.ndarray  # slot of each distinct word
    gram: np.ndarray  # slots of the character runs of all distinct words
    gram_of: np.ndarray  # the distinct word of each run
    order: np.ndarray  # distinct word at each position
    per_row: np.ndarray


def read_words(texts: Texts) -> Inputs:
    """Hashes words and their runs of three bytes. A word repeated in a row is read once."""
    words = find_words(texts, ~LETTERS)
    hashes = range_hashes(texts.data, words.start, words.end)
    row = np.repeat(np.arange(len(words.per_row)), words.per_row)
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
    words = Words(words.start[new], words.end[new], np.bincount(row[new], minlength=len(words.per_row)))
    hashes = hashes[new]
    _, first, order = np.unique(hashes, return_index=True, return_inverse=True)
    start, end = words.start[first], words.end[first]
    count = np.maximum(1, end - start - _CHARS + 1)
    gram_of = np.repeat(np.arange(len(first)), count)
    at = np.arange(len(gram_of)) - np.repeat(np.cumsum(count) - count, count) + start[gram_of]
    gram = range_hashes(texts.data, at, np.minimum(at + _CHARS, end[gram_of]))
    slots = [(h & np.uint64(n - 1)).astype(np.int32) for h, n in ((hashes[first], _WORD_SLOTS), (gram, _CHAR_SLOTS))]
    return Inputs(slots[0], slots[1], gram_of, order, words.per_row)


def windows(per_row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of each window's words, -1 past a row's end, and each window's row."""
    count = np.where(per_row > 0, 1 + np.maximum(0, -(-(per_row - WINDOW) // STRIDE)), 0)
    row = np.repeat(np.arange(len(per_row)), count)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    ends = np.cumsum(per_row)
    at = (ends - per_row)[row][:, None] + nth[:, None] * STRIDE + np.arange(WINDOW)
    return np.where(at < ends[row][:, None], at, -1), row


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Network:
    """Parameters and passes of the network; ``p`` maps names to float32 arrays."""

    def __init__(self, seed: int = 7):
        draw = np.random.default_rng(seed)

        def weights(*shape: int, scale: float = 0.0) -> np.ndarray:
            return draw.normal(0, scale or shape[0] ** -0.5, shape).astype(np.float32)

        self.p = {"word": weights(_WORD_SLOTS, _SIZE, scale=0.1), "char": weights(_CHAR_SLOTS, _SIZE, scale=0.1)}
        for way in ("forward", "backward"):
            self.p[f"in_{way}"] = weights(_SIZE, 3 * _HIDDEN)
            self.p[f"state_{way}"] = weights(_HIDDEN, 3 * _HIDDEN)
            self.p[f"bias_{way}"] = np.zeros(3 * _HIDDEN, np.float32)
        self.p |= {"attention": weights(2 * _HIDDEN, 1), "out": weights(2 * _HIDDEN, 1), "level": np.zeros(1, np.float32)}

    def vectors(self, x: Inputs) -> np.ndarray:
        """The input vector of each distinct word."""
        grams = np.stack([np.bincount(x.gram_of, self.p["char"][x.gram, k], len(x.word)) for k in range(_SIZE)], 1)
        return self.p["word"][x.word] + (grams / np.maximum(1, np.bincount(x.gram_of, minlength=len(x.word)))[:, None]).astype(np.float32)

    def _recur(self, way: str, inputs: np.ndarray, mask: np.ndarray, keep: list | None) -> np.ndarray:
        """States (position, window, unit); ``keep`` collects what ``_unroll`` needs."""
        steps = range(WINDOW) if way == "forward" else range(WINDOW - 1, -1, -1)
        state = np.zeros((inputs.shape[1], _HIDDEN), np.float32)
        states, weight, h = np.zeros((WINDOW, *state.shape), np.float32), self.p[f"state_{way}"], _HIDDEN
        for t in steps:
            past = state @ weight
            gates = _sigmoid(inputs[t, :, : 2 * h] + past[:, : 2 * h])
            new = np.tanh(inputs[t, :, 2 * h :] + gates[:, :h] * past[:, 2 * h :])
            after = new + gates[:, h:] * (state - new)
            if keep is not None:
                keep.append((t, state, gates, new, past[:, 2 * h :]))
            state = np.where(mask[t], after, state)
            states[t] = state
        return states

    def _unroll(self, way: str, keep: list, mask: np.ndarray, d_states: np.ndarray, grads: dict) -> np.ndarray:
        """Gradient of the inputs, from that of the states, back through time."""
        weight, h = self.p[f"state_{way}"], _HIDDEN
        d_inputs = np.zeros((WINDOW, d_states.shape[1], 3 * h), np.float32)
        d_state, d_weight = np.zeros(d_states.shape[1:], np.float32), np.zeros_like(weight)
        for t, state, gates, new, past in reversed(keep):
            d_after = d_state + d_states[t]
            live = np.where(mask[t], d_after, 0)
            reset, stay = gates[:, :h], gates[:, h:]
            d_new = live * (1 - stay) * (1 - new**2)
            d_reset, d_stay = d_new * past * reset * (1 - reset), live * (state - new) * stay * (1 - stay)
            d_past = np.concatenate([d_reset, d_stay, d_new * reset], 1)
            d_inputs[t] = np.concatenate([d_reset, d_stay, d_new], 1)
            d_weight += state.T @ d_past
            d_state = np.where(mask[t], live * stay, d_after) + d_past @ weight.T
        grads[f"state_{way}"] = d_weight
        return d_inputs

    def _read(self, projected: dict, mask: np.ndarray, keep: dict | None = None):
        both = [self._recur(way, projected[way], mask, None if keep is None else keep.setdefault(way, [])) for way in ("forward", "backward")]
        states = np.concatenate(both, 2)
        focus = np.where(mask, states @ self.p["attention"], -1e9)
        focus = np.exp(focus - focus.max(0))
        focus /= focus.sum(0)
        pooled = (focus * states).sum(0)
        return states, focus, pooled, _sigmoid(pooled @ self.p["out"] + self.p["level"])[:, 0]

    def window_scores(self, x: Inputs, at: np.ndarray) -> np.ndarray:
        """The toxicity of each window of ``at``."""
        vectors = self.vectors(x)
        tables = {way: vectors @ self.p[f"in_{way}"] + self.p[f"bias_{way}"] for way in ("forward", "backward")}
        found = [np.zeros(0, np.float32)]
        for k in range(0, len(at), _AT_ONCE):
            part = at[k : k + _AT_ONCE].T
            words = x.order[part]
            found.append(self._read({way: t[words] for way, t in tables.items()}, (part >= 0)[:, :, None])[3])
        return np.concatenate(found)

    def gradients(self, x: Inputs, at: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross-entropy over the windows ``at``."""
        part = at.T
        words, mask = x.order[part], (part >= 0)[:, :, None]
        used, local = np.unique(words, return_inverse=True)
        vectors = self.vectors(_only(x, used))
        keep: dict[str, list] = {}
        projected = {way: (vectors @ self.p[f"in_{way}"] + self.p[f"bias_{way}"])[local.reshape(words.shape)] for way in ("forward", "backward")}
        states, focus, pooled, score = self._read(projected, mask, keep)
        d_logit = ((score - labels) / len(labels)).astype(np.float32)[:, None]
        grads = {"out": pooled.T @ d_logit, "level": d_logit.sum(0)}
        d_pooled = d_logit @ self.p["out"].T
        d_focus = (states * d_pooled).sum(2, keepdims=True)
        d_focus = focus * (d_focus - (focus * d_focus).sum(0))
        grads["attention"] = np.einsum("twh,two->ho", states, d_focus)
        d_states = focus * d_pooled + d_focus * self.p["attention"][:, 0]
        d_vectors = np.zeros_like(vectors)
        for way, d in (("forward", d_states[:, :, :_HIDDEN]), ("backward", d_states[:, :, _HIDDEN:])):
            d_inputs = self._unroll(way, keep[way], mask, d, grads)
            grads[f"bias_{way}"] = d_inputs.sum((0, 1))
            by_word = np.stack([np.bincount(local.ravel(), d_inputs[:, :, k].ravel(), len(used)) for k in range(3 * _HIDDEN)], 1).astype(np.float32)
            grads[f"in_{way}"] = vectors.T @ by_word
            d_vectors += by_word @ self.p[f"in_{way}"].T
        kept = _only(x, used)
        share = d_vectors / np.maximum(1, np.bincount(kept.gram_of, minlength=len(used)))[:, None]
        for name, slot, d in (("word", kept.word, d_vectors), ("char", kept.gram, share[kept.gram_of])):
            grads[name] = np.stack([np.bincount(slot, d[:, k], len(self.p[name])) for k in range(_SIZE)], 1).astype(np.float32)
        return grads


def _only(x: Inputs, used: np.ndarray) -> Inputs:
    """The inputs reduced to some distinct words, renumbered."""
    place = np.full(len(x.word), -1)
    place[used] = np.arange(len(used))
    held = place[x.gram_of] >= 0
    return Inputs(x.word[used], x.gram[held], place[x.gram_of[held]], x.order, x.per_row)


def _joined(parts: list[Inputs]) -> Inputs:
    """The words of several slices as one."""
    shift = np.cumsum([0] + [len(x.word) for x in parts])
    moved = [x._replace(gram_of=x.gram_of + n, order=x.order + n) for x, n in zip(parts, shift, strict=False)]
    return Inputs(*map(np.concatenate, zip(*moved, strict=True)))


def _slices(text: pa.Array) -> Iterator[Texts]:
    lowered = pa.RecordBatch.from_arrays([pc.utf8_lower(pc.fill_null(text, ""))], ["text"])
    return (texts for _, texts in slices(lowered, 0))


def fit(texts: list[str | None], toxic: list[int], rounds: int = 3, seed: int = 7) -> Network:
    """Trains on whole texts with one label each.

    A toxic text need not be toxic throughout. The first round labels every
    window as its text; later rounds keep of each toxic text only the window
    that scores highest, next to all windows of the others.
    """
    network, draw = Network(seed), np.random.default_rng(seed)
    if not texts:
        return network
    x = _joined([read_words(part) for part in _slices(pa.array(texts, pa.string()))])
    at, row = windows(x.per_row)
    label = np.array(toxic, np.float32)[row]
    # A word of one or two texts would only be learned by heart; its characters still count.
    seen_in = np.unique(np.stack([x.word[x.order], np.repeat(np.arange(len(x.per_row)), x.per_row)]), axis=1)[0]
    rare = np.bincount(seen_in, minlength=_WORD_SLOTS) < LEAST_TEXTS
    network.p["word"][rare] = 0
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in network.p.items()}
    step = 0
    for turn in range(rounds):
        chosen = np.arange(len(row))
        if turn:
            score = network.window_scores(x, at)
            top = np.lexsort((-score, row))
            top = top[np.unique(row[top], return_index=True)[1]]
            top = top[(label[top] == 1) & (score[top] >= min(SURE, np.median(score[top[label[top] == 1]])))]
            chosen = np.concatenate([np.flatnonzero(label == 0), np.repeat(top, REPEATS)])
        chosen = np.tile(chosen, -(-LEAST_STEPS * _BATCH // max(1, len(chosen))))
        draw.shuffle(chosen)
        for k in range(0, len(chosen), _BATCH):
            step += 1
            part = chosen[k : k + _BATCH]
            grads = network.gradients(x, at[part], label[part])
            grads["word"][rare] = 0
            for name, grad in grads.items():
                mean, square = moments[name]
                mean += 0.1 * (grad - mean)
                square += 0.01 * (grad**2 - square)
                network.p[name] -= 0.01 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
    return network


def train(docs: DataFrame, labels: DataFrame, most_docs: int = 600) -> Network:
    """Learns from ``text`` of ``docs`` where ``labels`` has a ``toxic`` value for the ``doc_id``.

    At most ``most_docs`` toxic rows and twice as many others are used, chosen by
    a hash of their id, so that the sample fits on one machine.
    """
    known = labels.where("toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    order = (F.xxhash64("doc_id"), F.col("doc_id"))
    chosen = known.where("toxic = 1").orderBy(*order).limit(most_docs).union(known.where("toxic = 0").orderBy(*order).limit(2 * most_docs))
    # The chosen ids are few by construction, so they can go to every task.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy("doc_id").collect()
    return fit([r.text for r in rows], [r.toxic for r in rows])


def score_toxicity(docs: DataFrame, network: Network, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The toxicity of each whole text: ``doc_id`` and ``score`` from 0 to 1.

    Null texts and texts without words score 0. One row comes back per input
    row, repeated rows and null ids included. Other columns are not read.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros(0)]
            for texts in _slices(batch.column(1)):
                x = read_words(texts)
                at, row = windows(x.per_row)
                best = np.zeros(len(x.per_row))
                np.maximum.at(best, row, shared.value.window_scores(x, at))
                found.append(best)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(found))], ["doc_id", "score"])

    return docs.mapInArrow(score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")
