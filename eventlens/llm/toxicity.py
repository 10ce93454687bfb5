"""Toxicity scores from a bidirectional gated recurrent network with attention pooling, in numpy.

A text becomes words; each word enters as a hashed word vector plus the mean vector of its character
4- and 5-grams, so unseen forms of a known stem still count. The network reads overlapping windows of
words in both directions, attention pools its states, and the highest window decides the text. It
trains on labelled texts alone: as it is not known which window makes a text toxic, each pass picks
the highest window of every text and learns from those.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.batches import filter_texts, map_texts, text_or_empty
from eventlens.session import materialize

WINDOW, STRIDE = 24, 12
BUCKETS, WIDTH, HIDDEN = 1 << 15, 12, 8
#: Words whose network inputs a task remembers.
CACHED_WORDS = 300_000
#: Windows scored at once.
CHUNK = 4096
#: Letters stay, other ASCII characters part words.
LETTERS = bytes(c if chr(c).isalpha() or c > 127 else 32 for c in range(256))


def words_of(text: str) -> list[bytes]:
    return text.lower().encode().translate(LETTERS).split()


def features(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word's own bucket; and the buckets of all character n-grams with the word each is from."""
    own = np.array([zlib.crc32(w) % BUCKETS for w in words], np.int64)
    data = np.frombuffer(b"".join([b"<%b>" % w for w in words]) + b"\0" * 5, np.uint8).astype(np.uint64)
    sizes = np.array([len(w) + 2 for w in words], np.int64)
    word = np.repeat(np.arange(len(words)), sizes)
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(word))
    four = np.zeros(len(word), np.uint64)
    for k in range(4):
        four = four * np.uint64(257) + data[k:k + len(word)]
    grams = np.stack([four, four * np.uint64(257) + data[4:4 + len(word)]], 1) * np.uint64(0x9E3779B97F4A7C15)
    inside = np.stack([left >= 4, left >= 5], 1)
    return own, (grams >> np.uint64(49)).astype(np.int64)[inside], np.repeat(word, 2).reshape(-1, 2)[inside]


def windows(n_words: int) -> np.ndarray:
    """Starts of overlapping windows over the whole text; the last one ends with it."""
    last = max(0, n_words - WINDOW)
    return np.append(np.arange(0, last, STRIDE), last)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


@dataclass
class Network:
    """p: parameters by name. ``scale, shift``: from the highest window's logit to the text's."""

    p: dict[str, np.ndarray]
    scale: float = 1.0
    shift: float = 0.0

    @classmethod
    def fresh(cls, seed: int) -> Network:
        rnd = np.random.default_rng(seed)
        shapes = {"word": (BUCKETS, WIDTH), "gram": (BUCKETS, WIDTH), "in": (WIDTH, 6 * HIDDEN), "bias": (6 * HIDDEN,),
                  "fwd": (HIDDEN, 3 * HIDDEN), "bwd": (HIDDEN, 3 * HIDDEN), "attend": (2 * HIDDEN,), "out": (2 * HIDDEN,), "out_bias": (1,)}
        wide = {"word": 0.1, "gram": 0.1, "bias": 0.0, "attend": 0.1, "out_bias": 0.0}
        return cls({k: (rnd.standard_normal(s) * wide.get(k, 0.4)).astype(np.float32) for k, s in shapes.items()})

    def vectors(self, words: list[bytes], known: np.ndarray | float = 1.0) -> np.ndarray:
        """``known``: 0 for words to be read by their characters alone, else 1."""
        own, gram, word = features(words)
        total = np.zeros((len(words), WIDTH), np.float32)
        if len(gram):
            firsts = np.flatnonzero(np.diff(word, prepend=-1))
            at = word[firsts]
            total[at] = np.add.reduceat(self.p["gram"][gram], firsts) / np.diff(np.append(firsts, len(word)))[:, None]
        return self.p["word"][own] * known + total

    def inputs(self, words: list[bytes]) -> np.ndarray:
        """What each word adds to the gates of both directions."""
        parts = [self.vectors(words[k:k + CHUNK]) @ self.p["in"] + self.p["bias"] for k in range(0, len(words), CHUNK)]
        return np.concatenate(parts) if parts else np.zeros((0, 6 * HIDDEN), np.float32)

    def top_windows(self, texts: list[np.ndarray], inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Logit and start of the highest window of each text, given as rows of ``inputs``, of which row 0 is no word's.

        Texts without words get a blank window."""
        spans, starts, first, at = [], [], [0], 0
        for text in texts:
            own = windows(len(text))
            first.append(first[-1] + len(own))
            starts.append(own)
            spans.append(np.stack([own + at, np.full(len(own), at + len(text))], 1))
            at += len(text)
        span, start, rows = np.concatenate(spans), np.concatenate(starts), np.concatenate([*texts, [0]])
        logits = np.empty(len(span), np.float32)
        for k in range(0, len(span), CHUNK):
            part = span[k:k + CHUNK]
            place = part[:, 0] + np.arange(WINDOW)[:, None]
            ids = np.where(place < part[:, 1], rows[np.minimum(place, len(rows) - 1)], 0)
            logits[k:k + CHUNK] = self.read(inputs[ids])[0]
        best = np.maximum.reduceat(logits, first[:-1])
        text = np.repeat(np.arange(len(texts)), np.diff(first))
        top = np.flatnonzero(logits == best[text])
        return best, start[top[np.searchsorted(text[top], np.arange(len(texts)))]]

    def read(self, gates: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list]:
        """Logit of each window from its words' inputs (time, window, 6 x HIDDEN)."""
        steps, n, _ = gates.shape
        states = np.empty((steps, n, 2 * HIDDEN), np.float32)
        tape: list = []
        for side, name in enumerate(("fwd", "bwd")):
            h, own = np.zeros((n, HIDDEN), np.float32), slice(side * HIDDEN, (side + 1) * HIDDEN)
            for t in range(steps) if side == 0 else range(steps - 1, -1, -1):
                x, u = gates[t, :, side * 3 * HIDDEN:(side + 1) * 3 * HIDDEN], h @ self.p[name]
                zr = _sigmoid(x[:, :2 * HIDDEN] + u[:, :2 * HIDDEN])
                z, r = zr[:, :HIDDEN], zr[:, HIDDEN:]
                new = np.tanh(x[:, 2 * HIDDEN:] + r * u[:, 2 * HIDDEN:])
                if keep:
                    tape.append((name, side, t, h, z, r, new, u[:, 2 * HIDDEN:]))
                h = new + z * (h - new)
                states[t, :, own] = h
        weight = states @ self.p["attend"]
        weight = np.exp(weight - weight.max(0))
        weight /= weight.sum(0)
        pooled = np.einsum("tn,tnh->nh", weight, states)
        return pooled @ self.p["out"] + self.p["out_bias"][0], [tape, states, weight, pooled]

    def gradients(self, gates: np.ndarray, toxic: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Of the mean cross-entropy: by parameter past the inputs, and for ``gates``."""
        logit, (tape, states, weight, pooled) = self.read(gates, keep=True)
        d = ((_sigmoid(logit) - toxic) / len(toxic)).astype(np.float32)
        g = {"out": pooled.T @ d, "out_bias": d.sum(keepdims=True), "fwd": np.zeros_like(self.p["fwd"]), "bwd": np.zeros_like(self.p["bwd"])}
        d_pooled = d[:, None] * self.p["out"]
        d_weight = np.einsum("tnh,nh->tn", states, d_pooled)
        d_score = weight * (d_weight - (weight * d_weight).sum(0))
        g["attend"] = np.einsum("tn,tnh->h", d_score, states)
        d_states = weight[:, :, None] * d_pooled + d_score[:, :, None] * self.p["attend"]
        d_gates, carried, side_now = np.zeros_like(gates), 0.0, 1
        for name, side, t, h, z, r, new, u in reversed(tape):
            if side != side_now:
                carried, side_now = 0.0, side
            d_h = d_states[t, :, side * HIDDEN:(side + 1) * HIDDEN] + carried
            d_new = d_h * (1 - z) * (1 - new * new)
            d_zr = np.concatenate([d_h * (h - new) * z * (1 - z), d_new * u * r * (1 - r)], 1)
            d_gates[t, :, side * 3 * HIDDEN:(side + 1) * 3 * HIDDEN] = np.concatenate([d_zr, d_new], 1)
            d_u = np.concatenate([d_zr, d_new * r], 1)
            g[name] += h.T @ d_u
            carried = d_h * z + d_u @ self.p[name].T
        return g, d_gates


class Scorer:
    """Scores whole texts; remembers the inputs of words seen before."""

    def __init__(self, net: Network):
        self.net = net
        self._forget()

    def _forget(self) -> None:
        self._row = {b"": 0}
        self._inputs = self.net.inputs([b""])

    def _rows(self, words: list[bytes]) -> np.ndarray:
        distinct = set(words)
        if missing := list(distinct - self._row.keys()):
            if len(self._row) > CACHED_WORDS:
                self._forget()
                missing = list(distinct)
            self._row.update(zip(missing, range(len(self._row), len(self._row) + len(missing))))
            self._inputs = np.concatenate([self._inputs, self.net.inputs(missing)])
        return np.fromiter(map(self._row.__getitem__, words), np.int64, len(words))

    def score(self, texts: list[str]) -> np.ndarray:
        """0 to 1 for each text, higher when likelier toxic; texts without a word score 0."""
        if not texts:
            return np.zeros(0)
        words = [words_of(t) for t in texts]
        rows = np.split(self._rows([w for own in words for w in own]), np.cumsum([len(w) for w in words])[:-1])
        logit = self.net.top_windows(rows, self._inputs)[0].astype(np.float64)
        return np.where([bool(w) for w in words], _sigmoid(self.net.scale * logit + self.net.shift), 0.0)


def train(texts: Iterable[str], toxic: list[int], passes: int = 8, steps: int = 90, batch: int = 96, seed: int = 7) -> Network:
    """Fit the network to labelled texts. With one class only, every text gets that class's share.

    A text is held as the numbers of its words, and scored with a few others at a time.
    """
    net, rnd = Network.fresh(seed), np.random.default_rng(seed)
    number: dict[bytes, int] = {b"": 0}
    words = [np.fromiter((number.setdefault(w, len(number)) for w in words_of(t)), np.int32) for t in texts]
    known, label = list(number), np.array(toxic, bool)
    bad, good = np.flatnonzero(label), np.flatnonzero(~label)
    if not len(bad) or not len(good):
        net.scale, net.shift = 0.0, 4.0 if len(bad) else -4.0
        return net

    def highest(which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        inputs = net.inputs(known)
        found = [net.top_windows([words[i] for i in which[k:k + 100]], inputs) for k in range(0, len(which), 100)]
        return np.concatenate([logit for logit, _ in found]), np.concatenate([at for _, at in found])

    squares = {k: np.full_like(v, 1e-6) for k, v in net.p.items()}
    start = np.zeros(len(words), np.int64)
    for turn in range(passes):
        if turn > 1:  # the first two passes read windows at random; clean texts take turns after that
            again = np.concatenate([bad, good[turn % 3::3]])
            start[again] = highest(again)[1]
        for _ in range(steps):
            # Clean texts also give random windows, as all of theirs are clean; toxic ones only the highest.
            pick = np.concatenate([rnd.choice(bad, batch // 2), rnd.choice(good, batch // 2)])
            at = [rnd.choice(windows(len(words[i]))) if turn < 2 or not label[i] and rnd.random() < 0.4 else start[i] for i in pick]
            spans = [[known[w] for w in words[i][s:s + WINDOW]] for i, s in zip(pick, at)]
            _step(net, squares, spans, label[pick], 0.08 / (1 + turn / 4), rnd)
    net.scale, net.shift = _calibrate(highest(np.arange(len(words)))[0].astype(np.float64), label)
    return net


def _sums(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and the sum of each one's rows of ``values``."""
    order = np.argsort(keys, kind="stable")
    firsts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    return keys[order][firsts], np.add.reduceat(values[order], firsts) if len(keys) else values[:0]


def _step(net: Network, squares: dict[str, np.ndarray], spans: list[list[bytes]], toxic: np.ndarray, rate: float,
          rnd: np.random.Generator) -> None:
    """One Adagrad step; of the vectors, only those in use change."""
    padded = [w for span in spans for w in span + [b""] * (WINDOW - len(span))]
    distinct = {w: k for k, w in enumerate(dict.fromkeys(padded))}
    ids = np.array([distinct[w] for w in padded]).reshape(len(spans), WINDOW).T
    known = (rnd.random((len(distinct), 1)) < 0.5).astype(np.float32)  # so that characters learn to tell, too
    vectors = net.vectors(list(distinct), known)
    g, d_gates = net.gradients((vectors @ net.p["in"] + net.p["bias"])[ids], toxic)
    _, d_inputs = _sums(ids.ravel(), d_gates.reshape(-1, 6 * HIDDEN))
    g |= {"in": vectors.T @ d_inputs, "bias": d_inputs.sum(0)}
    d_vectors = d_inputs @ net.p["in"].T
    own, gram, word = features(list(distinct))
    per_gram = d_vectors[word] / np.bincount(word, minlength=len(distinct))[word][:, None]
    for name, value in g.items():
        squares[name] += value * value
        net.p[name] -= rate * value / np.sqrt(squares[name])
    for name, at, value in (("word", own, d_vectors * known), ("gram", gram, per_gram)):
        rows, total = _sums(at, value)
        squares[name][rows] += total * total
        net.p[name][rows] -= rate * total / np.sqrt(squares[name][rows])


def _calibrate(logit: np.ndarray, label: np.ndarray, steps: int = 400) -> tuple[float, float]:
    """Slope and shift that turn logits into shares of toxic texts.

    Each step minimises a quadratic bound of the cross-entropy, so it can't overshoot where the classes
    are far apart; labels count as 98 % sure.
    """
    x, y, w = np.stack([logit, np.ones_like(logit)], 1), label * 0.96 + 0.02, np.array([1.0, 0.0])
    bound = x.T @ x / 4 + 1e-3 * np.eye(2)
    for _ in range(steps):
        w -= np.linalg.solve(bound, x.T @ (_sigmoid(x @ w) - y))
    return float(max(w[0], 1e-3)), float(w[1])


def learn(docs: DataFrame, labels: DataFrame, most: int = 6000, longest: int = 20_000) -> Network:
    """Train on the ``text`` of ``docs`` with a ``toxic`` label under the same ``doc_id``: about ``most`` of them,
    of texts of up to ``longest`` characters.

    Toxic rows are rarer and get up to half of the sample, which a checksum of the ids picks. Only ids and
    labels are joined; then the sampled texts alone are fetched. Rows without id, text or label are left out.
    """
    kept = docs.filter(F.length("text").between(1, longest))
    rows = materialize(kept.select("doc_id").join(labels.filter(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic")), "doc_id"))
    counts = dict(rows.groupBy("toxic").count().collect())
    if not counts:
        return train([], [])
    shares = {k: min(1.0, most / 2 / n) for k, n in counts.items()}
    place = (F.crc32(F.concat(F.lit("sample:"), F.col("doc_id").cast("string")).cast("binary")) / (1 << 32))
    picked = rows.filter(place < F.when(F.col("toxic") == 1, shares.get(1, 0.0)).otherwise(shares.get(0, 0.0))).distinct()
    # About ``most`` ids, whatever the corpus holds.
    sample = sorted(kept.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "toxic").collect())
    toxic = [r.toxic for r in sample]
    sample.reverse()
    net = train((sample.pop().text for _ in toxic), toxic)
    if len(counts) == 2:  # the sample holds other shares of the classes than the corpus
        net.shift += float(np.log(shares[0] / shares[1]))
    return net


def score_texts(docs: DataFrame, net: Network, id_column: str = "doc_id", text_column: str = "text",
                threshold: float = 0.7) -> DataFrame:
    """``doc_id, score, predicted`` for every row and its whole text.

    NULL and empty texts, and texts without a letter, score 0. Repeated rows are scored alike; columns
    other than the two named are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(net)

    def step():
        scorer = Scorer(shared.value)

        def on_slice(part: pa.RecordBatch) -> pa.RecordBatch:
            score = scorer.score(part.column(1).to_pylist())
            return pa.RecordBatch.from_arrays([part.column(0), pa.array(score, pa.float64()), pa.array((score >= threshold).astype(np.int32))],
                                              names=["doc_id", "score", "predicted"])

        return on_slice

    kind = docs.schema[id_column].dataType.simpleString()
    return map_texts(docs.select(F.col(id_column).alias("doc_id"), text_or_empty(text_column).alias("text")),
                     f"doc_id {kind}, score double, predicted int", step)


def drop_toxic(docs: DataFrame, net: Network, text_column: str = "text", threshold: float = 0.7) -> DataFrame:
    """The documents, all columns as they are, that score below ``threshold``."""
    shared = docs.sparkSession.sparkContext.broadcast(net)

    def step():
        scorer = Scorer(shared.value)
        return lambda texts: (scorer.score(texts) < threshold).tolist()

    return filter_texts(docs, step, text_column)


def fold(id_column: str, folds: int) -> Column:
    """The fold of a row: crc32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % folds
