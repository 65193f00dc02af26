"""Toxicity of texts by a small recurrent network over overlapping windows.

Each word is described by its characters and by itself: how strongly its
character n-grams and the whole word go with texts labelled toxic. A
bidirectional gated recurrent network reads windows of words, attention pools
its states, and a text scores by its worst window. The network is trained in
numpy on a bounded sample of labelled texts and scores every window of
every text. Scores are calibrated to the share of toxic texts among the labels.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmap.llm.common import Numbers, grown, rows, worker_value

WINDOW, STEP = 32, 16
GRAMS = (3, 5, 7)
BUCKETS = 1 << 18
FEATURES = len(GRAMS) + 2
HIDDEN = 8
# Windows scored together; their inputs take 6 MB.
PART = 1024


def gram_buckets(words: list[str], n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of every word's character ``n``-grams, with marks around the word, and where each word begins."""
    marked = [f"\x02{w}\x03".ljust(max(GRAMS), "\x03") for w in words]
    codes = np.frombuffer("".join(marked).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    sizes = np.fromiter(map(len, marked), np.int64, len(marked))
    grams = np.full(max(len(codes) - n + 1, 0), n, np.uint64)
    for i in range(n):
        grams = (grams ^ codes[i:len(codes) - n + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        grams ^= grams >> np.uint64(31)
    inside = np.ones(len(codes), bool)
    ends = np.cumsum(sizes)
    for i in range(1, n):
        inside[ends - i] = False
    starts = np.concatenate([[0], np.cumsum(sizes - n + 1)[:-1]])
    return (grams[inside[:len(grams)]] & np.uint64(BUCKETS - 1)).astype(np.int64), starts


def word_buckets(words: list[str]) -> np.ndarray:
    return np.fromiter((zlib.crc32(w.encode("utf-8", "surrogatepass")) & (BUCKETS - 1) for w in words), np.int64, len(words))


def clean(word: str) -> str:
    return word.strip(".,;:!?\"'()[]").lower()


class Network(NamedTuple):
    """Weights: gates of the two directions (forward, backward), attention and output."""

    inputs: np.ndarray  # 2 x FEATURES x 3 HIDDEN: update, reset and candidate
    states: np.ndarray  # 2 x HIDDEN x 3 HIDDEN
    biases: np.ndarray  # 2 x 3 HIDDEN
    attention: np.ndarray  # 2 HIDDEN
    output: np.ndarray  # 2 HIDDEN + 1, the last one constant


class Model(NamedTuple):
    """Tables of weights by n-gram size (the whole word last), the network, and the calibration of its logits."""

    weights: np.ndarray
    network: Network
    slope: float = 1.0
    offset: float = 0.0


def new_network(seed: int = 3) -> Network:
    dice = np.random.default_rng(seed)
    normal = lambda *shape: (dice.standard_normal(shape) * 0.3).astype(np.float64)
    return Network(normal(2, FEATURES, 3 * HIDDEN), normal(2, HIDDEN, 3 * HIDDEN), np.zeros((2, 3 * HIDDEN)),
                   normal(2 * HIDDEN), np.zeros(2 * HIDDEN + 1))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


def read(projected: np.ndarray, states: np.ndarray, keep: list | None = None) -> np.ndarray:
    """States of one direction over ``projected`` inputs (time first). ``keep`` gets what training needs."""
    hidden = np.zeros((projected.shape[1], HIDDEN), projected.dtype)
    out = np.empty((*projected.shape[:2], HIDDEN), projected.dtype)
    for t, given in enumerate(projected):
        held = hidden @ states
        gates = sigmoid(given[:, :2 * HIDDEN] + held[:, :2 * HIDDEN])
        update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
        new = np.tanh(given[:, 2 * HIDDEN:] + reset * held[:, 2 * HIDDEN:])
        if keep is not None:
            keep.append((hidden, update, reset, new, held[:, 2 * HIDDEN:]))
        hidden = new + update * (hidden - new)
        out[t] = hidden
    return out


def pool(network: Network, both: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Attention over time, the pooled state and the logit of each window."""
    weight = np.exp(np.tanh(both @ network.attention.astype(both.dtype)) * 4)
    weight /= weight.sum(0)
    pooled = (weight[:, :, None] * both).sum(0)
    return weight, pooled, pooled @ network.output[:-1].astype(both.dtype) + both.dtype.type(network.output[-1])


def logits(network: Network, features: np.ndarray) -> np.ndarray:
    """Logit of each window of ``features`` (time, window, feature)."""
    ahead = read(features @ network.inputs[0] + network.biases[0], network.states[0])
    back = read(features[::-1] @ network.inputs[1] + network.biases[1], network.states[1])[::-1]
    return pool(network, np.concatenate([ahead, back], 2))[2]


def gradients(network: Network, features: np.ndarray, labels: np.ndarray) -> tuple[float, Network]:
    """Mean log loss and its gradient by back-propagation through time."""
    kept: list[list] = [[], []]
    sides = [features, features[::-1]]
    ahead, back = (read(x @ network.inputs[d] + network.biases[d], network.states[d], kept[d]) for d, x in enumerate(sides))
    both = np.concatenate([ahead, back[::-1]], 2)
    weight, pooled, logit = pool(network, both)
    chance = sigmoid(logit)
    loss = -np.mean(labels * np.log(chance + 1e-12) + (1 - labels) * np.log(1 - chance + 1e-12))
    error = (chance - labels) / len(labels)
    output = np.append(pooled.T @ error, error.sum())
    to_pool = error[:, None] * network.output[:-1]
    to_weight = (both * to_pool).sum(2)
    to_score = weight * (to_weight - (weight * to_weight).sum(0)) * 4 * (1 - np.tanh(both @ network.attention) ** 2)
    attention = np.einsum("tb,tbh->h", to_score, both)
    to_both = weight[:, :, None] * to_pool + to_score[:, :, None] * network.attention
    inputs, states, biases = (np.zeros_like(a) for a in network[:3])
    for d, (given, down) in enumerate(zip(sides, (to_both[:, :, :HIDDEN], to_both[::-1, :, HIDDEN:]))):
        later = np.zeros_like(down[0])
        for t in range(len(given) - 1, -1, -1):
            hidden, update, reset, new, held = kept[d][t]
            total = down[t] + later
            to_new = total * (1 - update) * (1 - new ** 2)
            to_update = total * (hidden - new) * update * (1 - update)
            to_reset = to_new * held * reset * (1 - reset)
            to_given = np.concatenate([to_update, to_reset, to_new], 1)
            to_held = np.concatenate([to_update, to_reset, to_new * reset], 1)
            inputs[d] += given[t].T @ to_given
            biases[d] += to_given.sum(0)
            states[d] += hidden.T @ to_held
            later = total * update + to_held @ network.states[d].T
    return float(loss), Network(inputs, states, biases, attention, output)


def train(features: np.ndarray, labels: np.ndarray, steps: int = 300, batch: int = 192, rate: float = 0.02) -> Network:
    """Fit a network to windows (time, window, feature) with Adam, as many of either label in each batch."""
    dice, network = np.random.default_rng(5), new_network()
    groups = [g for g in (np.flatnonzero(labels == 0), np.flatnonzero(labels == 1)) if len(g)]
    first, second = (Network(*map(np.zeros_like, network)) for _ in range(2))
    for step in range(1, steps + 1):
        chosen = np.concatenate([dice.choice(g, batch // 2) for g in groups])
        _, slope = gradients(network, features[:, chosen], labels[chosen])
        first = Network(*(0.9 * a + 0.1 * g for a, g in zip(first, slope)))
        second = Network(*(0.99 * a + 0.01 * g * g for a, g in zip(second, slope)))
        now = rate * (1 - step / (steps + 1))
        network = Network(*(w - now * (a / (1 - 0.9 ** step)) / (np.sqrt(b / (1 - 0.99 ** step)) + 1e-8) - now * 1e-3 * w
                            for w, a, b in zip(network, first, second)))
    return network


def describe(weights: np.ndarray, words: list[str]) -> np.ndarray:
    """Features of each word: its strongest n-gram of each size, the mean of the middle size, and the word itself."""
    found = []
    for row, n in enumerate(GRAMS):
        grams, starts = gram_buckets(words, n)
        values = weights[row][grams]
        found.append(np.maximum.reduceat(values, starts))
        if row == 1:
            found.append(np.add.reduceat(values, starts) / np.diff(np.append(starts, len(values))))
    found.append(weights[-1][word_buckets(words)])
    return np.stack(found, 1).astype(np.float32) / 3


def label_weights(texts: list[list[str]], labels: np.ndarray) -> np.ndarray:
    """For each table and bucket, the correlation between a text holding it and being toxic, as if both labels were as common.

    Unlike a ratio of frequencies, it stays small for what only a few texts hold.
    """
    seen = np.zeros((2, len(GRAMS) + 1, BUCKETS))
    for words, label in zip(texts, labels):
        own = sorted(set(words))
        if own:
            for row, buckets in enumerate([*(gram_buckets(own, n)[0] for n in GRAMS), word_buckets(own)]):
                seen[int(label), row, np.unique(buckets)] += 1
    total = np.maximum([(labels == 0).sum(), (labels == 1).sum()], 1)
    clean_share, toxic_share = seen[0] / total[0], seen[1] / total[1]
    both = clean_share + toxic_share + 1 / total.min()
    return (10 * (toxic_share - clean_share) / np.sqrt(both * np.maximum(2 - both, 0.1))).astype(np.float32)


def calibrate(logits: np.ndarray, labels: np.ndarray, share: float) -> tuple[float, float]:
    """Slope and offset that turn ``logits`` into log-odds where ``share`` of all texts are toxic."""
    if len(set(labels.tolist())) < 2:
        return 1.0, 0.0
    weight = np.where(labels == 1, share / (labels == 1).sum(), (1 - share) / (labels == 0).sum())
    inputs = np.stack([logits, np.ones(len(logits))], 1)
    found = np.array([1.0, 0.0])
    for _ in range(50):
        chance = sigmoid(inputs @ found)
        # A weak pull towards slope 1 keeps labels that separate fully from giving endless slopes.
        slope = inputs.T @ (weight * (chance - labels)) + 1e-3 * (found - [1.0, 0.0])
        curve = (inputs * (weight * chance * (1 - chance))[:, None]).T @ inputs + 1e-3 * np.eye(2)
        found = found - np.clip(np.linalg.solve(curve, slope), -1, 1)
    return float(max(found[0], 0.05)), float(found[1])


def window_places(size: int) -> np.ndarray:
    """First word of every window of a text of ``size`` words; the last window reaches its end."""
    return np.arange(0, max(size - WINDOW + STEP, 1), STEP)


def fit(texts: list[str | None], labels: list[int], share: float = 0.5) -> Model:
    """A model from labelled texts; ``share`` of all texts are toxic.

    The network learns from windows of each half of the texts, described by
    weights of the other half, so that it sees words as in new texts.
    """
    words, marks = [[clean(w) for w in (t or "").split()] for t in texts], np.array(labels)
    windows, targets, every, sizes, owners = [], [], [], [], []
    for half in (0, 1):
        weights = label_weights(words[half::2], marks[half::2])
        for own, label in zip(words[1 - half::2], marks[1 - half::2]):
            features = np.zeros((len(own) + WINDOW, FEATURES), np.float32)
            if own:
                features[:len(own)] = describe(weights, own)
            places = window_places(len(own))
            # Toxic texts teach by their most suspect window, others also by one from the middle.
            worst = max(places, key=lambda p: features[p:p + WINDOW].sum(1).max())
            for place in {worst} if label else {worst, places[len(places) // 2]}:
                windows.append(features[place:place + WINDOW])
                targets.append(int(label))
            every += [features[p:p + WINDOW] for p in places]
            sizes.append(len(places))
            owners.append(int(label))
    if not windows:
        return Model(label_weights(words, marks), new_network())
    network = train(np.stack(windows, 1).astype(np.float64), np.array(targets))
    found = np.concatenate([logits(network, np.stack(every[at:at + 4096], 1)) for at in range(0, len(every), 4096)])
    worst = np.maximum.reduceat(found, np.cumsum([0, *sizes[:-1]]))
    return Model(label_weights(words, marks), network, *calibrate(worst, np.array(owners), share))


class Scorer:
    """Scores texts; keeps the network's inputs for up to ``remember`` words."""

    def __init__(self, model: Model, remember: int = 150_000):
        self.model, self.remember = model, remember
        self.network = Network(*(a.astype(np.float32) for a in model.network))
        # Word 0 stands for no word, after the end of a text.
        self.known = Numbers()
        self.known[""] = 0
        self.inputs = self.project(np.zeros((1, FEATURES), np.float32))

    def project(self, features: np.ndarray) -> np.ndarray:
        return np.concatenate([features @ self.network.inputs[d] + self.network.biases[d] for d in (0, 1)], 1)

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Chance that each text is toxic: that of its worst window."""
        if len(self.known) > self.remember:
            self.known.keep_first(self.remember * 2 // 3)
        numbers, owner = [], []
        for text in texts:
            place = np.concatenate([self.known.of((text or "").split()), np.zeros(WINDOW, np.int64)])
            starts = window_places(len(place) - WINDOW)
            numbers.append(np.lib.stride_tricks.sliding_window_view(place, WINDOW)[starts])
            owner.append(len(starts))
        if new := self.known.new:
            self.inputs = grown(self.inputs, len(self.known))
            self.inputs[len(self.known) - len(new):len(self.known)] = self.project(
                describe(self.model.weights, [clean(w) for w in new]))
            self.known.new = []
        every = np.concatenate(numbers).T
        found = np.concatenate([self.logits(every[:, at:at + PART]) for at in range(0, every.shape[1], PART)])
        worst = np.maximum.reduceat(found, np.cumsum([0, *owner[:-1]])).astype(np.float64)
        return sigmoid(self.model.slope * worst + self.model.offset)

    def batch_scores(self, batch: pa.RecordBatch, text: str | int) -> np.ndarray:
        """Scores of the texts in one column of an Arrow batch."""
        column = pa.RecordBatch.from_arrays([batch.column(text)], ["text"])
        return np.concatenate([np.empty(0), *(self.scores(texts) for (texts,) in rows(iter([column])))])

    def logits(self, words: np.ndarray) -> np.ndarray:
        given = self.inputs[words]
        ahead = read(given[:, :, :3 * HIDDEN], self.network.states[0])
        back = read(given[::-1, :, 3 * HIDDEN:], self.network.states[1])[::-1]
        return pool(self.network, np.concatenate([ahead, back], 2))[2]


def learn_toxicity(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", toxic: str = "toxic",
                   sample: int = 2500, longest: int = 200_000) -> Model:
    """A model from at most ``sample`` toxic and as many other labelled texts, taken by a hash of their id.

    Scores are calibrated to the share of toxic ones among all labels. Texts over ``longest`` characters don't
    teach. Labels NULL or without a text are ignored.
    """
    known = labels.select(F.col(doc_id).alias("doc_id"), F.col(toxic).cast("int").alias("toxic"))
    share = known.where("toxic IN (0, 1)").agg(F.avg("toxic")).first()[0]
    some = lambda value: known.where(F.col("toxic") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    texts = (docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).where(F.length("text") <= longest)
             .join(F.broadcast(some(0).unionByName(some(1))), "doc_id"))
    found = sorted({r["text"]: (r["doc_id"], r["toxic"]) for r in texts.collect()}.items(), key=lambda x: (x[1][1], x[1][0]))
    return fit([t for t, _ in found], [toxic for _, (_, toxic) in found], 0.5 if share is None else share)


def score_toxicity(docs: DataFrame, model: Model, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row of ``docs``.

    A NULL or empty text scores as one window without words; repeated rows
    score alike; an empty table gives no rows.
    """
    shared, run = docs.sparkSession.sparkContext.broadcast(model), uuid.uuid4().hex
    kept = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = worker_value(run, lambda: Scorer(shared.value))
        for batch in batches:
            found = pa.array(scorer.batch_scores(batch, "text"), pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), found], ["doc_id", "score"])

    return kept.mapInArrow(score, f"doc_id {kept.schema['doc_id'].dataType.simpleString()}, score double")


def drop_toxic(docs: DataFrame, model: Model, text: str = "text", threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs``, all columns as they are, whose text scores below ``threshold``. Nothing is shuffled."""
    shared, run = docs.sparkSession.sparkContext.broadcast(model), uuid.uuid4().hex
    place = docs.columns.index(text)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = worker_value(run, lambda: Scorer(shared.value))
        for batch in batches:
            # Small parts keep few whole texts in memory at once on the way back.
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                yield part.filter(pa.array(scorer.batch_scores(part, place) < threshold, pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
