"""Toxicity of texts: a bidirectional gated recurrent network with attention pooling, in numpy.

The network reads windows of words. Each word enters by itself and by its first and last characters,
so that unseen forms of a known stem count too. Windows overlap and cover the whole text; a logistic
regression on the windows' highest and mean output gives the document's score.

Training uses a bounded sample of labelled documents (``Sample``); scoring runs in Spark tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmeter.llm import tables
from tripmeter.llm.text_arrays import LOWER, eight_bytes, mixed, slices, text_bytes, word_bounds, word_hashes

WINDOW, STEP = 48, 36
WORDS, AFFIXES = 1 << 15, 1 << 12  # hashed vocabulary sizes
INPUT = HIDDEN = 8
EMBEDDINGS = ("words", "starts", "ends")

_LETTERS = np.zeros(256, dtype=bool)
_LETTERS[[*range(ord("a"), ord("z") + 1), *range(ord("A"), ord("Z") + 1), *range(128, 256)]] = True


@dataclass(frozen=True)
class Sample:
    """How much labelled data training reads at most."""

    documents_per_label: int = 1500
    windows_per_document: int = 12


def word_inputs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Three ids per word (the word, its first four and last four bytes) and the texts' word offsets.

    Words are runs of letters in lower case. Id 0 of each kind is left for the space after a text.
    """
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    starts, ends = word_bounds(data, offsets, _LETTERS)
    four = np.uint64(2**32 - 1)
    eight = eight_bytes(data)
    begin = eight[starts] & (four >> (8 * np.maximum(4 - (ends - starts), 0)).astype(np.uint64))
    end = eight[np.maximum(ends - 4, starts)] & (four >> (8 * np.maximum(4 - (ends - starts), 0)).astype(np.uint64))
    ids = np.empty((len(starts), 3), dtype=np.int32)
    ids[:, 0] = word_hashes(data, starts, ends) % np.uint64(WORDS - 1) + np.uint64(1)
    ids[:, 1] = mixed(begin) % np.uint64(AFFIXES - 1) + np.uint64(1)
    ids[:, 2] = mixed(end) % np.uint64(AFFIXES - 1) + np.uint64(1)
    return ids, np.searchsorted(starts, offsets)


def windows(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and text number of overlapping windows over all words; one at least per text."""
    counts = np.maximum(0, -(-(np.diff(bounds) - WINDOW) // STEP)) + 1
    owner = np.repeat(np.arange(len(counts)), counts)
    number = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return bounds[owner] + number * STEP, owner


def window_ids(ids: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The ids of each window's words, zeros behind the text's end: window, word, kind."""
    at = first[:, None] + np.arange(WINDOW)
    if not len(ids):
        return np.zeros((*at.shape, 3), dtype=np.int32)
    return np.where((at < end[:, None])[..., None], ids[np.minimum(at, len(ids) - 1)], 0)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


@dataclass
class Network:
    """Parameters by name; the leading 2 of the recurrent ones is the reading direction."""

    weights: dict[str, np.ndarray] = field(default_factory=dict)

    @classmethod
    def new(cls, seed: int) -> Network:
        chance = np.random.default_rng(seed)
        draw = lambda *shape: (chance.standard_normal(shape) * 0.3).astype(np.float32)
        zero = lambda *shape: np.zeros(shape, dtype=np.float32)
        return cls(
            {
                "words": zero(WORDS, INPUT),
                "starts": zero(AFFIXES, INPUT),
                "ends": zero(AFFIXES, INPUT),
                "inputs": draw(2, INPUT, 3 * HIDDEN),
                "states": draw(2, HIDDEN, 3 * HIDDEN),
                "bias": zero(2, 1, 3 * HIDDEN),
                "attention": draw(2 * HIDDEN),
                "out": draw(2 * HIDDEN),
                "out_bias": zero(1),
            }
        )

    def forward(self, ids: np.ndarray, keep: bool = False) -> tuple[np.ndarray, dict]:
        """Output (log odds) of each window, and what ``backward`` needs if ``keep``."""
        w, count = self.weights, len(ids)
        embedded = w["words"][ids[..., 0]] + w["starts"][ids[..., 1]] + w["ends"][ids[..., 2]]
        both = np.stack([embedded, embedded[:, ::-1]]).transpose(2, 0, 1, 3)  # word, direction, window, input
        inputs = np.matmul(both, w["inputs"]) + w["bias"]
        state, states, steps = np.zeros((2, count, HIDDEN), np.float32), [], []
        for x in inputs:
            s = np.matmul(state, w["states"])
            gates = _sigmoid(x[..., : 2 * HIDDEN] + s[..., : 2 * HIDDEN])
            update, reset = gates[..., :HIDDEN], gates[..., HIDDEN:]
            new = np.tanh(x[..., 2 * HIDDEN :] + reset * s[..., 2 * HIDDEN :])
            if keep:
                steps.append((state, update, reset, new, s[..., 2 * HIDDEN :]))
            state = new + update * (state - new)
            states.append(state)
        read = np.stack(states, axis=1)  # direction, word, window, state
        joined = np.concatenate([read[0], read[1, ::-1]], axis=-1)  # word, window, both states
        scores = joined @ w["attention"]
        scores = np.where(ids[..., 0].T > 0, scores, np.float32(-30))
        shares = np.exp(scores - scores.max(axis=0))
        shares /= shares.sum(axis=0)
        pooled = np.einsum("tb,tbh->bh", shares, joined)
        output = pooled @ w["out"] + w["out_bias"]
        return output, {"ids": ids, "both": both, "steps": steps, "joined": joined, "shares": shares, "pooled": pooled} if keep else {}

    def backward(self, seen: dict, error: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of all parameters, given the loss's gradient by output."""
        w, joined, shares = self.weights, seen["joined"], seen["shares"]
        grads = {"out": error @ seen["pooled"], "out_bias": error.sum(keepdims=True)}
        pooled = error[:, None] * w["out"]
        value = np.einsum("bh,tbh->tb", pooled, joined)
        score = shares * (value - (shares * value).sum(axis=0)) * (seen["ids"][..., 0].T > 0)
        grads["attention"] = np.einsum("tb,tbh->h", score, joined)
        by_state = shares[..., None] * pooled + score[..., None] * w["attention"]
        by_state = np.stack([by_state[..., :HIDDEN], by_state[::-1, :, HIDDEN:]], axis=1)
        grads["states"] = np.zeros_like(w["states"])
        carried, by_input = np.zeros_like(by_state[0]), np.empty((*by_state.shape[:-1], 3 * HIDDEN), np.float32)
        for t in range(len(by_state) - 1, -1, -1):
            state, update, reset, new, inner = seen["steps"][t]
            total = by_state[t] + carried
            d_new = total * (1 - update) * (1 - new * new)
            d_update = total * (state - new) * update * (1 - update)
            d_reset = d_new * inner * reset * (1 - reset)
            by_input[t] = np.concatenate([d_update, d_reset, d_new], axis=-1)
            d_s = np.concatenate([d_update, d_reset, d_new * reset], axis=-1)
            grads["states"] += np.matmul(state.transpose(0, 2, 1), d_s)
            carried = total * update + np.matmul(d_s, w["states"].transpose(0, 2, 1))
        grads["bias"] = by_input.sum(axis=(0, 2))[:, None]
        grads["inputs"] = np.einsum("tdbi,tdbg->dig", seen["both"], by_input, optimize=True)
        embedded = np.matmul(by_input, w["inputs"].transpose(0, 2, 1))
        embedded = (embedded[:, 0] + embedded[::-1, 1]).transpose(1, 0, 2).reshape(-1, INPUT)
        for i, name in enumerate(EMBEDDINGS):
            own = seen["ids"][..., i].ravel()
            grads[name] = np.stack(
                [np.bincount(own, weights=embedded[:, c], minlength=len(w[name])) for c in range(INPUT)], axis=1
            ).astype(np.float32)
            grads[name][0] = 0
        return grads


def _common(ids: np.ndarray, document: np.ndarray, size: int, least: int = 3) -> np.ndarray:
    """A column with 1 for each id that at least ``least`` documents hold, else 0."""
    pairs = np.unique(ids.astype(np.int64) + document[:, None] * size)
    return (np.bincount(pairs % size, minlength=size) >= least).astype(np.float32)[:, None]


def train(ids: np.ndarray, toxic: np.ndarray, document: np.ndarray, least_steps: int = 300, seed: int = 1) -> Network:
    """Fit a network to windows of labelled documents by Adam.

    Words and affixes of fewer than three documents say more about the document than about its
    label; they stay neutral, like unseen ones.
    A toxic document's label holds for it as a whole, not for each window. So after two epochs only
    that half of its windows that the network finds most toxic, one at least, goes on as toxic.
    """
    network, chance = Network.new(seed), np.random.default_rng(seed)
    first = {k: np.zeros_like(v) for k, v in network.weights.items()}
    second = {k: np.zeros_like(v) for k, v in network.weights.items()}
    used, step = np.arange(len(ids)), 0
    batch = int(np.clip(len(ids) // 40, 16, 256))
    epochs = max(5, -(-least_steps * batch // max(1, len(ids))))
    balance = np.where(toxic, 0.5 / max(toxic.mean(), 1e-3), 0.5 / max(1 - toxic.mean(), 1e-3)).clip(max=5)
    common = {name: _common(ids[..., i], document, len(network.weights[name])) for i, name in enumerate(EMBEDDINGS)}
    for epoch in range(epochs):
        if epoch >= 2 and len(ids):
            output = np.concatenate([network.forward(ids[i : i + 2048])[0] for i in range(0, len(ids), 2048)])
            order = np.lexsort((-output, document))
            sizes = np.bincount(document)
            rank = np.empty(len(ids), dtype=np.int64)
            rank[order] = np.arange(len(ids)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            used = np.flatnonzero(~toxic | (rank < np.maximum(1, sizes[document] // 2)))
        chance.shuffle(used)
        for at in range(0, len(used), batch):
            chosen, step = used[at : at + batch], step + 1
            output, seen = network.forward(ids[chosen], keep=True)
            error = (_sigmoid(output) - toxic[chosen]) * balance[chosen] / len(chosen)
            for name, grad in network.backward(seen, error.astype(np.float32)).items():
                grad = grad * common[name] if name in common else grad
                first[name] += 0.1 * (grad - first[name])
                second[name] += 0.01 * (grad * grad - second[name])
                rate = 0.01 * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
                network.weights[name] -= (rate * first[name] / (np.sqrt(second[name]) + 1e-6)).astype(np.float32)
    return network


def _outputs(batches: Iterator[pa.RecordBatch], network: Network) -> Iterator[pa.RecordBatch]:
    """Highest and mean window output of every text."""
    for batch in slices(batches, "text"):
        ids, bounds = word_inputs(batch.column("text"))
        first, owner = windows(bounds)
        end = bounds[owner + 1]
        output = np.concatenate(
            [
                network.forward(window_ids(ids, first[i : i + 1024], end[i : i + 1024]))[0]
                for i in range(0, len(first), 1024)
            ]
        ).astype(np.float64)
        starts = np.searchsorted(owner, np.arange(batch.num_rows))
        highest = np.maximum.reduceat(output, starts)
        mean = np.add.reduceat(output, starts) / np.bincount(owner)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(highest), pa.array(mean)], ["doc_id", "highest", "mean"]
        )


def _sampled_windows(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Up to ``most`` windows of each text, spread over its whole length."""
    for batch in slices(batches, "text"):
        ids, bounds = word_inputs(batch.column("text"))
        first, owner = windows(bounds)
        sizes = np.bincount(owner)
        number = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        turn = number * most // np.maximum(sizes[owner], most)
        chosen = np.flatnonzero((number == 0) | (turn != np.roll(turn, 1)) | (sizes[owner] <= most))
        taken = window_ids(ids, first[chosen], bounds[owner[chosen] + 1])
        columns = [batch.column(c).take(pa.array(owner[chosen])) for c in ("doc_id", "toxic")]
        yield pa.RecordBatch.from_arrays(
            [*columns, pa.array([x.tobytes() for x in taken], pa.binary())], ["doc_id", "toxic", "ids"]
        )


def _calibrated(features: np.ndarray, toxic: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Weights of a slightly regularised logistic regression, by Newton steps that never lose ground.

    ``counts`` are the numbers of all clean and all toxic labels. Each label's rows weigh as much
    together as its share of them, so a score is the chance in the whole table, not in the sample.
    """
    sampled = np.bincount(toxic.astype(int), minlength=2)
    ratio = np.where(sampled > 0, counts / np.maximum(sampled, 1), 0)
    importance = (ratio * len(toxic) / max(1.0, ratio @ sampled))[toxic.astype(int)]
    x = np.column_stack([features, np.ones(len(features))])
    usual, ridge = np.array([1.0, 0.0, 0.0]), np.array([1.0, 1.0, 0.1])

    def loss(w: np.ndarray) -> float:
        odds = x @ w
        return float((importance * (np.logaddexp(0, odds) - toxic * odds)).sum() + (ridge * (w - usual) ** 2).sum() / 2)

    weights = usual
    for _ in range(50):
        p = _sigmoid(x @ weights)
        slope = x.T @ (importance * (p - toxic)) + ridge * (weights - usual)
        move = np.linalg.solve((x * (importance * p * (1 - p))[:, None]).T @ x + np.diag(ridge), slope)
        while loss(weights - move) > loss(weights) and np.abs(move).max() > 1e-9:
            move = move / 2
        weights = weights - move
    return weights


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all documents whose labels are never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


@dataclass
class Model:
    network: Network
    weights: np.ndarray

    def scores(self, docs: DataFrame) -> DataFrame:
        """``doc_id`` and ``score``, 0 to 1, of every row; texts without words get a score too."""
        outputs = tables.identified(docs).mapInArrow(
            partial(_outputs, network=self.network), "doc_id long, highest double, mean double"
        )
        a, b, c = (F.lit(float(w)) for w in self.weights)
        odds = a * F.col("highest") + b * F.col("mean") + c
        return outputs.select(tables.original_id(), (1 / (1 + F.exp(-odds))).alias("score"))


def fitted(docs: DataFrame, labels: DataFrame, sample: Sample = Sample()) -> Model:
    """Learn from labelled documents outside the held-out fifth.

    Of each label, the ``documents_per_label`` rows with the smallest hash are used: four fifths for
    the network, the rest to calibrate scores, weighted by each label's share of all these labels.
    Rows without a label are ignored. Without any toxic or any clean sample, scores stay near the
    share of toxic samples.
    """
    known = labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isin(0, 1))
    known = known.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int")).distinct()
    parts = [known.where(F.col("toxic") == t).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample.documents_per_label) for t in (0, 1)]
    chosen = F.broadcast(parts[0].unionByName(parts[1]))  # bounded by the sample
    texts = tables.stored(tables.identified(docs).join(chosen, "doc_id"), "labelled")
    calibrating = F.pmod(F.xxhash64(F.lit("calibrate"), "doc_id"), F.lit(5)) == 0
    rows = (
        texts.where(~calibrating)
        .mapInArrow(partial(_sampled_windows, most=sample.windows_per_document), "doc_id long, toxic int, ids binary")
        .toPandas()
        .sort_values(["doc_id", "ids"])
    )
    ids = np.frombuffer(b"".join(rows["ids"]), dtype=np.int32).reshape(-1, WINDOW, 3)
    document = np.unique(rows["doc_id"].to_numpy(), return_inverse=True)[1]
    network = train(ids, rows["toxic"].to_numpy(dtype=bool), document)
    outputs = texts.where(calibrating).select("doc_id", "text").mapInArrow(
        partial(_outputs, network=network), "doc_id long, highest double, mean double"
    )
    held = outputs.join(chosen, "doc_id").toPandas()
    counts = known.agg(F.count_if(F.col("toxic") == 0), F.count_if(F.col("toxic") == 1)).first()
    features, toxic = held[["highest", "mean"]].to_numpy(), held["toxic"].to_numpy(dtype=float)
    return Model(network, _calibrated(features, toxic, np.array(counts)))
