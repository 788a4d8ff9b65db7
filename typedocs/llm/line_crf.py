"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. Its features, those of the lines beside it and the
labels of its neighbours decide together: a heading between two good paragraphs
is good, the same words in a menu are not. The forward-backward pass gives each
line's probability of being good; their mean, weighted by line length, is the
quality of the document. Training documents carry one label each, which all
their lines take.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from typedocs.llm.texts import map_texts
from typedocs.llm.word_tokens import groups

MARKS = b"#*$%&|<>_=~^{}[]\\"
UPPER = bytes(range(65, 91))
DIGITS = b"0123456789"
ENDS = b"!?"
#: Features of a line by itself; with those of the lines before and after it there are three times as many, and a constant.
N_OWN = 9
N_FEATURES = 3 * N_OWN + 1
#: Most documents that training takes, and the longest it takes, in lines.
TRAINING_DOCUMENTS = 5000
TRAINING_LINES = 300


@dataclass(frozen=True)
class LineModel:
    """Weights of the line features for "good", and the scores of label changes (from bad or good, to bad or good)."""

    weights: np.ndarray
    changes: np.ndarray


def own_features(text: bytes) -> list[tuple[float, ...]]:
    """The features of each line of ``text``; an empty text has one empty line."""
    rows, seen = [], set()
    for line in text.split(b"\n"):
        n, words = len(line) or 1, line.split()
        share = lambda chars, line=line, n=n: (len(line) - len(line.translate(None, chars))) / n
        rows.append((
            min(len(line), 400) / 400, share(MARKS), share(UPPER), share(DIGITS), share(ENDS),
            1 - len(set(words)) / len(words) if words else 0.0, min(n / (len(words) or 1), 20) / 20,
            float(bool(words) and line in seen), float(not words),
        ))
        seen.add(line)
    return rows


def chain_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all lines with their neighbours', the number of lines of each text, and the lines' lengths."""
    per_text = [own_features(text) for text in texts]
    counts = np.array([len(rows) for rows in per_text])
    own = np.array([row for rows in per_text for row in rows], np.float32).reshape(-1, N_OWN)
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    ends = np.cumsum(counts)
    before[ends - counts] = 0
    after[ends - 1] = 0
    lengths = np.array([len(line) + 1 for text in texts for line in text.split(b"\n")])
    return np.column_stack([own, before, after, np.ones(len(own), np.float32)]), counts, lengths


def marginals(scores: np.ndarray, counts: np.ndarray, changes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of "good" for each line, and the expected label changes of all chains.

    All chains advance together, longest first, so a step is one operation over
    the chains that still have a line there.
    """
    order = np.argsort(-counts, kind="stable")
    first = (np.cumsum(counts) - counts)[order]
    alive = len(counts) - np.searchsorted(np.sort(counts), np.arange(counts.max()), side="right")
    potential = np.exp(np.column_stack([-np.clip(scores, -30, 30), np.clip(scores, -30, 30)]) / 2)
    moves = np.exp(changes)
    ahead, behind = np.empty_like(potential), np.ones_like(potential)
    for t, n in enumerate(alive.tolist()):
        at = first[:n] + t
        now = potential[at] if t == 0 else potential[at] * (ahead[at - 1] @ moves)
        ahead[at] = now / now.sum(axis=1, keepdims=True)
    expected = np.zeros((2, 2))
    for t in range(len(alive) - 2, -1, -1):
        at = first[: alive[t + 1]] + t
        later = potential[at + 1] * behind[at + 1]
        pairs = ahead[at][:, :, None] * moves * later[:, None, :]
        expected += (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        now = later @ moves.T
        behind[at] = now / now.sum(axis=1, keepdims=True)
    both = ahead * behind
    return both[:, 1] / both.sum(axis=1), expected


def fit(features: np.ndarray, counts: np.ndarray, good: np.ndarray, steps: int = 100, ridge: float = 1e-3) -> LineModel:
    """Adam steps towards the likeliest weights, with a small penalty; ``good`` labels the documents.

    Lines of the rarer label weigh more, changes between labels do not.

    Without both labels there is nothing to tell apart: the weights stay zero and each line is good with probability one half.
    """
    theta = np.zeros(N_FEATURES + 4)
    if len(np.unique(good)) < 2:
        return LineModel(theta[:N_FEATURES], theta[N_FEATURES:].reshape(2, 2))
    scale = np.maximum(features.std(axis=0), 1e-2)
    features = features / scale
    share = np.where(good, good.mean(), 1 - good.mean())
    weight = np.repeat(0.7 / np.sqrt(share), counts)  # halfway between the labels' own shares and equal ones
    label = np.repeat(good.astype(float), counts)
    stays = np.diag([((counts - 1) * (1 - good)).sum(), ((counts - 1) * good).sum()])
    mean, spread = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        p, expected = marginals(features @ theta[:N_FEATURES], counts, theta[N_FEATURES:].reshape(2, 2))
        slope = np.concatenate([features.T @ (weight * (label - p)), (stays - expected).ravel()]) / len(features) - ridge * theta
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        theta += 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
        theta[N_FEATURES:] = np.clip(theta[N_FEATURES:], -2, 2)  # labels of one document never change: keep the chain from ignoring its lines
    return LineModel(theta[:N_FEATURES] / scale, theta[N_FEATURES:].reshape(2, 2))


def train(
    docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality"
) -> LineModel:
    """Fit the model on at most ``most`` labelled documents, chosen by a hash of their id; those of over ``TRAINING_LINES`` lines are left out.

    ``label_col`` of ``labels`` is 1 for good documents and 0 for bad ones; an id
    without such a label, with several, or of several documents is not chosen. The
    choice needs ids alone: the texts stay where they lie, and only the features
    of the chosen ones are gathered.
    """
    marks = labels.where(F.col(label_col).isin(0, 1)).select(id_col, F.col(label_col).alias("_label"))
    place = F.pmod(F.xxhash64(id_col), F.lit(1_000_000))
    usable = docs.select(id_col).join(marks, id_col).groupBy(id_col).agg(F.min("_label").alias("_label"), F.count("*").alias("_n")).where("_n = 1")
    share = 2_000_000 * most // (usable.count() or 1) + 1  # holds twice as many as needed
    ids = usable.where(place < share).orderBy(place, id_col).limit(most).select(id_col, "_label")
    lines = F.length(F.regexp_replace(text_col, "[^\n]", "")) + 1
    own = docs.select(id_col, text_col).join(F.broadcast(ids), id_col)  # at most ``most`` ids
    chosen = own.where(F.col(text_col).isNotNull() & (lines <= TRAINING_LINES))

    def work(batches: Iterator[list[list]]) -> Iterator[list[list]]:
        for _, texts, labels in batches:
            per_text = [np.array(own_features(text), np.float32) for text in texts]
            yield [[x.tobytes() for x in per_text], labels]

    rows = map_texts(chosen, work, "lines binary, label int", id_col, text_col, ("_label",)).collect()  # bounded by the two limits
    if not rows:
        return fit(np.zeros((0, N_FEATURES)), np.zeros(0, int), np.zeros(0, int))
    own = [np.frombuffer(row.lines, np.float32).reshape(-1, N_OWN) for row in rows]
    beside = [np.pad(x, ((1, 1), (0, 0))) for x in own]
    features = np.concatenate([np.column_stack([x, y[:-2], y[2:], np.ones(len(x))]) for x, y in zip(own, beside, strict=True)])
    return fit(features, np.array([len(x) for x in own]), np.array([row.label for row in rows]))


def quality(texts: list[bytes], model: LineModel) -> list[float]:
    """Length-weighted mean probability of good lines, for each text."""
    found: list[float] = []
    for part in groups(texts):
        features, counts, lengths = chain_features(texts[part])
        p, _ = marginals(features @ model.weights, counts, model.changes)
        starts = np.cumsum(counts) - counts
        found += (np.add.reduceat(p * lengths, starts) / np.add.reduceat(lengths, starts)).tolist()
    return found


def score(docs: DataFrame, model: LineModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id and ``score`` (0 to 1) of every whole text. A null text counts as empty, which is one empty line; repeated rows are scored each."""

    def work(batches: Iterator[list[list]]) -> Iterator[list[list]]:
        for ids, texts in batches:
            yield [ids, quality(texts, model)]

    return map_texts(docs, work, f"{id_col} bigint, score double", id_col, text_col)


def keep_good(docs: DataFrame, model: LineModel, least: float = 0.3, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores ``least`` or more, unchanged and with all their columns."""
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                texts = [(text or "").encode() for text in batch.column(at).to_pylist()]
                yield batch.filter(pa.array([p >= least for p in quality(texts, model)]))

    return docs.mapInArrow(run, docs.schema)
