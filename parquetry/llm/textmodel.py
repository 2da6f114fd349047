"""A text classifier on the words and word beginnings that tell classes apart.

It is fitted on a bounded sample of labelled texts in one task and then scores any number of
texts in numpy blocks. Only features clearly tied to a class are used, and each counts once
a document, so long texts are judged like short ones.
"""

from __future__ import annotations

import pickle
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parquetry.llm.words import IS_LETTER, blocks, documents_of, range_codes, words_of

BUCKETS = 18  # bits of a feature number
BEGINNINGS = (4, 5, 6, 7, 8)
SAMPLE = 20_000
FEATURES = 1500  # kept per class at most


class TextModel(NamedTuple):
    classes: list[str]
    place: np.ndarray  # for each feature number its row in ``weights``, or -1
    weights: np.ndarray  # feature x class
    bias: np.ndarray


def _features(texts: pa.Array, marks: bool, place: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (document, feature) pairs of a block; with ``place``, rows of known features only."""
    words = words_of(texts, True, IS_LETTER)
    doc = documents_of(words)
    kinds = [(doc, words.codes)] + [(doc, range_codes(words.data, words.starts, np.minimum(words.starts + n, words.ends), True)) for n in BEGINNINGS]
    if marks:  # how words end, with their signs and capitals
        words = words_of(texts)
        kinds.append((documents_of(words), ~range_codes(words.data, np.maximum(words.starts, words.ends - 2), words.ends)))
    found = []
    for doc, code in kinds:
        feature = (code >> np.uint64(64 - BUCKETS)).astype(np.int64)
        if place is not None:
            feature = place[feature]
            doc, feature = doc[feature >= 0], feature[feature >= 0]
        found.append(doc << BUCKETS | feature)
    both = np.sort(np.concatenate(found))  # several times as fast here as np.unique, which hashes
    both = both[np.diff(both, prepend=-1) != 0]
    return both >> BUCKETS, both & (2**BUCKETS - 1)


def _fit(texts: pa.Array, labels: pd.Series, marks: bool) -> TextModel:
    classes = sorted(set(labels))
    y = np.searchsorted(classes, labels)
    size = np.bincount(y, minlength=len(classes))
    present = np.zeros((len(classes), 2**BUCKETS))
    features, sizes = [], []  # of all texts in turn; four bytes a feature
    for low, high in blocks(texts):
        doc, feature = _features(texts[low:high], marks)
        present += np.bincount(y[low:high][doc] << BUCKETS | feature, minlength=present.size).reshape(present.shape)
        features.append(feature.astype(np.int32))
        sizes.append(np.bincount(doc, minlength=high - low))
    total, place = present.sum(0), np.full(2**BUCKETS, -1)
    chosen = set()
    for k, n in enumerate(size):
        rest = max(len(y) - n, 1)
        spread = np.sqrt(np.maximum(total / len(y) * (1 - total / len(y)), 1e-9) * (1 / n + 1 / rest))
        z = np.where(total >= 5, (present[k] / n - (total - present[k]) / rest) / spread, 0)
        chosen |= {int(i) for i in np.argsort(-np.abs(z))[:FEATURES] if abs(z[i]) > 5}
    place[sorted(chosen)] = np.arange(len(chosen))
    pairs, low = [], 0
    for feature, n in zip(features, sizes, strict=True):
        row = place[feature]
        pairs.append((np.repeat(np.arange(low, low + len(n)), n)[row >= 0], row[row >= 0]))
        low += len(n)
    doc, feature = (np.concatenate(x) for x in zip(*pairs, strict=True))
    weights, bias, truth = np.zeros((len(chosen), len(classes))), np.log(size / len(y)), np.eye(len(classes))[y]
    scale = np.sqrt(np.bincount(feature, minlength=len(chosen)) / len(y) + 1e-3)[:, None]
    step = [np.zeros_like(weights), np.zeros_like(bias)]
    for _ in range(80):  # gradient steps with momentum, features scaled by how common they are
        odds = np.stack([np.bincount(doc, w[feature], len(y)) for w in weights.T.copy()], 1) + bias
        wrong = (truth - _shares(odds)) / len(y)
        slope = np.stack([np.bincount(feature, w[doc], len(chosen)) for w in wrong.T.copy()], 1) - 2e-4 * weights
        step = [0.9 * step[0] + 0.3 * slope / scale, 0.9 * step[1] + 0.3 * wrong.sum(0)]
        weights, bias = weights + step[0], bias + step[1]
    return TextModel(classes, place, weights, bias)


def _shares(odds: np.ndarray) -> np.ndarray:
    e = np.exp(odds - odds.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def fit_text_model(labelled: DataFrame, texts: DataFrame, sample: int = SAMPLE, marks: bool = False) -> TextModel | None:
    """Fit on at most ``sample`` labelled rows (``doc_id``, ``label``), chosen by a hash of the id.

    ``texts`` has ``doc_id`` and ``text``. ``marks`` adds how words end as features. None
    without labelled texts.
    """
    chosen = labelled.dropna().dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)

    def fit(own: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values("doc_id", kind="stable")
        return pd.DataFrame({"model": [pickle.dumps(_fit(pa.array(own["text"], pa.string()), own["label"], marks))]})

    rows = texts.select("doc_id", "text").filter("text IS NOT NULL").join(F.broadcast(chosen), "doc_id")
    found = rows.groupBy().applyInPandas(fit, "model binary").collect()
    return pickle.loads(found[0]["model"]) if found else None


def class_shares(model: TextModel, texts: pa.Array, marks: bool = False) -> np.ndarray:
    """Probability of each class for each text of a block; a null text counts as empty."""
    doc, feature = _features(texts, marks, model.place)
    odds = [np.bincount(doc, model.weights[feature, k], len(texts)) for k in range(len(model.classes))]
    return _shares(np.stack(odds, 1) + model.bias)
