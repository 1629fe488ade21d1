"""Toxicity scores from averaged subword embeddings and a linear softmax.

A word is the average of its character n-grams' vectors, so a misspelling that was never
seen shares most of them with the word it hides. Vectors and softmax are trained together.
Averages cover a window of words, since a few insults would vanish in a long text's
average; a text is as toxic as its worst window.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from estate_audit.llm.sampling import sampled
from estate_audit.llm.storage import saved
from estate_audit.llm.words import WordScores, letters_of

BUCKETS = 1 << 17
NGRAMS = (3, 4, 5, 6)
WINDOW = 8
PUNCTUATION = string.punctuation + "¡¿«»„“”‘’…"
#: N-grams in fewer training texts keep a zero vector; they would only tell these texts apart.
SHARED = 4


def subwords(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all n-grams of the words with a space at both ends, and each one's word.

    Punctuation around a word is left out, that within it stays.
    """
    codes, word = letters_of([w.strip(PUNCTUATION) for w in words])
    space = codes == ord(" ")
    buckets, owners = [], []
    for size in NGRAMS:
        if len(codes) < size:
            continue
        places = len(codes) - size + 1
        mixed = np.full(places, size, np.uint64)
        inside = np.zeros(places, bool)
        for at in range(size):
            mixed = (mixed ^ codes[at : at + places].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
            if 0 < at < size - 1:
                inside |= space[at : at + places]
        start = np.flatnonzero(~inside)
        buckets.append((mixed[start] % np.uint64(BUCKETS)).astype(np.int32))
        owners.append(word[start + 1].astype(np.int32))
    return np.concatenate(buckets or [np.zeros(0, int)]), np.concatenate(owners or [np.zeros(0, int)])


@dataclass
class ToxicityModel:
    """The logit that each n-gram's vector gives, and the logit of a text without words."""

    logits: np.ndarray
    bias: float

    def score_words(self, words: list[str]) -> np.ndarray:
        buckets, word = subwords(words)
        sums = np.bincount(word, self.logits[buckets], len(words))[: len(words)]
        return (sums / np.maximum(np.bincount(word, minlength=len(words))[: len(words)], 1)).reshape(-1, 1)

    def window_logits(self, scores: np.ndarray) -> np.ndarray:
        """The logit of every window of words; a shorter text is one window."""
        size = min(WINDOW, len(scores))
        if not size:
            return np.array([self.bias])
        sums = np.cumsum(np.concatenate([[0.0], scores]))
        return self.bias + (sums[size:] - sums[:-size]) / size


class Trainer:
    """Softmax regression on averaged vectors, by gradient steps on small batches."""

    def __init__(self, texts: list[str], dimensions: int = 8, seed: int = 1):
        self.random = np.random.default_rng(seed)
        words = [text.lower().split() for text in texts]
        names = sorted(set().union(*words))
        number = {word: i for i, word in enumerate(names)}
        self.texts = [np.array([number[w] for w in doc], np.int64) for doc in words]
        buckets, owner = subwords(names)
        order = np.argsort(owner, kind="stable")
        self.buckets, self.owner = buckets[order], owner[order]
        self.ends = np.searchsorted(self.owner, np.arange(len(names) + 1))
        texts_with = np.bincount(np.concatenate([np.unique(text) for text in self.texts]), minlength=len(names))
        shared = np.bincount(self.buckets, texts_with[self.owner], BUCKETS) >= SHARED
        self.shared = shared.astype(float)[:, None]
        self.vectors = self.random.normal(0, 0.1, (BUCKETS, dimensions)) * self.shared
        self.weights = self.random.normal(0, 0.1, (dimensions, 2))
        self.biases = np.zeros(2)
        self.seen = [np.full(x.shape, 1e-6) for x in (self.vectors, self.weights, self.biases)]

    def model(self) -> ToxicityModel:
        difference = self.weights[:, 1] - self.weights[:, 0]
        return ToxicityModel(self.vectors @ difference, float(self.biases[1] - self.biases[0]))

    def step(self, windows: list[np.ndarray], labels: np.ndarray, rate: float) -> None:
        words = np.concatenate(windows)
        window = np.repeat(np.arange(len(windows)), [len(w) for w in windows])
        counts = self.ends[words + 1] - self.ends[words]
        place = np.repeat(self.ends[words] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        buckets, owner = self.buckets[place], np.repeat(window, counts)
        share = np.repeat(1 / np.maximum(counts, 1) / np.array([len(w) for w in windows])[window], counts)
        vectors = self.vectors[buckets]
        bags = np.stack([np.bincount(owner, share * column, len(windows)) for column in vectors.T], axis=1)
        outputs = bags @ self.weights + self.biases
        chances = np.exp(outputs - outputs.max(axis=1, keepdims=True))
        errors = chances / chances.sum(axis=1, keepdims=True)
        errors[np.arange(len(labels)), labels] -= 1
        back = errors @ self.weights.T
        self.move(1, slice(None), bags.T @ errors, rate)
        self.move(2, slice(None), errors.sum(axis=0), rate)
        unique, where = np.unique(buckets, return_inverse=True)
        slopes = np.stack([np.bincount(where, share * column[owner], len(unique)) for column in back.T], axis=1)
        self.move(0, unique, slopes * self.shared[unique], rate)

    def move(self, which: int, rows: slice | np.ndarray, slope: np.ndarray, rate: float) -> None:
        self.seen[which][rows] += slope**2
        (self.vectors, self.weights, self.biases)[which][rows] -= rate * slope / np.sqrt(self.seen[which][rows])

    def windows(self, text: np.ndarray) -> list[np.ndarray]:
        return [text[i : i + WINDOW] for i in range(0, len(text), WINDOW)]

    def fit(self, labels: list[int], rounds: int = 6, steps: int = 60, batch: int = 256, rate: float = 0.3) -> ToxicityModel:
        """First a window has its text's label, later only a toxic text's worst window does.

        Other texts give random windows, and later also the one that the model finds worst.
        Each round takes about `steps` steps, so few windows are gone through more often.
        """
        model = self.model()
        for number in range(rounds):
            scores = np.bincount(self.owner, model.logits[self.buckets], len(self.ends) - 1) / np.maximum(np.diff(self.ends), 1)
            chosen, targets = [], []
            for text, label in zip(self.texts, labels):
                found = []
                if number and len(text):
                    worst = int(np.argmax(model.window_logits(scores[text])))
                    found.append(text[worst : worst + WINDOW])
                if not label or not number:
                    windows = self.windows(text)
                    found += [windows[i] for i in self.random.permutation(len(windows))[: 64 if label else 8]]
                chosen += found
                targets += [label] * len(found)
            for _ in range(max(1, round(steps * batch / max(1, len(chosen))))):
                order = self.random.permutation(len(chosen))
                for part in np.split(order, range(batch, len(order), batch)):
                    self.step([chosen[i] for i in part], np.array([targets[i] for i in part]), rate)
            model = self.model()
        return model


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, toxic: str = "toxic", key: str = "doc_id", text: str = "text", rows: int = 2500, longest: int = 20_000
) -> ToxicityModel:
    """A model from about `rows` toxic and as many other documents, joined to `labels` by key.

    Texts of more than `longest` characters teach through windows: a model of the others finds
    the ones that look worst, wherever they are, and then learns again with these. Rows with a
    null text or label teach nothing. Without any labels, or any words, all texts score 0.5. The
    labels are sampled before the join, so few rows are sent to the tasks that read the documents.
    """
    label = (F.col(toxic) > 0).cast("int")
    chosen = sampled(labels.select(key, label.alias("label")), F.col("label"), key, rows)
    texts = docs.select(key, F.col(text).alias("text")).join(F.broadcast(chosen), key)
    texts = saved(texts.where("text IS NOT NULL").select("text", "label"), "labelled-texts")
    sample = sorted(texts.where(F.length("text") <= longest).collect())
    model = trained(sample)
    windows = sorted(texts.where(F.length("text") > longest).mapInArrow(worst_windows(model), texts.schema).collect())
    return trained(sample + windows) if windows else model


def trained(sample: list) -> ToxicityModel:
    """A model of texts with labels; one that knows nothing if they have no words."""
    if not any(text.split() for text, _ in sample):
        return ToxicityModel(np.zeros(BUCKETS), 0.0)
    return Trainer([text for text, _ in sample]).fit([label for _, label in sample])


def worst_windows(model: ToxicityModel, count: int = 16) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each text with its label a short one, made of the windows that the model finds worst."""

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch["text"]:
                words = text.as_py().split()
                names, place = np.unique([word.lower() for word in words], return_inverse=True)
                scores = model.score_words(names.tolist())[:, 0][place] if words else np.zeros(0)
                tiles = [scores[i : i + WINDOW].mean() for i in range(0, len(words), WINDOW)]
                chosen = sorted(np.argsort(tiles)[-count:].tolist())
                found.append(" ".join(word for i in chosen for word in words[i * WINDOW : (i + 1) * WINDOW]))
            yield pa.RecordBatch.from_pydict({"text": pa.array(found, pa.string()), "label": batch["label"]})

    return shorten


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """The chance, from 0 to 1, that a text is toxic: that of its worst window of words.

    Null texts and texts without words get the score of a text that says nothing.
    """
    return _scorer(model)(text)


def _scorer(model: ToxicityModel) -> Callable[[Column], Column]:
    logits, bias = model.logits.astype(np.float32), model.bias

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fitted = ToxicityModel(logits, bias)
        words = WordScores(fitted.score_words)
        for batch in batches:
            worst = [
                fitted.window_logits(rows[:, 0]).max()
                for part in range(0, len(batch), 1000)
                for rows in words.of(batch.slice(part, 1000).to_pylist())
            ]
            yield pa.array(1 / (1 + np.exp(-np.array(worst, float))), pa.float64())

    return score.asNondeterministic()  # else a filter on the score runs it twice
