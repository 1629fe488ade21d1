"""Language identification with hyperdimensional profiles.

Each letter has a random vector of signs. A run of three letters is bound into one vector
by rotating the first letter's vector twice and the second one's once and multiplying all
three. A language's prototype is the sum over its training texts. A document belongs to
the prototype with the largest cosine to the sum over its own letters. That sum need not
be built: a product with a sum is the sum of the products, which are kept by word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from estate_audit.llm.sampling import sampled
from estate_audit.llm.words import WordScores, letters_of

SIZE = 4096
UNDETERMINED = "und"


@lru_cache(maxsize=10_000)
def letter(code: int) -> np.ndarray:
    return np.random.default_rng(code).choice(np.array([-1, 1], np.int8), SIZE)


def bound(first: int, second: int, third: int) -> np.ndarray:
    return np.roll(letter(first), 2) * np.roll(letter(second), 1) * letter(third)


def letter_runs(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The three-letter run around each letter, as one number, and the letter's word.

    Whatever isn't a letter counts as a space.
    """
    codes, word = letters_of(words)
    values, place = np.unique(codes, return_inverse=True)
    codes = np.where(np.array([chr(v).isalpha() for v in values])[place], codes, ord(" "))
    middle = np.flatnonzero(codes != ord(" "))
    return codes[middle - 1] << 42 | codes[middle] << 21 | codes[middle + 1], word[middle]


@dataclass
class LanguageProfiles:
    languages: list[str]
    prototypes: np.ndarray
    typical: np.ndarray  # the mean product of a learned letter with its own prototype
    known: dict[int, np.ndarray] = field(default_factory=dict, repr=False)

    def products(self, runs: np.ndarray) -> np.ndarray:
        """Each run's product with every prototype."""
        values, place = np.unique(runs, return_inverse=True)
        mask = (1 << 21) - 1
        for run in map(int, values):
            if run not in self.known:
                self.known[run] = self.prototypes @ bound(run >> 42, run >> 21 & mask, run & mask)
        return np.array([self.known[int(run)] for run in values]).reshape(len(values), len(self.languages))[place]

    def score_words(self, words: list[str]) -> np.ndarray:
        """For each word its letters, and the sum of products with each prototype."""
        runs, word = letter_runs(words)
        columns = [np.bincount(word, minlength=len(words))]
        columns += [np.bincount(word, p, len(words)) for p in self.products(runs).T]
        return np.array(columns, np.float32).T[: len(words)]


def fit_languages(docs: DataFrame, language: str = "lang", key: str = "doc_id", text: str = "text", rows: int = 500) -> LanguageProfiles:
    """Prototypes from about `rows` documents of each language, whole texts of any length.

    Letter runs are counted where the texts are; only the counts reach the driver.
    Rows with a null text or language teach nothing. Without any others there are no
    languages, and every document is undetermined.
    """
    learned = docs.select(F.col(key), F.col(text).alias("text"), F.col(language).alias("label")).where("text IS NOT NULL")
    learned = sampled(learned, F.col("label"), key, rows).select("label", "text")
    counts = learned.mapInArrow(count_runs, "label string, run bigint, count bigint").groupBy("label", "run").agg(F.sum("count").alias("count"))
    found = counts.toPandas().sort_values(["label", "run"])
    names = sorted(set(found["label"]))
    prototypes = np.zeros((len(names), SIZE), np.float32)
    typical = np.ones(len(names))
    mask = (1 << 21) - 1
    for number, name in enumerate(names):
        own = found[found["label"] == name]
        for run, count in zip(own["run"], own["count"]):
            if run >= 0:
                prototypes[number] += count * bound(run >> 42, run >> 21 & mask, run & mask).astype(np.float32)
        length = np.linalg.norm(prototypes[number]) or 1
        prototypes[number] /= length
        typical[number] = length / max(1, own["count"].sum())
    return LanguageProfiles(names, prototypes, typical)


def count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each text has each letter run; a run of -1 with count 0 names the language of texts without letters."""
    for batch in batches:
        for label, text in zip(batch["label"].to_pylist(), batch["text"]):
            runs, counts = np.unique(letter_runs(text.as_py().lower().split())[0], return_counts=True)
            runs, counts = np.append(runs, -1), np.append(counts, 0)
            yield pa.RecordBatch.from_pydict({"label": [label] * len(runs), "run": pa.array(runs), "count": pa.array(counts)})


def language(text: Column, profiles: LanguageProfiles) -> Column:
    """A struct of a text's `lang`, its `score` (the winner's share of all cosines) and `likeness`.

    The likeness is the mean product of the text's letters with the winner, compared with
    that of the learned texts: about 1 for texts in a learned language, however long, and
    near 0 for random letters. A text that is null or has no letter is `und` with 0 in both. Among equal cosines the
    language that comes first in order of names wins.
    """
    return _identifier(profiles)(text)


def _identifier(profiles: LanguageProfiles) -> Callable[[Column], Column]:
    languages, prototypes, typical = profiles.languages, profiles.prototypes, profiles.typical

    @arrow_udf("struct<lang: string, score: double, likeness: double>")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = WordScores(LanguageProfiles(languages, prototypes, typical).score_words)
        for batch in batches:
            found, scores, likeness = [], [], []
            for part in range(0, len(batch), 1000):
                for rows in words.of(batch.slice(part, 1000).to_pylist()):
                    letters, *sums = rows.sum(axis=0, dtype=np.float64)
                    if not letters or not languages:
                        found.append(UNDETERMINED)
                        scores.append(0.0)
                        likeness.append(0.0)
                        continue
                    best = int(np.argmax(sums))
                    found.append(languages[best])
                    total = np.maximum(sums, 0).sum()
                    scores.append(float(sums[best] / total) if total > 0 else 0.0)
                    likeness.append(float(sums[best] / letters / typical[best]))
            columns = [pa.array(found, pa.string()), pa.array(scores, pa.float64()), pa.array(likeness, pa.float64())]
            yield pa.StructArray.from_arrays(columns, ["lang", "score", "likeness"])

    return identify.asNondeterministic()  # else a filter on the result runs it twice
