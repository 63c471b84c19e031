"""Toxicity scores from a subsequence string kernel.

Insults are often written with gaps or inserted characters (``id-iot``, ``i d i o t``,
``idxiot``).  A gap-weighted subsequence kernel still finds them close to the plain word:
two words are compared by the letter triples they share in order, where every skipped
letter costs a factor of ``GAP``.  Words are mapped to their similarities to a fixed set
of landmark words (the Nystrom approximation of the kernel), a sentence keeps the best
similarity to each landmark, and a linear support vector machine separates toxic from
clean sentences.  A text is scored by its worst sentence and by how much of it is toxic,
calibrated to 0..1.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groovekit.llm.labelled import id_remainder, labelled_texts, logistic, logistic_fit

GAP = 0.5
SPAN = 5  # letters from the first to the last of a triple, at most
NEAR = 0.55  # a word less similar than this to every landmark has no part in a sentence
JOINED = 16  # letters of joined fragments, at most
LETTERS = 48  # 0 none, 1-26 a-z, 27 the start of a word, 28 and up other letters
STEPS = [(a, b) for a in range(1, SPAN) for b in range(1, SPAN) if a + b < SPAN]
SENTENCE = re.compile(r"[^.!?\n]+")
CACHED_WORDS = 400_000

_CLASS = np.zeros(128, np.int64)
_CLASS[ord("a") : ord("z") + 1] = np.arange(1, 27)
_CLASS[ord("\n")] = 27


def pieces(sentence: str) -> list[str]:
    """The strings of a sentence that are compared: its words, and neighbouring fragments of one or
    two letters joined in every way up to JOINED letters, so that short words around a spaced-out
    one do not hide it.  Words of over 24 letters are cut into overlapping windows."""
    out, run = [], []
    for w in [*sentence.split(), "-" * 3]:
        if len(w) > 2:
            for i in range(len(run) - 1):
                text = run[i]
                for fragment in run[i + 1 : i + JOINED]:
                    text += fragment
                    if len(text) > JOINED:
                        break
                    out.append(text)
            run = []
            out += [w] if len(w) <= 24 else [w[i : i + 16] for i in range(0, len(w) - 8, 8)]
        elif letters := w if w.isalpha() else "".join(filter(str.isalpha, w)):
            run.append(letters)
    return out[:-1]


def triples(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word index, triple code and weight of every letter triple within SPAN letters."""
    codes = np.frombuffer("\n".join(["", *words]).encode("utf-32-le", "replace"), np.uint32)
    word = np.cumsum(codes == 10) - 1
    kind = np.where(codes < 128, _CLASS[np.minimum(codes, 127)], 28 + codes % (LETTERS - 28))
    word, kind = word[kind > 0], kind[kind > 0]
    parts = []
    for a, b in STEPS:
        n = len(kind) - a - b
        if n > 0:
            same = np.flatnonzero(word[:n] == word[a + b :])
            code = (kind[same] * LETTERS + kind[same + a]) * LETTERS + kind[same + a + b]
            parts.append((word[same], code, np.full(len(same), GAP ** (a + b - 2))))
    if not parts:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    return tuple(np.concatenate(x) for x in zip(*parts))


def spectra(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word index, triple code and summed weight, scaled so that each word has length 1."""
    word, code, weight = triples(words)
    pair, at = np.unique(word * LETTERS**3 + code, return_inverse=True)
    word, weight = pair // LETTERS**3, np.bincount(at, weight, len(pair))
    return word, pair % LETTERS**3, weight / np.sqrt(np.bincount(word, weight**2, len(words)))[word]


class Landmarks:
    """Kernel values between words and the landmark words."""

    def __init__(self, words: list[str]):
        self.words = words
        self.table = np.zeros((LETTERS**3, len(words)))
        word, code, weight = spectra(words)
        self.table[code, word] = weight
        self.highest = self.table.max(axis=1)
        self.cache: dict[str, np.ndarray | None] = {}

    def kernel(self, words: list[str]) -> np.ndarray:
        """Values of every word with every landmark.  The cube of the normalised kernel is a
        kernel too and tells a misspelt insult from a word that shares a few letters with it."""
        word, code, weight = spectra(words)
        out = np.zeros((len(words), len(self.words)))
        if len(word):
            first = np.flatnonzero(np.diff(word, prepend=-1))
            out[word[first]] = np.add.reduceat(weight[:, None] * self.table[code], first)
        return out**3

    def learn(self, words: set[str]) -> None:
        """Caches the kernel values of new words; None for those near no landmark.

        The sum over a word's triples of the highest landmark weight bounds its kernel with
        every landmark, so the kernel itself is worked out for few words only.
        """
        if len(self.cache) > CACHED_WORDS:
            self.cache.clear()
        new = [w for w in words if w not in self.cache]
        for i in range(0, len(new), 20_000):
            part = new[i : i + 20_000]
            word, code, weight = triples(part)
            most = np.bincount(word, weight * self.highest[code], len(part))
            length = np.sqrt(np.bincount(word, weight**2, len(part)))
            self.cache.update(dict.fromkeys(part))
            near = [part[k] for k in np.flatnonzero((most >= NEAR * length) & (length > 0))]
            for w, values in zip(near, self.kernel(near)):
                if values.max() >= NEAR**3:
                    self.cache[w] = values

    def sentences(self, text: str) -> np.ndarray:
        """One row per sentence with a word near a landmark: its best kernel value with each."""
        found = [pieces(s) for s in SENTENCE.findall(text.lower())]
        self.learn({w for s in found for w in s if w not in self.cache})
        get = self.cache.get
        rows = [near for s in found if (near := [x for w in s if (x := get(w)) is not None])]
        return np.array([np.max(r, axis=0) for r in rows]).reshape(-1, len(self.words))


@dataclass
class ToxicityModel:
    """Landmark words, the machine's weight for each, its offset, and the calibration curve."""

    landmarks: list[str]
    weights: np.ndarray
    offset: float
    curve: np.ndarray

    def evidence(self, marks: Landmarks, text: str) -> tuple[float, float]:
        """The worst sentence's margin, and the toxic sentences' weight against the text's length."""
        above = np.maximum(marks.sentences(text) @ self.weights, 0)
        return above.max(initial=0) + self.offset, float(np.log((above.sum() + 0.3) / (len(text.split()) + 100)))


def choose_landmarks(texts: list[str], toxic: np.ndarray, n: int) -> list[str]:
    """Words and beginnings of words that are in more toxic texts than chance explains, most
    telling first; one that is close to an earlier choice is passed over."""
    counts = [Counter(), Counter()]
    for text, y in zip(texts, toxic):
        words = {w for s in SENTENCE.findall(text.lower()) for w in pieces(s) if len(w) > 3}
        counts[int(y)].update(words | {w[:k] for w in words for k in range(4, min(len(w), 9))})
    share = toxic.mean()
    excess = {w: (c - (e := share * (c + counts[0][w]))) / np.sqrt(e + 1) for w, c in counts[1].items() if c > 2}
    chosen: list[str] = []
    for w in sorted(excess, key=lambda w: (-excess[w], w))[: 40 * n]:
        if len(chosen) < n and (not chosen or Landmarks(chosen).kernel([w]).max() < 0.5):
            chosen.append(w)
    return chosen or ["-"]


def support_vector_weights(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, steps: int = 400) -> np.ndarray:
    """Linear machine with squared hinge loss, both classes weighing the same; the last weight
    is the offset."""
    x = np.hstack([x, np.ones((len(x), 1))])
    sign = np.where(y > 0, 1.0, -1.0)
    share = np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y <= 0).sum(), 1))
    rate = 1 / (2 * (share @ (x**2).sum(axis=1)) + penalty)
    w = ahead = np.zeros(x.shape[1])
    for k in range(steps):  # gradient steps with momentum
        short = np.maximum(0, 1 - sign * (x @ ahead))
        new = ahead - rate * (penalty * ahead - 2 * x.T @ (share * sign * short))
        ahead, w = new + k / (k + 3) * (new - w), new
    return w


def fit_toxicity(texts: list[str], toxic: list[int], n_landmarks: int = 48) -> ToxicityModel:
    """Fits the machine on labelled texts.

    A label holds for a text, not for each sentence: in a toxic text the sentence that looks
    worst so far counts as toxic and the others are left out, and this repeats until settled.
    Without texts of both labels there is nothing to tell apart: every text then scores 0.5, or
    the one label there is.
    """
    y = np.array(toxic, dtype=int)
    if len(set(toxic)) < 2:
        only = {(): 0.0, (0,): -20.0, (1,): 20.0}[tuple(set(toxic))]
        return ToxicityModel(["-"], np.zeros(1), 0.0, np.array([0.0, 0.0, only]))
    words = choose_landmarks(texts, y, n_landmarks)
    marks = Landmarks(words)
    values, vectors = np.linalg.eigh(marks.kernel(words))
    whiten = vectors / np.sqrt(np.maximum(values, 0.1))
    rows = [np.vstack([marks.sentences(t) @ whiten, np.zeros(len(words))]) for t in texts]
    of = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    x = np.vstack(rows)
    used = np.ones(len(x), bool)
    for _ in range(4):
        w = support_vector_weights(x[used], y[of[used]])
        margin = x @ w[:-1] + w[-1]
        worst = np.full(len(rows), -np.inf)
        np.maximum.at(worst, of, margin)
        used = (y[of] == 0) | (margin >= worst[of])
    model = ToxicityModel(words, whiten @ w[:-1], float(w[-1]), np.zeros(3))
    model.curve = logistic_fit(np.array([model.evidence(marks, t) for t in texts]), y)
    return model


def toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: the id, ``score`` (0..1) and ``worst``, the machine's margin for the worst sentence.

    Whole texts are scored.  A null or empty text, or one with no word near a landmark, has the
    margin of a sentence without words.  Repeated rows get a row each; other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = Landmarks(model.landmarks)
        for batch in batches:
            found = np.array([model.evidence(marks, t.as_py() or "") for t in batch.column(1)]).reshape(-1, 2)
            columns = [batch.column(0), pa.array(logistic(found, model.curve)), pa.array(found[:, 0])]
            yield pa.RecordBatch.from_arrays(columns, ["id", "score", "worst"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, score double, worst double").withColumnRenamed("id", id_col)


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score, predicted (1 from a score of 0.7).

    The model learns from up to 1,500 toxic and 2,500 clean labelled documents, none of them
    held out; a third of the ids (``held_out``) is kept for measuring its accuracy.
    """
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    held_out = id_remainder(F.col("doc_id"), 3) == 1
    texts, toxic = labelled_texts(docs, labels.where(~held_out), "toxic", {1: 1500, 0: 2500})
    scored = toxicity(docs, fit_toxicity(texts, toxic))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
