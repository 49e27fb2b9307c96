"""Language of whole texts: presence kernels over character n-grams, Nystroem landmarks, kernel ridge.

A text is the set of its byte n-grams of one to three letters (hashed).  The kernel
of two texts is the share of n-grams they have in common.  A few landmark texts
per language span the feature space; one ridge regression per language on it tells
the language from the rest.  Scoring a batch is two matrix products.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadforge.functions._shipping import ship_by_value
from leadforge.llm.tables import stored, texts
from leadforge.llm.worker import row_blocks, text_buffer

ship_by_value(__name__)

BITS = 14
LONGEST = 3
UNKNOWN = "und"
MOST_SAMPLES, MOST_LANDMARKS = 6000, 800  # of all languages together
LEAST_USUAL = 0.2  # a language with hardly any sample has no usual share of its own


def letter_bytes() -> np.ndarray:
    """Each byte's letter: a-z for A-Z, bytes of non-ASCII characters as they are, else a blank."""
    table = np.full(256, 32, np.uint32)
    table[97:123] = table[65:91] = np.arange(97, 123)
    table[128:] = np.arange(128, 256)
    return table


def ngram_presence(raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """(texts, n-grams) matrix of zeros and ones."""
    rows = len(offsets) - 1
    present = np.zeros(rows << BITS, bool)
    letters = letter_bytes()[raw]
    row = np.repeat(np.arange(rows, dtype=np.int64) << BITS, np.diff(offsets))
    code = letters
    for n in range(1, LONGEST + 1):
        if n > 1:
            code = code[:-1] << np.uint32(8) | letters[n - 1 :]
        place = (code * np.uint32(2654435761) + np.uint32(n * 40503)) >> np.uint32(32 - BITS)
        whole = row[: len(code)] == row[n - 1 :]
        present[(row[: len(code)] + place)[whole]] = True
    return present.reshape(rows, -1)


def kernel(texts: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """Shared n-grams of each text and landmark over the geometric mean of their numbers."""
    sizes = np.sqrt(np.maximum(1, texts.sum(1)))[:, None] * np.sqrt(np.maximum(1, landmarks.sum(1)))
    marks = landmarks.astype(np.float32).T
    # Presence takes a byte, a float four: texts are widened a few hundred at a time.
    return np.concatenate([texts[k : k + 512].astype(np.float32) @ marks for k in range(0, max(1, len(texts)), 512)]) / sizes


class LanguageModel:
    """Landmarks and one weight vector per language."""

    def __init__(self, samples: list[tuple[str, str]], landmarks: int = 40, ridge: float = 1e-2):
        self.languages = sorted({lang for _, lang in samples})
        landmarks = min(landmarks, max(2, MOST_LANDMARKS // len(self.languages)))
        label = np.array([self.languages.index(lang) for _, lang in samples], int)
        raw = [text.encode() for text, _ in samples]
        whole, at = np.frombuffer(b"".join(raw), np.uint8), np.concatenate([[0], np.cumsum([len(r) for r in raw])]).astype(np.int64)
        sets = np.concatenate([ngram_presence(whole[at[a] : at[b]], at[a : b + 1] - at[a]) for a, b in row_blocks(at, 1 << 20)])
        chosen = np.concatenate([np.flatnonzero(label == k)[:landmarks] for k in range(len(self.languages))])
        values, vectors = np.linalg.eigh(kernel(sets[chosen], sets[chosen]).astype(float))
        root = vectors[:, values > 1e-6] / np.sqrt(values[values > 1e-6])
        features = kernel(sets, sets[chosen]) @ root
        target = np.where(label[:, None] == np.arange(len(self.languages)), 1.0, -1.0)
        weight = 1 / np.bincount(label)[label][:, None]  # each language counts alike, however many samples it has
        gram = (features * weight).T @ features + ridge / len(samples) * np.eye(features.shape[1])
        self.weights = (root @ np.linalg.solve(gram, (features * weight).T @ target)).astype(np.float32)
        self.landmarks = np.packbits(sets[chosen], axis=1)
        self.known, self.usual = [], []
        for k in range(len(self.languages)):
            marks = chosen[label[chosen] == k]
            counts = sets[marks].sum(0)
            own = np.flatnonzero(label == k)
            shares = [(counts[sets[i]] > (i in marks)).mean() if sets[i].any() else 0.0 for i in own]  # a landmark by the others
            self.known.append(np.packbits(counts > 0))
            self.usual.append(max(LEAST_USUAL, float(np.median(shares))))

    def scores(self, sets: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
        return kernel(sets, landmarks) @ self.weights

    def closeness(self, sets: np.ndarray, language: np.ndarray, known: np.ndarray) -> np.ndarray:
        """Share of each text's n-grams that its language's landmarks hold, 1 for what is usual there."""
        share = (sets & known[language]).sum(1) / np.maximum(1, sets.sum(1))
        return np.minimum(1.0, share / np.array(self.usual)[language])


def _has_letter(raw: np.ndarray) -> bool:
    low = raw | 32
    return bool(((low >= 97) & (low <= 122) & (raw < 128)).any()) or any(map(str.isalpha, raw.tobytes().decode("utf-8", "replace")))


def learning_samples(docs: DataFrame, per_language: int = 400, longest: int = 20_000) -> Iterable[tuple[str, str]]:
    """At most ``per_language`` labelled texts of each language, those with the smallest hashes.

    Where there are very many languages, each has fewer, ``MOST_SAMPLES`` in all but at
    least five of each.

    Texts of 100 to ``longest`` characters come first.  Where a language has too few of
    them, its other texts with a letter fill up, long ones cut, so the sample's size is bounded.
    """
    fit = docs.where(F.col("lang").isNotNull() & (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 != 2))
    fit = fit.where(F.col("text").rlike(r"\p{L}"))
    first = Window.partitionBy("lang").orderBy("unfit", F.xxhash64("doc_id"), "doc_id")
    chosen = fit.select("doc_id", "lang", (~F.length("text").between(100, longest)).alias("unfit")).withColumn("n", F.row_number().over(first)).where(F.col("n") <= per_language)
    chosen = stored(chosen.select("doc_id", "lang", "n"), "language-samples")
    languages = max(1, chosen.where("n = 1").count())
    ids = chosen.where(F.col("n") <= max(5, MOST_SAMPLES // languages)).select("doc_id", "n").distinct()
    return [(r.text, r.lang) for r in fit.join(ids, "doc_id").orderBy("n", "doc_id").select(F.substring("text", 1, longest).alias("text"), "lang").toLocalIterator()]


def identify(docs: DataFrame, per_language: int = 400, carried: Sequence[str] = ()) -> DataFrame:
    """The language of every whole text: doc_id, held_out, lang_pred, score, closeness.

    Learned from ``lang`` of the documents whose crc32(doc_id as text) mod 4 is not 2
    (``held_out`` marks the others).  ``score`` is 0 to 1: how surely the regression
    tells the language from the rest.  ``closeness`` is 0 to 1: how much of the text's
    letter sequences the landmarks of that language hold.  A text in a language that was
    never learned can have a fair score, but is close to none.  A text that is null or
    has no letter, and any text if nothing could be learned, is ``und`` with score and
    closeness 0.  Rows without a doc_id
    are predicted, not learned from.
    ``carried`` names whole-number columns that the result keeps.
    """
    rows = texts(docs, carried)
    labelled = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))
    samples = learning_samples(labelled, per_language)
    model = LanguageModel(samples) if samples else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        landmarks = np.unpackbits(model.landmarks, axis=1).astype(bool) if model else None
        known = np.unpackbits(np.stack(model.known), axis=1).astype(bool) if model else None
        for batch in batches:
            raw, offsets = text_buffer(batch.column(1))
            names, sure, close = [], [], []
            for first, last in row_blocks(offsets, 1 << 19):
                for a in range(first, last, 256):
                    b = min(last, a + 256)
                    own, at = raw[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
                    letters = [_has_letter(own[x:y]) for x, y in zip(at, at[1:])]
                    if not model:
                        names += [UNKNOWN] * (b - a)
                        sure += [0.0] * (b - a)
                        close += [0.0] * (b - a)
                        continue
                    sets = ngram_presence(own, at)
                    scores = model.scores(sets, landmarks)
                    best = scores.argmax(1)
                    names += [model.languages[k] if x else UNKNOWN for k, x in zip(best, letters)]
                    top = np.clip((scores[np.arange(b - a), best] + 1) / 2, 0, 1)
                    sure += np.where(letters, top, 0.0).astype(float).tolist()
                    close += np.where(letters, model.closeness(sets, best, known), 0.0).tolist()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *batch.columns[2:], pa.array(names, pa.string()), pa.array(sure, pa.float64()), pa.array(close, pa.float64())],
                names=["doc_id", *carried, "lang_pred", "score", "closeness"],
            )

    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    kinds = "".join(f"{c} long, " for c in carried)
    found = rows.mapInArrow(run, f"doc_id long, {kinds}lang_pred string, score double, closeness double")
    return found.select("doc_id", *carried, held_out.alias("held_out"), "lang_pred", "score", "closeness")
