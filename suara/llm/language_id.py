"""Language identification: averaged embeddings of hashed subwords under a linear softmax."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from suara.llm.frames import sample_by_hash, with_text_columns

BUCKETS = 1 << 16
DIMENSIONS = 16
SIZES = (2, 3, 4)
UNKNOWN = "und"
#: Languages that a model may have; bounds what is broadcast (256 kB for each).
MAX_LANGUAGES = 500
CHARS_AT_ONCE = 1 << 18
NOT_LETTERS = re.compile(r"[\W\d_]+")


def subwords(text: str) -> Iterator[np.ndarray]:
    """Bucket numbers of the 2- to 4-letter pieces of each word, its edges included."""
    codes = np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32)
    for at in range(0, len(codes), CHARS_AT_ONCE):
        part = codes[at : at + CHARS_AT_ONCE + max(SIZES) - 1]
        for size in SIZES:
            n = len(part) - size + 1 if at + CHARS_AT_ONCE >= len(codes) else CHARS_AT_ONCE
            if n <= 0:
                continue
            mixed = np.full(n, size, np.uint32)
            inside = np.ones(n, bool)
            for i in range(size):
                mixed = (mixed ^ part[i : i + n]) * np.uint32(0x9E3779B1)
                mixed ^= mixed >> np.uint32(15)
                if 0 < i < size - 1:
                    inside &= part[i : i + n] != 32
            yield mixed[inside] % BUCKETS


def clean(text: str | None) -> str:
    """Lower-cased words of letters only, one space between; empty if there is no letter."""
    words = NOT_LETTERS.sub(" ", (text or "").lower()).strip()
    return words if any(map(str.isalpha, words)) else ""


def _softmax(logits: np.ndarray) -> np.ndarray:
    raised = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


@dataclass
class LanguageModel:
    """A trained model: each bucket's contribution to every language's logit.

    The mean of embeddings times the softmax weights equals the mean of their products, so
    the products are kept. ``least`` is the calibrated score below which a prediction is
    better rejected.
    """

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    temperature: float
    least: float

    def logits(self, words: str) -> np.ndarray:
        total, n = np.zeros(len(self.languages)), 0
        for buckets in subwords(words):
            total += self.table[buckets].sum(axis=0, dtype=np.float64)
            n += len(buckets)
        return total / max(1, n) + self.bias

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its calibrated probability."""
        words = clean(text)
        if not words or not self.languages:
            return UNKNOWN, 0.0
        chances = _softmax(self.logits(words) / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def training_sample(docs: DataFrame, per_language: int, chars: int, text_col: str, lang_col: str) -> list:
    """Up to ``per_language`` slices of ``chars`` characters a language, chosen by hash.

    Tags beyond the ``MAX_LANGUAGES`` most frequent ones are not learned: a column with that
    many holds typing errors, and the model must stay small enough for every task.
    """
    text, lang = F.col(text_col), F.col(lang_col)
    start = F.lit(1) + F.pmod(F.xxhash64(text, F.lit(1)), F.greatest(F.length(text) - chars, F.lit(1))).cast("int")
    rows = docs.where(text.isNotNull() & lang.isNotNull() & (lang != UNKNOWN)).select(
        lang.alias("lang"), F.substring(text, start, F.lit(chars)).alias("text")
    )
    return sorted(map(tuple, sample_by_hash(rows, "lang", "text", per_language, MAX_LANGUAGES).collect()))


def train_language_model(
    rows: list[tuple[str, str]], epochs: int = 8, rate: float = 0.5, seed: int = 0, accuracy: float = 0.99
) -> LanguageModel:
    """Fit (language, text) pairs by stochastic gradient descent on snippets of 1 to 60 words.

    A fifth of the pairs is held back to set the softmax temperature (least log loss) and
    the rejection score, the lowest above which predictions reach ``accuracy``.
    """
    rng = np.random.default_rng(seed)
    languages = sorted({lang for lang, _ in rows})
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"{len(languages)} languages; at most {MAX_LANGUAGES} can be broadcast")
    snippets: list[tuple[int, str]] = []
    for lang, text in rows:
        words = clean(text).split()
        for _ in range(3 if words else 0):
            size = int(np.exp(rng.uniform(0, np.log(60))))
            at = int(rng.integers(0, max(1, len(words) - size)))
            snippets.append((languages.index(lang), " ".join(words[at : at + size])))
    embeddings = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    weights, bias = rng.normal(0, 0.1, (DIMENSIONS, len(languages))), np.zeros(len(languages))
    examples = [(y, np.concatenate([*subwords(words)])) for y, words in snippets]
    held, used = examples[::5], [x for i, x in enumerate(examples) if i % 5]
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(len(used)):
            y, buckets = used[i]
            mean = embeddings[buckets].mean(axis=0)
            error = _softmax(mean @ weights + bias)
            error[y] -= 1
            back = weights @ error
            weights -= step * np.outer(mean, error)
            bias -= 0.1 * step * error
            # The mean's gradient is spread over few pieces; a larger step keeps them moving.
            np.subtract.at(embeddings, buckets, step * 10 / len(buckets) * back)
    model = LanguageModel(languages, (embeddings @ weights).astype(np.float32), bias, 1.0, 0.0)
    if held:
        truth = np.array([y for y, _ in held])
        logits = np.array([model.table[b].mean(axis=0) + bias for _, b in held])
        at = np.arange(len(truth))
        loss = {t: -np.log(_softmax(logits / t)[at, truth] + 1e-12).mean() for t in np.geomspace(0.25, 8, 21)}
        model.temperature = float(min(loss, key=loss.get))
        chances = _softmax(logits / model.temperature)
        order = np.argsort(-chances.max(axis=1))
        right = np.cumsum(chances.argmax(axis=1)[order] == truth[order]) / (at + 1)
        good = np.flatnonzero(right >= accuracy)
        model.least = float(chances.max(axis=1)[order][good[-1]]) if len(good) else 1.0
    return model


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """Add ``lang_pred``, its probability ``score`` and ``rejected`` for each whole text.

    A null text, one without a letter, and every text if the model has no language get
    ``und`` with score 0. ``rejected`` marks those and predictions under the model's
    calibrated score. An input column named like an added one is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))

    def make():
        model = LanguageModel(**shared.value)

        def one(text: str | None) -> tuple[str, float, bool]:
            lang, score = model.predict(text)
            return lang, score, lang == UNKNOWN or score < model.least

        return lambda texts: dict(zip(("lang_pred", "score", "rejected"), zip(*map(one, texts))))

    return with_text_columns(docs, text_col, "lang_pred string, score double, rejected boolean", make, keep)
