"""Labels for all candidates while the model is paid for only part of them."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from suara.functions.prompts import EXTRACTION_TEMPLATE, GENERAL_TEMPLATE
from suara.functions.text import lower_case
from suara.inference.client import ModelClient
from suara.inference.policy import InferencePolicy
from suara.inference.sentiment import score_sentiment
from suara.plans.steps import Steps
from suara.schemas import LABELS

log = logging.getLogger("suara.plans")

#: Slots that words are hashed into.
WORD_SLOTS = 1 << 16
#: Every so many answers one is kept out of learning, to measure the agreement.
HELD_OUT = 5


def agreement_bound(right: int, all_: int, z: float = 1.64) -> float:
    """A share of right answers that the true one exceeds with about 95% certainty (Wilson)."""
    if not all_:
        return 0.0
    p, n = right / all_, all_
    return (p + z * z / (2 * n) - z * math.sqrt(p * (1 - p) / n + z * z / (4 * n * n))) / (1 + z * z / n)


def _with_words(texts: DataFrame) -> DataFrame:
    words = texts.withColumn("words", F.regexp_extract_all(lower_case("text"), F.lit(r"\p{L}+"), F.lit(0)))
    return HashingTF(inputCol="words", outputCol="features", numFeatures=WORD_SLOTS).transform(words).drop("words")


def learn_labels(answers: DataFrame):
    """A classifier from ``answers (text, sentiment)`` and its agreement on those kept out.

    Returns (model, bound); the model is None where the answers have no label to learn.
    """
    known = _with_words(answers.where(F.col("sentiment").isin(*LABELS)))
    label = F.array_position(F.array(*map(F.lit, LABELS)), F.col("sentiment")).cast("double") - 1
    known = known.withColumn("label", label).withColumn("held", F.pmod(F.xxhash64("text", F.lit(1)), F.lit(HELD_OUT)) == 0)
    learned = known.where("NOT held")
    if learned.isEmpty():
        return None, 0.0
    model = LogisticRegression(family="multinomial", maxIter=100, regParam=1e-4, standardization=False).fit(learned)
    held = model.transform(known.where("held")).agg(F.count_if(F.col("prediction") == F.col("label")), F.count("*"))
    return model, agreement_bound(*held.first())


def label_with_fewer_calls(
    candidates: DataFrame,
    path: str,
    client_factory: Callable[[], ModelClient],
    policy: InferencePolicy | None = None,
    agreement: float = 0.92,
    first_texts: int = 2000,
    template: str = GENERAL_TEMPLATE,
    extraction_template: str = EXTRACTION_TEMPLATE,
) -> DataFrame:
    """Add ``sentiment`` and ``by_model`` to every candidate; equal texts get equal values.

    The model labels ``first_texts`` distinct texts, drawn by hash. A linear classifier over
    their words learns from these answers, except for a fifth that tells how often it agrees
    with the model. While that is not surely ``agreement`` or more, twice as many
    texts are sent, in the end all of them. So the number of paid texts depends on how hard the
    labels are and not on the size of the data.

    ``by_model`` marks texts that were sent; they have exactly the model's label. Answers are
    kept below ``path``: a repeated run sends no text again. The agreement is logged.
    """
    steps = Steps(candidates.sparkSession, path)
    place = F.xxhash64("text") / F.lit(2.0**64) + 0.5
    texts = steps.once("texts", lambda: candidates.select("text").distinct().withColumn("place", place))
    count, done, size, answers, model = texts.count(), 0.0, first_texts, None, None
    while done < 1:
        share = size / count if size < count else 1.1
        chosen = texts.where((F.col("place") >= done) & (F.col("place") < share)).select("text")
        step = steps.once(f"answers-{size}", lambda: score_sentiment(
            chosen, client_factory, policy, template=template, extraction_template=extraction_template, key_columns=["text"],
        ).select("text", "sentiment"))
        answers = step if answers is None else answers.unionByName(step)
        done, size = share, 2 * size
        if done < 1:
            model, bound = learn_labels(answers)
            log.info("%.1f%% of the texts sent; agreement of learned labels at least %.3f", 100 * done, bound)
            if bound >= agreement:
                break
    labels = answers.withColumn("by_model", F.lit(True))
    if done < 1:
        name = F.element_at(F.array(*map(F.lit, LABELS)), F.col("prediction").cast("int") + 1)
        others = model.transform(_with_words(texts.where(F.col("place") >= done)))
        labels = labels.unionByName(others.select("text", name.alias("sentiment"), F.lit(False).alias("by_model")))
    labels = steps.once("labels", lambda: labels)
    return candidates.join(labels, "text").select(*candidates.columns, "sentiment", "by_model")
