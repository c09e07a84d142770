"""How far a scorer can be trusted: against human reviewers, and against another scorer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from suara.schemas import LABELS


def majority_verdicts(reviews: DataFrame) -> DataFrame:
    """``verdict`` of each ``text``: the label that more reviewers gave than any other.

    ``reviews`` has ``text`` and ``label``, a row per reviewer. Reviews without a label do not
    count, and texts without any label, or with a tie for the first place, have no verdict and
    no row.
    """
    votes = reviews.where(F.col("label").isNotNull()).groupBy("text", "label").agg(F.count("*").alias("votes"))
    # The greatest and the smallest of the labels with most votes differ if there is a tie.
    last, first = F.max(F.struct("votes", "label"))["label"], F.min(F.struct(-F.col("votes"), "label"))["label"]
    return votes.groupBy("text").agg(last.alias("verdict"), first.alias("_first")).where("verdict = _first").drop("_first")


def agreement_by_label(scored: DataFrame, verdicts: DataFrame, labels: Sequence[str] = LABELS) -> DataFrame:
    """Per label, how many scored rows reviewers and scorer gave it, and precision and recall.

    Only rows whose text has a verdict count; failed ones stay in and lower recall. Each of
    ``labels`` has a row, zeros included; a share of nothing is null.
    """
    judged = scored.select("text", "sentiment").join(verdicts, "text")
    counts = []
    for i, label in enumerate(labels):
        reviewed, predicted = F.col("verdict") == label, F.col("sentiment") == label
        counts += [
            F.count_if(reviewed).alias(f"reviewed{i}"),
            F.count_if(predicted).alias(f"predicted{i}"),
            F.count_if(reviewed & predicted).alias(f"agreed{i}"),
        ]
    row = F.array(*[
        F.struct(F.lit(label).alias("label"), *[F.col(f"{c}{i}").alias(c) for c in ("reviewed", "predicted", "agreed")])
        for i, label in enumerate(labels)
    ])
    rows = judged.agg(*counts).select(F.inline(row))
    return rows.select(
        "*", F.try_divide("agreed", "predicted").alias("precision"), F.try_divide("agreed", "reviewed").alias("recall")
    )


def scorer_differences(compared: DataFrame) -> DataFrame:
    """Per platform, entity and pair of labels: posts, and how far their scores lie apart.

    ``compared`` comes from :func:`suara.inference.compare_sentiment`. ``mean_shift`` is the
    mean of targeted minus general score over the rows that have both.
    """
    return compared.groupBy("platform", "entity", "general_sentiment", "entity_sentiment").agg(
        F.count("*").alias("posts"), F.avg(F.col("entity_score") - F.col("general_score")).alias("mean_shift")
    )
