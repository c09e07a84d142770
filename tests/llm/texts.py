"""Small invented documents for the operators' tests, odd ones included."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

#: Rows that every operator must take: null, empty and blank texts, null ids, one word.
ODD = [None, "", " \n\t ", "word", "Ünï çödé 漢字 é \U0001f600", "a\x00b c d"]


def prose(rng: random.Random, words: int, vocabulary: int = 400) -> str:
    """Random words; a capital and a line break every dozen or so."""
    out = [f"w{rng.randrange(vocabulary)}{rng.choice('aeiou')}" for _ in range(words)]
    return "".join(w + ("\n" if rng.random() < 0.08 else " ") for w in out).strip()


def documents(spark, texts, ids=None):
    ids = list(range(len(texts))) if ids is None else ids
    rows = [(i, t, "en", "src1", None if t is None else len(t)) for i, t in zip(ids, texts)]
    return spark.createDataFrame(rows, SCHEMA)


def by_id(frame, key="doc_id"):
    return {r[key]: r for r in frame.collect()}
