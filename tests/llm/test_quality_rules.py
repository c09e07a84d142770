import base64
import random
import re
from collections import Counter

from suara.llm.quality_rules import apply_quality_rules
from tests.llm.texts import ODD, by_id, documents, prose


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    seen, again = Counter(windows), set()
    for i, w in enumerate(windows):
        if seen[w] > 1:
            again.update(range(i, i + 5))
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    dup = sum(x in lines[:i] for i, x in enumerate(lines))
    failed = len(words) < 10 or 100 * len(again) > 20 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(again), failed


def test_counts_equal_brute_force(spark):
    rng = random.Random(5)
    texts = [*ODD, *[prose(rng, rng.randrange(200), vocabulary=rng.choice([2, 5, 400])) for _ in range(60)]]
    texts += ["same line\nsame line\n\n \nsame line", "# a | b <c> " * 9]
    found = by_id(apply_quality_rules(documents(spark, texts)))
    got = [tuple(found[i][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")) for i in range(len(texts))]
    assert got == [counts(t) for t in texts]


def test_bands_reject_repetition_and_noise_but_not_prose(spark):
    rng = random.Random(6)
    # Made up for the test: random bytes as text stand for an embedded file.
    noise = " ".join(base64.b85encode(rng.randbytes(60)).decode() for _ in range(400))
    letters = "etaoinshrdlu"
    vocabulary = ["".join(rng.choice(letters) for _ in range(rng.randint(2, 9))) for _ in range(3000)]
    good = [" ".join(rng.choice(vocabulary) for _ in range(n)) for n in (12, 60, 500, 5000)]
    menu = "".join(f"item {i} in the list of all items that are for sale here\n" for i in range(3000))
    half = good[3][:20000] + menu[:20000]
    found = by_id(apply_quality_rules(documents(spark, [*good, noise, menu, half])))
    assert [found[i].kept for i in range(7)] == [True] * 4 + [False] * 3
    assert found[6].bad_chunks > 0.25


def test_every_band_rejects_encoded_text_and_keeps_prose(spark):
    rng = random.Random(7)
    sizes = [300, 450, 800, 1500, 3000, 6000, 12000, 40000, 100000]

    def words_of(symbols, size):
        return " ".join("".join(rng.choices(symbols, k=rng.randint(5, 12))) for _ in range(size // 5))[:size]

    # Made up for the test: random bytes as base64 in short groups or in lines, random letters and digits.
    groups = [re.sub("(.{24})", r"\1 ", base64.b64encode(rng.randbytes(n)).decode())[:n] for n in sizes]
    lines = [base64.encodebytes(rng.randbytes(n)).decode()[:n] for n in (200, *sizes)]
    letters = [words_of("abcdefghijklmnopqrstuvwxyz", n) for n in sizes if n >= 2048]
    digits = [words_of("0123456789abcdef", n) for n in sizes if n >= 4096]
    vocabulary = ["".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 9))) for _ in range(3000)]
    good = [" ".join(rng.choices(vocabulary, k=n))[:n] for n in (200, *sizes)]
    noise = [*groups, *lines, *letters, *digits]
    found = by_id(apply_quality_rules(documents(spark, [*noise, *good])))
    assert [i for i in range(len(noise)) if found[i].kept] == []
    assert all(found[i].kept for i in range(len(noise), len(found)))


def test_clashing_columns_are_replaced_and_an_empty_table_stays_empty(spark):
    docs = documents(spark, ["a b"]).withColumnRenamed("lang", "Kept").withColumnRenamed("source", "ratio")
    assert apply_quality_rules(docs).columns[:3] == ["doc_id", "text", "n_chars"]
    assert apply_quality_rules(docs).first().kept is False
    assert apply_quality_rules(docs.limit(0)).collect() == []
