import random
import re
from collections import Counter

from suara.llm.substring_dedup import remove_repeated_passages
from tests.llm.texts import ODD, by_id, documents, prose


def brute_force(texts, width):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    seen = Counter(tuple(w[i : i + width]) for w in words for i in range(len(w) - width + 1))
    out = []
    for w in words:
        gone = set()
        for i in range(len(w) - width + 1):
            if seen[tuple(w[i : i + width])] > 1:
                gone.update(range(i, i + width))
        out.append((len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return out


def check(spark, texts, width):
    found = by_id(remove_repeated_passages(documents(spark, texts), width))
    assert [(found[i].n_words, found[i].n_removed, found[i].text) for i in range(len(texts))] == brute_force(texts, width)


def test_equals_brute_force_on_shared_passages(spark):
    rng = random.Random(1)
    shared = [prose(rng, n) for n in (34, 35, 36, 60, 200)]
    texts = [
        " ".join([prose(rng, rng.randrange(80)), rng.choice(shared), prose(rng, rng.randrange(80)), rng.choice(shared)])
        for _ in range(60)
    ]
    copy = prose(rng, 300)
    edited = copy.split()
    edited[150] = "edited"
    texts += [copy, copy, copy, " ".join(edited), prose(rng, 35), *ODD]
    check(spark, texts, 35)


def test_repeats_of_one_word_and_of_short_cycles(spark):
    texts = ["a " * 34, "b " * 35, "c " * 36, "d " * 80, "x y " * 40, "x y " * 17, "p q r " * 30 + "s", "e " * 50 + "f", "g " + "e " * 50]
    check(spark, texts, 35)


def test_small_vocabulary_and_other_width(spark):
    rng = random.Random(2)
    check(spark, [prose(rng, rng.randrange(120), vocabulary=2) for _ in range(80)], 12)


def test_rows_with_equal_or_null_ids_and_an_empty_table(spark):
    text = " ".join(f"v{i}" for i in range(40))
    rows = remove_repeated_passages(documents(spark, [text, text, "short"], [None, None, 7])).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in rows) == [(0, 40, 40), (0, 40, 40), (7, 1, 0)]
    assert remove_repeated_passages(documents(spark, ["x"]).limit(0)).collect() == []
