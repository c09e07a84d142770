import random

import numpy as np

from suara.llm.decontamination import ItemIndex, align, find_contamination
from suara.llm.words import plain_words
from tests.llm.texts import ODD, documents, prose


def smith_waterman(a, b):
    table, best = np.zeros((len(a) + 1, len(b) + 1), int), 0
    for i in range(1, len(a) + 1):
        for j in range(1, len(b) + 1):
            same = 1 if a[i - 1] == b[j - 1] else -1
            table[i, j] = max(0, table[i - 1, j - 1] + same, table[i - 1, j] - 1, table[i, j - 1] - 1)
            best = max(best, table[i, j])
    return best


def test_alignment_score_equals_the_full_table():
    rng = np.random.default_rng(1)
    for _ in range(200):
        a, b = rng.integers(0, 4, rng.integers(1, 15)), rng.integers(0, 4, rng.integers(0, 25))
        assert align(a, b)[0] == smith_waterman(a, b)


def items(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")


def test_finds_exact_and_edited_copies_only(spark):
    rng = random.Random(8)
    tests = [prose(rng, n) for n in (8, 15, 30, 60)]
    edited = tests[3].split()
    for i in (7, 19, 33, 48):
        edited[i] = "other"
    del edited[25]
    texts = [*ODD, prose(rng, 300)]
    texts += [f"{prose(rng, 40)} {tests[i].upper()}! {prose(rng, 40)}" for i in (0, 1, 2)]
    texts += [f"{prose(rng, 40)} {' '.join(edited)} {prose(rng, 40)}", f"{tests[1]} {tests[2]}", " ".join(tests[3].split()[:20])]
    found = find_contamination(documents(spark, texts), items(spark, [*tests, None, "", "too short"])).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(7, 0), (8, 1), (9, 2), (10, 3), (11, 1), (11, 2)}
    by = {(r.doc_id, r.item_id): r for r in found}
    assert by[8, 1].score == 1.0 and (by[8, 1].first_word, by[8, 1].last_word) == (40, 54)
    assert 0.7 < by[10, 3].score < 1


def test_finds_copies_edited_every_few_words(spark):
    rng = random.Random(10)
    tests = [prose(rng, n, 4000) for n in (8, 10, 40, 40, 40, 40, 40)]
    # (every how many words, whether the word stays before the new one)
    edits = [(2, True), (2, True), (3, True), (4, True), (5, True), (5, False), (6, False)]
    texts = []
    for test, (every, stays) in zip(tests, edits):
        words = test.split()
        for i in range(len(words) - 1 - (len(words) - 1) % every, 0, -every):
            words[i - 1 : i] = [words[i - 1], "new"] if stays else ["new"]
        texts.append(f"{prose(rng, 50, 4000)} {' '.join(words)} {prose(rng, 50, 4000)}")
    # Exact copies elsewhere make the n-grams that the edits broke occur as well.
    found = find_contamination(documents(spark, [*texts, *tests]), items(spark, tests)).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i + k, i) for i in range(7) for k in (0, 7)}


def test_short_items_are_found_as_exact_copies_only(spark):
    tests = ["who wrote the long blue book?", "two words", "single", "?"]
    texts = ["a b Who wrote the long, blue book c", "who wrote the long red book", "who wrote the long blue", "two other words", "a single one", "two words"]
    found = find_contamination(documents(spark, texts), items(spark, tests)).collect()
    assert {(r.doc_id, r.item_id, r.score, r.first_word, r.last_word) for r in found} == {
        (0, 0, 1.0, 2, 7), (4, 2, 1.0, 1, 1), (5, 1, 1.0, 0, 1)
    }


def test_a_passage_in_most_documents_is_found_in_each(spark):
    rng = random.Random(9)
    test = prose(rng, 30)
    texts = [f"{prose(rng, 20)} {test} {prose(rng, 20)}" for _ in range(200)]
    assert find_contamination(documents(spark, texts), items(spark, [test])).count() == 200


def test_empty_tables_and_repeated_rows(spark):
    text = " ".join(f"v{i}" for i in range(12))
    docs = documents(spark, [text, text], [4, 4])
    assert find_contamination(docs.limit(0), items(spark, [text])).collect() == []
    assert find_contamination(docs, items(spark, [text]).limit(0)).collect() == []
    assert [r.doc_id for r in find_contamination(docs, items(spark, [text])).collect()] == [4, 4]


def test_search_equals_aligning_everything(spark):
    """Random edits of all strengths over few words, so that chance finds some items as well."""
    rng = random.Random(11)
    tests = [prose(rng, rng.choice((3, 7, 8, 9, 12, 20, 35)), 60) for _ in range(60)]
    texts = []
    for _ in range(150):
        words = rng.choice(tests).split()
        for _ in range(rng.randrange(len(words) // 2 + 1)):
            at = rng.randrange(len(words))
            words[at : at + rng.randrange(2)] = [prose(rng, 1, 60)] * rng.randrange(2)
        texts.append(f"{prose(rng, 15, 60)} {' '.join(words)} {prose(rng, 15, 60)}")
    ids: dict[bytes, int] = {}
    named = lambda text: np.array([ids.setdefault(w, len(ids)) for w in plain_words(text)])  # the same words, the same ids
    expected = set()
    for i, test in enumerate(tests):
        for d, text in enumerate(texts):
            share = align(named(test), named(text))[0] / len(named(test))
            if share >= (0.6 if len(named(test)) >= 8 else 1) - 1e-9:
                expected.add((d, i, round(share, 6)))
    found = find_contamination(documents(spark, texts), items(spark, tests)).collect()
    assert {(r.doc_id, r.item_id, round(r.score, 6)) for r in found} == expected and len(expected) > 100


def test_common_phrases_are_no_seeds():
    """A phrase that begins a third of the items and stands in every document costs nothing."""
    rng = random.Random(12)
    phrase = "which of the following is"
    tests = [(i, f"{phrase} {prose(rng, 7, 30000)}" if i % 3 == 0 else prose(rng, 12, 30000)) for i in range(3000)]
    index = ItemIndex(tests, 8, 0.6)
    ids = index.document_ids([f"{prose(rng, 500, 30000)} {phrase} {prose(rng, 500, 30000)}" for _ in range(50)])
    counts = [np.zeros(len(keys), np.int64) for keys in index.keys]
    index.count(ids, counts)
    index.choose_seeds(counts)
    assert index.find(ids).shape[1] < 3000


def test_items_may_have_any_number_of_different_words():
    tests = [(i, " ".join(f"w{i}x{j}" for j in range(60))) for i in range(36_000)]
    index = ItemIndex(tests, 8, 0.6)
    ids = index.document_ids([f"a {tests[7][1]} b"])
    counts = [np.zeros(len(keys), np.int64) for keys in index.keys]
    index.count(ids, counts)
    index.choose_seeds(counts)
    assert [(index.names[i], score) for _, i, score, _, _ in index.matches(ids)] == [(7, 1.0)]


def test_short_items_can_be_left_out(spark):
    found = find_contamination(documents(spark, ["yes it is so"]), items(spark, ["Yes", "it is so"]), least_words=3)
    assert [r.item_id for r in found.collect()] == [1]
