import random

from hypothesis import given
from hypothesis import strategies as st

from suara.llm.token_counts import build_automaton, count_tokens
from tests.llm.texts import ODD, by_id, documents


def greedy(word, pieces, mark):
    at, n = 0, 0
    while at < len(word):
        size = max((k for k in range(1, len(word) - at + 1) if (mark if at else b"") + word[at : at + k] in pieces), default=0)
        if not size:
            return 1
        at, n = at + size, n + 1
    return n


@given(
    st.sets(st.binary(min_size=1, max_size=5).map(lambda b: bytes(97 + x % 3 for x in b)), min_size=1, max_size=12),
    st.sets(st.binary(min_size=1, max_size=5).map(lambda b: bytes(97 + x % 3 for x in b)), max_size=12),
    st.lists(st.text("abc", min_size=1, max_size=12), min_size=1, max_size=20),
    st.sampled_from([b"", b"##"]),
)
def test_counts_equal_step_by_step_matching(initial, inside, words, mark):
    pieces = initial | {mark + p for p in inside}
    automaton = build_automaton(sorted(pieces), mark)
    for word in words:
        assert automaton.count(word.encode()) == greedy(word.encode(), pieces, mark)


def test_columns_for_odd_texts(spark):
    rng = random.Random(7)
    pieces = {bytes([b]) for b in range(256)} | {b" w", b"or", b"rd", b" wor", b" a"}
    texts = [*ODD, " ".join("".join(rng.choice("word") for _ in range(6)) for _ in range(50))]
    found = by_id(count_tokens(documents(spark, texts), build_automaton(sorted(pieces))))
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        assert (found[i].n_words, found[i].n_tokens) == (len(words), sum(greedy(b" " + w, pieces, b"") for w in words))
    assert count_tokens(documents(spark, ["x"]).limit(0), build_automaton([b"x"])).collect() == []
