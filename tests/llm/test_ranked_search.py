import math
import random
import re
from collections import Counter

from suara.llm import ranked_search
from suara.llm.ranked_search import search_documents
from tests.llm.texts import ODD, documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ITEMS = "item_id string, text string, doc_id int"


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_definition(docs, items, k):
    """Scores every document for every item."""
    counts = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    holding = Counter(w for _, c in counts for w in c)
    rows = []
    for name, text in items:
        scored = []
        for i, own in counts:
            norm = 50 + 50 * own.total() * n_docs // total
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[w] + 1))) * (10**9 * own[w] // (1000 * own[w] + 20 * norm))
                for w in set(terms(text)) if w in own
            )
            scored.append((-score, i))
        rows += [(name, rank, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:k], 1) if s]
    return sorted(rows)


def corpus(rng, n):
    """Texts of common and rare words, some long, some equal."""
    texts = [" ".join(f"W{int(rng.paretovariate(0.7)) % 900}" for _ in range(rng.choice([3, 20, 60, 400]))) for _ in range(n)]
    return texts + texts[:20] + ODD


def found_in(frame):
    return sorted(tuple(r) for r in frame.select("item_id", "rank", "doc_id", "score").collect())


def test_ranking_equals_scoring_everything(spark, monkeypatch):
    rng = random.Random(5)
    texts = corpus(rng, 900)
    items = [(f"q{i}", " ".join(f"w{int(rng.paretovariate(0.5)) % 900}" for _ in range(12)), i) for i in range(30)]
    items += [("none", "zzz zzz", 1), ("null", None, 1), ("empty", "", 1), ("same", items[0][1], 1)]
    docs = documents(spark, texts).repartition(3)
    expected = by_definition(list(enumerate(texts)), [i[:2] for i in items], 7)
    monkeypatch.setattr(ranked_search, "COORDINATES", 64)
    assert found_in(search_documents(docs, spark.createDataFrame(items, ITEMS), k=7)) == expected
    monkeypatch.setattr(ranked_search, "ITEMS_AT_ONCE", 9)
    assert found_in(search_documents(docs, spark.createDataFrame(items, ITEMS), k=7)) == expected


def test_bounds_spare_most_exact_scores(monkeypatch):
    import pyarrow as pa

    rng = random.Random(6)
    texts = corpus(rng, 4000)
    queries = ranked_search.Queries([" ".join(rng.choice(texts).split()[:20]) for _ in range(20)])
    _, keys, _ = queries.count(texts)
    queries.weigh(len(texts), Counter((keys % len(queries.known)).tolist()))
    best, scored = ranked_search.BestDocuments(20, 10, pa.int64()), []
    monkeypatch.setattr(best, "add", lambda item, *rest, add=best.add: (scored.append(len(item)), add(item, *rest)))
    for at in range(0, len(texts), 500):
        part = texts[at : at + 500]
        ranked_search.rescore(queries, queries.lookup(), part, pa.array(range(at, at + len(part))), (len(texts), 100_000), best)
    assert best.table.num_rows == 200 and sum(scored) < 0.1 * 20 * len(texts)


def test_ties_repeats_and_empty_tables(spark):
    docs = documents(spark, ["a b", "a b", "a b", "c", "d", "e", "f"], [3, 1, 1, 4, 5, None, 7])
    items = spark.createDataFrame([("x", "A", 1), ("x", "a", 2)], ITEMS)
    rows = found_in(search_documents(docs, items, k=2))
    assert [r[:3] for r in rows] == [("x", 1, 1), ("x", 1, 1), ("x", 2, 1), ("x", 2, 1)]
    assert found_in(search_documents(docs.limit(0), items)) == []
    assert found_in(search_documents(docs, items.limit(0))) == []
