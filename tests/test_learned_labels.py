"""Labels learned from a part of the texts, against asking for all of them."""

import random

from suara.clients.digest import DigestClient
from suara.clients.faults import CountingClient
from suara.clients.lexicon import COMPLAINT, PRAISE, LexiconClient, lexicon_label
from suara.plans.learned_labels import agreement_bound, label_with_fewer_calls

TEMPLATE, EXTRACTION = "Classify: {text}", "Extract: {reply}"


def candidates(spark, n):
    rng = random.Random(5)
    words = [*sorted(COMPLAINT), *sorted(PRAISE), *(f"kata{chr(97 + i)}" for i in range(16))]
    texts = [f"{' '.join(rng.choices(words, k=rng.randint(1, 9)))} {i}" for i in range(n)]
    return spark.createDataFrame([(str(i), text) for i, text in enumerate([*texts, *texts[:50], ""])], "post_id string, text string")


def test_most_labels_are_learned_and_no_text_is_sent_twice(spark, scratch):
    client, rows = CountingClient(LexiconClient(), f"{scratch}/calls"), candidates(spark, 4000)

    def run():
        return label_with_fewer_calls(
            rows, f"{scratch}/run", client, first_texts=1000, template=TEMPLATE, extraction_template=EXTRACTION
        ).collect()

    found = run()
    sent = {r.text for r in found if r.by_model}
    assert len(found) == 4051 and len({(r.text, r.sentiment, r.by_model) for r in found}) == 4001
    assert all(r.sentiment == lexicon_label(r.text) for r in found if r.by_model)
    others = [r.sentiment == lexicon_label(r.text) for r in found if not r.by_model]
    assert len(others) > 1500 and sum(others) >= 0.9 * len(others)
    assert sorted(map(tuple, run())) == sorted(map(tuple, found))
    assert sum(call == "classify" for call, _, _ in client.requests()) == len(sent)


def test_all_texts_are_sent_where_nothing_can_be_learned(spark, scratch):
    rows = candidates(spark, 300)
    found = label_with_fewer_calls(
        rows, f"{scratch}/run", DigestClient(), first_texts=150, template=TEMPLATE, extraction_template=EXTRACTION
    )
    assert all(r.by_model for r in found.collect()) and found.count() == 351
    assert label_with_fewer_calls(rows.limit(0), f"{scratch}/none", DigestClient()).count() == 0


def test_few_answers_prove_little():
    assert agreement_bound(0, 0) == 0 and agreement_bound(5, 5) < 0.7 < 0.95 < agreement_bound(970, 1000)
