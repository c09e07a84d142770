import re

from suara.llm.licenses import PHRASES, TEMPLATES, scan_licenses
from tests.llm.texts import ODD, by_id, documents


def phrase_places(text):
    text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    found = []
    for phrase, label in PHRASES.items():
        p = phrase.split()
        found += [(i, label) for i in range(len(words)) if words[i : i + len(p)] == p]
    return len(words), sorted(found)


def test_phrases_equal_brute_force(spark):
    texts = [
        *ODD,
        "Released under the MIT License. And again: under the-mit/license",
        "Apache License, Version 2.0; CC-BY-NC 4.0; cc by nc",
        "under the mit licenses", "xcc by nc", "CC BY NC", "under the under the mit license",
    ]
    found = by_id(scan_licenses(documents(spark, texts)))
    for i, text in enumerate(texts):
        n, places = phrase_places(text)
        row = found[i]
        assert (row.n_words, row.n_base) == (n, len(places))
        assert (row.first_word, row.last_word) == ((places[0][0], places[-1][0]) if places else (None, None))
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(row.base_labels.split(",")) <= set(row.labels.split(",")) | {""} and 0 <= row.score <= 1


def test_each_passage_is_found_in_a_file_also_edited_and_never_in_prose(spark):
    passages = [(label, text) for label, own in TEMPLATES.items() for text, _ in own]
    code = "int main() { return the software of this license; } // free use and copy of any form\n"
    texts = [f"{code}/* {text} */\n{code * 20}" for _, text in passages]
    texts += [code * 30, "Permission was granted to copy the form, free of charge, by the public"]
    words = TEMPLATES["bsd"][0][0].split()
    texts.append(" ".join([*words[:9], "extra", *words[10:]]))
    found = by_id(scan_licenses(documents(spark, texts)))
    for i, (label, text) in enumerate(passages):
        assert found[i].labels == label, text
    assert [found[len(passages) + i].labels for i in range(3)] == ["", "", "bsd"]


def test_licences_that_are_only_named_do_not_count(spark):
    texts = [
        "a work licensed under version 3 of the GNU Affero General Public License into a single combined work",
        "use the GNU Lesser General Public License instead of this License",
        "Secondary License means either the GNU General Public License, Version 2.0, the GNU Lesser General Public License",
        "Copyright 2020. All rights reserved. SPDX-License-Identifier: BSD-3-Clause",
        "Copyright 2020. All rights reserved.",
    ]
    found = by_id(scan_licenses(documents(spark, texts)))
    assert [found[i].labels for i in range(5)] == ["", "", "", "bsd", "all-rights-reserved"]
    assert scan_licenses(documents(spark, texts).limit(0)).count() == 0
