"""Near duplicates, benchmark passages and licences against brute force on small made-up texts."""

import random

import pytest

from stratalake.llm.decontamination import benchmark_passages, drop_contaminated
from stratalake.llm.licences import licence_statements
from stratalake.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups


def _texts():
    """Originals with edited copies, a chain of edits, short, empty and missing texts."""
    rnd = random.Random(5)
    vocabulary = ["w%d" % i for i in range(400)]
    texts = {}
    for base in range(0, 200, 20):
        words = [rnd.choice(vocabulary) for _ in range(120)]
        texts[base] = " ".join(words)
        for copy in range(1, 16):
            words = list(words) if copy > 10 else texts[base].split()
            for _ in range(rnd.randrange(0, 9)):
                words[rnd.randrange(len(words))] = rnd.choice(vocabulary)
            texts[base + copy] = " ".join(words)
    return texts | {900: "", 901: None, 902: " \t\n", 903: "one", 904: "ONE", 905: "one two", 906: "É two", 907: "é two"}


def _groups(texts, width):
    def shingles(text):
        words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
        if len(words) < width:
            return frozenset([tuple(words)] if words else [])
        return frozenset(tuple(words[i:i + width]) for i in range(len(words) - width + 1))

    sets = {i: shingles(t) for i, t in texts.items()}
    component = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 80 * len(a | b) and component[i] != component[j]:
                    component[i] = component[j] = min(component[i], component[j])
                    changed = True
    return {(i, len(sets[i]), component[i], component[i] == i) for i in sets}


@pytest.mark.parametrize("width", [2, 5])
def test_groups_equal_brute_force(spark, width):
    texts = _texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, label string")
    got = {tuple(r) for r in near_duplicate_groups(docs, words=width).collect()}
    assert got == _groups(texts, width)


def test_drop_near_duplicates_keeps_columns_and_texts_without_words(spark):
    docs = spark.createDataFrame([(1, "a b c", 7), (2, "a b c", 8), (3, None, 9), (4, "", 9), (None, "x y", 1)],
                                 "doc_id long, text string, rep int")
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.rep for r in kept.collect()) == [1, 7, 9, 9]


def test_benchmark_passages(spark):
    rnd = random.Random(3)
    words = ["v%d" % i for i in range(300)]
    item = [rnd.choice(words) for _ in range(60)]
    near = [*item[:30], "changed", *item[31:]]
    far = [w if i % 6 else "other%d" % i for i, w in enumerate(item)]

    def noise():
        return [rnd.choice(words) for _ in range(50)]

    docs = spark.createDataFrame([
        (1, " ".join(noise() + item + noise())), (2, " ".join([*noise(), "X.", *[w.upper() for w in near]])),
        (3, " ".join(noise() + far)), (4, " ".join(noise())), (5, None), (6, ""), (7, "short words, here!"),
        (8, " ".join(item[:40])), (1, " ".join(noise() + item + noise()))], "doc_id long, text string")
    bench = spark.createDataFrame([(1, " ".join(item)), (2, "Short words here"), (3, None), (4, ""), (1, " ".join(item))],
                                  "item_id long, text string")
    got = {(r.doc_id, r.item_id): r for r in benchmark_passages(docs, bench).collect()}
    assert set(got) == {(1, 1), (2, 1), (7, 2)}
    assert (got[1, 1].first_word, got[1, 1].n_words, got[1, 1].similarity) == (50, 60, 1.0)
    assert 0.8 <= got[2, 1].similarity < 1
    assert sorted(r.doc_id for r in drop_contaminated(docs, bench).collect()) == [3, 4, 5, 6, 8]
    assert benchmark_passages(docs, bench.limit(0)).count() == 0


def test_licence_statements(spark):
    docs = spark.createDataFrame([
        (1, "Some prose.\nReleased under the MIT licence of old.\nReleased under the  MIT License!"),
        (2, "Licensed under CC BY-NC 4.0."), (3, "The MIT is a school and has no license at all."), (4, None), (5, "")],
        "doc_id long, text string")
    got = {(r.doc_id, r.licence, round(r.dice, 3)) for r in licence_statements(docs).collect()}
    assert got == {(1, "MIT", 1.0), (2, "CC-BY-NC-4.0", 1.0)}
    assert licence_statements(docs, templates=[]).count() == 0


def test_licence_statements_inside_lines_and_across_them(spark):
    notice = ("Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated "
              "documentation files (the \"Software\"), to deal\nin the Software without restriction, including without limitation "
              "the rights\nto use, copy, modify, merge, publish, distribute, sublicense, and/or sell\ncopies of the Software, and to "
              "permit persons to whom the Software is\nfurnished to do so, subject to the following conditions:")
    prose = "Some words about the weather and the sea.\n" * 30
    docs = spark.createDataFrame([
        (1, "The code is on our server and is released under the MIT License, see the file there for details."),
        (2, prose + notice + "\n" + prose), (3, prose + "It was released under the new rules.")], "doc_id long, text string")
    got = {r.doc_id: r for r in licence_statements(docs).collect()}
    assert {i: (r.licence, r.dice) for i, r in got.items()} == {1: ("MIT", 1.0), 2: ("MIT", 1.0)}
    assert got[1].passage == "released under the MIT License" and got[2].passage == notice[:-1]


def test_licences_get_their_own_names(spark):
    notice = ("This {} is free software; you can redistribute it and/or\nmodify it under the terms of the GNU {} Public License\n"
              "as published by the Free Software Foundation; either version {}\nof the License, or (at your option) any later version.")
    bsd = ("Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the "
           "following conditions are met:\n\n1. Redistributions of source code must retain the above copyright notice, this\n   list "
           "of conditions and the following disclaimer.\n\n2. Redistributions in binary form must reproduce the above copyright "
           "notice,\n   this list of conditions and the following disclaimer in the documentation\n   and/or other materials provided "
           "with the distribution.\n\n")
    texts = {
        "GPL-2.0-or-later": notice.format("program", "General", "2"), "GPL-3.0-or-later": notice.format("program", "General", "3"),
        "LGPL-2.1-or-later": notice.format("library", "Lesser General", "2.1"),
        "LGPL-3.0-or-later": notice.format("library", "Lesser General", "3"),
        "AGPL-3.0-or-later": notice.format("program", "Affero General", "3"),
        "GPL-2.0-only": "This work is licensed under the GNU General Public License, version 2.",
        "GPL-3.0-only": "This work is licensed under the GNU General Public License, version 3.",
        "BSD-2-Clause": bsd + "THIS SOFTWARE IS PROVIDED AS IS.",
        "BSD-3-Clause": bsd + "3. Neither the name of the copyright holder nor the names of its\n   contributors may be used to endorse "
                              "or promote products derived from\n   this software without specific prior written permission.",
        "ISC": "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, "
               "provided that the above\ncopyright notice and this permission notice appear in all copies.",
        "Unlicense": "This is free and unencumbered software released into the public domain.",
        "CC-BY-SA-3.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License."}
    docs = spark.createDataFrame(list(texts.items()), "doc_id string, text string")
    assert sorted((r.doc_id, r.licence) for r in licence_statements(docs).collect()) == sorted((k, k) for k in texts)
