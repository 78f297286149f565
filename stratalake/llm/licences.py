"""Licence statements in texts, by the Dice coefficient of word bigrams.

Only DataFrame functions are used.  Texts and licence templates are compared as
lower-cased words, wherever lines begin and end.  A passage that is similar
enough to a template has most of its bigrams, so it has one of any few of them:
the template's marks.  Around every mark in a text, the passage with the highest
coefficient is sought among those that begin and end with a shared bigram.  A
passage shorter than the template counts as long as the template, or as the
lines it stands in if they are shorter: "released under the MIT" says little
when other words follow.
"""

from __future__ import annotations

from collections import Counter
from math import ceil, log2

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from stratalake.llm.decontamination import word_grams, words_of

NO_WORD = r"[^\p{L}\p{N}]+"
WORD_AND_GAP = r"[\p{L}\p{N}]+[^\p{L}\p{N}]*"
# Names in short statements, by SPDX licence id.
NAMES = {
    "MIT": "MIT License", "ISC": "ISC License", "Zlib": "zlib License", "Unlicense": "Unlicense",
    "BSD-2-Clause": "BSD 2-Clause License", "BSD-3-Clause": "BSD 3-Clause License",
    "Apache-1.1": "Apache License, Version 1.1", "Apache-2.0": "Apache License, Version 2.0",
    "MPL-1.1": "Mozilla Public License, Version 1.1", "MPL-2.0": "Mozilla Public License, Version 2.0",
    "EPL-1.0": "Eclipse Public License, Version 1.0", "EPL-2.0": "Eclipse Public License, Version 2.0",
    "BSL-1.0": "Boost Software License, Version 1.0",
}
GNU = [("GPL", "General", "1.0"), ("GPL", "General", "2.0"), ("GPL", "General", "3.0"), ("LGPL", "Library General", "2.0"),
       ("LGPL", "Lesser General", "2.1"), ("LGPL", "Lesser General", "3.0"), ("AGPL", "Affero General", "3.0")]
CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
                    "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
PERMISSION = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
              "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
              "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
              "Software, and to permit persons to whom the Software is furnished to do so")
REDISTRIBUTION = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
                  "the following conditions are met:")
BSD_CONDITIONS = (f"{REDISTRIBUTION} 1. Redistributions of source code must retain the above copyright notice, this list of "
                  "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright "
                  "notice, this list of conditions and the following disclaimer in the documentation and/or other materials "
                  "provided with the distribution.")
ANY_PURPOSE = ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
               "granted")


def _gnu(short: str, kind: str, version: str) -> list[tuple[str, str]]:
    """Statements and notices of one version of a GNU licence, alone and with later ones."""
    name, number = f"GNU {kind} Public License", version.removesuffix(".0")
    only, later = f"{short}-{version}-only", f"{short}-{version}-or-later"
    notice = (f"This program is free software: you can redistribute it and/or modify it under the terms of the {name} as "
              "published by the Free Software Foundation")
    return [(only, f"This work is licensed under the {name}, version {number}."),
            (later, f"This work is licensed under the {name}, version {number} or later."),
            (later, f"This work is licensed under the {name}, version {number} or any later version."),
            (only, f"{notice}, version {number} of the License."),
            (later, f"{notice}, either version {number} of the License, or (at your option) any later version.")]


def _creative_commons(short: str, name: str) -> list[tuple[str, str]]:
    return [(f"CC-{short}-{version}", statement)
            for version, port in (("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"), ("4.0", "International"))
            for statement in (f"Licensed under CC {short} {version}.", "This work is licensed under a Creative Commons "
                              f"{name if version == '4.0' else name.replace('Derivatives', 'Derivs')} {version} {port} License.")]


# Usual short statements and notices, by SPDX licence id.
TEMPLATES = [
    *[(licence, f"{how} under the {name}.") for licence, name in NAMES.items() for how in ("Released", "Licensed")],
    *[template for licence in GNU for template in _gnu(*licence)],
    *[template for licence in CREATIVE_COMMONS.items() for template in _creative_commons(*licence)],
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
                   "in compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"),
    ("MIT", f"{PERMISSION}, subject to the following conditions:"),
    ("MIT-0", f"{PERMISSION}."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    # By itself, the opening sentence stands for the more usual of the two.
    ("BSD-3-Clause", REDISTRIBUTION),
    ("BSD-2-Clause", BSD_CONDITIONS),
    ("BSD-3-Clause", f"{BSD_CONDITIONS} 3. Neither the name of the copyright holder nor the names of its contributors may be "
                     "used to endorse or promote products derived from this software without specific prior written permission."),
    ("ISC", f"{ANY_PURPOSE}, provided that the above copyright notice and this permission notice appear in all copies."),
    ("0BSD", f"{ANY_PURPOSE}."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to "
             "alter it and redistribute it freely, subject to the following restrictions:"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License "
                "2.0 which is available at"),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("CC0-1.0", "This work is dedicated to the public domain under the Creative Commons CC0 1.0 Universal."),
]


def _marks(template: Row, needed: int, sharing: Counter[int]) -> list[int]:
    """Bigrams of which every passage with ``needed`` of the template's has one; those that cost the fewest comparisons.

    Bigrams of long words are rare: each further letter is taken to halve their
    number.  ``sharing`` tells how many templates have a bigram.
    """
    cost = {gram: log2(sharing[gram]) - len(a) - len(b)
            for gram, a, b in zip(template.all_grams, template.words, template.words[1:], strict=False)}
    return sorted(cost, key=lambda gram: (cost[gram], gram))[:len(cost) - needed + 1]


def _computed(df: DataFrame, **values: Column) -> DataFrame:
    """``df`` with new or changed columns that are computed once for each row.

    The optimizer copies a plain column's expression to every place that uses
    it, even into functions that run for each element of an array; it does not
    look behind a generated row.
    """
    made = df.withColumn("_made", F.explode_outer(F.array(F.struct(*[value.alias(name) for name, value in values.items()]))))
    return made.select(*[c for c in df.columns if c not in values], "_made.*")


def licence_statements(docs: DataFrame, id: str = "doc_id", text: str = "text",
                       templates: list[tuple[str, str]] | None = None, dice: float = 0.85) -> DataFrame:
    """Passages that state a licence: ``id``, ``passage``, ``licence``, and the best template's ``dice``.

    One row for every distinct passage of a document.  Of overlapping passages the one with most
    bigrams in common with its template, less those that differ, counts; ties go to the licence that
    sorts first.  NULL, empty and one-word texts and templates match nothing; rows without an id are
    reported with a NULL id.
    """
    spark = docs.sparkSession
    # Templates come from the caller's program, a few hundred at most, so they fit in every task.
    known = (spark.createDataFrame(templates if templates is not None else TEMPLATES, "licence string, template string")
             .select("licence", words_of("template").alias("words"))
             .withColumn("all_grams", word_grams("words", 2)).where("size(all_grams) > 0").collect())
    least, rows, sharing = dice / (2 - dice), [], Counter(gram for t in known for gram in set(t.all_grams))
    for t in known:
        grams = list(dict.fromkeys(t.all_grams))
        needed = max(1, ceil(least * len(grams) - 1e-9))
        rows += [(mark, t.licence, grams, len(t.all_grams), needed, int(len(t.all_grams) / least)) for mark in _marks(t, needed, sharing)]
    wanted = F.broadcast(spark.createDataFrame(
        rows, "gram bigint, licence string, grams array<bigint>, width int, needed int, most int"))
    marks, reach = sorted({r[0] for r in rows}), max((r[3] + r[5] for r in rows), default=0)

    split = F.transform(F.array_remove(F.split(text, NO_WORD), ""), F.lower)
    places = (docs.select(F.col(id).alias("id"), F.col(text).alias("text"), split.alias("words"))
              .select("id", "text", word_grams("words", 2).alias("own"))
              .select("id", "text", "own", F.array_compact(F.transform("own", lambda g, i: F.when(g.isin(marks), i))).alias("places"))
              .select("id", F.xxhash64("text").alias("key"), "own", "places", F.when(
                  F.size("places") > 0, F.regexp_extract_all("text", F.lit(WORD_AND_GAP), F.lit(0))).alias("written")))
    # The outer form keeps the optimizer from computing the bigrams a second time, in a filter for empty arrays.
    near = (places.select("id", "key", "own", "written", F.explode_outer("places").alias("at")).where(F.col("at").isNotNull())
            .withColumn("low", F.greatest(F.lit(0), F.col("at") - reach))
            .select("id", "key", "at", "low", F.element_at("own", F.col("at") + 1).alias("gram"),
                    F.slice("own", F.col("low") + 1, 2 * reach + 1).alias("own"),
                    F.slice("written", F.col("low") + 1, 2 * reach + 2).alias("written"))
            .withColumn("at", F.col("at") - F.col("low")))
    shared = F.array_compact(F.transform("own", lambda g, i: F.when(
        (F.abs(i - F.col("at")) < F.col("most")) & F.array_contains("grams", g), i)))
    breaks = F.array_compact(F.transform("written", lambda w, k: F.when(w.contains("\n"), k)))
    lines = F.transform("shared", lambda i: F.struct(
        i.alias("at"), F.coalesce(F.array_max(F.filter("breaks", lambda k: k < i)) + 1, F.lit(0)).alias("begin"),
        F.coalesce(F.array_min(F.filter("breaks", lambda k: k > i)), F.size("written") - 1).alias("end")))
    # A passage reaches up to ``most`` bigrams from the mark, and its lines count up to ``width`` more.
    around = F.slice("own", F.greatest(F.lit(0), F.col("at") - F.col("most")) + 1, 2 * F.col("most") + 1)
    reaching = F.col("most") + F.col("width")
    pairs = near.join(wanted, "gram").where(F.size(F.array_intersect(around, "grams")) >= F.col("needed"))
    cut = F.greatest(F.lit(0), F.col("at") - reaching)
    pairs = _computed(pairs, own=F.slice("own", cut + 1, 2 * reaching + 1), written=F.slice("written", cut + 1, 2 * reaching + 2),
                      at=F.col("at") - cut, low=F.col("low") + cut)
    pairs = _computed(pairs, shared=shared, breaks=breaks).where(F.size("shared") >= F.col("needed"))
    pairs = _computed(pairs, shared=lines)

    def similar(first: Column, i: Column) -> Column:
        """The best passage from a shared bigram to a later one, with its own length and the one it counts for."""
        def passage(last: Column, j: Column) -> Column:
            n = last["at"] - first["at"] + 1
            counted = F.greatest(n, F.least("width", last["end"] - first["begin"]))
            return F.when((first["at"] <= F.col("at")) & (last["at"] >= F.col("at")), F.struct(
                (2 * (j - i + 1) / (counted + F.col("width"))).alias("dice"), n.alias("n"), first["at"].alias("first"),
                (counted - n).alias("missing")))
        return F.array_max(F.transform("shared", passage))

    best = _computed(pairs, best=F.array_max(F.transform("shared", similar)))
    found = (_computed(best, passage=F.array_distinct(F.slice("own", F.col("best.first") + 1, F.col("best.n"))))
             .withColumn("common", F.size(F.array_intersect("passage", "grams")))
             .withColumn("all", F.size("passage") + F.col("best.missing") + F.size("grams"))
             .withColumn("dice", 2 * F.col("common") / F.col("all")).where(F.col("dice") >= dice))
    written = F.array_join(F.slice("written", F.col("best.first") + 1, F.col("best.n") + 1), "")
    spans = found.select("id", "key", F.struct(
        (F.col("all") - 3 * F.col("common")).alias("rank"), (-F.col("dice")).alias("less"), "licence",
        (F.col("low") + F.col("best.first")).alias("first"), (F.col("low") + F.col("best.first") + F.col("best.n")).alias("end"),
        F.regexp_replace(written, NO_WORD + r"\z", "").alias("passage")).alias("span"))
    ranked = spans.groupBy("id", "key").agg(F.sort_array(F.collect_set("span")).alias("spans"))
    apart = F.aggregate("spans", F.slice("spans", 1, 0), lambda kept, s: F.when(
        F.exists(kept, lambda k: (k["first"] < s["end"]) & (s["first"] < k["end"])), kept).otherwise(F.concat(kept, F.array(s))))
    return (ranked.select("id", F.explode(apart).alias("s"))
            .select(F.col("id").alias(id), "s.passage", "s.licence", (-F.col("s.less")).alias("dice")).distinct())
