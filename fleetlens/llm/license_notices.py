"""License notices and license texts in documents, also reworded ones.

Overlapping windows of each text are compared with templates of common notices and of whole
licenses: MinHash values of the window's shingles retrieve templates, and a template is reported
when the window holds three quarters of its shingles. Of licenses that share their wording, the
one that fits a place best is reported.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable
from functools import reduce
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.tables import read_documents, stored, with_results, with_row_key
from fleetlens.llm.words import fold_case, split_words

#: The notices that authors put into their works, by SPDX identifier. The folder ``licenses`` holds whole texts.
TEMPLATES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction",
    ],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License.", "Released under the Simplified BSD License."],
    "BSD-3-Clause": [
        "Licensed under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
    ],
    "ISC": ["Released under the ISC License.", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 2 of the License, or (at your option) any later version.",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "LGPL-2.1": [
        "This work is licensed under the GNU Lesser General Public License, version 2.1.",
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
        "License as published by the Free Software Foundation, either version 2.1 of the License, or (at your option) any later version.",
    ],
    "LGPL-3.0": [
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "AGPL-3.0": [
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "CC-BY-4.0": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "CC-BY-SA-4.0": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "CC-BY-ND-4.0": [
        "Licensed under CC BY-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    ],
    "CC-BY-NC-SA-4.0": [
        "Licensed under CC BY-NC-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
    ],
    "CC-BY-NC-ND-4.0": [
        "Licensed under CC BY-NC-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.",
    ],
    "CC0-1.0": [
        "Released under CC0 1.0.",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    ],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "LicenseRef-All-Rights-Reserved": ["All rights reserved.", "Alle Rechte vorbehalten.", "Tous droits réservés.", "Todos los derechos reservados."],
}
#: Fewest letters of a word that is preferred for telling texts that may hold a notice.
RARE_LETTERS = 7
#: Words in a shingle; a shorter template is one shingle.
SHINGLE = 5
CONTAINED_PERCENT = 75
#: MinHash values, each a band of its own. A window around a notice has a similarity of at least 0.4
#: with its template, so all bands miss it once in 200,000 times: (1 - 0.4) ** 24.
BANDS = 24


def words_of(text: Column) -> Column:
    """Runs of letters and digits, A-Z in lower case, so that punctuation makes no difference."""
    return split_words(fold_case(text), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]")


def shingles_of(words: Column, size: Column) -> Column:
    """Hashes of all runs of ``size`` words, in order; none for fewer words."""
    starts = F.when(F.size(words) >= size, F.sequence(F.lit(1), F.size(words) - size + 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, size)))


def common_notices() -> dict[str, list[str]]:
    """``TEMPLATES`` and the whole texts of licenses."""
    texts = {file.name.removesuffix(".txt"): file.read_text("utf-8") for file in files("fleetlens.llm").joinpath("licenses").iterdir()}
    # But for one section, the Affero license differs from the general one in its name only.
    texts["AGPL-3.0"] = re.sub(r"(?i)(GNU\s+)(General\s+Public)", r"\1Affero \2", texts["GPL-3.0"])
    return {name: [*TEMPLATES.get(name, []), *([texts[name]] if name in texts else [])] for name in sorted({*TEMPLATES, *texts})}


def telling_words(templates: list[list[str]]) -> dict[int, tuple[list[str], int]]:
    """For each length of template, words that a text must have to hold enough of one, and how many of them at least."""
    sets = []
    for words in templates:
        size = min(SHINGLE, len(words))
        shingles = {tuple(words[k : k + size]) for k in range(len(words) - size + 1)}
        sets.append((words, shingles, len(shingles) * (100 - CONTAINED_PERCENT) // 100))
    # Shingles without a chosen word, and how many more need one, as a text may lack some of the others.
    open_sets = [(shingles, spare + 1) for _, shingles, spare in sets]
    chosen: set[str] = set()
    while open_sets:
        gains: Counter[str] = Counter()
        for shingles, needed in open_sets:
            counts = Counter(w for s in shingles for w in set(s))
            rare = [w for w in counts if len(w) >= RARE_LETTERS] or [max(counts, key=lambda w: (len(w), w))]
            gains.update({w: min(counts[w] / needed, 1) for w in rare})
        best = max(gains, key=lambda w: (gains[w], len(w), w))
        chosen.add(best)
        left = [({s for s in shingles if best not in s}, len(shingles), needed) for shingles, needed in open_sets]
        open_sets = [(rest, needed - before + len(rest)) for rest, before, needed in left if needed > before - len(rest)]
    telling: dict[int, tuple[list[str], int]] = {}
    for words, shingles, spare in sets:
        # One word stands in as many shingles as these have words.
        needed = -(-(sum(not chosen.isdisjoint(s) for s in shingles) - spare) // min(SHINGLE, len(words)))
        others, least = telling.get(len(words), ([], needed))
        telling[len(words)] = sorted({*others, *chosen.intersection(words)}), min(needed, least)
    return telling


def _seeded(band: int) -> Callable[[Column], Column]:
    """The hash function of one band."""
    return lambda shingle: F.xxhash64(F.lit(band), shingle)


def templates(spark: SparkSession, notices: dict[str, list[str]]) -> DataFrame:
    """``template`` (a number), ``license``, ``words``, their ``length`` and distinct ``wanted`` shingles of each template."""
    texts = [(name, text) for name, texts in notices.items() for text in texts]
    rows = F.array(*[F.struct(F.lit(i).alias("template"), F.lit(name).alias("license"), F.lit(text).alias("text")) for i, (name, text) in enumerate(texts)])
    words = spark.range(1).select(F.inline(rows)).select("template", "license", words_of(F.col("text")).alias("words")).where(F.size("words") > 0)
    return words.select("*", F.size("words").alias("length"), F.array_distinct(shingles_of(F.col("words"), F.least(F.size("words"), F.lit(SHINGLE)))).alias("wanted"))


def find_notices(docs: DataFrame, notices: dict[str, list[str]] | None = None) -> DataFrame:
    """License notices of every document.

    Columns: ``doc_id``, ``text_hash`` and ``found``, an array of ``start``, ``end`` (in words), ``license`` and
    ``percent`` (of the template's shingles), empty for texts without a notice and null texts. Equal rows get equal
    results, other columns are ignored.
    """
    known = stored(templates(docs.sparkSession, notices or common_notices()), "license_templates")
    telling = telling_words([row.words for row in known.select("words").collect()])
    rows = with_row_key(docs.select("doc_id", "text"))
    any_word = sorted({word for words, _ in telling.values() for word in words})
    candidates = rows.where(F.col("text").rlike(f"(?i){'|'.join(any_word)}") if any_word else F.lit(False)).distinct()
    split = candidates.select("doc_id", "text_hash", words_of(F.col("text")).alias("words"))
    texts = stored(split.withColumn("telling", F.filter("words", lambda word: word.isin(any_word))), "texts_with_license_words")

    def windows(length: int) -> DataFrame:
        """Windows half as long again as the template, half its length apart: one holds any whole notice."""
        step = max(length // 2, 1)
        words, least = telling[length]

        def enough(held: str) -> Column:
            return F.size(F.filter(held, lambda word: word.isin(words))) >= least

        starts = F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)), F.lit(step))
        cut = texts.where(enough("telling")).select("doc_id", "text_hash", F.explode(F.transform(starts, lambda i: F.struct(
            i.alias("from"), F.slice("words", i + 1, length + step).alias("window")
        ))).alias("w")).select("doc_id", "text_hash", "w.*")
        cut = cut.where(enough("window"))
        shingles = shingles_of(F.col("window"), F.lit(min(SHINGLE, length)))
        return cut.select("doc_id", "text_hash", "from", F.lit(length).alias("length"), shingles.alias("shingles"))

    def banded(sets: DataFrame, column: str) -> DataFrame:
        keys = F.array(*[F.struct(F.lit(k).alias("band"), F.array_min(F.transform(column, _seeded(k))).alias("key")) for k in range(BANDS)])
        return sets.where(F.size(column) > 0).select("*", F.inline(keys))

    keys = F.broadcast(banded(known, "wanted").select("template", "length", "band", "key"))
    near = banded(reduce(DataFrame.unionByName, map(windows, sorted(telling))), "shingles").join(keys, ["length", "band", "key"])
    near = near.select("doc_id", "text_hash", "from", "length", "template", "shingles").distinct()
    near = near.join(F.broadcast(known.select("template", "license", "wanted")), "template")
    shared = F.array_intersect("shingles", "wanted")
    percent = 100 * F.size("shared") / F.size("wanted")
    matched = near.withColumn("shared", shared).where(percent >= CONTAINED_PERCENT)
    last = F.get(F.array_intersect(F.reverse("shingles"), "shared"), F.lit(0))
    start = F.col("from") + F.array_position("shingles", F.get("shared", F.lit(0))).cast("int") - 1
    end = F.col("from") + F.size("shingles") - F.array_position(F.reverse("shingles"), last).cast("int") + F.least("length", F.lit(SHINGLE))
    # A template stretched over a longer place fits it less.
    fit = percent * F.least(F.lit(1.0), F.col("length") / (end - start))
    found = matched.groupBy("doc_id", "text_hash").agg(F.collect_set(
        F.struct(start.alias("start"), end.alias("end"), F.col("license"), F.floor(percent).alias("percent"), fit.alias("fit"))
    ).alias("found"))

    def wider(o: Column, m: Column) -> Column:
        """Neighbouring windows may hold parts of one notice: the widest match stands for it."""
        return (o["license"] == m["license"]) & (o["start"] <= m["start"]) & (o["end"] >= m["end"]) & (o["end"] - o["start"] > m["end"] - m["start"])

    def better(o: Column, m: Column) -> Column:
        """Another license fits most of the place better, or the place is a small part of its text."""
        both = F.least(o["end"], m["end"]) - F.greatest(o["start"], m["start"])
        return (o["license"] != m["license"]) & (2 * both > m["end"] - m["start"]) & (
            (o["fit"] > m["fit"]) | (o["end"] - o["start"] > 2 * (m["end"] - m["start"]))
        )

    found = found.withColumn("found", F.filter("found", lambda m: ~F.exists("found", lambda o: wider(o, m) | better(o, m))))
    found = found.withColumn("found", F.array_sort(F.array_distinct(F.transform("found", lambda m: F.struct(
        *[m[name].alias(name) for name in ("start", "end", "license", "percent")]
    )))))
    none = F.array().cast(found.schema["found"].dataType)
    return with_results(rows.drop("text"), found).select("doc_id", "text_hash", F.coalesce("found", none).alias("found"))


def license_notices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses named in every document, with the places of their notices in words."""
    found = find_notices(read_documents(spark, data_dir))
    spans = F.transform("found", lambda m: F.concat_ws(":", m["license"], m["start"], m["end"]))
    return found.select(
        "doc_id",
        F.size("found").cast("bigint").alias("n_notices"),
        F.array_join(F.array_sort(F.array_distinct(F.transform("found", lambda m: m["license"]))), ",").alias("licenses"),
        F.array_join(spans, ",").alias("spans"),
    )
