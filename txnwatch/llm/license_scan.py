"""Find licence notices by comparing normalised passages with licence templates.

A passage is a line, a block between blank lines, or the whole text. In lower case
and without punctuation it is compared with each template by the Dice coefficient of
their sets of word bigrams, ``2 * common / (size + size)``. Two sets reach a
coefficient of ``d`` only if the smaller has at least ``d / (2 - d)`` of the larger's
size, so word counts rule out most templates before any bigram is compared. They must
also share that part of the template's bigrams, so a passage without any of a few
words that cover the rest can't match and is left out.

A notice can also stand inside a longer passage, or in a comment whose lines start with
a mark. So runs of words are compared too, by the same coefficient. Only runs that start
and end with a bigram of the template need a look, and a run has at most ``(2 - d) / d``
times the template's bigrams. A run that a passage reported for the same licence holds is
not reported again.

Null and empty texts hold no licence. A passage with two equally near templates is
reported under the name that sorts first. Rows that repeat get equal results.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Notices by licence, and the operative text of short licences.
TEMPLATES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "This project is licensed under the Apache License 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "MIT": [
        "Released under the MIT License.",
        "This project is licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions:",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met:",
    ],
    "CC-BY-4.0": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0."],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
}


def normalised(text: Column) -> Column:
    """Lower case, with every run of other characters than letters and digits as one space."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def word_bigrams(words: Column) -> Column:
    """The set of neighbouring word pairs; a single word has none."""
    following = F.slice(words, F.lit(2), F.size(words))
    pairs = F.zip_with(words, following, lambda a, b: F.concat_ws(" ", a, b))
    return F.array_distinct(F.slice(pairs, F.lit(1), F.size(following)))


def template_table(templates: dict[str, list[str]]) -> Column:
    """The templates as one literal array of (name, bigrams)."""
    entries = []
    for name, texts in sorted(templates.items()):
        for text in texts:
            words = F.split(normalised(F.lit(text)), " ")
            entries.append(F.struct(F.lit(name).alias("name"), word_bigrams(words).alias("bigrams")))
    return F.array(*entries)


def needed_words(templates: list[list[str]], smaller: float) -> list[str]:
    """Words of which any passage that matches a template holds at least one.

    A match lacks at most ``1 - smaller`` of the template's bigrams. Words are added
    until those that contain one of them are more than that, long words that serve
    several templates first.
    """
    open_ = [set(bigrams) for bigrams in templates]
    lacking = [len(bigrams) - math.ceil(smaller * len(bigrams) - 1e-9) + 1 for bigrams in templates]
    chosen = []
    while any(need > 0 for need in lacking):
        gains = Counter()
        for bigrams, need in zip(open_, lacking, strict=True):
            covered = Counter(word for bigram in bigrams for word in set(bigram.split(" ")))
            gains.update({word: min(n, need) for word, n in covered.items() if need > 0})
        word = max(gains, key=lambda w: (len(w) >= 7, len(w) >= 3, gains[w], w))
        chosen.append(word)
        for i, bigrams in enumerate(open_):
            covered = {bigram for bigram in bigrams if word in bigram.split(" ")}
            lacking[i] -= len(covered)
            open_[i] = bigrams - covered
    return chosen


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def template_runs(pairs: Column, entry: Column, least: float) -> Column:
    """Runs of ``pairs`` that reach ``least`` with a template, from left to right without overlap.

    An array of (distance, name, start, end): the negative coefficient, and the positions of
    the first and last pair.
    """
    size = F.size(entry.bigrams)
    longest = F.floor(size * ((2 - least) / least) + 1e-9).cast("int")
    needed = F.ceil(size * (least / (2 - least)) - 1e-9)

    def distance(start: Column, end: Column) -> Column:
        own = F.array_distinct(F.slice(pairs, start + 1, end - start + 1))
        return _bound(own, lambda o: -2 * F.size(F.array_intersect(o, entry.bigrams)) / (F.size(o) + size))

    def starts(hits: Column) -> Column:
        def reach(hit: Column, i: Column) -> Column:
            return F.filter(F.slice(hits, i + 1, longest), lambda other: other.at < hit.at + longest)

        rich = F.filter(F.transform(hits, reach), lambda near: F.size(near) >= needed)
        return F.filter(rich, lambda near: F.size(F.array_distinct(F.transform(near, lambda h: h.pair))) >= needed)

    def add(state: Column, near: Column) -> Column:
        first = F.get(near, F.lit(0)).at

        def from_first(hit: Column) -> Column:
            return F.struct(distance(first, hit.at).alias("distance"), (-hit.at).alias("back"))

        def shortened(end: Column) -> Column:
            able = F.filter(near, lambda hit: hit.at <= end)
            return F.array_min(
                F.transform(
                    able,
                    lambda hit: F.struct(
                        distance(hit.at, end).alias("distance"),
                        entry["name"].alias("name"),
                        hit.at.alias("start"),
                        end.alias("end"),
                    ),
                )
            )

        def extend(best: Column) -> Column:
            more = F.struct((1 - best.back).alias("next"), F.concat(state.runs, F.array(shortened(-best.back))).alias("runs"))
            return F.when(best.distance <= -least, more).otherwise(state)

        return F.when(first < state.next, state).otherwise(
            _bound(F.array_min(F.transform(near, from_first)), extend)
        )

    placed = F.transform(pairs, lambda pair, i: F.struct(i.alias("at"), pair.alias("pair")))
    hits = F.filter(placed, lambda p: F.array_contains(entry.bigrams, p.pair))
    nothing = F.array().cast("array<struct<distance double, name string, start int, end int>>")
    start = F.struct(F.lit(0).alias("next"), nothing.alias("runs"))
    return F.aggregate(_bound(hits, starts), start, add, lambda state: state.runs)


def best_runs(runs: Column) -> Column:
    """Leave out runs inside a longer one of the same licence, and all but the nearest of those for about the same words."""

    def better(other: Column, run: Column) -> Column:
        length, others = run.end - run.start + 1, other.end - other.start + 1
        shared = F.least(run.end, other.end) - F.greatest(run.start, other.start) + 1
        inside = (other["name"] == run["name"]) & (shared == length) & (others > length)
        return inside | ((2 * shared > F.greatest(length, others)) & (other["name"] != run["name"]) & (other < run))

    return F.filter(runs, lambda run: ~F.exists(runs, lambda other: better(other, run)))


def notices_in_runs(text: Column, entries: Column, every: Column, least: float) -> Column:
    """Runs of words anywhere in a text that match a template, as an array of (name, dice, passage)."""

    def able(common: Column) -> Column:
        needed = least / (2 - least)
        return F.filter(
            entries, lambda e: F.size(F.array_intersect(common, e.bigrams)) >= needed * F.size(e.bigrams) - 1e-9
        )

    def search(templates: Column) -> Column:
        def passages(tokens: Column) -> Column:
            def cut(run: Column) -> Column:
                words = F.array_join(F.slice(tokens, run.start + 1, run.end - run.start + 2), "")
                return F.struct(
                    run["name"].alias("name"),
                    (-run.distance).alias("dice"),
                    F.regexp_replace(words, r"[^\p{L}\p{N}]+$", "").alias("passage"),
                )

            words = F.transform(tokens, normalised)
            following = F.slice(words, F.lit(2), F.size(words))
            pairs = F.slice(F.zip_with(words, following, lambda a, b: F.concat_ws(" ", a, b)), F.lit(1), F.size(following))
            runs = _bound(pairs, lambda p: F.flatten(F.transform(templates, lambda e: template_runs(p, e, least))))
            return F.array_distinct(F.transform(_bound(runs, best_runs), cut))

        tokens = F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+[^\p{L}\p{N}]*"), F.lit(0))
        nothing = F.array().cast("array<struct<name string, dice double, passage string>>")
        return F.when(F.size(templates) > 0, _bound(tokens, passages)).otherwise(nothing)

    common = F.array_intersect(word_bigrams(F.split(normalised(text), " ")), every)
    return _bound(_bound(common, able), search)


def scan_licenses(docs: DataFrame, templates: dict[str, list[str]] = TEMPLATES, least: float = 0.8) -> DataFrame:
    """``docs`` with ``licenses``: an array of (name, dice, passage) for passages and runs of ``least`` or more.

    A column of that name is replaced.
    """
    table = docs.sparkSession.range(1).select(F.inline(template_table(templates))).collect()
    known = [(row.name, row.bigrams) for row in table]
    smaller, larger = least / (2 - least), (2 - least) / least
    entries = F.array(
        *[F.struct(F.lit(name).alias("name"), F.lit(bigrams).alias("bigrams")) for name, bigrams in known]
    )
    text = F.coalesce("text", F.lit(""))
    blocks = F.filter(F.split(text, r"\n\s*\n"), lambda block: F.contains(block, F.lit("\n")))
    whole = F.when(F.regexp_like(text, F.lit(r"\n\s*\n")), F.array(text)).otherwise(F.array().cast("array<string>"))
    words = F.lit("|".join(needed_words([bigrams for _, bigrams in known], smaller)))
    passages = F.when(
        F.regexp_like(F.lower(text), words),
        F.filter(
            F.array_distinct(F.concat(F.split(text, "\n"), blocks, whole)), lambda p: F.regexp_like(F.lower(p), words)
        ),
    ).otherwise(F.array().cast("array<string>"))

    def compare(passage: Column, words: Column) -> Column:
        bigrams = word_bigrams(words)

        def near(own: Column) -> Column:
            def dice(entry: Column) -> Column:
                return F.struct(
                    (-2 * F.size(F.array_intersect(own, entry.bigrams)) / (F.size(own) + F.size(entry.bigrams))).alias(
                        "distance"
                    ),
                    entry["name"].alias("name"),
                )

            able = F.filter(
                entries,
                lambda e: F.size(own).between(smaller * F.size(e.bigrams), larger * F.size(e.bigrams)),
            )
            return F.array_min(F.transform(able, dice))

        best = F.get(F.transform(F.array(bigrams), near), F.lit(0))
        return F.struct(best["name"].alias("name"), (-best.distance).alias("dice"), passage.alias("passage"))

    sized = F.transform(passages, lambda p: F.struct(p.alias("passage"), F.split(normalised(p), " ").alias("words")))
    found = F.filter(F.transform(sized, lambda s: compare(s.passage, s.words)), lambda m: m.dice >= least)
    every = F.lit(sorted({bigram for _, bigrams in known for bigram in bigrams}))

    def with_runs(passages: Column) -> Column:
        def reported(run: Column) -> Column:
            return F.exists(passages, lambda m: (m["name"] == run["name"]) & F.contains(m.passage, run.passage))

        return F.concat(passages, F.filter(notices_in_runs(text, entries, every, least), lambda run: ~reported(run)))

    everything = F.when(F.regexp_like(F.lower(text), words), _bound(found, with_runs)).otherwise(found)
    return docs.withColumn("licenses", everything)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the licences it names, the highest coefficient, and the passages."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = scan_licenses(docs)
    names = F.array_sort(F.array_distinct(F.transform("licenses", lambda m: m["name"])))
    return found.select(
        "doc_id",
        F.size("licenses").cast("long").alias("n_notices"),
        F.array_join(names, ",").alias("names"),
        F.array_max(F.transform("licenses", lambda m: m.dice)).alias("dice"),
        F.transform("licenses", lambda m: m.passage).alias("passages"),
    )
