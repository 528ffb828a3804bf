"""Finds licences by diagonal voting of word k-grams against templates: their names and passages of their notices."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Everything but ASCII letters and digits and non-ASCII characters separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases whose words in a row always name a licence.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: What the parts of Creative Commons licences are called.
TERMS = {"nc": ["noncommercial", "non commercial"], "sa": ["sharealike", "share alike"], "nd": ["noderivatives", "noderivs", "no derivatives"]}

#: Names that tell a licence wherever they stand; "license" also stands for its British spelling.
NAMES = {
    "cc0": ["cc0 1 0", "cc0 license", "cc0 public domain", "under cc0", "cc zero", "creative commons zero", "creativecommons org publicdomain zero"],
    "lgpl": ["lesser general public license", "library general public license", "lgpl v2", "lgpl v3", "lgpl 2", "lgpl 3", "the lgpl", "lgpl license"],
    "agpl": ["affero general public license", "agpl v3", "agpl 3", "the agpl", "agpl license"],
    "gpl": ["general public license", "gpl v2", "gpl v3", "gpl 2", "gpl 3", "the gpl", "gpl license"],
    "mpl": ["mozilla public license", "mpl 2 0", "mpl 1 1"],
    "epl": ["eclipse public license", "epl 2 0", "epl 1 0"],
    "apache": ["apache license", "apache software license", "apache 2 0"],
    "mit": ["mit license", "license identifier mit"],
    "isc": ["isc license", "license identifier isc"],
    "0bsd": ["zero clause bsd", "bsd zero clause", "bsd 0 clause", "license identifier 0bsd"],
    "bsd": ["bsd license", "bsd style license", "bsd 2 clause", "bsd 3 clause", "bsd 4 clause", "2 clause bsd", "3 clause bsd", "4 clause bsd",
            "simplified bsd", "modified bsd", "revised bsd", "new bsd"],
    "boost": ["boost software license"],
    "zlib": ["zlib license"],
    "unlicense": ["the unlicense"],
}

FREE = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} General Public License "
        "as published by the Free Software Foundation")
SPDX_PERMISSION = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"

#: Passages of licences and of their notices, as projects print them.
NOTICES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction"),
    ("mit", "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
            "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions"),
    ("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("apache", "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an AS IS "
               "BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied"),
    ("gpl", FREE.format("")), ("lgpl", FREE.format("Lesser")), ("agpl", FREE.format("Affero")),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed "
            "with this file, You can obtain one at"),
    ("epl", "This program and the accompanying materials are made available under the terms of the Eclipse Public License"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("bsd", "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer"),
    ("isc", SPDX_PERMISSION + ", provided that the above copyright notice and this permission notice appear in all copies"),
    ("0bsd", SPDX_PERMISSION + ". The software is provided as is"),
    ("boost", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
              "accompanying documentation covered by this license to use, reproduce, display, distribute, execute, and transmit the Software"),
    ("zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to "
             "alter it and redistribute it freely, subject to the following restrictions"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
]
GRAM = 4
WHOLE = 10  # shorter templates are names, and must stand word for word


def creative_commons() -> list[tuple[str, str]]:
    """Names of the six attribution licences: short, as in addresses, and spelt out."""
    found = []
    for parts in ([], ["sa"], ["nd"], ["nc"], ["nc", "sa"], ["nc", "nd"]):
        label, short = "-".join(["cc-by", *parts]), " ".join(["by", *parts])
        names = [f"cc {short}"] if parts else [f"cc by {version}" for version in ("4 0", "3 0", "2 5", "2 0", "1 0", "license")]
        names += [f"creativecommons org licenses {short}"]
        names += [" ".join(["creative commons attribution", *terms]) for terms in product(*[TERMS[p] for p in parts])]
        found += [(label, name) for name in names]
    return found


def known_templates() -> list[tuple[str, str]]:
    """Label and text of every name and notice."""
    names = [(label, name) for label, names in NAMES.items() for name in names]
    british = [(label, name.replace("license", "licence")) for label, name in names if "license" in name.split()]
    return [*names, *british, *creative_commons(), *NOTICES]


def _words(text):
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), SEPARATORS), lambda w: w != "")


def _grams(words: Column) -> Column:
    """From each word but the last, up to GRAM words in a row."""
    starts = F.when(F.size(words) > 1, F.sequence(F.lit(1), F.size(words) - 1))
    return F.transform(starts, lambda i: F.array_join(F.slice(words, i, GRAM), " "))


def _hash(gram: Column) -> Column:
    return F.xxhash64(F.substring_index(gram, " ", 2))


def template_grams(spark: SparkSession, templates: list[tuple[str, str]]) -> DataFrame:
    """One row per template and place where a gram of it starts: template, label, size, width, place, t_gram, t_hash.

    ``size`` counts the template's words and ``width`` those of its grams: GRAM, or the whole of a shorter name.
    """
    table = spark.createDataFrame([(n, *t) for n, t in enumerate(templates)], "template int, label string, text string").withColumn("words", _words(F.col("text")))
    sized = table.withColumn("size", F.size("words")).withColumn("width", F.least("size", F.lit(GRAM)))
    return (sized.select("template", "label", "size", "width", F.posexplode(_grams(F.col("words"))).alias("place", "t_gram"))
            .where(F.col("place") + F.col("width") <= F.col("size")).withColumn("t_hash", _hash(F.col("t_gram"))))


def notice_spans(docs: DataFrame, templates: list[tuple[str, str]] | None = None, slack: int = 3, least_share: float = 0.8) -> DataFrame:
    """Spans of documents that repeat a template: doc_id, text_key, label, first_word, last_word, equal_words, share.

    Hashes of the first two words of every gram of every text are joined with
    the template places that have them, and the remaining words are compared.
    Matches on one diagonal (place in the text less place in the template) vote
    together. Diagonals of a notice at most ``slack`` apart merge, which allows
    for a few words put in or left out. Each span is then verified by the template
    words that stand in it: all of a name, without a word between them;
    ``least_share`` of a longer notice and of the span.

    The templates are a fixed list of under 200 short texts, so they are
    broadcast, and only matches are shuffled.
    """
    known = F.broadcast(template_grams(docs.sparkSession, known_templates() if templates is None else templates))
    placed = (docs.select("doc_id", F.xxhash64("text").alias("text_key"), _words(F.col("text")).alias("words"))
              .select("doc_id", "text_key", F.posexplode(_grams(F.col("words"))).alias("at", "gram")))
    same = F.concat("gram", F.lit(" ")).startswith(F.concat("t_gram", F.lit(" ")))
    hits = placed.join(known, (_hash(F.col("gram")) == F.col("t_hash")) & same)
    of_template = ["doc_id", "text_key", "template", "label", "size", "width"]
    diagonals = (hits.groupBy(*of_template, (F.col("at") - F.col("place")).alias("diagonal"))
                 .agg(F.collect_set("place").alias("places"), F.min("at").alias("first_at"), F.max("at").alias("last_at")))
    in_order = Window.partitionBy("doc_id", "text_key", "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(in_order)
    merges = (apart <= slack) & (F.col("size") >= WHOLE)
    spans = (diagonals.withColumn("span", F.sum(F.when(merges, 0).otherwise(1)).over(in_order))
             .groupBy(*of_template, "span")
             .agg(F.flatten(F.collect_list("places")).alias("places"), F.min("first_at").cast("long").alias("first_word"),
                  (F.max("last_at") + F.col("width") - 1).cast("long").alias("last_word"))
             .withColumn("equal_words", F.size(F.array_distinct(F.flatten(F.transform("places", lambda p: F.sequence(p, p + F.col("width") - 1))))))
             .withColumn("share", F.col("equal_words") / F.col("size")))
    least = F.when(F.col("size") < WHOLE, 1.0).otherwise(least_share)
    return (spans.where((F.col("share") >= least) & (F.col("equal_words") / (F.col("last_word") - F.col("first_word") + 1) >= least))
            .select("doc_id", "text_key", "label", "first_word", "last_word", "equal_words", "share"))


def _stands_at(words, parts: list[str]):
    phrase = F.array(*map(F.lit, parts))
    return lambda place: F.slice(words, place + 1, len(parts)) == phrase


def phrase_places(docs: DataFrame) -> DataFrame:
    """Per document its words and the places (from 0) where a licence phrase starts: n_words, places, phrase_labels."""
    words = F.col("words")
    found = []
    for phrase, label in PHRASES.items():
        parts = phrase.split()
        last = F.size(words) - len(parts)
        starts = F.when(F.array_contains(words, parts[-1]) & (last >= 0), F.sequence(F.lit(0), last))

        places = F.filter(starts, _stands_at(words, parts))
        found.append((label, F.coalesce(places, F.array().cast("array<int>"))))
    return (docs.select("doc_id", F.xxhash64("text").alias("text_key"), _words(F.col("text")).alias("words"))
            .select("doc_id", "text_key", F.size("words").cast("long").alias("n_words"),
                    *[places.alias(label) for label, places in found])
            .select("doc_id", "text_key", "n_words", F.concat(*[F.col(label) for label, _ in found]).alias("places"),
                    F.array_compact(F.array(*[F.when(F.size(label) > 0, F.lit(label)) for label, _ in found]))
                    .alias("phrase_labels")))


def _best(spans: Column) -> Column:
    """The spans that none of another licence overlaps which has more equal words, or as many of a shorter template."""
    beats = lambda a, b: ((a["label"] != b["label"]) & (a["first_word"] <= b["last_word"]) & (b["first_word"] <= a["last_word"])
                          & ((a["equal_words"] > b["equal_words"]) | ((a["equal_words"] == b["equal_words"]) & (a["share"] > b["share"]))))
    return F.filter(spans, lambda own: ~F.exists(spans, lambda other: beats(other, own)))


def license_scan(docs: DataFrame, templates: list[tuple[str, str]] | None = None) -> DataFrame:
    """Per document the licences it names or quotes.

    Columns: doc_id, n_words, n_base (places of a phrase), first_word and
    last_word (their smallest and largest start, null without one),
    base_labels (of phrases), labels (these, and those of verified spans;
    distinct, sorted and joined by commas) and score: the largest share of a
    template found, 0 without one, and at least 0.5 where a phrase stands. Null
    and empty texts have no words and no labels. Repeated rows each get their
    own result, and an empty table gives no rows.
    """
    notes = (notice_spans(docs, templates).distinct().groupBy(F.col("doc_id").alias("n_doc"), F.col("text_key").alias("n_key"))
             .agg(F.collect_list(F.struct("label", "share", "equal_words", "first_word", "last_word")).alias("spans"), F.max("share").alias("share")))
    base = phrase_places(docs)
    joined = base.join(notes, F.col("doc_id").eqNullSafe(F.col("n_doc")) & (F.col("text_key") == F.col("n_key")), "left")
    none = F.array().cast("array<string>")
    text = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return joined.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places").cast("long").alias("first_word"), F.array_max("places").cast("long").alias("last_word"),
        text(F.col("phrase_labels")).alias("base_labels"),
        text(F.concat("phrase_labels", F.coalesce(_best(F.col("spans"))["label"], none))).alias("labels"),
        F.greatest(F.coalesce("share", F.lit(0.0)), F.when(F.size("places") > 0, 0.5).otherwise(0.0)).alias("score"))
