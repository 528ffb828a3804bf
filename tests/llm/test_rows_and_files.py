"""Mixing, licences, archives, search and segmentation on small made-up rows."""

from __future__ import annotations

import base64
import hashlib
import os
import struct
from collections import Counter
from functools import reduce

import numpy as np
import pytest
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentlens.llm.licenses import license_scan, notice_spans
from incidentlens.llm.mixing import mix_plan, mixed
from incidentlens.llm.neighbours import nearest
from incidentlens.llm.queries import sample_segmentations
from incidentlens.llm.segmentation import decoded, piece_model, sample_block, sampled_segmentations, sampled_spellings
from incidentlens.llm.warc import DICTIONARY_FRAME, _record, file_uri, page_dictionary, read_archives, write_archives

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_mix_meets_its_targets(spark):
    random = np.random.default_rng(1)
    sizes = {"a": 600, "b": 100, None: 30, "c": 300}
    rows = [(n, "w " * int(random.integers(1, 40)), s, 1) for n, s in enumerate(s for s, k in sizes.items() for _ in range(k))]
    rows += [(2000, None, "a", 1), (2001, "", "empty", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies int")
    plan = mix_plan(docs).collect()
    words, of = Counter(), {r[0]: r[2] for r in rows}
    for doc, text, source, _ in rows:
        words[source] += len((text or "").split())
    taken = Counter()
    for r in plan:
        taken[of[r["doc_id"]]] += r["taken"]
        assert r["taken"] <= 3 * r["size"] and r["source_size"] == words[of[r["doc_id"]]]
    target = {of[r["doc_id"]]: r["target"] for r in plan}
    assert abs(sum(target.values()) - sum(words.values())) < 1e-6
    assert all(abs(taken[s] - target[s]) <= 40 and target[s] <= 3 * words[s] + 1e-9 for s in target)
    assert mixed(docs).count() == sum(r["copies"] for r in plan)
    assert mixed(docs).columns == docs.columns
    assert mix_plan(docs.limit(0)).collect() == []


def test_licenses(spark):
    texts = ["Some words. Released under the MIT License.", "licensed under CC BY-NC 4.0", "the general, public license; APACHE license", "nothing here", "", None]
    docs = spark.createDataFrame([*enumerate(texts), (0, texts[0])], "doc_id long, text string")
    rows = license_scan(docs).collect()
    found = {r["doc_id"]: r for r in rows}
    assert len(rows) == 7
    assert [found[n]["labels"] for n in range(6)] == ["mit", "cc-by-nc", "apache,gpl", "", "", ""]
    assert [found[n]["base_labels"] for n in range(3)] == ["mit", "", "apache,gpl"]
    assert (found[2]["n_base"], found[2]["first_word"], found[2]["last_word"], found[2]["n_words"]) == (2, 1, 4, 6)
    assert found[3]["first_word"] is None and found[5]["n_words"] == 0


def test_licenses_are_told_apart(spark):
    free = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation"
    cases = [
        ("Licensed under CC BY 4.0.", "cc-by"), ("Licensed under CC BY-SA 4.0.", "cc-by-sa"), ("CC BY-ND 4.0", "cc-by-nd"), ("CC0 1.0", "cc0"),
        ("This work is licensed under a Creative Commons Attribution 4.0 International License.", "cc-by"),
        ("This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.", "cc-by-nc"),
        ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", "cc-by-sa"),
        ("Creative Commons Attribution-NonCommercial-NoDerivatives 4.0", "cc-by-nc-nd"), ("https://creativecommons.org/licenses/by-nc-sa/4.0/", "cc-by-nc-sa"),
        (free.format("General Public License"), "gpl"), (free.format("Lesser General Public License"), "gpl,lgpl"), (free.format("Affero General Public License"), "agpl,gpl"),
        ("subject to the terms of the Mozilla Public License, v. 2.0", "mpl"), ("ISC License", "isc"), ("BSD 3-Clause License", "bsd"),
        ("MIT License. Apache License", "apache,mit"), ("Cc: by mail to all", ""), ("summit licenses", ""),
        ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that "
         "the above copyright notice and this permission notice appear in all copies.", "isc"),
        ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted. "
         "THE SOFTWARE IS PROVIDED AS IS", "0bsd"),
    ]
    found = {r["doc_id"]: r["labels"] for r in license_scan(spark.createDataFrame([(n, t) for n, (t, _) in enumerate(cases)], "doc_id long, text string")).collect()}
    assert [(t, found[n]) for n, (t, _) in enumerate(cases)] == cases


def test_license_spans_against_all_places(spark):
    random = np.random.default_rng(8)
    notice = [f"n{i}" for i in range(20)]
    templates = [("long", " ".join(notice)), ("name", "n3 n4 x"), ("pair", "x y")]
    texts = []
    for _ in range(150):
        words = list(random.choice(["x", "y", "n3", "n4", "z"], 12))
        quoted = [w for w in notice if random.random() > random.choice([0, 0.05, 0.3])]
        texts.append(" ".join([*words[:6], *quoted, *words[6:]]))
    docs = spark.createDataFrame([*enumerate(texts), (0, texts[0])], "doc_id long, text string").withColumn("place", F.lit(1)).withColumn("label", F.lit("x"))
    found = {(r["doc_id"], r["label"], r["first_word"], r["last_word"]) for r in notice_spans(docs, templates).collect()}
    names = {(n, label, at, at + len(name.split()) - 1) for n, t in enumerate(texts) for label, name in templates[1:]
             for at in range(len(t.split())) if t.split()[at : at + len(name.split())] == name.split()}
    assert {f for f in found if f[1] != "long"} == names
    def in_runs(text):  # words of the notice that stand in the text in runs of four or more
        return {w for i in range(17) if " ".join(notice[i : i + 4]) + " " in text + " " for w in notice[i : i + 4]}
    assert {f[0] for f in found if f[1] == "long"} == {n for n, t in enumerate(texts) if len(in_runs(t)) >= 16}


def test_archives_round_trip(spark, tmp_path):
    texts = ["<p>one</p>" * 50, "two é", "<p>one</p>" * 50, None, "", "x" * 200_000]
    pages = spark.createDataFrame([(n, f"http://h/{n}\r\nX: y", t) for n, t in enumerate(texts)], "page_id long, url string, html string")
    for dictionary in (b"", page_dictionary(pages), b"<p>one</p>" * 20):
        found = {r["page_id"]: r for r in read_archives(write_archives(pages, str(tmp_path), dictionary)).collect()}
        assert len(found) == 6
        for n, text in enumerate(texts):
            raw, first = (text or "").encode(), [(t or "") for t in texts].index(text or "")
            assert found[n]["payload_bytes"] == len(raw)
            assert found[n]["payload_digest"] == base64.b32encode(hashlib.sha1(raw).digest()).decode()
            assert found[n]["record_type"] == ("response" if first == n else "revisit")
            assert found[n]["refers_to"] == (None if first == n else first)
            assert first != n or bytes(found[n]["payload"]) == raw


def test_archives_are_read_by_several_tasks_and_checked(spark, tmp_path):
    pages = spark.createDataFrame([(n, None, f"page {n}", "x") for n in range(40)], "page_id long, url string, html string, digest string")
    archives = reduce(DataFrame.union, [write_archives(pages.where(f"page_id % 4 = {n}"), str(tmp_path / "whole")) for n in range(4)])
    read = read_archives(archives.coalesce(1))
    assert read.count() == 40 and read.select(F.spark_partition_id()).distinct().count() > 1
    assert read_archives(write_archives(pages.limit(0), str(tmp_path / "none"))).collect() == []
    record = _record(1, None, "response", None, "A" * 32, b"not what the digest says", "2024-01-01T00:00:00Z")
    damaged = tmp_path / "damaged.warc.zst"
    damaged.write_bytes(struct.pack("<II", DICTIONARY_FRAME, 0) + zstandard.compress(record))
    with pytest.raises(Exception, match="payload of record 1"):
        read_archives(spark.createDataFrame([(str(damaged),)], "path string")).collect()


def test_archive_folders_may_use_the_file_system_names_of_spark():
    assert file_uri("s3a://bucket/pages") == "s3://bucket/pages"
    assert file_uri("hdfs://host/pages") == "hdfs://host/pages"


def test_nearest_against_all_distances(spark):
    random = np.random.default_rng(3)
    points = random.normal(size=(1500, 8)) + random.integers(0, 6, (1500, 1)) * 3
    points[200:260] = points[0]
    rows = [(n, p.tolist()) for n, p in enumerate(points)]
    rows += [(9000, None), (9001, [0.0] * 8), (9002, [float("nan")] * 8), (9003, [None] * 8), (9004, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest(vectors, vectors.where("vec_id % 50 = 0")).collect()
    right = 0
    for query in range(0, 1500, 50):
        distance = np.sqrt(((points - points[query]) ** 2).sum(1))
        best = [n for n in np.lexsort((np.arange(1500), distance)).tolist() if n != query][:10]
        own = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == query)
        assert len(own) == 10 and all(s == distance[v] for _, v, s in own)
        right += len(set(best) & {v for _, v, _ in own})
    assert right >= 0.9 * 300
    assert nearest(vectors.limit(0), vectors).collect() == []


def test_segmentations_are_drawn_by_their_probability():
    model, text, draws = piece_model(MODEL), "there", 4000
    def ways(rest):
        if not rest:
            yield (), 0.0
        for end in range(1, len(rest) + 1):
            piece = model.processor.piece_to_id(rest[:end])
            if piece != model.unknown:
                yield from (((piece, *more), p + model.log_prob[piece]) for more, p in ways(rest[end:]))
    found = dict(ways(model.processor.normalize(text)))
    total = np.logaddexp.reduce(list(found.values()))
    share = {w: float(np.exp(p - total)) for w, p in found.items()}
    seen, weights = (Counter(), Counter()), 0.0
    for _, sample, pieces, log_prob, inclusion in sample_block(model, [text] * draws, np.arange(draws) * 7_777_777, 2):
        seen[sample][tuple(pieces.tolist())] += 1
        weights += np.exp(log_prob - inclusion) / draws
    second = {w: sum(q * p / (1 - q) for v, q in share.items() if v != w) for w, p in share.items()}
    assert abs(weights - 1) < 0.05
    for way in share:
        assert abs(seen[0][way] / draws - share[way]) < 0.04 and abs(seen[1][way] / draws - second[way]) < 0.04


def test_segmentations_round_trip(spark):
    texts = ["Hello  world\n é漢字🙂", "", None, "a", " ", "long " * 30_000]
    docs = spark.createDataFrame([*enumerate(texts), (0, texts[0])], "doc_id long, text string")
    samples = sampled_segmentations(docs, MODEL, k=3)
    ways = Counter((r["doc_id"], tuple(r["pieces"])) for r in samples.collect())
    assert all(n == (2 if doc == 0 else 1) for (doc, _), n in ways.items())
    again = decoded(samples, MODEL).collect()
    assert all(r["text"] == (texts[r["doc_id"]] or "") for r in again)
    at_once = sampled_spellings(docs.withColumn("pieces", F.lit(1)).withColumn("sample", F.lit("x")), MODEL, k=3)
    assert sorted(at_once.select(*again[0].__fields__).collect()) == sorted(again)
    assert sampled_segmentations(docs.limit(0), MODEL).collect() == []


def test_the_segmentations_themselves_are_returned(spark, tmp_path):
    docs = spark.createDataFrame([(1, "Hello  world"), (2, None)], "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    drawn = {(r["doc_id"], r["sample"]): r["pieces"] for r in sampled_segmentations(docs, MODEL, k=2).collect()}
    assert {(r["doc_id"], r["sample"]): r["pieces"] for r in sample_segmentations(spark, str(tmp_path)).collect()} == drawn
