"""Strict spans against Python's own patterns, and secrets recognised without a telling word before them.

All addresses, numbers and tokens here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re

from incidentlens.llm.personal_data import personal_data, span_report, train_candidates

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _luhn(digits: str) -> bool:
    values = [int(d) * (1 + n % 2) for n, d in enumerate(reversed(digits))]
    return sum(v - 9 * (v > 9) for v in values) % 10 == 0


def _plain_spans(text: str | None) -> dict[str, list[str]]:
    fits = {
        "email": lambda m: True,
        "ip": lambda m: all(int(p) <= 255 for p in m.split(".")),
        "card": lambda m: 13 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and _luhn(d),
        "phone": lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15,
    }
    return {k: [f"{k}:{m.start()}:{m.end()}" for m in re.finditer(p, text or "") if fits[k](m.group())] for k, p in PLAIN.items()}


def _check(spark, texts):
    rows = [(n, t, "x", "x", 1) for n, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string, kind string, start int")
    found = {r["doc_id"]: r for r in span_report(docs).collect()}
    assert len(found) == len(texts)
    for n, text in enumerate(texts):
        plain = _plain_spans(text)
        assert [found[n][f"n_{k}"] for k in PLAIN] == [len(plain[k]) for k in PLAIN], text
        joined = ",".join(s for spans in plain.values() for s in spans)
        assert found[n]["base_sha256"] == hashlib.sha256(joined.encode()).hexdigest(), text
        assert set(joined.split(",")) <= {*found[n]["spans"].split(","), ""}, text
    return found


def test_strict_spans_equal_plain_patterns(spark):
    draw = random.Random(1)
    parts = ["a@b.c", "@", ".", "x", "é\U0001f600", " ", "-", "+1", "4111 1111 1111 1111", "4111-1111", "255", "256.1.1.1", "1.2.3.4", "_", "%",
             "0" * 13, "(555) ", "9", "007.0.0.1", "\n"]
    texts = ["".join(draw.choices(parts, k=draw.randint(1, 25))) for _ in range(1500)]
    _check(spark, [*texts, None, "", " ", "a@b.c_d@e.f", "+1 (017) 555-7713 10.0.0.1"])


def test_very_long_runs_do_not_overflow(spark):
    _check(spark, ["1 " * 10_000, "1" * 12_000, "a" * 12_000 + "@" + "b." * 9_000, "1.2.3.4 " * 2000, "+" + "1-" * 9_000])


def test_secrets_are_found_by_their_format(spark):
    draw = random.Random(2)
    token = lambda: "".join(draw.choices("0123456789abcdef", k=40))
    words = lambda: " ".join("".join(draw.choices("aeioustnr", k=draw.randint(3, 9))) for _ in range(9))
    longer = lambda: "".join(draw.choices("aeioustnr", k=20))
    texts = [f'{words()} token = "{token()}" {words()}' for _ in range(300)] + [f"{words()} {longer()} {words()} 1234567" for _ in range(300)]
    secret, clean = f'{words()} "{token()}" {words()}', f"{words()} {longer()} {words()}"
    found = _check(spark, [*texts, secret, clean])
    start = secret.index('"') + 1
    assert found[600]["spans"] == f"secret:{start}:{start + 40}" and found[601]["spans"] == ""


def test_rows_stay_apart_and_empty_tables_give_nothing(spark):
    docs = spark.createDataFrame([(1, "a@b.c"), (1, "a@b.c"), (None, "x"), (1, None)], "doc_id long, text string")
    assert sorted((r["doc_id"] or 0, r["kind"] or "") for r in personal_data(docs).collect()) == [(0, "")] + [(1, "")] * 3 + [(1, "email")] * 2
    assert span_report(docs.where("doc_id = 5")).count() == 0


def test_rare_kinds_count_among_very_many_candidates(spark):
    # Made-up candidates: many addresses that are not personal, few tokens that are.
    spans = spark.range(60_130).selectExpr(
        "id as row", "if(id < 130, 'secret', 'address') as kind", "0 as start", "false as known",
        "if(id < 130, 'token = ', 'at ') as before", "if(id < 130, md5(cast(id as string)), concat('x', id, '@y')) as hit")
    assert set(train_candidates(spans)[1]) == {"secret"}
