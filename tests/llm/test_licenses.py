import random
import re
import time

from rows import ODD, by_id, documents
from tablerank.llm.licenses import evaluate, postfix, scan_licenses


def test_places_match_a_plain_search(spark):
    rng = random.Random(8)
    parts = ["CC", "by", "-", " ", "\n", "General", "public", "license", "all", "rights", "reserved", "é", "ccby", ",", "K", "\x85"]
    texts = ["".join(x + rng.choice([" ", " ", "", "-"]) for x in rng.choices(parts, k=rng.randint(0, 15))) for _ in range(500)]
    texts += ["(CC) BY, cc-by cc by", "All rights reserved."]
    phrases = {("cc", "by"): "cc-by", ("general", "public", "license"): "gpl", ("all", "rights", "reserved"): "reserved"}
    result = by_id(scan_licenses(documents(spark, texts)))
    for i, text in enumerate(texts):
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        places = [(k, label) for p, label in phrases.items() for k in range(len(words)) if tuple(words[k : k + len(p)]) == p]
        starts = [k for k, _ in places]
        found = result[len(texts) - 1 - i]
        assert found[:4] == (len(words), len(places), min(starts, default=None), max(starts, default=None))
        assert found[4] == ",".join(sorted({label for _, label in places}))
        assert set(filter(None, found[4].split(","))) <= set(found[5].split(","))


def test_expressions_follow_precedence_and_brackets():
    accepted = {"mit", "apache-2.0", "gpl-2.0-only"}
    cases = {
        "MIT": True,
        "MIT OR GPL-3.0-only": True,
        "MIT AND GPL-3.0-only": False,
        "GPL-3.0-only AND MIT OR Apache-2.0": True,
        "GPL-3.0-only AND (MIT OR Apache-2.0)": False,
        "GPL-2.0-only WITH Classpath-exception-2.0 AND MIT */": True,
        "MIT OR": True,
    }
    assert {e: evaluate(postfix(e), accepted) for e in cases} == cases
    assert postfix("") == postfix("OR MIT") == postfix("(MIT") == []


def test_only_identifiers_make_an_expression():
    assert postfix("see the LICENSE file") == [] and postfix("MIT, see LICENSE") == ["mit"]
    assert postfix("MIT OR whatever you like") == ["mit"]
    assert postfix("GPL-2.0-or-later WITH Classpath-exception-2.0") == ["gpl-2.0-or-later", "classpath-exception-2.0", "with"]
    assert postfix("BSD-3-Clause AND LicenseRef-Own-1") == ["bsd-3-clause", "licenseref-own-1", "and"]


def test_many_notices_in_one_text_take_linear_time(spark):
    count = 200_000
    start = time.monotonic()
    found = by_id(scan_licenses(documents(spark, ["All rights reserved. " * count])))[0]
    assert found[:4] == (3 * count, count, 0, 3 * count - 3)
    assert time.monotonic() - start < 30


def test_tags_and_notices_decide(spark):
    texts = [
        "# SPDX-License-Identifier: GPL-3.0-only OR MIT\ncode",
        "Licensed under the Apache License, Version 2.0.",
        "All rights reserved.",
        "nothing of the kind",
        "SPDX-License-Identifier:",
    ]
    result = [r for _, r in sorted(by_id(scan_licenses(documents(spark, texts))).items(), reverse=True)]
    assert [(r[5], r[6], r[7]) for r in result] == [
        ("gpl-3.0-only,mit", 1.0, True),
        ("apache-2.0", 0.8, True),
        ("reserved", 0.5, False),
        ("", 0.0, None),
        ("", 0.0, None),
    ]


def test_odd_rows_and_empty_tables(spark):
    result = by_id(scan_licenses(documents(spark, ODD)))
    assert [result[i][0] for i in range(7)] == [1, 1, 160_000, 1, 0, 0, 0]
    assert scan_licenses(documents(spark, ["x"]).limit(0)).count() == 0
