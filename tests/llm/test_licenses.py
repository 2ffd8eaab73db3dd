"""Licence scans against a plain Python version that runs every rule on every text."""

from __future__ import annotations

import re

import pyarrow.parquet as pq

from ledgerlens.llm.license_rules import LEVELS, PHRASES, signature_rules
from ledgerlens.llm.licenses import licensed_documents, scan_licenses

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words_of(text: str | None) -> list[str]:
    return WORDS.findall((text or "").translate(LOWER))


def standing(words: list[str]) -> list[tuple[int, int, str, int]]:
    text, found = " ".join(words), []
    for rule in signature_rules():
        for m in re.finditer(rule["pattern"], text):
            found.append((text.count(" ", 0, m.start()), text.count(" ", 0, m.end()), rule["rule"], rule["label"], rule["level"]))
    found.sort(key=lambda d: (d[0], -d[1], d[2]))
    outer, reach = [], -1
    for d in found:
        if d[1] > reach:
            outer.append(d)
        reach = max(reach, d[1])
    kept = []
    for i, d in enumerate(outer):
        beside = [o for o in (*outer[max(0, i - 1):i], *outer[i + 1:i + 2]) if o[0] <= d[1] and d[0] <= o[1]]
        if all(o[4] >= d[4] for o in beside):
            kept.append((d[0], d[1], d[3], d[4]))
    return kept


def expected(text: str | None) -> tuple:
    words = words_of(text)
    base = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
            if words[i:i + len(phrase.split())] == phrase.split()]
    stands, places = standing(words), [i for i, _ in base]
    labels = {label for _, label in base}
    return (len(words), len(base), min(places, default=None), max(places, default=None), ",".join(sorted(labels)),
            ",".join(sorted(labels | {d[2] for d in stands})),
            max((list(LEVELS.values())[d[3]] for d in stands), default=0.0), stands)


def result(row) -> tuple:
    return (*row[1:8], [tuple(d) for d in row["detections"]])


def test_every_rule_requires_a_word():
    assert len(signature_rules()) > 300
    assert all(rule["words"] for rule in signature_rules())


def test_corpus_scan_equals_all_rules_on_all_texts(spark, folder):
    rows = pq.read_table(f"{folder}/documents.parquet").to_pylist()
    want = sorted(((r["doc_id"], *expected(r["text"])) for r in rows), key=repr)
    assert sorted(((r["doc_id"], *result(r)) for r in licensed_documents(spark, folder).collect()), key=repr) == want


def test_detections_are_resolved_and_odd_rows_have_results(spark):
    texts = [  # made up for the test
        None, "", "...", "CC BY", "cc by cc by", "Licensed under the GNU General Public License, version 3 or later.",
        "SPDX-License-Identifier: Apache-2.0", "Released under the MIT License. MIT License", "agplv3 and LGPLv2.1",
        "permission to use, the mit licenses", "mit license " * 3000, "either version 2 of the License, or (at your "
        "option) any later version", "cc by nc 4.0", "GNU GPL version 2 or later", "mit-licensé", "mit no attribution license",
    ]
    docs = spark.createDataFrame([(i // 2, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, row int, rule string")
    got = sorted(((r["doc_id"], *result(r)) for r in scan_licenses(docs).collect()), key=repr)
    assert got == sorted(((i // 2, *expected(t)) for i, t in enumerate(texts)), key=repr)
    labels = {t: expected(t)[5] for t in texts}
    assert labels["SPDX-License-Identifier: Apache-2.0"] == "apache-2.0"
    assert labels["Licensed under the GNU General Public License, version 3 or later."] == "gpl,gpl-3.0-or-later"
    assert scan_licenses(docs.limit(0)).count() == 0
