"""Whole-corpus jobs on the small test tables, against plain Python versions of their rules."""

from __future__ import annotations

import hashlib
import re

import pyarrow.parquet as pq

from ledgerlens.llm import pii


def table(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def luhn(digits: str) -> bool:
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+", lambda m: all(int(p) <= 255 for p in m.split("."))),
    "card": (r"[0-9](?:[ -]?[0-9])+", lambda m: 16 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and luhn(d)),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 8 <= len(re.sub("[^0-9]", "", m)) <= 15),
}


def test_personal_data_report_counts_each_kind(spark, folder):
    expected = {}
    for row in table(folder, "documents"):
        found = {kind: [m.span() for m in re.finditer(pattern, row["text"] or "") if keep(m[0])]
                 for kind, (pattern, keep) in PATTERNS.items()}
        spans = ",".join(f"{kind}:{a}:{b}" for kind, own in found.items() for a, b in own)
        expected.setdefault(row["doc_id"], []).append((*map(len, found.values()), hashlib.sha256(spans.encode()).hexdigest()))
    got = {}
    for r in pii.personal_data_report(spark, folder).collect():
        got.setdefault(r["doc_id"], []).append((r["n_email"], r["n_ip"], r["n_card"], r["n_phone"], r["base_sha256"]))
        assert len([s for s in r["spans"].split(",") if s]) >= sum(got[r["doc_id"]][-1][:4])
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v) for k, v in expected.items()}
