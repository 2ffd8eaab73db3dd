"""Personal data in texts: patterns, and a skip-chain random field for what they miss.

Patterns find e-mail addresses, IP addresses, card and phone numbers.  Other
number-like and address-like tokens may be the same data in another form.  All of
them are nodes of a random field per document: neighbours are tied in a chain, and
distant tokens with equal or similar digits (or the same mailbox) by skip edges.
Message passing carries the labels that the patterns found to the other tokens;
those that are then almost surely personal data become spans too.  The field's
potentials are learned from how labels go together over the whole corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.tables import ids_and_text, materialise, read
from ledgerlens.session import ship_by_value

KINDS = ("email", "ip", "card", "phone")
SHAPES = ("mailbox", "quad", "quad out of range", "7-9 digits", "10-12 digits", "13-15 digits", "card length",
          "card length, wrong check digit", "more digits")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_HOST = re.compile(r"[A-Za-z0-9-]*")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NUMBER = re.compile(r"[0-9][().0-9-]{5,}[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")

Span = tuple[int, int, int]  # kind, start, end


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = [int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(2 * d - 9 * (d > 4) for d in doubled)) % 10 == 0


def _byte_parts(quad: str) -> bool:
    return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in quad.split("."))


def pattern_spans(text: str) -> tuple[list[Span], list[tuple[int, int]]]:
    """The patterns' matches, and mailboxes without a full domain."""
    spans: list[Span] = []
    partial, at, free = [], text.find("@"), 0
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            spans.append((0, start, free))
        elif start < at:
            partial.append((start, _HOST.match(text, at + 1).end()))
        at = text.find("@", max(free, at + 1))
    spans += [(1, *m.span()) for m in _IP.finditer(text) if _byte_parts(m[0])]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = _NOT_DIGIT.sub("", m[0])
            if 16 <= len(digits) <= 19 and luhn(digits):
                spans.append((2, *m.span()))
    if "+" in text:
        spans += [(3, *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_NOT_DIGIT.sub("", m[0])) <= 15]
    return spans, partial


def shape_and_keys(token: str) -> tuple[int, list[str]]:
    """A token's place in SHAPES, and keys that it shares with equal and similar tokens."""
    if "@" in token:
        return 0, [token.partition("@")[0].lower() + "@"]
    digits = _NOT_DIGIT.sub("", token)
    if re.fullmatch(r"[0-9]+(\.[0-9]+){3}", token):
        return (1 if _byte_parts(token) else 2), [token]
    n = len(digits)
    shape = 3 if n < 10 else 4 if n < 13 else 5 if n < 16 else 8 if n > 19 else 6 if luhn(digits) else 7
    return shape, [digits, "~" + digits[-7:]] if n < 16 else [digits]


def field_nodes(text: str, spans: list[Span], partial: list[tuple[int, int]]) -> list[tuple[int, int, int, int, int]]:
    """(start, end, label, shape, earlier node tied by a skip edge or -1) of each node, in order.

    Labels: 0 for tokens that no pattern found, else the kind's place plus 1.
    """
    taken = sorted((start, end) for _, start, end in spans)
    nodes = [(start, end, kind + 1) for kind, start, end in spans]
    starts = np.array([s for s, _ in taken], np.int64)
    reach = np.maximum.accumulate(np.array([e for _, e in taken], np.int64)) if taken else starts
    for start, end in [*partial, *(m.span() for m in _NUMBER.finditer(text))]:
        before = int(np.searchsorted(starts, end)) - 1
        if before < 0 or reach[before] <= start:
            nodes.append((start, end, 0))
    last: dict[str, int] = {}
    out = []
    for i, (start, end, label) in enumerate(sorted(nodes)):
        shape, keys = shape_and_keys(text[start:end])
        out.append((start, end, label, shape, max(last.get(k, -1) for k in keys)))
        last.update(dict.fromkeys(keys, i))
    return out


_NODES = "array<struct<start int, end int, label int, shape int, tied int>>"


def _found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    node = pa.list_(pa.struct([(n, pa.int32()) for n in ("start", "end", "label", "shape", "tied")]))
    for batch in batches:
        nodes = []
        for value in batch.column("text"):
            text = value.as_py()
            spans, partial = pattern_spans(text)
            nodes.append([dict(zip(("start", "end", "label", "shape", "tied"), x)) for x in field_nodes(text, spans, partial)])
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(nodes, node)], names=["doc_id", "nodes"])


class SkipChainField:
    """Log potentials: of a label for a shape, and of two labels on a chain or skip edge."""

    def __init__(self, shape: np.ndarray, chain: np.ndarray, skip: np.ndarray):
        self.shape, self.chain, self.skip = shape, chain, skip

    def marginals(self, shapes: np.ndarray, labels: np.ndarray, edges: np.ndarray, is_skip: np.ndarray,
                  rounds: int = 50) -> np.ndarray:
        """Label probabilities of each node by damped loopy message passing.

        Nodes with a label above 0 are observed.  ``edges`` has two node numbers a
        row.  Passing ends once no message changes, or after ``rounds``.
        """
        kinds = self.shape.shape[1]
        own = self.shape[shapes].copy()
        own[labels > 0] = -50.0
        own[labels > 0, labels[labels > 0]] = 0.0
        source, target = np.concatenate([edges, edges[:, ::-1]]).T
        ties = np.where(np.tile(is_skip, 2)[:, None, None], self.skip, self.chain)
        back = np.roll(np.arange(2 * len(edges)), len(edges))
        sent = np.zeros((2 * len(edges), kinds))
        belief = own
        for _ in range(rounds if len(edges) else 0):
            message = (belief[source] - sent[back])[:, :, None] + ties
            top = message.max(axis=1)
            message = top + np.log(np.exp(message - top[:, None]).sum(axis=1))
            message = 0.5 * sent + 0.5 * (message - message.max(axis=1, keepdims=True))
            change = np.abs(message - sent).max()
            sent = message
            belief = own + np.stack([np.bincount(target, sent[:, k], len(own)) for k in range(kinds)], axis=1)
            if change < 1e-4:
                break
        odds = np.exp(belief - belief.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)


def fit_field(counts: pd.DataFrame, steps: int = 500, ridge: float = 1e-3) -> SkipChainField:
    """Potentials that make each node's label likely given its shape and its neighbours' labels.

    ``counts`` has label, shape, the labels before and after it in the chain and
    on its skip edges (-1: none), and how often that occurs.
    """
    kinds = len(KINDS) + 1
    shape, chain, skip = np.zeros((len(SHAPES), kinds)), np.zeros((kinds, kinds)), np.zeros((kinds, kinds))
    if not len(counts):
        return SkipChainField(shape, chain, skip)
    label, form = counts["label"].to_numpy(), counts["shape"].to_numpy()
    share = (counts["n"] / counts["n"].sum()).to_numpy()[:, None]
    sides = [(chain, counts["before"].to_numpy()), (chain, counts["after"].to_numpy()),
             (skip, counts["tied_before"].to_numpy()), (skip, counts["tied_after"].to_numpy())]
    for _ in range(steps):
        margin = shape[form] + sum(np.where(side[:, None] >= 0, table[side], 0) for table, side in sides)
        odds = np.exp(margin - margin.max(axis=1, keepdims=True))
        off = share * (np.eye(kinds)[label] - odds / odds.sum(axis=1, keepdims=True))
        slopes = [np.zeros_like(shape), np.zeros_like(chain), np.zeros_like(skip)]
        np.add.at(slopes[0], form, off)
        for table, side in sides:
            slope = slopes[1 if table is chain else 2]
            np.add.at(slope, side[side >= 0], off[side >= 0])
        shape += 2 * (slopes[0] - ridge * shape)
        chain += slopes[1] + slopes[1].T - 2 * ridge * chain
        skip += slopes[2] + slopes[2].T - 2 * ridge * skip
    return SkipChainField(shape, chain, skip)


def _label_counts(found: DataFrame) -> pd.DataFrame:
    """How often labels go together, over all nodes; a table of bounded size."""
    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            rows = []
            for nodes in part.column("nodes").to_pylist():
                labels = [x["label"] for x in nodes]
                after = {x["tied"]: x["label"] for x in reversed(nodes)}
                rows += [(x["label"], x["shape"], labels[i - 1] if i else -1, labels[i + 1] if i + 1 < len(labels) else -1,
                          labels[x["tied"]] if x["tied"] >= 0 else -1, after.get(i, -1)) for i, x in enumerate(nodes)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int32()) for c in zip(*rows)], names=names)

    names = ["label", "shape", "before", "after", "tied_before", "tied_after"]
    return (found.mapInArrow(run, ", ".join(f"{n} int" for n in names)).groupBy(*names)
            .agg(F.count(F.lit(1)).alias("n")).toPandas())


def personal_data(docs: DataFrame, least_sure: float = 0.95) -> DataFrame:
    """All spans of personal data: doc_id, kind, start, end (code points, exclusive) and base.

    ``base`` marks the patterns' matches; the others are tokens that the random
    field gives one kind with a probability of ``least_sure`` or more.  Each row
    of ``docs`` gives one row with an array of spans; NULL and empty texts none.
    """
    found = materialise(ids_and_text(docs).mapInArrow(_found, f"doc_id long, nodes {_NODES}"), "field-nodes")
    field = fit_field(_label_counts(found))

    def inferred(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("base", pa.bool_())]))
        for part in parts:
            lists = part.column("nodes").to_pylist()
            nodes = [x for nodes in lists for x in nodes]
            first = np.append(0, np.cumsum([len(x) for x in lists]))
            chain = [(i, i + 1) for a, b in zip(first, first[1:]) for i in range(a, b - 1)]
            skip = [(a + x["tied"], a + i) for a, own in zip(first, lists) for i, x in enumerate(own) if x["tied"] >= 0]
            labels = np.array([x["label"] for x in nodes], np.int64)
            edges = np.array(chain + skip, np.int64).reshape(-1, 2)
            sure = field.marginals(np.array([x["shape"] for x in nodes], np.int64), labels, edges,
                                   np.arange(len(edges)) >= len(chain)) if nodes else np.zeros((0, 5))
            guess = np.where(sure.max(axis=1, initial=0) >= least_sure, sure.argmax(axis=1) if nodes else 0, 0)
            final = np.where(labels > 0, labels, guess)
            spans = [sorted(({"kind": int(final[a + i]) - 1, "start": x["start"], "end": x["end"], "base": x["label"] > 0}
                             for i, x in enumerate(own) if final[a + i]), key=lambda s: (s["kind"], s["start"]))
                     for a, own in zip(first, lists)]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(spans, span)], names=["doc_id", "spans"])

    return found.mapInArrow(inferred, "doc_id long, spans array<struct<kind int, start int, end int, base boolean>>")


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many spans the patterns found of each kind, their digest, and all spans as text."""
    found = personal_data(read(spark, folder, "documents"))
    names = F.array(*map(F.lit, KINDS))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: int):
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    base = F.filter("spans", lambda s: s["base"])
    counts = [count(kind) for kind in range(len(KINDS))]
    return found.select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


ship_by_value(__name__)
