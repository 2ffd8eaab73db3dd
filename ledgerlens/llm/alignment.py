"""How two tokenizers cut the same texts, and which of their tokens go together.

Tokens of both sides that cover the same bytes form a group and are linked.  A
linked pair counts once for each document.  Where neither side's tokens reach over the
space between two words, groups don't either: each word is then tokenised and linked
once, and a document adds up its words.  Documents are tokenised in runs; a run
notes its pairs in sorted, compressed parts, one for each slice of the first
side's ids.  Each slice is merged over all runs with a heap, in order of the first
side's id, which yields the counts and each id's highest one.  The counts then go
back to the runs, whose documents add them up.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Callable, Iterator
from hashlib import sha256
from itertools import chain, compress, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.tables import ids_and_text, materialise, read
from ledgerlens.session import ship_by_value

SLICES = 64            # slices of the first side's ids
RUN_BYTES = 8_000_000  # characters of text in a run, at least, unless its task has no more
MERGED_RUNS = 1024     # runs that one task merges, on average
KNOWN_WORDS = 500_000  # words whose tokens are remembered, about
TEXTS = 256            # texts that are aligned together
SIDE = 1 << 22         # a pair is the first side's id times this, plus the second side's id

Encoder = Callable[[list[str]], list[list[int]]]


def _packed(*arrays: np.ndarray) -> bytes:
    """Sorted pairs as steps, and numbers beside them, compressed with Zstandard."""
    return zstandard.compress(np.concatenate([np.diff(arrays[0], prepend=0), *arrays[1:]]).astype("<i8").tobytes(), 1)


def _unpacked(data: bytes, columns: int = 2) -> np.ndarray:
    table = np.frombuffer(zstandard.decompress(data), "<i8").reshape(columns, -1).copy()
    table[0] = np.cumsum(table[0])
    return table


def _by_word(tokenizer) -> bool:
    """Whether no token reaches from a visible character over the space after it, and words don't affect each other."""
    parts = json.loads(tokenizer.to_str())
    before, model = parts["pre_tokenizer"] or {}, parts["model"]
    return (before.get("type") == "ByteLevel" and before.get("use_regex", True) and not parts["normalizer"]
            and model["type"] == "BPE" and not model["dropout"] and all(t["special"] for t in parts["added_tokens"]))


def _word_encoder(encode: Encoder, lengths: np.ndarray) -> Encoder:
    """Encode texts word by word and remember the ids of words, most of which come again.

    New words are encoded as one text and told apart by the bytes of their tokens.
    """
    cut, known = re.compile("(?<=[!-~])(?= )").split, {}

    def learn(words: list[str]) -> None:
        ids = tuple(encode(["".join(words)])[0])
        ends = np.cumsum(lengths[np.array(ids, np.int64)])
        wanted = np.cumsum([len(word.encode()) for word in words])
        at = np.searchsorted(ends, wanted)
        if at[-1] < len(ends) and (ends[at] == wanted).all():
            at = (at + 1).tolist()
            known.update(zip(words, map(ids.__getitem__, map(slice, [0, *at], at))))
        else:  # a tokenizer that leaves bytes out
            known.update(zip(words, encode(words)))

    def run(texts: list[str]) -> list[list[int]]:
        if len(known) > KNOWN_WORDS:
            known.clear()
        words = [cut(text) for text in texts]
        last = encode([text.pop() for text in words])
        if new := list(set().union(*words).difference(known)):
            learn(new)
        return [[*chain.from_iterable(map(known.__getitem__, text)), *end] for text, end in zip(words, last)]

    return run


def _byte_level(path: str) -> tuple[Encoder, list[bytes], bool]:
    """Plain encoder and token bytes of a byte-level file, and whether it treats words alone."""
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    # Bytes without a visible Latin-1 character are written as the letters from 256 on.
    hidden = [b for b in range(256) if b <= 32 or 127 <= b <= 160 or b == 173]
    letters = {chr(b): b for b in range(256) if b not in hidden} | {chr(256 + i): b for i, b in enumerate(hidden)}
    entries = {i: bytes(letters.get(c, 63) for c in word) for word, i in tokenizer.get_vocab().items()}

    def encode(texts: list[str]) -> list[list[int]]:
        return [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    return encode, [entries.get(i, b"") for i in range(max(entries) + 1)], _by_word(tokenizer)


def _remembering(encode: Encoder, token_bytes: list[bytes], by_word: bool) -> Encoder:
    return _word_encoder(encode, np.array([*map(len, token_bytes)])) if by_word else encode


def byte_level_encoder(path: str) -> tuple[Encoder, list[bytes]]:
    """Encoder and token bytes of a byte-level file of the ``tokenizers`` library."""
    encode, token_bytes, by_word = _byte_level(path)
    run = _remembering(encode, token_bytes, by_word)
    return lambda texts: run([" " + t for t in texts]), token_bytes


def _pieces(path: str) -> tuple[Encoder, list[bytes], bool]:
    """Encoder and token bytes of a ``sentencepiece`` model, and whether it treats words alone.

    It does if no piece holds a space after another character and scores are whole
    numbers, as those of merges are.  Rules that rewrite a visible character together with
    the space after it would break that; none of the library's own rule sets has any.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    every = range(len(model))
    pieces = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode()
              for i, p in enumerate(model.id_to_piece(list(every)))]
    by_word = not any(b" " in p.lstrip(b" ") for p in pieces) and all(float(model.get_score(i)).is_integer() for i in every)
    return lambda texts: model.encode(texts, num_threads=1), pieces, by_word


def piece_encoder(path: str) -> tuple[Encoder, list[bytes]]:
    """Encoder and token bytes of a ``sentencepiece`` model that puts a space before the text."""
    return _pieces(path)[:2]


def align(a: np.ndarray, b: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, ...]:
    """Group numbers of both sides' tokens, and the numbers of the tokens of each linked pair."""
    shared = np.intersect1d(ends_a, ends_b, assume_unique=True)
    group_a, group_b = np.searchsorted(shared, ends_a), np.searchsorted(shared, ends_b)
    size_b = np.bincount(group_b, minlength=len(shared))
    times = size_b[group_a]
    left = np.repeat(np.arange(len(a)), times)
    first = (np.cumsum(size_b) - size_b)[group_a]
    right = np.arange(len(left)) - np.repeat(np.cumsum(times) - times, times) + np.repeat(first, times)
    return group_a, group_b, left, right


def separated(ids: int) -> list[bytes]:
    """Each id below ``ids`` in decimal, followed by a comma, a bar, a semicolon and a line break in turn."""
    return [b"%d%c" % (i, end) for i in range(ids) for end in b",|;\n"]


def written_groups(a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray, last: np.ndarray,
                   texts: list[bytes]) -> list[bytes]:
    """The groups of each word in order, as ``a1,a2|b1;a3|b2,b3``.

    ``last`` numbers the last token of each word on the second side; ``texts`` are the ``separated`` ids.
    """
    ends_a, ends_b = np.cumsum(np.bincount(group_a)), np.cumsum(np.bincount(group_b))
    coded_a, coded_b = a * 4, b * 4
    coded_a[ends_a - 1] += 1
    coded_b[ends_b - 1] += 2
    coded_b[last] += 1
    coded = np.empty(len(a) + len(b), np.int64)
    coded[np.arange(len(a)) + np.append(0, ends_b)[group_a]] = coded_a
    coded[np.arange(len(b)) + ends_a[group_b]] = coded_b
    return b"".join(map(texts.__getitem__, coded.tolist())).split(b"\n")[:-1]


class _Aligner:
    """Aligns texts word by word and remembers the words, most of which come again.

    With tokenizers that don't treat words alone, the whole text is the word, and
    nothing is remembered.
    """

    def __init__(self, first: str, second: str):
        encode_a, bytes_a, alone_a = _byte_level(first)
        encode_b, bytes_b, alone_b = _pieces(second)
        self.alone = alone_a and alone_b
        self.sides = ((encode_a if self.alone else _remembering(encode_a, bytes_a, alone_a), bytes_a),
                      (lambda words: encode_b([word[1:] for word in words]), bytes_b))
        self.lengths = [np.fromiter(map(len, x), np.int64, len(x)) for x in (bytes_a, bytes_b)]
        self.texts = separated(max(len(bytes_a), len(bytes_b)))
        self.cut = re.compile("(?<=[!-~])(?= +[^ ])").split if self.alone else lambda text: [text]
        self.forget()

    def forget(self) -> None:
        """Start anew, with entry 0 for words that a tokenizer doesn't give back byte by byte."""
        self.known, self.written = {}, [b""]
        self.counts = np.zeros((1, 4), np.int64)  # tokens of both sides, groups, links
        self.pairs = np.empty(0, np.int64)        # of all links, entry after entry

    def learn(self, words: list[str]) -> None:
        # Only a word that ends in a visible character stands before another one.
        closed = [word for word in words if self.alone and "!" <= word[-1] <= "~"]
        words = closed + list(set(words).difference(closed))
        texts = ["".join(closed), *words[len(closed):]], words
        ids = [list(chain.from_iterable(encode(text))) for (encode, _), text in zip(self.sides, texts)]
        whole = "".join(words).encode()
        if any(b"".join(map(token_bytes.__getitem__, own)) != whole for (_, token_bytes), own in zip(self.sides, ids)):
            found = [encode(words) for encode, _ in self.sides]
            good = [all(b"".join(map(token_bytes.__getitem__, own)) == word.encode() for (_, token_bytes), own in zip(self.sides, both))
                    for word, both in zip(words, zip(*found))]
            self.known.update(dict.fromkeys(words, 0))
            words = list(compress(words, good))
            ids = [list(chain.from_iterable(compress(own, good))) for own in found]
        if not words:
            return
        a, b = (np.array(own, np.int64) for own in ids)
        ends = np.cumsum([len(word.encode()) for word in words])
        ends_a, ends_b = (np.cumsum(lengths[own]) for lengths, own in zip(self.lengths, (a, b)))
        group_a, group_b, left, right = align(a, b, ends_a, ends_b)
        last_a, last_b = np.searchsorted(ends_a, ends), np.searchsorted(ends_b, ends)
        upto = np.stack([last_a + 1, last_b + 1, group_a[last_a] + 1, np.searchsorted(left, last_a, "right")], axis=1)
        self.known.update(zip(words, range(len(self.written), len(self.written) + len(words))))
        self.written += written_groups(a, b, group_a, group_b, last_b, self.texts)
        self.counts = np.concatenate([self.counts, np.diff(upto, axis=0, prepend=0)])
        self.pairs = np.concatenate([self.pairs, a[left] * SIDE + b[right]])

    def align(self, texts: list[str]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Counts and digest of each text, its number of linked pairs, and all texts' pairs with their links."""
        if len(self.known) > (KNOWN_WORDS if self.alone else 0):
            self.forget()
        words = [self.cut(" " + text) for text in texts]
        every = list(chain.from_iterable(words))
        if new := list(set(every).difference(self.known)):
            self.learn(new)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        starts = np.cumsum(sizes) - sizes
        at = np.fromiter(map(self.known.__getitem__, every), np.int64, len(every))
        at *= np.repeat(np.logical_and.reduceat(at > 0, starts) & np.array([text != "" for text in texts]), sizes)
        digests = [sha256(b";".join(map(self.written.__getitem__, part.tolist()))).hexdigest() if part[0] else ""
                   for part in np.split(at, starts[1:])]
        links = self.counts[at, 3]
        first = (np.cumsum(self.counts[:, 3]) - self.counts[:, 3])[at]
        places = np.arange(links.sum()) + np.repeat(first - np.cumsum(links) + links, links)
        text = np.repeat(np.repeat(np.arange(len(texts)), sizes), links)
        linked, times = np.unique(text * SIDE ** 2 + self.pairs[places], return_counts=True)
        return (np.add.reduceat(self.counts[at], starts), digests, np.bincount(linked // SIDE ** 2, minlength=len(texts)),
                linked % SIDE ** 2, times)


def _run_row(number: int, docs: list[tuple], pairs: list[np.ndarray], links: list[np.ndarray]) -> dict:
    """One run: its documents, their links by place among the run's pairs, and those pairs by slice."""
    every = np.concatenate(pairs) if pairs else np.empty(0, np.int64)
    keys, place, count = np.unique(every, return_inverse=True, return_counts=True)
    slices = keys // SIDE % SLICES
    parts = [{"slice": int(s), "pairs": _packed(keys[slices == s], count[slices == s])} for s in np.unique(slices)]
    body = np.stack([place, np.concatenate(links) if links else every]).astype("<u4")
    return {"run": number, "docs": docs, "keys": _packed(keys), "links": zstandard.compress(body.tobytes(), 1), "parts": parts}


DOC = [("doc_id", "long"), ("n_a", "long"), ("n_b", "long"), ("n_groups", "long"), ("n_links", "long"),
       ("groups_sha256", "string"), ("n_pairs", "long")]
RUN = (f"run long, docs array<struct<{', '.join(f'{n}: {t}' for n, t in DOC)}>>, keys binary, links binary, "
       "parts array<struct<slice: int, pairs: binary>>")
RUN_TYPE = pa.schema([
    ("run", pa.int64()), ("docs", pa.list_(pa.struct([(n, pa.string() if t == "string" else pa.int64()) for n, t in DOC]))),
    ("keys", pa.binary()), ("links", pa.binary()), ("parts", pa.list_(pa.struct([("slice", pa.int32()), ("pairs", pa.binary())])))])


def _runs(first: str, second: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, names = _Aligner(first, second), [n for n, _ in DOC]
        number, size, state = TaskContext.get().partitionId() << 32, 0, ([], [], [])

        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS):
                part = batch.slice(at, TEXTS).to_pydict()
                counts, digests, n_pairs, linked, times = aligner.align(part["text"])
                docs, pairs, links = state
                docs += [dict(zip(names, row)) for row in zip(part["doc_id"], *counts.T.tolist(), digests, n_pairs.tolist())]
                pairs.append(linked)
                links.append(times)
                size += sum(map(len, part["text"]))
                if size >= RUN_BYTES:
                    yield pa.RecordBatch.from_pylist([_run_row(number, *state)], RUN_TYPE)
                    number, size, state = number + 1, 0, ([], [], [])
        if state[0]:
            yield pa.RecordBatch.from_pylist([_run_row(number, *state)], RUN_TYPE)

    return run


def _merge(table: pa.Table) -> pa.Table:
    """Merge the sorted parts of one slice: each pair once, with its counts added up."""
    runs = (zip(*_unpacked(data).tolist()) for data in table.column("pairs").to_pylist())
    merged = [(pair, sum(n for _, n in same)) for pair, same in groupby(heapq.merge(*runs), itemgetter(0))]
    return pa.table({"slice": table.column("slice")[:1], "block": table.column("block")[:1],
                     "pairs": [_packed(*np.array(merged, np.int64).T)]})


def _answer(totals: pa.Table, runs: pa.Table) -> pa.Table:
    """For each run's part of a slice, its pairs with their counts and whether they lead for their first id."""
    if not runs.num_rows:
        return pa.table({"run": pa.array([], pa.int64()), "answer": pa.array([], pa.binary())})
    pairs, counts = _unpacked(totals.column("pairs")[0].as_py())
    starts = np.flatnonzero(np.diff(pairs // SIDE, prepend=-1))
    leads = counts == np.repeat(np.maximum.reduceat(counts, starts), np.diff(starts, append=len(pairs)))
    out = []
    for data in runs.column("pairs").to_pylist():
        own = _unpacked(data)[0]
        at = np.searchsorted(pairs, own)
        out.append(_packed(own, counts[at], leads[at]))
    return pa.table({"run": runs.column("run"), "answer": out})


def _give_back(runs: pa.Table, answers: pa.Table) -> pa.Table:
    """Add up the counts of each document's links."""
    out = []
    for run in runs.to_pylist():
        keys = _unpacked(run["keys"], 1)[0]
        counts, leads = np.zeros((2, len(keys)), np.int64)
        for data in answers.column("answer").to_pylist():
            pairs, n, best = _unpacked(data, 3)
            at = np.searchsorted(keys, pairs)
            counts[at], leads[at] = n, best
        place, times = np.frombuffer(zstandard.decompress(run["links"]), "<u4").reshape(2, -1).astype(np.int64)
        n_best, total = (np.append(0, np.cumsum(times * values[place])) for values in (leads, counts))
        at = 0
        for doc in run["docs"]:
            end = at + doc.pop("n_pairs")
            out.append(doc | {"n_best": int(n_best[end] - n_best[at]), "count_sum": int(total[end] - total[at])})
            at = end
    names = [n for n, _ in DOC[:-1]] + ["n_best", "count_sum"]
    return pa.Table.from_pylist(out, pa.schema([(n, pa.string() if n == "groups_sha256" else pa.int64()) for n in names]))


def aligned_tokens(docs: DataFrame, first: str, second: str) -> DataFrame:
    """Link the tokens of two tokenizers in every text (doc_id and text) and count the linked pairs.

    ``first`` is a byte-level file of the ``tokenizers`` library, ``second`` a
    ``sentencepiece`` model.  Returns doc_id, n_a and n_b (tokens), n_groups, n_links
    (linked token occurrences), n_best (links whose pair counts as many documents as any
    pair of its first id), count_sum (documents that hold the link's pair, over all
    links) and groups_sha256 (digest of ``written_groups``).  NULL and empty texts, and
    texts that a tokenizer doesn't give back byte by byte, have no tokens: zeros and ''.
    Repeated rows count as documents of their own.
    """
    texts = ids_and_text(docs)
    runs = materialise(texts.mapInArrow(_runs(first, second), RUN), "token-runs")
    blocks = max(1, -(-runs.count() // MERGED_RUNS))
    parts = (runs.select("run", F.inline("parts"))
             .withColumn("block", F.pmod(F.xxhash64("run"), F.lit(blocks)).cast("int")))
    merged, left = parts.select("slice", "block", "pairs"), blocks
    while True:
        merged = materialise(merged.groupBy("slice", "block").applyInArrow(
            _merge, "slice int, block int, pairs binary"), "token-pairs")
        if left == 1:
            break
        left = -(-left // MERGED_RUNS)
        merged = merged.withColumn("block", F.pmod("block", F.lit(left)))
    spread = merged.select("slice", "pairs", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    answers = materialise(spread.groupBy("slice", "block").cogroup(parts.groupBy("slice", "block"))
                          .applyInArrow(_answer, "run long, answer binary"), "token-counts")
    return (runs.select("run", "docs", "keys", "links").groupBy("run").cogroup(answers.groupBy("run"))
            .applyInArrow(_give_back, ", ".join(f"{n} {t}" for n, t in DOC[:-1]) + ", n_best long, count_sum long")
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"))


def aligned_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """The whole corpus under a byte-level and a piece vocabulary, from the folder in TOKENIZER_DIR."""
    where = os.environ["TOKENIZER_DIR"]
    return aligned_tokens(read(spark, folder, "documents"), os.path.join(where, "byte_bpe_50k.json"),
                          os.path.join(where, "piece_bpe_32k.model"))


ship_by_value(__name__)
