"""Pack tokenised documents into as few fixed-length sequences as possible.

Only the number of pieces of each length matters to the packing, so it is solved
on that histogram, which never has more entries than a sequence has tokens.  The
answer is a list of fillings with the number of sequences that use each; every
piece then finds its place from its length and its number among equal lengths.
"""

from __future__ import annotations

import os
import sys
import zlib
from array import array
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from itertools import islice
from types import ModuleType
from unicodedata import is_normalized

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.numbering import number_within
from ledgerlens.llm.tables import ids_and_text, materialise, read
from ledgerlens.session import ship_by_value

CACHED_WORDS = 800_000  # words whose ids a worker process remembers before it starts afresh
UNUSUAL_CASE = frozenset("İΣ")  # letters whose lower case depends on who asks
# Byte-level vocabularies write bytes without a visible Latin-1 character as the letters from 256 on.
_HIDDEN = [b for b in range(256) if b <= 32 or 127 <= b <= 160 or b == 173]
BYTE_LETTERS = {b: 256 + i for i, b in enumerate(_HIDDEN)}

Filling = tuple[tuple[int, int], ...]  # (length, pieces of that length), longest first


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[Filling, int]]:
    """Best-fit decreasing on a histogram: fillings and how many sequences use each."""
    groups: dict[int, list[tuple[Filling, int]]] = {}
    rooms: list[int] = []  # distinct free rooms, ascending

    def put(room: int, filling: Filling, n: int) -> None:
        if room not in groups:
            insort(rooms, room)
        groups.setdefault(room, []).append((filling, n))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                each = capacity // length
                whole, rest = divmod(left, each)
                if whole:
                    put(capacity - each * length, ((length, each),), whole)
                if rest:
                    put(capacity - rest * length, ((length, rest),), 1)
                break
            room = rooms[at]
            filling, n = groups[room].pop()
            if not groups[room]:
                del groups[room], rooms[at]
            each = room // length
            whole, rest = divmod(left, each)
            used = min(n, whole)
            left -= used * each
            if used:
                put(room - each * length, (*filling, (length, each)), used)
            if used < n and left:
                put(room - rest * length, (*filling, (length, rest)), 1)
                left, used = 0, used + 1
            if used < n:
                put(room, filling, n - used)
    return [entry for room in rooms for entry in groups[room]]


def fewest_possible(counts: dict[int, int], capacity: int) -> int:
    """A lower bound: pieces over half a sequence stay apart, and small ones fill only what those leave."""
    lengths = np.array(sorted(counts), np.int64)
    n = np.array([counts[x] for x in lengths.tolist()], np.int64)
    best = -(-int((lengths * n).sum()) // capacity)
    for least in [0, *lengths[lengths * 2 <= capacity].tolist()]:
        alone = lengths > capacity - least
        large = ~alone & (lengths * 2 > capacity)
        small = (lengths * 2 <= capacity) & (lengths >= least)
        room = int((n * (capacity - lengths))[large].sum())
        over = max(0, int((lengths * n)[small].sum()) - room)
        best = max(best, int(n[alone].sum() + n[large].sum()) - (-over // capacity))
    return best


def fillings_around(longest: int, counts: dict[int, int], capacity: int, most_waste: int) -> Iterator[tuple[int, Filling]]:
    """Every undominated way to complete a sequence that holds ``longest``, with its waste, least waste first.

    A way is dominated if a piece outside it could replace a smaller one, or
    join, without exceeding the sequence: the better way covers it.  ``most_waste``
    bounds the tokens left free.  The sums that shorter pieces can reach are kept
    as the bits of one number per length, so no way is begun that can't be ended.
    """
    room = capacity - longest
    lengths = sorted((x for x, n in counts.items() if n and x <= room), reverse=True)
    have = [counts[x] - (x == longest) for x in lengths]
    within = (1 << (room + 1)) - 1
    reached = [1]
    for length, n in zip(reversed(lengths), reversed(have)):
        sums, n, step = reached[-1], min(n, room // length), 1
        while n:
            step = min(step, n)
            sums |= sums << (step * length) & within
            n, step = n - step, step * 2
        reached.append(sums)
    reached.reverse()  # reached[i]: sums of pieces from lengths[i:]

    def ways(at: int, need: int, taken: Filling) -> Iterator[Filling]:
        if not need:
            yield taken
            return
        while at < len(lengths) and reached[at] >> need & 1:
            length, shorter = lengths[at], reached[at + 1]
            for n in range(min(have[at], need // length), 0, -1):
                if shorter >> (need - n * length) & 1:
                    more = ((longest, 1 + n),) if length == longest else (*taken, (length, n))
                    yield from ways(at + 1, need - n * length, more)
            at += 1

    def dominated(filling: Filling, waste: int) -> bool:
        used = dict(filling)
        free = {x for x in range(1, waste + 1) if counts.get(x, 0) > used.get(x, 0)}
        return bool(free) or any(counts.get(y + more, 0) > used.get(y + more, 0)
                                 for y in used if y != longest for more in range(1, waste + 1))

    for waste in range(min(most_waste, room) + 1):
        if reached[0] >> (room - waste) & 1:
            for filling in ways(0, room - waste, ((longest, 1),)):
                if not waste or not dominated(filling, waste):
                    yield waste, filling


def _choices(left: dict[int, int], capacity: int, spare: int) -> Iterator[tuple[Filling, int, int]]:
    """(filling, sequences filled so, tokens wasted): as many alike as there can be, then a single one."""
    for waste, filling in fillings_around(max(left), left, capacity, spare):
        times = min(left[length] // n for length, n in filling)
        if waste:
            times = min(times, spare // waste)
        yield filling, times, times * waste
        if times > 1:
            yield filling, 1, waste


def complete_bins(counts: dict[int, int], capacity: int, nodes: int = 4000) -> list[tuple[Filling, int]]:
    """Fewest sequences found by bin completion, with best-fit packings as incumbents.

    Depth first, sequences are completed around the longest piece left.  A filling
    may only waste what a packing with one sequence fewer than the best one can
    spare.  One histogram is changed on the way down and restored on the way up,
    and a node remembers only how many of its choices it has tried.  At each node
    best-fit finishes the packing for a new incumbent.  The search ends at the lower
    bound, when no choice is left, or after ``nodes`` nodes (finding the fewest is
    NP-hard) with the best packing so far, which always holds every piece.
    """
    best = best_fit(counts, capacity)
    fewest = sum(n for _, n in best)
    bound = fewest_possible(counts, capacity)
    total = sum(length * n for length, n in counts.items())
    left = {length: n for length, n in counts.items() if n}
    done: list[tuple[Filling, int, int]] = []
    tried = [0]  # for each node on the way down
    used = wasted = 0
    while tried and nodes and fewest > bound:
        spare = (fewest - 1) * capacity - total - wasted
        choice = next(islice(_choices(left, capacity, spare), tried[-1], None), None) if spare >= 0 and left else None
        if choice is None:
            tried.pop()
            if done:
                filling, times, waste = done.pop()
                used, wasted = used - times, wasted - waste
                for length, n in filling:
                    left[length] = left.get(length, 0) + n * times
            continue
        nodes -= 1
        tried[-1] += 1
        filling, times, waste = choice
        done.append(choice)
        used, wasted = used + times, wasted + waste
        for length, n in filling:
            left[length] -= n * times
            if not left[length]:
                del left[length]
        tried.append(0)
        tail = best_fit(left, capacity)
        if used + sum(n for _, n in tail) < fewest:
            fewest = used + sum(n for _, n in tail)
            best = [*((filling, times) for filling, times, _ in done), *tail]
    return best


def _places(packing: list[tuple[Filling, int]]) -> dict[int, np.ndarray]:
    """For each length, rows of (first number, sequences, first sequence, offset), ascending."""
    places: dict[int, list[tuple[int, int, int, int]]] = {}
    number: Counter = Counter()
    sequence = 0
    for filling, times in packing:
        offset = 0
        for length, n in filling:
            places.setdefault(length, []).append((number[length], times, sequence, offset))
            number[length] += n * times
            offset += n * length
        sequence += times
    return {length: np.array(rows, np.int64) for length, rows in places.items()}


class WordIds(dict):
    """Token ids of words, as little-endian unsigned 32-bit numbers, worked out when first asked for."""

    def __init__(self, rules: str):
        super().__init__()
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.rules, self.encoder = rules, Tokenizer.from_str(rules)
        self.model = self.encoder.model

    def __missing__(self, word: str) -> bytes:
        letters = word.rstrip(".,")
        if letters.isalpha() and is_normalized("NFC", letters) and UNUSUAL_CASE.isdisjoint(letters):
            # The rules would take such a word to the model as it is: skip them.
            plain = letters.lower()
            if not plain.isascii():
                plain = plain.encode().decode("latin-1").translate(BYTE_LETTERS)
            found = array("I", [t.id for t in self.model.tokenize(plain)]).tobytes()
            if len(letters) < len(word):
                found += self[word[len(letters):]]
        else:
            found = array("I", self.encoder.encode(word, add_special_tokens=False).ids).tobytes()
        self[word] = found
        return found


def _remembered(rules: str) -> WordIds:
    """The worker process's word ids, so that its next task needn't encode the same words again."""
    kept = vars(sys.modules.setdefault("_word_ids_of_this_worker", ModuleType("_word_ids_of_this_worker")))
    if "ids" not in kept or kept["ids"].rules != rules:
        kept["ids"] = WordIds(rules)
    return kept["ids"]


def tokenised_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int = 0) -> DataFrame:
    """Token ids of each text with ``end_id`` behind them, cut into pieces of at most ``capacity``.

    ``tokenizer`` is a byte-level file of the ``tokenizers`` library whose rules
    ignore case and never join letters with white space or punctuation, so words
    are encoded one by one and remembered.
    Returns doc_id, piece, start, length and ids_crc32 (of the ids as unsigned
    little-endian 32-bit numbers).  NULL and empty texts are the end id alone.
    """
    with open(tokenizer, encoding="utf-8") as file:
        rules = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _remembered(rules)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            out: list[tuple] = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                words = text.as_py().split()
                if len(known) > CACHED_WORDS:
                    known.clear()
                ids = b"".join([*map(known.__getitem__, words), end])
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    out.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(col, pa.int32() if i == 1 else pa.int64()) for i, col in enumerate(zip(*out))],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return ids_and_text(docs).mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add sequence_id and offset to a written table of pieces with ``doc_id``, ``piece`` and ``length``."""
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    if max(counts, default=0) > capacity or min(counts, default=1) < 1:
        raise ValueError(f"pieces must have 1 to {capacity} tokens")
    places = _places(complete_bins(counts, capacity))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        out = np.zeros((len(length), 2), np.int64)
        for size, at in length.groupby(length).indices.items():
            rows, mine = places[size], number.to_numpy()[at]
            first, times, sequence, offset = rows[np.searchsorted(rows[:, 0], mine, "right") - 1].T
            copy, step = np.divmod(mine - first, times)
            out[at] = np.stack([sequence + step, offset + copy * size], axis=1)
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    numbered = number_within(pieces, "length", ["doc_id", "piece"], "__number")
    return (numbered.withColumn("__place", place("length", "__number"))
            .select(*pieces.columns, "__place.sequence_id", "__place.offset"))


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = 2048) -> DataFrame:
    """Tokenise and pack documents; see ``tokenised_pieces`` and ``pack``.

    ``tokenizer`` defaults to word_bpe_49k.json in the folder that the
    environment variable TOKENIZER_DIR names.  An empty table packs into nothing.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(materialise(tokenised_pieces(docs, tokenizer, capacity), "token-pieces"), capacity)


def packed_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """The whole corpus in sequences of 2048 tokens."""
    return pack_documents(read(spark, folder, "documents"))


ship_by_value(__name__)
