"""Token alignment against a plain Python version that keeps all pairs in memory."""

from __future__ import annotations

import os
from bisect import bisect_left
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq

from ledgerlens.llm import alignment

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def groups_of(text: str | None, sides) -> list[tuple[list[int], list[int]]]:
    whole = b" " + (text or "").encode()
    cut = []
    for encode, token_bytes in sides:
        ids, ends, end = encode([text or ""])[0], [], 0
        if not text or b"".join(token_bytes[i] for i in ids) != whole:
            return []
        for i in ids:
            end += len(token_bytes[i])
            ends.append(end)
        cut.append(list(zip(ids, ends)))
    shared = sorted({e for _, e in cut[0]} & {e for _, e in cut[1]})
    out = [([], []) for _ in shared]
    for place, side in enumerate(cut):
        for i, end in side:
            out[bisect_left(shared, end)][place].append(i)
    return out


def expected(rows: list[tuple[int, str | None]]) -> list[tuple]:
    sides = alignment.byte_level_encoder(FILES[0]), alignment.piece_encoder(FILES[1])
    grouped = [(doc_id, groups_of(text, sides)) for doc_id, text in rows]
    linked = [Counter((a, b) for left, right in groups for a in left for b in right) for _, groups in grouped]
    counts = Counter(pair for links in linked for pair in links)
    best: dict[int, int] = defaultdict(int)
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    out = []
    for (doc_id, groups), links in zip(grouped, linked):
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        out.append((doc_id, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), sum(links.values()),
                    sum(n for pair, n in links.items() if counts[pair] == best[pair[0]]),
                    sum(n * counts[pair] for pair, n in links.items()), sha256(text.encode()).hexdigest() if groups else ""))
    return sorted(out, key=repr)


def test_corpus_alignment_equals_counting_in_memory(spark, folder):
    rows = [(r["doc_id"], r["text"]) for r in pq.read_table(f"{folder}/documents.parquet").to_pylist()]
    assert sorted(map(tuple, alignment.aligned_corpus(spark, folder).collect()), key=repr) == expected(rows)


def test_odd_texts_and_many_small_runs(spark, monkeypatch):
    monkeypatch.setattr(alignment, "RUN_BYTES", 40)
    monkeypatch.setattr(alignment, "MERGED_RUNS", 3)
    texts = [None, "", " ", "  two  spaces ", "<|endoftext|> </s> <unk>", "naïve café 中文 🙂", "a▁b", "tab\tand\nline", "the cat " * 50,
             "\x00", "ﬁ ligature", *[f"the number {i} and the cat" for i in range(40)]]
    rows = [(i // 2 if i else None, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, run string")
    assert sorted(map(tuple, alignment.aligned_tokens(docs, *FILES).collect()), key=repr) == expected(rows)
    assert alignment.aligned_tokens(docs.limit(0), *FILES).count() == 0


def test_known_words_are_not_encoded_again():
    seen = []

    def encode(texts: list[str]) -> list[list[int]]:
        seen.extend(texts)
        return [list(text.encode()) for text in texts]

    run = alignment._word_encoder(encode, np.ones(256, int))
    texts = [" the cat sat", "  the\ncat é  sat ", " the cat sat", " "]
    for _ in range(2):
        assert run(texts) == [list(text.encode()) for text in texts]
    assert sum("cat" in text for text in seen) <= 2


def test_words_are_linked_once_however_often_they_come(monkeypatch):
    tokens, align = [], alignment.align
    monkeypatch.setattr(alignment, "align", lambda a, b, *ends: tokens.append(len(a)) or align(a, b, *ends))
    aligner = alignment._Aligner(*FILES)
    for _ in range(3):
        counts, _, n_pairs, linked, links = aligner.align(["the cat and the dog " * 20, "the dog", ""])
    assert sum(tokens) < 20 and counts[0, 0] >= 100 and counts[2].tolist() == [0, 0, 0, 0]
    assert links.sum() == counts[:, 3].sum() and len(linked) == n_pairs.sum()
