"""Near-duplicate, passage, line and benchmark operators against brute force on small made-up rows."""

from __future__ import annotations

import random

import numpy as np
import pytest

import corpus_pipeline
from ledgerlens.llm import chunks, leaks, lines, vectors
from ledgerlens.llm.components import connected_components
from ledgerlens.llm.minhash import near_duplicates
from ledgerlens.llm.small_world import SmallWorld

DOCS = "doc_id long, text string, lang string"


def prose(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(n)]


def components(ids, links):
    low = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if low[a] != low[b]:
                low[a] = low[b] = min(low[a], low[b])
                changed = True
    return low


def test_components_of_paths_stars_and_rings(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 160)] + [(200, 201), (201, 202), (202, 200), (5, 5)]
    random.Random(1).shuffle(links)
    rows = connected_components(spark.createDataFrame([*links, (None, 7)], "a long, b long")).collect()
    expected = components({i for link in links for i in link}, links)
    assert {r["node"]: r["component_id"] for r in rows} == expected and len(rows) == len(expected)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicates_equal_brute_force(spark):
    base = prose(1, 120)
    texts = [" ".join(base)] * 3 + [" ".join(prose(i, 60)) for i in range(10)]
    for seed in range(700):  # a group of near copies that doesn't fit one block, not all of them linked
        words, rng = list(base), random.Random(seed)
        for _ in range(seed % 5):
            words[rng.randrange(len(words))] = "changed%d" % seed
        texts.append(" ".join(words))
    texts += [None, "", " \n\t ", "one two", "One  TWO", "É a", "é a", "word " * 5000]
    rows = near_duplicates(spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], DOCS)).collect()
    sets = {}
    for i, text in enumerate(texts):
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    links = [(a, b) for a in sets for b in range(a) if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    assert {r["doc_id"]: r["component_id"] for r in rows} == components(sets, links)
    assert {r["doc_id"]: r["n_shingles"] for r in rows} == {i: len(s) for i, s in sets.items()}
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in rows)


def test_training_data_keeps_one_of_two_texts_with_similarity_082(spark):
    words = prose(1, 105)
    changed = ["changed" if i in (30, 70) else w for i, w in enumerate(words)]  # 91 of 111 shingles are shared
    docs = spark.createDataFrame([(1, " ".join(words), "en"), (2, " ".join(changed), "en"), (3, " ".join(prose(2, 90)), "en")], DOCS)
    left = corpus_pipeline.without_near_duplicates(spark, docs, "")
    assert {r["doc_id"] for r in left.collect()} == {1, 3} and left.columns == docs.columns


def test_repeated_passages_go_wherever_they_stand(spark):
    passage = " ".join(prose(5, 70))
    texts = [" ".join(prose(i, 80)) for i in range(10, 14)]
    texts = [texts[0] + " " + passage, "x " + passage + " " + texts[1], texts[2], passage, None, "", "ü" * 3000]
    rows = chunks.drop_repeated_passages(spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], DOCS)).collect()
    left = {r["doc_id"]: r for r in rows}
    assert len(left) == len(texts) and left[0]["text"] == texts[0] and left[2]["text"] == texts[2]
    assert left[1]["text"].endswith(texts[1].split(passage)[1][1:]) and left[1]["removed_bytes"] > 0.6 * len(passage)
    assert left[3]["removed_bytes"] > 0.6 * len(passage) and left[4]["text"] == left[5]["text"] == ""
    for i, text in enumerate(texts):
        data = (text or "").encode()
        assert left[i]["removed_bytes"] == sum(r["end"] - r["start"] for r in left[i]["removed"]) <= len(data)


def test_chunks_cover_the_text_and_survive_insertions():
    text = " ".join(prose(3, 2000)).encode()
    ends = chunks.chunk_ends(text)
    assert ends[-1] == len(text) and ends == sorted(set(ends))
    pieces = lambda data: {data[a:b] for a, b in zip([0, *chunks.chunk_ends(data)], chunks.chunk_ends(data))}
    assert len(pieces(b"inserted " + text) & pieces(text)) > 0.95 * len(ends)
    assert chunks.chunk_ends(b"") == []
    for end in chunks.chunk_ends("日本語".encode() * 400)[:-1]:
        assert end % 3 == 0
    for n in range(1, 700):
        assert chunks.chunk_ends(b"x" * n + "語".encode())[-1] == n + 3


def test_later_runs_of_lines_go(spark):
    long_line, other = " ".join(prose(1, 20)), " ".join(prose(2, 20))
    rows = [(1, f"first\n{long_line}\nshort\n{other}", "en"), (2, f"own words here\n{long_line.upper()}\nshort\n{other}\nlast", "en"),
            (3, long_line, "en"), (4, None, None), (5, "", "en"), (6, "short\nshort", "en"), (7, f"{other} b\n{other} b\nend", "en")]
    docs = spark.createDataFrame(rows, DOCS)
    left = {r["doc_id"]: r["text"] for r in lines.drop_repeated_lines(docs).collect()}
    assert left == {1: rows[0][1], 2: "own words here\nlast", 4: None, 5: "", 6: "short\nshort", 7: f"{other} b\nend"}
    assert lines.drop_repeated_lines(docs).columns == docs.columns
    assert lines.drop_repeated_lines(docs.limit(0)).count() == 0


def test_repeated_runs_of_common_short_lines_equal_brute_force(spark):
    rng, pool = random.Random(4), [" ".join(prose(i, 3)) for i in range(12)] + ["", " ".join(prose(50, 9))]
    texts = [rng.choices(pool, [1 / (i + 1) for i in range(len(pool))], k=rng.randint(1, 25)) for _ in range(120)]
    seen, expected = set(), set()
    for doc_id, text in enumerate(texts):
        for start in range(len(text)):
            runs = [(end, tuple(text[start:end])) for end in range(start + 1, len(text) + 1)
                    if sum(len(x.split()) for x in text[start:end]) >= 8]
            expected.update((doc_id, i) for end, run in runs if run in seen for i in range(start, end))
            seen.update(run for _, run in runs)
    docs = spark.createDataFrame([(i, "\n".join(t), "en") for i, t in enumerate(texts)], DOCS)
    found = [(r["doc_id"], i) for r in lines.repeated_runs(docs).collect() for i in range(r["start"], r["end"])]
    assert set(found) == expected and len(found) == len(expected)


def test_leaks_survive_substitutions(spark):
    item, short = prose(1, 40), prose(2, 6)
    changed = ["other" if i in (9, 22, 31) else w for i, w in enumerate(item)]
    rows = [(1, " ".join(prose(3, 50) + item + prose(4, 50)), "en"), (2, " ".join(prose(5, 50) + changed), "en"),
            (3, " ".join(prose(6, 200)), "en"), (4, " ".join(prose(7, 9) + short), "en"), (5, None, "en"), (6, " ".join(item[:6]), "en")]
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(short)), (3, None), (4, "a b")], "item_id long, text string")
    docs = spark.createDataFrame(rows, DOCS)
    found = {(r["doc_id"], r["item_id"]): r for r in leaks.benchmark_leaks(docs, benchmark).collect()}
    assert found.keys() == {(1, 1), (2, 1), (4, 2)}
    assert (found[1, 1]["start"], found[1, 1]["end"], found[2, 1]["equal_words"]) == (50, 90, 37)
    assert {r["doc_id"] for r in leaks.drop_leaked(docs, benchmark).collect()} == {3, 5, 6}
    assert leaks.drop_leaked(docs, benchmark.limit(0)).count() == len(rows)


def test_leaks_of_short_items_survive_a_substitution_anywhere(spark):
    items = {11: prose(11, 11), 12: prose(12, 12), 40: prose(40, 40)}
    texts = [(n, [*items[n][:i], "other", *items[n][i + 1:]]) for n in (11, 12) for i in range(n)]
    texts += [(40, items[40][:10]), (40, items[40][17:27]), (40, items[40][29:])]
    docs = spark.createDataFrame([(i, " ".join(prose(100 + i, 20) + t + prose(200 + i, 20)), "en") for i, (_, t) in enumerate(texts)], DOCS)
    benchmark = spark.createDataFrame([(n, " ".join(words)) for n, words in items.items()], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in leaks.benchmark_leaks(docs, benchmark).collect()}
    assert found == {(i, n) for i, (n, _) in enumerate(texts)}


@pytest.mark.parametrize("size", [3000])
def test_vector_links_equal_brute_force(spark, size):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(size // 5, 16))
    made = centres[rng.integers(0, len(centres), size)] + rng.normal(size=(size, 16)) * rng.choice([0, 0.1, 0.3], size)[:, None]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0], [2.0, 4.0]]
    rows = [(i, v) for i, v in enumerate([*made.tolist(), *odd])]
    got = {r["vec_id"]: r for r in vectors.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = made / np.linalg.norm(made, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.95
    np.fill_diagonal(close, False)
    expected = close.sum(axis=1)
    found = np.array([got[i]["n_links"] for i in range(size)])
    assert (found <= expected).all() and found.sum() >= 0.98 * expected.sum() and len(got) == len(rows)
    low = components(range(size), np.argwhere(np.triu(close)).tolist())
    assert np.mean([got[i]["component_id"] == low[i] for i in range(size)]) > 0.95
    assert [got[size + i]["n_links"] for i in range(7)] == [0] * 5 + [1, 1]


def test_a_large_group_does_not_hide_missed_links_of_small_ones():
    rng = np.random.default_rng(0)
    made = rng.normal(size=(4000, 16))
    large = np.arange(4000) % 3 == 0
    made[large] = made[0] + 0.01 * made[large]

    class Narrow(SmallWorld):
        def search(self, queries, beam):
            near = queries @ self.vectors.T
            if beam < 128:  # reaches the large group only
                near[:, ~large] = -2
            ids = np.argsort(-near, axis=1)[:, :beam]
            return ids, np.take_along_axis(near, ids, 1)

    graph = Narrow((made / np.linalg.norm(made, axis=1, keepdims=True)).astype(np.float32), [])
    assert vectors.audited_beam(graph, 0.95) == 128


def test_texts_stitched_from_many_documents_stay_whole(spark):
    rng = random.Random(11)
    def text(n):
        return "".join(rng.choice("abcdefghij klmnop") for _ in range(n))
    sources = [text(600) for _ in range(40)]
    stitched = "".join(source[200:290] for source in sources)
    rows = [*enumerate(sources), (100, stitched), (101, "new " + sources[3] + " end"), (101, "new " + sources[3] + " end")]
    got = {}
    for r in chunks.drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        got.setdefault(r["doc_id"], []).append(r)
    assert got[100][0]["text"] == stitched
    assert len(got[101]) == 2 and got[101][0] == got[101][1]
    assert 400 < got[101][0]["removed_bytes"] <= 600
    assert sum(b - a for a, b in got[101][0]["removed"]) == got[101][0]["removed_bytes"]


def test_equal_stretches_choose_the_same_fingerprint():
    rng = random.Random(2)
    shared = [" ".join(rng.choice("abcde") for _ in range(3)) for _ in range(9)]
    chosen = []
    for before in (["one line"] * 4, ["", "other", "x y z a b c d e f"]):
        hashes, words = lines.line_hashes("\n".join([*before, *shared, *before]))
        starts, ends, keys = lines.stretches(hashes, words, 8)
        own = lines.fingerprints(hashes, words, starts, ends)
        assert ((starts <= own) & (own < ends) & (words[own] > 0)).all()
        chosen.append({(int(k), int(hashes[f]), int(f - a)) for k, f, a, b in zip(keys, own, starts, ends)
                       if len(before) <= a and b <= len(before) + len(shared)})
    assert chosen[0] == chosen[1] and chosen[0]


def test_small_shards_are_searched_through_their_graph(monkeypatch):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(50, 32))
    points = np.repeat(centres, 2, axis=0) + 0.02 * rng.normal(size=(100, 32))
    points = (points / np.linalg.norm(points, axis=1, keepdims=True)).astype(np.float32)
    graph = SmallWorld.build(points)
    searched = []
    search = SmallWorld.search
    monkeypatch.setattr(SmallWorld, "search", lambda self, q, beam: searched.append(len(q)) or search(self, q, beam))
    found = {(int(i), int(j)) for i, near in vectors.linked(graph, points, 0.95, vectors.audited_beam(graph, 0.95)) for j in near}
    true = {(int(i), int(j)) for i, j in np.argwhere(points @ points.T >= 0.95)}
    assert searched[-1] == 100 and found == true


def test_shards_travel_in_small_rows(spark, monkeypatch):
    monkeypatch.setattr(vectors, "PIECE_BYTES", 5000)
    written, materialise = {}, vectors.materialise
    monkeypatch.setattr(vectors, "materialise", lambda df, name: written.setdefault(name, materialise(df, name)))
    points = np.random.default_rng(5).normal(size=(500, 16)).repeat(2, axis=0) + 0.001 * np.arange(1000)[:, None] % 0.002
    rows = spark.createDataFrame(list(enumerate(points.tolist())), "vec_id long, embedding array<double>")
    assert {r["n_links"] for r in vectors.similar_vectors(rows).collect()} == {1}
    graphs = written["vector-graphs"]
    sizes = graphs.selectExpr(*[f"max(length({name})) AS {name}" for name, kind in graphs.dtypes if kind == "binary"]).first()
    assert 0 < max(sizes) <= 5000
