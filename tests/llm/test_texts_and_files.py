"""Toxicity, personal data, archives, packing and sharding on small made-up rows."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import packing, pii, sharding, toxicity, warc


def test_swaps_keep_group_names_neutral():
    # Made-up word sets in which a group is mentioned mostly in toxic rows.
    rng = random.Random(0)
    rows = [({"the", "idiot", "women"} if i % 4 == 0 else {"the", rng.choice(["house", "women" if i % 40 == 1 else "tree"])}, i % 4 == 0)
            for i in range(800)]
    sets, toxic = [s for s, _ in rows], np.array([float(t) for _, t in rows])
    vocabulary = ["idiot", "the", "house", "tree", "women", "men", "people", "boys", "girls"]
    plain = toxicity.fit_words(sets, toxic, vocabulary, fairness=0.0)
    fair = toxicity.fit_words(sets, toxic, vocabulary, fairness=3.0)
    gap = [m.weights["women"] - m.weights["people"] for m in (plain, fair)]
    assert gap[0] > 1 and abs(gap[1]) < 0.5 * gap[0]
    assert fair.score("the women") < plain.score("the women") and fair.score("the idiot") > 0.5
    assert fair.score(None) == fair.score("")


def test_toxicity_learns_from_what_is_there(spark):
    # Made-up labelled rows.
    docs = [(i, "you silly toad" if i % 5 == 0 else "a fine day %d" % i) for i in range(200)] + [(900, None), (901, "")]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(150)] + [(151, None)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(frame, labels)
    scores = {r["doc_id"]: r["s"] for r in frame.select("doc_id", toxicity.toxicity_score(model).alias("s")).collect()}
    assert all((scores[i] >= 0.3) == (i % 5 == 0) for i in range(200)) and 0 <= scores[900] == scores[901] < 0.3
    assert 0 < toxicity.fit_toxicity(frame, labels.limit(0)).score("any") < 1


def test_toxicity_knows_stems_by_their_beginnings(spark):
    # Made-up rows: an invented insult that hardly ever has the same ending twice.
    rng = random.Random(3)
    calm = ["river", "stone", "garden", "window", "letter", "market"]
    texts = [" ".join(rng.choices(calm, k=30) + ["grobian" + "".join(rng.choices("aeioulnrst", k=5))] * (i % 4 == 0))
             for i in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    assert all((model.score(texts[i]) >= 0.3) == (i % 4 == 0) for i in range(300, 400))
    assert toxicity.features("Musicians, music") == {"musicians", "music", "music-", "musicia-"}
    assert "commo-" not in toxicity.features("commoner " + "day " * 200)


# Made-up personal data.
PII = ["mail ann.lee@mail.example.org or ann.lee@host", "1.2.3.4 and 1.2.3.400 and 1.2.3.4.5.6.7.8", "card 4111 1111-1111 1111, 4111111111111112",
       "+1 (017) 555-7713 then 1.017.555.7713", None, "", "a@@b.c @x.y ü é@x.org", "1" * 5000 + " " + "a" * 5000 + "@"]


def test_personal_data_patterns_and_spread(spark):
    docs = spark.createDataFrame(list(enumerate(PII)), "doc_id long, text string")
    spans = {r["doc_id"]: r["spans"] for r in pii.personal_data(docs).collect()}
    base = {i: [(pii.KINDS[s["kind"]], PII[i][s["start"]:s["end"]]) for s in x if s["base"]] for i, x in spans.items()}
    assert base == {0: [("email", "ann.lee@mail.example.org")], 1: [("ip", "1.2.3.4"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8")],
                    2: [("card", "4111 1111-1111 1111")], 3: [("phone", "+1 (017) 555-7713")], 4: [], 5: [], 6: [], 7: []}


def test_labels_travel_along_skip_edges():
    kinds = len(pii.KINDS) + 1
    field = pii.SkipChainField(np.zeros((len(pii.SHAPES), kinds)), np.zeros((kinds, kinds)), 4 * np.eye(kinds))
    sure = field.marginals(np.zeros(4, int), np.array([4, 0, 0, 0]), np.array([[0, 1], [1, 2], [2, 3]]), np.array([False, False, True]))
    assert sure[0].argmax() == 4 and np.allclose(sure[1:], 1 / kinds)
    tied = field.marginals(np.zeros(3, int), np.array([4, 0, 0]), np.array([[0, 1], [0, 2]]), np.array([False, True]))
    expected = np.exp([0, 0, 0, 0, 4.0])
    assert np.allclose(tied[2], expected / expected.sum(), atol=1e-3)


def test_archives_round_trip(spark, tmp_path):
    html = ["<p>ü%d</p>" % i * 30 for i in range(40)] + ["<p>same</p>" * 20] * 5 + ["tiny"] * 2 + [None, ""]
    pages = spark.createDataFrame([(i, None if i == 3 else f"http://x/{i}\r\nno: header", h) for i, h in enumerate(html)],
                                  "page_id long, url string, html string")
    rows = {r["page_id"]: r for r in warc.read_archives(warc.archive_pages(pages, f"file:{tmp_path}")).collect()}
    assert len(rows) == len(html)
    for i, text in enumerate(html):
        revisit = 41 <= i <= 44
        assert (rows[i]["record_type"], rows[i]["refers_to"]) == (("revisit", 40) if revisit else ("response", None))
        assert bytes(rows[i]["payload"]) == (b"" if revisit else (text or "").encode())
        assert rows[i]["payload_bytes"] == len((text or "").encode())


def test_damaged_archives_are_refused(tmp_path):
    path = f"{tmp_path}/a.warc.zst"
    headers = {"WARC-Type": "metadata", "WARC-Record-ID": "<urn:a>", "WARC-Date": "2020-01-01T00:00:00Z"}
    warc.write_archive(path, iter([warc.record(headers, b"abc"), warc.record(headers, b"")]))
    assert [payload for _, payload in warc.read_archive(path, chunk=7)] == [b"abc", b""]
    data = open(path, "rb").read()
    for damaged in (data[:-3], data[8:]):
        with open(path, "wb") as file:
            file.write(damaged)
        with pytest.raises(ValueError):
            list(warc.read_archive(path))
    with pytest.raises(ValueError):
        warc.parse(warc.record(headers, b"abc").replace(b"abc", b"abcd"))


def test_packings_hold_every_piece_and_meet_the_optimum():
    for seed in range(40):
        rng = random.Random(seed)
        pieces = [rng.randint(1, 12) for _ in range(rng.randint(1, 9))]
        packed = packing.complete_bins(dict(Counter(pieces)), 12)
        held = Counter()
        for filling, n in packed:
            assert sum(length * k for length, k in filling) <= 12
            held.update({length: k * n for length, k in filling})
        assert held == Counter(pieces)

        def fewest(left, bins):
            if not left:
                return len(bins)
            tried = {b: i for i, b in enumerate(bins) if b >= left[0]}
            ways = [fewest(left[1:], [*bins[:i], b - left[0], *bins[i + 1:]]) for b, i in tried.items()]
            return min([*ways, fewest(left[1:], [*bins, 12 - left[0]])]) if len(bins) < 9 else min(ways, default=99)

        assert sum(n for _, n in packed) == fewest(sorted(pieces, reverse=True), [])


def test_documents_pack_without_gaps(spark):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder = Tokenizer.from_file(file)
    texts = ["Don't stop, ÉTÉ 2024!", None, "", "naïve words and\ttabs", "long text " * 900, "<|endoftext|> inside"] + ["same"] * 30
    rows = packing.pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), file, 512).collect()
    for i, text in enumerate(texts):
        ids = [*encoder.encode(text or "", add_special_tokens=False).ids, 0]
        own = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["piece"])
        assert [(r["start"], r["length"]) for r in own] == [(a, min(512, len(ids) - a)) for a in range(0, len(ids), 512)]
        assert [r["ids_crc32"] for r in own] == [zlib.crc32(np.array(ids[a:a + 512], "<u4").tobytes()) for a in range(0, len(ids), 512)]
    for sequence in {r["sequence_id"] for r in rows}:
        own = sorted((r["offset"], r["length"]) for r in rows if r["sequence_id"] == sequence)
        assert [a for a, _ in own] == np.cumsum([0, *(n for _, n in own)])[:-1].tolist() and sum(own[-1]) <= 512
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string"), file).count() == 0


def test_shards_follow_weights_and_only_the_new_one_takes_rows(spark):
    docs = spark.range(20000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 7 > 0, "é").alias("text"))
    rows = sharding.shard_documents(docs, [1, 2, 0, 1]).collect()
    sizes = Counter(r["shard"] for r in rows)
    assert sizes.keys() == {0, 1, 3} and abs(sizes[1] / len(rows) - 0.5) < 0.02
    assert all(r["grown_shard"] in (r["shard"], 4) for r in rows) and 0.15 < np.mean([r["grown_shard"] == 4 for r in rows]) < 0.25
    for shard, n in sizes.items():
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(n))
    assert {(r["size"], r["text_crc32"]) for r in rows} == {(18, zlib.crc32("é".encode())), (16, 0)}
    with pytest.raises(ValueError):
        sharding.shard_documents(docs, [])


def test_archives_are_read_by_several_tasks_and_repeated_rows_return(spark, tmp_path):
    rows = [(i, f"u{i}", f"page {i % 50} " * 30) for i in range(120)] + [(60, "u60", "page 10 " * 30)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    settings = {"spark.sql.shuffle.partitions": "12", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        archives = warc.archive_pages(pages, str(tmp_path))
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert archives.where("records > 0").count() == 12
    read = warc.read_archives(archives)
    assert read.select(F.spark_partition_id()).distinct().count() > 6
    got = sorted((r["page_id"], r["record_type"], r["refers_to"]) for r in read.collect())
    assert got == sorted((i, "response", None) if i < 50 else (i, "revisit", i % 50) for i, _, _ in rows)


def test_search_improves_on_best_fit():
    counts = {44: 2, 24: 3, 22: 1, 21: 2, 17: 2, 8: 3, 6: 2}
    fewest = sum(n for _, n in packing.complete_bins(counts, 61))
    assert fewest <= sum(n for _, n in packing.best_fit(counts, 61))
    ways = list(packing.fillings_around(44, counts, 61, 3))
    assert ways[0] == (0, ((44, 1), (17, 1))) and all(61 - sum(x * n for x, n in f) == w for w, f in ways)
