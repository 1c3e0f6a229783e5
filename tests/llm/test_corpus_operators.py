"""Corpus operators against brute force, round trips and worked cases on small made-up texts."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import string
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken

from impcast.llm import (
    bpe, components, counting, exact_dedup, fingerprints, fuse_filter, language_model, license_scan, line_dedup, mixing,
    ngram_join, quality, substring_dedup,
)
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, source string, digest string, copies int"
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def _texts() -> list[str | None]:
    """Made-up texts: copies, near copies, repeats, odd characters, empty, null and long ones."""
    draw = random.Random(5)
    word = lambda: "".join(draw.choice(["an", "the", "Ou", "é", "ti", "漢", "re"]) for _ in range(draw.randint(1, 4)))
    base = [" ".join(word() for _ in range(draw.randint(1, 150))) for _ in range(25)]
    near = [f"{x} {word()}" for x in base[:12]]
    passage = " ".join(word() for _ in range(60))
    shared = [f"{word()} {word()}\n{passage}\n{x}" for x in base[12:18]]
    return [*base, *base[:6], base[0].upper(), *near, *shared, None, "", " \n\t", "a", "x " * 400, "ab" * 3000, base[3]]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 7, x, [None, "a", "b"][i % 3] if i % 5 else "a", "own", i) for i, x in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def plain(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def test_exact_duplicates(docs, plain):
    groups = {}
    for i, x in plain.items():
        groups.setdefault(x.translate(LOWER), []).append(i)
    wanted = {i: (max(ids), len(ids), hashlib.sha256(x.encode()).hexdigest()) for x, ids in groups.items() for i in ids}
    found = exact_dedup.duplicate_groups(docs).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.text_sha256) for r in found} == wanted
    kept = exact_dedup.drop_duplicates(docs.unionByName(docs))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(max(ids) for ids in groups.values())


def test_fuse_filter_knows_its_keys():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 63, 50_000).astype(np.uint64))
    for part in (keys[:0], keys[:1], keys[:7], keys):
        blob = fuse_filter.build_filter(part)
        assert fuse_filter.may_contain(blob, part).all()
    assert fuse_filter.may_contain(blob, keys + np.uint64(1 << 63)).mean() < 0.01


@pytest.mark.parametrize(("n", "percent"), [(4, 85), (5, 80)])
def test_similar_groups(docs, plain, n, percent):
    sets, root = {}, {i: i for i in plain}
    for i, x in plain.items():
        w = [v for v in x.translate(LOWER).replace("\t", " ").replace("\n", " ").split(" ") if v]
        sets[i] = {tuple(w[k : k + n]) for k in range(max(1, len(w) - n + 1))} if w else set()
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    found = ngram_join.similar_groups(docs, n, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), root[i]) for i in sets}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101)], "a long, b long")
    found = {r.node: r.root for r in components.connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(1, 61)}, 101: 100}


def test_repeated_strings(docs, plain, monkeypatch):
    monkeypatch.setattr(substring_dedup, "SHARD_BYTES", 5000)
    data = {i: x.encode() for i, x in plain.items()}
    times = Counter(b[i : i + 200] for b in data.values() for i in range(len(b) - 199))
    for r in substring_dedup.remove_repeats(docs).collect():
        own = data[r.doc_id]
        gone = {k for i in range(len(own) - 199) if times[own[i : i + 200]] > 1 for k in range(i, i + 200)}
        assert bytes(r.kept) == bytes(x for i, x in enumerate(own) if i not in gone)
        assert sum(s.end - s.start for s in r.removed) == len(gone)


def test_language_model(docs, plain, monkeypatch):
    """Against a model of plain dictionaries that looks back two words."""
    monkeypatch.setattr(language_model, "SHARD_BYTES", 3000)
    tokens = {i: [*x.translate(LOWER).split(), None] for i, x in plain.items()}
    learned = [x for i, x in tokens.items() if zlib.crc32(str(i).encode()) % 10]
    known = Counter(w for x in learned for w in x)
    pairs = Counter(p for x in learned for p in zip([None, *x], x))
    often = lambda a, b, c: pairs[a, b] > 1 and pairs[b, c] > 1
    triples = Counter(t for x in learned for t in zip([None, *x], x, x[1:]) if often(*t))
    begun = Counter()
    for (a, b, _), n in triples.items():
        begun[a, b] += n
    letters = np.ones((256, 256))
    for w, n in known.items():
        spelt = f" {w or ''} ".encode()
        for a, b in zip(spelt, spelt[1:]):
            letters[a, b] += n
    letters /= letters.sum(1, keepdims=True)
    total = sum(known.values())

    def chance(a, b, w):
        if known[w]:
            p = max(known[w] - 0.5, 0.5) / total
        else:
            spelt = f" {w} ".encode()
            share = len(known) * np.prod([letters[x] for x in zip(spelt, spelt[1:])])
            p = 0.5 / total * share / (1 + share)
        if known[b]:
            p = 0.3 * pairs[b, w] / known[b] + 0.7 * p
        return 0.3 * triples[a, b, w] / begun[a, b] + 0.7 * p if a != "start" and begun[a, b] else p

    assert triples
    for r in language_model.score_texts(docs, pair_times=2).collect():
        own = tokens[r.doc_id]
        base = sum(np.log10((known[w] + 0.1) / (total + 0.1 * (len(known) + 1))) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in known for w in own), total)
        assert r.base_score == pytest.approx(base)
        assert r.score == pytest.approx(sum(np.log10(chance(*t)) for t in zip(["start", None, *own], [None, *own], own)))


def test_only_buckets_with_keys_are_sent():
    keys = np.unique(np.random.default_rng(2).integers(0, 1 << 63, 500).astype(np.uint64))
    for buckets in (1, 40, 10**6):
        asked = counting.ask(3, keys, np.ones(len(keys)), buckets)
        assert asked.num_rows <= min(buckets, len(keys))
        assert np.array_equal(np.concatenate([counting.unpack_keys(x) for x in asked["keys"]]), keys)


def test_unknown_words_are_less_likely_than_rare_ones(spark):
    """Made-up texts: one rare word and three unknown ones, from likely to unlikely letters."""
    held_out = [i for i in range(1000, 1100) if zlib.crc32(str(i).encode()) % 10 == 0][:4]
    learned = [i for i in range(200) if zlib.crc32(str(i).encode()) % 10]
    rows = [(i, f"the bamo{i} tire") for i in learned]
    rows += zip(held_out, [f"bamo{learned[3]}", "bamo", "tirebamo", "zqxv"])
    found = {r.doc_id: r.score for r in language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    rare, *unknown = (found[i] for i in held_out)
    assert rare > unknown[0] > unknown[1] > unknown[2]


def test_mixing_reaches_its_targets(spark):
    rows = [(i, "a" if i < 6000 else "b" if i < 9000 else None, i % 90) for i in range(10_000)]
    drawn = mixing.draw_copies(spark.createDataFrame(rows, "doc_id long, source string, size long"))
    again = drawn.repartition(5)
    assert drawn.exceptAll(again).isEmpty()
    sums = drawn.groupBy("source").agg(
        F.sum(F.col("copies") * F.col("size")).alias("taken"), F.first("target").alias("target"), F.max("copies").alias("most")
    ).collect()
    assert sum(r.target for r in sums) == pytest.approx(sum(i % 90 for i in range(10_000)))
    for r in sums:
        assert r.taken == pytest.approx(r.target, rel=0.02) and r.most <= 3


def test_mix_keeps_columns(docs):
    assert mixing.mix_sources(docs).columns == docs.columns


def test_fingerprints(spark):
    word = lambda a, b: " ".join(f"w{i}" for i in range(a, b))
    pair = spark.createDataFrame([(word(0, 3000), word(1000, 4000), None)], "a string, b string, c string")
    a, b, c = (fingerprints.sketch(F.col(x)) for x in "abc")
    row = pair.select(
        fingerprints.resemblance(a, b), fingerprints.containment(a, b), fingerprints.distinct_shingles(a),
        fingerprints.resemblance(c, c), fingerprints.resemblance(a, c), fingerprints.decode(fingerprints.encode(a)) == a,
    ).first()
    assert row[0] == pytest.approx(0.5, abs=0.12) and row[1] == pytest.approx(2 / 3, abs=0.17)
    assert row[2] == pytest.approx(2996, rel=0.25) and row[3:] == (1.0, 0.0, True)


def test_encoding_matches_the_library(docs, plain):
    vocabulary = bpe.read_vocabulary()
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, vocabulary.splitlines())}
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    rows = bpe.decode_ids(bpe.encode_texts(docs, vocabulary, exact="exact"), vocabulary).collect()
    for r in rows:
        assert r.ids == library.encode_ordinary(plain[r.doc_id]) and r.decoded == plain[r.doc_id] and r.exact
    for r in bpe.token_digests(docs, vocabulary).collect():
        ids = library.encode_ordinary(plain[r.doc_id])
        assert r.n_tokens == len(ids) and r.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(plain[r.doc_id].encode()).hexdigest()
    # A character cut between two token lists comes whole with the later one.
    ids = bpe.codec(vocabulary).encode("漢字😀")
    assert "".join(bpe.codec(vocabulary).decode([i] for i in ids)) == "漢字😀"


def test_passages_go_and_short_lines_stay(spark):
    passage, notice = " ".join(f"word{i}" for i in range(55)), "All rights reserved."
    rows = [(1, f"{notice}\nfirst\n{passage}"), (2, f"{notice}\nother\n{passage.upper()}\nend"), (3, None), (4, "")]
    found = {r.doc_id: r for r in line_dedup.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1].text == rows[0][1] and not found[1].removed
    assert found[2].text == f"{notice}\nother\nend"
    [span] = found[2].removed
    assert rows[1][1][span.start : span.end] == f"{passage.upper()}\n"
    assert found[3].text is None and found[4].text == ""
    assert [rows[1][1][s.start : s.end] for s in found[2].repeated_lines] == [notice] and not found[1].repeated_lines


def test_passages_inside_longer_lines_go(spark):
    """Made-up texts that share runs of words, against brute force."""
    draw = random.Random(8)
    fresh = lambda n: [f"é{draw.randrange(10**9)}" for _ in range(n)]
    passage = fresh(70)
    own = [
        fresh(9) + passage + fresh(9), fresh(5) + passage[:45] + fresh(5), fresh(4) + passage[20:] + fresh(40), passage[:29] + fresh(3),
        passage, fresh(2) + passage[10:39] + fresh(2) + passage[35:66], (repeated := fresh(33)) + fresh(3) + repeated, ["x"] * 90,
    ]
    own += [own[2] + fresh(3), own[2][30:90]]
    seen, wanted = set(), {}
    for i, text in enumerate(own):
        runs, gone = [tuple(text[k : k + 30]) for k in range(len(text) - 29)], set()
        for k, run in enumerate(runs):
            if run in seen or runs.index(run) + 30 <= k:
                gone.update(range(k, k + 30))
        seen.update(runs)
        wanted[i] = [w for k, w in enumerate(text) if k not in gone]
    docs = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(own)], "doc_id long, text string").repartition(3)
    found = {r.doc_id: r for r in line_dedup.remove_repeated_passages(docs).collect()}
    assert {i: r.text.split() for i, r in found.items()} == wanted
    assert found[1].text == " ".join(own[1][:5] + own[1][-5:])


def test_license_notices(spark):
    text = "Début. Released under the MIT  License.\nText licensed under the moon. ALL RIGHTS RESERVED."
    found = license_scan.scan_licenses(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).collect()
    spans = {r.license: text.encode()[r.start : r.end].decode() for r in found}
    assert spans == {"MIT": "Released under the MIT  License.", "reserved": "ALL RIGHTS RESERVED."}


def test_every_license_is_told_apart(spark):
    names = sorted(license_scan.TEMPLATES)
    assert {"GPL-3.0-or-later", "LGPL-2.1-or-later", "MPL-2.0", "BSD-2-Clause-whole", "BSD-3-Clause-whole"} <= {*names}
    rows = [(i, f"Some code. {license_scan.TEMPLATES[x]} More code.") for i, x in enumerate(names)]
    found = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license, r.coverage) for r in found) == [(i, x, 1.0) for i, x in enumerate(names)]


def test_short_notices_with_a_changed_word(spark):
    """Made-up changes of each word of a short notice."""
    notice = "Released under the MIT License".split()
    rows = [(i, " ".join([*notice[:i], "other", *notice[i + 1 :]])) for i in range(5)] + [(5, "(All rights reserved)")]
    found = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.license, r.coverage) for r in found} == {**{i: ("MIT", 0.8) for i in range(5)}, 5: ("reserved", 1.0)}


def test_quality_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    scores = quality.document_quality(spark, folder).where("held_out")
    labels = quality.read_quality_labels(spark, folder).dropDuplicates(["doc_id"])
    hits = scores.join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col("label")).cast("int"))).first()[0]
    assert hits > 0.9


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    vocabulary = bpe.read_vocabulary()
    for result in (
        exact_dedup.duplicate_groups(none), exact_dedup.drop_duplicates(none), ngram_join.similar_groups(none),
        substring_dedup.remove_repeats(none), language_model.score_texts(none), mixing.mix_sources(none),
        bpe.encode_texts(none, vocabulary), line_dedup.remove_repeated_passages(none), license_scan.scan_licenses(none),
        fingerprints.with_next(none), quality.keep_good(none, spark.createDataFrame([], "doc_id long, label int")),
    ):
        assert result.count() == 0
