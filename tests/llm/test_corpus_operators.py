"""Corpus operators against brute force, exact round trips and held-out labels, on small built tables."""

import hashlib
import os
import random
import zlib
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fundlake.llm import (byte_bpe, chat_perspectives, embedding_duplicates, language_id, language_model,
                          near_duplicates, packing, quality_classifier, quality_rules, sharding, small_world)
from fundlake.llm.recurrent_network import RARE, Network

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score double, shard int, text_key string"
LABELS = "doc_id long, quality int, toxic int"


def _texts() -> list[str | None]:
    """Invented texts: prose, shouted junk, copies, near copies and odd rows."""
    draw = random.Random(4)
    words = ["".join(draw.choice("aeiou") + draw.choice("lmnrst") for _ in range(draw.randint(1, 3))) for _ in range(400)]
    prose = [" ".join(draw.choice(words) for _ in range(draw.randint(30, 200))) + "." for _ in range(60)]
    junk = [" ".join(draw.choice(words).upper() + "!!" for _ in range(60)) for _ in range(30)]
    near = [x.replace(x.split(" ")[10], "changed", 1) for x in prose[:10]]
    return prose + junk + prose[:10] + near + [None, "", " \n ", "one", "one", "été 漢字 <|endoftext|>", "long " * 5000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "xx" if t and t.isupper() else "yy", None, None, 1.0, 7, "k") for i, t in enumerate(_texts())]
    return spark.createDataFrame([*rows, rows[0], (None, "no id", None, None, None, None, None, None)], DOCS)


@pytest.fixture(scope="module")
def labels(spark):
    rows = [(i, 0 if 60 <= i < 90 else 1, 0) for i in range(90)]
    return spark.createDataFrame([*rows, rows[3], (5, None, None), (None, 1, 0), (9999, 1, 1)], LABELS)


def test_quality_classifier_separates_held_out_texts(docs, labels):
    found = {r.doc_id: r for r in quality_classifier.score_documents(docs, labels).collect()}
    for i in range(90):
        if found[i].held_out:
            assert found[i].predicted == (not 60 <= i < 90)
    kept = quality_classifier.accepted(docs, labels)
    assert kept.columns == docs.columns


def test_quality_rules_count_words_and_repeats(docs, labels):
    found = {r.doc_id: r for r in quality_rules.judge_documents(docs, labels).collect()}
    texts = _texts()
    for i, text in enumerate(texts):
        words = (text or "").split()
        windows: dict[tuple, list[int]] = {}
        for k in range(len(words) - 7):
            windows.setdefault(tuple(words[k:k + 8]), []).append(k)
        repeated = {j for at in windows.values() if len(at) > 1 for k in at for j in range(k, k + 8)}
        assert (found[i].n_words, found[i].n_repeat_words) == (len(words), len(repeated))
    assert found[0].kept and not found[60].kept


def test_every_trusted_text_counts(spark, docs, labels):
    """The trusted counts are those of all texts labelled good, made here one by one."""
    s, texts = quality_rules.Settings(prior=1.0), _texts()
    good, raw = np.zeros(1 << s.bits), np.ones(1 << s.bits)
    trusted = {r.doc_id for r in labels.collect() if r.quality == 1 and r.doc_id is not None and r.doc_id != 5} | {5}
    for i, text in [*enumerate(texts), (0, texts[0]), (None, "no id")]:
        ids = quality_rules.quality_features([(text or "").encode()], s.bits)[0]
        np.add.at(raw, ids, 1)
        if i in trusted:
            np.add.at(good, ids, 1)
    raw /= raw.sum()
    assert np.allclose(quality_rules.fit(docs, labels, s), np.log((good + raw) / (good.sum() + 1) / raw), atol=1e-4)


def test_languages(docs):
    found = {r.doc_id: r for r in language_id.identify(docs).collect()}
    assert all(found[i].lang_pred == ("xx" if 60 <= i < 90 else "yy") for i in range(90))
    assert found[110].lang_pred == found[111].lang_pred == "und"


def test_every_language_is_learned(spark):
    rows = [(i, f"text number {i}", f"l{i % 230:03}") for i in range(2300)]  # invented languages
    net = language_id.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"), language_id.Settings(updates=1, draws=1))
    assert net.languages == [f"l{k:03}" for k in range(230)]


def test_language_model_learns_from_texts_outside_its_first_sample(spark):
    # Invented texts: in all of them, each word fixes the next.
    rows = [(i, " ".join(f"w{(i + k) % 50}" for k in range(200))) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = language_model.score_documents(docs, language_model.Settings(first_texts=0, together=4096, rate=0.01)).where("held_out").collect()
    assert all(r.score > 0.9 * r.base_score for r in found)


def test_texts_score_the_same_beside_others_and_alone():
    draw, end = np.random.default_rng(2), 5
    network = Network.start(end, np.ones(RARE + 1))
    texts = [np.append(draw.integers(6, RARE + 1, n), end) for n in [*draw.integers(0, 300, 600), 9000]]
    offsets = np.cumsum([0, *map(len, texts)])
    together = network.log_likelihoods(np.concatenate(texts), offsets)
    alone = [network.log_likelihoods(x, np.array([0, len(x)]))[0] for x in texts]
    np.testing.assert_allclose(together, alone, rtol=1e-5)


def test_vocabulary_finds_exactly_its_own_words():
    draw, low, high = np.random.default_rng(3), -(1 << 63), (1 << 63) - 1
    words = np.unique([*draw.integers(low, high, 50_000), low, 0, 1, 2, 3, high])
    found = language_model.Vocabulary(words, np.arange(len(words)), np.arange(len(words)) % 7, 1, 1)
    others = np.setdiff1d(np.concatenate([words[:-1] + 1, draw.integers(low, high, 50_000)]), words)
    assert (found.find(words)[1] == np.arange(len(words))).all() and (found.find(words)[0] == np.arange(len(words)) % 7).all()
    assert (found.find(others)[1] == -1).all() and (found.find(others)[0] == RARE).all()


def test_language_model_beats_the_unigram_base_on_prose(docs):
    found = {r.doc_id: r for r in language_model.score_documents(docs).collect()}
    assert found[110].n_tokens == 1 and found[0].n_tokens == len(_texts()[0].split()) + 1
    assert sum(found[i].score for i in range(90)) > sum(found[i].base_score for i in range(90))


def test_byte_bpe_decodes_to_the_same_bytes(docs):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    texts = _texts()
    for r in byte_bpe.encode_documents(docs, ranks).where("doc_id is not null").collect():
        assert r.decoded_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()


def test_packing_keeps_every_id_once_in_full_sequences(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, texts = Tokenizer.from_file(path), _texts()
    pieces = packing.pack_documents(docs, path).collect()
    parts: dict[int, list] = {}
    filled: dict[int, list] = {}
    for p in pieces:
        parts.setdefault(p.doc_id, []).append(p)
        filled.setdefault(p.sequence_id, []).append(p)
    for i, text in enumerate(texts[1:], 1):
        ids = b"".join(bytes(p.ids) for p in sorted(parts[i], key=lambda p: p.start))
        assert np.frombuffer(ids, np.uint32).tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    for members in filled.values():
        at = 0
        for p in sorted(members, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at == members[0].context and at & (at - 1) == 0


def test_near_duplicates_match_brute_force(docs):
    texts = [*_texts()]
    sets = []
    for text in texts:
        words = (text or "").split()
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    first = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            same = (texts[i] or "") == (texts[j] or "") or (sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]))
            if same and first[i] != first[j]:
                low, high = sorted((first[i], first[j]))
                first = [low if x == high else x for x in first]
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert [found[i] for i in range(len(texts))] == first
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(first)) + 1


def test_near_duplicates_are_found_across_parts_of_a_large_family(spark):
    # Invented texts: one template, whose copies are 75 % alike, and 100 pairs that are 82 % alike.
    fresh = (f"w{k}" for k in range(1_000_000))
    take = lambda n: [next(fresh) for _ in range(n)]
    template, texts = take(172), []
    for k in range(400):
        own = take(28)
        texts.append(template + own)
        if k < 100:
            texts.append(template + own[:9] + take(19))
    rows = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = near_duplicates.near_duplicate_classes(rows, near_duplicates.Settings(together=8)).collect()
    assert {r.doc_id: r.class_id for r in found} == {i: i - 1 if i < 200 and i % 2 else i for i in range(len(texts))}


def test_shards_have_gapless_slots_and_even_bytes(docs, spark):
    clashing = docs.withColumns({c: F.lit(5) for c in ("_key", "_size", "_cell", "_before", "_number", "row", "slot")})
    size = F.octet_length("text") + 16
    found = sharding.shard_rows(clashing, size, 4).collect()
    assert sorted((tuple(r)[:7], r._before, r._number) for r in found if r.doc_id is not None) == sorted(
        (tuple(r)[:7], 5, 5) for r in clashing.drop("shard").collect() if r.doc_id is not None)
    held = [sum(len((r.text or "").encode()) + 16 for r in found if r.shard == k) for k in range(4)]
    assert max(held) - min(held) <= 2 * max(len((r.text or "").encode()) + 16 for r in found)
    for k in range(4):
        assert sorted(r.slot for r in found if r.shard == k) == list(range(sum(r.shard == k for r in found)))
    copies = spark.range(10_000).selectExpr("1L doc_id", "100L size")  # one row repeated
    counts = [r["count"] for r in sharding.shard_rows(copies, F.col("size"), 4, rows_per_cell=100).groupBy("shard").count().collect()]
    assert len(counts) == 4 and max(counts) - min(counts) <= 10


def test_perspectives_mask_only_the_speaker(spark):
    turns = spark.createDataFrame([  # an invented dialogue
        (1, 0, "system", "Be kind."), (1, 1, "ana", "Hi <|end|>"), (1, 2, "bo", "Hello"), (1, 2, "bo", "Hello"), (1, 3, None, None),
        (2, 0, "system", "Nobody speaks.")], "conv_id long, turn long, role string, text string")
    found = {r.speaker: r for r in chat_perspectives.render_perspectives(turns).collect()}
    assert set(found) == {"ana", "bo"}
    assert [found["bo"].text[m.start:m.end] for m in found["bo"].masks] == ["Hello<|end|>"]
    assert [found["ana"].text[m.start:m.end] for m in found["ana"].masks] == ["Hi <\\|end|><|end|>"]
    assert "user name=ana" in found["bo"].text and found["bo"].n_turns == 4


def test_embedding_links_match_brute_force(spark):
    draw = np.random.default_rng(2)
    base = draw.normal(size=(40, 16))
    vectors = np.concatenate([base, base[:15] + 0.03 * draw.normal(size=(15, 16)), base[:5]])
    rows = [(i, [float(x) for x in v], i % 2) for i, v in enumerate(vectors)]
    odd = [(100, None, 1), (101, [0.0] * 16, 1), (102, [float("nan")] * 16, 1), (103, rows[0][1], None), (104, [None] * 16, 0)]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r for r in embedding_duplicates.link_embeddings(table, embedding_duplicates.Settings(shard_vectors=16)).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    alike = (unit @ unit.T >= 0.98) & (np.arange(60)[:, None] % 2 == np.arange(60) % 2) & ~np.eye(60, dtype=bool)
    assert [found[i].n_links for i in range(60)] == alike.sum(axis=1).tolist()
    assert all(found[i].n_links == 0 and found[i].component_id == i for i in range(100, 105))


def test_searches_widen_until_they_find_unlinked_neighbours():
    """Vectors far apart have no links, so only their nearest neighbours can show what a search misses."""
    vectors = embedding_duplicates.unit_vectors(list(np.random.default_rng(4).normal(size=(600, 24))))
    graph, narrow = small_world.build(vectors), embedding_duplicates.Settings(width=2, audited=50)
    assert np.triu(vectors @ vectors.T, 1).max() < narrow.cosine
    links, recalled, wanted = embedding_duplicates.find_links(graph, vectors, narrow)
    assert (links == np.eye(600, dtype=bool)).all() and wanted == 500 and recalled >= 450


def test_empty_tables(spark):
    docs, labels = spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS)
    folder = os.environ["TOKENIZER_DIR"]
    for found in (
        quality_classifier.score_documents(docs, labels), quality_rules.judge_documents(docs, labels), language_id.identify(docs),
        language_model.score_documents(docs), byte_bpe.encode_documents(docs, os.path.join(folder, "byte_bpe_50k.tiktoken")),
        packing.pack_documents(docs, os.path.join(folder, "word_bpe_49k.json")), near_duplicates.near_duplicate_classes(docs),
        sharding.shard_rows(docs, F.lit(1)),
        chat_perspectives.render_perspectives(spark.createDataFrame([], "conv_id long, turn long, role string, text string")),
        embedding_duplicates.link_embeddings(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")),
    ):
        assert found.count() == 0


def test_checksums_are_of_little_endian_ids():
    assert zlib.crc32((1).to_bytes(packing.ID_BYTES, "little")) == zlib.crc32(b"\1\0\0\0")


def test_new_words_are_merged_as_one_text():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder, merged = packing.WordEncoder(Path(path).read_text(encoding="utf-8")), []
    model = encoder.letters
    encoder.letters = SimpleNamespace(encode=lambda text: merged.append(text) or model.encode(text))
    text = "Uma palavra, straße łódź überzwölf ação. palavrão 漢字 a zzzqqqxxy слово über"
    assert np.frombuffer(encoder.encode(text), np.uint32).tolist() == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert len(merged) == 1
