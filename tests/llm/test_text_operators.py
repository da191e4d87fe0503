"""The text operators against plain re-computations, on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripscope.llm import mixing, packing, repeats, simhash, token_files, toxicity
from tripscope.llm.links import group_roots
from tripscope.llm.tokens import TextEncoder, read_tokenizer, tokenizer_path

DOCS = "doc_id bigint, text string, source string, n_chars bigint, size string"
FILES = ("byte_bpe_50k.json", "word_bpe_49k.json")


def words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: nulls, empty, tiny and long texts, repeated rows and ids, shared passages."""
    rng = random.Random(4)
    passage = words(rng, 150)
    texts = [None, "", " ", "one", "two words", words(rng, 6000), *(words(rng, rng.randint(1, 300)) for _ in range(40))]
    texts += [words(rng, 30) + " " + passage + " " + words(rng, 20) for _ in range(6)] + [passage, texts[10], texts[10]]
    out = [(i, t, f"s{i % 4}" if i % 7 else None, len(t or ""), "clash") for i, t in enumerate(texts)]
    return [*out, out[12], (None, words(rng, 90), None, 3, None), (5, words(rng, 80), "s1", 3, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3, "n_chars").cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


@cache
def encoder_of(name: str) -> TextEncoder:
    return TextEncoder(read_tokenizer(tokenizer_path(name)))


@pytest.mark.parametrize("name", FILES)
@settings(max_examples=150, deadline=None)
@given(text=st.text(alphabet=st.sampled_from("aB éΣİ'st.,!1²\n\t\r\xa0\x1c\u0301中-<|>\u1c89\ua7da\u0378"), max_size=40))
def test_ids_equal_those_of_the_whole_text(name, text):
    encoder = encoder_of(name)
    ids = np.frombuffer(encoder.encode([text])[0], "<u4").tolist()
    assert ids == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_token_files_read_back_in_document_order(spark, docs, rows, no_docs, scratch_dir):
    tokenizer = Tokenizer.from_file(tokenizer_path(FILES[1]))
    token_files.write_token_files(docs, scratch_dir + "/ids", tokenizer_path(FILES[1]), end_id=1)
    got = sorted(token_files.read_token_files(spark, scratch_dir + "/ids").collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in got] == sorted((r[0] for r in rows), key=lambda i: -1 if i is None else i)
    want = Counter((r[0], *tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 1) for r in rows)
    assert Counter((r["doc_id"], *r["ids"]) for r in got) == want
    assert [r["start"] for r in got] == np.cumsum([0, *(r["n_tokens"] for r in got)])[:-1].tolist()
    token_files.write_token_files(no_docs, scratch_dir + "/none", tokenizer_path(FILES[1]), end_id=1)
    assert token_files.read_token_files(spark, scratch_dir + "/none").isEmpty()


def test_packing_covers_every_id_once_without_padding(docs, rows, no_docs):
    tokenizer = Tokenizer.from_file(tokenizer_path(FILES[0]))
    pieces = packing.pack_documents(docs, tokenizer_path(FILES[0]), end_id=0, window=256, group_documents=9).collect()
    sequences = defaultdict(list)
    for p in pieces:
        sequences[p["sequence_id"]].append(p)
        assert len(p["ids"]) == 4 * p["length"]
    for held in sequences.values():
        held.sort(key=lambda p: p["offset"])
        assert [p["offset"] for p in held] == np.cumsum([0, *(p["length"] for p in held)])[:-1].tolist()
        window = sum(p["length"] for p in held)
        assert window <= 256 and not window & (window - 1)
    total = Counter()
    for r in rows:
        total.update(tokenizer.encode(r[1] or "", add_special_tokens=False).ids + [0])
    assert Counter(i for p in pieces for i in np.frombuffer(p["ids"], "<u4").tolist()) == total
    assert packing.pack_documents(no_docs, tokenizer_path(FILES[0]), end_id=0).isEmpty()


def test_documents_are_packed_in_windows_of_their_tier():
    rng = random.Random(9)
    sizes = [*(rng.randint(513, 1024) for _ in range(40)), *(rng.randint(200, 256) for _ in range(200)), *(rng.randint(1, 128) for _ in range(400)), 2500]
    packer, sequences = packing.Packer(1024), []
    for number, size in enumerate(sizes):
        sequences += packer.add(number, size)
    sequences += packer.sequences(last=False)
    assert sum(p[0] for p in packer.pool) < 1024
    lengths = Counter(sum(p[0] for p in s) for s in sequences)
    assert lengths.keys() == {1024, 256, 128} and min(lengths.values()) >= 40
    groups = packing.step_groups(sequences, 32)
    for length, n in lengths.items():
        held = Counter(g for g, s in zip(groups, sequences) if sum(p[0] for p in s) == length)
        assert all(abs(held[g] - n / (max(groups) + 1)) <= 2 for g in set(groups))
    sequences += packer.sequences(last=True)
    covered = Counter((number, at) for s in sequences for length, number, start in s for at in range(start, start + length))
    assert covered == Counter((number, at) for number, size in enumerate(sizes) for at in range(size))


def plain_fingerprint(text: str | None) -> int:
    found = (text or "").encode().lower().split()
    runs = [b" ".join(found[i : i + 3]) for i in range(len(found) - 2)] or [b" ".join(found)] * bool(found)
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_all_pairs(docs, rows, no_docs):
    prints = np.array([plain_fingerprint(r[1]) for r in rows], np.uint64)
    root = group_roots(len(rows), *np.nonzero(np.bitwise_count(prints[:, None] ^ prints) <= 2))
    least = {g: min((rows[i][0] for i in np.flatnonzero(root == g) if rows[i][0] is not None), default=None) for g in set(root.tolist())}
    want = Counter((r[0], int(p.view(np.int64)), least[g]) for r, p, g in zip(rows, prints, root.tolist()))
    got = simhash.near_duplicate_groups(docs).select("doc_id", "fingerprint", "component_id").collect()
    assert Counter(map(tuple, got)) == want
    assert simhash.near_duplicate_groups(no_docs).isEmpty()


def test_one_document_of_each_group_is_kept_without_or_with_repeated_ids(spark, no_docs):
    """Made-up texts: copies with and without an id, single ones without, and one id on two texts."""
    rng = random.Random(6)
    a, b, c, d, e = (words(rng, 60) for _ in range(5))
    made = [(None, a), (7, a), (3, a), (None, b), (None, c), (None, c), (1, d), (1, e), (1, e), (2, e)]
    docs = spark.createDataFrame([(i, t, None, 0, None) for i, t in made], DOCS)
    kept = simhash.one_of_each_group(spark, docs, "")
    assert Counter((r["doc_id"], r["text"]) for r in kept.collect()) == Counter([(3, a), (None, b), (None, c), (1, d), (1, e)])
    assert kept.columns == docs.columns and simhash.one_of_each_group(spark, no_docs, "").isEmpty()


@pytest.mark.parametrize("limit", [8, 4000])
def test_fingerprint_links_survive_splitting_crowded_nodes(spark, limit):
    rng = random.Random(1)
    values = set()
    for _ in range(8):
        centre = rng.getrandbits(64)
        for _ in range(40):
            values.add(centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))))
    bits = np.array(sorted(values), np.uint64)
    want = group_roots(len(bits), *np.nonzero(np.bitwise_count(bits[:, None] ^ bits) <= 2))
    prints = spark.createDataFrame([(int(b),) for b in bits.view(np.int64)], "fingerprint bigint")
    links = simhash.fingerprint_links(prints, 2, limit).collect()
    place = {int(b): i for i, b in enumerate(bits.view(np.int64))}
    ends = [np.array([place[r[c]] for r in links], int) for c in ("src", "dst")]
    assert (group_roots(len(bits), *ends) == want).all()


def plain_repeats(rows, length):
    texts = [(r[0], (r[1] or "").encode()) for r in rows]
    seen = Counter(t[i : i + length] for _, t in texts for i in range(len(t) - length + 1))
    for doc_id, t in texts:
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = True
        spans = int(np.count_nonzero(np.diff(np.r_[False, gone].astype(int)) == 1))
        yield doc_id, len(t), int(gone.sum()), spans, hashlib.sha256(bytes(np.frombuffer(t, np.uint8)[~gone])).hexdigest()


@pytest.mark.parametrize("limit", [1, 50_000])
def test_repeated_bytes_equal_a_search_of_all_strings(docs, rows, limit):
    plain = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.encode("text", "utf-8").alias("text"))
    spans = repeats.repeated_spans(plain, 200, group_limit=limit).distinct().collect()
    covered = defaultdict(set)
    for s in spans:
        covered[s["doc_id"], s["text_hash"]].update(range(s["start"], s["end"]))
    got = sorted(len(covered[r["doc_id"], r["text_hash"]]) for r in plain.collect())
    assert got == sorted(r[2] for r in plain_repeats(rows, 200)) and got[-1] > 0


def test_what_is_left_of_repeats(docs, rows, no_docs):
    cut = repeats.without_repeats(docs, 200).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256))
    assert Counter(map(tuple, cut.collect())) == Counter(plain_repeats(rows, 200))
    assert repeats.without_repeats(no_docs).isEmpty()


def test_mix_reaches_its_targets(spark, no_docs):
    rng = random.Random(2)
    sizes = {"a": 400, "b": 60, "c": 90, None: 150}
    made = [(i, words(rng, rng.randint(0, 40)), s, 0, "x") for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    mixed = mixing.mix_sources(spark.createDataFrame(made, DOCS))
    assert "size" in mixed.columns and mixed.count() == len(made)
    held = defaultdict(lambda: [0, 0, 0.0])
    for r in mixed.collect():
        assert 0 <= r["copies"] <= 2 and r["size"] == len((r["text"] or "").split())
        held[r["source"]][0] += r["size"]
        held[r["source"]][1] += r["size"] * r["copies"]
        held[r["source"]][2] = r["target"]
    total = sum(h[0] for h in held.values())
    assert sum(h[2] for h in held.values()) == pytest.approx(1.5 * total)
    for size, taken, target in held.values():
        assert target <= 2 * size + 1e-6 and abs(taken - target) <= 40
    below = {s: h[2] / w for (s, h), w in zip(sorted(held.items(), key=lambda x: (x[0] is None, x[0] or "")), (3, 1, 2, 3)) if h[2] < 2 * h[0] - 1e-6}
    assert max(below.values()) == pytest.approx(min(below.values()))
    again = mixing.mix_sources(spark.createDataFrame(made, DOCS).repartition(5))
    assert Counter(r["doc_id"] for r in again.where("copies > 0").collect()) == Counter(r["doc_id"] for r in mixed.where("copies > 0").collect())
    assert mixing.mix_sources(no_docs).isEmpty()


def test_equal_rows_are_split_where_the_target_is_reached(spark):
    """Made-up copies: 100 of one text without an id, and 61 of another beside other texts."""
    copies = [(None, "one two three four", "a", 0, "x")] * 100
    others = [(None, "five six seven", None, 0, "x")] * 61 + [(i, f"text {i}", None, 0, "x") for i in range(5)]
    mixed = mixing.mix_sources(spark.createDataFrame(copies + others, DOCS).repartition(7), weights=(1, 1))
    taken, targets = Counter(), {}
    for r in mixed.collect():
        taken[r["source"]] += r["size"] * r["copies"]
        targets[r["source"]] = r["target"]
        assert 0 <= r["copies"] <= 2
    assert mixed.count() == 166 and targets["a"] < 400 * 2
    assert all(abs(taken[s] - targets[s]) <= 2 for s in targets)
    alone = mixing.mix_sources(spark.createDataFrame(copies, DOCS).repartition(7))
    assert Counter(r["copies"] for r in alone.collect()) == {1: 50, 2: 50}


def test_documents_with_larger_odds_are_taken_more_often(spark):
    """Made-up texts of one source, of which half has to be taken twice: 300 short ones and 300 long ones."""
    rng = random.Random(10)
    docs = spark.createDataFrame([(i, words(rng, 5 if i < 300 else 200), "a", 0, "x") for i in range(600)], DOCS)
    times = Counter(r["doc_id"] for r in mixing.repeated_to_weights(spark, docs, "").collect())
    assert len(times) == 600 and sum(times[i] == 2 for i in range(300)) < 0.8 * sum(times[i] == 2 for i in range(300, 600))
    odds = F.when(F.col("doc_id") % 2 == 0, 9.0).otherwise(1.0)
    copies = {r["doc_id"]: r["copies"] for r in mixing.mix_sources(docs.where("doc_id >= 300"), inclusion_odds=odds).collect()}
    even, odd = (sum(copies[i] == 2 for i in range(300 + first, 600, 2)) for first in (0, 1))
    assert 95 <= even <= 130 and 20 <= odd <= 55  # 3/4 and 1/4 of 150 are expected


def test_toxicity_is_learnt_and_leaves_exceptions_alone(spark, no_docs):
    """Made-up insults (``zorg`` and its endings); ``zorgfish`` is harmless."""
    rng = random.Random(3)
    made, labels = [], []
    for i in range(600):
        text, toxic = words(rng, 60).split(), i % 5 == 0
        if toxic:
            text[10], text[30] = "zorg" + rng.choice(["", "ling", "s"]), rng.choice(["Zorg", "z0rg", "zоrg"])
        elif i % 7 == 0:
            text[20] = "zorgfish"
        made.append((i, " ".join(text), None, 0, None))
        labels.append((i, int(toxic)))
    docs = spark.createDataFrame([*made, (None, None, None, 0, None), (9000, "", None, 0, None)], DOCS)
    known = spark.createDataFrame([*labels[:400], (1, None), (None, 1)], "doc_id bigint, toxic int")
    model = toxicity.learn_toxicity(docs, known)
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs, model, "doc_id").collect()}
    assert [i for i, toxic in labels[400:] if (scores[i] >= 0.5) != bool(toxic)] == []
    assert scores[9000] < 0.5 and scores[None] < 0.5 and "zorgfish" in model.exceptions
    empty = toxicity.learn_toxicity(no_docs, known.limit(0))
    assert toxicity.score_toxicity(no_docs, empty, "doc_id").isEmpty()


def test_toxic_words_are_learnt_where_toxic_labels_are_rare(spark):
    """Made-up texts: ``zorg`` is in all of 40 toxic ones and in 60 of 2000 clean ones."""
    rng = random.Random(8)
    made = [(i, words(rng, 30) + (" zorg" if i < 100 else ""), None, 0, None) for i in range(2040)]
    labels = spark.createDataFrame([(i, int(i < 40)) for i in range(2040)], "doc_id bigint, toxic int")
    assert toxicity.learn_toxicity(spark.createDataFrame(made, DOCS), labels).weights.keys() == {"zorg"}


def test_crc32_of_packed_ids_is_over_their_bytes(spark):
    ids = np.array([1, 70000], "<u4").tobytes()
    assert spark.createDataFrame([(ids,)], "ids binary").select(F.crc32("ids")).first()[0] == zlib.crc32(ids)
