"""Tokens, quality and language-model scores against libraries, brute force and held-out labels."""

from __future__ import annotations

import hashlib
import json
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from cohortlab.llm import bpe_stream, ngram_scores, quality_rules, rule_ensemble
from cohortlab.llm.suffix_order import suffix_order
from cohortlab.llm.token_counts import TokenCounter, token_counts
from cohortlab.llm.tokenizer_files import byte_letters, read_tokenizer

FOLDER = os.environ["TOKENIZER_DIR"]
WORD, BYTE = f"{FOLDER}/word_bpe_49k.json", f"{FOLDER}/byte_bpe_50k.json"
LETTERS = [*"abzAZ   \n\t'’sSteE109<|>!?.,-éßıſ\x1c\x1f\x85\xa0Σσς́ñ½²ªǅЖ€–“", "<|endoftext|>", "'LL", "'re", "İ", "中", "😀"]


def texts(n: int, seed: int = 1) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(LETTERS, k=rng.randint(0, 14))) for _ in range(n)]


def test_token_counts_equal_the_tokenizer(spark):
    counter, library = TokenCounter(read_tokenizer(WORD)), Tokenizer.from_file(WORD)
    for text in texts(5000):
        assert counter.count(text) == len(library.encode(text, add_special_tokens=False).ids), text
    docs = spark.createDataFrame([(1, None, 5), (2, "é " * 3000, 5), (2, "", 5)], "doc_id long, text string, n_tokens int")
    assert [tuple(r) for r in token_counts(docs, WORD).collect()] == [(1, 0, 0, False), (2, 9000, 3000, True), (2, 0, 0, False)]


@pytest.mark.parametrize("block", [7, 1 << 16])
def test_streaming_bpe_equals_the_tokenizer(monkeypatch, block):
    monkeypatch.setattr(bpe_stream, "BLOCK", block)
    codec, library = bpe_stream.Transducer(read_tokenizer(BYTE)), Tokenizer.from_file(BYTE)
    rng = random.Random(2)
    long = ["".join(rng.choices("aehnorst", k=9000)), "a" * 50_000]
    for text in [*texts(4000), *long]:
        pieces = list(codec.encode(text))
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(b"".join(pieces), "<u4").tolist() == ids
        assert "".join(codec.decode(pieces)) == library.decode(ids, skip_special_tokens=False)


def test_ordinary_words_pass_through_several_windows(monkeypatch):
    """With a short merge list, the lookahead is shorter than a word, so words leave the window token by token."""
    merges = [("t", "h"), ("th", "e"), ("i", "n"), ("e", "r"), ("in", "g"), ("a", "n"), ("an", "d"), ("r", "e"), ("o", "n")]
    model = json.loads(read_tokenizer(BYTE))
    letters = sorted(set(byte_letters()))
    model["model"]["vocab"] = {v: i for i, v in enumerate([*letters, *["".join(m) for m in merges]])}
    model["model"]["merges"], model["added_tokens"] = [list(m) for m in merges], []
    text = json.dumps(model)
    codec, library = bpe_stream.Transducer(text), Tokenizer.from_str(text)
    assert codec.lookahead < 10
    monkeypatch.setattr(bpe_stream, "AHEAD", 3)
    windows, merge = [], codec.model.tokenize
    codec.model = type("Model", (), {"tokenize": staticmethod(lambda part: windows.append(part) or merge(part))})
    words = ["the", "interweathering", "thunderingandanother", "onandonandon" * 9, "reinanerthe"]
    assert np.frombuffer(b"".join(codec.encode(" ".join(words))), "<u4").tolist() == library.encode(" ".join(words)).ids
    assert len(windows) > 3 * len(words)
    rng = random.Random(6)
    for _ in range(2000):
        word = "".join(rng.choices("theingrado", k=rng.randint(1, 60)))
        assert np.frombuffer(b"".join(codec.encode(word)), "<u4").tolist() == library.encode(word).ids, word


def test_encoded_documents_decode_to_their_texts(spark):
    docs = spark.createDataFrame([(1, "Zwei  Wörter\n"), (2, ""), (3, None)], "doc_id long, text string")
    encoded = bpe_stream.encode_documents(docs, BYTE)
    assert {r.doc_id: r.text for r in bpe_stream.decode_documents(encoded, BYTE).collect()} == {1: "Zwei  Wörter\n", 2: "", 3: ""}
    digests = {r.doc_id: r.decoded_sha256 for r in bpe_stream.round_trip_digests(docs, BYTE).collect()}
    assert digests[1] == hashlib.sha256("Zwei  Wörter\n".encode()).hexdigest() and digests[2] == digests[3]


def test_suffix_order():
    rng = np.random.default_rng(0)
    for _ in range(100):
        parts = [np.append(rng.integers(1, rng.integers(2, 5), rng.integers(0, 30)), 0) for _ in range(rng.integers(1, 8))]
        first = np.concatenate([[0], np.cumsum([len(p) for p in parts])])
        order = suffix_order(np.concatenate(parts), first)
        for i, part in enumerate(parts):
            own = (order[first[i] : first[i + 1]] - first[i]).tolist()
            assert own == sorted(range(len(part)), key=lambda j: part[j:].tolist())


def measured(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words, places = re.findall(r"[^\x20\x09-\x0D]+", text), defaultdict(list)
    for i in range(len(words) - 7):
        places[tuple(words[i : i + 8])].append(i)
    repeated = {k for at in places.values() if len(at) > 1 for i in at for k in range(i, i + 8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated))


def test_quality_ledger(spark):
    rng = random.Random(6)
    rows = [(i, "".join(rng.choices(["a ", "b ", "é\n", "# ", "\t"], k=rng.randint(0, 60)))) for i in range(60)]
    rows += [(None, None), (1, rows[1][1]), (99, "word " * 3000), (100, " ".join(f"w{i}" for i in range(50)))]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, failed int")
    entries = quality_rules.verdicts(quality_rules.ledger(docs))
    found = [(r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in entries.collect()]
    expected = [(i, *(m := measured(t)), m[0] < 20 or 100 * m[4] > 30 * m[0]) for i, t in rows]
    assert found == expected
    kept = quality_rules.keep_passing(docs)
    assert kept.columns == docs.columns and [r.doc_id for r in kept.collect()] == [100]
    costs = quality_rules.ablations(entries, [quality_rules.BASE]).collect()
    assert [(r.rule, r.documents, r.kept, r.failing) for r in costs] == [
        ("few_words", len(rows), sum(not e[-1] for e in expected), sum(e[1] < 20 for e in expected)),
        ("repeated_windows", len(rows), sum(not e[-1] for e in expected), sum(100 * e[5] > 30 * e[1] for e in expected)),
    ]


def test_pair_model_scores(spark, monkeypatch):
    rng = random.Random(8)
    rows = [(i, " ".join(rng.choices("aAbcd", k=rng.randint(0, 30)))) for i in range(60)] + [(None, None), (1, "zz a"), (1, "zz a")]
    out = lambda i: i is not None and zlib.crc32(str(i).encode()) % 10 == 0
    tokens = lambda t: [*(t or "").encode().lower().split(), None]
    count, pairs = Counter(), Counter()
    for i, text in rows:
        if not out(i):
            own = tokens(text)
            count.update(own)
            pairs.update(zip([None, *own], own, strict=False))
    followers, n = Counter(a for a, _ in pairs), sum(count.values())
    single = lambda w: (count[w] + 0.1) / (n + 0.1 * (len(count) + 1))
    expected = []
    for i, text in rows:
        own = tokens(text)
        p = [max(pairs[a, b] - 0.75, 0) / count[a] + 0.75 * followers[a] / count[a] * single(b) if count[a] else single(b)
             for a, b in zip([None, *own], own, strict=False)]
        expected.append((i, out(i), len(own), sum(count[w] > 0 for w in own), n, sum(math.log10(single(w)) for w in own), sum(map(math.log10, p))))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = sorted((tuple(r) for r in ngram_scores.scores(docs).collect()), key=str)
    for a, b in zip(found, sorted(expected, key=str), strict=True):
        assert a[:5] == b[:5] and a[5] == pytest.approx(b[5]) and abs(a[6] - b[6]) < 0.02 * b[2]
    assert ngram_scores.scores(docs.limit(0)).count() == 0


def test_successors_of_a_common_word_fill_many_shards(spark):
    rng = random.Random(3)
    rows = [(i, " ".join(f"the w{rng.randrange(4000)}" for _ in range(100))) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    slices = ngram_scores._numbered(docs, "text", "doc_id").cache()
    edges = ngram_scores.shard_edges(slices)
    sizes = Counter()
    for batch in ngram_scores._questions(edges)(slices.drop("ids").toArrow().to_batches()):
        for shard, pairs in zip(batch["shard"].to_pylist(), batch["pairs"].to_pylist(), strict=True):
            sizes[shard] += len(pairs)
    assert max(sizes.values()) < sum(sizes.values()) / 5
    few, many = (sorted(map(tuple, ngram_scores.scores(docs, shards=n).collect())) for n in (1, 40))
    assert few == many


def test_pairs_seen_once_after_very_common_words():
    counts = np.array([100, 250_000_000, 1 << 33])
    nexts, contexts = np.full(3, 7, np.uint32), np.arange(3)
    trie = ngram_scores.Trie(np.arange(3, dtype=np.uint64), counts, contexts, nexts, np.ones(3))
    p = ngram_scores.restored(trie.successors(contexts, nexts), ngram_scores.steps(counts))
    assert p == pytest.approx(0.25 / counts, rel=0.05)
    assert ngram_scores._unplaned(ngram_scores._planes(counts, 8), 8).tolist() == counts.tolist()


def test_quality_classifier_on_held_out_documents(spark, medium_dir):
    docs, labels = spark.read.parquet(f"{medium_dir}/documents.parquet"), spark.read.parquet(f"{medium_dir}/labels.parquet")
    scored = rule_ensemble.quality_scores(docs, labels)
    held = scored.filter("held_out").join(labels, "doc_id").collect()
    assert sum(r.predicted == r.quality for r in held) >= 0.95 * len(held) > 0
    assert {r.score for r in rule_ensemble.quality_scores(docs.limit(3), labels.limit(0)).collect()} == {0.5}
