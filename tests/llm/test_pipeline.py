"""All stages of the corpus pipeline on documents made up for the test."""

from __future__ import annotations

import os
import random

import corpus_pipeline
from tokenizers import Tokenizer

FOLDER = os.environ["TOKENIZER_DIR"]


def prose(rng: random.Random, words: int) -> str:
    """Lines of invented words, closed like sentences."""
    known = ["the", "and", "of", "to", "that", "with", "a", "in", "is", "was"]
    line = lambda: " ".join(rng.choice(known) if rng.random() < 0.3 else "".join(rng.choices("abdeilnorstu", k=rng.randint(3, 8))) for _ in range(12))
    return "\n\n".join(line().capitalize() + "." for _ in range(words // 12))


def test_every_stage_does_its_work(spark, tmp_path):
    rng = random.Random(1)
    texts = {i: prose(rng, 150) for i in range(1, 9)}
    passage, item = prose(rng, 60), prose(rng, 36)
    texts[2] = texts[1]  # a copy
    texts[3] = f"{texts[3]}\n\n{passage}\n\n{prose(rng, 120)}"
    texts[4] = f"{texts[4]}\n\n{passage}\n\n{prose(rng, 120)}"
    texts[5] = f"{texts[5]}\n\n{item}"
    texts[6] = "too short"
    texts[7] = None
    folder = str(tmp_path)
    rows = [(i, t, "en", "web", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    found = {r.doc_id: r.ids for r in corpus_pipeline.run(spark, folder).collect()}
    tokenizer = Tokenizer.from_file(f"{FOLDER}/{corpus_pipeline.BYTE_TOKENIZER}")
    # Document 3 keeps the passage, document 4 loses it, and no other line break is touched.
    expected = {i: texts[i] for i in (1, 3, 8)} | {4: texts[4].replace(f"{passage}\n\n", "")}
    assert {i: tokenizer.decode(ids, skip_special_tokens=False) for i, ids in found.items()} == expected
    assert found == {i: tokenizer.encode(t, add_special_tokens=False).ids for i, t in expected.items()}
