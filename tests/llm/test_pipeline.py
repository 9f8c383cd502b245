"""The cleaning stages in a row, over a few documents made up for the test."""

import os
import random

import pytest

import corpus_pipeline
from sessionlens.llm.tokens import load_tokenizer

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, n_words string, secrets string"
QUESTION = "A farmer has 12 sheep and buys 30 more at the market. How many sheep does the farmer own now?"


def _prose(seed, n=120):
    """Sentences of ordinary words in random order."""
    words = """the a of and in to with river garden people walked slowly under old trees while children played near water
        some birds sang this morning it was bright warm day for long journey across valley they found small house by road""".split()
    rng = random.Random(seed)
    return " ".join(" ".join(rng.choice(words) for _ in range(12)).capitalize() + "." for _ in range(n // 12))


def _write(spark, folder, texts):
    rows = [(i, text, "en", "web", len(text or ""), f"words of {i}", "kept as it is") for i, text in texts]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_each_stage_decides_for_the_next(spark, tmp_path):
    folder, secret = str(tmp_path), "AKIA" + "ABCD1234" * 2  # an invented access key
    good = _prose(1)
    _write(
        spark,
        folder,
        [
            (1, good),
            (2, good + " Again."),  # a near copy
            (3, f"{_prose(3)} {QUESTION}"),
            (None, f"{_prose(4)} {QUESTION.replace('12', '15').replace('30', '41')}"),
            (5, f"{_prose(5)} The key is {secret} today."),
            (None, _prose(6)),
            (7, _prose(7)),
            (7, _prose(8)),  # another text under the same id
            (9, "too short"),
            (10, ""),
            (11, None),
        ],
    )
    docs, ids = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.schema.simpleString() == spark.read.parquet(f"{folder}/documents.parquet").schema.simpleString()
        ids[name] = sorted((r.doc_id for r in docs.collect()), key=str)
    assert ids == {
        "quality rules": [1, 2, 3, 5, 7, 7, None, None],
        "near duplicates": [1, 3, 5, 7, 7, None, None],
        "benchmark decontamination": [1, 5, 7, 7, None],
        "secrets": [1, 5, 7, 7, None],
    }
    kept = docs.collect()
    (hidden,) = [r for r in kept if r.doc_id == 5]
    assert hidden.text == f"{_prose(5)} The key is [SECRET] today." and hidden.n_chars == len(hidden.text)
    assert {r.secrets for r in kept} == {"kept as it is"} and hidden.n_words == "words of 5"
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    packed = corpus_pipeline.run(spark, folder).collect()
    tokens = load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    lengths = sorted(len(tokens.encode(r.text, add_special_tokens=False).ids) + 1 for r in kept)
    assert sorted(r.length for r in packed) == lengths


def test_no_documents(spark, tmp_path):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    _write(spark, str(tmp_path), [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
