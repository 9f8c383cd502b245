"""Removal of repeated passages against a plain search for every string."""

import random

import numpy as np
import pytest

from sessionlens.llm import repeats
from sessionlens.llm.repeats import remove_repeats
from sessionlens.llm.suffixes import common_prefixes, suffix_array


def plain_spans(rows, length):
    """Removed byte ranges of each (id, text), texts in the order of their ids."""
    seen, found = set(), {}
    for key, text in rows:
        data, covered, new = (text or "").encode(), set(), []
        for i in range(len(data) - length + 1):
            if (own := data[i : i + length]) in seen:
                covered.update(range(i, i + length))
            seen.add(own)
        for i in sorted(covered):
            if new and new[-1][1] == i:
                new[-1][1] = i + 1
            else:
                new.append([i, i + 1])
        found[key] = new
    return found


@pytest.mark.parametrize("letters", ["ab", "a", "abcdefgh \n", "aé日"])
def test_suffix_array_is_sorted(letters):
    rng = random.Random(len(letters))
    for size in (1, 2, 7, 60, 300):
        text = "".join(rng.choices(letters, k=size)).encode()
        data = np.frombuffer(text, np.uint8)
        order = suffix_array(data, len(data)).tolist()
        assert order == sorted(range(len(text)), key=lambda i: text[i:])
        shared = common_prefixes(data, np.array(order), 20)
        for a, b, n in zip(order, order[1:], shared[1:]):
            assert n == next((i for i in range(20) if text[a + i : a + i + 1] != text[b + i : b + i + 1] or a + i >= len(text)), 20)


def made_up_rows(rng):
    """Invented texts that share passages, with copies, runs of one character and odd ones."""
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(60)]
    make = lambda n: " ".join(rng.choices(words, k=n))
    shared = [make(30) for _ in range(4)] + ["x" * 90, "ab" * 50]
    texts = [None, "", "short", shared[0], shared[0], "日本" * 40]
    for _ in range(90):
        texts.append(" ".join(rng.choice([make(rng.randint(1, 25)), rng.choice(shared), rng.choice(shared)[rng.randint(0, 40) :]]) for _ in range(rng.randint(1, 4))))
    return list(enumerate(texts, 5))


@pytest.mark.parametrize("most, block", [(1000, 2_000_000), (3, 2_000_000), (1000, 150)])
def test_equals_plain_search(spark, monkeypatch, most, block):
    monkeypatch.setattr(repeats, "SORTED_PIECES", most)
    monkeypatch.setattr(repeats, "BLOCK", block)
    rows = made_up_rows(random.Random(most + block))
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, start string").repartition(4)
    found = remove_repeats(docs, 40).collect()
    expected, texts = plain_spans(rows, 40), dict(rows)
    assert len(found) == len(rows)
    assert any(expected.values())
    for row in found:
        assert [[x.start, x.end] for x in row.spans] == expected[row.doc_id], texts[row.doc_id]
        data = (texts[row.doc_id] or "").encode()
        assert bytes(row.rest) == bytes(b for i, b in enumerate(data) if not any(a <= i < z for a, z in expected[row.doc_id]))
        assert row.start == "x"


def test_missing_and_repeated_ids(spark):
    text = "one passage that is long enough to be found again"
    rows = [(None, text), (1, text), (1, text), (2, "before " + text), (2**60 + 1, "short")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((r.doc_id or 0, len(r.rest)) for r in remove_repeats(docs, 40).collect())
    assert found == [(0, len(text)), (1, 0), (1, 0), (2, 7), (2**60 + 1, 5)]


def test_no_rows(spark):
    found = remove_repeats(spark.createDataFrame([], "doc_id long, text string, spans string"))
    assert found.columns == ["doc_id", "spans", "rest"] and found.count() == 0
