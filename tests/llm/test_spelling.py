"""Spelling variants against a plain comparison of all words."""

import itertools
import random
from collections import Counter

import pyarrow as pa

from sessionlens.llm import spelling
from sessionlens.llm.spelling import near_words, spelling_variants, text_words


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(words, least_letters, least_count):
    counts = {w: n for w, n in Counter(words).items() if w and len(w) >= least_letters and n >= least_count}
    near = {w: [x for x in counts if one_edit(w, x)] for w in counts}
    forms = {}
    for w, others in near.items():
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        forms[w] = best if best and counts[best] >= 2 * counts[w] else None
    found = {}
    for w in counts:
        root = w
        while forms[root]:
            root = forms[root]
        found[w] = (forms[w], root, counts[w], len(near[w]), counts.get(forms[w]))
    return found


def test_equals_plain_comparison(spark):
    rng = random.Random(4)
    for letters, size in (("ab", (2, 6)), ("abé", (5, 7)), ("abcdefgh", (5, 9))):
        words = ["".join(rng.choices(letters, k=rng.randint(*size))) for _ in range(150)]
        for w in words[:60]:  # typing errors, made up for the test
            i = rng.randrange(len(w))
            words.append(w[:i] + rng.choice(["", "a", w[i] * 2]) + w[i + 1 :])
        rows = [w for w in words for _ in range(rng.choice([1, 2, 3, 5, 9, 40]))] + [None, "", "a"]
        least = size[0]
        df = spark.createDataFrame([(w, 1) for w in rows], "word string, n int").repartition(3)
        found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_variants(df, least, 2).collect()}
        expected = plain_variants(rows, least, 2)
        assert found == expected
        assert any(x[1] != w for w, x in found.items())


def test_small_parts(spark, monkeypatch):
    """Words that share their first half are compared in many small parts."""
    words = ["start" + "".join(x) for x in itertools.product("abcd", repeat=5)]
    vocabulary = spark.createDataFrame([(w, 1) for w in words], "word string, n long")
    found = near_words(vocabulary).collect()
    assert len({frozenset((r.a, r.b)) for r in found}) == len(found) == 1024 * 5 * 3 // 2

    def part_sizes(batches):
        for batch in batches:
            sizes = Counter(zip(*(column.to_pylist() for column in batch.columns[:3])))
            names, n = list(map(str, sizes)), list(sizes.values())
            yield pa.RecordBatch.from_pydict({"a": names, "a_n": n, "b": names, "b_n": n})

    monkeypatch.setattr(spelling, "_pairs", part_sizes)
    assert 1 < max(r.a_n for r in near_words(vocabulary).collect()) <= 256


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "ÀB cd1Ef\nİx × ÷", "p"), (2, None, "q"), (3, "12", "r")], "doc_id long, text string, word string")
    found = text_words(docs).collect()
    assert [(r.doc_id, r.word) for r in found] == [(1, "Àb"), (1, "cd"), (1, "ef"), (1, "x"), (1, "×"), (1, "÷")]


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "word string")).count() == 0
