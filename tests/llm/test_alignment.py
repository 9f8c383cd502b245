"""Token alignment against a plain walk over every token of both tokenizers."""

import os
import random
from collections import Counter

import pytest

from sessionlens.llm import alignment
from sessionlens.llm.alignment import TokenPairs, align_tokens, irregular_groups, score_links

ODD = ["a", "b", " ", "  ", "\n", "\t", "\r", "é", "é", "　", "\xa0", "\x1c", "\x85", "'s", "1", "23", "!", "...", "İ", "<s>"]
ODD += ["<|endoftext|>", "the", "word", "▁", "日本", "😀", "x" * 9, "{", ");", "​", "\x00", "ha" * 200]


@pytest.fixture(scope="module")
def paths():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def plain(paths):
    """Groups and link counts from whole texts, token by token."""
    from tokenizers import Tokenizer

    tokenizer, both = Tokenizer.from_file(paths[0]), TokenPairs(*paths)
    tokenizer.encode_special_tokens = True

    def align(text):
        if not text:
            return "", Counter()
        sides = [tokenizer.encode(" " + text, add_special_tokens=False).ids, both.b.encode(text)]
        ends = []
        for ids, table in zip(sides, (both.a_bytes, both.b_bytes)):
            if b"".join(table[i] for i in ids) != (" " + text).encode():
                return "", Counter()
            ends.append([sum(len(table[i]) for i in ids[: n + 1]) for n in range(len(ids))])
        groups, links, start = [], Counter(), 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            a, b = ([i for i, e in zip(ids, own) if start < e <= end] for ids, own in zip(sides, ends))
            groups.append(",".join(map(str, a)) + "|" + ",".join(map(str, b)))
            links.update((x, y) for x in a for y in b)
            start = end
        return ";".join(groups), links

    return align


def test_diagonal_walk():
    assert irregular_groups([1, 2, 3, 5, 7, 8, 9], [1, 2, 3, 4, 5, 7, 9]) == [(3, 4, 3, 5), (5, 7, 6, 7)]
    assert irregular_groups([4], [4]) == [] and irregular_groups([], []) == []


@pytest.mark.parametrize("heavy", [10_000, 2])
def test_equals_plain_walk(spark, paths, plain, monkeypatch, heavy):
    monkeypatch.setattr(alignment, "HEAVY_LINKS", heavy)
    rng = random.Random(heavy)
    texts = [None, "", " ", "a ", *("".join(rng.choices(ODD, k=rng.randint(1, 12))) for _ in range(400))]
    both = TokenPairs(*paths, limit=50)
    for text in texts:
        n_a, n_b, groups, pairs, times = both.align(both.learn([text])[0])
        expected, links = plain(text)
        assert groups == expected, repr(text)
        found = {divmod(p, len(both.b_bytes)): n for p, n in zip(pairs.tolist(), times.tolist())}
        assert found == links, repr(text)
        tokens = [side.count(",") + 1 for group in groups.split(";") for side in group.split("|") if groups]
        assert (n_a, n_b) == (sum(tokens[::2]), sum(tokens[1::2]))


def test_bounded_memory(paths):
    both = TokenPairs(*paths, limit=2_000)
    rng = random.Random(1)
    for _ in range(40):  # long texts without spaces are one part each
        both.align(both.learn(["".join(rng.choices("日本語文字列", k=10_000))])[0])
    assert sum(len(groups) + len(links) for groups, _, links, _ in both.known.values()) < 2_000_000


@pytest.mark.parametrize("most", [1_000_000, 0])
def test_scores(spark, paths, plain, monkeypatch, most):
    monkeypatch.setattr(alignment, "BROADCAST_PAIRS", most)
    texts = ["the word", "the word", "internationally the odd words", "", None, "▁", "the the thee"]
    docs = spark.createDataFrame([(None if i == 1 else i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, n_best string")
    found = score_links(align_tokens(docs, *paths)).collect()
    links = [plain(t)[1] for t in texts]
    held = Counter(pair for own in links for pair in own)
    best = {a: max(n for (x, _), n in held.items() if x == a) for a, _ in held}
    expected = sorted(
        (sum(own.values()), sum(n for p, n in own.items() if held[p] == best[p[0]]), sum(n * held[p] for p, n in own.items()))
        for own in links
    )
    assert sorted((r.n_links, r.n_best, r.count_sum) for r in found) == expected


def test_no_rows(spark, paths):
    assert score_links(align_tokens(spark.createDataFrame([], "doc_id long, text string"), *paths)).count() == 0
