"""Group spelling variants: rare words under the common word that is one edit away.

Near words are found by composing three finite-state machines: the vocabulary's
acceptor, a transducer that makes exactly one edit, and the acceptor again.  An
edit leaves three quarters of a word as they are.  So the composition falls into parts,
one for all words that share what surrounds a quarter: only the quarter's letters are
read by the machines.  Parts are spread over the cluster.  They stay small however many
words there are, as a quarter has few letters.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlens.llm.storage import stored

LETTERS = r"[A-Za-zÀ-ÿ]+"
#: States and pairs that a task holds at a time.
MOST_STATES = 20_000
MOST_PAIRS = 50_000


def text_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """One row for each run of letters in a text, as ``word`` beside the other columns.

    A-Z become lower case, other letters stay.  Null texts and texts without letters
    give no rows.
    """
    upper = "".join(map(chr, range(ord("A"), ord("Z") + 1)))
    lowered = F.translate(f"`{text_col}`", upper, upper.lower())
    kept = [f"`{c}`" for c in docs.columns if c not in (text_col, "word")]
    return docs.select(*kept, F.explode(F.regexp_extract_all(lowered, F.lit(LETTERS), F.lit(0))).alias("word"))


class OneEdit:
    """A minimal acceptor of many word lists, and its pairs that are one edit apart."""

    def __init__(self):
        self.numbers: dict[tuple, int] = {}
        self.states: list[tuple[bool, dict[str, int]]] = []
        self.accepted = cache(self._accepted)
        self.common = cache(self._common)
        self.edited = cache(self._edited)

    def forget(self) -> None:
        for kept in (self.accepted, self.common, self.edited):
            kept.cache_clear()
        self.numbers.clear()
        self.states.clear()

    def add(self, words: list[str], depth: int = 0) -> int:
        """State that accepts what follows the first ``depth`` letters of sorted, distinct words."""
        ends = len(words[0]) == depth
        arcs, start = {}, int(ends)
        while start < len(words):
            letter, end = words[start][depth], start + 1
            while end < len(words) and words[end][depth] == letter:
                end += 1
            arcs[letter] = self.add(words[start:end], depth + 1)
            start = end
        number = self.numbers.setdefault((ends, *arcs.items()), len(self.states))
        if number == len(self.states):
            self.states.append((ends, arcs))
        return number

    def _accepted(self, state: int) -> list[str]:
        ends, arcs = self.states[state]
        return [""] * ends + [a + x for a, to in arcs.items() for x in self.accepted(to)]

    def _common(self, p: int, q: int) -> list[str]:
        """Strings accepted from both states."""
        if p == q:
            return self.accepted(p)
        (p_ends, p_arcs), (q_ends, q_arcs) = self.states[p], self.states[q]
        return [""] * (p_ends and q_ends) + [
            a + x for a in p_arcs.keys() & q_arcs.keys() for x in self.common(*sorted((p_arcs[a], q_arcs[a])))
        ]

    def _edited(self, state: int) -> list[tuple[str, str]]:
        """Pairs accepted from ``state`` that differ by one letter, each once; a shorter one comes first."""
        arcs = list(self.states[state][1].items())
        found = [(a + x, a + y) for a, to in arcs for x, y in self.edited(to)]
        for i, (a, p) in enumerate(arcs):
            found += [(a + x, b + x) for b, q in arcs[i + 1 :] for x in self.common(*sorted((p, q)))]
            # of a run of equal letters, the last one counts as inserted
            found += [(x, a + x) for x in self.common(*sorted((state, p))) if x[:1] != a]
        return found


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names, edit, found = ["a", "a_n", "b", "b_n"], OneEdit(), []
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for (size, before, after), part in groupby(rows, itemgetter(0, 1, 2)):
        counts, size = {middle: n for *_, middle, n in part}, size - len(before) - len(after)
        if len(counts) == 1 or min(map(len, counts)) > size:
            continue
        for x, y in edit.edited(edit.add(sorted(counts))):
            if len(x) > size:
                continue  # both are longer: another part has them
            if before and y[1:] == x:
                continue  # the quarter before has them, too
            found.append((before + x + after, counts[x], before + y + after, counts[y]))
        if len(edit.states) > MOST_STATES:
            edit.forget()
        if len(found) > MOST_PAIRS:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*found))), names)
            found = []
    if found:
        yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*found))), names)


def near_words(vocabulary: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) of words one inserted, deleted or replaced letter apart, with ``a_n`` and ``b_n``.

    ``vocabulary`` has distinct words ``word`` of two letters or more and their counts ``n``.
    Each pair comes once.
    """
    parts = []
    for size in ("length(word)", "(length(word) - 1)"):  # of the shorter word of a pair
        for i in range(4):
            before, after = f"{i} * {size} div 4", f"{size} - {i + 1} * {size} div 4"
            parts.append(f"struct({size} AS size, left(word, {before}) AS before, right(word, {after}) AS after)")
    rows = vocabulary.select("word", "n", F.inline(F.array(*map(F.expr, parts))))
    rows = rows.where("length(before) + length(after) < size")  # short words have fewer parts
    middle = F.expr("substring(word, length(before) + 1, length(word) - length(before) - length(after))").alias("middle")
    rows = rows.select("size", "before", "after", middle, "n")
    rows = rows.repartition("size", "before", "after").sortWithinPartitions("size", "before", "after")
    return rows.mapInArrow(_pairs, "a string, a_n bigint, b string, b_n bigint")


def spelling_variants(words: DataFrame, least_letters: int = 5, least_count: int = 3, ratio: int = 2) -> DataFrame:
    """Each frequent ``word`` with the more common word that it is probably a variant of.

    ``words`` has a row for each occurrence in its column ``word``; null words and other
    columns don't count.  Words need ``least_letters`` letters and ``least_count``
    occurrences ``n``.  ``n_near`` counts the words one edit away.  ``form`` is the most
    frequent of them (ties: the first in code-point order), if its count ``form_n`` is at
    least ``ratio`` times ``n``, else null.  ``root`` is reached by following forms to the
    last one.  No words give no rows.
    """
    if least_letters < 2 or ratio < 2:
        raise ValueError("words need two letters, and forms twice the count of their variants")
    counts = words.where(F.length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n"))
    counts = stored(counts.where(F.col("n") >= least_count), "vocabulary")
    pairs = near_words(counts).select(F.expr("inline(array(struct(a AS word, b AS near, b_n AS near_n), struct(b AS word, a AS near, a_n AS near_n)))"))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    best = pairs.groupBy("word").agg(F.count("*").alias("n_near"), best)
    far = F.coalesce(-F.col("best.less") >= ratio * F.col("n"), F.lit(False))
    forms = counts.join(best, "word", "left").select(
        "word",
        F.when(far, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(far, -F.col("best.less")).alias("form_n"),
    )
    forms = stored(forms, "spelling-forms")
    # every round doubles the steps taken; counts double with each step, so there are few
    roots = forms.where("form is not null").select("word", F.col("form").alias("root"))
    open_ = True
    while open_:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        roots = stored(roots, "spelling-roots")
        open_ = not roots.where("moved").isEmpty()
        roots = roots.drop("moved")
    found = forms.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
    return found.select("word", "form", "root", "n", "n_near", "form_n")
