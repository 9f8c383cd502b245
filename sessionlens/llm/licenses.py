"""License notices in texts, by exact set-similarity search.

Every template is a set of words.  Its words are ordered by how often the whole
corpus holds them, rarest first.  A block of text that contains enough of the
template must hold one of its first few words (prefix filter), so only places of
those are looked at, and only where the words around them hold enough of it.  A
block is a window of twice a template's length.  Every block around such a place
is tried, so a passage of up to that length is found wherever it stands.  Phrases
ask for all their words, and then for the words standing one after another.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NOT_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Template:
    label: str
    text: str
    #: Phrases must stand word by word; other templates need ``share`` of their words in a block.
    phrase: bool = False

    @property
    def words(self) -> list[str]:
        return self.text.split()


TEMPLATES = (
    Template("mit", "under the mit license", phrase=True),
    Template("apache-2", "apache license version 2", phrase=True),
    Template("cc-by-nc", "cc by nc", phrase=True),
    Template("gpl-3", "licensed under the gnu general public license version 3"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    Template("mpl-2", "subject to the terms of the mozilla public license v 2 0"),
    Template("cc-by-sa", "licensed under a creative commons attribution sharealike license"),
)


def words_of(text: Column) -> Column:
    """ASCII-lower-cased words of letters, digits and non-ASCII characters."""
    lower = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.array_remove(F.split(lower, NOT_WORDS), "")


def _literal(words: list[str]) -> str:
    return "array(" + ", ".join(f"'{w}'" for w in words) + ")"


def license_notices(
    docs: DataFrame, templates: tuple[Template, ...] = TEMPLATES, share: float = 0.9, text_col: str = "text"
) -> DataFrame:
    """``docs`` with ``n_words``, ``places`` and ``blocks``.

    ``places`` lists each phrase found as (``start``, ``label``), words counted
    from 0; ``blocks`` lists blocks that hold at least ``share`` of a template's
    distinct words as (``start``, ``label``, ``score``), the best one around each
    rare word, and of equal ones the last.  Null and empty texts
    have no words and empty lists.  Columns with these names are replaced.
    """
    known = sorted({w for t in templates for w in t.words})
    counted = docs.select(F.explode(F.filter(words_of(F.col(f"`{text_col}`")), lambda w: w.isin(known))).alias("word"))
    # one row for each word of the templates
    often = {r["word"]: r["n"] for r in counted.groupBy("word").agg(F.count("*").alias("n")).collect()}

    places, blocks, rare = [], [], set()
    for t in templates:
        ordered = sorted(set(t.words), key=lambda w: (often.get(w, 0), w))
        need = len(ordered) if t.phrase else -(-int(1000 * share * len(ordered)) // 1000)
        first = ordered[: len(ordered) - need + 1]
        rare.update(first)
        if t.phrase:
            n = len(t.words)
            for at in [i for i, w in enumerate(t.words) if w == first[0]][:1]:
                places.append(
                    f"transform(filter(__hits, i -> __words[i] = '{first[0]}' AND i >= {at} AND "
                    f"slice(__words, greatest(i - {at}, 0) + 1, {n}) = {_literal(t.words)}), "
                    f"i -> struct(i - {at} AS start, '{t.label}' AS label))"
                )
            continue
        n = len(t.words)
        near = f"filter(__hits, i -> __words[i] IN ({', '.join(repr(w) for w in first)}))"
        held = lambda start, length: f"size(array_intersect({_literal(ordered)}, slice(__words, {start} + 1, {length})))"
        # all that any block with this word can hold
        near = f"filter({near}, i -> {held(f'greatest(i - {2 * n - 1}, 0)', f'least(i, {2 * n - 1}) + {2 * n}')} >= {need})"
        # a block that starts with another word holds no more than the next one that starts with a word of the template
        starts = f"filter(sequence(greatest(i - {2 * n - 1}, 0), i), b -> array_contains({_literal(ordered)}, __words[b]))"
        best = f"array_max(transform({starts}, b -> struct({held('b', 2 * n)} AS held, b AS start)))"
        found = f"filter(array_distinct(transform({near}, i -> {best})), x -> x.held >= {need})"
        blocks.append(f"transform({found}, x -> struct(x.start AS start, '{t.label}' AS label, x.held / {len(ordered)}D AS score))")
    rows = docs.withColumn("__words", words_of(F.col(f"`{text_col}`")))
    hit = F.filter(F.transform("__words", lambda w, i: F.when(w.isin(sorted(rare)), i)), lambda i: i.isNotNull())
    rows = rows.withColumn("__hits", hit)
    found = {
        "n_words": F.size("__words").cast("long"),
        "places": F.expr(f"array_sort(concat({', '.join(places)}))"),
        "blocks": F.expr(f"array_sort(concat({', '.join(blocks)}))"),
    }
    kept = [f"`{c}`" for c in docs.columns if c not in found]
    # a generator keeps later filters, and repeated work, above this point
    return rows.select(*kept, F.inline(F.array(F.struct(*[c.alias(n) for n, c in found.items()]))))
