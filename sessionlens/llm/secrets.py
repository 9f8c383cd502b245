"""Secrets in texts, found through a trigram index.

Each rule's regular expression gives a Boolean query over trigrams.  An inverted
index of just those trigrams is built over all texts, its postings are
intersected, and only the texts that remain are searched with the expression.
Rules without a mandatory trigram search every text.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlens.llm.storage import stored
from sessionlens.llm.trigrams import trigram_query


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0


_KEYWORD = "(" + "|".join(
    "".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in word)
    for word in ("password", "passwd", "secret", "token", "api_?key")
) + ")"

#: A private key from its BEGIN line to its END line.  Where that is missing, the key
#: ends with the last header, long run of base64 (also with written-out line breaks,
#: quotes or comment signs between runs) or line of nothing but base64.
_PRIVATE_KEY = (
    "-----BEGIN [A-Z ]*PRIVATE KEY-----(?:"
    "[^-]*+(?:-(?!----)[^-]*+)*+-{5,}END [A-Z ]*PRIVATE KEY-----|(?:"
    r"\s*+(?:Proc-Type|DEK-Info):[^\r\n\\]*+"
    r"""|[\s"'>,;+#*|-]*+[A-Za-z0-9+/=\\]{20,}+"""
    r"|[ \t]*+\r?\n[ \t>]*+[A-Za-z0-9+/=]++(?=[ \t]*+(?:[\r\n]|$))"
    ")*+)"
)

RULES = (
    Rule("assign", _KEYWORD + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    Rule("access", "AKIA[A-Z0-9]+", 20),
    Rule("hex", "[0-9a-f]{24,}"),
    Rule("private_key", _PRIVATE_KEY),
    Rule("github", "gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("slack", "xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)

#: Matches that are handled together in a text with very many.
BLOCK = 256


def trigram_postings(docs: DataFrame, trigrams: list[str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Inverted index (``trigram`` number, ``doc_id``) of the given trigrams over whole texts."""
    text = F.lower(f"`{text_col}`")
    held = F.array_compact(F.array(*[F.when(F.contains(text, F.lit(t)), F.lit(i)) for i, t in enumerate(trigrams)]))
    return docs.select(F.col(id_col).alias("doc_id"), F.explode(held).alias("trigram"))


def _candidates(docs: DataFrame, rules: tuple[Rule, ...], id_col: str, text_col: str) -> DataFrame | None:
    """``__id`` and ``__rules``, the numbers of the rules whose trigrams the text holds."""
    queries = {i: q for i, r in enumerate(rules) if (q := trigram_query(r.pattern))}
    trigrams = sorted({t for q in queries.values() for way in q for t in way})
    if not trigrams:
        return None
    # ids that repeat or are missing share their postings, which only widens what is searched
    held = trigram_postings(docs, trigrams, id_col, text_col).groupBy("doc_id")
    held = held.agg(*[F.max((F.col("trigram") == i).cast("int")).alias(f"t{i}") for i in range(len(trigrams))])
    has = lambda way: reduce(Column.__and__, [F.col(f"t{trigrams.index(t)}") == 1 for t in sorted(way)])
    fits = [F.when(reduce(Column.__or__, [has(w) for w in q]), F.lit(i)) for i, q in queries.items()]
    held = held.select(F.col("doc_id").alias("__id"), F.array_compact(F.array(*fits)).alias("__rules"))
    return stored(held.where(F.size("__rules") > 0), "secret-candidates")


def _spans(number: int, rule: Rule) -> str:
    """SQL for the rule's matches in ``__text`` as (start, rule number, end), in code points.

    What stands between matches gives their places, so one search serves all.  They are
    added up in blocks, since each step copies the list that it adds to.
    """
    pattern = "'" + rule.pattern.replace("\\", "\\\\").replace("'", "\\'") + "'"
    none = f"array_repeat(struct(0 AS start, {number} AS rule, 0 AS end), 0)"
    here = "t.at + length(m.gaps[i])"
    found = f"""transform(array(struct(split(__text, {pattern}, -1) AS gaps, regexp_extract_all(__text, {pattern}, 0) AS hits,
        regexp_extract_all(__text, {pattern}, {rule.group}) AS own)), m ->
        aggregate(sequence(0, size(m.hits) - 1, {BLOCK}), struct(0 AS at, {none} AS spans), (s, b) ->
            aggregate(sequence(b, least(b + {BLOCK}, size(m.hits)) - 1), struct(s.at AS at, {none} AS spans), (t, i) ->
                struct({here} + length(m.hits[i]) AS at, IF(length(m.own[i]) >= {rule.least}, array_append(t.spans,
                    struct({here} AS start, {number} AS rule, {here} + length(m.hits[i]) AS end)), t.spans) AS spans),
                t -> struct(t.at AS at, concat(s.spans, t.spans) AS spans)), s -> s.spans))[0]"""
    return f"IF(array_contains(__rules, {number}) AND regexp_like(__text, {pattern}), {found}, array())"


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``secrets``: (``start``, ``rule``, ``end``) of each match, by start.

    ``rule`` is a place in ``rules``; matches of one rule don't overlap.  Null and
    empty texts have an empty list; so has an unmatched text.  Rows keep their
    number whatever their ids.  A column named ``secrets`` is replaced.
    """
    always = [i for i, r in enumerate(rules) if not trigram_query(r.pattern)]
    wanted = F.array(*[F.lit(i) for i in always]).cast("array<int>")
    found = _candidates(docs, rules, id_col, text_col)
    rows = docs
    if found is not None:
        rows = docs.join(found, docs[id_col].eqNullSafe(found["__id"]), "left").drop("__id")
        wanted = F.concat(wanted, F.coalesce("__rules", F.array().cast("array<int>")))
    rows = rows.withColumns({"__rules": wanted, "__text": F.coalesce(F.col(f"`{text_col}`"), F.lit(""))})
    spans = F.expr(f"array_sort(concat({', '.join(_spans(i, r) for i, r in enumerate(rules))}))")
    kept = [f"`{c}`" for c in docs.columns if c != "secrets"]
    # a generator keeps later filters, and repeated work, above this point
    return rows.select(*kept, F.inline(F.array(F.struct(spans.alias("secrets")))))


def redact_secrets(found: DataFrame, mark: str = "[SECRET]", text_col: str = "text") -> DataFrame:
    """Result of :func:`find_secrets` with every secret in the text replaced by ``mark``.

    Overlapping secrets become one mark.  The column ``secrets`` is dropped.
    """
    text = f"`{text_col}`"
    # ``rest`` is the text from ``at`` on, so no step looks at the whole text again
    folded = f"""aggregate(sequence(1, size(secrets), {BLOCK}), struct(0 AS at, '' AS done, {text} AS rest), (s, b) ->
        aggregate(slice(secrets, b, {BLOCK}), struct(s.at AS at, array('') AS parts), (t, x) ->
            IF(x.end <= t.at, t, struct(x.end AS at, IF(x.start < t.at, t.parts, array_append(t.parts,
                concat(substring(s.rest, t.at - s.at + 1, x.start - t.at), '{mark}'))) AS parts)),
            t -> struct(t.at AS at, concat(s.done, array_join(t.parts, '')) AS done, substring(s.rest, t.at - s.at + 1) AS rest)),
        s -> concat(s.done, s.rest))"""
    return found.withColumn(text_col, F.expr(f"IF(size(secrets) > 0, {folded}, {text})")).drop("secrets")
