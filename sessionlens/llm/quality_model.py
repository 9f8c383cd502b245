"""A quality score from a sparse ensemble of rules.

Shallow trees are grown on text statistics; every path from a root becomes a
rule, a conjunction of thresholds.  A logistic model with a lasso penalty keeps
few of them.  What remains is one built-in column expression, so scoring needs
no Python and no model file.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlens.llm.quality_rules import text_statistics
from sessionlens.llm.storage import stored

#: Most labelled rows that the rules are learnt from; scoring reads all rows.
SAMPLE_ROWS = 20_000

FEATURES = {
    "mean_word_length": "word_chars / n_words",
    "symbol_share": "n_symbols / n_words",
    "repeat_share": "n_repeat_words / n_words",
    "stop_word_share": "n_stop_words / n_words",
    "dup_line_share": "n_dup_lines / n_lines",
    "words_per_line": "n_words / n_lines",
    "upper_share": "n_upper / word_chars",
    "mark_share": "n_marks / n_words",
    "n_words": "n_words / 1",
}

Rule = tuple[tuple[str, str, float], ...]


def features(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``features``, the statistics by name; a text without words has zeros."""
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    # the input's own columns stay apart, as some may bear a statistic's name
    own = docs.select(F.struct(*[f"`{c}`" for c in docs.columns if c != "features"]).alias("__row"), text.alias(text_col))
    counts = own.withColumns(
        {
            "n_upper": F.length(F.regexp_replace(text, r"\P{Lu}+", "")),
            "n_marks": F.length(F.regexp_replace(text, r"[^!?;:|]+", "")),
        }
    )
    rows = text_statistics(counts, text_col)
    shares = [F.expr(f"coalesce(try_divide({e.replace(' / ', ', ')}), 0D)").cast("double").alias(n) for n, e in FEATURES.items()]
    return rows.select("__row.*", F.struct(*shares).alias("features"))


def _paths(node, so_far: Rule = ()) -> list[Rule]:
    """Every path from the root of a fitted tree, without the empty one."""
    found = [so_far] if so_far else []
    if node.numDescendants():
        name, at = list(FEATURES)[node.split().featureIndex()], node.split().threshold()
        found += _paths(node.leftChild(), (*so_far, (name, "<=", at)))
        found += _paths(node.rightChild(), (*so_far, (name, ">", at)))
    return found


def _holds(rule: Rule) -> str:
    return " AND ".join(f"features.{name} {sign} {value!r}D" for name, sign, value in rule)


def fit_rules(sample: DataFrame, trees: int = 12, depth: int = 3, penalty: float = 0.002) -> tuple[float, dict[Rule, float]]:
    """Intercept and weights of the rules kept, from ``features`` and ``label`` (0 or 1).

    With labels of one kind only, or none, there are no rules and the intercept
    gives the smoothed share of label 1.
    """
    n, ones = sample.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0))).first()
    if not 0 < ones < n:
        return math.log((ones + 0.5) / (n - ones + 0.5)), {}
    vector = array_to_vector(F.array(*[f"features.{name}" for name in FEATURES]))
    forest = RandomForestClassifier(featuresCol="vector", numTrees=trees, maxDepth=depth, seed=1, featureSubsetStrategy="onethird")
    fitted = forest.fit(sample.select("label", vector.alias("vector")))
    rules = list(dict.fromkeys(rule for tree in fitted.trees for rule in _paths(tree._java_obj.rootNode())))
    if not rules:  # no statistic tells the labels apart
        return math.log((ones + 0.5) / (n - ones + 0.5)), {}
    held = array_to_vector(F.array(*[F.expr(f"CAST({_holds(rule)} AS double)") for rule in rules]))
    lasso = LogisticRegression(featuresCol="vector", regParam=penalty, elasticNetParam=1.0, standardization=False, maxIter=60)
    model = lasso.fit(sample.select("label", held.alias("vector")))
    return model.intercept, {rule: w for rule, w in zip(rules, model.coefficients.toArray().tolist()) if abs(w) > 1e-6}


def score_column(intercept: float, weights: dict[Rule, float]) -> Column:
    """The rules as one column expression over ``features``: the chance of label 1."""
    terms = [f"{intercept!r}D", *(f"IF({_holds(rule)}, {weight!r}D, 0D)" for rule, weight in weights.items())]
    return F.expr(f"1 / (1 + exp(-({' + '.join(terms)})))")


def quality_scores(
    docs: DataFrame, labels: DataFrame, label_col: str = "quality", sample_rows: int = SAMPLE_ROWS, id_col: str = "doc_id"
) -> DataFrame:
    """``docs`` with ``score``, learnt from ``labels`` (``doc_id`` and ``label_col``).

    At most ``sample_rows`` labels are used, chosen by a hash of the id.  Null
    labels and ids are ignored.  Null and empty texts are scored like texts without
    words.  Columns named ``score`` or ``features`` are replaced.
    """
    known = labels.select(F.col("doc_id").alias("__id"), F.col(label_col).cast("double").alias("label")).dropna()
    known = known.orderBy(F.xxhash64("__id"), "__id", "label").limit(sample_rows)
    # two numbers for each of at most sample_rows rows
    chosen = docs.select(F.col(id_col), "text").join(F.broadcast(known), F.col(id_col) == F.col("__id"))
    sample = stored(features(chosen.select("text", "label")).select("features", "label"), "quality-sample")
    scored = features(docs).withColumn("score", score_column(*fit_rules(sample)))
    return scored.drop("features")
