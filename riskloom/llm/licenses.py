"""Detect licence statements with a trained paragraph classifier and confirm them against templates.

A multinomial logistic regression on word unigrams and bigrams assigns each paragraph to a licence family or to the
*unknown* class. It is trained on templates augmented with word dropout and corpus text, and on negative examples
sampled from the corpus. A temperature and a logit offset for the unknown class are then calibrated on a holdout set.
A prediction is *confirmed* if the paragraph contains most n-grams of one of that family's templates.

Everything runs in the JVM, and the scan is a single projection with no shuffle. The vocabulary is limited to the
templates' n-grams, so the model's size does not depend on the corpus.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.frames import (
    aggregate,
    with_columns,
    with_columns_no_inline,
    project,
    union,
)
from riskloom.functions.literals import constant, double_array, literal, is_in
from riskloom.llm.license_templates import HARD_NEGATIVES, templates
from riskloom.llm.tables import sample_ids, with_sample_flag
from riskloom.llm.tasks import TEXT_SQL
from riskloom.settings import SEED
from riskloom.workspace import materialize

UNKNOWN = "unknown"

# Split paragraphs at blank lines and at line breaks that follow the end of a sentence. Wrapped lines stay together.
PARAGRAPH_BREAK = r"\n(?:\s*\n|(?<=[.!?]\r?\n))"
WORD_SEPARATOR = r"[^\p{L}\p{N}]+"

COPIES_PER_TEMPLATE = 24
WORD_DROPOUT_PERCENT = 8
HOLDOUT_MODULUS = 4
TRAINING_TASKS = 4
TEMPERATURES = (0.5, 0.63, 0.8, 1.0, 1.25, 1.6, 2.0)
UNKNOWN_OFFSETS = (-2.0, -1.0, -0.5, 0.0, 0.5, 1.0, 2.0)

_PARAGRAPHS = f"split({TEXT_SQL}, {literal(PARAGRAPH_BREAK)})"


def _words_sql(text: str) -> str:
    return f"array_remove(split(replace(lower({text}), 'licence', 'license'), {literal(WORD_SEPARATOR)}), '')"


def _ngrams_sql(text: str, vocabulary: Sequence[str] | None = None) -> str:
    """Return SQL for the distinct unigrams and bigrams of a text, restricted to `vocabulary` if given."""
    predicate = "gram IS NOT NULL" if vocabulary is None else is_in("gram", vocabulary)
    bigrams = "transform(words, (word, place) -> if(word IS NULL, NULL, concat(word, ' ', get(words, place + 1))))"
    words = f"transform({_words_sql(text)}, gram -> if({predicate}, gram, NULL))"
    return f"transform(array({words}), words -> array_distinct(filter(concat(words, {bigrams}), gram -> {predicate})))[0]"


def _features_sql(text: str, vocabulary: Sequence[str]) -> str:
    vocab_sql = constant(vocabulary, "array<string>")
    return f"transform({_ngrams_sql(text, vocabulary)}, gram -> int(array_position({vocab_sql}, gram)) - 1)"


@dataclass(frozen=True)
class LicenseModel:
    """Fitted classifier. `families[0]` is the unknown class; `templates` holds each template's features by family."""

    families: Sequence[str]
    vocabulary: Sequence[str]
    templates: Sequence[Sequence[Sequence[int]]]
    weights: np.ndarray
    intercepts: np.ndarray

    def logits(self, features: str) -> str:
        merge_sql = f"zip_with(total, {constant(self.weights.round(4), 'array<array<double>>')}[feature], (a, b) -> a + b)"
        return f"aggregate({features}, {double_array(self.intercepts)}, (total, feature) -> {merge_sql})"


def _similarity_sql(features: str, templates_sql: str) -> str:
    """Return SQL for the largest fraction of any template's features contained in the paragraph."""
    return f"array_max(transform({templates_sql}, wording -> size(array_intersect(wording, {features})) / size(wording)))"


def _softmax_sql(logits: str, class_index: str) -> str:
    return f"1 / aggregate({logits}, 0D, (total, logit) -> total + exp(logit - {logits}[{class_index}]))"


def _listed(spark: SparkSession, rows: Sequence[tuple[int, str]]) -> DataFrame:
    records = [
        {"number": index, "label": label, "wording": text}
        for index, (label, text) in enumerate(rows)
    ]
    records_sql = constant(
        records, "array<struct<number int, label int, wording string>>"
    )
    return spark.range(1, numPartitions=1).selectExpr(f"inline({records_sql})")


def _build_training_examples(
    templates_df: DataFrame, negatives: DataFrame, seed: int
) -> DataFrame:
    """Return labelled paragraphs: the negatives, plus templates augmented with word dropout and prepended context."""
    copies = with_columns(
        templates_df, copy=f"explode(sequence(0, {COPIES_PER_TEMPLATE - 1}))"
    )
    n_buckets = max(negatives.count(), 1)
    contexts = aggregate(
        with_columns(negatives, slot=f"pmod(hash(paragraph), {n_buckets})"),
        ["slot"],
        context="min(paragraph)",
    )
    copies = with_columns(
        copies, slot=f"pmod(hash({seed}, number, copy), {n_buckets})"
    ).join(contexts, "slot", "left")
    keep_word = (
        f"pmod(hash({seed}, number, copy, place), 100) >= {WORD_DROPOUT_PERCENT}"
    )
    augmented = f"concat_ws(' ', context, filter({_words_sql('wording')}, (word, place) -> {keep_word}))"
    return union(
        [
            project(
                copies,
                "label",
                paragraph=augmented,
                draw=f"xxhash64({seed}, number, copy)",
            ),
            with_columns(negatives, label="0", draw=f"xxhash64({seed + 1}, paragraph)"),
        ]
    )


def _calibrate_model(model: LicenseModel, holdout: DataFrame) -> LicenseModel:
    """Grid-search the temperature and unknown-class logit offset, and apply those that minimise holdout log loss."""
    grid = with_columns_no_inline(holdout, logits=model.logits("features"))
    grid = with_columns(grid, temperature=f"explode({double_array(TEMPERATURES)})")
    grid = with_columns(grid, shift=f"explode({double_array(UNKNOWN_OFFSETS)})")
    grid = with_columns(
        grid,
        logits="transform(logits, (logit, class) -> logit / temperature + if(class = 0, shift, 0))",
    )
    losses = aggregate(
        grid,
        ["temperature", "shift"],
        loss=f"avg(-ln({_softmax_sql('logits', 'label')} + 1e-12))",
    )
    _, temperature, shift = min(losses.select("loss", "temperature", "shift").collect())
    intercepts = model.intercepts / temperature + shift * (
        np.arange(len(model.families)) == 0
    )
    return replace(model, weights=model.weights / temperature, intercepts=intercepts)


def fit_license_model(
    docs: DataFrame,
    license_templates: Sequence[tuple[str, str]] | None = None,
    max_paragraphs: int = 4000,
    seed: int = SEED,
) -> LicenseModel:
    """Train a licence family classifier on `license_templates` (built-in by default), with negatives from `docs`.

    The unknown class is trained on a seeded sample of at most `max_paragraphs` paragraphs, excluding any that resemble
    a template. If none remain, it is trained on the built-in hard negatives alone.
    """
    license_templates = templates() if license_templates is None else license_templates
    families = [UNKNOWN, *dict.fromkeys(family for family, _ in license_templates)]
    labelled = [
        (families.index(family), text) for family, text in license_templates
    ] + [(0, text) for text in HARD_NEGATIVES]
    templates_df = _listed(docs.sparkSession, labelled)
    template_ngrams = (
        templates_df.where("label > 0")
        .selectExpr("label", _ngrams_sql("wording"))
        .collect()
    )
    # Put the most frequent n-grams first to shorten the linear search in `array_position`.
    vocabulary = [
        ngram
        for ngram, _ in Counter(
            ngram for _, ngrams in template_ngrams for ngram in ngrams
        ).most_common()
    ]
    features_by_family: list[list[list[int]]] = [[] for _ in families]
    for label, ngrams in template_ngrams:
        features_by_family[label].append(list(map(vocabulary.index, ngrams)))

    sampled = with_sample_flag(
        docs.select("doc_id", "text"), sample_ids(docs, max_paragraphs, seed), "sampled"
    )
    paragraphs = project(
        sampled.where("sampled"), paragraph=f"explode({_PARAGRAPHS})"
    ).distinct()
    paragraphs = paragraphs.orderBy(F.xxhash64(F.lit(seed), "paragraph")).limit(
        max_paragraphs
    )
    paragraphs = with_columns_no_inline(
        paragraphs, features=_features_sql("paragraph", vocabulary)
    )
    similarity = _similarity_sql(
        "features",
        f"flatten({constant(features_by_family, 'array<array<array<int>>>')})",
    )
    negatives = materialize(paragraphs.where(f"{similarity} < 0.7").select("paragraph"))

    examples = _build_training_examples(templates_df, negatives, seed).repartition(
        TRAINING_TASKS
    )
    is_holdout = f"pmod(draw, {HOLDOUT_MODULUS}) = 0"
    examples = materialize(
        project(
            examples,
            "label",
            held_out=is_holdout,
            features=_features_sql("paragraph", vocabulary),
        )
    )
    vectorizer = CountVectorizerModel.from_vocabulary(
        list(map(str, range(len(vocabulary)))), "names", "vector"
    )
    training = vectorizer.transform(
        with_columns(
            examples.where("NOT held_out"), names="CAST(features AS array<string>)"
        )
    )
    estimator = LogisticRegression(
        featuresCol="vector", family="multinomial", regParam=1e-4, standardization=False
    )
    lr_model = estimator.setMaxIter(60).fit(training)
    weights = lr_model.coefficientMatrix.toArray().T
    intercepts = lr_model.interceptVector.toArray()
    return _calibrate_model(
        LicenseModel(families, vocabulary, features_by_family, weights, intercepts),
        examples.where("held_out"),
    )


def scan_licenses(
    docs: DataFrame, model: LicenseModel, min_similarity: float = 0.75
) -> DataFrame:
    """Classify every paragraph of every document, and add or replace two columns.

    - `findings`: each paragraph predicted to belong to a licence family, as (zero-based `paragraph_no`, `family`,
      `probability`, `similarity` to the family's closest template, `confirmed` if that is at least `min_similarity`).
    - `licenses`: the distinct confirmed families in alphabetical order.

    Null and empty texts have no findings. Ties resolve to the unknown class, then to the earlier family. Rows are
    scored independently and other columns are preserved. Empty input returns an empty DataFrame.
    """
    templates_sql = f"{constant(model.templates, 'array<array<array<int>>>')}[p.class]"
    steps = [
        f"named_struct('number', number, 'features', {_features_sql('p', model.vocabulary)})",
        f"struct(p.number, p.features, {model.logits('p.features')} AS logits)",
        "struct(p.number, p.features, p.logits, int(array_position(p.logits, array_max(p.logits))) - 1 AS class)",
    ]
    classified = _PARAGRAPHS
    for step in steps:
        classified = f"transform({classified}, (p, number) -> {step})"
    scored = f"""transform(filter({classified}, p -> p.class > 0), p -> struct(
        p.number AS paragraph_no,
        {constant(model.families, "array<string>")}[p.class] AS family,
        {_softmax_sql("p.logits", "p.class")} AS probability,
        {_similarity_sql("p.features", templates_sql)} AS similarity))"""
    findings = F.transform(
        F.expr(scored),
        lambda x: x.withField("confirmed", x.similarity >= min_similarity),
    )
    confirmed = (
        "sort_array(array_distinct(filter(findings, found -> found.confirmed).family))"
    )
    # Wrap the findings in a generator so Spark evaluates them once rather than at every downstream reference.
    return with_columns(
        docs.withColumn("findings", F.explode_outer(F.array(findings))),
        licenses=confirmed,
    )
