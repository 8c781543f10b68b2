"""Score encoded patients with their cohort's model bundle in one shuffle-free pass, for batch or streaming input."""

from __future__ import annotations

from pyspark.sql import DataFrame

from riskloom.frames import with_columns, project
from riskloom.functions.json_objects import try_parse_object
from riskloom.functions.literals import array, literal, lookup, is_in, quote_identifier
from riskloom.functions.rates import risk_level
from riskloom.functions.text import finite_or_null, try_cast_number
from riskloom.functions.vectors import apply_by_key
from riskloom.models.bundle import Bundle, Bundles, get_preparations
from riskloom.models.calibration import read_bundle_table
from riskloom.models.scoring import with_probability
from riskloom.operators.conformal import band_bounds
from riskloom.operators.designs import Design
from riskloom.operators.encoding import (
    encode,
    encode_texts,
    fixed_input_positions,
    input_positions,
)
from riskloom.operators.ranking import count_below


def bundle_attribute(bundles: Bundles, name: str, value_type: str) -> str:
    """Return SQL that looks up a bundle attribute by each row's `cohort`."""
    return lookup(
        "cohort",
        {cohort: getattr(bundle, name) for cohort, bundle in bundles.items()},
        value_type,
    )


def with_served_probability(encoded: DataFrame, bundles: Bundles) -> DataFrame:
    return with_probability(
        encoded, "cohort", {cohort: bundle.model for cohort, bundle in bundles.items()}
    )


def with_predictions(encoded: DataFrame, bundles: Bundles) -> DataFrame:
    """Add the prediction columns. The probability band and novelty flag are null for uncalibrated bundles."""
    cutoffs = lookup(
        "cohort",
        {
            cohort: bundle.detector.cutoff
            for cohort, bundle in bundles.items()
            if bundle.detector
        },
        "double",
    )
    novelty = apply_by_key(
        {cohort: bundle.novelty for cohort, bundle in bundles.items()},
        "cohort",
        returns="array<double>",
    )
    scored = with_columns(
        with_served_probability(encoded, bundles).withColumn("novelty", novelty),
        out_of_distribution=f"novelty[0] > {cutoffs}",
        decision_threshold=bundle_attribute(bundles, "decision_threshold", "double"),
        display_name=bundle_attribute(bundles, "display_name", "string"),
        half_width=bundle_attribute(bundles, "half_width", "double"),
    )
    positive_label, negative_label = (
        bundle_attribute(bundles, f"{outcome}_label", "string")
        for outcome in ("positive", "negative")
    )
    return with_columns(
        scored,
        **band_bounds("half_width"),
        predicted_label=f"if(probability >= decision_threshold, {positive_label}, {negative_label})",
        risk_level=risk_level("probability"),
        confidence="greatest(probability, 1 - probability)",
    ).drop("half_width")


def _with_novelty_score(
    predictions: DataFrame, bundles: Bundles, id_col: str
) -> DataFrame:
    """Add the exact fraction of training rows with a smaller distance, using the bundle's distance table if any."""
    scored = with_columns(
        predictions, distance="novelty[0]", novelty_score="novelty[1]"
    ).drop("novelty")
    if any(bundle.tables for bundle in bundles.values()):
        train_distances = with_columns(
            read_bundle_table(predictions.sparkSession, bundles, "distances"),
            distance="value",
        )
        ranked = count_below(
            scored, train_distances, ["cohort"], "distance", [id_col], "copies"
        )
        scored = with_columns(
            ranked,
            novelty_score="coalesce(try_divide(n_below, n_population), novelty_score)",
        )
    return scored.drop("distance", "n_below", "n_population")


def with_individual_predictions(
    encoded: DataFrame, bundles: Bundles, id_col: str
) -> DataFrame:
    """Apply `with_predictions` for individual patient results, adding the novelty score and filling in defaults.

    Null band bounds default to the point estimate, and a null out-of-distribution flag defaults to false.
    """
    return with_columns(
        _with_novelty_score(with_predictions(encoded, bundles), bundles, id_col),
        probability_low="coalesce(probability_low, probability)",
        probability_high="coalesce(probability_high, probability)",
        out_of_distribution="coalesce(out_of_distribution, false)",
    )


def score_table(patients: DataFrame, bundle: Bundle) -> DataFrame:
    """Append predictions to a table or stream with one raw column per model input. Extra columns are allowed.

    An uncalibrated bundle appends no band or novelty columns. Unparseable numeric inputs are treated as missing.
    """
    dtypes = dict(patients.dtypes)
    if missing_cols := sorted(
        name for name in bundle.preparation.input_names if name not in dtypes
    ):
        raise ValueError(
            f"Missing required columns for {bundle.cohort}: {', '.join(missing_cols)}."
        )

    def numeric_expr(name: str) -> str:
        return (
            try_cast_number(quote_identifier(name))
            if dtypes[name] == "string"
            else finite_or_null(quote_identifier(name))
        )

    def categorical_expr(name: str) -> str:
        return (
            quote_identifier(name)
            if dtypes[name] == "string"
            else f"string({finite_or_null(quote_identifier(name))})"
        )

    inputs = project(
        patients,
        given="struct(*)",
        cohort=literal(bundle.cohort),
        measurements=array(
            (numeric_expr(rule.name) for rule in bundle.preparation.of_kind("numeric")),
            "double",
        ),
        choices=array(
            (
                categorical_expr(rule.name)
                for rule in bundle.preparation.of_kind("categorical")
            ),
            "string",
        ),
    )
    predictions = with_predictions(
        encode(inputs, "cohort", {bundle.cohort: bundle.preparation}),
        {bundle.cohort: bundle},
    )
    band_cols = (
        ["probability_low", "probability_high"] if bundle.half_width is not None else []
    )
    novelty_cols = ["out_of_distribution"] if bundle.detector else []
    score_cols = [
        "probability",
        *band_cols,
        "predicted_label",
        "risk_level",
        *novelty_cols,
    ]
    return predictions.select(
        *(
            f"given.{quote_identifier(name)}"
            for name in dtypes
            if name not in score_cols
        ),
        *score_cols,
    )


def encode_logged_inputs(log_df: DataFrame, bundles: Bundles) -> DataFrame:
    """Encode each log row whose `patient_input` is a JSON object. For duplicate keys, the last value is used."""
    parse_expr = try_parse_object("patient_input")
    parsed = project(
        log_df.where(is_in("cohort", bundles)),
        "prediction_id",
        "cohort",
        inputs=f"explode({parse_expr})",
    )
    inputs = with_columns(
        parsed, names="reverse(map_keys(inputs))", texts="reverse(map_values(inputs))"
    )
    indexed = with_columns(
        inputs, **input_positions("names", get_preparations(bundles))
    )
    return encode_texts(indexed, "texts", get_preparations(bundles)).select(
        "prediction_id", "cohort", "features"
    )


def encode_records(design: Design, bundles: Bundles) -> Design:
    """Encode cleaned records with the same bundle preprocessing that is applied at scoring time."""
    design = design.keep(lambda trial: trial.cohort in bundles)

    def reorder_for_bundle(array_col: str, kind: str) -> str:
        fields_by_cohort = {
            trial.cohort: getattr(trial.layout, f"{kind}_fields")
            for trial in design.trials
        }
        names = {
            cohort: [field.name for field in fields]
            for cohort, fields in fields_by_cohort.items()
        }
        return f"transform({fixed_input_positions(names, get_preparations(bundles), kind)}, place -> get({array_col}, place))"

    reordered = with_columns(
        design.rows,
        measurements=reorder_for_bundle("measurements", "numeric"),
        choices=reorder_for_bundle("choices", "categorical"),
    )
    return design.with_rows(encode(reordered, "cohort", get_preparations(bundles)))
