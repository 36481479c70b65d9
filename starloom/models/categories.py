"""Predict a product's category from its name tokens and brand using naive Bayes.

The model is a table of weights per word and category, and scoring is a join against it, so neither
the vocabulary nor the set of categories has to fit in one process.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    isnull,
    lit,
    nullif,
    regexp_extract_all,
    struct,
    when,
)

from starloom.functions.text import fold_ascii
from starloom.operators.lookup import lookup_join
from starloom.scratch import materialize

log = logging.getLogger(__name__)

# Pseudo-count added to every word, distributed according to the category priors,
# so that rare words have little influence.
SMOOTHING = 4.0
# One in every N labelled products, selected by id, is held out to measure accuracy.
HOLD_OUT_EVERY = 5


@dataclass(frozen=True)
class CategoryModel:
    """A log ``prior`` per category and a log ``weight`` per observed word-category pair."""

    priors: DataFrame
    weights: DataFrame

    @classmethod
    def fit(cls, labelled: DataFrame) -> "CategoryModel":
        """Estimate category priors and word weights from labelled products."""
        share = col("count") / labelled.agg(count("*")).scalar()
        counts = labelled.groupBy("category").count()
        priors = materialize(
            counts.select(
                "category", share.alias("share"), _fixed_point_log(share).alias("prior")
            )
        )
        word_counts = (
            _tokenize_products(labelled, "category").groupBy("word", "category").count()
        )
        weight = _fixed_point_log(1 + col("count") / (SMOOTHING * col("share"))).alias(
            "weight"
        )
        weights = lookup_join(word_counts, priors, ["category"]).select(
            "word", "category", "prior", weight
        )
        return cls(priors, materialize(weights))

    def predict(self, products: DataFrame) -> DataFrame:
        """Add ``predicted_category``, which is null only if the model has no categories.

        A category that never co-occurred with any of a product's words scores only its prior, so
        among those only the most frequent needs to be considered.
        """
        scores = (
            lookup_join(
                _tokenize_products(products, "product_id"),
                self.weights,
                ["word"],
                "inner",
            )
            .groupBy("product_id", "category")
            .agg((F.max("prior") + F.sum("weight")).alias("score"))
        )
        best = scores.groupBy("product_id").agg(
            F.max(struct("score", "category")).alias("best")
        )
        top_prior = self.priors.agg(
            F.max(struct(col("prior").alias("score"), "category"))
        )
        prediction = greatest("best", top_prior.scalar())["category"].alias(
            "predicted_category"
        )
        return products.join(best, "product_id", "left").select(
            *products.columns, prediction
        )


def predict_categories(products: DataFrame) -> tuple[DataFrame, float | None]:
    """Fit the model on the training split and predict a category for every product.

    Returns each product's ``data_split`` and ``predicted_category``, and the accuracy on the test
    split, or None if that split is empty.
    """
    split = (
        when(isnull("category"), "unlabelled")
        .when(col("product_id") % HOLD_OUT_EVERY == 0, "test")
        .otherwise("train")
        .alias("data_split")
    )
    dataset = materialize(
        products.select("product_id", "product_name", "brand", "category", split)
    )
    model = CategoryModel.fit(dataset.where("data_split = 'train'"))
    predictions = materialize(model.predict(dataset).drop("product_name", "brand"))
    test_set = predictions.where("data_split = 'test'")
    accuracy = test_set.selectExpr("avg(int(predicted_category <=> category))").first()[
        0
    ]
    log.info("Accuracy on the held-out products: %s", accuracy)
    return predictions, accuracy


def _tokenize_products(products: DataFrame, key_col: str) -> DataFrame:
    """Emit one row per distinct name token and one for the brand, skipping numeric name tokens."""
    name_words = regexp_extract_all(
        fold_ascii("product_name"), lit(r"\p{L}[\p{L}\p{M}\d]*"), 0
    )
    brand = concat(lit("brand "), nullif(fold_ascii("brand"), lit("")))
    words = array_append(array_distinct(coalesce(name_words, array())), brand)
    return products.select(key_col, explode(words).alias("word")).where(
        "word IS NOT NULL"
    )


def _fixed_point_log(value: Column) -> Column:
    """Return the log in integer millionths, so sums and ties do not depend on summation order."""
    return F.round(F.log(value) * 1e6).cast("bigint")
