"""Naive Bayes product category classifier, using product name words and a log-normal price model.

The model is a table of sums, so a product's own contribution can be subtracted exactly. Every prediction is therefore
leave-one-out and can be evaluated against the known category without leakage. To scale to many categories, a product
is scored only against those that share a word with it and the most frequent one in its price bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.text import plain_label
from tillhouse.operators.joins import skew_join
from tillhouse.sources.scratch import materialize

_IS_OWN_CATEGORY_SQL = "int(known <=> category)"


def impute_categories(products: DataFrame, smoothing: float = 2.0) -> DataFrame:
    """Return each product's known, predicted and imputed category.

    ``smoothing`` is a pseudocount of products added per word, distributed across categories by their priors.
    Within a category, prices are assumed to have a geometric standard deviation of 2.
    """
    name_words = F.regexp_extract_all(
        F.lower(F.coalesce("product_name", F.lit(""))), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    # Use decimals so that sums, and therefore tie-breaking, do not depend on row order.
    features = materialize(
        products.select(
            "product_id",
            plain_label("category").alias("known"),
            F.log2("price").cast("decimal(8,5)").alias("log_price"),
            F.array_distinct(name_words).alias("words"),
        )
    )
    words = features.select(
        "product_id", "known", "log_price", F.explode("words").alias("word")
    )

    category = F.col("known").alias("category")
    word_counts = (
        words.dropna(subset="known")
        .groupBy("word", category)
        .agg(F.count("*").alias("with_word"))
    )
    category_stats = features.groupBy(category).agg(
        F.count("*").alias("in_category"), F.sum("log_price").alias("log_prices")
    )
    category_stats = materialize(category_stats.dropna(subset="category"))
    category_stats = category_stats.withColumn(
        "labelled", category_stats.agg(F.sum("in_category")).scalar()
    )

    self_count = F.expr(_IS_OWN_CATEGORY_SQL)
    word_matches = skew_join(words, word_counts, "word").filter(
        F.col("with_word") > self_count
    )
    candidates = word_matches.select(
        "product_id",
        "known",
        "log_price",
        "category",
        (F.col("with_word") - self_count).alias("hits"),
    )
    candidates = candidates.unionByName(
        _get_modal_categories(features, category_stats).withColumn("hits", F.lit(0))
    )
    prior = (F.col("in_category") - self_count) / F.expr(
        "labelled - int(known IS NOT NULL)"
    )
    mean_log_price = (F.col("log_prices") - self_count * F.col("log_price")).cast(
        "double"
    ) / (F.col("in_category") - self_count)
    base_term = (F.log(prior) - F.pow(F.col("log_price") - mean_log_price, 2) / 2).cast(
        "decimal(8,5)"
    )
    word_term = F.log1p(F.col("hits") / (smoothing * prior)).cast("decimal(8,5)")

    grouped = skew_join(candidates, category_stats, "category").groupBy(
        "product_id", "category"
    )
    scores = grouped.agg((F.max(base_term) + F.sum(word_term)).alias("score"))
    predictions = scores.groupBy("product_id").agg(
        F.max(F.struct("score", "category"))["category"].alias("predicted")
    )
    return features.join(predictions, "product_id", "left").selectExpr(
        "product_id",
        "known AS known_category",
        "predicted AS predicted_category",
        "coalesce(known, predicted) AS filled_category",
    )


def _get_modal_categories(features: DataFrame, category_stats: DataFrame) -> DataFrame:
    """Return each product's leave-one-out modal ``category`` in its log2 price bucket, falling back to the global mode.

    Excluding one product can only promote the second-ranked category, so only the top two per bucket are joined.
    """
    products = features.drop("words").withColumn("octave", F.floor("log_price"))
    counts = (
        products.dropna(subset="known")
        .groupBy("octave", F.col("known").alias("category"))
        .count()
    )
    rank = F.row_number().over(
        Window.partitionBy("octave").orderBy(F.desc("count"), F.desc("category"))
    )
    bucket_candidates = skew_join(
        products,
        counts.withColumn("place", rank).filter("place <= 2").drop("place"),
        "octave",
    )
    top_categories = (
        category_stats.selectExpr("category", "in_category AS count")
        .orderBy(F.desc("count"), F.desc("category"))
        .limit(2)
    )
    global_candidates = products.withColumn(
        "largest",
        top_categories.agg(F.collect_list(F.struct("category", "count"))).scalar(),
    )
    global_candidates = global_candidates.select(
        *products.columns, F.inline("largest"), F.lit(False).alias("is_near")
    )

    other_count = F.col("count") - F.expr(_IS_OWN_CATEGORY_SQL)
    candidates = (
        bucket_candidates.withColumn("is_near", F.lit(True))
        .unionByName(global_candidates)
        .filter(other_count > 0)
    )
    modal_category = F.max(F.struct("is_near", other_count, "category"))[
        "category"
    ].alias("category")
    return candidates.groupBy("product_id", "known", "log_price").agg(modal_category)
