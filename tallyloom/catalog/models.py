"""Models that predict a product's category and price from its description.

Each job holds out 20% of the labelled listings as a test set, split by URL hash, and saves the model's
test metrics alongside those of a naive baseline.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.catalog.records import LISTING_KEYS, get_latest_listings, price_value
from tallyloom.functions.text import null_to_empty, words
from tallyloom.operators.joins import join_lookup
from tallyloom.operators.ranking import first_per_key, descending_key
from tallyloom.plans.staging import stage, stage_if_large
from tallyloom.sources.tables import write_table

_HOLDOUT_FOLDS = 5

# A feature votes for a title only if it has minimum support and the title covers at least 10% of its listings.
_MIN_FEATURE_LISTINGS = 2
_MIN_TITLE_SHARE = 0.1
# Scale votes to integers so that their sums are deterministic regardless of task completion order.
_VOTE_SCALE = 1_000_000

_HASHED_FEATURES = 2**16
_RIDGE_PENALTY = 3.0
_MAX_LOG_PRICE = 700.0


def train_category_model(labelled: DataFrame) -> DataFrame:
    """Train the category model, a ``feature, title, vote`` table, on listings with a ``list_title``.

    A feature's vote is the squared share of its listings that have the title, so one category-specific
    word outweighs many common ones. The model is a table, so it has no size limit. The row with a null
    feature holds the most frequent title and its share, used as the fallback when no feature is known.
    """
    feature_titles = labelled.select(
        F.explode(_text_features()).alias("feature"), F.col("list_title").alias("title")
    )
    counts = stage_if_large(feature_titles.groupBy("feature", "title").count())
    totals = counts.groupBy("feature").agg(F.sum("count").alias("total"))
    counts_with_totals = join_lookup(
        counts,
        totals.where(F.col("total") >= _MIN_FEATURE_LISTINGS),
        ["feature"],
        "inner",
    )
    share = F.col("count") / (F.col("total") + 1)
    votes = counts_with_totals.where(share >= _MIN_TITLE_SHARE).select(
        "feature", "title", (share * share).alias("vote")
    )
    fallback = (
        labelled.groupBy("list_title")
        .count()
        .agg(
            F.min_by(
                "list_title", F.struct(descending_key("count"), "list_title")
            ).alias("title"),
            (F.max("count") / F.sum("count")).alias("vote"),
        )
    )
    model = votes.unionByName(fallback, allowMissingColumns=True)
    return model.withColumn("vote", F.ceil(F.col("vote") * _VOTE_SCALE))


def predict_categories(products: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_title`` and ``confidence`` (its share of the votes) to rows keyed by ``record_id``."""
    features = products.select(
        "record_id", F.explode(_text_features()).alias("feature")
    )
    title_votes = join_lookup(features, model, ["feature"], "inner").groupBy(
        "record_id", "title"
    )
    title_votes = title_votes.agg(F.sum("vote").alias("votes"))
    share = F.max("votes") / F.sum("votes")
    top_titles = first_per_key(
        title_votes, ["record_id"], [descending_key("votes"), "title"], share=share
    )
    fallback = (
        model.where(F.col("feature").isNull())
        .select(F.struct("title", "vote"))
        .scalar()
    )
    return products.join(top_titles, "record_id", "left").select(
        *products.columns,
        F.coalesce("title", fallback["title"]).alias("predicted_title"),
        F.coalesce("share", fallback["vote"] / _VOTE_SCALE).alias("confidence"),
    )


def learn_categories(records: DataFrame, output: str) -> DataFrame:
    """Train a model and predict every listing's category, saving ``<output>/model`` and ``<output>/accuracy``."""
    products = get_latest_listings(records, "list_title", "product_name", "attrs")
    products = stage(products.withColumn("subset", _assign_split("list_title")))
    model = write_table(
        train_category_model(products.where("subset = 'train'")), f"{output}/model"
    )
    predictions = predict_categories(products, model)
    predictions = stage(
        predictions.select(
            *LISTING_KEYS, "subset", "list_title", "predicted_title", "confidence"
        )
    )
    most_frequent = model.where(F.col("feature").isNull()).select("title").scalar()
    test_df = predictions.where("subset = 'test'").withColumn(
        "most_frequent", most_frequent
    )
    metrics = test_df.selectExpr(
        "count(*) AS test_rows",
        "avg(int(predicted_title = list_title)) AS accuracy",
        "avg(int(most_frequent = list_title)) AS baseline_accuracy",
    )
    write_table(metrics, f"{output}/accuracy")
    return predictions


def train_price_model(train_df: DataFrame) -> PipelineModel | None:
    """Fit a ridge regression of log ``price_value`` on hashed features, or return None if the input is empty.

    Feature hashing keeps the model size fixed regardless of vocabulary size.
    """
    row_count = train_df.count()
    if not row_count:
        return None
    stages = [
        HashingTF(
            inputCol="terms",
            outputCol="features",
            numFeatures=_HASHED_FEATURES,
            binary=True,
        ),
        LinearRegression(
            regParam=_RIDGE_PENALTY / row_count,
            standardization=False,
            solver="l-bfgs",
            maxIter=25,
        ),
    ]
    return Pipeline(stages=stages).fit(
        train_df.select(_price_features(), F.log("price_value").alias("label"))
    )


def predict_prices(products: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add ``predicted_price``, which is finite and positive, or null if ``model`` is None."""
    if model is None:
        return products.withColumn("predicted_price", F.lit(None).cast("double"))
    log_price = F.greatest(
        F.least("prediction", F.lit(_MAX_LOG_PRICE)), F.lit(-_MAX_LOG_PRICE)
    )
    scored = model.transform(products.select("*", _price_features()))
    return scored.select(*products.columns, F.exp(log_price).alias("predicted_price"))


def learn_prices(records: DataFrame, output: str) -> DataFrame:
    """Train a model and predict every listing's price.

    Saves the model to ``<output>/model`` and its mean absolute log error to ``<output>/error``.
    """
    products = get_latest_listings(
        records, "list_title", "product_name", "breadcrumbs", "attrs", price_value()
    )
    products = stage(products.withColumn("subset", _assign_split("price_value")))
    train_df = products.where("subset = 'train'")
    model = train_price_model(train_df)
    if model is not None:
        model.save(f"{output}/model")
    columns = [*LISTING_KEYS, "subset", "price_value", "predicted_price"]
    predictions = stage(predict_prices(products, model).select(*columns, "list_title"))
    log_price = F.log("price_value")
    title_means = train_df.groupBy("list_title").agg(
        F.avg(log_price).alias("title_mean")
    )
    test_df = join_lookup(
        predictions.where("subset = 'test'"), title_means, ["list_title"]
    )
    test_df = test_df.withColumn(
        "baseline", F.coalesce("title_mean", train_df.agg(F.avg(log_price)).scalar())
    )
    metrics = test_df.agg(
        F.count("*").alias("test_rows"),
        F.avg(F.abs(F.log("predicted_price") - log_price)).alias("error"),
        F.avg(F.abs(F.col("baseline") - log_price)).alias("baseline_error"),
    )
    write_table(metrics, f"{output}/error")
    return predictions.select(*columns)


def _assign_split(label_col: str) -> Column:
    is_holdout = F.crc32(F.col("url").cast("binary")) % _HOLDOUT_FOLDS == 0
    return (
        F.when(F.col(label_col).isNull(), "open")
        .when(is_holdout, "test")
        .otherwise("train")
    )


def _text_features() -> Column:
    """Build features from product name tokens, attribute names and attribute name-value pairs."""

    def build_attribute_terms(attribute: Column) -> Column:
        name = F.concat(null_to_empty(attribute["attr_key"]), F.lit("="))
        return F.array(
            name, F.concat(name, F.trim(null_to_empty(attribute["attr_value"])))
        )

    return F.array_union(
        words("product_name"),
        F.coalesce(F.flatten(F.transform("attrs", build_attribute_terms)), F.array()),
    )


def _price_features() -> Column:
    context_terms = F.concat(
        F.array("shop", "list_title"), F.coalesce("breadcrumbs", F.array())
    )
    prefixed_terms = F.transform(
        F.array_compact(context_terms), lambda term: F.concat(F.lit("@"), term)
    )
    return F.concat(_text_features(), prefixed_terms).alias("terms")
