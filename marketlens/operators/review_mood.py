"""Whether a written review sounds satisfied, judged by its text alone."""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.text import tokenize
from marketlens.sources.stored import stored

#: Reviews are dealt into so many parts; those of one are judged by what the others teach.
PARTS = 4

#: Hashed words, and as many pairs of words, that the model can tell apart.
FEATURES = 1 << 14

#: Least score of a satisfied buyer.
SATISFIED = 4

#: What every review gets when there is no other to learn from.
UNKNOWN = 0.5


def _learner() -> Pipeline:
    return Pipeline(stages=[
        NGram(n=2, inputCol="words", outputCol="pairs"),
        HashingTF(numFeatures=FEATURES, binary=True, inputCol="words", outputCol="word_features"),
        HashingTF(numFeatures=FEATURES, binary=True, inputCol="pairs", outputCol="pair_features"),
        VectorAssembler(inputCols=["word_features", "pair_features"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="satisfied", regParam=1e-3, maxIter=25, standardization=False, family="multinomial"),
    ])


def review_text_mismatch(reviews: DataFrame) -> DataFrame:
    """Each written review with the probability that its text goes with a score of 4 or 5.

    Columns: review_id, order_id, review_score, p_satisfied. A low probability beside a
    high score, or the other way round, points to buyers who mixed up the stars. Copies of
    a review count once. Its own score plays no part in how it is judged, as
    its part of the reviews learns from the other parts only. Case is ignored.
    """
    words = tokenize(F.concat_ws(" ", "review_comment_title", "review_comment_message"), lowercase=True)
    written = reviews.where("review_comment_message IS NOT NULL").dropDuplicates(["review_id", "order_id"])
    part = F.pmod(F.xxhash64("review_id", "order_id"), F.lit(PARTS)).alias("part")
    satisfied = (F.col("review_score") >= SATISFIED).cast("double").alias("satisfied")
    rows = stored(written.select("review_id", "order_id", "review_score", words.alias("words"), part, satisfied), "written-reviews")

    def judged(k: int) -> DataFrame:
        own, others = rows.where(F.col("part") == k), rows.where((F.col("part") != k) & F.col("satisfied").isNotNull())
        if others.isEmpty():
            return own.withColumn("p_satisfied", F.lit(UNKNOWN))
        # With unsatisfied buyers only, the model knows a single class.
        likely = F.coalesce(F.try_element_at(vector_to_array("probability"), F.lit(2)), F.lit(0.0))
        return _learner().fit(others).transform(own).withColumn("p_satisfied", likely)

    columns = ["review_id", "order_id", "review_score", "p_satisfied"]
    return reduce(DataFrame.unionByName, [judged(k).select(*columns) for k in range(PARTS)])
