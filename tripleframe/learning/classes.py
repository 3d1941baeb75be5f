"""Predict a class for every resource from its incoming and outgoing predicates."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bool_or,
    col,
    collect_set,
    concat,
    count_if,
    lit,
    pmod,
    when,
)

from tripleframe.functions.terms import has_predicate, is_iri, is_type_assertion
from tripleframe.learning.evaluation import (
    EvaluationResult,
    is_held_out,
    measure_hit_rate,
)
from tripleframe.storage import materialize, materialize_with_metrics
from tripleframe.vocabulary import RDF_TYPE

_FEATURE_HASH_BUCKETS = 2**16
_NUM_FEATURES = 2**12
_SMOOTHING = 0.01
_HELD_OUT_SIXTEENTHS = 3


def predict_classes(statements: DataFrame, namespace: str) -> EvaluationResult:
    """Return the ``label``, ``held_out`` flag and ``predicted`` class of each IRI subject.

    The label is the subject's lexicographically smallest class in ``namespace``. The model is naive
    Bayes, which trains in one pass by summing counts. ``rdf:type`` statements are excluded from the
    features.
    """
    is_training = col("label").isNotNull() & ~col("held_out")
    subjects, (training_count,) = materialize_with_metrics(
        _describe(statements, namespace), count_if(is_training)
    )
    if training_count:
        predictions = _classify(subjects, subjects.filter(is_training))
    else:
        predictions = subjects.selectExpr(
            "*", "string(NULL) predicted", "double(NULL) confidence"
        )
    columns = ("subject", "label", "held_out", "predicted", "confidence")
    result = materialize(predictions.select(*columns))
    is_correct = col("predicted") == col("label")
    return EvaluationResult(
        result,
        measure_hit_rate("Classes predicted", result.filter("held_out"), is_correct),
    )


def _describe(statements: DataFrame, namespace: str) -> DataFrame:
    is_type = has_predicate(RDF_TYPE)
    is_label = is_type_assertion() & col("object").startswith(namespace)
    label = when(is_label, col("object"))
    outgoing = statements.filter(is_iri("subject")).select(
        "subject",
        when(~is_type, concat(lit("out "), "predicate")).alias("trait"),
        label.alias("label"),
        lit(True).alias("described"),
    )
    incoming = statements.filter(is_iri("object") & ~is_type).select(
        col("object").alias("subject"), concat(lit("in "), "predicate").alias("trait")
    )
    held_out = col("label").isNotNull() & is_held_out(
        col("subject"), _HELD_OUT_SIXTEENTHS
    )
    # Hash before collect_set to bound the set size for subjects with very many predicates.
    bucket = when(
        col("trait").isNotNull(), pmod(F.hash("trait"), lit(_FEATURE_HASH_BUCKETS))
    )
    return (
        outgoing.unionByName(incoming, allowMissingColumns=True)
        .groupBy("subject")
        .agg(
            collect_set(bucket).alias("traits"),
            F.min("label").alias("label"),
            bool_or("described").alias("described"),
        )
        .filter("described")
        .withColumn("held_out", held_out)
    )


def _classify(subjects: DataFrame, train_df: DataFrame) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="traits", outputCol="features", numFeatures=_NUM_FEATURES
    )
    label_indexer = StringIndexer(inputCol="label", outputCol="class").fit(train_df)
    examples = label_indexer.transform(hashing_tf.transform(train_df))
    model = NaiveBayes(labelCol="class", smoothing=_SMOOTHING).fit(examples)
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted", labels=label_indexer.labels
    )
    confidence = F.round(array_max(vector_to_array(col("probability"))), 6)
    predictions = label_decoder.transform(
        model.transform(hashing_tf.transform(subjects))
    )
    return predictions.withColumn("confidence", confidence)
