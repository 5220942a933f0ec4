"""Language identification using a classifier trained on labelled documents."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, octet_length, struct, xxhash64

from tillwise.llm.batches import iter_chunks, with_small_arrow_batches
from tillwise.llm.documents import text_or_empty
from tillwise.llm.language_model import LanguageModel, fit
from tillwise.scaling.joins import join_lookup
from tillwise.scratch import materialize

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"


def train_language_model(
    labelled_docs: DataFrame,
    max_examples: int = 4000,
    max_bytes: int = 2**25,
    **fit_kwargs
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` columns of a stratified sample of whole documents.

    The sample is limited to ``max_examples`` documents and ``max_bytes`` of text, and is roughly
    balanced across languages. Sampling uses a hash of ``doc_id``, so it does not depend on the
    partitioning. Rows with a null language or no letters are ignored, and duplicates count once.
    Extra keyword arguments are passed to :func:`tillwise.llm.language_model.fit`.
    """
    examples = labelled_docs.select(
        col("lang").cast("string"),
        text_or_empty().alias("text"),
        (F.abs(xxhash64("doc_id").cast("double")) / 2.0**63).alias("draw"),
    ).filter(col("lang").isNotNull())
    lang_counts = examples.groupBy("lang").count()
    quota = max_examples / max(lang_counts.count(), 1)
    candidates = materialize(
        join_lookup(examples, lang_counts, ["lang"], spread_by=["draw"])
        .withColumn("place", col("draw") * col("count"))
        .filter(col("place") <= quota)
        .groupBy("lang", "text")
        .agg(struct(F.min("place"), xxhash64("lang", "text")).alias("place"))
    ).filter(col("text").rlike(_LETTER_PATTERN) & (octet_length("text") <= max_bytes))
    rank_cutoff = (
        candidates.select("place", octet_length("text").alias("bytes"))
        .orderBy("place")
        .limit(max_examples)
        .withColumn("bytes", F.sum("bytes").over(Window.orderBy("place")))
        .filter(col("bytes") <= max_bytes)
        .agg(F.max("place"))
    )
    sample = (
        candidates.filter(col("place") <= rank_cutoff.scalar())
        .toArrow()
        .sort_by("place")
    )
    return fit(
        sample["text"].combine_chunks(), sample["lang"].to_pylist(), **fit_kwargs
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, its calibrated probability ``score`` and ``rejected`` per row.

    Predictions use only the text. A row is rejected if its score is below ``min_score`` or too few
    of its subwords were seen in training, as with an unknown script. Rejected rows still get the
    most likely language, with ties broken alphabetically.

    A text that is null or has no letters is labelled ``und`` with score 0 and rejected. A model with
    no languages labels every text ``und`` but does not reject texts that contain letters. Texts are
    never truncated. Rows are classified independently, even if their ids are duplicated or null.
    """
    prediction = _predict_language(docs.sparkSession, model, min_score)
    scored_docs = with_small_arrow_batches(docs).select(
        "doc_id", prediction.alias("verdict")
    )
    return scored_docs.select("doc_id", "verdict.*")


def drop_rejected(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows that :func:`identify_languages` accepts, unchanged and without a shuffle."""
    return with_small_arrow_batches(docs).filter(
        ~_predict_language(docs.sparkSession, model, min_score)["rejected"]
    )


def _predict_language(
    spark: SparkSession, model: LanguageModel, min_score: float
) -> Column:
    # The broadcast size is fixed by the model's buckets and dimensions (17 MB by default).
    model_broadcast = spark.sparkContext.broadcast(vars(model))

    def predict_chunk(texts: pa.Array) -> pa.StructArray:
        model = LanguageModel(**model_broadcast.value)
        accepted = pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
        lang_indices = np.full(len(texts), len(model.languages))
        score = np.zeros(len(texts))
        if model.languages:
            probabilities, coverage = model.predict(texts)
            lang_indices = np.where(
                accepted, probabilities.argmax(axis=1), lang_indices
            )
            score = np.where(accepted, probabilities.max(axis=1), score)
            accepted = (
                accepted & (score >= min_score) & (coverage >= model.min_familiarity)
            )
        labels = pa.array([*model.languages, UNDETERMINED]).take(lang_indices)
        return pa.StructArray.from_arrays(
            [labels, score, ~accepted], ["lang_pred", "score", "rejected"]
        )

    @arrow_udf("lang_pred string, score double, rejected boolean")
    def predict_udf(texts: pa.Array) -> pa.Array:
        chunks = iter_chunks([pa.record_batch({"text": texts})], "text")
        return pa.concat_arrays([predict_chunk(chunk["text"]) for chunk in chunks])

    return predict_udf(text_or_empty())
