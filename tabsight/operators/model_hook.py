"""A replaceable sentiment scorer: run a user's text model over a column in Arrow batches.

The lexicon scorer (:func:`tabsight.operators.text.with_sentiment`) is the
default. A trained model plugs in here through ``predict_batch_udf``: the
model is built once per Python worker by ``make_predict_fn`` and called on
batches of texts, so there is no per-row Python call and no driver step.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabsight.functions.cells import is_blank, normalize_ws
from tabsight.operators.text import NEUTRAL

PredictFn = Callable[[np.ndarray], dict]

RESULT_TYPE = T.StructType([T.StructField("label", T.StringType()), T.StructField("score", T.DoubleType())])


def with_model_sentiment(df: DataFrame, make_predict_fn: Callable[[], PredictFn], text_col: str = "content",
                         max_chars: int | None = None, batch_size: int = 256) -> DataFrame:
    """Adds ``sentiment`` and ``confidence`` from a user's model.

    ``make_predict_fn()`` returns ``predict(texts) -> {"label": array, "score": array}``.
    Texts are whitespace-normalised and, with ``max_chars``, cut to that
    many characters for the model. Blank texts and missing labels are
    NEUTRAL with null confidence; labels are upper-cased.
    """
    model = predict_batch_udf(make_predict_fn, return_type=RESULT_TYPE, batch_size=batch_size,
                              input_tensor_shapes=None)
    text = F.coalesce(normalize_ws(text_col), F.lit(""))
    if max_chars is not None:
        text = F.substring(text, 1, max_chars)
    scored = df.withColumn("_m", model(text))
    label = F.upper(F.col("_m.label"))
    neutral = is_blank(text_col) | label.isNull() | (label == "")
    return scored.withColumns({
        "sentiment": F.when(neutral, F.lit(NEUTRAL)).otherwise(label),
        "confidence": F.when(neutral, F.lit(None).cast("double")).otherwise(F.col("_m.score")),
    }).drop("_m")
