"""Strict parsing of text that must contain exactly one JSON object."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairday.operators.reshape import with_expensive_columns
from fairday.session import ALLOW_DUPLICATE_KEYS_SETTING


def with_json_object(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Parse ``input_col`` into the variant ``output_col``, which is null unless the text is exactly one JSON object.

    Spark's parser stops after the first value, so it would accept two concatenated records.
    To detect trailing content, the text is wrapped in an array with its own hash appended as a
    sentinel. The object is accepted only if the sentinel is parsed as the second element.
    """
    if df.sparkSession.conf.get(ALLOW_DUPLICATE_KEYS_SETTING) != "true":
        raise RuntimeError(
            f"Set {ALLOW_DUPLICATE_KEYS_SETTING} to true, so that the last of equal member names counts"
        )
    text = F.col(input_col)
    sentinel = F.xxhash64(text)
    wrapped_json = F.concat(
        F.lit("["), text, F.lit(","), sentinel.cast("string"), F.lit("]")
    )
    parsed_df = with_expensive_columns(
        df, _sealed=F.when(text.rlike(r"\A\s*+\{"), F.try_parse_json(wrapped_json))
    )
    is_single_object = F.try_variant_get("_sealed", "$[1]", "bigint") == sentinel
    value = F.when(is_single_object, F.try_variant_get("_sealed", "$[0]", "variant"))
    return with_expensive_columns(parsed_df, **{output_col: value}).drop("_sealed")
